"""Read and write route tables as square CSV matrices, with one row per source and one column per destination."""

from pyspark.sql import DataFrame, SparkSession

from shelfshift.functions import columns, fields
from shelfshift.sources.csv_files import FILE_ORDER, parse_finite_number
from shelfshift.sources.results import ResultsFolder
from shelfshift.sources.tables import ROUTE_KEY


def parse_destination_ids(header_line: str) -> str:
    """Return SQL that parses the store ID of each column after the first. Invalid or duplicate IDs become null."""
    labels = f"filter({fields.header_names(header_line)}, (label, place) -> place > 0)"
    return f"""aggregate(
        transform({labels}, label -> {fields.parse_id("label")}),
        CAST(array() AS ARRAY<BIGINT>),
        (seen, id) -> array_append(seen, IF(array_contains(seen, id), NULL, id)))"""


def parse_source_id(raw_fields: str) -> str:
    """Return SQL that parses the source store ID from a line's first field."""
    return fields.parse_id(fields.unquote(f"get({raw_fields}, 0)"))


def unpivot_matrix(lines_df: DataFrame, *carried: str) -> DataFrame:
    """Unpivot `from_store_id`, `fields` and `destinations` into one row per route with its `cell` text."""
    cells_expr = "inline(arrays_zip(destinations, slice(fields, 2, size(destinations)))) AS (to_store_id, raw)"
    return (
        lines_df.selectExpr(*carried, "from_store_id", cells_expr)
        .filter("to_store_id IS NOT NULL")
        .select(*carried, *ROUTE_KEY, *columns(cell=fields.unquote("raw")))
    )


def read_square_csv(spark: SparkSession, path: str, value_col: str) -> DataFrame:
    """Read a square CSV of any width as one row per route, keeping the last line for each source store."""
    text_df = spark.read.text(path)
    header = (
        text_df.limit(1).select(*columns(ids=parse_destination_ids("value"))).first()
    )
    ids_sql = ", ".join(
        "NULL" if store_id is None else f"{store_id}L"
        for store_id in (header.ids if header else [])
    )
    lines_df = (
        text_df.select(*columns(fields=fields.split_line("value"), place=FILE_ORDER))
        .groupBy(*columns(from_store_id=parse_source_id("fields")))
        .agg(*columns(fields="max_by(fields, place)"))
        .filter("from_store_id IS NOT NULL")
        .select("*", *columns(destinations=f"CAST(array({ids_sql}) AS ARRAY<BIGINT>)"))
    )
    return unpivot_matrix(lines_df).select(
        *ROUTE_KEY, *columns(**{value_col: parse_finite_number("cell")})
    )


def write_square_csv(results: ResultsFolder, name: str, square: DataFrame) -> None:
    """Write rows of `from_store_id`, `to_store_ids` and `cells` as a square CSV.

    Each line is built as a single string to avoid a query plan with one column per store.
    """
    first_row = square.select("to_store_ids").first()
    header = "," + ",".join(map(str, first_row[0] if first_row else []))
    line = f"concat(from_store_id, ',', array_join(transform(cells, cell -> {fields.format_decimal('cell')}), ',', ''))"
    results.write_csv(
        name,
        square.orderBy("from_store_id").select(*columns(**{header: line})),
        sep="\t",
    )
