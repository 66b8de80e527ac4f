"""Read CSV inputs by column name and cast them to their declared types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.functions import columns, fields
from shelfshift.operators.ranking import with_row_number
from shelfshift.sources.records import RecordSyntax, read_record_chunks
from shelfshift.sources.tables import (
    DRAFTS,
    INVENTORY,
    ITEM_KEY,
    PRODUCTS,
    STORES,
    InputError,
    TableSpec,
)

# Quoted names in these tables may contain line breaks. Spark's multiline reader uses a single task per file,
# so if a pre-scan finds a line that ends inside quotes, the file is split with `read_record_chunks` instead.
_TABLES_WITH_NAMES = (STORES, PRODUCTS, DRAFTS)

# A quote only opens a quoted field at the start of the field. Elsewhere, as in `12" pan`, it is a literal character.
_RECORD_PATTERN = r'[\r\n]*+(?:[^"\r\n]+|(?<=[^,\r\n])"|"(?:[^"]+|"")*+")*+'
CSV_SYNTAX = RecordSyntax(
    separator="\n", body=_RECORD_PATTERN, end=r"[\r\n]", openers=('"',)
)

# A plan file without these IDs, such as a planning job's output, is read as a single plan in file order.
_DEFAULT_ID_EXPRS = {"plan_id": "1L", "transfer_id": "monotonically_increasing_id()"}

# Sort key that orders the rows of a file source by file path, then by position within the file.
FILE_ORDER = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"


def read_header(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Return the column names of a CSV file, or of a folder of files with the same header."""
    first_row = spark.read.text(path).selectExpr(fields.header_names("value")).first()
    return first_row[0] if first_row else []


def read_csv(spark: SparkSession, path: str | list[str], table: TableSpec) -> DataFrame:
    """Read `table` from CSV, matching columns by name rather than position.

    Missing optional columns and unparseable measures become null. An unparseable ID fails the job,
    because the row could belong to any store or product.
    """
    header = read_header(spark, path)
    column_exprs = {}
    for column, dtype in table.types.items():
        header_name = next(
            (name for name in table.headings_of(column) if name in header), None
        )
        if header_name:
            column_exprs[column] = _cast_expr(
                f"field_{header.index(header_name)}", column, table
            )
        elif column in table.required:
            raise InputError(
                f"{table.csv_name} lacks the column {' or '.join(table.headings_of(column))}."
            )
        else:
            column_exprs[column] = _DEFAULT_ID_EXPRS.get(
                column, f"CAST(NULL AS {dtype})"
            )
    if table.open_ended:
        declared_headers = {
            header_name
            for column in table.types
            for header_name in table.headings_of(column)
        }
        extra_columns = [
            name for name in header if name and name not in declared_headers
        ]
        column_exprs |= {
            name: parse_finite_number(f"field_{header.index(name)}")
            for name in extra_columns
        }
    schema = ", ".join(f"field_{index} STRING" for index in range(len(header)))
    if table in _TABLES_WITH_NAMES and _has_unclosed_quote(spark, path):
        raw_df = _read_multiline_records(spark, path, schema)
        if "transfer_id" in column_exprs and "transfer_id" not in header:
            raw_df, column_exprs["transfer_id"] = (
                with_row_number(raw_df, ["place"]),
                "position - 1",
            )
    else:
        raw_df = spark.read.csv(path, schema, header=True, escape='"').select(
            "*", *columns(place=FILE_ORDER)
        )
    return _one_row_per_key(
        raw_df.select(*columns(**column_exprs, _place="place")), table
    )


def parse_finite_number(text: str) -> str:
    """Build a SQL expression that parses `text` as a double. Invalid values, NaN and infinity become null."""
    number_expr = f"try_cast({text} AS DOUBLE)"
    return f"IF(abs({number_expr}) < double('Infinity'), {number_expr}, NULL)"


def _has_unclosed_quote(spark: SparkSession, path: str | list[str]) -> bool:
    quote_count_expr = """octet_length(value) - octet_length(replace(value, '"'))"""
    return not spark.read.text(path).filter(f"({quote_count_expr}) % 2 = 1").isEmpty()


def _read_multiline_records(
    spark: SparkSession, path: str | list[str], schema: str
) -> DataFrame:
    """Parse multiline CSV records, skipping each file's header and adding `place` as a file-order sort key."""
    exploded_records = F.posexplode(
        F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 0)
    ).alias("number", "record")
    records = read_record_chunks(spark, path, CSV_SYNTAX).select(
        "file", "chunk", exploded_records
    )
    parsed_row = F.from_csv(
        F.btrim("record", F.lit("\r\n")), schema, dict(escape='"')
    ).alias("row")
    data_records = records.filter(r"(chunk > 0 OR number > 0) AND record RLIKE r'\S'")
    return data_records.select(
        parsed_row, *columns(place="struct(file, chunk, number)")
    ).select("row.*", "place")


def _one_row_per_key(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Deduplicate manually maintained files: sum stock per item, and keep the last row per store or product."""
    if table is INVENTORY:
        return rows.groupBy(*ITEM_KEY).agg(
            *columns(
                current_stock="sum(current_stock)", last_updated="max(last_updated)"
            )
        )
    if table in (STORES, PRODUCTS):
        last_row_expr = f"max_by(struct({', '.join(table.types)}), _place)"
        return (
            rows.groupBy(*table.required)
            .agg(*columns(line=last_row_expr))
            .select("line.*")
        )
    return rows.drop("_place")


def _cast_expr(text: str, column: str, table: TableSpec) -> str:
    dtype = table.types[column]
    if column.endswith("_id"):
        error_message = f"concat('{table.csv_name} has an unreadable {column}: ', coalesce({text}, ''))"
        return f"coalesce({fields.parse_id(f'trim({text})')}, raise_error({error_message}))"
    # Goods sold by weight have fractional quantities; stock and transfers are whole units.
    if dtype == "DOUBLE" or column == "quantity":
        return parse_finite_number(text)
    if dtype == "BIGINT":
        return f"coalesce(try_cast({text} AS BIGINT), try_cast({parse_finite_number(text)} AS BIGINT))"
    return f"try_cast({text} AS {dtype})"
