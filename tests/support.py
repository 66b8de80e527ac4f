"""Helpers for building small inputs, reading outputs, and comparing rows."""

import csv
import json
import math
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfshift import DayLimits
from shelfshift.operators.stock import positions
from shelfshift.plans.gaps import get_open_gaps
from shelfshift.plans.pricing import Routes
from shelfshift.sources import tables
from shelfshift.sources.folder import DataFolder

TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.TableSpec)
}

_ARROW_TYPES = dict(
    BIGINT=pa.int64(), DOUBLE=pa.float64(), STRING=pa.string(), DATE=pa.date32()
)
_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT[]": "array<bigint>",
    "DOUBLE[]": "array<double>",
}


def get_sample_folder(scale_factor: str) -> str:
    """Return the sample data folder for a scale factor: 'sf0.001', 'sf0.01' or 'sf0.1'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write tuples as a Parquet file with the schema of the input table `name`."""
    types = TABLES[name].types
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in types.items()})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(types, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_data_folder(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, rows.get(name, []))
    return str(folder)


def load_gaps_and_routes(
    spark: SparkSession, folder: str, limits=DayLimits(), **options
) -> tuple[DataFrame, Routes]:
    """Load the planner inputs (open stock gaps and routes) from a data folder. `options` are passed to `Routes`."""
    data = DataFolder(spark, folder)
    return get_open_gaps(positions(data.sales, data.inventory, limits)), Routes(
        data.distances, data.costs, **options
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def fetch_rows(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against a data folder and return all rows."""
    return connect_duckdb(folder).sql(sql).fetchall()


def read_plans(folder: str, table: str) -> dict[int, dict[int, tuple]]:
    """Return transfers keyed and ordered by plan id, then transfer id."""
    plans = defaultdict(dict)
    columns = "plan_id, transfer_id, from_store_id, to_store_id, product_id, units"
    for plan_id, transfer_id, *move in fetch_rows(
        folder, f"SELECT {columns} FROM {table} ORDER BY 1, 2"
    ):
        plans[plan_id][transfer_id] = tuple(move)
    return plans


def read_csv(output_dir: Path) -> list[dict[str, str]]:
    """Read all rows from a CSV output directory, with part files in filename order."""
    rows = []
    for part in sorted(output_dir.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def read_text(output_dir: Path) -> str:
    """Read the text from an output directory that contains exactly one part file."""
    (part,) = output_dir.glob("part-*")
    return part.read_text(encoding="utf-8")


def read_json(output_dir: Path) -> dict:
    """Read a single JSON object from an output directory."""
    return json.loads(
        "".join(part.read_text(encoding="utf-8") for part in output_dir.glob("part-*"))
    )


def count_shuffled_rows(df: DataFrame) -> Counter[str]:
    """Execute `df` and count the shuffle records written for each list of partitioning keys."""
    df.collect()
    counts = Counter()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            keys = ", ".join(
                re.findall(r"(\w+)#\d+", node.outputPartitioning().toString())
            )
            counts[keys] += node.longMetric("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return counts


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"\n{actual_row}\n{expected_row}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that `df` matches the column names, types and rows of a DuckDB query against `folder`."""
    expected = connect_duckdb(folder).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    schema = list(zip(expected.columns, types))
    assert df.dtypes == schema, f"\n{df.dtypes}\n{schema}"
    assert_same_rows(df.collect(), expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float | list)
    ]
    float_values = [value for value in row if isinstance(value, float | None)]
    return exact_values, [
        -math.inf if value is None else float(f"{value:.6g}") for value in float_values
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted
