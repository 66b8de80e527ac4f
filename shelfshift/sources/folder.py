"""Locate, validate and read the input tables in a data folder."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from shelfshift.cluster import run_concurrently
from shelfshift.sources import files, tables
from shelfshift.sources.csv_files import read_csv, read_header
from shelfshift.sources.matrices import read_square_csv
from shelfshift.sources.tables import InputError, TableSpec
from shelfshift.sources.watched import ObservedTable

log = logging.getLogger(__name__)


def _table_property(table: TableSpec) -> property:
    return property(lambda folder: folder.read(table), doc=f"The table {table.name}.")


class DataFolder:
    """Reads each table from `<table name>.parquet`, falling back to its default CSV file.

    Tables have declared schemas, and opening one that is missing a required column raises `InputError`.
    Either format may be a single file or a folder of files.
    `path_overrides` gives the paths of tables stored outside the folder or under a different name.
    """

    sales = _table_property(tables.SALES)
    inventory = _table_property(tables.INVENTORY)
    stores = _table_property(tables.STORES)
    products = _table_property(tables.PRODUCTS)
    distances = _table_property(tables.DISTANCES)
    costs = _table_property(tables.COSTS)
    drafts = _table_property(tables.DRAFTS)
    stock_counts = _table_property(tables.STOCK_COUNTS)
    campaigns = _table_property(tables.CAMPAIGNS)
    holidays = _table_property(tables.HOLIDAYS)
    demand_factors = _table_property(tables.DEMAND_FACTORS)
    upload_lines = _table_property(tables.UPLOAD_LINES)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        path_overrides: Mapping[TableSpec, str | None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._elsewhere = {
            table: str(override)
            for table, override in (path_overrides or {}).items()
            if override
        }
        self._opened: dict[TableSpec, DataFrame] = {}

    def locate(self, table: TableSpec) -> str | None:
        """Return the path of `table`, or None if it is not found."""
        return next(
            (
                path
                for path in self._candidates(table)
                if files.exists(self.spark, path)
            ),
            None,
        )

    def read(self, table: TableSpec) -> DataFrame:
        """Return the DataFrame for `table`, reusing it on later calls."""
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def watch(self, table: TableSpec, **aggregates: str) -> ObservedTable:
        """Observe `aggregates` on `table` during the next action that reads it from this folder."""
        observed = ObservedTable(self.read(table), **aggregates)
        self._opened[table] = observed.rows
        return observed

    def read_optional(self, table: TableSpec) -> DataFrame:
        """Read `table`, or return an empty DataFrame if it is missing."""
        return (
            self.read(table)
            if self.locate(table)
            else tables.create_empty_df(self.spark, table.schema)
        )

    def read_given(self, table: TableSpec) -> DataFrame:
        """Read `table`, dropping optional columns that are missing from its source files."""
        df, path = self.read(table), self._path_of(table)
        file_columns = (
            files.read_parquet_columns(self.spark, path)
            if path.endswith(".parquet")
            else read_header(self.spark, path)
        )
        present_columns = {name.lower() for name in file_columns or table.types}
        return df.drop(
            *(
                name
                for name in table.types
                if present_columns.isdisjoint((name, *table.headings_of(name)))
            )
        )

    def files_of(self, table: TableSpec) -> DataFrame:
        """List the `path`, `length` and `modified` time of each file in `table`, without opening the files."""
        file_listing = self.spark.read.format("binaryFile").load(
            self._path_of(table), recursiveFileLookup=True
        )
        return file_listing.selectExpr("path", "length", "modificationTime AS modified")

    def read_files(self, table: TableSpec, paths: Sequence[str]) -> DataFrame:
        """Read only the specified files of `table`."""
        root = self._path_of(table)
        if not root.endswith(".parquet"):
            return read_csv(self.spark, list(paths), table)
        for path in {paths[0], paths[-1]}:
            file_columns = [
                name.lower()
                for name in files.read_parquet_columns(self.spark, path)
                or table.required
            ]
            if missing_columns := [
                name
                for name in table.required
                if name not in file_columns and f"/{name}=" not in path
            ]:
                raise InputError(
                    f"{path} lacks the column {', '.join(missing_columns)}."
                )
        extra_fields = self._further_numbers(table, root) if table.open_ended else []
        reader = self.spark.read.schema(", ".join([table.schema, *extra_fields]))
        is_subpath = not paths[0].endswith(root.rpartition("/")[2])
        return (reader.option("basePath", root) if is_subpath else reader).parquet(
            *paths
        )

    def require(self, *required_tables: TableSpec) -> "DataFolder":
        """Validate the tables, raising one `InputError` for all missing tables or, if all exist, a missing column."""
        if missing_tables := [
            table for table in required_tables if not self.locate(table)
        ]:
            raise self._missing(*missing_tables)
        run_concurrently(
            self.spark, *(partial(self.read, table) for table in required_tables)
        )
        return self

    def _candidates(self, table: TableSpec) -> list[str]:
        if table in self._elsewhere:
            return [self._elsewhere[table].rstrip("/")]
        return [
            files.child(self.path, name)
            for name in (f"{table.name}.parquet", table.csv_name)
        ]

    def _path_of(self, table: TableSpec) -> str:
        if path := self.locate(table):
            return path
        raise self._missing(table)

    def _open(self, table: TableSpec) -> DataFrame:
        path = self._path_of(table)
        value_column = dict(tables.MATRICES.values()).get(table)
        if value_column and not path.endswith(".parquet"):
            return read_square_csv(self.spark, path, value_column)
        return self.read_files(table, [path])

    def _further_numbers(self, table: TableSpec, path: str) -> list[str]:
        file_schema = (
            self.spark.read.parquet(path).schema
            if files.read_parquet_columns(self.spark, path)
            else []
        )
        extra_fields = [
            field for field in file_schema if field.name.lower() not in table.types
        ]
        if non_numeric := [
            field.name
            for field in extra_fields
            if not isinstance(field.dataType, NumericType)
        ]:
            log.warning(
                "%s: left out, because not numeric: %s", path, ", ".join(non_numeric)
            )
        return [
            f"`{field.name}` {field.dataType.simpleString()}"
            for field in extra_fields
            if field.name not in non_numeric
        ]

    def _missing(self, *missing_tables: TableSpec) -> InputError:
        paths = "; ".join(
            " or ".join(self._candidates(table)) for table in missing_tables
        )
        return InputError(f"Required input not found: {paths}.")
