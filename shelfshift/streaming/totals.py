"""Incrementally maintained sales totals per item, so analyses don't have to rescan the full history."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.functions import columns, total
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.stored import Journal, fingerprint
from shelfshift.sources.tables import ITEM_KEY, SALES, InputError, create_empty_df

log = logging.getLogger(__name__)

WEEK_DAYS = 7

# Each state snapshot holds both the totals and the manifest of their source files, so one write commits both.
_FILE_KEY = ["path", "length", "modified"]
_TOTAL_COLUMNS = [
    *ITEM_KEY,
    "sale_date",
    "quantity_sum",
    "quantity_count",
    "sales_rows",
]
_SCHEMA = """store_id BIGINT, product_id BIGINT, sale_date DATE, quantity_sum DOUBLE, quantity_count BIGINT,
    sales_rows BIGINT, path STRING, length BIGINT, modified TIMESTAMP"""
_SUM_EXPRS = {column: f"sum({column})" for column in _TOTAL_COLUMNS[3:]}


class SalesTotals:
    """Maintains `quantity_sum`, `quantity_count` and `sales_rows` per item across all merged sales files.

    Every row of a new file is merged, regardless of its date. The seven days up to the latest sale are kept
    at daily granularity, so the latest week can be separated however far the next delivery advances the window.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._journal = Journal(spark, path)

    def catch_up(self, data: DataFolder) -> None:
        """Sync the totals with the folder's sales, reading only files that haven't been merged yet.

        If a merged file was modified or deleted, its old rows can't be retracted, so all files are reprocessed.
        Raises `InputError` if they have fewer rows than were already merged, since a rebuild would lose sales.
        """
        files_df, manifest_df, totals_df = (
            data.files_of(SALES),
            self._state(_FILE_KEY),
            self._state(_TOTAL_COLUMNS),
        )
        if stale_file := manifest_df.subtract(files_df).first():
            if (
                data.sales.count()
                < totals_df.selectExpr(total("sales_rows")).first()[0]
            ):
                raise InputError(
                    f"{stale_file.path} has changed or gone, and the sales now have fewer rows than were merged. "
                    "Say that they are a delivery only, or start afresh in another results folder."
                )
            log.warning(
                "%s has changed or gone since it was merged; the totals are rebuilt",
                stale_file.path,
            )
            manifest_df, totals_df = manifest_df.limit(0), totals_df.limit(0)
        new_paths = [file.path for file in files_df.subtract(manifest_df).collect()]
        if new_paths or stale_file:
            sales_df = (
                data.read_files(SALES, new_paths)
                if new_paths
                else create_empty_df(self.spark, SALES.schema)
            )
            self._store(
                f"files-{self._journal.next_number}", totals_df, sales_df, files_df
            )

    def add_delivery(self, data: DataFolder) -> None:
        """Merge an incremental delivery of sales, skipping it if an earlier delivery had exactly the same rows."""
        manifest_df = self._state(_FILE_KEY)
        new_files_df = data.files_of(SALES).subtract(manifest_df)
        if new_paths := [file.path for file in new_files_df.collect()]:
            sales_df = data.read_files(SALES, new_paths)
            self._store(
                f"delivery-{fingerprint(sales_df)}",
                self._state(_TOTAL_COLUMNS),
                sales_df,
                manifest_df.union(new_files_df),
            )

    def current(self) -> DataFrame:
        """Return the per-item totals of all merged sales."""
        return (
            self._state(_TOTAL_COLUMNS).groupBy(*ITEM_KEY).agg(*columns(**_SUM_EXPRS))
        )

    def before_newest_week(self) -> DataFrame:
        """Return the per-item totals of sales that are undated or precede the latest seven-day window."""
        return self._state(_TOTAL_COLUMNS).filter("sale_date IS NULL").drop("sale_date")

    def _state(self, cols: list[str]) -> DataFrame:
        paths = list(self._journal.entries.values())
        state_df = (
            self.spark.read.schema(_SCHEMA).parquet(paths[-1])
            if paths
            else create_empty_df(self.spark, _SCHEMA)
        )
        return state_df.filter(
            "path IS NOT NULL" if cols == _FILE_KEY else "path IS NULL"
        ).select(*cols)

    def _store(
        self,
        label: str,
        totals_df: DataFrame,
        sales_df: DataFrame,
        manifest_df: DataFrame,
    ) -> None:
        combined_df = totals_df.union(
            sales_df.selectExpr(
                *ITEM_KEY, "sale_date", "quantity", "bigint(quantity IS NOT NULL)", "1L"
            )
        )
        latest_date = combined_df.agg(F.max("sale_date")).first()[0] or date.min
        date_bucket = f"IF(datediff(DATE'{latest_date}', sale_date) < {WEEK_DAYS}, sale_date, NULL)"
        aggregated_df = combined_df.groupBy(
            *ITEM_KEY, *columns(sale_date=date_bucket)
        ).agg(*columns(**_SUM_EXPRS))
        self._journal.add(
            label, aggregated_df.unionByName(manifest_df, allowMissingColumns=True)
        )
