"""Streaming feeds for stock counts, which may be late, duplicated or out of order.

These feeds use their stored tables instead of streaming state, so duplicates are detected after any delay
and no state accumulates on the executors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.cluster import materialize
from shelfshift.operators.sales import aggregate_item_sales
from shelfshift.operators.stock import classify_stock, with_daily_sales
from shelfshift.settings import DayLimits
from shelfshift.sources.stored import AggregatedTable, StoredTable
from shelfshift.sources.tables import INVENTORY, ITEM_KEY, STOCK_COUNTS
from shelfshift.streaming.feed import Feed


class InventoryFeed(Feed):
    """Maintains a copy of the inventory with the latest count per item. Counts with null stock are quarantined."""

    SOURCE = STOCK_COUNTS

    def __init__(self, spark: SparkSession, state_dir: str, inventory: DataFrame):
        super().__init__(spark, state_dir)
        self.table.update(
            "opening", inventory.selectExpr("*", "CAST(NULL AS BIGINT) AS count_id")
        )

    def open_table(self, path: str) -> StoredTable:
        # Nulls sort first, so undated rows rank oldest and a count supersedes an opening row with the same date.
        latest_exprs = {
            column: f"max_by({column}, struct(last_updated, count_id))"
            for column in ("current_stock", "last_updated", "count_id")
        }
        return AggregatedTable(
            self.spark,
            path,
            f"{INVENTORY.schema}, count_id BIGINT",
            ITEM_KEY,
            **latest_exprs,
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self._store(
            label,
            batch_df.filter("current_stock IS NOT NULL"),
            batch_df.filter("current_stock IS NULL"),
        )


class AlertFeed(Feed):
    """Emits one alert per stock count that shows a shortage or an excess, based on the given sales history."""

    SOURCE = STOCK_COUNTS
    _VERDICT = dict(
        avg_daily_sales="DOUBLE",
        days_of_inventory="DOUBLE",
        inventory_status="STRING",
        excess_units="BIGINT",
        needed_units="BIGINT",
    )

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        sales: DataFrame,
        limits: DayLimits = DayLimits(),
    ):
        super().__init__(spark, state_dir)
        self.sold = materialize(
            aggregate_item_sales(sales).select(
                *ITEM_KEY, "quantity_sum", "quantity_count"
            )
        )
        self.limits = limits

    def open_table(self, path: str) -> StoredTable:
        classification_schema = ", ".join(
            f"{column} {dtype}" for column, dtype in self._VERDICT.items()
        )
        return StoredTable(
            self.spark, path, f"{STOCK_COUNTS.schema}, {classification_schema}"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        counts_df = batch_df.filter("current_stock IS NOT NULL").distinct()
        alerts_df = classify_stock(
            with_daily_sales(counts_df, self.sold), self.limits
        ).filter("inventory_status != 'Balanced'")
        # IDs increase over time, so the scan can skip files that only contain alerts older than this batch.
        min_count_id = batch_df.agg(F.min("count_id")).first()[0]
        new_df = alerts_df.join(
            self.table.read().filter(F.col("count_id") >= min_count_id),
            "count_id",
            "left_anti",
        )
        self.table.update(label, new_df.select(*STOCK_COUNTS.types, *self._VERDICT))
