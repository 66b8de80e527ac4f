"""Streaming feeds for sales. Neither uses a watermark, because late-arriving sales must never be dropped."""

from pyspark.sql import DataFrame, SparkSession

from shelfshift.functions import columns, total
from shelfshift.operators.sales import (
    aggregate_item_sales,
    latest_date_subquery,
    with_city_and_category,
    with_recency,
)
from shelfshift.sources.stored import KeyedTable, StoredTable
from shelfshift.sources.tables import ITEM_KEY, SALES
from shelfshift.streaming.feed import Feed


class SalesMetricsFeed(Feed):
    """Maintains sales metrics per item. Spark's state store holds the running sums, one row per item."""

    SOURCE, STATEFUL = SALES, True
    _SCHEMA = """store_id BIGINT, product_id BIGINT, quantity_sum BIGINT, quantity_mean DOUBLE,
        quantity_std DOUBLE, quantity_count BIGINT, revenue_sum DOUBLE, revenue_mean DOUBLE,
        quantity_cv DOUBLE, last_sale_date DATE, sales_rows BIGINT"""

    def open_table(self, path: str) -> StoredTable:
        return KeyedTable(self.spark, path, self._SCHEMA, ITEM_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_item_sales(stream_df)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if not self.table.update(label, batch_df):
            _advance_state(batch_df)

    def current(self) -> DataFrame:
        """Return the metrics with recency computed at read time, since any new sale can change it for all items."""
        metrics_df = self.table.read()
        return with_recency(
            metrics_df, latest_date_subquery(metrics_df, "last_sale_date")
        )


class DailyDemandFeed(Feed):
    """Maintains sales totals by day, city and category. Late rows update their day; undated rows are quarantined.

    Spark's state store holds the running totals, so each batch upserts the full totals for only the affected days.
    Undated rows bypass the aggregation and add nothing to the state.
    """

    SOURCE, STATEFUL = SALES, True
    _DAY = ["sale_date", "city", "category"]
    _SCHEMA = "sale_date DATE, city STRING, category STRING, sales_rows BIGINT, units BIGINT, revenue DOUBLE"

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        stores: DataFrame,
        products: DataFrame,
    ):
        super().__init__(spark, state_dir)
        self.stores, self.products = stores, products

    def open_table(self, path: str) -> StoredTable:
        return KeyedTable(self.spark, path, self._SCHEMA, self._DAY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        dated_df = with_city_and_category(
            stream_df.filter("sale_date IS NOT NULL"), self.stores, self.products
        )
        aggregates = columns(
            sales_rows="count(*)", units=total("quantity"), revenue=total("revenue")
        )
        totals_df = (
            dated_df.groupBy(*self._DAY)
            .agg(*aggregates)
            .selectExpr("struct(*) AS totals")
        )
        undated_df = stream_df.filter("sale_date IS NULL").selectExpr(
            "struct(*) AS undated"
        )
        return totals_df.unionByName(undated_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        try:
            _advance_state(batch_df.persist())
            split_dfs = (
                batch_df.filter(f"{col} IS NOT NULL").select(f"{col}.*")
                for col in ("totals", "undated")
            )
            self._store(label, *split_dfs)
        finally:
            batch_df.unpersist()


def _advance_state(batch_df: DataFrame) -> None:
    """Fully evaluate a batch so its rows reach the state store. Required even for a replay that every table skips."""
    batch_df.write.format("noop").mode("overwrite").save()
