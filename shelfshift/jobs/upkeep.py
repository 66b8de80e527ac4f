"""Jobs that update stored tables incrementally. Rerun with the same results folder to process new data."""

from pyspark.sql import DataFrame, SparkSession

from shelfshift.operators.stock import compute_status_changes
from shelfshift.settings import DayLimits
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.results import ResultsFolder
from shelfshift.sources.tables import SALES, STOCK_COUNTS
from shelfshift.streaming.counts import AlertFeed, InventoryFeed
from shelfshift.streaming.feed import read_inbox_stream
from shelfshift.streaming.sales import DailyDemandFeed, SalesMetricsFeed
from shelfshift.streaming.totals import SalesTotals


def weekly_status_refresh(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
    delivery_only: bool = False,
) -> DataFrame:
    """Merge new sales into the stored totals, and report item status changes caused by the latest week.

    Each run reads only unprocessed sales files and produces the same result as a full recompute.
    With `delivery_only`, the folder is treated as containing only new sales, which are added to the totals.
    """
    data = DataFolder(spark, data_dir)
    totals = SalesTotals(
        spark, ResultsFolder(spark, results_dir).path_of("weekly_totals")
    )
    if delivery_only:
        totals.add_delivery(data)
    else:
        totals.catch_up(data)
    return compute_status_changes(
        data.inventory, totals.before_newest_week(), totals.current(), limits
    )


def follow_sales_metrics(
    spark: SparkSession, inbox_dir: str, results_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Update per-item sales metrics from new sales files in the inbox."""
    feed = SalesMetricsFeed(
        spark, ResultsFolder(spark, results_dir).path_of("sales_metrics")
    )
    return feed.catch_up(read_inbox_stream(spark, inbox_dir, SALES, files_per_batch))


def follow_daily_demand(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    results_dir: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Update daily totals by city and category from new sales files in the inbox."""
    data = DataFolder(spark, data_dir)
    feed = DailyDemandFeed(
        spark,
        ResultsFolder(spark, results_dir).path_of("daily_demand"),
        data.stores,
        data.products,
    )
    return feed.catch_up(read_inbox_stream(spark, inbox_dir, SALES, files_per_batch))


def follow_inventory(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    results_dir: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Update a stored copy of the inventory from new stock counts in the inbox."""
    inventory = DataFolder(spark, data_dir).inventory
    feed = InventoryFeed(
        spark, ResultsFolder(spark, results_dir).path_of("counted_inventory"), inventory
    )
    return feed.catch_up(
        read_inbox_stream(spark, inbox_dir, STOCK_COUNTS, files_per_batch)
    )


def follow_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    results_dir: str,
    files_per_batch: int = 1000,
    limits: DayLimits = DayLimits(),
) -> DataFrame:
    """Emit an alert for each stock count in the inbox that shows a shortage or an excess."""
    sales = DataFolder(spark, data_dir).sales
    feed = AlertFeed(
        spark, ResultsFolder(spark, results_dir).path_of("stock_alerts"), sales, limits
    )
    return feed.catch_up(
        read_inbox_stream(spark, inbox_dir, STOCK_COUNTS, files_per_batch)
    )
