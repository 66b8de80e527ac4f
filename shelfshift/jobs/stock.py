"""Inventory analysis jobs that report excess stock and shortages."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from shelfshift.cluster import materialize
from shelfshift.jobs._steps import (
    load_stock_positions,
    publish_analysis,
    stored_measures,
)
from shelfshift.operators import imbalance, sales, stock
from shelfshift.settings import DayLimits
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.results import ResultsFolder
from shelfshift.sources.tables import INVENTORY, ITEM_KEY, SALES

MIN_DAYS_GRID = (3, 7, 10)
MAX_DAYS_GRID = (14, 21, 30)
HISTOGRAM_BINS = dict(quantity=30, current_stock=30, excess_units=20, needed_units=20)


def inventory_analysis(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
) -> DataFrame:
    """Compute days of cover, status and gap per item, and publish the result with its Excess and Needed subsets.

    The sales and inventory tables are required. City is null if the stores table is missing, and category
    is null if the products table is missing.
    """
    data = DataFolder(spark, data_dir).require(SALES, INVENTORY)
    return publish_analysis(
        data, stored_measures(data, limits), ResultsFolder(spark, results_dir)
    )


def imbalance_summary(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Return item counts by status and total excess and needed units across all stores."""
    return imbalance.summarize_imbalance(
        load_stock_positions(DataFolder(spark, data_dir), limits)
    )


def status_by_category_and_city(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Count items by status for each category and for each city."""
    data = DataFolder(spark, data_dir)
    enriched = sales.with_city_and_category(
        load_stock_positions(data, limits), data.stores, data.products
    )
    return imbalance.summarize_by_label(enriched, ["category", "city"])


def status_by_store(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Count items by status for each store, and rank the top ten stores by imbalanced item count."""
    return imbalance.summarize_by_store(
        load_stock_positions(DataFolder(spark, data_dir), limits)
    )


def store_leaderboards(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Return the top ten stores for each metric: units sold, in stock, in excess and needed."""
    data = DataFolder(spark, data_dir)
    totals = materialize(
        sales.aggregate_item_sales(data.sales).select(
            *ITEM_KEY, "quantity_sum", "quantity_count"
        )
    )
    return imbalance.build_leaderboards(
        totals,
        stock.classify_stock(stock.with_daily_sales(data.inventory, totals), limits),
    )


def quantity_histograms(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Build equal-width histograms of sales quantities, stock levels, excess units and needed units."""
    data = DataFolder(spark, data_dir)
    gaps = (
        load_stock_positions(data, limits)
        .filter("inventory_status != 'Balanced'")
        .selectExpr(
            "lower(inventory_status) || '_units'", "excess_units + needed_units"
        )
    )
    values = (
        data.sales.selectExpr("'quantity' AS measure", "quantity AS value")
        .union(data.inventory.selectExpr("'current_stock'", "current_stock"))
        .union(gaps)
    )
    return imbalance.build_histograms(values, HISTOGRAM_BINS)


def product_imbalance(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Compare excess and needed units per product, and flag products that have both."""
    return imbalance.summarize_by_product(
        load_stock_positions(DataFolder(spark, data_dir), limits)
    )


def well_matched_products(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Return the top five rebalancing candidates: the products whose excess best matches their shortage."""
    return imbalance.get_best_matched_products(
        product_imbalance(spark, data_dir, limits)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stock position over a grid of nine min/max day limits for threshold tuning."""
    limits_grid = [DayLimits(*days) for days in product(MIN_DAYS_GRID, MAX_DAYS_GRID)]
    return imbalance.sweep_limits(
        load_stock_positions(DataFolder(spark, data_dir), DayLimits()), limits_grid
    )


def approx_sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify items as fast or slow movers, using an approximate median to avoid a sort."""
    items = load_stock_positions(DataFolder(spark, data_dir), DayLimits()).select(
        *ITEM_KEY, "avg_daily_sales"
    )
    return stock.with_velocity(items, stock.estimated_median_sales(items))
