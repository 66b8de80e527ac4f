"""Data quality jobs that validate the inputs before a run."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfshift.cluster import materialize
from shelfshift.jobs._steps import load_stock_positions
from shelfshift.operators import imbalance, input_checks, routes
from shelfshift.settings import DayLimits
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.tables import PLANNING_INPUTS

log = logging.getLogger(__name__)


def input_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six planning inputs: rows, stores, products, date range and totals."""
    data = DataFolder(spark, data_dir)
    return input_checks.profile_inputs(
        {table.name: data.read(table) for table in PLANNING_INPUTS}
    )


def matrix_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing-value counts and summary statistics for the distance and cost matrices."""
    data = DataFolder(spark, data_dir)
    return routes.quality(routes.to_matrix_cells(data.distances, data.costs))


def unusable_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the routes excluded from planning due to missing costs, so that the costs can be fixed."""
    data = DataFolder(spark, data_dir)
    return routes.find_unusable_routes(data.distances, data.costs)


def route_coverage_check(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Find stores whose excess or shortage can't be rebalanced because they are missing from the cost matrix."""
    data = DataFolder(spark, data_dir)
    return input_checks.find_stores_missing_costs(
        load_stock_positions(data, limits), data.costs
    )


def sold_pairs_without_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that have sales but no inventory row and are therefore excluded from the analysis."""
    data = DataFolder(spark, data_dir)
    return input_checks.find_sales_without_inventory(data.sales, data.inventory)


def transfer_readiness_check(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Count products with both excess and shortage, and warn if there are too few to justify planning."""
    positions = load_stock_positions(DataFolder(spark, data_dir), limits)
    readiness = materialize(
        imbalance.assess_transfer_readiness(imbalance.summarize_by_product(positions))
    )
    readiness_row = readiness.first()
    if readiness_row.too_few:
        log.warning(
            "Only %d products have both excess and need",
            readiness_row.transferable_products,
        )
    return readiness
