"""Pipeline steps shared by multiple jobs."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from shelfshift.cluster import materialize, materialize_large, run_concurrently
from shelfshift.operators import imbalance, stock
from shelfshift.plans.gaps import get_open_gaps
from shelfshift.plans.pricing import Routes
from shelfshift.settings import DayLimits
from shelfshift.sources import tables
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.results import ResultsFolder

log = logging.getLogger(__name__)


def load_stock_positions(data: DataFolder, limits: DayLimits) -> DataFrame:
    """Compute the stock position for each inventory row in a data folder."""
    return stock.positions(data.sales, data.inventory, limits)


def load_inventory_gaps(data: DataFolder, limits: DayLimits) -> DataFrame:
    """Compute each store's excess and needed units based on days of cover."""
    return get_open_gaps(load_stock_positions(data, limits))


def load_routes(data: DataFolder) -> Routes:
    """Load the route distance and cost tables from a data folder."""
    return Routes(data.distances, data.costs)


def with_routes(data: DataFolder, items: DataFrame) -> tuple[DataFrame, Routes]:
    """Materialize `items` while concurrently loading the routes for planning."""
    items, routes = run_concurrently(
        data.spark, partial(materialize, items), load_routes(data).loaded
    )
    return items, routes


def stored_measures(data: DataFolder, limits: DayLimits) -> DataFrame:
    """Materialize all stock positions and their metrics once, for reuse by the analysis and the planners."""
    stores, products = (
        data.read_optional(table) for table in (tables.STORES, tables.PRODUCTS)
    )
    return materialize_large(
        stock.build_positions_with_metrics(
            data.sales, data.inventory, stores, products, limits
        )
    )


def publish_analysis(
    data: DataFolder, measured: DataFrame, results: ResultsFolder
) -> DataFrame:
    """Build and write the full analysis, along with its Excess rows, Needed rows and totals."""
    analysis = stock.build_full_analysis(measured)

    def report_totals() -> None:
        totals = materialize(imbalance.summarize_imbalance(analysis))
        results.write_json("imbalance_totals.json", totals)
        log.info(
            "%(excess_units)d units in excess, %(needed_units)d needed, ratio %(excess_to_needed_ratio).2f",
            totals.first().asDict(),
        )

    run_concurrently(
        data.spark,
        partial(results.write_csv, "inventory_analysis.csv", analysis),
        partial(
            results.write_csv,
            "excess_inventory.csv",
            analysis.filter("inventory_status = 'Excess'"),
        ),
        partial(
            results.write_csv,
            "needed_inventory.csv",
            analysis.filter("inventory_status = 'Needed'"),
        ),
        report_totals,
    )
    return analysis


def publish_progress(progress: DataFrame, results: ResultsFolder) -> None:
    """Write and log the best and average fitness for each generation of a genetic search."""
    progress = materialize(progress.repartition(1).sortWithinPartitions("generation"))
    results.write_csv("genetic_progress.csv", progress)
    for row in progress.select("generation", "best_fitness", "avg_fitness").collect():
        log.info("Generation %d: best fitness %.0f, average %.0f", *row)
