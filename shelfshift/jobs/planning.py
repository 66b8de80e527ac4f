"""Jobs for the rule-based (greedy) plan: candidate routes, variants, impact and inventory booking."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfshift.cluster import materialize, run_concurrently
from shelfshift.functions import columns, total
from shelfshift.jobs._steps import (
    load_inventory_gaps,
    load_stock_positions,
    load_routes,
    with_routes,
)
from shelfshift.operators import network
from shelfshift.operators.nearby import find_routes_within_radius
from shelfshift.plans import greedy, impact
from shelfshift.plans.booking import StockLedger
from shelfshift.plans.gaps import get_open_gaps
from shelfshift.plans.pricing import Routes
from shelfshift.plans.replay import replay_sales
from shelfshift.settings import DayLimits
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.results import ResultsFolder
from shelfshift.sources.tables import (
    COSTS,
    DISTANCES,
    INVENTORY,
    PRODUCTS,
    ROUTE_KEY,
    SALES,
)

log = logging.getLogger(__name__)


def candidate_routes(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Return all priced candidate routes for each shortage, ranked in the order the rule-based planner tries them."""
    data = DataFolder(spark, data_dir)
    return greedy.ranked_candidates(
        materialize(load_inventory_gaps(data, limits)), load_routes(data)
    )


def greedy_plan_within_range(
    spark: SparkSession,
    data_dir: str,
    limits: DayLimits = DayLimits(),
    max_distance_km: float = 500.0,
) -> DataFrame:
    """Build the rule-based plan using only routes with a known distance of at most `max_distance_km`."""
    data = DataFolder(spark, data_dir)
    return greedy.greedy_plan(
        *with_routes(data, load_inventory_gaps(data, limits)), max_distance_km
    )


def greedy_plan_from_coordinates(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Build the rule-based plan from store coordinates, for chains without route tables."""
    data = DataFolder(spark, data_dir)
    return greedy.greedy_plan_by_coordinates(
        load_inventory_gaps(data, limits), data.stores
    )


def greedy_plan_within_radius(
    spark: SparkSession,
    data_dir: str,
    limits: DayLimits = DayLimits(),
    max_distance_km: float = 100.0,
) -> DataFrame:
    """Build the rule-based plan from coordinates, using only store pairs at most `max_distance_km` apart.

    Distances are rounded to the millimetre so floating-point error cannot break ties between equidistant sources.
    """
    data = DataFolder(spark, data_dir)
    gaps, nearby_routes = run_concurrently(
        spark,
        partial(materialize, load_inventory_gaps(data, limits)),
        lambda: materialize(find_routes_within_radius(data.stores, max_distance_km)),
    )
    distances = nearby_routes.selectExpr(
        *ROUTE_KEY, "round(distance_km, 6) AS distance_km"
    )
    return greedy.greedy_plan(
        gaps, Routes(distances, nearby_routes.drop("distance_km"))
    )


def greedy_plan_in_rounds(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits(), width: int = 64
) -> DataFrame:
    """Build the rule-based plan iteratively, so no single task holds all routes for a product.

    Each round matches `width` shortages per product against their `width` nearest sources. The other planning
    jobs switch to this strategy automatically for products with more than a million routes.
    """
    data = DataFolder(spark, data_dir)
    return greedy.greedy_plan_in_rounds(
        materialize(load_inventory_gaps(data, limits)), load_routes(data), width
    )


def unmet_needs(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Return the shortages left by the rule-based plan, with reasons, so the stock can be purchased instead."""
    data = DataFolder(spark, data_dir)
    return greedy.unmet(*with_routes(data, load_inventory_gaps(data, limits)))


def rule_based_impact(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Compute overall inventory metrics before and after the rule-based plan."""
    data = DataFolder(spark, data_dir)
    positions, routes = with_routes(data, load_stock_positions(data, limits))
    plan = greedy.greedy_plan(get_open_gaps(positions), routes).selectExpr(
        "1L AS plan_id", "*"
    )
    metrics = impact.compute_impacts(
        plan, positions, data.read_given(PRODUCTS), limits, plan_ids=[1]
    )
    return impact.unpivot_stages(metrics).drop("plan_id")


def rule_based_network(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Compute each store's flows, degrees and centrality in the rule-based plan's network."""
    data = DataFolder(spark, data_dir)
    plan = _build_greedy_plan(data, limits).selectExpr("1L AS plan_id", "*")
    edges = materialize(network.aggregate_flows(plan).drop("number_of_products"))
    return network.with_store_name(
        network.compute_node_roles(edges), data.stores
    ).selectExpr(
        "store_id",
        "store_name",
        "total_units_in",
        "total_units_out",
        "flow_class",
        "in_degree",
        "out_degree",
        "centrality",
        "hub_rank IS NOT NULL AS is_hub",
    )


def weekly_rebalancing_replay(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
) -> DataFrame:
    """Replay sales history against current stock, rebalancing after each week, to measure the lost sales prevented.

    Writes the weekly transfers and chain-wide totals, and returns the totals per inventory row.
    """
    data = DataFolder(spark, data_dir).require(SALES, INVENTORY, DISTANCES, COSTS)
    results = ResultsFolder(spark, results_dir)
    replay_result = replay_sales(data.sales, data.inventory, load_routes(data), limits)
    items, _ = run_concurrently(
        spark,
        partial(materialize, replay_result.items),
        partial(results.write_csv, "weekly_transfers.csv", replay_result.transfers),
    )
    metric_cols = (
        "demand_units",
        "lost_units",
        "lost_without_transfers",
        "transport_cost",
    )
    summary = materialize(
        items.agg(*columns(**{name: total(name) for name in metric_cols}))
    )
    results.write_json("replay_summary.json", summary)
    log.info(
        "Of %d units in demand, %d are lost with transfers and %d without; transport costs %.2f",
        *summary.first()
    )
    return items


def book_plan_into_inventory(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
) -> DataFrame:
    """Idempotently apply the rule-based plan to a persisted copy of the inventory.

    A rerun on the same inventory reuses the stored plan, even if sales, routes or limits have changed.
    """
    data = DataFolder(spark, data_dir)
    ledger = StockLedger(
        ResultsFolder(spark, results_dir).path_of("stock_book"), data.inventory
    )
    if not ledger.has_plan():
        ledger.store(_build_greedy_plan(data, limits))
    if not ledger.book():
        log.info("A plan for this stock was booked before; the inventory is unchanged")
    return ledger.inventory()


def _build_greedy_plan(data: DataFolder, limits: DayLimits) -> DataFrame:
    return greedy.greedy_plan(*with_routes(data, load_inventory_gaps(data, limits)))
