"""Stress test job that simulates rebalancing with real demand and deliberately imbalanced synthetic stock."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.cluster import materialize, run_concurrently, get_num_partitions
from shelfshift.functions import columns, cover, total
from shelfshift.jobs._steps import with_routes
from shelfshift.operators import imbalance
from shelfshift.operators.sales import aggregate_item_sales
from shelfshift.operators.scenarios import generate_stressed_stock
from shelfshift.operators.stock import classify_stock
from shelfshift.plans.gaps import get_open_gaps
from shelfshift.plans.greedy import greedy_plan
from shelfshift.plans.impact import aggregate_movements
from shelfshift.plans.pricing import Routes
from shelfshift.settings import DayLimits, StressSettings
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.results import ResultsFolder
from shelfshift.sources.tables import COSTS, DISTANCES, ITEM_KEY, SALES

log = logging.getLogger(__name__)


def rebalancing_stress_test(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
    stress: StressSettings = StressSettings(),
) -> DataFrame:
    """Simulate mild and severe stock imbalances, and measure how much of the shortage transfers can cover.

    Publishes each scenario's inventory and rule-based transfer plan, plus a summary. Returns each scenario's
    items with their gaps and planned inbound and outbound units.
    """
    data = DataFolder(spark, data_dir).require(SALES, DISTANCES, COSTS)
    results = ResultsFolder(spark, results_dir)
    today, num_sales = data.sales.selectExpr("max(sale_date)", "count(*)").first()
    stressed_stock = generate_stressed_stock(
        aggregate_item_sales(data.sales),
        stress.scenarios,
        stress.seed,
        get_num_partitions(spark, num_sales),
    )
    items, routes = with_routes(
        data, classify_stock(stressed_stock, limits).drop("days_of_inventory")
    )
    tasks = (
        partial(_run_scenario, name, items, routes, today, results)
        for name in stress.scenarios
    )
    item_movements = materialize(
        reduce(DataFrame.union, run_concurrently(spark, *tasks))
    )

    transfer_aggs = dict(
        delivered_units=total("units_in"), transport_cost=total("cost")
    )
    agg_exprs = columns(**cover.status_counts(), **cover.gap_totals(), **transfer_aggs)
    summary = materialize(item_movements.groupBy("scenario").agg(*agg_exprs))
    results.write_csv("stress_summary.csv", summary)
    for row in summary.collect():
        log.info("Stress test: %s", row.asDict())
    return item_movements.drop("inventory_status", "cost")


def _run_scenario(
    name: str,
    items: DataFrame,
    routes: Routes,
    today: date | None,
    results: ResultsFolder,
) -> DataFrame:
    items = items.filter(items.scenario == name)
    stock = items.select(
        *ITEM_KEY, "current_stock", F.lit(today).cast("date").alias("last_updated")
    )
    plan, readiness, _ = run_concurrently(
        items.sparkSession,
        partial(materialize, greedy_plan(get_open_gaps(items), routes)),
        imbalance.assess_transfer_readiness(
            imbalance.summarize_by_product(items)
        ).first,
        partial(results.write_csv, f"{name}_inventory.csv", stock),
    )
    if readiness.too_few:
        log.warning(
            "Scenario %s has only %d transferable products",
            name,
            readiness.transferable_products,
        )
    results.write_unless_empty(f"{name}_transfers.csv", plan)
    # Balanced items never appear in a plan, so exclude them from the join to avoid shuffling them.
    is_balanced = items.inventory_status == "Balanced"
    unbalanced = items.filter(~is_balanced).join(
        aggregate_movements(plan.selectExpr("*", "0L AS plan_id")), ITEM_KEY, "left"
    )
    item_movements = unbalanced.unionByName(
        items.filter(is_balanced), allowMissingColumns=True
    )
    return item_movements.select(
        *items.columns, "units_in", "units_out", "cost"
    ).fillna(0, ["units_in", "units_out"])
