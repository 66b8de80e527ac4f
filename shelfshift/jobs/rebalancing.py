"""End-to-end rebalancing jobs that read sales and inventory and write a transfer plan."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfshift.cluster import materialize, run_concurrently
from shelfshift.forecasting import demand, seasonal
from shelfshift.functions import columns, literal, total
from shelfshift.jobs._contest import (
    ALGORITHM_NAME_EXPR,
    DEFAULT_PLANNERS,
    GENETIC,
    OPTIMAL,
    RULE_BASED,
    PlanComparison,
    Planner,
)
from shelfshift.jobs._steps import (
    load_inventory_gaps,
    load_stock_positions,
    publish_analysis,
    publish_progress,
    load_routes,
    stored_measures,
    with_routes,
)
from shelfshift.operators import imbalance, input_checks
from shelfshift.plans import impact
from shelfshift.plans.gaps import get_open_gaps
from shelfshift.plans.genetic import genetic_plan
from shelfshift.settings import (
    DayLimits,
    ForecastSettings,
    SearchSettings,
    SettingError,
)
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.results import ResultsFolder
from shelfshift.sources.tables import (
    COSTS,
    DISTANCES,
    INVENTORY,
    ITEM_KEY,
    PLANNING_INPUTS,
    PRODUCTS,
    SALES,
    STORES,
    TableSpec,
)
from shelfshift.sources.watched import ObservedTable

log = logging.getLogger(__name__)

_PLANNERS = {
    "both": DEFAULT_PLANNERS,
    "rule-based": (RULE_BASED,),
    "genetic": (GENETIC,),
}
_STRANDED_STORES_FILE = "stranded_stores.csv"

# Metrics logged for the input tables in addition to their row counts.
_INPUT_METRICS = {
    SALES: dict(
        first="min(sale_date)",
        last="max(sale_date)",
        units=total("quantity"),
        revenue=total("revenue"),
    ),
    INVENTORY: dict(units=total("current_stock")),
    COSTS: dict(
        nulls="count_if(cost_per_unit IS NULL)",
        holes="count_if(cost_per_unit IS NULL AND from_store_id != to_store_id)",
    ),
}


def rule_based_rebalancing(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
) -> DataFrame:
    """Fill the largest shortages first from the nearest excess stock; write the plan, its impact and a summary.

    Returns the plan with store and product names.
    """
    comparison, _ = _rebalance(
        spark, data_dir, results_dir, limits, SearchSettings(), [RULE_BASED]
    )
    return comparison.named_plan(RULE_BASED)


def genetic_rebalancing(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Search for a low-cost feasible plan with the genetic algorithm.

    Writes the plan, its impact, a summary and the search progress. Returns the plan with store and product names.
    """
    comparison, _ = _rebalance(spark, data_dir, results_dir, limits, search, [GENETIC])
    return comparison.named_plan(GENETIC)


def coverage_genetic_plan(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Run a genetic search that trades off transport cost against lost margin; write the plan and its totals.

    The penalty per unmet unit is the product's price minus its cost, or 0 if that margin is null or
    negative. If `search.unmet_penalty` is set, even to 0, it overrides the margin for every product.
    """
    data = DataFolder(spark, data_dir).require(
        SALES, INVENTORY, PRODUCTS, DISTANCES, COSTS
    )
    results = ResultsFolder(spark, results_dir)
    penalty_expr = (
        "greatest(price - cost, 0D)"
        if search.unmet_penalty is None
        else f"{search.unmet_penalty}D"
    )
    enriched_gaps = load_inventory_gaps(data, limits).join(
        data.products, "product_id", "left"
    )
    gaps, routes = with_routes(
        data,
        enriched_gaps.select(
            *ITEM_KEY, "is_source", "gap_units", *columns(unmet_penalty=penalty_expr)
        ),
    )
    search_result = genetic_plan(gaps, routes, search)
    penalties = gaps.select("product_id", "unmet_penalty").distinct()
    plan = materialize(
        search_result.plan.join(penalties, "product_id").select(
            *search_result.plan.columns, "unmet_penalty"
        )
    )
    run_concurrently(
        spark,
        partial(results.write_unless_empty, "coverage_transfers.csv", plan),
        partial(publish_progress, search_result.progress, results),
        partial(_report_coverage, gaps, plan, results),
    )
    return plan


def optimal_transfer_plan(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
) -> DataFrame:
    """Find the minimum-cost plan that maximizes shortage coverage; write the plan, its impact and its savings.

    The rule-based plan is the baseline for the comparison.
    """
    data = DataFolder(spark, data_dir).require(
        SALES, INVENTORY, PRODUCTS, DISTANCES, COSTS
    )
    positions, routes = with_routes(data, load_stock_positions(data, limits))
    comparison = PlanComparison(
        data, ResultsFolder(spark, results_dir), positions, limits
    )
    comparison.plan(
        [RULE_BASED, OPTIMAL], get_open_gaps(positions), routes, SearchSettings()
    )
    comparison.publish_beside_others(OPTIMAL)
    return comparison.plans[OPTIMAL]


def full_rebalancing(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
    search: SearchSettings = SearchSettings(),
    planners: str = "both",
) -> DataFrame:
    """Run the planners ('both', 'rule-based' or 'genetic') and write the plan with the highest points score.

    Returns each planner's totals and score.
    """
    if planners not in _PLANNERS:
        raise SettingError(f"planners must be one of: {', '.join(_PLANNERS)}.")
    _, scores = _rebalance(
        spark, data_dir, results_dir, limits, search, _PLANNERS[planners]
    )
    metric_exprs = [
        "transfers",
        "total_units",
        "total_cost",
        "balanced_gain",
        "points_score AS score",
    ]
    return scores.selectExpr(
        f"{ALGORITHM_NAME_EXPR} AS algorithm",
        *metric_exprs,
        "best_by_points AS is_best",
    )


def lowest_cost_rebalancing(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Check the inputs, run both planners, and write the cheaper plan with a comparison and a summary.

    Returns the comparison, with chain-wide excess and shortage totals added to each plan's row.
    """
    data, inputs = _load_observed_inputs(spark, data_dir)
    positions, routes = with_routes(data, load_stock_positions(data, limits))
    comparison = PlanComparison(
        data, ResultsFolder(spark, results_dir), positions, limits
    )
    totals = imbalance.summarize_imbalance(positions).select(
        "excess_items", "needed_items", "excess_units", "needed_units"
    )
    metrics, _ = run_concurrently(
        spark,
        lambda: totals.first().asDict(),
        partial(
            comparison.plan, DEFAULT_PLANNERS, get_open_gaps(positions), routes, search
        ),
    )
    comparison_df, best_planner = comparison.publish_cheapest(metrics)
    _log_input_metrics(inputs, best_planner is not None)
    return comparison_df.select(
        "*", *columns(**{name: f"{value}L" for name, value in metrics.items()})
    )


def forecast_rebalancing(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
    search: SearchSettings = SearchSettings(),
    model: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Run both planners on the gaps between forecast demand and stock, and write the cheaper plan.

    Falls back to days of cover if the forecast shows no excess or no shortage. Returns the gaps
    for each series with the selected plan's inbound and outbound units.
    """
    data, inputs = _load_observed_inputs(spark, data_dir)
    forecast = seasonal.forecast(data.sales, model.by_day(), history=False)
    forecast_gaps, (positions, routes) = run_concurrently(
        spark,
        partial(
            materialize,
            demand.add_inventory_gaps(demand.horizon_demand(forecast), data.inventory),
        ),
        partial(with_routes, data, load_stock_positions(data, limits)),
    )
    gap_counts = demand.gap_counts(forecast_gaps)
    demand_source, items = (
        ("forecast", forecast_gaps)
        if all(gap_counts.values())
        else ("analysis", positions)
    )
    comparison = PlanComparison(
        data, ResultsFolder(spark, results_dir), positions, limits
    )
    run_concurrently(
        spark,
        partial(
            comparison.plan, DEFAULT_PLANNERS, get_open_gaps(items), routes, search
        ),
        partial(_report_stranded_stores, data, items, comparison.results),
    )
    _, best_planner = comparison.publish_cheapest(
        {f"forecast_{name}": count for name, count in gap_counts.items()}
    )
    _log_input_metrics(inputs, best_planner is not None)
    selected_transfers = (
        comparison.transfers(best_planner) if best_planner else comparison.transfers()
    )
    return forecast_gaps.join(
        impact.aggregate_movements(selected_transfers), ITEM_KEY, "left"
    ).select(
        *forecast_gaps.columns,
        *columns(
            demand_source=literal(demand_source),
            best_algorithm=(
                literal(best_planner.name) if best_planner else "CAST(NULL AS STRING)"
            ),
            units_in="coalesce(units_in, 0)",
            units_out="coalesce(units_out, 0)",
        ),
    )


def _rebalance(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None,
    limits: DayLimits,
    search: SearchSettings,
    planners: Sequence[Planner],
) -> tuple[PlanComparison, DataFrame]:
    """Compute the inventory analysis once, then write it while the planners run concurrently."""
    data = DataFolder(spark, data_dir).require(*PLANNING_INPUTS)
    results = ResultsFolder(spark, results_dir)
    item_metrics, routes = run_concurrently(
        spark, partial(stored_measures, data, limits), load_routes(data).loaded
    )
    comparison = PlanComparison(data, results, item_metrics, limits)

    def plan_and_publish() -> DataFrame:
        comparison.plan(planners, get_open_gaps(item_metrics), routes, search)
        return comparison.publish_by_points()

    scores, _ = run_concurrently(
        spark, plan_and_publish, partial(publish_analysis, data, item_metrics, results)
    )
    return comparison, scores


def _load_observed_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFolder, dict[TableSpec, ObservedTable]]:
    """Return the data folder and its observed input tables, which collect metrics during the job's own scans."""
    data = DataFolder(spark, data_dir)
    for table in PLANNING_INPUTS:
        log.info("Input %s: %s", table.name, data.locate(table) or "missing")
    data.require(*PLANNING_INPUTS)
    return data, {
        table: data.watch(table, rows="count(*)", **_INPUT_METRICS.get(table, {}))
        for table in PLANNING_INPUTS
    }


def _log_input_metrics(
    inputs: Mapping[TableSpec, ObservedTable], is_published: bool
) -> None:
    """Log the observed input metrics. The stores and products tables are only scanned when a plan is published."""
    metrics = {
        table: observed.figures(is_published or table not in (STORES, PRODUCTS))
        for table, observed in inputs.items()
    }
    for table, table_metrics in metrics.items():
        log.info("Input %s has %d rows", table.name, table_metrics["rows"])
    log.info(
        "Sales run from %(first)s to %(last)s, with %(units)d units and revenue %(revenue).2f",
        metrics[SALES],
    )
    log.info("The inventory holds %(units)d units", metrics[INVENTORY])
    level = logging.WARNING if metrics[COSTS]["holes"] else logging.INFO
    log.log(
        level,
        "The cost matrix has %(nulls)d null cells, %(holes)d of them off the diagonal",
        metrics[COSTS],
    )


def _report_stranded_stores(
    data: DataFolder, items: DataFrame, results: ResultsFolder
) -> None:
    gaps = items.filter("excess_units > 0 OR needed_units > 0").select(
        "store_id", "excess_units", "needed_units"
    )
    gaps_with_status = gaps.selectExpr(
        "*", "IF(excess_units > 0, 'Excess', 'Needed') AS inventory_status"
    )
    stores_missing_costs = materialize(
        input_checks.find_stores_missing_costs(gaps_with_status, data.costs)
    )
    results.write_unless_empty(
        _STRANDED_STORES_FILE, stores_missing_costs.orderBy("store_id", "side")
    )
    if store_count := stores_missing_costs.select("store_id").distinct().count():
        log.warning(
            "%d stores with gaps are missing from the cost matrix; %s lists them",
            store_count,
            _STRANDED_STORES_FILE,
        )


def _report_coverage(gaps: DataFrame, plan: DataFrame, results: ResultsFolder) -> None:
    shortages = gaps.filter("NOT is_source").selectExpr(
        "gap_units AS needed", "0L AS units", "0D AS cost", "unmet_penalty"
    )
    agg_exprs = dict(
        needed_units=total("needed"),
        delivered_units=total("units"),
        unmet_units=total("needed - units"),
        transport_cost=total("cost"),
        total_penalty=total("(needed - units) * unmet_penalty"),
    )
    shortages_and_transfers = shortages.union(
        plan.selectExpr("0L", "units", "transport_cost", "unmet_penalty")
    )
    summary = materialize(shortages_and_transfers.agg(*columns(**agg_exprs)))
    results.write_json("coverage_summary.json", summary)
    log.info(
        "%d units needed, %d delivered, %d unmet; transport costs %.2f, unmet need %.2f",
        *summary.first(),
    )
