"""Jobs that evaluate draft transfer plans, select the best one and report the results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.cluster import materialize, run_concurrently
from shelfshift.functions import columns
from shelfshift.jobs._steps import load_stock_positions, load_routes
from shelfshift.operators import imbalance
from shelfshift.plans import impact, pricing, reports, review
from shelfshift.settings import DayLimits
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.results import ResultsFolder
from shelfshift.sources.tables import ITEM_KEY, PRODUCTS

_BEST_PLAN_FILE = "best_transfer_plan.csv"
_RECOMMENDED_PLAN_FILE = "recommended_plan.csv"


def plan_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each draft transfer using the route tables instead of the planner's estimate."""
    data = DataFolder(spark, data_dir)
    return pricing.price_transfers(data.drafts, load_routes(data))


def plan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plan's zero-cost, unpriced and invalid transfers, and the units it would lose or create."""
    data = DataFolder(spark, data_dir)
    return review.audit_transfers(data.drafts, data.inventory)


def zero_cost_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return draft transfers with zero transport cost, joined to the carrier's rate for their route."""
    data = DataFolder(spark, data_dir)
    zero_cost_drafts = data.drafts.filter("transport_cost = 0").drop(
        "distance_km", "transport_cost"
    )
    return (
        load_routes(data)
        .attach(zero_cost_drafts)
        .select(*zero_cost_drafts.columns, "distance_km", "cost_per_unit")
    )


def post_transfer_inventory(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Compute post-transfer stock, days of cover and status for the items affected by each plan."""
    data = DataFolder(spark, data_dir)
    movements = impact.aggregate_movements(data.drafts).select(
        "plan_id", *ITEM_KEY, "units_in", "units_out"
    )
    return impact.apply_movements(
        movements, load_stock_positions(data, limits), limits
    ).drop("days_before")


def plan_impact(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
) -> DataFrame:
    """Compute overall inventory metrics before and after each plan, and write one impact report per plan."""
    metrics = materialize(_impacts(DataFolder(spark, data_dir), limits))
    report = (
        impact.build_report_sections(metrics)
        .sortWithinPartitions("plan_id", "line_no")
        .drop("line_no")
    )
    ResultsFolder(spark, results_dir).write_csv(
        "plan_impact.csv", report, per=["plan_id"]
    )
    return impact.unpivot_stages(metrics).select(
        "plan_id", "stage", *impact.STAGE_HEADINGS
    )


def plan_impact_report(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Return each plan's impact report lines, grouped into before, after, improvement and totals sections."""
    return impact.build_report_sections(_impacts(DataFolder(spark, data_dir), limits))


def plan_improvements(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Compute each plan's improvement in imbalanced item count, excess value and inventory turnover."""
    return impact.compute_improvements(_impacts(DataFolder(spark, data_dir), limits))


def plan_scores(
    spark: SparkSession, data_dir: str, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Compute each plan's points score and composite score, and flag the best plan under each."""
    data = DataFolder(spark, data_dir)
    return review.score_plans(
        impact.compute_outcomes(data.drafts, load_stock_positions(data, limits), limits)
    )


def plan_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the plans by size, cost and coverage, and flag the cheapest."""
    return review.compare_plan_totals(DataFolder(spark, data_dir).drafts)


def plan_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each plan's transfers: sources, destinations, sizes, exact cost quartiles and mean distance."""
    return review.compute_plan_statistics(DataFolder(spark, data_dir).drafts)


def top_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's ten largest and five most expensive transfers."""
    return review.rank_top_transfers(DataFolder(spark, data_dir).drafts)


def best_transfer_plan(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
) -> DataFrame:
    """Write the plan with the highest points score, with store and product names, sorted by descending cost."""
    data = DataFolder(spark, data_dir)
    results = ResultsFolder(spark, results_dir)
    best_row = plan_scores(spark, data_dir, limits).filter("best_by_points").first()
    plan = review.format_plan_for_display(
        _draft(data, best_row.plan_id if best_row else None), data.stores, data.products
    )
    if best_row or results.has(_BEST_PLAN_FILE):
        results.write_csv(
            _BEST_PLAN_FILE, plan.orderBy(*review.cost_descending_order("transfer_id"))
        )
    return plan


def transfer_priority_list(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Write each plan as a numbered work list for the stores, sorted by descending transfer cost."""
    data = DataFolder(spark, data_dir)
    work_lists = materialize(
        review.build_work_lists(data.drafts, data.stores, data.products)
    )
    sorted_work_lists = _with_headings(
        work_lists.orderBy("plan_id", "priority"), "plan_id"
    )
    ResultsFolder(spark, results_dir).write_csv(
        "work_lists.csv", sorted_work_lists, per=["plan_id"]
    )
    return work_lists


def result_summary_report(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
) -> DataFrame:
    """Write a text report that compares the plans and recommends one, and return its per-plan lines."""
    scores = plan_scores(spark, data_dir, limits)
    ResultsFolder(spark, results_dir).write_text(
        "result_summary.txt", reports.format_result_summary(scores), reports.LINE_ORDER
    )
    return reports.format_plan_lines(scores)


def executive_summary(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    limits: DayLimits = DayLimits(),
) -> DataFrame:
    """Write an executive summary of inventory health and the best plan by composite score, plus its work list."""
    data = DataFolder(spark, data_dir)
    results = ResultsFolder(spark, results_dir)
    positions = materialize(load_stock_positions(data, limits))
    best_plan = review.score_plans(
        impact.compute_outcomes(data.drafts, positions, limits)
    ).filter("best_by_composite")
    severity = imbalance.assess_severity(positions)
    summary = materialize(
        severity.withColumn("best", best_plan.select(F.struct("*")).scalar()).select(
            data.stores.selectExpr("count(*)").scalar().alias("total_stores"),
            data.products.selectExpr("count(*)").scalar().alias("total_products"),
            *severity.columns,
            *columns(
                recommended_plan_id="best.plan_id",
                recommended_transfers="best.transfers",
                estimated_cost="best.total_cost",
                inventory_improvement="best.balanced_gain",
            ),
        )
    )
    run_concurrently(
        spark,
        partial(
            results.write_text,
            "executive_summary.txt",
            reports.format_executive_summary(summary),
            ["line_no"],
        ),
        partial(
            _publish_recommendation, data, results, summary.first().recommended_plan_id
        ),
    )
    return summary


def _impacts(data: DataFolder, limits: DayLimits) -> DataFrame:
    return impact.compute_impacts(
        data.drafts,
        materialize(load_stock_positions(data, limits)),
        data.read_given(PRODUCTS),
        limits,
    )


def _with_headings(work_list: DataFrame, *kept: str) -> DataFrame:
    return work_list.select(
        *kept,
        *columns(
            **{heading: name for name, heading in review.WORK_LIST_HEADINGS.items()}
        ),
    )


def _draft(data: DataFolder, plan_id: int | None) -> DataFrame:
    """Return the draft transfers for `plan_id`, or an empty DataFrame if it is None."""
    return data.drafts.filter(F.col("plan_id") == plan_id)


def _publish_recommendation(
    data: DataFolder, results: ResultsFolder, plan_id: int | None
) -> None:
    if plan_id is None and not results.has(_RECOMMENDED_PLAN_FILE):
        return
    work_list = materialize(
        review.build_work_lists(_draft(data, plan_id), data.stores, data.products)
    )
    run_concurrently(
        data.spark,
        partial(
            results.write_csv,
            _RECOMMENDED_PLAN_FILE,
            _with_headings(work_list.orderBy("priority")),
        ),
        partial(
            results.write_text,
            "transfer_summary.txt",
            reports.format_transfer_summary(work_list),
            reports.LINE_ORDER,
        ),
    )
