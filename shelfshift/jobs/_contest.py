"""Run planners on the same inventory gaps, compare their plans, and publish the results."""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from shelfshift.cluster import materialize, run_concurrently
from shelfshift.functions import columns, literal
from shelfshift.jobs._steps import publish_progress
from shelfshift.plans import impact, reports, review
from shelfshift.plans.genetic import genetic_plan
from shelfshift.plans.greedy import greedy_plan
from shelfshift.plans.optimal import optimal_plan
from shelfshift.plans.pricing import Routes
from shelfshift.settings import DayLimits, SearchSettings
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.results import ResultsFolder
from shelfshift.sources.tables import PRODUCTS, ROUTE_KEY

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Planner:
    """A planner's ID (also used as a tiebreaker), display name and output file names."""

    plan_id: int
    name: str
    plan_output: str
    impact_output: str


RULE_BASED = Planner(
    1, "Rule-Based", "rule_based_transfers.csv", "rule_based_impact.csv"
)
GENETIC = Planner(2, "Genetic Algorithm", "genetic_transfers.csv", "genetic_impact.csv")
OPTIMAL = Planner(3, "Optimal", "optimal_transfers.csv", "optimal_impact.csv")
DEFAULT_PLANNERS = (RULE_BASED, GENETIC)

# SQL expression that maps `plan_id` to the planner's name.
ALGORITHM_NAME_EXPR = f"map({', '.join(f'{planner.plan_id}L, {literal(planner.name)}' for planner in (*DEFAULT_PLANNERS, OPTIMAL))})[plan_id]"

_BEST_PLAN_FILE = "best_transfer_plan.csv"


class PlanComparison:
    """Compare plans built for the same inventory gaps against the same stock `positions`."""

    def __init__(
        self,
        data: DataFolder,
        results: ResultsFolder,
        positions: DataFrame,
        limits: DayLimits,
    ):
        self.data = data
        self.results = results
        self.positions = positions
        self.limits = limits
        self.plans: dict[Planner, DataFrame] = {}
        self._progress: DataFrame | None = None
        self._seconds: dict[str, float] = {}

    def plan(
        self,
        planners: Sequence[Planner],
        gaps: DataFrame,
        routes: Routes,
        search_settings: SearchSettings,
    ) -> None:
        """Run the planners concurrently."""
        tasks = (
            partial(self._run, planner, gaps, routes, search_settings)
            for planner in planners
        )
        self.plans = dict(zip(planners, run_concurrently(self.data.spark, *tasks)))

    def transfers(self, *planners: Planner) -> DataFrame:
        """Union the transfers of the given planners (all by default), tagged with their `plan_id`."""
        selected_planners = planners or self.plans
        tagged_plans = (
            self.plans[planner].selectExpr(f"{planner.plan_id}L AS plan_id", "*")
            for planner in selected_planners
        )
        return reduce(DataFrame.union, tagged_plans)

    def named_plan(self, planner: Planner) -> DataFrame:
        """Return a planner's transfers enriched with store and product names."""
        return review.with_names(
            self.plans[planner], self.data.stores, self.data.products
        )

    def publish_by_points(self) -> DataFrame:
        """Write each non-empty plan and its impact, the top-scoring plan and the summary. Return the scored impacts."""
        scores = review.score_plans(self._impacts(*self.plans))
        scores_by_plan_id = {row.plan_id: row for row in scores.collect()}
        summary = reports.format_result_summary(scores, ALGORITHM_NAME_EXPR)
        write_tasks = [
            partial(
                self.results.write_text,
                "result_summary.txt",
                summary,
                reports.LINE_ORDER,
            )
        ]
        if self._progress is not None:
            write_tasks.append(partial(publish_progress, self._progress, self.results))
        for planner in self.plans:
            row = scores_by_plan_id[planner.plan_id]
            if row.transfers or self.results.has(planner.plan_output):
                impact_df = scores.filter(f"plan_id = {planner.plan_id}")
                write_tasks.append(
                    partial(
                        self.results.write_csv,
                        planner.plan_output,
                        self.named_plan(planner),
                    )
                )
                write_tasks.append(
                    partial(self._write_impact, planner.impact_output, impact_df)
                )
            if row.best_by_points and (
                row.transfers or self.results.has(_BEST_PLAN_FILE)
            ):
                write_tasks.append(partial(self._write_best_plan, planner))
        run_concurrently(self.data.spark, *write_tasks)
        return scores

    def publish_cheapest(
        self, run_metrics: Mapping[str, int]
    ) -> tuple[DataFrame, Planner | None]:
        """Write the cheapest non-empty plan, its impact, the comparison and a summary with `run_metrics`.

        Return the comparison and the best planner. If all plans are empty, nothing is written.
        """
        comparison = self._comparison()
        best_planner = None
        for row in comparison.collect():
            if row.zero_cost_transfers:
                log.warning(
                    "%s: %d transfers cost 0; check the cost matrix",
                    row.algorithm,
                    row.zero_cost_transfers,
                )
            if row.is_best:
                best_planner = next(
                    planner for planner in self.plans if planner.name == row.algorithm
                )
        if not best_planner:
            log.warning("No planner found a transfer to make, so nothing is written")
            return comparison, None

        summary = comparison.filter("is_best").select(
            *columns(
                timestamp="current_timestamp()",
                best_algorithm="algorithm",
                total_transfers="transfers",
            ),
            "total_units",
            "total_cost",
            *columns(**{name: f"{value}L" for name, value in run_metrics.items()}),
        )
        run_concurrently(
            self.data.spark,
            partial(self._report_impact, best_planner),
            partial(self._write_best_plan, best_planner),
            partial(self._write_comparison, comparison),
            partial(self.results.write_json, "run_summary.json", summary),
        )
        return comparison, best_planner

    def publish_beside_others(self, planner: Planner) -> None:
        """Write one planner's plan (if non-empty), its impact, and the comparison of all plans."""
        run_concurrently(
            self.data.spark,
            partial(
                self.results.write_unless_empty,
                planner.plan_output,
                self.plans[planner],
            ),
            partial(self._write_impact, planner.impact_output, self._impacts(planner)),
            lambda: self._write_comparison(self._comparison().drop("is_best")),
        )

    def _run(
        self,
        planner: Planner,
        gaps: DataFrame,
        routes: Routes,
        search_settings: SearchSettings,
    ) -> DataFrame:
        start_time = time.monotonic()
        if planner == GENETIC:
            search_result = genetic_plan(gaps, routes, search_settings)
            plan, self._progress = (
                materialize(search_result.plan),
                search_result.progress,
            )
        else:
            plan = materialize(
                (optimal_plan if planner == OPTIMAL else greedy_plan)(gaps, routes)
            )
        self._seconds[planner.name] = time.monotonic() - start_time
        log.info("%s planning took %.1f s", planner.name, self._seconds[planner.name])
        return plan

    def _comparison(self) -> DataFrame:
        zero_cost_counts = review.count_invalid_transfers(self.transfers()).select(
            "plan_id", "zero_cost_transfers"
        )
        plan_totals = review.compare_plan_totals(self.transfers()).join(
            zero_cost_counts, "plan_id"
        )
        comparison = plan_totals.selectExpr(
            f"{ALGORITHM_NAME_EXPR} AS algorithm", "*", "is_cheapest AS is_best"
        )
        return materialize(comparison.drop("plan_id", "is_cheapest"))

    def _impacts(self, *planners: Planner) -> DataFrame:
        plan_ids = [planner.plan_id for planner in planners]
        products = self.data.read_given(PRODUCTS)
        return impact.compute_impacts(
            self.transfers(*planners), self.positions, products, self.limits, plan_ids
        )

    def _write_comparison(self, comparison: DataFrame) -> None:
        duration_entries = ", ".join(
            f"{literal(name)}, {seconds:.3f}D"
            for name, seconds in self._seconds.items()
        )
        output_df = comparison.select(
            "*", *columns(run_seconds=f"map({duration_entries})[algorithm]")
        )
        self.results.write_csv("algorithm_comparison.csv", output_df)

    def _report_impact(self, planner: Planner) -> None:
        impact_df = materialize(self._impacts(planner))
        self._write_impact("best_plan_impact.csv", impact_df)
        row = impact_df.first()
        for name, heading in impact.STAGE_HEADINGS.items():
            log.info(
                "%s plan, %s: %s before, %s after",
                planner.name,
                heading,
                row.before[name],
                row.after[name],
            )

    def _write_impact(self, filename: str, impact_df: DataFrame) -> None:
        self.results.write_csv(
            filename, impact.unpivot_stages(impact_df).drop("plan_id")
        )

    def _write_best_plan(self, planner: Planner) -> None:
        formatted_plan = review.format_plan_for_display(
            self.plans[planner], self.data.stores, self.data.products
        )
        self.results.write_csv(
            _BEST_PLAN_FILE,
            formatted_plan.orderBy(
                *review.cost_descending_order(*ROUTE_KEY, "product_id")
            ),
        )
