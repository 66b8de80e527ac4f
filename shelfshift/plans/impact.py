"""Compute the impact of transfer plans on inventory.

Baseline metrics are aggregated once over the full inventory. Each plan's metrics are the baseline plus
the deltas of the affected items, so the work scales with the number of transfers, not plans times items.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfshift.functions import columns, cover, literal, ratio_or_zero, struct, total
from shelfshift.settings import DayLimits
from shelfshift.sources.tables import ITEM_KEY

DAYS_PER_YEAR = 365

# Metrics computed for each stage (before and after), mapped to their report headings.
STAGE_HEADINGS = dict(
    excess_items="Excess Items",
    needed_items="Needed Items",
    balanced_items="Balanced Items",
    avg_days="Avg Days of Inventory",
    std_days="Inventory Imbalance (StdDev)",
    turnover="Product Turnover",
    inventory_value="Total Inventory Value",
    excess_value="Excess Inventory Value",
)

_PLAN_TOTALS = dict(
    transfers=total("transfers"),
    total_units=total("units_out"),
    total_cost=total("cost"),
)
_GAINS = {
    "Reduction in Excess Items": "before.excess_items - after.excess_items",
    "Reduction in Needed Items": "before.needed_items - after.needed_items",
    "Increase in Balanced Items": "after.balanced_items - before.balanced_items",
    "Reduction in Excess Value": "before.excess_value - after.excess_value",
}
_PERCENT_GAINS = {
    "Product Turnover Improvement": ratio_or_zero(
        "100 * (after.turnover - before.turnover)", "before.turnover"
    ),
    "Inventory Balance Improvement": ratio_or_zero(
        "100 * (before.std_days - after.std_days)", "before.std_days"
    ),
}


def aggregate_movements(
    transfers: DataFrame, plan_ids: Sequence[int] = ()
) -> DataFrame:
    """Sum `units_in`, `units_out`, outbound `transfers` and their `cost` per plan and item.

    Each id in `plan_ids` also gets a placeholder row with a null item key, so empty plans are still reported.
    """
    movements = transfers.selectExpr(
        "plan_id",
        "product_id",
        """stack(2, from_store_id, 0L, units, 1L, transport_cost, to_store_id, units, 0L, 0L, 0D)
            AS (store_id, units_in, units_out, transfers, cost)""",
    )
    if plan_ids:
        plan_ids_expr = f"explode(array({', '.join(f'{plan_id}L' for plan_id in plan_ids)})) AS plan_id"
        movements = movements.unionByName(
            transfers.sparkSession.sql(f"SELECT {plan_ids_expr}"),
            allowMissingColumns=True,
        )
    agg_exprs = {
        name: f"sum({name})" for name in ("units_in", "units_out", "transfers", "cost")
    }
    return movements.groupBy("plan_id", *ITEM_KEY).agg(*columns(**agg_exprs))


def apply_movements(
    movements: DataFrame,
    positions: DataFrame,
    limits: DayLimits = DayLimits(),
    how: str = "inner",
) -> DataFrame:
    """Add each item's stock, days of inventory and status before and after applying `movements`.

    Movements with no matching inventory row are dropped, or kept with nulls if `how="left"`.
    """
    stock_after_expr = "(current_stock + units_in - units_out)"
    return movements.join(positions, ITEM_KEY, how).select(
        *movements.columns,
        *columns(
            stock_before="current_stock",
            stock_after=stock_after_expr,
            days_before="days_of_inventory",
            days_after=f"{stock_after_expr} / avg_daily_sales",
            status_before="inventory_status",
            status_after=f"IF(inventory_status IS NULL, NULL, {cover.status(limits, stock=stock_after_expr)})",
        ),
    )


def compute_outcomes(
    transfers: DataFrame, positions: DataFrame, limits: DayLimits = DayLimits()
) -> DataFrame:
    """Return `transfers`, `total_units`, `total_cost` and the net change in Balanced items (`balanced_gain`) per plan."""
    gain_expr = (
        "count_if(status_after = 'Balanced') - count_if(status_before = 'Balanced')"
    )
    affected_items = apply_movements(
        aggregate_movements(transfers), positions, limits, "left"
    )
    return affected_items.groupBy("plan_id").agg(
        *columns(**_PLAN_TOTALS, balanced_gain=gain_expr)
    )


def compute_impacts(
    transfers: DataFrame,
    positions: DataFrame,
    products: DataFrame,
    limits: DayLimits = DayLimits(),
    plan_ids: Sequence[int] = (),
) -> DataFrame:
    """Return the `compute_outcomes` columns plus `before` and `after` structs of the `STAGE_HEADINGS` metrics.

    Stock is valued at the product's `cost`, or at zero if the cost is unknown. If `products` has no `cost`
    column, the unit cost defaults to 1.
    """

    def with_unit_cost(df: DataFrame) -> DataFrame:
        if "cost" not in products.columns:
            return df.selectExpr("*", "1D AS unit_cost")
        return df.join(
            products.selectExpr("product_id", "cost AS unit_cost"), "product_id", "left"
        )

    baseline_exprs = _stage_sum_exprs(
        "current_stock", "days_of_inventory", "inventory_status"
    )
    baseline_exprs.update(
        items="count(*)", spread="var_pop(days_of_inventory) * count(*)"
    )
    baseline = with_unit_cost(positions).agg(*columns(base=struct(**baseline_exprs)))

    before, after = (
        _stage_sum_exprs(f"stock_{stage}", f"days_{stage}", f"status_{stage}")
        for stage in ("before", "after")
    )
    delta_exprs = {name: f"{after[name]} - {before[name]}" for name in before}
    delta_exprs.update(
        squares=total("(days_after - days_before) * (days_after + days_before)")
    )

    old_sums = {name: f"base.{name}" for name in baseline_exprs}
    new_sums = {name: f"(base.{name} + change.{name})" for name in before}
    # Update the sum of squared deviations incrementally from the deltas of the sum and the sum of squares.
    mean_correction = (
        "try_divide(change.days * (2 * base.days + change.days), base.items)"
    )
    new_sums.update(
        items="base.items",
        spread=f"greatest(base.spread + (change.squares - {mean_correction}), 0)",
    )
    return (
        with_unit_cost(
            apply_movements(
                aggregate_movements(transfers, plan_ids), positions, limits, "left"
            )
        )
        .groupBy("plan_id")
        .agg(*columns(**_PLAN_TOTALS, change=struct(**delta_exprs)))
        .withColumn("base", baseline.scalar())
        .select(
            "plan_id",
            *_PLAN_TOTALS,
            *columns(
                balanced_gain="change.balanced_items",
                before=_stage_struct_expr(old_sums),
                after=_stage_struct_expr(new_sums),
            ),
        )
    )


def unpivot_stages(impact: DataFrame) -> DataFrame:
    """Unpivot `compute_impacts` output to one row per plan and `stage` ('before', 'after'). Plan totals are 0 for 'before'."""
    total_exprs = {name: f"IF(stage = 'after', {name}, 0)" for name in _PLAN_TOTALS}
    stages = impact.selectExpr(
        "*", "stack(2, 'before', before, 'after', after) AS (stage, figures)"
    )
    return stages.select("plan_id", "stage", "figures.*", *columns(**total_exprs))


def compute_improvements(impact: DataFrame) -> DataFrame:
    """Return each plan's gains as (`metric`, `amount`) rows, omitting unchanged count and value metrics."""
    gains = {**_GAINS, **_PERCENT_GAINS}
    stack_args = ", ".join(
        f"{literal(metric)}, double({amount})" for metric, amount in gains.items()
    )
    percent_metrics = ", ".join(map(literal, _PERCENT_GAINS))
    unpivoted = impact.selectExpr(
        "plan_id", f"stack({len(gains)}, {stack_args}) AS (metric, amount)"
    )
    return unpivoted.filter(f"metric IN ({percent_metrics}) OR abs(amount) >= 0.005D")


def build_report_sections(impact: DataFrame) -> DataFrame:
    """Return each plan's impact as numbered report lines with `section`, `metric` and `value`."""
    sections = {
        "Before Transfer": {
            heading: f"before.{name}" for name, heading in STAGE_HEADINGS.items()
        },
        "After Transfer": {
            heading: f"after.{name}" for name, heading in STAGE_HEADINGS.items()
        },
        "Improvement": {
            **_GAINS,
            **{f"{metric} (%)": amount for metric, amount in _PERCENT_GAINS.items()},
        },
        "Transfer Plan": {
            "Total Transfers": "transfers",
            "Total Units Transferred": "total_units",
            "Total Transport Cost": "total_cost",
            "Avg Cost Per Unit": ratio_or_zero("total_cost", "total_units"),
        },
    }
    line_structs = ", ".join(
        struct(
            section=literal(section), metric=literal(metric), value=f"double({value})"
        )
        for section, metrics in sections.items()
        for metric, value in metrics.items()
    )
    exploded = impact.selectExpr(
        "plan_id", f"posexplode(array({line_structs})) AS (place, line)"
    )
    return exploded.selectExpr("plan_id", "place + 1L AS line_no", "line.*")


def _stage_sum_exprs(stock_col: str, days_col: str, status_col: str) -> dict[str, str]:
    """Build aggregate expressions for the stage metrics that are additive across items."""
    return dict(
        **cover.status_counts(status_col),
        days=total(days_col),
        inventory_value=total(f"{stock_col} * unit_cost"),
        excess_value=total(f"IF({status_col} = 'Excess', {stock_col} * unit_cost, 0)"),
    )


def _stage_struct_expr(sums: dict[str, str]) -> str:
    mean_expr = f"try_divide({sums['days']}, {sums['items']})"
    derived_exprs = dict(
        avg_days=mean_expr,
        std_days=f"IF({sums['items']} > 1, sqrt({sums['spread']} / ({sums['items']} - 1)), NULL)",
        turnover=ratio_or_zero(str(DAYS_PER_YEAR), mean_expr),
    )
    return struct(**{name: {**sums, **derived_exprs}[name] for name in STAGE_HEADINGS})
