"""Summarise, audit, score and format candidate plans. Transfers are evaluated as is, including invalid ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import materialize
from shelfshift.functions import columns, ratio_or_zero, total
from shelfshift.operators.ranking import (
    exact_quantiles,
    with_row_number,
    top_n_per_group,
)
from shelfshift.plans.impact import aggregate_movements
from shelfshift.sources.tables import ITEM_KEY, ROUTE_KEY

# The points score rewards a low cost per unit, items brought into balance, and large transfers.
_POINTS_SCORE_EXPR = """IF(transfers = 0, 0D,
    10 + IF(total_units > 0, greatest(0, 100 - total_cost / total_units / 10000), 0)
    + 2 * balanced_gain + least(total_units / transfers / 10, 20))"""

# The composite score rewards a low total cost, items brought into balance, and few transfers.
_COMPOSITE_SCORE_EXPR = "try_divide(1, 1 + total_cost / 1000) + balanced_gain / 100 + 1 / (1 + transfers / 10)"

# Work list columns, mapped to the headings shown to store staff.
WORK_LIST_HEADINGS = dict(
    priority="Priority",
    from_store="From Store",
    to_store="To Store",
    product_name="Product Name",
    units="Units to Transfer",
    transport_cost="Transport Cost ($)",
    distance_km="Distance (km)",
)


def score_plans(outcomes: DataFrame) -> DataFrame:
    """Add the points and composite scores and flag the best plan for each, breaking ties by lowest plan id."""
    return _with_winner_flags(
        outcomes.select(
            "*",
            *columns(
                points_score=_POINTS_SCORE_EXPR, composite_score=_COMPOSITE_SCORE_EXPR
            ),
        ),
        best_by_points="-points_score",
        best_by_composite="composite_score IS NULL, -composite_score",
    )


def compare_plan_totals(transfers: DataFrame) -> DataFrame:
    """Compute totals and distinct product and store counts per plan. Flag the cheapest, breaking ties by lowest plan id."""
    plan_totals = (
        aggregate_movements(transfers)
        .groupBy("plan_id")
        .agg(
            *columns(
                transfers="sum(transfers)",
                total_units="sum(units_out)",
                total_cost=total("cost"),
                avg_cost_per_unit=ratio_or_zero(total("cost"), "sum(units_out)"),
                products_involved="count(DISTINCT product_id)",
                stores_involved="count(DISTINCT store_id)",
            )
        )
    )
    return _with_winner_flags(plan_totals, is_cheapest="total_cost")


def compute_plan_statistics(transfers: DataFrame) -> DataFrame:
    """Compute each plan's distinct product and store counts, and summary statistics for units, cost and distance."""
    quartiles = dict(cost_q1=0.25, cost_median=0.5, cost_q3=0.75)
    agg_exprs = dict(
        unique_products="count(DISTINCT product_id)",
        source_stores="count(DISTINCT from_store_id)",
        destination_stores="count(DISTINCT to_store_id)",
        **{f"{stat}_units": f"{stat}(units)" for stat in ("min", "max", "avg")},
        **{f"{stat}_cost": f"{stat}(transport_cost)" for stat in ("min", "max", "avg")},
    )
    return (
        transfers.groupBy("plan_id")
        .agg(*columns(**agg_exprs, avg_distance_km="avg(distance_km)"))
        .join(
            exact_quantiles(transfers, "transport_cost", quartiles, per=["plan_id"]),
            "plan_id",
            "left",
        )
        .select("plan_id", *agg_exprs, *quartiles, "avg_distance_km")
    )


def count_invalid_transfers(transfers: DataFrame) -> DataFrame:
    """Count each plan's transfers with zero cost, null cost, the same source and destination, or non-positive units."""
    return transfers.groupBy("plan_id").agg(
        *columns(
            transfers="count(*)",
            zero_cost_transfers="count_if(transport_cost = 0)",
            unpriced_transfers="count_if(transport_cost IS NULL)",
            self_transfers="count_if(from_store_id = to_store_id)",
            non_positive_transfers="count_if(units <= 0)",
        )
    )


def audit_transfers(transfers: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the `count_invalid_transfers` output plus the units sent to or from items with no inventory row."""
    unmatched = (
        aggregate_movements(transfers)
        .join(inventory, ITEM_KEY, "left_anti")
        .groupBy("plan_id")
        .agg(*columns(lost_units="sum(units_in)", unsourced_units="sum(units_out)"))
    )
    return (
        count_invalid_transfers(transfers)
        .join(unmatched, "plan_id", "left")
        .fillna(0, ["lost_units", "unsourced_units"])
    )


def rank_top_transfers(
    transfers: DataFrame, top_n_by_units: int = 10, top_n_by_cost: int = 5
) -> DataFrame:
    """Return each plan's top transfers by units and by cost, with `ranked_by` set to 'units' or 'cost'."""
    by_units = top_n_per_group(
        transfers, top_n_by_units, ["-units", "transfer_id"], per=["plan_id"]
    )
    priced_transfers = transfers.filter("transport_cost IS NOT NULL")
    by_cost = top_n_per_group(
        priced_transfers,
        top_n_by_cost,
        ["-transport_cost", "transfer_id"],
        per=["plan_id"],
    )
    return (
        by_units.selectExpr("*", "'units' AS ranked_by")
        .union(by_cost.selectExpr("*", "'cost'"))
        .select(
            "plan_id",
            "ranked_by",
            "position",
            "transfer_id",
            *ROUTE_KEY,
            "product_id",
            "units",
            "transport_cost",
        )
    )


def with_names(
    transfers: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    name_cols: Sequence[str] = ("from_store", "to_store", "product"),
) -> DataFrame:
    """Add the source store, destination store and product names, or null for unmatched ids."""
    source_col, target_col, product_col = name_cols
    source_stores = stores.selectExpr(
        "store_id AS from_store_id", f"store_name AS {source_col}"
    )
    target_stores = stores.selectExpr(
        "store_id AS to_store_id", f"store_name AS {target_col}"
    )
    return (
        transfers.join(source_stores, "from_store_id", "left")
        .join(target_stores, "to_store_id", "left")
        .join(
            products.selectExpr("product_id", f"product_name AS {product_col}"),
            "product_id",
            "left",
        )
        .select(*transfers.columns, *name_cols)
    )


def format_plan_for_display(
    transfers: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Select a plan's display columns: store and product names, then metrics, then ids."""
    name_cols = ("from_store_name", "to_store_name", "product_name")
    id_cols = [
        column
        for column in (*ROUTE_KEY, "product_id", "plan_id", "transfer_id")
        if column in transfers.columns
    ]
    return with_names(transfers, stores, products, name_cols).select(
        *name_cols, "units", "transport_cost", "distance_km", *id_cols
    )


def cost_descending_order(*tie_breakers: str) -> list[Column | str]:
    """Return the sort order for published plans: cost descending with nulls last, then `tie_breakers`."""
    return [F.desc_nulls_last("transport_cost"), *tie_breakers]


def build_work_lists(
    transfers: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each plan's transfers with store and product names and a 1-based `priority` by descending cost."""
    ranked = with_row_number(
        transfers,
        cost_descending_order("transfer_id"),
        per=["plan_id"],
        name="priority",
    )
    enriched = with_names(
        ranked, stores, products, ("from_store", "to_store", "product_name")
    )
    priority_col, *detail_cols = WORK_LIST_HEADINGS
    return enriched.select("plan_id", priority_col, "transfer_id", *detail_cols)


def _with_winner_flags(plans: DataFrame, **sort_exprs: str) -> DataFrame:
    """Add a boolean column per sort expression, true for the plan that ranks first in ascending order."""
    plans = materialize(plans)
    winner_exprs = {
        flag: f"min_by(plan_id, struct({sort_expr}, plan_id))"
        for flag, sort_expr in sort_exprs.items()
    }
    winner_ids = plans.agg(*columns(**winner_exprs)).first()
    return plans.withColumns(
        {flag: F.col("plan_id") == winner_ids[flag] for flag in sort_exprs}
    )
