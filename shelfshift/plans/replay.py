"""Replay the sales history against current stock, applying the rule-based plan at the end of each week.

There is no replenishment, and unmet demand is lost. Each week's analysis uses sales through that Sunday.
Weeks are sequential, but products are independent. With broadcast routes, the weekly totals are therefore
shuffled once by product, and each task simulates all weeks for its products. With too many stores to broadcast,
the regular planner runs once per week, with a checkpoint after each.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import materialize, materialize_large
from shelfshift.functions import columns, cover, total
from shelfshift.operators.batches import Arrays, GroupBatch, map_groups, find_run_starts
from shelfshift.operators.stock import classify_stock
from shelfshift.plans.gaps import get_open_gaps
from shelfshift.plans.greedy import greedy_plan, serve_by_matrices
from shelfshift.plans.pricing import Routes
from shelfshift.settings import DayLimits
from shelfshift.sources.tables import ITEM_KEY, ROUTE_KEY, create_empty_df

# Weeks are counted from Monday, 29 December 1969.
_WEEK_EXPR = "floor((unix_date(sale_date) + 3) / 7)"
_WEEK_END_EXPR = "date_from_unix_date(int(7 * week + 3))"

_MOVE_COLUMNS = [
    "week",
    *ROUTE_KEY,
    "product_id",
    "units",
    "distance_km",
    "transport_cost",
]
_MOVE_SCHEMA = ", ".join(
    f"{name} {'DOUBLE' if name in _MOVE_COLUMNS[-2:] else 'BIGINT'}"
    for name in _MOVE_COLUMNS
)
_SUM_COLUMNS = ["quantity_sum", "quantity_count"]


@dataclass(frozen=True)
class ReplayResult:
    """Totals per inventory row, and weekly transfers dated by `week_end` (Sunday)."""

    items: DataFrame
    transfers: DataFrame


def replay_sales(
    sales: DataFrame,
    inventory: DataFrame,
    routes: Routes,
    limits: DayLimits = DayLimits(),
) -> ReplayResult:
    """Replay each week from the earliest to the latest sale date. Null or negative opening stock is treated as 0."""
    agg_cols = columns(
        quantity_sum=f"double({total('quantity')})", quantity_count="count(quantity)"
    )
    weekly = (
        sales.filter("sale_date IS NOT NULL")
        .groupBy(*ITEM_KEY, *columns(week=_WEEK_EXPR))
        .agg(*agg_cols)
    )
    weekly = weekly.select(
        "*", *columns(demand="bigint(round(greatest(quantity_sum, 0)))")
    )
    weekly = materialize_large(weekly.sortWithinPartitions("week"))
    weeks = range(
        *weekly.selectExpr(
            "coalesce(min(week), 0)", "coalesce(max(week) + 1, 0)"
        ).first()
    )
    opening = inventory.select(
        *ITEM_KEY, *columns(opening_stock="greatest(current_stock, 0)")
    )
    weekly = weekly.join(opening, ITEM_KEY, "left_semi")
    closing, transfers = (
        _replay_by_week if routes.matrices is None else _replay_by_product
    )(opening, weekly, weeks, routes, limits)

    unpivot_expr = (
        "stack(2, from_store_id, 0L, units, 0D, to_store_id, units, 0L, transport_cost)"
    )
    movements = transfers.selectExpr(
        "product_id",
        f"{unpivot_expr} AS (store_id, units_in, units_out, transport_cost)",
    )
    dfs = (
        opening,
        weekly.selectExpr(*ITEM_KEY, "demand AS demand_units"),
        movements,
        closing,
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    totals = combined.groupBy(*ITEM_KEY).agg(
        *columns(**{name: total(name) for name in combined.columns[len(ITEM_KEY) :]})
    )
    lost_sales_cols = columns(
        lost_units="demand_units - (opening_stock + units_in - units_out - final_stock)",
        lost_without_transfers="greatest(demand_units - opening_stock, 0)",
    )
    items = totals.select(*totals.columns[:4], *lost_sales_cols, *totals.columns[4:])
    return ReplayResult(
        items, transfers.select(*columns(week_end=_WEEK_END_EXPR), *_MOVE_COLUMNS[1:])
    )


def _replay_by_product(
    opening: DataFrame,
    weekly: DataFrame,
    weeks: range,
    routes: Routes,
    limits: DayLimits,
) -> tuple[DataFrame, DataFrame]:
    """Replay each product using broadcast routes, returning each item's `final_stock` and the transfers."""
    simulate = partial(
        _simulate_weeks, weeks=weeks, matrices=routes.matrices, limits=limits
    )
    item_weeks = opening.join(weekly, ITEM_KEY, "left").fillna(0)
    schema = f"{_MOVE_SCHEMA}, store_id BIGINT, final_stock BIGINT"
    result = materialize_large(
        map_groups(
            item_weeks,
            ["product_id"],
            ["store_id"],
            simulate,
            schema,
            rows_per_call=200_000,
        )
    )
    return result.filter("week IS NULL").select(
        *ITEM_KEY, "final_stock"
    ), result.filter("week IS NOT NULL").select(*_MOVE_COLUMNS)


def _simulate_weeks(
    products: GroupBatch, weeks: range, matrices: Broadcast, limits: DayLimits
) -> Iterator[Arrays]:
    item_starts = find_run_starts(products["product_id"], products["store_id"])
    product, store, stock = (
        products[name][item_starts]
        for name in ("product_id", "store_id", "opening_stock")
    )
    week_order = np.argsort(products["week"], kind="stable")
    row_week, demand, *weekly_sums = (
        products[name][week_order] for name in ("week", "demand", *_SUM_COLUMNS)
    )
    row_item = np.searchsorted(item_starts, week_order, "right") - 1
    running_sums = np.zeros((2, len(item_starts)))
    is_stable = False
    for week in weeks:
        rows = slice(*np.searchsorted(row_week, [week, week + 1]))
        if is_stable and rows.start == rows.stop:
            continue
        sold_idx = row_item[rows]
        stock[sold_idx] = np.maximum(stock[sold_idx] - demand[rows], 0)
        running_sums[:, sold_idx] += [values[rows] for values in weekly_sums]

        gap = _signed_gaps(stock, *running_sums, limits)
        gap_idx = np.flatnonzero(gap)
        gap_idx = gap_idx[
            np.lexsort((-np.abs(gap[gap_idx]), gap[gap_idx] < 0, product[gap_idx]))
        ]
        gaps = dict(
            product_id=product[gap_idx],
            store_id=store[gap_idx],
            is_source=gap[gap_idx] > 0,
            gap_units=abs(gap[gap_idx]),
        )
        allocations = serve_by_matrices(
            GroupBatch(pa.table(gaps), ["product_id"]), matrices
        )
        source, target, units, distance_km, unit_cost = (
            values[allocations[2] > 0] for values in allocations
        )
        np.subtract.at(stock, gap_idx[source], units)
        np.add.at(stock, gap_idx[target], units)
        is_stable = not len(units)
        keys = (
            store[gap_idx[source]],
            store[gap_idx[target]],
            product[gap_idx[source]],
        )
        yield dict(
            zip(
                _MOVE_COLUMNS,
                (
                    np.full(len(units), week),
                    *keys,
                    units,
                    np.nan_to_num(distance_km),
                    units * unit_cost,
                ),
            )
        )
    yield dict(store_id=store, product_id=product, final_stock=stock)


def _signed_gaps(
    stock: np.ndarray,
    quantity_sum: np.ndarray,
    quantity_count: np.ndarray,
    limits: DayLimits,
) -> np.ndarray:
    """Return each item's excess (positive) or need (negative), using the formulas in `functions.cover`."""
    avg_daily_sales = np.where(
        quantity_sum != 0,
        quantity_sum / np.maximum(quantity_count, 1),
        cover.MIN_DAILY_SALES,
    )
    days = stock / avg_daily_sales
    need = np.maximum((limits.min_days * avg_daily_sales - stock).astype(np.int64), 0)
    excess = np.maximum(stock - (limits.max_days * avg_daily_sales).astype(np.int64), 0)
    return np.select(
        [days < limits.min_days, days > limits.max_days], [-need, excess], 0
    )


def _replay_by_week(
    opening: DataFrame,
    weekly: DataFrame,
    weeks: range,
    routes: Routes,
    limits: DayLimits,
) -> tuple[DataFrame, DataFrame]:
    """Replay one week at a time: the join-based equivalent of `_replay_by_product` for non-broadcast routes."""
    state = opening.selectExpr(
        *ITEM_KEY,
        "opening_stock AS current_stock",
        "0D AS quantity_sum",
        "0L AS quantity_count",
    )
    agg_cols = columns(
        current_stock="greatest(sum(current_stock), 0)",
        **{name: f"sum({name})" for name in _SUM_COLUMNS},
    )
    weekly_plans = [create_empty_df(opening.sparkSession, _MOVE_SCHEMA)]
    for week in weeks:
        week_sales = weekly.filter(f"week = {week}").selectExpr(
            *ITEM_KEY, "-demand", *_SUM_COLUMNS
        )
        state = materialize(state.union(week_sales).groupBy(*ITEM_KEY).agg(*agg_cols))
        analysis = classify_stock(
            state.withColumn(
                "avg_daily_sales", F.expr(cover.daily_sales(*_SUM_COLUMNS))
            ),
            limits,
        )
        plan = materialize(
            greedy_plan(get_open_gaps(analysis), routes).selectExpr(
                f"{week}L AS week", *_MOVE_COLUMNS[1:]
            )
        )
        unpivot_expr = "stack(2, from_store_id, product_id, -units, to_store_id, product_id, units)"
        state = state.union(plan.selectExpr(unpivot_expr, "0D", "0L"))
        weekly_plans.append(plan)
    return state.groupBy(*ITEM_KEY).agg(
        *columns(final_stock="sum(current_stock)")
    ), reduce(DataFrame.union, weekly_plans)
