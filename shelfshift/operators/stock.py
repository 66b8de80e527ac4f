"""Compute each item's stock position: days of cover, status, and excess or needed units."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.functions import columns, cover
from shelfshift.operators.ranking import exact_quantiles
from shelfshift.operators.sales import (
    MEASURES,
    compute_item_metrics,
    aggregate_item_sales,
    with_city_and_category,
)
from shelfshift.settings import DayLimits
from shelfshift.sources.tables import ITEM_KEY

_VERDICT = ["inventory_status", "excess_units", "needed_units"]


def with_daily_sales(
    stock: DataFrame, item_sales: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join stock rows to the output of `aggregate_item_sales` and add `avg_daily_sales`."""
    daily_sales = cover.daily_sales("quantity_sum", "quantity_count")
    return stock.join(item_sales, [*scope, *ITEM_KEY], "left").withColumns(
        {
            "current_stock": F.expr("coalesce(current_stock, 0)"),
            "avg_daily_sales": F.expr(daily_sales),
        }
    )


def classify_stock(items: DataFrame, limits: DayLimits = DayLimits()) -> DataFrame:
    """Add days of cover, status, and excess and needed units to rows with `current_stock` and `avg_daily_sales`."""
    status_cols = columns(
        days_of_inventory="current_stock / avg_daily_sales",
        inventory_status=cover.status(limits),
    )
    gap_cols = columns(
        excess_units=cover.excess_units(limits), needed_units=cover.needed_units(limits)
    )
    return items.select("*", *status_cols).select("*", *gap_cols)


def positions(
    sales: DataFrame,
    inventory: DataFrame,
    limits: DayLimits = DayLimits(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute the stock position of every inventory row, with only the columns that planning and most reports need.

    `scope` lists additional key columns that separate independent datasets.
    """
    items = with_daily_sales(inventory, aggregate_item_sales(sales, scope), scope)
    return classify_stock(
        items.select(*scope, *ITEM_KEY, "current_stock", "avg_daily_sales"), limits
    )


def build_positions_with_metrics(
    sales: DataFrame,
    inventory: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    limits: DayLimits = DayLimits(),
) -> DataFrame:
    """Build `positions` enriched with all inventory columns, sales metrics, city and category."""
    classified = classify_stock(
        with_daily_sales(inventory, compute_item_metrics(sales)).fillna(0, MEASURES),
        limits,
    )
    return with_city_and_category(classified, stores, products)


def build_full_analysis(positions_df: DataFrame) -> DataFrame:
    """Add sales velocity to the output of `build_positions_with_metrics`, eagerly scanning it once for the median."""
    (median,) = exact_quantiles(
        positions_df, "avg_daily_sales", {"median": 0.5}
    ).first()
    base_cols = [column for column in positions_df.columns if column not in _VERDICT]
    return with_velocity(positions_df, F.lit(median)).select(
        *base_cols, "sales_velocity", *_VERDICT
    )


def compute_status_changes(
    inventory: DataFrame, previous: DataFrame, current: DataFrame, limits: DayLimits
) -> DataFrame:
    """Compare each item's status across two `aggregate_item_sales` snapshots and count its new sales rows."""
    previous_status = cover.status(limits, sales="previous_avg")
    current_status = cover.status(limits)
    return (
        with_daily_sales(inventory, current)
        .join(previous.selectExpr(*ITEM_KEY, "struct(*) AS before"), ITEM_KEY, "left")
        .select(
            "*",
            *columns(
                previous_avg=cover.daily_sales(
                    "before.quantity_sum", "before.quantity_count"
                )
            ),
        )
        .select(
            *ITEM_KEY,
            "current_stock",
            *columns(
                new_rows="coalesce(sales_rows, 0) - coalesce(before.sales_rows, 0)"
            ),
            "previous_avg",
            "avg_daily_sales",
            *columns(previous_status=previous_status, inventory_status=current_status),
        )
        .select("*", *columns(status_changed="previous_status != inventory_status"))
    )


def with_velocity(items: DataFrame, threshold: Column) -> DataFrame:
    """Add `threshold` and `sales_velocity`: 'Fast' if `avg_daily_sales` meets the threshold, otherwise 'Slow'."""
    velocity = "IF(avg_daily_sales >= threshold, 'Fast', 'Slow')"
    return items.withColumn("threshold", threshold).select(
        "*", *columns(sales_velocity=velocity)
    )


def estimated_median_sales(items: DataFrame) -> Column:
    """Return a scalar subquery for the approximate median of `avg_daily_sales`, with at most 0.1% rank error."""
    return items.agg(F.expr("percentile_approx(avg_daily_sales, 0.5, 1000)")).scalar()
