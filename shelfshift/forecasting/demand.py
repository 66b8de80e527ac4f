"""Convert demand forecasts into the inventory gaps used by the planners."""

from pyspark.sql import DataFrame

from shelfshift.functions import columns
from shelfshift.sources.tables import ITEM_KEY


def horizon_demand(future: DataFrame, decimals: int | None = None) -> DataFrame:
    """Sum `yhat` over the given days to get `forecast_units` for each series.

    Rounding to `decimals` prevents floating-point error from affecting how a gap of exactly half a unit is rounded.
    """
    units_expr = "sum(yhat)" if decimals is None else f"round(sum(yhat), {decimals})"
    return future.groupBy(*ITEM_KEY).agg(*columns(forecast_units=units_expr))


def add_inventory_gaps(demand: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add each item's current stock (0 if missing) and its shortage or excess against demand, in whole units."""
    stock_expr = "coalesce(current_stock, 0)"

    def round_non_negative(units_expr: str) -> str:
        return f"bigint(rint(greatest({units_expr}, 0)))"

    return demand.join(inventory, ITEM_KEY, "left").select(
        *ITEM_KEY,
        "forecast_units",
        *columns(
            current_stock=stock_expr,
            needed_units=round_non_negative(f"forecast_units - {stock_expr}"),
            excess_units=round_non_negative(f"{stock_expr} - forecast_units"),
        ),
    )


def gap_counts(items: DataFrame) -> dict[str, int]:
    """Count items with excess stock and items with a shortage. Transfers can be planned only if both exist."""
    counts = columns(
        excess_rows="count_if(excess_units > 0)",
        needed_rows="count_if(needed_units > 0)",
    )
    return items.agg(*counts).first().asDict()
