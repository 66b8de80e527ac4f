"""SQL expressions for inventory status, excess and shortage based on days of cover."""

from shelfshift.functions import total
from shelfshift.settings import DayLimits

STATUSES = ("Excess", "Needed", "Balanced")

# Fallback rate for items with no sales, which keeps days of cover finite.
MIN_DAILY_SALES = 0.01


def daily_sales(quantity_sum: str, quantity_count: str) -> str:
    """Return the mean quantity per sales row, or `MIN_DAILY_SALES` if 0 or null. Days without sales are excluded."""
    return f"IF({quantity_sum} != 0, {quantity_sum} / {quantity_count}, {MIN_DAILY_SALES}D)"


def status(
    limits: DayLimits, stock: str = "current_stock", sales: str = "avg_daily_sales"
) -> str:
    """Classify an item as 'Needed', 'Excess' or 'Balanced'. Comparisons are strict; a shortage takes precedence."""
    return f"""CASE
        WHEN {stock} / {sales} < {limits.min_days} THEN 'Needed'
        WHEN {stock} / {sales} > {limits.max_days} AND {stock} > 0 THEN 'Excess'
        ELSE 'Balanced' END"""


def excess_units(limits: DayLimits, item_status: str = "inventory_status") -> str:
    """Compute the units that can be transferred out while retaining `max_days` of cover."""
    max_stock = f"try_cast({limits.max_days} * avg_daily_sales AS BIGINT)"
    return f"IF({item_status} = 'Excess', current_stock - {max_stock}, 0L)"


def needed_units(limits: DayLimits, item_status: str = "inventory_status") -> str:
    """Compute the shortage relative to `min_days` of cover, truncated to whole units."""
    shortage = (
        f"try_cast({limits.min_days} * avg_daily_sales - current_stock AS BIGINT)"
    )
    return f"IF({item_status} = 'Needed', {shortage}, 0L)"


def status_counts(item_status: str = "inventory_status") -> dict[str, str]:
    """Return aggregate expressions for `excess_items`, `needed_items` and `balanced_items`."""
    return {
        f"{name.lower()}_items": f"count_if({item_status} = '{name}')"
        for name in STATUSES
    }


def gap_totals(
    excess: str = "excess_units", needed: str = "needed_units"
) -> dict[str, str]:
    """Return aggregate expressions for total `excess_units` and `needed_units`."""
    return {"excess_units": total(excess), "needed_units": total(needed)}
