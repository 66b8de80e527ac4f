"""Project each item's stockout date and the units needed by each delivery date.

Each series' daily forecast is an array on its model row, so cumulative sums need neither a shuffle nor a window.
"""

from datetime import date

from pyspark.sql import DataFrame

from shelfshift.forecasting import models, series
from shelfshift.functions import columns
from shelfshift.settings import ForecastSettings
from shelfshift.sources.tables import ITEM_KEY

# 1-based index of the first day on which cumulative demand exceeds current stock.
_STOCKOUT_EXPR = """aggregate(
    daily,
    struct(0D AS sold, 0 AS days, false AS is_out),
    (so_far, yhat) -> IF(so_far.is_out, so_far, struct(
        so_far.sold + greatest(yhat, 0) AS sold,
        so_far.days + 1 AS days,
        so_far.sold + greatest(yhat, 0) > current_stock AS is_out)),
    so_far -> IF(so_far.is_out, so_far.days, NULL))"""


def project_stock_depletion(
    fitted_models: DataFrame,
    inventory: DataFrame,
    as_of_date: date,
    settings: ForecastSettings,
) -> DataFrame:
    """Compare stock with cumulative demand on each horizon date after `as_of_date`, using `models.fit_models` output.

    Demand accrues every calendar day regardless of frequency, and is clipped at 0. Missing stock defaults to 0.
    `stockout_date` is the first day cumulative demand exceeds stock, or null if stock covers the whole horizon.
    """
    start_expr = f"DATE'{as_of_date}'"
    end_expr = settings.calendar.later(start_expr, str(settings.horizon))
    daily_forecast_expr = f"transform(sequence(date_add({start_expr}, 1), {end_expr}), ds -> {models.expected()})"
    models_with_stock = fitted_models.join(inventory, ITEM_KEY, "left")
    cumulative_demand_expr = (
        "aggregate(slice(daily, 1, days), 0D, (sold, yhat) -> sold + greatest(yhat, 0))"
    )
    return (
        models_with_stock.select(
            *ITEM_KEY,
            *columns(
                current_stock="coalesce(current_stock, 0)", daily=daily_forecast_expr
            ),
        )
        .select(
            "*", *columns(stockout_date=f"date_add({start_expr}, {_STOCKOUT_EXPR})")
        )
        .select(
            "*", *columns(ds=f"explode({series.horizon_dates(start_expr, settings)})")
        )
        .select("*", *columns(days=f"datediff(ds, {start_expr})"))
        .select(
            "*",
            *columns(
                yhat="element_at(daily, days)", demand_to_date=cumulative_demand_expr
            ),
        )
        .select(
            "*",
            *columns(
                needed_units="bigint(rint(greatest(demand_to_date - current_stock, 0)))"
            ),
        )
        .select(
            *series.ITEM_DAY_KEY,
            "current_stock",
            "yhat",
            "demand_to_date",
            "needed_units",
            "stockout_date",
        )
    )
