"""An interpretable forecast model: a linear trend plus a weekday effect.

The model has a closed-form solution, so a single aggregation over sales fits all series without Python UDFs.
"""

from pyspark.sql import DataFrame

from shelfshift.forecasting.series import observations
from shelfshift.functions import columns
from shelfshift.settings import ForecastSettings
from shelfshift.sources.tables import ITEM_KEY

_WEEKDAYS = range(7)
_WEEKDAY_EXPR = "pmod(unix_date(ds), 7)"

# Days are counted from 2020-01-01, which keeps their squares small.
_ORIGIN_EPOCH_DAY = 18262


def forecast(
    sales: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return `yhat` and its prediction interval for the horizon after each series' last date."""
    margin_expr = f"{settings.interval_deviations}D * deviation"
    return (
        _fit_models(sales, settings.min_observations)
        .selectExpr("*", f"explode(sequence(1, {settings.by_day().horizon})) AS step")
        .selectExpr("*", "date_add(last_day, step) AS ds")
        .selectExpr(
            "*",
            f"mean + slope * (unix_date(ds) - {_ORIGIN_EPOCH_DAY} - mid_day) + effects[{_WEEKDAY_EXPR}] AS yhat",
        )
        .select(
            *ITEM_KEY,
            "ds",
            "yhat",
            *columns(
                yhat_lower=f"yhat - {margin_expr}", yhat_upper=f"yhat + {margin_expr}"
            ),
        )
    )


def _fit_models(sales: DataFrame, min_observations: int) -> DataFrame:
    """Fit each series' line through (`mid_day`, `mean`), weekday `effects` and residual standard `deviation`.

    With x as the day and y as the quantity, all are derived from integer sums, which doubles represent exactly.
    """
    terms = dict(n="1D", x="x", y="y")
    weekday_sums = {
        f"{name}{w}": f"coalesce(sum({term}) FILTER (WHERE weekday = {w}), 0)"
        for name, term in terms.items()
        for w in _WEEKDAYS
    }
    sums = {name: " + ".join(f"{name}{w}" for w in _WEEKDAYS) for name in terms}
    effects_sql = ", ".join(
        f"IF(n{w} > 0, y{w} / n{w} - mean - slope * (x{w} / n{w} - mid_day), 0)"
        for w in _WEEKDAYS
    )
    # The model's residual sum of squares is that of the trend, minus the part explained by the weekday means.
    trend_rss_expr = "(n * yy - y * y - slope * (n * xy - x * y)) / n"
    weekday_ss_expr = " + ".join(f"n{w} * pow(effects[{w}], 2)" for w in _WEEKDAYS)
    slope_expr = "IF(first_day < last_day, (n * xy - x * y) / (n * xx - x * x), 0)"
    return (
        observations(sales)
        .selectExpr(
            "*",
            f"double(unix_date(ds) - {_ORIGIN_EPOCH_DAY}) AS x",
            "double(quantity) AS y",
            f"{_WEEKDAY_EXPR} AS weekday",
        )
        .groupBy(*ITEM_KEY)
        .agg(
            *columns(
                first_day="min(ds)",
                last_day="max(ds)",
                xx="sum(x * x)",
                xy="sum(x * y)",
                yy="sum(y * y)",
            ),
            *columns(**weekday_sums),
        )
        .select("*", *columns(**sums))
        .filter(f"n >= {min_observations}")
        .select("*", *columns(mean="y / n", mid_day="x / n", slope=slope_expr))
        .select("*", *columns(effects=f"array({effects_sql})"))
        .select(
            "*",
            *columns(
                deviation=f"sqrt(greatest({trend_rss_expr} - ({weekday_ss_expr}), 0) / greatest(n - 1, 1))"
            ),
        )
    )
