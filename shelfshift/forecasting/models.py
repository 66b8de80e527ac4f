"""Fitted models as a table with one row per series, used to explain demand and forecast without refitting."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import get_num_partitions
from shelfshift.forecasting import series
from shelfshift.forecasting.fitting import DAYS_PER_YEAR
from shelfshift.forecasting.seasonal import fit_padded_batches, holiday_flags
from shelfshift.forecasting.series import ITEM_DAY_KEY, SERIES_KEY
from shelfshift.functions import columns
from shelfshift.operators.batches import Arrays, GroupBatch, map_groups
from shelfshift.settings import ForecastSettings
from shelfshift.sources.tables import ITEM_KEY, InputError

_SCHEMA = """store_id BIGINT, product_id BIGINT, multiplies BOOLEAN, knots ARRAY<DATE>, trend ARRAY<DOUBLE>,
    weekdays ARRAY<DOUBLE>, sines ARRAY<DOUBLE>, cosines ARRAY<DOUBLE>, holiday_names ARRAY<STRING>,
    holiday_weights ARRAY<DOUBLE>, regressor_weights ARRAY<DOUBLE>, variances ARRAY<DOUBLE>, floor DOUBLE"""
_DAYS_AHEAD_EXPR = "datediff(ds, element_at(knots, -1))"


def fit_models(
    sales: DataFrame,
    campaigns: DataFrame,
    holidays: DataFrame,
    settings: ForecastSettings,
) -> DataFrame:
    """Fit the model used by `seasonal.forecast` to each series.

    `trend` is piecewise linear, with one value at each of the `knots`. The remaining weights are stored in the
    `weekdays`, `sines` and `cosines` arrays, and in maps keyed by holiday and regressor name.
    """
    regressors = series.regressor_names(campaigns)

    def fit_batch(batch: GroupBatch) -> Iterator[Arrays]:
        holiday_names, _ = holiday_flags(batch.table)
        split_indices = np.cumsum(
            [
                7 * settings.weekly,
                settings.yearly_harmonics,
                settings.yearly_harmonics,
                len(holiday_names),
            ]
        )
        for row_indices, _, fitted in fit_padded_batches(batch, regressors, settings):
            is_distinct = np.diff(fitted.knots, axis=1, prepend=-1) > 0
            weight_cols = (
                "weekdays",
                "sines",
                "cosines",
                "holiday_weights",
                "regressor_weights",
            )
            yield dict(
                **{name: batch[name][row_indices[:, 0]] for name in ITEM_KEY},
                **dict(
                    zip(
                        weight_cols,
                        map(
                            _to_list_array,
                            np.split(fitted.weights, split_indices, axis=1),
                        ),
                    )
                ),
                multiplies=np.full(
                    len(row_indices), settings.seasonality == "multiplicative"
                ),
                knots=_to_list_array(
                    np.take_along_axis(batch["ds"][row_indices], fitted.knots, axis=1),
                    is_distinct,
                ),
                trend=_to_list_array(
                    np.take_along_axis(fitted.trend, fitted.knots, axis=1), is_distinct
                ),
                holiday_names=pa.repeat(
                    pa.scalar(holiday_names, pa.list_(pa.string())), len(row_indices)
                ),
                variances=_to_list_array(fitted.variances),
                floor=fitted.floor,
            )

    tasks = series.tasks_for(sales, settings, campaigns)
    model_frame = series.build_model_frame(sales, settings, campaigns, holidays, tasks)
    models = map_groups(
        model_frame, SERIES_KEY, ["ds"], fit_batch, _SCHEMA, tasks=tasks.number
    )
    holiday_weight_expr = "coalesce(try_element_at(map_from_arrays(holiday_names, holiday_weights), name), 0D)"
    weight_maps = dict(
        holiday_weights=F.expr(
            f"map_from_arrays(all_names, transform(all_names, name -> {holiday_weight_expr}))"
        ),
        regressor_weights=F.map_from_arrays(
            F.lit(regressors).cast("array<string>"), "regressor_weights"
        ),
    )
    all_holiday_names = holidays.agg(
        F.expr("sort_array(collect_set(holiday))")
    ).scalar()
    return (
        models.withColumn("all_names", all_holiday_names)
        .withColumns(weight_maps)
        .drop("all_names", "holiday_names")
    )


def terms(models: DataFrame) -> DataFrame:
    """Explode each model into one row per weight, labelled with its `kind` and `term`."""

    def build_entries_expr(kind: str, weights_expr: str, term_expr: str) -> str:
        return f"transform({weights_expr}, (weight, place) -> struct('{kind}' AS kind, string({term_expr}) AS term, weight))"

    entry_exprs = (
        build_entries_expr("trend", "trend", "knots[place]"),
        build_entries_expr("weekday", "weekdays", "place + 1"),
        build_entries_expr("yearly", "sines", "'sin' || (place + 1)"),
        build_entries_expr("yearly", "cosines", "'cos' || (place + 1)"),
        build_entries_expr(
            "holiday", "map_values(holiday_weights)", "map_keys(holiday_weights)[place]"
        ),
        build_entries_expr(
            "regressor",
            "map_values(regressor_weights)",
            "map_keys(regressor_weights)[place]",
        ),
    )
    return models.selectExpr(*ITEM_KEY, f"inline(concat({', '.join(entry_exprs)}))")


def forecast(
    models: DataFrame,
    campaigns: DataFrame,
    holidays: DataFrame,
    settings: ForecastSettings,
) -> DataFrame:
    """Return `yhat` and its prediction interval over each series' horizon, extrapolating the last trend segment.

    Models are evaluated before repartitioning, so only a few values per date are shuffled for the campaigns join.
    """
    (regressors,) = models.select(F.map_keys("regressor_weights")).first() or [[]]
    if missing_regressors := sorted(set(regressors) - set(campaigns.columns)):
        raise InputError(
            f"The models need the regressor {', '.join(missing_regressors)}."
        )
    num_partitions = get_num_partitions(
        models.sparkSession, models.count() * settings.horizon + campaigns.count()
    )
    max_values_sql = ", ".join(f"coalesce(max(`{name}`), 0)" for name in regressors)
    campaigns_by_day = campaigns.repartition(num_partitions, *ITEM_DAY_KEY).groupBy(
        *ITEM_DAY_KEY
    )
    daily_regressors = campaigns_by_day.agg(
        *columns(planned=f"CAST(array({max_values_sql}) AS ARRAY<DOUBLE>)")
    )
    holiday_effect_expr = _array_sum_expr(
        "transform(holidays, name -> try_element_at(holiday_weights, name))"
    )
    campaign_effect_expr = _array_sum_expr(
        "zip_with(planned, weights, (value, weight) -> value * weight)"
    )
    variance_expr = (
        "variances[0] + variances[1] * pow(ahead, 2) + variances[2] * pow(ahead, 3)"
    )
    component_cols = columns(
        level=_trend_expr(),
        effect=f"{_seasonality_expr()} + {holiday_effect_expr}",
        weights="map_values(regressor_weights)",
        margin=f"{settings.interval_deviations}D * sqrt({variance_expr})",
    )
    return (
        models.select(
            "*",
            *columns(
                ds=f"explode({series.horizon_dates('element_at(knots, -1)', settings)})"
            ),
        )
        .join(F.broadcast(series.calendar(holidays)), "ds", "left")
        .select("*", *columns(ahead=_DAYS_AHEAD_EXPR))
        .select(*ITEM_DAY_KEY, "multiplies", "floor", *component_cols)
        .repartition(num_partitions, *ITEM_DAY_KEY)
        .join(daily_regressors, ITEM_DAY_KEY, "left")
        .select(
            "*",
            *columns(
                yhat=_prediction_expr("level", f"effect + {campaign_effect_expr}")
            ),
        )
        .select(
            *ITEM_DAY_KEY,
            "yhat",
            *columns(yhat_lower="yhat - margin", yhat_upper="yhat + margin"),
        )
    )


def expected() -> str:
    """Return a SQL expression predicting quantity from trend and seasonality on a date `ds` after the last sale."""
    return _prediction_expr(_trend_expr(), _seasonality_expr())


def _trend_expr() -> str:
    delta_expr = "element_at(trend, -1) - try_element_at(trend, -2)"
    slope_expr = f"coalesce(({delta_expr}) / datediff(element_at(knots, -1), try_element_at(knots, -2)), 0)"
    return f"(element_at(trend, -1) + {_DAYS_AHEAD_EXPR} * {slope_expr})"


def _seasonality_expr() -> str:
    angle_expr = f"2 * pi() * (place + 1) * unix_date(ds) / {DAYS_PER_YEAR}"
    yearly_expr = _array_sum_expr(
        f"transform(sines, (weight, place) -> weight * sin({angle_expr}) + cosines[place] * cos({angle_expr}))"
    )
    return f"coalesce(get(weekdays, weekday(ds)), 0) + {yearly_expr}"


def _prediction_expr(level_expr: str, effect_expr: str) -> str:
    return f"greatest({level_expr} + ({effect_expr}) * IF(multiplies, {level_expr}, 1), floor)"


def _array_sum_expr(array_expr: str) -> str:
    return f"coalesce(aggregate({array_expr}, 0D, (total, value) -> total + coalesce(value, 0)), 0)"


def _to_list_array(matrix: np.ndarray, kept: np.ndarray | None = None) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row, optionally filtered by the boolean mask `kept`."""
    kept = np.ones(matrix.shape, bool) if kept is None else kept
    return pa.ListArray.from_arrays(
        np.append(0, kept.sum(axis=1).cumsum()).astype(np.int32), pa.array(matrix[kept])
    )
