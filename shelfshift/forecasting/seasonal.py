"""Learned forecasts: a bending trend with seasons, holidays and campaigns, fitted per series."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfshift.forecasting import series
from shelfshift.forecasting.fitting import FitResult, fit
from shelfshift.forecasting.series import ITEM_DAY_KEY, SERIES_WINDOW, SERIES_KEY
from shelfshift.functions import columns
from shelfshift.operators.batches import Arrays, GroupBatch, map_groups
from shelfshift.operators.sales import latest_date_subquery
from shelfshift.settings import ForecastSettings
from shelfshift.sources.tables import ITEM_KEY

# Series are bucketed by length so that padding takes up at most a third of each batch.
_LENGTH_BUCKET_RATIO = 1.5


def forecast(
    sales: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
    campaigns: DataFrame | None = None,
    holidays: DataFrame | None = None,
    history: bool = True,
) -> DataFrame:
    """Predict `yhat` and its interval for each series' horizon, plus its observed days if `history` is set.

    `campaigns` may have any numeric columns besides store, product and `ds`. Each series' model fits an
    effect for each of these regressors and for each name in `holidays`.
    """
    regressors = series.regressor_names(campaigns)
    partitioning = series.tasks_for(sales, settings, campaigns)
    daily_df = series.build_model_frame(
        sales, settings, campaigns, holidays, partitioning
    )
    passthrough_cols = ["is_future", *regressors]
    if holidays is not None:
        daily_df = daily_df.selectExpr("*", "holidays IS NOT NULL AS is_holiday")
        passthrough_cols = [*passthrough_cols, "is_holiday"]
    return _fit_predict(
        daily_df, partitioning.number, passthrough_cols, regressors, settings, history
    )


def backtest(
    sales: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Hold out the last `horizon` days of sales and compare the model's MAE with a training-mean baseline."""
    flagged_sales = (
        series.observations(sales)
        .withColumn("today", latest_date_subquery(sales))
        .selectExpr(
            *ITEM_DAY_KEY,
            "quantity",
            f"datediff(today, ds) < {settings.by_day().horizon} AS is_test",
        )
    )
    train_stats = columns(
        train_rows=f"sum(observations) {SERIES_WINDOW}",
        train_mean=f"try_divide(sum(quantity) {SERIES_WINDOW}, sum(observations) {SERIES_WINDOW})",
        is_tested=f"min(observations) {SERIES_WINDOW} = 0",
    )
    partitioning = series.tasks_for(sales, settings)
    daily_df = (
        series.aggregate_daily_by_series(
            flagged_sales,
            partitioning,
            series.daily_aggregates("IF(is_test, NULL, quantity)"),
        )
        .select("*", *train_stats)
        .filter(f"is_tested AND train_rows >= {settings.min_observations}")
    )
    predictions = _fit_predict(
        daily_df,
        partitioning.number,
        ["train_rows", "train_mean"],
        [],
        settings,
        history=False,
    )
    test_df = flagged_sales.filter("is_test").repartition(
        partitioning.number, *ITEM_DAY_KEY
    )
    actuals = test_df.groupBy(*ITEM_DAY_KEY, "quantity").agg(
        *columns(repeats="count(*)")
    )
    return (
        predictions.repartition(partitioning.number, *ITEM_DAY_KEY)
        .join(actuals, ITEM_DAY_KEY)
        .groupBy(*ITEM_KEY, "train_rows")
        .agg(
            *columns(
                test_rows="sum(repeats)",
                baseline_mae="sum(repeats * abs(quantity - train_mean)) / sum(repeats)",
                model_mae="sum(repeats * abs(quantity - yhat)) / sum(repeats)",
                inside_interval="sum(IF(quantity BETWEEN yhat_lower AND yhat_upper, repeats, 0))",
            )
        )
    )


def fit_padded_batches(
    batch: GroupBatch, regressors: Sequence[str], settings: ForecastSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, FitResult]]:
    """Fit series in padded sub-batches, yielding the row indices, non-padding mask and fit result of each."""
    epoch_days = batch["ds"].astype(np.int64)
    counts = batch["observations"]
    quantity, sum_squares = (
        np.nan_to_num(batch[name].astype(np.float64))
        for name in ("quantity", "squares")
    )
    mean = quantity / np.maximum(counts, 1)
    sum_squared_deviations = np.maximum(sum_squares - quantity * mean, 0)
    features = np.column_stack(
        [holiday_flags(batch.table)[1], *(batch[name] for name in regressors)]
    )
    for indices, valid_mask in _iter_padded_batches(batch):
        daily_stats = (
            counts[indices] * valid_mask,
            mean[indices],
            sum_squared_deviations[indices] * valid_mask,
        )
        yield indices, valid_mask, fit(
            epoch_days[indices], *daily_stats, features[indices], settings
        )


def holiday_flags(table: pa.Table) -> tuple[list[str], np.ndarray]:
    """Return the distinct holiday names in `table` and a matrix with one indicator column per name."""
    if "holidays" not in table.column_names:
        return [], np.zeros((table.num_rows, 0))
    holiday_lists = table["holidays"].combine_chunks()
    encoded_names = holiday_lists.flatten().dictionary_encode()
    flags = np.zeros((table.num_rows, len(encoded_names.dictionary)))
    flags[
        np.repeat(
            np.arange(table.num_rows), holiday_lists.value_lengths().fill_null(0)
        ),
        encoded_names.indices,
    ] = 1
    return encoded_names.dictionary.to_pylist(), flags


def _fit_predict(
    daily_df: DataFrame,
    num_partitions: int,
    passthrough_cols: Sequence[str],
    regressors: Sequence[str],
    settings: ForecastSettings,
    history: bool,
) -> DataFrame:
    """Fit each series on its observed days and predict the unobserved days, or all days if `history` is set."""
    passthrough_dtypes = daily_df.select(*ITEM_DAY_KEY, *passthrough_cols).dtypes
    z_score = settings.interval_deviations

    def predict(batch: GroupBatch) -> Iterator[Arrays]:
        yhat, stddev = np.empty((2, batch.table.num_rows))
        for indices, valid_mask, fit_result in fit_padded_batches(
            batch, regressors, settings
        ):
            yhat[indices[valid_mask]], stddev[indices[valid_mask]] = (
                fit_result.expected[valid_mask],
                fit_result.spread[valid_mask],
            )
        predictions = dict(
            yhat=yhat,
            yhat_lower=yhat - z_score * stddev,
            yhat_upper=yhat + z_score * stddev,
        )
        output_mask = history | (batch["observations"] == 0)
        passthrough_arrays = {
            name: batch.table[name].chunk(0).filter(output_mask)
            for name, _ in passthrough_dtypes
        }
        yield passthrough_arrays | {
            name: values[output_mask] for name, values in predictions.items()
        }

    schema = (
        "".join(f"`{name}` {dtype}, " for name, dtype in passthrough_dtypes)
        + "yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE"
    )
    return map_groups(
        daily_df, SERIES_KEY, ["ds"], predict, schema, tasks=num_partitions
    )


def _iter_padded_batches(batch: GroupBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row-index matrices (one series per row, padded with its last index) and their non-padding masks."""
    widths = np.ceil(
        _LENGTH_BUCKET_RATIO
        ** np.ceil(np.log(batch.sizes) / np.log(_LENGTH_BUCKET_RATIO))
    ).astype(np.int64)
    for width in np.unique(widths):
        starts = batch.starts[widths == width, None]
        sizes = batch.sizes[widths == width, None]
        yield starts + np.minimum(np.arange(width), sizes - 1), np.arange(width) < sizes
