"""Build the daily demand series used to fit each item's model and generate forecasts.

Every dated sales row is one observation, and days without rows are not treated as zeros. Observations are
aggregated by day, so a series has at most one row per date.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import get_num_partitions
from shelfshift.functions import columns
from shelfshift.settings import ForecastSettings
from shelfshift.sources.tables import ITEM_KEY, InputError

ITEM_DAY_KEY = [*ITEM_KEY, "ds"]

# product_id comes first: its cardinality is much higher than store_id's, which makes sorting by series cheaper.
SERIES_KEY = ["product_id", "store_id"]
SERIES_WINDOW = f"OVER (PARTITION BY {', '.join(SERIES_KEY)})"

# Column names used internally by the model frame.
_RESERVED_COLUMNS = {
    "observations",
    "quantity",
    "squares",
    "is_future",
    "holidays",
    "is_holiday",
    "length",
    "last",
    "step",
}

# Hash series into a fixed number of buckets so the collected statistics stay small regardless of series count.
_BUCKET_EXPR = f"pmod(xxhash64({', '.join(SERIES_KEY)}), 1024)"

# A bucket with more rows per item-day than this is dense: pre-aggregating it by day is worth an extra shuffle.
_DENSE_ROWS_PER_DAY = 2

# If the sparse buckets average more rows per item-day than this, sorting them takes more memory than pre-aggregating.
_SPARSE_ROWS_PER_DAY = 1.25


class SeriesPartitioning(NamedTuple):
    """The `number` of partitions for the series, and the dense hash buckets (many rows per item-day)."""

    number: int
    busy_buckets: Sequence[int] = ()
    mostly_busy: bool = False


def observations(sales: DataFrame) -> DataFrame:
    """Return the item key, `ds` and `quantity` of dated sales, replacing null quantities with 0."""
    dated_sales = sales.filter("sale_date IS NOT NULL")
    return dated_sales.selectExpr(
        *ITEM_KEY, "sale_date AS ds", "coalesce(quantity, 0) AS quantity"
    )


def daily_aggregates(quantity: str = "quantity") -> dict[str, str]:
    """Return SQL aggregates for the least-squares sufficient statistics of a day's non-null quantities."""
    return dict(
        observations=f"count({quantity})",
        quantity=f"sum({quantity})",
        squares=f"sum(pow({quantity}, 2))",
    )


def tasks_for(
    sales: DataFrame, settings: ForecastSettings, campaigns: DataFrame | None = None
) -> SeriesPartitioning:
    """Choose enough partitions for each to fit in memory, regardless of the number of series.

    A single pass over the sales keys counts rows and finds the dense buckets. Both affect only performance.
    """
    count_cols = columns(
        sold="count(*)",
        days=f"approx_count_distinct(xxhash64({', '.join(ITEM_KEY)}, sale_date), 0.1)",
    )
    bucket_stats = (
        sales.groupBy(*columns(bucket=_BUCKET_EXPR)).agg(*count_cols).collect()
    )
    sales_count = sum(row.sold for row in bucket_stats)
    campaign_count = 0 if campaigns is None else campaigns.count()
    max_series = sales_count // max(settings.min_observations, 1)
    dense_buckets = [
        row.bucket for row in bucket_stats if row.sold > _DENSE_ROWS_PER_DAY * row.days
    ]
    sparse_stats = [row for row in bucket_stats if row.bucket not in dense_buckets]
    sparse_sales_count = sum(row.sold for row in sparse_stats)
    sparse_day_count = sum(row.days for row in sparse_stats)
    preaggregate_all = (
        sparse_sales_count < sales_count / 2
        or sparse_sales_count > _SPARSE_ROWS_PER_DAY * sparse_day_count
    )
    return SeriesPartitioning(
        get_num_partitions(
            sales.sparkSession,
            sales_count + campaign_count + max_series * settings.horizon,
        ),
        dense_buckets,
        preaggregate_all,
    )


def aggregate_daily_by_series(
    rows: DataFrame, tasks: SeriesPartitioning, agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute `agg_exprs` per item-day, partitioning by series once for all downstream windows, aggregations and fits.

    Rows are shuffled directly by series and aggregated with a window whose sort order downstream steps reuse.
    Dense buckets are repartitioned by item-day and pre-aggregated to avoid skew from high-volume items.
    If `tasks.mostly_busy` is set, all rows are pre-aggregated.
    """

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return (
            df.repartition(tasks.number, *ITEM_DAY_KEY)
            .groupBy(*ITEM_DAY_KEY)
            .agg(*columns(**agg_exprs))
        )

    if tasks.mostly_busy:
        return aggregate_by_day(rows).repartition(tasks.number, *SERIES_KEY)
    day_window = f"OVER (PARTITION BY {', '.join(SERIES_KEY)}, ds ORDER BY ds)"
    window_exprs = {name: f"{sql} {day_window}" for name, sql in agg_exprs.items()}
    if tasks.busy_buckets:
        is_dense = F.expr(_BUCKET_EXPR).isin(*tasks.busy_buckets)
        preaggregated_df = aggregate_by_day(rows.filter(is_dense)).select(
            *ITEM_DAY_KEY, *columns(_summed="struct(*)")
        )
        rows = rows.filter(~is_dense).unionByName(
            preaggregated_df, allowMissingColumns=True
        )
        window_exprs = {
            name: f"IF(_summed IS NULL, {sql}, _summed.`{name}`)"
            for name, sql in window_exprs.items()
        }
    daily_df = rows.repartition(tasks.number, *SERIES_KEY).select(
        *ITEM_DAY_KEY, *columns(**window_exprs, _place=f"row_number() {day_window}")
    )
    return daily_df.filter("_place = 1").drop("_place")


def regressor_names(campaigns: DataFrame | None) -> list[str]:
    """Return the regressor (non-key) columns of `campaigns`, raising `InputError` on reserved names."""
    names = (
        []
        if campaigns is None
        else [column for column in campaigns.columns if column not in ITEM_DAY_KEY]
    )
    if conflicts := [name for name in names if name.lower() in _RESERVED_COLUMNS]:
        raise InputError(
            f"A regressor can't be called {', '.join(conflicts)}; rename the column."
        )
    return names


def horizon_dates(last: str, settings: ForecastSettings) -> str:
    """Return a SQL expression for the array of forecast dates after the date `last`."""
    return f"transform(sequence(1, {settings.horizon}), step -> {settings.calendar.later(last, 'step')})"


def calendar(holidays: DataFrame) -> DataFrame:
    """Return one row per holiday date, with its distinct names sorted in the `holidays` column."""
    return holidays.groupBy("ds").agg(
        *columns(holidays="sort_array(collect_set(holiday))")
    )


def build_model_frame(
    sales: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
    campaigns: DataFrame | None = None,
    holidays: DataFrame | None = None,
    tasks: SeriesPartitioning | None = None,
) -> DataFrame:
    """Return the `daily_aggregates` and horizon rows (`is_future`) of each series with enough observations.

    With `campaigns`, each regressor is its daily maximum, or 0 if missing. With `holidays`, the `holidays` column
    lists the day's holiday names, or is null. `tasks` sets the partitioning and defaults to the result of `tasks_for`.
    """
    regressors = regressor_names(campaigns)
    regressor_aggs = {name: f"max(double(`{name}`))" for name in regressors}
    rows = observations(sales)
    if regressors:
        rows = rows.unionByName(campaigns, allowMissingColumns=True)
    daily_df = aggregate_daily_by_series(
        rows,
        tasks or tasks_for(sales, settings, campaigns),
        daily_aggregates() | regressor_aggs,
    )
    daily_df = _with_horizon(daily_df, regressors, settings).fillna(0, regressors)
    daily_df = daily_df.select(
        *ITEM_DAY_KEY,
        *columns(is_future="observations = 0"),
        *daily_aggregates(),
        *regressors,
    )
    if holidays is None:
        return daily_df
    return daily_df.join(F.broadcast(calendar(holidays)), "ds", "left").select(
        *daily_df.columns, "holidays"
    )


def _with_horizon(
    days: DataFrame, regressors: Sequence[str], settings: ForecastSettings
) -> DataFrame:
    """Keep the observed and horizon dates of series with enough observations, and add missing horizon dates.

    The last observed day and each later campaign day are exploded into the horizon dates before the series' next row.
    This produces no duplicate dates, so the result needs no further aggregation.
    """
    window_spec = f"PARTITION BY {', '.join(SERIES_KEY)} ORDER BY ds"
    unbounded_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    window_cols = columns(
        length=f"sum(observations) {unbounded_window}",
        last=f"max(IF(observations > 0, ds, NULL)) {unbounded_window}",
        _next_day=f"lead(ds) OVER ({window_spec})",
    )
    value_exprs = {
        name: f"IF(step = 0, `{name}`, NULL)"
        for name in ("quantity", "squares", *regressors)
    }
    step_date, *horizon_exprs = (
        settings.calendar.later("last", str(step))
        for step in ("step", *range(1, settings.horizon + 1))
    )
    is_observed_or_in_horizon = (
        f"observations > 0 OR ds IN ({', '.join(horizon_exprs)})"
    )
    is_missing = f"{step_date} > ds AND (_next_day IS NULL OR {step_date} < _next_day)"
    return (
        days.select("*", *window_cols)
        .filter(f"length >= {settings.min_observations} AND ds <= {horizon_exprs[-1]}")
        .selectExpr(
            "*",
            f"explode(IF(ds >= last, sequence(0, {settings.horizon}), array(0))) AS step",
        )
        .filter(f"IF(step = 0, {is_observed_or_in_horizon}, {is_missing})")
        .select(
            *ITEM_KEY,
            *columns(
                ds=f"IF(step = 0, ds, {step_date})",
                observations="IF(step = 0, observations, 0)",
                **value_exprs,
            ),
        )
    )
