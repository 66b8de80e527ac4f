"""A model pooled across all stores and products, for items with too few sales to fit individually.

An item's baseline quantity is the chain-wide baseline times factors for its sales frequency, product and store.
The factors are fitted alternately, each with one aggregation over the items, and shrunk towards 1 where data is
sparse. The baseline is then blended with the item's own sales by credibility weighting, and adjusted for chain-wide
weekday effects and the product's recent demand. Prediction intervals come from the residuals on each sparse
item's latest sale.

Sales are scanned once to fit two models: rows with `is_future` use the full history, while the others hold out
the last `horizon` days for backtesting.
"""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame

from shelfshift.cluster import materialize_large, materialize_small, run_concurrently
from shelfshift.forecasting.series import ITEM_DAY_KEY, observations
from shelfshift.functions import columns, total
from shelfshift.operators.ranking import exact_quantiles
from shelfshift.settings import ForecastSettings
from shelfshift.sources.tables import ITEM_KEY

# Grouping columns for each factor.
FACTORS = dict(chain=(), habit=("habit",), product=("product_id",), store=("store_id",))
NUM_ITERATIONS = 2

# Prior strengths as pseudo-counts: in sales for the pooled baseline, and in units sold for a neutral factor of 1.
PRIOR_SALES = 4
PRIOR_UNITS = 1
RECENT_PRIOR_UNITS = 100
RECENT_DAYS = 28

# Cap an item's mean at this multiple of its baseline, so bulk orders don't skew the shared factors.
BULK_FACTOR = 4

# Errors scale with the square root of the quantity, as with Poisson counts.
_STDDEV_EXPR = "sqrt(1 + yhat)"


def forecast(
    sales: DataFrame, inventory: DataFrame, as_of_date: date, settings: ForecastSettings
) -> DataFrame:
    """Return `yhat` and its prediction interval for each inventory item with too few `observations`.

    Covers `horizon` days on either side of `as_of_date`, the latest sales date. Unseen stores and products get a
    factor of 1.
    """
    horizon = settings.by_day().horizon
    items = materialize_large(
        _item_totals(observations(sales), as_of_date, as_of_date - timedelta(horizon))
    )
    factors, weekday_factors, recent_factors = run_concurrently(
        sales.sparkSession,
        *(
            partial(fit_fn, items)
            for fit_fn in (_fit_factors, _weekday_factors, _recent_factors)
        ),
    )

    def predict(df: DataFrame) -> DataFrame:
        joined = _with_factors(df, factors).join(
            recent_factors, ["is_future", "product_id"], "left"
        )
        level_expr = (
            f"greatest((units + {PRIOR_SALES} * usual) / (sales + {PRIOR_SALES}), 0)"
        )
        yhat_expr = f"{level_expr} * coalesce(recent, 1) * coalesce(get(weekdays, weekday(ds)), 1)"
        return joined.join(weekday_factors, "is_future", "left").select(
            "*", *columns(yhat=yhat_expr)
        )

    latest_sale_holdout = items.filter(f"sales < {settings.min_observations}").select(
        "is_future",
        *ITEM_KEY,
        "latest.*",
        *columns(sales="sales - 1", units="units - latest.quantity", habit="habit"),
    )
    residuals = predict(latest_sale_holdout).select(
        "is_future", *columns(miss=f"round((quantity - yhat) / {_STDDEV_EXPR}, 3)")
    )
    quantiles = dict(
        low=(1 - settings.interval_width) / 2, high=(1 + settings.interval_width) / 2
    )
    bounds = materialize_small(
        exact_quantiles(residuals, "miss", quantiles, per=["is_future"])
    )

    date_expr = f"date_add(DATE'{as_of_date}', step - IF(is_future, 0, {horizon}))"
    forecast_grid = _get_sparse_items(inventory, items, settings).selectExpr(
        "*", f"explode(sequence(1, {horizon})) AS step"
    )
    interval_exprs = dict(
        yhat_lower=f"yhat + least(low, 0) * {_STDDEV_EXPR}",
        yhat_upper=f"yhat + greatest(high, 0) * {_STDDEV_EXPR}",
    )
    predictions = predict(forecast_grid.select("*", *columns(ds=date_expr))).join(
        bounds, "is_future", "left"
    )
    return predictions.select(
        *ITEM_DAY_KEY, "is_future", "observations", "yhat", *columns(**interval_exprs)
    )


def _item_totals(
    sales: DataFrame, as_of_date: date, backtest_cutoff: date
) -> DataFrame:
    """Aggregate sales per model and item.

    Returns `sales` and `units` (overall, by weekday and recent), the frequency bucket `habit` and the `latest` sale.
    """
    age_expr = (
        f"datediff(IF(is_future, DATE'{as_of_date}', DATE'{backtest_cutoff}'), ds)"
    )
    period_filters = {
        f"day{weekday}": f"weekday(ds) = {weekday}" for weekday in range(7)
    } | {"recent": f"{age_expr} < {RECENT_DAYS}"}
    # Pack the date and a hash tie-breaker into one numeric sort key, so Spark can use hash aggregation.
    recency_expr = (
        "shiftleft(bigint(unix_date(ds)), 32) + hash(store_id, product_id, quantity)"
    )
    return (
        sales.selectExpr(
            "*",
            f"explode(IF(ds > DATE'{backtest_cutoff}', array(true), array(true, false))) AS is_future",
        )
        .groupBy("is_future", *ITEM_KEY)
        .agg(
            *columns(
                sales="count(*)",
                units="double(sum(quantity))",
                habit="int(log2(count(*)))",
            ),
            *columns(
                latest=f"struct(max(ds) AS ds, max_by(quantity, {recency_expr}) AS quantity)"
            ),
            *columns(
                **{
                    f"{name}_sales": f"count_if({predicate})"
                    for name, predicate in period_filters.items()
                }
            ),
            *columns(
                **{
                    f"{name}_units": total(f"IF({predicate}, quantity, 0)")
                    for name, predicate in period_filters.items()
                }
            ),
        )
    )


def _fit_factors(items: DataFrame) -> dict[str, DataFrame]:
    """Fit a lookup table for each of the `FACTORS`, weighting items by credibility so best sellers don't dominate."""
    factors = {}
    weight_expr = f"sales / (sales + {PRIOR_SALES})"
    for name in [*FACTORS] * NUM_ITERATIONS:
        is_refit = name in factors
        mean_expr = (
            f"least(units / sales, {BULK_FACTOR} * usual)"
            if is_refit
            else "units / sales"
        )
        other_factors_expr = f"usual / {name}_factor" if is_refit else "usual"
        # The chain factor sets the quantity scale, so it isn't shrunk, only kept positive.
        prior = PRIOR_UNITS if FACTORS[name] else 1e-9
        ratio_expr = f"(sum({weight_expr} * greatest({mean_expr}, 0)) + {prior}) / (sum({weight_expr} * {other_factors_expr}) + {prior})"
        groups = _with_factors(items, factors).groupBy("is_future", *FACTORS[name])
        factors[name] = materialize_small(
            groups.agg(*columns(**{f"{name}_factor": ratio_expr}))
        )
    return factors


def _with_factors(items: DataFrame, factors: dict[str, DataFrame]) -> DataFrame:
    """Join each factor table and multiply the factors to get the baseline column `usual`."""
    joined = reduce(
        lambda df, name: df.join(factors[name], ["is_future", *FACTORS[name]], "left"),
        factors,
        items,
    )
    return joined.select(
        "*",
        *columns(
            usual=" * ".join(
                ["1D", *(f"coalesce({name}_factor, 1)" for name in factors)]
            )
        ),
    )


def _demand_index_expr(period: str, prior_units: int) -> str:
    """Return a SQL expression for the smoothed ratio of a period's actual units to those expected from item means."""
    actual_expr, expected_expr = (
        f"greatest(sum({units_expr}), 0)"
        for units_expr in (f"{period}_units", f"{period}_sales * units / sales")
    )
    return f"({actual_expr} + {prior_units}) / ({expected_expr} + {prior_units})"


def _weekday_factors(items: DataFrame) -> DataFrame:
    indexes_sql = ", ".join(
        _demand_index_expr(f"day{weekday}", RECENT_PRIOR_UNITS) for weekday in range(7)
    )
    return materialize_small(
        items.groupBy("is_future").agg(*columns(weekdays=f"array({indexes_sql})"))
    )


def _recent_factors(items: DataFrame) -> DataFrame:
    index_expr = _demand_index_expr("recent", RECENT_PRIOR_UNITS)
    return materialize_small(
        items.groupBy("is_future", "product_id").agg(*columns(recent=index_expr))
    )


def _get_sparse_items(
    inventory: DataFrame, items: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Return inventory items with too few `observations`, one row per item and model, with that model's aggregates."""
    observation_counts = items.filter("is_future").selectExpr(
        *ITEM_KEY, "sales AS observations"
    )
    return (
        inventory.select(*ITEM_KEY)
        .join(observation_counts, ITEM_KEY, "left")
        .filter(f"coalesce(observations, 0) < {settings.min_observations}")
        .selectExpr("*", "explode(array(false, true)) AS is_future")
        .join(
            items.select("is_future", *ITEM_KEY, "sales", "units", "habit"),
            ["is_future", *ITEM_KEY],
            "left",
        )
        .fillna(0, ["observations", "sales", "units", "habit"])
    )
