"""Tests that the forecast model recovers known patterns and beats the mean baseline on held-out sales."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from shelfshift import ForecastSettings
from shelfshift.forecasting import seasonal, series
from shelfshift.forecasting.fitting import fit
from shelfshift.jobs import forecasts, sql
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.tables import InputError
from tests.chains import TODAY, days_ago
from tests.support import assert_same_rows, fetch_rows, get_sample_folder

SALES_SCHEMA = "sale_date DATE, store_id LONG, product_id LONG, quantity DOUBLE"


def create_sales_df(spark, *patterns, days=210):
    """Create one sales series per pattern, where a pattern maps a zero-based day index to a quantity."""
    rows = [
        (days_ago(days - 1 - day), 1, product, float(pattern(day)))
        for product, pattern in enumerate(patterns)
        for day in range(days)
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def get_future_predictions(rows, product_id=0):
    return [
        row.yhat
        for row in sorted(rows)
        if row.is_future and row.product_id == product_id
    ]


@pytest.mark.parametrize("seasonality", ["additive", "multiplicative"])
def test_constant_series_produce_constant_forecasts(spark, seasonality):
    constants = [5, 0, -3, 10**9]
    sales_df = create_sales_df(
        spark, *(lambda day, value=value: value for value in constants), days=10
    )
    single_day_df = spark.createDataFrame([(TODAY, 1, 4, 2.0)] * 5000, SALES_SCHEMA)
    rows = seasonal.forecast(
        sales_df.union(single_day_df), ForecastSettings(seasonality=seasonality)
    ).collect()
    assert len(rows) == 4 * 24 + 15
    assert all(
        row.yhat == pytest.approx([*constants, 2][row.product_id], rel=1e-4)
        for row in rows
    )


@pytest.mark.parametrize(
    ("seasonality", "pattern"),
    [
        ("multiplicative", lambda day: (20 + day / 10) * (1.5 if day % 7 == 2 else 1)),
        ("additive", lambda day: 20 + day / 10 + (9 if day % 7 == 2 else 0)),
        (
            "multiplicative",
            lambda day: 40 * (1 + 0.3 * math.sin(2 * math.pi * day / 365.25)),
        ),
        ("multiplicative", lambda day: 30 + max(day - 384, 0) / 10),
    ],
    ids=["weekday factor", "weekday offset", "yearly wave", "bending trend"],
)
def test_forecast_extrapolates_known_patterns(spark, seasonality, pattern):
    rows = seasonal.forecast(
        create_sales_df(spark, pattern, days=800),
        ForecastSettings(seasonality=seasonality),
    ).collect()
    assert get_future_predictions(rows) == pytest.approx(
        [pattern(day) for day in range(800, 814)], rel=0.02
    )


def test_upward_trend_continues_and_downward_trend_is_clipped_at_zero(spark):
    rows = seasonal.forecast(
        create_sales_df(spark, lambda day: 5 + day, lambda day: 64 - day, days=60)
    ).collect()
    assert get_future_predictions(rows, 0) == pytest.approx(range(65, 79), rel=0.02)
    assert get_future_predictions(rows, 1) == pytest.approx(
        [4, 3, 2, 1, *[0] * 10], abs=0.2
    )


def test_forecast_includes_campaign_and_holiday_effects(spark):
    def pattern(day):
        return 10 * (1 + (day % 11 == 3) - 0.5 * (day % 27 == 0))

    start_date = days_ago(209)
    campaigns = [
        (start_date + timedelta(day), 1, 0, 250.0) for day in range(3, 230, 11)
    ]
    holidays = [(start_date + timedelta(day), "Quiet Day") for day in range(0, 230, 27)]
    rows = seasonal.forecast(
        create_sales_df(spark, pattern),
        campaigns=spark.createDataFrame(
            campaigns * 2, "ds DATE, store_id LONG, product_id LONG, leaflets DOUBLE"
        ),
        holidays=spark.createDataFrame(holidays * 2, "ds DATE, holiday STRING"),
    ).collect()
    assert get_future_predictions(rows) == pytest.approx(
        [pattern(day) for day in range(210, 224)], rel=0.02
    )


def test_settings_control_min_history_horizon_and_interval_width(spark):
    sales_df = create_sales_df(spark, lambda day: day % 3, days=6)
    assert seasonal.forecast(sales_df).collect() == []
    narrow, wide = (
        sorted(
            seasonal.forecast(sales_df, ForecastSettings(3, 6, width))
            .filter("is_future")
            .collect()
        )
        for width in (0.5, 0.95)
    )
    assert [row.ds for row in narrow] == [
        days_ago(-days_ahead) for days_ahead in (1, 2, 3)
    ]
    for inner, outer in zip(narrow, wide):
        assert (
            outer.yhat_lower
            < inner.yhat_lower
            < inner.yhat
            == outer.yhat
            < inner.yhat_upper
            < outer.yhat_upper
        )


def test_edge_case_series_get_independent_forecasts_with_finite_ordered_bounds(
    spark, odd_folder, shuffled_folder
):
    rows = forecasts.promotion_holiday_forecast(spark, odd_folder).collect()
    columns = "store_id, product_id, ds, is_future, promotion, discount, holiday_names IS NOT NULL"
    expected = fetch_rows(
        odd_folder, f"SELECT {columns} FROM ({sql.load_statement('forecast_frame')})"
    )
    assert_same_rows((row[:7] for row in rows), expected)
    assert all(
        -math.inf < row.yhat_lower <= row.yhat <= row.yhat_upper < math.inf
        for row in rows
    )

    data = DataFolder(spark, shuffled_folder)
    single_store_df = seasonal.forecast(
        data.sales.filter("store_id = 2"),
        campaigns=data.campaigns,
        holidays=data.holidays,
    )
    assert_same_rows(
        single_store_df.collect(), [row for row in rows if row.store_id == 2]
    )


def test_models_beat_mean_baseline_in_sample(spark):
    folder = get_sample_folder("sf0.01")
    observed_df = series.observations(DataFolder(spark, folder).sales)

    def compute_metrics(job):
        joined_df = job(spark, folder).join(observed_df, series.ITEM_DAY_KEY)
        with_mean_df = joined_df.selectExpr(
            "*", f"avg(quantity) {series.SERIES_WINDOW} AS mean"
        )
        return with_mean_df.selectExpr(
            "sum(pow(quantity - yhat, 2)) AS model",
            "sum(pow(quantity - mean, 2)) AS baseline",
            "avg(int(quantity BETWEEN yhat_lower AND yhat_upper)) AS inside",
        ).first()

    base_metrics = compute_metrics(forecasts.demand_forecast)
    promo_metrics = compute_metrics(forecasts.promotion_holiday_forecast)
    assert (
        base_metrics.model <= 0.8 * base_metrics.baseline
        and promo_metrics.model <= 0.9 * base_metrics.model
    )
    assert 0.7 <= base_metrics.inside <= 0.95 and 0.7 <= promo_metrics.inside <= 0.95


def test_model_beats_mean_baseline_on_held_out_sales(spark):
    rows = forecasts.forecast_backtest(spark, get_sample_folder("sf0.01")).collect()
    num_test_rows = sum(row.test_rows for row in rows)
    assert num_test_rows >= 2000
    assert sum(row.test_rows * (row.baseline_mae - row.model_mae) for row in rows) > 0
    assert 0.55 <= sum(row.inside_interval for row in rows) / num_test_rows <= 0.95


def test_backtest_does_not_leak_test_rows_into_training(spark):
    sales_df = create_sales_df(spark, lambda day: 4 if day < 16 else 9, days=30)
    short_history_df = spark.createDataFrame(
        [(days_ago(age), 1, 1, 1.0) for age in range(23)] + [(None, 1, 1, 1.0)],
        SALES_SCHEMA,
    )
    edge_cases_df = spark.createDataFrame(
        [(days_ago(20), 1, 2, None)] * 12 + [(TODAY, 1, 0, 9.0)], SALES_SCHEMA
    )
    rows = seasonal.backtest(
        sales_df.union(short_history_df).union(edge_cases_df)
    ).collect()
    assert rows == [(1, 0, 16, 15, 5.0, pytest.approx(5, rel=1e-4), 0)]


def test_missing_quantity_column_raises_input_error(spark, tmp_path):
    create_sales_df(spark, abs, days=3).drop("quantity").write.parquet(
        str(tmp_path / "sales_history.parquet")
    )
    with pytest.raises(InputError, match="lacks the column quantity"):
        forecasts.demand_forecast(spark, str(tmp_path))


@pytest.mark.parametrize("seasonality", ["additive", "multiplicative"])
def test_fit_stays_finite_on_erratic_series(seasonality):
    """Fit synthetic series with gaps of centuries, billions of repeated rows, huge spikes and values that cancel out."""
    rng = np.random.default_rng(1)
    shape = (4000, 12)
    day = np.cumsum(rng.choice([1, 1, 1, 7, 365, 100_000], shape), axis=1)
    count = rng.choice([1, 1, 3, 10**9], shape) * (
        np.arange(12) < rng.integers(1, 12, (shape[0], 1))
    )
    mean = rng.choice([0.0, 0.0, 1.0, -1.0, 5.0, 1e12], shape)
    regressors = rng.choice([0.0, 0.0, 1.0], (*shape, 2))
    fitted = fit(
        day,
        count,
        mean,
        np.zeros(shape),
        regressors,
        ForecastSettings(seasonality=seasonality),
    )
    assert all(np.isfinite(values).all() for values in fitted)


def test_ten_harmonics_recover_a_short_yearly_peak_that_three_miss(spark):
    def pattern(day):
        return 20 * (1 + math.exp(-(((day % 365.25 - 76) / 20) ** 2)))

    sales_df = create_sales_df(spark, pattern, days=800)
    expected = [pattern(day) for day in range(800, 814)]
    assert get_future_predictions(
        seasonal.forecast(sales_df).collect()
    ) == pytest.approx(expected, rel=0.02)
    low_order_df = seasonal.forecast(
        sales_df, ForecastSettings(yearly_harmonics=3, trend_bends=0)
    )
    assert get_future_predictions(low_order_df.collect()) != pytest.approx(
        expected, rel=0.1
    )


@pytest.mark.parametrize(
    ("frequency", "dates"),
    [
        ("weekly", [date(2025, 1, 27), date(2025, 2, 3)]),
        ("monthly", [date(2025, 2, 20), date(2025, 3, 20)]),
    ],
)
def test_future_dates_follow_frequency_and_prediction_interval_widens(
    spark, frequency, dates
):
    campaign_rows = [
        (days_ago(-days_ahead), 1, 0, days_ahead) for days_ahead in range(1, 99)
    ]
    campaigns_df = spark.createDataFrame(
        campaign_rows, "ds DATE, store_id LONG, product_id LONG, push LONG"
    )
    forecast_df = seasonal.forecast(
        create_sales_df(spark, lambda day: day % 5),
        ForecastSettings(2, frequency=frequency),
        campaigns_df,
    )
    last, *future = sorted(forecast_df.collect())[209:]
    assert [(row.ds, row.push) for row in future] == [
        (day, (day - TODAY).days) for day in dates
    ]
    assert (
        last.yhat_upper - last.yhat
        < future[0].yhat_upper - future[0].yhat
        < future[1].yhat_upper - future[1].yhat
    )


def test_custom_regressor_is_fitted_and_saved_models_predict_without_sales(
    spark, tmp_path
):
    def temperature(day):
        return day * 37 % 11

    campaign_rows = [
        (days_ago(209 - day), 1, 0, 0.0, temperature(day)) for day in range(224)
    ]
    campaigns_df = spark.createDataFrame(
        campaign_rows,
        "ds DATE, store_id LONG, product_id LONG, promotion DOUBLE, `air temp` INT",
    )
    for folder in ("data", "later"):
        campaigns_df.write.parquet(str(tmp_path / folder / "demand_regressors.parquet"))
    sales_df = create_sales_df(spark, lambda day: 20 + temperature(day))
    sales_df.withColumn("quantity", sales_df.quantity.cast("long")).write.parquet(
        f"{tmp_path}/data/sales_history.parquet"
    )

    def fit_regressor_weights(**options):
        terms_df = forecasts.demand_drivers(
            spark, str(tmp_path / "data"), str(tmp_path), **options
        )
        return dict(
            terms_df.filter("kind = 'regressor'").select("term", "weight").collect()
        )

    assert fit_regressor_weights(regressors="promotion") == {"promotion": 0}
    assert fit_regressor_weights() == {
        "promotion": 0,
        "air temp": pytest.approx(0.05, rel=0.02),
    }
    predictions = sorted(
        forecasts.saved_model_forecast(
            spark, str(tmp_path / "later"), str(tmp_path)
        ).collect()
    )
    assert [row.yhat for row in predictions] == pytest.approx(
        [20 + temperature(day) for day in range(210, 224)], rel=0.01
    )


def test_saved_model_terms_reproduce_fitted_values_and_forecast(
    spark, odd_folder, tmp_path
):
    terms = defaultdict(lambda: defaultdict(dict))
    sale_dates = defaultdict(list)
    for row in forecasts.demand_drivers(spark, odd_folder, str(tmp_path)).collect():
        terms[row[:2]][row.kind][row.term] = row.weight
    for *item_key, day in fetch_rows(
        odd_folder,
        "SELECT store_id, product_id, sale_date FROM sales_history ORDER BY 3",
    ):
        sale_dates[tuple(item_key)] += [day] if day else []
    holidays = set(fetch_rows(odd_folder, "SELECT ds, holiday FROM holidays"))
    fitted = forecasts.promotion_holiday_forecast(spark, odd_folder).collect()

    for row in (row for row in fitted if not row.is_future and row.yhat > 0):
        model, observed_dates = terms[row[:2]], sale_dates[row[:2]]
        knot_indices = [
            -1,
            *(
                round(changepoint * (math.floor(0.8 * len(observed_dates)) - 1) / 25)
                for changepoint in range(26)
            ),
        ]
        knots = sorted({observed_dates[index] for index in knot_indices})
        assert set(model["trend"]) == set(map(str, knots)) and set(
            model["holiday"]
        ) == {"Lanterns", "Éclat", "Oars"}
        assert (
            sum(model["weekday"].values()) == pytest.approx(0, abs=1e-9)
            and len(model["yearly"]) == 20
        )

        angle = 2 * math.pi * (row.ds - date(1970, 1, 1)).days / 365.25
        fourier_terms = {
            f"{func.__name__}{n}": func(n * angle)
            for func in (math.sin, math.cos)
            for n in range(1, 11)
        }
        effect = sum(
            weight * fourier_terms[term] for term, weight in model["yearly"].items()
        )
        effect += sum(
            weight
            for name, weight in model["holiday"].items()
            if (row.ds, name) in holidays
        )
        effect += sum(weight * row[name] for name, weight in model["regressor"].items())
        effect += model["weekday"][str(row.ds.isoweekday())]
        levels = [model["trend"][str(knot)] for knot in knots]
        trend = np.interp(
            row.ds.toordinal(), [knot.toordinal() for knot in knots], levels
        )
        assert trend * (1 + effect) == pytest.approx(row.yhat, abs=1e-6)
    saved_forecast = spark.read.parquet(
        str(tmp_path / "model_forecast.parquet")
    ).collect()
    assert_same_rows(
        saved_forecast, [(*row[:3], *row[-3:]) for row in fitted if row.is_future]
    )
