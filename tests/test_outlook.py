"""Tests for forecast frequencies, the stockout outlook and the cold-start forecast."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate

import pandas as pd
import pytest

from shelfshift import ForecastSettings
from shelfshift.cli import main
from shelfshift.forecasting import series
from shelfshift.jobs import forecasts
from shelfshift.settings import SettingError
from tests import chains
from tests.chains import TODAY, days_ago
from tests.support import (
    assert_same_rows,
    fetch_rows,
    get_sample_folder,
    write_data_folder,
)

OFFSETS = {
    "daily": pd.offsets.Day(),
    "every 3 days": pd.offsets.Day(3),
    "2 Weeks": pd.offsets.Day(14),
    "business days": pd.offsets.BDay(),
    "3B": pd.offsets.BDay(3),
    "friday": pd.offsets.Week(weekday=4),
    "2W": pd.offsets.Week(2, weekday=6),
    "W-TUE": pd.offsets.Week(weekday=1),
    "5 months": pd.DateOffset(months=5),
    "yearly": pd.DateOffset(years=1),
    "month-start": pd.offsets.MonthBegin(),
    "2ME": pd.offsets.MonthEnd(2),
    "QS": pd.offsets.QuarterBegin(startingMonth=1),
    "quarter ends": pd.offsets.QuarterEnd(),
    "year_start": pd.offsets.YearBegin(),
    "year end": pd.offsets.YearEnd(),
}


def test_horizon_dates_match_pandas_offsets(spark):
    start_dates = [
        date(2023, 12, 23) + timedelta(step)
        for step in (*range(12), 39, 68, 69, 99, 100)
    ]
    horizon_exprs = [
        series.horizon_dates("value", ForecastSettings(7, frequency=name))
        for name in OFFSETS
    ]
    for day, *actual in (
        spark.createDataFrame(start_dates, "DATE")
        .selectExpr("value", *horizon_exprs)
        .collect()
    ):
        assert actual == [
            [(day + step * offset).date() for step in range(1, 8)]
            for offset in OFFSETS.values()
        ]


@pytest.mark.parametrize(
    "frequency", ["", "hourly", "0 days", "-1 days", "days 3", "week end"]
)
def test_rejects_unknown_frequency(frequency, capsys):
    with pytest.raises(SettingError):
        ForecastSettings(frequency=frequency)
    assert (
        main(["stockout_outlook", "--data-dir=none", f"--frequency={frequency}"]) == 2
    )
    assert (
        f"Unknown frequency '{frequency}'. Give one of day, week, business day"
        in capsys.readouterr().err
    )


def test_outlook_starts_from_global_latest_sale_and_includes_weekend_demand(
    spark, tmp_path
):
    """TODAY is a Monday. Product 1 sells 2 units a day, product 2 has no recent sales, and product 3 only has returns."""
    profiles = {1: (0, 2), 2: (200, 3), 3: (0, -1)}
    sales = [
        (days_ago(age + n), 1, product, units, None, None)
        for product, (age, units) in profiles.items()
        for n in range(10)
    ]
    folder = write_data_folder(
        tmp_path, sales_history=sales, inventory=[(1, 1, 11, None), (1, 3, -4, None)]
    )
    rows = sorted(forecasts.stockout_outlook(spark, folder).collect())
    day_offsets = [1, 2, 3, 4, 7, 8, 9, 10, 11, 14, 15, 16, 17, 18]
    expected = [
        (1, 1, days_ago(-n), 11, 2.0, 2.0 * n, max(2 * n - 11, 0), days_ago(-6))
        for n in day_offsets
    ]
    expected += [
        (1, 2, days_ago(-n), 0, 3.0, 3.0 * n, 3 * n, days_ago(-1)) for n in day_offsets
    ]
    expected += [
        (1, 3, days_ago(-n), -4, -1.0, 0.0, 4, days_ago(-1)) for n in day_offsets
    ]
    assert_same_rows(rows, expected)


def test_outlook_matches_cumulative_daily_forecast(spark, odd_folder):
    daily_forecasts = defaultdict(dict)
    for row in (
        forecasts.demand_forecast(spark, odd_folder, ForecastSettings(260))
        .where("is_future")
        .collect()
    ):
        daily_forecasts[row[:2]][row.ds] = row.yhat
    stock = {row[:2]: row[2] or 0 for row in chains.make_edge_case_chain()["inventory"]}
    days = [days_ago(-n) for n in range(1, 40)]
    expected = []
    for item, yhat in daily_forecasts.items():
        cum_demand, on_hand = dict(
            zip(days, accumulate(max(yhat[day], 0.0) for day in days))
        ), stock.get(item, 0)
        stockout_date = next((day for day in days if cum_demand[day] > on_hand), None)
        for day in (date(2025, 1, 31), date(2025, 2, 28)):
            expected.append(
                (
                    *item,
                    day,
                    on_hand,
                    yhat[day],
                    cum_demand[day],
                    round(max(cum_demand[day] - on_hand, 0)),
                    stockout_date,
                )
            )
    outlook_df = forecasts.stockout_outlook(
        spark, odd_folder, ForecastSettings(2, frequency="month end")
    )
    assert_same_rows(outlook_df.collect(), expected)
    assert {row[-1] is None for row in expected} == {True, False}


def test_outlook_and_cold_start_are_empty_when_all_sale_dates_are_null(spark, tmp_path):
    folder = write_data_folder(
        tmp_path,
        sales_history=[(None, 1, 1, 5, None, None)] * 12,
        inventory=[(1, 1, 3, None)],
    )
    for job in (forecasts.stockout_outlook, forecasts.cold_start_forecast):
        result_df = job(spark, folder)
        assert len(result_df.columns) == 8 and result_df.collect() == []


def test_cold_start_forecasts_sparse_items_without_holdout_leakage(
    spark, odd_folder, tmp_path
):
    tables = chains.make_edge_case_chain()
    rows = forecasts.cold_start_forecast(spark, odd_folder).collect()
    sale_counts = Counter(row[1:3] for row in tables["sales_history"] if row[0])
    sparse_items = [row[:2] for row in tables["inventory"] if sale_counts[row[:2]] < 10]
    expected = [
        (*item, days_ago(age), age < 0, sale_counts[item])
        for item in sparse_items
        for age in range(-14, 14)
    ]
    assert_same_rows((row[:5] for row in rows), expected)
    assert all(
        -math.inf < row.yhat_lower <= row.yhat <= row.yhat_upper < math.inf
        for row in rows
    )

    def inflate_holdout(day, store, product, quantity, *amounts):
        return (
            day,
            store,
            product,
            500 if day and day > days_ago(14) else quantity,
            *amounts,
        )

    folder = write_data_folder(
        tmp_path,
        **tables
        | dict(
            sales_history=[inflate_holdout(*row) for row in tables["sales_history"]]
        ),
    )
    inflated_rows = forecasts.cold_start_forecast(spark, folder).collect()
    assert_same_rows(
        *(
            [row for row in result if not row.is_future]
            for result in (inflated_rows, rows)
        )
    )
    assert sum(row.yhat for row in inflated_rows) > 2 * sum(row.yhat for row in rows)


def test_unsold_item_forecast_multiplies_store_and_product_effects(spark, tmp_path):
    items = [
        (store, product)
        for store in range(1, 7)
        for product in range(1, 7)
        if (store, product) != (5, 6)
    ]
    sales = [
        (days_ago(age), *item, 10 * item[0] * item[1], None, None)
        for item in items
        for age in (0, 20)
    ]
    folder = write_data_folder(
        tmp_path, sales_history=sales, inventory=[(5, 6, 0, TODAY)]
    )
    rows = forecasts.cold_start_forecast(spark, folder).collect()
    assert [row.yhat for row in rows] == pytest.approx([300] * 28, rel=0.05)


def test_pooled_model_outperforms_item_mean_baseline(spark):
    folder = get_sample_folder("sf0.01")
    backtest = {
        row[:3]: row
        for row in forecasts.cold_start_forecast(spark, folder)
        .where("NOT is_future")
        .collect()
    }
    train_filter = "sale_date <= (SELECT max(sale_date) - 14 FROM sales_history)"
    mean_expr = f"coalesce(avg(coalesce(quantity, 0)) FILTER ({train_filter}) OVER (PARTITION BY store_id, product_id), 0.01)"
    sales = fetch_rows(
        folder,
        f"SELECT store_id, product_id, sale_date, coalesce(quantity, 0), {mean_expr} FROM sales_history",
    )
    cases = [(backtest[sale[:3]], *sale[3:]) for sale in sales if sale[:3] in backtest]
    squared_errors = [
        ((actual - row.yhat) ** 2, (actual - item_mean) ** 2)
        for row, actual, item_mean in cases
    ]
    pooled_sse, baseline_sse = map(sum, zip(*squared_errors))
    assert len(cases) >= 500 and pooled_sse <= 0.75 * baseline_sse
    assert (
        0.7
        <= sum(row.yhat_lower <= actual <= row.yhat_upper for row, actual, _ in cases)
        / len(cases)
        <= 0.95
    )
