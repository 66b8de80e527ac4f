"""Tests for the demand series DataFrame: edge-case input, query plans and shuffle volume."""

from collections import Counter
from datetime import date, timedelta
from unittest.mock import Mock

import pytest

from shelfshift.forecasting import series
from shelfshift.jobs import forecasts, sql
from shelfshift.settings import ForecastSettings
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    count_shuffled_rows,
    write_data_folder,
)

MONDAY = date(2025, 3, 3)
TASK_CONFIGS = [
    series.SeriesPartitioning(2),
    series.SeriesPartitioning(2, range(1024)),
    series.SeriesPartitioning(2, mostly_busy=True),
]


def date_from_offset(offset):
    return None if offset is None else MONDAY + timedelta(offset)


def make_sale_row(offset, store=1, product=1, quantity=2):
    return date_from_offset(offset), store, product, quantity, None, None


def make_promotion_row(offset, promotion=1.0, discount=None, store=1, product=1):
    return date_from_offset(offset), store, product, promotion, discount


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_no_aggregation_after_horizon_is_added(spark, odd_folder, capsys):
    downstream_plan, generate_node, _ = get_query_plan(
        forecasts.forecast_frame(spark, odd_folder), capsys
    ).partition("Generate")
    assert generate_node and "Aggregate" not in downstream_plan


def test_each_horizon_date_appears_once_regardless_of_promotion_dates(spark, tmp_path):
    promotion_offsets = [
        [],
        [0],
        [1],
        [14],
        [15],
        [-30, 3, 3, 4, 9, 40],
        range(-2, 17),
        [None],
    ]
    folder = write_data_folder(
        tmp_path,
        sales_history=[
            make_sale_row(-2 * i, store)
            for store in range(len(promotion_offsets))
            for i in range(10)
        ],
        demand_regressors=[
            make_promotion_row(offset, store=store)
            for store, offsets in enumerate(promotion_offsets)
            for offset in offsets
        ],
    )
    assert_matches_sql(
        forecasts.forecast_frame(spark, folder),
        folder,
        sql.load_statement("forecast_frame"),
    )


@pytest.mark.parametrize(
    ("frequency", "ahead"), [("friday", [4, 11, 18]), ("2 business days", [2, 4, 8])]
)
def test_excludes_promotions_between_horizon_dates(spark, tmp_path, frequency, ahead):
    promotions = [make_promotion_row(offset) for offset in (1, 4, 5, 6, 30)]
    folder = write_data_folder(
        tmp_path, sales_history=[make_sale_row(0)] * 10, demand_regressors=promotions
    )
    future_df = forecasts.forecast_frame(
        spark, folder, ForecastSettings(3, frequency=frequency)
    ).filter("is_future")
    assert sorted(future_df.select("ds", "promotion").collect()) == [
        (date_from_offset(offset), offset == 4) for offset in ahead
    ]


def make_steady_sales():
    return [make_sale_row(-age, store) for store in range(30) for age in range(12)]


def test_sales_and_promotions_are_shuffled_once(spark, tmp_path):
    sales = make_steady_sales()
    promotions = [make_promotion_row(-1), make_promotion_row(3)]
    series_df = forecasts.forecast_frame(
        spark,
        write_data_folder(tmp_path, sales_history=sales, demand_regressors=promotions),
    )
    assert count_shuffled_rows(series_df) == {
        "product_id, store_id": len(sales) + len(promotions)
    }


def test_hot_key_is_preaggregated_to_one_row_per_day(spark, tmp_path):
    steady_sales = make_steady_sales()
    hot_key_sales = [make_sale_row(-age, product=2) for age in range(5)] * 40
    folder = write_data_folder(tmp_path, sales_history=steady_sales + hot_key_sales)
    series_df = forecasts.forecast_frame(spark, folder)
    assert count_shuffled_rows(series_df) == {
        "store_id, product_id, ds": len(hot_key_sales),
        "product_id, store_id": len(steady_sales) + 5,
    }
    assert_matches_sql(series_df, folder, sql.load_statement("forecast_frame"))


@pytest.mark.parametrize(
    "tasks", TASK_CONFIGS, ids=["none busy", "busy buckets", "mostly busy"]
)
def test_aggregation_includes_null_keys_and_duplicate_rows(
    spark, tmp_path, monkeypatch, tasks
):
    monkeypatch.setattr(series, "tasks_for", lambda *_: tasks)
    items = [(1, 1), (None, 1), (1, None), (None, None)]
    sales = []
    promotions = []
    for item in items:
        sales += (
            [make_sale_row(-3, *item)] * 8
            + [make_sale_row(0, *item, quantity=None)] * 2
            + [make_sale_row(None, *item)]
        )
        promotions += [
            make_promotion_row(0, 1.0, None, *item),
            make_promotion_row(0, -1.0, float("nan"), *item),
        ]
        promotions += [
            make_promotion_row(2, None, -0.5, *item),
            make_promotion_row(-1, 1.0, 1.0, *item),
            make_promotion_row(None, 1.0, 1.0, *item),
        ] * 2
    short_history = [make_sale_row(0, store=2)] * 9 + [make_sale_row(None, store=2)]
    unmatched_promotions = [make_promotion_row(1, store=3)] * 10
    folder = write_data_folder(
        tmp_path,
        sales_history=sales + short_history,
        demand_regressors=promotions + unmatched_promotions,
    )
    expected = [
        (date_from_offset(-3), False, 8, 16, 0.0, 0.0, None),
        (date_from_offset(0), False, 2, 0, 1.0, 0.0, None),
        (date_from_offset(1), True, 0, None, 0.0, 0.0, None),
        (date_from_offset(2), True, 0, None, 0.0, -0.5, None),
    ]
    series_df = forecasts.forecast_frame(spark, folder, ForecastSettings(horizon=2))
    assert Counter(map(tuple, series_df.collect())) == Counter(
        (*item, *row) for item in items for row in expected
    )


def test_preaggregation_does_not_change_backtest(spark, odd_folder, monkeypatch):
    expected = forecasts.forecast_backtest(spark, odd_folder).collect()
    for partitioning in TASK_CONFIGS:
        monkeypatch.setattr(series, "tasks_for", Mock(return_value=partitioning))
        assert_same_rows(
            forecasts.forecast_backtest(spark, odd_folder).collect(), expected
        )


@pytest.mark.parametrize("repeats", [200, 3000])
def test_all_sales_are_preaggregated_when_same_day_rows_are_common(
    spark, tmp_path, capsys, repeats
):
    steady_sales = make_steady_sales()
    sales = steady_sales + (sorted(steady_sales) * 10)[:repeats]
    series_df = forecasts.forecast_frame(
        spark, write_data_folder(tmp_path, sales_history=sales)
    )
    assert "row_number" not in get_query_plan(series_df, capsys)
    assert count_shuffled_rows(series_df) == {
        "store_id, product_id, ds": len(sales),
        "product_id, store_id": len(steady_sales),
    }
