"""Tests that a longer sales history increases partition count rather than partition size, without changing forecasts."""

import re
from unittest.mock import Mock

import pytest

from shelfshift import cluster
from shelfshift.forecasting import demand
from shelfshift.jobs import forecasts, rebalancing
from tests.support import assert_same_rows, fetch_rows


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_item_shuffle_partition_counts(plan):
    """Return the partition count of each shuffle by store and product."""
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\([^)]*product_id[^)]*, (\d+)\)", plan
        )
    ]


@pytest.fixture
def small_tasks(odd_folder, monkeypatch):
    """Return a function that limits each task to a third of the sales rows, fewer than it normally gets in the test session."""
    ((num_sales,),) = fetch_rows(odd_folder, "SELECT count(*) FROM sales_history")
    return lambda: monkeypatch.setattr(cluster, "TASK_ROWS", num_sales // 3)


@pytest.fixture
def assert_spreads(spark, odd_folder, small_tasks, capsys):
    """Return a function that asserts a job's shuffle partitions scale with the sales row count.

    It also checks the number of shuffles by item and that the output rows are unchanged.
    """

    def check(job, num_shuffles):
        expected = job(spark, odd_folder).collect()
        small_tasks()
        result_df = job(spark, odd_folder)
        partition_counts = get_item_shuffle_partition_counts(
            get_query_plan(result_df, capsys)
        )
        assert len(partition_counts) == num_shuffles and min(
            partition_counts
        ) >= 3 > cluster.get_num_partitions(spark)
        assert_same_rows(result_df.collect(), expected)

    return check


def test_saved_model_parameters_are_not_shuffled_with_forecast_dates(
    spark, odd_folder, many_partitions, tmp_path, monkeypatch, capsys
):
    forecasts.demand_drivers(spark, odd_folder, str(tmp_path))
    monkeypatch.setattr(cluster, "TASK_ROWS", 100)
    forecast_df = forecasts.saved_model_forecast(spark, odd_folder, str(tmp_path))
    plan = get_query_plan(forecast_df, capsys)
    shuffled_columns = " ".join(
        re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    )
    assert "margin" in shuffled_columns and not re.search(
        "knots|trend|sines|holiday_weights", shuffled_columns
    )
    assert min(get_item_shuffle_partition_counts(plan)) > cluster.get_num_partitions(
        spark
    )
    assert_same_rows(
        forecast_df.collect(),
        spark.read.parquet(str(tmp_path / "model_forecast.parquet")).collect(),
    )


def test_forecast_frame_partitions_scale_with_sales_count(assert_spreads):
    assert_spreads(forecasts.forecast_frame, num_shuffles=2)


def test_promotion_forecast_reuses_frame_partitioning(assert_spreads):
    assert_spreads(forecasts.promotion_holiday_forecast, num_shuffles=2)


def test_holiday_join_does_not_shuffle_series(
    spark, odd_folder, many_partitions, capsys
):
    plan = get_query_plan(
        forecasts.promotion_holiday_forecast(spark, odd_folder), capsys
    )
    assert (
        len(get_item_shuffle_partition_counts(plan)) == 2
        and "SortMergeJoin" not in plan
    )


def test_demand_forecast_partitions_scale_with_sales_count(assert_spreads):
    assert_spreads(forecasts.demand_forecast, num_shuffles=2)


def test_stockout_outlook_partitions_scale_with_sales_count(assert_spreads):
    assert_spreads(forecasts.stockout_outlook, num_shuffles=2)


def test_rebalancing_forecast_partitions_scale_with_sales_count(
    spark, odd_folder, small_tasks, monkeypatch, capsys
):
    expected = demand.horizon_demand(
        forecasts.demand_forecast(spark, odd_folder).filter("is_future")
    ).collect()
    small_tasks()
    monkeypatch.setattr(
        demand,
        "horizon_demand",
        horizon_demand_spy := Mock(wraps=demand.horizon_demand),
    )
    gaps = rebalancing.forecast_rebalancing(spark, odd_folder).collect()
    assert (
        min(
            get_item_shuffle_partition_counts(
                get_query_plan(horizon_demand_spy.call_args.args[0], capsys)
            )
        )
        >= 3
        > cluster.get_num_partitions(spark)
    )
    assert_same_rows((row[:3] for row in gaps), expected)


def test_backtest_fit_and_evaluation_partitions_scale_with_sales_count(
    spark, odd_folder, small_tasks, capsys
):
    expected = forecasts.forecast_backtest(spark, odd_folder).collect()
    small_tasks()
    result_df = forecasts.forecast_backtest(spark, odd_folder)
    *daily_partition_counts, totals_partition_count = get_item_shuffle_partition_counts(
        get_query_plan(result_df, capsys)
    )
    assert (
        len(daily_partition_counts) == 4
        and min(daily_partition_counts) >= 3 > totals_partition_count
    )
    assert_same_rows(result_df.collect(), expected)
