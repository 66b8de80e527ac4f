"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from shelfshift.jobs import drafts, forecasts, network, sales, stock
from shelfshift.operators.scenarios import restate_sales
from shelfshift.plans.greedy import greedy_plan
from shelfshift.sources.folder import DataFolder
from tests.support import load_gaps_and_routes


@pytest.fixture
def plan_of(spark, odd_folder, many_partitions, capsys):
    def explain(job):
        job(spark, odd_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def rule_based_plan(spark, folder):
    return greedy_plan(*load_gaps_and_routes(spark, folder))


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_stock_positions_scan_sales_once_with_column_pruning(plan_of):
    scans = re.findall(
        r"ReadSchema: struct<(.*quantity.*)>", plan_of(stock.imbalance_summary)
    )
    assert scans == ["store_id:bigint,product_id:bigint,quantity:bigint"]


def test_scenario_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(quantity,0\)",
        plan_of(sales.demand_scenario_sales),
    )


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert (
        len(re.findall(r"row_number\(\), \d+, Partial", plan_of(drafts.top_transfers)))
        == 2
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (forecasts.trend_weekday_forecast, 1),
        (forecasts.demand_forecast, 2),
        (rule_based_plan, 3),
        (network.store_centrality, 3),
    ],
)
def test_shuffle_budget(plan_of, job, shuffles):
    plan = plan_of(job)
    assert count("Exchange", plan) == shuffles
    assert (
        count("(CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython)", plan) == 0
    )


def test_hot_product_key_uses_skew_join_when_broadcast_is_disabled(
    spark, odd_folder, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 30)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    data = DataFolder(session, odd_folder)
    sales_df = session.range(9000).selectExpr(
        "DATE'2025-01-01' AS sale_date",
        "id AS store_id",
        "IF(id % 3 = 0, 101, id) AS product_id",
        "id AS quantity",
    )
    restated_df = restate_sales(
        sales_df, data.stores, data.products, data.demand_factors
    )
    assert sum(row.actual_units for row in restated_df.collect()) == sum(range(9000))
    restated_df.explain()
    assert "SortMergeJoin(skew=true) [product_id" in capsys.readouterr().out
