"""Tests for each execution path of the greedy planner and plan repair."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfshift import DayLimits
from shelfshift.plans import greedy, pricing
from shelfshift.plans.gaps import along_routes, select_needs, select_sources
from shelfshift.plans.repair import clip_in_order, repair_transfers
from tests.brute_force import Chain
from tests.support import assert_same_rows, load_gaps_and_routes

TRANSFERS_SCHEMA = "transfer_id LONG, plan_id LONG, from_store_id LONG, to_store_id LONG, product_id LONG, units LONG"
UNITS = st.sampled_from([1, 2, 5, 9, 2**62, 2**63 - 1])


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that groups span multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_worked_example_costs_72000(spark, small_folder):
    plan_df = greedy.greedy_plan(*load_gaps_and_routes(spark, small_folder))
    expected = [
        (1, 3, 5, 12, 25.0, 30_000.0),
        (2, 4, 6, 10, 30.0, 30_000.0),
        (1, 4, 5, 8, 15.0, 12_000.0),
    ]
    assert_same_rows(plan_df.collect(), expected)


def test_custom_day_limits_change_gaps(spark, small_folder):
    plan_df = greedy.greedy_plan(
        *load_gaps_and_routes(spark, small_folder, DayLimits(min_days=2, max_days=30))
    )
    assert_same_rows(plan_df.collect(), [(1, 3, 5, 2, 25.0, 5000.0)])


@pytest.mark.parametrize("matrix_stores", [2000, 3])
def test_greedy_plan_matches_sequential_reference(
    spark, odd_folder, many_partitions, matrix_stores
):
    gaps_df, routes = load_gaps_and_routes(
        spark, odd_folder, matrix_stores=matrix_stores
    )
    assert (routes.matrices is None) == (matrix_stores == 3)
    expected = Chain.of(odd_folder).greedy()
    assert len(expected) > 30
    assert_same_rows(greedy.greedy_plan(gaps_df, routes).collect(), expected)


@pytest.mark.parametrize(
    "operator",
    [
        greedy.unmet,
        greedy.ranked_candidates,
        lambda *inputs: greedy.greedy_plan(*inputs, 500),
    ],
)
def test_joined_and_broadcast_routes_produce_same_results(spark, odd_folder, operator):
    joined_df, broadcast_df = (
        operator(*load_gaps_and_routes(spark, odd_folder, matrix_stores=limit))
        for limit in (3, 2000)
    )
    assert joined_df.dtypes == broadcast_df.dtypes
    assert_same_rows(joined_df.collect(), broadcast_df.collect())


def test_repair_reduces_worked_example_cost_to_42000(spark, small_folder):
    gaps_df, routes = load_gaps_and_routes(spark, small_folder)
    plan_df = spark.createDataFrame(
        [(1, 1, 1, 4, 5, 20), (2, 1, 2, 4, 6, 10)], TRANSFERS_SCHEMA
    )
    assert pricing.fitness(plan_df, routes).first().fitness == 60_000
    assert (
        pricing.fitness(repair_transfers(plan_df, gaps_df), routes).first().fitness
        == 42_000
    )


@pytest.mark.parametrize("crowded", [100_000, 10])
def test_repair_with_skewed_route_matches_sequential_reference(
    spark, odd_folder, many_partitions, small_batches, crowded
):
    chain = Chain.of(odd_folder)
    rng = random.Random(5)
    routes = [
        (source, *item)
        for source, product in chain.excess
        for item in chain.need
        if item[1] == product
    ]
    transfers = [
        (*rng.choice([routes[0], rng.choice(routes)]), rng.randint(-1, 4))
        for _ in range(3000)
    ]
    plan_df = spark.createDataFrame(
        [(index, 1, *transfer) for index, transfer in enumerate(transfers)],
        TRANSFERS_SCHEMA,
    )
    gaps_df, _ = load_gaps_and_routes(spark, odd_folder)

    repaired_df = repair_transfers(plan_df, gaps_df, crowded=crowded).select(
        *plan_df.columns
    )
    expected = [
        (index, 1, *transfers[index][:3], units)
        for index, units in enumerate(chain.granted(transfers))
        if units
    ]
    assert_same_rows(repaired_df.collect(), expected)
    assert_same_rows(
        repair_transfers(repaired_df, gaps_df).select(*plan_df.columns).collect(),
        expected,
    )


@given(
    st.lists(UNITS, min_size=6, max_size=6),
    st.lists(st.tuples(st.integers(0, 2), st.integers(3, 5), UNITS)),
)
def test_clip_in_order_matches_sequential_reference(limits, requests):
    gaps = {(store, 1): units for store, units in enumerate(limits)}
    expected = Chain(gaps, gaps, {}, {}).granted(
        (source, target, 1, units) for source, target, units in requests
    )
    assert (
        clip_in_order(
            *np.array(requests, np.int64).reshape(-1, 3).T, np.array(limits)
        ).tolist()
        == expected
    )


def test_join_output_is_bounded_by_candidate_count_on_dense_matrix(
    spark, many_partitions
):
    """200 products each have 2 sources and 3 needs among 300 stores. Joining needs to all stores would give 180,000 rows."""
    gaps_df = spark.range(1000).selectExpr(
        "id DIV 5 AS product_id",
        "id * 7 % 300 AS store_id",
        "id % 5 < 2 AS is_source",
        "4L AS gap_units",
    )
    matrix_df = spark.range(90_000).selectExpr(
        "id DIV 300 AS from_store_id", "id % 300 AS to_store_id"
    )
    candidates_df = along_routes(
        select_sources(gaps_df), select_needs(gaps_df), matrix_df
    )
    assert len(candidates_df.collect()) == 1200

    def iter_join_row_counts(node):
        if "Join" in node.nodeName():
            yield node.metrics().apply("numOutputRows").value()
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        for child in (
            [node.plan()] if node.nodeName().endswith("QueryStage") else children
        ):
            yield from iter_join_row_counts(child)

    assert (
        max(
            iter_join_row_counts(
                candidates_df._jdf.queryExecution().executedPlan().executedPlan()
            )
        )
        == 1200
    )
