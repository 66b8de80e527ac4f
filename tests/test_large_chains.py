"""Tests for scaling to many stores and products: the spatial grid, planning in rounds and pre-shuffle filtering."""

import math
import random
from itertools import product
from unittest.mock import Mock

import pyarrow as pa
import pytest

from shelfshift.jobs import routes as route_jobs
from shelfshift.operators.nearby import (
    find_neighbouring_pairs,
    find_routes_within_radius,
)
from shelfshift.operators.routes import build_routes_from_coordinates
from shelfshift.plans import greedy, rounds
from shelfshift.plans.gaps import prefilter_tradable_gaps, filter_tradable_gaps
from shelfshift.plans.pricing import Routes
from shelfshift.settings import SettingError
from shelfshift.sources.folder import DataFolder
from shelfshift.sources.tables import ROUTE_KEY, STORES
from tests.brute_force import Chain
from tests.support import assert_same_rows, load_gaps_and_routes


def create_stores_df(spark, points):
    rows = [(store_id, None, "Port", *point) for store_id, point in enumerate(points)]
    return spark.createDataFrame(rows, STORES.schema).checkpoint()


def create_routes_df(spark, values_by_route, value_column):
    return spark.createDataFrame(
        pa.table(
            [*zip(*values_by_route), list(values_by_route.values())],
            names=[*ROUTE_KEY, value_column],
        )
    ).checkpoint()


@pytest.fixture(scope="module")
def awkward_stores(spark):
    rng = random.Random(6)
    poles = [
        (sign * (90 - rng.random()), rng.uniform(-180, 180)) for sign in (1, -1) * 20
    ]
    date_line = [
        (rng.uniform(-1, 1), sign * (180 - rng.random())) for sign in (1, -1) * 20
    ]
    city = [(10 + rng.random() / 50, 106 + rng.random() / 50) for _ in range(50)]
    edge_cases = [
        (90.0, 0.0),
        (90.0, 77.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (90.5, 5.0),
        (10.0, 466.0),
        (None, 1.0),
        city[0],
    ]
    stores_df = create_stores_df(spark, poles + date_line + city + edge_cases)
    return (
        stores_df,
        build_routes_from_coordinates(stores_df)
        .filter("from_store_id != to_store_id AND distance_km >= 0")
        .collect(),
    )


@pytest.mark.parametrize("radius_km", [0, 1, 80, 19_000, math.inf])
def test_spatial_grid_matches_brute_force_including_poles_and_date_line(
    awkward_stores, radius_km
):
    stores_df, all_pairs = awkward_stores
    expected = [row for row in all_pairs if row.distance_km <= radius_km]
    assert (
        sorted(
            find_routes_within_radius(stores_df, radius_km, tile_stores=20).collect()
        )
        == sorted(expected)
        != []
    )


def test_radius_is_inclusive_and_negative_radius_is_rejected(awkward_stores):
    stores_df, all_pairs = awkward_stores
    route = next(row for row in all_pairs if 10 < row.distance_km < 100)
    assert route in find_routes_within_radius(stores_df, route.distance_km).collect()
    with pytest.raises(SettingError):
        find_routes_within_radius(stores_df, -1)


def test_candidate_pair_count_scales_with_route_count(spark):
    """A cross join of these 20,000 stores, spread across the globe, would produce 400 million pairs."""
    coordinate_exprs = (
        "degrees(asin(2 * rand(1) - 1)) AS latitude",
        "360 * rand(2) - 180 AS longitude",
    )
    stores_df = (
        spark.range(20_000)
        .selectExpr("id AS store_id", "'Port' AS city", *coordinate_exprs)
        .checkpoint()
    )
    num_routes = find_routes_within_radius(stores_df, 150).count()
    assert num_routes == pytest.approx(20_000**2 * (150 / 6371 / 2) ** 2, rel=0.05)
    assert find_neighbouring_pairs(stores_df, 150).count() < 5 * num_routes


def test_nearby_routes_output_is_readable_as_route_tables(
    spark, small_folder, tmp_path
):
    nearby_rows = route_jobs.nearby_routes(
        spark, small_folder, str(tmp_path), max_distance_km=12
    ).collect()
    output = DataFolder(spark, str(tmp_path))
    assert sorted(row[:2] for row in nearby_rows) == [
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 2),
        (3, 4),
        (4, 3),
    ]
    assert sorted(output.distances.join(output.costs, ROUTE_KEY).collect()) == sorted(
        nearby_rows
    )


def test_large_product_is_planned_in_rounds_and_matches_sequential_reference(
    spark, monkeypatch
):
    """Plan 400 sources and 400 needs in two clusters, with tied distances, routes missing from both tables and insufficient supply."""
    rng = random.Random(9)
    positions = {
        store: rng.choice([0, 0, 500]) + rng.randrange(60) for store in range(800)
    }
    excess = {(store, 1): rng.randint(1, 30) for store in range(400)}
    need = {(store, 1): rng.randint(1, 33) for store in range(400, 800)}
    pairs = list(product(range(400), range(400, 800)))
    distance = {
        (a, b): float(abs(positions[a] - positions[b]))
        for a, b in pairs
        if rng.random() < 0.97
    }
    cost = {
        route: rng.choice([0.0, *range(1, 30)]) * 1.0
        for route in pairs
        if rng.random() < 0.97
    }
    rows = [
        (1, store, store < 400, units) for (store, _), units in (excess | need).items()
    ]
    gaps_df = spark.createDataFrame(
        rows, "product_id LONG, store_id LONG, is_source BOOLEAN, gap_units LONG"
    )
    route_tables = create_routes_df(spark, distance, "distance_km"), create_routes_df(
        spark, cost, "cost_per_unit"
    )

    monkeypatch.setattr(
        rounds, "map_groups", map_groups_spy := Mock(wraps=rounds.map_groups)
    )
    plan_df = greedy.greedy_plan(
        gaps_df, Routes(*route_tables, matrix_stores=100, task_pairs=100**2)
    )
    assert_same_rows(plan_df.collect(), Chain(excess, need, distance, cost).greedy())
    assert 3 < map_groups_spy.call_count <= 400 / 100 + 400 / 100
    assert map_groups_spy.call_args_list[0].args[0].count() == 100**2


def test_radius_limited_routes_avoid_cross_join_for_large_product(spark, monkeypatch):
    """10,000 pairs of neighbouring stores along the equator give 100 million source-need pairs but few routes."""
    coordinate_exprs = (
        "0D AS latitude",
        "id DIV 2 * 0.036D + id % 2 * 0.001D AS longitude",
    )
    stores_df = spark.range(20_000).selectExpr(
        "id AS store_id", "'Port' AS city", *coordinate_exprs
    )
    gap_exprs = "store_id % 2 = 0 AS is_source", "store_id + 1 AS gap_units"
    gaps_df = stores_df.selectExpr("1L AS product_id", "store_id", *gap_exprs)
    nearby_df = find_routes_within_radius(stores_df, 1).checkpoint()
    monkeypatch.setattr(rounds, "along_routes", None)
    plan_df = greedy.greedy_plan_in_rounds(
        gaps_df,
        Routes(nearby_df.drop("cost_per_unit"), nearby_df.drop("distance_km")),
        5000,
    )
    assert sorted(row[:4] for row in plan_df.collect()) == [
        (n, n + 1, 1, n + 1) for n in range(0, 20_000, 2)
    ]


def test_mixing_large_and_small_product_paths_preserves_unmet_needs(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(
        greedy,
        "grant_in_rounds",
        grant_in_rounds_spy := Mock(wraps=rounds.grant_in_rounds),
    )
    gaps_df, routes = load_gaps_and_routes(
        spark, odd_folder, matrix_stores=3, task_pairs=20
    )
    unmet_rows = greedy.unmet(gaps_df.checkpoint(), routes).collect()
    assert_same_rows(
        unmet_rows, greedy.unmet(*load_gaps_and_routes(spark, odd_folder)).collect()
    )
    assert (
        0
        < grant_in_rounds_spy.call_args.args[0].count()
        < filter_tradable_gaps(gaps_df).count()
    )


def test_rounds_of_width_one_match_sequential_reference(spark, small_folder):
    gaps_df, routes = load_gaps_and_routes(spark, small_folder)
    plan_df = greedy.greedy_plan_in_rounds(gaps_df.checkpoint(), routes, width=1)
    assert_same_rows(plan_df.collect(), Chain.of(small_folder).greedy())


def test_non_tradable_products_are_filtered_before_shuffle(spark, capsys):
    """Of 8,000 products with four gaps each, only every tenth has both sources and needs."""
    is_source_expr = "IF(id DIV 4 % 10 = 0, id % 2 = 0, id DIV 4 % 2 = 0) AS is_source"
    gaps_df = spark.range(32_000).selectExpr(
        "id DIV 4 AS product_id",
        "id % 4 AS store_id",
        is_source_expr,
        "1L AS gap_units",
    )
    expected = gaps_df.filter("product_id % 10 = 0").collect()
    for num_words in (1, 1000):
        assert sorted(filter_tradable_gaps(gaps_df, num_words).collect()) == expected
    assert (
        prefilter_tradable_gaps(gaps_df, words=1000).count() - len(expected)
        < 0.05 * 32_000
    )

    filter_tradable_gaps(gaps_df).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition(
        "Exchange hashpartitioning(product_id"
    )[2]
    assert (
        "BroadcastHashJoin" in pre_shuffle_plan.splitlines()[1]
        and "bit_or" in pre_shuffle_plan
    )
