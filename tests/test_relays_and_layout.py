"""Tests for cheapest paths against a SQL reference, and for chart layout invariants."""

import cmath
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from shelfshift import LayoutSettings
from shelfshift.jobs import network, routes, sql
from shelfshift.operators.layout import compute_chart_layouts
from shelfshift.operators.relays import find_cheapest_paths
from shelfshift.sources.folder import DataFolder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fetch_rows,
    read_plans,
    read_csv,
    get_sample_folder,
    write_data_folder,
)


def assert_cheapest_paths(paths_df, folder):
    assert_matches_sql(
        paths_df.drop("path"), folder, sql.load_statement("least_relay_costs")
    )
    edge_costs = {
        (src, dst): cost
        for src, dst, cost in fetch_rows(
            folder, "FROM transport_costs WHERE cost_per_unit > 0"
        )
    }
    for source, target, cost, _, path in paths_df.collect():
        assert (path[0], path[-1]) == (source, target) and len(set(path)) == len(path)
        assert sum(edge_costs[edge] for edge in pairwise(path)) == pytest.approx(cost)


def collect_charts(rows):
    charts = defaultdict(dict)
    for row in sorted(rows, key=lambda row: row.position):
        assert row.position == len(charts[row.plan_id, row.chart])
        charts[row.plan_id, row.chart][row.store_id] = complex(row.x, row.y)
    return charts


def get_chart_edges(folder, chart):
    edges = defaultdict(list)
    query = sql.load_statement("hub_subgraph" if chart == "hub" else "network_export")
    for plan_id, *edge in fetch_rows(
        folder,
        f"SELECT plan_id, from_store_id, to_store_id, units_transferred FROM ({query})",
    ):
        edges[plan_id].append(edge)
    return edges


def test_relay_routes_reduce_cost_fill_missing_routes_and_are_published(
    spark, tmp_path
):
    edges = [
        (1, 2, 5.0),
        (2, 3, 5.0),
        (1, 3, 20.0),
        (3, 4, 1.0),
        (1, 4, None),
        (4, 1, 0.0),
        (2, 2, 1.0),
        (5, 1, -1.0),
    ]
    folder = write_data_folder(tmp_path / "data", transport_costs=edges)
    paths = {
        row[:2]: row[2:]
        for row in routes.cheapest_relay_routes(spark, folder, str(tmp_path)).collect()
    }
    assert set(paths) == {(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)}
    assert (paths[1, 3], paths[1, 4]) == ((10, 20, [1, 2, 3]), (11, None, [1, 2, 3, 4]))

    cost_matrix = [
        list(row.values()) for row in read_csv(tmp_path / "transport_cost_matrix.csv")
    ]
    assert (cost_matrix[0], cost_matrix[4]) == (
        ["1", "", "5.0", "10.0", "11.0", ""],
        ["5", *[""] * 5],
    )
    published = DataFolder(spark, str(tmp_path)).costs.dropna().collect()
    assert {row[:2]: row[2] for row in published} == {
        route: values[0] for route, values in paths.items()
    }


def test_cheapest_paths_span_multiple_tiles(spark, tmp_path):
    rng = random.Random(4)
    store_ids = rng.sample(range(-30, 30), 60)
    edge_costs = {
        (rng.choice(store_ids), rng.choice(store_ids)): rng.uniform(5, 30)
        for _ in range(25)
    }
    edge_costs |= {edge: rng.uniform(0.1, 1) for edge in pairwise(store_ids)} | {
        (100, 101): 1.0
    }
    folder = write_data_folder(
        tmp_path, transport_costs=[(*edge, cost) for edge, cost in edge_costs.items()]
    )
    paths_df = find_cheapest_paths(
        DataFolder(spark, folder).costs, tile_stores=11
    ).checkpoint()
    assert_cheapest_paths(paths_df, folder)
    assert not paths_df.filter("size(path) > 25").isEmpty()


def test_path_tie_breaking_is_independent_of_row_order(
    spark, odd_folder, shuffled_folder, empty_folder
):
    paths_df, shuffled_paths_df = (
        find_cheapest_paths(DataFolder(spark, folder).costs, 6)
        for folder in (odd_folder, shuffled_folder)
    )
    assert_cheapest_paths(paths_df, odd_folder)
    assert sorted(paths_df.collect()) == sorted(shuffled_paths_df.collect())
    assert routes.cheapest_relay_routes(spark, empty_folder).collect() == []


def test_layout_positions_are_ordered_centred_and_distinct(
    spark, odd_folder, shuffled_folder, tmp_path
):
    rows = network.network_layout(spark, odd_folder, str(tmp_path)).collect()
    charts = collect_charts(rows)
    plans = read_plans(odd_folder, "draft_transfers")
    edges = {
        chart: get_chart_edges(odd_folder, chart)
        for chart in ("overview", "hub", "intensity")
    }
    assert set(charts) == {(plan_id, chart) for plan_id in plans for chart in edges}
    for (plan_id, chart), points in charts.items():
        store_order = dict.fromkeys(
            store for transfer in plans[plan_id].values() for store in transfer[:2]
        )
        assert list(points) == [
            store
            for store in store_order
            if any(store in edge[:2] for edge in edges[chart][plan_id])
        ]
        coords = np.array(list(points.values()))
        if len(coords) == 1:
            assert coords == 0
        elif chart == "intensity":
            assert coords == pytest.approx(
                [cmath.rect(1, cmath.tau * n / len(coords)) for n in range(len(coords))]
            )
        else:
            assert len(set(coords)) == len(coords) and abs(coords.mean()) < 1e-9
            assert np.abs(coords.view(float)).max() == 1

    single_plan_df = compute_chart_layouts(
        DataFolder(spark, shuffled_folder).drafts.filter("plan_id = 4"),
        LayoutSettings(),
    )
    assert sorted(single_plan_df.collect()) == sorted(
        row for row in rows if row.plan_id == 4
    )


def test_rerun_overwrites_layout(spark, empty_folder, tmp_path):
    for folder, expected_count in (
        (write_data_folder(tmp_path, draft_transfers=[(1, 1, 5, 6, 1, -3, 0, 0)]), 6),
        (empty_folder, 0),
    ):
        network.network_layout(spark, folder, str(tmp_path))
        assert (
            spark.read.parquet(str(tmp_path / "chart_layout.parquet")).count()
            == expected_count
        )


def test_distributed_layout_matches_single_task_layout(spark, odd_folder):
    transfers_df = DataFolder(spark, odd_folder).drafts
    settings = LayoutSettings(rounds=5)
    distributed_df = compute_chart_layouts(transfers_df, settings, task_pairs=60)
    assert_same_rows(
        distributed_df.collect(),
        compute_chart_layouts(transfers_df, settings).collect(),
    )


def test_spring_layout_shortens_heavy_edges_and_preserves_node_spacing(spark):
    folder = get_sample_folder("sf0.01")
    charts = collect_charts(network.network_layout(spark, folder).collect())
    for chart in ("overview", "hub"):
        length_ratios, node_spacings = [], []
        for plan_id, edges in get_chart_edges(folder, chart).items():
            points = charts[plan_id, chart]
            distances = np.sort(
                np.abs(np.subtract.outer(*[list(points.values())] * 2))
            )[:, 1:]
            lengths, weights = zip(
                *(
                    (abs(points[src] - points[dst]), max(units, 0))
                    for src, dst, units in edges
                    if src != dst
                )
            )
            length_ratios.append(
                np.average(lengths, weights=weights) / distances.mean()
            )
            node_spacings.append(np.median(distances[:, 0]) * len(points) ** 0.5)
        assert np.mean(length_ratios) <= 0.9 and np.mean(node_spacings) >= 0.4
