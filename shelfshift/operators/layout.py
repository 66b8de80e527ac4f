"""Compute circular and force-directed (spring) layouts for the stores on each plan's network charts.

The spring layout follows Fruchterman and Reingold (1991): all nodes repel each other, edges attract their endpoints,
and a decreasing temperature caps each step. Smaller charts run all iterations in one task. Larger ones are split into
blocks of stores that stay bucketed with their edges, so only the coordinates are shuffled between iterations.
Both paths produce the same coordinates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfshift.cluster import materialize, new_shared_path, get_num_partitions
from shelfshift.functions import columns, draws
from shelfshift.operators import network
from shelfshift.operators.batches import Arrays, GroupBatch, map_groups
from shelfshift.operators.network import EDGE_KEY, NODE_KEY
from shelfshift.settings import LayoutSettings
from shelfshift.sources.buckets import Buckets

CHART_KEY = ["plan_id", "chart"]

# Store pairs per task per iteration (which also bounds the task's edges), and pairs per cache-sized batch.
TASK_PAIRS, _PAIRS_AT_ONCE = 4_000_000, 1 << 16

# Stores start in the unit square with a maximum step of 0.1. Repulsion clamps distances to at least `_CLOSEST`.
_FIRST_TEMPERATURE, _CLOSEST = 0.1, 0.01

_POINT_COLUMNS = [*CHART_KEY, "store_id", "position", "stores"]
_POINT_SCHEMA = "plan_id BIGINT, chart STRING, store_id BIGINT, position BIGINT, stores BIGINT, x DOUBLE, y DOUBLE"
_PARTITION_BY_CHART = "PARTITION BY plan_id, chart"


def compute_chart_layouts(
    transfers: DataFrame, settings: LayoutSettings, task_pairs: int = TASK_PAIRS
) -> DataFrame:
    """Compute each store's `position`, `x` and `y` on the 'overview', 'hub' and 'intensity' charts of each plan.

    `position` is a zero-based index within the chart, by first appearance in the plan, and orders stores around the
    intensity chart's circle. The other charts are centred and scaled to [-1, 1]. A chart's only store is at the origin.
    """
    nodes = materialize(_build_adjacency_lists(transfers))
    initial_coords = {
        axis: draws.random_uniform(settings.seed, "store_id", f"'{axis}'")
        for axis in "xy"
    }
    spacing = (
        f"IF(chart = 'hub', {settings.hub_spacing}D, {settings.overview_spacing}D)"
    )
    initial_nodes = nodes.select("*", *columns(**initial_coords, spacing=spacing))
    is_large = f"stores * stores > {task_pairs}"
    run_layout = partial(_run_spring_layout, rounds=settings.rounds)
    points = map_groups(
        initial_nodes.filter(f"NOT {is_large}"),
        CHART_KEY,
        ["position"],
        run_layout,
        _POINT_SCHEMA,
        rows_per_call=1,
    )
    if not nodes.filter(is_large).isEmpty():
        points = points.union(
            _run_spring_layout_in_blocks(
                initial_nodes.filter(is_large), settings.rounds, task_pairs
            )
        )

    angle = "2 * pi() * position / stores"
    circle_cols = columns(
        chart="'intensity'", x=f"IF(stores > 1, cos({angle}), 0)", y=f"sin({angle})"
    )
    return _centre_and_scale(points).unionByName(
        nodes.filter("chart = 'overview'").select(*NODE_KEY, "position", *circle_cols)
    )


def _build_adjacency_lists(transfers: DataFrame) -> DataFrame:
    """Return each chart's stores with their `position`, the store count and a weighted adjacency list (`links`)."""
    flows = materialize(
        transfers.groupBy(*EDGE_KEY).agg(*columns(units_transferred="sum(units)"))
    )
    edges = flows.selectExpr("*", "'overview' AS chart")
    edges = edges.union(
        network.get_hub_edges(flows).selectExpr(*flows.columns, "'hub'")
    )
    both_directions = "stack(2, from_store_id, to_store_id, to_store_id, from_store_id) AS (store_id, partner_id)"
    weight = (
        "IF(from_store_id = to_store_id, 0, greatest(units_transferred, 0)) AS weight"
    )
    symmetric_edges = edges.selectExpr(*CHART_KEY, both_directions, weight)

    endpoints = transfers.selectExpr(
        "plan_id", "transfer_id", "posexplode(array(from_store_id, to_store_id))"
    )
    first_seen = endpoints.groupBy("plan_id", *columns(store_id="col")).agg(
        *columns(first="min(struct(transfer_id, pos))")
    )
    position = (
        f"row_number() OVER ({_PARTITION_BY_CHART} ORDER BY first, store_id) - 1L"
    )
    nodes = (
        symmetric_edges.select(*CHART_KEY, "store_id")
        .distinct()
        .join(first_seen, NODE_KEY)
    )
    stores = nodes.select(
        *CHART_KEY,
        "store_id",
        *columns(position=position, stores=f"count(*) OVER ({_PARTITION_BY_CHART})"),
    )
    stores = materialize(stores)
    links = (
        symmetric_edges.filter("weight > 0")
        .join(
            stores.selectExpr(*CHART_KEY, "store_id AS partner_id", "position"),
            [*CHART_KEY, "partner_id"],
        )
        .groupBy(*CHART_KEY, "store_id")
        .agg(*columns(links="sort_array(collect_list(struct(position, weight)))"))
    )
    return stores.join(links, [*CHART_KEY, "store_id"], "left")


class _SpringForces:
    """Fruchterman-Reingold forces on a block of stores with consecutive `position` values in one chart."""

    def __init__(self, stores: pa.Table):
        links = stores["links"].combine_chunks()
        self.own = stores["position"].to_numpy()
        self.spacing = stores["spacing"][0].as_py()
        self.start = np.repeat(
            np.arange(len(links)), links.value_lengths().fill_null(0)
        )
        self.end, self.weight = (
            values.to_numpy() for values in links.flatten().flatten()
        )

    def moved(self, points: np.ndarray, iteration: int, rounds: int) -> np.ndarray:
        """Return the block's coordinates after `iteration`, given all of the chart's points as complex numbers."""
        block_points = points[self.own]
        batch_size = _PAIRS_AT_ONCE // len(points) + 1
        force = np.zeros_like(block_points)
        for offset in range(0, len(block_points), batch_size):
            deltas = block_points[offset : offset + batch_size, None] - points
            repulsion = self.spacing**2 / np.maximum(
                deltas.real**2 + deltas.imag**2, _CLOSEST**2
            )
            force[offset : offset + batch_size] = (deltas * repulsion).sum(axis=1)
        edge_vectors = points[self.end] - block_points[self.start]
        np.add.at(
            force,
            self.start,
            edge_vectors * (self.weight * np.abs(edge_vectors) / self.spacing),
        )
        temperature = _FIRST_TEMPERATURE * (1 - iteration / rounds)
        return block_points + force * (
            temperature / np.maximum(np.abs(force), temperature)
        )


def _to_complex_points(stores: pa.Table) -> np.ndarray:
    return stores["x"].to_numpy() + 1j * stores["y"].to_numpy()


def _with_coordinates(stores: pa.Table, points: np.ndarray) -> Arrays:
    return {name: stores[name].combine_chunks() for name in _POINT_COLUMNS} | dict(
        x=points.real, y=points.imag
    )


def _run_spring_layout(chart: GroupBatch, rounds: int) -> Iterator[Arrays]:
    forces = _SpringForces(chart.table)
    points = _to_complex_points(chart.table)
    for iteration in range(rounds):
        points = forces.moved(points, iteration, rounds)
    yield _with_coordinates(chart.table, points)


def _run_spring_layout_in_blocks(
    stores: DataFrame, rounds: int, task_pairs: int
) -> DataFrame:
    def update_block(iteration: int, block: pa.Table, chart: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        return pa.table(
            _with_coordinates(
                block,
                _SpringForces(block).moved(
                    _to_complex_points(chart.sort_by("position")), iteration, rounds
                ),
            )
        )

    spark = stores.sparkSession
    block_size = f"greatest({task_pairs} DIV stores, 1)"
    block_key = "concat_ws(' ', plan_id, chart, number) AS block"
    blocks = stores.selectExpr("*", f"position DIV {block_size} AS number").selectExpr(
        *_POINT_COLUMNS, "spacing", "links", block_key
    )
    blocks = Buckets("block", get_num_partitions(spark), ("block", "position")).keep(
        blocks, new_shared_path(spark, "springs")
    )
    points = stores.select(*_POINT_COLUMNS, "x", "y")
    for iteration in range(rounds):
        replicated = points.selectExpr(
            "*", f"explode(sequence(0L, (stores - 1) DIV {block_size})) AS number"
        )
        cogrouped = blocks.groupBy("block").cogroup(
            replicated.selectExpr(block_key, "position", "x", "y").groupBy("block")
        )
        points = materialize(
            cogrouped.applyInArrow(
                lambda block, chart: update_block(iteration, block, chart),
                _POINT_SCHEMA,
            )
        )
    return points


def _centre_and_scale(points: DataFrame) -> DataFrame:
    # Ordering the window makes floating-point sums deterministic, so reruns are bit-identical.
    window = f"OVER ({_PARTITION_BY_CHART} ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    centred = points.select(
        *_POINT_COLUMNS,
        *columns(**{axis: f"{axis} - avg({axis}) {window}" for axis in "xy"}),
    )
    scaled = {
        axis: f"coalesce(try_divide({axis}, max(greatest(abs(x), abs(y))) {window}), 0)"
        for axis in "xy"
    }
    return centred.select(*CHART_KEY, "store_id", "position", *columns(**scaled))
