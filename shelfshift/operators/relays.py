"""All-pairs cheapest paths between stores, using a blocked Floyd-Warshall algorithm.

Stores are hash-partitioned into bands, and the cost matrix is split into one tile per pair of bands. Each iteration
relaxes paths through one more band in two phases: first the paths that start in the band, then all others using those
results (Venkataraman et al., 2003). A task holds at most three tiles, nothing is broadcast, and the matrix is
checkpointed after each iteration.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfshift.cluster import materialize, get_num_partitions
from shelfshift.operators.batches import Arrays, GroupBatch, map_groups
from shelfshift.operators.routes import TILE_STORES
from shelfshift.sources.tables import ROUTE_KEY

# `before` is the destination's predecessor on the cheapest path found so far.
_CELL_COLUMNS = [*ROUTE_KEY, "cost_per_unit", "before"]
_CELL_SCHEMA = (
    "from_store_id BIGINT, to_store_id BIGINT, cost_per_unit DOUBLE, before BIGINT"
)
_MIN_BAND_SIZE = 128


def find_cheapest_paths(costs: DataFrame, tile_stores: int = TILE_STORES) -> DataFrame:
    """Return the minimum `cost_per_unit`, the `direct_cost` and the `path` for each connected pair of stores.

    Edges are routes between different stores with a positive cost, and intermediate stops add no cost. Ties
    between equally cheap paths are broken independently of row order.
    """
    edges = costs.filter("cost_per_unit > 0 AND from_store_id != to_store_id")
    stores = materialize(
        edges.selectExpr(
            "explode(array(from_store_id, to_store_id)) AS store"
        ).distinct()
    )
    num_stores = stores.count()
    num_partitions = get_num_partitions(costs.sparkSession)
    num_bands = max(
        math.ceil(num_stores / tile_stores),
        min(math.ceil(num_stores / _MIN_BAND_SIZE), math.ceil(num_partitions**0.5)),
    )
    self_loops = stores.selectExpr("store", "store", "0D", "store")
    cells = edges.selectExpr(
        *ROUTE_KEY, "cost_per_unit", "from_store_id AS before"
    ).union(self_loops)
    for band in range(num_bands):
        cells = materialize(_relax_through_band(cells, band, num_bands))

    schema = "from_store_id BIGINT, to_store_id BIGINT, cost_per_unit DOUBLE, path ARRAY<BIGINT>"
    paths = map_groups(
        cells, ["from_store_id"], ["to_store_id"], _reconstruct_paths, schema
    )
    direct_costs = edges.selectExpr(*ROUTE_KEY, "cost_per_unit AS direct_cost")
    return paths.join(direct_costs, ROUTE_KEY, "left").select(
        *ROUTE_KEY, "cost_per_unit", "direct_cost", "path"
    )


def _relax_through_band(cells: DataFrame, band: int, num_bands: int) -> DataFrame:
    from_band, to_band = (
        f"pmod(xxhash64({endpoint}), {num_bands})" for endpoint in ROUTE_KEY
    )
    all_bands = f"explode(sequence(0L, {num_bands - 1}))"

    def relax_tiles(
        known: DataFrame, outbound: DataFrame, outbound_row_band: str, repeatedly: bool
    ) -> DataFrame:
        """Relax each tile of `known` using its row's paths into the band and its column's `outbound` paths."""
        tiled = (
            known.selectExpr(
                *_CELL_COLUMNS,
                "'known' AS role",
                f"{from_band} AS line",
                f"{to_band} AS column",
            )
            .union(
                known.filter(f"{to_band} = {band}").selectExpr(
                    *_CELL_COLUMNS, "'inward'", from_band, all_bands
                )
            )
            .union(
                outbound.selectExpr(
                    *_CELL_COLUMNS, "'onward'", outbound_row_band, to_band
                )
            )
        )
        return map_groups(
            tiled,
            ["line", "column"],
            [],
            partial(_relax_tile, repeatedly=repeatedly),
            _CELL_SCHEMA,
            1,
        )

    pivot_rows = cells.filter(f"{from_band} = {band}")
    outbound = relax_tiles(pivot_rows, pivot_rows.limit(0), from_band, repeatedly=True)
    return relax_tiles(cells, outbound, all_bands, repeatedly=False)


def _relax_tile(tile: GroupBatch, repeatedly: bool) -> Iterator[Arrays]:
    """Relax one tile through each store in the band. If `repeatedly`, the tile supplies its own outbound paths."""
    source, target, cell_cost, cell_pred, role = (
        tile[name] for name in (*_CELL_COLUMNS, "role")
    )
    is_inbound = role == "inward"
    is_outbound = role == "onward"
    sources = np.unique(source[~is_outbound])
    pivots = np.union1d(target[is_inbound], source[is_outbound])
    in_tile = ~is_outbound if repeatedly else role == "known"
    targets = np.unique(target[in_tile | is_outbound])

    def to_dense(
        mask: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cost = np.full((len(row_ids), len(col_ids)), np.inf)
        pred = np.zeros((len(row_ids), len(col_ids)), np.int64)
        cell_idx = np.searchsorted(row_ids, source[mask]), np.searchsorted(
            col_ids, target[mask]
        )
        cost[cell_idx], pred[cell_idx] = cell_cost[mask], cell_pred[mask]
        return cost, pred

    cost, pred = to_dense(in_tile, sources, targets)
    if repeatedly:
        inbound, (outbound, outbound_pred) = [
            cost[:, idx] for idx in np.searchsorted(targets, pivots)
        ], (cost, pred)
    else:
        inbound, (outbound, outbound_pred) = to_dense(is_inbound, sources, pivots)[
            0
        ].T, to_dense(is_outbound, pivots, targets)
    for cost_to_pivot, cost_from_pivot, candidate_pred in zip(
        inbound, outbound, outbound_pred
    ):
        candidate_cost = cost_to_pivot[:, None] + cost_from_pivot
        np.copyto(pred, candidate_pred, where=candidate_cost < cost)
        np.minimum(cost, candidate_cost, out=cost)
    rows, cols = np.nonzero(np.isfinite(cost) & np.isin(targets, target[~is_inbound]))
    yield dict(
        zip(
            _CELL_COLUMNS,
            (sources[rows], targets[cols], cost[rows, cols], pred[rows, cols]),
        )
    )


def _reconstruct_paths(lines: GroupBatch) -> Iterator[Arrays]:
    """Reconstruct the paths for a batch of sources by following predecessors from all destinations at once."""
    source, target, cost, pred = (lines[name] for name in _CELL_COLUMNS)
    stores = np.unique(target)
    target_key, pred_key = (
        lines.of_row * len(stores) + np.searchsorted(stores, ids)
        for ids in (target, pred)
    )
    pred_rows = np.searchsorted(target_key, pred_key)
    route_rows = np.flatnonzero(source != target)
    steps = [(np.arange(len(route_rows)), route_rows)]
    while len(steps[-1][1]):
        if len(steps) > len(stores):
            raise ArithmeticError(
                "Some legs cost too little beside the others for their sums to tell paths apart."
            )
        path_ids, rows = (
            values[(source != target)[steps[-1][1]]] for values in steps[-1]
        )
        steps.append((path_ids, pred_rows[rows]))
    path_ids, rows = map(np.concatenate, zip(*reversed(steps)))
    offsets = np.append(0, np.bincount(path_ids).cumsum()).astype(np.int32)
    paths = pa.ListArray.from_arrays(
        offsets, target[rows[np.argsort(path_ids, kind="stable")]]
    )
    yield dict(
        zip(_CELL_COLUMNS, (source[route_rows], target[route_rows], cost[route_rows]))
    ) | dict(path=paths)
