"""Optimal planner: maximise the units transferred for each product, at minimum cost.

Each product is an independent transportation problem whose size is bounded by its store count. Spark builds
each product's priced routes from excess to need and distributes the products across tasks.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from shelfshift.operators.batches import Arrays, GroupBatch, map_groups
from shelfshift.plans.gaps import along_routes, select_needs, select_sources
from shelfshift.plans.genetic import TRANSFER_SCHEMA
from shelfshift.plans.pricing import Routes, price_transfers
from shelfshift.sources.tables import ROUTE_KEY


def optimal_plan(gaps: DataFrame, routes: Routes) -> DataFrame:
    """Build the optimal plan over routes with a positive cost. Tie-breaking depends only on the store ids."""

    def solve_batch(batch: GroupBatch) -> Iterator[Arrays]:
        from_store, to_store, excess, need, unit_cost = (
            batch[name] for name in (*ROUTE_KEY, "excess", "need", "cost_per_unit")
        )
        units = np.zeros(len(unit_cost), np.int64)
        for rows in map(slice, batch.starts, batch.starts + batch.sizes):
            _, source_rows, source_idx = np.unique(
                from_store[rows], return_index=True, return_inverse=True
            )
            _, target_rows, target_idx = np.unique(
                to_store[rows], return_index=True, return_inverse=True
            )
            cost = np.full((len(source_rows), len(target_rows)), np.inf)
            cost[source_idx, target_idx] = unit_cost[rows]
            units[rows] = min_cost_max_flow(
                excess[rows][source_rows], need[rows][target_rows], cost
            )[source_idx, target_idx]
        transfers = dict(
            from_store_id=from_store,
            to_store_id=to_store,
            product_id=batch["product_id"],
            units=units,
        )
        yield {name: values[units > 0] for name, values in transfers.items()}

    candidates = along_routes(
        select_sources(gaps),
        select_needs(gaps),
        routes.costs.filter("cost_per_unit > 0"),
    )
    return price_transfers(
        map_groups(candidates, ["product_id"], [], solve_batch, TRANSFER_SCHEMA), routes
    )


def min_cost_max_flow(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Compute the source-to-target flow matrix by successive shortest paths. Missing routes have infinite cost.

    A dummy source and target balance the problem by absorbing unmatched units at a penalty above any path cost.
    Each iteration finds the shortest paths from sources with remaining supply to all targets and augments along each
    one. A path may cancel earlier flow. Node potentials keep reduced costs non-negative (Edmonds and Karp, 1972).
    """
    penalty = (min(cost.shape) + 1) * cost[np.isfinite(cost)].max(initial=1)
    reduced_cost = np.pad(cost, (0, 1), constant_values=penalty)
    reduced_cost[-1, -1] = 0
    flow = np.zeros(reduced_cost.shape, np.int64, order="F")
    supply, demand = np.append(supply, demand.sum()), np.append(demand, supply.sum())
    while demand.any():
        source_dist, target_dist, prev_source, prev_target, root = _shortest_paths(
            supply > 0, demand > 0, reduced_cost, flow
        )
        reduced_cost += source_dist[:, None] - target_dist
        for target in sorted(np.flatnonzero(demand), key=target_dist.__getitem__):
            if supply[root[prev_source[target]]]:
                path_targets = [target]
                while (predecessor := prev_target[prev_source[path_targets[-1]]]) >= 0:
                    path_targets.append(predecessor)
                path_sources = prev_source[path_targets]
                reverse_edges = path_sources[:-1], path_targets[1:]
                units = flow[reverse_edges].min(
                    initial=min(supply[path_sources[-1]], demand[target])
                )
                flow[path_sources, path_targets] += units
                flow[reverse_edges] -= units
                supply[path_sources[-1]] -= units
                demand[target] -= units
    return flow[:-1, :-1]


def _shortest_paths(
    has_supply: np.ndarray, has_demand: np.ndarray, cost: np.ndarray, flow: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return source and target distances using Dijkstra's algorithm, stopping once all targets with demand are visited.

    Also return each target's predecessor, each source's predecessor (-1 if none), and the root of each source's path.
    """
    source_dist = np.where(has_supply, 0, np.inf)
    prev_target = np.full(len(cost), -1)
    root = np.arange(len(cost))
    target_dist = cost[has_supply].min(axis=0)
    prev_source = root[has_supply][cost[has_supply].argmin(axis=0)]
    visited_penalty = np.zeros(len(target_dist))
    num_remaining = np.count_nonzero(has_demand)
    while num_remaining:
        nearest = (target_dist + visited_penalty).argmin()
        dist, visited_penalty[nearest], num_remaining = (
            target_dist[nearest],
            np.inf,
            num_remaining - has_demand[nearest],
        )
        for source in flow[:, nearest].nonzero()[0].tolist():
            if source_dist[source] == np.inf:
                source_dist[source], prev_target[source], root[source] = (
                    dist,
                    nearest,
                    root[prev_source[nearest]],
                )
                candidate_dist = cost[source] + visited_penalty + dist
                prev_source[candidate_dist < target_dist] = source
                np.minimum(target_dist, candidate_dist, out=target_dist)
    return (
        np.minimum(source_dist, dist),
        np.minimum(target_dist, dist),
        prev_source,
        prev_target,
        root,
    )
