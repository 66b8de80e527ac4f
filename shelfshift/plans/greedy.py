"""Rule-based greedy planner: for each product, serve the largest need first, starting with the nearest source.

Allocation is sequential within a product and independent across products, so the work is partitioned
by product. Ties are broken by the larger gap, then by the lower store id.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shelfshift.cluster import materialize, materialize_small, get_num_partitions
from shelfshift.functions import columns, geo
from shelfshift.operators.batches import Arrays, GroupBatch, map_groups
from shelfshift.operators.routes import select_route_endpoint, with_tariff
from shelfshift.plans.gaps import (
    NEED_ORDER,
    SOURCE_ORDER,
    along_routes,
    select_needs,
    select_sources,
)
from shelfshift.plans.pricing import Routes, get_matrix_indices
from shelfshift.plans.repair import allocate_in_order
from shelfshift.plans.rounds import grant_in_rounds
from shelfshift.sources.tables import ROUTE_KEY

_MOVE_COLUMNS = [*ROUTE_KEY, "product_id", "units"]
_MOVE_SCHEMA = ", ".join(f"{column} BIGINT" for column in _MOVE_COLUMNS)
_GAP_ORDER = ["NOT is_source", "-gap_units", "store_id"]


def greedy_plan(
    gaps: DataFrame, routes: Routes, max_distance_km: float | None = None
) -> DataFrame:
    """Build a plan over routes with a positive cost and, if `max_distance_km` is set, a known distance within it."""
    return _visits_to_plan(_compute_visits(gaps, routes, max_distance_km), routes)


def greedy_plan_in_rounds(gaps: DataFrame, routes: Routes, width: int) -> DataFrame:
    """Like `greedy_plan`, but allocate every product in rounds, not just those too large for a single task."""
    return _visits_to_plan(
        grant_in_rounds(gaps, routes.usable(), width, routes.scope), routes
    )


def greedy_plan_by_coordinates(gaps: DataFrame, stores: DataFrame) -> DataFrame:
    """Build a plan from haversine distances and the tariff, without building a route table."""

    def plan_batch(products: GroupBatch) -> Iterator[Arrays]:
        latitude = np.radians(products["latitude"])
        longitude = np.radians(products["longitude"])
        cos_lat = np.cos(latitude)

        def compute_distance(source: np.ndarray, target: np.ndarray) -> np.ndarray:
            sin_half_dlat, sin_half_dlon = (
                np.sin((angle[target] - angle[source]) / 2)
                for angle in (latitude, longitude)
            )
            half_chord = np.sqrt(
                np.abs(
                    sin_half_dlat**2
                    + cos_lat[source] * cos_lat[target] * sin_half_dlon**2
                )
            )
            km = 2 * geo.EARTH_RADIUS_KM * np.arcsin(np.minimum(half_chord, 1))
            # Zero-length routes have no price. Round so that sub-millimetre differences don't break ties.
            return np.where(km > 0, km.round(6), np.nan)

        yield _build_move_arrays(products, *_serve_needs(products, compute_distance))

    coordinates = stores.select("store_id", "latitude", "longitude").dropna()
    moves = map_groups(
        gaps.join(coordinates, "store_id"),
        ["product_id"],
        _GAP_ORDER,
        plan_batch,
        _MOVE_SCHEMA,
    )
    enriched_moves = (
        moves.filter("units > 0")
        .join(select_route_endpoint(stores, "from"), "from_store_id")
        .join(select_route_endpoint(stores, "to"), "to_store_id")
    )
    return with_tariff(enriched_moves).select(
        *_MOVE_COLUMNS, "distance_km", *columns(transport_cost="units * cost_per_unit")
    )


def ranked_candidates(gaps: DataFrame, routes: Routes) -> DataFrame:
    """Return every usable source for each need, ranked in the order that the planner tries them."""
    product_key = [*routes.scope, "product_id"]

    def rank_expr(partition_by: list[str], order_by: list[str]) -> str:
        return f"bigint(row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}))"

    repartitioned = gaps.repartition(
        get_num_partitions(gaps.sparkSession), *product_key
    )
    sources = select_sources(repartitioned)
    needs = select_needs(repartitioned).select(
        "*", *columns(need_rank=rank_expr(product_key, NEED_ORDER))
    )
    return along_routes(sources, needs, routes.usable(), routes.scope).select(
        *product_key,
        *ROUTE_KEY,
        "distance_km",
        "cost_per_unit",
        *columns(
            max_units="least(excess, need)",
            need_rank="need_rank",
            source_rank=rank_expr([*product_key, "to_store_id"], SOURCE_ORDER),
        ),
    )


def unmet(gaps: DataFrame, routes: Routes) -> DataFrame:
    """Return unmet needs with a `reason`: no excess, no route, or excess exhausted by higher-priority needs."""
    product_key = [*routes.scope, "product_id"]
    received = (
        _compute_visits(gaps, routes)
        .groupBy(*product_key, "to_store_id")
        .agg(*columns(received="sum(units)"))
    )
    products_with_excess = (
        select_sources(gaps).selectExpr(*product_key, "true AS spared").distinct()
    )
    reason = "CASE WHEN spared IS NULL THEN 'no_excess' WHEN received IS NULL THEN 'no_route' ELSE 'exhausted' END"
    return (
        select_needs(gaps)
        .join(received, [*product_key, "to_store_id"], "left")
        .join(products_with_excess, product_key, "left")
        .select(
            *routes.scope,
            *columns(
                store_id="to_store_id",
                product_id="product_id",
                needed_units="need",
                received_units="coalesce(received, 0)",
                unmet_units="need - coalesce(received, 0)",
                reason=reason,
            ),
        )
        .filter("unmet_units > 0")
    )


def serve_by_matrices(
    products: GroupBatch, matrices: Broadcast, max_distance_km: float | None = None
) -> tuple[np.ndarray, ...]:
    """Allocate stock within an executor task using the broadcast `Routes.matrices`.

    Return the source row index, need row index, units, distance and unit cost of each allocation. A product's
    sources must come before its needs, with each side sorted by descending `gap_units` and then by store id.
    """
    stores, distance, cost = matrices.value
    matrix_idx = get_matrix_indices(stores, products["store_id"])

    def lookup_distance(source: np.ndarray, target: np.ndarray) -> np.ndarray:
        route_idx = matrix_idx[source], matrix_idx[target]
        km = np.nan_to_num(distance[route_idx], nan=np.inf)
        in_range = max_distance_km is None or km <= max_distance_km
        return np.where((cost[route_idx] > 0) & in_range, km, np.nan)

    source, target, units = _serve_needs(products, lookup_distance)
    route_idx = matrix_idx[source], matrix_idx[target]
    return source, target, units, distance[route_idx], cost[route_idx]


def _visits_to_plan(allocations: DataFrame, routes: Routes) -> DataFrame:
    pricing_cols = columns(
        distance_km="coalesce(distance_km, 0)", transport_cost="units * cost_per_unit"
    )
    return allocations.filter("units > 0").select(
        *routes.scope, *_MOVE_COLUMNS, *pricing_cols
    )


def _compute_visits_by_join(
    gaps: DataFrame, routes: Routes, usable_routes: DataFrame
) -> DataFrame:
    """Allocate each product in a single task, or in rounds if it has more than `task_pairs` source-need pairs."""
    product_key = [*routes.scope, "product_id"]

    def allocate_sequentially(gaps: DataFrame) -> DataFrame:
        candidates = along_routes(
            select_sources(gaps), select_needs(gaps), usable_routes, routes.scope
        )
        return allocate_in_order(
            candidates.selectExpr("*", "need AS requested_units"),
            product_key,
            [*NEED_ORDER, *SOURCE_ORDER],
        )

    pair_counts = gaps.groupBy(*product_key).agg(
        *columns(pairs="count_if(is_source) * count_if(NOT is_source)")
    )
    skewed_keys = materialize_small(
        pair_counts.filter(f"pairs > {routes.task_pairs}").drop("pairs")
    )
    if skewed_keys.isEmpty():
        return allocate_sequentially(gaps)
    width = math.isqrt(routes.task_pairs)
    skewed_allocations = grant_in_rounds(
        materialize(gaps.join(skewed_keys, product_key, "left_semi")),
        usable_routes,
        width,
        routes.scope,
    )
    return skewed_allocations.union(
        allocate_sequentially(gaps.join(skewed_keys, product_key, "left_anti")).select(
            *skewed_allocations.columns
        )
    )


def _compute_visits(
    gaps: DataFrame, routes: Routes, max_distance_km: float | None = None
) -> DataFrame:
    """Compute the plan's allocations. A need with a usable source gets a row even if that source is exhausted."""
    matrices = routes.matrices
    if matrices is None:
        usable_routes = routes.usable()
        if max_distance_km is not None:
            usable_routes = usable_routes.filter(
                usable_routes.distance_km <= max_distance_km
            )
        return _compute_visits_by_join(gaps, routes, usable_routes)

    def plan_batch(products: GroupBatch) -> Iterator[Arrays]:
        *move_arrays, distance, cost = serve_by_matrices(
            products, matrices, max_distance_km
        )
        yield {
            **_build_move_arrays(products, *move_arrays),
            "distance_km": distance,
            "cost_per_unit": cost,
        }

    schema = f"{_MOVE_SCHEMA}, distance_km DOUBLE, cost_per_unit DOUBLE"
    allocations = map_groups(
        gaps.filter(routes.lists("store_id")),
        ["product_id"],
        _GAP_ORDER,
        plan_batch,
        schema,
    )
    return allocations.selectExpr(
        *_MOVE_COLUMNS, "nanvl(distance_km, NULL) AS distance_km", "cost_per_unit"
    )


def _serve_needs(
    products: GroupBatch, distance_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the source row index, need row index and units of each move, for gaps sorted by `_GAP_ORDER`.

    Each iteration serves the next need of every product at once. `distance_fn` returns NaN for unusable routes.
    """
    remaining = products["gap_units"].copy()
    source_count = products.sum(products["is_source"])
    first_need_row = products.starts + source_count
    need_count = products.sizes - source_count
    active_sources = np.flatnonzero(products["is_source"])
    moves = [np.empty((3, 0), dtype=np.int64)]
    for need_rank in range(need_count.max(initial=0)):
        active_sources = active_sources[
            need_count[products.of_row[active_sources]] > need_rank
        ]
        active_needs = first_need_row[products.of_row[active_sources]] + need_rank
        km = distance_fn(active_sources, active_needs)
        order = np.lexsort((km, active_needs))
        order = order[~np.isnan(km[order])]
        source = active_sources[order]
        target = active_needs[order]
        nearest_idx = np.searchsorted(target, target)
        prior_supply = np.cumsum(remaining[source]) - remaining[source]
        units = np.clip(
            remaining[target] - (prior_supply - prior_supply[nearest_idx]),
            0,
            remaining[source],
        )
        remaining[source] -= units
        moves.append(
            np.stack([source, target, units])[
                :, (units > 0) | (source == source[nearest_idx])
            ]
        )
    return tuple(np.concatenate(moves, axis=1))


def _build_move_arrays(
    products: GroupBatch, source: np.ndarray, target: np.ndarray, units: np.ndarray
) -> Arrays:
    store_ids = products["store_id"]
    return dict(
        zip(
            _MOVE_COLUMNS,
            (
                store_ids[source],
                store_ids[target],
                products["product_id"][source],
                units,
            ),
        )
    )
