"""Iterative rule-based planner for products with too many source-to-need routes for a single task.

Allocation is sequential, but finding each need's nearest sources is parallelizable and dominates the cost. In each
round, the next `width` needs of each product propose in parallel to their `width` nearest sources with remaining
excess. Proposals are accepted in planner order, up to the first need that exhausts its proposals but may have more
candidate sources. That need and all later ones are retried in the next round.

Each round therefore either resolves its needs or exhausts `width` sources, and no task processes more than `width`
squared rows per product. The remaining gaps are checkpointed after each round, until no product has both a need
and a source.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import materialize, materialize_large
from shelfshift.functions import columns, total
from shelfshift.operators.batches import Arrays, GroupBatch, map_groups, find_run_starts
from shelfshift.operators.ranking import with_row_number, top_n_per_group
from shelfshift.plans.gaps import (
    NEED_ORDER,
    SOURCE_ORDER,
    along_routes,
    select_needs,
    select_sources,
)
from shelfshift.settings import SettingError
from shelfshift.sources.tables import ROUTE_KEY


def grant_in_rounds(
    gaps: DataFrame, usable: DataFrame, width: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the `units` allocated over the `usable` routes, with their `distance_km` and `cost_per_unit`.

    The result also includes zero-unit rows, at least one for each need that is reachable from a source.
    """
    if width < 1:
        raise SettingError("A round needs a width of at least 1.")
    product = [*scope, "product_id"]
    ranked_needs = materialize(
        with_row_number(
            select_needs(gaps), [*map(F.expr, NEED_ORDER)], product, name="turn"
        )
    )
    # Sort by turn so that each round can skip row groups outside its range.
    offers = materialize_large(
        _build_offers(
            select_sources(gaps), ranked_needs, usable, scope
        ).sortWithinPartitions("turn")
    )
    candidate_routes = offers.select(
        *product, *ROUTE_KEY, "distance_km", "cost_per_unit"
    )
    schema = (
        "".join(f"{name} {dtype}, " for name, dtype in candidate_routes.dtypes)
        + "turn BIGINT, units BIGINT, stalls BOOLEAN"
    )
    accept = partial(_accept_proposals, carried=[*candidate_routes.columns, "turn"])

    pending_needs = ranked_needs.selectExpr(
        *product, "to_store_id AS store_id", "turn", "need AS units_left"
    )
    remaining_gaps = pending_needs.union(
        select_sources(gaps).selectExpr(*product, "from_store_id", "NULL", "excess")
    )
    allocations = [
        candidate_routes.dropDuplicates([*product, "to_store_id"]).selectExpr(
            "*", "0L AS units"
        )
    ]
    while start_turn := _find_next_turn(remaining_gaps, product):
        proposals = _build_proposals(
            offers.filter(f"turn >= {start_turn} AND turn < {start_turn + width}"),
            remaining_gaps,
            product,
            width,
        )
        round_results = materialize(
            map_groups(proposals, product, ["turn", "position"], accept, schema)
        )
        remaining_gaps = materialize(
            _update_remaining_gaps(
                remaining_gaps, round_results, product, start_turn + width
            )
        )
        allocations.append(round_results.select(*candidate_routes.columns, "units"))
    return reduce(DataFrame.union, allocations)


def _build_offers(
    sources: DataFrame, takers: DataFrame, usable: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Join sources to needs over the usable routes, in the join order with fewer intermediate rows.

    Uses `along_routes` unless needs have fewer routes than their products have sources, e.g. with a small radius.
    """
    product = [*scope, "product_id"]
    destination_key = [*scope, "to_store_id"]

    def count_joined_rows(other: DataFrame, join_key: list[str]) -> int:
        counts = (
            takers.groupBy(*join_key)
            .agg(*columns(takers="count(*)"))
            .join(other.groupBy(*join_key).count(), join_key)
        )
        return counts.selectExpr(total("takers * count")).first()[0]

    if count_joined_rows(usable, destination_key) < count_joined_rows(sources, product):
        return takers.join(usable, destination_key).join(
            sources, [*product, "from_store_id"]
        )
    return along_routes(sources, takers, usable, scope)


def _find_next_turn(remaining_gaps: DataFrame, product: Sequence[str]) -> int | None:
    """Return the earliest turn among pending needs whose product still has a source (a row with a null turn)."""
    by_product = remaining_gaps.groupBy(*product).agg(
        *columns(turn="min(turn)", has_source="bool_or(turn IS NULL)")
    )
    return by_product.filter("has_source").agg(F.min("turn")).first()[0]


def _build_proposals(
    offers: DataFrame, remaining_gaps: DataFrame, product: Sequence[str], width: int
) -> DataFrame:
    """Return each pending need's `width` nearest available sources. `is_cut` flags a possibly truncated list."""
    supply = remaining_gaps.filter("turn IS NULL").selectExpr(
        *product, "store_id AS from_store_id", "units_left AS spare"
    )
    demand = remaining_gaps.filter("turn IS NOT NULL").selectExpr(
        *product, "turn", "units_left AS wanted"
    )
    active_offers = offers.join(supply, [*product, "from_store_id"]).join(
        demand, [*product, "turn"]
    )
    return top_n_per_group(
        active_offers, width, SOURCE_ORDER, [*product, "turn"]
    ).selectExpr("*", f"position = {width} AS is_cut")


def _accept_proposals(products: GroupBatch, carried: Sequence[str]) -> Iterator[Arrays]:
    """Allocate in turn order and yield the proposals that receive `units` or at which a product `stalls`."""
    store_ids, supply, demand, is_truncated = (
        products[name] for name in ("from_store_id", "spare", "wanted", "is_cut")
    )
    _, source_idx = np.unique(
        products.of_row << 32 | np.unique_inverse(store_ids).inverse_indices,
        return_inverse=True,
    )
    remaining = np.zeros_like(supply)
    units = np.zeros_like(supply)
    stalls = np.zeros(len(supply), bool)
    remaining[source_idx] = supply
    starts = find_run_starts(products.of_row, products["turn"])
    stalled_product = None
    for start, stop in zip(starts, [*starts[1:], len(supply)]):
        if products.of_row[start] == stalled_product:
            continue
        available = remaining[source_idx[start:stop]]
        units[start:stop] = np.clip(
            demand[start] - (np.cumsum(available) - available), 0, available
        )
        remaining[source_idx[start:stop]] -= units[start:stop]
        if is_truncated[stop - 1] and available.sum() < demand[start]:
            stalls[stop - 1], stalled_product = True, products.of_row[start]
    mask = (units > 0) | stalls
    passthrough_columns = {
        name: products.table[name].chunk(0).filter(mask) for name in carried
    }
    yield passthrough_columns | dict(units=units[mask], stalls=stalls[mask])


def _update_remaining_gaps(
    remaining_gaps: DataFrame,
    round_results: DataFrame,
    product: Sequence[str],
    next_turn: int,
) -> DataFrame:
    """Subtract a round's allocations and return the sources and needs with units remaining.

    Each product's needs resume at its stalled turn, or at `next_turn` if it did not stall.
    """
    store_units = round_results.selectExpr(
        *product, "explode(array(from_store_id, to_store_id)) AS store_id", "units"
    )
    moved = store_units.groupBy(*product, "store_id").agg(*columns(moved="sum(units)"))
    stalled_turns = round_results.filter("stalls").selectExpr(
        *product, "turn AS stalled_turn"
    )
    return (
        remaining_gaps.join(moved, [*product, "store_id"], "left")
        .join(stalled_turns, product, "left")
        .filter(f"turn IS NULL OR turn >= coalesce(stalled_turn, {next_turn})")
        .select(
            *product,
            "store_id",
            "turn",
            *columns(units_left="units_left - coalesce(moved, 0)"),
        )
        .filter("units_left > 0")
    )
