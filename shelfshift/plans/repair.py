"""Make plans feasible: no store sends more than its excess or receives more than its need."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfshift.cluster import get_num_partitions
from shelfshift.functions import columns
from shelfshift.operators.batches import find_run_starts
from shelfshift.plans.gaps import select_needs, select_sources
from shelfshift.sources.tables import ROUTE_KEY

# Transfer count per plan and product above which requests are pruned before a single task processes the group.
SKEW_THRESHOLD_TRANSFERS = 100_000
_SALTS_PER_TASK = 8

# Skew is detected from a sample, sized so that a group at the threshold has about this many rows.
_SAMPLED_ROWS = 100


def repair_transfers(
    transfers: DataFrame,
    gaps: DataFrame,
    per: Sequence[str] = ("plan_id",),
    order: Sequence[str] = ("transfer_id",),
    crowded: int = SKEW_THRESHOLD_TRANSFERS,
) -> DataFrame:
    """Clip each plan's transfers, in `order`, to the remaining excess and need.

    Transfers clipped to zero are dropped; the rest keep their original units as `requested_units`.
    """
    group_cols = [*per, "product_id"]
    requests = with_gap_limits(transfers, gaps)
    sample = transfers.select(*group_cols).sample(
        min(_SAMPLED_ROWS / crowded, 1.0), seed=0
    )
    if (
        not sample.groupBy(*group_cols)
        .count()
        .where(f"count > {min(_SAMPLED_ROWS, crowded)}")
        .isEmpty()
    ):
        salt = f"pmod(hash({', '.join(order)}), {_SALTS_PER_TASK * get_num_partitions(transfers.sparkSession)})"
        requests = _prune_exhausted_requests(
            _prune_exhausted_requests(requests, [*group_cols, salt], order),
            group_cols,
            order,
        )
    return (
        allocate_in_order(requests, group_cols, order)
        .where("units > 0")
        .drop("excess", "need")
    )


def with_gap_limits(transfers: DataFrame, gaps: DataFrame) -> DataFrame:
    """Join transfers to the source's `excess` and the destination's `need`, dropping any that cannot move stock."""
    return (
        transfers.where("units > 0 AND from_store_id != to_store_id")
        .withColumnRenamed("units", "requested_units")
        .join(select_sources(gaps), ["product_id", "from_store_id"])
        .join(select_needs(gaps), ["product_id", "to_store_id"])
    )


def allocate_in_order(
    requests: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `units`: `requested_units` capped at the `excess` and `need` remaining after earlier rows.

    Each allocation reduces two capacities that later rows depend on, which a window function cannot express.
    Sorted batches are streamed, so the only state between them is one capacity per store in the current group.
    """

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key = None
        carryover = pd.Series([], dtype=np.int64)
        for batch in batches:
            group_starts = find_run_starts(
                *(batch[name].to_numpy(zero_copy_only=False) for name in group_cols)
            )
            row_group = np.repeat(
                np.arange(len(group_starts)), np.diff(group_starts, append=len(batch))
            )
            store_idx, stores = pd.factorize(
                np.concatenate([batch[name] for name in ROUTE_KEY])
            )
            slot_idx, slots = pd.factorize(
                np.tile(row_group, 2) * len(stores) + store_idx
            )
            slot_group = slots // len(stores)
            slot_store = stores[slots % len(stores)]
            capacity = np.empty(len(slots), np.int64)
            capacity[slot_idx] = np.concatenate([batch["excess"], batch["need"]])

            first_key, last_key = (
                batch.select(group_cols).take([0, len(batch) - 1]).to_pylist()
            )
            if first_key == current_key:
                has_carryover = (slot_group == 0) & np.isin(slot_store, carryover.index)
                capacity[has_carryover] = carryover.loc[slot_store[has_carryover]]
            units = clip_in_order(
                *slot_idx.reshape(2, -1), batch["requested_units"].to_numpy(), capacity
            )
            in_last_group = slot_group == len(group_starts) - 1
            remaining = pd.Series(capacity[in_last_group], slot_store[in_last_group])
            if last_key == current_key:
                remaining = pd.concat(
                    [carryover.drop(remaining.index, errors="ignore"), remaining]
                )
            current_key, carryover = last_key, remaining
            yield batch.append_column("units", pa.array(units))

    partitioned = requests.repartition(
        get_num_partitions(requests.sparkSession), *group_cols
    )
    sorted_requests = partitioned.sortWithinPartitions(*group_cols, *map(F.expr, order))
    return sorted_requests.mapInArrow(
        allocate_partition,
        StructType([*requests.schema, StructField("units", LongType())]),
    )


def clip_in_order(
    source: np.ndarray, target: np.ndarray, requested: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Allocate units to requests in order, decrementing `capacity[source]` and `capacity[target]` in place.

    A request is guaranteed to fit if both stores have capacity for it and all earlier pending requests. Each
    iteration allocates all such requests at once. Another is needed only when a store is exhausted, so the
    iteration count is bounded by the number of stores per product, not the number of requests.
    """
    allocated = np.zeros(len(requested), np.int64)
    pending = np.arange(len(requested))
    while True:
        clipped = np.minimum(
            requested[pending],
            np.minimum(capacity[source[pending]], capacity[target[pending]]),
        )
        pending = pending[clipped > 0]
        clipped = clipped[clipped > 0]
        if not len(pending):
            return allocated
        is_feasible = _has_capacity(source[pending], clipped, capacity) & _has_capacity(
            target[pending], clipped, capacity
        )
        allocated[pending[is_feasible]] = clipped[is_feasible]
        np.subtract.at(capacity, source[pending[is_feasible]], clipped[is_feasible])
        np.subtract.at(capacity, target[pending[is_feasible]], clipped[is_feasible])
        pending = pending[~is_feasible]


def _has_capacity(
    store_idx: np.ndarray, requested: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Check whether each request's store has capacity for that request and all its earlier ones."""
    order = np.argsort(store_idx, kind="stable")
    run_starts = find_run_starts(store_idx[order])
    row_run_start = np.repeat(run_starts, np.diff(run_starts, append=len(order)))

    def cumsum_by_store(values: np.ndarray) -> np.ndarray:
        totals = np.cumsum(values)
        return totals - (totals - values)[row_run_start]

    # Very large requests may overflow the cumulative sum, but only after the first one that exceeds capacity.
    exceeds_capacity = (
        capacity[store_idx[order]] - cumsum_by_store(requested[order]) < 0
    )
    within_capacity = np.empty(len(order), bool)
    within_capacity[order] = cumsum_by_store(exceeds_capacity.astype(np.int64)) == 0
    return within_capacity


def _prune_exhausted_requests(
    requests: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop requests that are guaranteed to be allocated zero units.

    Once earlier requests on a route sum to its excess or need, the source or destination is exhausted,
    whether they were allocated in full or clipped. This also holds for any subset of the rows,
    so a skewed route can be pruned within salted partitions first.
    """
    window_spec = f"PARTITION BY {', '.join([*group_cols, *ROUTE_KEY])} ORDER BY {', '.join(order)}"
    clipped_expr = "least(requested_units, excess, need)"
    prior_total_expr = f"try_sum({clipped_expr}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_prior_total = requests.select("*", *columns(earlier=prior_total_expr))
    return with_prior_total.where("coalesce(earlier, 0) < least(excess, need)").drop(
        "earlier"
    )
