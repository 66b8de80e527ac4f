"""Compute ranks, offsets and exact quantiles for groups of any size.

A window over a plan or a whole table would move all its rows to one partition. These operators instead
range-partition the rows and offset each partition by the total size of the preceding partitions.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import materialize, materialize_small
from shelfshift.functions import columns


def top_n_per_group(
    df: DataFrame, n: int, order_by: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows of each group in ascending `order_by` order, with their `position`.

    Each task limits its own rows to `n` per group before the shuffle.
    """
    if per:
        position = f"row_number() OVER (PARTITION BY {', '.join(per)} ORDER BY {', '.join(order_by)})"
        ranked = df.select("*", *columns(position=position)).filter(f"position <= {n}")
        return ranked.withColumn("position", F.expr("CAST(position AS BIGINT)"))
    return (
        df.select(
            *columns(sort_key=f"struct({', '.join(order_by)})", entry="struct(*)")
        )
        .orderBy("sort_key")
        .limit(n)
        .agg(
            *columns(entries="sort_array(collect_list(struct(sort_key, entry))).entry")
        )
        .selectExpr("posexplode(entries) AS (place, entry)")
        .selectExpr("entry.*", "place + 1L AS position")
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    per: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by `order_by`, which must not have ties."""
    partitioned = _range_partition(df, order_by, per)
    if _is_single_partition(partitioned):
        position = "bigint(row_number() OVER (PARTITION BY _group ORDER BY _row))"
        return partitioned.select(*df.columns, *columns(**{name: position}))
    joined = partitioned.join(
        materialize_small(_compute_partition_offsets(partitioned, "1")),
        ["_group", "_slice"],
    )
    return joined.select(
        *df.columns, *columns(**{name: "_before + _row - _first_row + 1"})
    )


def with_offsets(
    df: DataFrame, size: str, order_by: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `size` per group, sorted by `order_by`, which must not have ties.

    Each task sums its own partition, so the potentially large rows are shuffled only for the sort.
    """
    partitioned = _range_partition(
        df.select("*", *columns(_weight=f"bigint({size})")), order_by, per
    )
    partition_offsets = materialize_small(
        _compute_partition_offsets(partitioned, "_weight").select(
            "_first_row", "_before"
        )
    )

    def add_local_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_group, first_row, carry = None, 0, 0
        for batch in batches:
            group_ids = batch["_name"].dictionary_encode().indices.to_numpy()
            weights = batch["_weight"].to_numpy()
            prefix_sums = np.cumsum(weights) - weights
            group_starts = np.searchsorted(group_ids, group_ids)
            in_prev_group = (group_ids == 0) & (batch["_name"][0].as_py() == prev_group)
            first_rows = np.where(
                in_prev_group, first_row, batch["_row"].to_numpy()[group_starts]
            )
            offsets = prefix_sums - prefix_sums[group_starts] + carry * in_prev_group
            prev_group = batch["_name"][-1].as_py()
            first_row = first_rows[-1]
            carry = offsets[-1] + weights[-1]
            yield batch.append_column("_first_row", pa.array(first_rows)).append_column(
                "_within", pa.array(offsets)
            )

    keyed = partitioned.select(
        *df.columns, "_weight", "_row", *columns(_name="to_json(_group)")
    )
    local_offsets = keyed.mapInArrow(
        add_local_offsets,
        keyed.selectExpr("*", "_row AS _first_row", "_row AS _within").schema,
    )
    return local_offsets.join(partition_offsets, "_first_row").select(
        *df.columns, *columns(offset="_before + _within")
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles of the non-null values, with one column per key of `quantiles`.

    Values are aggregated to counts first, so a frequent value takes only one row. Only the partitions
    that contain a target rank are then searched.
    """
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*per, value_col)
        .agg(*columns(_weight="count(*)"))
    )
    partitioned = _range_partition(value_counts, [value_col], per)
    if _is_single_partition(partitioned):
        percentiles = {
            name: f"percentile({value_col}, {quantile}D, _weight)"
            for name, quantile in quantiles.items()
        }
        return partitioned.groupBy(*per).agg(*columns(**percentiles))

    ranks = {
        name: f"({quantile}D * (_total - 1))" for name, quantile in quantiles.items()
    }
    contains_rank = " OR ".join(
        f"(ceil({rank}) >= _before AND floor({rank}) < _before + _size)"
        for rank in ranks.values()
    )
    target_partitions = materialize_small(
        _compute_partition_offsets(partitioned, "_weight").filter(contains_rank)
    )
    cumulative_count = (
        "_before + sum(_weight) OVER (PARTITION BY _group, _slice ORDER BY _row)"
    )

    def interpolation_expr(rank: str) -> str:
        lower, upper = (
            f"min({value_col}) FILTER (WHERE _through > {round_fn}({rank}))"
            for round_fn in ("floor", "ceil")
        )
        fraction = f"max({rank} - floor({rank}))"
        return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"

    return (
        partitioned.join(target_partitions, ["_group", "_slice"])
        .select("*", *columns(_through=cumulative_count))
        .groupBy(*per)
        .agg(
            *columns(**{name: interpolation_expr(rank) for name, rank in ranks.items()})
        )
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[str | Column], per: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so the partitions must be materialized before they are read twice.
    ordered = df.repartitionByRange(*per, *order_by).sortWithinPartitions(
        *per, *order_by
    )
    metadata_cols = columns(
        _group=f"struct({', '.join(per) or '0'})",
        _slice="spark_partition_id()",
        _row="monotonically_increasing_id()",
    )
    return materialize(ordered.select("*", *metadata_cols))


def _is_single_partition(partitioned: DataFrame) -> bool:
    """Return whether adaptive execution coalesced the rows into one partition, making offsets unnecessary."""
    return partitioned.rdd.getNumPartitions() <= 1


def _compute_partition_offsets(partitioned: DataFrame, weight: str) -> DataFrame:
    """For each group and partition, compute its weight, the weight of preceding partitions and the group total."""
    return (
        partitioned.groupBy("_group", "_slice")
        .agg(*columns(_size=f"sum({weight})", _first_row="min(_row)"))
        .select(
            "*",
            *columns(
                _before="sum(_size) OVER (PARTITION BY _group ORDER BY _slice) - _size",
                _total="sum(_size) OVER (PARTITION BY _group)",
            ),
        )
    )
