"""Group similar documents into shards of roughly equal byte size, using the leaves of a k-d tree over their metadata."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfshift.cluster import stage
from shelfshift.llm.frames import (
    attach,
    project,
    running_totals,
    text_bytes,
    temp_column_name,
)

# Duplicate texts stay in the same shard unless they would exceed this fraction of its size.
_MAX_GROUP_FRACTION = 0.02


def add_size_and_hash(docs: DataFrame) -> DataFrame:
    """Add `size` (the text's byte length plus one for a separator) and `text_hash` (identical for duplicate texts)."""
    return docs.withColumns(
        {
            "size": F.length(text_bytes()).cast("long") + 1,
            "text_hash": F.xxhash64(text_bytes()),
        }
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add each row's `shard` and `slot`, its zero-based position within the shard in `doc_id` order.

    The input needs the columns from `add_size_and_hash`, but not the text. Pass either `target_bytes` per shard
    or the number of `shards`. Each tree node is split at its byte-weighted median, along the dimension in which
    it spans the largest fraction of the corpus range; a node with an odd number of shards is split
    proportionally. Each tree level runs one distributed sort, so the medians are exact.

    Duplicate texts go to the same shard unless their total size exceeds both the largest document and 2% of a
    shard, in which case a split may separate them. No shard's size deviates from the mean by more than the
    larger of those two limits.

    Numeric columns use their values as coordinates, and other columns use their dense rank. Nulls and
    non-finite numbers sort first, and ties are broken by text hash. Each duplicate row gets its own slot. With
    very few documents, some shards stay empty.
    """
    if (
        not dimensions
        or (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
    ):
        raise ValueError(
            "Give at least one dimension, and either target_bytes or shards above 0."
        )
    row_id_col = temp_column_name()
    indexed_docs = stage(docs.withColumn(row_id_col, F.monotonically_increasing_id()))
    axes = {f"axis_{i}": F.col(name) for i, name in enumerate(dimensions)}
    metadata = project(
        indexed_docs, "doc_id", "size", "text_hash", row=F.col(row_id_col), **axes
    )
    coordinates = _with_coordinates(metadata, list(axes))
    groups = stage(
        coordinates.groupBy("text_hash").agg(
            F.sum("size").alias("group_size"),
            F.max("size").alias("largest"),
            F.max("row").alias("last_row"),
            *(F.min(axis).alias(axis) for axis in axes),
        )
    )
    total_bytes, max_doc_bytes, *axis_ranges = groups.agg(
        F.sum("group_size"), F.max("largest"), *map(_axis_range, axes)
    ).first()
    total_bytes = total_bytes or 1
    shards = shards or math.ceil(total_bytes / target_bytes)

    points = _build_weighted_points(
        metadata.drop(*axes),
        groups,
        max(max_doc_bytes or 0, _MAX_GROUP_FRACTION * total_bytes / shards),
    )
    points = points.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)})
    for _ in range((shards - 1).bit_length()):
        points = _split_nodes(
            points, dict(zip(axes, axis_ranges)), total_bytes / shards
        )

    ranked = running_totals(
        points.select("shard", "doc_id", "text_hash", "row"),
        _slot_order(),
        rank=F.lit(1),
    )
    shard_offsets = stage(ranked.groupBy("shard").agg(F.min("rank").alias("first")))
    slots = project(
        ranked.join(shard_offsets, "shard"),
        "row",
        "shard",
        slot=F.col("rank") - F.col("first"),
    )
    return attach(indexed_docs, slots, {"row": F.col(row_id_col)}).drop(row_id_col)


def write_shards(
    docs: DataFrame, path: str, dimensions: Sequence[str], target_bytes: int
) -> None:
    """Write documents to a new Parquet table, partitioned by `shard` and sorted by `slot` within each shard."""
    sharded_docs = assign_shards(
        add_size_and_hash(docs), dimensions, target_bytes=target_bytes
    ).drop("text_hash")
    sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _with_coordinates(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Convert each column in `axes` to numeric coordinates that are either finite or null."""
    result = df
    for axis in axes:
        if isinstance(df.schema[axis].dataType, NumericType):
            value = F.col(axis).cast("double")
            result = result.withColumn(axis, F.when(F.abs(value) < math.inf, value))
        else:
            ranks = running_totals(
                df.select(axis).dropna().distinct(), [axis], rank=F.lit(1)
            )
            result = (
                result.join(ranks, axis, "left")
                .withColumn(axis, F.col("rank").cast("double"))
                .drop("rank")
            )
    return result


def _axis_range(axis: str) -> Column:
    return F.coalesce(F.max(axis) - F.min(axis), F.lit(0.0))


def _build_weighted_points(
    metadata: DataFrame, groups: DataFrame, max_group_bytes: float
) -> DataFrame:
    """Give each row its duplicate group's coordinates and a `span`, the number of bytes that must not be split.

    In a group that is kept together, the last row carries the full `weight`, so all its rows have
    the same preceding cumulative weight and fall on the same side of a split.
    """
    keep_together = F.col("group_size") <= max_group_bytes
    is_last = F.col("row") == F.col("last_row")
    weighted_points = metadata.join(groups, "text_hash").withColumns(
        {
            "weight": F.when(~keep_together, F.col("size"))
            .when(is_last, F.col("group_size"))
            .otherwise(0),
            "span": F.when(keep_together, F.col("group_size")).otherwise(F.col("size")),
            "tie": F.when(~keep_together, F.col("doc_id")),
        }
    )
    return weighted_points.drop("size", "group_size", "largest", "last_row")


def _split_nodes(
    points: DataFrame, corpus_ranges: dict[str, float], shard_bytes: float
) -> DataFrame:
    """Split every node at the current tree level. A node is identified by its first `shard` and its number of `leaves`."""
    relative_ranges = F.array(
        *(
            _axis_range(axis) / (corpus_range or 1.0)
            for axis, corpus_range in corpus_ranges.items()
        )
    )
    split_axes = stage(
        points.groupBy("shard").agg(
            F.array_position(relative_ranges, F.array_max(relative_ranges)).alias(
                "widest"
            )
        )
    )
    split_coordinate = F.element_at(
        F.array(*corpus_ranges), F.col("widest").cast("int")
    )
    projected = project(
        points.join(split_axes, "shard"), *points.columns, along=split_coordinate
    )
    cumulative = running_totals(
        projected, ["shard", "along", "text_hash", "tie", "row"], before=F.col("weight")
    )

    # Split points are offsets from the start of the corpus, so rounding errors don't accumulate across levels.
    left_leaves = F.shiftright("leaves", 1)
    goes_right = (left_leaves == 0) | (
        F.col("before") + F.col("span") / 2
        >= (F.col("shard") + left_leaves) * shard_bytes
    )
    child_exprs = {
        "shard": F.when(goes_right, F.col("shard") + left_leaves).otherwise(
            F.col("shard")
        ),
        "leaves": F.when(goes_right, F.col("leaves") - left_leaves).otherwise(
            left_leaves
        ),
    }
    return cumulative.withColumns(child_exprs).select(*points.columns)


def _slot_order() -> list[str | Column]:
    return ["shard", F.col("doc_id").asc_nulls_last(), "text_hash", "row"]
