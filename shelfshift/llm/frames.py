"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from shelfshift.cluster import stage

_MAX_DOC_ID = 2**63 - 1


def document_key() -> dict[str, Column]:
    """Return the non-null composite key (`doc`, `version`) that identifies a document and defines the corpus order."""
    doc_id = F.col("doc_id").cast("long")
    return {
        "doc": F.coalesce(doc_id, F.lit(_MAX_DOC_ID)),
        "version": F.xxhash64(doc_id.isNull(), text_bytes()),
    }


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def project(rows: DataFrame, *kept: str, **exprs: Column) -> DataFrame:
    """Select the columns in `kept`, followed by each expression in `exprs` aliased to its keyword."""
    return rows.select(*kept, *(expr.alias(name) for name, expr in exprs.items()))


def temp_column_name() -> str:
    """Generate a random temporary column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def attach(
    rows: DataFrame, lookup: DataFrame, on: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of `lookup` with a null-safe join. `on` maps its join keys to expressions over `rows`."""
    prefix = temp_column_name()
    keyed = rows.withColumns(
        {f"{prefix}_key_{name}": expr for name, expr in on.items()}
    )
    renamed = lookup.toDF(*(f"{prefix}_{name}" for name in lookup.columns))
    join_conditions = [
        F.col(f"{prefix}_key_{name}").eqNullSafe(F.col(f"{prefix}_{name}"))
        for name in on
    ]
    value_columns = {
        name: F.col(f"{prefix}_{name}") for name in lookup.columns if name not in on
    }
    temp_columns = [*renamed.columns, *(f"{prefix}_key_{name}" for name in on)]
    return (
        keyed.join(renamed, join_conditions, how)
        .withColumns(value_columns)
        .drop(*temp_columns)
    )


def make_batch_builder(schema: str) -> Callable[..., pa.RecordBatch]:
    """Return an executor-side function that builds a record batch with this schema from named arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return (
        lambda **arrays: pa.record_batch(arrays)
        .select(arrow_schema.names)
        .cast(arrow_schema)
    )


def pre_aggregate_batches(
    batches: Iterable[pa.RecordBatch], value_col: str, flush_threshold: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield map-side partial sums of `value_col`, which must be the last column, grouped by the other columns.

    The buffer is flushed whenever it reaches `flush_threshold` rows, so a key may appear more than once.
    """

    def aggregate(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        totals = table.group_by(table.column_names[:-1], use_threads=False).aggregate(
            [(value_col, "sum")]
        )
        return totals.rename_columns(table.column_names).to_batches(1 << 16)

    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) >= flush_threshold:
            yield from aggregate(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield from aggregate(buffer)


def running_totals(
    rows: DataFrame, order_by: Sequence[str | Column], **weights: Column
) -> DataFrame:
    """Add a running total of each named integer weight, ordered by `order_by` and excluding the current row.

    Rows are range-partitioned and summed within each partition. Only per-partition totals are collected to the driver.
    """
    spark, names = rows.sparkSession, list(weights)
    weighted = rows.withColumns(
        {f"{name}_weight": weight.cast("long") for name, weight in weights.items()}
    )
    partitioned = (
        weighted.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_task", F.spark_partition_id())
    )

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_sums = dict.fromkeys(names, 0)
        for batch in batches:
            for name in names:
                weight = batch[f"{name}_weight"].to_numpy()
                batch = batch.append_column(
                    name, pa.array(running_sums[name] + np.cumsum(weight) - weight)
                )
                running_sums[name] += weight.sum()
            yield batch

    schema = StructType(
        [*partitioned.schema, *(StructField(name, LongType()) for name in names)]
    )
    local_sums = stage(partitioned.mapInArrow(add_prefix_sums, schema))
    partition_totals = sorted(
        local_sums.groupBy("_task")
        .agg(*(F.sum(f"{name}_weight").alias(name) for name in names))
        .collect()
    )
    offsets = {
        "_task": pa.array([row["_task"] for row in partition_totals], pa.int32())
    }
    for name in names:
        offsets[f"{name}_offset"] = pa.array(
            accumulate((row[name] for row in partition_totals), initial=0), pa.int64()
        )[:-1]
    with_offsets = local_sums.join(
        F.broadcast(spark.createDataFrame(pa.table(offsets))), "_task"
    )
    return project(
        with_offsets,
        *rows.columns,
        **{name: F.col(name) + F.col(f"{name}_offset") for name in names},
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return an executor-side getter that lazily calls `factory(*args)` once per Python worker and caches the result.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "made" not in cache:
            cache["made"] = factory(*cache["arguments"])
        return cache["made"]

    return get_or_create
