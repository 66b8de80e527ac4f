"""Cluster utilities: shared scratch space, reliable checkpoints and concurrent actions."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

BROADCAST_ROWS = 50_000

# Sorting and aggregating this many narrow rows takes a few hundred MB. Smaller tasks would create tiny shuffle blocks.
TASK_ROWS = 2_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Thread pools of all in-progress `run_concurrently` calls.
_active_pools: set[ThreadPoolExecutor] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfshift-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return (
        f"{get_shared_dir(spark).rstrip('/')}/shelfshift/{name}-{uuid.uuid4().hex[:12]}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_large(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet to enable column pruning, predicate pushdown and accurate size estimates."""
    path = new_shared_path(rows.sparkSession, "stage")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Run `materialize_large` and clean up its shuffle files immediately. Intended for long pipelines.

    Cleanup requires a session-wide config. It is left unchanged if already set explicitly, as multithreaded
    applications should do, or while a stream or `run_concurrently` may be running other queries.
    """
    spark = rows.sparkSession
    if (
        spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None
        or _active_pools
        or spark.streams.active
    ):
        return materialize_large(rows, compression)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_large(rows, compression)
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def materialize_small(rows: DataFrame) -> DataFrame:
    """Materialize a join input that is expected to be small, such as one row per plan.

    Spark estimates its size from the large table it was aggregated from, which would shuffle the other
    side unnecessarily. A small result is rebuilt on the driver with a known size, so Spark broadcasts it.
    """
    head = rows.limit(BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > BROADCAST_ROWS:
        return materialize(rows)
    return rows.sparkSession.createDataFrame(head, rows.schema)


def get_num_partitions(spark: SparkSession, rows: int = 0) -> int:
    """Return the partition count for a step that is far more expensive than its input size suggests.

    Adaptive query execution would coalesce such a step into very few partitions, so use at least one
    per core, or the configured number of shuffle partitions if higher. If the row count `rows` is
    given, use at least one partition per `TASK_ROWS` rows.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(
        shuffle_partitions,
        spark.sparkContext.defaultParallelism,
        math.ceil(rows / TASK_ROWS),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle."""
    _active_pools.add(pool := ThreadPoolExecutor(max(len(actions), 1)))
    try:
        with pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(action))
                for action in actions
            ]
            return [future.result() for future in futures]
    finally:
        _active_pools.remove(pool)
