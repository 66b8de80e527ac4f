"""Base class and helpers for streaming files into a stored table with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfshift.cluster import run_concurrently, get_num_partitions
from shelfshift.sources import files
from shelfshift.sources.stored import StoredTable
from shelfshift.sources.tables import TableSpec

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, spec: TableSpec, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in `inbox_dir`, using the schema from `spec`."""
    return (
        spark.readStream.schema(spec.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox_dir)
    )


class Feed(ABC):
    """Incrementally updates a table in `state_dir` from a stream.

    Spark's checkpoint determines the rows in each micro-batch, and the table commits each batch ID only
    once, so a batch replayed after a restart is neither lost nor double-counted.
    Invalid `SOURCE` rows go to the `quarantine` table. A `STATEFUL` feed keeps running
    aggregates in Spark's state store, which is part of the checkpoint.
    """

    SOURCE: TableSpec
    STATEFUL = False

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir
        self.table = self.open_table(files.child(state_dir, "table"))
        self.quarantine = StoredTable(
            spark, files.child(state_dir, "quarantine"), self.SOURCE.schema
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running if `every` sets a trigger interval, e.g. '5 minutes'."""
        checkpoint = files.child(self.state_dir, "checkpoint")
        if "batch-0" in self.table.labels():
            if not files.exists(self.spark, checkpoint):
                raise RuntimeError(
                    f"{checkpoint} is gone, so new batches can't be told from applied ones."
                )
            if self.STATEFUL and not files.exists(
                self.spark, files.child(checkpoint, "state")
            ):
                raise RuntimeError(
                    f"{checkpoint} holds no running totals. Start afresh in another results folder."
                )
        trigger = dict(processingTime=every) if every else dict(availableNow=True)
        writer = (
            self.prepare(stream_df).writeStream.outputMode("update").trigger(**trigger)
        )
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
        )
        with _stream_defaults(self.spark):
            return writer.start(checkpointLocation=checkpoint)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start(stream_df).awaitTermination()
        return self.current()

    def current(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.table.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to `apply`. A no-op by default."""
        return stream_df

    @abstractmethod
    def open_table(self, path: str) -> StoredTable:
        """Open the feed's target table at `path`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Commit one micro-batch's changes under `label`."""

    def _store(self, label: str, valid_df: DataFrame, rejected_df: DataFrame) -> None:
        run_concurrently(
            self.spark,
            lambda: self.table.update(label, valid_df),
            lambda: self.quarantine.update(label, rejected_df.hint("rebalance")),
        )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a streaming query copies on start.

    State has one row per item, so it is kept on disk instead of the heap. The number of state partitions
    can't change later and they are never coalesced, so it should be sized for the cluster.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(get_num_partitions(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
