"""Write job outputs to a results folder."""

import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from shelfshift.cluster import new_shared_path, get_num_partitions
from shelfshift.functions import columns, literal
from shelfshift.functions.fields import format_decimal
from shelfshift.operators.batches import byte_chunks_expr
from shelfshift.operators.ranking import with_offsets
from shelfshift.sources import files
from shelfshift.sources.documents import write_pieces
from shelfshift.sources.tables import create_empty_df

log = logging.getLogger(__name__)

# Use RFC 4180 quoting and preserve whitespace around names.
_CSV_OPTIONS = dict(
    header=True,
    escape='"',
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)

# A single task can write about this much of a document in the time it takes to start a parallel write.
TASK_DOCUMENT_BYTES = 64 << 20

# Spark's built-in writer creates about this many partition folders in the time `write_pieces` takes to start.
FOLDER_COUNT_THRESHOLD = 1000

# Tracks the outputs that jobs have written to a results folder. Only registered outputs are ever overwritten.
_OUTPUT_REGISTRY = "_outputs"


class ResultsFolder:
    """Writes each output in parallel as a folder of part files, overwriting it on rerun.

    Reading a sorted output's part files in name order preserves the sort order. If `path` is omitted,
    outputs go to a new folder under the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path) if path else new_shared_path(spark, "results")
        log.info("Results go to %s", self.path)

    def path_of(self, name: str) -> str:
        """Return the path of the output `name`."""
        return files.child(self.path, name)

    def has(self, name: str) -> bool:
        """Return whether `name` already exists. Even an empty plan must overwrite it to avoid leaving stale results."""
        return files.exists(self.spark, self.path_of(name))

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        self._writer(name, rows).parquet(self.path_of(name))
        return self.spark.read.schema(rows.schema).parquet(self.path_of(name))

    def write_csv(
        self, name: str, rows: DataFrame, per: Sequence[str] = (), sep: str = ","
    ) -> None:
        """Write CSV with a header, partitioned by the `per` columns."""
        self._writer(name, _with_plain_numbers(rows), per).csv(
            self.path_of(name), sep=sep, **_CSV_OPTIONS
        )

    def write_many_csvs(
        self, name: str, rows: DataFrame, order: Sequence[str], per: str
    ) -> None:
        """Write materialized rows as CSV, partitioned by the high-cardinality numeric column `per`.

        The `order` columns must form a unique key within each partition. On a mounted file system, Hadoop without
        its native library spawns a process for every folder and file it creates, so above `FOLDER_COUNT_THRESHOLD`
        partitions, tasks write to the mount directly.
        """
        keys_df = rows.select(per).distinct()
        mount_path = files.mounted(self.spark, self.path_of(name))
        if not mount_path or keys_df.count() <= FOLDER_COUNT_THRESHOLD:
            # Range partitioning keeps a small group in one file and spreads a very large one across tasks.
            self.write_csv(
                name,
                rows.repartitionByRange(get_num_partitions(self.spark), per, order[0]),
                [per],
            )
            return
        data_cols = [column for column in rows.columns if column != per]
        header = F.to_csv(F.struct(*map(F.lit, data_cols)), _CSV_OPTIONS).alias(
            "line_text"
        )
        record = F.to_csv(F.struct(*data_cols), _CSV_OPTIONS).alias("line_text")
        records_df = _with_plain_numbers(rows).select(
            per, F.lit(1).alias("part"), *order, record
        )
        lines_df = records_df.unionByName(
            keys_df.select(per, F.lit(0).alias("part"), header),
            allowMissingColumns=True,
        )
        self._write_together(name, lines_df, ["part", *order], per, "part-00000.csv")
        Path(mount_path, "_SUCCESS").touch()

    def write_unless_empty(self, name: str, rows: DataFrame) -> None:
        """Write CSV, unless `rows` is empty and there is no previous output to overwrite."""
        if self.has(name) or not rows.isEmpty():
            self.write_csv(name, rows)

    def write_json(self, name: str, rows: DataFrame) -> None:
        """Write one JSON object per row."""
        self._writer(name, rows).json(self.path_of(name), ignoreNullFields=False)

    def write_text(
        self,
        name: str,
        lines_df: DataFrame,
        order: Sequence[str],
        per: Sequence[str] = (),
    ) -> None:
        """Write the `line_text` column sorted by `order`, as one document for each value of the `per` columns."""
        partitioned_df = lines_df.repartition(*per) if per else lines_df.repartition(1)
        sorted_df = partitioned_df.sortWithinPartitions(*per, *order)
        writer = self._writer(name, sorted_df.select(*per, "line_text"), per)
        writer.option("maxRecordsPerFile", 0).text(self.path_of(name))

    def write_documents(
        self,
        name: str,
        lines_df: DataFrame,
        order: Sequence[str],
        per: str,
        file_name: str,
    ) -> None:
        """Write large text documents entirely on the executors, each as a single file `<per>=<number>/<file_name>`.

        Up to `TASK_DOCUMENT_BYTES`, one task writes each document. Above that, tasks write in parallel to a mounted
        file system, or write part files for the storage layer to concatenate. If neither is supported, this falls
        back to one task per document.
        """
        sizes_df = lines_df.groupBy(per).agg(
            *columns(size="sum(octet_length(line_text) + 1)")
        )
        has_large_document = not sizes_df.filter(
            f"size > {TASK_DOCUMENT_BYTES}"
        ).isEmpty()
        if has_large_document and files.mounted(self.spark, self.path_of(name)):
            self._write_together(name, lines_df, order, per, file_name)
            return
        use_concat = has_large_document and files.supports_concat(self.spark, self.path)
        partitioned_df = (
            lines_df.repartitionByRange(per, *order)
            if use_concat
            else lines_df.repartition(per)
        )
        writer = self._writer(
            name,
            partitioned_df.sortWithinPartitions(per, *order).select(per, "line_text"),
            [per],
        )
        writer.option("maxRecordsPerFile", 0).text(self.path_of(name))
        for entry in files.list_names(self.spark, self.path_of(name)):
            if entry.startswith(f"{per}="):
                folder = self.path_of(f"{name}/{entry}")
                parts = [
                    part
                    for part in files.list_names(self.spark, folder)
                    if part.startswith("part-")
                ]
                paths = [
                    files.child(folder, part)
                    for part in sorted(parts, key=lambda part: int(part.split("-")[1]))
                ]
                files.join_parts(self.spark, paths, files.child(folder, file_name))

    def _write_together(
        self,
        name: str,
        lines_df: DataFrame,
        order: Sequence[str],
        per: str,
        file_name: str,
    ) -> None:
        """Write lines from all tasks in parallel to `<per>=<number>/<file_name>` on a mounted file system."""
        path_expr = f"concat('{per}=', {per}, {literal('/' + file_name)})"
        chunks = F.posexplode(F.expr(byte_chunks_expr(r"line_text || '\n'"))).alias(
            "piece", "content"
        )
        chunks_df = with_offsets(
            lines_df.select(per, *order, chunks),
            "length(content)",
            [*order, "piece"],
            [per],
        )
        output_df = chunks_df.select("*", *columns(document=path_expr))
        empty_writer = self._writer(
            name, create_empty_df(self.spark, f"{per} BIGINT, line_text STRING"), [per]
        )
        empty_writer.option(files.MARK_SUCCESS_KEY, False).text(self.path_of(name))
        write_pieces(output_df, files.mounted(self.spark, self.path_of(name)))

    def _writer(
        self, name: str, rows: DataFrame, per: Sequence[str] = ()
    ) -> DataFrameWriter:
        self._claim(name, per)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        return writer.partitionBy(*per) if per else writer

    def _claim(self, name: str, per: Sequence[str]) -> None:
        """Register `name` as an output. Raise if its path contains anything other than a previous output."""
        marker_path = self.path_of(f"{_OUTPUT_REGISTRY}/{name}")
        entries = files.list_names(self.spark, self.path_of(name))
        output_prefixes = ("part-", "_", ".", *(f"{column}=" for column in per))
        is_output = files.exists(self.spark, marker_path) and all(
            entry.startswith(output_prefixes) for entry in entries
        )
        if entries and not is_output:
            raise FileExistsError(
                f"{self.path_of(name)} isn't an earlier output; choose another results folder."
            )
        files.make_folder(self.spark, marker_path)


def _with_plain_numbers(rows: DataFrame) -> DataFrame:
    double_cols = [column for column, dtype in rows.dtypes if dtype == "double"]
    return rows.withColumns(
        {column: F.expr(format_decimal(f"`{column}`")) for column in double_cols}
    )
