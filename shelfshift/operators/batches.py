"""Apply vectorized NumPy functions to batches of small groups.

`applyInPandas` calls Python once per group, which dominates the cost when a group is one product
or one demand series. Here Spark shuffles and sorts by the grouping keys, and the function receives
batches of complete groups that it can process with one set of array operations.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfshift.cluster import get_num_partitions

Arrays = Mapping[str, np.ndarray]

# Spark sends Python 10,000 rows per batch, so this chunk size limits a batch to about 5 MB.
PIECE_BYTES = 512


class GroupBatch:
    """A batch of complete, contiguous groups. `groups["units"]` is a column; `of_row` is each row's group index."""

    def __init__(self, table: pa.Table, keys: Sequence[str]):
        self.table = table
        self.starts = find_run_starts(*(self[key] for key in keys))
        self.sizes = np.diff(self.starts, append=table.num_rows)
        self.of_row = np.repeat(np.arange(len(self.starts)), self.sizes)

    def __getitem__(self, column: str) -> np.ndarray:
        return self.table[column].to_numpy()

    def __len__(self) -> int:
        return len(self.starts)

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-row `values` within each group."""
        return np.add.reduceat(
            values, self.starts, dtype=np.result_type(values, np.int64)
        )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: Callable[[GroupBatch], Iterable[Arrays]],
    schema: str,
    rows_per_call: int = 20_000,
    tasks: int | None = None,
) -> DataFrame:
    """Apply `function` to batches of about `rows_per_call` rows without splitting any group.

    Keys must not be null, and a single group must fit in memory; callers aggregate first so that
    group size is bounded by the number of stores or days. Columns missing from a result are null.
    `tasks` sets the number of partitions and defaults to `get_num_partitions` for the session.
    """
    output_schema = StructType.fromDDL(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, keys, rows_per_call):
            yield from to_record_batches(
                function(GroupBatch(table, keys)), output_schema
            )

    partitioned = rows.repartition(
        tasks or get_num_partitions(rows.sparkSession), *keys
    )
    return partitioned.sortWithinPartitions(*keys, *map(F.expr, order)).mapInArrow(
        process_partition, output_schema
    )


def to_record_batches(
    results: Iterable[Arrays], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Convert named arrays to record batches matching `schema`, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(schema)
    for arrays in results:
        null_array = pa.nulls(len(next(iter(arrays.values()))))
        column_arrays = [arrays.get(name, null_array) for name in arrow_schema.names]
        yield pa.record_batch(column_arrays, names=arrow_schema.names).cast(
            arrow_schema
        )


def byte_chunks_expr(text: str) -> str:
    """Return SQL that splits non-empty `text` into an array of byte chunks. One row per chunk keeps batches small."""
    # Bind the text to a lambda variable so it is evaluated once rather than once per chunk.
    chunks_expr = f"transform(sequence(1, length(whole), {PIECE_BYTES}), place -> substr(whole, place, {PIECE_BYTES}))"
    return f"transform(array(binary({text})), whole -> {chunks_expr})[0]"


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), dtype=bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], batch_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        incoming = pa.Table.from_batches([batch])
        buffer = incoming if buffer is None else pa.concat_tables([buffer, incoming])
        while buffer.num_rows > batch_size:
            group_boundaries = find_run_starts(
                *(buffer[key][batch_size - 1 :].to_numpy() for key in keys)
            )[1:]
            if not len(group_boundaries):
                break
            end = batch_size - 1 + group_boundaries[0]
            yield buffer[:end].combine_chunks()
            buffer = buffer[end:]
    if buffer is not None and buffer.num_rows:
        yield buffer.combine_chunks()
