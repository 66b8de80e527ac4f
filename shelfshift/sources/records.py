"""Parallel reader for text files with multiline records.

A task that starts mid-file can't distinguish a record terminator from the same characters inside a quoted
field or a comment. Each block is therefore first parsed from every possible start state to compute the
corresponding end state. A prefix scan over these small per-block results resolves the actual states (Ge et al.,
2019). Records within a block then stay in their partition, and only those that cross blocks are reassembled.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshift.cluster import materialize_large, materialize_small
from shelfshift.operators.batches import byte_chunks_expr, find_run_starts
from shelfshift.sources.tables import InputError

_BLOCK_KEY = ["file", "split", "first_line"]
_BLOCK_SCHEMA = "file STRING, split BIGINT, first_line BIGINT"
_PARSE_RESULT_SCHEMA = "first_stop BIGINT, last_stop BIGINT, state BIGINT"


@dataclass(frozen=True)
class RecordSyntax:
    """Record boundary rules for a format, as regexes that behave the same in Python and Java.

    A file may be split after any `separator`, an ASCII character. The `end` pattern terminates a record, except inside
    a span started by one of the `openers`. The `body` pattern matches everything up to an `end` or an unclosed span.
    """

    separator: str
    body: str
    end: str
    openers: tuple[str, ...]

    def readings(self, block: bytes) -> Iterator[dict[str, int]]:
        """For each start state, yield the end offsets of the first and last records (0 if none) and the end state.

        State 0 is outside any span; state n is inside the nth opener's span, which is resumed by prepending the opener.
        """
        record = f"(?:{self.body}(?:{self.end}))"
        first_re, rest_re, body_re = (
            re.compile(regex.encode())
            for regex in (f"{record}?+", f"{record}*+", self.body)
        )
        prefixes = [b"", *map(str.encode, self.openers)]
        for prefix in prefixes:
            text = prefix + block
            first_stop = first_re.match(text).end()
            last_stop = first_stop and rest_re.match(text, first_stop).end()
            body_end = body_re.match(text, last_stop).end()
            end_state = max(
                index
                for index, opener in enumerate(prefixes)
                if text.startswith(opener, body_end)
            )
            offsets = dict(first_stop=first_stop, last_stop=last_stop)
            yield {
                name: max(offset - len(prefix), 0) for name, offset in offsets.items()
            } | dict(state=end_state)


def read_record_chunks(
    spark: SparkSession, path: str | list[str], syntax: RecordSyntax
) -> DataFrame:
    """Read each `file` as `text` chunks of complete records, numbered in ascending order by `chunk`.

    Chunk 0 starts the file, and the last chunk contains any text after the final record. A missing trailing separator
    is appended, and a file that ends inside a span raises `InputError`. Files are scanned once, split by byte range.
    """
    blocks_df = materialize_large(_read_blocks(spark, path, syntax))
    schema = f"{_BLOCK_SCHEMA}, {_PARSE_RESULT_SCHEMA}, seam BIGINT, is_last BOOLEAN"
    bounds_df = materialize_small(
        blocks_df.drop("text")
        .groupBy("file")
        .applyInArrow(_resolve_record_boundaries, schema)
    )
    if truncated := bounds_df.filter("is_last AND state > 0").first():
        raise InputError(
            f"{truncated.file} is cut short: a {syntax.openers[truncated.state - 1]} is never closed."
        )

    def slice_expr(start: str, stop: str) -> str:
        return f"string(substr(text, int({start}) + 1, int({stop} - {start})))"

    resolved_df = blocks_df.drop("readings").join(bounds_df, _BLOCK_KEY)
    in_block_df = resolved_df.selectExpr(
        "file",
        "2 * seam + 1 AS chunk",
        f"{slice_expr('first_stop', 'last_stop')} AS text",
    )
    fragments = f"seam, {slice_expr('0', 'first_stop')}, seam + int(first_stop > 0), {slice_expr('last_stop', 'length(text)')}"
    cross_block_df = (
        resolved_df.selectExpr(*_BLOCK_KEY, f"stack(2, {fragments}) AS (number, piece)")
        .groupBy("file", F.expr("2 * number AS chunk"))
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(split, first_line, piece))).piece, '') AS text"
            )
        )
    )
    return in_block_df.union(cross_block_df)


def _read_blocks(
    spark: SparkSession, path: str | list[str], syntax: RecordSyntax
) -> DataFrame:
    """Read files as blocks of complete lines, with candidate parses in `readings`. `_BLOCK_KEY` is their sort key.

    Lines are sent to Python in chunks, so a block is at most one small batch plus the line carried over into it.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_at_separator(batches, syntax.separator):
            starts = find_run_starts(
                batch["file"].dictionary_encode().indices.to_numpy(),
                batch["split"].to_numpy(),
            )
            texts = pc.binary_join(
                pa.ListArray.from_arrays([*starts, len(batch)], batch["piece"]), b""
            )
            parses = pa.array(
                [list(syntax.readings(text)) for text in texts.to_pylist()]
            )
            yield batch.select(_BLOCK_KEY).take(starts).append_column(
                "text", texts
            ).append_column("readings", parses)

    lines_df = spark.read.text(path, lineSep=syntax.separator).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("first_line"),
        F.concat("value", F.lit(syntax.separator)).alias("line"),
    )
    chunks_df = lines_df.selectExpr(
        *_BLOCK_KEY, f"explode({byte_chunks_expr('line')}) AS piece"
    )
    return chunks_df.mapInArrow(
        build_blocks,
        f"{_BLOCK_SCHEMA}, text BINARY, readings ARRAY<STRUCT<{_PARSE_RESULT_SCHEMA}>>",
    )


def _rebatch_at_separator(
    batches: Iterator[pa.RecordBatch], separator: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch line chunks so that each batch ends with `separator`. A task's last chunk always ends with one."""
    pending = []
    for batch in batches:
        line_ends = pc.indices_nonzero(pc.ends_with(batch["piece"], separator))
        if not len(line_ends):
            pending.append(batch)
            continue
        stop = line_ends[-1].as_py() + 1
        yield from pa.Table.from_batches(
            [*pending, batch[:stop]]
        ).combine_chunks().to_batches()
        pending = [batch[stop:]]


def _resolve_record_boundaries(blocks: pa.Table) -> pa.Table:
    """Select the correct parse for each block of a file. `seam` counts the preceding blocks in which a record ends."""
    resolved, state, boundary_index = [], 0, 0
    for block in blocks.sort_by(
        [(name, "ascending") for name in _BLOCK_KEY]
    ).to_pylist():
        parse_result = block.pop("readings")[state]
        resolved.append(
            block
            | parse_result
            | dict(seam=boundary_index, is_last=len(resolved) + 1 == len(blocks))
        )
        state = parse_result["state"]
        boundary_index = boundary_index + (parse_result["first_stop"] > 0)
    return pa.Table.from_pylist(resolved)
