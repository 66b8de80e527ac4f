"""Partition a corpus to co-locate identical windows without emitting one row per window.

A window is a fixed number of consecutive units (bytes or words). Its anchor is its minimizer, the minimum hash
of the shorter substrings it contains, so identical windows have the same anchor. Consecutive windows usually
share an anchor, and the text they cover forms a chunk (minimum substring partitioning; Li et al., 2013).

For most of the corpus, only numeric metadata is shuffled. A chunk whose anchor occurs once contains no repeated
window, and identical chunks are deduplicated into one row with a copy count. The text of the remaining chunks is
passed to an index, which only needs chunks with the same anchor to be co-located. If an anchor has too much data
for one task, its chunks are split recursively with longer anchors, up to the full window length.

Chunks are considered identical if both their anchors and the XXH64 hashes of their content match.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import stage
from shelfshift.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    find_segment_ids,
    rolling_reduce,
)
from shelfshift.llm.frames import (
    attach,
    make_batch_builder,
    document_key,
    project,
    text_bytes,
    temp_column_name,
)
from shelfshift.llm.text import (
    ByteBatch,
    WordBatch,
    split_batches,
    hash_values,
    batched_text_udf,
)

# Labels an index assigns to a window: occurs once, first of several occurrences, or one of several occurrences.
UNIQUE, EARLIEST, REPEATED = range(3)

# A distinct chunk and the location of its earliest occurrence: unit offset `base` within a document.
CHUNK_SCHEMA = "anchor long, digest long, doc long, version long, base int"
CHUNK_COLUMNS = ("anchor", "digest", "doc", "version", "base")

# A passage is the unit range `first:stop` of a chunk that is covered by consecutive repeated windows.
PASSAGES_SCHEMA = f"{CHUNK_SCHEMA}, first int, stop int, earliest boolean"

_TEXT_KEY = ["doc", "version", "base"]
_WINDOW_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Cutting:
    """Chunking settings, in units: window length, anchor length and the size limit per anchor (`group_units`)."""

    units: type[ByteBatch] | type[WordBatch]
    window: int
    anchor: int
    group_units: int

    def __post_init__(self):
        if self.window < 1 or self.group_units < 1:
            raise ValueError("Windows and groups must hold at least one byte or word.")

    def finer(self) -> "Cutting":
        """Return settings with longer anchors, so that chunks contain an eighth as many windows."""
        return replace(self, anchor=self.window - (self.window - self.anchor) // 8)


def locate(
    docs: DataFrame,
    cutting: Cutting,
    index_fn: Callable[[DataFrame], DataFrame],
    resolved_docs: DataFrame | None = None,
) -> DataFrame:
    """Find all occurrences of repeated windows, as `start:stop` unit spans per document with an `earliest` flag.

    `index_fn` takes distinct chunks (`CHUNK_SCHEMA`, `copies`, `size`, `text`) and returns their passages
    (`PASSAGES_SCHEMA`); any extra columns are propagated to each occurrence. Windows that occur only in
    `resolved_docs` (`doc`, `version`) may be omitted.
    """
    texts = project(
        docs, **document_key(), base=F.lit(0), copies=F.lit(1), text=text_bytes()
    )
    return _locate_spans(texts, cutting, index_fn, resolved_docs).drop("base")


def build_passages(
    chunks: pa.Table, offsets: np.ndarray, labels: np.ndarray, window: int
) -> dict[str, np.ndarray]:
    """Build the `PASSAGES_SCHEMA` columns from the label of the window at each unit of the concatenated chunks."""
    is_run_start = change_mask(labels)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    stops = np.append(starts[1:], len(labels))
    is_repeated = labels[starts] != UNIQUE
    starts = starts[is_repeated]
    stops = stops[is_repeated]
    chunk_ids = find_segment_ids(offsets, starts)
    return {name: chunks[name].to_numpy()[chunk_ids] for name in CHUNK_COLUMNS} | {
        "first": starts - offsets[chunk_ids],
        "stop": stops - offsets[chunk_ids] + window - 1,
        "earliest": labels[starts] == EARLIEST,
    }


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    batch_cls: type[ByteBatch] | type[WordBatch],
    count_col: str,
    flag_col: str | None = None,
) -> DataFrame:
    """Remove spans from documents, adding the unit count, `n_removed`, the merged `removed` spans and the `kept` bytes.

    If `flag_col` is set, also add whether each document has any span. A span with a null start removes nothing.
    """
    candidates = project(
        spans,
        "doc",
        "version",
        lead=F.when(F.col("start").isNotNull(), F.struct("start", "stop")),
    )
    return find_and_remove_spans(
        docs,
        candidates,
        lambda _, span_lists: span_lists,
        batch_cls,
        count_col,
        flag_col,
    )


def find_and_remove_spans(
    docs: DataFrame,
    candidates: DataFrame,
    find_spans: Callable[[pa.Array, pa.ListArray], pa.ListArray],
    batch_cls: type[ByteBatch] | type[WordBatch],
    count_col: str,
    flag_col: str | None = None,
) -> DataFrame:
    """Like `remove_spans`, but `find_spans` computes the spans from a batch of texts and their distinct `lead` values."""
    candidates_col = temp_column_name()
    result_col = temp_column_name()
    candidates_by_doc = candidates.groupBy("doc", "version").agg(
        F.collect_set("lead").alias(candidates_col)
    )
    remove_udf = batched_text_udf(
        lambda texts, candidate_lists: _remove_batch_spans(
            batch_cls, texts, find_spans(texts, candidate_lists)
        ),
        "n_units long, n_removed long, removed array<struct<start: long, stop: long>>, kept binary",
    )
    cleaned = attach(docs, stage(candidates_by_doc), document_key()).withColumn(
        result_col, remove_udf(text_bytes(), candidates_col)
    )
    fields = {
        count_col: "n_units",
        "n_removed": "n_removed",
        "removed": "removed",
        "kept": "kept",
    }
    result_exprs = {name: F.col(result_col)[field] for name, field in fields.items()}
    flag_exprs = {flag_col: F.col(candidates_col).isNotNull()} if flag_col else {}
    return cleaned.withColumns(result_exprs | flag_exprs).drop(
        candidates_col, result_col
    )


def _locate_spans(
    texts: DataFrame,
    cutting: Cutting,
    index_fn: Callable[[DataFrame], DataFrame],
    resolved_docs: DataFrame | None = None,
) -> DataFrame:
    # Stage aggregates before joining them back: adaptive query execution only splits a skewed key
    # when both sides of the join are shuffled.
    occurrences = stage(_chunk_occurrences(texts, cutting))
    repeated_anchors = stage(_find_hot_anchors(occurrences, "copies", 1))
    candidates = stage(occurrences.join(repeated_anchors, "anchor", "left_semi"))
    if resolved_docs is not None:
        unresolved_anchors = stage(
            candidates.join(resolved_docs, ["doc", "version"], "left_anti")
            .select("anchor")
            .distinct()
        )
        candidates = stage(candidates.join(unresolved_anchors, "anchor", "left_semi"))
    passages = stage(
        _index_chunks(
            stage(_deduplicate_chunks(candidates, texts, cutting)), cutting, index_fn
        )
    )

    extra_cols = _extra_columns(passages)
    passages = project(
        passages,
        "anchor",
        "digest",
        "first",
        "stop",
        "earliest",
        *extra_cols,
        origin=F.struct(*_TEXT_KEY),
    )
    is_origin = F.struct("doc", "version", F.col("start").alias("base")) == F.col(
        "origin"
    )
    return project(
        candidates.join(passages, ["anchor", "digest"]),
        *_TEXT_KEY,
        *extra_cols,
        start=F.col("start") + F.col("first"),
        stop=F.col("start") + F.col("stretch") + F.col("stop"),
        earliest=F.col("earliest") & is_origin,
    )


def _index_chunks(
    chunks: DataFrame, cutting: Cutting, index_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the passages of distinct chunks. Chunks with hot anchors are treated as texts and split recursively."""
    if cutting.anchor == cutting.window:
        return index_fn(chunks)
    hot_anchors = stage(_find_hot_anchors(chunks, "size", cutting.group_units))
    if hot_anchors.isEmpty():
        return index_fn(chunks)
    hot_chunks = stage(chunks.join(hot_anchors, "anchor", "left_semi"))
    hot_spans = _locate_spans(
        hot_chunks.select(*_TEXT_KEY, "copies", "text"), cutting.finer(), index_fn
    )
    regular_passages = index_fn(chunks.join(hot_anchors, "anchor", "left_anti"))
    hot_passages = project(
        hot_spans.join(hot_chunks.select(*CHUNK_COLUMNS), _TEXT_KEY),
        *CHUNK_COLUMNS,
        "earliest",
        *_extra_columns(regular_passages),
        first=F.col("start") - F.col("base"),
        stop=F.col("stop") - F.col("base"),
    )
    return regular_passages.unionByName(hot_passages)


def _extra_columns(passages: DataFrame) -> list[str]:
    """Return the index output columns that are not in `PASSAGES_SCHEMA`."""
    return passages.drop(*CHUNK_COLUMNS, "first", "stop", "earliest").columns


def _find_hot_anchors(df: DataFrame, weight_col: str, threshold: int) -> DataFrame:
    return (
        df.groupBy("anchor")
        .agg(F.sum(weight_col).alias("total"))
        .filter(F.col("total") > threshold)
        .select("anchor")
    )


def _chunk_occurrences(texts: DataFrame, cutting: Cutting) -> DataFrame:
    """Return one row per chunk of each text.

    Periodic text repeats the same chunk consecutively. All copies after the first are collapsed into
    one row, in which the last copy begins `stretch` units after `start`.
    """
    schema = f"{CHUNK_SCHEMA}, start int, size int, stretch int, copies long"
    make_batch = make_batch_builder(schema)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            units = cutting.units(batch["text"])
            text_ids, starts, stops, anchors = _split_into_chunks(units, cutting)
            digests = hash_values(units.slices(starts, stops))
            is_run_start = change_mask(digests) | change_mask(text_ids)
            indices = np.flatnonzero(is_run_start | np.roll(is_run_start, 1))
            copies = np.diff(indices, append=len(text_ids))
            source = batch.drop_columns("text").take(text_ids[indices])
            yield make_batch(
                **{name: source[name] for name in _TEXT_KEY},
                anchor=anchors[indices].view(np.int64),
                digest=digests[indices].view(np.int64),
                start=source["base"].to_numpy()
                + (starts - units.bounds[text_ids])[indices],
                size=(stops - starts)[indices],
                stretch=starts[indices + copies - 1] - starts[indices],
                copies=source["copies"].to_numpy() * copies,
            )

    return texts.mapInArrow(chunk_batches, schema)


def _split_into_chunks(
    units: ByteBatch | WordBatch, cutting: Cutting
) -> tuple[np.ndarray, ...]:
    """Return the text index, start offset, stop offset and anchor of each chunk in a batch."""
    offsets, window = units.bounds, cutting.window
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for block_start in range(0, offsets[-1] - window + 1, _WINDOW_BATCH_SIZE):
        scan_start = max(block_start - 1, 0)
        hashes = rolling_reduce(
            units.codes(scan_start, block_start + _WINDOW_BATCH_SIZE + window - 1),
            cutting.anchor,
            _combine_hashes,
        )
        minimizers = rolling_reduce(hashes, window - cutting.anchor + 1, np.minimum)
        # A chunk starts when a smaller hash enters the window, the minimum leaves it, or a new text begins.
        is_chunk_start = change_mask(minimizers)
        is_chunk_start[1:] |= hashes[: len(minimizers) - 1] == minimizers[:-1]
        is_chunk_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [scan_start, scan_start + len(minimizers)]
                    )
                )
            ]
            - scan_start
        ] = True
        starts.append(
            np.flatnonzero(is_chunk_start[block_start - scan_start :]) + block_start
        )
        anchors.append(minimizers[starts[-1] - scan_start])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    text_ids = find_segment_ids(offsets, starts)
    stops = np.minimum(
        np.append(starts, offsets[-1])[1:] + window - 1, offsets[text_ids + 1]
    )
    has_full_window = stops - starts >= window
    return (
        text_ids[has_full_window],
        starts[has_full_window],
        stops[has_full_window],
        anchors[has_full_window],
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= _HASH_MULTIPLIER
    return mixed


def _deduplicate_chunks(
    occurrences: DataFrame, texts: DataFrame, cutting: Cutting
) -> DataFrame:
    """Return one row per distinct chunk, with its copy count and the text of its earliest occurrence."""
    schema = f"{CHUNK_SCHEMA}, copies long, size int, text binary"
    make_batch = make_batch_builder(schema)
    earliest = F.min(F.struct("doc", "version", "start", "base", "size"))
    chunks_by_text = (
        occurrences.groupBy("anchor", "digest")
        .agg(F.sum("copies").alias("copies"), earliest.alias("earliest"))
        .select("anchor", "digest", "copies", "earliest.*")
        .groupBy(*_TEXT_KEY)
        .agg(
            F.collect_list(
                F.struct("anchor", "digest", "copies", "start", "size")
            ).alias("wanted")
        )
    )

    def extract_chunk_text(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            units = cutting.units(batch["text"])
            text_ids = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
            chunks = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            starts = (units.bounds[:-1] - batch["base"].to_numpy())[text_ids] + chunks[
                "start"
            ].to_numpy()
            yield make_batch(
                **{
                    name: chunks[name]
                    for name in ("anchor", "digest", "copies", "size")
                },
                **{name: batch[name].take(text_ids) for name in ("doc", "version")},
                base=chunks["start"],
                text=pa.array(
                    units.slices(starts, starts + chunks["size"].to_numpy()),
                    pa.binary(),
                ),
            )

    # The join has already co-located duplicate rows, so dropping them needs no extra shuffle.
    return (
        texts.drop("copies")
        .join(chunks_by_text, _TEXT_KEY)
        .dropDuplicates(_TEXT_KEY)
        .mapInArrow(extract_chunk_text, schema)
    )


def _remove_batch_spans(
    batch_cls: type[ByteBatch] | type[WordBatch], texts: pa.Array, spans: pa.ListArray
) -> pa.StructArray:
    units = batch_cls(texts)
    offsets = units.bounds
    flat_spans = spans.flatten()
    text_ids = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
    starts, stops = (
        np.sort(flat_spans.field(name).to_numpy() + offsets[text_ids])
        for name in ("start", "stop")
    )

    is_run_start = change_mask(text_ids)
    is_run_start[1:] |= starts[1:] > stops[:-1]
    text_ids, starts, stops = (
        text_ids[is_run_start],
        starts[is_run_start],
        stops[np.roll(is_run_start, -1)],
    )
    span_offsets = sizes_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    merged_spans = pa.StructArray.from_arrays(
        [starts - offsets[text_ids], stops - offsets[text_ids]], ["start", "stop"]
    )

    gap_starts = np.sort(np.append(offsets[:-1], stops))
    gap_stops = np.sort(np.append(offsets[1:], starts))
    is_nonempty = gap_starts < gap_stops
    gaps = units.slices(gap_starts[is_nonempty], gap_stops[is_nonempty])
    gap_counts = np.bincount(
        find_segment_ids(offsets, gap_starts[is_nonempty]), minlength=len(texts)
    )
    return pa.StructArray.from_arrays(
        [
            np.diff(offsets),
            np.diff(sizes_to_offsets(stops - starts)[span_offsets]),
            pa.ListArray.from_arrays(span_offsets.astype(np.int32), merged_spans),
            pa.array(
                [batch_cls.separator.join(islice(gaps, count)) for count in gap_counts],
                pa.binary(),
            ),
        ],
        ["n_units", "n_removed", "removed", "kept"],
    )
