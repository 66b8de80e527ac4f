"""Remove long repeated byte substrings using merged Burrows-Wheeler transforms (BWTs)."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import stage, get_num_partitions
from shelfshift.llm import bwt, pieces
from shelfshift.llm.arrays import sizes_to_offsets
from shelfshift.llm.frames import make_batch_builder
from shelfshift.llm.text import ByteBatch, WordBatch, flatten

_SHARDS_PER_BUCKET = 8
_UNIT_BYTES = {ByteBatch: 1, WordBatch: 4}
_TRANSFORMS_SCHEMA = "bucket long, copied boolean, symbols binary, heads array<int>, pieces array<struct<{}, size int>>"


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 400,
    bucket_bytes: int = 1 << 19,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once in the corpus.

    Adds `n_bytes`, `n_removed`, `removed` (the merged spans, as `start` and `stop`) and `kept`. `kept` is binary
    because a span boundary may fall inside a multi-byte character. All occurrences are removed, including the first
    and any that overlap within a document. Matches are computed on the original input and never span documents.

    The corpus is partitioned into buckets of about `bucket_bytes`, with identical substrings in the same bucket
    (see the `pieces` module). One stage builds the BWT of each shard of a bucket. The next merges each bucket's
    BWTs and finds repeats in the intervals whose longest common prefix (LCP) reaches `length`. Only those intervals
    cause removals. Duplicated text is merged in twice, since further copies would reveal no new repeats.

    Null, empty and shorter texts are left unchanged. A duplicate row counts as another occurrence, so the text
    is removed from both rows. Document ids do not affect the result.

    A long passage of short words may be under `length` bytes and so is retained. To flag these for review, set
    `passage_words`. This adds `has_repeat`, which is true if anything was removed or if that many consecutive words
    of the document also occur at another position. These repeats are found the same way, from BWTs of 32-bit word hashes.
    """

    def find_repeats(
        batch_cls: type[ByteBatch] | type[WordBatch],
        window: int,
        resolved_docs: DataFrame | None = None,
    ) -> DataFrame:
        cutting = pieces.Cutting(
            batch_cls,
            window,
            max(window // 4, 1),
            math.ceil(bucket_bytes / _UNIT_BYTES[batch_cls]),
        )
        return pieces.locate(
            docs, cutting, partial(_repeated_intervals, cutting=cutting), resolved_docs
        )

    if passage_words is None:
        return pieces.remove_spans(
            docs, find_repeats(ByteBatch, length), ByteBatch, "n_bytes"
        )
    spans = stage(find_repeats(ByteBatch, length))
    flagged_docs = find_repeats(
        WordBatch,
        passage_words,
        resolved_docs=spans.select("doc", "version").distinct(),
    ).select("doc", "version")
    return pieces.remove_spans(
        docs,
        spans.unionByName(flagged_docs, allowMissingColumns=True),
        ByteBatch,
        "n_bytes",
        "has_repeat",
    )


def _encode_texts(
    texts: pa.Array, batch_cls: type[ByteBatch] | type[WordBatch]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as BWT input, returning the concatenated bytes and the text offsets."""
    if batch_cls is ByteBatch:
        return flatten(texts)
    words = WordBatch(texts)
    return (
        words.codes(0, words.bounds[-1]).astype(np.uint32).view(np.uint8),
        _UNIT_BYTES[WordBatch] * words.bounds,
    )


def _repeated_intervals(distinct: DataFrame, cutting: pieces.Cutting) -> DataFrame:
    unit_bytes = _UNIT_BYTES[cutting.units]
    length = cutting.window
    transform_schema = _TRANSFORMS_SCHEMA.format(pieces.CHUNK_SCHEMA)
    make_transform = make_batch_builder(transform_schema)
    make_passages = make_batch_builder(pieces.PASSAGES_SCHEMA)

    def build_shard_bwt(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("anchor")
        encoded = _encode_texts(shard["text"].combine_chunks(), cutting.units)
        symbols, heads = bwt.transform(*encoded, shard["anchor"].to_numpy())
        chunks = (
            shard.select([*pieces.CHUNK_COLUMNS, "size"])
            .to_struct_array()
            .combine_chunks()
        )
        row = make_transform(
            bucket=[shard["bucket"][0].as_py()],
            copied=[shard["copied"][0].as_py()],
            symbols=[symbols.tobytes()],
            heads=[heads],
            pieces=pa.ListArray.from_arrays([0, len(chunks)], chunks),
        )
        return pa.Table.from_batches([row])

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        with_copies = pa.concat_tables([bucket, bucket.filter(bucket["copied"])])
        shards = [
            bwt.BwtResult(
                np.frombuffer(symbols.as_buffer(), np.uint8), heads.values.to_numpy()
            )
            for symbols, heads in zip(with_copies["symbols"], with_copies["heads"])
        ]
        chunks, offsets = _flatten_chunks(with_copies)
        suffix_array = bwt.merge(
            shards,
            unit_bytes * offsets,
            chunks["anchor"].to_numpy(),
            unit_bytes * length,
        )
        # Skip the second copies: they come after all the originals and would have the same labels.
        chunks, offsets = _flatten_chunks(bucket)
        labels = _classify_repeats(suffix_array, unit_bytes * length)[
            : unit_bytes * offsets[-1] : unit_bytes
        ]
        return pa.Table.from_batches(
            [make_passages(**pieces.build_passages(chunks, offsets, labels, length))]
        )

    num_partitions = get_num_partitions(distinct.sparkSession)
    num_buckets = math.ceil(
        (distinct.agg(F.sum("size")).first()[0] or 1) / cutting.group_units
    )
    shard_key = {
        "bucket": F.pmod(F.xxhash64("anchor"), num_buckets),
        "copied": F.col("copies") > 1,
        "shard": F.pmod("digest", _SHARDS_PER_BUCKET // 2),
    }
    shards = (
        distinct.withColumns(shard_key)
        .repartition(num_partitions, *shard_key)
        .groupBy(*shard_key)
    )
    transforms = shards.applyInArrow(build_shard_bwt, transform_schema)
    return (
        transforms.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_repeats, pieces.PASSAGES_SCHEMA)
    )


def _flatten_chunks(transforms: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the chunks of all transforms in order, along with their unit offsets."""
    chunks = pa.Table.from_struct_array(transforms["pieces"].combine_chunks().flatten())
    return chunks, sizes_to_offsets(chunks["size"].to_numpy())


def _classify_repeats(suffix_array: bwt.SuffixArray, length: int) -> np.ndarray:
    """Label each substring `REPEATED` if its suffix array interval contains multiple suffixes, otherwise `UNIQUE`."""
    labels = np.full(len(suffix_array.places), pieces.UNIQUE, np.int8)
    match_ranks = np.flatnonzero(suffix_array.common == length)
    labels[suffix_array.places[match_ranks - 1]] = labels[
        suffix_array.places[match_ranks]
    ] = pieces.REPEATED
    return labels
