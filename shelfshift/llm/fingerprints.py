"""Homomorphic fingerprints of the multiset of a text's paragraphs.

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of these vectors modulo
a power of two (Bellare and Micciancio, 1997; Lewi et al., 2019). As a result, paragraph order doesn't matter,
inserting or deleting a paragraph adds or subtracts its vector, and document fingerprints sum to the corpus fingerprint.

Two lanes hold 64 random bits each and determine equality. The rest are 16-bit lanes to which each paragraph adds
1 or -1. They form a random projection of the paragraph counts, so the cosine similarity of two fingerprints estimates
that of the counts, with a standard error of at most 1/16. They overflow if a text repeats one paragraph more than
32,767 times, which invalidates similarity estimates but not equality checks. The hash isn't cryptographically secure.

Paragraphs are delimited by line feeds and are not normalized; empty paragraphs are ignored. A null or empty text has
an all-zero fingerprint, and a null fingerprint is treated as all zeros.
"""

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import get_num_partitions
from shelfshift.llm.arrays import change_mask
from shelfshift.llm.frames import attach, project, text_bytes, temp_column_name
from shelfshift.llm.text import flatten, batched_text_udf

_SUMS, _SIGNS = 2, 256
_FINGERPRINT_DTYPE = np.dtype([("sums", "<u8", _SUMS), ("signs", "<i2", _SIGNS)])
_PARAGRAPH_BATCH_SIZE = 1 << 12


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a 528-byte `fingerprint` column without a shuffle. Duplicate rows get identical fingerprints."""
    return docs.withColumn("fingerprint", fingerprint(text_bytes()))


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of each text in a column."""
    return batched_text_udf(
        lambda texts: _pack_fingerprints(_hash_texts(texts)), "binary"
    )(text.cast("binary"))


def update_fingerprint(current: Column, deleted: Column, inserted: Column) -> Column:
    """Update the `current` fingerprint by subtracting the paragraphs of the `deleted` text and adding those of `inserted`."""

    def update(current: pa.Array, deleted: pa.Array, inserted: pa.Array) -> pa.Array:
        return _pack_fingerprints(
            _combine_vectors(
                _combine_vectors(
                    _unpack_fingerprints(current), _unpack_fingerprints(inserted)
                ),
                _unpack_fingerprints(deleted),
                np.subtract,
            )
        )

    return F.arrow_udf(update, "binary")(
        current, fingerprint(deleted), fingerprint(inserted)
    )


def splice_fingerprint(
    current: Column, prefix: Column, old: Column, new: Column, suffix: Column
) -> Column:
    """Update the `current` fingerprint of the text `prefix + old + suffix` when `old` is replaced with `new`.

    Only the paragraphs affected by the edit are hashed. Null parts are treated as empty strings.
    """
    prefix_tail = F.substring_index(prefix, "\n", -1)
    suffix_head = F.substring_index(suffix, "\n", 1)
    return update_fingerprint(
        current,
        *(F.concat_ws("", prefix_tail, middle, suffix_head) for middle in (old, new)),
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of paragraph counts, clipped to [0, 1]. Only equal fingerprints score 1."""

    def estimate(left: pa.Array, right: pa.Array) -> pa.Array:
        vectors = _unpack_fingerprints(left), _unpack_fingerprints(right)
        a, b = (v["signs"].astype(np.float64) for v in vectors)
        cosine = np.vecdot(a, b) / np.sqrt(
            np.maximum(np.vecdot(a, a) * np.vecdot(b, b), 1)
        )
        return pa.array(
            np.where(
                vectors[0] == vectors[1], 1, np.clip(cosine, 0, np.nextafter(1, 0))
            )
        )

    return F.arrow_udf(estimate, "double")(left, right)


def aggregate_fingerprints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the `fingerprint` column grouped by `keys`, giving the combined fingerprint of each group's texts.

    Two copies of a source have the same fingerprint regardless of how paragraphs are ordered or split into documents.
    Null keys are grouped like any other value. Each partition is pre-aggregated before the shuffle to avoid key skew.
    """
    projected = df.select(*keys, "fingerprint")
    group_col = temp_column_name()

    def sum_sorted_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            starts = np.flatnonzero(
                change_mask(batch[group_col].dictionary_encode().indices.to_numpy())
            )
            sums = _pack_fingerprints(
                _sum_vector_segments(_unpack_fingerprints(batch["fingerprint"]), starts)
            )
            totals = batch.take(starts).set_column(len(keys), "fingerprint", sums)
            pending = [totals[-1:]]
            yield totals[:-1]
        yield from pending

    def sum_within_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(group_col).mapInArrow(
            sum_sorted_groups, df.schema
        )

    partial_sums = sum_within_partitions(
        projected.withColumn(group_col, F.to_json(F.struct(*keys)))
    )
    return sum_within_partitions(
        partial_sums.repartition(get_num_partitions(df.sparkSession), group_col)
    ).drop(group_col)


def apply_edits(fingerprints: DataFrame, edits: DataFrame) -> DataFrame:
    """Incrementally update the `fingerprint` of each `doc_id` without reading the document text.

    Each edit has a `doc_id` and its `deleted` and `inserted` paragraphs, each given as a single text or null.
    A document may have any number of edits, in any order, and edits are not deduplicated. An edit applies to every
    row with a matching ID, using null-safe equality. Edits with unmatched IDs are ignored.
    """
    null_fingerprint = F.lit(None).cast("binary")
    delta_col = temp_column_name()
    deltas = project(
        edits,
        "doc_id",
        fingerprint=update_fingerprint(
            null_fingerprint, F.col("deleted"), F.col("inserted")
        ),
    )
    net_deltas = aggregate_fingerprints(deltas, ["doc_id"]).withColumnRenamed(
        "fingerprint", delta_col
    )

    def apply_delta(current: pa.Array, delta: pa.Array) -> pa.Array:
        return _pack_fingerprints(
            _combine_vectors(_unpack_fingerprints(current), _unpack_fingerprints(delta))
        )

    joined = attach(fingerprints, net_deltas, {"doc_id": F.col("doc_id")})
    return joined.withColumn(
        "fingerprint", F.arrow_udf(apply_delta, "binary")("fingerprint", delta_col)
    ).drop(delta_col)


def _hash_texts(texts: pa.Array) -> np.ndarray:
    split = pc.split_pattern(texts, b"\n")
    is_nonempty = pc.greater(pc.binary_length(split.flatten()), 0)
    paragraphs = split.flatten().filter(is_nonempty)
    parent_idx = split.value_parent_indices().filter(is_nonempty).to_numpy()
    totals = np.zeros(len(texts), _FINGERPRINT_DTYPE)
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        chunk = slice(start, start + _PARAGRAPH_BATCH_SIZE)
        starts = np.flatnonzero(change_mask(parent_idx[chunk]))
        text_idx = parent_idx[chunk][starts]
        totals[text_idx] = _combine_vectors(
            totals[text_idx],
            _sum_vector_segments(_hash_paragraphs(paragraphs[chunk]), starts),
        )
    return totals


def _hash_paragraphs(paragraphs: pa.Array) -> np.ndarray:
    size = 8 * _SUMS + _SIGNS // 8
    digests = b"".join(
        [
            blake2b(paragraph, digest_size=size).digest()
            for paragraph in paragraphs.to_numpy(zero_copy_only=False)
        ]
    )
    sums, signs = np.hsplit(
        np.frombuffer(digests, np.uint8).reshape(-1, size), [8 * _SUMS]
    )
    vectors = np.empty(len(paragraphs), _FINGERPRINT_DTYPE)
    vectors["sums"], vectors["signs"] = (
        sums.view("<u8"),
        2 * np.unpackbits(signs, axis=1).view(np.int8) - 1,
    )
    return vectors


def _combine_vectors(
    left: np.ndarray, right: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    result = np.empty_like(left)
    for field in _FINGERPRINT_DTYPE.names:
        operation(left[field], right[field], out=result[field])
    return result


def _sum_vector_segments(vectors: np.ndarray, starts: np.ndarray) -> np.ndarray:
    totals = np.empty(len(starts), _FINGERPRINT_DTYPE)
    for field in _FINGERPRINT_DTYPE.names:
        totals[field] = np.add.reduceat(
            vectors[field], starts, dtype=vectors[field].dtype
        )
    return totals


def _unpack_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    filled = fingerprints.fill_null(bytes(_FINGERPRINT_DTYPE.itemsize))
    if np.any(pc.binary_length(filled).to_numpy() != _FINGERPRINT_DTYPE.itemsize):
        raise ValueError(f"A fingerprint has {_FINGERPRINT_DTYPE.itemsize} bytes.")
    return flatten(filled)[0].view(_FINGERPRINT_DTYPE)


def _pack_fingerprints(vectors: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(vectors.view(np.uint8))]
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(_FINGERPRINT_DTYPE.itemsize), len(vectors), buffers
    ).cast(pa.binary())
