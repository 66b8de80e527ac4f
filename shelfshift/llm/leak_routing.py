"""Route documents to benchmark blocks when the benchmark is too large to broadcast.

This uses prefix filtering (Chaudhuri et al., 2006): a document that contains most of an item's weight must contain
at least one shingle from any set that outweighs the part it may miss. Each item selects such a set as its signature.
The corpus is read and fingerprinted once, and a join on the fingerprints routes each document only to the blocks it
shares a signature shingle with. Routing only determines where a document is searched and has no false negatives:
a document reaches every block with an item that the search could confirm.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from shelfshift.cluster import stage, get_num_partitions
from shelfshift.llm.arrays import sizes_to_offsets, change_mask, find_segment_ids
from shelfshift.llm.frames import make_batch_builder, project
from shelfshift.llm.text import WordBatch, split_batches
from shelfshift.llm.window_prints import (
    extract_normalized_words,
    compute_window_fingerprints,
)
from shelfshift.operators.batches import concat_ranges, find_run_starts

SearchFn = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Caps the signature Bloom filter at 16 MiB. An overfull filter only lets more false positives into the join.
MOST_FILTER_SLOTS = 1 << 21

_DOCUMENT = ["doc", "version"]
_ORDER = ["block", "part", "side"]
_ITEMS, _TEXTS = 0, 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def select_signature_shingles(
    items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return the `width` and `print` of each `block`'s signature shingles. Reaching `min_containment` requires one."""
    schema = "block long, width int, print long"
    make_batch = make_batch_builder(schema)

    def extract_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = extract_normalized_words(batch["text"].to_pylist())
            widths = np.minimum(np.diff(words.bounds), shingle_words)
            for width, fingerprints in compute_window_fingerprints(
                words, set(widths.tolist()) - {0}
            ).items():
                starts = _signature_starts(
                    words,
                    np.flatnonzero(widths == width),
                    width,
                    fingerprints,
                    min_containment,
                )
                block_ids = batch["block"].take(find_segment_ids(words.bounds, starts))
                yield make_batch(
                    block=block_ids,
                    width=np.full(len(starts), width),
                    print=fingerprints[starts].view(np.int64),
                )

    return stage(
        items.select("block", "text").mapInArrow(extract_signatures, schema).distinct()
    )


def route(
    texts_df: DataFrame, signatures_df: DataFrame, part_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the texts, replicated to each `block` they share a signature shingle with, and all (`block`, `part`) pairs.

    Each block's texts are hash-partitioned into parts of about `part_bytes` to avoid skew from frequently quoted items.
    """
    candidates_df = stage(_find_candidate_texts(texts_df, signatures_df))
    fingerprints_df = project(
        candidates_df, *_DOCUMENT, "size", print=F.explode("prints")
    )
    routes_df = stage(
        fingerprints_df.join(signatures_df, "print")
        .select(*_DOCUMENT, "size", "block")
        .distinct()
    )
    part_counts_df = stage(
        routes_df.groupBy("block").agg(
            F.ceil(F.sum("size") / part_bytes).alias("parts")
        )
    )
    assignments_df = project(
        routes_df.join(part_counts_df, "block"),
        *_DOCUMENT,
        "block",
        part=F.pmod(F.xxhash64(*_DOCUMENT), "parts")
    )
    parts_df = part_counts_df.selectExpr(
        "block", "explode(sequence(0L, parts - 1)) AS part"
    )
    return (
        candidates_df.drop("size", "prints").join(assignments_df, _DOCUMENT),
        parts_df,
    )


def search_partitions(
    routed_df: DataFrame,
    parts_df: DataFrame,
    items: DataFrame,
    search: SearchFn,
    schema: str,
) -> DataFrame:
    """Call `search` for each part, passing its block's items and an iterator over its text batches."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (*_, side), group in groupby(
            _split_batches_by_key(batches),
            lambda batch: [batch[name][0].as_py() for name in _ORDER],
        ):
            if side == _ITEMS:
                block_items = pa.Table.from_batches(group)
            else:
                yield from search(block_items, group)

    replicated_items_df = items.join(parts_df, "block").withColumn(
        "side", F.lit(_ITEMS)
    )
    combined_df = replicated_items_df.unionByName(
        routed_df.withColumn("side", F.lit(_TEXTS)), allowMissingColumns=True
    )
    num_partitions = max(get_num_partitions(items.sparkSession), parts_df.count())
    return (
        combined_df.repartition(num_partitions, "block", "part")
        .sortWithinPartitions(*_ORDER)
        .mapInArrow(search_partition, schema)
    )


def _signature_starts(
    words: WordBatch,
    items: np.ndarray,
    width: int,
    fingerprints: np.ndarray,
    min_containment: float,
) -> np.ndarray:
    """Return signature shingle offsets, preferring the rarest and then the heaviest shingles to limit chance matches."""
    shingle_counts = np.diff(words.bounds)[items] - width + 1
    starts = concat_ranges(words.bounds[items], shingle_counts)
    item_idx = np.repeat(np.arange(len(items)), shingle_counts)
    char_offsets = sizes_to_offsets(pc.utf8_length(words.values).to_numpy())
    weights = char_offsets[starts + width] - char_offsets[starts] + width - 1
    _, shingle_ids, frequencies = np.unique(
        fingerprints[starts], return_inverse=True, return_counts=True
    )

    order = np.lexsort((-weights, frequencies[shingle_ids], item_idx))
    cumulative_weights = sizes_to_offsets(weights[order])
    item_bounds = cumulative_weights[sizes_to_offsets(shingle_counts)]
    max_missing_weight = (1 - min_containment) * np.diff(item_bounds) + 1e-6
    return starts[order][
        cumulative_weights[:-1] - item_bounds[item_idx] <= max_missing_weight[item_idx]
    ]


def _find_candidate_texts(texts_df: DataFrame, signatures_df: DataFrame) -> DataFrame:
    """Return texts with shingles that pass the Bloom filter, adding `size` and those shingles' distinct `prints`."""
    counts_by_width = dict(signatures_df.groupBy("width").count().collect())
    bloom_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(signatures_df, sum(counts_by_width.values()))
    )

    def apply_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bloom_filter = bloom_broadcast.value
        for batch in split_batches(batches):
            words = extract_normalized_words(batch["text"].to_pylist())
            hits = [np.empty((2, 0), np.int64)]
            for fingerprints in compute_window_fingerprints(
                words, set(counts_by_width)
            ).values():
                slots, masks = _bloom_positions(fingerprints, len(bloom_filter))
                hit_positions = np.flatnonzero(bloom_filter[slots] & masks == masks)
                hits.append(
                    [
                        find_segment_ids(words.bounds, hit_positions),
                        fingerprints[hit_positions].view(np.int64),
                    ]
                )
            text_idx, hit_fingerprints = np.unique(np.concatenate(hits, axis=1), axis=1)
            group_starts = np.flatnonzero(change_mask(text_idx))
            fingerprint_lists = pa.ListArray.from_arrays(
                np.append(group_starts, len(text_idx)).astype(np.int32),
                hit_fingerprints,
            )
            yield batch.take(text_idx[group_starts]).append_column(
                "prints", fingerprint_lists
            )

    schema = StructType(
        [*texts_df.schema, StructField("prints", ArrayType(LongType()))]
    )
    return texts_df.mapInArrow(apply_bloom_filter, schema).withColumn(
        "size", F.octet_length("text")
    )


def _build_bloom_filter(signatures_df: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter on the executors, with one 64-bit slot per fingerprint up to the cap. Collect only slots."""
    size = min(count + 1, MOST_FILTER_SLOTS)
    schema = "slot long, bits long"
    make_batch = make_batch_builder(schema)

    def hash_to_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, masks = _bloom_positions(
                batch["print"].to_numpy().view(np.uint64), size
            )
            yield make_batch(slot=slots, bits=masks)

    slot_masks = (
        signatures_df.select("print")
        .mapInArrow(hash_to_slots, schema)
        .groupBy("slot")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return bloom_filter


def _bloom_positions(
    fingerprints: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's slot and a mask of its four bits. Rehash first, as similar windows share most bits."""
    hashes = (fingerprints ^ fingerprints >> 32) * _HASH_MULTIPLIER
    masks = np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in (8, 14, 20, 26)]
    )
    return ((hashes >> 32) * size >> 32).view(np.int64), masks.view(np.int64)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = find_run_starts(*(batch[name].to_numpy() for name in _ORDER))
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )
