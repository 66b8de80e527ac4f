"""Near-duplicate detection using SimHash and the pigeonring principle (Qin and Xiao, 2018).

For a Hamming distance of `d`, a fingerprint is split into a ring of `d + 1` segments. If two fingerprints are
within that distance, there is a starting segment from which every chain of `n` consecutive segments differs in
at most `n * d / (d + 1)` bits: zero for one segment, one for two segments, two for three.

Two-segment chains are the shuffle key, and longer chains prune the resulting candidate pairs. This compares
far fewer pairs than blocking on a single segment, with no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import stage, get_num_partitions
from shelfshift.llm.arrays import sizes_to_offsets, slices_by_size
from shelfshift.llm.components import component_roots, union_components
from shelfshift.llm.frames import (
    attach,
    document_key,
    project,
    text_bytes,
    temp_column_name,
)
from shelfshift.llm.text import (
    WordBatch,
    flatten,
    hash_values,
    batched_text_udf,
    unflatten,
)
from shelfshift.operators.batches import Arrays, GroupBatch, map_groups, concat_ranges

_BITS = 64
_PAIR_BATCH_SIZE = 1 << 19


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and shingles are weighted by frequency. A text with fewer than `shingle_words`
    words is treated as a single shingle; a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word.")
    return batched_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def mark_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Null and empty
    texts are matched like any other text. A component whose ids are all null has a null `component_id`.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    return attach(docs, components.drop("is_first"), document_key())


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each `mark_near_duplicates` component, dropping any duplicates of it."""
    representatives = _assign_components(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    join_keys = {temp_column_name(): value for value in document_key().values()}
    retained_docs = docs.withColumns(join_keys).join(
        representatives.select("doc", "version").toDF(*join_keys),
        list(join_keys),
        "left_semi",
    )
    return retained_docs.dropDuplicates(list(join_keys)).drop(*join_keys)


def hamming_links(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 2048
) -> DataFrame:
    """Return edges (`node > other`) between distinct `fingerprint` values, giving the same components as all near pairs.

    A bucket (`cell`) with more than `tile_rows` rows is split into tiles that can run in separate tasks. Each task
    returns a spanning forest of the pairs it finds, which avoids emitting every pair in a dense cluster.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"The distance must be from 0 to {_BITS - 1} bits.")
    chains = _chain_masks(max(max_distance + 1, 2))
    members = _cell_members(
        fingerprints.repartition(
            get_num_partitions(fingerprints.sparkSession), "fingerprint"
        ),
        chains,
    )
    tiles = {
        f"{side}_tiles": F.ceil(F.count_if(F.col("is_home") == is_build) / tile_rows)
        for side, is_build in (("home", True), ("guest", False))
    }
    tile_counts = members.groupBy("start", "cell").agg(
        *(F.greatest(n, F.lit(1)).alias(name) for name, n in tiles.items())
    )
    hot_buckets = stage(tile_counts.filter("guest_tiles > 1"))
    tiled = (
        members.join(hot_buckets, ["start", "cell"], "left")
        .fillna(1, list(tiles))
        .selectExpr(
            *members.columns,
            "pmod(xxhash64(fingerprint), IF(is_home, home_tiles, guest_tiles)) AS own",
            "explode(sequence(0, IF(is_home, guest_tiles, home_tiles) - 1)) AS opposite",
        )
    )
    tiled = tiled.selectExpr(
        *members.columns,
        "IF(is_home, shiftleft(own, 32) + opposite, shiftleft(opposite, 32) + own) AS tile",
    )
    find_edges = partial(_spanning_links, chains=chains, max_distance=max_distance)
    return map_groups(
        tiled,
        ["cell", "start", "tile"],
        ["NOT is_home"],
        find_edges,
        "node long, other long",
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each distinct document's key, `fingerprint`, `component_id` and whether it `is_first` in its component."""
    fingerprinted = project(
        docs,
        "doc_id",
        **document_key(),
        fingerprint=fingerprint(text_bytes(), shingle_words),
    )
    fingerprinted = stage(fingerprinted.distinct())
    roots = component_roots(
        hamming_links(
            stage(fingerprinted.select("fingerprint").distinct()), max_distance
        )
    )
    with_roots = fingerprinted.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = stage(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))
    doc_key = F.struct("doc", "version")
    representatives = stage(
        with_roots.groupBy("root").agg(
            F.min("doc_id").alias("component_id"), F.min(doc_key).alias("first")
        )
    )
    return project(
        with_roots.join(representatives, "root"),
        "doc",
        "version",
        "fingerprint",
        "component_id",
        is_first=doc_key == F.col("first"),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordBatch(pc.ascii_lower(unflatten(*flatten(texts))))
    word_counts = np.diff(words.bounds)
    nonempty_rows = np.flatnonzero(word_counts)
    shingle_sizes = np.minimum(word_counts[nonempty_rows], shingle_words)
    shingle_counts = word_counts[nonempty_rows] - shingle_sizes + 1
    starts = concat_ranges(words.bounds[nonempty_rows], shingle_counts)
    shingle_hashes = hash_values(
        words.slices(starts, starts + np.repeat(shingle_sizes, shingle_counts))
    )

    shingle_offsets = sizes_to_offsets(shingle_counts)[:-1]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(_BITS, dtype=np.uint64):
        votes = np.add.reduceat(shingle_hashes >> bit & np.uint64(1), shingle_offsets)
        fingerprints[nonempty_rows[2 * votes > shingle_counts]] |= np.uint64(1) << bit
    return pa.array(fingerprints.view(np.int64))


def _chain_masks(num_segments: int) -> np.ndarray:
    """Return bitmasks where entry `[start, n - 1]` covers `n` consecutive ring segments beginning at `start`."""
    offsets = [_BITS * segment // num_segments for segment in range(num_segments + 1)]
    masks = np.array(
        [(1 << high) - (1 << low) for low, high in zip(offsets, offsets[1:])], np.uint64
    )
    return np.array(
        [
            np.bitwise_or.accumulate(np.roll(masks, -start))
            for start in range(num_segments)
        ]
    )


def _cell_members(fingerprints: DataFrame, chains: np.ndarray) -> DataFrame:
    """Assign fingerprints to buckets (`cell`), keyed by the value of the two segments beginning at each `start`.

    A fingerprint is on the build side (`is_home`) of its own bucket. It probes that bucket and each bucket obtained
    by clearing one set bit of its second segment. It is therefore compared with every fingerprint that has
    an equal or smaller key and is within the distance thresholds for both segments.
    """
    single_bits = np.uint64(1) << np.arange(_BITS, dtype=np.uint64)
    bucket_exprs = []
    for start, (first_mask, chain_mask) in enumerate(chains[:, :2]):
        bits_to_clear = single_bits[single_bits & (chain_mask ^ first_mask) > 0].view(
            np.int64
        )
        for bit, is_build in [
            (0, True),
            (0, False),
            *((bit, False) for bit in bits_to_clear),
        ]:
            bucket_exprs.append(
                f"struct({start}, {chain_mask.view(np.int64)}L, {bit}L, {is_build})"
            )
    return (
        fingerprints.selectExpr(
            "fingerprint",
            f"inline(array({', '.join(bucket_exprs)})) AS (start, chain, bit, is_home)",
        )
        .filter("fingerprint & bit = bit")
        .selectExpr(
            "start", "(fingerprint & chain) ^ bit AS cell", "is_home", "fingerprint"
        )
    )


def _spanning_links(
    tiles: GroupBatch, chains: np.ndarray, max_distance: int
) -> Iterator[Arrays]:
    fingerprints = tiles["fingerprint"]
    is_build = tiles["is_home"]
    start = tiles["start"]
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    probe_rows = np.flatnonzero(~is_build)
    build_starts = tiles.starts[tiles.of_row[probe_rows]]
    build_counts = tiles.sum(is_build)[tiles.of_row[probe_rows]]
    for batch in slices_by_size(build_counts, _PAIR_BATCH_SIZE):
        probe_idx = np.repeat(probe_rows[batch], build_counts[batch])
        build_idx = concat_ranges(build_starts[batch], build_counts[batch])
        diff_bits = (fingerprints[probe_idx] ^ fingerprints[build_idx]).view(np.uint64)
        for chain_length in range(3, len(chains)):
            threshold = chain_length * max_distance // len(chains)
            is_candidate = (
                np.bitwise_count(diff_bits & chains[start[probe_idx], chain_length - 1])
                <= threshold
            )
            probe_idx = probe_idx[is_candidate]
            build_idx = build_idx[is_candidate]
            diff_bits = diff_bits[is_candidate]
        is_match = np.bitwise_count(diff_bits) <= max_distance
        union_components(
            roots, node_ids[probe_idx[is_match]], node_ids[build_idx[is_match]]
        )
    has_parent = roots != np.arange(len(nodes))
    yield {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}
