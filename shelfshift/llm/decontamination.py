"""Detect benchmark contamination in training documents.

Each document is scanned with sliding windows of roughly a benchmark item's length, and the words in
each window are fingerprinted with SimHash. Multi-index hashing (Norouzi et al., 2012) finds all item
windows within a Hamming radius. Each hit gives a candidate start position for the item in the
document, and the surrounding passage is verified against the item with an exact comparison.

Edits can move every such window outside the radius, but an item that still meets the similarity threshold
must retain a long intact run of words. Shorter windows of that run's length are therefore scanned as well.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshift.cluster import stage
from shelfshift.llm.arrays import (
    sizes_to_offsets,
    find_segment_ids,
    slices_by_size,
    rolling_reduce,
)
from shelfshift.llm.frames import (
    attach,
    make_batch_builder,
    document_key,
    cache_per_worker,
    project,
    running_totals,
    valid_text,
)
from shelfshift.llm.leak_routing import (
    route,
    search_partitions,
    select_signature_shingles,
)
from shelfshift.llm.text import WordBatch, split_batches
from shelfshift.llm.window_prints import (
    LARGEST_WINDOW,
    extract_normalized_words,
    compute_window_fingerprints,
)
from shelfshift.operators.batches import concat_ranges

_LEAKS_SCHEMA = "doc long, version long, doc_id long, item_id long, start long, stop long, similarity double"

# An intact run of this many words is selective enough, and any longer run contains one.
_MAX_PART_WORDS = 9
_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_PAIR_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class LeakSettings:
    """Matching thresholds and partition sizes for contamination detection.

    A passage matches if it contains at least `min_similarity` of the item's total shingle weight, where each
    occurrence of a shingle is weighted by its character count. When a window is within `radius` bits of an item
    window, the verified passage extends at least one item length past both ends to allow for inserted words.

    Each task indexes about `block_bytes` of items; reducing the radius by four bits shrinks the index about eightfold.
    A benchmark that fits in one block is broadcast. Otherwise, each block is matched against its candidate
    documents, with about `part_bytes` of documents per task. Either way the corpus is searched in one pass, and
    neither size affects the results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    block_bytes: int = 1 << 19
    part_bytes: int = 1 << 23

    def __post_init__(self):
        sizes = self.shingle_words, self.block_bytes, self.part_bytes
        if min(sizes) < 1 or self.radius < 0 or not 0 < self.min_similarity <= 1:
            raise ValueError(f"Not usable: {self}")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (`item_id`, `text`).

    Each row has the word range `start:stop` and the `similarity` of the best matching passage.

    Matching ignores case, punctuation and whitespace. In scripts without spaces, each character is a word. An item
    that meets the similarity threshold is always found, with any word deletions or substitutions and with insertions
    up to its own length. A reordered item is found if a window stays within the radius. An item shorter than a
    shingle must appear in full. Ties go to the shortest passage, then the earliest. Texts without words never match.
    Duplicate documents and items are reported once, and null IDs are preserved.
    """
    return _search_leaks(docs, benchmark, settings).drop("doc", "version")


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add a `contaminated` flag, the matched item count `n_items`, and the maximum `similarity` (0 if no match)."""
    summary = _search_leaks(docs, benchmark, settings).groupBy("doc", "version")
    summary = summary.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    annotated = attach(docs, summary, document_key())
    annotated = annotated.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in ("n_items", "similarity")}
    )
    return annotated.withColumn("contaminated", F.col("n_items") > 0)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the documents in which `find_leaks` finds no benchmark item."""
    leaks = _search_leaks(docs, benchmark, settings).select("doc", "version")
    return docs.join(
        leaks,
        [expr == leaks[name] for name, expr in document_key().items()],
        "left_anti",
    )


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance `radius` of a query.

    Two such fingerprints differ by at most a quarter of the radius in at least one of their four 16-bit blocks.
    Each fingerprint is indexed under all values within that distance of its blocks, so a query needs only four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.prints, self.radius = fingerprints, radius
        values = np.arange(_BLOCK_VALUES).astype(np.uint16)
        xor_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self.tables = []
        # At most `radius` blocks can differ, so at least one of any `radius + 1` blocks matches exactly.
        for block in _split_into_blocks(fingerprints)[: radius + 1]:
            keys = (block[:, None] ^ xor_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            postings = np.argsort(keys, kind="stable") // len(xor_masks)
            self.tables.append(
                (
                    sizes_to_offsets(bucket_sizes).astype(np.int32),
                    postings.astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, fingerprint indices) within the radius. Pairs are not deduplicated."""
        for block, (offsets, postings) in zip(
            _split_into_blocks(queries).astype(np.intp), self.tables
        ):
            starts = offsets[block]
            sizes = offsets[1:][block] - starts
            nonempty = np.flatnonzero(sizes)
            starts, sizes = starts[nonempty], sizes[nonempty]
            for chunk in slices_by_size(sizes, _PAIR_BATCH_SIZE):
                query_idx = np.repeat(nonempty[chunk], sizes[chunk])
                entry_idx = postings[concat_ranges(starts[chunk], sizes[chunk])]
                in_radius = (
                    np.bitwise_count(queries[query_idx] ^ self.prints[entry_idx])
                    <= self.radius
                )
                yield query_idx[in_radius], entry_idx[in_radius]


class _Match(NamedTuple):
    start: int
    stop: int
    similarity: float

    def rank(self) -> tuple[float, int, int]:
        return -self.similarity, self.stop - self.start, self.start


class _ItemIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, texts: Sequence[str], settings: LeakSettings):
        self.settings = settings
        self.words = extract_normalized_words(texts)
        self.lengths = np.diff(self.words.bounds)
        self.widths = np.minimum(self.lengths, settings.shingle_words).tolist()
        item_shingles = list(
            map(
                partial(_shingles, self.words),
                self.words.bounds,
                self.words.bounds[1:],
                self.widths,
            )
        )
        self.shingles = list(map(Counter, item_shingles))

        # Start offsets of the item windows, keyed by (size, radius). Intact runs match exactly, so their radius is 0.
        self.windows = {}
        for length_fn, radius in (
            (_min_match_length, settings.radius),
            (_min_intact_run_length, 0),
        ):
            min_lengths = (
                length_fn(*item, settings.min_similarity)
                for item in zip(item_shingles, self.widths)
            )
            sizes = np.array(
                [
                    _window_size(length, step=0.25 if radius else 0.5)
                    for length in min_lengths
                ]
            )
            for size in np.unique(sizes[sizes > 0]).tolist():
                item_idx = np.flatnonzero(sizes == size)
                self.windows[size, radius] = concat_ranges(
                    self.words.bounds[item_idx], self.lengths[item_idx] - size + 1
                )
        fingerprints = compute_window_fingerprints(
            self.words, {size for size, _ in self.windows}
        )
        self.indexes = {
            key: HammingIndex(fingerprints[key[0]][starts], key[1])
            for key, starts in self.windows.items()
        }

    def leaks(self, texts: Sequence[str]) -> dict[tuple[int, int], _Match]:
        """Return the best matching passages, keyed by (text index, item index)."""
        words = extract_normalized_words(texts)
        best_matches = {}
        for text_idx, item_idx, item_start in self._candidates(words):
            if match := self._verify(words, text_idx, item_idx, item_start):
                best_matches[text_idx, item_idx] = min(
                    best_matches.get((text_idx, item_idx), match),
                    match,
                    key=_Match.rank,
                )
        return best_matches

    def _candidates(self, words: WordBatch) -> set[tuple[int, int, int]]:
        """Return (text index, item index, start word) candidates, with starts floored to a multiple of the item length."""
        fingerprints = compute_window_fingerprints(
            words, {size for size, _ in self.windows}
        )
        candidates = set()
        for (size, radius), index in self.indexes.items():
            for text_pos, entry_idx in index.search(fingerprints[size]):
                item_pos = self.windows[size, radius][entry_idx]
                text_idx, item_idx = find_segment_ids(
                    words.bounds, text_pos
                ), find_segment_ids(self.words.bounds, item_pos)
                item_starts = (text_pos - words.bounds[text_idx]) - (
                    item_pos - self.words.bounds[item_idx]
                )
                item_starts -= item_starts % self.lengths[item_idx]
                in_bounds = text_pos + size <= words.bounds[text_idx + 1]
                candidates.update(
                    zip(
                        *(
                            values[in_bounds].tolist()
                            for values in (text_idx, item_idx, item_starts)
                        )
                    )
                )
        return candidates

    def _verify(
        self, words: WordBatch, text_idx: int, item_idx: int, item_start: int
    ) -> _Match | None:
        text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
        length = int(self.lengths[item_idx])
        width = self.widths[item_idx]
        start = max(item_start - length, 0)
        passage = _shingles(
            words,
            text_start + start,
            min(text_start + item_start + 3 * length, text_end),
            width,
        )
        overlap = self.shingles[item_idx] & Counter(passage)
        similarity = _total_shingle_weight(overlap) / _total_shingle_weight(
            self.shingles[item_idx]
        )
        if similarity < self.settings.min_similarity:
            return None
        span = _shortest_covering_span(passage, overlap)
        return _Match(start + span.start, start + span.stop + width - 1, similarity)


def _search_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    texts = project(
        docs, **document_key(), doc_id=F.col("doc_id").cast("long"), text=valid_text()
    )
    items = project(
        benchmark, item_id=F.col("item_id").cast("long"), text=valid_text()
    ).distinct()
    item_bytes = F.octet_length("text") + 1
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= settings.block_bytes:
        return stage(_search_broadcast(texts, items.toArrow(), settings).distinct())
    items = running_totals(items, ["item_id", "text"], before=item_bytes)
    items = project(
        items, "item_id", "text", block=F.floor(F.col("before") / settings.block_bytes)
    )
    return stage(_search_partitioned(texts, items, settings).distinct())


def _search_broadcast(
    texts: DataFrame, items: pa.Table, settings: LeakSettings
) -> DataFrame:
    if not len(items):
        return texts.sparkSession.createDataFrame([], _LEAKS_SCHEMA)
    make_batch = make_batch_builder(_LEAKS_SCHEMA)
    item_ids = items["item_id"].combine_chunks()
    get_index = cache_per_worker(
        texts.sparkSession,
        lambda block: _ItemIndex(block, settings),
        items["text"].to_pylist(),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            make_batch(**columns)
            for columns in _iter_leak_batches(get_index(), item_ids, batches)
        )

    return texts.mapInArrow(search, _LEAKS_SCHEMA)


def _search_partitioned(
    texts: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    make_batch = make_batch_builder(_LEAKS_SCHEMA)

    def search(
        block: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        index = _ItemIndex(block["text"].to_pylist(), settings)
        yield from (
            make_batch(**columns)
            for columns in _iter_leak_batches(
                index, block["item_id"].combine_chunks(), batches
            )
        )

    signature_shingles = select_signature_shingles(
        items, settings.shingle_words, settings.min_similarity
    )
    return search_partitions(
        *route(texts, signature_shingles, settings.part_bytes),
        items,
        search,
        _LEAKS_SCHEMA,
    )


def _iter_leak_batches(
    index: _ItemIndex, item_ids: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[dict[str, object]]:
    """Yield the `_LEAKS_SCHEMA` columns for each batch of texts with at least one match."""
    for batch in split_batches(batches):
        if leaks := index.leaks(batch["text"].to_pylist()):
            text_idx, item_idx = map(np.array, zip(*leaks))
            doc_columns = {
                name: batch[name].take(text_idx)
                for name in ("doc", "version", "doc_id")
            }
            match_columns = dict(
                zip(_Match._fields, map(np.array, zip(*leaks.values())))
            )
            yield doc_columns | match_columns | dict(item_id=item_ids.take(item_idx))


def _shingles(words: WordBatch, start: int, stop: int, width: int) -> list[str]:
    passage = words.values[start:stop].to_pylist()
    return list(map(" ".join, zip(*(passage[offset:] for offset in range(width)))))


def _total_shingle_weight(shingles: Counter[str]) -> int:
    return sum(len(shingle) * count for shingle, count in shingles.items())


def _min_match_length(shingles: list[str], width: int, share: float) -> int:
    """Return the minimum number of consecutive words that cover the fraction `share` of an item's weight."""
    if not shingles:
        return 0
    prefix_sums = sizes_to_offsets(list(map(len, shingles)))
    stops = np.searchsorted(
        prefix_sums, prefix_sums[:-1] + max(math.floor(share * prefix_sums[-1]), 1)
    )
    return (
        int((stops - np.arange(len(stops)))[stops < len(prefix_sums)].min()) + width - 1
    )


def _shortest_covering_span(shingles: list[str], required: Counter[str]) -> range:
    """Return the shortest range of `shingles` that contains all of `required`. Ties go to the earliest."""
    needed = required.copy()
    n_missing = required.total()
    start = 0
    best = range(len(shingles))
    for stop, shingle in enumerate(shingles, 1):
        n_missing -= needed[shingle] > 0
        needed[shingle] -= 1
        if not n_missing:
            while needed[shingles[start]] < 0:
                needed[shingles[start]] += 1
                start += 1
            best = min(best, range(start, stop), key=len)
    return best


def _min_intact_run_length(shingles: list[str], width: int, share: float) -> int:
    """Return the run length, in words, guaranteed to survive any edits that retain `share` of an item's weight.

    An edit removes at least the shingles spanning one word boundary. Runs that share no shingles each need a
    separate edit to break them, so the sum of their cheapest edits is a lower bound on the cost of breaking them all.
    """
    if not shingles:
        return 0
    prefix_sums = sizes_to_offsets(list(map(len, shingles)))
    length = len(shingles) + width - 1
    boundaries = np.arange(1, length)
    edit_costs = (
        prefix_sums[np.minimum(boundaries, len(shingles))]
        - prefix_sums[np.maximum(boundaries - width + 1, 0)]
    )
    for size in range(min(length, _MAX_PART_WORDS), 1, -1):
        if (
            rolling_reduce(edit_costs, size - 1, np.minimum)[
                :: max(size + width - 3, 1)
            ].sum()
            > (1 - share) * prefix_sums[-1] + 1e-6
        ):
            return size
    return width


def _window_size(length: int, step: float) -> int:
    """Return the largest window size up to `length` words. Sizes grow by the fraction `step` to limit distinct sizes."""
    size = 0
    while (next_size := size + max(int(size * step), 1)) <= min(length, LARGEST_WINDOW):
        size = next_size
    return size


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T)
