"""Build and merge Burrows-Wheeler transforms (BWTs) of string collections.

Each string ends in a unique terminator that sorts before all bytes, so a longest common prefix (LCP)
never extends past the end of a string. Strings are partitioned into groups and only compared within
a group. A BWT has one row per suffix, sorted by group and then lexicographically. Each group starts
with its empty suffixes, in string order.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shelfshift.llm.arrays import sizes_to_offsets, change_mask, starts_to_sizes


class BwtResult(NamedTuple):
    """The byte preceding each row's suffix (`symbols`), and the rows of whole strings, which have none (`heads`)."""

    symbols: np.ndarray
    heads: np.ndarray


class SuffixArray(NamedTuple):
    """Start positions of the sorted non-empty suffixes (`places`), and each one's LCP with the previous (`common`)."""

    places: np.ndarray
    common: np.ndarray


def transform(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> BwtResult:
    """Compute the BWT of the strings `data[offsets[i]:offsets[i + 1]]`. `groups` must be sorted ascending."""
    num_strings = len(groups)
    text = np.insert(
        data.astype(np.int64) + num_strings, offsets[1:], np.arange(num_strings)
    )
    prev_symbols = (
        text[
            _build_suffix_array(
                text, np.repeat(np.cumsum(change_mask(groups)), np.diff(offsets) + 1)
            )
            - 1
        ]
        - num_strings
    )
    return BwtResult(prev_symbols.astype(np.uint8), np.flatnonzero(prev_symbols < 0))


def merge(
    shards: Sequence[BwtResult], offsets: np.ndarray, groups: np.ndarray, depth: int
) -> SuffixArray:
    """Merge BWTs into a suffix array sorted by group and the first `depth` bytes, without pairwise comparisons.

    `offsets` and `groups` describe the concatenated strings of all shards. LCP values are capped at `depth`.

    The interleave lists the rows of all shards, preserving the order within each shard. Each pass extends
    the sorted prefix by one byte with a stable bucket sort on the rows' symbols (Holt and McMillan, 2014).
    Rows with the same prefix so far form a block, and the pass that splits two adjacent rows gives their
    LCP (Egidi and Manzini, 2017). A block can only split if its source block split in the previous pass,
    so each pass sorts only the rows that the previous one moved. Otherwise, periodic text would be
    reprocessed in every pass.
    """
    symbols, lf_mapping, empty_rows = _build_lf_mapping(shards, offsets, groups)
    interleave = _Interleave(
        _repeat_per_row(np.unique(groups, return_inverse=True)[1], offsets),
        symbols,
        lf_mapping,
        depth,
    )
    for lcp in range(1, depth):
        moved_symbols = symbols.take(interleave.moved)
        order = moved_symbols.argsort(kind="stable")[
            len(moved_symbols) - np.count_nonzero(moved_symbols) :
        ]
        if not len(order):
            break
        interleave.refine(
            lf_mapping.take(interleave.moved.take(order)),
            interleave.marks.take(order),
            lcp,
        )
    positions = _locate_suffixes(symbols, lf_mapping, empty_rows, offsets[1:])[
        interleave.rows()
    ]
    return SuffixArray(
        positions[positions >= 0], interleave.common[:-1][positions >= 0]
    )


class _Interleave:
    """Partition refinement over the rows of all shards, initially split into blocks by group and first byte.

    `extents` holds each block's start and size. When a block splits, one sub-block keeps the block id and
    the others move to its front or back. `moved` lists the moved rows in order, and `marks` holds their new
    block ids, negated for rows moved to the back.
    """

    def __init__(
        self,
        groups: np.ndarray,
        symbols: np.ndarray,
        lf_mapping: np.ndarray,
        depth: int,
    ):
        sizes = np.bincount(groups)
        self.block_of_row = groups.astype(np.int32)
        self.blocks = len(sizes)
        self.extents = np.zeros((len(symbols), 2), np.int32)
        self.extents[: len(sizes)] = np.column_stack(
            [sizes_to_offsets(sizes)[:-1], sizes]
        )
        self.common = np.full(len(symbols) + 1, depth, np.min_scalar_type(depth))
        self.common[sizes_to_offsets(sizes)] = 0
        rows = np.lexsort((symbols, groups))
        self.refine(
            lf_mapping[rows],
            np.cumsum(change_mask(symbols[rows]) | (symbols[rows] == 0)),
            0,
        )

    def refine(self, rows: np.ndarray, marks: np.ndarray, lcp: int) -> None:
        """Split the blocks containing the ordered `rows` by the `marks` of their source rows."""
        parent_ids = self.block_of_row.take(rows)
        (subblock_offsets,) = (change_mask(parent_ids) | change_mask(marks)).nonzero()
        sizes, parent_ids = starts_to_sizes(
            subblock_offsets, len(rows)
        ), parent_ids.take(subblock_offsets).astype(np.intp)
        (first_subblocks,) = change_mask(parent_ids).nonzero()
        blocks = parent_ids.take(first_subblocks)
        block_offsets = subblock_offsets.take(first_subblocks)
        counts = starts_to_sizes(first_subblocks, len(subblock_offsets))
        block_start, block_size = self.extents.take(blocks, axis=0).T

        # A block's rows that are not in `rows` keep its id. If there are none, its largest sub-block does.
        remaining, side = (
            block_size - starts_to_sizes(block_offsets, len(rows))
        ).repeat(counts), marks.take(subblock_offsets)
        if not remaining.all():
            subblock_ids = np.arange(len(subblock_offsets))
            largest = (
                np.maximum.reduceat(sizes << 32 | subblock_ids, first_subblocks)
                & 0xFFFFFFFF
            )
            side = np.where(remaining > 0, side, largest.repeat(counts) - subblock_ids)
        starts = (
            (block_start - block_offsets).repeat(counts)
            + subblock_offsets
            + (side < 0) * remaining
        )
        if not side.all():
            rows, (moved_idx,) = rows[(side != 0).repeat(sizes)], side.nonzero()
            starts, sizes, parent_ids, side = (
                values.take(moved_idx) for values in (starts, sizes, parent_ids, side)
            )

        front_sizes = sizes * (side > 0)
        self.common[starts + front_sizes] = lcp
        np.add.at(self.extents.ravel(), 2 * parent_ids, front_sizes.astype(np.int32))
        np.subtract.at(self.extents.ravel(), 2 * parent_ids + 1, sizes.astype(np.int32))
        new_blocks = slice(self.blocks, self.blocks + len(sizes))
        self.extents[new_blocks, 0], self.extents[new_blocks, 1], self.blocks = (
            starts,
            sizes,
            new_blocks.stop,
        )
        self.moved, self.marks = rows, (
            np.arange(new_blocks.start, new_blocks.stop) * np.sign(side)
        ).repeat(sizes)
        self.block_of_row[rows] = np.abs(self.marks)

    def rows(self) -> np.ndarray:
        """Return all rows in merged order, preserving shard order within each block."""
        return self.extents[:, 0].take(self.block_of_row).argsort(kind="stable")


def _build_suffix_array(text: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Build the suffix array of one shard by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(text)
    bits = max(int(text.max()).bit_length(), 1)
    prefix_len = (63 - int(groups[-1]).bit_length()) // bits
    padded = np.append(text, np.zeros(prefix_len, np.int64))
    keys = groups
    for offset in range(prefix_len):
        keys <<= bits
        keys |= padded[offset : offset + size]

    order, rank = np.empty((2, size), np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_idx = np.argsort(keys)
        suffixes = suffixes[sort_idx]
        is_block_start = change_mask(keys[sort_idx])
        order[rows], rank[suffixes] = suffixes, _find_block_starts(is_block_start, rows)
        is_block_start[:-1] &= is_block_start[1:]
        tied = np.flatnonzero(~is_block_start)
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return order


def _find_block_starts(is_block_start: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the start of the block containing each position. `positions` must be sorted ascending."""
    return np.maximum.accumulate(positions * is_block_start)


def _repeat_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Repeat each string's value for all of its rows, using a narrow dtype for faster sorting."""
    return np.repeat(
        values.astype(np.min_scalar_type(len(values))), np.diff(offsets) + 1
    )


def _build_lf_mapping(
    shards: Sequence[BwtResult], offsets: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the symbols (0 for none), last-to-first (LF) mapping and empty-suffix rows across all shards."""
    raw_symbols = np.concatenate([shard.symbols for shard in shards])
    alphabet = np.cumsum(np.bincount(raw_symbols) > 0)
    symbols = alphabet.astype(np.min_scalar_type(alphabet[-1]))[raw_symbols]
    shard_offsets = sizes_to_offsets([len(shard.symbols) for shard in shards])
    symbols[
        np.concatenate(
            [offset + shard.heads for shard, offset in zip(shards, shard_offsets)]
        )
    ] = 0

    is_block_start = change_mask(groups)
    string_ids = np.arange(len(groups))
    is_block_start[sizes_to_offsets([len(shard.heads) for shard in shards])[:-1]] = True
    lf_mapping = np.empty(len(symbols), np.intp)
    lf_mapping[
        np.lexsort((symbols, _repeat_per_row(np.cumsum(is_block_start), offsets)))
    ] = np.arange(len(symbols))
    return (
        symbols,
        lf_mapping,
        offsets[_find_block_starts(is_block_start, string_ids)] + string_ids,
    )


def _locate_suffixes(
    symbols: np.ndarray, lf_mapping: np.ndarray, rows: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each row's suffix start position (-1 if empty) by traversing all strings backwards at once."""
    positions = np.full(len(lf_mapping), -1)
    while len(active := np.flatnonzero(symbols.take(rows))):
        rows = lf_mapping.take(rows.take(active))
        ends = ends.take(active) - 1
        positions[rows] = ends
    return positions
