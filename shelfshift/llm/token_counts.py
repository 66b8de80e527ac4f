"""Count SentencePiece BPE tokens with vectorized merges.

No piece spans a word and the spaces after it, so text can be split into pre-tokens that merge
independently. A batch has far fewer distinct pre-tokens than words, so they are deduplicated and
concatenated into one symbol array. Each iteration merges the lowest-ranked pair of every pre-token,
and the symbols left at the end are counted. An iteration is linear in sequence length, so long
sequences are processed as overlapping windows.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Generator, Iterable
from itertools import batched
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from shelfshift.llm.arrays import sizes_to_offsets, segment_sums
from shelfshift.llm.frames import cache_per_worker, valid_text
from shelfshift.llm.text import flatten, batched_text_udf, unflatten

# SentencePiece's whitespace marker.
_SPACE = "▁"
_CHUNK_BYTES = 1 << 22
_NO_RANK = 1 << 30
_WINDOW_BATCH_SIZE = 512


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens`, the SentencePiece token count of each text, excluding BOS and EOS tokens.

    The model must be BPE with byte fallback and no text or whitespace normalization; others are rejected.
    The model file is only needed on the submitting machine. This does not trigger a shuffle.

    Null or empty text has zero tokens. Special token strings are treated as regular text.
    """
    model = Path(model_path).read_bytes()
    _mergeable_piece_scores(model)
    get_counter = cache_per_worker(docs.sparkSession, TokenCounter, model)
    count_udf = batched_text_udf(
        lambda texts: pa.array(get_counter().count(texts)), "long", _CHUNK_BYTES
    )
    return docs.withColumn("n_tokens", count_udf(valid_text()))


class TokenCounter:
    """Count tokens using the merge rules of a serialized SentencePiece model.

    A symbol is either a piece index or the sentinel `none`, which never merges. Long runs with no
    safe split point are merged in overlapping windows of `window` symbols.
    """

    def __init__(self, model: bytes, window: int = 128):
        scores = _mergeable_piece_scores(model)
        symbols = {piece: symbol for symbol, piece in enumerate(scores)}
        self.none, self.window = len(symbols), window
        self.ranks = np.append(
            np.unique(-np.array(list(scores.values())), return_inverse=True)[1],
            _NO_RANK,
        )
        self.of_character = np.full(0x110000, self.none, np.int32)
        merges, adjacent_pairs = {}, set()
        for piece, symbol in symbols.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = symbol
            for split in range(1, len(piece)):
                adjacent_pairs.add(
                    self._pair(symbols[piece[split - 1]], symbols[piece[split]])
                )
                if piece[:split] in symbols and piece[split:] in symbols:
                    merges[
                        self._pair(symbols[piece[:split]], symbols[piece[split:]])
                    ] = symbol
        self.neighbours = pd.Index(list(adjacent_pairs), dtype=np.int64)
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        self.results = np.array([*merges.values(), self.none])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pre_tokens, offsets = _pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        return segment_sums(
            self._count_distinct(encoded.dictionary)[encoded.indices.to_numpy()],
            offsets,
        )

    def _count_distinct(self, pre_tokens: pa.Array) -> np.ndarray:
        offsets = sizes_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
        code_points = np.frombuffer(
            flatten(pre_tokens)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        symbols = self.of_character[code_points].astype(np.int64)

        # Characters that are not adjacent in any piece never merge, which gives split points in unspaced scripts.
        is_start = np.ones(len(symbols), bool)
        is_start[1:] = (
            self.neighbours.get_indexer(self._pair(symbols[:-1], symbols[1:])) < 0
        )
        is_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(symbols))

        token_counts = np.zeros(len(symbols), np.int64)
        is_short = sizes <= self.window
        in_short_run = np.repeat(is_short, sizes)
        token_counts[in_short_run] = self._merge_in_step(
            symbols[in_short_run], sizes[is_short]
        )
        long_runs = [
            symbols[start : start + size]
            for start, size in zip(starts[~is_short], sizes[~is_short])
        ]
        token_counts[starts[~is_short]] = self._merge_in_windows(long_runs)
        # Byte fallback: an out-of-vocabulary character produces one token per UTF-8 byte.
        is_unknown = symbols == self.none
        token_counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        return segment_sums(token_counts, offsets)

    def _merge_in_step(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Apply BPE to concatenated sequences and return a mask of token starts. Rank ties merge leftmost first."""
        is_token_start = np.ones(len(symbols), bool)
        ends = np.cumsum(sizes)
        positions = np.insert(np.arange(len(symbols)), ends, -1)
        symbols = np.insert(symbols, ends, self.none)
        sizes = sizes + 1
        merged = self._merged(symbols, np.roll(symbols, -1))
        while len(sizes):
            best = np.minimum.reduceat(
                self.ranks[merged] << 32 | np.arange(len(merged)),
                sizes_to_offsets(sizes)[:-1],
            )
            has_merge = best >> 32 < _NO_RANK
            merge_idx = best[has_merge] & 0xFFFFFFFF
            symbols[merge_idx] = merged[merge_idx]
            merged[merge_idx - 1] = self._merged(
                symbols[merge_idx - 1], symbols[merge_idx]
            )
            merged[merge_idx] = self._merged(symbols[merge_idx], symbols[merge_idx + 2])
            active = np.repeat(has_merge, sizes)
            active[merge_idx + 1] = is_token_start[positions[merge_idx + 1]] = False
            symbols = symbols[active]
            merged = merged[active]
            positions = positions[active]
            sizes = sizes[has_merge] - 1
        return is_token_start

    def _merge_in_windows(self, runs: list[np.ndarray]) -> np.ndarray:
        """Return the token count of each long run. Windows are deduplicated across runs and merged in batches."""
        token_counts = np.zeros(len(runs), np.int64)
        offset_cache = {}
        generators = {
            i: _count_tokens_across_windows(run, self.window, offset_cache)
            for i, run in enumerate(runs)
        }
        while generators:
            uncached_windows = set()
            for i, generator in list(generators.items()):
                try:
                    uncached_windows.update(
                        window
                        for window in next(generator)
                        if window not in offset_cache
                    )
                except StopIteration as exc:
                    token_counts[i] = exc.value
                    del generators[i]
            for windows in batched(uncached_windows, _WINDOW_BATCH_SIZE):
                sequences = [np.frombuffer(window, np.int32) for window in windows]
                sizes = np.array(list(map(len, sequences)))
                is_token_start = self._merge_in_step(
                    np.concatenate(sequences, dtype=np.int64), sizes
                )
                for window, start_mask in zip(
                    windows, np.split(is_token_start, np.cumsum(sizes))
                ):
                    offset_cache[window] = [
                        *np.flatnonzero(start_mask).tolist(),
                        len(start_mask),
                    ]
        return token_counts

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.results[self.pairs.get_indexer(self._pair(left, right))]

    def _pair[T: (int, np.ndarray)](self, left: T, right: T) -> T:
        return left * (self.none + 1) + right


def _count_tokens_across_windows(
    run: np.ndarray, width: int, offset_cache: dict[bytes, list[int]]
) -> Generator[Iterable[bytes], None, int]:
    """Count a run's tokens window by window, yielding the windows the caller must provide in `offset_cache`.

    A tokenization is correct if every adjacent token pair tokenizes the same way in isolation, so two windows
    can be joined at a shared token. If the next window lacks that token, as in an out-of-phase periodic run,
    fall back to a window starting at the token. If that also splits it differently, retry at double the width.
    """
    run, stride = run.astype(np.int32, copy=False), max(width * 5 // 8, 1)

    def get_window(start: int) -> bytes:
        return run[start : start + width].tobytes()

    yield map(get_window, range(0, len(run), stride))
    n_tokens, start, entry_idx, offsets = 0, 0, 0, offset_cache[get_window(0)]
    for next_start in range(stride, len(run), stride):
        if start + width >= len(run):
            break
        # Join at the token in the middle of the overlap, which is furthest from both window edges.
        join_idx = (
            min(
                bisect_right(offsets, next_start + (width - stride) // 2 - start),
                len(offsets) - 1,
            )
            - 1
        )
        n_tokens = n_tokens + join_idx - entry_idx
        join_start = start + offsets[join_idx]
        join_stop = start + offsets[join_idx + 1]
        for start in (next_start, join_start):
            if get_window(start) not in offset_cache:
                yield [get_window(start)]
            offsets = offset_cache[get_window(start)]
            entry_idx = bisect_left(offsets, join_start - start)
            if offsets[entry_idx : entry_idx + 2] == [
                join_start - start,
                join_stop - start,
            ]:
                break
        else:
            return (
                yield from _count_tokens_across_windows(run, 2 * width, offset_cache)
            )
    if start + width < len(run):
        return (yield from _count_tokens_across_windows(run, 2 * width, offset_cache))
    return n_tokens + len(offsets) - 1 - entry_idx


def _mergeable_piece_scores(model: bytes) -> dict[str, float]:
    """Validate the model and return each regular piece's score, with whitespace markers replaced by spaces."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(sp.vocab_size())
    regular_ids = [
        i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))
    ]
    scores = {
        sp.id_to_piece(i).replace(_SPACE, " "): sp.get_score(i) for i in regular_ids
    }
    probe = " ﬁ  A\n"
    if (
        sp.normalize(probe) != f" {probe}".replace(" ", _SPACE)
        or sum(map(sp.is_byte, ids)) != 256
        or any(map(sp.is_unused, ids))
        or any(
            " " in piece.lstrip(" ") or not scores.keys() >= set(piece)
            for piece in scores
        )
        or not all(score.is_integer() for score in scores.values())
    ):
        raise ValueError(
            "Only BPE models with byte fallback that neither normalise text nor join words are supported."
        )
    return scores


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words with their leading spaces, and return the words and per-text offsets.

    A space is prepended to each non-empty text to match the model's dummy prefix.
    """
    data, offsets = flatten(pc.replace_substring(texts, _SPACE, " "))
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + sizes_to_offsets(non_empty)
    is_space = data == ord(" ")
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return unflatten(data, starts), np.searchsorted(starts, offsets)
