"""Executor-side array code that computes SimHash fingerprints over sliding windows of words."""

import re
import string
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from shelfshift.llm.arrays import sizes_to_offsets
from shelfshift.llm.text import WordBatch

# Word delimiters: ASCII, Latin-1, General Punctuation and CJK punctuation characters.
_ASCII_PUNCTUATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = r"[¡«»¿\u2000-\u206f\u3000-\u303f]"

# Scripts written without spaces, where each character counts as a word: Thai, Lao, Burmese, Khmer, kana and Chinese.
_UNSPACED_SCRIPTS = r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
_WORD_BREAKS = re.compile(
    f"{_UNICODE_PUNCTUATION[:-1]}{_UNSPACED_SCRIPTS[1:]}(?:(?<=({_UNSPACED_SCRIPTS})))?"
)

# Words are weighted by byte length. Weight and window size are capped so that a window's total fits in 16 bits.
_HEAVIEST_WORD, LARGEST_WINDOW = 8, 4096
_WORD_BATCH_SIZE = 1 << 11


def extract_normalized_words(texts: Sequence[str | None]) -> WordBatch:
    """Split texts into words after NFKC normalization, case folding and punctuation removal. Nulls yield no words."""
    normalized = (
        _WORD_BREAKS.sub(r" \1 ", unicodedata.normalize("NFKC", text or "").casefold())
        for text in texts
    )
    return WordBatch(
        pa.array(
            [text.encode().translate(_ASCII_PUNCTUATION_TABLE) for text in normalized],
            pa.large_binary(),
        )
    )


def compute_window_fingerprints(
    words: WordBatch, window_sizes: set[int]
) -> dict[int, np.ndarray]:
    """Return the SimHash of every sliding window, keyed by window size.

    Windows may span text boundaries. Per-bit weights are computed as differences of prefix sums.
    """
    weights = np.minimum(words.lengths, _HEAVIEST_WORD).astype(np.uint16)
    fingerprints = {
        size: np.empty(max(len(weights) - size + 1, 0), np.uint64)
        for size in window_sizes
    }
    for start in range(0, len(weights), _WORD_BATCH_SIZE):
        stop = start + _WORD_BATCH_SIZE + max(window_sizes, default=0)
        bits = np.unpackbits(words.codes(start, stop).view(np.uint8)).reshape(-1, 64)
        # Sum four 16-bit counters as one uint64. Carries between them cancel when prefix sums are subtracted.
        bit_prefix_sums = np.zeros((len(bits) + 1, 16), np.uint64)
        np.cumsum(
            (bits * weights[start:stop, None]).view(np.uint64),
            axis=0,
            out=bit_prefix_sums[1:],
        )
        weight_prefix_sums = sizes_to_offsets(weights[start:stop])
        for size in window_sizes:
            bit_weights = (bit_prefix_sums[size:] - bit_prefix_sums[:-size])[
                :_WORD_BATCH_SIZE
            ].view(np.uint16)
            thresholds = (
                (weight_prefix_sums[size:] - weight_prefix_sums[:-size])[
                    :_WORD_BATCH_SIZE
                ]
                // 2
            ).astype(np.uint16)
            fingerprints[size][start : start + len(thresholds)] = np.packbits(
                bit_weights > thresholds[:, None]
            ).view(np.uint64)
    return fingerprints
