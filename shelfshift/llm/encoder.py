"""Batch text encoding with the tokenizers library, using a per-word cache to avoid repeated tokenization."""

import json
import os
import re
from array import array
from codecs import charmap_decode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfshift.llm.text import flatten, unflatten

_MAX_CACHED_FRAGMENTS = 500_000
_MAX_CACHED_FRAGMENT_LENGTH = 32

# Matches a word of Latin, Greek or Cyrillic letters, which the byte-level pre-tokenizer never splits.
_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]*")

# Byte-to-character mapping for byte-level vocabularies: printable bytes map to themselves, the rest to 256 and up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_CHARACTERS = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(256)
)


class Encoder:
    """Produces the same token IDs as `Tokenizer.encode` without added special tokens, truncation or padding.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split at those boundaries
    and each fragment's token IDs are stored in a bounded cache. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.cuts_words = _is_plain_byte_level(json.loads(tokenizer_json))
        self.model = (
            self.tokenizer.model
            if self.cuts_words and not any(map(_WORD_PATTERN.fullmatch, self.added))
            else None
        )
        self.remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten(texts)
        is_start = np.zeros(len(data) + 1, bool)
        if self.cuts_words:
            is_start[1:-1] = word_boundary_mask(data)
            for token in self.added:
                for text_idx in np.flatnonzero(
                    pc.match_substring(unflatten(data, text_offsets), token)
                ):
                    is_start[text_offsets[text_idx] : text_offsets[text_idx + 1]] = (
                        False
                    )
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)

        fragments = unflatten(data, starts).dictionary_encode()
        encoded_fragments = self._ids(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten(
            pa.array(encoded_fragments, pa.large_binary()).take(fragments.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(starts, text_offsets)] // 4,
        )

    def _ids(self, fragments: list[str]) -> list[bytes]:
        return [
            ids or self._learn(fragment)
            for fragment, ids in zip(fragments, map(self.remembered.get, fragments))
        ]

    def _learn(self, fragment: str) -> bytes:
        # Pre-tokenization is much slower than merging, so pass plain words directly to the model.
        if self.model and _WORD_PATTERN.fullmatch(fragment):
            byte_chars, _ = charmap_decode(fragment.encode(), "strict", BYTE_CHARACTERS)
            ids = [token.id for token in self.model.tokenize(byte_chars)]
        else:
            ids = self.tokenizer.encode_batch_fast(
                [fragment], add_special_tokens=False
            )[0].ids
        packed = array("I", ids).tobytes()
        if (
            len(self.remembered) < _MAX_CACHED_FRAGMENTS
            and len(fragment) <= _MAX_CACHED_FRAGMENT_LENGTH
        ):
            self.remembered[fragment] = packed
        return packed


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
    )


def word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that the byte-level pre-tokenizer is guaranteed to split.

    It splits between an ASCII letter and an ASCII non-letter, and between a visible character and a space or
    line feed. It also splits after that line feed if a letter follows. Non-ASCII characters count as visible
    only if their UTF-8 lead byte is in a range known to contain no whitespace.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_visible[2:] |= (data[:-2] == 0xE0) | (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    next_byte = data[1:]
    is_line_end = is_visible[:-1] & (next_byte == ord("\n"))
    is_boundary = (
        is_letter[:-1] & ~is_letter[1:] & (next_byte < 0x80)
        | is_visible[:-1] & (next_byte == ord(" "))
        | is_line_end
    )
    is_boundary[1:] |= is_line_end[:-1] & is_letter[2:]
    return is_boundary
