"""Executor-side array code that aligns two tokenizers' tokens into groups covering the same bytes.

A text's alignment is a sequence of cells, one per token: a group's A tokens, its B tokens, the next
group's A tokens, and so on. A cell stores `token_id << 1`, with the low bit set on the last token of a side.
"""

import json
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from shelfshift.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    segment_sums,
    starts_to_sizes,
    slices_by_size,
)
from shelfshift.llm.encoder import BYTE_CHARACTERS, Encoder, word_boundary_mask
from shelfshift.llm.text import flatten, unflatten
from shelfshift.operators.batches import concat_ranges

# An id pair is packed into one integer, with the B id in the low bits.
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1
_PAIR_MASK = (1 << 2 * ID_BITS) - 1

# SentencePiece's whitespace marker.
_SPACE = "▁"
_LINKS_AT_ONCE = 1 << 21


class TokenLinks(NamedTuple):
    """Linked id pairs, sorted by `text` index. `times` is each entry's link count; pairs are not deduplicated."""

    text: np.ndarray
    pair: np.ndarray
    times: np.ndarray


class TokenAligner:
    """Align a byte-level tokenizer A, given as JSON, with a serialized SentencePiece model B."""

    def __init__(self, tokenizer_json: str, model: bytes):
        config = json.loads(tokenizer_json)
        if (config["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("The first tokenizer must be a byte-level one.")
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        self.a = Encoder(json.dumps(config))
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        a_vocab = _vocab_entry_bytes(self.a.tokenizer.get_vocab())
        b_vocab = _piece_bytes(self.b)
        if max(len(a_vocab), len(b_vocab)) > ID_MASK:
            raise ValueError(f"A vocabulary may have {ID_MASK} ids at most.")
        self.spellings = pa.array(a_vocab, pa.large_binary()), pa.array(
            b_vocab, pa.large_binary()
        )
        probe = " ﬁ  A\n"
        self.cuts_words = (
            self.a.cuts_words
            and not self.a.added
            and self.b.normalize(probe) == f" {probe}".replace(" ", _SPACE)
            and not any(b" " in piece.lstrip(b" ") for piece in b_vocab)
        )

    def align(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's alignment as uint32 cells.

        The alignment is empty unless both tokenizers round-trip the text with a leading space. If neither
        tokenizer merges across word boundaries, each distinct word in the batch is aligned only once.
        """
        data, text_offsets = flatten(texts)
        non_empty = np.diff(text_offsets) > 0
        data = np.insert(data, text_offsets[:-1][non_empty], ord(" "))
        text_offsets = text_offsets + sizes_to_offsets(non_empty)
        is_start = np.zeros(len(data) + 1, bool)
        if self.cuts_words:
            is_start[1:-1] = word_boundary_mask(data) & (data[1:] == ord(" "))
            # Don't split off a trailing space: B adds its own leading space, so it would receive an empty string.
            is_start[text_offsets[1:] - 1] = False
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)

        words = unflatten(data, starts).dictionary_encode()
        word_offsets = np.searchsorted(starts, text_offsets)
        alignments = self._word_cells(words.dictionary).take(words.indices)
        is_lossless = (
            segment_sums(
                alignments.is_null().to_numpy(zero_copy_only=False), word_offsets
            )
            == 0
        )
        cells, byte_offsets = flatten(alignments)
        return pc.if_else(
            is_lossless, _to_binary_array(cells, byte_offsets[word_offsets]), b""
        ).cast(pa.binary())

    def _word_cells(self, words: pa.Array) -> pa.Array:
        """Return the cells of each space-prefixed word, or null if either tokenizer fails to round-trip it."""
        b_id_lists = self.b.encode(
            pc.utf8_slice_codeunits(words, 1).to_numpy(zero_copy_only=False).tolist(),
            num_threads=1,
        )
        b_encoded = np.fromiter(
            chain.from_iterable(b_id_lists), np.uint32
        ), sizes_to_offsets(list(map(len, b_id_lists)))
        sides = list(zip((self.a.encode(words), b_encoded), self.spellings))

        is_lossless = np.ones(len(words), bool)
        for (ids, id_offsets), vocab in sides:
            decoded, byte_offsets = flatten(vocab.take(ids))
            is_lossless &= np.asarray(
                pc.equal(
                    _to_binary_array(decoded, byte_offsets[id_offsets]),
                    words.view(pa.large_binary()),
                )
            )
        valid_ids = [
            ids[np.repeat(is_lossless, np.diff(id_offsets))]
            for (ids, id_offsets), _ in sides
        ]
        token_ends = [
            flatten(vocab.take(ids))[1][1:]
            for ids, vocab in zip(valid_ids, self.spellings)
        ]

        # Words are concatenated, so a group ends at each byte offset shared by both sides, including every word end.
        is_shared = np.bincount(np.concatenate(token_ends)) == 2
        group_end_masks = [is_shared[byte_offsets] for byte_offsets in token_ends]
        group_ids = np.concatenate([np.cumsum(mask) - mask for mask in group_end_masks])
        cells = (np.concatenate(valid_ids) << 1 | np.concatenate(group_end_masks))[
            np.argsort(group_ids, kind="stable")
        ]
        sizes = sum(np.diff(id_offsets) for (_, id_offsets), _ in sides) * is_lossless
        return pc.if_else(
            is_lossless,
            _to_binary_array(cells.view(np.uint8), 4 * sizes_to_offsets(sizes)),
            None,
        )


class TokenGroups:
    """Token groups for a batch of alignments. Groups `bounds[i]:bounds[i + 1]` belong to text `i`."""

    def __init__(self, alignments: pa.Array):
        data, byte_offsets = flatten(alignments)
        self._cells = data.view(np.uint32)
        self._cell_bounds = byte_offsets // 4
        side_offsets = np.append(0, np.flatnonzero((self._cells & 1).astype(bool)) + 1)
        self._starts = side_offsets[:-1]
        self._sizes = np.diff(side_offsets)
        self.bounds = np.searchsorted(side_offsets, self._cell_bounds) // 2

    def counts(self) -> dict[str, np.ndarray]:
        """Return per-text counts of A tokens, B tokens, links and groups."""
        a, b = self._sizes[::2], self._sizes[1::2]
        totals = {
            name: segment_sums(sizes, self.bounds)
            for name, sizes in dict(n_a=a, n_b=b, n_links=a * b).items()
        }
        return totals | dict(n_groups=np.diff(self.bounds))

    def links(self) -> Iterator[TokenLinks]:
        """Yield the links (A-B token pairs) of all groups in batches.

        In periodic text the tokenizers may never share a boundary. Repeated ids on a long side are therefore
        aggregated before pairing, so a group's cost depends on its distinct ids rather than its length squared.
        """
        ids, counts, starts, sizes = self._counted_sides()
        text_ids = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        group_ids = np.repeat(np.arange(len(text_ids)), sizes[::2])
        a_indices = concat_ranges(starts[::2], sizes[::2])
        b_starts = starts[1::2][group_ids]
        b_sizes = sizes[1::2][group_ids]
        for chunk in slices_by_size(b_sizes, _LINKS_AT_ONCE):
            a = np.repeat(a_indices[chunk], b_sizes[chunk])
            b = concat_ranges(b_starts[chunk], b_sizes[chunk])
            yield TokenLinks(
                np.repeat(text_ids[group_ids[chunk]], b_sizes[chunk]),
                ids[a] << ID_BITS | ids[b],
                counts[a] * counts[b],
            )

    def distinct_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted id pairs, deduplicated within each text, and their text indices."""
        text_bits = len(self.bounds).bit_length()
        keys = np.empty(0, np.int64)
        for links in self.links():
            keys = np.sort(np.append(keys, links.pair << text_bits | links.text))
            keys = keys[change_mask(keys)]
        return keys >> text_bits & _PAIR_MASK, keys & (1 << text_bits) - 1

    def listed(self) -> pa.StringArray:
        """Format each text's groups as a string of decimal ids: `a1,a2|b1;a3|b2,b3`."""
        delimiters = np.full(len(self._cells), ord(","), np.uint8)
        last_indices = self._starts + self._sizes - 1
        delimiters[last_indices[::2]], delimiters[last_indices[1::2]] = ord("|"), ord(
            ";"
        )
        id_strings = pa.array(np.arange((self._cells.max(initial=0) >> 1) + 1)).cast(
            pa.string()
        )
        chars, offsets = flatten(
            pc.binary_join_element_wise(id_strings, "", " ").take(self._cells >> 1)
        )
        chars = chars.copy()
        chars[offsets[1:] - 1] = delimiters
        return pc.binary_slice(
            _to_binary_array(chars, offsets[self._cell_bounds]), 0, -1
        ).cast(pa.string())

    def _counted_sides(self, dedup_threshold: int = 16) -> tuple[np.ndarray, ...]:
        """Return ids, their counts, and each side's start and size, deduplicating sides above `dedup_threshold` ids."""
        ids = (self._cells >> 1).astype(np.int64)
        starts = self._starts
        sizes = self._sizes.copy()
        counts = np.ones(len(ids), np.int64)
        long_sides = np.flatnonzero(sizes > dedup_threshold)
        keys = np.sort(
            np.repeat(long_sides, sizes[long_sides]) << ID_BITS
            | ids[concat_ranges(starts[long_sides], sizes[long_sides])]
        )
        run_starts = np.flatnonzero(change_mask(keys))
        sizes[long_sides] = np.unique_counts(keys[run_starts] >> ID_BITS).counts
        indices = concat_ranges(starts[long_sides], sizes[long_sides])
        ids[indices], counts[indices] = keys[run_starts] & ID_MASK, starts_to_sizes(
            run_starts, len(keys)
        )
        return ids, counts, starts, sizes


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return unflatten(data, offsets).view(pa.large_binary())


def _vocab_entry_bytes(vocabulary: dict[str, int]) -> list[bytes]:
    char_to_byte = {char: bytes([byte]) for byte, char in enumerate(BYTE_CHARACTERS)}
    entries = [b""] * (max(vocabulary.values()) + 1)
    for entry, token_id in vocabulary.items():
        entries[token_id] = b"".join(
            char_to_byte.get(char) or char.encode() for char in entry
        )
    return entries


def _piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(model.vocab_size()))))
    return [
        (
            bytes.fromhex(text[3:5])
            if model.is_byte(i)
            else text.replace(_SPACE, " ").encode()
        )
        for i, text in pieces
    ]
