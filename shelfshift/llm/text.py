"""Flat byte and word representations of text batches, for vectorized processing inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfshift.llm.arrays import sizes_to_offsets, slices_by_size

# Intermediate arrays are many times larger than the input text, so tasks process this many bytes at a time.
CHUNK_BYTES = 1 << 20

# Matches the seed of Spark's built-in xxhash64.
HASH_SEED = 42


class ByteBatch:
    """A batch of texts stored as one flat byte array, where text `i` spans `bounds[i]:bounds[i + 1]`."""

    separator = b""

    def __init__(self, texts: pa.Array):
        self.values, self.bounds = flatten(texts)

    def codes(self, start: int, stop: int) -> np.ndarray:
        """Return each byte in the range as an unsigned 64-bit integer."""
        return self.values[start:stop].astype(np.uint64)

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the bytes in each range."""
        return _iter_byte_slices(self.values, starts, stops)


class WordBatch:
    """A batch of texts stored as one flat word array, where text `i` spans `bounds[i]:bounds[i + 1]`.

    Texts are split on ASCII whitespace: spaces and the control characters from tab to carriage return.
    """

    separator = b" "

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(unflatten(*flatten(texts)))
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        self.values = tokens.filter(is_nonempty)
        self.bounds = sizes_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]

    @cached_property
    def ids(self) -> np.ndarray:
        """Dictionary-encoded word ids, comparable only within this batch."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return pc.binary_length(self.values).to_numpy()

    def codes(self, start: int, stop: int) -> np.ndarray:
        """Return the hash of each word in the range."""
        return self._hashes[self.ids[start:stop]]

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each range, joined by single spaces. Ranges must not be empty."""
        empty, space = pa.array(["", " "], pa.large_string())
        data, offsets = flatten(pc.binary_join_element_wise(self.values, empty, space))
        return _iter_byte_slices(data, offsets[starts], offsets[stops] - 1)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @cached_property
    def _hashes(self) -> np.ndarray:
        return hash_values(
            self._encoded.dictionary.view(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
        )


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a zero-copy string array from concatenated bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about `target_bytes` bytes in its `text` column."""
    for batch in batches:
        for row_slice in _text_batch_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def batched_text_udf(
    func: Callable[..., pa.Array], return_type: str, target_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on about `target_bytes` of text at a time, along with any extra columns."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in _text_batch_slices(columns[0], target_bytes)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_batches, return_type)


def _text_batch_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def _iter_byte_slices(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    return map(
        data.tobytes().__getitem__, map(slice, memoryview(starts), memoryview(stops))
    )
