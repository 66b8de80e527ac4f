"""NumPy helpers for ragged arrays and sliding windows."""

from collections.abc import Callable, Iterator

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def starts_to_sizes(starts: np.ndarray, end: int) -> np.ndarray:
    """Convert start offsets to segment sizes, with the last segment ending at `end`."""
    return np.concatenate((starts, [end]))[1:] - starts


def find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(int(find_segment_ids(offsets, offsets[start] + max_size)), start + 1)
        yield slice(start, stop)
        start = stop


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. The two halves passed to `combine` may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
