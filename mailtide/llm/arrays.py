"""Executor-side NumPy helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with well-distributed bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with a bijective bit mixer."""
    mixed = values.astype(np.uint64, copy=False) * _MIX_MULTIPLIER
    mixed ^= mixed >> 32
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> 32
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine hashes in ``left`` with integers in ``right`` element-wise. Order-sensitive."""
    return mix64(left * GOLDEN_RATIO_64 + right.astype(np.uint64, copy=False))


def shift_left(values: np.ndarray, distance: int) -> np.ndarray:
    """Shift elements left by ``distance`` positions, padding the end with zeros."""
    shifted = np.zeros_like(values)
    shifted[: max(len(values) - distance, 0)] = values[distance:]
    return shifted


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of ``window_size`` elements starting at each position."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine_hashes(hashes, shift_left(hashes, step))
        current_size += step
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def cut(
    sizes: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split segments into chunks of at most ``chunk_size`` elements.

    Return each chunk's segment index, offset within the segment, and size.
    """
    n_chunks = -(-sizes // chunk_size)
    segment_ids = parent_indices(n_chunks)
    starts = concat_ranges(0, n_chunks) * chunk_size
    return segment_ids, starts, np.minimum(sizes[segment_ids] - starts, chunk_size)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is True inside any of the half-open intervals."""
    starts = np.sort(starts).clip(0, size)
    ends = np.sort(ends).clip(0, size)
    edges = np.empty(2 * len(starts) + 2, np.int64)
    edges[0], edges[1:-1:2], edges[2:-1:2], edges[-1] = 0, starts, ends, size
    in_interval = np.arange(len(edges) - 1) % 2 == 1
    return np.repeat(in_interval, np.diff(np.maximum.accumulate(edges)))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``.

    An element that exceeds the limit gets its own slice.
    """
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between consecutive offsets."""
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class HashGroups:
    """Group elements by hash in ascending order, preserving input order within each group."""

    def __init__(self, hashes: np.ndarray):
        # Sorting the high bits with indices packed into the low bits is much faster than ``argsort``.
        index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
        packed = hashes & ~index_mask
        packed |= np.arange(len(hashes), dtype=np.uint64)
        packed.sort()
        packed &= index_mask
        self.order = packed.view(np.int64)
        sorted_hashes = hashes[self.order]
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            permutation = np.argsort(sorted_hashes, kind="stable")
            self.order = self.order[permutation]
            sorted_hashes = sorted_hashes[permutation]
        self.starts = np.flatnonzero(run_start_mask(sorted_hashes))
        self.sizes = np.diff(self.starts, append=len(hashes))
        self.hashes = sorted_hashes[self.starts]

    @property
    def first(self) -> np.ndarray:
        return self.order[self.starts]

    @property
    def last(self) -> np.ndarray:
        return self.order[self.starts + self.sizes - 1]

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-element values into one value per group using ``ufunc``."""
        return ufunc.reduceat(values[self.order], self.starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to all of its elements, in input order."""
        result = np.empty(len(self.order), values.dtype)
        result[self.order] = np.repeat(values, self.sizes)
        return result
