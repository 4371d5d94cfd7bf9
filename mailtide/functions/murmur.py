"""MurmurHash3 (x86, 32-bit, seed 0) over an Arrow string array.

Saved models are indexed by this hash, and Spark has no built-in equivalent: ``HashingTF`` hardcodes
seed 42, and ``hash`` also handles the one to three tail bytes differently.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa

from mailtide.functions.buffers import get_bytes_and_offsets

_MASK = 0xFFFFFFFF
# Hashing is vectorized for this many 4-byte blocks; the rare longer strings finish in a scalar loop.
_MAX_VECTORIZED_BLOCKS = 16


def murmur3(strings: pa.Array) -> np.ndarray:
    """Return the signed 32-bit hash of each string's UTF-8 bytes."""
    data_buffer, offsets = get_bytes_and_offsets(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    tail_starts = starts + lengths // 4 * 4
    padded = data_buffer.to_pybytes() + bytes(4)
    block_view = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))

    state = np.zeros(len(strings), np.uint32)
    active = np.arange(len(strings))
    for byte_offset in range(0, 4 * _MAX_VECTORIZED_BLOCKS, 4):
        active = active[lengths[active] >= byte_offset + 4]
        state[active] = _mix_h1(
            state[active], _mix_k1(block_view[starts[active] + byte_offset])
        )
    for row in active:
        blocks = _mix_k1(
            block_view[starts[row] + 4 * _MAX_VECTORIZED_BLOCKS : tail_starts[row] : 4]
        )
        state[row] = reduce(_mix_h1, blocks.tolist(), int(state[row]))

    tail_mask = ((1 << 8 * (lengths % 4)) - 1).astype(np.uint32)
    state ^= _mix_k1(block_view[tail_starts] & tail_mask) ^ lengths.astype(np.uint32)
    state = (state ^ state >> 16) * 0x85EBCA6B
    state = (state ^ state >> 13) * 0xC2B2AE35
    return (state ^ state >> 16).view(np.int32)


def _rotate_left(value: np.ndarray | int, bits: int) -> np.ndarray | int:
    return (value << bits | value >> (32 - bits)) & _MASK


def _mix_k1(blocks: np.ndarray) -> np.ndarray:
    return _rotate_left(blocks * 0xCC9E2D51, 15) * 0x1B873593


def _mix_h1(state: np.ndarray | int, block: np.ndarray | int) -> np.ndarray | int:
    return (_rotate_left(state ^ block, 13) * 5 + 0xE6546B64) & _MASK
