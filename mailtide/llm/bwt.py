"""Compute Burrows-Wheeler transforms (BWTs) of small shards and merge them by interleave refinement.

The *interleave* records which shard supplies the suffix at each position of the merged suffix order.
It is initially sorted by the first symbol and refined iteratively (Holt and McMillan 2014). The pass
in which two adjacent suffixes diverge gives their common prefix length, and resolved positions are
skipped in later passes (Egidi and Manzini 2017). This implementation doubles the prefix length on
each pass instead of adding one symbol, so 200 bytes take eight passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from mailtide.llm.arrays import (
    shift_left,
    run_start_mask,
    sizes_to_offsets,
    concat_ranges,
)

# Symbols are byte values plus two, so they sort after the end-of-string and end-of-shard sentinels.
END_SYMBOL = 1
_SYMBOL_BITS = 9
SHARD_SYMBOLS = 1 << 16
_MAX_SHARD_SYMBOLS = (1 << 21) - 1


class Interleave(NamedTuple):
    """The merged row order of several BWTs, as indices into their concatenation.

    ``common[i]`` is the common prefix length of the suffixes at positions ``i`` and ``i - 1``,
    rounded down to one of 0, 1, 2, 4, ..., depth. Common prefixes never include ``END_SYMBOL``.
    """

    rows: np.ndarray
    common: np.ndarray


def to_symbols(content: bytes, offsets: np.ndarray) -> np.ndarray:
    """Encode the strings delimited by ``offsets`` as symbols, each terminated by ``END_SYMBOL``."""
    return np.insert(
        np.frombuffer(content, np.uint8).astype(np.uint16) + 2, offsets[1:], END_SYMBOL
    )


def compute_bwt(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute a shard's BWT and suffix array by prefix doubling."""
    size = len(symbols)
    bits = len(symbols).bit_length()
    if size > _MAX_SHARD_SYMBOLS:
        raise ValueError(f"a shard holds at most {_MAX_SHARD_SYMBOLS:,} symbols")
    depth = (63 - bits) // _SYMBOL_BITS
    keys = np.zeros(size, np.int64)
    for distance in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= shift_left(symbols, distance)
    suffixes = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    positions = starts = np.arange(size)
    while len(positions):
        packed = np.sort(keys << bits | starts)
        suffixes[positions] = starts = packed & (2**bits - 1)
        is_run_start = run_start_mask(packed >> bits)
        rank[starts] = np.maximum.accumulate(positions * is_run_start) + 1
        tied = np.flatnonzero(_tie_mask(is_run_start))
        positions, starts = positions[tied], starts[tied]
        keys = rank[starts] << bits | rank[np.minimum(starts + depth, size)]
        depth *= 2
    return symbols[suffixes - 1], suffixes


def merge(transforms: Sequence[np.ndarray], depth: int) -> Interleave:
    """Interleave BWTs until their suffixes are sorted by the first ``depth`` symbols.

    Only the BWTs are read. Row order within each BWT is preserved, so a pass merges one ascending
    run of keys per shard, which NumPy's stable sort does without sorting within the runs.
    """
    shard_offsets = sizes_to_offsets([len(shard) for shard in transforms])
    size = int(shard_offsets[-1])
    successor = np.concatenate(
        [
            np.argsort(shard, kind="stable") + offset
            for shard, offset in zip(transforms, shard_offsets)
        ]
    )
    keys = np.concatenate(transforms)[successor].astype(np.int64) + size
    ends = np.flatnonzero(keys == END_SYMBOL + size)
    successor[ends] = keys[ends] = ends

    order = np.empty(size, np.int64)
    interval = np.empty(size, np.int64)
    lcp = np.zeros(size, np.int32)
    rows = positions = np.arange(size)
    jump_table, sorted_depth = [successor], 1
    while True:
        merge_order = np.argsort(keys, kind="stable")
        order[positions] = sorted_rows = rows[merge_order]
        is_run_start = run_start_mask(keys[merge_order])
        interval[sorted_rows] = np.maximum.accumulate(positions * is_run_start)
        lcp[positions[np.flatnonzero(~is_run_start)]] = sorted_depth
        tied = np.flatnonzero(_tie_mask(is_run_start))
        if sorted_depth == depth or not len(tied):
            return Interleave(order, lcp)
        is_unresolved = np.zeros(size, bool)
        is_unresolved[sorted_rows[tied]] = True
        rows = np.flatnonzero(is_unresolved)
        positions = positions[tied]
        step = min(sorted_depth, depth - sorted_depth)
        keys = (
            interval[rows] * size + interval[_advance_suffixes(rows, step, jump_table)]
        )
        sorted_depth += step


def prefix_intervals(
    content: bytes, offsets: np.ndarray, depth: int, shard_symbols: int = SHARD_SYMBOLS
) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes of the input strings by their first ``depth`` bytes.

    Returns the positions in ``content`` in suffix order, and the start index of each group.
    Strings are assigned to shards round-robin by length. This balances the shards and separates
    near-duplicates, whose long common prefixes would slow down the per-shard sort.
    """
    sizes = np.diff(offsets)
    symbols = to_symbols(content, offsets)
    n_shards = min(len(sizes), max(2, -(-len(symbols) // shard_symbols)))
    by_length = np.argsort(sizes, kind="stable")
    transforms, source_positions = [], []
    for shard in range(n_shards):
        string_ids = by_length[shard::n_shards]
        lengths = sizes[string_ids] + 1
        last_column, suffixes = compute_bwt(
            symbols[concat_ranges(offsets[string_ids] + string_ids, lengths)]
        )
        positions = concat_ranges(offsets[string_ids], lengths)
        positions[positions + depth > np.repeat(offsets[string_ids + 1], lengths)] = -1
        transforms.append(last_column)
        source_positions.append(positions[suffixes])
    interleave = merge(transforms, depth)
    positions = np.concatenate(source_positions)[interleave.rows]
    valid_idx = np.flatnonzero(positions >= 0)
    return positions[valid_idx], np.flatnonzero(interleave.common[valid_idx] < depth)


def _tie_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that belong to a run of two or more equal keys."""
    return ~(is_run_start & np.append(is_run_start[1:], True))


def _advance_suffixes(
    rows: np.ndarray, distance: int, jump_table: list[np.ndarray]
) -> np.ndarray:
    """Advance suffix rows by ``distance`` symbols; ``jump_table[i]`` advances by ``2 ** i``."""
    for bit in range(distance.bit_length()):
        if bit == len(jump_table):
            jump_table.append(jump_table[-1][jump_table[-1]])
        if distance >> bit & 1:
            rows = jump_table[bit][rows]
    return rows
