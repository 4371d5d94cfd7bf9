"""Re-Pair grammar compression of a sequence of token ids (Larsson and Moffat 2000)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from mailtide.llm.arrays import (
    GOLDEN_RATIO_64,
    HashGroups,
    sizes_to_offsets,
    concat_ranges,
    find_true_runs,
)

GRAMMAR_SCHEMA = (
    "terminals binary, rules binary, expansion_lengths binary, sequence binary"
)


@dataclass(frozen=True, eq=False)
class Grammar:
    """A compressed ``sequence`` of symbols that expands to the original token ids.

    The lowest symbols map to the ids in ``terminals``. The rest are nonterminals, each expanding to
    the two symbols in its row of ``rules``. ``lengths`` holds the expanded length of each symbol.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(
        cls, ids: np.ndarray, min_count: int = 5, min_gain: float = 0.01
    ) -> Grammar:
        """Iteratively replace pairs that occur at least ``min_count`` times with new symbols.

        Each pass replaces all frequent pairs at once; where two occurrences overlap, the more frequent
        pair takes priority, as in sequential replacement. A rule costs as much storage as four
        symbols. Stops after a pass that saves no more than ``min_gain`` of the sequence length.
        """
        is_used = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_used)
        sequence = (np.cumsum(is_used) - 1)[ids]
        rules = np.zeros((0, 2), np.int64)
        lengths = np.ones(len(terminals), np.int64)
        candidate_positions = np.arange(len(sequence) - 1)
        while len(candidate_positions):
            rank = _rank_pairs(sequence, candidate_positions, min_count)
            is_candidate = rank > 0
            positions = _select_non_overlapping_pairs(sequence, rank)
            pair_ids = rank[positions] & 0xFFFFFFFF
            is_frequent = np.bincount(pair_ids) >= min_count
            selected_idx = np.flatnonzero(is_frequent[pair_ids])
            positions = positions[selected_idx]
            rule_ids = (np.cumsum(is_frequent) - 1)[pair_ids[selected_idx]]
            rule_positions = np.empty(np.count_nonzero(is_frequent), np.int64)
            rule_positions[rule_ids] = positions
            new_rules = np.column_stack(
                [sequence[rule_positions], sequence[rule_positions + 1]]
            )
            sequence[positions] = rule_ids + len(lengths)
            sequence[positions + 1] = -1
            # An infrequent pair only needs recounting if one of its symbols was just replaced.
            is_candidate[positions - 1] = True
            remaining_idx = np.flatnonzero(sequence >= 0)
            sequence = sequence[remaining_idx]
            candidate_positions = np.flatnonzero(is_candidate[remaining_idx[:-1]])
            rules = np.concatenate([rules, new_rules])
            lengths = np.append(lengths, lengths[new_rules].sum(axis=1))
            if len(positions) <= min_gain * len(sequence):
                break
        return cls(terminals, rules, lengths, sequence)

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, stop)`` without expanding symbols outside that range."""
        offsets = sizes_to_offsets(self.lengths[self.sequence])
        start, stop, _ = slice(start, stop).indices(offsets[-1])
        ids = np.empty(max(stop - start, 0), "<u4")
        symbols = self.sequence
        positions = offsets[:-1] - start
        left_symbols, right_symbols = np.ascontiguousarray(self.rules.T)
        while len(symbols):
            if len(ids) < offsets[-1]:
                in_range = (positions < len(ids)) & (
                    positions + self.lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            is_terminal = symbols < len(self.terminals)
            terminal_idx = np.flatnonzero(is_terminal)
            nonterminal_idx = np.flatnonzero(~is_terminal)
            ids[positions[terminal_idx]] = self.terminals[symbols[terminal_idx]]
            rule_ids = symbols[nonterminal_idx] - len(self.terminals)
            positions = positions[nonterminal_idx]
            symbols = np.concatenate([left_symbols[rule_ids], right_symbols[rule_ids]])
            positions = np.concatenate(
                [positions, positions + self.lengths[symbols[: len(rule_ids)]]]
            )
        return ids

    def to_fields(self) -> dict[str, bytes]:
        """Serialize to little-endian arrays, with two bytes per symbol if they all fit, else four."""
        symbol_dtype = _symbol_dtype(len(self.lengths))
        return {
            "terminals": self.terminals.astype("<u4").tobytes(),
            "rules": self.rules.astype(symbol_dtype).tobytes(),
            "expansion_lengths": self.lengths[len(self.terminals) :]
            .astype("<u4")
            .tobytes(),
            "sequence": self.sequence.astype(symbol_dtype).tobytes(),
        }

    @classmethod
    def from_fields(cls, fields: Mapping[str, bytes]) -> Grammar:
        terminals = np.frombuffer(fields["terminals"], "<u4")
        rule_lengths = np.frombuffer(fields["expansion_lengths"], "<u4")
        lengths = np.append(np.ones(len(terminals), np.int64), rule_lengths)
        rules, sequence = (
            np.frombuffer(fields[name], _symbol_dtype(len(lengths))).astype(np.int64)
            for name in ("rules", "sequence")
        )
        return cls(terminals, rules.reshape(-1, 2), lengths, sequence)


def _symbol_dtype(n_symbols: int) -> str:
    return "<u2" if n_symbols <= 1 << 16 else "<u4"


def _rank_pairs(
    sequence: np.ndarray, positions: np.ndarray, min_count: int
) -> np.ndarray:
    """Rank the pairs at ``positions`` as ``count << 32 | pair_id``, or 0 if below ``min_count``."""
    pairs = HashGroups(
        (sequence[positions] << 32 | sequence[1:][positions]).view(np.uint64)
        * GOLDEN_RATIO_64
    )
    pair_ranks = pairs.sizes << 32 | np.arange(len(pairs.sizes))
    rank = np.zeros(len(sequence), np.int64)
    rank[positions] = pairs.spread(pair_ranks * (pairs.sizes >= min_count))
    return rank


def _select_non_overlapping_pairs(sequence: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Return the positions of pairs that rank higher than both overlapping pairs."""
    padded = np.pad(rank, 1)
    # All pairs in a run of one symbol have the same rank, so skip every other one to break ties.
    starts, ends = find_true_runs(sequence[:-1] == sequence[1:])
    padded[
        concat_ranges(starts + 1, ends - starts)[
            concat_ranges(0, ends - starts) % 2 == 1
        ]
    ] = 0
    return np.flatnonzero((padded[1:-1] > padded[:-2]) & (padded[1:-1] > padded[2:]))
