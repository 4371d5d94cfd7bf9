"""Remove word windows that occur in an earlier document, found by doubling the window length.

A window can only repeat if both of its halves do (Karp, Miller and Rosenberg 1972). All short
windows are counted first, using small keys. A window of twice the length is counted only where two
repeated windows are adjacent, and so on until no candidates remain. :func:`find_repeated_spans`
returns the matches at every level. Removal can stop at the target length, since longer repeats
consist of such windows. The halves may overlap in its last step, so 13 words are reached via
lengths 4, 8 and 13.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from mailtide.llm.arrays import (
    HashGroups,
    shift_left,
    interval_mask,
    sizes_to_offsets,
    find_true_runs,
    window_hashes,
)
from mailtide.llm.corpus import BLOCK_BYTES, DocumentBlocks, documents
from mailtide.llm.exchange import MESSAGE_SCHEMA, HashExchange, HashQuery
from mailtide.llm.words import Words
from mailtide.operators.frames import union_all
from mailtide.sources.scratch import ScratchDir

RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text string"
SPAN_SCHEMA = (
    "doc_id bigint, text string, start bigint, n_words bigint, window_words bigint"
)


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 13,
    seed_words: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop each word inside a window that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by single
    spaces. Words are split on ASCII whitespace and compared without normalization, and windows are
    matched against the original input. Two windows whose halves all repeat are considered equal if
    their 64-bit hashes match.

    Nothing is removed from null, empty or too-short texts, and repeats within a single document are
    kept. Rows with the same ``doc_id`` each get a result and are not deduplicated against each
    other. Rows with a null id are dropped, other columns are ignored, and empty input returns no
    rows.
    """
    if min(window_words, seed_words) < 1:
        raise ValueError("windows need at least one word")
    blocks = DocumentBlocks.of_texts(documents(docs), block_bytes)
    repeat_exchange = HashExchange.for_repeats(blocks.count)
    earlier_doc_exchange = HashExchange(
        HashQuery(_occurs_in_earlier_doc, "u8", {"doc_id": ("i8", np.minimum)}),
        blocks.count,
    )
    levels = [
        _WindowLevel(
            length,
            earlier_doc_exchange if length == window_words else repeat_exchange,
            length == window_words,
        )
        for length in doubling_lengths(seed_words, window_words)
    ]
    requests = blocks.map(partial(_query_seed_windows, levels[0]), MESSAGE_SCHEMA)
    for level, next_level in pairwise(levels):
        responses = level.exchange.answer(requests)
        requests = blocks.receive(
            responses,
            partial(_query_extended_windows, level, next_level),
            MESSAGE_SCHEMA,
        )
    return blocks.receive(
        earlier_doc_exchange.answer(requests),
        partial(_remove_repeated_words, levels[-1]),
        RESULT_SCHEMA,
    )


def find_repeated_spans(
    docs: DataFrame, seed_words: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find spans shared between documents, doubling the window length from ``seed_words``.

    Returns one row per maximal run of windows that also occur in a document with a different id:
    ``doc_id``, the span's ``text``, its word offset ``start``, its ``n_words``, and the level's
    ``window_words``. This shows how much more text a longer window would retain. Each level is
    materialized and reads only the previous level's spans that are long enough, so the input
    shrinks from level to level.

    Word splitting and edge cases follow :func:`remove_repeated_windows`. Documents with no shared
    spans produce no rows, and duplicate input rows produce duplicate spans.
    """
    if seed_words < 2:
        raise ValueError("seed_words must be at least 2")
    scratch = ScratchDir(docs.sparkSession)
    level_spans = []
    length = seed_words
    candidates = documents(docs, lit(0).cast("bigint").alias("start"))
    while not level_spans or not candidates.isEmpty():
        blocks = DocumentBlocks.of_texts(candidates, block_bytes)
        level = _WindowLevel(
            length, HashExchange.for_repeats(blocks.count, key="u8"), is_last=False
        )
        responses = level.exchange.answer(
            blocks.map(partial(_query_seed_windows, level), MESSAGE_SCHEMA)
        )
        level_spans.append(
            scratch.store(
                blocks.receive(responses, partial(_extract_spans, level), SPAN_SCHEMA)
            )
        )
        length *= 2
        candidates = level_spans[-1].filter(col("n_words") >= length)
    return union_all(level_spans)


def doubling_lengths(seed_words: int, window_words: int) -> list[int]:
    """Return the window length of each level."""
    lengths = [min(seed_words, window_words)]
    while lengths[-1] < window_words:
        lengths.append(min(2 * lengths[-1], window_words))
    return lengths


def _occurs_in_earlier_doc(records: np.ndarray, groups: HashGroups) -> np.ndarray:
    return records["doc_id"] > groups.spread(
        groups.reduce(np.minimum, records["doc_id"])
    )


@dataclass(frozen=True)
class _WindowLevel:
    """Duplicate detection for one window length. Window sets are masks over their start words."""

    length: int
    exchange: HashExchange
    is_last: bool

    def ask(
        self, block: int, rows: pa.Table, words: Words, candidates: np.ndarray
    ) -> pa.Table:
        groups, doc_ids = self._group(rows, words, candidates)
        fields = {"doc_id": doc_ids[groups.first]} if self.is_last else {}
        return self.exchange.ask(
            block, groups.hashes, np.packbits(candidates).tobytes(), **fields
        )

    def survivors(self, rows: pa.Table, words: Words, inbox: pa.Table) -> np.ndarray:
        """Return a mask of candidates found in another document (an earlier one at the last level)."""
        is_repeated = np.zeros(len(words), bool)
        if not inbox.num_rows:
            return is_repeated
        packed_mask = np.frombuffer(self.exchange.memo(inbox), np.uint8)
        candidates = np.unpackbits(packed_mask, count=len(words)).view(bool)
        groups, doc_ids = self._group(rows, words, candidates)
        in_other_block = self.exchange.replies(inbox)
        first_doc_ids = doc_ids[groups.first]
        if self.is_last:
            is_repeated[candidates] = groups.spread(in_other_block) | (
                doc_ids > groups.spread(first_doc_ids)
            )
        else:
            is_repeated[candidates] = groups.spread(
                in_other_block | (doc_ids[groups.last] > first_doc_ids)
            )
        return is_repeated

    def _group(
        self, rows: pa.Table, words: Words, candidates: np.ndarray
    ) -> tuple[HashGroups, np.ndarray]:
        doc_ids = np.repeat(rows["doc_id"].to_numpy(), words.counts)
        return (
            HashGroups(window_hashes(words.hashes, self.length)[candidates]),
            doc_ids[candidates],
        )


def _query_seed_windows(level: _WindowLevel, block: int, rows: pa.Table) -> pa.Table:
    words = Words(rows["text"])
    return level.ask(block, rows, words, words.remaining() >= level.length)


def _query_extended_windows(
    level: _WindowLevel,
    longer: _WindowLevel,
    block: int,
    rows: pa.Table,
    inbox: pa.Table,
) -> pa.Table:
    if not inbox.num_rows:
        return inbox
    words = Words(rows["text"])
    is_repeated = level.survivors(rows, words, inbox)
    both_halves_repeat = is_repeated & shift_left(
        is_repeated, longer.length - level.length
    )
    return longer.ask(
        block, rows, words, both_halves_repeat & (words.remaining() >= longer.length)
    )


def _extract_spans(
    level: _WindowLevel, _: int, rows: pa.Table, inbox: pa.Table
) -> pa.Table:
    words = Words(rows["text"])
    starts, ends = find_true_runs(level.survivors(rows, words, inbox))
    row_indices = words.text_numbers[starts]
    sizes = ends - starts + level.length - 1
    return pa.table(
        {
            "doc_id": rows["doc_id"].take(row_indices),
            "text": words.passages(starts, sizes),
            "start": rows["start"].to_numpy()[row_indices]
            + starts
            - words.offsets[row_indices],
            "n_words": sizes,
            "window_words": np.full(len(row_indices), level.length),
        }
    )


def _remove_repeated_words(
    level: _WindowLevel, _: int, rows: pa.Table, inbox: pa.Table
) -> pa.Table:
    words = Words(rows["text"])
    starts, ends = find_true_runs(level.survivors(rows, words, inbox))
    is_removed = interval_mask(starts, ends + level.length - 1, len(words))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(sizes_to_offsets(is_removed)[words.offsets]),
            "text": words.joined(~is_removed),
        }
    )
