"""Find benchmark passages in a corpus by a prefix-filtered set join (Chaudhuri et al. 2006).

Each window of a benchmark item is a set of positional shingles. A document span that contains ``k``
of a window's ``n`` shingles must contain at least one of any ``n - k + 1`` of them. This *prefix*
consists of the shingles that are rarest in the corpus, and only the prefix is indexed and joined.
Length and position filters then prune spans that exceed their document's bounds, and the words of
the remaining candidates are compared byte for byte.

The corpus is never shuffled. The benchmark is broadcast in size-limited parts, and each part costs
two scans: one counts its shingles across all documents, the other probes the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from mailtide.llm import arrays
from mailtide.llm.corpus import chunk_batches, documents, share
from mailtide.llm.words import ALPHANUMERIC, Words
from mailtide.operators.frames import aggregate, spread, union_all
from mailtide.operators.reduction import sum_partitions

PART_BYTES = 4 << 20
_HIT_SCHEMA = "doc_id bigint, variant bigint, n_words bigint, hit_words array<int>, item_ids array<string>"
_CANDIDATE_BATCH_SIZE = 100_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
    shingle_words: int = 2,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Match documents against sliding windows of a benchmark with ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (sorted zero-based positions of the words inside a
    match) and ``item_ids`` (distinct, as sorted strings). Words are runs of digits, letters and
    non-ASCII characters, with A-Z lower-cased. An item shorter than ``window_words`` is one window.
    A window-sized span matches if it contains at least ``min_containment`` of the window's shingles
    at the same positions; 1 requires an exact word match.

    Null and empty texts have no words on either side, and an empty benchmark matches nothing. Items
    with a null id contribute to ``hit_words`` but not ``item_ids``. Duplicate rows count once;
    different texts with the same ``doc_id`` each get a result. Rows with a null ``doc_id`` are
    dropped, other columns are ignored, and an empty corpus returns no rows.
    """
    if min(window_words, shingle_words) < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "widths must be positive, and min_containment above 0 and at most 1"
        )
    corpus_df = spread(documents(docs))
    hits_df = union_all(
        _match_windows(
            corpus_df,
            _BenchmarkWindows(items, window_words, shingle_words),
            min_containment,
        )
        for items in _split_benchmark(benchmark, part_bytes)
    )
    agg_exprs = [
        f"sort_array(array_distinct(flatten(collect_list({name})))) as {name}"
        for name in ("hit_words", "item_ids")
    ]
    return aggregate(hits_df, ["doc_id", "variant", "n_words"], *agg_exprs).drop(
        "variant"
    )


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Split distinct items into parts of at most ``part_bytes``, not counting each part's largest item."""
    items_df = benchmark.selectExpr(
        "string(item_id) as item_id", "string(text) as text"
    )
    items_df = items_df.where("text != ''").distinct()
    size_expr = "octet_length(text) + coalesce(octet_length(item_id), 0)"
    n_parts = 1
    while True:
        part_expr = f"pmod(xxhash64(item_id, text), {n_parts})"
        part_sizes_df = aggregate(
            items_df, [part_expr], f"sum({size_expr}) - max({size_expr}) as load"
        )
        max_part_size = part_sizes_df.agg(F.max("load")).first()[0] or 0
        if max_part_size <= part_bytes:
            return (
                items_df.where(f"{part_expr} = {part_id}").toArrow()
                for part_id in range(n_parts)
            )
        n_parts = -(-n_parts * max_part_size // part_bytes)


class _BenchmarkWindows:
    """Deduplicated benchmark windows, with their words, shingles and source items."""

    def __init__(self, items: pa.Table, window_words: int, shingle_words: int):
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words = Words(items["text"], ALPHANUMERIC, lower=True)
        n_windows = np.maximum(words.counts - window_words + 1, words.counts > 0)
        item_idx = arrays.parent_indices(n_windows)
        starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
        sizes = np.minimum(words.counts, window_words)[item_idx]
        groups = arrays.HashGroups(_hashes_at(words, starts, sizes))
        self.starts = starts[groups.first]
        self.sizes = sizes[groups.first]
        self.items = item_idx[groups.order]
        self.first_item = groups.starts
        self.n_items = groups.sizes

        self.widths = np.minimum(self.sizes, shingle_words)
        self.n_shingles = self.sizes - self.widths + 1
        positions = arrays.concat_ranges(self.starts, self.n_shingles)
        shingles = arrays.HashGroups(
            _hashes_at(words, positions, np.repeat(self.widths, self.n_shingles))
        )
        self.shingles = _ShingleLookup(shingles.hashes, self.widths)
        self.shingle_numbers = shingles.spread(
            np.arange(len(shingles.hashes), dtype=np.int32)
        )


def _hashes_at(words: Words, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    for size in np.unique(sizes).tolist():
        hashes[sizes == size] = arrays.window_hashes(words.hashes, size)[
            starts[sizes == size]
        ]
    return hashes


class _ShingleLookup:
    """Lookup table from shingle hash to shingle id."""

    def __init__(self, hashes: np.ndarray, widths: np.ndarray):
        self.hashes = pd.Index(hashes)
        self._widths = np.unique(widths).tolist()

    def find(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and ids of the matching shingles for each width."""
        for width in self._widths:
            shingle_ids = self.hashes.get_indexer(
                arrays.window_hashes(words.hashes, width)
            )
            positions = np.flatnonzero(shingle_ids >= 0)
            yield positions, shingle_ids[positions]


def _count_corpus_shingles(docs: DataFrame, shingles: _ShingleLookup) -> np.ndarray:
    """Count the occurrences of each shingle across all documents."""
    n_shingles = len(shingles.hashes)
    if not n_shingles:
        return np.zeros(0, np.int64)
    shingles_bc = share(docs.sparkSession, shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(n_shingles, np.int64)
        for chunk in chunk_batches(batches):
            for _, shingle_ids in shingles_bc.value.find(
                Words(chunk["text"], ALPHANUMERIC, lower=True)
            ):
                np.add.at(counts, shingle_ids, 1)
        return counts

    return sum_partitions(
        docs.select("text"), count_shingles, np.zeros(n_shingles, np.int64)
    )


class _PrefixIndex:
    """Inverted index from each prefix shingle to its windows and its position in each."""

    def __init__(
        self, windows: _BenchmarkWindows, counts: np.ndarray, min_containment: float
    ):
        self._windows = windows
        self._needed = (
            np.ceil(windows.n_shingles * min_containment - 1e-9)
            .clip(1)
            .astype(np.int64)
        )
        window_ids = arrays.parent_indices(windows.n_shingles)
        shingle_ids = windows.shingle_numbers
        window_offsets = arrays.sizes_to_offsets(windows.n_shingles)[:-1]
        rarest_first = np.lexsort((shingle_ids, counts[shingle_ids], window_ids))
        prefix = rarest_first[
            arrays.concat_ranges(window_offsets, windows.n_shingles - self._needed + 1)
        ]
        postings = arrays.HashGroups(
            windows.shingles.hashes.to_numpy()[shingle_ids[prefix]]
        )
        self._shingles = _ShingleLookup(postings.hashes, windows.widths)
        self._first_posting = postings.starts
        self._n_postings = postings.sizes
        self._window = window_ids[prefix[postings.order]]
        self._place = prefix[postings.order] - window_offsets[self._window]

    def hits(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Return ``n_words``, ``hit_words`` and ``item_ids`` for each text."""
        windows = self._windows
        words = Words(texts, ALPHANUMERIC, lower=True)
        hit_mask = np.zeros(len(words), bool)
        text_item_pairs = np.zeros(0, np.int64)
        for starts, window_ids in self._matches(words):
            hit_mask |= arrays.interval_mask(
                starts, starts + windows.sizes[window_ids], len(words)
            )
            text_idx, window_ids = np.divmod(
                np.unique(words.text_numbers[starts] << 32 | window_ids), 1 << 32
            )
            n_items = windows.n_items[window_ids]
            item_idx = windows.items[
                arrays.concat_ranges(windows.first_item[window_ids], n_items)
            ]
            text_item_pairs = np.union1d(
                text_item_pairs, np.repeat(text_idx, n_items) << 32 | item_idx
            )
        item_ids = windows.item_ids.take(text_item_pairs & 0xFFFFFFFF)
        text_idx = (
            text_item_pairs[item_ids.is_valid().to_numpy(zero_copy_only=False)] >> 32
        )
        positions = np.flatnonzero(hit_mask)
        relative_positions = (
            positions - words.offsets[words.text_numbers[positions]]
        ).astype(np.int32)
        return {
            "n_words": words.counts,
            "hit_words": arrays.to_list_array(
                relative_positions, np.searchsorted(positions, words.offsets)
            ),
            "item_ids": arrays.to_list_array(
                item_ids.drop_null(),
                np.searchsorted(text_idx, np.arange(len(texts) + 1)),
            ),
        }

    def _matches(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and window ids of verified matches in bounded batches."""
        for positions, shingle_ids in self._shingles.find(words):
            for batch_slice in arrays.slice_by_weight(
                self._n_postings[shingle_ids], _CANDIDATE_BATCH_SIZE
            ):
                n_postings = self._n_postings[shingle_ids[batch_slice]]
                posting_idx = arrays.concat_ranges(
                    self._first_posting[shingle_ids[batch_slice]], n_postings
                )
                word_idx = np.repeat(positions[batch_slice], n_postings)
                window_ids = self._window[posting_idx]
                starts = word_idx - self._place[posting_idx]
                text_idx = words.text_numbers[word_idx]
                max_starts = words.counts[text_idx] - self._windows.sizes[window_ids]
                relative_starts = starts - words.offsets[text_idx]
                in_bounds = (
                    (max_starts >= 0)
                    & (relative_starts >= 0)
                    & (relative_starts <= max_starts)
                )
                starts = starts[in_bounds]
                window_ids = window_ids[in_bounds]
                is_match = (
                    self._overlap(words, starts, window_ids) >= self._needed[window_ids]
                )
                yield starts[is_match], window_ids[is_match]

    def _overlap(
        self, words: Words, starts: np.ndarray, window_ids: np.ndarray
    ) -> np.ndarray:
        """Count the shingles of each window that match by position when aligned at ``starts``."""
        windows = self._windows
        sizes = windows.sizes[window_ids]
        n_shingles = windows.n_shingles[window_ids]
        benchmark_words = windows.words.take(
            arrays.concat_ranges(windows.starts[window_ids], sizes)
        )
        is_mismatch = pc.not_equal(
            words.take(arrays.concat_ranges(starts, sizes)), benchmark_words
        )
        cum_mismatches = arrays.sizes_to_offsets(
            is_mismatch.to_numpy(zero_copy_only=False)
        )
        offsets = arrays.concat_ranges(arrays.sizes_to_offsets(sizes)[:-1], n_shingles)
        is_match = (
            cum_mismatches[offsets]
            == cum_mismatches[
                offsets + np.repeat(windows.widths[window_ids], n_shingles)
            ]
        )
        return np.diff(
            arrays.sizes_to_offsets(is_match)[arrays.sizes_to_offsets(n_shingles)]
        )


def _match_windows(
    docs: DataFrame, windows: _BenchmarkWindows, min_containment: float
) -> DataFrame:
    index = _PrefixIndex(
        windows, _count_corpus_shingles(docs, windows.shingles), min_containment
    )
    index_bc = share(docs.sparkSession, index)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            keys = {name: chunk[name] for name in ("doc_id", "variant")}
            yield pa.record_batch(keys | index_bc.value.hits(chunk["text"]))

    return docs.withColumn("variant", xxhash64("text")).mapInArrow(probe, _HIT_SCHEMA)
