"""Hashed term-frequency features used as input to all models."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from mailtide.functions.buffers import in_pieces
from mailtide.functions.occurrences import hash_to_buckets, find_terms, offsets
from mailtide.functions.text import StopWords
from mailtide.functions.vectors import VECTOR_TYPE, VectorBatch

N_BUCKETS = 4096
TERM_COUNTS_TYPE = "array<struct<term: string, bucket: int, occurrences: int, share: double, first_position: int>>"


@dataclass(frozen=True)
class FeatureSettings:
    """Feature extraction settings. Saved with each model to prevent training/serving skew."""

    stop_words: StopWords = StopWords()
    n_buckets: int = N_BUCKETS
    normalise: bool = True

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> FeatureSettings:
        fields = json.loads(text)
        stop_lists = {
            name: tuple(words) for name, words in fields.pop("stop_words").items()
        }
        return cls(StopWords(**stop_lists), **fields)


def hashed_features(text: Column, settings: FeatureSettings) -> Column:
    """Build a sparse vector of term counts, sorted by hash bucket and optionally L1-normalised.

    Counts are summed on hash collisions. Null text or text with no terms yields the zero vector.
    """

    @arrow_udf(VECTOR_TYPE)
    @in_pieces
    def hash_terms(texts: pa.Array) -> pa.Array:
        row_ids, term_ids, vocabulary = find_terms(texts, settings.stop_words)
        n_buckets = settings.n_buckets
        buckets = hash_to_buckets(vocabulary, n_buckets)[term_ids]
        flat_indices, counts = np.unique(
            row_ids * n_buckets + buckets, return_counts=True
        )
        entry_rows, entry_buckets = np.divmod(flat_indices, n_buckets)
        values = (
            counts / np.bincount(row_ids)[entry_rows] if settings.normalise else counts
        )
        return VectorBatch(
            offsets(entry_rows, len(texts)), entry_buckets, values
        ).to_arrow()

    return hash_terms(text)


def term_counts(text: Column, settings: FeatureSettings) -> Column:
    """Return each distinct term with its bucket, count, relative frequency and first term index."""

    @arrow_udf(TERM_COUNTS_TYPE)
    @in_pieces
    def count_terms(texts: pa.Array) -> pa.Array:
        row_ids, term_ids, vocabulary = find_terms(texts, settings.stop_words)
        flat_indices = row_ids * len(vocabulary) + term_ids
        _, first_idx, counts = np.unique(
            flat_indices, return_index=True, return_counts=True
        )
        fields = {
            "term": vocabulary.take(term_ids[first_idx]),
            "bucket": hash_to_buckets(vocabulary, settings.n_buckets)[
                term_ids[first_idx]
            ],
            "occurrences": counts.astype(np.int32),
            "share": counts / np.bincount(row_ids)[row_ids[first_idx]],
            "first_position": (
                first_idx - offsets(row_ids, len(texts))[row_ids[first_idx]]
            ).astype(np.int32),
        }
        term_stats = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            offsets(row_ids[first_idx], len(texts)), term_stats
        )

    return count_terms(text)
