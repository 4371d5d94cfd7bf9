"""Score toxicity with logistic regression, trained with FTRL-Proximal (McMahan et al. 2013).

Features are hashed unigrams, stems, bigrams and skip-grams. Learning rates are per coordinate, and
L1 regularization keeps a weight at exactly zero until its accumulated gradient exceeds the penalty.
Only a few hundred of the four million weights end up non-zero and need to be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from mailtide.llm.arrays import shift_left, combine_hashes, mix64, parent_indices
from mailtide.llm.corpus import documents, evaluated_once, share, slice_texts
from mailtide.llm.sampling import (
    BucketCounts,
    binary_labels,
    class_sizes,
    sigmoid,
    stratified_sample,
    text_cells,
)
from mailtide.llm.words import ALPHANUMERIC, Words
from mailtide.operators.frames import spread

BUCKET_BITS = 22
# Distance between the two words of a pair: 1 for bigrams, 2 for skip-grams.
PAIR_DISTANCES = (1, 2)
# Prefix length used for stemming: inflections and compounds of an insult share a prefix.
STEM_BYTES = 6
_FEATURE_BYTES = 128 << 10
_LOG_COUNT_RATIO_SMOOTHING = 10


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    passes: int = 3


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sparse logistic regression model storing the non-zero ``weights`` and their ``buckets``."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = [np.zeros(0)]
        for counts, values in _extract_features(texts, self._is_used):
            products = (
                values * self.weights[np.searchsorted(self.buckets, counts.buckets)]
            )
            sizes = np.diff(counts.offsets)
            margins.append(np.bincount(parent_indices(sizes), products, len(sizes)))
        return sigmoid(np.concatenate(margins) + self.intercept)

    @cached_property
    def _is_used(self) -> np.ndarray:
        is_used = np.zeros(1 << BUCKET_BITS, bool)
        is_used[self.buckets] = True
        return is_used


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    sample_rows: int = 3000,
    sample_bytes: int = 6 << 20,
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Train a model on the documents labeled 1 (toxic) or 0 (non-toxic) in ``labels``.

    Each class is downsampled to at most ``sample_rows`` untruncated texts and ``sample_bytes``,
    then reweighted to match the full label distribution. Null ids, null labels and extra columns
    are ignored. If either class has no texts, the model always predicts the smoothed toxic prior.
    """
    labels_df = binary_labels(labels, label_column)
    class_counts = class_sizes(labels_df)
    sample = stratified_sample(
        docs, labels_df, class_counts, sample_rows, sample_bytes
    ).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in ("lot", "label", "text")])
    targets = sample["label"].cast(pa.int64()).to_numpy()
    return fit_on_texts(
        sample["text"],
        targets,
        [class_counts.get(label, 0) for label in "01"],
        settings,
    )


def fit_on_texts(
    texts: pa.Array,
    labels: np.ndarray,
    class_counts: Sequence[int],
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Train on a shuffled sample, given the non-toxic and toxic class counts before sampling."""
    intercept = np.log((class_counts[1] + 1) / (class_counts[0] + 2))
    sample_counts = np.bincount(labels, minlength=2)
    if not sample_counts.all():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), intercept)
    rows = [
        (counts.buckets[start:stop].astype(np.int32), values[start:stop])
        for counts, values in _extract_features(texts)
        for start, stop in pairwise(counts.offsets.tolist())
    ]
    scale = _log_count_ratio_scale(rows, labels)
    rows = [
        (buckets[scale[buckets] > 0], (values * scale[buckets])[scale[buckets] > 0])
        for buckets, values in rows
    ]
    class_weights = (np.array(class_counts) / sample_counts) / (
        class_counts[1] / sample_counts[1]
    )
    weights, intercept = train_ftrl(rows, labels, class_weights, intercept, settings)
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        nonzero, (weights[nonzero] * scale[nonzero]).astype(np.float64), intercept
    )


def train_ftrl(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    class_weights: np.ndarray,
    intercept: float,
    settings: FtrlSettings,
) -> tuple[np.ndarray, float]:
    """Run online FTRL on sparse ``(buckets, values)`` rows and return the weights and intercept."""
    linear_acc, squared_grad_acc = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    squared_errors = 0.0

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-settings.l1, settings.l1)
        return -soft_thresholded / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    for _ in range(settings.passes):
        for (buckets, values), label in zip(rows, labels.tolist()):
            z, n = linear_acc.take(buckets), squared_grad_acc.take(buckets)
            sqrt_n = np.sqrt(n)
            weights = compute_weights(z, sqrt_n)
            error = float(
                class_weights[label] * (sigmoid(weights @ values + intercept) - label)
            )
            gradient = error * values
            n += gradient * gradient
            sigma = (np.sqrt(n) - sqrt_n) / settings.alpha
            linear_acc.put(buckets, z + gradient - sigma * weights)
            squared_grad_acc.put(buckets, n)
            squared_errors += error**2
            intercept -= settings.alpha * error / (settings.beta + squared_errors**0.5)
    return compute_weights(linear_acc, np.sqrt(squared_grad_acc)), float(intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the full text's toxicity probability) without a shuffle.

    Null and empty texts are scored by the intercept alone, and identical texts get the same score.
    Rows with a null id are dropped, extra columns are ignored, and empty input returns no rows.
    """
    broadcast_model = share(docs.sparkSession, model)

    @evaluated_once
    @arrow_udf("double")
    def toxicity_score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    score = toxicity_score(make_valid_utf8("text")).alias("score")
    return spread(documents(docs)).select("doc_id", score)


def _extract_features(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> Iterator[tuple[BucketCounts, np.ndarray]]:
    """Yield bucket counts and feature values per chunk of texts, filtered by any ``bucket_mask``.

    Values are log-scaled counts normalized by the square root of the text length, so that a few
    insults still register in a long text while incidental matches do not accumulate.
    """
    for chunk in slice_texts(texts, _FEATURE_BYTES):
        words = Words(pc.utf8_lower(texts[chunk]), ALPHANUMERIC)
        base_keys = text_cells(words.counts, BUCKET_BITS)
        remaining = words.remaining()
        keys = []
        for distance, hashes in _hash_ngrams(words):
            buckets = (hashes >> (64 - BUCKET_BITS)).view(np.int64)
            mask = (remaining > distance) & (
                bucket_mask is None or bucket_mask[buckets]
            )
            keys.append(base_keys[mask] | buckets[mask].astype(base_keys.dtype))
        counts = BucketCounts.of(np.concatenate(keys), len(words.counts), BUCKET_BITS)
        length_norm = np.repeat(
            (1 + words.counts / 100) ** -0.5, np.diff(counts.offsets)
        )
        yield counts, ((1 + np.log(counts.counts)) * length_norm).astype(np.float32)


def _hash_ngrams(words: Words) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each feature type's lookahead in words and its hash at every word position."""
    yield 0, words.hashes
    yield 0, mix64(words.stem_hashes(STEM_BYTES))
    for distance in PAIR_DISTANCES:
        yield distance, combine_hashes(
            words.hashes + np.uint64(distance), shift_left(words.hashes, distance)
        )


def _log_count_ratio_scale(
    rows: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> np.ndarray:
    """Return each bucket's absolute log-count ratio as a feature scale (Wang and Manning 2012).

    Without scaling, hundreds of common words would outweigh the few that make a text toxic. Buckets
    that occur in fewer than two texts get a scale of 0.
    """
    doc_freq = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for (buckets, _), label in zip(rows, labels.tolist()):
        doc_freq[label, buckets] += 1
    frequent_buckets = np.flatnonzero(doc_freq.sum(axis=0) > 1)
    class_fractions = (doc_freq.sum(axis=1, keepdims=True) + 1) / (doc_freq.sum() + 2)
    non_toxic_freq, toxic_freq = (
        doc_freq[:, frequent_buckets] / class_fractions + _LOG_COUNT_RATIO_SMOOTHING
    )
    scale = np.zeros(1 << BUCKET_BITS, np.float32)
    scale[frequent_buckets] = np.abs(np.log(toxic_freq / non_toxic_freq))
    return scale
