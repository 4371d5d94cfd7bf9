"""Score quality by comparing compressed sizes under dictionaries trained on good and bad text.

A compressor quickly adapts to its input and then ignores its dictionary, so every text is
compressed in short segments. The per-byte difference between the two sizes is converted to a
probability by Platt scaling (Platt 1999), fitted on texts held out from dictionary training.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from mailtide.llm.corpus import documents, evaluated_once, share, slice_texts
from mailtide.llm.sampling import binary_labels, class_sizes, sigmoid, stratified_sample
from mailtide.operators.frames import spread

SEGMENT_BYTES = 2048
LEVEL = 3
# Hold out every third sampled text for calibration, and train the dictionaries on the rest.
_CALIBRATE_ONE_IN = 3
_SHORT_BYTES = 64
_RIDGE = 0.01
_NEWTON_STEPS = 50


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Compression dictionaries for bad and good text, and the calibration coefficients."""

    dictionaries: tuple[bytes, bytes]
    coefficients: np.ndarray

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the feature matrix, with one row per text.

        The columns are the intercept, the percentage saved by the good dictionary, inverse length
        and scaled compression ratio. The last two set the baseline, since short and repetitive
        texts gain little from any dictionary.
        """
        bad_sizes, good_sizes = (
            np.array(
                [
                    sum(len(compressor.compress(s)) for s in _split_segments(text))
                    for text in texts
                ]
            )
            for compressor in self._compressors
        )
        sizes = np.array([len(text) for text in texts]) + _SHORT_BYTES
        features = (
            100 * (bad_sizes - good_sizes) / sizes,
            _SHORT_BYTES / sizes,
            5 * (bad_sizes + good_sizes) / sizes,
        )
        return np.column_stack([np.ones(len(texts)), *features])

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        return sigmoid((self.evidence(texts) * self.coefficients).sum(axis=1))

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        compressors = []
        for content in self.dictionaries:
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            compressors.append(
                zstandard.ZstdCompressor(LEVEL, dictionary, write_dict_id=False)
            )
        return compressors


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    sample_rows: int = 1500,
    sample_bytes: int = 6 << 20,
    dictionary_bytes: int = 64 << 10,
) -> QualityModel:
    """Fit a quality model on the documents labelled 1 (good) or 0 (bad) in ``labels``.

    Each class is sampled to at most ``sample_rows`` whole texts and ``sample_bytes``, and is
    reweighted to its proportion of all labels. Null ids, null labels and other columns are ignored.
    If either class has fewer than two texts, every score is the smoothed prior of the good class.
    """
    valid_labels = binary_labels(labels, label_column)
    class_counts = class_sizes(valid_labels)
    sample = sorted(
        stratified_sample(
            docs, valid_labels, class_counts, sample_rows, sample_bytes
        ).collect()
    )
    texts_by_class = [
        [row.text.encode() for row in sample if row.label == label] for label in "01"
    ]
    return fit_on_texts(
        texts_by_class, [class_counts.get(label, 0) for label in "01"], dictionary_bytes
    )


def fit_on_texts(
    texts_by_class: Sequence[Sequence[bytes]],
    class_counts: Sequence[int],
    dictionary_bytes: int,
) -> QualityModel:
    """Fit a model on samples of bad and good texts, given the class counts before sampling."""
    train_sets = (
        [text for i, text in enumerate(texts) if i % _CALIBRATE_ONE_IN]
        for texts in texts_by_class
    )
    prior = np.array([np.log((class_counts[1] + 1) / (class_counts[0] + 1)), 0, 0, 0])
    model = QualityModel(
        tuple(_train_dictionary(texts, dictionary_bytes) for texts in train_sets), prior
    )
    if min(map(len, texts_by_class)) < 2:
        return model
    bad_holdout, good_holdout = (texts[::_CALIBRATE_ONE_IN] for texts in texts_by_class)
    counts = np.array([len(bad_holdout), len(good_holdout)])
    targets = np.repeat(
        [1 / (len(bad_holdout) + 2), 1 - 1 / (len(good_holdout) + 2)], counts
    )
    weights = np.repeat(
        np.array(class_counts) / sum(class_counts) * counts.sum() / counts, counts
    )
    return replace(
        model,
        coefficients=_calibrate(
            model.evidence([*bad_holdout, *good_holdout]), targets, weights
        ),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the whole text is good.

    Scoring needs no shuffle. Null texts are scored as empty, and identical texts score the same.
    Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = share(
        docs.sparkSession, QualityModel(model.dictionaries, model.coefficients)
    )

    @evaluated_once
    @arrow_udf("double")
    def compression_score(texts: pa.Array) -> pa.Array:
        batches = (
            texts[batch_slice].cast(pa.binary()).to_pylist()
            for batch_slice in slice_texts(texts)
        )
        return pa.array(
            np.concatenate([[], *map(broadcast_model.value.scores, batches)])
        )

    return spread(documents(docs)).select(
        "doc_id", compression_score("text").alias("score")
    )


def _split_segments(text: bytes) -> Iterator[bytes]:
    """Split the text into near-equal segments of at most ``SEGMENT_BYTES``."""
    n_segments = -(-len(text) // SEGMENT_BYTES)
    return (
        text[i * len(text) // n_segments : (i + 1) * len(text) // n_segments]
        for i in range(n_segments)
    )


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw texts if there are too few."""
    segments = [segment for text in texts for segment in _split_segments(text)]
    try:
        return zstandard.train_dictionary(
            size, segments, k=200, d=6, level=LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(segments)[:size].rjust(8)


def _calibrate(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression by Newton's method, using half steps for stability."""
    coefficients = np.zeros(features.shape[1])
    ridge = _RIDGE * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (scores - targets)) + ridge @ coefficients
        hessian = (features.T * (weights * scores * (1 - scores))) @ features + ridge
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    return coefficients
