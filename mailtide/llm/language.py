"""Identify languages by the nearest centroid of TF-IDF n-gram vectors (Han and Karypis 2000).

Each language has several centroids, fitted by spherical k-means, to cover different styles such as
lists, all-caps text and prose. A text is assigned the language of the centroid with the highest
cosine similarity. Short texts are far from every centroid, so the rejection threshold is learned
per language and length band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from mailtide.llm.corpus import (
    chunk_batches,
    documents,
    evaluated_once,
    share,
    slice_texts,
)
from mailtide.llm.sampling import (
    BucketCounts,
    class_sizes,
    stratified_sample,
    text_cells,
)
from mailtide.llm.words import text_bytes
from mailtide.operators.frames import spread
from mailtide.operators.reduction import sum_partitions

UNDETERMINED = "und"
GRAM_BYTES = (2, 4)
BUCKET_BITS = 15
N_BUCKETS = 1 << BUCKET_BITS

_LETTERS = bytes(
    value if value > 127 or chr(value).isalpha() else 32 for value in range(256)
)
# A text's length band is the base-2 logarithm of its distinct n-gram count.
_N_BANDS = BUCKET_BITS + 1
_MIN_BAND_TEXTS = 20
_CLUSTERING_PASSES = 8
_FEATURE_BYTES = 64 << 10


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language classifier. ``centroids`` has one row per bucket and k columns per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    max_distance: np.ndarray

    def cosines(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cosine similarity to the nearest centroid per language, and its band."""
        cosines = np.empty((len(texts), self.centroids.shape[1]), np.float32)
        bands = np.empty(len(texts), np.int64)
        for row, (buckets, weights) in enumerate(_tfidf_vectors(texts, self.idf)):
            cosines[row] = weights @ self.centroids.take(buckets, axis=0)
            bands[row] = max(len(buckets).bit_length() - 1, 0)
        centroids_per_language = self.centroids.shape[1] // len(self.languages)
        return (
            cosines.reshape(-1, len(self.languages), centroids_per_language)
            .max(axis=2)
            .clip(0, 1),
            bands,
        )

    def verdict(self, spark: SparkSession, text: Column) -> Column:
        """Predict the language as a struct of ``lang_pred``, ``score`` and ``rejected``.

        ``score`` is the cosine similarity, and ``rejected`` marks texts too far from every centroid.
        Null texts and texts without letters are labelled ``und``, score 0 and are rejected. A model
        with no languages labels all other texts ``und`` too, but does not reject them.
        """
        model_bc = share(spark, self)

        @evaluated_once
        @arrow_udf("lang_pred string, score double, rejected boolean")
        def nearest_centroid(texts: pa.Array) -> pa.Array:
            return model_bc.value._decide(texts)

        return nearest_centroid(make_valid_utf8(text.cast("string")))

    def _decide(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        no_letters = ~has_letter.to_numpy(zero_copy_only=False)
        best_idx = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        is_outlier = False
        if self.languages:
            cosines, bands = self.cosines(texts)
            best_idx = cosines.argmax(axis=1)
            scores = cosines.max(axis=1).astype(np.float64)
            is_outlier = 1 - scores > self.max_distance[best_idx, bands]
        labels = np.array([*self.languages, UNDETERMINED], object)[
            np.where(no_letters, -1, best_idx)
        ]
        columns = [
            pa.array(labels, pa.string()),
            scores * ~no_letters,
            no_letters | is_outlier,
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_rows: int = 1000,
    sample_bytes: int = 2 << 20,
    min_mean_ratio: float = 0.5,
    min_deviations: float = 4.0,
) -> LanguageModel:
    """Fit a language classifier on ``text``, using the ``lang`` column as the label.

    Document frequencies and rejection thresholds are computed from all labelled rows. Each language's
    centroids are fitted on at most ``sample_rows`` texts and ``sample_bytes``. A text is rejected if
    its cosine similarity is both below ``min_mean_ratio`` times the mean for its language and band,
    and more than ``min_deviations`` standard deviations below that mean.

    Rows with a null id or language, or without text, are skipped; if none remain, the model has no
    languages. Duplicate rows are each counted in the statistics. Other columns are ignored.
    """
    spark = docs.sparkSession
    labelled_df = documents(docs, col("lang").cast("string").alias("label")).dropna()
    sizes = class_sizes(labelled_df)
    texts_df = spread(labelled_df.filter("text != ''").drop("doc_id"))
    frequencies = sum_partitions(
        texts_df, _document_frequencies, np.zeros(N_BUCKETS + 1, np.int64)
    )
    idf = (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )
    idf[0] = 0

    def fit_centroids(sample):
        vectors = list(_tfidf_vectors(sample.sort_by("lot")["text"], idf))
        centroids = _spherical_kmeans(vectors, centroids_per_language)
        return pa.table(
            {"label": sample["label"][:1], "centroids": [centroids.tobytes()]}
        )

    sample_df = stratified_sample(
        docs, labelled_df.drop("text"), sizes, sample_rows, sample_bytes
    )
    by_language = sample_df.filter(col("text").rlike(r"\p{L}")).groupBy("label")
    centroids_df = by_language.applyInArrow(
        fit_centroids, "label string, centroids binary"
    )
    centroids_by_lang = dict(sorted(centroids_df.collect()))
    centroids = np.frombuffer(b"".join(centroids_by_lang.values()), np.float32).reshape(
        -1, N_BUCKETS
    )
    model = LanguageModel(
        tuple(centroids_by_lang),
        idf,
        centroids.T.copy(),
        np.ones((len(centroids_by_lang), _N_BANDS)),
    )
    if not centroids_by_lang:
        return model
    n, total, sum_squares = _cosine_moments(texts_df, model)
    mean = total / np.maximum(n, 1)
    stddev = np.sqrt(np.maximum(sum_squares / np.maximum(n, 1) - mean**2, 0))
    min_similarity = np.minimum(
        min_mean_ratio * mean, mean - min_deviations * stddev
    ).clip(0)
    # Similarity rises with length, so a sparse band can safely use a shorter band's threshold.
    fallback_bands = np.maximum.accumulate(
        np.arange(_N_BANDS) * (n >= _MIN_BAND_TEXTS), axis=1
    )
    return replace(
        model,
        max_distance=1 - np.take_along_axis(min_similarity, fallback_bands, axis=1),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :meth:`LanguageModel.verdict`, without a shuffle.

    Ties go to the language that sorts first, and duplicate rows each get the same result. Rows with
    a null id are dropped, other columns are ignored, and an empty input returns no rows.
    """
    prediction = model.verdict(docs.sparkSession, col("text")).alias("verdict")
    return (
        spread(documents(docs))
        .select("doc_id", prediction)
        .select("doc_id", "verdict.*")
    )


def _count_ngrams(texts: pa.Array) -> Iterator[BucketCounts]:
    """Count hashed byte n-grams of lower-cased text, collapsing runs of non-letters to one space.

    N-grams that would run past the end of their text map to bucket 0, which has zero weight.
    """
    for batch_slice in slice_texts(texts, _FEATURE_BYTES):
        lowered = pc.utf8_lower(texts[batch_slice].cast(pa.string()).fill_null(""))
        content, offsets = text_bytes(pc.binary_join_element_wise("", lowered, "", " "))
        letters = np.frombuffer(content.translate(_LETTERS), np.uint8)
        keep_mask = np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))
        keep_mask[offsets[:-1]] = True
        offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        four_grams = np.ndarray(
            offsets[-1], "<u4", letters[keep_mask].tobytes() + bytes(4), strides=(1,)
        )
        cells = np.empty((len(GRAM_BYTES), len(four_grams)), np.uint32)
        for buckets, size in zip(cells, GRAM_BYTES):
            np.bitwise_and(four_grams, 256**size - 1, out=buckets)
            for bytes_from_end in range(1, size):
                buckets[np.maximum(offsets[1:] - bytes_from_end, offsets[:-1])] = 0
        cells *= np.uint32(0x9E3779B1)
        cells >>= 32 - BUCKET_BITS
        cells = cells | text_cells(np.diff(offsets), BUCKET_BITS)
        yield BucketCounts.of(cells.ravel(), len(offsets) - 1, BUCKET_BITS)


def _tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's buckets and L2-normalized TF-IDF weights, using sublinear term frequency."""
    for offsets, buckets, counts in _count_ngrams(texts):
        weights = (1 + np.log(counts.astype(np.float32))) * idf[buckets]
        norms = np.sqrt(np.add.reduceat(weights * weights, offsets[:-1]))
        weights /= np.repeat(np.maximum(norms, 1e-9), np.diff(offsets))
        for start, stop in pairwise(offsets.tolist()):
            yield buckets[start:stop], weights[start:stop]


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return the document frequency of each bucket, followed by the total document count."""
    frequencies = np.zeros(N_BUCKETS + 1, np.int64)
    for batch in batches:
        frequencies[-1] += batch.num_rows
        for counts in _count_ngrams(batch["text"]):
            np.add.at(frequencies, counts.buckets, 1)
    return frequencies


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> np.ndarray:
    """Fit ``k`` unit-norm centroids, initialized from equal-sized groups of similar-length texts."""
    sizes = np.array([len(buckets) for buckets, _ in vectors])
    buckets, weights = map(np.concatenate, zip(*vectors))
    assignments = np.argsort(np.argsort(sizes, kind="stable")) * k // len(sizes)
    for _ in range(_CLUSTERING_PASSES):
        cells = buckets * k + np.repeat(assignments, sizes)
        sums = (
            np.bincount(cells, weights, k * N_BUCKETS).reshape(-1, k).astype(np.float32)
        )
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=0), 1e-9)
        assignments = np.argmax(
            [values @ centroids.take(indices, axis=0) for indices, values in vectors],
            axis=1,
        )
    return centroids.T


def _cosine_moments(texts_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return the count, sum and sum of squares of true-label similarities, by language and band."""
    model_bc = share(texts_df.sparkSession, model)
    shape = (3, *model.max_distance.shape)

    def accumulate_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        moments = np.zeros(shape)
        languages = pa.array(model_bc.value.languages)
        for chunk in chunk_batches(batches):
            chunk = chunk.filter(pc.is_in(chunk["label"], languages))
            label_idx = pc.index_in(chunk["label"], languages).to_numpy()
            cosines, bands = model_bc.value.cosines(chunk["text"])
            for power, moment in enumerate(moments):
                np.add.at(
                    moment,
                    (label_idx, bands),
                    cosines[np.arange(len(label_idx)), label_idx] ** power,
                )
        return moments

    return sum_partitions(texts_df, accumulate_moments, np.zeros(shape))
