"""Multinomial naive Bayes. The model state is additive, so training is a single aggregation."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.types import ArrayType

from mailtide.functions.labels import CLASS_INDEX, CLASSES, class_index
from mailtide.functions.vectors import VectorBatch, unpack_vector
from mailtide.models.base import Model, Scorer, argmax_with_tolerance
from mailtide.operators.frames import aggregate
from mailtide.operators.reduction import sum_partitions

# Sentinel bucket in which every row has weight 1, so that rows without terms are counted too.
ROW_BUCKET = -1
# Above the floating-point error left by subtracting all rows from a sum, but below any real weight.
_ROUNDING_TOLERANCE = 1e-10


def explode_features(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each vector into ``bucket`` and ``weight`` rows, plus one row for ``ROW_BUCKET``."""
    if _is_packed(df):
        df = df.withColumn("features", unpack_vector(col("features")))
    buckets_expr = (
        f"posexplode(concat(features.indices, array({ROW_BUCKET}))) as (entry, bucket)"
    )
    exploded = df.selectExpr(*keep_cols, "features.values as weights", buckets_expr)
    return exploded.selectExpr(
        *keep_cols, "bucket", "ifnull(get(weights, entry), 1) as weight"
    )


def _is_packed(df: DataFrame) -> bool:
    return not isinstance(df.schema["features"].dataType["indices"].dataType, ArrayType)


def feature_sums(df: DataFrame, *by: str) -> DataFrame:
    """Sum weights into ``total`` per group and ``bucket``; ``ROW_BUCKET`` holds the row count."""
    return aggregate(explode_features(df, *by), [*by, "bucket"], "sum(weight) as total")


def class_sums(examples: DataFrame, *by: str) -> DataFrame:
    """Compute :func:`feature_sums` per ``class_index`` (0 for ham, 1 for spam)."""
    indexed = examples.selectExpr(*by, "features", f"{CLASS_INDEX} as class_index")
    return feature_sums(indexed, *by, "class_index")


@dataclass(frozen=True, eq=False)
class NaiveBayes(Model):
    """Naive Bayes over per-class row counts and feature sums. The score is the log odds of spam."""

    kind = "nb"

    class_rows: np.ndarray
    feature_sums: np.ndarray
    smoothing: float = 1.0
    learn_prior: bool = True

    @classmethod
    def untrained(cls, n_features: int) -> NaiveBayes:
        return cls(
            0, np.zeros(len(CLASSES), np.int64), np.zeros((len(CLASSES), n_features))
        )

    def partial_fit(self, df: DataFrame, n_rows: int | None = None) -> NaiveBayes:
        """Update the model, aggregating packed vectors in Python workers and plain ones in SQL."""
        if _is_packed(df):
            return self.add_rows(df)
        return self.add_sums(class_sums(df).toArrow())

    def add_rows(self, df: DataFrame) -> NaiveBayes:
        """Add rows in one pass without a shuffle; rows with a ``sign`` of -1 are subtracted."""
        n_classes, n_features = self.feature_sums.shape

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            totals = np.zeros((n_classes, n_features + 1))
            for batch in batches:
                vectors = VectorBatch.from_arrow(batch["features"])
                classes, signs = (column.to_numpy() for column in batch.columns[1:])
                signed = vectors.with_values(vectors.values * vectors.per_entry(signs))
                totals[:, :ROW_BUCKET] += signed.group_sums(
                    classes, n_classes, n_features
                )
                totals[:, ROW_BUCKET] += np.bincount(classes, signs, n_classes)
            return totals

        sign = col("sign") if "sign" in df.columns else lit(1)
        input_df = df.select(
            "features", class_index(self.outputs).alias("class_index"), sign
        )
        delta = sum_partitions(
            input_df, aggregate_partition, np.zeros((n_classes, n_features + 1))
        )
        model = self.add(delta[:, ROW_BUCKET].astype(np.int64), delta[:, :ROW_BUCKET])
        nonzero = (model.feature_sums > _ROUNDING_TOLERANCE) & (
            model.class_rows[:, np.newaxis] > 0
        )
        return replace(model, feature_sums=np.where(nonzero, model.feature_sums, 0))

    def can_join(self, n_rows: int) -> bool:
        return True

    def add_sums(self, sums: pa.Table) -> NaiveBayes:
        """Return a copy of the model updated with the output of :func:`class_sums`."""
        delta = np.zeros((len(CLASSES), self.feature_sums.shape[1] + 1))
        delta[sums["class_index"].to_numpy(), sums["bucket"].to_numpy()] = sums[
            "total"
        ].to_numpy()
        return self.add(delta[:, ROW_BUCKET].astype(np.int64), delta[:, :ROW_BUCKET])

    def add(self, class_rows: np.ndarray, feature_sums: np.ndarray) -> NaiveBayes:
        return replace(
            self,
            rows_seen=self.rows_seen + int(class_rows.sum()),
            class_rows=self.class_rows + class_rows,
            feature_sums=self.feature_sums + feature_sums,
        )

    def as_if_hashed_to(self, n_buckets: int) -> NaiveBayes:
        """Return a model of the same width that predicts as if trained on ``n_buckets`` buckets.

        ``n_buckets`` must divide the width. Buckets equal modulo ``n_buckets`` share their sums.
        """
        blocks = self.feature_sums.reshape(len(CLASSES), -1, n_buckets)
        return replace(self, feature_sums=np.tile(blocks.sum(axis=1), blocks.shape[1]))

    def log_priors(self) -> np.ndarray:
        """Return log priors. Once trained, an empty class gets -inf and is never predicted."""
        if not self.class_rows.any():
            return np.full(len(CLASSES), -np.log(len(CLASSES)))
        weights = self.class_rows if self.learn_prior else self.class_rows > 0
        with np.errstate(divide="ignore"):
            return np.log(weights / weights.sum())

    def log_probabilities(self) -> np.ndarray:
        smoothed = self.feature_sums + self.smoothing
        return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))

    def scorer(self) -> Scorer:
        log_priors = self.log_priors()
        log_probabilities = self.log_probabilities()
        reduce_scores = self._score

        def score_batch(vectors: VectorBatch) -> tuple[np.ndarray, np.ndarray]:
            scores = vectors.dot(log_probabilities) + log_priors
            return argmax_with_tolerance(scores), reduce_scores(scores)

        return score_batch

    @staticmethod
    def _score(log_likelihoods: np.ndarray) -> np.ndarray:
        return log_likelihoods[:, 1] - log_likelihoods[:, 0]

    def class_scores(self, features: Column) -> Column:
        """Return a struct of ``score_0``/``score_1`` (joint log likelihoods) and ``prediction``."""
        log_priors = self.log_priors()
        log_probabilities = self.log_probabilities()

        @arrow_udf("score_0 double, score_1 double, prediction string")
        def score_classes(vectors: pa.Array) -> pa.Array:
            scores = VectorBatch.from_arrow(vectors).dot(log_probabilities) + log_priors
            fields = [*scores.T, pa.array(CLASSES).take(argmax_with_tolerance(scores))]
            return pa.StructArray.from_arrays(
                fields, ["score_0", "score_1", "prediction"]
            )

        return score_classes(features)

    def cells(self) -> pa.Table:
        """Return ``class_rows``, ``feature_sum`` and ``log_prob`` for each label and bucket."""
        n_features = self.feature_sums.shape[1]
        return pa.table(
            {
                "label": np.repeat(CLASSES, n_features),
                "bucket": np.tile(np.arange(n_features, dtype=np.int32), len(CLASSES)),
                "class_rows": np.repeat(self.class_rows, n_features),
                "feature_sum": self.feature_sums.ravel(),
                "log_prob": self.log_probabilities().ravel(),
            }
        )

    def to_fields(self) -> dict[str, Any]:
        options = {"smoothing": self.smoothing, "learn_prior": self.learn_prior}
        return {
            "counts": self.class_rows,
            "weights": self.feature_sums,
            "options": options,
        }

    @classmethod
    def from_fields(cls, fields: Mapping[str, Any]) -> NaiveBayes:
        return cls(
            fields["rows_seen"],
            fields["counts"],
            fields["weights"],
            **fields["options"],
        )
