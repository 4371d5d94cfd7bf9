"""Incremental multiclass classifiers whose classes are inferred from the data."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, posexplode_outer

from mailtide.functions.literals import array_literal
from mailtide.functions.vectors import VectorBatch
from mailtide.models import linear_svm
from mailtide.models.base import Model, Scorer
from mailtide.models.naive_bayes import NaiveBayes
from mailtide.models.network import HIDDEN_UNITS, Network, softmax
from mailtide.models.sharding import run_averaged_pass

# These models hold one weight vector per class and are broadcast.
# For more classes than this, use multiclass_bayes.
MAX_CLASSES = 4096


def distinct_labels(df: DataFrame) -> list[str]:
    """Return the distinct labels, sorted by code point."""
    labels = [
        row.label
        for row in df.select("label").distinct().limit(MAX_CLASSES + 1).collect()
    ]
    if len(labels) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES:,} classes")
    return sorted(labels)


@dataclass(frozen=True, eq=False)
class OpenBayes(NaiveBayes):
    """Naive Bayes that adds a class whenever it encounters a new label.

    The score is the joint log likelihood of the predicted class.
    """

    kind = "open_nb"
    needs_labels = False

    classes: Sequence[str] = ()

    @classmethod
    def untrained(cls, n_features: int) -> OpenBayes:
        return cls(0, np.zeros(0, np.int64), np.zeros((0, n_features)))

    @property
    def outputs(self) -> Sequence[str]:
        return self.classes

    def partial_fit(self, df: DataFrame, n_rows: int | None = None) -> OpenBayes:
        classes = sorted({*self.classes, *distinct_labels(df)})
        existing_indices = [classes.index(label) for label in self.classes]
        counts = np.zeros(len(classes), np.int64)
        sums = np.zeros((len(classes), self.feature_sums.shape[1]))
        counts[existing_indices], sums[existing_indices] = (
            self.class_rows,
            self.feature_sums,
        )
        return replace(
            self, class_rows=counts, feature_sums=sums, classes=classes
        ).add_rows(df)

    @staticmethod
    def _score(log_likelihoods: np.ndarray) -> np.ndarray:
        return log_likelihoods.max(axis=1)

    def to_fields(self) -> dict[str, Any]:
        fields = super().to_fields()
        return fields | {"options": fields["options"] | {"classes": self.classes}}


@dataclass(frozen=True, eq=False)
class OneVsRestSvm(Model):
    """One-vs-rest linear SVM. Each parameter column holds a class's weights, then its intercept."""

    kind = "multi_svm"

    classes: Sequence[str]
    parameters: np.ndarray
    penalty: float = linear_svm.L2_PENALTY
    rows_per_shard: int = linear_svm.ROWS_PER_SHARD

    @classmethod
    def untrained(cls, n_features: int, classes: Sequence[str] = ()) -> OneVsRestSvm:
        return cls(0, classes, np.zeros((n_features + 1, len(classes))))

    @property
    def outputs(self) -> Sequence[str]:
        return self.classes

    def partial_fit(self, df: DataFrame, n_rows: int) -> OneVsRestSvm:
        start = self.parameters
        n_seen = self.rows_seen
        class_ids = np.arange(len(self.classes))
        train = partial(
            linear_svm.descend, positives=class_ids, seen=n_seen, penalty=self.penalty
        )
        state = run_averaged_pass(
            df, n_rows, self.rows_per_shard, self.classes, start, train
        )
        return replace(self, rows_seen=n_seen + n_rows, parameters=state)

    def class_scorer(self) -> Callable[[VectorBatch], np.ndarray]:
        """Return a function that computes per-class margins."""
        weights = self.parameters[:-1].T.copy()
        intercepts = self.parameters[-1]
        return lambda vectors: vectors.dot(weights) + intercepts

    def scorer(self) -> Scorer:
        return _make_argmax_scorer(self.class_scorer())

    def to_fields(self) -> dict[str, Any]:
        options = {
            name: getattr(self, name)
            for name in ("classes", "penalty", "rows_per_shard")
        }
        weights = self.parameters[:-1].T
        intercepts = self.parameters[-1]
        return {"weights": weights, "biases": intercepts, "options": options}

    @classmethod
    def from_fields(cls, fields: Mapping[str, Any]) -> OneVsRestSvm:
        parameters = np.vstack([fields["weights"].T, fields["biases"]])
        return cls(fields["rows_seen"], parameters=parameters, **fields["options"])


@dataclass(frozen=True, eq=False)
class SoftmaxNetwork(Network):
    """Neural network with a softmax output layer over two or more classes."""

    kind = "multi_mlp"

    classes: Sequence[str] = ()

    @classmethod
    def untrained(
        cls,
        n_features: int,
        units: int = HIDDEN_UNITS,
        seed: int = 1,
        classes: Sequence[str] = (),
    ) -> SoftmaxNetwork:
        """Initialize random weights, with biases that give empty text uniform probabilities."""
        if len(classes) < 2:
            raise ValueError("a softmax needs at least two classes")
        weights, biases, *_ = Network.untrained(n_features, units, seed).layers
        limit = math.sqrt(6 / (units + len(classes)))
        out_weights = np.random.default_rng(seed + 1).uniform(
            -limit, limit, (len(classes), units)
        )
        parts = weights, biases, out_weights, -out_weights @ np.maximum(biases, 0)
        parameters = np.concatenate(parts, axis=None)
        return cls(0, units, parameters, np.zeros(0, np.float32), classes=classes)

    @property
    def outputs(self) -> Sequence[str]:
        return self.classes

    @property
    def n_logits(self) -> int:
        return len(self.classes)

    def class_scorer(self) -> Callable[[VectorBatch], np.ndarray]:
        """Return a function that computes per-class probabilities."""
        weights, biases, out_weights, out_bias = self.layers

        def predict_proba(vectors: VectorBatch) -> np.ndarray:
            hidden = np.maximum(vectors.dot(weights.T) + biases, 0, order="C")
            logits = [
                (hidden * row).sum(axis=1)
                for row in out_weights.reshape(len(out_bias), -1)
            ]
            return softmax(np.column_stack(logits) + out_bias)

        return predict_proba

    def scorer(self) -> Scorer:
        return _make_argmax_scorer(self.class_scorer())

    def to_fields(self) -> dict[str, Any]:
        """Serialize the model, appending the output biases to ``out_weights``."""
        fields, (*_, out_weights, out_bias) = super().to_fields(), self.layers
        fields["options"] |= {"classes": self.classes}
        return fields | {
            "out_weights": np.append(out_weights, out_bias),
            "out_bias": 0.0,
        }

    @classmethod
    def from_fields(cls, fields: Mapping[str, Any]) -> SoftmaxNetwork:
        return super().from_fields({**fields, "out_bias": []})


def score_classes(
    df: DataFrame, models: Mapping[str, OneVsRestSvm | SoftmaxNetwork]
) -> DataFrame:
    """Return ``score`` and ``is_predicted`` for each input row, ``model`` and ``class_label``.

    All models must have the same classes. Ties for the highest score go to the first class.
    """
    scorers = [model.class_scorer() for model in models.values()]
    classes = next(iter(models.values())).classes

    @arrow_udf("array<array<double>>")
    def compute_scores(features: pa.Array) -> pa.Array:
        vectors = VectorBatch.from_arrow(features)
        scores = np.stack([scorer(vectors) for scorer in scorers], axis=1).ravel()
        for size in (len(classes), len(scorers)):
            scores = pa.ListArray.from_arrays(
                np.arange(0, len(scores) + 1, size, np.int32), scores
            )
        return scores

    # Scoring inside the explode would need a second Python worker, separate from feature hashing.
    scored = df.withColumn("all_scores", compute_scores("features"))
    by_model = scored.select(
        "*", posexplode_outer("all_scores").alias("model_no", "scores")
    )
    by_class = by_model.select(
        "*", posexplode_outer("scores").alias("class_no", "score")
    )
    return by_class.select(
        *df.columns,
        array_literal(list(models), "string")[col("model_no")].alias("model"),
        array_literal(classes, "string")[col("class_no")].alias("class_label"),
        "score",
        expr(
            "class_no + 1 = array_position(scores, array_max(scores)) as is_predicted"
        ),
    )


def _make_argmax_scorer(class_scorer: Callable[[VectorBatch], np.ndarray]) -> Scorer:
    def score_batch(vectors: VectorBatch) -> tuple[np.ndarray, np.ndarray]:
        scores = class_scorer(vectors)
        return scores.argmax(axis=1), scores.max(axis=1)

    return score_batch
