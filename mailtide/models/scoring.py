"""Score DataFrames with any number of models in a single scan, without a shuffle."""

from __future__ import annotations

from collections.abc import Collection, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from mailtide.functions.literals import array_literal
from mailtide.functions.vectors import VectorBatch
from mailtide.models.base import MAX_BROADCAST_BYTES, Model, Scorer
from mailtide.operators.frames import to_arrow_table

PREDICTIONS_TYPE = "array<struct<model: string, prediction: string, score: double>>"


def verdicts(
    models: Mapping[str, Model], features: Column | str = "features"
) -> Column:
    """Return an array of (``model``, ``prediction``, ``score``) structs, one per model, in order.

    When applied directly to ``hashed_features``, Spark chains both UDFs in one Python call, so the
    vectors stay in the Python worker.
    """
    names = list(models)
    scorers = _prepare_scorers(models.values())

    @arrow_udf(PREDICTIONS_TYPE)
    def apply_models(column: pa.Array) -> pa.Array:
        vectors = VectorBatch.from_arrow(column)
        shape = (len(vectors), len(scorers))
        label_indices = np.empty(shape, np.int64)
        scores = np.empty(shape)
        all_labels = []
        for i, (scorer, labels) in enumerate(scorers):
            label_indices[:, i], scores[:, i] = scorer(vectors)
            label_indices[:, i] += len(all_labels)
            all_labels += labels
        fields = [
            pa.array(names).take(np.tile(np.arange(len(names)), len(vectors))),
            pa.array(all_labels).take(label_indices.ravel()),
            scores.ravel(),
        ]
        flat = pa.StructArray.from_arrays(fields, ["model", "prediction", "score"])
        return pa.ListArray.from_arrays(
            np.arange(0, len(flat) + 1, len(scorers), np.int32), flat
        )

    return apply_models(features)


def score_all(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return one row per input row and model, adding ``model``, ``prediction`` and ``score``."""
    # With a non-outer explode, Spark would infer a filter on the array and run the models twice.
    scored = df.withColumn("verdicts", verdicts(models))
    return scored.selectExpr(*df.columns, "inline_outer(verdicts)")


def score(df: DataFrame, model: Model) -> DataFrame:
    """Add ``prediction`` and ``score`` columns for a single model."""
    return score_all(df, {model.kind: model}).drop("model")


def score_variants(
    df: DataFrame, variants: Mapping[tuple, Model], key_schema: str
) -> DataFrame:
    """Like :func:`score_all`, but identify each model by a composite key."""
    models_by_index = {str(i): model for i, model in enumerate(variants.values())}
    keys = array_literal(
        to_arrow_table(variants, key_schema).to_pylist(), f"struct<{key_schema}>"
    )
    scored = score_all(df, models_by_index).withColumn("key", keys[expr("int(model)")])
    return scored.select(*df.columns, "key.*", "prediction", "score")


def score_by_model_key(
    df: DataFrame, models: Mapping[int, Model], key_col: str
) -> DataFrame:
    """Add a ``prediction`` column, using ``key_col`` to select the model for each row."""
    scorers = dict(zip(models, _prepare_scorers(models.values())))

    @arrow_udf("string")
    def predict_by_key(features: pa.Array, keys: pa.Array) -> pa.Array:
        predictions = np.empty(len(keys), object)
        for key in keys.unique().to_pylist():
            row_indices, (scorer, labels) = (
                np.flatnonzero(keys.to_numpy() == key),
                scorers[key],
            )
            label_indices, _ = scorer(
                VectorBatch.from_arrow(features.take(row_indices))
            )
            predictions[row_indices] = np.take(labels, label_indices)
        return pa.array(predictions, pa.string())

    return df.withColumn("prediction", predict_by_key("features", key_col))


def measure(df: DataFrame, model: Model, agg_expr: str) -> float | None:
    """Score ``df`` with the model and return the value of a SQL aggregate over the result."""
    return score(df, model).selectExpr(agg_expr).collect()[0][0]


def _prepare_scorers(models: Collection[Model]) -> list[tuple[Scorer, list[str]]]:
    """Check the broadcast size limit and return each model's scorer and output labels."""
    if sum(model.nbytes for model in models) > MAX_BROADCAST_BYTES:
        raise ValueError(
            "these models are too large to broadcast together; score them in turns"
        )
    return [(model.scorer(), list(model.outputs)) for model in models]
