"""Experiments that compare models trained from scratch on the same batches and holdout sets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from mailtide.concurrency import map_concurrently
from mailtide.functions.labels import IS_HAM, IS_SPAM
from mailtide.models import CLASSIFIER_KINDS, Model
from mailtide.models.scoring import score_all
from mailtide.operators import metrics
from mailtide.operators.frames import aggregate, create_small_dataframe
from mailtide.sources.catalog import Catalog
from mailtide.sources.scratch import ScratchDir
from mailtide.training.batching import build_archive_batches, build_equal_batches
from mailtide.training.monitors import compute_holdout_scores

# On 30,000 mails these give batch sizes of 500, 1,000, 2,000 and 5,000.
BATCH_COUNTS = (60, 30, 15, 6)
CURVE_BATCHES = 15


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifier test metrics after training on the archive in 60, 30, 15 or 6 batches."""
    catalog = Catalog(spark, data_dir)
    runs = list(product(CLASSIFIER_KINDS, BATCH_COUNTS))
    with ScratchDir(spark) as scratch:
        batches_by_count = build_equal_batches(
            catalog.examples("train_mails"), catalog.settings, BATCH_COUNTS, scratch
        )

        def train_model(run: tuple[str, int]) -> tuple[str, Model]:
            kind, n_batches = run
            return f"{kind}_{n_batches}", batches_by_count[n_batches].fit(
                catalog.untrained(kind)
            )

        models = dict(map_concurrently(spark, train_model, runs))

    scored = score_all(catalog.example_features("test_mails"), models)
    report = metrics.class_report(
        metrics.confusion_counts(scored, ["model"]), ["model"]
    )
    metric_specs = {
        "n_ham": ("support", IS_HAM),
        "n_spam": ("support", IS_SPAM),
        "accuracy": ("f1", "row_kind = 'accuracy'"),
        "macro_f1": ("f1", "row_kind = 'macro'"),
        "ham_precision": ("precision", IS_HAM),
        "ham_recall": ("recall", IS_HAM),
        "spam_precision": ("precision", IS_SPAM),
        "spam_recall": ("recall", IS_SPAM),
    }
    agg_exprs = (
        f"max({column}) filter (where {condition}) as {alias}"
        for alias, (column, condition) in metric_specs.items()
    )
    test_metrics = aggregate(report, ["model"], *agg_exprs)
    rows = [
        (name, *run, model.rows_seen)
        for run, (name, model) in zip(runs, models.items())
    ]
    run_metadata = create_small_dataframe(
        spark, rows, "model string, kind string, n_batches int, rows_seen bigint"
    )
    return (
        run_metadata.filter("rows_seen > 0")
        .join(test_metrics, "model", "left")
        .fillna(0)
        .drop("model")
    )


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's holdout accuracy after each of 15 equal-sized batches."""
    catalog = Catalog(spark, data_dir)
    with ScratchDir(spark) as scratch:
        batches_by_count = build_equal_batches(
            catalog.examples("train_mails"), catalog.settings, [CURVE_BATCHES], scratch
        )
        curves = compute_holdout_scores(
            batches_by_count[CURVE_BATCHES],
            list(map(catalog.untrained, CLASSIFIER_KINDS)),
        )
    return curves.withColumnRenamed("batch", "batch_index").drop("n_train")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each classifier on the archive's uneven batches and report holdout accuracy on each."""
    catalog = Catalog(spark, data_dir)
    return _replay_training(
        catalog, catalog.example_features("train_mails"), CLASSIFIER_KINDS
    )


def kmeans_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two new clusters on the archive and report their sizes and holdout inertia per batch."""
    catalog = Catalog(spark, data_dir)
    return _replay_training(
        catalog, catalog.mail_features("train_mails"), ["kmeans"]
    ).drop("kind")


def _replay_training(
    catalog: Catalog, mails: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    with ScratchDir(catalog.spark) as scratch:
        batches = build_archive_batches(mails, scratch, hold_out=True)
        scores = compute_holdout_scores(batches, list(map(catalog.untrained, kinds)))
    return scores.withColumnRenamed("batch", "batch_no")
