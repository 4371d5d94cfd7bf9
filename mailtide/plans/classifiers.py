"""Linear SVM and MLP training, prediction and explanation jobs on the mail archives."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from mailtide.concurrency import flat_map_concurrently, map_concurrently, prefetch
from mailtide.models import Model, OneVsRestSvm, SoftmaxNetwork
from mailtide.models.explanations import explain_spam_verdicts
from mailtide.models.linear_svm import L2_PENALTY
from mailtide.models.multiclass import distinct_labels, score_classes
from mailtide.models.scoring import measure, score
from mailtide.models.svm_solver import fit_converged
from mailtide.operators.frames import cached, create_small_dataframe
from mailtide.operators.holdout import HOLDOUT_ONE_IN
from mailtide.operators.mails import select_model_input, with_features
from mailtide.operators.metrics import ACCURACY, HINGE_LOSS, LOG_LOSS, PROBABILITY
from mailtide.sources.catalog import Catalog
from mailtide.sources.model_store import ModelStore, ModelVersion
from mailtide.sources.scratch import ScratchDir, resolve_job_folder
from mailtide.training.batching import (
    build_archive_batches,
    build_equal_batches,
    learn,
    iter_shuffled_passes,
)

LOSSES = {"svm": HINGE_LOSS, "mlp": LOG_LOSS}
N_PASSES = 5
OBJECTIVE_TOLERANCE = 0.018
TOP_CONTRIBUTING_TERMS = 3
MULTICLASS_TYPES = {"svm": OneVsRestSvm, "mlp": SoftmaxNetwork}
MULTICLASS_BATCHES = 6


def svm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved SVM's margin and prediction for every test mail."""
    catalog = Catalog(spark, data_dir)
    scored = score(catalog.mail_features("test_mails"), catalog.current_model("svm"))
    return scored.selectExpr("mail_id", "score as margin", "prediction")


def mlp_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved MLP's logit, spam probability and prediction for every test mail."""
    catalog = Catalog(spark, data_dir)
    scored = score(catalog.mail_features("test_mails"), catalog.current_model("mlp"))
    return scored.selectExpr(
        "mail_id", "score as logit", f"{PROBABILITY} as probability", "prediction"
    )


def svm_partial_fit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train an SVM in one pass over the archive batches, save it and score the test set."""
    scored = _train_and_score(Catalog(spark, data_dir), "svm", out)
    return scored.selectExpr("mail_id", "label", "score as margin", "prediction")


def mlp_partial_fit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train an MLP in one pass over the archive batches, save it and score the test set."""
    scored = _train_and_score(Catalog(spark, data_dir), "mlp", out)
    return scored.selectExpr(
        "mail_id", "label", f"{PROBABILITY} as probability", "prediction"
    )


def resume_saved_classifiers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Resume training the saved SVM and MLP, saving and evaluating a version after each batch."""
    catalog = Catalog(spark, data_dir)
    store = ModelStore(spark, f"{resolve_job_folder(spark, out)}/models")
    with ScratchDir(spark) as scratch, cached(
        _labelled_features(catalog, "test_mails")
    ) as test:
        batches = build_archive_batches(
            catalog.example_features("train_mails"), scratch
        )

        def resume_training(saved: Model) -> Iterator[tuple]:
            start_accuracy = measure(test, saved, ACCURACY)
            first_version_no = catalog.saved_models.next_version_no(saved.kind)
            for version_no, (batch, _, model) in enumerate(
                batches.steps(saved), first_version_no
            ):
                store.save(
                    ModelVersion(
                        model, version_no, catalog.settings, {"batch_no": batch.key}
                    )
                )
                accuracy = measure(test, model, ACCURACY)
                yield saved.kind, batch.key, model.rows_seen, start_accuracy, accuracy

        rows = flat_map_concurrently(
            spark, resume_training, catalog.current_models(*LOSSES).values()
        )
    schema = "kind string, batch_no int, rows_seen bigint, start_accuracy double, accuracy double"
    return create_small_dataframe(spark, rows, schema)


def multi_pass_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models for five epochs, reporting training loss and test accuracy after each."""
    catalog = Catalog(spark, data_dir)
    train = _labelled_features(catalog, "train_mails")
    test = _labelled_features(catalog, "test_mails")
    with cached(train), cached(test):
        n_rows = train.count()

        def train_and_evaluate(kind: str) -> Iterator[tuple]:
            steps = learn(
                catalog.untrained(kind), iter_shuffled_passes(train, n_rows, N_PASSES)
            )
            for batch, _, model in prefetch(spark, steps):
                loss = measure(train, model, f"avg({LOSSES[kind]})")
                yield kind, batch.key, model.rows_seen, loss, measure(
                    test, model, ACCURACY
                )

        rows = (
            flat_map_concurrently(spark, train_and_evaluate, LOSSES) if n_rows else []
        )
    schema = (
        "kind string, pass_no int, rows_seen bigint, train_loss double, accuracy double"
    )
    return create_small_dataframe(spark, rows, schema)


def svm_fit_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVM to within 0.02 of the minimum objective, as a baseline for one-pass training.

    Returns one row per bucket; bucket -1 holds the intercept.
    """
    catalog = Catalog(spark, data_dir)
    with cached(_labelled_features(catalog, "train_mails")) as train:
        fits = fit_converged(
            train, catalog.settings.n_buckets, [L2_PENALTY], OBJECTIVE_TOLERANCE
        )
    rows = [
        (bucket, weight, fit.model.rows_seen, fit.objective)
        for fit in fits
        for bucket, weight in enumerate([fit.model.intercept, *fit.model.weights], -1)
    ]
    schema = "bucket int, weight double, n_examples bigint, objective double"
    return create_small_dataframe(spark, rows, schema)


def svm_explain_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing terms for each test mail the saved SVM flags as spam."""
    catalog = Catalog(spark, data_dir)
    mails = catalog.valid_mails("test_mails")
    model = catalog.current_model("svm")
    return explain_spam_verdicts(mails, catalog.settings, model, TOP_CONTRIBUTING_TERMS)


def multiclass_partial_fit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train language classifiers on ``documents`` in six batches and score the holdout per class.

    Classes are inferred from the training rows, and every fifth ``doc_id`` is held out. Both models
    are saved after each batch, and the latest versions are reloaded for scoring.
    """
    catalog = Catalog(spark, data_dir)
    documents = catalog.table("documents").dropna().toDF("doc_id", "message", "label")
    train = documents.filter(f"doc_id % {HOLDOUT_ONE_IN} != 0")
    if len(classes := distinct_labels(train)) < 2:
        key_schema = "kind string, doc_id bigint, class_label string"
        return create_small_dataframe(
            spark, [], f"{key_schema}, label string, score double, is_predicted boolean"
        )
    store = ModelStore(spark, f"{resolve_job_folder(spark, out)}/models")
    with ScratchDir(spark) as scratch:
        batches_by_count = build_equal_batches(
            train,
            catalog.settings,
            [MULTICLASS_BATCHES],
            scratch,
            order=["doc_id"],
            hold_out=False,
        )

        def train_and_load(kind: str) -> tuple[str, Model]:
            initial = MULTICLASS_TYPES[kind].untrained(
                catalog.settings.n_buckets, classes=classes
            )
            for step in batches_by_count[MULTICLASS_BATCHES].steps(initial):
                store.add(step.after, catalog.settings)
            return kind, store.latest(initial.kind).model

        models = dict(map_concurrently(spark, train_and_load, MULTICLASS_TYPES))
    holdout = with_features(
        documents.filter(f"doc_id % {HOLDOUT_ONE_IN} = 0"), catalog.settings
    )
    return score_classes(holdout, models).selectExpr(
        "model as kind", "doc_id", "class_label", "label", "score", "is_predicted"
    )


def _train_and_score(catalog: Catalog, kind: str, out: str | None) -> DataFrame:
    with ScratchDir(catalog.spark) as scratch:
        batches = build_archive_batches(
            catalog.example_features("train_mails"), scratch
        )
        model = batches.fit(catalog.untrained(kind))
    ModelStore(catalog.spark, f"{resolve_job_folder(catalog.spark, out)}/models").add(
        model, catalog.settings
    )
    return score(catalog.example_features("test_mails"), model)


def _labelled_features(catalog: Catalog, table: str) -> DataFrame:
    return select_model_input(catalog.example_features(table), "mail_id", "label")
