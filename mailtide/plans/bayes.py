"""Naive Bayes training, prediction and validation jobs on the mail archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mailtide.models import NaiveBayes, multiclass_bayes
from mailtide.models.bayes_by_batch import (
    leave_one_batch_out,
    evaluate_after_each_batch,
)
from mailtide.models.bayes_curve import learning_curve
from mailtide.models.explanations import top_buckets_by_label
from mailtide.models.scoring import score
from mailtide.operators import metrics
from mailtide.operators.holdout import HOLDOUT_ONE_IN
from mailtide.operators.mails import select_model_input, with_features
from mailtide.operators.ordering import with_position_materialized
from mailtide.sources.catalog import Catalog
from mailtide.sources.model_store import ModelStore, ModelVersion, version_name
from mailtide.sources.scratch import ScratchDir, resolve_job_folder
from mailtide.training.batching import ARRIVAL_ORDER, BATCH_SIZES

TOP_FEATURES = 50


def nb_partial_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all archive batches and return the model as one row per label and bucket.

    Incremental fitting only sums counts, so a single aggregation covers all batches.
    """
    return spark.createDataFrame(_fit_archive(Catalog(spark, data_dir)).cells())


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's class scores and prediction for every test mail."""
    catalog = Catalog(spark, data_dir)
    scores = catalog.current_model("nb").class_scores(col("features")).alias("scores")
    return (
        catalog.mail_features("test_mails")
        .select("mail_id", scores)
        .select("mail_id", "scores.*")
    )


def nb_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training archive, and report precision, recall and F1 on the test archive."""
    catalog = Catalog(spark, data_dir)
    model = _fit_archive(catalog)
    test = catalog.example_features("test_mails").filter(lit(model.rows_seen > 0))
    return metrics.class_report(metrics.confusion_counts(score(test, model)))


def nb_resume_saved(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the saved model with the archive, save it as the next version and reload it."""
    catalog = Catalog(spark, data_dir)
    store = ModelStore(spark, f"{resolve_job_folder(spark, out)}/models")
    version_no = catalog.saved_models.next_version_no("nb")
    if not store.has("nb", version_no):
        updated = catalog.current_model("nb").partial_fit(
            catalog.example_features("train_mails")
        )
        store.save(ModelVersion(updated, version_no, catalog.settings))
    loaded = store.load(version_name("nb", version_no))
    return spark.createDataFrame(loaded.model.cells()).selectExpr(
        "label",
        "bucket",
        f"{loaded.version_no} as version_no",
        "class_rows",
        "feature_sum",
    )


def nb_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout accuracy after each batch, for batch sizes 500, 1,000, 2,000 and 5,000."""
    catalog = Catalog(spark, data_dir)
    examples = select_model_input(
        catalog.example_features("train_mails"), *ARRIVAL_ORDER, "label"
    )
    numbered, n_rows = with_position_materialized(examples, ARRIVAL_ORDER)
    return learning_curve(numbered, n_rows, catalog.settings.n_buckets, BATCH_SIZES)


def nb_test_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on the test archive after each training batch."""
    catalog = Catalog(spark, data_dir)
    train = catalog.example_features("train_mails")
    test = catalog.example_features("test_mails")
    return evaluate_after_each_batch(train, test, catalog.settings.n_buckets)


def nb_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per archive batch using leave-one-batch-out cross-validation."""
    catalog = Catalog(spark, data_dir)
    return leave_one_batch_out(
        catalog.example_features("train_mails"), catalog.settings.n_buckets
    )


def nb_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most predictive buckets for spam and for ham, each with its top term."""
    catalog = Catalog(spark, data_dir)
    return top_buckets_by_label(
        catalog.examples("train_mails"), catalog.settings, TOP_FEATURES
    )


def nb_multiclass_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify ``documents`` by language and report metrics for learned and uniform priors.

    Classes are inferred from the data. Every fifth ``doc_id`` is held out from training.
    """
    catalog = Catalog(spark, data_dir)
    documents = catalog.table("documents").dropna().withColumnRenamed("lang", "label")
    featurized = with_features(documents, catalog.settings, "text")
    is_holdout = col("doc_id") % HOLDOUT_ONE_IN == 0

    n_buckets = catalog.settings.n_buckets
    model = ScratchDir(spark).store(
        multiclass_bayes.fit(featurized.filter(~is_holdout), n_buckets)
    )
    scored = multiclass_bayes.predict(
        featurized.filter(is_holdout), "doc_id", model, n_buckets
    )
    return metrics.class_report(metrics.confusion_counts(scored, ["prior"]), ["prior"])


def _fit_archive(catalog: Catalog) -> NaiveBayes:
    return catalog.untrained("nb").partial_fit(catalog.example_features("train_mails"))
