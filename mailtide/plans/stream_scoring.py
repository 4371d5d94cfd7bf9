"""Score the test stream with saved models. Each job pins the current model versions at startup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtide.models import CLASSIFIER_KINDS
from mailtide.operators.frames import union_all
from mailtide.sources.catalog import Catalog
from mailtide.sources.lines import StreamInputFolder
from mailtide.sources.model_store import ModelVersion, pin_model_versions
from mailtide.sources.scratch import resolve_job_folder
from mailtide.streaming.evaluator import ACCURACY, REPORTS, Evaluator
from mailtide.streaming.landing import SpamFilter
from mailtide.streaming.verdicts import PredictionUpserter


def evaluate_nb_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute per-tick precision, recall and F1 for the saved naive Bayes model."""
    return _run_tick_reports(Catalog(spark, data_dir), "nb", out)


def evaluate_svm_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute per-tick precision, recall and F1 for the saved SVM."""
    return _run_tick_reports(Catalog(spark, data_dir), "svm", out)


def evaluate_mlp_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute per-tick precision, recall and F1 for the saved MLP."""
    return _run_tick_reports(Catalog(spark, data_dir), "mlp", out)


def evaluate_kmeans_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute per-tick precision, recall and F1, using the saved cluster IDs as predictions."""
    return _run_tick_reports(Catalog(spark, data_dir), "kmeans", out)


def spam_filter_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Route each record to the spam or ham table using the saved SVM and return their union."""
    catalog = Catalog(spark, data_dir)
    job_dir, (version,) = _prepare_folder_and_models(catalog, out, "svm")
    job = SpamFilter(spark, job_dir, version).drain(catalog.stream("test_lines"))
    return union_all(
        table.read().selectExpr(
            "line_id",
            "tick",
            "record_key",
            "subject",
            "score as margin",
            f"'{name}' as folder",
        )
        for name, table in {"spam": job.spam, "ham": job.ham}.items()
    )


def verdict_upsert_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the saved naive Bayes model's prediction for each record's latest valid delivery."""
    catalog = Catalog(spark, data_dir)
    job_dir, (version,) = _prepare_folder_and_models(catalog, out, "nb")
    predictions = (
        PredictionUpserter(spark, job_dir, version)
        .drain(catalog.stream("test_lines"))
        .verdicts()
    )
    return predictions.select(
        "line_id", "record_key", "tick", "label", "prediction", "n_deliveries"
    )


def cumulative_report_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute cumulative error counts for the three saved classifiers on the same stream."""
    catalog = Catalog(spark, data_dir)
    job_dir, versions = _prepare_folder_and_models(catalog, out, *CLASSIFIER_KINDS)
    job = Evaluator(spark, job_dir, versions, summaries=())
    running_counts = job.drain(catalog.stream("test_lines")).running_outcomes()
    kind_by_name = {version.name: version.model.kind for version in versions}
    return running_counts.replace(kind_by_name, subset="model").withColumnRenamed(
        "model", "kind"
    )


def evaluate_stream_restart(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute per-tick SVM accuracy across two runs that each receive half of every tick."""
    catalog = Catalog(spark, data_dir)
    job_dir = resolve_job_folder(spark, out)
    source = StreamInputFolder(spark, job_dir)
    lines = catalog.table("test_lines")
    for half in (0, 1):
        run_lines = lines.filter(
            f"pmod(unix_millis(received_at), 1000) div 500 = {half}"
        )
        job = Evaluator(
            spark, *_prepare_folder_and_models(catalog, job_dir, "svm"), [ACCURACY]
        )
        job.drain(source.deliver(run_lines, half))
    return tick_accuracy(job.summary(ACCURACY))


def tick_accuracy(df: DataFrame) -> DataFrame:
    """Project an evaluator's accuracy table onto the job output schema."""
    return df.selectExpr(
        "tick", "model as model_name", "n_rows as n_records", "n_correct", "accuracy"
    )


def _run_tick_reports(catalog: Catalog, kind: str, out: str | None) -> DataFrame:
    job = Evaluator(catalog.spark, *_prepare_folder_and_models(catalog, out, kind))
    return job.drain(catalog.stream("test_lines")).summary(REPORTS).drop("model")


def _prepare_folder_and_models(
    catalog: Catalog, out: str | None, *kinds: str
) -> tuple[str, list[ModelVersion]]:
    job_dir = resolve_job_folder(catalog.spark, out)
    return job_dir, pin_model_versions(
        catalog.spark, job_dir, *catalog.saved_models.current(*kinds)
    )
