"""Train on the line stream, writing a model version and a metrics row per one-second batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailtide.concurrency import map_concurrently
from mailtide.models import MODEL_TYPES, OpenBayes
from mailtide.models.scoring import score_all
from mailtide.operators.frames import aggregate, create_small_dataframe, union_all
from mailtide.operators.metrics import N_CORRECT
from mailtide.operators.wire import TICK_EXPR
from mailtide.sources.catalog import Catalog
from mailtide.sources.lines import StreamInputFolder
from mailtide.sources.model_store import (
    WEIGHT_NORM,
    ModelStore,
    ModelVersion,
    pin_model_versions,
)
from mailtide.sources.scratch import ScratchDir, resolve_job_folder
from mailtide.sources.sinks import AppendTable
from mailtide.streaming.corrections import UpsertTrainer
from mailtide.streaming.evaluator import REPORTS, Evaluator
from mailtide.streaming.trainer import Trainer
from mailtide.training.monitors import (
    CentreDriftMonitor,
    ClassSizeMonitor,
    HoldoutMonitor,
    Monitor,
    PrequentialMonitor,
)


def train(
    catalog: Catalog,
    initial_models: Sequence[str | ModelVersion],
    out: str | None = None,
    monitor: Monitor | None = None,
    lines: DataFrame | None = None,
) -> Trainer:
    """Train new models by kind or resume from given versions, using ``train_lines`` by default."""
    trainer = Trainer(
        catalog.spark,
        resolve_job_folder(catalog.spark, out),
        catalog.settings,
        initial_models,
        monitor,
    )
    return trainer.drain(catalog.stream("train_lines") if lines is None else lines)


def evaluate(
    catalog: Catalog, store_dir: str, model_names: Sequence[str], out: str | None = None
) -> Evaluator:
    """Load the named models with their feature settings and evaluate them on ``test_lines``."""
    versions = map_concurrently(
        catalog.spark, ModelStore(catalog.spark, store_dir).load, model_names
    )
    job_dir = resolve_job_folder(catalog.spark, out)
    evaluator = Evaluator(
        catalog.spark, job_dir, pin_model_versions(catalog.spark, job_dir, *versions)
    )
    return evaluator.drain(catalog.stream("test_lines"))


def train_nb_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train naive Bayes and report post-update accuracy on each tick's 20% holdout."""
    return _get_trainer_metrics(train(Catalog(spark, data_dir), ["nb"], out), "nb")


def train_svm_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train the SVM and report post-update accuracy on each tick's 20% holdout."""
    return _get_trainer_metrics(train(Catalog(spark, data_dir), ["svm"], out), "svm")


def train_mlp_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train the MLP and report post-update accuracy on each tick's 20% holdout."""
    return _get_trainer_metrics(train(Catalog(spark, data_dir), ["mlp"], out), "mlp")


def train_kmeans_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit two clusters and report their sizes and negative inertia on each tick's 20% holdout."""
    return _get_trainer_metrics(
        train(Catalog(spark, data_dir), ["kmeans"], out), "kmeans"
    )


def nb_prequential_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run prequential evaluation of naive Bayes, scoring each tick before training on it."""
    return _get_trainer_metrics(
        train(Catalog(spark, data_dir), ["nb"], out, PrequentialMonitor()), "nb"
    )


def kmeans_resume_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Resume training the saved k-means model on the stream and report centroid drift per tick."""
    catalog = Catalog(spark, data_dir)
    (saved_version,) = catalog.saved_models.current("kmeans")
    initial_version = replace(
        saved_version, version_no=catalog.saved_models.next_version_no("kmeans") - 1
    )
    return _get_trainer_metrics(
        train(catalog, [initial_version], out, CentreDriftMonitor()), "kmeans"
    )


def train_then_evaluate(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save all four model kinds, then evaluate on the test stream in a separate job."""
    catalog = Catalog(spark, data_dir)
    job_dir = resolve_job_folder(spark, out)
    store = train(catalog, list(MODEL_TYPES), f"{job_dir}/training").store
    versions = store.table().rows.selectExpr(
        "model_name as model", "kind", "version_no", "rows_seen"
    )
    latest_versions = aggregate(
        versions.filter("rows_seen > 0"), ["kind"], "max_by(model, version_no) as name"
    )
    model_names = [row.name for row in latest_versions.collect()]
    if not model_names:
        schema = "kind string, tick bigint, rows_seen bigint, n_records bigint, accuracy double"
        return create_small_dataframe(spark, [], schema)

    reports = evaluate(
        catalog, store.folder, model_names, f"{job_dir}/evaluation"
    ).summary(REPORTS)
    scores = reports.filter("row_kind = 'accuracy'").join(versions, "model")
    return scores.selectExpr(
        "kind", "tick", "rows_seen", "support as n_records", "f1 as accuracy"
    )


def nb_stream_restart(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train naive Bayes with a mid-stream restart and return the latest saved model as a table."""
    catalog = Catalog(spark, data_dir)
    latest_version = _train_with_restart(catalog, ["nb"], Monitor(), out).store.latest(
        "nb"
    )
    model = latest_version.model if latest_version else catalog.untrained("nb")
    return spark.createDataFrame(model.cells().drop_columns("log_prob"))


def train_stream_restart(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train SVM, MLP and k-means models with a mid-stream restart and return the saved history."""
    kinds = ["svm", "mlp", "kmeans"]
    trainer = _train_with_restart(
        Catalog(spark, data_dir), kinds, HoldoutMonitor(), out
    )
    history = _holdout_metrics_by_kind(trainer, kinds).drop("rows_seen")
    versions = trainer.store.table().rows.selectExpr(
        "kind", "version_no", "rows_seen", f"{WEIGHT_NORM} as weight_norm"
    )
    enriched_history = history.join(versions, ["kind", "version_no"])
    return enriched_history.select("kind", "tick", "rows_seen", "score", "weight_norm")


def late_tick_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train all four model kinds in one run per delivery and snapshot the scores after each run.

    A delivery may contain late data for completed ticks. ``n_new`` counts the rows it added to a
    tick, and training is replayed from the earliest affected tick.
    """
    catalog = Catalog(spark, data_dir)
    job_dir = resolve_job_folder(spark, out)
    source = StreamInputFolder(spark, job_dir)
    lines = catalog.table("delivered_lines")
    count_fields = "n_train bigint, n_holdout bigint, rows_seen bigint"
    schema = f"kind string, delivery_no int, tick bigint, {count_fields}, score double"
    history = AppendTable(spark, f"{job_dir}/history", schema)
    for (delivery_no,) in (
        lines.select("delivery_no").distinct().sort("delivery_no").toLocalIterator()
    ):
        stream = source.deliver(
            lines.filter(f"delivery_no = {delivery_no}"), delivery_no
        )
        trainer = train(catalog, list(MODEL_TYPES), job_dir, lines=stream)
        scores = _holdout_metrics_by_kind(trainer, list(MODEL_TYPES))
        history.append(scores.withColumn("delivery_no", lit(delivery_no)), delivery_no)
    previous_count = "lag(n_train + n_holdout, 1, 0) over (partition by kind, tick order by delivery_no)"
    n_new = f"n_train + n_holdout - {previous_count} as n_new"
    return history.read().selectExpr(*history.columns[:3], n_new, *history.columns[3:])


def nb_corrections_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train naive Bayes on the latest version of each mail and report class changes per tick."""
    catalog = Catalog(spark, data_dir)
    trainer = UpsertTrainer(spark, resolve_job_folder(spark, out), catalog.settings)
    return _get_trainer_metrics(trainer.drain(catalog.stream("train_lines")), "nb")


def nb_open_classes_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train naive Bayes on all observed labels and report test results per version and class."""
    catalog = Catalog(spark, data_dir)
    kind = OpenBayes.kind
    trainer = train(catalog, [kind], out, ClassSizeMonitor())
    test_mails = catalog.mail_features("test_mails")
    schema = "version_no int, label string, n_predicted bigint, n_correct bigint"
    scratch = ScratchDir(spark)
    count_dfs = [create_small_dataframe(spark, [], schema)]
    for page in trainer.store.table().pages(kind):
        scored = score_all(
            test_mails, {str(version.version_no): version.model for version in page}
        )
        page_counts = aggregate(
            scored, ["int(model)", "prediction"], "count(*)", N_CORRECT
        )
        count_dfs.append(scratch.store(page_counts.toDF(*count_dfs[0].columns)))
    class_metrics = trainer.metrics(kind)
    report = class_metrics.join(
        union_all(count_dfs), ["version_no", "label"], "left"
    ).fillna(0)
    return report.select(*class_metrics.columns[1:], "n_predicted", "n_correct")


def _train_with_restart(
    catalog: Catalog, kinds: Sequence[str], monitor: Monitor, out: str | None
) -> Trainer:
    """Train on the first half of the ticks, then restart using only the job directory's state.

    The second run finds the last completed tick again in the landed features and skips it.
    """
    job_dir = resolve_job_folder(catalog.spark, out)
    lines = catalog.table("train_lines")
    ticks = lines.selectExpr(f"{TICK_EXPR} as tick").distinct()
    median_expr = "ifnull(bigint(percentile_disc(0.5) within group (order by tick)), 0)"
    median_tick = ticks.selectExpr(median_expr).collect()[0][0]
    source = StreamInputFolder(catalog.spark, job_dir)
    train(
        catalog,
        kinds,
        job_dir,
        monitor,
        source.deliver(lines.filter(f"{TICK_EXPR} <= {median_tick}"), 0),
    )
    return train(
        catalog,
        kinds,
        job_dir,
        monitor,
        source.deliver(lines.filter(f"{TICK_EXPR} > {median_tick}"), 1),
    )


def _holdout_metrics_by_kind(trainer: Trainer, kinds: Sequence[str]) -> DataFrame:
    """Return holdout metrics by ``kind``, with accuracy or negative inertia as ``score``."""
    common_cols = "version_no", "tick", "n_train", "n_holdout", "rows_seen"
    metrics_by_kind = {kind: trainer.metrics(kind) for kind in kinds}
    return union_all(
        df.selectExpr(f"'{kind}' as kind", *common_cols, f"{df.columns[-1]} as score")
        for kind, df in metrics_by_kind.items()
    )


def _get_trainer_metrics(trainer: Trainer, kind: str) -> DataFrame:
    return trainer.metrics(kind).drop("version_no")
