"""Evaluate the saved classifiers on the archives. All models in a job share a single scan."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from mailtide.concurrency import map_concurrently
from mailtide.functions.labels import IS_SPAM
from mailtide.models import CLASSIFIER_KINDS, MODEL_TYPES
from mailtide.models.scoring import score, score_all, score_variants, verdicts
from mailtide.operators import metrics
from mailtide.operators.frames import aggregate, create_small_dataframe
from mailtide.operators.ordering import aggregate_with_median, top_per_group
from mailtide.sources.catalog import Catalog
from mailtide.sources.model_store import ModelStore, version_name
from mailtide.sources.scratch import resolve_job_folder
from mailtide.sources.sinks import AppendTable

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
WORST_ERRORS = 50


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for each classifier on the test archive."""
    return metrics.class_report(
        _test_confusion_counts(Catalog(spark, data_dir)), ["kind"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test mails by true label and prediction for each classifier."""
    return metrics.confusion_matrix(
        _test_confusion_counts(Catalog(spark, data_dir)), ["kind"]
    )


def frozen_model_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, spam recall and loss per batch to show when retraining is needed."""
    return aggregate(
        _score_examples(Catalog(spark, data_dir), "train_mails"),
        ["kind", "batch_no"],
        "count(*) as n_examples",
        f"{metrics.ACCURACY} as accuracy",
        f"{metrics.ACCURACY} filter (where {IS_SPAM}) as spam_recall",
        f"avg(if(kind = 'svm', {metrics.HINGE_LOSS}, {metrics.LOG_LOSS})) as mean_loss",
    )


def model_version_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy per complete saved version, flagging the current and best per kind."""
    catalog = Catalog(spark, data_dir)
    test_examples = catalog.example_features("test_mails")
    rows = []
    for page in catalog.saved_models.pages(*CLASSIFIER_KINDS):
        scored = score_all(
            test_examples, {version.name: version.model for version in page}
        )
        totals = aggregate(scored, ["model"], f"struct(count(*), {metrics.N_CORRECT})")
        counts = dict(totals.collect())
        rows += [
            (v.name, v.model.kind, v.version_no, *counts.get(v.name, (0, 0)))
            for v in page
        ]
    schema = "model_name string, kind string, version_no int, n_examples bigint, n_correct bigint"
    is_first_by = "row_number() over (partition by kind order by {}) = 1".format
    return create_small_dataframe(spark, rows, schema).selectExpr(
        "*",
        "try_divide(n_correct, n_examples) as accuracy",
        f"{is_first_by('version_no desc')} as is_current",
        f"{is_first_by('n_correct desc, version_no desc')} as is_best",
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each classifier pair, count the test mails that both, one or neither gets right."""
    catalog = Catalog(spark, data_dir)
    pair_exprs = [
        f"""struct(
            '{a}' as kind_a, '{b}' as kind_b,
            count_if({a} = label and {b} = label) as both_right,
            count_if({a} = label and {b} != label) as only_a_right,
            count_if({a} != label and {b} = label) as only_b_right,
            count_if({a} != label and {b} != label) as both_wrong,
            avg(double({a} = {b})) as agreement)"""
        for a, b in combinations(sorted(CLASSIFIER_KINDS), 2)
    ]
    predictions = _with_prediction_columns(
        catalog, catalog.example_features("test_mails")
    )
    return predictions.selectExpr(
        f"array({', '.join(pair_exprs)}) as pairs"
    ).selectExpr("inline(pairs)")


def majority_vote_archive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the three classifiers' predictions and their majority vote for each archived mail.

    Reads use the latest run per batch, so rescoring a batch supersedes only that batch's rows.
    """
    catalog = Catalog(spark, data_dir)
    votes = _with_prediction_columns(
        catalog, catalog.mail_features("train_mails")
    ).selectExpr(
        "mail_id",
        "batch_no",
        *(f"{kind} as {kind}_prediction" for kind in CLASSIFIER_KINDS),
        "if(nb = svm, nb, mlp) as prediction",
    )
    path = f"{resolve_job_folder(spark, out)}/verdicts"
    table = AppendTable(spark, path, votes.schema.toDDL())
    table.add_run(votes)
    return table.read_newest("batch_no")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's ROC AUC on the test archive."""
    auc_by_kind = metrics.roc_auc(
        _score_examples(Catalog(spark, data_dir), "test_mails"), ["kind"]
    )
    kinds = create_small_dataframe(spark, zip(CLASSIFIER_KINDS), "kind string")
    return kinds.join(auc_by_kind, "kind", "left").fillna(0, ["n_spam", "n_ham"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved MLP's true and false positives at each probability threshold."""
    catalog = Catalog(spark, data_dir)
    scored = score(catalog.example_features("test_mails"), catalog.current_model("mlp"))
    return metrics.threshold_sweep(
        scored.selectExpr("*", f"{metrics.PROBABILITY} as probability")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles per classifier and label.

    Use this to choose a threshold for a target false positive rate.
    """
    scored = _score_examples(Catalog(spark, data_dir), "train_mails")
    return metrics.score_quantiles(scored, ["kind", "label"], QUANTILE_PERCENTS)


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most confidently misclassified test mails per classifier and label."""
    errors = _score_examples(Catalog(spark, data_dir), "test_mails").filter(
        "label != prediction"
    )
    order_by = f"round(abs(score), {metrics.RANK_DECIMALS}) desc, mail_id"
    top_errors = top_per_group(errors, ["kind", "label"], order_by, WORST_ERRORS)
    return top_errors.select("kind", "label", "place", "mail_id", "subject", "score")


def errors_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SVM error counts and median margin per subject to find misclassified campaigns."""
    catalog = Catalog(spark, data_dir)
    scored = score(
        catalog.example_features("train_mails"), catalog.current_model("svm")
    )
    return aggregate_with_median(
        scored.select("subject", "score", "mail_id", "label", "prediction"),
        "subject",
        "count(*) as n_mails",
        f"count_if({IS_SPAM}) as n_spam",
        f"count_if({metrics.CONFUSION_CONDITIONS['fn']}) as n_missed",
        f"count_if({metrics.CONFUSION_CONDITIONS['fp']}) as n_blocked",
        value="score",
        unique="mail_id",
    ).withColumnRenamed("median", "median_margin")


def model_store_roundtrip(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Copy saved models to a store, then reload and score with the latest and oldest per kind."""
    catalog = Catalog(spark, data_dir)
    store = ModelStore(spark, f"{resolve_job_folder(spark, out)}/models")
    for page in catalog.saved_models.pages(*MODEL_TYPES):
        map_concurrently(spark, store.save, page)

    version_names = {}
    for kind in MODEL_TYPES:
        version_numbers = store.version_numbers(kind)
        version_names[kind, "latest"] = version_name(kind, version_numbers[-1])
        version_names[kind, "pinned"] = version_name(kind, version_numbers[0])
    loaded = zip(
        version_names, map_concurrently(spark, store.load, version_names.values())
    )
    variants = {(*key, v.version_no, v.model.rows_seen): v.model for key, v in loaded}
    key_schema = "kind string, pick string, version_no int, rows_seen bigint"
    scored = score_variants(catalog.mail_features("test_mails"), variants, key_schema)
    group_cols = ["kind", "pick", "prediction", "version_no", "rows_seen"]
    return aggregate(scored, group_cols, "count(*) as n_mails")


def _score_with_saved_models(catalog: Catalog, df: DataFrame) -> DataFrame:
    scored = score_all(df, catalog.current_models(*CLASSIFIER_KINDS))
    return scored.withColumnRenamed("model", "kind")


def _score_examples(catalog: Catalog, table_name: str) -> DataFrame:
    return _score_with_saved_models(catalog, catalog.example_features(table_name))


def _test_confusion_counts(catalog: Catalog) -> DataFrame:
    return metrics.confusion_counts(
        _score_with_saved_models(catalog, catalog.mail_features("test_mails")), ["kind"]
    )


def _with_prediction_columns(catalog: Catalog, df: DataFrame) -> DataFrame:
    """Add one prediction column per classifier, named after its kind."""
    scored = df.withColumn(
        "verdicts", verdicts(catalog.current_models(*CLASSIFIER_KINDS))
    )
    columns = (
        f"verdicts[{i}].prediction as {kind}" for i, kind in enumerate(CLASSIFIER_KINDS)
    )
    return scored.selectExpr("*", *columns)
