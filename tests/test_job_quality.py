"""Test the models' holdout accuracy on datasets large enough to give meaningful results."""

import pandas as pd
import pytest
from pytest import approx

from mailtide.models import network
from tests import brute_force
from tests.helpers import JOBS, run_jobs, make_sorted_result_getter

MEDIUM_DATASET_JOBS = (
    "svm_penalty_sweep kmeans_k_sweep multi_pass_training resume_saved_classifiers"
)
LARGE_DATASET_JOBS = """
    model_comparison learning_curves train_then_evaluate
    svm_partial_fit mlp_partial_fit multiclass_partial_fit holdout_split
    train_nb_stream train_svm_stream train_mlp_stream train_kmeans_stream feature_stream_to_table
"""


@pytest.fixture(scope="module")
def result(spark, data_root):
    futures = run_jobs(spark, data_root / "sf0.01", MEDIUM_DATASET_JOBS.split())
    return make_sorted_result_getter(
        futures | run_jobs(spark, data_root / "sf0.1", LARGE_DATASET_JOBS.split())
    )


def compute_auc(scores, is_positive):
    n_positive = is_positive.sum()
    return (scores.rank()[is_positive].mean() - (n_positive + 1) / 2) / (
        len(scores) - n_positive
    )


def test_holdout_is_an_unbiased_fifth_of_every_batch(result):
    for _, batch in result("holdout_split", "mail_id").groupby("batch_no"):
        assert batch.is_holdout.sum() == -(-len(batch) // 5)
        is_spam = batch.label == "1"
        assert is_spam[batch.is_holdout].mean() == approx(is_spam.mean(), abs=0.08)
        assert batch.is_holdout[: len(batch) // 2].mean() == approx(0.2, abs=0.05)


def test_inertia_decreases_with_more_clusters(result):
    inertia = result("kmeans_k_sweep", "k").groupby("k").inertia.sum()
    assert inertia.is_monotonic_decreasing and inertia[16] <= 0.97 * inertia[1]


def test_stronger_regularization_shrinks_weights(result):
    sweep = result("svm_penalty_sweep", "penalty_exp")
    assert (
        sweep.objective.is_monotonic_increasing
        and sweep.squared_norm.is_monotonic_decreasing
    )
    assert sweep.accuracy[1] >= 0.8


def test_additional_epochs_reduce_loss(result):
    for _, epochs in result("multi_pass_training", "pass_no").groupby("kind"):
        assert list(epochs.rows_seen) == [
            n * epochs.rows_seen.min() for n in range(1, 6)
        ]
        assert ((epochs.train_loss <= 0.65) & (epochs.accuracy >= 0.85)).any()
        assert epochs.train_loss.iloc[1:].min() < epochs.train_loss.iloc[0]


def test_saved_classifiers_stay_accurate_after_resumed_training(result, data_root):
    final_metrics = (
        result("resume_saved_classifiers", "batch_no").groupby("kind").last()
    )
    saved_models = pd.read_parquet(data_root / "sf0.01" / "saved_models.parquet").query(
        "is_complete"
    )
    rows_before = (
        saved_models.sort_values("version_no")
        .groupby("kind")
        .rows_seen.last()[final_metrics.index]
    )
    n_examples = len(brute_force.load_mails(data_root / "sf0.01", examples_only=True))
    assert list(final_metrics.rows_seen) == list(rows_before + n_examples)
    assert final_metrics.accuracy["mlp"] >= final_metrics.start_accuracy["mlp"] - 0.03
    assert final_metrics.accuracy["svm"] >= 0.65


@pytest.mark.parametrize("name", ["svm_partial_fit", "mlp_partial_fit"])
def test_single_epoch_meets_accuracy_and_auc_thresholds(name, result):
    predictions = result(name, "mail_id")
    assert (predictions.label == predictions.prediction).mean() >= 0.85
    assert compute_auc(predictions.iloc[:, 2], predictions.label == "1") >= 0.9


@pytest.mark.parametrize(
    ("name", "least"), [("svm_partial_fit", 0.9), ("mlp_partial_fit", 0.85)]
)
def test_meets_auc_threshold_on_medium_dataset(name, least, spark, data_root):
    predictions = JOBS[name](spark, str(data_root / "sf0.01")).toPandas()
    assert compute_auc(predictions.iloc[:, 2], predictions.label == "1") >= least


def test_large_dataset_spans_multiple_network_shards(result):
    assert (
        result("holdout_split", "mail_id").batch_no.value_counts().max()
        > network.ROWS_PER_SHARD
    )


def test_every_language_meets_one_vs_rest_auc_threshold(result):
    scores = result("multiclass_partial_fit", "doc_id").groupby(["kind", "class_label"])
    assert len(scores) == 2 * 4
    for (_, language), class_scores in scores:
        assert compute_auc(class_scores.score, class_scores.label == language) >= 0.9


@pytest.mark.parametrize(
    ("kind", "rows_seen", "n_holdout", "least"),
    [
        ("nb", 1500, 50, 0.7),
        ("nb", 15_000, 500, 0.9),
        ("svm", 15_000, 500, 0.65),
        ("mlp", 15_000, 500, 0.8),
    ],
)
def test_every_large_tick_meets_accuracy_threshold(
    kind, rows_seen, n_holdout, least, result
):
    ticks = result(f"train_{kind}_stream", "tick")
    large_ticks = ticks[(ticks.rows_seen >= rows_seen) & (ticks.n_holdout >= n_holdout)]
    assert len(large_ticks) and large_ticks.accuracy.min() >= least


def test_streaming_kmeans_mean_inertia_is_close_to_mean_squared_norm(result):
    mean_squared_norms = (
        result("feature_stream_to_table", "tick").groupby("tick").squared_length.mean()
    )
    large_ticks = (
        result("train_kmeans_stream", "tick")
        .set_index("tick")
        .query("n_holdout >= 500")
    )
    ratios = (
        -large_ticks.neg_inertia
        / large_ticks.n_holdout
        / mean_squared_norms[large_ticks.index]
    )
    assert len(ratios) and ratios.between(0.5, 1.5).all()


def test_every_batch_size_meets_accuracy_threshold(result):
    min_accuracy = result("model_comparison", "kind").groupby("kind").accuracy.min()
    assert (
        min_accuracy["nb"] >= 0.9
        and min_accuracy["svm"] >= 0.8
        and min_accuracy["mlp"] >= 0.85
    )


def test_learning_curves_reach_accuracy_threshold(result):
    curves = result("learning_curves", "batch_index")
    assert len(curves) == 3 * 15
    assert (curves.groupby("batch_index").n_holdout.nunique() == 1).all()
    late_accuracy = curves[curves.rows_seen >= 15_000].groupby("kind").accuracy.mean()
    assert late_accuracy["nb"] >= 0.9 and late_accuracy.min() >= 0.8


def test_saved_stream_models_classify_the_test_stream(result):
    scores = result("train_then_evaluate", "kind", "tick")
    totals = (
        scores.assign(n_correct=scores.accuracy * scores.n_records)
        .groupby("kind")
        .sum()
    )
    accuracy = totals.n_correct / totals.n_records
    assert totals.n_records.nunique() == 1 and len(totals) == 4
    assert accuracy["nb"] >= 0.9 and accuracy["svm"] >= 0.65 and accuracy["mlp"] >= 0.8
