import numpy as np
import pytest
from pytest import approx

from mailtide.operators import metrics
from tests.helpers import rows


def collect_class_report(spark, counts):
    df = spark.createDataFrame(counts, "label string, prediction string, n bigint")
    return {row[:2]: row[2:] for row in metrics.class_report(df).collect()}


def test_class_report_matches_known_values(spark):
    report = collect_class_report(
        spark, [("0", "0", 1378), ("0", "1", 51), ("1", "1", 1571)]
    )
    assert report == {
        ("class", "0"): approx((1.0, 0.9643, 0.9818, 1429), abs=5e-5),
        ("class", "1"): approx((0.9686, 1.0, 0.9840, 1571), abs=5e-5),
        ("accuracy", "all"): approx((None, None, 0.9830, 3000), abs=5e-5),
        ("macro", "all"): approx((0.9843, 0.9822, 0.9829, 3000), abs=5e-5),
        ("weighted", "all"): approx((0.9835, 0.9830, 0.9830, 3000), abs=5e-5),
    }


def test_classes_without_support_or_predictions_score_zero(spark):
    report = collect_class_report(spark, [("0", "0", 2), ("all", "1", 2)])
    assert report["class", "all"] == (0, 0, 0, 2)
    assert report["class", "1"] == (0, 0, 0, 0)
    assert report["macro", "all"] == approx((1 / 3, 1 / 3, 1 / 3, 4))


@pytest.mark.parametrize("spread", [0.001, 0.05, 30])
def test_auc_equals_fraction_of_correctly_ranked_pairs(spark, spread):
    rng = np.random.default_rng(0)
    spam, ham = (
        (rng.normal(mean, 1, 200).round(1) * spread).round(8) for mean in (1, 0)
    )
    scored_rows = [
        ("a", label, float(s))
        for label, group in (("1", spam), ("0", ham))
        for s in group
    ]
    df = spark.createDataFrame(
        [*scored_rows, ("b", "1", 0.0)], ["model", "label", "score"]
    )
    expected = (np.sign(spam[:, np.newaxis] - ham).mean() + 1) / 2
    actual = rows(metrics.roc_auc(df, ["model"]))
    assert actual == [("a", 200, 200, approx(expected)), ("b", 1, 0, None)]


def test_probability_equal_to_threshold_is_not_flagged(spark):
    thresholds = np.arange(101) / 100
    probabilities = np.concatenate(
        [thresholds, np.nextafter(thresholds, 1), np.nextafter(thresholds, 0)]
    )
    df = spark.createDataFrame(
        [("1", p) for p in probabilities.tolist()], ["label", "probability"]
    )
    true_positives = dict(
        metrics.threshold_sweep(df).select("threshold_pct", "tp").collect()
    )
    assert true_positives == {
        percent: (probabilities > percent / 100).sum() for percent in range(1, 100)
    }


def test_losses_stay_finite_at_extreme_scores(spark):
    df = spark.createDataFrame([("0", 1000.0), ("1", 1000.0)], ["label", "score"])
    losses_df = df.selectExpr(
        "label", metrics.LOG_LOSS, metrics.HINGE_LOSS, metrics.PROBABILITY
    )
    assert rows(losses_df) == [("0", 1000, 1001, 1), ("1", 0, 0, 1)]
