"""Classification metrics over the ``label``, ``prediction`` and ``score`` columns.

Each metric starts with a partial aggregation, so only counts are shuffled. Reports are built on
:func:`confusion_counts`, whose results are additive across batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mailtide.functions.labels import CLASSES, IS_FLAGGED, IS_HAM, IS_SPAM
from mailtide.operators.frames import aggregate

REPORT_SCHEMA = "row_kind string, label string, precision double, recall double, f1 double, support bigint"
CONFUSION_CONDITIONS = {
    "tp": f"{IS_SPAM} and {IS_FLAGGED}",
    "fp": f"{IS_HAM} and {IS_FLAGGED}",
    "fn": f"{IS_SPAM} and not {IS_FLAGGED}",
    "tn": f"{IS_HAM} and not {IS_FLAGGED}",
}
OUTCOME_ACCURACY = "try_divide(tp + tn, tp + fp + fn + tn) as accuracy"

# SQL expressions on a classifier's ``score``.
_SIGNED_MARGIN = f"if({IS_SPAM}, score, -score)"
HINGE_LOSS = f"greatest(0d, 1 - {_SIGNED_MARGIN})"
LOG_LOSS = f"greatest(0d, -{_SIGNED_MARGIN}) + log1p(exp(-abs(score)))"
PROBABILITY = "1 / (1 + exp(-score))"
N_CORRECT = "count_if(label = prediction)"
ACCURACY = "avg(double(label = prediction))"

# Round scores before ranking so that identical messages tie.
RANK_DECIMALS = 8
_AUC_BINS_PER_UNIT = 100


def safe_ratio(numerator: str, denominator: str) -> str:
    """Build a SQL division expression that returns 0 when the denominator is 0."""
    return f"ifnull(try_divide({numerator}, {denominator}), 0d)"


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` per group, label and prediction."""
    return aggregate(scored, [*by, "label", "prediction"], "count(*) as n")


def accuracy_totals(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate confusion counts into ``n_flagged``, ``n_rows``, ``n_correct`` and ``accuracy``."""
    return aggregate(
        counts,
        by,
        f"sum(if({IS_FLAGGED}, n, 0)) as n_flagged",
        "sum(n) as n_rows",
        "sum(if(label = prediction, n, 0)) as n_correct",
    ).selectExpr("*", "n_correct / n_rows as accuracy")


def outcome_totals(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate confusion counts into ``tp``, ``fp``, ``fn`` and ``tn``; spam is positive."""
    return aggregate(
        counts,
        by,
        *(
            f"sum(if({cond}, n, 0)) as {name}"
            for name, cond in CONFUSION_CONDITIONS.items()
        ),
    )


def class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per group from confusion counts.

    Each actual or predicted label gets a ``class`` row. The ``macro`` (unweighted mean),
    ``weighted`` (support-weighted mean) and ``accuracy`` (in ``f1``) rows have the label ``all``.
    """
    unpivot_expr = """stack(2, label, n, 0L, if(label = prediction, n, 0L), prediction, 0L, n, 0L)
                    as (name, actual, predicted, hits)"""
    class_metrics = aggregate(
        counts.selectExpr(*by, unpivot_expr),
        [*by, "name"],
        f"{safe_ratio('sum(hits)', 'sum(predicted)')} as precision",
        f"{safe_ratio('sum(hits)', 'sum(actual)')} as recall",
        f"{safe_ratio('2 * sum(hits)', 'sum(actual) + sum(predicted)')} as f1",
        "sum(actual) as support",
    )
    # Every report row is a weighted mean of class rows; accuracy is recall weighted by support.
    weighted_metrics = class_metrics.selectExpr(
        "*",
        """stack(4, 'class', name, 1L, 'macro', 'all', 1L,
                    'weighted', 'all', support, 'accuracy', 'all', support)
           as (row_kind, label, weight)""",
    )
    weighted_mean = "sum(weight * {}) / sum(weight)".format
    return aggregate(
        weighted_metrics,
        [*by, "row_kind", "label"],
        f"if(row_kind = 'accuracy', null, {weighted_mean('precision')}) as precision",
        f"if(row_kind = 'accuracy', null, {weighted_mean('recall')}) as recall",
        f"if(row_kind = 'accuracy', {weighted_mean('recall')}, {weighted_mean('f1')}) as f1",
        "sum(support) as support",
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_mails`` and ``share_of_label`` per label and prediction, including zero counts."""
    class_aggs = (
        f"sum(if(prediction = '{name}', n, 0)) as n_{name}" for name in CLASSES
    )
    cells = ", ".join(f"'{name}', n_{name}, n_{name} / total" for name in CLASSES)
    return aggregate(counts, [*by, "label"], "sum(n) as total", *class_aggs).selectExpr(
        *by,
        "label",
        f"stack({len(CLASSES)}, {cells}) as (prediction, n_mails, share_of_label)",
    )


def roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ``auc``: the fraction of spam-ham pairs in which spam scores higher.

    Ties count as half. To avoid a cross join or a full sort of each group, rounded scores are split
    into bins of at most a million distinct values. Concordant pairs are counted within each bin and
    then across bins.
    """
    keys = ", ".join(by)
    count_exprs = f"count_if({IS_SPAM}) as n_spam", f"count_if({IS_HAM}) as n_ham"
    sum_exprs = "sum(n_spam) as n_spam", "sum(n_ham) as n_ham", "sum(wins) as wins"
    ham_below = "double(sum(n_ham) over (partition by {} order by {}) - n_ham)".format

    counts = aggregate(
        scored, [*by, f"round(score, {RANK_DECIMALS}) as level"], *count_exprs
    )
    binned = counts.selectExpr(
        "*", f"floor(level * {_AUC_BINS_PER_UNIT}) as band"
    ).selectExpr(
        "*", f"n_spam * ({ham_below(f'{keys}, band', 'level')} + n_ham / 2) as wins"
    )
    bin_totals = aggregate(binned, [*by, "band"], *sum_exprs).selectExpr(
        *by, "n_spam", "n_ham", f"wins + n_spam * {ham_below(keys, 'band')} as wins"
    )
    return aggregate(bin_totals, by, *sum_exprs).selectExpr(
        *by, "n_spam", "n_ham", "try_divide(wins, double(n_spam) * n_ham) as auc"
    )


def threshold_sweep(df: DataFrame) -> DataFrame:
    """Compute confusion counts and rates for ``probability > threshold`` at 1%, 2%, ... 99%."""
    nearest_pct = "int(rint(probability * 100))"
    max_exceeded_pct = (
        f"{nearest_pct} - int(probability <= {nearest_pct} / 100) as level"
    )
    count_exprs = f"count_if({IS_SPAM}) as n_spam", f"count_if({IS_HAM}) as n_ham"
    zero_counts = df.sparkSession.sql("select 0 as level, 0L as n_spam, 0L as n_ham")
    histogram = aggregate(df, [max_exceeded_pct], *count_exprs).unionByName(zero_counts)
    return aggregate(
        histogram.selectExpr("*", "explode(sequence(1, 99)) as threshold_pct"),
        ["threshold_pct"],
        "sum(if(level >= threshold_pct, n_spam, 0)) as tp",
        "sum(if(level >= threshold_pct, n_ham, 0)) as fp",
        "sum(if(level < threshold_pct, n_spam, 0)) as fn",
        "sum(if(level < threshold_pct, n_ham, 0)) as tn",
    ).selectExpr(
        "*",
        f"{safe_ratio('tp', 'tp + fp')} as precision",
        f"{safe_ratio('tp', 'tp + fn')} as recall",
        f"{safe_ratio('fp', 'fp + tn')} as false_positive_rate",
    )


def score_quantiles(
    scored: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate ``score`` at each ``pct`` per group with a mergeable sketch (0.01% rank error)."""
    fractions = ", ".join(f"{percent / 100}d" for percent in percents)
    quantiles_expr = f"percentile_approx(score, array({fractions}), 10000) as scores"
    unpivot = f"inline(arrays_zip(array({', '.join(map(str, percents))}), scores)) as (pct, score)"
    grouped = aggregate(scored, by, "count(*) as n_examples", quantiles_expr)
    return grouped.selectExpr(*by, "n_examples", unpivot).select(
        *by, "pct", "n_examples", "score"
    )
