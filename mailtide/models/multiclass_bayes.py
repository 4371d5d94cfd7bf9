"""Multiclass naive Bayes with the model stored as a table.

With one class per distinct label, the model size is unbounded, so it is not always safe to
broadcast. Parameters are stored as rows and prediction is a join. Spark chooses a broadcast join
only if the stored table is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mailtide.models.base import TIE_TOLERANCE
from mailtide.models.naive_bayes import ROW_BUCKET, explode_features, feature_sums
from mailtide.operators.frames import aggregate

# Salt values per bucket, to reduce join skew on frequent buckets.
_NUM_SALTS = 16


def fit(examples: DataFrame, width: int) -> DataFrame:
    """Compute ``log_prob`` per ``candidate`` class and ``bucket``, and ``log_prior`` per class.

    The priors are unnormalized, which does not affect predictions.
    """
    is_count = f"bucket = {ROW_BUCKET}"
    # Expand each class's count row with a zero per bucket so that unseen buckets also get a row.
    padded = feature_sums(examples, "label").selectExpr(
        "*",
        f"explode(sequence(bucket, if({is_count}, {width - 1}, bucket))) as any_bucket",
    )
    dense = aggregate(
        padded,
        ["label", "any_bucket as bucket"],
        "sum(if(bucket = any_bucket, total, 0)) as total",
    )
    class_total = f"sum(if({is_count}, 0, total + 1)) over (partition by label)"
    return dense.selectExpr(
        "label as candidate",
        "bucket",
        f"ln(sum(if({is_count}, total, 0)) over (partition by label)) as log_prior",
        f"ln((total + 1) / {class_total}) as log_prob",
    ).filter(f"not {is_count}")


def explode_salted_entries(df: DataFrame, key: str, width: int) -> DataFrame:
    """Explode features into ``bucket`` and ``weight`` rows, with a ``salt`` to reduce join skew.

    Each row gets an extra zero-weight entry in a bucket chosen by hashing its key, so the join
    does not drop rows without terms.
    """
    is_sentinel = f"bucket = {ROW_BUCKET}"
    return explode_features(df, key, "label").selectExpr(
        key,
        "label",
        f"if({is_sentinel}, int(pmod(xxhash64({key}), {width})), bucket) as bucket",
        f"pmod(hash({key}), {_NUM_SALTS}) as salt",
        f"if({is_sentinel}, 0, weight) as weight",
    )


def predict(df: DataFrame, key: str, model: DataFrame, width: int) -> DataFrame:
    """Return each row's ``prediction`` under both a learned and a uniform ``prior``.

    ``key`` must be unique. A broadcast join keeps a row's entries in one partition, so only its
    class scores are shuffled. Ties go to the first class in code point order.
    """
    salted_model = model.selectExpr(
        "*", f"explode(sequence(0, {_NUM_SALTS - 1})) as salt"
    )
    scores = aggregate(
        explode_salted_entries(df, key, width).join(salted_model, ["bucket", "salt"]),
        [key, "label", "candidate"],
        "sum(weight * log_prob) as uniform",
        "sum(weight * log_prob) + max(log_prior) as learned",
    ).unpivot([key, "label", "candidate"], ["learned", "uniform"], "prior", "score")
    with_max_score = scores.selectExpr(
        "*", f"max(score) over (partition by {key}, prior) as best"
    )
    top_candidates = with_max_score.filter(f"score >= best - {TIE_TOLERANCE}")
    return aggregate(
        top_candidates, [key, "label", "prior"], "min(candidate) as prediction"
    )
