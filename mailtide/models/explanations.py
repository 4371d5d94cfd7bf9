"""Explain models by mapping their hashed features back to the original terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, transform, try_divide, zeroifnull

from mailtide.functions.features import FeatureSettings, term_counts
from mailtide.functions.labels import HAM, IS_HAM, IS_SPAM, SPAM
from mailtide.functions.literals import array_literal
from mailtide.models.kmeans import KMeans
from mailtide.models.linear_svm import LinearSvm
from mailtide.models.scoring import score
from mailtide.operators.frames import aggregate, spread
from mailtide.operators.mails import with_features
from mailtide.operators.ordering import top_per_group
from mailtide.operators.term_totals import partial_term_totals
from mailtide.operators.vocabulary import TOP_TERM
from mailtide.sources.scratch import ScratchDir


def top_buckets_by_label(
    examples_df: DataFrame, settings: FeatureSettings, limit: int
) -> DataFrame:
    """Return each label's top buckets by naive Bayes log-likelihood ratio, with their top term."""
    partial_totals_df = partial_term_totals(spread(examples_df), settings, "label")
    per_term_df = aggregate(
        partial_totals_df.filter("term is not null").withColumnRenamed("key", "label"),
        ["bucket", "term"],
        "sum(occurrences) as occurrences",
        f"sum(if({IS_SPAM}, share, 0)) as spam",
        f"sum(if({IS_HAM}, share, 0)) as ham",
    )
    per_bucket_df = aggregate(
        per_term_df, ["bucket"], TOP_TERM, "sum(spam) as spam", "sum(ham) as ham"
    )
    log_prob = "ln(({0} + 1) / (sum({0}) over (partition by label) + {1}))".format
    log_ratio = f"{log_prob('spam', settings.n_buckets)} - {log_prob('ham', settings.n_buckets)}"
    per_label_df = per_bucket_df.selectExpr(
        "*", f"stack(2, '{SPAM}', 1, '{HAM}', -1) as (label, sign)"
    )
    scored_df = per_label_df.selectExpr("*", f"{log_ratio} as log_ratio")
    top_df = top_per_group(
        scored_df, ["label"], "round(sign * log_ratio, 9) desc, bucket", limit
    )
    return top_df.select("label", "place", "bucket", "log_ratio", "top_term")


def top_terms_by_cluster(
    mails_df: DataFrame,
    settings: FeatureSettings,
    model: KMeans,
    limit: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return each cluster's top terms by relative document frequency inside minus outside it."""
    assigned_df = score(with_features(mails_df, settings), model)
    partial_totals_df = partial_term_totals(assigned_df, settings, "int(prediction)")
    clusters = range(len(model.centres))
    cluster_sums_sql = ", ".join(
        f"sum(if(key = {cluster}, n_mails, 0))" for cluster in clusters
    )
    agg_exprs = f"array({cluster_sums_sql}) as in_cluster", "sum(n_mails) as in_all"
    counts_df = scratch.store(aggregate(partial_totals_df, ["term"], *agg_exprs))

    mail_totals = counts_df.filter("term is null").collect()
    cluster_sizes = mail_totals[0].in_cluster if mail_totals else [0] * len(clusters)
    cluster_size = array_literal(cluster_sizes, "bigint")[col("cluster")]
    n_mails = col("n_mails")
    other_share = try_divide(col("in_all") - n_mails, sum(cluster_sizes) - cluster_size)
    gaps_df = (
        counts_df.selectExpr(
            "term", "in_all", "posexplode(in_cluster) as (cluster, n_mails)"
        )
        .filter("term is not null and n_mails > 0")
        .withColumn("share_gap", n_mails / cluster_size - zeroifnull(other_share))
    )
    top_df = top_per_group(
        gaps_df, ["cluster"], "round(share_gap, 9) desc, term", limit
    )
    return top_df.select("cluster", "place", "term", "n_mails", "share_gap")


def explain_spam_verdicts(
    mails_df: DataFrame, settings: FeatureSettings, model: LinearSvm, limit: int
) -> DataFrame:
    """Return the terms contributing most to each spam prediction's margin, without a shuffle."""
    weights = array_literal(model.weights.tolist(), "double")
    contributions = transform(
        term_counts(col("message"), settings),
        lambda term: term.withField("push", term["share"] * weights[term["bucket"]]),
    )
    margin = (
        f"aggregate(parts, {model.intercept!r}d, (total, part) -> total + part.push)"
    )
    ranked = """sort_array(transform(filter(parts, part -> part.push > 0), part ->
                    struct(-round(part.push, 12) as rank, part.term as term, part.push as push)))"""
    top_terms = f"posexplode(if({margin} > 0, slice({ranked}, 1, {limit}), null)) as (index, part)"
    return (
        spread(mails_df)
        .select("mail_id", contributions.alias("parts"))
        .selectExpr("mail_id", top_terms)
        .selectExpr(
            "mail_id", "index + 1 as place", "part.term", "part.push as contribution"
        )
    )
