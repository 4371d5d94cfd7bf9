"""Term-level reports that cannot be derived from hashed features alone.

Terms are pre-aggregated within each task, so one that occurs in every mail costs no more to shuffle
than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, lower

from mailtide.functions import text
from mailtide.functions.features import FeatureSettings
from mailtide.operators.frames import aggregate, create_small_dataframe, spread
from mailtide.operators.term_totals import partial_term_totals

# Summing eight HyperLogLog sketches of 2^12 registers each gives a standard error of 0.6%.
_SKETCHES, _SKETCH_BITS = 8, 12
TOP_TERM = "min_by(term, struct(-occurrences, term)) filter (where term is not null) as top_term"


def stop_word_hits(mails: DataFrame, stop_words: text.StopWords) -> DataFrame:
    """Count the removed occurrences and affected mails for each stop word."""
    normalized = lower(text.strip_punctuation(col("message")))
    tokens = col("tokens")
    filtered_tokens = F.filter(
        tokens, lambda token: ~text.is_stop_word(token, stop_words.token)
    )
    terms = text.extract_terms(text.join_tokens(filtered_tokens))
    matches_by_list = create_map(
        lit("token"),
        F.filter(tokens, lambda token: text.is_stop_word(token, stop_words.token)),
        lit("term"),
        F.filter(terms, lambda term: text.is_stop_word(term, stop_words.term)),
    )
    matches = (
        spread(mails)
        .select(text.split_whitespace(normalized).alias("tokens"))
        .select(explode(matches_by_list).alias("list_name", "words"))
        .selectExpr("*", "size(words) as n_drops")
        # Emit every occurrence, then each distinct word once, to count mails without needing IDs.
        .selectExpr(
            "*", "posexplode(concat(words, array_distinct(words))) as (place, word)"
        )
        .selectExpr("list_name", "word", "place < n_drops as is_drop")
    )
    word_rows = [
        (name, word, None) for name, words in vars(stop_words).items() for word in words
    ]
    schema = "list_name string, word string, is_drop boolean"
    all_stop_words = create_small_dataframe(mails.sparkSession, word_rows, schema)
    return aggregate(
        matches.unionByName(all_stop_words),
        ["list_name", "word"],
        "count_if(is_drop) as n_dropped",
        "count_if(not is_drop) as n_mails",
    )


def hash_collisions(mails: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return term, occurrence and mail counts and the top term per bucket, including empty ones."""
    term_totals = aggregate(
        partial_term_totals(spread(mails), settings).filter("term is not null"),
        ["bucket", "term"],
        "sum(occurrences) as occurrences",
        "sum(n_bucket_mails) as n_mails",
    )
    all_buckets = mails.sparkSession.range(
        settings.n_buckets, numPartitions=1
    ).selectExpr(
        "int(id) as bucket",
        "string(null) as term",
        "0L as occurrences",
        "0L as n_mails",
    )
    return aggregate(
        term_totals.unionByName(all_buckets),
        ["bucket"],
        "count(term) as n_terms",
        "sum(occurrences) as occurrences",
        "sum(n_mails) as n_mails",
        TOP_TERM,
        "try_divide(max(occurrences), sum(occurrences)) as top_share",
    )


def vocabulary_growth(mails: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Count occurrences and estimate batch and cumulative distinct terms per ``batch_no``.

    Only HyperLogLog sketches are shuffled, never terms. Each sketch covers a disjoint set of
    buckets, so the cumulative unions are independent and their estimates can be summed.
    """
    # Replicate the null-term row to every sketch so that even a tiny batch has all of them.
    sketch_ids = (
        f"if(term is null, sequence(0, {_SKETCHES - 1}), array(bucket % {_SKETCHES}))"
    )
    partial_totals = partial_term_totals(spread(mails), settings, "batch_no")
    sketches = aggregate(
        partial_totals.selectExpr("*", f"explode({sketch_ids}) as sketch_no"),
        ["key as batch_no", "sketch_no"],
        "sum(occurrences) as occurrences",
        f"hll_sketch_agg(term, {_SKETCH_BITS}) as sketch",
    )
    cumulative = "hll_union_agg(sketch) over (partition by sketch_no order by batch_no) as so_far"
    return aggregate(
        sketches.selectExpr("*", cumulative),
        ["batch_no"],
        "ifnull(sum(occurrences), 0) as occurrences",
        "sum(hll_sketch_estimate(sketch)) as batch_terms",
        "sum(hll_sketch_estimate(so_far)) as total_terms",
    )
