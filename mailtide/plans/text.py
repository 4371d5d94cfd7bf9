"""Text preprocessing, feature extraction and vocabulary reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, size

from mailtide.functions import text, vectors
from mailtide.operators import vocabulary
from mailtide.operators.frames import spread
from mailtide.operators.mails import explode_terms, with_features
from mailtide.sources.catalog import Catalog
from mailtide.sources.scratch import resolve_job_folder
from mailtide.sources.sinks import AppendTable
from mailtide.streaming.frequent_terms import FrequentTerms
from mailtide.streaming.landing import FeatureLandingJob


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation and stop words from each message, keeping its subject and encoded label."""
    catalog = Catalog(spark, data_dir)
    tokens = text.clean_tokens(col("message"), catalog.settings.stop_words)
    cleaned = spread(catalog.valid_mails("train_mails")).withColumn("tokens", tokens)
    return cleaned.select(
        "mail_id",
        "subject",
        "label",
        text.join_tokens(col("tokens")).alias("clean_message"),
        size("tokens").alias("n_tokens"),
    )


def text_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message after every preprocessing step, for debugging term extraction."""
    catalog = Catalog(spark, data_dir)
    stop_words = catalog.settings.stop_words
    preprocessed = (
        spread(catalog.valid_mails("train_mails"))
        .withColumn("unpunctuated", text.strip_punctuation(col("message")))
        .withColumn("tokens", text.split_whitespace(col("unpunctuated")))
        .withColumn(
            "kept_tokens", text.remove_stop_words(col("tokens"), stop_words.token)
        )
        .withColumn("terms", text.extract_terms(text.join_tokens(col("kept_tokens"))))
        .withColumn("kept_terms", text.remove_stop_words(col("terms"), stop_words.term))
    )
    array_cols = ("tokens", "kept_tokens", "terms", "kept_terms")
    string_cols = (text.join_tokens(col(name)).alias(name) for name in array_cols)
    return preprocessed.select("mail_id", "unpunctuated", *string_cols)


def message_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's distinct terms with their counts and first positions."""
    catalog = Catalog(spark, data_dir)
    terms = explode_terms(
        catalog.valid_mails("train_mails"), catalog.settings, "mail_id"
    )
    return terms.select("mail_id", "term", "occurrences", "first_position")


def message_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's non-zero hash buckets with their counts and normalised weights."""
    catalog = Catalog(spark, data_dir)
    raw_count_settings = replace(catalog.settings, normalise=False)
    count_vectors = with_features(
        catalog.valid_mails("train_mails"), raw_count_settings
    )
    features = col("features")
    return (
        count_vectors.withColumn("total", vectors.total(features))
        .select(
            "mail_id",
            "total",
            inline(vectors.vector_entries(features)).alias("bucket", "count"),
        )
        .selectExpr(
            "mail_id", "bucket", "int(count) as occurrences", "count / total as weight"
        )
    )


def labeled_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store the archive as labelled feature vectors for reuse, and summarise each stored vector."""
    mail_features = Catalog(spark, data_dir).mail_features("train_mails")
    schema = (
        f"mail_id bigint, batch_no int, label string, features {vectors.VECTOR_TYPE}"
    )
    table = AppendTable(spark, f"{resolve_job_folder(spark, out)}/features", schema)
    return _summarise_vectors(table.add_run(mail_features))


def feature_stream_to_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store the training stream as labelled feature vectors, and summarise each stored vector."""
    catalog = Catalog(spark, data_dir)
    job = FeatureLandingJob(spark, resolve_job_folder(spark, out), catalog.settings)
    return _summarise_vectors(job.drain(catalog.stream("train_lines")).features.read())


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much text is removed by each entry in the two stop word lists."""
    catalog = Catalog(spark, data_dir)
    return vocabulary.stop_word_hits(
        catalog.valid_mails("train_mails"), catalog.settings.stop_words
    )


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terms in each hash bucket to assess collisions and interpret model weights."""
    catalog = Catalog(spark, data_dir)
    return vocabulary.hash_collisions(
        catalog.valid_mails("train_mails"), catalog.settings
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative number of distinct terms per batch to help size the hash space."""
    catalog = Catalog(spark, data_dir)
    return vocabulary.vocabulary_growth(
        catalog.valid_mails("train_mails"), catalog.settings
    )


def approx_frequent_terms_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find terms with a frequency of at least 0.1% in the training stream's spam or ham."""
    catalog = Catalog(spark, data_dir)
    job = FrequentTerms(spark, resolve_job_folder(spark, out), catalog.settings)
    return job.drain(catalog.stream("train_lines")).frequent()


def _summarise_vectors(df: DataFrame) -> DataFrame:
    summary_cols = {
        "n_buckets": size("features.indices"),
        "top_bucket": vectors.vector_argmax(col("features")),
        "squared_length": vectors.squared_length(col("features")),
    }
    return df.withColumns(summary_cols).drop("features")
