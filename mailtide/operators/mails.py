"""Validate archived mail and prepare it for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline

from mailtide.functions.features import FeatureSettings, hashed_features, term_counts
from mailtide.functions.labels import HAS_KNOWN_LABEL, encode_label
from mailtide.functions.vectors import pack_vector
from mailtide.operators.frames import aggregate, spread


def with_label(mails: DataFrame) -> DataFrame:
    return mails.withColumn("label", encode_label(col("label_raw")))


def with_status(mails: DataFrame) -> DataFrame:
    """Add the encoded ``label`` and a ``status`` with the first failed validation, or ``ok``."""
    status_expr = f"""
        case when subject is null then 'null_subject'
             when message is null then 'null_message'
             when label is null then 'null_label'
             when not {HAS_KNOWN_LABEL} then 'unknown_label'
             else 'ok'
        end as status"""
    return with_label(mails).selectExpr("*", status_expr)


def valid_mails(mails: DataFrame) -> DataFrame:
    """Return mails with a non-null subject, message and raw label, including unknown labels."""
    is_complete = (
        "subject is not null and message is not null and label_raw is not null"
    )
    return with_label(mails.filter(is_complete))


def examples(mails: DataFrame) -> DataFrame:
    """Return valid mails labelled as spam or ham."""
    return valid_mails(mails).filter(HAS_KNOWN_LABEL)


def with_features(
    df: DataFrame, settings: FeatureSettings, text_col: str = "message"
) -> DataFrame:
    """Add ``features``, the hashed term vector of a text column."""
    return spread(df).withColumn("features", hashed_features(col(text_col), settings))


def select_model_input(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select the given columns and packed ``features`` to minimize storage and cache size."""
    return df.select(*cols, pack_vector(col("features")).alias("features"))


def explode_terms(df: DataFrame, settings: FeatureSettings, *cols: str) -> DataFrame:
    """Return ``bucket``, ``occurrences`` and ``first_position`` per mail and distinct term."""
    return spread(df).select(*cols, inline(term_counts(col("message"), settings)))


def classes_per_batch(mails: DataFrame) -> DataFrame:
    """Return each label's index, count and share per ``batch_no``, flagging its first batch."""
    return aggregate(mails, ["batch_no", "label"], "count(*) as n_mails").selectExpr(
        "batch_no",
        "label",
        "row_number() over (partition by batch_no order by label) - 1 as class_index",
        "n_mails",
        "n_mails / sum(n_mails) over (partition by batch_no) as share",
        "batch_no = min(batch_no) over (partition by label) as is_new",
    )
