"""Map-side partial aggregation, the first step of every aggregation over terms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailtide.functions.features import FeatureSettings
from mailtide.functions.occurrences import hash_to_buckets, find_terms
from mailtide.operators.frames import arrow_schema

_TOTALS = """term string, bucket int, occurrences bigint, share double,
             n_mails bigint, n_bucket_mails bigint"""


def partial_term_totals(
    mails: DataFrame, settings: FeatureSettings, key: str = "0"
) -> DataFrame:
    """Compute partial totals per ``key`` (a SQL expression) and ``term`` for each Arrow batch.

    This returns about a tenth of the rows that exploding every message would; callers must sum
    them. Each row has the term's ``bucket``, ``occurrences``, ``share`` (the sum of its relative
    frequency in each mail), ``n_mails`` (document frequency) and ``n_bucket_mails`` (which counts a
    mail under only one of its terms per bucket). Rows with a null term hold the key's total mail
    count in ``n_mails``.
    """
    keyed = mails.selectExpr(f"{key} as key", "message")
    ddl = f"key {keyed.dtypes[0][1]}, {_TOTALS}"
    schema = arrow_schema(ddl)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].dictionary_encode("encode")
            mail_counts = {"key": keys.dictionary, "n_mails": np.bincount(keys.indices)}
            null_cols = dict.fromkeys(schema.names, pa.nulls(len(keys.dictionary)))
            yield pa.record_batch(null_cols | mail_counts, schema)
            yield pa.record_batch(
                _count_terms(keys, batch["message"], settings), schema
            )

    return keyed.mapInArrow(aggregate_batches, ddl)


def _count_terms(
    keys: pa.DictionaryArray, texts: pa.Array, settings: FeatureSettings
) -> dict:
    row_ids, term_ids, vocabulary = find_terms(texts, settings.stop_words)
    buckets = hash_to_buckets(vocabulary, settings.n_buckets)
    n_terms = len(vocabulary)

    # Deduplicate (mail, term) pairs, sorted so that a mail's terms in one bucket are adjacent.
    bucket_order = np.argsort(buckets)
    pairs, counts = np.unique(
        row_ids * n_terms + np.argsort(bucket_order)[term_ids], return_counts=True
    )
    mails = pairs // n_terms
    terms = bucket_order[pairs % n_terms]
    is_first_in_bucket = (
        np.diff(mails * settings.n_buckets + buckets[terms], prepend=-1) != 0
    )

    groups = pa.array(
        keys.indices.to_numpy()[mails] * np.int64(n_terms) + terms
    ).dictionary_encode()
    group_keys, group_terms = np.divmod(groups.dictionary.to_numpy(), n_terms)
    group_ids = groups.indices.to_numpy().astype(np.intp)
    return {
        "key": keys.dictionary.take(group_keys),
        "term": vocabulary.take(group_terms),
        "bucket": buckets[group_terms],
        "occurrences": np.bincount(group_ids, counts),
        "share": np.bincount(group_ids, counts / np.bincount(row_ids)[mails]),
        "n_mails": np.bincount(group_ids),
        "n_bucket_mails": np.bincount(group_ids, is_first_in_bucket),
    }
