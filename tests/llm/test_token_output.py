"""Test that the token store and packed sequences preserve the tokenizer library's token IDs."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from mailtide.llm.packing import pack_documents
from mailtide.llm.token_store import read_documents, read_range, write_token_store
from tests.helpers import inject_task_failures
from tests.llm import brute_force


def unpack(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def encoded(odd_rows, encode):
    return [
        (doc_id, encode(text))
        for doc_id, text in sorted(brute_force.drop_null_ids(odd_rows))
    ]


@pytest.fixture(scope="module")
def store(spark, odd_docs, tokenizer_path, tmp_path_factory):
    """Write a token store with several multi-shard partitions, using tasks that fail once."""
    path = str(tmp_path_factory.mktemp("tokens"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_store(
        inject_task_failures(odd_docs),
        path,
        tokenizer_path,
        end_id=2,
        shard_bytes=20_000,
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return path


def test_documents_round_trip_in_order(spark, store, encoded):
    rows = read_documents(spark, store).collect()
    rows.sort(key=lambda row: row.start)
    assert [(row.doc_id, unpack(row.ids)) for row in rows] == encoded
    sizes = [len(ids) for _, ids in encoded]
    assert [(row.start, row.n_tokens) for row in rows] == list(
        zip(np.cumsum([0, *sizes]), sizes)
    )
    total_bytes_expr = (
        "sum(length(sequence) + length(rules) + length(expansion_lengths))"
    )
    shard_stats_df = spark.read.parquet(f"{store}/shards").selectExpr(
        "count(distinct part)", total_bytes_expr
    )
    n_parts, n_bytes = shard_stats_df.first()
    assert n_parts > 1 and n_bytes < 1.5 * sum(sizes)


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1), (5000, 5000), (4321, 310_000), (9, 10**9)]
)
def test_read_range_returns_requested_tokens(spark, store, encoded, start, stop):
    chunks = sorted(read_range(spark, store, start, stop).collect())
    expected = [token_id for _, ids in encoded for token_id in ids][start:stop]
    assert unpack(b"".join(chunk.ids for chunk in chunks)) == expected


def test_empty_store_is_readable_and_rejects_overwrite(
    spark, no_docs, tokenizer_path, tmp_path
):
    write_token_store(no_docs, str(tmp_path), tokenizer_path, end_id=2)
    assert read_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(no_docs, str(tmp_path), tokenizer_path, end_id=2)


def test_packs_every_token_once_with_little_padding(odd_docs, encoded, tokenizer_path):
    options = {"end_id": 2, "capacity": 512, "block_bytes": 400_000}
    chunks = pack_documents(
        inject_task_failures(odd_docs), tokenizer_path, **options
    ).collect()
    actual = [
        (chunk.doc_id, chunk.doc_tokens, pos, token_id)
        for chunk in chunks
        for pos, token_id in enumerate(unpack(chunk.ids), chunk.start)
    ]
    expected = [
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    ]
    assert sorted(actual) == sorted(expected)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset == sequence_lengths[chunk.sequence_id]
            and len(chunk.ids) == 4 * chunk.length > 0
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 512 and len(expected) >= 0.98 * 512 * len(
        sequence_lengths
    )


def test_packing_handles_empty_input(no_docs, tokenizer_path):
    assert pack_documents(no_docs, tokenizer_path, end_id=2).collect() == []
