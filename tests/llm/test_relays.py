"""Test hash queries routed through relays, the code path used for very large corpora."""

import numpy as np
import pyarrow as pa
import pytest

from mailtide.llm import arrays, exchange
from mailtide.llm.exchange import MESSAGE_SCHEMA, HashExchange, HashQuery
from mailtide.llm.near_dedup import cluster_near_duplicates
from mailtide.llm.substring_dedup import remove_repeated_windows
from mailtide.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import inject_task_failures
from tests.llm import brute_force

N_BLOCKS = 100


@pytest.fixture(autouse=True)
def few_direct_buckets(monkeypatch):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 3)


def test_block_fan_out_and_hot_key_fan_in_equal_sqrt_of_block_count(spark):
    """Each block queries hash 0 and its own unique hashes. Replies count the records per group."""
    count_query = HashQuery(
        lambda _, groups: groups.spread(groups.sizes), "u8", reply="u1", final=255
    )
    hash_exchange = HashExchange(count_query, N_BLOCKS)
    block_hashes = arrays.mix64(np.arange(1, 500 * N_BLOCKS + 1)).reshape(N_BLOCKS, -1)
    requests = [
        hash_exchange.ask(n, np.sort(np.insert(block_hashes[n], 0, 0)), bytes([n]))
        for n in range(N_BLOCKS)
    ]
    assert {messages.num_rows for messages in requests} == {10}

    replies_df = hash_exchange.answer(
        spark.createDataFrame(pa.concat_tables(requests), MESSAGE_SCHEMA)
    )
    replies = replies_df.toArrow()
    for block in range(N_BLOCKS):
        block_replies = replies.filter(replies["block"].to_numpy() == block)
        assert hash_exchange.replies(block_replies).tolist() == [10] + [1] * 500
        assert hash_exchange.memo(block_replies) == bytes([block])
    assert (
        "ReusedExchange" in replies_df._jdf.queryExecution().executedPlan().toString()
    )


def test_merged_counts_saturate_instead_of_overflowing():
    query = HashQuery(lambda _, groups: groups.sizes, fields={"count": ("u1", np.add)})
    records = np.array([(7, 200), (7, 57), (9, 3)], query.record("u8"))
    assert query.merged(records, arrays.HashGroups(records["key"]))[
        "count"
    ].tolist() == [255, 3]


@pytest.mark.parametrize("crowd", [2, 64])
def test_repeated_bytes_match_brute_force(odd_docs, odd_rows, crowd):
    rows = remove_repeated_bytes(odd_docs, crowd=crowd, block_bytes=20_000).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in rows
    ]
    assert sorted(actual) == brute_force.repeated_bytes(odd_rows, 200)


def test_repeated_windows_match_brute_force_with_task_retries(odd_docs, odd_rows):
    actual = remove_repeated_windows(inject_task_failures(odd_docs), block_bytes=50_000)
    assert sorted(actual.collect()) == brute_force.repeated_windows(odd_rows, 13)


def test_near_duplicate_clusters_match_brute_force(odd_docs, odd_rows):
    shingle_sets = [
        (i, brute_force.make_shingles(text))
        for i, text in brute_force.drop_null_ids(odd_rows)
    ]
    actual = cluster_near_duplicates(odd_docs, block_bytes=20_000).select(
        "doc_id", "component_id"
    )
    assert dict(actual.collect()) == brute_force.similarity_components(shingle_sets, 75)
