"""Look up corpus-wide aggregates for the hashes in each block.

This is equivalent to ``groupBy(hash)`` and a join back, with a fraction of the shuffle. A block
sends one request per *distinct* hash. Records are packed into one row per block and hash *bucket*.
Replies are returned in request order, so they need no keys.

With a very large number of buckets, each row would hold very few records, and a hot key would send
one record from every block to the same bucket. Requests are then routed through *relays*, each of
which pre-aggregates the requests of a group of blocks for a range of buckets. Both the rows sent per
block and the records per hash in a task grow only with the square root of the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from mailtide.llm.arrays import HashGroups, to_binary_array, run_start_mask, mix64
from mailtide.llm.corpus import by_number
from mailtide.llm.words import text_bytes

MESSAGE_SCHEMA = "bucket int, block int, records binary, memo binary"
# Up to this many buckets, each row still packs a few dozen of a block's records.
MAX_FAN_OUT = 16_384


@dataclass(frozen=True)
class HashQuery:
    """A per-hash query. ``decide(records, groups)`` computes replies from records grouped by key.

    A record's ``key`` holds the low bits of the hash; 32 bits are enough when a rare collision only
    causes extra work. ``fields`` maps each additional field to its integer dtype and the ufunc that
    relays use to aggregate it. A reply of at least ``final`` is valid regardless of any other
    records, so a relay may compute it from its local records alone.
    """

    decide: Callable[[np.ndarray, HashGroups], np.ndarray]
    key: DTypeLike = "u4"
    fields: Mapping[str, tuple[DTypeLike, np.ufunc]] = field(default_factory=dict)
    reply: DTypeLike = bool
    final: int = 1

    def record(self, key: DTypeLike) -> np.dtype:
        return np.dtype(
            [("key", key), *((name, dtype) for name, (dtype, _) in self.fields.items())]
        )

    def merged(self, records: np.ndarray, groups: HashGroups) -> dict[str, np.ndarray]:
        """Aggregate each field per group. Sums saturate at the maximum value of the field's dtype."""
        return {
            name: np.minimum(
                groups.reduce(agg_func, records[name]), np.iinfo(dtype).max
            )
            for name, (dtype, agg_func) in self.fields.items()
        }


@dataclass(frozen=True)
class _MessageChannel:
    """Serializes records of one dtype into messages, bucketed by the high bits of their hashes."""

    record: np.dtype
    n_buckets: int

    def pack(
        self,
        sender: int,
        hashes: np.ndarray,
        fields: Mapping[str, np.ndarray],
        memo: bytes = b"",
    ) -> pa.Table:
        records = np.empty(len(hashes), self.record)
        for name, values in {"key": hashes, **fields}.items():
            records[name] = values
        buckets = ((hashes >> 32) * np.uint64(self.n_buckets) >> 32).astype(np.int32)
        starts = np.flatnonzero(run_start_mask(buckets))
        memo_offsets = np.minimum(np.arange(len(starts) + 1), 1) * len(memo)
        return pa.table(
            {
                "bucket": buckets[starts],
                "block": np.full(len(starts), sender, np.int32),
                "records": to_binary_array(records, np.append(starts, len(records))),
                "memo": to_binary_array(np.frombuffer(memo, np.uint8), memo_offsets),
            }
        )

    def unpack(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated records of all messages and each message's offset into them."""
        content, offsets = text_bytes(messages["records"])
        return np.frombuffer(content, self.record), offsets // self.record.itemsize


class HashExchange:
    """Evaluates a :class:`HashQuery` over hashes range-partitioned into ``n_buckets`` buckets."""

    def __init__(self, query: HashQuery, n_buckets: int):
        self._question = query
        self._first_hop = self._last_hop = _MessageChannel(
            query.record(query.key), n_buckets
        )
        if n_buckets > MAX_FAN_OUT:
            self._first_hop = _MessageChannel(query.record("u8"), math.isqrt(n_buckets))

    @classmethod
    def for_repeats(cls, n_buckets: int, key: DTypeLike = "u4") -> HashExchange:
        """Build an exchange that flags hashes seen in another block; errors are false positives only."""
        return cls(
            HashQuery(lambda _, groups: groups.spread(groups.sizes > 1), key), n_buckets
        )

    def ask(
        self, block: int, hashes: np.ndarray, memo: bytes = b"", **fields: np.ndarray
    ) -> pa.Table:
        """Build a block's requests for ascending ``hashes``. ``memo`` is returned with the replies."""
        return self._first_hop.pack(block, hashes, fields, memo)

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return the request messages with each record replaced by its reply."""
        if self._first_hop is self._last_hop:
            return self._answer_in_buckets(requests_df)
        n_ranges = self._first_hop.n_buckets
        n_block_groups = -(-self._last_hop.n_buckets // n_ranges)
        group_by_relay = partial(by_number, count=n_block_groups * n_ranges)
        routed_df = requests_df.selectExpr(
            "*", f"block % {n_block_groups} * {n_ranges} + bucket as relay"
        )
        relays = group_by_relay(routed_df, "relay")

        def forward_requests(key, messages):
            return self._ask_for_team(key[0].as_py(), messages)

        def route_replies(messages, reply_messages):
            return self._reply_to_team(messages.drop_columns("relay"), reply_messages)

        replies_df = self._answer_in_buckets(
            relays.applyInArrow(forward_requests, MESSAGE_SCHEMA)
        )
        return relays.cogroup(group_by_relay(replies_df, "block")).applyInArrow(
            route_replies, MESSAGE_SCHEMA
        )

    def replies(self, reply_messages: pa.Table) -> np.ndarray:
        """Return one reply for each hash the block requested."""
        content, _ = text_bytes(reply_messages.sort_by("bucket")["records"])
        return np.frombuffer(content, self._question.reply)

    @staticmethod
    def memo(reply_messages: pa.Table) -> bytes:
        """Return the memo attached to the block's requests, or empty bytes if it sent no requests."""
        return text_bytes(reply_messages["memo"])[0]

    def _answer_in_buckets(self, requests_df: DataFrame) -> DataFrame:
        def process_bucket(messages):
            records, offsets = self._last_hop.unpack(messages)
            replies = self._question.decide(records, HashGroups(mix64(records["key"])))
            return self._with_replies(messages, replies, offsets)

        buckets = by_number(requests_df, "bucket", self._last_hop.n_buckets)
        return buckets.applyInArrow(process_bucket, MESSAGE_SCHEMA)

    def _ask_for_team(self, relay: int, messages: pa.Table) -> pa.Table:
        records, _ = self._first_hop.unpack(messages)
        groups = HashGroups(records["key"])
        return self._last_hop.pack(
            relay, groups.hashes, self._question.merged(records, groups)
        )

    def _reply_to_team(self, messages: pa.Table, reply_messages: pa.Table) -> pa.Table:
        records, offsets = self._first_hop.unpack(messages)
        groups = HashGroups(records["key"])
        local_replies = self._question.decide(records, groups)
        replies = np.where(
            local_replies >= self._question.final,
            local_replies,
            groups.spread(self.replies(reply_messages)),
        )
        return self._with_replies(messages, replies, offsets)

    def _with_replies(
        self, messages: pa.Table, replies: np.ndarray, offsets: np.ndarray
    ) -> pa.Table:
        packed = to_binary_array(replies.astype(self._question.reply), offsets)
        return messages.set_column(2, "records", packed)
