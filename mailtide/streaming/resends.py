"""Deduplicate records from lines that were delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mailtide.operators.frames import aggregate
from mailtide.sources.sinks import AppendTable

_LINE_KEYS = ["line_id", "arrival_us", "digest"]
_LINE_KEY_SCHEMA = "line_id bigint, arrival_us bigint, digest binary"
DELIVERY_SCHEMA = f"{_LINE_KEY_SCHEMA}, record_key string"


class PayloadLog:
    """Selects the latest delivery regardless of read order, breaking ties by the greatest payload.

    A payload can hold thousands of records, so their rows carry only its digest. The full text is
    stored in the ``payloads`` table and is read only to break ties.
    """

    def __init__(self, spark: SparkSession, job_folder: str):
        schema = f"{_LINE_KEY_SCHEMA}, payload string"
        self._table = AppendTable(spark, f"{job_folder}/payloads", schema)

    def record(self, lines_df: DataFrame, epoch: int) -> DataFrame:
        """Append the lines to the log and return them with ``arrival_us`` and ``digest`` added."""
        lines_df = lines_df.selectExpr(
            "*",
            "unix_micros(received_at) as arrival_us",
            "unhex(sha2(payload, 256)) as digest",
        )
        self._table.append(lines_df, epoch)
        return lines_df

    def latest(
        self, df: DataFrame, keys: Sequence[str], summed: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest delivery per key, totalling ``summed`` columns over all its deliveries."""
        value_cols = ", ".join(
            name for name in df.columns if name not in (*keys, *summed)
        )
        latest_expr = (
            f"max_by(struct({value_cols}), struct(arrival_us, payload_rank)) as winner"
        )
        sum_exprs = (f"sum({name}) as {name}" for name in summed)
        latest_df = aggregate(
            self._with_payload_rank(df), keys, latest_expr, *sum_exprs
        )
        return latest_df.select("*", "winner.*").select(df.columns)

    def _with_payload_rank(self, df: DataFrame) -> DataFrame:
        """Rank distinct payloads lexicographically within each ``line_id`` and ``arrival_us``."""
        line_keys_df = df.select(*_LINE_KEYS).distinct()
        ties_df = aggregate(
            line_keys_df, ["line_id", "arrival_us"], "count(*) as n"
        ).filter("n > 1")
        min_us, max_us = ties_df.selectExpr(
            "min(arrival_us)", "max(arrival_us)"
        ).collect()[0]
        if min_us is None:
            return df.selectExpr("*", "0 as payload_rank")
        candidates_df = self._table.read().filter(
            f"arrival_us >= {min_us} and arrival_us <= {max_us}"
        )
        payloads_df = candidates_df.join(
            ties_df, ["line_id", "arrival_us"], "left_semi"
        ).distinct()
        rank_expr = (
            "row_number() over (partition by line_id, arrival_us order by payload)"
        )
        return df.join(
            payloads_df.selectExpr(*_LINE_KEYS, f"{rank_expr} as payload_rank"),
            _LINE_KEYS,
            "left",
        )
