"""Build one training batch per tick from ingested feature rows.

A record's sampling key, ``draw``, is a content hash, so the holdout split and row order do not depend
on micro-batch boundaries. Holdout thresholds use only these keys, which avoids shuffling the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row

from mailtide.operators.frames import aggregate
from mailtide.operators.holdout import compute_holdout_thresholds, holdout_size
from mailtide.training.batching import Batch

RECORD_SAMPLING_KEY = "xxhash64(tick, line_id, record_key, label, features) as draw"
# Maximum number of duplicate records that share a sampling key, and therefore a shard.
DUPLICATE_CHUNK_SIZE = 16
_TICKS_PER_PAGE = 10_000


def iter_tick_batches(features_df: DataFrame, hold_out: bool) -> Iterator[Batch]:
    """Yield one batch per non-empty tick, in tick order.

    The input must have ``tick``, ``draw``, ``label`` and ``features`` columns.
    """
    key_counts_df = aggregate(features_df, ["tick", "draw"], "count(*) as copies")
    if hold_out:
        tick_stats_df = compute_holdout_thresholds(key_counts_df, ["tick"], "copies")
    else:
        agg_exprs = (
            "sum(copies) as n_rows",
            "max(copies) as most_copies",
            "0 as cut",
            "0 as n_spare",
        )
        tick_stats_df = aggregate(key_counts_df, ["tick"], *agg_exprs)
    for stats in iter_rows_by_tick(tick_stats_df):
        batch_df = features_df.filter(f"tick = {stats.tick}").selectExpr(
            "*", "0L as copy"
        )
        # Number duplicates only when the index can affect the sampling key or the holdout split.
        if stats.n_spare or stats.most_copies > DUPLICATE_CHUNK_SIZE:
            batch_df = _number_duplicates(batch_df)
        is_holdout = (
            f"(draw < {stats.cut} or draw = {stats.cut} and copy >= {stats.n_spare})"
        )
        batch_df = batch_df.selectExpr(
            "tick as batch",
            f"xxhash64(draw, copy div {DUPLICATE_CHUNK_SIZE}) as draw",
            f"{hold_out} and {is_holdout} as is_holdout",
            "label",
            "features",
        )
        n_holdout = holdout_size(stats.n_rows) if hold_out else 0
        yield Batch(stats.tick, batch_df, stats.n_rows - n_holdout, n_holdout)


def iter_rows_by_tick(per_tick_df: DataFrame) -> Iterator[Row]:
    """Yield rows in tick order, collecting one bounded page at a time. Expects one row per tick."""
    remaining_df = per_tick_df
    while True:
        page = remaining_df.orderBy("tick").limit(_TICKS_PER_PAGE).collect()
        yield from page
        if len(page) < _TICKS_PER_PAGE:
            return
        remaining_df = per_tick_df.filter(f"tick > {page[-1].tick}")


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Assign each duplicate record a ``copy`` index, repartitioning by chunk to avoid skew."""
    counts_df = aggregate(
        df, ["tick", "draw", "label", "features"], "count(*) as copies"
    )
    chunks_df = counts_df.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {DUPLICATE_CHUNK_SIZE})) as run_start"
    )
    index_expr = f"explode(sequence(run_start, least(run_start + {DUPLICATE_CHUNK_SIZE}, copies) - 1)) as copy"
    return chunks_df.repartition("draw", "run_start").selectExpr("*", index_expr)
