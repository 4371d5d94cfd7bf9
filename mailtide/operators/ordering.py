"""Exact row numbers, medians and top-N queries without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from mailtide.functions.literals import array_literal
from mailtide.operators.frames import aggregate
from mailtide.sources.scratch import ScratchDir

# ``monotonically_increasing_id`` stores the row number in these low bits, the partition ID above.
_ROW_BITS = 33


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    scratch: ScratchDir,
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, int]:
    """Add ``position``, a zero-based global row number, and return the result and its row count.

    Rows are range-partitioned and numbered within each partition, then offset by the sizes of the
    preceding partitions. End ``order_by`` with a unique column so that skewed keys can be split
    across partitions. The result is materialized so that later reads see the same range boundaries;
    ``partition_by``, a prefix of ``order_by``, enables partition pruning on those reads.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = sorted_df.withColumn("slot", monotonically_increasing_id())
    materialized = scratch.store(indexed, partition_by)
    partition_id = f"cast(slot >> {_ROW_BITS} as int)"
    sizes = dict(aggregate(materialized, [partition_id], "count(*)").collect())
    offsets = [0, *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0)))]
    offset = array_literal(offsets, "bigint")[expr(partition_id)]
    position = offset + expr(f"slot & {2**_ROW_BITS - 1}")
    return materialized.withColumn("position", position).drop("slot"), sum(
        sizes.values()
    )


def with_position_materialized(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Materialize an expensive input, then apply :func:`with_position`.

    Sampling for range boundaries would otherwise compute the input twice. The result stays readable
    until the application ends.
    """
    with ScratchDir(df.sparkSession) as staging:
        return with_position(staging.store(df), order_by, ScratchDir(df.sparkSession))


def aggregate_with_median(
    df: DataFrame, by: str, *agg_exprs: str, value: str, unique: str
) -> DataFrame:
    """Compute the given SQL aggregates and the exact ``median`` of ``value`` per group.

    The built-in ``median`` holds all of a group's values in one task. This instead numbers rows by
    group and value, then joins each group to its one or two middle positions.
    """
    numbered, _ = with_position_materialized(df, [by, value, unique])
    twice_midpoint = "min(position) + max(position) as twice_middle"
    grouped = aggregate(numbered, [by], *agg_exprs, twice_midpoint)
    cols = grouped.columns[:-1]
    positions = (
        "explode(sequence(twice_middle div 2, (twice_middle + 1) div 2)) as position"
    )
    joined = grouped.selectExpr(*cols, positions).join(
        numbered.select("position", value), "position"
    )
    return aggregate(joined, cols, f"avg({value}) as median")


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group by a SQL ordering, with a 1-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, so skewed groups stay small.
    """
    rank_expr = (
        f"row_number() over (partition by {', '.join(by)} order by {order_by}) as place"
    )
    return df.selectExpr("*", rank_expr).filter(f"place <= {limit}")
