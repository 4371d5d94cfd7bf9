"""General DataFrame helpers: parallelism, caching and small tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Python task startup costs about as much as processing this many feature rows or stored text bytes.
_MIN_TASK_ROWS = 5_000
_MIN_TASK_BYTES = 256 << 10
# A table with fewer bytes per core than this rarely has enough row groups to keep all cores busy.
_SPLIT_BYTES = 8 << 20


def aggregate(rows: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Run ``groupBy(...).agg(...)`` with SQL expression strings, analogous to ``selectExpr``."""
    return rows.groupBy(*map(expr, by)).agg(*map(expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table scan that is too small to have an input split per core.

    Large tables, and tables too small to justify a second task, are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    plan = df._jdf.queryExecution().optimizedPlan()
    n_tasks = min(n_cores, int(plan.stats().sizeInBytes()) // _MIN_TASK_BYTES)
    # Input splits are based on file size, regardless of column pruning.
    is_small = (
        int(plan.collectLeaves().head().stats().sizeInBytes()) < n_cores * _SPLIT_BYTES
    )
    return df.repartition(n_tasks) if n_tasks > 1 and is_small else df


def coalesce_small_partitions(rows: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce ``n_rows`` rows into partitions large enough to amortize Python task startup."""
    return rows.coalesce(n_rows // _MIN_TASK_ROWS + 1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for a multi-pass job and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Convert a small collection of tuples, such as training scores, to an Arrow table."""
    row_type = pa.struct(arrow_schema(schema))
    return pa.Table.from_struct_array(pa.array([tuple(row) for row in rows], row_type))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))
