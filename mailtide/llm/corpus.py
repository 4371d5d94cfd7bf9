"""Input normalization, batching and partitioning shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from mailtide.llm.arrays import slice_by_weight
from mailtide.operators.frames import arrow_schema
from mailtide.sources.scratch import ScratchDir

# Bytes of text a task processes at a time, sized so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 512 << 10
BLOCK_BYTES = 4 << 20
MAX_SHARED_BYTES = 256 << 20
MAX_BROADCAST_IDS = 1_000_000
_MAX_GROUPS_PER_TASK = 64
_MIN_BLOCK_BYTES = 256 << 10
# Per-row overhead added to the text size, so that blocks of tiny texts do not get too many rows.
_ROW_BYTES = 256


def documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra columns, dropping rows with a null id."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return docs.select(doc_id, text, *extra_cols).filter("doc_id is not null")


def slice_texts(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts of up to ``max_bytes``; an oversized text gets its own slice."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by the size of their ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], max_bytes):
            yield batch[row_slice]


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model or an index after checking its size.

    Its classes are serialized with it, like task code, and each Python worker deserializes it once.
    """
    serialized = cloudpickle.dumps(value)
    if len(serialized) > MAX_SHARED_BYTES:
        raise ValueError(
            f"{len(serialized):,} bytes are too many to send to every executor"
        )
    return spark.sparkContext.broadcast(_PickledValue(serialized))


def evaluated_once(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Prevent Spark from inlining an expensive UDF into every filter and column that uses it."""
    return udf.asNondeterministic()


class _PickledValue:
    def __init__(self, serialized: bytes):
        self._packed = serialized

    def __reduce__(self):
        return pickle.loads, (self._packed,)


def by_number(rows: DataFrame, column: str, count: int) -> GroupedData:
    """Group by an ``int`` column in ``[0, count)``, assigning groups to partitions round-robin.

    Hash partitioning would cause skew, giving some tasks several times as many of these large groups.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(count, max(shuffle_partitions, -(-count // _MAX_GROUPS_PER_TASK)))
    return rows.repartitionById(n_tasks, col(column)).groupBy(column)


def build_id_lookup(ids: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table, broadcasting it if small to avoid shuffling document text."""
    lookup_df = ScratchDir(ids.sparkSession).store(ids)
    return broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_IDS else lookup_df


class DocumentBlocks:
    """Rows hash-partitioned by ``doc_id`` into ``count`` blocks, each small enough for one task.

    A block always holds the same rows, sorted by the first two columns, so positions within a block
    are stable even across task retries. However many passes a query makes over the blocks, Spark
    shuffles the rows once and reuses that exchange.
    """

    def __init__(self, rows: DataFrame, count: int):
        self.count = count
        with_block_df = rows.withColumn(
            "block", pmod(xxhash64("doc_id"), lit(count)).cast("int")
        )
        self._groups = by_number(with_block_df, "block", count)

    @classmethod
    def of_texts(
        cls,
        rows: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        min_bytes: int = _MIN_BLOCK_BYTES,
    ) -> DocumentBlocks:
        """Build blocks of about ``block_bytes`` of text, or down to ``min_bytes`` to avoid idle cores."""
        row_size = octet_length("text").cast("bigint") + _ROW_BYTES
        n_bytes = rows.agg(F.sum(row_size)).first()[0] or 0
        cores = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            rows,
            max(1, -(-n_bytes // block_bytes), min(2 * cores, n_bytes // min_bytes)),
        )

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func(block, rows)`` to every block and return the combined results."""
        result_schema = arrow_schema(schema)

        def process_block(key, rows):
            return func(key[0].as_py(), _sort_block(rows)).cast(result_schema)

        return self._groups.applyInArrow(process_block, schema)

    def receive(
        self,
        messages_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``messages_df`` by block and apply ``func(block, rows, messages)`` to each."""
        result_schema = arrow_schema(schema)

        def process_block(key, rows, messages):
            return func(key[0].as_py(), _sort_block(rows), messages).cast(result_schema)

        return self._groups.cogroup(
            by_number(messages_df, "block", self.count)
        ).applyInArrow(process_block, schema)


def _sort_block(rows: pa.Table) -> pa.Table:
    return rows.sort_by(
        [(name, "ascending") for name in rows.column_names[:2]]
    ).combine_chunks()
