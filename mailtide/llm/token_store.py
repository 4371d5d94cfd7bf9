"""Store the token ids of a corpus as Re-Pair grammars that support random-access range reads.

A store is a directory with two Parquet tables:

``shards``
    One row per run of whole documents, in ascending ``doc_id`` order: the grammar of their token
    ids (see :mod:`mailtide.llm.grammar`), their ``doc_ids`` and ``doc_lengths``, and the ``offset``
    of the shard within its ``part``, the range partition written by one task.
``parts``
    The global token offset ``start`` of each partition. It is written last, so it also serves as
    the store's commit marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailtide.functions.literals import array_literal
from mailtide.llm.arrays import to_binary_array, sizes_to_offsets
from mailtide.llm.corpus import chunk_batches, documents, share
from mailtide.llm.grammar import GRAMMAR_SCHEMA, Grammar
from mailtide.llm.tokens import Encoder
from mailtide.operators.frames import aggregate, arrow_schema, create_small_dataframe

SHARD_BYTES = 1 << 20
_SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    + GRAMMAR_SCHEMA
)
_PART_SCHEMA = "part int, start bigint"
_FILE_OPTIONS = {"parquet.block.size": 32 << 20, "parquet.enable.dictionary": "false"}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize all documents, append ``end_id`` to each, and write a new store at ``path``.

    A shard holds up to ``shard_bytes`` of text, or a single longer document. Null or empty text is
    encoded as just ``end_id``. Rows with the same ``doc_id`` are all stored, ordered by text. Rows
    with a null id are dropped, other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    schema = arrow_schema(_SHARD_SCHEMA)
    encoder = share(spark, Encoder(tokenizer_path, end_id))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for chunk in chunk_batches(batches, shard_bytes):
            ids, lengths = encoder.value.encode(chunk["text"])
            shard = {
                "part": partition_id,
                "offset": offset,
                "n_tokens": len(ids),
                "doc_lengths": lengths,
            }
            shard |= {
                "doc_ids": chunk["doc_id"].to_numpy(),
                **Grammar.compress(ids).to_fields(),
            }
            yield pa.RecordBatch.from_pylist([shard], schema)
            offset += len(ids)

    sorted_docs = (
        documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = sorted_docs.mapInArrow(compress, _SHARD_SCHEMA)
    shards.write.options(**_FILE_OPTIONS).parquet(f"{path}/shards")

    part_sizes = dict(
        aggregate(_read_shards(spark, path), ["part"], "sum(n_tokens)").collect()
    )
    part_starts = accumulate(
        (part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))),
        initial=0,
    )
    create_small_dataframe(spark, enumerate(part_starts), _PART_SCHEMA).coalesce(
        1
    ).write.parquet(f"{path}/parts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            offsets = sizes_to_offsets(shard["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"],
                    "start": offsets[:-1] + shard["start"],
                    "n_tokens": shard["doc_lengths"],
                    "ids": to_binary_array(
                        Grammar.from_fields(shard).expand(), offsets
                    ),
                }
            )

    shards = _with_global_start(
        _read_shards(spark, path), _read_part_starts(spark, path)
    )
    return shards.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens at offsets ``[start, stop)`` as one row of ``start`` and ``ids`` per shard.

    The scan skips partitions outside the range, and only the symbols within it are expanded.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            read_start = max(start, shard["start"])
            ids = Grammar.from_fields(shard).expand(
                read_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch({"start": [read_start], "ids": [ids.tobytes()]})

    part_starts = _read_part_starts(spark, path)
    first_part, last_part = (
        np.searchsorted(part_starts, [start, stop], "right") - 1
    ).tolist()
    shards = _with_global_start(_read_shards(spark, path), part_starts)
    shards = shards.filter(col("part").between(first_part, last_part))
    overlapping_shards = shards.filter(
        f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    )
    return overlapping_shards.mapInArrow(decode, "start bigint, ids binary")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_part_starts(spark: SparkSession, path: str) -> list[int]:
    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
    return [start for _, start in sorted(parts.collect())]


def _with_global_start(shards: DataFrame, part_starts: list[int]) -> DataFrame:
    part_start = array_literal(part_starts, "bigint")[col("part")]
    return shards.withColumn("start", part_start + col("offset"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()
