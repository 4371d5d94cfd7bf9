"""Distributed stochastic gradient descent by parameter averaging.

The algorithm is the same at any scale. A batch of ``n`` rows is randomly split into ``ceil(n /
rows_per_shard)`` shards. Each shard runs one sequential pass starting from the current model, and
the results are averaged, weighted by row count (Zinkevich et al. 2010; McMahan et al. 2017). Shard
assignment and row order depend only on the ``draw`` column, so the model is independent of file
layout, cluster size and task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from mailtide.functions.labels import class_index
from mailtide.operators.reduction import sum_partitions

# Target rows per task. Each task trains whole shards and returns only their weighted sum.
_TASK_ROWS = 128_000
_MIN_TASKS = 4
# A task trains its buffered shards once their rows and model states reach this size.
_HELD_BYTES = 4 << 20


class Shards(NamedTuple):
    """Sharded rows in training order; shard ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    batches: np.ndarray
    features: pa.StructArray
    classes: np.ndarray


def shard_count(n_rows: int, rows_per_shard: int) -> int:
    return -(-n_rows // rows_per_shard)


def task_count(n_rows: int, n_shards: int) -> int:
    return min(n_shards, max(_MIN_TASKS, -(-n_rows // _TASK_ROWS)))


def run_averaged_pass(
    df: DataFrame,
    n_rows: int,
    rows_per_shard: int,
    classes: Sequence[str],
    start: np.ndarray,
    train: Callable[[np.ndarray, Shards], Iterable[np.ndarray]],
    rows_per_step: int | None = None,
) -> np.ndarray:
    """Train each shard from ``start`` and return the weighted average of the final states.

    By default, ``train`` receives whole shards. Set ``rows_per_step`` if it consumes each batch
    that many rows at a time and can resume from the state after any step. Each shard is then
    streamed to it in chunks.
    """
    if not n_rows:
        return start

    def train_shards(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        weighted_sum = np.zeros_like(start)
        for shards in _iter_shard_groups(batches, start.nbytes):
            for shard_size, state in zip(
                np.diff(shards.offsets).tolist(), train(start, shards)
            ):
                weighted_sum += shard_size / n_rows * state
        return weighted_sum

    def train_chunks(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        weighted_sum = np.zeros_like(start)
        for shard in _group_by_shard(batches):
            shard_size, state = 0, start
            for chunk in _split_shard(shard, rows_per_step):
                (state,) = train(state, chunk)
                shard_size += len(chunk.classes)
            weighted_sum += shard_size / n_rows * state
        return weighted_sum

    n_shards = shard_count(n_rows, rows_per_shard)
    n_tasks = task_count(n_rows, n_shards)
    sharded = (
        df.withColumn("shard", pmod("draw", lit(n_shards)))
        .repartitionById(n_tasks, (col("shard") % n_tasks).cast("int"))
        .sortWithinPartitions("shard", "batch", "draw")
        .select("shard", "batch", "features", class_index(classes).alias("class_index"))
    )
    return sum_partitions(
        sharded, train_chunks if rows_per_step else train_shards, start, n_tasks
    )


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Lazily group record batch slices by shard. The input must be sorted by shard."""
    chunks = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(_shard_offsets(batch))
    )
    return (
        shard for _, shard in groupby(chunks, lambda chunk: chunk["shard"][0].as_py())
    )


def _iter_shard_groups(
    batches: Iterator[pa.RecordBatch], model_bytes: int
) -> Iterator[Shards]:
    """Group shard-sorted rows into whole shards, exceeding ``_HELD_BYTES`` by at most one shard."""
    buffer, n_bytes = [], 0
    for shard in _group_by_shard(batches):
        n_bytes += model_bytes
        for chunk in shard:
            buffer.append(chunk)
            n_bytes += chunk.nbytes
        if n_bytes >= _HELD_BYTES:
            shards = _concat_shard_batches(buffer)
            buffer = []
            n_bytes = 0
            yield shards
    if buffer:
        yield _concat_shard_batches(buffer)


def _split_shard(
    shard: Iterator[pa.RecordBatch], rows_per_step: int
) -> Iterator[Shards]:
    """Split a shard at the last complete step each time the buffer reaches ``_HELD_BYTES``."""
    buffer, n_bytes = [], 0
    for chunk in shard:
        buffer.append(chunk)
        n_bytes += chunk.nbytes
        if n_bytes >= _HELD_BYTES:
            table = pa.Table.from_batches(buffer)
            batch_ids = table["batch"].to_numpy()
            if (
                end := len(table)
                - np.count_nonzero(batch_ids == batch_ids[-1]) % rows_per_step
            ):
                yield _concat_shard_batches(table[:end].to_batches())
                buffer = table[end:].to_batches()
                n_bytes = table[end:].nbytes
    if any(map(len, buffer)):
        yield _concat_shard_batches(buffer)


def _concat_shard_batches(chunks: list[pa.RecordBatch]) -> Shards:
    combined = pa.concat_batches(chunks)
    _, batch_ids, features, class_ids = combined.columns
    return Shards(
        _shard_offsets(combined), batch_ids.to_numpy(), features, class_ids.to_numpy()
    )


def _shard_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return np.append(np.unique(batch["shard"], return_index=True)[1], batch.num_rows)
