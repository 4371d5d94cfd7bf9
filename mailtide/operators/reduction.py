"""Sum model-sized arrays over the partitions of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Size limits for the partial sums merged in one task and collected to the driver.
MAX_MERGE_BYTES = 64 << 20
MAX_COLLECT_BYTES = 16 << 20
_PARTIAL_SCHEMA = "part bigint, total binary"


def sum_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    template: np.ndarray,
    n_partitions: int | None = None,
) -> np.ndarray:
    """Reduce each partition to an array with ``template``'s shape and dtype, and sum the arrays.

    Partial sums are merged by tree reduction in partition order. This bounds the work per task for
    any number of partitions and makes the result bitwise reproducible for the same partitions.
    """
    shape, dtype = template.shape, template.dtype
    fan_in = max(2, MAX_MERGE_BYTES // template.nbytes)

    def serialize_partial(partial_id: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"part": [partial_id], "total": [total.astype(dtype).tobytes()]}
        )

    def sum_partials(packed_sums: Iterable[pa.BinaryScalar]) -> np.ndarray:
        total = np.zeros(shape, dtype)
        for packed in packed_sums:
            total += np.frombuffer(packed.as_buffer(), dtype).reshape(shape)
        return total

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize_partial(TaskContext.get().partitionId(), partition_fn(batches))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["parent"], batch["total"])
        )
        for parent_id, group in groupby(rows, lambda row: row[0].as_py()):
            yield serialize_partial(
                parent_id, sum_partials(packed for _, packed in group)
            )

    partials = df.mapInArrow(reduce_partition, _PARTIAL_SCHEMA)
    n_partials = n_partitions or df.rdd.getNumPartitions()
    while n_partials > max(1, MAX_COLLECT_BYTES // template.nbytes):
        by_parent = partials.selectExpr(
            "*", f"part div {fan_in} as parent"
        ).repartition("parent")
        sorted_partials = by_parent.sortWithinPartitions("parent", "part")
        partials = sorted_partials.mapInArrow(merge_partials, _PARTIAL_SCHEMA)
        n_partials = -(-n_partials // fan_in)
    return sum_partials(partials.toArrow().sort_by("part")["total"])
