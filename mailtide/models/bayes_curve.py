"""The learning curve of naive Bayes for batches of a fixed size.

Batches of 500 rows are far too many to learn one job at a time. As the model is a running sum, the
sequence is cut into segments instead: a window gives the model at the start of each segment, and
then all segments are walked in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailtide.functions.labels import CLASS_INDEX, CLASSES
from mailtide.functions.vectors import VectorBatch
from mailtide.models.naive_bayes import NaiveBayes, class_sums
from mailtide.operators.frames import arrow_schema
from mailtide.operators.holdout import HOLDOUT_ONE_IN

CURVE_SCHEMA = "batch_size int, batch_index bigint, rows_seen bigint, n_holdout bigint, accuracy double"
# A segment is held in one task's memory. It grows with the data, up to about this many rows.
_MAX_SEGMENT_ROWS = 200_000
_TARGET_SEGMENTS = 64


def learning_curve(
    numbered: DataFrame, n_rows: int, width: int, batch_sizes: Sequence[int]
) -> DataFrame:
    """Accuracy on each batch's holdout after learning the rest, for every batch size.

    ``numbered`` has ``position``, ``label`` and ``features``. Every fifth position is held out, so
    that all sizes share one holdout.
    """
    period = math.lcm(*batch_sizes)
    stride = math.gcd(*batch_sizes)
    length = period * max(
        1, min(n_rows // _TARGET_SEGMENTS, _MAX_SEGMENT_ROWS) // period
    )
    segmented = numbered.selectExpr("*", f"position div {length} as segment")
    schema = arrow_schema(CURVE_SCHEMA)

    def walk(rows: pa.Table, earlier_sums: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        first = rows["position"][0].as_py()
        features = rows["features"].combine_chunks()
        classes = rows["class_index"].to_numpy()
        is_holdout = rows["position"].to_numpy() % HOLDOUT_ONE_IN == 0

        def part(
            start: int, end: int, held_out: bool
        ) -> tuple[VectorBatch, np.ndarray]:
            chosen = start + np.flatnonzero(is_holdout[start:end] == held_out)
            return VectorBatch.from_arrow(features.take(chosen)), classes[chosen]

        model = NaiveBayes.untrained(width).add_sums(earlier_sums)
        points = []
        for start in range(0, len(rows), stride):
            end = min(start + stride, len(rows))
            vectors, labels = part(start, end, held_out=False)
            counts = np.bincount(labels, minlength=len(CLASSES))
            model = model.add(counts, vectors.group_sums(labels, len(CLASSES), width))
            for size in batch_sizes:
                if end % size == 0 or end == len(rows):
                    vectors, labels = part(start // size * size, end, held_out=True)
                    accuracy = _accuracy(model, vectors, labels)
                    index = (first + start) // size
                    points.append((size, index, model.rows_seen, len(labels), accuracy))
        return pa.Table.from_struct_array(pa.array(points, pa.struct(schema)))

    training = segmented.filter(f"position % {HOLDOUT_ONE_IN} != 0")
    starts = _segment_prefix_sums(
        class_sums(training, "segment"), (n_rows - 1) // length
    )
    rows = segmented.selectExpr(
        "segment", "position", "features", f"{CLASS_INDEX} as class_index"
    )
    return (
        rows.groupBy("segment")
        .cogroup(starts.groupBy("later"))
        .applyInArrow(walk, CURVE_SCHEMA)
    )


def _segment_prefix_sums(sums: DataFrame, last_segment: int) -> DataFrame:
    """Each cell's running total, handed to all ``later`` segments up to its next change."""
    of_cell = "over (partition by class_index, bucket order by segment)"
    running = sums.selectExpr(
        "segment",
        "class_index",
        "bucket",
        f"sum(total) {of_cell} as total",
        f"lead(segment, 1, {last_segment}L) {of_cell} as next_change",
    )
    return running.filter("segment < next_change").selectExpr(
        "explode(sequence(segment + 1, next_change)) as later",
        "class_index",
        "bucket",
        "total",
    )


def _accuracy(
    model: NaiveBayes, vectors: VectorBatch, classes: np.ndarray
) -> float | None:
    return (
        float(np.mean(model.scorer()(vectors)[0] == classes))
        if model.rows_seen
        else None
    )
