"""Bounded, deterministic sampling of labelled documents, and sparse count features for training."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    row_number,
)

from mailtide.functions.draws import uniform
from mailtide.llm.arrays import run_start_mask
from mailtide.llm.corpus import documents
from mailtide.operators.frames import aggregate, create_small_dataframe

MAX_CLASSES = 256


def class_sizes(labels: DataFrame) -> dict[str, int]:
    """Return the row count for each ``label``, sorted by label."""
    class_counts = (
        aggregate(labels, ["label"], "count(*)").limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    return dict(sorted(class_counts))


def binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id`` and a ``label`` of "0" or "1", dropping null ids and any other labels."""
    label = col(label_column).try_cast("int").cast("string").alias("label")
    return labels.select("doc_id", label).filter(
        "doc_id is not null and label in ('0', '1')"
    )


def stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    class_counts: dict[str, int],
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Sample each class, returning ``label``, a random sort key (``lot``) and the full ``text``.

    Each class is capped at ``max_rows`` rows and ``max_bytes`` of text, and texts larger than an
    eighth of ``max_bytes`` are dropped. The ids are sampled first and broadcast, so only sampled
    texts are shuffled. Duplicate rows in either table appear once in the result.
    """
    fractions = (
        (label, 1.25 * max_rows / count) for label, count in class_counts.items()
    )
    rates = create_small_dataframe(
        docs.sparkSession, fractions, "label string, rate double"
    )
    sampled_ids = labels.withColumn("lot", uniform("doc_id")).join(
        broadcast(rates), "label"
    )
    sampled_ids = (
        sampled_ids.filter("lot < rate").select("doc_id", "label", "lot").distinct()
    )
    class_window = Window.partitionBy("label")
    ranked_ids = sampled_ids.withColumn(
        "place", row_number().over(class_window.orderBy("lot"))
    )
    texts = documents(docs).join(
        broadcast(ranked_ids.filter(f"place <= {max_rows}")), "doc_id"
    )
    texts = texts.select("label", "lot", make_valid_utf8("text").alias("text"))
    text_bytes = octet_length("text")
    cumulative_bytes = F.sum(text_bytes).over(class_window.orderBy("lot", "text"))
    eligible = texts.filter(text_bytes <= max_bytes // 8).withColumn(
        "so_far", cumulative_bytes
    )
    return eligible.filter(f"so_far <= {max_bytes}").drop("so_far").distinct()


class BucketCounts(NamedTuple):
    """Bucket counts in compressed sparse row (CSR) format, with one row per text."""

    offsets: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, n_texts: int, bucket_bits: int) -> BucketCounts:
        """Count ``cells``, each packed as ``text_index << bucket_bits | bucket``."""
        cells.sort()
        run_starts = np.flatnonzero(run_start_mask(cells))
        unique_cells = cells[run_starts]
        text_starts = np.searchsorted(
            unique_cells, np.arange(n_texts, dtype=cells.dtype) << bucket_bits
        )
        buckets = (unique_cells & (2**bucket_bits - 1)).astype(np.int64)
        return cls(
            np.append(text_starts, len(run_starts)),
            buckets,
            np.diff(run_starts, append=len(cells)),
        )


def text_cells(sizes: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Return ``text_index << bucket_bits`` per text element, as uint32 if it fits, else uint64."""
    dtype = np.uint32 if len(sizes) <= 2 ** (32 - bucket_bits) else np.uint64
    return np.repeat(np.arange(len(sizes), dtype=dtype) << bucket_bits, sizes)


def sigmoid(margins: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
