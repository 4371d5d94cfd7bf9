"""Cut rows into ordered batches, and take a model through them."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, map_from_arrays

from mailtide.concurrency import prefetch
from mailtide.functions.draws import draw
from mailtide.functions.features import FeatureSettings
from mailtide.functions.literals import array_literal
from mailtide.models import Model
from mailtide.operators.frames import aggregate, coalesce_small_partitions
from mailtide.operators.holdout import compute_holdout_thresholds, holdout_size
from mailtide.operators.mails import select_model_input, with_features
from mailtide.operators.ordering import with_position
from mailtide.sources.scratch import ScratchDir

ARRIVAL_ORDER = ("batch_no", "mail_id")
# The batch sizes that the experiments compare.
BATCH_SIZES = (500, 1000, 2000, 5000)


@dataclass(frozen=True)
class Batch:
    """One step's rows: ``batch``, ``draw``, ``is_holdout``, ``label`` and ``features``."""

    key: int
    rows: DataFrame
    n_train: int
    n_holdout: int

    @property
    def train(self) -> DataFrame:
        return coalesce_small_partitions(
            self.rows.filter("not is_holdout"), self.n_train
        )

    @property
    def holdout(self) -> DataFrame:
        return coalesce_small_partitions(self.rows.filter("is_holdout"), self.n_holdout)


class TrainingStep(NamedTuple):
    """A batch with the model before and after learning from it."""

    batch: Batch
    before: Model
    after: Model


def learn(model: Model, batches: Iterable[Batch]) -> Iterator[TrainingStep]:
    """Update a model batch by batch. A batch without training rows leaves it as it is."""
    for batch in batches:
        updated = (
            model.partial_fit(batch.train, batch.n_train) if batch.n_train else model
        )
        yield TrainingStep(batch, model, updated)
        model = updated


class _BatchSize(NamedTuple):
    key: int
    n_train: int
    n_holdout: int


@dataclass(frozen=True)
class BatchedTable:
    """Stored feature rows, laid out so that reading a batch touches only that batch's files."""

    rows: DataFrame
    sizes: Sequence[_BatchSize]

    def steps(self, model: Model) -> Iterator[TrainingStep]:
        """Every step of training; the next is computed while the caller scores or saves one."""
        batches = (self._span([size]) for size in self.sizes)
        return prefetch(self.rows.sparkSession, learn(model, batches))

    def fit(self, model: Model) -> Model:
        """The model after the last batch. Small batches share a job where that changes nothing."""
        spans: list[list[_BatchSize]] = []
        n_joined = 0
        for size in self.sizes:
            if not spans or not model.can_join(n_joined + size.n_train):
                spans.append([])
                n_joined = 0
            spans[-1].append(size)
            n_joined += size.n_train
        for step in learn(model, map(self._span, spans)):
            model = step.after
        return model

    def _span(self, sizes: Sequence[_BatchSize]) -> Batch:
        keys, n_train, n_holdout = zip(*sizes)
        rows = self.rows.filter(f"batch >= {keys[0]} and batch <= {keys[-1]}")
        return Batch(keys[-1], rows, sum(n_train), sum(n_holdout))


def build_archive_batches(
    mail_features: DataFrame, scratch: ScratchDir, hold_out: bool = False
) -> BatchedTable:
    """The batches in which mail arrived, by ``batch_no``."""
    needed = select_model_input(
        mail_features, "batch_no", draw("mail_id").alias("draw"), "label"
    )
    stored = scratch.store(needed.withColumnRenamed("batch_no", "batch"), ["batch"])
    if hold_out:
        return _with_holdouts(
            stored, compute_holdout_thresholds(stored, ["batch"]).collect()
        )
    return _without_holdouts(stored)


def build_equal_batches(
    examples: DataFrame,
    settings: FeatureSettings,
    batch_counts: Sequence[int],
    scratch: ScratchDir,
    order: Sequence[str] = ARRIVAL_ORDER,
    hold_out: bool = True,
) -> dict[int, BatchedTable]:
    """For each count, the examples cut into that many batches. ``order`` ends with a unique id.

    Only the keys are sorted. Features are computed and stored once, in slices so fine that every
    batch of every cut is a run of whole slices, and only packed vectors are shuffled.
    """
    n_slices = math.lcm(*batch_counts)
    slice_no = _compute_slice_index(examples.select(*order), n_slices, scratch).alias(
        "slice"
    )
    featured = with_features(examples, settings)
    sliced = select_model_input(
        featured, slice_no, draw(order[-1]).alias("draw"), "label"
    )
    stored = scratch.store(sliced.hint("rebalance", col("slice")), ["slice"])
    tables = {
        count: stored.selectExpr("*", f"int(slice * {count} div {n_slices}) as batch")
        for count in batch_counts
    }
    if not hold_out:
        return {count: _without_holdouts(rows) for count, rows in tables.items()}
    in_every_cut = stored.selectExpr(
        f"explode(array({', '.join(map(str, batch_counts))})) as n_batches",
        "slice",
        "draw",
    ).selectExpr("n_batches", f"slice * n_batches div {n_slices} as batch", "draw")
    cuts = compute_holdout_thresholds(in_every_cut, ["n_batches", "batch"]).collect()
    return {
        count: _with_holdouts(rows, [cut for cut in cuts if cut.n_batches == count])
        for count, rows in tables.items()
    }


def iter_shuffled_passes(
    mail_features: DataFrame, n_rows: int, n_passes: int
) -> Iterator[Batch]:
    """All ``n_rows`` mails as one batch again and again, numbered from 1, each in a new order."""
    rows = mail_features.selectExpr("*", "0 as batch", "false as is_holdout")
    for pass_no in range(1, n_passes + 1):
        yield Batch(
            pass_no, rows.withColumn("draw", draw("mail_id", seed=pass_no)), n_rows, 0
        )


def _compute_slice_index(keys: DataFrame, n_slices: int, scratch: ScratchDir) -> Column:
    """Which of some equal slices a row falls into, in the order of its integer key columns."""
    numbered, n_rows = with_position(keys, keys.columns, scratch)
    starts = [-(-number * n_rows // n_slices) for number in range(1, n_slices)]
    key = array(*keys.columns).cast("array<bigint>")
    found = dict(
        numbered.filter(col("position").isin(starts)).select("position", key).collect()
    )
    firsts = array_literal(
        [found[start] for start in starts if start in found], "array<bigint>"
    )
    return F.size(F.filter(firsts, lambda first: first <= key))


def _with_holdouts(rows: DataFrame, cuts: Sequence[Row]) -> BatchedTable:
    sizes = sorted(
        _BatchSize(
            cut.batch, cut.n_rows - holdout_size(cut.n_rows), holdout_size(cut.n_rows)
        )
        for cut in cuts
    )
    columns = (
        array_literal([cut[name] for cut in cuts], "bigint")
        for name in ("batch", "cut")
    )
    limit = map_from_arrays(*columns)[col("batch")]
    return BatchedTable(rows.withColumn("is_holdout", col("draw") <= limit), sizes)


def _without_holdouts(rows: DataFrame) -> BatchedTable:
    counts = aggregate(rows, ["batch"], "count(*)").collect()
    sizes = sorted(_BatchSize(key, n_rows, 0) for key, n_rows in counts)
    return BatchedTable(rows.selectExpr("*", "false as is_holdout"), sizes)
