"""Append-only Parquet result tables with idempotent writes.

Each streaming micro-batch or batch job run writes one ``epoch=N`` partition. An epoch is written
to a hidden staging path and then renamed, as Spark does with its own output. Existing epochs are
skipped, so replaying input after a failure is a no-op. Nothing is rewritten or deleted: totals are
summed across epochs, and for updated rows the latest epoch takes precedence.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailtide.sources.files import HadoopFileSystem

MIN_TICK_SENTINEL = -(2**62)


class AppendTable:
    """An append-only table with the given ``schema``, partitioned into ``epoch=N/`` folders."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.files = HadoopFileSystem(spark, path)
        self.files.make_folder(path)

    def epoch_path(self, epoch: int) -> str:
        return f"{self.path}/epoch={epoch}"

    def last_epoch(self) -> int:
        """Return the latest epoch, or -1. This lists all partitions, so call it once per run."""
        epochs = (int(name.partition("=")[2]) for name in self.files.names(self.path))
        return max(epochs, default=-1)

    def has(self, epoch: int) -> bool:
        return self.files.exists(self.epoch_path(epoch))

    def append(self, df: DataFrame, epoch: int) -> None:
        if not self.has(epoch):
            staging_path = self.files.fresh_path(self.path)
            df.selectExpr(*self.columns).write.parquet(staging_path)
            self.files.publish(staging_path, self.epoch_path(epoch))

    def add_run(self, df: DataFrame) -> DataFrame:
        """Append a batch job's full output as the next epoch and read it back."""
        epoch = self.last_epoch() + 1
        self.append(df, epoch)
        return self.read_epochs(epoch)

    def read(self) -> DataFrame:
        return self._scan(self.path).selectExpr(*self.columns)

    def read_epochs(self, *epochs: int) -> DataFrame:
        """Read the given epoch partitions."""
        return self._scan(*map(self.epoch_path, epochs)).selectExpr(*self.columns)

    def read_newest(self, *key_cols: str) -> DataFrame:
        """For each key, read the rows from the latest epoch that contains it."""
        df = self._scan(self.path)
        max_epochs_df = df.groupBy(*key_cols).agg(F.max("epoch").alias("epoch"))
        return df.join(max_epochs_df, [*key_cols, "epoch"], "left_semi").selectExpr(
            *self.columns
        )

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, epoch bigint")
        return reader.option("basePath", self.path).parquet(*paths)


class TickTable(AppendTable):
    """Tracks each epoch's max ``tick``, so the writer can read recent ticks without a listing."""

    REMEMBERED_EPOCHS = 1000

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._last_ticks: dict[int, int] = {}
        self._last_older_tick = MIN_TICK_SENTINEL

    def note(self, epoch: int) -> tuple[int, int] | None:
        """Index a newly written epoch and return its min and max tick, or ``None`` if empty."""
        if epoch and epoch - 1 not in self._last_ticks:
            older_df = self._scan(self.path).filter(f"epoch < {epoch}")
            self._last_ticks, self._last_older_tick = {}, _get_tick_range(older_df)[1]
        min_tick, self._last_ticks[epoch] = tick_range = _get_tick_range(
            self.read_epochs(epoch)
        )
        evicted_tick = self._last_ticks.pop(
            epoch - self.REMEMBERED_EPOCHS, MIN_TICK_SENTINEL
        )
        self._last_older_tick = max(self._last_older_tick, evicted_tick)
        return None if min_tick is None else tick_range

    @property
    def newest_tick(self) -> int:
        """The max tick up to and including the most recently indexed epoch."""
        return max(self._last_older_tick, *self._last_ticks.values())

    def since(self, min_tick: int) -> DataFrame:
        """Read all rows at or after ``min_tick``."""
        if min_tick <= self._last_older_tick or self.has(
            max(self._last_ticks, default=-1) + 1
        ):
            return self.read().filter(f"tick >= {min_tick}")
        epochs = (
            epoch
            for epoch, max_tick in self._last_ticks.items()
            if max_tick >= min_tick
        )
        return self.read_epochs(*epochs).filter(f"tick >= {min_tick}")


def route(
    df: DataFrame,
    epoch: int,
    conditions: Mapping[AppendTable, str],
    partition_by: Sequence[str] = (),
) -> None:
    """Append each row to every table whose SQL condition it matches, computing ``df`` only once."""
    tables = [table for table in conditions if not table.has(epoch)]
    if not tables:
        return
    targets = ", ".join(
        f"if({conditions[table]}, {i}, null)" for i, table in enumerate(tables)
    )
    # A single write has one schema, so each table's files include the others' columns as nulls.
    columns = []
    for name in dict.fromkeys(name for table in tables for name in table.columns):
        target_ids = ", ".join(
            str(i) for i, table in enumerate(tables) if name in table.columns
        )
        columns.append(f"if(target in ({target_ids}), {name}, null) as {name}")

    fs = tables[0].files
    staging_path = fs.fresh_path(posixpath.dirname(tables[0].path))
    routed_df = df.selectExpr("*", f"explode(array({targets})) as target").dropna(
        subset="target"
    )
    routed_df.selectExpr("target", *columns).write.partitionBy(
        "target", *partition_by
    ).parquet(staging_path)
    for target_id, table in enumerate(tables):
        fs.make_folder(f"{staging_path}/target={target_id}")
        fs.publish(f"{staging_path}/target={target_id}", table.epoch_path(epoch))
    fs.discard(staging_path)


def _get_tick_range(df: DataFrame) -> tuple[int | None, int]:
    (tick_range,) = df.selectExpr(
        "min(tick)", f"ifnull(max(tick), {MIN_TICK_SENTINEL})"
    ).collect()
    return tuple(tick_range)
