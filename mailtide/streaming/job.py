"""Base class for streaming jobs that consume the line stream."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mailtide.operators.frames import spread
from mailtide.operators.wire import REJECT_SCHEMA, parse_lines, fail_on_rejects
from mailtide.session import limit_arrow_batch_size
from mailtide.sources.sinks import AppendTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in one folder.

    A new job on the same folder resumes from the checkpoint after a stop or failure. Invalid lines
    and records go to the ``quarantine`` table; with ``strict``, the first one fails the job instead.
    """

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False):
        limit_arrow_batch_size(spark)
        self.spark = spark
        self.folder = folder
        self.strict = strict

    @abstractmethod
    def process(self, lines_df: DataFrame, epoch: int) -> None:
        """Process one micro-batch. Must be idempotent, as the batch is replayed after a failure."""

    def process_live(self, lines_df: DataFrame, epoch: int) -> None:
        """Process one micro-batch of an unbounded stream."""
        self.process(lines_df, epoch)

    def finish(self) -> None:
        """Run any work deferred until the end of a run."""

    def drain(self, lines_df: DataFrame) -> Self:
        """Process all currently available lines, then stop."""
        self._launch(lines_df, self.process, availableNow=True).awaitTermination()
        self.finish()
        return self

    def start(
        self, lines_df: DataFrame, after_epoch: Callable[[int], None] | None = None
    ) -> StreamingQuery:
        """Process new lines every second, until the returned query is stopped."""

        def process_batch(batch_df: DataFrame, epoch: int) -> None:
            self.process_live(batch_df, epoch)
            if after_epoch:
                after_epoch(epoch)

        return self._launch(lines_df, process_batch, processingTime="1 second")

    @contextmanager
    def running(self, lines_df: DataFrame) -> Iterator[StreamingQuery]:
        """Run the query in a ``with`` block, then process pending input, stop and call ``finish``."""
        query = self.start(lines_df)
        try:
            yield query
            query.processAllAvailable()
        finally:
            query.stop()
        self.finish()

    @cached_property
    def quarantine(self) -> AppendTable:
        return self.append_table("quarantine", REJECT_SCHEMA)

    def append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)

    def parse(self, lines_df: DataFrame) -> DataFrame:
        parsed_df = parse_lines(spread(lines_df))
        return fail_on_rejects(parsed_df) if self.strict else parsed_df

    def _launch(
        self,
        lines_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        **trigger: str | bool,
    ) -> StreamingQuery:
        writer = lines_df.writeStream.foreachBatch(batch_fn).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()
