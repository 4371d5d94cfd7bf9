"""Maintain the latest prediction per record as lines are redelivered, corrected or relabelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtide.models.scoring import score
from mailtide.operators.wire import IS_VALID, IS_REJECTED
from mailtide.sources.model_store import ModelVersion
from mailtide.sources.sinks import route
from mailtide.streaming.job import StreamJob
from mailtide.streaming.landing import featurise
from mailtide.streaming.resends import DELIVERY_SCHEMA, PayloadLog

_PREDICTION_SCHEMA = f"{DELIVERY_SCHEMA}, tick bigint, label string, prediction string, n_deliveries bigint"


class PredictionUpserter(StreamJob):
    """Upserts predictions by ``line_id`` and ``record_key``, keeping the latest valid delivery.

    A micro-batch only appends to ``deliveries``. At the end of a run, and every ``compact_every``
    micro-batches, deliveries are compacted into a new epoch of ``verdicts`` with one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        version: ModelVersion,
        strict: bool = False,
        compact_every: int = 1000,
    ):
        super().__init__(spark, folder, strict)
        self.version = version
        self._compact_every = compact_every
        self._payloads = PayloadLog(spark, folder)
        self._deliveries = self.append_table("deliveries", _PREDICTION_SCHEMA)
        self._compacted = self.append_table("verdicts", _PREDICTION_SCHEMA)

    def process(self, lines_df: DataFrame, epoch: int) -> None:
        parsed_df = self.parse(self._payloads.record(lines_df, epoch))
        scored_df = score(
            featurise(parsed_df, self.version.settings), self.version.model
        )
        deliveries_df = scored_df.selectExpr("*", "1L as n_deliveries")
        route(
            deliveries_df,
            epoch,
            {self._deliveries: IS_VALID, self.quarantine: IS_REJECTED},
        )
        if (epoch + 1) % self._compact_every == 0:
            self.finish()

    def finish(self) -> None:
        if (epoch := self._deliveries.last_epoch()) >= 0:
            self._compacted.append(self.verdicts(), epoch)

    def verdicts(self) -> DataFrame:
        """Return the latest prediction per record, including deliveries not yet compacted."""
        compacted_epoch = self._compacted.last_epoch()
        last_epoch = self._deliveries.last_epoch()
        compacted_df = self._compacted.read_epochs(
            *[compacted_epoch] * (compacted_epoch >= 0)
        )
        if compacted_epoch == last_epoch:
            return compacted_df
        combined_df = compacted_df.union(
            self._deliveries.read_epochs(*range(compacted_epoch + 1, last_epoch + 1))
        )
        return self._payloads.latest(
            combined_df, ["line_id", "record_key"], summed=["n_deliveries"]
        )
