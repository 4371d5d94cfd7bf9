"""Train models on the line stream, one tick at a time."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailtide.concurrency import map_concurrently, prefetch
from mailtide.functions.features import FeatureSettings
from mailtide.functions.labels import HAS_KNOWN_LABEL
from mailtide.functions.vectors import PACKED_TYPE, pack_vector
from mailtide.models import STORED_TYPES, Model
from mailtide.operators.frames import to_arrow_table
from mailtide.operators.wire import IS_VALID, IS_REJECTED, mark_rejected
from mailtide.sources.files import HadoopFileSystem
from mailtide.sources.model_store import ModelStore, ModelVersion, version_name
from mailtide.sources.scratch import ScratchDir
from mailtide.sources.sinks import MIN_TICK_SENTINEL, TickTable, route
from mailtide.streaming.job import StreamJob
from mailtide.streaming.landing import featurise, save_or_validate_settings
from mailtide.streaming.ticks import RECORD_SAMPLING_KEY, iter_tick_batches
from mailtide.training.batching import Batch, learn
from mailtide.training.monitors import HoldoutMonitor, Monitor

_log = logging.getLogger(__name__)


class Trainer(StreamJob):
    """Writes features partitioned by tick, then updates, evaluates and saves each model per tick.

    ``initial_models`` holds one entry per model: a kind to train from scratch, or a version to
    warm-start from. Parsing and feature extraction are shared across models. Versions are saved to
    ``<folder>/models`` and their metrics to ``<folder>/metrics/<kind>``.

    Every line is assigned to its own tick, even if it arrives late. If that tick is already committed,
    the model rolls back to the preceding version and retrains on the stored features. The new versions
    get higher numbers and supersede the old ones, so the result matches a run with no late data.
    """

    landed_schema = f"tick bigint, draw bigint, label string, features {PACKED_TYPE}"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: FeatureSettings,
        initial_models: Sequence[str | ModelVersion],
        monitor: Monitor | None = None,
        keep_last: int | None = None,
        strict: bool = False,
    ):
        super().__init__(spark, folder, strict)
        save_or_validate_settings(spark, folder, settings)
        self.settings = settings
        self.features = TickTable(spark, f"{folder}/features", self.landed_schema)
        self.monitor = monitor or HoldoutMonitor()
        self.store = ModelStore(spark, f"{folder}/models", keep_last)
        versions = [
            self._untrained(spec) if isinstance(spec, str) else spec
            for spec in initial_models
        ]
        learners = map_concurrently(
            spark, lambda start: _Learner(self, start), versions
        )
        self._learners = {learner.kind: learner for learner in learners}

    def metrics(self, kind: str) -> DataFrame:
        """Return ``version_no``, ``tick`` and the monitor's metrics for every committed tick."""
        return self._learners[kind].read_metrics()

    def process(self, lines_df: DataFrame, epoch: int) -> None:
        """Ingest the lines as features. Unknown labels are invalid only for spam/ham classifiers."""
        parsed_df = self.parse(lines_df)
        labels_required = [
            self.needs_labels(learner.version.model)
            for learner in self._learners.values()
        ]
        if any(labels_required):
            parsed_df = mark_rejected(
                parsed_df, f"not {HAS_KNOWN_LABEL}", "unknown_label"
            )
        is_usable = (
            IS_VALID
            if all(labels_required)
            else f"{IS_VALID} or reason = 'unknown_label'"
        )
        features_df = featurise(parsed_df, self.settings).withColumn(
            "features", pack_vector(col("features"))
        )
        routes = {self.features: is_usable, self.quarantine: IS_REJECTED}
        route(
            features_df.selectExpr("*", RECORD_SAMPLING_KEY),
            epoch,
            routes,
            partition_by=["tick"],
        )

    def process_live(self, lines_df: DataFrame, epoch: int) -> None:
        """Ingest the lines and train immediately. A tick stays open until a later one is seen."""
        self.process(lines_df, epoch)
        if self.features.note(epoch):
            self._catch_up(epoch, open_tick=self.features.newest_tick)

    def finish(self) -> None:
        """Train on all ingested ticks, so a backlog takes one pass regardless of file boundaries."""
        self._catch_up(self.features.last_epoch())

    def needs_labels(self, model: Model) -> bool:
        """Return whether the model can only train on records labelled spam or ham."""
        return model.needs_labels

    def batches(self, features_df: DataFrame, scratch: ScratchDir) -> Iterator[Batch]:
        """Build training batches from all usable rows in a range of ticks."""
        return iter_tick_batches(features_df, self.monitor.holds_out)

    def _catch_up(self, epoch: int, open_tick: int | None = None) -> None:
        with ScratchDir(self.spark) as scratch:
            catch_up = methodcaller("catch_up", epoch, open_tick, scratch)
            map_concurrently(self.spark, catch_up, self._learners.values())

    def _untrained(self, kind: str) -> ModelVersion:
        return ModelVersion(
            STORED_TYPES[kind].untrained(self.settings.n_buckets), 0, self.settings
        )


class _Learner:
    """Trains one of a trainer's models and tracks its saved progress.

    Saving a version is the single commit point for a tick. Its ``notes`` hold its metrics, ``tick``
    and ``epoch``: the version covers all rows up to that tick that were ingested by that epoch.
    """

    def __init__(self, trainer: Trainer, start: ModelVersion):
        self.kind = start.model.kind
        self._trainer = trainer
        self._spark = trainer.spark
        self._store = trainer.store
        self._is_usable = (
            HAS_KNOWN_LABEL if trainer.needs_labels(start.model) else "true"
        )
        self._metrics_path = f"{trainer.folder}/metrics/{self.kind}"
        self._metrics_schema = (
            f"version_no int, tick bigint, {trainer.monitor.schema(start.model)}"
        )
        self._files = HadoopFileSystem(self._spark, self._metrics_path)
        self._files.make_folder(self._metrics_path)

        self._start = ModelVersion(start.model, start.version_no, start.settings)
        self.version = self._store.latest(self.kind) or self._start
        if self.version.settings != trainer.settings:
            raise ValueError(
                f"{self.version.name} was trained with other feature settings"
            )
        self._checked_epoch = self.version.notes.get("epoch", -1)
        if self.version.notes:
            self._publish_metrics()

    def catch_up(self, epoch: int, open_tick: int | None, scratch: ScratchDir) -> None:
        """Train on rows ingested by ``epoch``, skipping the open tick unless already committed."""
        trainer = self._trainer
        base_version = self._last_unchanged(epoch)
        features_df = trainer.features.since(
            base_version.notes.get("tick", MIN_TICK_SENTINEL) + 1
        )
        if open_tick is not None:
            features_df = features_df.filter(
                f"tick <= {max(open_tick - 1, self._finished_tick)}"
            )
        batches = trainer.batches(features_df.filter(self._is_usable), scratch)
        for step in prefetch(self._spark, learn(base_version.model, batches)):
            metrics = trainer.monitor.measure(step)
            metadata = {"tick": step.batch.key, "epoch": epoch, "metrics": metrics}
            version = ModelVersion(
                step.after, self.version.version_no + 1, trainer.settings, metadata
            )
            self._store.save(version)
            self.version = version
            self._publish_metrics()
        self._checked_epoch = epoch

    def read_metrics(self) -> DataFrame:
        """Return the metrics of each tick's latest version, up to the last committed tick."""
        metrics_df = self._metrics_log().filter(f"tick <= {self._finished_tick}")
        windowed_df = metrics_df.selectExpr(
            "*", "max(version_no) over (partition by tick) as newest"
        )
        return windowed_df.filter("version_no = newest").drop("newest")

    @property
    def _finished_tick(self) -> int:
        return self.version.notes.get("tick", MIN_TICK_SENTINEL)

    def _last_unchanged(self, epoch: int) -> ModelVersion:
        """Return the latest stored version unaffected by late data, or else the initial version."""
        if epoch == self._checked_epoch or not self.version.notes:
            return self.version
        new_rows_df = self._trainer.features.read_epochs(
            *range(self._checked_epoch + 1, epoch + 1)
        )
        is_late = f"tick <= {self._finished_tick} and {self._is_usable}"
        ((first_late_tick,),) = (
            new_rows_df.filter(is_late).selectExpr("min(tick)").collect()
        )
        if first_late_tick is None:
            return self.version
        prior_metrics_df = self._metrics_log().filter(f"tick < {first_late_tick}")
        ((version_no,),) = prior_metrics_df.selectExpr("max(version_no)").collect()
        if version_no is None or not self._store.has(self.kind, version_no):
            return self._start
        return self._store.load(version_name(self.kind, version_no))

    def _metrics_log(self) -> DataFrame:
        return self._spark.read.schema(self._metrics_schema).parquet(self._metrics_path)

    def _publish_metrics(self) -> None:
        path = f"{self._metrics_path}/version-{self.version.version_no}.parquet"
        if not self._files.exists(path):
            key = self.version.version_no, self._finished_tick
            rows = [(*key, *values) for values in self.version.notes["metrics"]]
            table = to_arrow_table(rows, self._metrics_schema)
            self._files.publish_table(table, path)
            _log.info("saved %s: %s", self.version.name, table.to_pylist())
