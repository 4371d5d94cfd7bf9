"""Jobs that ingest the line stream, parsing each line once for all output tables."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailtide.functions.features import FeatureSettings, hashed_features
from mailtide.functions.labels import IS_FLAGGED
from mailtide.functions.vectors import VECTOR_TYPE
from mailtide.models.scoring import score
from mailtide.operators.wire import IS_VALID, IS_REJECTED, RECORD_SCHEMA
from mailtide.sources.files import HadoopFileSystem
from mailtide.sources.model_store import ModelVersion
from mailtide.sources.sinks import route
from mailtide.streaming.job import StreamJob

_FEATURE_KEYS = "line_id bigint, tick bigint, record_key string, label string"


def featurise(parsed_df: DataFrame, settings: FeatureSettings) -> DataFrame:
    return parsed_df.withColumn("features", hashed_features(col("message"), settings))


def save_or_validate_settings(
    spark: SparkSession, job_folder: str, settings: FeatureSettings
) -> None:
    """Save a job's feature settings on its first run, and check that they match on later runs."""
    fs = HadoopFileSystem(spark, job_folder)
    folder = f"{job_folder}/settings"
    settings_json = settings.to_json()
    file_name = f"{sha256(settings_json.encode()).hexdigest()}.parquet"
    if not (existing_files := fs.names(folder)):
        fs.publish_table(
            pa.table({"feature_settings": [settings_json]}), f"{folder}/{file_name}"
        )
    elif existing_files != [file_name]:
        raise ValueError(f"{job_folder} was begun with other feature settings")


class RecordLandingJob(StreamJob):
    """Appends valid records to the ``records`` table."""

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False):
        super().__init__(spark, folder, strict)
        self.records = self.append_table("records", RECORD_SCHEMA)

    def process(self, lines_df: DataFrame, epoch: int) -> None:
        route(
            self.parse(lines_df),
            epoch,
            {self.records: IS_VALID, self.quarantine: IS_REJECTED},
        )


class FeatureLandingJob(StreamJob):
    """Appends the label and feature vector of each valid record to the ``features`` table.

    The feature settings are saved alongside the table, and later runs must use the same settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: FeatureSettings,
        strict: bool = False,
    ):
        super().__init__(spark, folder, strict)
        save_or_validate_settings(spark, folder, settings)
        self.settings = settings
        self.features = self.append_table(
            "features", f"{_FEATURE_KEYS}, features {VECTOR_TYPE}"
        )

    def process(self, lines_df: DataFrame, epoch: int) -> None:
        features_df = featurise(self.parse(lines_df), self.settings)
        route(
            features_df, epoch, {self.features: IS_VALID, self.quarantine: IS_REJECTED}
        )


class SpamFilter(StreamJob):
    """Routes each valid record, with its score, to the ``spam`` or ``ham`` table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        version: ModelVersion,
        strict: bool = False,
    ):
        super().__init__(spark, folder, strict)
        self.version = version
        self.spam = self.append_table("spam", f"{RECORD_SCHEMA}, score double")
        self.ham = self.append_table("ham", f"{RECORD_SCHEMA}, score double")

    def process(self, lines_df: DataFrame, epoch: int) -> None:
        scored_df = score(
            featurise(self.parse(lines_df), self.version.settings), self.version.model
        )
        routes = {
            self.spam: f"{IS_VALID} and {IS_FLAGGED}",
            self.ham: f"{IS_VALID} and not {IS_FLAGGED}",
            self.quarantine: IS_REJECTED,
        }
        route(scored_df, epoch, routes)
