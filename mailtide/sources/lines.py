"""Streaming sources of raw lines, all with the schema ``LINE_SCHEMA``."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from mailtide.sources.sinks import AppendTable

LINE_SCHEMA = "line_id bigint, received_at timestamp, payload string"
# Process a backlog in micro-batches of this size, so a failure replays only one of them.
MICRO_BATCH_BYTES = 64 << 30


def read_parquet_stream(
    spark: SparkSession, path: str, **options: str | int
) -> DataFrame:
    """Stream lines that already have arrival timestamps from a Parquet file or a growing folder.

    ``options`` are passed to the file source, for example ``maxBytesPerTrigger``.
    """
    # The file source treats a plain path as a directory; a glob also matches a single file.
    parent, name = posixpath.split(path.rstrip("/"))
    glob_pattern = posixpath.join(parent, f"{{{name}}}")
    return _file_stream_reader(spark, options).schema(LINE_SCHEMA).parquet(glob_pattern)


def read_text_stream(
    spark: SparkSession, folder: str, **options: str | int
) -> DataFrame:
    """Stream lines from text files as they appear in a folder.

    The file modification time is used as the arrival time, so a backlog keeps its original timing.
    """
    return _with_line_metadata(
        _file_stream_reader(spark, options).text(folder),
        "_metadata.file_modification_time",
    )


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket, timestamped on ingestion.

    The socket source has one reader and cannot replay after a failure, so use it for testing only.
    """
    reader = spark.readStream.format("socket").options(
        host=host, port=port, includeTimestamp=True
    )
    return _with_line_metadata(reader.load(), "timestamp")


class StreamInputFolder:
    """A job's streaming input folder, for lines that arrive in numbered deliveries between runs."""

    def __init__(self, spark: SparkSession, job_folder: str):
        self._table = AppendTable(spark, f"{job_folder}/inbox", LINE_SCHEMA)

    def deliver(self, lines_df: DataFrame, delivery_no: int) -> DataFrame:
        """Append a delivery unless it already exists, and return a stream over all deliveries."""
        self._table.append(lines_df, delivery_no)
        return read_parquet_stream(self._table.spark, self._table.path)


def _file_stream_reader(
    spark: SparkSession, options: Mapping[str, str | int]
) -> DataStreamReader:
    rate_limit = (
        {}
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": MICRO_BATCH_BYTES}
    )
    return spark.readStream.options(recursiveFileLookup=True, **rate_limit).options(
        **options
    )


def _with_line_metadata(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Convert raw text to ``LINE_SCHEMA``. It has no line number, so its hash is the line ID."""
    return df.selectExpr(
        "xxhash64(value) as line_id",
        f"{timestamp_col} as received_at",
        "value as payload",
    )
