"""Working folders in the shared storage that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from mailtide.session import ensure_checkpoint_dir
from mailtide.sources.files import HadoopFileSystem

_log = logging.getLogger(__name__)


def resolve_job_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return the folder for a job's tables, models and checkpoints: ``path``, or a new one."""
    folder = path or f"{ensure_checkpoint_dir(spark)}/job-{uuid4().hex}"
    _log.info("job folder: %s", folder)
    return folder


class ScratchDir:
    """A temporary directory for intermediate tables that must survive executor loss.

    It is deleted at the end of a ``with`` block, or otherwise on application exit.
    """

    def __init__(self, spark: SparkSession):
        checkpoint_dir = ensure_checkpoint_dir(spark)
        self._spark = spark
        self._files = HadoopFileSystem(spark, checkpoint_dir)
        self._folder = self._files.passing_folder(checkpoint_dir, "scratch")

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.discard(self._folder)

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialise ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
