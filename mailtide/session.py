"""Configure Spark sessions and their shared checkpoint directory."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from mailtide.sources.files import HadoopFileSystem

ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_session(local_cores: int | None = None, memory: str = "8g") -> SparkSession:
    """Return the ``spark-submit`` session, or a local-mode session if ``local_cores`` is set."""
    conf = {
        "spark.ui.enabled": "false",
        # Capturing a call site for every column expression slows down jobs with many small steps.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if local_cores:
        conf |= {
            # Retry a failed task once, since a cluster would also retry it.
            "spark.master": f"local[{local_cores},2]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.ui.showConsoleProgress": "false",
        }
    spark = SparkSession.builder.appName("mailtide").config(map=conf).getOrCreate()
    limit_arrow_batch_size(spark)
    return spark


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``ARROW_BATCH_BYTES``, unless the session already sets a limit.

    Spark's default is much higher, and each Python worker holds several copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder. A cluster must name one in ``spark.checkpoint.dir``.

    A session that runs in a single process and names none is set up with one on first use.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = f"file://{tempfile.gettempdir()}"
    sc.setCheckpointDir(
        HadoopFileSystem(spark, temp_dir).passing_folder(temp_dir, "mailtide")
    )
    return sc.getCheckpointDir()
