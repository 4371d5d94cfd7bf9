"""Read, validate, batch and split mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtide.functions.draws import draw
from mailtide.functions.labels import HAS_KNOWN_LABEL, IS_HAM, IS_SPAM
from mailtide.operators.frames import aggregate, spread
from mailtide.operators.holdout import with_holdout
from mailtide.operators.mails import classes_per_batch, with_status
from mailtide.operators.ordering import with_position_materialized
from mailtide.operators.wire import (
    IS_VALID,
    IS_REJECTED,
    REJECT_SCHEMA,
    validate_ticks,
    parse_lines,
)
from mailtide.sources.catalog import MAIL_SCHEMA, Catalog
from mailtide.sources.scratch import ScratchDir, resolve_job_folder
from mailtide.sources.sinks import AppendTable, route
from mailtide.streaming.landing import RecordLandingJob
from mailtide.training.batching import ARRIVAL_ORDER, BATCH_SIZES


def wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training lines and return valid records with subject, message and encoded label."""
    records = parse_lines(_read_train_lines(spark, data_dir)).filter(IS_VALID)
    return records.select(
        "line_id", "tick", "record_key", "subject", "message", "label"
    )


def wire_rejects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine malformed lines and invalid records with their raw text and return the reasons."""
    quarantine = AppendTable(
        spark, f"{resolve_job_folder(spark, out)}/quarantine", REJECT_SCHEMA
    )
    parsed = parse_lines(_read_train_lines(spark, data_dir))
    return quarantine.add_run(parsed.filter(IS_REJECTED)).drop("raw_text")


def strict_tick_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether strict validation would accept, skip or reject each one-second batch."""
    return validate_ticks(_read_train_lines(spark, data_dir))


def ingest_stream_to_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest the training stream into record and quarantine tables and summarise both per tick."""
    job = RecordLandingJob(spark, resolve_job_folder(spark, out))
    job.drain(Catalog(spark, data_dir).stream("train_lines"))
    return aggregate(
        job.records.read().unionByName(job.quarantine.read(), allowMissingColumns=True),
        ["tick"],
        "count(label) as n_records",
        f"count_if({IS_SPAM}) as n_spam",
        f"count_if({IS_HAM}) as n_ham",
        f"count_if(not {HAS_KNOWN_LABEL}) as n_other",
        "ifnull(sum(length(message)), 0) as message_chars",
        "count(reason) as n_rejects",
    )


def validate_mails(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Route each archived mail to the accepted or quarantine table and return its status."""
    job_dir = resolve_job_folder(spark, out)
    schema = f"{MAIL_SCHEMA}, label string, status string"
    accepted = AppendTable(spark, f"{job_dir}/accepted", schema)
    quarantine = AppendTable(spark, f"{job_dir}/quarantine", schema)
    validated = with_status(Catalog(spark, data_dir).table("train_mails"))
    epoch = max(accepted.last_epoch(), quarantine.last_epoch()) + 1
    route(validated, epoch, {accepted: "status = 'ok'", quarantine: "status != 'ok'"})
    stored_mails = accepted.read_epochs(epoch).unionByName(
        quarantine.read_epochs(epoch)
    )
    return stored_mails.select("mail_id", "batch_no", "label", "status")


def batch_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels in each archive batch to detect missing or new classes."""
    return classes_per_batch(Catalog(spark, data_dir).valid_mails("train_mails"))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the examples in arrival order and assign a batch index for each batch size."""
    keys = Catalog(spark, data_dir).examples("train_mails").select(*ARRIVAL_ORDER)
    numbered, _ = with_position_materialized(keys, ARRIVAL_ORDER)
    batch_exprs = (f"position div {size} as batch_{size}" for size in BATCH_SIZES)
    return numbered.selectExpr("mail_id", "position as seq_no", *batch_exprs)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible random 20% of each archive batch as the holdout set."""
    examples = Catalog(spark, data_dir).examples("train_mails")
    # Selecting examples scans the message text, so materialise once for the split's three passes.
    keys = ScratchDir(spark).store(examples.select("mail_id", "batch_no", "label"))
    return with_holdout(keys.withColumn("draw", draw("mail_id")), ["batch_no"]).drop(
        "draw"
    )


def _read_train_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(Catalog(spark, data_dir).table("train_lines"))
