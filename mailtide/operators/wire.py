"""Parse raw JSON lines into valid and rejected records, for batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, posexplode_outer

from mailtide.functions.envelopes import parse_envelope
from mailtide.functions.labels import CLASSES, HAS_KNOWN_LABEL, encode_label

RECORD_SCHEMA = "line_id bigint, tick bigint, record_key string, subject string, message string, label string"
REJECT_SCHEMA = (
    "line_id bigint, tick bigint, record_key string, reason string, raw_text string"
)

# A tick identifies a line's one-second batch: its arrival time rounded down to Unix seconds.
TICK_EXPR = "unix_seconds(received_at)"
IS_VALID = "reason is null"
IS_REJECTED = "reason is not null"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into one row per JSON member, or a single row if the line is malformed.

    Adds ``tick``, ``record_key``, ``subject``, ``message``, ``label_raw``, ``label``, ``reason``
    and ``raw_text``. ``payload`` is dropped rather than copied to each row, since a line can hold
    thousands of records.
    """
    passthrough_cols = [name for name in lines.columns if name != "payload"]
    members = inline(parse_envelope(col("payload")))
    parsed = lines.select(*passthrough_cols, expr(f"{TICK_EXPR} as tick"), members)
    return parsed.withColumn("label", encode_label(col("label_raw")))


def mark_rejected(parsed: DataFrame, condition: str, reason: str) -> DataFrame:
    """Mark otherwise valid records that match a SQL condition for quarantine."""
    should_reject = f"{IS_VALID} and ({condition})"
    record_json = "to_json(struct(subject, message, label_raw))"
    return parsed.withColumns(
        {
            "reason": expr(f"if({should_reject}, '{reason}', reason)"),
            "raw_text": expr(f"if({should_reject}, {record_json}, raw_text)"),
        }
    )


def fail_on_rejects(parsed: DataFrame) -> DataFrame:
    """Add an assertion that fails the job on the first rejected record."""
    error_message = "concat_ws(' ', reason, 'in line', line_id, 'of tick', tick)"
    return parsed.filter(f"assert_true({IS_VALID}, {error_message}) is null")


def validate_ticks(lines: DataFrame) -> DataFrame:
    """Return counts per tick and a ``status`` showing if it passes strict training validation."""
    members = posexplode_outer(parse_envelope(col("payload"))).alias("place", "member")
    label_counts = (
        lines.select(expr(f"{TICK_EXPR} as tick"), members)
        .groupBy("tick", encode_label(col("member.label_raw")).alias("label"))
        .agg(
            expr("count_if(ifnull(place, 0) = 0) as n_lines"),
            expr("count(member.label_raw) as n_records"),
            expr("count(member.reason) as n_rejects"),
        )
    )
    status_expr = f"""
        case when sum(n_rejects) > 0 then 'failed'
             when sum(n_records) = 0 then 'empty'
             when sum(n_records) = 1 then 'too_small'
             when count(label) = {len(CLASSES)} and bool_and({HAS_KNOWN_LABEL}) then 'ok'
             else 'bad_classes'
        end as status"""
    return label_counts.groupBy("tick").agg(
        *(
            expr(f"sum({name}) as {name}")
            for name in ("n_lines", "n_records", "n_rejects")
        ),
        expr("count(label) as n_labels"),
        expr(status_expr),
    )
