"""Test dataset builders. All mail and malformed text in this module is synthetic."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCALABLE_TABLES = (
    "train_lines",
    "test_lines",
    "train_mails",
    "test_mails",
    "documents",
    "embeddings",
    "delivered_lines",
)
FIXED_TABLES = ("stop_words", "saved_models")
LINE_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "received_at": pa.timestamp("us", "UTC"),
        "payload": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    "",
    "!!!",
    "the THE a",
    "x" * 5000,
    "Café “the” e-mail　Don't\x1f🎁 𝐨𝐫 42",
    None,
]


def envelope(*records: tuple) -> str:
    """Serialise ``(subject, message, label)`` records as the JSON payload of one line."""
    records_by_key = {
        str(key): dict(zip("abc", record)) for key, record in enumerate(records)
    }
    return json.dumps(records_by_key)


def line(line_id: int, seconds: float, payload: str | None) -> dict:
    received_at = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)
    return {"line_id": line_id, "received_at": received_at, "payload": payload}


def deliver(input_dir: Path, lines: list[dict]) -> None:
    """Atomically add one Parquet file to a stream's input directory."""
    input_dir.mkdir(exist_ok=True)
    file_name = f"{len(list(input_dir.iterdir())):04}.parquet"
    pq.write_table(
        pa.Table.from_pylist(lines, LINE_SCHEMA), input_dir / f"_{file_name}"
    )
    (input_dir / f"_{file_name}").rename(input_dir / file_name)


def copy_with_edge_cases(source: Path, target: Path) -> Path:
    """Copy a dataset, adding nulls, texts without terms, skewed duplicates, ties and tiny batches."""
    mails = [
        (2, "", text, label)
        for text in EDGE_CASE_TEXTS
        for label in ("spam", "0", "Spam", None)
    ]
    mails += [(4, "Hot", "one body for all", "spam")] * 150
    mails += [(99, "Alone", "late mail", "ham"), (98, None, "no subject", "ham")]
    columns = ("mail_id", "batch_no", "subject", "message", "label_raw")
    mail_rows = [dict(zip(columns, (-i, *mail))) for i, mail in enumerate(mails, 1)]

    future_ts = 2_000_000_000
    lines = [
        line(-1, -0.5, envelope(("s", "before the epoch", "ham"))),
        line(
            -2, future_ts, envelope(*(("s", text, "spam") for text in EDGE_CASE_TEXTS))
        ),
        line(-3, future_ts, envelope(("s", "tied", "ham"), ("s", "only here", "ham"))),
        line(-3, future_ts, envelope(("s", "tied", "spam"))),
        line(-3, future_ts + 0.5, envelope(("s", None, "ham"))),
        line(-4, future_ts + 1, envelope(("s", "unlabelled", "junk"))),
        line(-5, future_ts + 2, "cut {"),
        line(-6, future_ts + 2, None),
        line(-7, future_ts + 3, "{}"),
        *[line(-8, future_ts + 4, envelope(("s", "one line for all", "spam")))] * 40,
    ]
    documents = [
        {"doc_id": -i, "text": text, "lang": lang}
        for i, (text, lang) in enumerate(
            zip(EDGE_CASE_TEXTS * 2, ["xx", "en", None] * 4), 1
        )
    ]
    vectors = [
        None,
        [],
        [1.0] * 63,
        [None] * 64,
        [float("nan")] * 64,
        [float("-inf")] * 64,
    ]
    vectors += [[0.0] * 64] * 3
    embeddings = [
        {"vec_id": -i, "embedding": vector} for i, vector in enumerate(vectors, 1)
    ]
    delivered_lines = [row | {"delivery_no": i % 2} for i, row in enumerate(lines, 1)]

    extra_rows = [
        lines,
        lines,
        mail_rows,
        mail_rows,
        documents,
        embeddings,
        delivered_lines,
    ]
    extra_rows_by_table = dict(zip(SCALABLE_TABLES, extra_rows))
    return copy_tables(
        source, target, lambda name, rows: rows + extra_rows_by_table[name]
    )


def copy_with_empty_tables(source: Path, target: Path) -> Path:
    return copy_tables(source, target, lambda name, rows: [])


def copy_tables(
    source: Path, target: Path, transform: Callable[[str, list], list]
) -> Path:
    for name in SCALABLE_TABLES + FIXED_TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        if name in SCALABLE_TABLES:
            table = pa.Table.from_pylist(
                transform(name, table.to_pylist()), table.schema
            )
        pq.write_table(table, target / f"{name}.parquet")
    return target
