"""Decode the wire format.

Each line is an *envelope*: a JSON object whose members are records. A record is an object with
three scalar fields, mapped by position (not by name) to subject, message and raw label.

``from_json`` cannot validate this format. It ignores trailing text, keeps both values of a
duplicate key, reformats numbers, and does not distinguish the array ``[1]`` from the string
``"[1]"``. Envelopes are therefore parsed with Python's JSON decoder, one Arrow batch at a time.
"""

from __future__ import annotations

import json
from typing import Any, NoReturn

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from mailtide.functions.buffers import in_pieces

_FIELDS = ("record_key", "subject", "message", "label_raw", "reason", "raw_text")
_MEMBERS_TYPE = f"array<struct<{', '.join(f'{name}: string' for name in _FIELDS)}>>"
_FIELDS_PER_RECORD = 3


def parse_envelope(payload: Column) -> Column:
    """Parse an envelope into an array of valid and rejected records.

    A rejected record has its JSON in ``raw_text`` and a ``reason``: ``bad_shape`` if it is not an
    object with three fields, or ``bad_field`` if a field is null or nested. A payload that is not
    exactly one JSON object yields a single ``bad_line`` entry. A duplicate key keeps its last
    value, at the position of its first occurrence.
    """

    @arrow_udf(_MEMBERS_TYPE)
    @in_pieces
    def decode_envelopes(payloads: pa.Array) -> pa.Array:
        # Keep numbers as raw bytes to preserve their original formatting.
        decoder = json.JSONDecoder(
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=_reject_json_constant,
        )
        members = [
            _members(line, decoder) for line in payloads.to_numpy(zero_copy_only=False)
        ]
        return pa.array(
            members, pa.list_(pa.struct(dict.fromkeys(_FIELDS, pa.string())))
        )

    return decode_envelopes(make_valid_utf8(payload))


def _members(payload: str | None, decoder: json.JSONDecoder) -> list[tuple]:
    try:
        envelope = decoder.decode(payload or "")
    except (ValueError, RecursionError):
        envelope = None
    if not isinstance(envelope, dict):
        return [(None, None, None, None, "bad_line", payload)]
    return [
        (_encode_scalar(key), *_parse_member(member))
        for key, member in envelope.items()
    ]


def _parse_member(member: Any) -> tuple:
    reason = "bad_shape"
    if isinstance(member, dict) and len(member) == _FIELDS_PER_RECORD:
        fields = [_encode_scalar(value) for value in member.values()]
        if None not in fields:
            return (*fields, None, None)
        reason = "bad_field"
    raw_text = json.dumps(member, ensure_ascii=False, default=_parse_number)
    return (None, None, None, reason, _encode_scalar(raw_text))


def _encode_scalar(value: Any) -> bytes | None:
    """Encode a scalar as UTF-8 (lone surrogates become ``?``). Return None if null or nested."""
    if isinstance(value, str):
        return value.encode(errors="replace")
    if isinstance(value, bool):
        return b"true" if value else b"false"
    return value if isinstance(value, bytes) else None


def _parse_number(digits: bytes) -> int | float | str:
    try:
        return json.loads(digits)
    except ValueError:
        return digits.decode()


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")
