"""Tests for wire format parsing and validation. All lines, valid or malformed, are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from mailtide.operators.wire import validate_ticks, parse_lines, fail_on_rejects
from mailtide.sources.lines import LINE_SCHEMA
from tests.datasets import envelope, line

VALID_PAYLOAD_CASES = {
    '{"0":{"a":"Hi","b":"prize","c":"spam"},"k":{"a":"","b":"","c":"ham"}}': [
        ("0", "Hi", "prize", "1"),
        ("k", "", "", "0"),
    ],
    '{"0":{"label":"s","subject":"m","message":"Spam"}}': [("0", "s", "m", "Spam")],
    ' \t{"0": {"a": 1.50, "b": true, "c": -0}}\n': [("0", "1.50", "true", "-0")],
    r'{"0":{"a":"[1]","b":"{\"k\":1} é🎁","c":"\ud800"}}': [
        ("0", "[1]", '{"k":1} é🎁', "?")
    ],
    '{"0":null,"0":{"a":"old","b":"m","c":"ham","a":"new"}}': [("0", "new", "m", "0")],
    "{}": [],
}
BAD_MEMBERS = {
    "null": "bad_shape",
    "17": "bad_shape",
    '["s", "m", "ham"]': "bad_shape",
    r'"{\"a\":1,\"b\":2,\"c\":3}"': "bad_shape",
    '{"a": "s", "b": "m"}': "bad_shape",
    '{"a": null, "b": "m", "c": "ham", "d": 1}': "bad_shape",
    '{"a": "s", "b": null, "c": "ham"}': "bad_field",
    '{"a": "é", "b": [1.5], "c": "ham"}': "bad_field",
    '{"a": {}, "b": "m", "c": "ham"}': "bad_field",
}
BAD_LINES = [
    None,
    "",
    "text",
    "17",
    "null",
    "[{}]",
    "{}{}",
    "{} x",
    "{'0': 1}",
    '{"0": {"a": "cut',
]
BAD_LINES += [
    '{"0": NaN}',
    '{"0": 01}',
    '{"0": "\t"}',
    '{"0": 1,}',
    '{"0":' + "[" * 100_000,
]


def make_lines_df(spark, payloads, seconds=None):
    times = seconds or [0] * len(payloads)
    return spark.createDataFrame(
        list(map(line, range(len(times)), times, payloads)), LINE_SCHEMA
    )


def parse_payloads(spark, payloads, *columns):
    rows = (
        parse_lines(make_lines_df(spark, payloads))
        .select("line_id", *columns)
        .collect()
    )
    return [[row[1:] for row in rows if row.line_id == n] for n in range(len(payloads))]


def test_record_fields_are_mapped_by_position(spark):
    actual = parse_payloads(
        spark, VALID_PAYLOAD_CASES, "record_key", "subject", "message", "label"
    )
    assert actual == list(VALID_PAYLOAD_CASES.values())


def test_rejects_only_invalid_member_and_preserves_its_raw_text(spark):
    payloads = [
        f'{{"0": {member}, "1": {{"a": 1, "b": 2, "c": 3}}}}' for member in BAD_MEMBERS
    ]
    assert parse_payloads(spark, payloads, "record_key", "reason", "raw_text") == [
        [("0", reason, member), ("1", None, None)]
        for member, reason in BAD_MEMBERS.items()
    ]


def test_malformed_line_is_rejected_entirely(spark):
    actual = parse_payloads(spark, BAD_LINES, "record_key", "reason", "raw_text")
    assert actual == [[(None, "bad_line", payload)] for payload in BAD_LINES]


def test_ticks_round_down(spark):
    ticks_df = parse_lines(
        make_lines_df(spark, ["x"] * 3, [-0.000001, 0, 1.999999])
    ).select("tick")
    assert [row.tick for row in ticks_df.collect()] == [-1, 0, 1]


def test_strict_validation_fails_on_rejected_line(spark):
    valid_payload = envelope(("s", "m", "ham"))
    assert (
        fail_on_rejects(parse_lines(make_lines_df(spark, [valid_payload]))).count() == 1
    )
    with pytest.raises(SparkRuntimeException, match="bad_line in line 1"):
        fail_on_rejects(parse_lines(make_lines_df(spark, [valid_payload, "x"]))).count()


def test_validate_ticks_assigns_each_status(spark):
    ham, spam, unknown_label_record = (
        ("s", "m", label) for label in ("ham", "spam", "junk")
    )
    cases = [
        ("failed", envelope(ham, spam, ("s", None, "ham"))),
        ("empty", envelope()),
        ("too_small", envelope(ham)),
        ("bad_classes", envelope(ham, ham)),
        ("bad_classes", envelope(ham, unknown_label_record)),
        ("bad_classes", envelope(ham, spam, unknown_label_record)),
        ("ok", envelope(ham, spam)),
    ]
    expected_statuses, payloads = zip(*cases)
    validated_df = validate_ticks(
        make_lines_df(spark, payloads, range(len(cases)))
    ).orderBy("tick")
    assert tuple(row.status for row in validated_df.collect()) == expected_statuses
