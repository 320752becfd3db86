"""Fuzz tests comparing CSV and JSON handling with Python's parsers on random and corrupt input."""

import csv
import json
import math
from collections import Counter
from itertools import zip_longest
from random import Random

from holdfast.operators.landing import (
    parse_landing_lines,
    filter_rows_with_extra_fields,
    parse_records,
)
from holdfast.operators.messages import FIELD_STATES, audit_fields, decode_records
from holdfast.schema import (
    LANDING_LINE_SCHEMA,
    RECORD_FIELDS,
    RECORD_SCHEMA,
    TEXT_FIELDS,
)
from holdfast.sources.landing import read_landing_csv, write_landing_csv
from tests.builders import CLOCK, make_column_df, frame
from tests.support import collect_sorted_rows

CHARACTERS = [
    '"',
    ",",
    " ",
    "\\",
    "\t",
    "#",
    "'",
    "a",
    "7",
    "é",
    "😀",
    "\u2028",
    "\x85",
]
JSON_VALUES = [
    "7",
    "-0",
    "25.0",
    "1e2",
    "3000000000",
    "9" * 45,
    "true",
    "null",
    "[1]",
    '{"age":1}',
]


def text(rng: Random, characters=CHARACTERS) -> str:
    return "".join(rng.choices(characters, k=rng.randrange(5)))


def test_line_parsing_matches_csv_module(spark):
    rng = Random(1)

    def make_csv_field() -> str:
        value = text(rng)
        needs_quotes = '"' in value or "," in value or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    field_counts = rng.choices([2, 12, 13, 13, 14], k=4_000)
    lines = [
        ",".join(make_csv_field() for _ in range(field_count))
        for field_count in field_counts
    ]
    rows = [
        {
            "file_path": "a.csv",
            "modified_at": CLOCK,
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=2)
    ]
    reference_rows = dict(enumerate(csv.reader(lines), start=2))
    expected = [
        (
            line_no,
            *[
                v or None
                for f, v in zip_longest(RECORD_FIELDS, values)
                if f in TEXT_FIELDS
            ],
        )
        for line_no, values in reference_rows.items()
        if len(values) <= 13
    ]
    parsed_df = parse_landing_lines(frame(spark, rows, LANDING_LINE_SCHEMA))
    assert (
        collect_sorted_rows(parse_records(parsed_df), "place", *TEXT_FIELDS) == expected
    )
    assert filter_rows_with_extra_fields(parsed_df).count() == len(lines) - len(
        expected
    )


def test_arbitrary_text_round_trips_through_landing_csv(spark, tmp_path):
    rng = Random(2)
    characters = [*CHARACTERS, "\n", "\r", "\r\n"]
    rows = [
        {f: text(rng, characters) or None for f in TEXT_FIELDS} for _ in range(4_000)
    ]
    source_df = frame(spark, rows, RECORD_SCHEMA)
    write_landing_csv(source_df, tmp_path, records_per_file=200)
    assert collect_sorted_rows(
        read_landing_csv(spark, tmp_path)
    ) == collect_sorted_rows(source_df)
    assert collect_sorted_rows(
        read_landing_csv(spark, tmp_path), "gender"
    ) == collect_sorted_rows(source_df, "gender")


def generate_fuzzed_payloads() -> list[bytes]:
    """Generate JSON objects with mixed value types, deleting or inserting a byte in about half."""
    rng, payloads = Random(3), []
    for _ in range(6_000):
        values = {
            field: (
                json.dumps(text(rng), ensure_ascii=rng.random() < 0.5)
                if field in TEXT_FIELDS or rng.random() < 0.2
                else rng.choice([*JSON_VALUES, "NaN"])
            )
            for field in rng.sample(RECORD_FIELDS, 3)
        }
        payload = (
            "{" + ", ".join(f'"{k}": {v}' for k, v in values.items()) + "}"
        ).encode()
        if rng.random() < 0.5:
            offset = rng.randrange(len(payload))
            mutation = rng.choice(
                [b"", b'"', b"\\", b",", b"\n", b"\xff", b"x", b"]", b"."]
            )
            payload = (
                payload[:offset] + mutation + payload[offset + (mutation == b"") :]
            )
        payloads.append(payload)
    return payloads


def state_and_value(payload: bytes, field: str) -> tuple:
    try:
        parsed, _ = json.JSONDecoder().raw_decode(payload.decode().lstrip())
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return "unreadable", None
    if field not in parsed:
        return "absent", None
    value = parsed[field]
    if value is None or isinstance(value, float) and math.isnan(value):
        return "blank", None
    if field in TEXT_FIELDS:
        # Unpaired surrogates cannot be encoded as UTF-8.
        return "usable", value.encode(errors="replace").decode()
    if field == "total_spend" and type(value) in (int, float):
        return "usable", float(value)
    return (
        ("usable", value)
        if type(value) is int and abs(value) < 2**31
        else ("mistyped", None)
    )


def test_message_decoding_and_field_audit_match_json_module(spark):
    payloads = generate_fuzzed_payloads()
    expected = [
        [state_and_value(payload, field) for field in RECORD_FIELDS]
        for payload in payloads
    ]
    messages_df = make_column_df(spark, payloads, "binary", name="payload")

    decoded = collect_sorted_rows(
        decode_records(messages_df).replace(math.nan, None, "total_spend")
    )
    for (position, *values), fields in zip(decoded, expected, strict=True):
        assert values == [value for _, value in fields], payloads[position]

    state_counts = [
        Counter(state for state, _ in field) for field in zip(*expected, strict=True)
    ]
    assert collect_sorted_rows(audit_fields(messages_df)) == sorted(
        (field, *[counts[state] for state in FIELD_STATES])
        for field, counts in zip(RECORD_FIELDS, state_counts, strict=True)
    )
