"""A small edge-case dataset covering every input table.

All data is synthetic, including the malformed messages and lines. One hot key accounts for a third
of the records, offsets have large gaps, and some timestamps fall in New York's DST gap.
"""

import csv
import io
import json
import math
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from holdfast.schema import RECORD_FIELDS, STORED_COLUMNS
from holdfast.sources.tables import SCHEMAS
from tests.builders import CLOCK, make_arrow_table

TYPICAL_VALUES = {
    "age": range(16, 72),
    "gender": ["Female", "Male"],
    "tenure": range(-2, 66),
    "usage_frequency": range(1, 10),
    "support_calls": range(8),
    "payment_delay": [0, 0, 0, 1, 15, 16, 31],
    "subscription_type": ["Basic", "Standard", "Premium"],
    "contract_length": ["Monthly", "Quarterly", "Annual"],
    "last_interaction": [1, 6, 7, 30, 31],
    "customer_feedback": ["fine", "too slow"],
}
EDGE_CASE_VALUES = {
    "customer_id": [
        "",
        " 7",
        "7 ",
        "007",
        "a,b",
        'q"q',
        "É",
        "é",
        "😀" * 50,
        "x" * 51,
        "～",
        "#1",
    ],
    "age": [-1, 2**31 - 1],
    "gender": ["", "male", "Male ", "x" * 10, "x" * 11],
    "tenure": [0, 600, -(2**31)],
    "payment_delay": [-3, -(2**31), 2**31 - 1],
    "subscription_type": [
        "",
        "BASIC",
        "Basic ",
        "premium",
        "Prémium",
        "50%_\\",
        "it's",
    ],
    "total_spend": [0.0, -0.0, -3.204, 12_345_678.9, 1e-9, 500.0],
    "customer_feedback": [
        "",
        " pad ",
        'say "a,b"',
        "a\nb",
        "a\r\nb",
        "back\\",
        '\\"',
        "高い😀",
    ],
}
BATCH_SIZES = {-5: 3, 0: 160, 1: 1, 3: 220, 5: 170, 6: 40, 10: 60}
FIRST_OFFSETS = [-(2**50), -80, 2**22 - 1, 2**22, 2**44 - 90, 2**45, 2**61]
DST_GAP_TIME = datetime(2026, 3, 8, 2, 30)
INTEGER_TEXTS = [
    None,
    "",
    "0",
    "1",
    " 1 ",
    "+2",
    "-1",
    "007",
    "7.5",
    "x",
    "1\n",
    "9" * 25,
]

DAMAGED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[]",
    b'[{"age": 3}]',
    b"{}",
    b'{"age": 3, "gender": "M',
    b'{"age": 3, "gender": "M\\q}',
    b"{'age': 3}",
    b'{"age": 3, "gender": "\xff"}',
    b' {"Age": 3, "tenure": 25.0, "churn": true, "total_spend": "5", "extra": {"age": 1}}',
    b'{"customer_id": -7, "age": 2147483648, "tenure": "25", "churn": NaN, "total_spend": 3}',
]
DAMAGED_LINES = [
    "",
    "   ",
    "9,30",
    ",,,,,,,,,,,,",
    "9,30,Male,1,1,1,1,Basic,Annual,5,1,1,one,too many",
    "9,30,Male,1,1,1,1,Basic,Annual,5,1,1,trailing comma,",
    '"8","+30","",25.0, 1,2147483648,-4, Basic ,Annual,"1,204.50",n/a,1,"a ""b"", c"',
    "6,30,Male,1,1,1,1,Basic,Annual,NaN,1,1,ends with \\",
    "5,30,Male,1,1,1,1,Basic,Annual,1.5E3,1,1,fine",
]


@cache
def tables() -> dict[str, list[dict]]:
    rng = Random(7)
    return {
        "customer_records": _generate_delivered_records(rng),
        "topic_messages": _messages(rng),
        "landing_lines": _generate_landing_lines(rng),
        "training_history": [_record(rng) for _ in range(300)] + [_record(rng)] * 150,
        "stored_predictions": _generate_stored_predictions(rng),
        "prediction_saves": _generate_saves(rng),
        "feed_events": _generate_events(rng),
        "report_requests": _generate_report_requests(rng),
        "listing_requests": _generate_listing_requests(rng),
    }


def write_tables(
    folder: Path, rows_by_table: dict[str, list[dict]], num_files: int = 3
) -> str:
    """Write each table as a Parquet directory, distributing its rows round-robin across files."""
    for name, rows in rows_by_table.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(num_files):
            table = make_arrow_table(rows[part::num_files], SCHEMAS[name])
            pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def _random_profile(rng: Random) -> dict:
    row = {field: rng.choice(values) for field, values in TYPICAL_VALUES.items()}
    row["customer_id"] = "hot" if rng.random() < 1 / 3 else str(rng.randrange(600))
    row["total_spend"] = rng.uniform(0, 1200)
    row["churn"] = int(rng.random() < row["support_calls"] / 8)
    return row | {
        field: rng.choice(values)
        for field, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.12
    }


def _record(rng: Random) -> dict:
    row = _random_profile(rng)
    if rng.random() < 0.05:
        row |= {"total_spend": math.nan, "churn": rng.choice([2, -1])}
    return row | {field: None for field in RECORD_FIELDS if rng.random() < 0.03}


def _generate_delivered_records(rng: Random) -> list[dict]:
    rows = []
    for (batch_no, size), offset in zip(
        BATCH_SIZES.items(), FIRST_OFFSETS, strict=True
    ):
        for _ in range(size):
            msg_time = DST_GAP_TIME + timedelta(
                minutes=20 * batch_no + rng.uniform(-90, 9)
            )
            rows.append({**_record(rng), "batch_no": batch_no, "msg_offset": offset})
            rows[-1]["msg_time"] = msg_time
            offset += rng.choice([1] * 20 + [2, 3, 200])
    return rows


def _messages(rng: Random) -> list[dict]:
    rows = _generate_delivered_records(rng)
    for row in rows:
        row["payload"] = json.dumps(
            {field: row[field] for field in RECORD_FIELDS}
        ).encode()
    for row, payload in zip(rows[20::30], DAMAGED_PAYLOADS, strict=False):
        row["payload"] = payload
    return rows


def _generate_landing_lines(rng: Random) -> list[dict]:
    def generate_csv_line() -> str:
        row, buffer = _record(rng), io.StringIO()
        csv.writer(buffer).writerow([row[field] for field in RECORD_FIELDS])
        return buffer.getvalue().replace("\r", "").replace("\n", "")

    file_names = [
        "b.csv",
        "B.csv",
        "a.csv",
        "c.CSV",
        "d.txt",
        "old/e.csv",
        "my_customer_data.csv",
    ]
    lines_by_file = {
        name: [generate_csv_line() for _ in range(40)] + DAMAGED_LINES
        for name in file_names
    }
    lines_by_file |= {"again.csv": lines_by_file["b.csv"], "header_only.csv": []}
    return [
        {
            "file_path": name,
            "line_no": line_no,
            "modified_at": DST_GAP_TIME + timedelta(hours=file_index // 2),
            "line_text": text,
        }
        for file_index, (name, lines) in enumerate(lines_by_file.items())
        for line_no, text in enumerate([",".join(RECORD_FIELDS), *lines], start=1)
    ]


def _random_prediction(rng: Random) -> dict:
    days_ago = rng.choice([0, 0, 1, 7, 30, 30, 90, 365, rng.uniform(-2, 400)])
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, -1, 500_000]))
    prediction_time = rng.choice(
        [CLOCK - timedelta(days=days_ago) + jitter] * 30 + [DST_GAP_TIME]
    )
    predicted_class = rng.choice([0, 0, 0, 0, 1, 1, 1, 2])
    return {
        **_random_profile(rng),
        "churn_prediction": predicted_class,
        "prediction_time": prediction_time,
    }


def _generate_stored_predictions(rng: Random) -> list[dict]:
    customer_ids = [*map(str, range(300)), *EDGE_CASE_VALUES["customer_id"]]
    return [
        {**_random_prediction(rng), "customer_id": customer_id}
        for customer_id in customer_ids
    ]


def _generate_saves(rng: Random) -> list[dict]:
    save_numbers = rng.sample(range(-50, 1000), 200)
    return [
        {**_random_prediction(rng), "save_no": n, "created": n % 3 > 0}
        for n in save_numbers
    ]


def _generate_events(rng: Random) -> list[dict]:
    invalid_timestamps = [
        "pending",
        "2026-02-30 10:00:00",
        "2027-1-1 00:00:00",
        "2027-01-01T00:00:00",
    ]
    invalid_timestamps += [
        "2027-01-01 24:00:00",
        "2027-01-01 00:00:00 ",
        "2027-01-01 00:00:60",
    ]
    events = []
    for event_no in range(200):
        row = _random_prediction(rng)
        timestamps = [
            f"{row['prediction_time']:%Y-%m-%d %H:%M:%S}"
        ] * 30 + invalid_timestamps
        row["prediction_time"] = rng.choice(timestamps)
        payload = {name: row[name] for name in STORED_COLUMNS if rng.random() > 0.05}
        event_type = rng.choice(
            ["new_prediction"] * 12 + ["NEW_PREDICTION", "heartbeat", None]
        )
        events.append(
            {"event_no": event_no, "event_type": event_type, "prediction": payload}
        )
    latest_prediction = {"customer_id": "1", "prediction_time": "2026-12-01 00:00:00"}
    duplicated_event = {
        "event_no": -1,
        "event_type": "new_prediction",
        "prediction": latest_prediction,
    }
    null_payload_event = {
        "event_no": -2,
        "event_type": "new_prediction",
        "prediction": None,
    }
    return [
        *events,
        *rng.sample(events, 60),
        *[duplicated_event] * 100,
        null_payload_event,
    ]


def _random_filters(rng: Random) -> dict:
    return {
        "subscription_type": rng.choice(
            [None, "", None, "basic", "PRÉMIUM", "Basic ", "Gold"]
        ),
        "age_range": rng.choice([None, "", "18-30", "31-50", "51+", "65+"]),
        "churn_prediction": rng.choice(INTEGER_TEXTS),
    }


def _generate_report_requests(rng: Random) -> list[dict]:
    timeframes = ["7", "30", "90", "365", "-" + "9" * 25, *INTEGER_TEXTS]
    return [
        {
            "request_id": request_id,
            "requested_at": CLOCK
            + timedelta(microseconds=rng.choice([0, 0, 1, -1, 600_000])),
            "timeframe": rng.choice(timeframes),
            **_random_filters(rng),
        }
        for request_id in range(90)
    ]


def _generate_listing_requests(rng: Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "page_start": rng.choice(["0", "3", "20", "300"] * 6 + INTEGER_TEXTS),
            "page_length": rng.choice(["5", "10", "500"] * 8 + INTEGER_TEXTS),
            "order_column": rng.choice([*map(str, range(12))] * 3 + INTEGER_TEXTS),
            "order_dir": rng.choice(["asc", "desc", "desc", "DESC", None]),
            "search_text": rng.choice(
                [None, "", None, "", "1", "EMI", "%", "_\\", "É", "7 "]
            ),
            **(_random_filters(rng) if request_id % 2 else {}),
        }
        for request_id in range(240)
    ]
