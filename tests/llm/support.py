"""Helpers for building small test corpora, and edge-case rows that every operator must handle."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import frame

# The operators' internal column names, including a case variant, plus a name containing a dot.
CONFLICTING_COLUMNS = (
    "doc doc_key text_key words hash length count n kept line leaf tokens spans IDS score slot "
    "fingerprint row_no key word bit encoded guess blocks _salt a.b"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate deterministic random words that are effectively unique to ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, prose(903, 30_000)),
    (904, "x" * 100_000),
    (905, prose(905, 20)),
    (905, prose(905, 20)),
    (906, prose(906, 20)),
    (906, prose(907, 20)),
    (None, prose(908, 20)),
    (None, None),
    (-1, "Ünï 😀 ΟΔΟΣ 漢字 a\x00b"),
]


def make_corpus(
    spark, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a DataFrame of up to three partitions, with `CONFLICTING_COLUMNS` as extra columns."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    docs = frame(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    ).coalesce(3)


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching `tests.support.collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def connect_corpus_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    db = duckdb.connect()
    for table in ("documents", "benchmark"):
        db.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return db
