"""Tests for secret detection and ownership-based classification. All credentials are synthetic."""

import hashlib
import random
import re

from holdfast.llm.plans import leaked_secrets
from holdfast.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, read_sample_rows
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, text string, repository string, owner string"
TUTORIAL_KEY = "AKIA" + "T3" * 8
OWN_KEY = "AKIA" + "Q7" * 8
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 24),
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_rules(spark):
    fragments = (
        'Token|api_key|passwd=|=|: |"| |\n|😀|x|AKIA|AB12CD34|0123456789ab'.split("|")
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1_000)]
    texts.append("secret=abc123 " * 20_000)
    findings_df = find_secrets(
        make_corpus(spark, [(n, t, "r", "o") for n, t in enumerate(texts)], SCHEMA)
    )
    spans = [
        [(span["kind"], span["start"], span["end"]) for span in spans if span["base"]]
        for _, spans in collect_sorted_rows(findings_df, "doc_id", "spans")
    ]
    assert spans == [find_reference_spans(text) for text in texts]


def test_ownership_distinguishes_examples_from_live_secrets(spark, both_ways):
    copied_url = "db://admin:hunter22@host"
    rows = [
        *[
            (n, f"{n}: {TUTORIAL_KEY} {copied_url}", "docs", f"owner {n}")
            for n in range(3)
        ],
        *[
            (10 + n, f"use {OWN_KEY}. {n}", f"service {n}", "one team")
            for n in (0, 1, 2, 2)
        ],
        (20, "password = changeme123", None, None),
        (21, "db://admin:k9Zr2mQx@host ghp_" + "Zq9" * 12, None, None),
        *[(*row, None, None) for row in EDGE_CASE_ROWS],
    ]
    docs_df = make_corpus(spark, rows, SCHEMA)
    findings_df = find_secrets(docs_df)
    assert findings_df.count() == len(rows)
    spans_df = findings_df.selectExpr("doc_id", "inline(spans)")
    assert collect_sorted_rows(
        spans_df, "doc_id", "kind", "n_repositories", "n_owners", "verdict"
    ) == [
        *[(n, kind, 3, 3, "example") for n in range(3) for kind in ("access", "url")],
        *[(n, "access", 3, 1, "live") for n in (10, 11, 12, 12)],
        (20, "assign", 1, 1, "placeholder"),
        (21, "issued", 1, 1, "live"),
        (21, "url", 1, 1, "live"),
    ]
    redacted_df = redact_secrets(docs_df, findings_df, "#").filter(
        "contains(text, '#')"
    )
    assert collect_sorted_rows(redacted_df, "text") == [
        ("db#host #",),
        *[(f"use #. {n}",) for n in (0, 1, 2, 2)],
    ]


def test_duplicate_leaks_are_counted_once_and_redacted(spark, both_ways):
    leaked_text = f"{TUTORIAL_KEY} db://admin:k9Zr2mQx@host ghp_" + "Zq9" * 12
    rows = [
        *[(n, leaked_text, f"fork {n}", f"owner {n}") for n in range(3)],
        *[(10, f"{OWN_KEY} {n}", f"service {n}", "one team") for n in range(3)],
        *[(10, f"{OWN_KEY} {n}", "mirror", f"owner {n}") for n in range(3)],
    ]
    docs_df = make_corpus(spark, rows, SCHEMA)
    findings_df = find_secrets(docs_df)
    spans_df = findings_df.selectExpr("doc_id", "inline(spans)")
    assert collect_sorted_rows(
        spans_df, "doc_id", "kind", "n_repositories", "n_owners", "verdict"
    ) == [
        *[
            (n, kind, 1, 1, "live")
            for n in range(3)
            for kind in ("access", "issued", "url")
        ],
        *[(10, "access", 3, 1, "live")] * 6,
    ]
    redacted_df = redact_secrets(docs_df, findings_df, "#").filter("doc_id < 10")
    assert collect_sorted_rows(redacted_df, "text") == [("# db#host #",)] * 3


def test_reports_tokens_and_url_passwords_regardless_of_verdict(spark):
    rows = [(n, f"{n}: ghp_" + "Zq9" * 12, "docs", f"owner {n}") for n in range(3)]
    docs_df = make_corpus(
        spark, [*rows, (3, "db://admin:changeme@host", None, None)], SCHEMA
    )
    spans_df = find_secrets(docs_df).selectExpr("inline(spans)")
    expected = [*[("issued", "example")] * 3, ("url", "placeholder")]
    assert collect_sorted_rows(spans_df, "kind", "verdict") == expected


def test_sample_document_secrets_match_reference_rules(spark, sample_dir):
    expected = []
    for doc in read_sample_rows(sample_dir, "documents"):
        spans = find_reference_spans(doc["text"])
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, serialized_spans))
    assert [
        row[:6] for row in collect_sorted_rows(leaked_secrets(spark, sample_dir))
    ] == sorted(expected)


def test_handles_empty_input(spark):
    assert find_secrets(make_corpus(spark, [], SCHEMA)).isEmpty()
