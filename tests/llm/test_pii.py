"""Tests for detecting and redacting plain and obfuscated PII. All identifiers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.pii import PII_KINDS, find_pii, redact_pii, spans_in
from holdfast.llm.plans import personal_data
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, sort_rows, read_sample_rows
from tests.support import collect_sorted_rows

FRAGMENTS = (
    "a|é|@|.|-| |+|(|0|1|255|256|4111|1.1.|x@y.z|4111111111111111|555 0100".split("|")
)
OBFUSCATION_FRAGMENTS = "one|two | at | dot |[at]|(dot)|\u200b|１|İ|а|plus |com".split(
    "|"
)
OBFUSCATION_FRAGMENTS += ["un ", "double ", "%40", "&#46;"]


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    ]
    return sum(extract_digits(str(doubled))) % 10 == 0


REFERENCE_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    (
        r"[0-9]([ -]?[0-9])+",
        lambda t: 12 <= len(extract_digits(t)) <= 19 and passes_luhn(extract_digits(t)),
    ),
    (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(extract_digits(text)) <= 15),
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PII_KINDS, REFERENCE_RULES, strict=True)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS + OBFUSCATION_FRAGMENTS), max_size=25).map(
        "".join
    )
)
def test_unobfuscated_spans_match_reference_rules(text):
    spans = spans_in(text)
    assert [span[:3] for span in spans if span[3]] == find_reference_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo [at] example [dot] com"),
        ("email", "jo(AT)example.org"),
        ("email", "jo dot doe at mail dot example dot com"),
        ("email", "jo.42 at example.com"),
        ("email", "jo @ example . com"),
        ("email", "j\N{CYRILLIC SMALL LETTER O}＠ex\u200bample．com"),
        ("email", "jo&#64;example&#x2E;com"),
        ("email", "jo%40example.com"),
        ("email", "jo arroba example punto com"),
        ("email", "jo arobase example point org"),
        ("email", "jo (at) example (Punkt) org"),
        ("ip", "uno nueve dos punto cero punto dos punto uno"),
        (
            "card",
            "four triple one, one one one one, double one double one, one one one one",
        ),
        ("phone", "+1 two oh two five five five oh one four three"),
        ("phone", "+33 six trois neuf neuf huit un deux zéro un"),
        ("phone", "plus vier neun drei null zwo drei eins zwei fünf null"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "Four one one one 1111-1111 111 one"),
        ("phone", "+1 2O2 555 O1l3"),
        ("phone", "plus one (two zero two) five five five 0143"),
    ],
)
def test_obfuscated_identifier_maps_to_original_offsets(kind, disguised):
    prefix = "😀 İ, one (dot) two\u200b; reach me at "
    end = len(prefix) + len(disguised)
    assert spans_in(f"{prefix}{disguised}, then") == [(kind, len(prefix), end, False)]


def test_spelled_out_number_span_excludes_surrounding_words():
    card = "four" + " one" * 15
    assert spans_in(f"un {card}, two days ago") == [("card", 3, 3 + len(card), False)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com",
        "We met at noon.Then one or two left",
        "sold at 3.50 a dot 2",
        "Oh, they left at some point in May",
    ],
)
def test_no_false_positives_in_prose(text):
    assert spans_in(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "0.", "a@", " at a", "one ", "+1 ", " ", "["]
)
def test_long_repetitive_input_avoids_quadratic_runtime(unit):
    spans_in(unit * 60_000)


def test_sample_document_pii_matches_reference_rules(spark, sample_dir):
    expected = []
    for doc in read_sample_rows(sample_dir, "documents"):
        spans = find_reference_spans(doc["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, serialized_spans, 0))
    assert collect_sorted_rows(personal_data(spark, sample_dir)) == sorted(expected)


def test_redaction_merges_overlapping_spans_and_preserves_other_rows(spark):
    rows = [
        (1, "😀 +4111111111119 and jo [at] example.com"),
        (2, "192.0.2.1!"),
        *EDGE_CASE_ROWS,
    ]
    redacted = collect_sorted_rows(
        redact_pii(make_corpus(spark, rows)), "doc_id", "text"
    )
    assert redacted == sort_rows(
        [(1, "😀 [PII] and [PII]"), (2, "[PII]!"), *EDGE_CASE_ROWS]
    )
    assert find_pii(make_corpus(spark, [])).isEmpty()
