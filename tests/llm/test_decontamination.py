"""Tests for detecting and removing benchmark contamination."""

from pyspark.sql import functions as F

from holdfast.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated_documents,
    find_contamination,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, sort_rows, prose
from tests.support import collect_sorted_rows

PASSAGE = prose(1, 12)
BENCHMARK_ITEMS = [
    (7, PASSAGE),
    (10, PASSAGE),
    (2, "Two words"),
    (3, None),
    (4, "..."),
    (None, "nameless"),
]
CONTAMINATED_ROWS = [
    (1, f"Before: {PASSAGE.upper().replace(' ', ', ')}. After"),
    (2, "two WORDS! And two-words"),
    (2, "two WORDS! And two-words"),
    (None, "it is nameless"),
]
CLEAN_ROWS = [
    (3, " ".join(PASSAGE.split()[:9])),
    (4, "two more words"),
    *EDGE_CASE_ROWS,
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_corpus(spark, items, "item_id bigint, text string")


def test_finds_and_removes_contaminated_spans_and_documents(spark, both_ways):
    docs = make_corpus(spark, CONTAMINATED_ROWS + CLEAN_ROWS)
    contamination = find_contamination(docs, benchmark(spark))
    assert collect_sorted_rows(
        contamination.filter("n_hit > 0"), "doc_id", "n_words", "n_hit", "item_ids"
    ) == [
        (None, 3, 1, []),
        (1, 14, 12, ["10", "7"]),
        (2, 5, 4, ["2"]),
    ]
    assert contamination.count() == len({*CONTAMINATED_ROWS, *CLEAN_ROWS})
    filtered_docs = drop_contaminated_documents(docs, contamination)
    redacted_docs = remove_contaminated_spans(docs, contamination)
    assert filtered_docs.columns == redacted_docs.columns == docs.columns
    assert collect_sorted_rows(filtered_docs, "doc_id", "text") == sort_rows(CLEAN_ROWS)
    expected_redacted = [
        (1, "Before. After"),
        (2, "! And"),
        (2, "! And"),
        (None, "it is"),
    ]
    assert collect_sorted_rows(redacted_docs, "doc_id", "text") == sort_rows(
        expected_redacted + CLEAN_ROWS
    )


def test_chunked_benchmark_broadcast_matches_single_broadcast(spark):
    docs = make_corpus(spark, CONTAMINATED_ROWS)
    columns = ("doc_id", "n_words", "n_hit", "item_ids")
    chunked_result = find_contamination(docs, benchmark(spark), hashes_per_scan=2)
    assert collect_sorted_rows(chunked_result, *columns) == collect_sorted_rows(
        find_contamination(docs, benchmark(spark)), *columns
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    original_hash = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *cols: original_hash(*cols).bitwiseAND(1))
    docs = make_corpus(spark, [(1, prose(2, 50)), (2, "two words")])
    contamination = find_contamination(docs, benchmark(spark))
    assert collect_sorted_rows(contamination, "doc_id", "n_hit") == [(1, 0), (2, 2)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(make_corpus(spark, []), benchmark(spark)).isEmpty()
    contamination = find_contamination(
        make_corpus(spark, CONTAMINATED_ROWS[:1]), benchmark(spark, [])
    )
    assert collect_sorted_rows(contamination, "n_words", "n_hit") == [(14, 0)]
