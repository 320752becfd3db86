"""Tests for exact deduplication by progressive refinement."""

from holdfast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, sort_rows
from tests.support import collect_sorted_rows, collect_sorted_values

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
ROWS = [
    (1, "abcdef"),
    (3, "abc\tdef"),
    (2, "ab cdef"),
    (None, "a bcdef"),
    (4, "abcdeX"),
    (5, "Xbcdef"),
    (6, "abc\xa0def"),
]


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    result = find_exact_duplicates(make_corpus(spark, ROWS), prefix_length=3)
    expected_duplicates = [
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
    ]
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == expected_duplicates + [
        (n, n, 1, True) for n in (4, 5, 6)
    ]
    assert collect_sorted_values(result.filter("text_sha256 IS NULL"), "doc_id") == [
        5,
        6,
    ]


def test_saturated_bitmap_hashes_more_documents_without_changing_groups(spark):
    docs = make_corpus(
        spark, [(n, "copy" if n % 2 else "x" * n) for n in range(10, 300)]
    )
    baseline = find_exact_duplicates(docs)
    saturated = find_exact_duplicates(docs, bitmap_words=1)
    assert collect_sorted_rows(saturated, *RESULT_COLUMNS) == collect_sorted_rows(
        baseline, *RESULT_COLUMNS
    )
    assert saturated.dropna().count() > baseline.dropna().count() == 145


def test_handles_edge_case_rows(spark, both_ways):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == sort_rows(
        {row for row in EDGE_CASE_ROWS if row[1]}
    )


def test_keeps_one_of_identical_rows(spark):
    result = find_exact_duplicates(make_corpus(spark, [(1, "a"), (1, "a")]))
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == [
        (1, 1, 2, False),
        (1, 1, 2, True),
    ]


def test_handles_empty_corpus(spark):
    assert drop_exact_duplicates(make_corpus(spark, [])).isEmpty()
