"""Tests for template mining and boilerplate line removal."""

import pytest

from holdfast.llm.line_dedup import (
    TemplateTree,
    drop_boilerplate_lines,
    find_boilerplate_lines,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, sort_rows, prose
from tests.support import collect_sorted_rows

TREE = TemplateTree(min_documents=4)


def make_body_text(doc_id: int) -> str:
    """Build non-boilerplate lines that share a tree leaf with other documents and a template."""
    return f"It was {prose(doc_id, 6)}\n\nPosted by {prose(-doc_id - 1, 4)}"


def page(doc_id: int) -> str:
    byline = f"Posted by {prose(doc_id, 1)} on 2031-01-{doc_id} today"
    return f"{byline}\n{make_body_text(doc_id)}\n All  rights\treserved.\r"


def test_variable_fields_become_wildcards(spark):
    boilerplate_df = find_boilerplate_lines(
        make_corpus(spark, [(n, page(n)) for n in range(6)]), TREE
    )
    assert set(
        collect_sorted_rows(boilerplate_df, "line_no", "template", "n_documents")
    ) == {
        (0, "Posted by <*> on <*> today", 6),
        (4, "All rights reserved.", 6),
    }


def test_drops_only_lines_repeated_across_distinct_texts(spark, both_ways):
    unchanged_rows = [
        *[(100 + n, "An article\nthat was copied") for n in range(9)],
        *[(200 + n, f"Not often enough\n{prose(n, 3)}") for n in range(3)],
        (300, "Chorus line\n" * 9),
        *EDGE_CASE_ROWS,
    ]
    pages = [(n, page(n)) for n in range(4)]
    docs_df = make_corpus(
        spark, [*pages, (None, "All rights reserved."), *unchanged_rows]
    )
    cleaned_df = drop_boilerplate_lines(docs_df, TREE)
    assert cleaned_df.columns == [*docs_df.columns, "n_lines_dropped"]
    expected = [
        (None, "", 1),
        *[(n, make_body_text(n), 2) for n in range(4)],
        *[(*r, 0) for r in unchanged_rows],
    ]
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_lines_dropped"
    ) == sort_rows(expected)


def test_finds_rare_template_in_same_leaf_as_frequent_line(spark, both_ways):
    names = [*[prose(n, 1) for n in range(5)], "staff,"]
    bylines = [f"Posted by {name} in the sports section" for name in names]
    lines = [*bylines, *["Posted by staff, see our privacy policy"] * 50]
    docs_df = make_corpus(
        spark, [(n, f"{line}\nPosted by {prose(n, 5)}") for n, line in enumerate(lines)]
    )
    assert collect_sorted_rows(
        find_boilerplate_lines(docs_df, TREE), "line_no", "template", "n_documents"
    ) == [
        *[(0, "Posted by <*> in the sports section", 6)] * 6,
        *[(0, "Posted by staff, see our privacy policy", 50)] * 50,
    ]


def test_drops_multiple_templates_sharing_leaf_and_field_values(spark):
    names = [prose(500 + n, 1) for n in range(8)]
    phrases = [prose(600 + n, 4).split() for n in range(8)]
    lines = [
        *[f"Sent by {prose(n, 1)} {' '.join(phrases[n % 8])}" for n in range(32)],
        *[f"Seen by {name} {' '.join(words)}" for name in names for words in phrases],
        *[
            f"Made by {name} in the {a} {b}"
            for name in names[:4]
            for a, b, _, _ in phrases
        ],
        *[
            f"Go to {a} {name} {b} {c} {name} {d}"
            for name in names[:4]
            for a, b, c, d in phrases
        ],
        *[
            f"Text by {author} and photos {photographer} for us"
            for author in names
            for photographer in names
        ],
    ]
    docs_df = make_corpus(
        spark, [(n, f"{line}\n{make_body_text(n)}") for n, line in enumerate(lines)]
    )
    cleaned_df = drop_boilerplate_lines(docs_df, TREE)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (n, make_body_text(n)) for n in range(len(lines))
    ]


def test_frequent_words_alone_do_not_form_template(spark):
    words = prose(0, 7).split()
    # Each word occurs seven times per position, but any two lines match in at most one position.
    lines = [
        [words[(a + b * pos) % 7] for pos in range(6)]
        for a in range(7)
        for b in range(7)
    ]
    docs_df = make_corpus(
        spark, [(n, f"It was {' '.join(line)}") for n, line in enumerate(lines)]
    )
    assert find_boilerplate_lines(docs_df, TREE).isEmpty()


@pytest.mark.parametrize("n_words", [1, 20_000])
def test_drops_duplicate_lines_of_any_length(spark, n_words):
    docs_df = make_corpus(
        spark, [(n, f"{prose(99, n_words)}\n{make_body_text(n)}") for n in range(4)]
    )
    cleaned_df = drop_boilerplate_lines(docs_df, TREE)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (n, make_body_text(n)) for n in range(4)
    ]


def test_handles_empty_input(spark):
    assert drop_boilerplate_lines(make_corpus(spark, [])).isEmpty()
