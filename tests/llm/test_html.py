"""Tests for HTML parsing, DOM tree decoding and main-text extraction from unseen layouts."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from holdfast.llm.html.dom import Nodes
from holdfast.llm.html.extraction import decode, extract_main_text
from holdfast.llm.html.training import (
    sample_weakly_labelled_examples,
    generate_synthetic_examples,
    train_extractor,
)
from holdfast.llm.plans import read_table
from tests.llm.support import make_corpus, prose, read_sample_rows
from tests.support import get_physical_plan, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, html string"
TITLE = prose(0, 5)
FIRST = f"{prose(1, 40)}."
SECOND = f"{prose(2, 25)}."
OTHER = prose(3, 60)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
LINKS = "<a href=/>Home</a> | <a href=/a>World news</a> | <a href=/b>About us</a>"
MENU = "<ul>" + "<li><a href='/x'>Section</a>" * 5 + "</ul>"

# Handwritten layouts that all contain the same article.
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{ARTICLE_HTML}
        <footer>Filed under things</footer></article><aside><p>{OTHER}</p></aside></main>""",
    "named": f"""<div id=cookieBanner><p>{OTHER}</p></div><div class="layout has-sidebar">
        <div class=post>{ARTICLE_HTML}</div><div class=sidebar><h3>More</h3>{MENU}</div></div>""",
    "long comments": f"""<article>{ARTICLE_HTML}</article><section id="comments"><h2>3 comments</h2>
        {f"<article><p>{OTHER}</p></article>" * 3}</section>""",
    "comments inside": f"""<div class=content>{ARTICLE_HTML}
        <div class=comments>{f"<div><p>{OTHER}</p></div>" * 4}</div></div>""",
    "insets": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class="ad">{OTHER}</div><p>Short.</p><form><label>Email</label><input>
        <button>Join</button></form><p>{SECOND}</p><p hidden>{OTHER}</p></article>""",
    "table": f"""<table><tr><td colspan=2>{LINKS}<tr><td>{MENU}<td>{ARTICLE_HTML}
        <tr><td colspan=2>&copy; 2031 Site. {LINKS}</table>""",
    "anonymous": f"""<div class=k1>{LINKS}</div><div class=k2><div class=k3>{ARTICLE_HTML}</div>
        <div class=k4><h3>Popular</h3>{MENU}</div></div><div class=k5>&copy; 2031 Site</div>""",
    "plain": f"<html><body>{ARTICLE_HTML}</body></html>",
    "no container": f"<nav>{MENU}</nav>{ARTICLE_HTML}<footer><p>{OTHER}</p></footer>",
    "line breaks": f"""<div id=nav>{LINKS}</div><div id=main><h2>{TITLE}</h2>{FIRST}<br><br>Short.
        <br><br>{SECOND}</div><div id=footer>All rights reserved.</div>""",
    "in a form": f"<form><div class=menu>{MENU}</div><div class=story>{ARTICLE_HTML}</div></form>",
    "split": f"""<nav>{MENU}</nav><main><section><h1>{TITLE}</h1><p>{FIRST}</p></section>
        <aside>{OTHER}</aside><section><h2>Short.</h2><div>{SECOND}</div></section></main>""",
}


@pytest.fixture(scope="module")
def trees(spark, sample_dir):
    weakly_labelled = sample_weakly_labelled_examples(
        read_table(spark, sample_dir, "pages"), max_pages=50
    )
    return train_extractor(
        weakly_labelled.unionByName(generate_synthetic_examples(spark))
    )


def extract_page_texts(spark, trees, pages: list) -> list[str]:
    extracted = extract_main_text(
        make_corpus(spark, list(enumerate(pages)), PAGE_SCHEMA), trees
    )
    return [text for _, text in collect_sorted_rows(extracted, "page_id", "text")]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("a<b>b</b>c<br>d\n e", ["abc d e"]),
        ("<p>a<p>b<div>c</div>d</p>e", ["a", "b", "c", "d", "e"]),
        ("&amp;lt; &#233;&eacute;&#x1F600; &nope; 1 < 2", ["&lt; éé😀 &nope; 1 < 2"]),
        (
            '<SCRIPT>x="</p>"</script ><!-- <p>c --><style>p{}</style><title>t</title>a',
            ["a"],
        ),
        ('<p title="a>b" class=it\'s>c</span></div>d', ["c", "d"]),
        pytest.param(f"&#{'9' * 5_000};", ["\ufffd"], id="endless reference"),
        ("<p>cut off</", ["cut off"]),
        ('<p>cut off<a href="x', ["cut off"]),
    ],
)
def test_parses_html_into_text_blocks(page, blocks):
    nodes = Nodes([page])
    assert nodes.blocks(np.ones(len(nodes), bool)) == [blocks]


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_highest_scoring_consistent_labelling(seed):
    rng = random.Random(seed)
    parents = [0, *[rng.randrange(node) for node in range(1, 9)]]
    margins = [rng.uniform(-1, 1) for _ in parents]
    consistent_labellings = [
        labels
        for labels in product([True, False], repeat=len(parents))
        if labels[0] and all(labels[parents[node]] for node in np.flatnonzero(labels))
    ]
    assert tuple(decode(parents, margins)) == max(
        consistent_labellings, key=lambda labels: np.dot(labels, margins)
    )


def test_extracts_article_from_handwritten_layouts(spark, trees):
    texts = dict(
        zip(
            LAYOUTS,
            extract_page_texts(spark, trees, list(LAYOUTS.values())),
            strict=True,
        )
    )
    assert texts == dict.fromkeys(LAYOUTS, f"{TITLE} {FIRST} Short. {SECOND}")


def test_f1_score_on_held_out_synthetic_pages(spark, trees):
    extracted = extract_main_text(
        generate_synthetic_examples(spark, 300, first=10**6), trees
    )
    matched_chars = mismatched_chars = 0
    for predicted, expected in collect_sorted_rows(extracted, "blocks", "main_blocks"):
        matched_chars += sum(map(len, {*predicted} & {*expected}))
        mismatched_chars += sum(map(len, {*predicted} ^ {*expected}))
    assert 2 * matched_chars / (2 * matched_chars + mismatched_chars) > 0.97


def test_extracts_articles_from_sample_pages_without_shuffle(spark, sample_dir, trees):
    def extract_article_text(page: str) -> str:
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>?", " ", inner_html)).split())

    extracted = extract_main_text(read_table(spark, sample_dir, "pages"), trees)
    assert "Exchange" not in get_physical_plan(extracted)
    expected = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_sample_rows(sample_dir, "pages")
    ]
    assert collect_sorted_rows(extracted, "page_id", "text") == sorted(expected)


def test_handles_edge_case_pages(spark, trees):
    long_page = f"<article>{f'<p>{FIRST}' * 5_000}"
    deeply_nested_page = "<div>" * 20_000 + f"<article>{FIRST}"
    no_content_pages = [
        None,
        "",
        "<",
        "<script>x",
        "<a " * 50_000,
        f"<nav>{MENU}</nav>",
    ]
    expected = [
        *[""] * len(no_content_pages),
        " ".join([FIRST] * 5_000),
        FIRST,
        FIRST,
        FIRST,
    ]
    assert (
        extract_page_texts(
            spark,
            trees,
            [*no_content_pages, long_page, deeply_nested_page, FIRST, FIRST],
        )
        == expected
    )
    assert extract_page_texts(spark, trees, []) == []
    assert sample_weakly_labelled_examples(
        make_corpus(spark, [(None, None), (1, ""), (1, "")], PAGE_SCHEMA)
    ).isEmpty()
