"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import pytest

import corpus_pipeline
from holdfast.llm.tokenization import decode_documents
from holdfast.runtime.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, prose
from tests.support import collect_sorted_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "\nAll rights reserved."
PASSAGE = prose(77, 15)


def make_document(doc_id, text, lang="aa"):
    return doc_id, text, lang, None, None if text is None else len(text)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = make_corpus(spark, [(1, PASSAGE)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, data_dir, piece_model
):
    clean_texts = {n: prose(n, 50) for n in range(12)} | {12: prose(12, 5_000)}
    greek_texts = {
        20 + n: "".join(random.Random(n).choices("αβγδε ", k=300)) for n in range(5)
    }
    rows = [
        *[make_document(n, text + FOOTER) for n, text in clean_texts.items()],
        *[make_document(n, text, "el") for n, text in greek_texts.items()],
        make_document(30, "12 345"),
        make_document(31, clean_texts[12] + " more"),
        make_document(32, f"{prose(32, 40)} {PASSAGE}"),
        make_document(33, FOOTER),
    ]
    make_corpus(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    decoded_df = decode_documents(corpus_pipeline.run(spark, data_dir), piece_model)
    assert (
        dict(collect_sorted_rows(decoded_df, "doc_id", "text"))
        == clean_texts | greek_texts
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    docs_df = make_corpus(
        spark,
        [make_document(*row, lang=None) for row in EDGE_CASE_ROWS],
        DOCUMENT_SCHEMA,
    )
    result_df = materialize(stage(spark, docs_df, data_dir))
    assert result_df.count() == len(EDGE_CASE_ROWS) - {
        "language_id": 4,
        "near_dedup": 4,
    }.get(name, 0)
    assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.tokenization
    assert materialize(
        stage(spark, make_corpus(spark, [], DOCUMENT_SCHEMA), data_dir)
    ).isEmpty()
