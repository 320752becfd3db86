"""Tests for language identification: codewords, decoding and held-out accuracy."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from holdfast.llm.language_id import (
    LanguageModel,
    codewords,
    identify_languages,
    train_language_model,
)
from holdfast.llm.plans import document_languages
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, read_sample_rows
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = ["abc", "def", "ghi", "jkl", "αβγ", "абв", "漢字語", "mno"]


def make_random_text(alphabet: str, seed: int) -> str:
    return "".join(random.Random(seed).choices(alphabet + " ", k=120))


def make_labelled_rows(rows_per_language: int) -> list[tuple]:
    return [
        (n, make_random_text(lang, n), lang)
        for lang in ALPHABETS
        for n in range(rows_per_language)
    ]


@pytest.mark.parametrize(("languages", "distance"), [(2, 1), (4, 4), (6, 16), (40, 15)])
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    assert (
        min((a != b).sum() for a, b in combinations(codewords(languages), 2))
        >= distance
    )


def test_decode_corrects_single_bit_error_and_detects_tie():
    codebook = codewords(4)
    model = LanguageModel(
        list("abcd"), codebook, np.empty(0), np.full_like(codebook, 1 / 7)
    )
    corrupted_margins = 5 * codebook[2] * [-1, 1, 1, 1, 1, 1, 1]
    assert model.decode(corrupted_margins)[0] == "c"
    language, _, score_gap = model.decode(5 * (codebook[1] + codebook[3]))
    assert (language, score_gap) == ("b", pytest.approx(0))


def test_decode_downweights_unreliable_bits():
    codebook = np.array([[1.0, 1, 1], [-1, -1, -1]])
    margins = np.array([2.0, -2, -2])
    for reliability, language in (([1 / 3] * 3, "b"), ([0.8, 0.1, 0.1], "a")):
        model = LanguageModel(
            ["a", "b"], codebook, np.empty(0), np.array([reliability] * 2)
        )
        assert model.decode(margins)[0] == language


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    predictions = collect_sorted_rows(document_languages(spark, sample_dir))
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in sorted(labels)
    ]
    assert [row[:2] for row in predictions] == expected_split
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, *_ in predictions
                if held_out
            ]
        )
        >= 0.99
    )
    assert all(0 <= score <= 1 for *_, score, _ in predictions)
    assert np.mean([ambiguous for *_, ambiguous in predictions]) < 0.005


def test_training_on_capped_sample_learns_all_languages_regardless_of_partitioning(
    spark,
):
    invalid_rows = [(None, None, "xx"), (1, "123", "yy"), (2, "abc", None)]
    labelled_df = make_corpus(
        spark, make_labelled_rows(30) + invalid_rows, LABELLED_SCHEMA
    )
    model = train_language_model(labelled_df, documents_per_language=10)
    assert model.languages == sorted(ALPHABETS)
    assert [
        model.predict(make_random_text(lang, 99))[0] for lang in ALPHABETS
    ] == ALPHABETS
    repartitioned_model = train_language_model(
        labelled_df.repartition(5), documents_per_language=10
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)

    predictions_df = identify_languages(
        make_corpus(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 😀")]), model
    )
    undetermined = collect_sorted_rows(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score", "ambiguous"
    )
    assert undetermined == [(doc_id, 0, True) for doc_id in (None, 1, 900, 901, 902)]
    assert predictions_df.count() == len(EDGE_CASE_ROWS) + 1


@pytest.mark.parametrize(
    ("labelled", "answer"),
    [([], ("und", 0, True)), ([(1, "abc", "xx")], ("xx", 1, False))],
)
def test_handles_fewer_than_two_languages(spark, labelled, answer):
    model = train_language_model(make_corpus(spark, labelled, LABELLED_SCHEMA))
    predictions_df = identify_languages(make_corpus(spark, [(1, "text")]), model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score", "ambiguous") == [
        answer
    ]
    assert identify_languages(make_corpus(spark, []), model).isEmpty()
