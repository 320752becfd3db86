"""Tests for token IDs against SentencePiece and brute force, and for round-trip decoding."""

import os
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm.piece_model import (
    DEFAULT_MODEL,
    UNKNOWN_TEXT,
    PieceModel,
    read_piece_model,
)
from holdfast.llm.plans import token_ids
from holdfast.llm.tokenization import decode_documents, encode_documents
from holdfast.llm.viterbi import SharedPrefixViterbi
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, sort_rows, read_sample_rows
from tests.support import get_physical_plan, collect_sorted_rows, collect_sorted_values

SCORES = {
    "a": -3.1,
    "b": -2.3,
    "c": -4.7,
    "ab": -4.9,
    "bc": -3.7,
    "abc": -7.9,
    "ca": -9.7,
}
UNIGRAM = PieceModel(
    ids={piece: piece_id for piece_id, piece in enumerate(SCORES, start=1)},
    scores=SCORES,
    surfaces=[b"?", *[piece.encode() for piece in SCORES]],
    byte_ids={},
    unknown_id=0,
    merges=False,
    dummy_prefix=False,
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def viterbi(piece_model):
    return SharedPrefixViterbi(piece_model)


def best_score(word: str) -> float:
    prefixes = [piece for piece in SCORES if word.startswith(piece)]
    return max(
        (SCORES[piece] + best_score(word[len(piece) :]) for piece in prefixes),
        default=0,
    )


@settings(deadline=None, database=None)
@given(st.sets(st.text("abc", min_size=1, max_size=9)))
def test_unigram_model_selects_highest_scoring_segmentation(words):
    scores = [0, *SCORES.values()]
    encoded = SharedPrefixViterbi(UNIGRAM).encode(sorted(words))
    for word, ids in zip(sorted(words), encoded, strict=True):
        assert b"".join(UNIGRAM.surfaces[piece_id] for piece_id in ids) == word.encode()
        assert sum(scores[piece_id] for piece_id in ids) == pytest.approx(
            best_score(word)
        )


@settings(deadline=None, database=None)
@given(
    st.sets(st.text("aeinst.-=*1é\t漢🦜", min_size=1, max_size=24)), st.integers(0, 20)
)
def test_bpe_model_ids_match_sentencepiece(library, viterbi, words, spaces):
    texts = [" " * spaces + word for word in sorted(words)]
    assert list(viterbi.encode(" " + text for text in texts)) == list(
        map(library.encode, texts)
    )


def test_shared_prefix_is_scored_once(monkeypatch):
    viterbi, calls = SharedPrefixViterbi(UNIGRAM), []
    original_forward = viterbi._forward
    monkeypatch.setattr(
        viterbi, "_forward", lambda *args: calls.append(1) or original_forward(*args)
    )
    list(viterbi.encode(["abca", "abcab", "abcb"]))
    assert len(calls) == 6


def test_sample_document_token_ids_match_sentencepiece(spark, sample_dir, library):
    encoded_df = token_ids(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(encoded_df)
    docs = read_sample_rows(sample_dir, "documents")
    ids = {doc["doc_id"]: library.encode(doc["text"]) for doc in docs}
    expected = [(doc_id, ids[doc_id], len(ids[doc_id]), True) for doc_id in sorted(ids)]
    assert collect_sorted_rows(encoded_df) == expected


def test_edge_case_texts_round_trip(spark, piece_model, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "  two\n\n  lines "),
        (2, "a▁b"),
        (3, "<s> <0x41> </s>"),
    ]
    encoded_df = encode_documents(
        make_corpus(spark, rows), piece_model, block_bytes=100
    ).cache()
    for text, ids, round_trip in collect_sorted_rows(
        encoded_df, "text", "ids", "round_trip"
    ):
        assert round_trip
        assert ids == library.encode(text or "") or "▁" in text
    decoded = collect_sorted_rows(
        decode_documents(encoded_df.drop("text"), piece_model), "doc_id", "text"
    )
    assert decoded == sort_rows((doc_id, text or "") for doc_id, text in rows)
    encoded_df.unpersist()


def test_decode_handles_empty_control_and_invalid_ids(spark, piece_model):
    id_sequences = [
        None,
        [],
        [1, 2],
        [None],
        [-1],
        [10**6],
        [piece_model.byte_ids[0xC3]],
    ]
    encoded_df = make_corpus(
        spark, list(enumerate(id_sequences)), "doc_id bigint, pieces array<int>"
    )
    decoded_df = decode_documents(
        encoded_df.withColumn("ids", F.col("pieces")), piece_model
    )
    texts = [text for _, text in collect_sorted_rows(decoded_df, "doc_id", "text")]
    assert texts == ["", "", "", *[UNKNOWN_TEXT[1:]] * 3, "\N{REPLACEMENT CHARACTER}"]


def test_out_of_vocabulary_characters_fail_round_trip_check(spark):
    encoded_df = encode_documents(make_corpus(spark, [(1, "axyb")]), UNIGRAM)
    assert collect_sorted_rows(encoded_df, "ids", "round_trip") == [([1, 0, 2], False)]


def test_rejects_model_that_normalises_text(model_file, tmp_path):
    # The appended bytes enable the normaliser's remove_extra_whitespaces option.
    (tmp_path / "lossy.model").write_bytes(
        model_file.read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="normalises"):
        read_piece_model(tmp_path / "lossy.model")


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_encode_handles_empty_input_and_null_text(spark, rows):
    assert collect_sorted_values(
        encode_documents(make_corpus(spark, rows), UNIGRAM), "ids"
    ) == [[]] * len(rows)
