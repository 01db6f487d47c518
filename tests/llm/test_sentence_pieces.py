"""Tests for chunked SentencePiece encoding, compared with the library's encoding of the full text."""

from __future__ import annotations

import math
from itertools import pairwise, product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillroll.llm import max_plus, queries
from tillroll.llm.piece_model import PieceModel
from tillroll.llm.sentence_pieces import decode_pieces, encode_pieces
from tillroll.llm.tokens import get_tokenizer_path

MODEL_PATH = get_tokenizer_path(queries.PIECE_MODEL)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_PATH)
BPE_MODEL = PieceModel(Path(MODEL_PATH).read_bytes())
# The appended protobuf field sets the model type to unigram, keeping the same pieces and scores.
UNIGRAM_MODEL = PieceModel(Path(MODEL_PATH).read_bytes() + bytes([0x12, 2, 0x18, 1]))
FRAGMENTS = [
    *" a=\né漢\U000e0041▁",
    "     ",
    "aaaaaaa",
    "the",
    "tion",
    "inter",
    "-" * 9,
    "12",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
MATRICES = st.fixed_dictionaries(
    {states: st.integers(-9, 9) for states in product(range(2), repeat=2)}
)


def encode_in_chunks(model: PieceModel, text: str, chunk_size: int) -> list[int]:
    chunks = list(model.chunks(text, chunk_size))
    boundary_states = pairwise(
        max_plus.find_best_path([model.transfer_matrix(chunk) for chunk in chunks])
    )
    return [
        int(id_)
        for chunk, states in zip(chunks, boundary_states, strict=True)
        for id_ in model.backtrace(chunk, *states)
    ]


@given(st.lists(MATRICES, min_size=1, max_size=7))
def test_find_best_path_returns_max_weight_path(matrices):
    def path_weight(states) -> int:
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, pairwise(states), strict=True)
        )

    assert path_weight(max_plus.find_best_path(matrices)) == max(
        map(path_weight, product(range(2), repeat=len(matrices) + 1))
    )


@settings(max_examples=400, deadline=None)
@given(TEXTS, st.integers(16, 40))
def test_chunked_bpe_encoding_matches_full_text_encoding(text, chunk_size):
    assert encode_in_chunks(BPE_MODEL, text, chunk_size) == REFERENCE_PROCESSOR.encode(
        text
    )


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(16, 40))
def test_chunked_unigram_encoding_finds_optimal_segmentation(text, chunk_size):
    chunked_ids = encode_in_chunks(UNIGRAM_MODEL, text, chunk_size)
    reference_ids = UNIGRAM_MODEL.processor.encode(text)
    assert REFERENCE_PROCESSOR.decode(chunked_ids) == REFERENCE_PROCESSOR.decode(
        reference_ids
    )
    assert math.fsum(map(REFERENCE_PROCESSOR.get_score, chunked_ids)) >= math.fsum(
        map(REFERENCE_PROCESSOR.get_score, reference_ids)
    )


def test_edge_case_rows_match_reference_encoding_and_round_trip(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 300,
        "a" * 301,
        generate_text(1, 300).replace(" ", ""),
        generate_text(2, 5000),
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (None, texts[-2])]
    encoded_df = encode_pieces(
        with_conflicting_columns(table(spark, rows), "IDS"),
        MODEL_PATH,
        chunk_characters=20,
    )
    decoded_df = decode_pieces(encoded_df, MODEL_PATH)
    expected = [
        (doc_id, text, None if text is None else REFERENCE_PROCESSOR.encode(text))
        for doc_id, text in rows
    ]
    assert sorted(
        ((row.doc_id, row.text, row.ids) for row in decoded_df.collect()), key=str
    ) == sorted(expected, key=str)
    assert_extra_columns_unchanged(decoded_df)


def test_out_of_vocabulary_ids_decode_as_unknown(spark):
    decoded_df = decode_pieces(
        table(spark, [([-1, None, 10**6],)], "ids array<int>"), MODEL_PATH
    )
    assert decoded_df.first().text == REFERENCE_PROCESSOR.decode(
        [REFERENCE_PROCESSOR.unk_id()] * 3
    )


def test_query_round_trips_every_document(spark, medium_data):
    documents_df = queries.read_corpus_table(spark, medium_data)
    rows = (
        queries.sentence_piece_ids(spark, medium_data)
        .join(documents_df, "doc_id")
        .collect()
    )
    assert len(rows) == 1000 and all(
        row.round_trip and row.ids == REFERENCE_PROCESSOR.encode(row.text)
        for row in rows
    )


def test_handles_empty_input_and_rejects_undersized_chunks(spark):
    assert (
        decode_pieces(
            encode_pieces(make_documents(spark, []).select("text"), MODEL_PATH),
            MODEL_PATH,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="longest piece"):
        encode_pieces(make_documents(spark, []), MODEL_PATH, chunk_characters=8)
