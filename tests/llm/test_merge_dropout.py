"""Tests for BPE merge dropout, using SentencePiece as a reference and round-trip checks."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm import merge_dropout, queries
from stowline.llm.merge_dropout import MergeModel, decode, encode
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_numbered_text
from tests.support import collect_by_key, collect_tuples


@pytest.fixture(scope="module")
def model(piece_model):
    return MergeModel(piece_model)


@pytest.fixture(scope="module")
def library(piece_model):
    return sentencepiece.SentencePieceProcessor(model_file=piece_model)


def encode_texts(model, texts, dropout, key=1):
    keys = np.full(len(texts), key << 40, np.uint64)
    return model.encode(pa.array(texts, pa.string()), keys, dropout)


def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    corpus = [*EDGE_CASE_TEXTS, *filter(None, texts.values())]
    assert encode_texts(model, corpus, 0).to_pylist() == library.encode(corpus)


def test_query_token_count_matches_sentencepiece_sampling(
    spark, data_dir, texts, library
):
    rows = collect_by_key(queries.dropout_encodings(spark, data_dir), "doc_id")
    assert rows.keys() == texts.keys() and all(row["lossless"] for row in rows.values())
    non_empty = {doc_id: text for doc_id, text in texts.items() if text}
    assert library.decode([rows[doc_id]["ids"] for doc_id in non_empty]) == list(
        non_empty.values()
    )
    sampled = library.encode(list(non_empty.values()), enable_sampling=True, alpha=0.1)
    token_count = sum(rows[doc_id]["n_tokens"] for doc_id in non_empty)
    assert token_count == pytest.approx(sum(map(len, sampled)), rel=0.01)


def test_long_and_short_segment_paths_drop_same_merges(model, texts, monkeypatch):
    corpus = [*EDGE_CASE_TEXTS, *list(texts.values())[:10]]
    vectorized_ids = encode_texts(model, corpus, 0.3)
    assert vectorized_ids != encode_texts(model, corpus, 0.3, key=2)
    monkeypatch.setattr(merge_dropout, "_WIDTHS", (2,))
    assert encode_texts(model, corpus, 0.3) == vectorized_ids


def test_full_dropout_yields_character_tokens(model, library):
    assert library.id_to_piece(encode_texts(model, ["the"], 1)[0].as_py()) == [
        "▁",
        "t",
        "h",
        "e",
    ]


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.none() | st.text() | st.text(" ▁the\n"), min_size=1), st.floats(0, 1)
)
def test_any_text_decodes_losslessly(model, corpus, dropout):
    assert model.decode(encode_texts(model, corpus, dropout)).to_pylist() == corpus


def test_edge_case_rows_round_trip_and_encoding_is_partition_independent(
    spark, piece_model
):
    rows = [
        *enumerate([None, *EDGE_CASE_TEXTS, make_numbered_text("w", 100_000)]),
        (None, "no id"),
    ]
    rows += [(50, "the same words twice over")] * 2
    docs = documents(spark, rows, clashing=True)
    encoded_df = encode(docs, piece_model, seed=7)
    assert collect_tuples(decode(encoded_df, piece_model)) == collect_tuples(
        docs, "doc_id", "text"
    )
    assert collect_tuples(encoded_df) == collect_tuples(
        encode(docs.repartition(4), piece_model, seed=7)
    )
    assert collect_tuples(encoded_df) != collect_tuples(
        encode(docs, piece_model, seed=8)
    )
    assert encoded_df.distinct().count() == len(rows) - 1
    assert decode(encode(documents(spark), piece_model), piece_model).isEmpty()
