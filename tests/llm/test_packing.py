"""Tests for sequence packing, using token IDs from the tokenizers library as a reference."""

import zlib
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stowline.llm import inputs, packing, queries
from stowline.llm.byte_pairs import BytePairEncoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_numbered_text
from tests.support import collect_by_key, records, collect_tuples

CHARACTER_COVERAGE_TEXTS = [
    f"a {chr(n)}b {chr(n)}1 {chr(n)}  {chr(n)}'s" for n in range(0x2100)
]


@pytest.fixture(scope="module")
def library_ids(byte_pair_model):
    tokenizer = Tokenizer.from_file(byte_pair_model)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(byte_pair_model):
    return BytePairEncoder(byte_pair_model)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text(" \n\xa0'sa1."), min_size=1))
@example(EDGE_CASE_TEXTS)
@example(CHARACTER_COVERAGE_TEXTS)
def test_encoder_matches_reference_tokenizer(encoder, library_ids, corpus):
    ids, counts = encoder.encode(pa.array(corpus, pa.string()))
    actual = [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == list(map(library_ids, corpus))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(inputs.get_tokenizer_path("word_bpe_49k.json"))


def test_query_packs_each_token_once_and_fills_all_but_last_sequence(
    spark, data_dir, texts, library_ids
):
    pieces = records(queries.packed_pieces(spark, data_dir))
    expected = {
        key: np.array([*library_ids(text), 1], "<u4") for key, text in texts.items()
    }
    position, packed_counts = 0, defaultdict(int)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        ids, start, length = expected[piece["doc_id"]], piece["start"], piece["length"]
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 2048)
        assert 0 < length <= 2048 - piece["offset"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(ids[start : start + length].tobytes())
        packed_counts[piece["doc_id"]] += length
        position += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}


def test_edge_case_rows_round_trip_through_sequences(
    spark, byte_pair_model, library_ids
):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (4, make_numbered_text("w", 30_000)),
    ]
    pieces = packing.pack_documents(
        documents(spark, rows, clashing=True), byte_pair_model, 70_000, 100
    )
    sequences = collect_by_key(
        packing.assemble_sequences(pieces, pad_id=9, window=100), "sequence_id"
    )
    expected = list(
        chain.from_iterable([*library_ids(text), 70_000] for _, text in rows)
    )
    actual = np.frombuffer(
        b"".join(sequences[i]["ids"] for i in range(len(sequences))), "<u4"
    ).tolist()
    assert actual[: len(expected)] == expected and set(actual[len(expected) :]) <= {9}
    starts = [
        (piece["doc_id"], piece["offset"]) for piece in sequences[0]["boundaries"]
    ]
    assert starts == [(1, 0), (2, 1), (3, 2), (3, 5), (None, 8), (4, 10)]


@pytest.mark.parametrize(("text", "padded"), [("a b", 10), ("a b c", 4)])
def test_power_of_two_length_is_not_padded(spark, byte_pair_model, text, padded):
    pieces = packing.pack_documents(
        documents(spark, {1: text}), byte_pair_model, end_id=1, window=10
    )
    assert collect_tuples(
        packing.assemble_sequences(pieces, 0, 10).selectExpr("length(ids)")
    ) == [(4 * padded,)]


def test_empty_table(spark, byte_pair_model):
    assert packing.pack_documents(documents(spark), byte_pair_model, end_id=1).isEmpty()
