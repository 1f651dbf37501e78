"""Tests for language identification: held-out accuracy and brute-force checks of the lattice."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stowline.llm import language_id, queries
from stowline.llm.inputs import read_corpus_table
from stowline.llm.lattice import Lattice, Vocabulary
from tests.llm.support import documents
from tests.support import collect_by_key, collect_tuples

ENGLISH = "the weather is fine and we are walking through the fields"
GERMAN = "das Wetter ist schön und wir gehen über die Felder"


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for length in range(1, len(word) + 1):
        if word[:length] in pieces:
            for rest in enumerate_segmentations(word[length:], pieces):
                yield [pieces.index(word[:length]), *rest]


def test_lattice_sums_over_every_segmentation():
    vocabulary = Vocabulary([b"ab", b"ba", b"aba", b"abab", b"bbbb"])
    words = [b"ababab", b"a", b"bbbabab", b"ba"]
    counts = np.array([1, 2, 3, 4])
    probabilities = np.random.default_rng(0).random((len(vocabulary.pieces), 2))
    likelihoods = []
    expected_counts = np.zeros(len(vocabulary.pieces))
    for word, count in zip(words, counts):
        paths = list(enumerate_segmentations(word, vocabulary.pieces))
        weights = np.array([probabilities[path].prod(axis=0) for path in paths])
        likelihoods.append(weights.sum(axis=0))
        for path, weight in zip(paths, weights[:, 0]):
            np.add.at(expected_counts, path, count * weight / weights[:, 0].sum())
    lattice = Lattice(vocabulary, pa.array(words))
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(probabilities[:, 0], counts) == pytest.approx(
        expected_counts
    )


def test_long_word_does_not_underflow():
    lattice = Lattice(Vocabulary([]), pa.array([b"x" * 5000]))
    assert lattice.log_likelihoods(np.full((256, 1), 1e-9)) == pytest.approx(
        5000 * math.log(1e-9)
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir, sample):
    rows = collect_by_key(queries.document_languages(spark, data_dir), "doc_id")
    labels = {doc["doc_id"]: doc["lang"] for doc in sample("documents") if doc["text"]}
    for doc_id, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1
    held_out_ids = [
        doc_id for doc_id, lang in labels.items() if lang and rows[doc_id]["held_out"]
    ]
    assert (
        np.mean(
            [rows[doc_id]["lang_pred"] == labels[doc_id] for doc_id in held_out_ids]
        )
        > 0.98
    )


def test_rejects_texts_in_unseen_scripts(spark, data_dir, piece_model, texts):
    profiles = language_id.fit(read_corpus_table(spark, data_dir), piece_model)
    unseen_script_texts = [
        "Сегодня хорошая погода и мы гуляем по полям",
        "Σήμερα ο καιρός είναι καλός και περπατάμε στα χωράφια",
        "今天天气很好，我们在田野里散步。",
    ]
    mixed_script_text = (
        f"{max(filter(None, texts.values()), key=len)} {unseen_script_texts[0]}"
    )
    docs = documents(spark, dict(enumerate([*unseen_script_texts, mixed_script_text])))
    rows = collect_by_key(language_id.identify_languages(docs, profiles), "doc_id")
    assert (
        all(rows[doc_id]["score"] < 0.5 for doc_id in range(3))
        and rows[3]["score"] > 0.99
    )
    assert all(row["lang_pred"] in profiles.languages for row in rows.values())
    assert collect_tuples(language_id.filter_identified(docs, profiles), "doc_id") == [
        (3,)
    ]


def test_identify_languages_handles_edge_cases(spark, piece_model):
    training_rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "de"),
        (3, None, "fr"),
        (4, "words", None),
    ]
    profiles = language_id.fit(
        documents(spark, training_rows, clashing=True), piece_model
    )
    assert profiles.languages == ["de", "en"]
    assert profiles.probabilities.sum(axis=0) == pytest.approx([1, 1])
    mostly_german = " ".join([ENGLISH] * 2000 + [GERMAN] * 20_000 + ["schön" * 100_000])
    rows = [
        (1, "THE FIELDS"),
        (1, "THE FIELDS"),
        (None, "über die"),
        (2, mostly_german),
    ]
    docs = documents(
        spark, [*rows, (3, None), (4, ""), (5, "12 + 3 = 15 🙂")], clashing=True
    )
    assert set(
        collect_tuples(
            language_id.identify_languages(docs, profiles), "doc_id", "lang_pred"
        )
    ) == {
        (1, "en"),
        (None, "de"),
        (2, "de"),
        *((doc_id, "und") for doc_id in (3, 4, 5)),
    }
    identified_df = language_id.filter_identified(docs, profiles)
    assert collect_tuples(identified_df) == collect_tuples(
        documents(spark, rows, clashing=True)
    )


def test_ties_break_alphabetically_and_are_filtered_out(spark, piece_model):
    docs = documents(spark, [(1, ENGLISH, "zz"), (2, ENGLISH, "aa")])
    profiles = language_id.fit(docs, piece_model, iterations=0)
    assert (
        collect_tuples(
            language_id.identify_languages(docs, profiles), "lang_pred", "score"
        )
        == [("aa", 0.5)] * 2
    )
    assert language_id.filter_identified(docs, profiles).isEmpty()


def test_handles_empty_training_set(spark, piece_model):
    profiles = language_id.fit(documents(spark), piece_model)
    docs = documents(spark, {1: ENGLISH, 2: "123"})
    assert (
        collect_tuples(
            language_id.identify_languages(docs, profiles), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert collect_tuples(language_id.filter_identified(docs, profiles), "doc_id") == [
        (1,)
    ]
    assert language_id.identify_languages(documents(spark), profiles).isEmpty()
