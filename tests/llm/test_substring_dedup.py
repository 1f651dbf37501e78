"""Tests for paragraph and passage deduplication, using a pure-Python reference implementation."""

from random import Random

import numpy as np
import pytest

from stowline.llm import queries
from stowline.llm.minhash import Banding
from stowline.llm.substring_dedup import DedupConfig, remove_duplicate_spans
from tests.llm.support import (
    documents,
    generate_near_duplicates,
    lowered_words,
    reference_connected_components,
    make_numbered_text,
    shingle_set,
    split_words,
)
from tests.support import collect_by_key, records, collect_tuples


def reference_dedup_words(texts):
    """Return each document's words, minus paragraphs and passages that duplicate an earlier one's."""
    removed_positions = set()
    first_doc_by_ngram = {}
    paragraphs = {}
    for doc_id in sorted(texts):
        words, start = lowered_words(texts[doc_id]), 0
        for i in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(" ".join(words[i : i + 50]), doc_id)
                < doc_id
            ):
                removed_positions.update((doc_id, pos) for pos in range(i, i + 50))
        for line in map(lowered_words, (texts[doc_id] or "").split("\n")):
            if len(line) >= 50:
                paragraphs[doc_id, start, len(line)] = shingle_set(line, 5)
            start += len(line)
    for (doc_id, start, length), root in reference_connected_components(
        paragraphs, 80
    ).items():
        if root[0] < doc_id:
            removed_positions.update(
                (doc_id, pos) for pos in range(start, start + length)
            )
    return {
        doc_id: [
            word
            for i, word in enumerate(split_words(text))
            if (doc_id, i) not in removed_positions
        ]
        for doc_id, text in texts.items()
    }


def assert_removed_spans_correct(result, texts):
    rows = collect_by_key(result, "doc_id")
    expected = reference_dedup_words(texts)
    assert {
        doc_id: split_words(row["text"]) for doc_id, row in rows.items()
    } == expected
    assert any(row["removed"] for row in rows.values())
    for doc_id, row in rows.items():
        spans = [texts[doc_id][span["start"] : span["end"]] for span in row["removed"]]
        removed_count = len(split_words(texts[doc_id])) - len(expected[doc_id])
        assert (
            row["words_removed"] == len(split_words(" ".join(spans))) == removed_count
        )
        assert removed_count or row["text"] == texts[doc_id]


def test_query_matches_reference_implementation(spark, data_dir, texts):
    assert_removed_spans_correct(queries.repeated_passages(spark, data_dir), texts)


def test_transitive_near_duplicates_at_similarity_threshold(spark):
    texts = generate_near_duplicates(Random(1), families=3, size=80, length=62)
    assert_removed_spans_correct(
        remove_duplicate_spans(documents(spark, texts).repartition(3)), texts
    )


def test_removed_spans_for_known_inputs_and_edge_cases(spark):
    passage = make_numbered_text("p", 50)
    paragraph = make_numbered_text("q", 90)
    long_text = make_numbered_text("long", 150_000)
    repeated_line = make_numbered_text("own", 60)
    rows = [
        (1, f"{passage}\n{paragraph}"),
        (2, f"é🙂 before {passage.upper()} {make_numbered_text('after', 30)}"),
        (3, f"head\n{paragraph.replace('q45', 'edited')}\ntail"),
        (4, f"start {passage.replace(' p20 ', chr(10) + 'p20 ')} "),
        (5, f"{make_numbered_text('other', 30)} {make_numbered_text('p', 49)}"),
        (6, f"{repeated_line}\n{repeated_line}"),
        (6, f"{repeated_line}\n{repeated_line}"),
        (7, None),
        (8, ""),
        (None, passage),
        (9, long_text),
        (10, f" {long_text}"),
        (10, "another text under the same id"),
    ]
    docs = documents(spark, rows, clashing=True)
    result = remove_duplicate_spans(docs)
    assert result.columns == [*docs.columns, "words_removed"]
    actual = records(result)
    changed = {row["doc_id"]: row for row in actual if row["words_removed"]}
    assert {
        doc_id: (row["text"], row["words_removed"]) for doc_id, row in changed.items()
    } == {
        2: (f"é🙂 before {make_numbered_text('after', 30)}", 50),
        3: ("head\ntail", 90),
        4: ("start", 50),
        10: ("", 150_000),
    }
    assert changed[2]["removed"] == [{"start": 10, "end": 10 + len(passage)}]
    unchanged = [row for row in actual if not row["words_removed"]]
    assert len(actual) == len(rows) and set(
        collect_tuples(unchanged, "doc_id", "text")
    ) <= set(rows)
    assert {row["a.b"] for row in actual} == {"extra"}


def test_empty_table(spark):
    assert remove_duplicate_spans(documents(spark)).isEmpty()


def test_lsh_banding_meets_target_recall_at_threshold():
    banding = DedupConfig().banding
    assert banding == Banding(bands=18, rows=5) and banding.recall(0.3) < 0.05
    shingle_hashes = np.random.default_rng(0).integers(
        0, 2**64, (20_000, 100), dtype=np.uint64
    )
    sizes = np.full(len(shingle_hashes), 90)
    left_keys, right_keys = (
        banding.keys(shingle_hashes[:, i : i + 90].ravel(), sizes) for i in (0, 10)
    )
    assert (left_keys == right_keys).mean() == pytest.approx(0.8**5, abs=0.005)
    assert (left_keys == right_keys).any(axis=1).mean() > 0.998
