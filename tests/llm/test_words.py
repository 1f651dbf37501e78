"""Tests for the array helpers used by the corpus operators."""

from collections import Counter

import numpy as np
import pyarrow as pa

from stowline.llm.arrays import HashGroups, iter_chunk_slices
from stowline.llm.blocks import WordBlocks
from stowline.llm.words import Words, shingles
from tests.llm.support import EDGE_CASE_TEXTS, documents, split_words
from tests.support import collect_by_key


def test_words_split_on_ascii_whitespace_only():
    texts = [None, *EDGE_CASE_TEXTS]
    words = Words(pa.array(["cut off", *texts])[1:])
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.spellings(longest=1000)[0].to_pylist() == expected


def test_long_words_are_split_into_chunks():
    chunks, counts = Words(pa.array(["abcdefg abc", "", "d"])).spellings(longest=3)
    assert chunks.to_pylist() == [b"abc", b"def", b"g", b"abc", b"d"]
    assert counts.tolist() == [4, 0, 1]


def test_word_hashes_depend_on_every_byte():
    distinct_words = [
        "a",
        "a\x00",
        "abcdefgh",
        "abcdefghi",
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    distinct_words += ["y" * i + "z" + "y" * (99 - i) for i in range(100)]
    first, second = (
        Words(pa.array([" ".join(distinct_words)] * 2)).hashes().reshape(2, -1)
    )
    assert len(set(first)) == len(distinct_words) and (first == second).all()


def test_shingles_do_not_cross_document_boundaries():
    words = Words(pa.array(["a b c d", "", "a b", "c d a", "b c d", "c b a"]))
    hashes, counts = shingles(words.hashes(), words.counts, 3)
    assert counts.tolist() == [2, 0, 1, 1, 1, 1]
    assert hashes[1] == hashes[4] and len(set(hashes)) == 5


def test_groups_separate_values_that_differ_only_in_low_bits():
    values = np.random.default_rng(0).integers(0, 50, 1000, dtype=np.uint64)
    groups = HashGroups(values)
    counts = Counter(values.tolist())
    assert groups.keys.tolist() == sorted(counts)
    assert groups.spread(groups.sizes).tolist() == [
        counts[value] for value in values.tolist()
    ]
    assert values[groups.is_first()].tolist() == list(counts)


def test_chunk_slices_cover_all_rows_without_splitting_any():
    column = pa.array(["aaaa", None, "bb", "c" * 20, "", "d"])
    assert list(iter_chunk_slices(column, 5)) == [slice(0, 3), slice(3, 4), slice(4, 6)]


def test_aggregates_across_blocks_in_single_or_multiple_passes(spark):
    texts = {doc_id: f"all own{doc_id} of{doc_id % 3}" for doc_id in range(12)} | {
        12: None
    }
    blocks = WordBlocks(documents(spark, texts).select("doc_id", "text").repartition(5))

    def get_words_and_doc_ids(block):
        return block.words, np.repeat(block.column("doc_id"), block.counts)

    def build_doc_totals(block, *aggregates):
        totals = np.column_stack([aggregate.totals for aggregate in aggregates])
        rows = np.split(totals, np.cumsum(block.counts)[:-1])
        return {
            "doc_id": block.docs["doc_id"],
            "totals": [row.tolist() for row in rows],
        }

    aggregations = [
        blocks.tally(get_words_and_doc_ids),
        blocks.tally(get_words_and_doc_ids, np.maximum, waves=3),
    ]
    result = blocks.map(
        aggregations, build_doc_totals, "doc_id long, totals array<array<long>>"
    )
    totals = collect_by_key(result, "doc_id", "totals")
    assert totals[4] == [[66, 11], [4, 4], [22, 10]] and totals[12] == []
    assert aggregations[0].distinct == 15
