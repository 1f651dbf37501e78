"""Tests for exact deduplication, the cuckoo filter and the text index built on it."""

from dataclasses import replace
from hashlib import sha256
from itertools import count

import pytest
from pyspark.sql import functions as F

from stowline.llm import queries, sql
from stowline.llm.cuckoo import CuckooFilter
from stowline.llm.exact_dedup import (
    TextIndex,
    deduplicate,
    compute_digests,
    drop_exact_duplicates,
)
from tests.llm.support import documents
from tests.support import assert_df_equal, collect_tuples


def digest(text):
    return sha256(text.encode()).digest()


def collect_index_entries(index):
    return collect_tuples(
        index.entries.selectExpr("string(content)", "keep_id", "group_size")
    )


def test_cuckoo_filter_resizes_and_removes_keys():
    cuckoo, keys = CuckooFilter(), []
    for i in range(5000):
        cuckoo.add(digest(f"in {i}"), keys)
        keys.append(digest(f"in {i}"))
    assert len(cuckoo.to_bytes()) == 2 * 8192
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    for key in keys[:2500]:
        cuckoo.remove(key)
    assert all(key in cuckoo for key in keys[2500:])
    assert sum(key in cuckoo for key in keys[:2500]) < 5


def test_query_matches_reference_sql(spark, data_dir, corpus_sql):
    assert_df_equal(
        queries.exact_copies(spark, data_dir), corpus_sql(sql.EXACT_DUPLICATES)
    )


def test_deduplicate_handles_edge_cases(spark):
    long_text = "x" * 3_000_000
    rows = [
        (1, "Ab"),
        (2, "aB"),
        (2, "aB"),
        (None, "ab"),
        (3, None),
        (4, ""),
        (5, "É"),
        (6, "é"),
    ]
    rows += [(7, "ab "), (8, long_text + "a"), (9, long_text + "b")]
    docs = documents(spark, rows, clashing=True).repartition(4)
    result = deduplicate(docs).fillna({"doc_id": 0})
    assert collect_tuples(result, "doc_id", "keep_id", "group_size", "kept") == [
        (0, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        *((doc_id, doc_id, 1, True) for doc_id in range(5, 10)),
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (2, *range(4, 10))
    ]
    assert deduplicate(documents(spark)).isEmpty()


def test_index_supports_inserts_and_deletes_across_runs(spark, store):
    initial_docs = documents(spark, {1: "one", 2: "two", 3: "TWO", 4: "three"})
    TextIndex.empty(spark, 10).insert(initial_docs).save(store, based_on=0)
    index = TextIndex.load(store).delete(documents(spark, {0: "Two", 9: "never held"}))
    assert collect_index_entries(index) == [("one", 1, 1), ("three", 4, 1)]
    assert index.hits(compute_digests(initial_docs)).count() == 2
    updated_index = index.insert(documents(spark, {5: "two", 0: "one"}))
    assert collect_index_entries(updated_index) == [
        ("one", 1, 2),
        ("three", 4, 1),
        ("two", 5, 1),
    ]


def test_index_detects_false_positives_and_corrupted_content(spark):
    texts = {i: f"in {i}" for i in range(1000)}
    index = replace(TextIndex.empty(spark, 0), shards=1).insert(documents(spark, texts))
    cuckoo = CuckooFilter(index.filters.first().slots)
    false_positive = next(text for n in count() if digest(text := f"out {n}") in cuckoo)
    false_positive_df = documents(spark, {5000: false_positive})
    assert index.hits(compute_digests(false_positive_df)).count() == 1
    assert (false_positive, 5000, 1) in collect_index_entries(
        index.insert(false_positive_df)
    )
    assert collect_tuples(index.delete(false_positive_df).filters) == collect_tuples(
        index.filters
    )

    # The stored content is deliberately corrupted for this test.
    corrupted_index = replace(
        index, entries=index.entries.withColumn("content", F.lit(b"other"))
    )
    with pytest.raises(Exception, match="holds another text"):
        corrupted_index.insert(documents(spark, {5001: "in 7"}))
