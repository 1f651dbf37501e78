"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from stowline.llm import linking, queries, sql
from stowline.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_similar_documents,
    find_similar_pairs,
)
from tests.llm.support import (
    documents,
    generate_near_duplicates,
    lowered_words,
    reference_connected_components,
    make_numbered_text,
    shingle_set,
)
from tests.support import assert_df_equal, collect_by_key, collect_tuples


def test_query_matches_reference_sql(spark, data_dir, corpus_sql):
    assert_df_equal(
        queries.near_duplicates(spark, data_dir), corpus_sql(sql.NEAR_DUPLICATES)
    )


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 70)])
def test_near_threshold_clusters_match_reference_with_small_tiles(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(linking, "_TILE", 7)
    texts = generate_near_duplicates(
        Random(width), families=4, size=120, length=15 * width
    )
    sets = {
        doc_id: shingle_set(lowered_words(text), width)
        for doc_id, text in texts.items()
    }
    expected = reference_connected_components(sets, percent)
    assert 20 < len(set(expected.values())) < 400
    result = cluster_similar_documents(
        documents(spark, texts).repartition(3), width, percent
    )
    assert collect_tuples(result) == sorted(
        (key, len(sets[key]), expected[key]) for key in texts
    )


def test_clustering_handles_edge_cases(spark):
    long_text = make_numbered_text("long", 150_000)
    rows = [
        (1, make_numbered_text("a", 17 + 3)),
        (2, make_numbered_text("a", 20 + 3)),
        (3, make_numbered_text("b", 16 + 3)),
        (4, make_numbered_text("b", 19 + 3)),
        (5, None),
        (6, " \n"),
        (7, "Two Words"),
        (7, "Two Words"),
        (-8, "two\twords"),
        (9, "É"),
        (10, "é"),
        (None, "two words"),
        (11, long_text),
        (12, long_text + " more"),
    ]
    assert collect_tuples(
        cluster_similar_documents(documents(spark, rows, clashing=True), 4, 85)
    ) == [
        (-8, 1, -8),
        (1, 17, 1),
        (2, 20, 1),
        (3, 16, 3),
        (4, 19, 4),
        (5, 0, 5),
        (6, 0, 6),
        (7, 1, -8),
        (7, 1, -8),
        (9, 1, 9),
        (10, 1, 10),
        (11, 149_997, 11),
        (12, 149_998, 11),
    ]


def test_deduplicates_skewed_cluster_and_preserves_columns(spark):
    base_text = make_numbered_text("w", 100)
    shared_passage = make_numbered_text("p", 60)
    texts = {doc_id: f"{base_text} own{doc_id}" for doc_id in range(3000)}
    texts |= {
        doc_id: f"{shared_passage} {make_numbered_text(f'd{doc_id}x', 20)}"
        for doc_id in range(3000, 3500)
    }
    docs = documents(spark, texts, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(collect_by_key(deduplicated_df, "doc_id")) == [0, *range(3000, 3500)]


def test_similar_pairs_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "_TILE", 7)
    texts = generate_near_duplicates(Random(7), families=4, size=120, length=60)
    sets = {
        doc_id: shingle_set(lowered_words(text), 5) for doc_id, text in texts.items()
    }
    canonical_ids = {shingles: doc_id for doc_id, shingles in reversed(sets.items())}
    edges = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    canonical_edges = [
        edge for edge in edges if set(edge[:2]) <= set(canonical_ids.values())
    ]
    assert 100 < len(canonical_edges) < len(edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])
    members, pairs = find_similar_pairs(documents(spark, texts).repartition(3))
    assert collect_tuples(pairs) == canonical_edges
    assert collect_tuples(members) == [
        (doc_id, len(shingles), canonical_ids[shingles], degrees[doc_id])
        for doc_id, shingles in sets.items()
    ]


def test_find_similar_pairs_handles_edge_cases(spark):
    long_text = make_numbered_text("long", 50_003)
    rows = [
        (1, make_numbered_text("a", 16 + 4)),
        (2, make_numbered_text("a", 20 + 4)),
        (3, None),
        (4, ""),
        (5, "Two Words"),
        (5, "Two Words"),
        (6, "two words"),
        (None, "two words"),
        (7, long_text),
        (8, long_text + " more"),
    ]
    members, pairs = find_similar_pairs(documents(spark, rows, clashing=True))
    assert collect_tuples(pairs) == [(1, 2, 16, 0.8), (7, 8, 49_999, 49_999 / 50_000)]
    assert collect_tuples(members.drop("n_shingles")) == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 0),
        (4, 4, 0),
        (5, 5, 1),
        (5, 5, 1),
        (6, 5, 1),
        (7, 7, 1),
        (8, 8, 1),
    ]


def test_handles_empty_input(spark):
    assert cluster_similar_documents(documents(spark)).isEmpty()
    assert all(df.isEmpty() for df in find_similar_pairs(documents(spark)))
