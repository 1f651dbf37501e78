"""Exact Jaccard self-join of word n-gram sets, by vertical partitioning (Rong et al., 2017).

All n-grams in the corpus are globally ordered, rarest first, and that ordering is partitioned into
*fragments*. A *segment* is the part of a document that falls in one fragment. The overlap of two
documents is computed per fragment, from just those two segments, and summed per pair.

The same ordering drives prefix filtering. Similar documents must share an n-gram in their
prefixes, so a document whose prefix n-grams occur nowhere else is pruned immediately, and
boilerplate shared by thousands of documents sorts too late to generate candidate pairs.
"""

from __future__ import annotations

from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm import linking
from stowline.llm.arrays import (
    HashGroups,
    combine_hashes,
    sizes_to_offsets,
    get_row_indices,
    row_sums,
)
from stowline.llm.batches import LARGE_ROW_PARQUET_OPTIONS, Columns, arrow_schema
from stowline.llm.blocks import Block, BlockAggregates, WordBlocks
from stowline.llm.words import shingles
from stowline.operators.joins import lookup_join
from stowline.sources.scratch import materialize, materialize_final_result

# An n-gram's sort key is a positive 64-bit integer: log2 of its frequency in the high bits,
# followed by its hash. Each fragment covers half of the n-grams in one frequency class.
_HASH_BITS = 57
_FRAGMENT_BITS = _HASH_BITS - 1

_SET_SCHEMA = f"doc_id long, {linking.SET_COLUMNS}, segments array<array<long>>"


class SimilarityJoinResult(NamedTuple):
    """Full join output. Documents with identical sets form a class, identified by its lowest id."""

    members: DataFrame
    """``(doc_id, n_shingles, class_id, n_links)``: ``n_links`` counts other similar documents."""
    pairs: DataFrame
    """``(left_id, right_id, overlap, jaccard)``: each pair of similar classes, lower id first."""


def cluster_similar_documents(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    Each document is represented as its set of ``width``-word shingles, after lower-casing A-Z; a
    shorter document is a single shingle. Two documents are linked if their Jaccard similarity is
    at least ``percent / 100``, inclusive. ``component_id`` is the lowest ``doc_id`` in the
    connected component. Texts are never truncated.

    A null text, or one without words, has no shingles and no links. Duplicate rows each get the
    same result. Rows with a null ``doc_id`` are dropped, other columns are ignored, and empty
    input gives an empty result.
    """
    _validate_settings(width, percent)
    return materialize_final_result(
        docs.sparkSession, lambda: _assign_components(docs, width, percent)
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the rows of ``docs`` with the lowest id in their component, preserving all columns."""
    representatives = cluster_similar_documents(docs, width, percent).filter(
        "doc_id = component_id"
    )
    return docs.join(
        representatives, docs["doc_id"] == representatives["doc_id"], "left_semi"
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> SimilarityJoinResult:
    """Return every link defined by :func:`cluster_similar_documents`, with its exact similarity.

    Exact duplicates are not expanded into pairs, but ``n`` distinct, mutually similar texts have
    ``n * (n - 1) / 2`` links, and all are returned. For deduplication, connected components are
    far cheaper.

    Null and empty texts form singleton classes without links. Duplicate rows each get the same
    result and count as one document; rows with the same id but different sets are treated
    separately. Rows with a null ``doc_id`` are dropped, other columns are ignored, and empty input
    gives empty results.
    """
    _validate_settings(width, percent)
    combined = materialize_final_result(
        docs.sparkSession, lambda: _find_members_and_pairs(docs, width, percent)
    )
    return SimilarityJoinResult(
        combined.filter("doc_id IS NOT NULL").select(
            "doc_id", "n_shingles", "class_id", "n_links"
        ),
        combined.filter("doc_id IS NULL").select(
            "left_id", "right_id", "overlap", "jaccard"
        ),
    )


def _validate_settings(width: int, percent: int) -> None:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")


def _find_members_and_pairs(docs: DataFrame, width: int, percent: int) -> DataFrame:
    sets = materialize_final_result(
        docs.sparkSession,
        lambda: _build_shingle_sets(docs, width, percent),
        LARGE_ROW_PARQUET_OPTIONS,
    )
    candidates = sets.filter("digest IS NOT NULL")
    classes, links = linking.find_all_links(
        candidates, partial(_sum_partial_overlaps, candidates), percent
    )
    copy_counts = candidates.groupBy("digest", "size").agg(
        F.count_distinct("doc_id").alias("copies")
    )
    classes = materialize(classes.join(copy_counts, "digest"))
    node_attrs = classes.select("node", F.struct("first_doc", "size", "copies"))
    links = lookup_join(
        lookup_join(links, node_attrs.toDF("src", "a"), "src"),
        node_attrs.toDF("dst", "b"),
        "dst",
    )
    pairs = links.selectExpr(
        "least(a.first_doc, b.first_doc) AS left_id",
        "greatest(a.first_doc, b.first_doc) AS right_id",
        "overlap",
        "overlap / (a.size + b.size - overlap) AS jaccard",
    )
    neighbour_counts = (
        links.selectExpr("stack(2, src, b.copies, dst, a.copies) AS (node, partners)")
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )
    link_counts = classes.join(neighbour_counts, "node", "left").selectExpr(
        "digest", "first_doc", "copies - 1 + nvl(partners, 0) AS n_links"
    )
    members = lookup_join(sets, link_counts, "digest").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "nvl(first_doc, doc_id) AS class_id",
        "nvl(n_links, 0) AS n_links",
    )
    return members.unionByName(pairs, allowMissingColumns=True)


def _assign_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    sets = materialize_final_result(
        docs.sparkSession,
        lambda: _build_shingle_sets(docs, width, percent),
        LARGE_ROW_PARQUET_OPTIONS,
    )
    candidates = sets.filter("digest IS NOT NULL")
    representatives = linking.find_first_documents(
        candidates, partial(_sum_partial_overlaps, candidates), percent
    )
    return sets.join(representatives, "item", "left").selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(first_doc, doc_id) AS component_id"
    )


def _build_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    blocks = WordBlocks(
        docs.selectExpr("bigint(doc_id)", "text").filter("doc_id IS NOT NULL")
    )
    frequencies = blocks.tally(partial(_extract_shingles, width))
    build_sets = partial(
        _build_ordered_sets, width, percent, arrow_schema(_SET_SCHEMA).names
    )
    sets = blocks.map([frequencies], build_sets, _SET_SCHEMA)
    return sets.withColumn("item", F.monotonically_increasing_id())


def _sum_partial_overlaps(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    segments = sets.select("item", F.explode("segments").alias("segment")).withColumn(
        "fragment", F.shiftright(F.col("segment")[0], _FRAGMENT_BITS)
    )
    src_segments = lookup_join(
        pairs, segments.toDF("src", "ours", "fragment"), "src", "inner"
    )
    segment_pairs = lookup_join(
        src_segments,
        segments.toDF("dst", "theirs", "fragment"),
        ["dst", "fragment"],
        "inner",
    )
    return (
        segment_pairs.groupBy("src", "dst", "needed")
        .agg(F.sum(F.size(F.array_intersect("ours", "theirs"))).alias("overlap"))
        .filter("overlap >= needed")
    )


def _extract_shingles(width: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    ngrams, _ = shingles(block.words, block.counts, width)
    return ngrams, np.ones(len(ngrams), np.int64)


def _build_ordered_sets(
    width: int,
    percent: int,
    columns: list[str],
    block: Block,
    aggregates: BlockAggregates,
) -> Columns:
    """Return each document's set size, plus the set if enough of it occurs in other documents."""
    shingle_counts = np.where(
        block.counts > 0, (block.counts - width + 1).clip(min=1), 0
    )
    doc_ngram_groups = HashGroups(
        combine_hashes(aggregates.keys, get_row_indices(shingle_counts).view(np.uint64))
    )
    is_first = doc_ngram_groups.is_first()
    sizes = row_sums(is_first, shingle_counts)
    ngrams = aggregates.keys[is_first]
    frequencies = aggregates.totals[is_first]
    frequencies[
        frequencies == doc_ngram_groups.spread(doc_ngram_groups.sizes)[is_first]
    ] = 0
    shared_counts = row_sums(frequencies > 0, sizes)

    rows = [
        {"doc_id": doc_id, "size": size}
        for doc_id, size in zip(block.column("doc_id"), sizes)
    ]
    offsets = sizes_to_offsets(sizes)
    for i in np.flatnonzero((sizes > 0) & (100 * shared_counts >= percent * sizes)):
        doc_slice = slice(offsets[i], offsets[i + 1])
        rows[i] |= _build_ordered_set(
            ngrams[doc_slice], frequencies[doc_slice], percent
        )
    return {name: [row.get(name) for row in rows] for name in columns}


def _build_ordered_set(
    ngrams: np.ndarray, frequencies: np.ndarray, percent: int
) -> dict[str, Any]:
    """Sort one document's n-grams and compute its prefix and segments.

    N-grams unique to this document are passed with frequency 0; they sort first and are not stored.

    If two sets need an overlap of ``i``, at least ``i - 1`` n-grams follow their first common one.
    The required overlap is ``percent`` of a set's size against any other set, and higher against
    one of equal or greater size.
    """
    frequency_classes = np.frexp(frequencies)[1].astype(np.int64)
    sort_keys = frequency_classes << _HASH_BITS | (ngrams >> 64 - _HASH_BITS).view(
        np.int64
    )
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    size = len(sort_keys)
    n_unshared = np.count_nonzero(frequencies == 0)
    prefix_len = size * (100 - percent) // 100 + 1
    short_prefix_len = size * (100 - percent) // (100 + percent) + 1
    shared_keys = sort_keys[n_unshared:]
    return linking.summarize_set(sort_keys, shared_keys) | {
        "buckets": sort_keys[n_unshared:prefix_len],
        "leading": short_prefix_len - n_unshared,
        "centrality": frequencies[order[:prefix_len]].sum(),
        "segments": np.split(
            shared_keys, np.flatnonzero(np.diff(shared_keys >> _FRAGMENT_BITS)) + 1
        ),
    }
