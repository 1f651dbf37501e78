"""Cluster similar sets into connected components, starting from buckets of candidates.

A bucket may hold a third of the corpus, so its pairs are never fully materialized. Only the
components are needed, and a pair that is already connected can't change them:

1. Identical sets are deduplicated.
2. Each bucket's members are compared with its most central member, the *anchor*. This is linear
   and connects nearly every group of near-duplicates.
3. Members that are still in different components are joined in tiles of bounded size. An upper
   bound on their overlap prunes nearly all pairs inside the join, and the rest are verified
   exactly.

The components are therefore the same as if all pairs in every bucket had been compared. When the
edges themselves are needed, :func:`find_all_links` also runs connected members through the tiled
join.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.components import connected_components
from stowline.operators.joins import lookup_join
from stowline.sources.scratch import materialize, materialize_with_count

_TILE = 2048
_PARITY_WORDS = 8

# Schema of a table of sets, in addition to a unique ``item`` and the set's source ``doc_id``.
# Two sets are a candidate pair if the smaller one's ``leading`` buckets include any of the other's.
# The member of a bucket with the highest ``centrality`` is its anchor.
SET_COLUMNS = (
    "size long, digest binary, shared long, parity array<long>, "
    "buckets array<long>, leading long, centrality long"
)

# Filters distinct item pairs (src, dst, needed) to those with an overlap of at least ``needed``.
PairVerifier = Callable[[DataFrame], DataFrame]


def summarize_set(hashes: np.ndarray, shared: np.ndarray) -> dict[str, Any]:
    """Compute the first four ``SET_COLUMNS`` from a set's sorted hashes.

    ``shared`` holds the hashes that may also occur in other sets. ``parity`` has one bit per hash
    bin, set if the bin's count is odd. The Hamming distance between two parity bitmaps is a lower
    bound on the size of the sets' symmetric difference.
    """
    num_bits = 64 * _PARITY_WORDS
    parity_bits = np.bincount(shared % num_bits, minlength=num_bits) & 1
    return {
        "size": len(hashes),
        "digest": xxhash.xxh3_128_digest(hashes),
        "shared": len(shared),
        "parity": np.packbits(parity_bits).view(np.int64),
    }


def find_first_documents(
    sets: DataFrame, verify: PairVerifier, percent: int
) -> DataFrame:
    """Return ``(item, first_doc)`` with the lowest ``doc_id`` in each set's component.

    Candidates are linked if their Jaccard similarity is at least ``percent`` / 100.
    """
    classes, members = _build_classes_and_members(sets)
    components = connected_components(verify(_build_anchor_pairs(members, percent)))
    unresolved, unresolved_count = materialize_with_count(
        _find_unresolved_members(members, components)
    )
    if unresolved_count:
        pairs, pair_count = materialize_with_count(
            _generate_candidate_pairs(unresolved, sets, percent)
        )
        if pair_count:
            components = connected_components(
                verify(pairs).select("src", "dst").union(components)
            )
    class_components = materialize(_with_component(classes, components, "node"))
    first_docs = class_components.groupBy("component").agg(
        F.min("first_doc").alias("first_doc")
    )
    by_digest = lookup_join(
        class_components.drop("first_doc"), first_docs, "component", "inner"
    )
    return lookup_join(sets, by_digest, "digest", "inner").select("item", "first_doc")


def find_all_links(
    sets: DataFrame, verify: PairVerifier, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the classes of identical sets, ``(digest, node, first_doc)``, and all their edges.

    Each edge is an output row of ``verify``, whose ``src`` and ``dst`` are the nodes of two classes.
    """
    classes, members = _build_classes_and_members(sets)
    singletons = members.filter("n > 2").selectExpr(
        "bucket", "item", "leads", "item AS component", "false AS inside"
    )
    non_anchor_pairs = _generate_candidate_pairs(singletons, sets, percent)
    pairs = _build_anchor_pairs(members, percent).union(
        non_anchor_pairs.selectExpr("least(src, dst)", "greatest(src, dst)", "needed")
    )
    return classes, materialize(verify(materialize(pairs.distinct())))


def _build_classes_and_members(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical sets and bucket only each class's representative item, ``node``."""
    classes = materialize(
        sets.groupBy("digest").agg(
            F.min("item").alias("node"), F.min("doc_id").alias("first_doc")
        )
    )
    distinct_sets = sets.join(classes.selectExpr("node AS item"), "item", "left_semi")
    return classes, materialize(_join_bucket_anchors(distinct_sets))


def _join_bucket_anchors(sets: DataFrame) -> DataFrame:
    """Join each non-anchor bucket member to its bucket's anchor."""
    postings = sets.select(
        "item",
        "size",
        "leading",
        "centrality",
        F.posexplode("buckets").alias("place", "bucket"),
    )
    anchors = (
        postings.groupBy("bucket")
        .agg(
            F.max(F.struct("centrality", "item", "size")).alias("anchor"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return (
        lookup_join(postings, anchors, "bucket", "inner")
        .filter("item <> anchor.item")
        .selectExpr(
            "bucket", "item", "size", "place < `leading` AS leads", "anchor", "n"
        )
    )


def _build_anchor_pairs(members: DataFrame, percent: int) -> DataFrame:
    min_overlap = _min_required_overlap(F.col("size") + F.col("anchor.size"), percent)
    return (
        members.filter(F.least("size", "anchor.size") >= min_overlap)
        .select(
            F.least("item", "anchor.item").alias("src"),
            F.greatest("item", "anchor.item").alias("dst"),
            min_overlap.alias("needed"),
        )
        .distinct()
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, flagging those in the largest component."""
    candidates = members.filter("n > 2").select("bucket", "item", "leads")
    member_components = materialize(_with_component(candidates, components, "item"))
    largest_components = (
        member_components.groupBy("bucket", "component")
        .agg(F.count("*").alias("n"), F.max("leads").alias("led"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("n", "component"))["component"].alias("largest"),
            ((F.count("*") > 1) & F.max("led")).alias("is_open"),
        )
        .filter("is_open")
    )
    return lookup_join(
        member_components, largest_components, "bucket", "inner"
    ).selectExpr(
        "bucket", "item", "leads", "component", "component = largest AS inside"
    )


def _generate_candidate_pairs(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Generate cross-component candidate pairs within each bucket using a tiled join.

    Sets outside the bucket's largest component are paired with all members, and sets inside it
    only with those outside, so pairs within that component are never evaluated.
    """
    group_keys = ["bucket", "inside"]
    smaller_side = members.filter("leads")
    larger_side = members.withColumn(
        "inside", F.explode(F.expr("if(inside, array(false), array(false, true))"))
    )
    tile_counts = materialize(
        smaller_side.select(*group_keys, F.lit(True).alias("down"))
        .union(larger_side.select(*group_keys, F.lit(False)))
        .groupBy(*group_keys)
        .agg(
            F.ceil(F.count_if("down") / _TILE).alias("height"),
            F.ceil(F.count_if(~F.col("down")) / _TILE).alias("width"),
        )
        .filter("height > 0 AND width > 0")
    )
    sketches = sets.select("item", "size", "shared", "parity")

    def assign_tiles(
        df: DataFrame, alias: str, hashed_dim: str, replicated_dim: str
    ) -> DataFrame:
        return lookup_join(
            lookup_join(df, tile_counts, group_keys, "inner"), sketches, "item", "inner"
        ).select(
            *group_keys,
            F.pmod(F.xxhash64("item"), hashed_dim).alias(hashed_dim),
            F.explode(F.sequence(F.lit(0), F.col(replicated_dim) - 1)).alias(
                replicated_dim
            ),
            F.struct("item", "component", "size", "shared", "parity").alias(alias),
        )

    min_overlap = _min_required_overlap(F.col("a.size") + F.col("b.size"), percent)
    hamming_sql = " + ".join(
        f"bit_count(a.parity[{i}] ^ b.parity[{i}])" for i in range(_PARITY_WORDS)
    )
    max_overlap = F.expr(
        f"least(a.shared, b.shared, (a.shared + b.shared - ({hamming_sql})) div 2)"
    )
    return (
        assign_tiles(smaller_side, "a", "height", "width")
        .join(
            assign_tiles(larger_side, "b", "width", "height"),
            [*group_keys, "height", "width"],
        )
        .filter("a.component <> b.component")
        .filter("a.size < b.size OR (a.size = b.size AND a.item < b.item)")
        .filter(max_overlap >= min_overlap)
        .select(
            F.col("a.item").alias("src"),
            F.col("b.item").alias("dst"),
            min_overlap.alias("needed"),
        )
        .distinct()
    )


def _min_required_overlap(total_size: Column, percent: int) -> Column:
    """Return the smallest ``i`` with ``100 * i >= percent * (total_size - i)``, in integer math."""
    return F.call_function(
        "div", total_size * percent + 99 + percent, F.lit(100 + percent)
    )


def _with_component(rows: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    joined = lookup_join(rows, components.withColumnRenamed("node", node_col), node_col)
    return joined.withColumn("component", F.coalesce("component", node_col))
