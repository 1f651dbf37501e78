"""Graph traversals and audits over the lineage table ``(entity_id, parent_id)``.

The table may contain duplicate edges, nulls, self-loops, cycles and ids missing from the inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.numbers import valid_size_or_null
from stowline.operators import graph
from stowline.operators.components import connected_components
from stowline.operators.joins import lookup_join, with_counts
from stowline.plans.storage.names import is_live
from stowline.sources.scratch import materialize

BALANCE_TOLERANCE = 0.01


def get_parent_edges(relationship: DataFrame) -> DataFrame:
    """Return distinct child (``src``) to parent (``dst``) edges, excluding nulls and self-loops."""
    edges = relationship.selectExpr("entity_id AS src", "parent_id AS dst")
    return edges.filter("src <> dst").distinct()


def find_ancestors(relationship: DataFrame) -> DataFrame:
    """Return all transitive ancestors of each storage, with the shortest distance to each."""
    edges = materialize(get_parent_edges(relationship))
    direct_parents = edges.selectExpr("src AS node", "dst AS goal", "1L AS distance")
    ancestors = graph.shortest_distances(edges, direct_parents).filter("node <> goal")
    non_root_nodes = edges.selectExpr("src AS goal", "true AS has_parent").distinct()
    return lookup_join(ancestors, non_root_nodes, "goal").selectExpr(
        "node AS entity_id",
        "goal AS ancestor_id",
        "int(distance) AS distance",
        "has_parent IS NULL AS is_origin",
    )


def find_families(relationship: DataFrame, inventory: DataFrame) -> DataFrame:
    """Assign each storage to a family, its connected component in the lineage graph."""
    storages = inventory.select(
        F.col("entity_id").alias("node"), is_live().alias("live")
    )
    components = connected_components(get_parent_edges(relationship))
    component_stats = (
        components.join(storages, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("family_id"),
            F.count("*").alias("family_size"),
            F.count_if("live").alias("live_count"),
        )
    )
    isolated_nodes = storages.join(components, "node", "left_anti")
    return (
        lookup_join(components, component_stats, "component", "inner")
        .selectExpr("node AS entity_id", "family_id", "family_size", "live_count")
        .union(isolated_nodes.selectExpr("node", "node", "1L", "bigint(live)"))
    )


def find_current_successors(relationship: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each retired parent's first live descendants, or one null row if it has none."""
    live_storages = inventory.filter(is_live())
    child_edges = graph.reverse_edges(get_parent_edges(relationship))
    edges_from_retired = lookup_join(
        child_edges, live_storages.selectExpr("entity_id AS src"), "src", "left_anti"
    )
    edges = materialize(
        lookup_join(
            edges_from_retired,
            live_storages.selectExpr("entity_id AS dst", "true AS ends_live"),
            "dst",
        )
    )
    successors = graph.shortest_distances(
        edges.filter("ends_live IS NULL"),
        edges.filter("ends_live").selectExpr(
            "src AS node", "dst AS goal", "1L AS distance"
        ),
    )
    retired_nodes = edges.selectExpr("src AS node").distinct()
    without_successors = retired_nodes.join(
        successors.select("node").distinct(), "node", "left_anti"
    )
    return successors.unionByName(
        without_successors, allowMissingColumns=True
    ).selectExpr(
        "node AS retired_id", "goal AS successor_id", "int(distance) AS distance"
    )


def compute_generations(relationship: DataFrame) -> DataFrame:
    """Compute each storage's topological depth, which is null on or downstream of a cycle."""
    edges = materialize(get_parent_edges(relationship))
    depths = graph.longest_depths(edges)
    unordered_nodes = depths.filter("depth IS NULL").selectExpr("node AS dst")
    cycle_nodes = graph.find_cycle_nodes(
        lookup_join(edges, unordered_nodes, "dst", "left_semi")
    )
    node_states = depths.join(
        cycle_nodes.withColumn("on_cycle", F.lit(True)), "node", "left"
    )
    return with_counts(
        node_states, "node", parent_count=edges.selectExpr("src AS node")
    ).selectExpr(
        "node AS entity_id",
        """CASE WHEN on_cycle THEN 'on_cycle'
                WHEN depth IS NULL THEN 'below_cycle'
                ELSE 'ordered' END AS state""",
        "int(depth) AS generation",
        "parent_count",
    )


def check_capacity_balance(relationship: DataFrame, inventory: DataFrame) -> DataFrame:
    """Check that each merged or split storage's capacity matches the sum of its pieces."""
    capacities = inventory.select(
        "entity_id", valid_size_or_null(F.col("disk_size_capacity_bytes"))
    )
    pieces = get_parent_edges(relationship).selectExpr(
        "stack(2, src, 'merge', dst, dst, 'split', src) AS (entity_id, kind, piece)"
    )
    piece_totals = (
        lookup_join(pieces, capacities.toDF("piece", "bytes"), "piece")
        .groupBy("entity_id", "kind")
        .agg(
            F.count("*").alias("piece_count"),
            F.count_if(F.isnull("bytes")).alias("unknown_pieces"),
            F.sum("bytes").alias("piece_bytes"),
        )
        .filter("piece_count > 1")
    )
    is_within_tolerance = (
        F.expr("abs(own_bytes - piece_bytes)") <= F.col("own_bytes") * BALANCE_TOLERANCE
    )
    return piece_totals.join(
        capacities.toDF("entity_id", "own_bytes"), "entity_id", "left"
    ).select(
        "entity_id",
        "kind",
        "piece_count",
        "unknown_pieces",
        "own_bytes",
        "piece_bytes",
        F.when(F.col("unknown_pieces") == 0, is_within_tolerance).alias("balanced"),
    )
