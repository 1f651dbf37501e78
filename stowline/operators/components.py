"""Connected components over an edge list ``(src, dst)`` of 64-bit node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.joins import lookup_join
from stowline.sources.scratch import materialize, materialize_with_count
from stowline.sources.shipping import ship_library

# Limits the input of a single task to about 4 MB.
MAX_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)``, ignoring edge direction. A component's id is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration re-ranks the nodes
    and merges each into its lowest-ranked neighbour, shrinking the graph by a constant factor. Once
    at most ``max_task_edges`` edges remain, a single task finishes the computation.
    """
    leaders_by_level = []
    edges, edge_count = materialize_with_count(edges.select("src", "dst"))
    while edge_count > max_task_edges:
        leaders_by_level.append(
            materialize(_select_leaders(edges, ranking=len(leaders_by_level)))
        )
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, leaders_by_level[-1])
        )
    ship_library(edges.sparkSession)
    components = materialize(
        edges.coalesce(1).mapInArrow(
            _label_local_components, "node long, component long"
        )
    )
    for leaders in reversed(leaders_by_level):
        leader_components = components.withColumnRenamed("node", "leader")
        labeled_nodes = lookup_join(leaders, leader_components, "leader")
        components = materialize(
            labeled_nodes.selectExpr("node", "nvl(component, leader) AS component")
        )
    return components


def _select_leaders(edges: DataFrame, ranking: int) -> DataFrame:
    incident_edges = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), "src", "dst"
    )
    src_rank, dst_rank = (
        F.xxhash64(F.lit(ranking), endpoint) for endpoint in ("src", "dst")
    )
    min_rank_endpoint = F.when(src_rank < dst_rank, F.col("src")).otherwise(
        F.col("dst")
    )
    return incident_edges.groupBy("node").agg(
        F.min_by(min_rank_endpoint, F.least(src_rank, dst_rank)).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, leaders.withColumnRenamed("node", endpoint), endpoint, "inner"
        )
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    return (
        edges.filter("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label components in memory with vectorized union-find (min-root hooking, path compression)."""
    edge_arrays = [np.column_stack(batch.columns) for batch in batches]
    if not edge_arrays:
        return
    nodes, node_indices = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    src, dst = node_indices.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
