"""Graph algorithms over edge lists ``(src, dst)`` of 64-bit node ids.

There is no depth limit. Pointer jumping halves paths in each iteration, so a chain of length n
takes about log n iterations rather than n. Each iteration uses only joins and partial aggregates,
and is checkpointed before the next begins. Adjacency lists are never collected, so node degree is
unbounded. Checkpoints are deleted once later iterations supersede them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.columns import union_by_name
from stowline.operators.joins import lookup_join
from stowline.session import run_concurrently
from stowline.sources.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_count,
    materialize_measured,
)

DistanceAggregator = Callable[[Column | str], Column]

# Shortcut a node only if its in-degree or out-degree is at most this value. Shortcutting a hub
# with high degree on both sides would produce the cross product of its neighbours.
_MAX_SHORTCUT_DEGREE = 4


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that appears in an edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS src", "src AS dst")


def shortest_distances(edges: DataFrame, initial_distances: DataFrame) -> DataFrame:
    """Propagate initial ``(node, goal, distance)`` rows to every node that can reach them.

    A node's distance to a goal is one more than the minimum distance among its successors.
    """
    return _propagate_min_distances(
        edges.selectExpr("src", "dst", "1L AS length"), initial_distances
    )


def longest_depths(edges: DataFrame) -> DataFrame:
    """Return ``(node, depth)``: each node's longest outgoing path, or null if it reaches a cycle."""
    weighted_edges = edges.selectExpr("src", "dst", "1L AS length")
    depths = get_nodes(edges).selectExpr("node", "0 AS goal", "0L AS distance")
    checkpoints = IterationCheckpoints(edges.sparkSession, kept=1)
    prev_active_count = None
    while True:
        updates = _relax_distances(depths, weighted_edges, F.max).drop(
            "improved"
        ), _shortcut_edges(weighted_edges, F.max)
        write_tasks = [partial(materialize, df) for df in updates]
        with checkpoints.next():
            depths, weighted_edges = run_concurrently(edges.sparkSession, write_tasks)
        active_nodes = weighted_edges.selectExpr(
            "src AS node", "true AS unfinished"
        ).distinct()
        active_count = active_nodes.count()
        # Each iteration finishes at least the shallowest node, until all active nodes reach a cycle.
        if active_count in (0, prev_active_count):
            break
        prev_active_count = active_count
    return depths.join(active_nodes, "node", "left").selectExpr(
        "node", "if(unfinished, NULL, distance) AS depth"
    )


def find_cycle_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that lies on a directed cycle.

    Each node is labeled with the minimum rank among its descendants and among its ancestors. Nodes
    on the same cycle share both labels, so edges whose endpoints differ are dropped. If the two
    labels are equal, the edge is on a cycle through the node with that rank. The remaining graph
    is re-ranked and the process repeats.
    """
    cycle_node_dfs = [get_nodes(edges).limit(0)]
    edges, undecided_count = materialize_with_count(edges)
    for attempt in count():
        if not undecided_count:
            return union_by_name(cycle_node_dfs)
        # Ids mostly follow edge direction, which makes them the best initial ranking.
        rank = F.xxhash64(F.lit(attempt), "node") if attempt else F.col("node")
        ranks = _find_min_reachable_ranks(edges, rank)
        ranked_edges = lookup_join(edges, ranks.withColumnRenamed("node", "src"), "src")
        dst_ranks = ranks.withColumnRenamed("node", "dst")
        candidate_edges, undecided_count = materialize_measured(
            lookup_join(ranked_edges, dst_ranks, dst_ranks.columns, "left_semi"),
            F.expr("count_if(ahead <> behind)"),
        )
        cycle_node_dfs.append(get_nodes(candidate_edges.filter("ahead = behind")))
        edges = candidate_edges.filter("ahead <> behind").select("src", "dst")


def _find_min_reachable_ranks(edges: DataFrame, rank: Column) -> DataFrame:
    """Return ``(node, ahead, behind)``: the minimum rank reachable forward and backward."""
    initial_ranks = get_nodes(edges).select(
        "node", F.lit(0).alias("goal"), rank.alias("distance")
    )

    def propagate_min_rank(directed_edges: DataFrame, output_col: str) -> DataFrame:
        weighted_edges = directed_edges.selectExpr("src", "dst", "0L AS length")
        return _propagate_min_distances(weighted_edges, initial_ranks).selectExpr(
            "node", f"distance AS {output_col}"
        )

    forward_ranks, backward_ranks = run_concurrently(
        edges.sparkSession,
        [
            lambda: propagate_min_rank(edges, "ahead"),
            lambda: propagate_min_rank(reverse_edges(edges), "behind"),
        ],
    )
    return forward_ranks.join(backward_ranks, "node")


def _propagate_min_distances(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Propagate minimum distances along weighted edges until convergence.

    A node with no outgoing edges left is finalized: later iterations read its rows but don't update
    them. Shortcut edges don't depend on the distances, so they are computed one iteration ahead.
    """

    def materialize_shortcuts(current_edges: DataFrame) -> tuple[DataFrame, int]:
        return materialize_with_count(_shortcut_edges(current_edges, F.min))

    finalized_dfs: list[DataFrame] = []
    checkpoints = IterationCheckpoints(edges.sparkSession, kept=2)
    with checkpoints.next():
        next_edges, next_edge_count = materialize_shortcuts(edges)
    while next_edge_count:
        active_nodes = next_edges.selectExpr("src AS node", "true AS linked").distinct()
        flagged_distances = lookup_join(
            _relax_distances(distances, edges, F.min, finalized_dfs),
            active_nodes,
            "node",
        )
        relax_task = partial(
            materialize_measured, flagged_distances, F.count_if("improved")
        )
        retain_tasks = [partial(checkpoints.retain, df) for df in finalized_dfs[-1:]]
        with checkpoints.next():
            (relaxed_distances, improved_count), shortcut_result, *retained_dfs = (
                run_concurrently(
                    edges.sparkSession,
                    [
                        relax_task,
                        partial(materialize_shortcuts, next_edges),
                        *retain_tasks,
                    ],
                )
            )
        finalized_dfs[-1:] = retained_dfs
        finalized_dfs.append(
            relaxed_distances.filter("linked IS NULL").select(distances.columns)
        )
        distances = relaxed_distances.filter("linked").select(distances.columns)
        if not improved_count:
            return union_by_name([*finalized_dfs, distances])
        edges, (next_edges, next_edge_count) = next_edges, shortcut_result
    last_distances = materialize(
        _relax_distances(distances, edges, F.min, finalized_dfs).drop("improved")
    )
    return union_by_name([*finalized_dfs, last_distances])


def _relax_distances(
    distances: DataFrame,
    edges: DataFrame,
    agg_func: DistanceAggregator,
    finalized_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Run one round of edge relaxation and flag each distance that ``improved``.

    Invariant: a node's final distance is the best of its current distance and the final distances
    via its outgoing edges. Once it has merged its successors' current distances, its edges can
    bypass them. Only walks that keep traversing a cycle can overflow; their lengths become null.
    """
    dst_distances = union_by_name([distances, *finalized_dfs]).withColumnRenamed(
        "node", "dst"
    )
    candidate_distances = lookup_join(edges, dst_distances, "dst", "inner").selectExpr(
        "src AS node", "goal", "try_add(distance, length) AS distance"
    )
    return (
        distances.withColumn("before", F.col("distance"))
        .unionByName(candidate_distances, allowMissingColumns=True)
        .groupBy("node", "goal")
        .agg(
            agg_func("distance").alias("distance"),
            (~agg_func("distance").eqNullSafe(agg_func("before"))).alias("improved"),
        )
    )


def _shortcut_edges(edges: DataFrame, agg_func: DistanceAggregator) -> DataFrame:
    hub_nodes = (
        edges.select(F.posexplode(F.array("src", "dst")).alias("side", "node"))
        .groupBy("node")
        .agg(F.expr("least(count_if(side = 0), count_if(side = 1)) AS width"))
        .filter(F.col("width") > _MAX_SHORTCUT_DEGREE)
    )
    next_hops = edges.selectExpr("src AS dst", "dst AS beyond", "length AS further")
    if not hub_nodes.isEmpty():
        # Use a zero-length self-loop as a hub's only next hop, so its incoming edges are unchanged.
        self_loops = hub_nodes.selectExpr(
            "node AS dst", "node AS beyond", "0L AS further"
        )
        next_hops = lookup_join(next_hops, self_loops, "dst", "left_anti").unionByName(
            self_loops
        )
    return (
        lookup_join(edges, next_hops, "dst", "inner")
        .groupBy("src", F.col("beyond").alias("dst"))
        .agg(agg_func(F.try_add("length", "further")).alias("length"))
    )
