"""First-come, first-served conflict resolution for requests that claim multiple unique names.

Given requests for {a}, {a, b} and {b}, serial processing accepts the first and third: the second
is rejected, so it claims nothing. Keeping only the earliest request per name gets this wrong, and
such dependency chains can be arbitrarily long. This module computes the serial result in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.columns import union_by_name
from stowline.operators.components import connected_components
from stowline.operators.joins import lookup_join
from stowline.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
)
from stowline.sources.shipping import ship_library

BLOCK_ROWS = 250_000


def find_rejected_requests(
    claims_df: DataFrame, turn: str, name: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the ``turn`` of each request rejected when processing in ascending ``turn`` order.

    ``claims_df`` has one row per request and name, with two flags. ``needs``: the request fails if
    an earlier accepted request claimed the name. ``claims``: the request takes the name if accepted.

    Only conflicting claims are processed, and no task receives a group larger than ``block_rows``.
    Above that size, joins first reject all requests blocked by one that is certain to be accepted,
    which eliminates hot keys. The rest are split into connected components and resolved in parallel.
    Components that are still too large are processed block by block, reading each block once.
    """
    keyed_df = claims_df.select(
        F.col(turn).alias("turn"),
        F.to_json(F.array(*name)).alias("name"),
        "needs",
        "claims",
    )
    conflicts_df, conflict_count = materialize_with_count(
        _filter_conflicting_claims(keyed_df)
    )
    if conflict_count <= block_rows:
        rejected_df = materialize(_settle_block(conflicts_df))
    else:
        rejected_df = union_by_name(
            _resolve_conflicts_at_scale(conflicts_df, block_rows)
        )
    return rejected_df.withColumnRenamed("turn", turn)


def _filter_conflicting_claims(claims_df: DataFrame) -> DataFrame:
    """Keep only the claims that can block, or be blocked by, another request."""
    turn_ranges_df = (
        claims_df.groupBy("name")
        .agg(
            F.expr("min(turn) FILTER (WHERE claims) AS first_claim"),
            F.expr("max(turn) FILTER (WHERE needs) AS last_need"),
        )
        .filter("first_claim < last_need")
    )
    return (
        lookup_join(claims_df, turn_ranges_df, "name", "inner")
        .filter("needs AND first_claim < turn OR claims AND turn < last_need")
        .select("turn", "name", "needs", "claims", "first_claim", "last_need")
    )


def _resolve_conflicts_at_scale(
    conflicts_df: DataFrame, block_rows: int
) -> Iterator[DataFrame]:
    blockable_df = conflicts_df.filter("needs AND first_claim < turn")
    undecided_df = blockable_df.selectExpr("turn AS first_claim").distinct()
    blocked_df = (
        lookup_join(blockable_df, undecided_df, "first_claim", "left_anti")
        .select("turn")
        .distinct()
    )
    yield (blocked_df := materialize(blocked_df))

    pending_df = conflicts_df.join(blocked_df, "turn", "left_anti").drop(
        "first_claim", "last_need"
    )
    remaining_df = materialize(_filter_conflicting_claims(pending_df))
    components_df = connected_components(
        remaining_df.selectExpr("turn AS src", "first_claim AS dst")
    )
    grouped_df = remaining_df.join(components_df.toDF("turn", "rivals"), "turn")
    size_flags_df = grouped_df.groupBy("rivals").agg(
        (F.count("*") > block_rows).alias("oversized")
    )
    flagged_df, oversized_count = materialize_measured(
        lookup_join(grouped_df, size_flags_df, "rivals"), F.count_if("oversized")
    )
    yield materialize(
        _resolve_partitioned_conflicts(
            flagged_df.filter("NOT oversized").repartition("rivals")
        )
    )
    if oversized_count:
        block_count = math.ceil(oversized_count / block_rows)
        yield from _resolve_conflicts_in_blocks(
            flagged_df.filter("oversized"), block_count
        )


def _resolve_conflicts_in_blocks(
    claims_df: DataFrame, block_count: int
) -> Iterator[DataFrame]:
    """Resolve blocks in ``turn`` order, carrying forward only claimed names that later blocks need."""
    partitioned_df = claims_df.repartitionByRange(block_count, "turn")
    blocks_df = materialize(partitioned_df.withColumn("block", F.spark_partition_id()))
    claimed_df = blocks_df.select("name", "last_need").limit(0)
    for block_id, last_turn in sorted(blocks_df.groupBy("block").max("turn").collect()):
        block_df = blocks_df.filter(F.col("block") == block_id)
        blocked_df = (
            block_df.filter("needs")
            .join(claimed_df, "name", "left_semi")
            .select("turn")
            .distinct()
        )
        rejected_df = materialize(
            blocked_df.union(
                _settle_block(block_df.join(blocked_df, "turn", "left_anti"))
            )
        )
        granted_df = (
            block_df.filter("claims")
            .join(rejected_df, "turn", "left_anti")
            .select(claimed_df.columns)
        )
        claimed_df = materialize(
            claimed_df.union(granted_df)
            .filter(F.col("last_need") > last_turn)
            .distinct()
        )
        yield rejected_df


def _settle_block(claims_df: DataFrame) -> DataFrame:
    return _resolve_partitioned_conflicts(
        claims_df.withColumn("rivals", F.lit(0)).repartition(1)
    )


def _resolve_partitioned_conflicts(claims_df: DataFrame) -> DataFrame:
    """Return the rejected turns. The input must be partitioned by conflict group (``rivals``)."""
    ship_library(claims_df.sparkSession)
    projected_df = claims_df.select("rivals", "turn", "name", "needs", "claims")
    return projected_df.sortWithinPartitions("rivals", "turn").mapInArrow(
        _reject_conflicting_requests, "turn bigint"
    )


def _reject_conflicting_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    rejected_turns = []
    for _, group_rows in groupby(rows, itemgetter(0)):
        claimed_names: set[str] = set()
        for turn, request_rows in groupby(group_rows, itemgetter(1)):
            request = [row[2:] for row in request_rows]
            if any(needs and name in claimed_names for name, needs, _ in request):
                rejected_turns.append(turn)
            else:
                claimed_names.update(name for name, _, claims in request if claims)
    yield pa.record_batch({"turn": pa.array(rejected_turns, pa.int64())})
