"""Row numbers, surrogate keys and running totals, without a single-partition window."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.operators.columns import union_by_name
from stowline.sources.scratch import materialize, materialize_with_count

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33
# Upper bound that generated keys never reach.
MAX_REACHABLE_ID = 2**62


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


def number_rows(df: DataFrame, output_col: str, after: int = 0) -> NumberedRows:
    """Assign consecutive row numbers in the current row order, starting at ``after + 1``.

    Sort the input first to control the order. Each task numbers its own rows, the rows are
    materialized, and each partition is then offset by the row count of the preceding partitions.
    Materializing keeps the numbers stable for all downstream consumers, even after executor loss.
    """
    return _number_leading_rows(df, F.lit(True), output_col, after)


def number_rows_where(
    df: DataFrame, condition: Column, order_by: Sequence[str], output_col: str
) -> NumberedRows:
    """Number and count the rows matching ``condition``, from 1 by ``order_by``. Others get null."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(
        condition.desc(), *order_by
    )
    return _number_leading_rows(sorted_df, condition, output_col, 0)


def materialize_with_row_ids(df: DataFrame) -> NumberedRows:
    """Materialize the rows with a unique ``row_id`` that distinguishes even exact duplicates."""
    with_ids_df = df.withColumn("row_id", F.monotonically_increasing_id())
    return NumberedRows(*materialize_with_count(with_ids_df))


def highest(df: DataFrame, *columns: str) -> list[int]:
    """Return the maximum of each key column, or 0 if it has no values. New keys start above it."""
    return [
        value or 0 for value in df.agg(*(F.max(column) for column in columns)).first()
    ]


def max_referenced_id(foreign_key_dfs: Iterable[DataFrame]) -> int:
    """Return the maximum id across single-column DataFrames of possibly dangling foreign keys.

    Ids at or above :data:`MAX_REACHABLE_ID` are ignored: generated keys never reach them, and
    starting above them could overflow.
    """
    ids_df = union_by_name(df.toDF("id") for df in foreign_key_dfs)
    return highest(ids_df.filter(F.col("id") < MAX_REACHABLE_ID), "id")[0]


def materialize_range_partitions(df: DataFrame, order_by: str) -> DataFrame:
    """Range-partition evenly by ``order_by`` and materialize with the partition id as ``stretch``."""
    return materialize(
        df.repartitionByRange(order_by).withColumn("stretch", F.spark_partition_id())
    )


def with_exclusive_running_sum(
    df: DataFrame, keys: Sequence[str], order_by: str, value: Column, output_col: str
) -> DataFrame:
    """Add the running sum of ``value`` per key, excluding the current row.

    Rows are ordered by ``stretch``, the partition id from :func:`materialize_range_partitions`,
    and then by ``order_by``. One window sums within each range partition and a second sums the
    partition totals, so a hot key is never sorted in a single task.
    """
    group_cols = [*keys, "stretch"]
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*keys).orderBy("stretch").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*group_cols).orderBy(order_by).rangeBetween(*preceding_frame)
    )
    offsets_df = (
        df.groupBy(*group_cols)
        .agg(F.sum(value).alias("_total"))
        .select(
            *group_cols, F.sum("_total").over(preceding_partitions).alias("_carried")
        )
        .filter("_carried <> 0")
    )
    zero = F.lit(0)
    running_sum = F.coalesce("_carried", zero) + F.coalesce(
        F.sum(value).over(preceding_rows), zero
    )
    return df.join(offsets_df, group_cols, "left").select(
        *df.columns, running_sum.alias(output_col)
    )


def _number_leading_rows(
    df: DataFrame, condition: Column, output_col: str, after: int
) -> NumberedRows:
    """Number the rows matching ``condition``, which must come first in each partition."""
    materialized_df = materialize(
        df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.expr(f"int(shiftright({output_col}, {_ROW_BITS}))")
    partition_counts = dict(
        materialized_df.filter(condition).groupBy(partition_id).count().collect()
    )
    ordered_counts = [
        partition_counts.get(index, 0)
        for index in range(max(partition_counts, default=0))
    ]
    offsets_json = json.dumps(list(accumulate(ordered_counts, initial=after + 1)))
    offset = F.get(F.from_json(F.lit(offsets_json), "array<bigint>"), partition_id)
    row_number = F.when(condition, offset + F.expr(f"{output_col} % {2**_ROW_BITS}"))
    return NumberedRows(
        materialized_df.withColumn(output_col, row_number),
        sum(partition_counts.values()),
    )
