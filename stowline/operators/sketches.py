"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^12 registers: at most 4 KiB per sketch and a standard error of 1.6%.
_DISTINCT_PRECISION = 12

# A frequent-items sketch with k counters has a maximum error of this factor times (rows / k).
_FREQUENCY_ERROR_FACTOR = 3.5

# Sketches are merged in two stages so that the final task receives at most this many.
_MERGE_FAN_IN = 256


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's row count (``rows``) and a HyperLogLog ``sketch`` of its values."""
    # Hash the values first, because the sketch would skip empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(value_col), _DISTINCT_PRECISION)
    return df.groupBy(*keys).agg(F.count("*").alias("rows"), sketch.alias("sketch"))


def estimate_distinct(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up :func:`build_distinct_sketches` output by ``keys`` and estimate distinct counts.

    A value that appears in several of the merged sketches is counted once.
    """
    return sketches_df.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def compute_approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    error: float,
) -> DataFrame:
    """Compute approximate quantiles per group, within a rank error of ``error``.

    Also returns the exact row count (``rows``), minimum (``lowest``) and maximum (``highest``).
    """
    aggregated_df = df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
        F.percentile_approx(
            value_col, list(quantiles.values()), math.ceil(1 / error)
        ).alias("_found"),
    )
    quantile_cols = {
        name: F.get("_found", index) for index, name in enumerate(quantiles)
    }
    return aggregated_df.withColumns(quantile_cols).drop("_found")


def find_frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return the values whose ``estimated_rows`` exceed ``share`` of the non-null ``total_rows``.

    Runs in a single scan with constant memory. Each estimate is accurate to within ``error``
    times the total.
    """
    num_counters = math.ceil(_FREQUENCY_ERROR_FACTOR / error)
    partial_sketches_df = (
        df.filter(F.isnotnull(column))
        .groupBy(F.spark_partition_id() % _MERGE_FAN_IN)
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {num_counters}) AS sketch"),
            F.count("*").alias("rows"),
        )
    )
    # The grouping key is always true. A global aggregation would fail on empty input.
    merged_df = partial_sketches_df.groupBy(F.col("rows") > 0).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return (
        merged_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_counters}))", "total_rows"
        )
        .toDF(column, "estimated_rows", "total_rows")
        .filter(F.col("estimated_rows") > F.col("total_rows") * share)
    )
