"""Skew-resistant joins for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.columns import union_by_name

_SHARES_PER_TASK = 8


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup_df``. Join key types must match on both sides.

    Adaptive query execution splits a skewed join partition across tasks, but only if both sides
    come directly from a shuffle and no downstream operator relies on the join's partitioning. A
    lookup table just grouped by the key violates the first condition, and grouping the result by
    the key violates the second. Adding a hash of the key to the join keys gives the join its own
    partitioning, so both always hold. Spark still broadcasts a side that it measures to be small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types, right_types = (
        [df.schema[key].simpleString() for key in keys] for df in (rows, lookup_df)
    )
    if left_types != right_types:
        raise TypeError(f"Join keys differ in type: {left_types} and {right_types}")
    key_hash = F.xxhash64(*keys)
    hashed_lookup_df = lookup_df.withColumn("_route", key_hash)
    return (
        rows.withColumn("_route", key_hash)
        .join(hashed_lookup_df, ["_route", *keys], how)
        .drop("_route")
    )


def range_pruned_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join to a ``lookup_df`` that covers only a range of an integer key, such as recent ids.

    The key range is computed first. Rows outside it can't match and get nulls without a shuffle.
    """
    min_key, max_key = lookup_df.selectExpr(
        f"nvl(min({key}), 1)", f"nvl(max({key}), 0)"
    ).first()
    in_range = F.col(key).between(min_key, max_key)
    return union_by_name(
        [
            rows.filter(in_range).join(lookup_df, key, "left"),
            rows.filter(~in_range | F.isnull(key)),
        ]
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Sequence[object],
    salt_by: Column,
    how: str,
) -> DataFrame:
    """Run an inner or left join, salting a few ``hot_keys`` to spread their rows across all tasks.

    A hot key's rows are salted with a hash of ``salt_by``, and its ``lookup_df`` row is replicated
    for each salt value. This also helps when rows compress too well for Spark to detect the skew.
    """
    if not hot_keys:
        return rows.join(lookup_df, key, how)
    partition_count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_buckets = F.when(
        F.col(key).isin(list(hot_keys)), _SHARES_PER_TASK * partition_count
    ).otherwise(1)
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(salt_by), salt_buckets))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def with_counts(rows: DataFrame, key: str, **tables: DataFrame) -> DataFrame:
    """Add one column per table with its count of rows matching ``key``, or 0 if there are none.

    All tables are counted in a single shuffle, after partial aggregation.
    """
    tagged_df = union_by_name(
        df.select(key, F.lit(name).alias("_table")) for name, df in tables.items()
    )
    counts_df = tagged_df.groupBy(key).agg(
        *(F.count_if(F.col("_table") == name).alias(name) for name in tables)
    )
    return lookup_join(rows, counts_df, key).fillna(0, list(tables))
