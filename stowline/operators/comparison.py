"""Data reconciliation: check that two sets of tables contain the same rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from stowline.operators.columns import union_by_name


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position and ``null_count``, along with its table's ``row_count``."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        null_count_exprs = ", ".join(
            f"count_if(`{column}` IS NULL)" for column in df.columns
        )
        return (
            df.selectExpr(
                "count(*) AS row_count", f"array({null_count_exprs}) AS nulls"
            )
            .select(
                "row_count", F.posexplode("nulls").alias("column_pos", "null_count")
            )
            .select(
                F.lit(table_name).alias("table_name"),
                F.get(F.lit(df.columns), "column_pos").alias("column_name"),
                "column_pos",
                "row_count",
                "null_count",
            )
        )

    return union_by_name(
        profile_table(table_name, df) for table_name, df in tables.items()
    )


def differing_rows(
    left: Mapping[str, DataFrame], right: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows present on only one side, including duplicates, for each non-empty table.

    Rows are compared by a 96-bit digest, so only a few bytes per row are shuffled.
    """
    signed_df = union_by_name(
        _hash_rows(side[table_name]).withColumns(
            {"table_name": F.lit(table_name), "sign": F.lit(sign)}
        )
        for table_name in left
        for side, sign in ((left, 1), (right, -1))
    )
    return (
        signed_df.groupBy("table_name", "digest", "check")
        .agg(F.abs(F.sum("sign")).alias("unmatched"))
        .groupBy("table_name")
        .agg(F.sum("unmatched").alias("differing_rows"))
    )


def _hash_rows(df: DataFrame) -> DataFrame:
    # Spark's hash functions skip nulls, so null positions must be encoded explicitly.
    hash_args = ", ".join(
        (
            f"`{field.name}` IS NULL, `{field.name}`"
            if isinstance(field.dataType, AtomicType)
            else f"to_json(array(`{field.name}`))"
        )
        for field in df.schema
    )
    return df.selectExpr(
        f"xxhash64({hash_args}) AS digest", f"hash({hash_args}) AS check"
    )
