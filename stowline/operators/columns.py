"""Column helpers and row-wise transformations."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats special characters literally."""
    return f"`{name.replace('`', '``')}`"


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed documents, so that each is evaluated once per row.

    With ``withColumn``, Catalyst inlines the expression into every predicate that it pushes down.
    The generator used here acts as a barrier to predicate pushdown.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(record)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def nan_to_null(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Replace NaN with null in every floating-point column.

    If ``count_as`` is given, add a column of that name with the number of values replaced per row.
    """
    float_cols = {
        field.name: df[quoted(field.name)]
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    }
    replacements = {
        name: F.when(~F.isnan(column), column) for name, column in float_cols.items()
    }
    if count_as:
        replacements[count_as] = sum(
            (F.isnan(c).cast("int") for c in float_cols.values()), F.lit(0)
        )
    return df.withColumns(replacements)
