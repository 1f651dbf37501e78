"""Insert, update and delete operations for tables in a ``TableStore``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.constraints import Constraints, flag
from stowline.operators.joins import lookup_join
from stowline.operators.numbering import highest, number_rows
from stowline.sources.scratch import materialize
from stowline.sources.store import TableStore


@dataclass(frozen=True)
class Update:
    """Set columns to constants or expressions in rows that match a condition."""

    where: Column
    assignments: Mapping[str, Any]


@dataclass(frozen=True)
class Delete:
    """Delete rows that match a condition. Rows where the condition is null are kept."""

    where: Column


def apply_and_publish(
    df: DataFrame,
    statements: Sequence[Update | Delete],
    store: TableStore,
    table_name: str,
) -> list[int]:
    """Apply statements in order and publish the result as the new version of ``table_name``.

    Returns the number of rows affected by each statement. The data is written once, without a
    shuffle, regardless of the number of statements.
    """
    version = store.version_of(df)
    updated_df = df.withColumn("_deleted", F.lit(False))
    flag_cols = [f"_touched_{i}" for i in range(len(statements))]
    for flag_col, statement in zip(flag_cols, statements):
        updated_df = updated_df.withColumn(
            flag_col, statement.where.eqNullSafe(True) & ~F.col("_deleted")
        )
        assignments = (
            statement.assignments
            if isinstance(statement, Update)
            else {"_deleted": True}
        )
        updated_df = updated_df.withColumns(
            {
                column: F.when(
                    F.col(flag_col),
                    F.lit(value).cast(updated_df.schema[column].dataType),
                ).otherwise(F.col(column))
                for column, value in assignments.items()
            }
        )
    affected_counts = (
        list(updated_df.agg(*map(F.count_if, flag_cols)).first()) if flag_cols else []
    )
    result_df = updated_df.filter("NOT _deleted").select(*df.columns)
    store.commit(replace={table_name: result_df}, based_on=version)
    return affected_counts


def align_to_schema(target_df: DataFrame, df: DataFrame) -> DataFrame:
    """Align ``df`` to the columns of ``target_df`` by name, filling missing columns with null."""
    return (
        target_df.limit(0)
        .unionByName(df, allowMissingColumns=True)
        .select(*target_df.columns)
    )


def assign_surrogate_keys(target_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Assign consecutive keys to ``df`` in row order, starting after ``target_df``'s maximum key."""
    (max_key,) = highest(target_df, key)
    return number_rows(df, key, after=max_key).rows


def insert(
    df: DataFrame, store: TableStore, table_name: str, key: str | None = None
) -> DataFrame:
    """Append ``df`` and return the inserted rows, generating the surrogate ``key`` if given."""
    version = store.version()
    target_df = store.read(table_name)
    inserted_df = assign_surrogate_keys(target_df, df, key) if key else df
    store.commit(
        append={table_name: align_to_schema(target_df, inserted_df)}, based_on=version
    )
    return inserted_df


def insert_valid_batches(
    df: DataFrame,
    batch_col: str,
    constraints: Constraints,
    store: TableStore,
    table_name: str,
    key: str,
) -> DataFrame:
    """Insert only the batches whose rows all satisfy ``constraints``, generating surrogate keys.

    Rows with the same ``batch_col`` value, including null, form a batch. Rejected batches go to
    ``<table_name>_refused`` with invalid rows flagged. Returns all input rows with those flags.
    """
    version = store.version()
    target_df = store.read(table_name)
    flagged_df = materialize(flag(df, constraints, target_df))
    batched_df = flagged_df.withColumn("_batch", F.struct(batch_col))
    invalid_batches_df = (
        batched_df.filter("problem IS NOT NULL").select("_batch").distinct()
    )
    accepted_df = assign_surrogate_keys(
        target_df,
        lookup_join(batched_df, invalid_batches_df, "_batch", "left_anti"),
        key,
    )
    rejected_df = lookup_join(
        batched_df, invalid_batches_df, "_batch", "left_semi"
    ).drop("_batch")
    appends = {
        table_name: align_to_schema(target_df, accepted_df),
        f"{table_name}_refused": rejected_df,
    }
    store.commit(append=appends, based_on=version)
    return flagged_df
