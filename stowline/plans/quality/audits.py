"""Constraint definitions and data quality checks for the account and storage tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.operators import comparison, constraints
from stowline.operators.columns import union_by_name
from stowline.sources import catalog

Tables = Mapping[str, DataFrame]


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent: str
    parent_column: str = "id"
    only_where: str = "true"


MAX_TEXT_LENGTH = 191
REQUIRED_TEXT_COLUMNS = {
    "app_users": ("name", "email"),
    "org_roles": ("name",),
    "storage_inventory": ("organization_id", "identifier"),
}
CANDIDATE_KEYS = {
    "storage_requests": ("request_id",),
    "users_keys": ("user_id",),
    "roles_users": ("role_id", "user_id"),
    "storage_relationship": ("entity_id", "parent_id"),
}
FOREIGN_KEYS = (
    ForeignKey("app_users", "organization_id", "organizations"),
    ForeignKey("org_roles", "organization_id", "organizations"),
    ForeignKey("app_users", "invited_by_id", "app_users"),
    ForeignKey("roles_users", "user_id", "app_users"),
    ForeignKey("users_keys", "user_id", "app_users"),
    ForeignKey(
        "resource_settings",
        "resource_id",
        "app_users",
        only_where="resource_type = 'USER'",
    ),
    ForeignKey("roles_users", "role_id", "org_roles"),
    ForeignKey(
        "storage_inventory", "is_duplicate_of", "storage_inventory", "entity_id"
    ),
    ForeignKey("storage_relationship", "entity_id", "storage_inventory", "entity_id"),
    ForeignKey("storage_relationship", "parent_id", "storage_inventory", "entity_id"),
)


def find_text_violations(
    tables: Tables,
    required_columns: Mapping[str, Sequence[str]] = REQUIRED_TEXT_COLUMNS,
    max_length: int = MAX_TEXT_LENGTH,
) -> DataFrame:
    """Find required text values that are null or too long. The first column is the row id."""

    def check_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return constraints.text_violations(df, df.columns[0], columns, max_length)

    return union_by_name(
        _with_table_name(table, check_table(tables[table], columns))
        for table, columns in required_columns.items()
    )


def find_key_violations(
    tables: Tables, keys: Mapping[str, Sequence[str]] = CANDIDATE_KEYS
) -> DataFrame:
    """Find keys that are duplicated or contain a null, returned as ``key_1``, ``key_2``, etc."""
    max_key_columns = max(map(len, keys.values()))

    def check_table(table: str, key_columns: Sequence[str]) -> DataFrame:
        key_exprs = [*key_columns, *["NULL"] * (max_key_columns - len(key_columns))]
        return constraints.key_violations(tables[table], key_columns).selectExpr(
            *(f"{expr} AS key_{i}" for i, expr in enumerate(key_exprs, start=1)),
            "row_count",
            "problem",
        )

    return union_by_name(
        _with_table_name(table, check_table(table, key_columns))
        for table, key_columns in keys.items()
    )


def missing_parents(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Find foreign key values with no parent row, and count the rows referencing each."""

    def check_foreign_key(fk: ForeignKey) -> DataFrame:
        child_df = tables[fk.table].filter(fk.only_where)
        parent_df = tables[fk.parent].select(fk.parent_column)
        return constraints.missing_parents(child_df, fk.column, parent_df).select(
            F.lit(fk.column).alias("column_name"),
            F.col(fk.column).alias("missing_id"),
            "row_count",
        )

    return union_by_name(
        _with_table_name(fk.table, check_foreign_key(fk)) for fk in foreign_keys
    )


def verify_clone(spark: SparkSession, source_db: str, clone_db: str) -> DataFrame:
    """Profile each column of a cloned database, adding its table's ``differing_rows`` count."""
    cloned_tables = catalog.read_database_tables(spark, clone_db)
    diff_counts = comparison.differing_rows(
        catalog.read_database_tables(spark, source_db), cloned_tables
    )
    profile = comparison.profile_columns(cloned_tables)
    return profile.join(diff_counts, "table_name", "left").fillna(0, "differing_rows")


def _with_table_name(table: str, violations: DataFrame) -> DataFrame:
    return violations.select(F.lit(table).alias("table_name"), "*")
