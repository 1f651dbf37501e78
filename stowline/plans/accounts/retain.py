"""Operations on the retain list, a text file of the users to keep with one email per line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.text import strip
from stowline.operators import graph
from stowline.operators.columns import quoted
from stowline.operators.joins import lookup_join
from stowline.sources.scratch import materialize
from stowline.sources.store import TableStore

# The column in each table that holds the owning user's id.
OWNER_COLUMNS = {
    "app_users": "id",
    "roles_users": "user_id",
    "users_keys": "user_id",
    "resource_settings": "resource_id",
}


def parse_retained_emails(retain_list_df: DataFrame) -> DataFrame:
    """Return each distinct whitespace-trimmed ``email`` on the list with its ``line_count``."""
    return retain_list_df.groupBy(strip("line").alias("email")).agg(
        F.count("*").alias("line_count")
    )


def get_retained_users(retain_list_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return the users whose email exactly matches one on the retain list."""
    retained_df = lookup_join(
        users_df, parse_retained_emails(retain_list_df), "email", "left_semi"
    )
    return retained_df.select(*map(quoted, users_df.columns))


def audit_retain_list(retain_list_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return each listed email with its matching user ids and whether it has 0, 1 or more matches."""
    return (
        lookup_join(
            parse_retained_emails(retain_list_df),
            users_df.select("email", "id"),
            "email",
        )
        .groupBy("email", "line_count")
        .agg(F.sort_array(F.collect_list("id")).alias("user_ids"))
        .withColumn(
            "outcome",
            F.expr(
                "CASE size(user_ids) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'one' ELSE 'several' END"
            ),
        )
    )


def get_inviter_closure(retain_list_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return the retained users and their transitive inviters, with the ``distance`` in hops."""
    edges_df = users_df.selectExpr("invited_by_id AS src", "id AS dst").dropna()
    seeds_df = get_retained_users(retain_list_df, users_df).selectExpr(
        "id AS node", "0 AS goal", "0L AS distance"
    )
    distances_df = graph.shortest_distances(edges_df, seeds_df).withColumnRenamed(
        "node", "id"
    )
    inviters_df = users_df.selectExpr("id AS invited_by_id", "true AS inviter_found")
    return lookup_join(
        users_df.join(distances_df, "id"), inviters_df, "invited_by_id"
    ).selectExpr(
        "id AS user_id",
        "email",
        "int(distance) AS distance",
        "invited_by_id IS NOT NULL AND inviter_found IS NULL AS inviter_missing",
    )


def purge_unretained(
    retain_list_df: DataFrame, tables: Mapping[str, DataFrame], store: TableStore
) -> None:
    """Delete the users not on the retain list and the rows they own, and commit the result.

    Orphaned rows whose user never existed are kept, as are settings of non-user resources.
    """
    base_version = store.version_of(*tables.values())
    unretained_df = lookup_join(
        tables["app_users"], parse_retained_emails(retain_list_df), "email", "left_anti"
    )
    purged_ids_df = materialize(unretained_df.select("id"))

    def drop_purged_rows(df: DataFrame, owner_col: str) -> DataFrame:
        return lookup_join(
            df, purged_ids_df.toDF(owner_col), owner_col, "left_anti"
        ).select(*df.columns)

    is_user_setting = F.expr("resource_type <=> 'USER'")
    settings_df = tables["resource_settings"]
    user_tables = {**tables, "resource_settings": settings_df.filter(is_user_setting)}
    retained_tables = {
        table: drop_purged_rows(user_tables[table], owner_col)
        for table, owner_col in OWNER_COLUMNS.items()
    }
    retained_tables["resource_settings"] = retained_tables["resource_settings"].union(
        settings_df.filter(~is_user_setting)
    )
    store.commit(replace=retained_tables, based_on=base_version)
