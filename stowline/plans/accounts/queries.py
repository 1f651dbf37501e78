"""Account job entry points. Each reads a directory of tables and writes to a temporary location."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions import json_text
from stowline.operators.columns import union_by_name
from stowline.operators.joins import lookup_join, with_counts
from stowline.plans.accounts import backup, retain, users
from stowline.sources import keyed_json
from stowline.sources.scratch import materialize, new_scratch_path
from stowline.sources.store import TableStore
from stowline.sources.tables import ACCOUNT_SCHEMAS, read_table, read_tables

_RESTORE_RUN_ID = "restore"


def retain_list_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each email on the retain list with its matching users."""
    return retain.audit_retain_list(*_read_retain_list_and_users(spark, sf_dir))


def backup_resolve_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the users that a backup of the retain list would select."""
    return _read_retained_users(spark, sf_dir).selectExpr(
        "id AS user_id", "email", "organization_id"
    )


def backup_inviter_closure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the retained users and their direct and transitive inviters."""
    return retain.get_inviter_closure(*_read_retain_list_and_users(spark, sf_dir))


def backup_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the retained users' records and read them back."""
    path = _export_dataset(spark, sf_dir, "users", "organizations")
    records_df = keyed_json.read_records(
        spark, path, backup.get_user_record_schema().simpleString()
    )
    return records_df.selectExpr("id AS user_id", "body.*")


def backup_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the retained users' roles and read them back, one row per role."""
    path = _export_dataset(
        spark, sf_dir, "roles", "roles_users", "org_roles", "organizations"
    )
    return (
        keyed_json.read_records(spark, path, backup.ROLES_TYPE)
        .select("id", "offset", F.posexplode("body"))
        .selectExpr("id AS user_id", "int(offset + pos) AS role_pos", "col.*")
    )


def backup_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the retained users' API keys and read them back, one row per key."""
    path = _export_dataset(spark, sf_dir, "keys", "users_keys")
    records_df = keyed_json.read_records(spark, path, backup.KEYS_TYPE)
    return records_df.selectExpr("id AS user_id", "inline(body)")


def backup_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the retained users' latest settings and read them back, one row per group."""
    path = _export_dataset(spark, sf_dir, "settings", "resource_settings")
    members = json_text.members("body").alias("members")
    exported_df = backup.explode_settings(
        keyed_json.read_entries(spark, path).select("id", members)
    )
    source_df = backup.get_latest_settings(
        _read_retained_users(spark, sf_dir),
        read_table(spark, sf_dir, "resource_settings").drop("settings", "description"),
    )
    return exported_df.join(
        source_df.drop("resource_type"), ["id", "setting_group"]
    ).select(
        F.col("id").alias("user_id"),
        "setting_group",
        F.col("seq").alias("source_seq"),
        *_get_setting_columns(),
    )


def backup_subset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Back up the users in a retain list file and count the exported records per user."""
    retain_list_path = new_scratch_path(spark, "retain-list")
    backup_dir = new_scratch_path(spark, "backup")
    read_table(spark, sf_dir, "retain_list").write.text(retain_list_path)
    backup.create_backup(
        retain_list_path, read_tables(spark, sf_dir, ACCOUNT_SCHEMAS), backup_dir
    )
    counts_df = backup.summarize_backup(spark, backup_dir).withColumnRenamed(
        "old_id", "id"
    )
    return (
        _read_retained_users(spark, sf_dir)
        .join(counts_df, "id", "left")
        .fillna(0, list(backup.DATASETS))
        .selectExpr(
            "id AS user_id",
            "users > 0 AS has_details",
            "roles AS role_count",
            "keys AS key_count",
            "settings AS setting_count",
        )
    )


def purge_unretained_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete unretained users and their rows, then count the remaining rows per table and owner."""
    store = TableStore.temporary(spark)
    tables = read_tables(spark, sf_dir, retain.OWNER_COLUMNS)
    retain.purge_unretained(read_table(spark, sf_dir, "retain_list"), tables, store)
    owners_df = union_by_name(
        store.read(table).select(
            F.lit(table).alias("table_name"), F.col(owner_col).alias("owner_id")
        )
        for table, owner_col in retain.OWNER_COLUMNS.items()
    )
    return owners_df.groupBy("table_name", "owner_id").agg(
        F.count("*").alias("row_count")
    )


def user_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find active or locked non-mirrored users with a 't' in their name and multiple sign-ins."""
    return users.search(
        read_table(spark, sf_dir, "app_users"),
        pattern="%t%",
        statuses=["active", "locked"],
        min_sign_ins=1,
        max_failures=2,
        mirrored=False,
    )


def users_keep_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate users by organization and email, keeping the first account."""
    return users.deduplicate_users(read_table(spark, sf_dir, "app_users")).selectExpr(
        "id AS user_id",
        "organization_id",
        "email",
        "name",
        "status",
        "created_at",
        "dropped",
        "last_id",
    )


def integer_sum_function(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum each user's invitation limit and invitations sent, using the SQL UDF ``add_integers``."""
    users.register_add_integers(spark)
    return (
        read_table(spark, sf_dir, "app_users")
        .withColumn(
            "total", F.expr("add_integers(invitation_limit, invitations_count)")
        )
        .selectExpr(
            "id AS user_id",
            "total",
            """total IS NULL AND invitation_limit IS NOT NULL AND invitations_count IS NOT NULL
               AS overflow""",
        )
    )


def settings_json_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return dashboards with more than one column, quarantining unparseable ones in a table store."""
    layouts_df = materialize(
        users.parse_dashboard_layouts(read_table(spark, sf_dir, "resource_settings"))
    )
    quarantined_df = layouts_df.filter("problem IS NOT NULL").select(
        "seq", "problem", "columns_text"
    )
    TableStore.temporary(spark, {"dashboards_set_aside": quarantined_df})
    return layouts_df.filter("column_count > 1").drop("problem")


def _read_retain_list_and_users(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "retain_list"), read_table(
        spark, sf_dir, "app_users"
    )


def _read_retained_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    return retain.get_retained_users(*_read_retain_list_and_users(spark, sf_dir))


def _export_dataset(
    spark: SparkSession, sf_dir: str, dataset: str, *table_names: str
) -> str:
    path = new_scratch_path(spark, dataset)
    entries_df = backup.DATASET_EXPORTERS[dataset](
        _read_retained_users(spark, sf_dir), read_tables(spark, sf_dir, table_names)
    )
    keyed_json.write_entries(entries_df, path)
    return path


def _get_setting_columns() -> list:
    json_type = json_text.kind("settings").alias("settings_kind")
    return ["resource_type", "description", "settings", json_type]
