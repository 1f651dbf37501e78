"""Input table schemas and readers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowline.sources.files import HadoopPath

STORAGE_SCHEMAS = {
    "storage_inventory": """
        entity_id bigint, organization_id string, identifier string, deleted boolean,
        is_duplicate_of bigint, capture_id bigint, capture_time timestamp_ntz,
        entity_source string, description string, disk_size_capacity_bytes double,
        disk_size_provisioned_bytes double, disk_size_used_bytes double, dns_name string,
        lun string, pool string, label string, storage_type string, media_type string,
        capacity_type string, raid_level string, file_system string, used_for string,
        usage_values string""",
    "storage_relationship": "entity_id bigint, parent_id bigint",
    "storage_requests": """
        request_id bigint, submitted_at timestamp_ntz, payload string, excluded_name string""",
    "merge_split_requests": """
        request_id bigint, submitted_at timestamp_ntz, storage_action string,
        parent_ids array<bigint>, child_array string, excluded_name string""",
}

ACCOUNT_SCHEMAS = {
    "organizations": "id bigint, orgid string",
    "app_users": """
        id bigint, organization_id bigint, email string, name string, status string,
        is_mirrored_user boolean, invited_by_id bigint, invited_by_type string,
        sign_in_count int, failed_attempts int, invitation_limit int, invitations_count int,
        current_sign_in_ip string, last_sign_in_ip string, encrypted_password string,
        invitation_token string, reset_password_token string, unlock_token string,
        created_at timestamp_ntz, updated_at timestamp_ntz, current_sign_in_at timestamp_ntz,
        last_sign_in_at timestamp_ntz, invitation_created_at timestamp_ntz,
        invitation_sent_at timestamp_ntz, invitation_accepted_at timestamp_ntz,
        password_changed_at timestamp_ntz, reset_password_sent_at timestamp_ntz,
        remember_created_at timestamp_ntz, locked_at timestamp_ntz""",
    "org_roles": """
        id bigint, name string, description string, organization_id bigint,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "roles_users": "role_id bigint, user_id bigint",
    "users_keys": """
        user_id bigint, api_key string, generated_count int, jwt_token string, status string""",
    "resource_settings": """
        seq bigint, resource_type string, resource_id bigint, setting_group string,
        settings string, description string""",
}

BACKUP_SCHEMAS = {
    "retain_list": "line string",
    "backup_entries": "old_id bigint, dataset string, body string",
}

REVERT_SCHEMAS = {
    "revert_requests": "revert_id bigint, request_id bigint, entity_id bigint"
}

# Pruned to the columns the reports read, except for customer, which is also written.
SHOP_SCHEMAS = {
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double",
    "part": "p_partkey bigint, p_name string, p_retailprice double",
}

SCHEMAS = {
    **STORAGE_SCHEMAS,
    **ACCOUNT_SCHEMAS,
    **BACKUP_SCHEMAS,
    **REVERT_SCHEMAS,
    **SHOP_SCHEMAS,
}

# Default Parquet row group size. A row group is always read by a single task.
_ROW_GROUP_BYTES = 128 * 1024 * 1024
# Minimum input bytes per partition that justify a separate task.
_REPARTITION_BYTES = 96 * 1024


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a table in a data directory; it may be a file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table from a data directory using its declared schema.

    Set ``spread`` when expensive per-row work follows: a table small enough to be read by a single
    task is then repartitioned across the cores. Larger tables are never repartitioned.
    """
    path = get_table_path(folder, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_small_file(df, path) if spread else df


def repartition_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across the cores if its source ``path`` would be read by a single task."""
    spark = df.sparkSession
    size = HadoopPath(spark, path).file_size()
    if size is None or not 2 * _REPARTITION_BYTES <= size < _ROW_GROUP_BYTES:
        return df
    return df.repartition(
        min(spark.sparkContext.defaultParallelism, size // _REPARTITION_BYTES)
    )


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables from a data directory into a dict keyed by table name."""
    return {name: read_table(spark, folder, name) for name in names}


def create_inline_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a local relation in the query plan from a few literal rows, such as job parameters."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select only the columns of ``schema``, by name, and cast them to their declared types."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in target_schema
        )
    )
