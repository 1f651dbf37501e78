"""Export selected users and their roles, keys and settings as four keyed JSON datasets.

The export contains password hashes, tokens and API keys. They are treated as opaque data and only
leave the executors when written to the output files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from stowline.functions import json_records, json_text
from stowline.functions.times import to_epoch_millis
from stowline.operators.columns import (
    with_columns_evaluated_once,
    quoted,
    union_by_name,
)
from stowline.operators.groups import gather, keep_last
from stowline.operators.joins import lookup_join
from stowline.plans.accounts.retain import get_retained_users
from stowline.session import run_concurrently
from stowline.sources import keyed_json
from stowline.sources.files import HadoopPath
from stowline.sources.json_lines import read_lines
from stowline.sources.scratch import materialize, materialize_measured
from stowline.sources.tables import ACCOUNT_SCHEMAS

DATASETS = ("users", "roles", "keys", "settings")
COMPLETION_MARKER = "_complete.json"

# File name of each dataset in the legacy single-object backup layout.
SINGLE_OBJECT_FILES = {
    "users": "user_details_data.json",
    "roles": "user_roles_data.json",
    "keys": "user_keys_data.json",
    "settings": "resource_settings.json",
}

ROLES_TYPE = "array<struct<name string, description string, organization_id bigint, orgid string>>"
KEYS_TYPE = "array<struct<api_key string, generated_count int, jwt_token string, status string>>"

_SETTING_METADATA_COLUMNS = ("resource_type", "description")

Tables = Mapping[str, DataFrame]


def create_backup(
    retain_list: str | DataFrame,
    tables: Tables,
    backup_dir: str,
    items_per_line: int | None = None,
) -> None:
    """Export the users on a retain list to a new directory.

    ``retain_list`` is either a text file path or a DataFrame with a ``line`` column.

    Every dataset is written, even if empty. The backup is only valid once
    :data:`COMPLETION_MARKER`, which is written last, exists.

    Each user has one line per dataset. Set ``items_per_line`` to paginate across multiple lines
    if a user's roles, keys or setting groups might not fit in a single row.
    """
    export_users(
        select_users(retain_list, tables["app_users"]),
        tables,
        backup_dir,
        items_per_line,
    )


def select_users(retain_list: str | DataFrame, users_df: DataFrame) -> DataFrame:
    """Return the retained users, materialized so that all four datasets cover the same users."""
    spark = users_df.sparkSession
    retain_list_df = (
        read_lines(spark, retain_list) if isinstance(retain_list, str) else retain_list
    )
    return materialize(get_retained_users(retain_list_df, users_df))


def export_users(
    selected_users_df: DataFrame,
    tables: Tables,
    backup_dir: str,
    items_per_line: int | None = None,
) -> None:
    """Write a backup of already selected users. See :func:`create_backup` for details."""
    spark = selected_users_df.sparkSession

    def export_dataset(dataset: str) -> None:
        pagination_kwargs = {} if dataset == "users" else {"per_line": items_per_line}
        entries_df = DATASET_EXPORTERS[dataset](
            selected_users_df, tables, **pagination_kwargs
        )
        keyed_json.write_entries(entries_df, f"{backup_dir}/{dataset}")

    run_concurrently(spark, [partial(export_dataset, dataset) for dataset in DATASETS])
    _write_completion_marker(spark, backup_dir, DATASETS)


def user_entries(selected_users_df: DataFrame, tables: Tables) -> DataFrame:
    """Serialize each user's organization code and all user columns except ``id``.

    Users whose organization doesn't exist are excluded.
    """
    users_df = selected_users_df.drop("orgid")
    users_with_org_df = lookup_join(
        users_df, _get_organization_codes(tables), "organization_id", "inner"
    )
    body = json_text.document("orgid", *_get_export_columns(users_df.drop("id")))
    return users_with_org_df.select("id", body.alias("body"))


def role_entries(
    selected_users_df: DataFrame, tables: Tables, per_line: int | None = None
) -> DataFrame:
    """Serialize each user's roles with their organization codes, in ascending role id order."""
    assignments_df = _filter_by_owner(
        selected_users_df, tables["roles_users"], "user_id"
    ).distinct()
    roles_df = tables["org_roles"].withColumnRenamed("id", "role_id")
    roles_with_org_df = lookup_join(
        roles_df, _get_organization_codes(tables), "organization_id", "inner"
    )
    role_json = json_text.document("name", "description", "organization_id", "orgid")
    user_roles_df = lookup_join(assignments_df, roles_with_org_df, "role_id", "inner")
    return _build_paged_entries(
        user_roles_df, F.col("role_id"), role_json, json_text.array_of, per_line
    )


def key_entries(
    selected_users_df: DataFrame, tables: Tables, per_line: int | None = None
) -> DataFrame:
    """Serialize each user's distinct API keys, with all columns except ``user_id``."""
    keys_df = tables["users_keys"]
    key_json = json_text.document(*_get_export_columns(keys_df.drop("user_id"))).alias(
        "record"
    )
    user_keys_df = _filter_by_owner(
        selected_users_df, keys_df.select("user_id", key_json), "user_id"
    ).distinct()
    return _build_paged_entries(
        user_keys_df,
        F.xxhash64("record"),
        F.col("record"),
        json_text.array_of,
        per_line,
    )


def setting_entries(
    selected_users_df: DataFrame, tables: Tables, per_line: int | None = None
) -> DataFrame:
    """Serialize each user's settings as a map from setting group to its latest value.

    Valid JSON is embedded as nested JSON. Any other text is preserved as a JSON string.
    """
    valid_json = F.when(json_text.is_json("settings"), F.col("settings"))
    value = json_text.build_json_object(
        {
            "resource_type": json_text.quote("resource_type"),
            "settings": F.coalesce(valid_json, json_text.quote("settings")),
            "description": json_text.quote("description"),
        }
    )
    member = json_text.member("setting_group", value)
    latest_df = get_latest_settings(selected_users_df, tables["resource_settings"])
    return _build_paged_entries(
        latest_df, F.col("setting_group"), member, json_text.object_of, per_line
    )


DATASET_EXPORTERS = dict(
    zip(DATASETS, (user_entries, role_entries, key_entries, setting_entries))
)


def get_latest_settings(
    selected_users_df: DataFrame, settings_df: DataFrame
) -> DataFrame:
    """Return the latest row per user ``id`` and setting group. A null group becomes ``'null'``.

    Without a ``seq`` column there is no ordering, so a content hash is used as the tiebreaker.
    """
    if "seq" not in settings_df.columns:
        settings_df = settings_df.withColumn(
            "seq", F.xxhash64("settings", "description")
        )
    user_settings_df = _filter_by_owner(
        selected_users_df, settings_df.filter("resource_type = 'USER'"), "resource_id"
    )
    return keep_last(
        user_settings_df.fillna("null", "setting_group"), ["id", "setting_group"], "seq"
    )


def explode_settings(entries_df: DataFrame) -> DataFrame:
    """Explode each entry's ``members`` into one row per setting group, with its value as JSON text."""
    passthrough_cols = entries_df.drop("members").columns
    groups = F.explode("members").alias("setting_group", "_text")
    value = F.col("_value")
    metadata_cols = (
        json_records.read(value[key], "string").alias(key)
        for key in _SETTING_METADATA_COLUMNS
    )
    return (
        with_columns_evaluated_once(
            entries_df.select(*passthrough_cols, groups),
            _value=json_text.members("_text"),
        )
        .filter("_value IS NOT NULL")
        .select(
            *passthrough_cols,
            "setting_group",
            *metadata_cols,
            value["settings"].alias("settings"),
        )
        .fillna("null", "settings")
    )


def get_user_record_schema() -> StructType:
    """Return the schema of an entry in the ``users`` dataset."""
    schema = StructType().add("orgid", "string")
    timestamp_cols = _get_timestamp_columns()
    for field in StructType.fromDDL(ACCOUNT_SCHEMAS["app_users"]).fields[1:]:
        schema.add(
            field.name, "long" if field.name in timestamp_cols else field.dataType
        )
    return schema


def read_backup(spark: SparkSession, backup_dir: str) -> DataFrame:
    """Read a backup in either layout as ``(dataset, old_id, item, body)`` entries.

    A user's roles and keys are exploded into separate entries, indexed by ``item``.
    """
    marker_path = HadoopPath(spark, f"{backup_dir}/{COMPLETION_MARKER}")
    if marker_path.exists():
        entries_df = union_by_name(
            keyed_json.read_entries(spark, f"{backup_dir}/{dataset}").withColumn(
                "dataset", F.lit(dataset)
            )
            for dataset in json.loads(marker_path.read_text())["datasets"]
        )
    elif HadoopPath(spark, f"{backup_dir}/{SINGLE_OBJECT_FILES['users']}").exists():
        entries_df = materialize(
            _read_single_object_backup(spark, backup_dir, SINGLE_OBJECT_FILES)
        )
        entries_df = entries_df.withColumn("offset", F.lit(0))
    else:
        raise FileNotFoundError(f"{backup_dir} holds no complete backup")
    array_elements = F.when(
        F.expr("dataset IN ('roles', 'keys')"), json_text.elements("body")
    )
    items = F.posexplode(F.coalesce(array_elements, F.array("body")))
    return entries_df.select("dataset", "id", "offset", items).selectExpr(
        "dataset", "id AS old_id", "bigint(offset + pos) AS item", "col AS body"
    )


def summarize_backup(spark: SparkSession, backup_dir: str) -> DataFrame:
    """Count a backup's user records, roles, keys and setting groups per ``old_id``."""
    group_count = F.size(F.json_object_keys("body"))
    item_count = F.when(F.col("dataset") == "settings", group_count).otherwise(1)
    totals = (
        F.sum(F.when(F.col("dataset") == d, item_count).otherwise(0)).alias(d)
        for d in DATASETS
    )
    return read_backup(spark, backup_dir).groupBy("old_id").agg(*totals)


def convert_to_json_lines(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    files: Mapping[str, str] = SINGLE_OBJECT_FILES,
) -> DataFrame:
    """Convert a single-object backup to JSON Lines so that downstream jobs can read it in parallel.

    ``files`` maps each dataset to its file or directory of files.

    Returns ``(dataset, file_name, key, problem)`` for every conversion error, and writes the same
    rows to ``<target_dir>/problems``. The new backup is marked complete only if there are no errors.
    """
    entries_df, error_count = materialize_measured(
        _read_single_object_backup(spark, source_dir, files), F.count("problem")
    )
    errors_df = entries_df.filter("problem IS NOT NULL").select(
        "dataset", "file_name", "key", "problem"
    )

    def write_dataset(dataset: str) -> None:
        valid_df = entries_df.filter(
            F.isnull("problem") & (F.col("dataset") == dataset)
        )
        keyed_json.write_entries(valid_df, f"{target_dir}/{dataset}")

    run_concurrently(spark, [partial(write_dataset, dataset) for dataset in files])
    if error_count:
        errors_df.write.json(f"{target_dir}/problems")
    else:
        _write_completion_marker(spark, target_dir, list(files))
    return errors_df


def _read_single_object_backup(
    spark: SparkSession, backup_dir: str, files: Mapping[str, str]
) -> DataFrame:
    """Read entries from the files that exist, since legacy exports omit empty datasets."""
    dataset_dfs = [
        keyed_json.read_single_objects(spark, f"{backup_dir}/{file_name}").withColumn(
            "dataset", F.lit(dataset)
        )
        for dataset, file_name in files.items()
        if HadoopPath(spark, f"{backup_dir}/{file_name}").exists()
    ]
    if not dataset_dfs:
        raise FileNotFoundError(f"{backup_dir} holds no backup files")
    return union_by_name(dataset_dfs)


def _write_completion_marker(
    spark: SparkSession, backup_dir: str, datasets: Sequence[str]
) -> None:
    HadoopPath(spark, f"{backup_dir}/{COMPLETION_MARKER}").publish_text(
        json.dumps({"datasets": datasets})
    )


def _get_timestamp_columns() -> list[str]:
    schema = StructType.fromDDL(ACCOUNT_SCHEMAS["app_users"])
    return [
        field.name for field in schema if isinstance(field.dataType, TimestampNTZType)
    ]


def _get_export_columns(df: DataFrame) -> list[Column]:
    """Return all columns, with names quoted and timestamps converted to epoch milliseconds."""
    encoders = {TimestampNTZType(): to_epoch_millis, TimestampType(): F.unix_millis}
    columns = []
    for field in df.schema:
        column = F.col(quoted(field.name))
        encode = encoders.get(field.dataType)
        columns.append(encode(column).alias(field.name) if encode else column)
    return columns


def _get_organization_codes(tables: Tables) -> DataFrame:
    return tables["organizations"].selectExpr("id AS organization_id", "orgid")


def _filter_by_owner(
    selected_users_df: DataFrame, df: DataFrame, owner_col: str
) -> DataFrame:
    return lookup_join(
        df.withColumnRenamed(owner_col, "id"),
        selected_users_df.select("id"),
        "id",
        "left_semi",
    )


def _build_paged_entries(
    df: DataFrame,
    order_by: Column,
    item: Column,
    serialize_items: Callable[[str], Column],
    per_line: int | None,
) -> DataFrame:
    pages_df = gather(df, "id", order_by, item, per_line)
    return pages_df.select("id", "offset", serialize_items("items").alias("body"))
