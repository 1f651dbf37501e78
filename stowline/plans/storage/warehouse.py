"""Schemas, row builders and readers for the five normalized storage tables."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.times import load_timestamp
from stowline.operators.changes import align_to_schema
from stowline.operators.columns import union_by_name
from stowline.operators.joins import lookup_join
from stowline.operators.numbering import highest
from stowline.plans.storage.names import NAME, is_live, get_live_names
from stowline.plans.storage.payloads import STORED_FIELDS, build_usage_document
from stowline.sources.scratch import materialize
from stowline.sources.store import TableStore
from stowline.sources.tables import conform_to_schema

SCHEMAS = {
    "captures": """
        capture_id bigint, organization_id string, capture_time timestamp_ntz,
        capture_source string, capture_comments string""",
    "entity": """
        entity_id bigint, organization_id string, capture_id bigint, entity_name string,
        description string, entity_type string, entity_parent_type string, vc_entity_id string,
        vc_entity_pid string, deleted boolean, is_dummy boolean, vcenter_name string,
        entity_source string""",
    "entity_storages": """
        entity_id bigint, disk_size_capacity_bytes double, disk_size_used_bytes double,
        disk_size_provisioned_bytes double, dns_name string""",
    "storages_lun_detail": """
        entity_id bigint, lun string, pool string, label string, lun_date timestamp_ntz""",
    "storage_configuration": """
        entity_id bigint, media_type string, storage_type string, file_system string,
        used_for string, raid_level string, capacity_type string, usage_values string""",
}
LINEAGE_TABLE = "storage_relationship"
REVERTED_TABLE = "merge_split_reverted"

# Column values that mark a storage as manually uploaded rather than discovered by a scan.
MANUAL_UPLOAD_DEFAULTS = {
    "capture_source": "WEB MANUAL IMPORT",
    "capture_comments": "WEB MANUAL IMPORT",
    "entity_type": "STORAGE",
    "entity_parent_type": "STORAGE_FOLDER",
    "vc_entity_id": "-1",
    "vc_entity_pid": "-1",
    "deleted": False,
    "is_dummy": False,
    "vcenter_name": "",
    "entity_source": "Manual WEB Upload",
    "disk_size_provisioned_bytes": 0.0,
}


class IdHighWaterMarks(NamedTuple):
    """The highest ids in use. Accepted records get consecutive ids above these values."""

    entity_id: int
    capture_id: int

    @classmethod
    def of(
        cls, inventory: DataFrame, store: TableStore | None = None
    ) -> IdHighWaterMarks:
        inventory_max_ids = highest(inventory, *cls._fields)
        store_counters = [store.counter(name) if store else 0 for name in cls._fields]
        return cls(*map(max, inventory_max_ids, store_counters))

    def at(self, position: Column) -> dict[str, Column]:
        """Return the new ids for the accepted record at 1-based ``position`` in a batch."""
        return {name: position + max_id for name, max_id in self._asdict().items()}

    def after(self, record_count: int) -> dict[str, int]:
        """Return the counters to commit with a batch that accepts ``record_count`` records."""
        return {name: max_id + record_count for name, max_id in self._asdict().items()}


def store_accepted(accepted: DataFrame) -> DataFrame:
    """Materialize accepted records with only the columns that :func:`build_table_rows` needs."""
    return materialize(accepted.select(*IdHighWaterMarks._fields, *STORED_FIELDS))


def add_stored_columns(accepted: DataFrame, load_time: datetime | None) -> DataFrame:
    """Add the default and derived table columns to validated records with assigned ids."""
    load_ts = load_timestamp(load_time)
    return accepted.withColumns(
        {
            **{
                column: F.lit(value) for column, value in MANUAL_UPLOAD_DEFAULTS.items()
            },
            "capture_time": load_ts,
            "lun_date": load_ts,
            "entity_name": F.col("identifier"),
            "disk_size_capacity_bytes": F.col("capacity_bytes"),
            "disk_size_used_bytes": F.col("used_bytes"),
            "usage_values": build_usage_document(),
        }
    )


def build_table_rows(
    accepted: DataFrame, load_time: datetime | None
) -> dict[str, DataFrame]:
    """Build one row in each of the five tables for every validated record with assigned ids."""
    storages_df = add_stored_columns(accepted, load_time)
    return {
        table: conform_to_schema(storages_df, schema)
        for table, schema in SCHEMAS.items()
    }


def read_storages(store: TableStore) -> DataFrame:
    """Join the five tables into one row per storage.

    Captures are first joined to the entity ids only, so the entity's string columns shuffle once.
    """
    tables = store.read_all(SCHEMAS)
    return (
        tables["captures"]
        .join(tables["entity"].select("capture_id", "entity_id"), "capture_id")
        .join(tables["entity"].drop("capture_id", "organization_id"), "entity_id")
        .join(tables["entity_storages"], "entity_id")
        .join(tables["storages_lun_detail"], "entity_id")
        .join(tables["storage_configuration"], "entity_id")
    )


def current_inventory(inventory: DataFrame, store: TableStore) -> DataFrame:
    """Return the non-reverted inventory plus the storages added since, for downstream jobs."""
    remaining_df = _exclude_reverted(inventory, store)
    if not store.has_table("entity"):
        return remaining_df
    added_df = read_storages(store).withColumnRenamed("entity_name", "identifier")
    return remaining_df.unionByName(align_to_schema(inventory, added_df))


def build_inventory_snapshot(inventory: DataFrame) -> DataFrame:
    """Materialize a narrow inventory snapshot that can be reused to validate many batches.

    It contains the names of live storages, plus one non-live row that holds the maximum ids.
    """
    live_df = inventory.filter(is_live()).select(
        "entity_id", *NAME, "deleted", "is_duplicate_of"
    )
    max_ids_df = inventory.agg(
        *(F.max(name).alias(name) for name in IdHighWaterMarks._fields)
    )
    return materialize(union_by_name([live_df, max_ids_df]))


def reconcile_row_counts(store: TableStore) -> DataFrame:
    """Count each table's rows per organization. A mismatch indicates lost or duplicated rows."""
    tables = store.read_all(SCHEMAS)
    details_df = union_by_name(
        [
            tables["entity_storages"].selectExpr("*", "1 AS storage_rows"),
            tables["storages_lun_detail"].selectExpr("entity_id", "1 AS lun_rows"),
            tables["storage_configuration"].selectExpr(
                "entity_id", "1 AS configuration_rows"
            ),
        ]
    )
    entity_orgs_df = tables["entity"].select("entity_id", "organization_id")
    indicator_dfs = [
        tables["captures"].selectExpr("organization_id", "1 AS capture_rows"),
        entity_orgs_df.withColumn("entity_rows", F.lit(1)),
        details_df.join(entity_orgs_df.distinct(), "entity_id", "left"),
        entity_orgs_df.distinct().withColumn("distinct_entity_ids", F.lit(1)),
    ]
    count_cols = [
        "capture_rows",
        "entity_rows",
        "storage_rows",
        "lun_rows",
        "configuration_rows",
    ]
    return (
        union_by_name(indicator_dfs)
        .groupBy("organization_id")
        .agg(
            *(
                F.count(name).alias(name)
                for name in [*count_cols, "distinct_entity_ids"]
            ),
            F.sum("disk_size_capacity_bytes").alias("capacity_bytes"),
        )
    )


def taken_names(inventory: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Return the names used by live inventory storages and by those added in earlier batches."""
    names_df = get_live_names(
        inventory if store is None else _exclude_reverted(inventory, store)
    )
    if store is None or not store.has_table("entity"):
        return names_df
    added_df = store.read("entity").filter("NOT deleted")
    return names_df.unionByName(
        added_df.selectExpr("organization_id", "entity_name AS identifier")
    )


def get_unprocessed_requests(
    requests_df: DataFrame,
    store: TableStore,
    outcomes_table: str,
    batch: str | None = None,
) -> DataFrame | None:
    """Return the requests with no row in ``outcomes_table``, or ``None`` if all are processed.

    Outcomes are stored in request order, so the lower bound on ``request_id`` lets the scan skip
    data written before this batch.
    """
    if not store.has_table(outcomes_table):
        return requests_df
    if batch is not None and store.has_batch(batch):
        return None
    (min_id,) = requests_df.agg(F.min("request_id")).first()
    seen_df = (
        store.read(outcomes_table)
        .filter(F.col("request_id") >= min_id)
        .select("request_id")
    )
    unprocessed_df = lookup_join(requests_df, seen_df, "request_id", "left_anti")
    return None if unprocessed_df.isEmpty() else unprocessed_df


def _exclude_reverted(inventory: DataFrame, store: TableStore) -> DataFrame:
    if not store.has_table(REVERTED_TABLE):
        return inventory
    reverted_df = store.read(REVERTED_TABLE).select("entity_id")
    return inventory.join(reverted_df, "entity_id", "left_anti").select(
        *inventory.columns
    )
