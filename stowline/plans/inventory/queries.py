"""Inventory job entry points. Each reads a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.operators import columns, sketches
from stowline.plans.inventory import reports, upkeep
from stowline.plans.inventory.upkeep import INVENTORY_TABLE
from stowline.plans.storage import warehouse
from stowline.sources.store import TableStore
from stowline.sources.tables import read_table


def org_capacity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate live storage by organization and type, with subtotals and a grand total."""
    return reports.compute_capacity_totals(read_table(spark, sf_dir, INVENTORY_TABLE))


def fullest_storages_per_org(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three fullest live storages per organization."""
    return reports.get_fullest_storages(
        read_table(spark, sf_dir, INVENTORY_TABLE), count=3
    )


def usage_json_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the stored usage JSON documents into typed columns."""
    return reports.flatten_usage(
        read_table(spark, sf_dir, INVENTORY_TABLE, spread=True)
    )


def nan_to_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inventory's size columns with NaN replaced by null."""
    return columns.nan_to_null(
        read_table(spark, sf_dir, INVENTORY_TABLE), count_as="replaced"
    ).select(
        "entity_id",
        "disk_size_capacity_bytes",
        "disk_size_provisioned_bytes",
        "disk_size_used_bytes",
        "label",
        "replaced",
    )


def approx_capacity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate capacity percentiles per storage type and media type."""
    return reports.compute_capacity_quantiles(
        read_table(spark, sf_dir, INVENTORY_TABLE)
    )


def approx_distinct_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct names per organization from stored monthly sketches."""
    sketches_df = reports.build_monthly_name_sketches(
        read_table(spark, sf_dir, INVENTORY_TABLE)
    )
    store = TableStore.temporary(spark, {"name_summaries": sketches_df})
    estimates_df = sketches.estimate_distinct(
        store.read("name_summaries"), ["organization_id"]
    )
    return estimates_df.withColumnRenamed("rows", "storages")


def inventory_edit_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the uploaded records and return the inventory with each row's change type."""
    store = TableStore.temporary(spark)
    changes_df = upkeep.upsert_edits(
        read_table(spark, sf_dir, "storage_requests", spread=True),
        read_table(spark, sf_dir, INVENTORY_TABLE),
        store,
    )
    return (
        store.read(INVENTORY_TABLE)
        .join(changes_df, "entity_id", "left")
        .selectExpr(
            "entity_id",
            "if(change = 'inserted', NULL, entity_id) AS old_entity_id",
            "request_id",
            "coalesce(change, 'kept') AS change",
            "organization_id",
            "identifier",
            "disk_size_capacity_bytes",
            "disk_size_used_bytes",
        )
    )


def inventory_mark_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark live storages that share a name with an older one as duplicates, and return them."""
    return upkeep.mark_duplicates(
        read_table(spark, sf_dir, INVENTORY_TABLE), TableStore.temporary(spark)
    )


def duplicate_chain_resolve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each duplicate to the canonical storage at the end of its chain."""
    return upkeep.resolve_duplicates(read_table(spark, sf_dir, INVENTORY_TABLE))
