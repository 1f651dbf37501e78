"""Data quality queries, each run against the tables in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowline.operators import labels
from stowline.operators.changes import insert_valid_batches
from stowline.operators.columns import union_by_name
from stowline.plans.quality import audits
from stowline.plans.storage.names import is_live
from stowline.plans.storage.payloads import DEFAULT_LABELS
from stowline.sources import catalog, tables
from stowline.sources.scratch import materialize, new_scratch_path
from stowline.sources.store import TableStore
from stowline.sources.tables import read_table, read_tables


def enum_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find inventory values that are not declared enum labels for their column."""
    inventory = read_table(spark, sf_dir, "storage_inventory")
    return labels.find_violations(inventory, "entity_id", DEFAULT_LABELS)


def enum_range_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each enum domain's labels in declared order, with their inventory usage counts."""
    return labels.usage(read_table(spark, sf_dir, "storage_inventory"), DEFAULT_LABELS)


def enum_range_per_org(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the enum labels used by each organization's live storages, one column per domain."""
    live_inventory = read_table(spark, sf_dir, "storage_inventory").filter(is_live())
    return labels.collect_used_labels(
        live_inventory, ["organization_id"], DEFAULT_LABELS
    )


def enum_remove_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove the 'Tape Backup' label and ``capacity_type`` domain, and count orphaned rows."""
    old_labels = labels.add_label(DEFAULT_LABELS, "storage_type", "Tape Backup")
    new_labels = labels.remove_label(old_labels, "storage_type", "Tape Backup")
    new_labels = labels.remove_domain(new_labels, "capacity_type")
    TableStore.temporary(spark, {"labels": labels.to_table(spark, new_labels)})
    inventory = read_table(spark, sf_dir, "storage_inventory").withColumn(
        "live", is_live()
    )
    return (
        labels.find_orphaned_values(
            inventory, ["entity_id", "organization_id", "live"], old_labels, new_labels
        )
        .groupBy("domain", "label", "organization_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("live").alias("live_count"),
            F.min("entity_id").alias("first_entity_id"),
        )
    )


def check_column_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find required text values that are null or longer than 191 characters."""
    return audits.find_text_violations(
        read_tables(spark, sf_dir, audits.REQUIRED_TEXT_COLUMNS)
    )


def check_primary_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate and null values in the four candidate primary keys."""
    return audits.find_key_violations(read_tables(spark, sf_dir, audits.CANDIDATE_KEYS))


def check_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find foreign key values in the account and storage tables that have no parent row."""
    table_names = {
        table for fk in audits.FOREIGN_KEYS for table in (fk.table, fk.parent)
    }
    return audits.missing_parents(read_tables(spark, sf_dir, table_names))


def clone_database(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clone a database of the storage, account and backup tables, and verify the clone."""
    schemas = {
        **tables.STORAGE_SCHEMAS,
        **tables.ACCOUNT_SCHEMAS,
        **tables.BACKUP_SCHEMAS,
    }
    clone_db = catalog.generate_unique_name("copy")
    with catalog.temporary_database(spark, "source") as source_db:
        for name, schema in schemas.items():
            path = tables.get_table_path(sf_dir, name)
            catalog.register_external_table(
                spark, f"{source_db}.{name}", StructType.fromDDL(schema), path
            )
        catalog.clone_database(
            spark, source_db, clone_db, new_scratch_path(spark, "copy")
        )
        try:
            return materialize(audits.verify_clone(spark, source_db, clone_db))
        finally:
            spark.sql("DROP DATABASE IDENTIFIER(:name) CASCADE", {"name": clone_db})
