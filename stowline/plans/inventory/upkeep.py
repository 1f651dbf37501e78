"""Maintenance jobs that commit a new inventory version, and duplicate chain resolution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators import graph
from stowline.operators.changes import align_to_schema
from stowline.operators.joins import lookup_join
from stowline.operators.labels import Labels
from stowline.operators.numbering import number_rows, materialize_with_row_ids
from stowline.plans.storage import payloads, warehouse
from stowline.plans.storage.names import NAME, is_live, prefilter_by_batch_keys
from stowline.plans.storage.payloads import DEFAULT_LABELS
from stowline.session import run_concurrently
from stowline.sources.scratch import materialize
from stowline.sources.store import TableStore

INVENTORY_TABLE = "storage_inventory"
REJECTED_EDITS_TABLE = "edit_rejected"


def upsert_edits(
    requests: DataFrame,
    inventory: DataFrame,
    store: TableStore,
    *,
    labels: Labels = DEFAULT_LABELS,
    load_time: datetime | None = None,
) -> DataFrame:
    """Upsert uploaded records into the inventory, using the latest valid record for each name.

    Live storages with a matching name have their sizes updated; unmatched names are inserted.
    Returns ``(entity_id, request_id, change)``, where ``change`` is ``updated`` or ``inserted``.
    """
    base_version = store.version_of(inventory)
    (validated, batch_size), high_water_marks = run_concurrently(
        store.spark,
        [
            lambda: materialize_with_row_ids(
                payloads.check(payloads.decode(requests, labels))
            ),
            lambda: warehouse.IdHighWaterMarks.of(inventory, store),
        ],
    )
    value_cols = ["request_id", "row_id", "capacity_bytes", "used_bytes"]
    latest_edits = (
        validated.filter("own_rule IS NULL")
        .groupBy(*NAME)
        .agg(*(F.max_by(column, "request_id").alias(column) for column in value_cols))
    )
    live_storages = prefilter_by_batch_keys(
        inventory.filter(is_live()).select("entity_id", *NAME), validated, batch_size
    )
    updates = materialize(
        lookup_join(live_storages, latest_edits, NAME, "inner").drop(*NAME, "row_id")
    )
    unmatched = latest_edits.join(
        updates.select("request_id").distinct(), "request_id", "left_anti"
    )
    numbered, insert_count = number_rows(
        unmatched.orderBy("request_id").select("row_id"), "position"
    )
    new_ids = numbered.withColumns(high_water_marks.at(F.col("position")))
    inserts = warehouse.add_stored_columns(validated.join(new_ids, "row_id"), load_time)
    updated_inventory = inventory.join(updates, "entity_id", "left").withColumns(
        {
            f"disk_size_{size_col}": F.expr(
                f"if(request_id IS NULL, disk_size_{size_col}, {size_col})"
            )
            for size_col in ("capacity_bytes", "used_bytes")
        }
    )
    rejected = (
        validated.filter("own_rule IS NOT NULL")
        .selectExpr(*requests.columns, "own_rule AS rule")
        .dropDuplicates(["request_id"])
    )
    if store.has_table(REJECTED_EDITS_TABLE):
        rejected = rejected.join(
            store.read(REJECTED_EDITS_TABLE), "request_id", "left_anti"
        )
    store.commit(
        replace={
            INVENTORY_TABLE: align_to_schema(inventory, updated_inventory).union(
                align_to_schema(inventory, inserts)
            )
        },
        append={REJECTED_EDITS_TABLE: rejected},
        counters=high_water_marks.after(insert_count),
        based_on=base_version,
    )
    return updates.selectExpr("entity_id", "request_id", "'updated' AS change").union(
        inserts.selectExpr("entity_id", "request_id", "'inserted'")
    )


def mark_duplicates(inventory: DataFrame, store: TableStore) -> DataFrame:
    """Deduplicate live storages by name, keeping the oldest and marking the rest as its duplicates.

    Returns the newly marked storages, with the size of their duplicate group.
    """
    base_version = store.version_of(inventory)
    live_storages = inventory.filter(is_live()).select("entity_id", *NAME).dropna()
    duplicate_groups = (
        live_storages.groupBy(*NAME)
        .agg(
            F.min("entity_id").alias("is_duplicate_of"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    duplicates = materialize(
        lookup_join(live_storages, duplicate_groups, NAME, "inner")
        .filter("entity_id <> is_duplicate_of")
        .select("entity_id", *duplicate_groups.columns)
    )
    updated_inventory = inventory.join(
        duplicates.selectExpr("entity_id", "is_duplicate_of AS keeper"),
        "entity_id",
        "left",
    ).withColumn("is_duplicate_of", F.coalesce("keeper", "is_duplicate_of"))
    store.commit(
        replace={INVENTORY_TABLE: updated_inventory.select(*inventory.columns)},
        based_on=base_version,
    )
    return duplicates


def resolve_duplicates(inventory: DataFrame) -> DataFrame:
    """Resolve each duplicate to its canonical storage by following the ``is_duplicate_of`` chain.

    ``state`` is ``resolved``, ``dangling`` (the chain references a missing id) or ``loop`` (the
    chain enters a cycle).
    """
    edges = inventory.selectExpr("entity_id AS src", "is_duplicate_of AS dst").dropna()
    terminal_edges = lookup_join(
        edges, edges.selectExpr("src AS dst"), "dst", "left_anti"
    )
    chain_ends = graph.shortest_distances(
        edges, terminal_edges.selectExpr("src AS node", "dst AS goal", "1L AS distance")
    )
    storages = inventory.selectExpr(
        "entity_id AS goal", "entity_id AS canonical_id", "deleted"
    )
    return (
        edges.selectExpr("src AS node")
        .join(lookup_join(chain_ends, storages, "goal"), "node", "left")
        .selectExpr(
            "node AS entity_id",
            """CASE WHEN goal IS NULL THEN 'loop'
                    WHEN canonical_id IS NULL THEN 'dangling'
                    ELSE 'resolved' END AS state""",
            "canonical_id",
            "if(canonical_id IS NULL, NULL, int(distance)) AS hops",
            "deleted AS canonical_deleted",
        )
    )
