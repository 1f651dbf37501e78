"""Apply storage merge and split requests atomically: each adds all of its children or none.

The request format and validation rules are described in :mod:`.merge_split_rules`.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.rules import get_rule_message
from stowline.functions.text import build_message
from stowline.operators.columns import union_by_name
from stowline.operators.joins import lookup_join, with_counts
from stowline.operators.labels import Labels
from stowline.operators.numbering import max_referenced_id
from stowline.plans.storage import warehouse
from stowline.plans.storage.merge_split_rules import (
    CHILD_KEY,
    BatchValidationResult,
    validate_batch,
    format_conflicting_names,
)
from stowline.plans.storage.payloads import DEFAULT_LABELS
from stowline.plans.storage.warehouse import REVERTED_TABLE
from stowline.session import run_concurrently
from stowline.sources.scratch import materialize
from stowline.sources.store import TableStore

OUTCOMES = "merge_split_outcomes"
REJECTED_TABLE = "merge_split_rejected"


def apply(
    requests: DataFrame,
    inventory: DataFrame,
    store: TableStore,
    *,
    labels: Labels = DEFAULT_LABELS,
    load_time: datetime | None = None,
    batch: str | None = None,
) -> BatchValidationResult | None:
    """Apply a batch of requests to ``store`` in a single commit and return the validation result.

    The commit covers the five storage tables, a lineage edge from each new child to each of its
    parents, :data:`OUTCOMES` and :data:`REJECTED_TABLE`. Already processed requests are skipped,
    so the call is idempotent and can be retried after any failure. Returns ``None`` if there are
    no new requests. Passing a ``batch`` id lets a replayed batch be detected without reading it.
    """
    version = store.version()
    new_requests = warehouse.get_unprocessed_requests(requests, store, OUTCOMES, batch)
    if new_requests is None:
        return None
    validation = validate_batch(new_requests, inventory, labels, store)
    accepted, outcomes = run_concurrently(
        store.spark,
        [
            partial(warehouse.store_accepted, validation.accepted),
            partial(materialize, validation.outcomes),
        ],
    )
    failed = outcomes.filter("rule IS NOT NULL").select("request_id", "rule")
    tables = {
        **warehouse.build_table_rows(accepted, load_time),
        warehouse.LINEAGE_TABLE: build_new_edges(requests, validation.children).drop(
            *CHILD_KEY
        ),
        OUTCOMES: outcomes,
        REJECTED_TABLE: lookup_join(
            requests, failed, "request_id", "inner"
        ).dropDuplicates(["request_id"]),
    }
    store.commit(batch, append=tables, counters=validation.counters, based_on=version)
    return validation


def build_new_edges(requests: DataFrame, children: DataFrame) -> DataFrame:
    """Link each accepted child to each distinct ``parent_id`` in its request, even unknown ids."""
    parents = requests.select(
        "request_id", F.array_distinct(F.array_compact("parent_ids"))
    )
    return (
        children.filter("accepted")
        .join(parents.toDF("request_id", "parents").distinct(), "request_id")
        .select(*CHILD_KEY, "entity_id", F.explode("parents").alias("parent_id"))
    )


def initialize_lineage(edges: DataFrame, store: TableStore) -> None:
    """Seed the store's lineage table with existing edges. Subsequent calls are no-ops.

    Existing edges may reference ids missing from the inventory. Those ids are reserved so that a
    new child can't reuse one and pick up unrelated lineage.
    """
    max_id = max_referenced_id(
        edges.select(column) for column in ("entity_id", "parent_id")
    )
    counters = {"entity_id": max(max_id, store.counter("entity_id"))}
    store.commit("lineage", append={warehouse.LINEAGE_TABLE: edges}, counters=counters)


def revert(
    revert_requests: DataFrame, store: TableStore, inventory: DataFrame | None = None
) -> DataFrame:
    """Revert applied requests by deleting their children and every edge that references one.

    Each revert request specifies a ``request_id``. Children of pre-existing merges and splits have
    none, so if ``inventory`` is given, it may instead specify the ``entity_id`` of such a child.
    That storage is then excluded from the current inventory. Unmatched revert requests are ignored.

    The deleted children are recorded in :data:`REVERTED_TABLE` and returned with two counts:
    ``parents``, and ``rows_left``, the rows remaining for them in the new tables (expected to be 0).

    Their names become available again, but their ids aren't reused. The original requests stay
    marked as processed, so a late-arriving duplicate doesn't recreate the children.
    """
    version = store.version()
    tables = store.read_all([*warehouse.SCHEMAS, warehouse.LINEAGE_TABLE, OUTCOMES])
    matched_outcomes = tables.pop(OUTCOMES).join(
        revert_requests.select("request_id").distinct(), "request_id"
    )
    id_columns = ["entity_id", "capture_id"]
    child_dfs = [
        get_accepted_children(matched_outcomes).join(
            tables["entity"].select(id_columns), "entity_id"
        )
    ]
    if inventory is not None:
        matched_entities = inventory.select(id_columns).join(
            revert_requests.select("entity_id").distinct(), "entity_id"
        )
        child_ids = (
            tables[warehouse.LINEAGE_TABLE]
            .filter("entity_id <> parent_id")
            .select("entity_id")
        )
        child_dfs.append(matched_entities.join(child_ids.distinct(), "entity_id"))
    removed = materialize(union_by_name(child_dfs))
    updated_tables = {
        table: df.join(
            removed, "capture_id" if table == "captures" else "entity_id", "left_anti"
        )
        for table, df in tables.items()
    }
    removed_parent_ids = removed.selectExpr("entity_id AS parent_id")
    edges = lookup_join(
        updated_tables[warehouse.LINEAGE_TABLE],
        removed_parent_ids,
        "parent_id",
        "left_anti",
    )
    updated_tables[warehouse.LINEAGE_TABLE] = edges.select("entity_id", "parent_id")
    store.commit(
        replace=updated_tables, append={REVERTED_TABLE: removed}, based_on=version
    )
    committed_dfs = store.read_all(updated_tables.keys() - {"captures"}).values()
    count_sources = {
        "parents": tables[warehouse.LINEAGE_TABLE],
        "rows_left": union_by_name(committed_dfs),
    }
    return with_counts(removed, "entity_id", **count_sources).select(
        *CHILD_KEY, "entity_id", *count_sources
    )


def get_accepted_children(outcomes: DataFrame) -> DataFrame:
    """Return ``(request_id, child_pos, entity_id)`` for each child of an accepted request."""
    return outcomes.select(
        "request_id", F.posexplode("entity_ids").alias("child_pos", "entity_id")
    )


def add_stored_counts(store: TableStore) -> DataFrame:
    """Return outcomes with ``children_added`` and ``edges_added`` counts from the stored tables."""
    tables = store.read_all([OUTCOMES, "entity", warehouse.LINEAGE_TABLE])
    entities_and_edges = (
        tables["entity"]
        .selectExpr("entity_id", "true AS is_child")
        .unionByName(
            tables[warehouse.LINEAGE_TABLE].selectExpr("entity_id", "false AS is_child")
        )
    )
    counts = (
        entities_and_edges.join(get_accepted_children(tables[OUTCOMES]), "entity_id")
        .groupBy("request_id")
        .agg(
            F.expr("count_if(is_child) AS children_added"),
            F.expr("count_if(NOT is_child) AS edges_added"),
        )
    )
    return (
        tables[OUTCOMES]
        .join(counts, "request_id", "left")
        .fillna(0, counts.columns[1:])
    )


def build_responses(outcomes: DataFrame) -> DataFrame:
    """Build the response message and JSON envelope for each outcome."""
    action = F.col("storage_action")
    # Callers match on these exact strings, so don't reword them.
    messages = {
        "Success": build_message(action, " completed successfully"),
        "V1": build_message(action, " not allowed"),
        "V2": build_message("No parent(s) provided for ", action),
        "V3": build_message("No child(ren) information provided for ", action),
        "V4": "More than 1 parents required for merge",
        "V5": "More than 1 children required for split",
        "V6": "Duplicate identifier(s) in input",
        "V7": "Identifier(s) already present in warehouse",
        "V8": build_message("Failure while ", action, ". Action reverted"),
    }
    responses = outcomes.withColumns(
        {
            "description": get_rule_message(F.coalesce("rule", "status"), messages),
            "identifier": format_conflicting_names(),
        }
    )
    response_columns = ["status", "description", "identifier"]
    response_json = F.to_json(
        F.struct(*response_columns, "entity_ids"), {"ignoreNullFields": "true"}
    )
    return responses.select(
        "request_id", *response_columns, response_json.alias("reply")
    )
