"""Validation of merge and split requests.

A request is ``(request_id, submitted_at, storage_action, parent_ids, child_array,
excluded_name)``, where ``child_array`` is a JSON array of storage records. Rows with the same id
are duplicate deliveries of one request. A request is rejected with the first rule that it fails:

====  =====================================================================================
V1    The action is neither ``merge`` nor ``split``.
V2    There are no parents.
V3    There are no children.
V4    A merge has one parent.
V5    A split has one child.
V6    Two children have the same identifier.
V7    A live storage of the first child's organization has a child's identifier (not exempt).
V8    A child fails record-level validation; see :mod:`.payloads`.
====  =====================================================================================

Parents are neither looked up nor deactivated, and parent and child sizes are not reconciled.

Validation runs on exploded requests: one row per child, or a single row if there are no children.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions import json_records
from stowline.functions.arrays import length_or_zero, duplicate_values
from stowline.functions.rules import first_failure
from stowline.operators import numbering
from stowline.operators.claims import find_rejected_requests
from stowline.operators.columns import with_columns_evaluated_once
from stowline.operators.joins import lookup_join
from stowline.operators.labels import Labels
from stowline.plans.storage import payloads, warehouse
from stowline.plans.storage.names import (
    NAME,
    count_storages_per_name,
    get_live_names,
    prefilter_by_batch_keys,
)
from stowline.plans.storage.payloads import DEFAULT_LABELS
from stowline.session import run_concurrently
from stowline.sources.store import TableStore

CHILD_KEY = ["request_id", "child_pos"]

_REQUEST_COLUMNS = [
    "request_id",
    "storage_action",
    "parent_count",
    "child_count",
    "shape_rule",
]
_NAME_COUNT_AGGREGATES = {
    "inventory_holders": "max(holders) FILTER (WHERE claims)",
    "earlier_holders": "max(earlier) FILTER (WHERE claims)",
    "lead_holders": "max(holders + earlier) FILTER (WHERE leads)",
}


class BatchValidationResult(NamedTuple):
    """The validation results for a batch of requests."""

    outcomes: DataFrame
    """One row per request: its status, failed rule, conflicting names and new entity ids."""
    children: DataFrame
    """One row per child: its ``child_rule``, counts of storages with its name, and its new ids."""
    accepted: DataFrame
    """The decoded record of each accepted child, with its new ids."""
    counters: dict[str, int]


def validate(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Validate each request independently against V1 to V7, as a dry run."""
    exploded = (
        _explode_requests(requests, NAME)
        .select("*", "child.*")
        .withColumn("exempt", payloads.is_exempt())
    )
    name_counts = count_storages_per_name(get_live_names(inventory)).withColumnsRenamed(
        {"organization_id": "lead_organization_id", "holders": "lead_holders"}
    )
    joined = lookup_join(exploded, name_counts, ["lead_organization_id", "identifier"])
    return _aggregate_request_results(joined, child_failed=F.lit(False)).select(
        "request_id",
        "parent_count",
        "child_count",
        "rule",
        format_conflicting_names().alias("identifiers"),
    )


def validate_batch(
    requests: DataFrame,
    inventory: DataFrame,
    labels: Labels = DEFAULT_LABELS,
    store: TableStore | None = None,
) -> BatchValidationResult:
    """Validate requests as if processed sequentially by ascending id, and assign new ids.

    ``store`` is only read, for the names and ids of earlier batches.
    """
    checked = _validate_children(
        _explode_requests(requests, payloads.PAYLOAD_KEYS), labels
    )
    (records, record_count), high_water_marks = run_concurrently(
        requests.sparkSession,
        [
            lambda: numbering.materialize_with_row_ids(checked),
            lambda: warehouse.IdHighWaterMarks.of(inventory, store),
        ],
    )
    name_lookups = _build_name_lookups(
        records, record_count, warehouse.taken_names(inventory, store)
    )
    validated = _validate_sequentially(records, name_lookups)
    numbered, accepted_count = numbering.number_rows_where(
        validated, F.col("accepted"), CHILD_KEY, "position"
    )
    with_ids = numbered.withColumns(high_water_marks.at(F.col("position")))
    entity_ids = F.sort_array(F.collect_list("entity_id")).alias("entity_ids")
    outcomes = _aggregate_request_results(
        with_ids, F.isnotnull("child_rule"), entity_ids
    ).withColumns(
        {
            "status": payloads.status_from_rule("rule"),
            "entity_ids": F.expr("if(rule IS NULL, entity_ids, NULL)"),
        }
    )
    children = with_ids.filter("child_pos IS NOT NULL")
    new_ids = children.filter("accepted").select("row_id", "entity_id", "capture_id")
    return BatchValidationResult(
        outcomes,
        children,
        records.join(new_ids, "row_id"),
        high_water_marks.after(accepted_count),
    )


def format_conflicting_names() -> Column:
    """Format an outcome's conflicting names as a comma-separated string.

    V6 lists each name once; V7 lists it once per matching storage. Outcomes store V7's names with
    a count instead, because one name may match a very large number of storages.
    """
    return F.expr("""
        CASE rule
            WHEN 'V6' THEN repeated
            WHEN 'V7' THEN array_join(flatten(transform(
                clashes, name -> array_repeat(name.identifier, int(name.holders)))), ',')
        END""")


def _explode_requests(requests: DataFrame, payload_keys: Sequence[str]) -> DataFrame:
    """Explode requests to one row per child, parsing ``payload_keys`` and applying V1 to V6."""
    children = json_records.parse_record_array(
        "child_array", dict.fromkeys(payload_keys, "text")
    )
    derived_columns = {
        "parent_count": length_or_zero("parent_ids"),
        "child_count": length_or_zero("children"),
        "lead_organization_id": F.expr("get(children, 0).organization_id"),
        "repeated": duplicate_values(F.col("children.identifier")),
    }
    shape_rule = first_failure(
        {
            "V1": F.expr(
                "storage_action IS NULL OR storage_action NOT IN ('merge', 'split')"
            ),
            "V2": F.expr("parent_count = 0"),
            "V3": F.expr("child_count = 0"),
            "V4": F.expr("storage_action = 'merge' AND parent_count = 1"),
            "V5": F.expr("storage_action = 'split' AND child_count = 1"),
            "V6": F.expr("size(repeated) > 0"),
        }
    )
    return (
        with_columns_evaluated_once(requests, children=children)
        .withColumns(derived_columns)
        .withColumn("shape_rule", shape_rule)
        .select("*", F.posexplode_outer("children").alias("child_pos", "child"))
        .drop("parent_ids", "child_array", "children")
        .withColumn(
            "repeated", F.expr("if(child_pos = 0, array_join(repeated, ','), NULL)")
        )
    )


def _validate_children(exploded: DataFrame, labels: Labels) -> DataFrame:
    """Decode and validate each child. Its name is kept for V7 even if another field is invalid."""
    decoded = payloads.decode_text_fields(exploded, labels, "child")
    with_names = decoded.withColumns(
        {col_name: F.col(f"child.{col_name}") for col_name in NAME}
    )
    return payloads.check(with_names).drop("child")


def _build_name_lookups(
    records: DataFrame, record_count: int, existing_names: DataFrame
) -> DataFrame:
    """Return one row per child and lookup key, with the count of existing storages for that key.

    ``claims`` marks the lookup of a child's identifier in its own organization. ``leads`` marks
    the lookup in the first child's organization, which V7 requires.
    """
    organizations = F.array_distinct(F.array("organization_id", "lead_organization_id"))
    name_lookups = (
        records.withColumn("looked_up_in", F.explode(organizations))
        .selectExpr(
            *CHILD_KEY,
            "looked_up_in AS organization_id",
            "identifier",
            "NOT exempt AS needs",
            "looked_up_in <=> organization_id AS claims",
            "looked_up_in <=> lead_organization_id AS leads",
        )
        .dropna(subset=NAME)
    )
    name_counts = count_storages_per_name(
        prefilter_by_batch_keys(existing_names, name_lookups, 2 * record_count)
    )
    with_counts = lookup_join(name_lookups, name_counts, NAME).fillna(0, "holders")
    return numbering.materialize_range_partitions(with_counts.distinct(), "request_id")


def _validate_sequentially(records: DataFrame, name_lookups: DataFrame) -> DataFrame:
    """Deduplicate the exploded rows and add ``accepted`` and the name counts as of each request."""
    invalid_requests = (
        records.filter("shape_rule IS NOT NULL OR own_rule IS NOT NULL")
        .select("request_id")
        .union(name_lookups.filter("needs AND holders > 0").select("request_id"))
        .distinct()
    )
    conflicting_requests = find_rejected_requests(
        name_lookups.join(invalid_requests, "request_id", "left_anti"),
        "request_id",
        NAME,
    )
    failed_requests = invalid_requests.union(conflicting_requests).withColumn(
        "accepted", F.lit(False)
    )
    lookups_with_status = name_lookups.join(failed_requests, "request_id", "left")
    accepted_claim_flag = F.expr("int(claims AND accepted IS NOT false)")
    name_counts = (
        numbering.with_exclusive_running_sum(
            lookups_with_status, NAME, "request_id", accepted_claim_flag, "earlier"
        )
        .filter("holders + earlier > 0")
        .groupBy(*CHILD_KEY)
        .agg(
            *(
                F.expr(agg_sql).alias(name)
                for name, agg_sql in _NAME_COUNT_AGGREGATES.items()
            )
        )
    )
    child_rule = payloads.resolve_failed_rule(
        F.expr("inventory_holders + earlier_holders > 0")
    )
    return (
        records.groupBy(
            *_REQUEST_COLUMNS, "repeated", "child_pos", *NAME, "exempt", "own_rule"
        )
        .agg(F.min("row_id").alias("row_id"))
        .join(name_counts, CHILD_KEY, "left")
        .join(failed_requests, "request_id", "left")
        .fillna({"accepted": True, **dict.fromkeys(_NAME_COUNT_AGGREGATES, 0)})
        .withColumn("child_rule", child_rule)
    )


def _aggregate_request_results(
    exploded: DataFrame, child_failed: Column, *extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per request, with its ``rule``, ``repeated`` names and ``clashes``.

    Duplicate input rows do not affect these columns.
    """
    name_conflict = F.expr(
        "if(lead_holders > 0 AND NOT exempt, struct(identifier, lead_holders AS holders), NULL)"
    )
    aggregated = exploded.groupBy(*_REQUEST_COLUMNS).agg(
        F.max("repeated").alias("repeated"),
        F.sort_array(F.collect_set(name_conflict)).alias("clashes"),
        F.bool_or(child_failed).alias("child_failed"),
        *extra_aggs,
    )
    content_rule = first_failure(
        {"V7": F.expr("size(clashes) > 0"), "V8": F.col("child_failed")}
    )
    validated = aggregated.withColumn("rule", F.coalesce("shape_rule", content_rule))
    return validated.drop("shape_rule", "child_failed")
