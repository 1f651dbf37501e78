"""Read-only inspection and profiling of storage requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions import arrays, json_records, json_text
from stowline.operators.columns import with_columns_evaluated_once
from stowline.operators.joins import lookup_join
from stowline.operators.labels import Labels
from stowline.plans.storage import ingest, payloads
from stowline.plans.storage.names import NAME, get_live_names, with_requested_name

INHERITED_FIELDS = (
    "storage_type",
    "media_type",
    "capacity_type",
    "raid_level",
    "file_system",
    "used_for",
)


def collect_submitted_records(
    requests: DataFrame, merge_splits: DataFrame
) -> DataFrame:
    """Return ``(source, request_id, pos, payload)`` for each standalone or child record."""
    standalone = requests.selectExpr(
        "'request' AS source", "request_id", "0 AS pos", "payload"
    )
    children = merge_splits.select(
        F.lit("child").alias("source"),
        "request_id",
        F.posexplode(json_text.elements("child_array")).alias("pos", "payload"),
    )
    return standalone.unionByName(children)


def build_name_registry(inventory: DataFrame, records: DataFrame) -> DataFrame:
    """Return each live or requested name with its sources and occurrence count."""
    requested_names = (
        with_requested_name(records)
        .drop("payload")
        .dropna()
        .distinct()
        .select(*NAME, "source")
    )
    return (
        get_live_names(inventory)
        .withColumn("source", F.lit("inventory"))
        .unionByName(requested_names)
        .groupBy(*NAME)
        .agg(
            F.sort_array(F.collect_set("source")).alias("sources"),
            F.count("*").alias("mentions"),
        )
    )


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Profile payload keys and their JSON types. Ingestion ignores keys that aren't ``known``."""
    field_types = F.transform_values(
        json_text.members("payload"), lambda _, value: json_text.kind(value)
    )
    return (
        records.distinct()
        .select(
            "source", "request_id", F.explode(field_types).alias("field", "json_type")
        )
        .groupBy("source", "field", "json_type")
        .agg(
            F.count("*").alias("records"), F.min("request_id").alias("first_request_id")
        )
        .withColumn("known", F.col("field").isin(*payloads.PAYLOAD_KEYS))
    )


def find_changed_validation_results(
    requests: DataFrame, inventory: DataFrame, before: Labels, after: Labels
) -> DataFrame:
    """Find requests that stop failing rule A0 once enum labels are added, with their new result."""
    decode_failures = payloads.decode(requests, before).filter("bad_field <> 'payload'")
    retry_requests = decode_failures.select(*requests.columns).dropDuplicates(
        ["request_id"]
    )
    return (
        ingest.validate(retry_requests, inventory, after)
        .filter("bad_field IS NULL")
        .selectExpr("request_id", *NAME, "'A0' AS rule_before", "rule AS rule_after")
    )


def resolve_inherited_config(
    merge_splits: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Preview each child's configuration with null fields inherited from a parent.

    The source parent (``donor_id``) is the first parent for a split. For a merge, it is the parent
    specified in the child's ``inheriting_parent`` field.
    """
    exploded = merge_splits.filter("storage_action IN ('merge', 'split')").select(
        "request_id",
        "storage_action",
        "parent_ids",
        F.posexplode(json_text.elements("child_array")).alias("child_pos", "element"),
    )
    inheriting_parent_id = json_text.members("element")["inheriting_parent"].try_cast(
        "bigint"
    )
    source_parent_id = F.expr("""
        CASE WHEN storage_action = 'split' THEN get(parent_ids, 0)
             WHEN array_contains(parent_ids, named) THEN named END""")
    children = (
        with_columns_evaluated_once(
            exploded,
            child=json_records.texts("element", INHERITED_FIELDS),
            named=F.when(F.expr("storage_action = 'merge'"), inheriting_parent_id),
        )
        .filter("child IS NOT NULL")
        .select("request_id", "child_pos", "child", source_parent_id.alias("entity_id"))
        .distinct()
    )
    parent_configs = inventory.selectExpr(
        "entity_id", "entity_id AS donor_id", *INHERITED_FIELDS
    )
    inherited_flags = (
        f"int(child.{field} IS NULL AND {field} IS NOT NULL)"
        for field in INHERITED_FIELDS
    )
    return lookup_join(children, parent_configs, "entity_id").selectExpr(
        "request_id",
        "child_pos",
        "donor_id",
        *(f"coalesce(child.{field}, {field}) AS {field}" for field in INHERITED_FIELDS),
        f"{' + '.join(inherited_flags)} AS inherited_count",
    )


def zip_parents_and_children(merge_splits: DataFrame) -> DataFrame:
    """Zip and explode each request's parent and child arrays, padding the shorter with nulls."""
    children = json_records.parse_record_array("child_array", {"identifier": "string"})
    parsed_requests = with_columns_evaluated_once(
        merge_splits,
        parents=F.coalesce("parent_ids", F.array()),
        children=F.coalesce(children, F.array()),
    )
    return (
        parsed_requests.selectExpr(
            "request_id", "parents", "children.identifier AS names"
        )
        .distinct()
        .selectExpr(
            "request_id",
            "size(names) AS size",
            "posexplode(arrays_zip(parents, names))",
        )
        .selectExpr(
            "request_id",
            "pos",
            "col.parents AS parent_id",
            "pos < size AS has_child",
            "col.names AS identifier",
        )
    )


def parse_parent_lists(
    df: DataFrame, text_column: str, extra_id_column: str
) -> DataFrame:
    """Parse id array literals like ``{1,2}``, count the ids and append ``extra_id_column``."""
    return with_columns_evaluated_once(
        df, parsed=arrays.parse_id_list(F.col(text_column))
    ).select(
        *df.columns,
        (F.isnotnull(text_column) & F.isnull("parsed")).alias("malformed"),
        "parsed",
        arrays.length_or_null("parsed").alias("element_count"),
        arrays.append("parsed", F.col(extra_id_column)).alias("appended"),
    )
