"""Storage jobs. Each reads one directory of tables and writes only to temporary storage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.operators import labels, sketches
from stowline.operators.columns import union_by_name
from stowline.operators.joins import lookup_join, range_pruned_join
from stowline.plans.storage import (
    inspection,
    merge_split,
    merge_split_rules,
    name_check,
    payloads,
    warehouse,
)
from stowline.plans.storage.names import NAME, with_requested_name
from stowline.plans.storage.payloads import DEFAULT_LABELS, DEFAULT_UNITS
from stowline.sources.scratch import materialize
from stowline.sources.store import TableStore
from stowline.sources.tables import read_table

LOAD_TIME = datetime(2024, 2, 1)


def storage_payload_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's 22 typed fields, or the name of the field that fails conversion."""
    decoded = payloads.decode(_read_distinct_requests(spark, sf_dir), DEFAULT_LABELS)
    return decoded.select(
        "request_id", "bad_field", *map(str.lower, payloads.PAYLOAD_KEYS)
    )


def storage_usage_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the usage document of each decodable request and the values parsed back from it."""
    documents = (
        payloads.decode(_read_distinct_requests(spark, sf_dir), DEFAULT_LABELS)
        .filter("bad_field IS NULL")
        .select("request_id", payloads.build_usage_document().alias("usage_values"))
        .withColumn(
            "parsed", F.from_json("usage_values", "map<string, map<string, string>>")
        )
    )
    leaf_values_sql = "flatten(transform(map_values(parsed), part -> map_values(part)))"
    return documents.selectExpr(
        "request_id",
        "usage_values",
        *(
            f"double(parsed.{metric}.{stat}_value) AS {stat}_{metric}"
            for metric in DEFAULT_UNITS
            for stat in ("mean", "peak")
        ),
        *(f"parsed.{metric}.unit AS {metric}_unit" for metric in DEFAULT_UNITS),
        "parsed.access_frequency.acceptability AS access_frequency",
        f"size(filter({leaf_values_sql}, leaf -> leaf IS NULL)) AS null_leaves",
    )


def merge_split_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each merge or split independently; return the first of V1 to V7 that it fails."""
    return merge_split_rules.validate(
        _read_merge_splits(spark, sf_dir), _read_inventory(spark, sf_dir)
    )


def merge_split_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all merges and splits; return each one's outcome and inserted row counts."""
    store = TableStore.temporary(spark)
    _apply_merge_splits(_read_merge_splits(spark, sf_dir), sf_dir, store)
    return merge_split.add_stored_counts(store).select(
        "request_id", "status", "rule", "children_added", "edges_added", "entity_ids"
    )


def merge_split_revert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all merges and splits, then the revert requests; return the reverted children."""
    store = TableStore.temporary(spark)
    merge_split.initialize_lineage(
        read_table(spark, sf_dir, warehouse.LINEAGE_TABLE), store
    )
    _apply_merge_splits(_read_merge_splits(spark, sf_dir), sf_dir, store)
    revert_requests = read_table(spark, sf_dir, "revert_requests")
    return merge_split.revert(revert_requests, store, _read_inventory(spark, sf_dir))


def merge_split_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the response message and JSON envelope for each merge or split."""
    validation = merge_split_rules.validate_batch(
        _read_merge_splits(spark, sf_dir), _read_inventory(spark, sf_dir)
    )
    return merge_split.build_responses(validation.outcomes)


def storage_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the merges; return each new child with its parent ids from the lineage table."""
    store = TableStore.temporary(spark)
    _apply_merge_splits(
        _read_merge_splits(spark, sf_dir).filter("storage_action = 'merge'"),
        sf_dir,
        store,
    )
    children = _read_stored_children(store).drop("child_count")
    return (
        children.join(store.read(warehouse.LINEAGE_TABLE), "entity_id", "left")
        .groupBy(*children.columns)
        .agg(F.sort_array(F.collect_list("parent_id")).alias("parent_ids"))
    )


def storage_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the splits; return each stored lineage edge with its new child."""
    store = TableStore.temporary(spark)
    _apply_merge_splits(
        _read_merge_splits(spark, sf_dir).filter("storage_action = 'split'"),
        sf_dir,
        store,
    )
    children = _read_stored_children(store)
    child_edges = children.join(store.read(warehouse.LINEAGE_TABLE), "entity_id")
    return child_edges.select(*children.columns[:-1], "parent_id", "child_count")


def merge_split_reuse_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return children that reuse their request's ``excluded_name``, with counts of existing uses."""
    validation = merge_split_rules.validate_batch(
        _read_merge_splits(spark, sf_dir), _read_inventory(spark, sf_dir)
    )
    return (
        validation.children.filter("exempt AND identifier <> ''")
        .join(validation.outcomes.select("request_id", "status", "rule"), "request_id")
        .select(
            "request_id",
            "child_pos",
            *NAME,
            "status",
            "rule",
            "inventory_holders",
            "earlier_holders",
        )
    )


def merge_split_atomic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For requests that pass V1 to V7, return each child's failed rule and whether it was stored."""
    store = TableStore.temporary(spark)
    validation = _apply_merge_splits(_read_merge_splits(spark, sf_dir), sf_dir, store)
    eligible_requests = validation.outcomes.filter("rule IS NULL OR rule = 'V8'")
    first_failures = (
        validation.children.filter("child_rule IS NOT NULL")
        .groupBy("request_id")
        .agg(F.min("child_pos").alias("failed_at"))
    )
    stored_entities = store.read("entity").selectExpr("entity_id", "true AS found")
    return (
        lookup_join(validation.children, stored_entities, "entity_id")
        .join(eligible_requests, "request_id", "left_semi")
        .join(first_failures, "request_id", "left")
        .selectExpr(
            "request_id",
            "child_pos",
            "child_rule",
            "child_pos <=> failed_at AS first_failure",
            "found IS NOT NULL AS stored",
        )
    )


def lineage_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lineage edges that applying all merges and splits would add, as a dry run."""
    requests = _read_merge_splits(spark, sf_dir)
    validation = merge_split_rules.validate_batch(
        requests, _read_inventory(spark, sf_dir)
    )
    return merge_split.build_new_edges(requests, validation.children)


def lineage_edges_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all requests twice; return the lineage table, with each new edge's child key."""
    store = TableStore.temporary(spark)
    merge_split.initialize_lineage(
        read_table(spark, sf_dir, warehouse.LINEAGE_TABLE), store
    )
    for _ in range(2):
        _apply_merge_splits(_read_merge_splits(spark, sf_dir), sf_dir, store)
    children = merge_split.get_accepted_children(store.read(merge_split.OUTCOMES))
    return lookup_join(
        store.read(warehouse.LINEAGE_TABLE), children, "entity_id"
    ).selectExpr(
        "entity_id",
        "parent_id",
        "if(request_id IS NULL, entity_id, NULL) AS old_entity_id",
        "request_id",
        "child_pos",
    )


def merge_split_inherit_config(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the configuration that each child would have if it inherited from a parent."""
    requests = _read_merge_splits(spark, sf_dir)
    return inspection.resolve_inherited_config(requests, _read_inventory(spark, sf_dir))


def parent_child_zip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zip each request's parents and children by position."""
    return inspection.zip_parents_and_children(_read_merge_splits(spark, sf_dir))


def storage_name_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the names in the inventory and both request tables into one registry."""
    return inspection.build_name_registry(
        _read_inventory(spark, sf_dir), _read_submitted_records(spark, sf_dir)
    )


def payload_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the JSON keys and types found in submitted payloads."""
    return inspection.profile_payload_fields(_read_submitted_records(spark, sf_dir))


def enum_add_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the storage type 'Tape Backup' and list the requests whose validation result changes."""
    extended_labels = labels.add_label(DEFAULT_LABELS, "storage_type", "Tape Backup")
    store = TableStore.temporary(
        spark, {"labels": labels.to_table(spark, extended_labels)}
    )
    return inspection.find_changed_validation_results(
        _read_requests(spark, sf_dir),
        _read_inventory(spark, sf_dir),
        before=DEFAULT_LABELS,
        after=labels.from_table(store.read("labels")),
    )


def name_check_table_function(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Call ``name_holders`` for every request, with and without its optional last argument.

    Calls are deduplicated and joined back, so a frequently requested name doesn't become a hot key.
    """
    name_check.register_name_holders(_read_inventory(spark, sf_dir))
    with_names = with_requested_name(_read_requests(spark, sf_dir))
    calls = materialize(
        with_names.select(
            "request_id", F.struct(*NAME, "excluded_name").alias("call")
        ).distinct()
    )

    def query_name_holders(*arg_names: str) -> DataFrame:
        args_sql = ", ".join(f"call.{arg_name}" for arg_name in arg_names)
        return spark.sql(
            f"SELECT * FROM (SELECT DISTINCT call FROM {{calls}}), LATERAL name_holders({args_sql})",
            calls=calls,
        )

    default_results = query_name_holders(*NAME).selectExpr(
        "call", "holders AS default_holders"
    )
    combined_results = query_name_holders(*NAME, "excluded_name").join(
        default_results, "call"
    )
    return lookup_join(calls, combined_results, "call").drop("call")


def approx_live_name_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the requested names against a stored Bloom filter of the live names."""
    store = TableStore.temporary(spark)
    name_check.save_bloom_filter(_read_inventory(spark, sf_dir), store)
    return name_check.screen_requested_names(_read_requests(spark, sf_dir), store)


def approx_frequent_submitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the organizations that submit more than about 0.15% of all requests."""
    with_names = with_requested_name(_read_requests(spark, sf_dir))
    return sketches.find_frequent_values(
        with_names, "organization_id", share=0.0015, error=0.0005
    )


def _read_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "storage_inventory")


def _read_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "storage_requests", spread=True)


def _read_merge_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "merge_split_requests", spread=True)


def _read_distinct_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "storage_requests").dropDuplicates(["request_id"])


def _read_submitted_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    requests = read_table(spark, sf_dir, "storage_requests")
    return inspection.collect_submitted_records(
        requests, _read_merge_splits(spark, sf_dir)
    )


def _apply_merge_splits(
    requests: DataFrame, sf_dir: str, store: TableStore
) -> merge_split.BatchValidationResult:
    return merge_split.apply(
        requests, _read_inventory(store.spark, sf_dir), store, load_time=LOAD_TIME
    )


def _read_stored_children(store: TableStore) -> DataFrame:
    tables = store.read_all([merge_split.OUTCOMES, "entity", "entity_storages"])
    children = tables[merge_split.OUTCOMES].select(
        "request_id",
        "child_count",
        F.posexplode("entity_ids").alias("child_pos", "entity_id"),
    )
    return (
        children.join(tables["entity"], "entity_id")
        .join(tables["entity_storages"], "entity_id")
        .selectExpr(
            "request_id",
            "child_pos",
            "entity_id",
            "organization_id",
            "entity_name AS identifier",
            "disk_size_capacity_bytes AS capacity_bytes",
            "disk_size_used_bytes AS used_bytes",
            "child_count",
        )
    )
