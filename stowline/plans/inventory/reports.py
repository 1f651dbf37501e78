"""Capacity and usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions import json_records, json_text
from stowline.functions.numbers import valid_size_or_null
from stowline.operators import sketches
from stowline.operators.columns import with_columns_evaluated_once, union_by_name
from stowline.operators.groups import top_per_group
from stowline.plans.storage.names import NAME, is_live
from stowline.plans.storage.payloads import DEFAULT_UNITS
from stowline.sources.tables import create_inline_table

MEASURES = tuple(DEFAULT_UNITS)


def get_live_storage_sizes(inventory: DataFrame) -> DataFrame:
    """Return live storages, with ``capacity`` and ``used`` null unless finite and non-negative."""
    return inventory.filter(is_live()).withColumns(
        {
            "capacity": valid_size_or_null(F.col("disk_size_capacity_bytes")),
            "used": valid_size_or_null(F.col("disk_size_used_bytes")),
        }
    )


def compute_capacity_totals(inventory: DataFrame) -> DataFrame:
    """Aggregate live storage sizes per organization and type, per organization, and overall.

    Subtotals are rolled up from the finest grain, so each storage is aggregated only once.
    """
    group_cols = ["organization_id", "storage_type"]
    aggregations = {
        "storages": "count(*)",
        "capacity_bytes": "sum(capacity)",
        "used_bytes": "sum(used)",
        "comparable_capacity": "sum(capacity) FILTER (WHERE used IS NOT NULL)",
        "comparable_used": "sum(used) FILTER (WHERE capacity IS NOT NULL)",
        "overfull": "count_if(used > capacity)",
    }
    agg_exprs = (F.expr(expr).alias(name) for name, expr in aggregations.items())
    totals_by_type = (
        get_live_storage_sizes(inventory).groupBy(*group_cols).agg(*agg_exprs)
    )
    stacked_levels = totals_by_type.selectExpr(
        """stack(3, 'type', organization_id, storage_type,
                    'organization', organization_id, NULL,
                    'all', NULL, NULL) AS (level, organization_id, storage_type)""",
        *aggregations,
    )
    # Unlike rollup(), this produces a grand total row even when there are no live storages.
    grand_total = create_inline_table(inventory.sparkSession, [["all"]], "level string")
    return (
        union_by_name([stacked_levels, grand_total])
        .groupBy("level", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .selectExpr(
            "level",
            *group_cols,
            "coalesce(storages, 0) AS storages",
            "capacity_bytes",
            "used_bytes",
            "try_divide(comparable_used, comparable_capacity) AS used_share",
            "coalesce(overfull, 0) AS overfull",
        )
    )


def get_fullest_storages(inventory: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` live storages per organization, ranked by used share."""
    utilization = (
        get_live_storage_sizes(inventory)
        .filter("organization_id IS NOT NULL AND capacity > 0 AND used IS NOT NULL")
        .withColumn("used_share", F.expr("used / capacity"))
    )
    order_by = [F.desc("used_share"), F.asc("entity_id")]
    return top_per_group(
        utilization, ["organization_id"], order_by, count, "place"
    ).select("organization_id", "place", "entity_id", "identifier", "used_share")


def compute_capacity_quantiles(inventory: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 of live capacity per storage and media type (0.1% rank error)."""
    return sketches.compute_approx_quantiles(
        get_live_storage_sizes(inventory).filter("capacity IS NOT NULL"),
        ["storage_type", "media_type"],
        "capacity",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        error=0.001,
    ).withColumnsRenamed(
        {"rows": "storages", "lowest": "min_bytes", "highest": "max_bytes"}
    )


def build_monthly_name_sketches(inventory: DataFrame) -> DataFrame:
    """Build a mergeable distinct-count sketch of identifiers per organization and capture month."""
    named_storages = inventory.dropna(subset=NAME).withColumn(
        "month", F.expr("trunc(CAST(capture_time AS date), 'month')")
    )
    return sketches.build_distinct_sketches(
        named_storages, ["organization_id", "month"], "identifier"
    )


def flatten_usage(inventory: DataFrame) -> DataFrame:
    """Flatten usage JSON into typed columns. Quoted numbers parse; invalid values become null."""
    usage_schema = {
        **dict.fromkeys(MEASURES, {"mean_value": "number", "peak_value": "number"}),
        "access_frequency": {"acceptability": "json"},
    }
    metric_cols = [
        F.col(f"usage.{measure}.{stat}_value").alias(f"{stat}_{measure}")
        for measure in MEASURES
        for stat in ("mean", "peak")
    ]
    frequency_json = F.col("usage.access_frequency.acceptability")
    is_string_or_json_null = F.isnotnull("access_frequency") | (
        frequency_json == "null"
    )
    return (
        with_columns_evaluated_once(
            inventory, usage=json_records.record("usage_values", usage_schema)
        )
        .withColumn("access_frequency", json_records.read(frequency_json, "string"))
        .select(
            "entity_id",
            F.isnotnull("usage").alias("readable"),
            *metric_cols,
            "access_frequency",
            F.when(is_string_or_json_null, json_text.quote("access_frequency")).alias(
                "access_frequency_json"
            ),
        )
    )
