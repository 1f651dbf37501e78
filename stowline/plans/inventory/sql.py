"""DuckDB reference SQL defining the expected results of the inventory queries."""

from stowline.plans.sql_fragments import (
    IS_LIVE_SQL,
    valid_size_or_null,
    strict_json,
    json_string_at,
)
from stowline.plans.storage.sql import validated_requests_sql

_LIVE_SIZES_CTE = f"""
    sizes AS (
        SELECT *, {valid_size_or_null("disk_size_capacity_bytes")} AS capacity,
               {valid_size_or_null("disk_size_used_bytes")} AS used
        FROM storage_inventory WHERE {IS_LIVE_SQL})"""

ORG_CAPACITY_REPORT = f"""
    WITH {_LIVE_SIZES_CTE}
    SELECT CASE grouping(organization_id, storage_type)
               WHEN 0 THEN 'type' WHEN 1 THEN 'organization' ELSE 'all' END AS level,
           organization_id, storage_type, count(*) AS storages,
           sum(capacity) AS capacity_bytes, sum(used) AS used_bytes,
           sum(used) FILTER (capacity IS NOT NULL)
               / nullif(sum(capacity) FILTER (used IS NOT NULL), 0) AS used_share,
           count(*) FILTER (used > capacity) AS overfull
    FROM sizes GROUP BY ROLLUP (organization_id, storage_type)
"""

ORG_CAPACITY_AFTER_INGEST = f"""
    WITH enlarged AS (
        FROM storage_inventory UNION ALL BY NAME
        SELECT organization_id, storage_type, false AS deleted,
               capacity_bytes AS disk_size_capacity_bytes, used_bytes AS disk_size_used_bytes
        FROM ({validated_requests_sql()}) WHERE rule_in_turn IS NULL)
    FROM ({ORG_CAPACITY_REPORT.replace("storage_inventory", "enlarged")})
"""

FULLEST_STORAGES_PER_ORG = f"""
    WITH {_LIVE_SIZES_CTE}
    SELECT organization_id,
           (row_number() OVER (PARTITION BY organization_id
                               ORDER BY used / capacity DESC, entity_id))::INTEGER AS place,
           entity_id, identifier, used / capacity AS used_share
    FROM sizes WHERE organization_id IS NOT NULL AND capacity > 0 AND used IS NOT NULL
    QUALIFY place <= 3
"""

_SIZE_COLUMNS = [
    f"disk_size_{size}_bytes" for size in ("capacity", "provisioned", "used")
]

NAN_TO_NULL = f"""
    SELECT entity_id, {", ".join(f"if(isnan({col}), NULL, {col}) AS {col}" for col in _SIZE_COLUMNS)}, label,
           {" + ".join(f"(isnan(i.{col}) IS TRUE)::INTEGER" for col in _SIZE_COLUMNS)} AS replaced
    FROM storage_inventory i
"""

_JSON_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_METRIC_COLUMNS_SQL = ", ".join(
    f"""CASE WHEN regexp_full_match(doc ->> '$.{measure}.{stat}_value', '{_JSON_NUMBER_PATTERN}')
             THEN (doc ->> '$.{measure}.{stat}_value')::DOUBLE END AS {stat}_{measure}"""
    for measure in ("iops", "throughput", "disk_latency")
    for stat in ("mean", "peak")
)

USAGE_JSON_EXTRACT = f"""
    SELECT entity_id, doc IS NOT NULL AS readable, {_METRIC_COLUMNS_SQL},
           {json_string_at("doc", "access_frequency.acceptability")} AS access_frequency,
           CASE WHEN json_type(doc, '$.access_frequency.acceptability') IN ('VARCHAR', 'NULL')
                THEN (doc -> '$.access_frequency.acceptability')::VARCHAR
           END AS access_frequency_json
    FROM (SELECT entity_id, {strict_json("usage_values")} AS doc FROM storage_inventory)
"""

INVENTORY_MARK_DUPLICATES = f"""
    SELECT entity_id, organization_id, identifier, min(entity_id) OVER name AS is_duplicate_of,
           count(*) OVER name AS group_size
    FROM (SELECT entity_id, organization_id, identifier FROM storage_inventory
          WHERE {IS_LIVE_SQL} AND organization_id IS NOT NULL AND identifier IS NOT NULL)
    WINDOW name AS (PARTITION BY organization_id, identifier)
    QUALIFY entity_id > is_duplicate_of
"""

DUPLICATE_CHAIN_RESOLVE = """
    WITH RECURSIVE walked(start, id) AS (
        SELECT entity_id, is_duplicate_of FROM storage_inventory WHERE is_duplicate_of IS NOT NULL
        UNION
        SELECT start, is_duplicate_of FROM walked JOIN storage_inventory ON entity_id = id
        WHERE is_duplicate_of IS NOT NULL),
    ends AS (
        SELECT start, count(*) AS steps, bool_or(entity_id IS NULL) AS dangling,
               max(entity_id) FILTER (is_duplicate_of IS NULL) AS canonical_id,
               bool_or(deleted) FILTER (is_duplicate_of IS NULL) AS canonical_deleted
        FROM walked LEFT JOIN storage_inventory ON entity_id = id GROUP BY start)
    SELECT start AS entity_id,
           CASE WHEN dangling THEN 'dangling'
                WHEN canonical_id IS NULL THEN 'loop' ELSE 'resolved' END AS state,
           canonical_id, if(canonical_id IS NULL, NULL, steps)::INTEGER AS hops, canonical_deleted
    FROM ends
"""
