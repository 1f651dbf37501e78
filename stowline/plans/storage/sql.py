"""DuckDB reference SQL for the expected results of the storage queries.

Applying merges and splits is inherently sequential, so the tests check it against a loop-based
reference implementation instead.
"""

from stowline.plans.sql_fragments import IS_LIVE_SQL, strict_json, json_string_at
from stowline.plans.storage.inspection import INHERITED_FIELDS
from stowline.plans.storage.payloads import DEFAULT_LABELS, METRIC_KEYS, PAYLOAD_KEYS

_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_SIZE_PATTERN = r"(?s)[0-9]+(.[0-9]+)?"
_PARSEABLE_SIZE_PATTERN = r"[0-9]+([.eE][0-9]+)?"


def _invalid_field_sql(key: str, labels: dict) -> str:
    value_sql = f"(doc ->> '{key}')"
    if key in labels:
        return f"{value_sql} NOT IN {labels[key]}"
    return f"NOT (regexp_full_match({value_sql}, '{_DECIMAL_PATTERN}') AND isfinite(try_cast({value_sql} AS DOUBLE)))"


def _bytes(size_col: str) -> str:
    return f"""CASE WHEN regexp_full_match({size_col}, '{_PARSEABLE_SIZE_PATTERN}')
                    THEN nullif({size_col}::DOUBLE * 1073741824, 'inf') END"""


def validated_requests_sql(
    requests_table: str = "storage_requests", labels: dict = DEFAULT_LABELS
) -> str:
    """Build SQL that decodes distinct requests and adds ``own_rule``, ``rule_alone`` and ``rule_in_turn``."""
    validated_keys = [
        key for key in PAYLOAD_KEYS if key in labels or key in METRIC_KEYS
    ]
    bad_field_cases = " ".join(
        f"WHEN {_invalid_field_sql(key, labels)} THEN '{key}'" for key in validated_keys
    )
    fields_sql = ", ".join(
        f"(sound ->> '{key}')::{'DOUBLE' if key in METRIC_KEYS else 'VARCHAR'} AS {key.lower()}"
        for key in PAYLOAD_KEYS
    )
    return f"""
        WITH parsed AS (
            SELECT *, {strict_json("payload")} AS doc FROM (SELECT DISTINCT * FROM {requests_table})),
        faults AS (
            SELECT *, CASE WHEN doc IS NULL THEN 'payload' {bad_field_cases} END AS bad_field
            FROM parsed),
        decoded AS (
            SELECT request_id, submitted_at, excluded_name, bad_field, {fields_sql}
            FROM (SELECT *, if(bad_field IS NULL, doc, NULL) AS sound FROM faults)),
        sized AS (
            SELECT *, {_bytes("capacity_gb")} AS capacity_bytes, {_bytes("used_gb")} AS used_bytes
            FROM decoded),
        checked AS (
            SELECT *, CASE WHEN bad_field IS NOT NULL THEN 'A0'
                           WHEN identifier IS NULL OR capacity_gb IS NULL THEN 'A1'
                           WHEN organization_id IS NULL THEN 'A2'
                           WHEN NOT regexp_full_match(capacity_gb, '{_SIZE_PATTERN}') THEN 'A4'
                           WHEN NOT regexp_full_match(used_gb, '{_SIZE_PATTERN}') THEN 'A5'
                           WHEN capacity_bytes IS NULL OR (used_gb IS NULL) <> (used_bytes IS NULL)
                           THEN 'A6' END AS own_rule,
                   capacity_gb IS NOT NULL AND organization_id IS NOT NULL
                       AND identifier <> coalesce(excluded_name, '') AS name_checked,
                   EXISTS (FROM storage_inventory i
                           WHERE {IS_LIVE_SQL} AND i.organization_id = sized.organization_id
                             AND i.identifier = sized.identifier) AS in_inventory
            FROM sized)
        SELECT *, if(name_checked AND in_inventory, 'A3', own_rule) AS rule_alone,
               if(name_checked AND (in_inventory OR request_id > min(request_id)
                      FILTER (own_rule IS NULL) OVER (PARTITION BY organization_id, identifier)),
                  'A3', own_rule) AS rule_in_turn
        FROM checked"""


_VALIDATED_REQUESTS_SUBQUERY = f"({validated_requests_sql()})"

STORAGE_PAYLOAD_DECODE = f"""
    SELECT request_id, bad_field, {", ".join(PAYLOAD_KEYS).lower()} FROM {_VALIDATED_REQUESTS_SUBQUERY}
"""

STORAGE_VALIDATE = f"""
    SELECT request_id, if(rule_alone IS NULL, 'Success', 'Failed') AS status, rule_alone AS rule
    FROM {_VALIDATED_REQUESTS_SUBQUERY}
"""

STORAGE_INGEST = f"""
    SELECT request_id, if(rule_in_turn IS NULL, 'Success', 'Failed') AS status,
           rule_in_turn AS rule, organization_id, identifier,
           if(rule_in_turn IS NULL, place, NULL)
               + (SELECT coalesce(max(entity_id), 0) FROM storage_inventory) AS entity_id,
           if(rule_in_turn IS NULL, place, NULL)
               + (SELECT coalesce(max(capture_id), 0) FROM storage_inventory) AS capture_id
    FROM (SELECT *, row_number() OVER (PARTITION BY rule_in_turn ORDER BY request_id) AS place
          FROM {_VALIDATED_REQUESTS_SUBQUERY})
"""

_EXTENDED_LABELS = {
    **DEFAULT_LABELS,
    "storage_type": ("SAN", "NAS", "Object", "Tape Backup"),
}

ENUM_ADD_LABEL = f"""
    SELECT request_id, new.organization_id, new.identifier,
           old.rule_alone AS rule_before, new.rule_alone AS rule_after
    FROM {_VALIDATED_REQUESTS_SUBQUERY} old JOIN ({validated_requests_sql(labels=_EXTENDED_LABELS)}) new USING (request_id)
    WHERE old.rule_alone IS DISTINCT FROM new.rule_alone
"""

_RECORDS_CTES = f"""
    live AS (FROM storage_inventory WHERE {IS_LIVE_SQL}),
    sent AS (
        SELECT *, {strict_json("payload")} AS doc FROM (SELECT DISTINCT * FROM storage_requests)),
    calls AS (
        SELECT *, coalesce(json_extract({strict_json("child_array", "[")}, '$[*]'), []) AS elements
        FROM (SELECT DISTINCT * FROM merge_split_requests)),
    children AS (
        SELECT *, if(json_type(element) = 'OBJECT', element, NULL) AS doc
        FROM (SELECT request_id, storage_action, parent_ids, excluded_name,
                     elements[1] ->> '$.organization_id' AS lead_organization,
                     unnest(range(len(elements)))::INTEGER AS child_pos, unnest(elements) AS element
              FROM calls)),
    records AS (
        SELECT 'request' AS source, request_id, doc FROM sent
        UNION ALL SELECT 'child', request_id, doc FROM children)
"""

MERGE_SPLIT_VALIDATE = f"""
    WITH {_RECORDS_CTES},
    named AS (
        SELECT request_id, lead_organization, excluded_name, doc ->> 'identifier' AS name,
               count(*) AS times
        FROM children GROUP BY ALL),
    facts AS (
        SELECT request_id, storage_action, coalesce(len(parent_ids), 0)::INTEGER AS parent_count,
               len(elements)::INTEGER AS child_count,
               (SELECT string_agg(name, ',' ORDER BY name) FROM named
                WHERE named.request_id = calls.request_id AND times > 1) AS repeated,
               (SELECT string_agg(name, ',' ORDER BY name)
                FROM named JOIN live ON organization_id = lead_organization AND identifier = name
                WHERE named.request_id = calls.request_id
                  AND name <> coalesce(named.excluded_name, '')) AS taken
        FROM calls)
    SELECT request_id, parent_count, child_count,
           CASE WHEN coalesce(storage_action, '') NOT IN ('merge', 'split') THEN 'V1'
                WHEN parent_count = 0 THEN 'V2'
                WHEN child_count = 0 THEN 'V3'
                WHEN storage_action = 'merge' AND parent_count = 1 THEN 'V4'
                WHEN storage_action = 'split' AND child_count = 1 THEN 'V5'
                WHEN repeated IS NOT NULL THEN 'V6'
                WHEN taken IS NOT NULL THEN 'V7' END AS rule,
           CASE rule WHEN 'V6' THEN repeated WHEN 'V7' THEN taken END AS identifiers
    FROM facts
"""

PARENT_CHILD_ZIP = f"""
    WITH {_RECORDS_CTES}
    SELECT request_id, pos::INTEGER AS pos, parent_ids[pos + 1] AS parent_id,
           pos < len(elements) AS has_child,
           {json_string_at("elements[pos + 1]", "identifier")} AS identifier
    FROM (SELECT *, unnest(range(greatest(len(parent_ids), len(elements)))) AS pos FROM calls)
"""

_INHERITED_COLUMNS_SQL = ", ".join(
    f"coalesce(doc ->> '{f}', donor.{f}) AS {f}" for f in INHERITED_FIELDS
)
_INHERITED_COUNT_SQL = " + ".join(
    f"((doc ->> '{f}') IS NULL AND donor.{f} IS NOT NULL)::INT"
    for f in INHERITED_FIELDS
)

MERGE_SPLIT_INHERIT_CONFIG = f"""
    WITH {_RECORDS_CTES},
    heirs AS (
        SELECT *, CASE WHEN json_type(doc, 'inheriting_parent') IN ('BIGINT', 'UBIGINT')
                       THEN try_cast(doc ->> 'inheriting_parent' AS BIGINT) END AS named
        FROM children WHERE doc IS NOT NULL AND storage_action IN ('merge', 'split'))
    SELECT request_id, child_pos, donor.entity_id AS donor_id, {_INHERITED_COLUMNS_SQL},
           {_INHERITED_COUNT_SQL} AS inherited_count
    FROM heirs LEFT JOIN storage_inventory donor
      ON donor.entity_id = CASE WHEN storage_action = 'split' THEN parent_ids[1]
                                WHEN list_contains(parent_ids, named) THEN named END
"""

_REQUESTED_NAME_SQL = f"""
    {json_string_at("doc", "organization_id")} AS organization_id,
    {json_string_at("doc", "identifier")} AS identifier"""

STORAGE_NAME_UNION = f"""
    WITH {_RECORDS_CTES}
    SELECT organization_id, identifier, list_sort(list(DISTINCT source)) AS sources,
           count(*) AS mentions
    FROM (SELECT {_REQUESTED_NAME_SQL}, source FROM records
          UNION ALL SELECT organization_id, identifier, 'inventory' FROM live)
    WHERE organization_id IS NOT NULL AND identifier IS NOT NULL GROUP BY ALL
"""

PAYLOAD_FIELD_PROFILE = f"""
    WITH {_RECORDS_CTES}
    SELECT source, field,
           CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
                WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(json_type(value)) END AS json_type,
           count(*) AS records, min(request_id) AS first_request_id,
           field IN {PAYLOAD_KEYS} AS known
    FROM (SELECT source, request_id, unnest(json_keys(doc)) AS field,
                 unnest(json_extract(doc, '$.*')) AS value
          FROM records)
    GROUP BY ALL
"""

NAME_CHECK_TABLE_FUNCTION = f"""
    WITH {_RECORDS_CTES}
    SELECT request_id, count(entity_id) FILTER (identifier <> exempt) AS holders,
           min(entity_id) FILTER (identifier <> exempt) AS lowest_entity_id,
           count(entity_id) FILTER (identifier <> '') AS default_holders
    FROM (SELECT request_id, coalesce(excluded_name, '') AS exempt, {_REQUESTED_NAME_SQL} FROM sent)
    LEFT JOIN live USING (organization_id, identifier)
    GROUP BY request_id
"""
