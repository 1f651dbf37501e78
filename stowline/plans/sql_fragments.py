"""DuckDB SQL fragments shared by the ``sql`` modules."""

IS_LIVE_SQL = "coalesce(NOT deleted AND is_duplicate_of IS NULL, false)"

DECLARED_LABELS_CTE = """
    declared(domain, labels) AS (VALUES
        ('storage_type', ['SAN', 'NAS', 'Object']),
        ('media_type', ['HDD', 'SSD', 'Tape, Object']),
        ('capacity_type', ['Raw', 'Usable']),
        ('raid_level', ['0', '1', '5', '6', '10']))"""


def strict_json(json_expr: str, prefix: str = "{") -> str:
    """Build SQL returning ``json_expr`` if it is strict JSON starting with ``prefix``, else null.

    DuckDB's own validation also accepts trailing commas, NaN and infinity.
    """
    strings_masked = rf"""regexp_replace({json_expr}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"""
        CASE WHEN json_valid({json_expr})
              AND starts_with(regexp_replace({json_expr}, '^\s+', ''), '{prefix}')
              AND NOT regexp_matches({strings_masked}, '(?i),\s*[\]}}]|nan|inf')
             THEN {json_expr} END"""


def json_string_at(json_expr: str, path: str) -> str:
    """Build SQL extracting the JSON string at ``path``, or null for any other type."""
    return (
        f"CASE WHEN json_type({json_expr}, '$.{path}') = 'VARCHAR' "
        f"THEN {json_expr} ->> '$.{path}' END"
    )


def json_integer_at(json_expr: str, path: str, sql_type: str) -> str:
    """Build SQL extracting the JSON integer at ``path`` as ``sql_type``, or null otherwise."""
    return (
        f"try_cast(regexp_extract(({json_expr} -> '$.{path}')::VARCHAR, "
        rf"'^(-?[0-9]+)(\.0+)?$', 1) AS {sql_type})"
    )


def valid_size_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) AND {column} >= 0 THEN {column} END"


def epoch_millis(column: str) -> str:
    return f"(epoch_us({column}) - (epoch_us({column}) % 1000 + 1000) % 1000) // 1000"
