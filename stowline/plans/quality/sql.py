"""DuckDB reference SQL defining the expected results of the data quality queries."""

from stowline.plans.sql_fragments import DECLARED_LABELS_CTE, IS_LIVE_SQL

_ENUM_VALUES_CTES = f"""
    {DECLARED_LABELS_CTE},
    stored AS (
        SELECT entity_id, organization_id, {IS_LIVE_SQL} AS live,
               unnest(['storage_type', 'media_type', 'capacity_type', 'raid_level']) AS domain,
               unnest([storage_type, media_type, capacity_type, raid_level]) AS value
        FROM storage_inventory)
"""

ENUM_VALIDATE = f"""
    WITH {_ENUM_VALUES_CTES}
    SELECT entity_id, domain AS column_name, value
    FROM stored JOIN declared USING (domain) WHERE NOT list_contains(labels, value)
"""

ENUM_RANGE_USAGE = f"""
    WITH {_ENUM_VALUES_CTES}
    SELECT domain, labels,
           list_transform(labels, lambda label: coalesce(counts[label], 0)::BIGINT) AS use_counts,
           null_count, undeclared_count
    FROM (SELECT domain, labels, histogram(value) AS counts,
                 count(entity_id) - count(value) AS null_count,
                 count(*) FILTER (NOT list_contains(labels, value)) AS undeclared_count
          FROM declared LEFT JOIN stored USING (domain) GROUP BY ALL)
"""

_DOMAIN_PIVOT_SQL = ", ".join(
    f"any_value(used) FILTER (domain = '{domain}') AS {domain}"
    for domain in ("storage_type", "media_type", "capacity_type", "raid_level")
)

ENUM_RANGE_PER_ORG = f"""
    WITH {_ENUM_VALUES_CTES}
    SELECT organization_id, {_DOMAIN_PIVOT_SQL}
    FROM (SELECT *, list_filter(labels, lambda label: list_contains(seen, label)) AS used
          FROM (SELECT organization_id, domain, labels, list(value) AS seen
                FROM stored JOIN declared USING (domain) WHERE live GROUP BY ALL))
    GROUP BY organization_id
"""

ENUM_REMOVE_LABEL = f"""
    WITH {_ENUM_VALUES_CTES}
    SELECT domain, value AS label, organization_id, count(*) AS row_count,
           count(*) FILTER (live) AS live_count, min(entity_id) AS first_entity_id
    FROM stored
    WHERE domain = 'storage_type' AND value = 'Tape Backup'
       OR domain = 'capacity_type' AND value IN ('Raw', 'Usable')
    GROUP BY ALL
"""

CHECK_COLUMN_CONSTRAINTS = """
    WITH checked(table_name, row_id, column_name, value) AS (
        SELECT 'app_users', id, 'name', name FROM app_users
        UNION ALL SELECT 'app_users', id, 'email', email FROM app_users
        UNION ALL SELECT 'org_roles', id, 'name', name FROM org_roles
        UNION ALL SELECT 'storage_inventory', entity_id, 'organization_id', organization_id
                  FROM storage_inventory
        UNION ALL SELECT 'storage_inventory', entity_id, 'identifier', identifier
                  FROM storage_inventory)
    SELECT table_name, row_id, column_name, if(value IS NULL, 'null', 'too_long') AS problem,
           length(value)::INTEGER AS text_length
    FROM checked WHERE value IS NULL OR length(rtrim(value, ' ')) > 191
"""

CHECK_PRIMARY_KEY = """
    WITH keyed(table_name, key_1, key_2, has_null) AS (
        SELECT 'storage_requests', request_id, NULL::BIGINT, request_id IS NULL
        FROM storage_requests
        UNION ALL SELECT 'users_keys', user_id, NULL, user_id IS NULL FROM users_keys
        UNION ALL SELECT 'roles_users', role_id, user_id, role_id IS NULL OR user_id IS NULL
                  FROM roles_users
        UNION ALL SELECT 'storage_relationship', entity_id, parent_id,
                         entity_id IS NULL OR parent_id IS NULL
                  FROM storage_relationship)
    SELECT table_name, key_1, key_2, count(*) AS row_count,
           if(has_null, 'null', 'repeated') AS problem
    FROM keyed GROUP BY table_name, key_1, key_2, has_null HAVING has_null OR count(*) > 1
"""

CHECK_FOREIGN_KEYS = """
    WITH pointing(table_name, column_name, parent, id) AS (
        SELECT 'app_users', 'organization_id', 'organization', organization_id FROM app_users
        UNION ALL SELECT 'org_roles', 'organization_id', 'organization', organization_id
                  FROM org_roles
        UNION ALL SELECT 'app_users', 'invited_by_id', 'user', invited_by_id FROM app_users
        UNION ALL SELECT 'roles_users', 'user_id', 'user', user_id FROM roles_users
        UNION ALL SELECT 'users_keys', 'user_id', 'user', user_id FROM users_keys
        UNION ALL SELECT 'resource_settings', 'resource_id', 'user', resource_id
                  FROM resource_settings WHERE resource_type = 'USER'
        UNION ALL SELECT 'roles_users', 'role_id', 'role', role_id FROM roles_users
        UNION ALL SELECT 'storage_inventory', 'is_duplicate_of', 'storage', is_duplicate_of
                  FROM storage_inventory
        UNION ALL SELECT 'storage_relationship', 'entity_id', 'storage', entity_id
                  FROM storage_relationship
        UNION ALL SELECT 'storage_relationship', 'parent_id', 'storage', parent_id
                  FROM storage_relationship),
    existing(parent, id) AS (
        SELECT 'organization', id FROM organizations
        UNION ALL SELECT 'user', id FROM app_users
        UNION ALL SELECT 'role', id FROM org_roles
        UNION ALL SELECT 'storage', entity_id FROM storage_inventory)
    SELECT table_name, column_name, id AS missing_id, count(*) AS row_count
    FROM pointing ANTI JOIN existing USING (parent, id) WHERE id IS NOT NULL GROUP BY ALL
"""

STRICT_BATCH_INSERT = """
    SELECT *, if(null_rows + orphan_rows = 0, offered, 0) AS inserted
    FROM (SELECT user_id, count(*) AS offered,
                 count(*) FILTER (user_id IS NULL OR role_id IS NULL) AS null_rows,
                 count(*) FILTER (user_id IS NOT NULL AND role_id IS NOT NULL
                                  AND (u.id IS NULL OR r.id IS NULL)) AS orphan_rows
          FROM roles_users
          LEFT JOIN app_users u ON u.id = user_id LEFT JOIN org_roles r ON r.id = role_id
          GROUP BY user_id)
"""
