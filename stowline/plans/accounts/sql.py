"""DuckDB reference SQL for the account queries.

Restore assigns new ids sequentially per user, so it is tested against a plain loop instead.
"""

from stowline.plans.sql_fragments import (
    epoch_millis,
    strict_json,
    json_string_at,
    json_integer_at,
)

RETAIN_LIST_CTES = r"""
    listed AS (
        SELECT regexp_replace(line, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS email
        FROM retain_list),
    selected AS (FROM app_users SEMI JOIN listed USING (email))"""

RETAIN_LIST_AUDIT = f"""
    WITH {RETAIN_LIST_CTES}
    SELECT email, line_count,
           coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS user_ids,
           CASE count(id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'one' ELSE 'several' END AS outcome
    FROM (SELECT email, count(*) AS line_count FROM listed GROUP BY email)
    LEFT JOIN app_users USING (email) GROUP BY email, line_count
"""

BACKUP_RESOLVE_IDS = f"WITH {RETAIN_LIST_CTES} SELECT id AS user_id, email, organization_id FROM selected"

BACKUP_INVITER_CLOSURE = f"""
    WITH RECURSIVE {RETAIN_LIST_CTES},
    reached(id, distance) USING KEY (id) AS (
        SELECT id, 0 FROM selected
        UNION ALL
        SELECT DISTINCT u.invited_by_id, r.distance + 1
        FROM reached r JOIN app_users u USING (id)
        ANTI JOIN recurring.reached seen ON seen.id = u.invited_by_id
        WHERE u.invited_by_id IS NOT NULL)
    SELECT u.id AS user_id, u.email, distance,
           u.invited_by_id IS NOT NULL AND inviter.id IS NULL AS inviter_missing
    FROM reached JOIN app_users u USING (id)
    LEFT JOIN app_users inviter ON inviter.id = u.invited_by_id
"""

BACKUP_USERS = rf"""
    WITH {RETAIN_LIST_CTES}
    SELECT id AS user_id, orgid,
           COLUMNS(lambda c: c NOT IN ('id', 'orgid') AND NOT suffix(c, '_at')),
           {epoch_millis("COLUMNS('.*_at$')")} AS "\0"
    FROM (SELECT u.*, orgid FROM selected u JOIN organizations o ON o.id = u.organization_id)
"""

BACKUP_ROLES = f"""
    WITH {RETAIN_LIST_CTES}
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY role_id) - 1)::INTEGER AS role_pos,
           name, description, organization_id, orgid
    FROM (SELECT DISTINCT * FROM roles_users)
    JOIN org_roles r ON r.id = role_id JOIN organizations o ON o.id = organization_id
    WHERE user_id IN (SELECT id FROM selected)
"""

BACKUP_KEYS = f"""
    WITH {RETAIN_LIST_CTES} SELECT DISTINCT * FROM users_keys WHERE user_id IN (SELECT id FROM selected)
"""

BACKUP_SETTINGS = f"""
    WITH {RETAIN_LIST_CTES}
    SELECT *, CASE WHEN json_type(settings) = 'VARCHAR' THEN 'string'
                   WHEN json_type(settings) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(json_type(settings)) END AS settings_kind
    FROM (SELECT resource_id AS user_id, coalesce(s.setting_group, 'null') AS setting_group,
                 seq AS source_seq, resource_type, description,
                 coalesce({strict_json("s.settings", "")}, to_json(s.settings)::VARCHAR, 'null')
                     AS settings
          FROM resource_settings s
          WHERE resource_type = 'USER' AND resource_id IN (SELECT id FROM selected)
          QUALIFY seq = max(seq) OVER (PARTITION BY resource_id, coalesce(s.setting_group, 'null')))
"""

BACKUP_SUBSET = f"""
    WITH {RETAIN_LIST_CTES}
    SELECT id AS user_id,
           EXISTS (FROM organizations o WHERE o.id = u.organization_id) AS has_details,
           (SELECT count(*) FROM ({BACKUP_ROLES}) r WHERE r.user_id = u.id) AS role_count,
           (SELECT count(*) FROM ({BACKUP_KEYS}) k WHERE k.user_id = u.id) AS key_count,
           (SELECT count(*) FROM ({BACKUP_SETTINGS}) s WHERE s.user_id = u.id) AS setting_count
    FROM selected u
"""

_LOCAL_IDS_CTE = (
    "local_ids AS (SELECT orgid, min(id) AS local_id FROM organizations GROUP BY orgid)"
)

BACKUP_RESTORE_ROUNDTRIP = f"""
    WITH {_LOCAL_IDS_CTE}
    SELECT user_id AS old_id, local_id AS organization_id, email, name,
           epoch_ms(u.created_at) AS created_at, epoch_ms(u.locked_at) AS locked_at,
           (SELECT coalesce(list_sort(list(DISTINCT r.name)), []) FROM ({BACKUP_ROLES}) r
            WHERE r.user_id = u.user_id AND r.name IS NOT NULL AND r.orgid IS NOT NULL)
               AS role_names,
           key_count, setting_count
    FROM ({BACKUP_USERS}) u JOIN local_ids USING (orgid) JOIN ({BACKUP_SUBSET}) USING (user_id)
    QUALIFY user_id = min(user_id) OVER (PARTITION BY email, orgid)
"""

BACKUP_ENTRIES_CTES = f"""
    {_LOCAL_IDS_CTE},
    entries AS (
        SELECT *, {json_string_at("doc", "email")} AS email, {json_string_at("doc", "orgid")} AS orgid
        FROM (SELECT dataset, old_id, {strict_json("body")} AS doc FROM backup_entries)),
    saved_users AS (FROM entries WHERE dataset = 'users' AND doc IS NOT NULL)"""

RESTORE_CLASSIFY = f"""
    WITH {BACKUP_ENTRIES_CTES}
    SELECT old_id, email, orgid, local_id AS organization_id,
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN local_id IS NULL THEN 'organization_missing'
                WHEN EXISTS (FROM app_users u
                             WHERE u.email = e.email AND u.organization_id = local_id)
                  OR email IS NOT NULL AND old_id > min(old_id) OVER (PARTITION BY email, orgid)
                THEN 'already_present' ELSE 'restored' END AS outcome
    FROM entries e LEFT JOIN local_ids USING (orgid) WHERE dataset = 'users'
"""

BACKUP_INTEGRITY_CHECK = f"""
    WITH {BACKUP_ENTRIES_CTES}
    SELECT e.dataset, e.old_id,
           CASE WHEN e.doc IS NULL THEN 'unreadable'
                WHEN u.old_id IS NULL THEN 'no_user'
                WHEN first_old_id IS NOT NULL THEN 'repeated_user'
                WHEN e.dataset = 'roles' AND e.orgid <> u.orgid THEN 'foreign_role' END AS problem,
           first_old_id
    FROM (SELECT *, (SELECT min(old_id) FROM saved_users earlier
                     WHERE entries.dataset = 'users' AND earlier.old_id < entries.old_id
                       AND earlier.email = entries.email AND earlier.orgid = entries.orgid
                    ) AS first_old_id
          FROM entries) e
    LEFT JOIN saved_users u ON u.old_id = e.old_id
    WHERE problem IS NOT NULL
"""

BACKUP_DRIFT_REPORT = f"""
    WITH {BACKUP_ENTRIES_CTES},
    pairs AS (
        SELECT old_id, u.*, doc, {epoch_millis("u.updated_at")} AS stored_at,
               {json_integer_at("doc", "updated_at", "BIGINT")} AS saved_at
        FROM saved_users s JOIN local_ids USING (orgid)
        JOIN app_users u ON u.email = s.email AND u.organization_id = local_id)
    SELECT old_id, id AS user_id,
           list_filter([
               if(name IS DISTINCT FROM {json_string_at("doc", "name")}, 'name', NULL),
               if(sign_in_count IS DISTINCT FROM {json_integer_at("doc", "sign_in_count", "INT")},
                  'sign_in_count', NULL),
               if(status IS DISTINCT FROM {json_string_at("doc", "status")}, 'status', NULL),
               if(stored_at IS DISTINCT FROM saved_at, 'updated_at', NULL)
           ], lambda field: field IS NOT NULL) AS changed,
           CASE sign(saved_at - stored_at)
               WHEN 1 THEN 'backup' WHEN -1 THEN 'target' WHEN 0 THEN 'same' END AS newer
    FROM pairs
"""

PURGE_UNRETAINED_USERS = f"""
    WITH {RETAIN_LIST_CTES},
    owned(table_name, owner_id, of_user) AS (
        SELECT 'app_users', id, true FROM app_users
        UNION ALL SELECT 'roles_users', user_id, true FROM roles_users
        UNION ALL SELECT 'users_keys', user_id, true FROM users_keys
        UNION ALL SELECT 'resource_settings', resource_id, resource_type = 'USER'
                  FROM resource_settings),
    purged AS (SELECT id FROM app_users EXCEPT SELECT id FROM selected)
    SELECT table_name, owner_id, count(*) AS row_count
    FROM owned WHERE (of_user AND owner_id IN (FROM purged)) IS NOT TRUE GROUP BY ALL
"""

USER_SEARCH = """
    SELECT id AS user_id, name, email, status, sign_in_count FROM app_users
    WHERE contains(name, 't') AND status IN ('active', 'locked') AND sign_in_count > 1
      AND NOT is_mirrored_user AND email IS NOT NULL
      AND (failed_attempts <= 2 OR locked_at IS NOT NULL)
"""

USERS_KEEP_FIRST = """
    SELECT id AS user_id, organization_id, email, name, status, created_at,
           count(*) OVER account - 1 AS dropped, max(id) OVER account AS last_id
    FROM app_users WINDOW account AS (PARTITION BY organization_id, email)
    QUALIFY id = min(id) OVER account
"""

INTEGER_SUM_FUNCTION = """
    SELECT id AS user_id, try_cast(exact AS INTEGER) AS total,
           exact IS NOT NULL AND total IS NULL AS overflow
    FROM (SELECT id, invitation_limit::BIGINT + invitations_count AS exact FROM app_users)
"""

SETTINGS_JSON_FILTER = f"""
    SELECT seq, resource_id, doc ->> '$.title' AS title, doc ->> '$.layout.widget' AS widget,
           doc ->> '$.layout.columns' AS columns_text,
           try_cast(columns_text AS INTEGER) AS column_count
    FROM (SELECT *, {strict_json("settings")} AS doc FROM resource_settings)
    WHERE setting_group = 'dashboard' AND regexp_full_match(columns_text, ' *[+-]?[0-9]+ *')
      AND column_count > 1
"""
