"""DuckDB reference SQL defining the expected results of the lineage queries."""

from stowline.plans.sql_fragments import IS_LIVE_SQL, valid_size_or_null

_EDGES_CTE = """
    edges AS (
        SELECT DISTINCT entity_id AS child, parent_id AS parent
        FROM storage_relationship WHERE entity_id <> parent_id)"""

_REACHABILITY_CTES = f"""
    {_EDGES_CTE},
    reached(start, id, distance) USING KEY (start, id) AS (
        SELECT child, parent, 1 FROM edges
        UNION ALL
        SELECT DISTINCT r.start, e.parent, r.distance + 1
        FROM reached r JOIN edges e ON e.child = r.id
        ANTI JOIN recurring.reached seen ON seen.start = r.start AND seen.id = e.parent)"""

LINEAGE_ANCESTORS = f"""
    WITH RECURSIVE {_REACHABILITY_CTES}
    SELECT start AS entity_id, id AS ancestor_id, distance,
           id NOT IN (SELECT child FROM edges) AS is_origin
    FROM reached WHERE start <> id
"""

LINEAGE_GENERATIONS = f"""
    WITH RECURSIVE {_REACHABILITY_CTES},
    on_cycle AS (SELECT id FROM reached WHERE start = id),
    states AS (
        SELECT id, CASE WHEN id IN (FROM on_cycle) THEN 'on_cycle'
                        WHEN id IN (SELECT start FROM reached JOIN on_cycle USING (id))
                        THEN 'below_cycle' ELSE 'ordered' END AS state
        FROM (SELECT child AS id FROM edges UNION SELECT parent FROM edges)),
    depths(id, depth) AS (
        SELECT id, 0 FROM states WHERE state = 'ordered'
        UNION
        SELECT e.child, d.depth + 1
        FROM depths d JOIN edges e ON e.parent = d.id JOIN states s ON s.id = e.child
        WHERE s.state = 'ordered')
    SELECT id AS entity_id, state,
           (SELECT max(depth) FROM depths WHERE depths.id = states.id) AS generation,
           (SELECT count(*) FROM edges WHERE child = states.id) AS parent_count
    FROM states
"""

LINEAGE_FAMILIES = f"""
    WITH RECURSIVE {_EDGES_CTE},
    both_ways(a, b) AS (FROM edges UNION SELECT parent, child FROM edges),
    lowest(id, family_id) USING KEY (id) AS (
        SELECT id, id
        FROM (SELECT a AS id FROM both_ways UNION SELECT entity_id FROM storage_inventory)
        UNION ALL
        SELECT b, min(l.family_id)
        FROM lowest l JOIN both_ways ON a = l.id JOIN recurring.lowest seen ON seen.id = b
        WHERE l.family_id < seen.family_id GROUP BY b)
    SELECT id AS entity_id, family_id, count(*) OVER family AS family_size,
           count(*) FILTER ({IS_LIVE_SQL}) OVER family AS live_count
    FROM lowest LEFT JOIN storage_inventory ON storage_inventory.entity_id = id
    WINDOW family AS (PARTITION BY family_id)
"""

LINEAGE_CURRENT_SUCCESSORS = f"""
    WITH RECURSIVE {_EDGES_CTE},
    live AS (SELECT entity_id AS id FROM storage_inventory WHERE {IS_LIVE_SQL}),
    onward AS (FROM edges WHERE parent NOT IN (FROM live)),
    reached(start, id, distance) USING KEY (start, id) AS (
        SELECT parent, child, 1 FROM onward
        UNION ALL
        SELECT DISTINCT r.start, e.child, r.distance + 1
        FROM reached r JOIN onward e ON e.parent = r.id
        ANTI JOIN recurring.reached seen ON seen.start = r.start AND seen.id = e.child)
    SELECT start AS retired_id, id AS successor_id, distance
    FROM (SELECT DISTINCT parent AS start FROM onward)
    LEFT JOIN (FROM reached SEMI JOIN live USING (id)) USING (start)
"""

LINEAGE_CAPACITY_BALANCE = f"""
    WITH {_EDGES_CTE},
    sizes AS (
        SELECT entity_id AS id, {valid_size_or_null("disk_size_capacity_bytes")} AS bytes
        FROM storage_inventory),
    pieces(entity_id, kind, piece) AS (
        SELECT child, 'merge', parent FROM edges UNION ALL SELECT parent, 'split', child FROM edges)
    SELECT *, CASE WHEN unknown_pieces = 0
                   THEN abs(own_bytes - piece_bytes) <= 0.01 * own_bytes END AS balanced
    FROM (SELECT entity_id, kind, count(*) AS piece_count,
                 count(*) - count(p.bytes) AS unknown_pieces,
                 own.bytes AS own_bytes, sum(p.bytes) AS piece_bytes
          FROM pieces LEFT JOIN sizes p ON p.id = piece LEFT JOIN sizes own ON own.id = entity_id
          GROUP BY ALL HAVING count(*) > 1)
"""
