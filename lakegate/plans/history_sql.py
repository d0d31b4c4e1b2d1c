"""SQL statements (DuckDB) of what the history jobs return, for tests.

They rank and number the whole log in one window, where the jobs split busy
keys by time.
"""

from lakegate.plans.oracle_sql import _MUTATIONS, DECIDED_CTE

VERSIONS_CTE = DECIDED_CTE + """,
stored AS (SELECT DISTINCT key, size, content FROM object_inventory),
moves AS (SELECT key, request_id, ts, action, coalesce(octet_length(content), 0) AS size, content
          FROM decided WHERE allowed AND action IN ('write', 'delete')
          UNION ALL SELECT key, NULL, NULL, 'write', size, content FROM stored),
versions AS (
  SELECT key, request_id, ts AS valid_from, size, content, action,
         lead(ts) OVER w AS valid_to, lead(action) OVER w AS ended_by
  FROM moves WINDOW w AS (PARTITION BY key ORDER BY ts NULLS FIRST, request_id))
"""

OBJECT_VERSIONS = "WITH " + VERSIONS_CTE + """
SELECT key, request_id, valid_from, valid_to, ended_by, size, content FROM versions WHERE action = 'write'
"""

STORAGE_BYTE_HOURS = "WITH " + VERSIONS_CTE + """,
period AS (SELECT min(ts)::DATE::TIMESTAMP AS lo, max(ts)::DATE::TIMESTAMP + INTERVAL 1 DAY AS hi FROM access_requests),
held AS (
  SELECT key, size, valid_to, date_diff('microsecond', coalesce(valid_from, lo), coalesce(valid_to, hi)) / 3.6e9 AS hours
  FROM versions, period WHERE action = 'write' AND lo IS NOT NULL)
SELECT z.zone, CASE WHEN z.owner_scoped THEN split_part(h.key, '/', 2) END AS owner_id,
       sum(size * hours) AS byte_hours, coalesce(sum(size) FILTER (WHERE valid_to IS NULL), 0) AS end_bytes
FROM held h LEFT JOIN zones z
  ON starts_with(h.key, z.zone || '/')
 AND (NOT z.owner_scoped OR regexp_matches(substr(h.key, length(z.zone) + 2), '^[^/]+/'))
GROUP BY ALL
"""

REPLAY_REQUEST_LOG = "WITH " + DECIDED_CTE + """,
steps AS (
  SELECT request_id, ts, action, key, coalesce(octet_length(content), 0) AS bytes FROM decided WHERE allowed
  UNION ALL SELECT NULL, NULL, 'stored', key, size FROM (SELECT DISTINCT key, size FROM object_inventory)),
seen AS (
  SELECT *, last_value(CASE WHEN action <> 'read' THEN {'there': action <> 'delete', 'size': bytes, 'source': request_id} END IGNORE NULLS)
    OVER (PARTITION BY key ORDER BY ts NULLS FIRST, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS was
  FROM steps)
SELECT request_id,
       CASE action WHEN 'read' THEN if(was.there, 'found', 'not_found') WHEN 'write' THEN if(was.there, 'replaced', 'created')
                   ELSE if(was.there, 'removed', 'missing') END AS outcome,
       CASE WHEN action = 'write' THEN bytes WHEN was.there THEN was.size END AS size,
       CASE WHEN was.there THEN was.source END AS source_request_id
FROM seen WHERE action <> 'stored'
UNION ALL SELECT request_id, 'denied', NULL, NULL FROM decided WHERE NOT allowed
"""

UNDO_CALLER_CHANGES = _MUTATIONS.replace("{actions}", "('write', 'delete')") + """,
caller AS (SELECT identity_id FROM req WHERE identity_id IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT request_id) DESC, 1 LIMIT 1),
w2 AS (SELECT * FROM m WHERE identity_id IS DISTINCT FROM (SELECT identity_id FROM caller)
       QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, request_id DESC) = 1),
now AS (SELECT key, size, content FROM cat WHERE key NOT IN (SELECT key FROM w)
        UNION ALL SELECT key, coalesce(octet_length(content), 0), content FROM w WHERE action = 'write'),
repaired AS (SELECT key, size, content, NULL AS request_id FROM cat WHERE key NOT IN (SELECT key FROM w2)
             UNION ALL SELECT key, coalesce(octet_length(content), 0), content, request_id FROM w2 WHERE action = 'write')
SELECT coalesce(n.key, r.key) AS key,
       CASE WHEN n.key IS NULL THEN 'restore' WHEN r.key IS NULL THEN 'remove' ELSE 'revert' END AS change,
       n.size AS size_now, r.size AS size_repaired, r.request_id
FROM now n FULL JOIN repaired r ON n.key = r.key
WHERE n.key IS NULL OR r.key IS NULL OR n.size IS DISTINCT FROM r.size OR n.content IS DISTINCT FROM r.content
"""

HISTORY = {
    "object_versions": OBJECT_VERSIONS,
    "storage_byte_hours": STORAGE_BYTE_HOURS,
    "replay_request_log": REPLAY_REQUEST_LOG,
    "undo_caller_changes": UNDO_CALLER_CHANGES,
}

ERASE_IDENTITIES = r"""
WITH gone AS (SELECT identity_id FROM identities WHERE status = 'disabled'),
people AS (SELECT identity_id, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email FROM identities),
addresses AS (SELECT email FROM people WHERE email IS NOT NULL GROUP BY email HAVING bool_and(identity_id IN (SELECT identity_id FROM gone))),
owned AS (SELECT regexp_extract(path_pattern, '^([^/]+)/', 1) AS zone FROM access_rules WHERE ends_with(path_pattern, '/{entity_id}/*')),
folders AS (SELECT DISTINCT zone || '/' || identity_id || '/' AS folder FROM owned, gone WHERE identity_id <> '' AND NOT contains(identity_id, '/')),
inside AS (
  SELECT key FROM (SELECT key FROM object_inventory UNION SELECT key FROM body_digests UNION SELECT key FROM access_requests)
  WHERE split_part(key, '/', 1) || '/' || split_part(key, '/', 2) || '/' IN (SELECT folder FROM folders)
    AND length(key) - length(replace(key, '/', '')) >= 2)
SELECT 'identities' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE identity_id IN (SELECT identity_id FROM gone)) AS rows_removed FROM identities
UNION ALL SELECT 'auth_events', count(*), count(*) FILTER (WHERE identity_id IN (SELECT identity_id FROM gone)
  OR (identity_id IS NULL AND lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) IN (SELECT email FROM addresses))) FROM auth_events
UNION ALL SELECT 'object_inventory', count(*), count(*) FILTER (WHERE key IN (SELECT key FROM inside)) FROM object_inventory
UNION ALL SELECT 'body_digests', count(*), count(*) FILTER (WHERE key IN (SELECT key FROM inside)) FROM body_digests
UNION ALL SELECT 'access_requests', count(*), count(*) FILTER (WHERE identity_id IN (SELECT identity_id FROM gone) OR key IN (SELECT key FROM inside)) FROM access_requests
UNION ALL SELECT 'record_requests', count(*), count(*) FILTER (WHERE identity_id IN (SELECT identity_id FROM gone)) FROM record_requests
"""
HISTORY["erase_identities"] = ERASE_IDENTITIES
