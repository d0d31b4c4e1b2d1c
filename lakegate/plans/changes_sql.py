"""SQL statements (DuckDB) of what the jobs in ``changes`` return, for tests."""

from lakegate.plans.oracle_sql import APPLY_REQUEST_BATCH, DECIDED_CTE

# Every folder is counted on both sides, not only those of differing keys.
PLAN_MIRROR_SYNC = "WITH store AS (" + APPLY_REQUEST_BATCH + r"""),
mirror AS (SELECT DISTINCT key, size, content FROM object_inventory),
sides AS (SELECT 'copy' AS op, * EXCLUDE (request_id) FROM store UNION ALL SELECT 'remove', * FROM mirror),
above AS (
  SELECT op, key, size, left(key, pos) AS folder
  FROM (SELECT op, key, size, unnest(range(1, length(key))) AS pos FROM sides) WHERE substr(key, pos, 1) = '/'),
own AS (SELECT folder, min(op) AS op, count(*) AS objects, sum(size) AS bytes FROM above GROUP BY folder HAVING min(op) = max(op)),
whole AS (SELECT * FROM own o WHERE NOT EXISTS (SELECT 1 FROM own p WHERE p.folder <> o.folder AND starts_with(o.folder, p.folder))),
loose AS (
  SELECT s.* FROM sides s LEFT JOIN sides t ON s.key = t.key AND s.op <> t.op
  WHERE (t.key IS NULL OR (s.op = 'copy' AND (s.size <> t.size OR s.content IS DISTINCT FROM t.content)))
    AND NOT EXISTS (SELECT 1 FROM above a JOIN own o USING (folder) WHERE a.key = s.key AND a.op = s.op))
SELECT op || '_folder' AS op, folder AS path, objects, bytes FROM whole
UNION ALL SELECT op || '_object', key, 1, size FROM loose
"""

LOST_UPDATES = "WITH " + DECIDED_CTE + """,
steps AS (
  SELECT request_id, ts, identity_id, action, key, content FROM decided WHERE allowed
  UNION ALL SELECT NULL, NULL, NULL, 'stored', key, content FROM (SELECT DISTINCT key, content FROM object_inventory)),
seen AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts NULLS FIRST, request_id) AS place,
    last_value(CASE WHEN action <> 'read' THEN {'there': action <> 'delete', 'content': content, 'by': identity_id, 'id': request_id} END IGNORE NULLS)
    OVER (PARTITION BY key ORDER BY ts NULLS FIRST, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS was
  FROM steps),
sights AS (SELECT key, identity_id, place, was.id AS version FROM seen WHERE action = 'read' AND was.there
           UNION ALL SELECT key, identity_id, place, request_id FROM seen WHERE action = 'write')
SELECT was.id AS request_id, key, was.by AS identity_id, request_id AS overwritten_by,
       EXISTS (SELECT 1 FROM sights s WHERE s.key = w.key AND s.identity_id = w.identity_id AND s.place < w.place) AS had_older
FROM seen w
WHERE action = 'write' AND was.there AND was.id IS NOT NULL AND was.by <> identity_id AND was.content IS DISTINCT FROM content
  AND NOT EXISTS (SELECT 1 FROM sights s WHERE s.version = w.was.id AND s.identity_id = w.identity_id)
"""

CHANGES = {"plan_mirror_sync": PLAN_MIRROR_SYNC, "lost_updates": LOST_UPDATES}
