"""Independent DuckDB formulations of job results, used as test oracles.

Each statement runs over views named after the tables. They are written
with prefix tests and EXISTS subqueries instead of the jobs' split-and-join
logic, so the two do not share a mistake.
"""

# Distinct requests with the zone, owner and decision of each.
DECIDED_CTE = r"""
rules AS (
  SELECT rule_id, principal, actions,
         regexp_extract(path_pattern, '^([^/]+)/', 1) AS zone,
         ends_with(path_pattern, '/{entity_id}/*') AS owner_scoped
  FROM access_rules),
grants AS (SELECT zone, principal, unnest(actions) AS action FROM rules),
zones AS (SELECT DISTINCT zone, owner_scoped FROM rules),
signed AS (SELECT DISTINCT identity_id FROM identities WHERE authenticated),
req AS (SELECT DISTINCT request_id, ts, identity_id, action, key, content FROM access_requests),
cls AS (
  SELECT q.*, z.zone, z.owner_scoped,
         CASE WHEN z.owner_scoped THEN split_part(substr(q.key, length(z.zone) + 2), '/', 1) END AS owner_id
  FROM req q LEFT JOIN zones z
    ON starts_with(q.key, z.zone || '/')
   AND (NOT z.owner_scoped OR regexp_matches(substr(q.key, length(z.zone) + 2), '^[^/]+/'))),
flags AS (
  SELECT c.*,
         coalesce(c.identity_id IN (SELECT identity_id FROM signed), false) AS signed_in,
         EXISTS (SELECT 1 FROM grants g WHERE g.zone = c.zone AND g.principal = 'authenticated' AND g.action = c.action) AS by_auth,
         coalesce(c.identity_id = c.owner_id, false)
           AND EXISTS (SELECT 1 FROM grants g WHERE g.zone = c.zone AND g.principal = 'entity:identity' AND g.action = c.action) AS by_owner
  FROM cls c),
decided AS (
  SELECT request_id, ts, identity_id, action, key, content, zone, owner_id, signed_in,
         signed_in AND zone IS NOT NULL AND (by_auth OR by_owner) AS allowed,
         CASE WHEN NOT signed_in THEN 'guest'
              WHEN zone IS NULL THEN 'no_matching_path'
              WHEN by_auth THEN 'authenticated_grant'
              WHEN by_owner THEN 'owner_grant'
              ELSE 'not_granted' END AS reason
  FROM flags)
"""

AUTHORIZE_REQUESTS = "WITH " + DECIDED_CTE + """
SELECT request_id, ts, identity_id, action, key, zone, owner_id, allowed, reason FROM decided
"""

ACCESS_SUMMARY = "WITH " + DECIDED_CTE + """
SELECT split_part(key, '/', 1) AS segment, action, count(*) AS requests, count(*) FILTER (WHERE allowed) AS allowed
FROM decided GROUP BY ALL
"""

# Distinct stored keys with their zone and owner.
CATALOG_CTE = r"""
rules AS (
  SELECT rule_id, principal, actions,
         regexp_extract(path_pattern, '^([^/]+)/', 1) AS zone,
         ends_with(path_pattern, '/{entity_id}/*') AS owner_scoped
  FROM access_rules),
zones AS (SELECT DISTINCT zone, owner_scoped FROM rules),
cat AS (SELECT DISTINCT key, size, last_modified, etag, content_type, content FROM object_inventory),
kcls AS (
  SELECT c.*, z.zone, z.owner_scoped,
         CASE WHEN z.owner_scoped THEN split_part(substr(c.key, length(z.zone) + 2), '/', 1) END AS owner_id,
         CASE WHEN z.owner_scoped THEN substr(c.key, length(z.zone) + length(split_part(substr(c.key, length(z.zone) + 2), '/', 1)) + 3)
              WHEN z.zone IS NOT NULL THEN substr(c.key, length(z.zone) + 2) END AS relative_key
  FROM cat c LEFT JOIN zones z
    ON starts_with(c.key, z.zone || '/')
   AND (NOT z.owner_scoped OR regexp_matches(substr(c.key, length(z.zone) + 2), '^[^/]+/')))
"""

COMPILE_POLICY = r"""
WITH g AS (
  SELECT regexp_extract(path_pattern, '^([^/]+)/', 1) AS zone,
         ends_with(path_pattern, '/{entity_id}/*') AS owner_scoped, principal, unnest(actions) AS action
  FROM access_rules)
SELECT zone, bool_or(owner_scoped) AS owner_scoped,
       coalesce(list_sort(list_distinct(list(action) FILTER (WHERE principal = 'authenticated'))), []::VARCHAR[]) AS authenticated_actions,
       coalesce(list_sort(list_distinct(list(action) FILTER (WHERE principal = 'entity:identity'))), []::VARCHAR[]) AS owner_actions
FROM g GROUP BY zone
"""

POLICY_MATRIX = r"""
WITH g AS (
  SELECT regexp_extract(path_pattern, '^([^/]+)/', 1) AS zone,
         ends_with(path_pattern, '/{entity_id}/*') AS owner_scoped, principal, unnest(actions) AS action
  FROM access_rules),
z AS (SELECT zone, bool_or(owner_scoped) AS owner_scoped FROM g GROUP BY zone),
p AS (SELECT * FROM (VALUES ('owner'), ('other_signed_in'), ('guest')) t(principal)),
a AS (SELECT * FROM (VALUES ('read'), ('write'), ('delete')) t(action))
SELECT z.zone, p.principal, a.action,
       CASE WHEN p.principal = 'guest' THEN false
            WHEN p.principal = 'other_signed_in' THEN EXISTS (SELECT 1 FROM g WHERE g.zone = z.zone AND g.principal = 'authenticated' AND g.action = a.action)
            ELSE EXISTS (SELECT 1 FROM g WHERE g.zone = z.zone AND g.action = a.action) END AS allowed
FROM z, p, a WHERE p.principal <> 'owner' OR z.owner_scoped
"""

SIGNED_IN_ONLY = r"""
SELECT DISTINCT request_id, identity_id, action, key FROM access_requests
WHERE identity_id IN (SELECT identity_id FROM identities WHERE authenticated)
"""

GUEST_REQUESTS = r"""
WITH req AS (SELECT DISTINCT request_id, identity_id FROM access_requests),
c AS (
  SELECT request_id, identity_id,
         CASE WHEN identity_id IS NULL THEN 'null_identity'
              WHEN NOT EXISTS (SELECT 1 FROM identities i WHERE i.identity_id = req.identity_id) THEN 'unknown_identity'
              WHEN NOT EXISTS (SELECT 1 FROM identities i WHERE i.identity_id = req.identity_id AND i.authenticated) THEN 'not_signed_in'
         END AS cause
  FROM req)
SELECT cause, count(*) AS requests, count(DISTINCT identity_id) AS identities FROM c WHERE cause IS NOT NULL GROUP BY cause
"""

CLASSIFY_KEYS = "WITH " + CATALOG_CTE + "SELECT key, zone, owner_id, relative_key FROM kcls"

RESOLVE_LOCATIONS = r"""
SELECT i.identity_id, b.position, split_part(replace(b.template, '{identity_id}', i.identity_id), '/', 1) AS zone,
       replace(b.template, '{identity_id}', i.identity_id) AS prefix
FROM identities i, browse_prefixes b
WHERE i.authenticated
  AND (NOT contains(b.template, '{identity_id}') OR (length(i.identity_id) > 0 AND NOT contains(i.identity_id, '/')))
"""

DENIAL_REPORT = "WITH " + DECIDED_CTE + """
SELECT reason, zone, action, count(*) AS requests, count(DISTINCT identity_id) AS identities
FROM decided WHERE NOT allowed GROUP BY ALL
"""

CROSS_USER_PROTECTED_READS = "WITH " + DECIDED_CTE + """
SELECT owner_id, count(*) AS reads, count(DISTINCT identity_id) AS readers, count(DISTINCT key) AS keys
FROM decided
WHERE zone = 'protected-useronlyreadwritedelete' AND action = 'read' AND allowed AND identity_id <> owner_id
GROUP BY owner_id
"""

TOP_DENIED_IDENTITIES = "WITH " + DECIDED_CTE + """,
d AS (SELECT identity_id, reason, count(*) AS n FROM decided WHERE NOT allowed AND identity_id IS NOT NULL GROUP BY ALL),
t AS (SELECT identity_id, sum(n)::BIGINT AS denied, arg_min(reason, (-n, reason)) AS top_reason FROM d GROUP BY identity_id)
SELECT CAST(row_number() OVER (ORDER BY denied DESC, identity_id) AS INTEGER) AS rank, identity_id, denied, top_reason
FROM t ORDER BY denied DESC, identity_id LIMIT 20
"""

HOT_OBJECTS_TOPK = "WITH " + DECIDED_CTE + """,
t AS (SELECT key, count(*) AS reads, count(DISTINCT identity_id) AS readers FROM decided WHERE action = 'read' AND allowed GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY reads DESC, key) AS INTEGER) AS rank, key, reads, readers
FROM t ORDER BY reads DESC, key LIMIT 20
"""

DAILY_REQUEST_VOLUME = "WITH " + DECIDED_CTE + """
SELECT CAST(ts AS DATE) AS day, action, count(*) AS requests, count(*) FILTER (WHERE allowed) AS allowed,
       count(DISTINCT identity_id) AS callers,
       coalesce(sum(octet_length(content)) FILTER (WHERE allowed AND action = 'write'), 0)::BIGINT AS bytes_written
FROM decided GROUP BY ALL
"""

WRITE_VOLUME_BY_IDENTITY = "WITH " + DECIDED_CTE + """
SELECT identity_id, count(*) FILTER (WHERE allowed) AS writes,
       coalesce(sum(coalesce(octet_length(content), 0)) FILTER (WHERE allowed), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE NOT allowed) AS denied,
       count(DISTINCT key) FILTER (WHERE allowed) AS keys
FROM decided WHERE action = 'write' AND identity_id IS NOT NULL GROUP BY identity_id
"""

LIST_OBJECTS = "SELECT DISTINCT key, size FROM object_inventory WHERE starts_with(key, 'media-readonly/')"

LIST_FOLDER = r"""
WITH k AS (SELECT DISTINCT key, size, substr(key, length('media-readonly/') + 1) AS rest
           FROM object_inventory WHERE starts_with(key, 'media-readonly/') AND length(key) > length('media-readonly/'))
SELECT CASE WHEN contains(rest, '/') THEN split_part(rest, '/', 1) ELSE rest END AS name,
       CASE WHEN contains(rest, '/') THEN 'folder' ELSE 'file' END AS kind,
       max(CASE WHEN contains(rest, '/') THEN NULL ELSE size END) AS size
FROM k GROUP BY ALL
"""

ZONE_USAGE = "WITH " + CATALOG_CTE + """
SELECT zone, count(*) AS objects, sum(size)::BIGINT AS bytes, count(DISTINCT owner_id) AS owners,
       count(*) FILTER (WHERE ends_with(key, '/')) AS markers
FROM kcls GROUP BY zone
"""

OWNER_USAGE = "WITH " + CATALOG_CTE + """
SELECT owner_id, zone, count(*) AS objects, sum(size)::BIGINT AS bytes,
       owner_id IN (SELECT identity_id FROM identities) AS known
FROM kcls WHERE owner_id IS NOT NULL GROUP BY ALL
"""

ORPHAN_OWNER_FOLDERS = "WITH " + CATALOG_CTE + """
SELECT zone, owner_id, count(*) AS objects, sum(size)::BIGINT AS bytes
FROM kcls WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT identity_id FROM identities) GROUP BY ALL
"""

UNMANAGED_OBJECTS = "WITH " + CATALOG_CTE + """
SELECT split_part(key, '/', 1) AS segment, count(*) AS objects, sum(size)::BIGINT AS bytes
FROM kcls WHERE zone IS NULL GROUP BY ALL
"""

OBJECT_SIZE_HISTOGRAM = "WITH " + CATALOG_CTE + """
SELECT zone, CAST(CASE WHEN size = 0 THEN 0 ELSE length(bin(size)) END AS INTEGER) AS bucket,
       count(*) AS objects, sum(size)::BIGINT AS bytes
FROM kcls GROUP BY ALL
"""

LARGEST_OBJECTS_PER_ZONE = "WITH " + CATALOG_CTE + """,
r AS (SELECT zone, key, size, row_number() OVER (PARTITION BY zone ORDER BY size DESC, key) AS rank FROM kcls)
SELECT zone, CAST(rank AS INTEGER) AS rank, key, size FROM r WHERE rank <= 10
"""

FOLDER_SIZES = r"""
WITH k AS (SELECT DISTINCT key, size FROM object_inventory),
f AS (
  SELECT k.key, k.size, left(k.key, p.pos) AS folder
  FROM k, LATERAL (SELECT unnest(range(1, length(k.key))) AS pos) p
  WHERE substr(k.key, p.pos, 1) = '/')
SELECT folder, CAST(length(folder) - length(replace(folder, '/', '')) AS INTEGER) AS depth,
       count(*) AS objects, sum(size)::BIGINT AS bytes
FROM f GROUP BY folder
"""

# Allowed mutations of distinct requests, ranked per key.
_MUTATIONS = "WITH " + DECIDED_CTE + """,
cat AS (SELECT DISTINCT key, size, content FROM object_inventory),
m AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, request_id DESC) AS rk
      FROM decided WHERE allowed AND key IS NOT NULL AND action IN {actions}),
w AS (SELECT * FROM m WHERE rk = 1)
"""

PUT_OBJECTS = _MUTATIONS.replace("{actions}", "('write')") + """
SELECT key, size, content, NULL::BIGINT AS request_id FROM cat WHERE key NOT IN (SELECT key FROM w)
UNION ALL
SELECT key, coalesce(octet_length(content), 0)::BIGINT AS size, content, request_id FROM w
"""

APPLY_REQUEST_BATCH = _MUTATIONS.replace("{actions}", "('write', 'delete')") + """
SELECT key, size, content, NULL::BIGINT AS request_id FROM cat WHERE key NOT IN (SELECT key FROM w)
UNION ALL
SELECT key, coalesce(octet_length(content), 0)::BIGINT AS size, content, request_id FROM w WHERE action = 'write'
"""

DELETE_OBJECTS = "WITH " + DECIDED_CTE + """,
cat AS (SELECT DISTINCT key, size, content FROM object_inventory)
SELECT key, size, content FROM cat
WHERE key NOT IN (SELECT key FROM decided WHERE allowed AND action = 'delete' AND key IS NOT NULL)
"""

WRITE_WINNERS = "WITH " + DECIDED_CTE + """,
m AS (SELECT * FROM decided WHERE allowed AND action = 'write' AND key IS NOT NULL)
SELECT key, count(*) AS writes, count(DISTINCT identity_id) AS writers,
       arg_max(request_id, (ts, request_id)) AS winner, arg_max(ts, (ts, request_id)) AS winner_ts,
       count(*) > 1 AS conflict
FROM m GROUP BY key
"""

SNAPSHOT_DIFF = _MUTATIONS.replace("{actions}", "('write', 'delete')") + """,
after AS (
  SELECT key, size, content FROM cat WHERE key NOT IN (SELECT key FROM w)
  UNION ALL
  SELECT key, coalesce(octet_length(content), 0)::BIGINT, content FROM w WHERE action = 'write')
SELECT coalesce(b.key, a.key) AS key,
       CASE WHEN b.key IS NULL THEN 'added' WHEN a.key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.size AS size_before, a.size AS size_after
FROM cat b FULL OUTER JOIN after a ON a.key = b.key
WHERE b.key IS NULL OR a.key IS NULL OR b.content IS DISTINCT FROM a.content OR b.size IS DISTINCT FROM a.size
"""

READ_OBJECTS = "WITH " + DECIDED_CTE + """,
cat AS (SELECT DISTINCT key, size, content FROM object_inventory)
SELECT d.request_id, d.key,
       CASE WHEN NOT d.allowed THEN 'denied' WHEN c.key IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       CASE WHEN d.allowed THEN c.size END AS size, CASE WHEN d.allowed THEN c.content END AS content
FROM decided d LEFT JOIN cat c ON c.key = d.key
WHERE d.action = 'read'
"""

NOT_FOUND_READS = "WITH " + DECIDED_CTE + """
SELECT key, count(*) AS reads, count(DISTINCT identity_id) AS readers, min(ts) AS first_ts, max(ts) AS last_ts
FROM decided
WHERE action = 'read' AND allowed AND key NOT IN (SELECT key FROM object_inventory)
GROUP BY key
"""

COLD_OBJECTS = "WITH " + DECIDED_CTE + """
SELECT DISTINCT key, size, last_modified FROM object_inventory
WHERE NOT ends_with(key, '/')
  AND key NOT IN (SELECT key FROM decided WHERE action = 'read' AND allowed AND key IS NOT NULL)
"""

IDENTITY_ACCESS_COUNTS = "WITH " + DECIDED_CTE.replace("req AS (SELECT DISTINCT request_id, ts, identity_id, action, key, content FROM access_requests),", "") .split("cls AS")[0] + """
cat AS (SELECT DISTINCT key, size FROM object_inventory),
kz AS (
  SELECT c.key, c.size, z.zone,
         CASE WHEN z.owner_scoped THEN split_part(substr(c.key, length(z.zone) + 2), '/', 1) END AS owner_id
  FROM cat c JOIN zones z
    ON starts_with(c.key, z.zone || '/')
   AND (NOT z.owner_scoped OR regexp_matches(substr(c.key, length(z.zone) + 2), '^[^/]+/'))),
acts AS (SELECT * FROM (VALUES ('read'), ('write'), ('delete')) t(action)),
pairs AS (
  SELECT s.identity_id, a.action, k.key, k.size
  FROM signed s, acts a, kz k
  WHERE EXISTS (SELECT 1 FROM grants g WHERE g.zone = k.zone AND g.action = a.action
                AND (g.principal = 'authenticated' OR (g.principal = 'entity:identity' AND k.owner_id = s.identity_id))))
SELECT s.identity_id, a.action, count(p.key) AS objects, coalesce(sum(p.size), 0)::BIGINT AS bytes
FROM signed s CROSS JOIN acts a LEFT JOIN pairs p ON p.identity_id = s.identity_id AND p.action = a.action
GROUP BY ALL
"""

OBJECT_ACCESS_COUNTS = IDENTITY_ACCESS_COUNTS.split("SELECT s.identity_id, a.action, count(p.key)")[0].replace(
    "FROM cat c JOIN zones z", "FROM cat c LEFT JOIN zones z") + """
SELECT c.key, a.action, count(p.identity_id) AS identities
FROM cat c CROSS JOIN acts a LEFT JOIN pairs p ON p.key = c.key AND p.action = a.action
GROUP BY ALL
"""

AUTHORIZE_RECORDS = r"""
WITH c AS (SELECT DISTINCT op_id, identity_id, op FROM record_requests),
p AS (SELECT c.*, CASE WHEN identity_id IN (SELECT identity_id FROM identities WHERE authenticated) THEN 'signed_in' ELSE 'guest' END AS principal FROM c)
SELECT op_id, op, principal,
       coalesce(op IN ('create', 'get', 'update', 'delete', 'list'), false) AND principal = 'guest' AS allowed,
       CASE WHEN NOT coalesce(op IN ('create', 'get', 'update', 'delete', 'list'), false) THEN 'unknown_op'
            WHEN principal <> 'guest' THEN 'principal_not_allowed' ELSE 'granted' END AS reason
FROM p
"""

RECORD_ACCESS_SUMMARY = "WITH a AS (" + AUTHORIZE_RECORDS + ") SELECT op, principal, allowed, count(*) AS requests FROM a GROUP BY ALL"

RECORD_ACTIVITY_DAILY = r"""
WITH c AS (SELECT DISTINCT op_id, ts, identity_id, op, record_id FROM record_requests),
p AS (SELECT c.*, coalesce(identity_id IN (SELECT identity_id FROM identities WHERE authenticated), false) AS signed FROM c)
SELECT CAST(ts AS DATE) AS day, op,
       coalesce(op IN ('create', 'get', 'update', 'delete', 'list'), false) AND NOT signed AS allowed,
       count(*) AS calls, count(DISTINCT record_id) AS distinct_records
FROM p GROUP BY ALL
"""

CREATE_RECORDS = r"""
WITH c AS (SELECT DISTINCT op_id, ts, record_id, content FROM record_requests WHERE op = 'create' AND record_id IS NOT NULL),
f AS (SELECT record_id AS id, arg_min_null(content, (ts, op_id)) AS content FROM c GROUP BY record_id)
SELECT id, content, false AS created FROM records
UNION ALL
SELECT id, content, true FROM f WHERE id NOT IN (SELECT id FROM records)
"""

GET_RECORDS = r"""
WITH g AS (SELECT DISTINCT record_id AS id FROM record_requests WHERE op = 'get' AND record_id IS NOT NULL)
SELECT g.id, r.id IS NOT NULL AS found, r.content FROM g LEFT JOIN records r ON r.id = g.id
"""

LIST_RECORDS = "SELECT id, content FROM records"

UPDATE_RECORDS = r"""
WITH u AS (SELECT DISTINCT op_id, ts, record_id, content FROM record_requests WHERE op = 'update' AND record_id IS NOT NULL),
w AS (SELECT record_id, arg_max_null(content, (ts, op_id)) AS content, arg_max(op_id, (ts, op_id)) AS op_id FROM u GROUP BY record_id)
SELECT r.id, CASE WHEN w.record_id IS NULL THEN r.content ELSE w.content END AS content, w.op_id AS updated_by
FROM records r LEFT JOIN w ON w.record_id = r.id
"""

DELETE_RECORDS = r"""
SELECT id, content FROM records
WHERE id NOT IN (SELECT record_id FROM record_requests WHERE op = 'delete' AND record_id IS NOT NULL)
"""

DUPLICATE_CREATES = r"""
WITH c AS (SELECT DISTINCT op_id, ts, record_id FROM record_requests WHERE op = 'create' AND record_id IS NOT NULL),
f AS (SELECT record_id, arg_min(op_id, (ts, op_id)) AS first_op_id FROM c GROUP BY record_id)
SELECT c.op_id, c.record_id,
       CASE WHEN c.record_id IN (SELECT id FROM records) THEN 'existing' ELSE 'repeat' END AS cause,
       CASE WHEN c.record_id IN (SELECT id FROM records) THEN NULL ELSE f.first_op_id END AS first_op_id
FROM c JOIN f USING (record_id)
WHERE c.record_id IN (SELECT id FROM records) OR c.op_id <> f.first_op_id
"""

MISSING_RECORD_CALLS = r"""
SELECT DISTINCT op_id, op, record_id FROM record_requests
WHERE op IN ('get', 'update', 'delete') AND record_id IS NOT NULL
  AND record_id NOT IN (SELECT id FROM records)
  AND record_id NOT IN (SELECT record_id FROM record_requests WHERE op = 'create' AND record_id IS NOT NULL)
"""

LATE_REQUEST_AUDIT = r"""
WITH r AS (SELECT DISTINCT request_id, ts, received_at FROM access_requests),
l AS (SELECT ts, date_diff('microsecond', ts, received_at) / 1e6 AS lag FROM r)
SELECT CAST(ts AS DATE) AS day, count(*) AS requests, count(*) FILTER (WHERE lag > 3600) AS late, max(lag)::DOUBLE AS max_lag_seconds
FROM l GROUP BY ALL
"""

DEDUPE_REQUESTS = r"""
SELECT request_id, ts, received_at, identity_id, action, key, count(*) AS copies
FROM access_requests GROUP BY ALL
"""

SIGNIN_STATE = r"""
WITH e AS (SELECT DISTINCT event_id, identity_id, event_type, ts FROM auth_events
           WHERE identity_id IS NOT NULL AND event_type IN ('sign_in', 'sign_out'))
SELECT identity_id, arg_max(event_type, (ts, event_id)) = 'sign_in' AS signed_in,
       max(ts) AS as_of, arg_max(event_id, (ts, event_id)) AS last_event_id
FROM e GROUP BY identity_id
"""

AUTH_SESSIONS = r"""
WITH e AS (SELECT DISTINCT event_id, identity_id, event_type, ts FROM auth_events
           WHERE identity_id IS NOT NULL AND event_type IN ('sign_in', 'sign_out')),
n AS (SELECT *, lead(ts) OVER w AS end_ts, lead(event_type) OVER w AS ended_by
      FROM e WINDOW w AS (PARTITION BY identity_id ORDER BY ts, event_id))
SELECT event_id AS start_event_id, identity_id, ts AS start_ts, end_ts, ended_by,
       date_diff('microsecond', ts, end_ts) / 1e6 AS duration_seconds
FROM n WHERE event_type = 'sign_in'
"""

AUTHORIZE_AS_OF_SIGNIN = "WITH " + DECIDED_CTE.replace(
    "flags AS (\n  SELECT c.*,\n         coalesce(c.identity_id IN (SELECT identity_id FROM signed), false) AS signed_in,",
    """ev AS (SELECT DISTINCT event_id, identity_id, event_type, ts FROM auth_events
        WHERE identity_id IS NOT NULL AND event_type IN ('sign_in', 'sign_out')),
st AS (
  SELECT c.request_id,
         (SELECT arg_max(e.event_type, (e.ts, e.event_id)) FROM ev e WHERE e.identity_id = c.identity_id AND e.ts <= c.ts) AS last_type
  FROM cls c WHERE c.identity_id IN (SELECT identity_id FROM identities)),
flags AS (
  SELECT c.*,
         coalesce((SELECT st.last_type = 'sign_in' FROM st WHERE st.request_id = c.request_id), false) AS signed_in,""") + """
SELECT request_id, signed_in, allowed, reason FROM decided
"""

DUPLICATE_EMAILS = r"""
WITH e AS (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, identity_id FROM identities WHERE email IS NOT NULL)
SELECT email, list_sort(list(DISTINCT identity_id)) AS identity_ids, count(*) AS n FROM e GROUP BY email HAVING count(*) >= 2
"""

INGEST_IDENTITIES = r"""
SELECT identity_id, coalesce(authenticated, false) AS signed_in,
       nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email_normalized, status,
       length(identity_id) > 0 AND NOT contains(identity_id, '/') AS usable_prefix
FROM identities
"""

POLICY_CHANGE_IMPACT = "WITH " + DECIDED_CTE + """,
rules2 AS (SELECT * FROM rules WHERE rule_id <> 4),
grants2 AS (SELECT zone, principal, unnest(actions) AS action FROM rules2),
zones2 AS (SELECT DISTINCT zone, owner_scoped FROM rules2),
cls2 AS (
  SELECT d.request_id, d.identity_id, d.action, d.signed_in, d.allowed AS allowed_before, z.zone AS zone2,
         CASE WHEN z.owner_scoped THEN split_part(substr(d.key, length(z.zone) + 2), '/', 1) END AS owner2
  FROM decided d LEFT JOIN zones2 z
    ON starts_with(d.key, z.zone || '/')
   AND (NOT z.owner_scoped OR regexp_matches(substr(d.key, length(z.zone) + 2), '^[^/]+/'))),
f2 AS (
  SELECT c.*,
         EXISTS (SELECT 1 FROM grants2 g WHERE g.zone = c.zone2 AND g.principal = 'authenticated' AND g.action = c.action) AS a2,
         coalesce(c.identity_id = c.owner2, false)
           AND EXISTS (SELECT 1 FROM grants2 g WHERE g.zone = c.zone2 AND g.principal = 'entity:identity' AND g.action = c.action) AS o2
  FROM cls2 c)
SELECT request_id, allowed_before, signed_in AND zone2 IS NOT NULL AND (a2 OR o2) AS allowed_after,
       CASE WHEN NOT signed_in THEN 'guest' WHEN zone2 IS NULL THEN 'no_matching_path'
            WHEN a2 THEN 'authenticated_grant' WHEN o2 THEN 'owner_grant' ELSE 'not_granted' END AS reason_after
FROM f2 WHERE allowed_before <> (signed_in AND zone2 IS NOT NULL AND (a2 OR o2))
"""

INGEST_INVENTORY = "WITH " + CATALOG_CTE + """
SELECT key, zone, owner_id, relative_key, size, last_modified, etag, content_type, content FROM kcls
"""

EFFECTIVE_PERMISSIONS = "WITH " + DECIDED_CTE.split("req AS")[0] + """
pairs AS (SELECT DISTINCT identity_id, key FROM access_requests WHERE key IS NOT NULL),
cls AS (
  SELECT q.*, z.zone, z.owner_scoped,
         CASE WHEN z.owner_scoped THEN split_part(substr(q.key, length(z.zone) + 2), '/', 1) END AS owner_id
  FROM pairs q LEFT JOIN zones z
    ON starts_with(q.key, z.zone || '/')
   AND (NOT z.owner_scoped OR regexp_matches(substr(q.key, length(z.zone) + 2), '^[^/]+/'))),
acts AS (SELECT * FROM (VALUES ('delete'), ('read'), ('write')) t(action)),
ok AS (
  SELECT c.identity_id, c.key, a.action
  FROM cls c, acts a
  WHERE c.identity_id IN (SELECT identity_id FROM signed)
    AND EXISTS (SELECT 1 FROM grants g WHERE g.zone = c.zone AND g.action = a.action
                AND (g.principal = 'authenticated' OR (g.principal = 'entity:identity' AND c.owner_id = c.identity_id))))
SELECT c.identity_id, c.key, coalesce(list_sort(list(ok.action) FILTER (WHERE ok.action IS NOT NULL)), []::VARCHAR[]) AS actions
FROM cls c LEFT JOIN ok ON ok.identity_id IS NOT DISTINCT FROM c.identity_id AND ok.key = c.key
GROUP BY c.identity_id, c.key
"""

VISIBLE_OBJECTS = "WITH " + CATALOG_CTE + """,
grants AS (SELECT zone, principal, unnest(actions) AS action FROM rules),
who AS (
  SELECT identity_id FROM (SELECT DISTINCT request_id, identity_id FROM access_requests WHERE identity_id IS NOT NULL)
  GROUP BY identity_id ORDER BY count(*) DESC, identity_id LIMIT 1)
SELECT k.key, k.zone, k.size FROM kcls k, who
WHERE who.identity_id IN (SELECT identity_id FROM identities WHERE authenticated)
  AND EXISTS (SELECT 1 FROM grants g WHERE g.zone = k.zone AND g.action = 'read'
              AND (g.principal = 'authenticated' OR (g.principal = 'entity:identity' AND k.owner_id = who.identity_id)))
"""

BROWSE_LOCATIONS = "WITH locs AS (" + RESOLVE_LOCATIONS + """),
cat AS (SELECT DISTINCT key, size FROM object_inventory),
kids AS (
  SELECT l.identity_id, l.position, substr(c.key, length(l.prefix) + 1) AS rest, c.size
  FROM locs l JOIN cat c ON starts_with(c.key, l.prefix) AND length(c.key) > length(l.prefix))
SELECT l.identity_id, l.position, l.prefix,
       count(k.rest) FILTER (WHERE NOT contains(k.rest, '/')) AS files,
       count(DISTINCT split_part(k.rest, '/', 1)) FILTER (WHERE contains(k.rest, '/')) AS folders,
       coalesce(sum(k.size) FILTER (WHERE NOT contains(k.rest, '/')), 0)::BIGINT AS bytes
FROM locs l LEFT JOIN kids k ON k.identity_id = l.identity_id AND k.position = l.position
GROUP BY ALL
"""

APPLY_DAILY_BATCHES = "WITH " + DECIDED_CTE + """,
cat AS (SELECT DISTINCT key, size FROM object_inventory),
m AS (SELECT key, action, ts, request_id, CAST(ts AS DATE) AS d, coalesce(octet_length(content), 0) AS n
      FROM decided WHERE allowed AND key IS NOT NULL AND action IN ('write', 'delete')),
days AS (SELECT CAST(unnest(generate_series(min(CAST(ts AS DATE)), max(CAST(ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM decided),
latest AS (
  SELECT days.day, m.key, arg_max(m.action, (m.ts, m.request_id)) AS action, arg_max(m.n, (m.ts, m.request_id)) AS n
  FROM days JOIN m ON m.d <= days.day GROUP BY days.day, m.key),
keys AS (SELECT key FROM cat UNION SELECT key FROM m),
state AS (
  SELECT d.day, k.key, l.action, l.n, c.size AS base_size, c.key IS NOT NULL AS in_base
  FROM days d CROSS JOIN keys k
  LEFT JOIN latest l ON l.day = d.day AND l.key = k.key
  LEFT JOIN cat c ON c.key = k.key)
SELECT day,
       count(*) FILTER (WHERE action = 'write' OR (action IS NULL AND in_base)) AS objects,
       coalesce(sum(CASE WHEN action = 'write' THEN n WHEN action IS NULL AND in_base THEN base_size END), 0)::BIGINT AS bytes
FROM state GROUP BY day
"""

RECORD_REQUEST_VALIDATION = r"""
WITH c AS (SELECT DISTINCT op_id, op, record_id FROM record_requests)
SELECT * FROM (
  SELECT op_id, op, record_id,
         CASE WHEN op IS NULL THEN 'null_op'
              WHEN op NOT IN ('create', 'get', 'update', 'delete', 'list') THEN 'unknown_op'
              WHEN record_id IS NULL AND op <> 'list' THEN 'missing_id'
              WHEN op = 'list' AND record_id IS NOT NULL THEN 'id_given_for_list'
              WHEN regexp_matches(record_id, '^\s|\s$') OR record_id <> lower(record_id) THEN 'bad_id' END AS problem
  FROM c) WHERE problem IS NOT NULL
"""

QUARANTINE_REQUESTS = r"""
WITH r AS (SELECT DISTINCT request_id, key, action, content IS NULL AS no_body FROM access_requests)
SELECT * FROM (
  SELECT request_id, key, action,
         CASE WHEN key IS NULL THEN 'null_key'
              WHEN action IS NULL THEN 'null_action'
              WHEN action NOT IN ('read', 'write', 'delete') THEN 'unknown_action'
              WHEN starts_with(key, '/') THEN 'leading_slash'
              WHEN contains(key, '//') THEN 'empty_segment'
              WHEN list_has_any(string_split(key, '/'), ['.', '..']) THEN 'dot_segment'
              WHEN regexp_matches(key, '^\s|\s$') THEN 'edge_space'
              WHEN nfc_normalize(key) <> key THEN 'not_nfc'
              WHEN action = 'write' AND no_body THEN 'missing_body' END AS problem
  FROM r) WHERE problem IS NOT NULL
"""

KEY_HYGIENE_AUDIT = r"""
WITH k AS (SELECT DISTINCT key, CASE WHEN ends_with(key, '/') THEN left(key, length(key) - 1) ELSE key END AS name FROM object_inventory),
i AS (
  SELECT key, unnest([
    CASE WHEN starts_with(string_split(name, '/')[-1], '.') OR starts_with(string_split(name, '/')[-1], '_') THEN 'hidden' END,
    CASE WHEN contains(key, '//') OR starts_with(key, '/') THEN 'empty_segment' END,
    CASE WHEN list_has_any(string_split(name, '/'), ['.', '..']) THEN 'dot_segment' END,
    CASE WHEN regexp_matches(name, '[ %#?\\\x{00}-\x{1F}\x{7F}]') THEN 'special_char' END,
    CASE WHEN nfc_normalize(name) <> name THEN 'not_nfc' END,
    CASE WHEN regexp_matches(name, '[^\x{00}-\x{7F}]') THEN 'non_ascii' END,
    CASE WHEN strlen(name) > 1024 THEN 'too_long' END]) AS issue
  FROM k)
SELECT key, issue FROM i WHERE issue IS NOT NULL
"""

STALE_LISTINGS = "WITH " + CATALOG_CTE + """
SELECT key, zone, size AS listed_size, octet_length(content) AS body_bytes, octet_length(content) - size AS difference
FROM kcls WHERE content IS NOT NULL AND octet_length(content) <> size
"""

OWNER_EXPOSURE_DAILY = "WITH " + DECIDED_CTE + """
SELECT owner_id, CAST(ts AS DATE) AS day, count(*) AS reads, count(DISTINCT identity_id) AS readers
FROM decided
WHERE zone = 'protected-useronlyreadwritedelete' AND action = 'read' AND allowed AND identity_id <> owner_id
GROUP BY ALL
"""

ORACLES = {
    "compile_policy": COMPILE_POLICY,
    "policy_matrix": POLICY_MATRIX,
    "authorize_requests": AUTHORIZE_REQUESTS,
    "access_summary": ACCESS_SUMMARY,
    "signed_in_only": SIGNED_IN_ONLY,
    "guest_requests": GUEST_REQUESTS,
    "classify_keys": CLASSIFY_KEYS,
    "resolve_locations": RESOLVE_LOCATIONS,
    "denial_report": DENIAL_REPORT,
    "cross_user_protected_reads": CROSS_USER_PROTECTED_READS,
    "top_denied_identities": TOP_DENIED_IDENTITIES,
    "hot_objects_topk": HOT_OBJECTS_TOPK,
    "daily_request_volume": DAILY_REQUEST_VOLUME,
    "write_volume_by_identity": WRITE_VOLUME_BY_IDENTITY,
    "policy_change_impact": POLICY_CHANGE_IMPACT,
    "ingest_inventory": INGEST_INVENTORY,
    "load_catalog_snapshot": INGEST_INVENTORY,
    "effective_permissions": EFFECTIVE_PERMISSIONS,
    "visible_objects": VISIBLE_OBJECTS,
    "browse_locations": BROWSE_LOCATIONS,
    "apply_daily_batches": APPLY_DAILY_BATCHES,
    "record_request_validation": RECORD_REQUEST_VALIDATION,
    "stale_listings": STALE_LISTINGS,
    "owner_exposure_daily": OWNER_EXPOSURE_DAILY,
    "list_objects": LIST_OBJECTS,
    "list_folder": LIST_FOLDER,
    "folder_sizes": FOLDER_SIZES,
    "zone_usage": ZONE_USAGE,
    "owner_usage": OWNER_USAGE,
    "orphan_owner_folders": ORPHAN_OWNER_FOLDERS,
    "unmanaged_objects": UNMANAGED_OBJECTS,
    "object_size_histogram": OBJECT_SIZE_HISTOGRAM,
    "largest_objects_per_zone": LARGEST_OBJECTS_PER_ZONE,
    "put_objects": PUT_OBJECTS,
    "delete_objects": DELETE_OBJECTS,
    "apply_request_batch": APPLY_REQUEST_BATCH,
    "write_winners": WRITE_WINNERS,
    "snapshot_diff": SNAPSHOT_DIFF,
    "read_objects": READ_OBJECTS,
    "not_found_reads": NOT_FOUND_READS,
    "cold_objects": COLD_OBJECTS,
    "identity_access_counts": IDENTITY_ACCESS_COUNTS,
    "object_access_counts": OBJECT_ACCESS_COUNTS,
    "authorize_records": AUTHORIZE_RECORDS,
    "record_access_summary": RECORD_ACCESS_SUMMARY,
    "record_activity_daily": RECORD_ACTIVITY_DAILY,
    "create_records": CREATE_RECORDS,
    "get_records": GET_RECORDS,
    "list_records": LIST_RECORDS,
    "update_records": UPDATE_RECORDS,
    "delete_records": DELETE_RECORDS,
    "duplicate_creates": DUPLICATE_CREATES,
    "missing_record_calls": MISSING_RECORD_CALLS,
}
ORACLES = {k: v for k, v in ORACLES.items() if v}

CATALOG_AFTER_DAY = "WITH " + DECIDED_CTE + """,
base AS (SELECT DISTINCT key, size, content FROM object_inventory),
won AS (
  SELECT key, action = 'write' AS wrote, request_id, content FROM decided
  WHERE allowed AND action IN ('write', 'delete') AND ts < TIMESTAMP '2026-03-16'
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, request_id DESC) = 1)
SELECT coalesce(b.key, w.key) AS key,
       CASE WHEN w.wrote THEN coalesce(octet_length(w.content), 0) ELSE b.size END AS size,
       CASE WHEN w.wrote THEN w.content ELSE b.content END AS content, w.request_id
FROM base b FULL JOIN won w ON b.key = w.key WHERE coalesce(w.wrote, true)
"""

DUPLICATE_OBJECTS = f"""
SELECT min(key) AS first_key, count(*) AS copies, octet_length(content) AS size,
       octet_length(content) * (count(*) - 1) AS reclaimable_bytes
FROM ({APPLY_REQUEST_BATCH}) WHERE octet_length(content) > 0 GROUP BY content HAVING count(*) > 1
"""

VERIFY_OBJECT_BODIES = """
WITH d AS (SELECT DISTINCT * FROM body_digests),
o AS (SELECT DISTINCT key, content FROM object_inventory),
m AS (
  SELECT coalesce(o.key, d.key) AS key, o.key IS NOT NULL AS listed, content, digest_id, lower(sha256) = sha256(content) AS fits,
         row_number() OVER (PARTITION BY coalesce(o.key, d.key) ORDER BY recorded_at DESC, digest_id DESC) AS n
  FROM o FULL JOIN d ON o.key = d.key)
SELECT key,
       CASE WHEN NOT bool_or(listed) THEN 'not_listed' WHEN count(digest_id) = 0 THEN 'no_digest'
            WHEN count(content) = 0 THEN 'no_body' WHEN bool_or(fits AND n = 1) THEN 'ok'
            WHEN bool_or(fits) THEN 'stale' ELSE 'corrupt' END AS status,
       arg_min(digest_id, n) FILTER (WHERE fits) AS matched_digest_id
FROM m GROUP BY key
"""

GRANT_USAGE = "WITH " + DECIDED_CTE + """,
g AS (SELECT DISTINCT rule_id, zone, principal, unnest(actions) AS action FROM rules),
hits AS (
  SELECT g.rule_id, g.action, d.request_id, d.identity_id, d.ts
  FROM decided d JOIN g ON d.zone = g.zone AND d.action = g.action
  WHERE d.signed_in AND (g.principal = 'authenticated' OR d.identity_id = d.owner_id)),
n AS (SELECT request_id, count(DISTINCT rule_id) AS rules FROM hits GROUP BY 1)
SELECT g.rule_id, g.action, count(h.request_id) AS requests, count(*) FILTER (WHERE n.rules = 1) AS needed,
       count(DISTINCT h.identity_id) AS callers, max(h.ts) AS last_ts
FROM g LEFT JOIN hits h ON g.rule_id = h.rule_id AND g.action = h.action LEFT JOIN n ON h.request_id = n.request_id
GROUP BY 1, 2
"""

ORACLES |= {
    "catalog_after_day": CATALOG_AFTER_DAY,
    "duplicate_objects": DUPLICATE_OBJECTS,
    "verify_object_bodies": VERIFY_OBJECT_BODIES,
    "grant_usage": GRANT_USAGE,
}

# Streaming jobs end in the same state as their batch counterparts.
WINDOW_COUNTS = "WITH " + DECIDED_CTE + """
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, zone, allowed, count(*) AS requests FROM decided GROUP BY ALL
"""

DENIAL_BURSTS = "WITH " + DECIDED_CTE + """
SELECT identity_id, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*) AS denied, list_sort(list(DISTINCT reason)) AS reasons
FROM decided WHERE NOT allowed AND identity_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 20
"""

STREAM_ORACLES = {
    "authorize_request_stream": AUTHORIZE_REQUESTS,
    "apply_request_stream": APPLY_REQUEST_BATCH,
    "stream_catalog_compaction": APPLY_REQUEST_BATCH,
    "signin_state_stream": SIGNIN_STATE,
    "request_window_counts": WINDOW_COUNTS,
    "denial_burst_alerts": DENIAL_BURSTS,
}
