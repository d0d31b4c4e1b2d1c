"""The SQL statement (DuckDB) of what ``access_review`` returns, for tests: one full count."""

from lakegate.plans.oracle_sql import _MUTATIONS

KEEP_ACCESS_COUNTS = _MUTATIONS.replace("{actions}", "('write', 'delete')") + """,
objects AS (SELECT key, size FROM cat WHERE key NOT IN (SELECT key FROM w)
            UNION ALL SELECT key, coalesce(octet_length(content), 0) FROM w WHERE action = 'write'),
later AS (SELECT DISTINCT zone, owner_scoped, principal, unnest(actions) AS action FROM rules WHERE rule_id <> 4),
events AS (SELECT identity_id, arg_max(event_type, (ts, event_id)) = 'sign_in' AS signed_in FROM auth_events
           WHERE event_type IN ('sign_in', 'sign_out') GROUP BY identity_id),
people AS (SELECT i.identity_id FROM identities i LEFT JOIN events e USING (identity_id) WHERE coalesce(e.signed_in, i.authenticated)),
acts AS (SELECT * FROM (VALUES ('read'), ('write'), ('delete')) t(action)),
may AS (
  SELECT DISTINCT p.identity_id, l.action, o.key, o.size FROM objects o JOIN later l ON starts_with(o.key, l.zone || '/')
  JOIN people p ON (l.principal = 'authenticated' AND (NOT l.owner_scoped OR regexp_matches(substr(o.key, length(l.zone) + 2), '^[^/]+/')))
                OR (l.principal = 'entity:identity' AND l.owner_scoped AND starts_with(o.key, l.zone || '/' || p.identity_id || '/')))
SELECT p.identity_id, a.action, count(m.key) AS objects, coalesce(sum(m.size), 0)::BIGINT AS bytes
FROM people p CROSS JOIN acts a LEFT JOIN may m ON m.identity_id = p.identity_id AND m.action = a.action
GROUP BY ALL
"""
