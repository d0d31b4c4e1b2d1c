"""Declared schemas of the input tables and of the published tables."""

from pyspark.sql import types as T

S, L, I, B, TS, BIN = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.BooleanType(),
    T.TimestampNTZType(),
    T.BinaryType(),
)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCESS_RULES = _struct(("rule_id", I), ("path_pattern", S), ("principal", S), ("actions", T.ArrayType(S)))
BROWSE_PREFIXES = _struct(("position", I), ("template", S))
IDENTITIES = _struct(
    ("identity_id", S), ("email", S), ("status", S), ("authenticated", B), ("created_at", TS), ("last_seen_at", TS)
)
AUTH_EVENTS = _struct(
    ("event_id", L), ("identity_id", S), ("email", S), ("event_type", S), ("ts", TS), ("received_at", TS)
)
OBJECT_INVENTORY = _struct(
    ("key", S), ("size", L), ("last_modified", TS), ("etag", S), ("content_type", S), ("content", BIN)
)
ACCESS_REQUESTS = _struct(
    ("request_id", L), ("ts", TS), ("received_at", TS), ("identity_id", S), ("action", S), ("key", S), ("content", BIN)
)
RECORDS = _struct(("id", S), ("content", S), ("created_at", TS), ("updated_at", TS))
RECORD_REQUESTS = _struct(
    ("op_id", L), ("ts", TS), ("received_at", TS), ("identity_id", S), ("op", S), ("record_id", S), ("content", S)
)
BODY_DIGESTS = _struct(("digest_id", L), ("key", S), ("sha256", S), ("recorded_at", TS))

TABLES = {
    "access_rules": ACCESS_RULES,
    "browse_prefixes": BROWSE_PREFIXES,
    "identities": IDENTITIES,
    "auth_events": AUTH_EVENTS,
    "object_inventory": OBJECT_INVENTORY,
    "access_requests": ACCESS_REQUESTS,
    "records": RECORDS,
    "record_requests": RECORD_REQUESTS,
    "body_digests": BODY_DIGESTS,
}

# One row per zone, produced by compile_policy.
POLICY = _struct(
    ("zone", S), ("owner_scoped", B), ("authenticated_actions", T.ArrayType(S)), ("owner_actions", T.ArrayType(S))
)

# A classified catalog snapshot, as written by ingest and read back by load.
CATALOG = _struct(
    ("key", S),
    ("zone", S),
    ("owner_id", S),
    ("relative_key", S),
    ("size", L),
    ("last_modified", TS),
    ("etag", S),
    ("content_type", S),
    ("content", BIN),
)
