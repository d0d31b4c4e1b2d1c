"""The access matrix and hand-written edge cases, decided one request at a time."""

import pytest
from pyspark.sql import functions as F

from lakegate.operators.access import authorize_requests, classify_keys
from lakegate.operators.policy import PolicyError, compile_policy, policy_matrix
from lakegate.schemas import ACCESS_RULES, ACCESS_REQUESTS, IDENTITIES

RW = "media-readwritedelete"
RO = "media-readonly"
SH = "shared-folder-readwrite"
PR = "protected-useronlyreadwritedelete"
PV = "private-useronlyreadwritedelete"

RULES = [
    (1, f"{RW}/*", "authenticated", ["read", "write", "delete"]),
    (2, f"{RO}/*", "authenticated", ["read"]),
    (3, f"{SH}/*", "authenticated", ["read", "write"]),
    (4, f"{PR}/{{entity_id}}/*", "authenticated", ["read"]),
    (5, f"{PR}/{{entity_id}}/*", "entity:identity", ["read", "write", "delete"]),
    (6, f"{PV}/{{entity_id}}/*", "entity:identity", ["read", "write", "delete"]),
]


@pytest.fixture(scope="module")
def policy(spark):
    return compile_policy(spark.createDataFrame(RULES, ACCESS_RULES))


@pytest.fixture(scope="module")
def identities(spark):
    rows = [
        ("u1", None, "confirmed", True, None, None),
        ("u2", None, "confirmed", True, None, None),
        ("u10", None, "confirmed", True, None, None),
        ("u9", None, "confirmed", False, None, None),
        ("un", None, "confirmed", None, None, None),
    ]
    return spark.createDataFrame(rows, IDENTITIES)


def test_compiled_policy(policy):
    got = {r.zone: (r.owner_scoped, r.authenticated_actions, r.owner_actions) for r in policy.collect()}
    assert got == {
        RW: (False, ["delete", "read", "write"], []),
        RO: (False, ["read"], []),
        SH: (False, ["read", "write"], []),
        PR: (True, ["read"], ["delete", "read", "write"]),
        PV: (True, [], ["delete", "read", "write"]),
    }


def test_matrix(policy):
    m = {(r.zone, r.principal, r.action): r.allowed for r in policy_matrix(policy).collect()}
    assert len(m) == 36
    assert m[(PR, "other_signed_in", "read")] and not m[(PR, "other_signed_in", "write")]
    assert not any(m[(PV, "other_signed_in", a)] for a in ("read", "write", "delete"))
    assert all(m[(PV, "owner", a)] for a in ("read", "write", "delete"))
    assert not any(v for (z, p, a), v in m.items() if p == "guest")
    assert m[(SH, "other_signed_in", "write")] and not m[(SH, "other_signed_in", "delete")]
    assert (RO, "owner", "read") not in m


@pytest.mark.parametrize(
    "rules",
    [
        [(1, "media/**", "authenticated", ["read"])],
        [(1, "media/*", "everyone", ["read"])],
        [(1, "media/*", "authenticated", ["list"])],
        [(1, "media/*", "entity:identity", ["read"])],
        [(1, "media/*", "authenticated", ["read"]), (2, "media/{entity_id}/*", "entity:identity", ["read"])],
        [(1, "/*", "authenticated", ["read"])],
        [(1, "a{b}/*", "authenticated", ["read"])],
    ],
)
def test_invalid_rules_fail(spark, rules):
    with pytest.raises(PolicyError):
        compile_policy(spark.createDataFrame(rules, ACCESS_RULES)).collect()


# (identity, action, key, allowed, reason); made-up ids for the test.
EDGE = [
    ("u1", "read", f"{PR}/u2/a", True, "authenticated_grant"),
    ("u1", "write", f"{PR}/u2/a", False, "not_granted"),
    ("u2", "write", f"{PR}/u2/a", True, "owner_grant"),
    ("u1", "delete", f"{PV}/u1/x/y/a", True, "owner_grant"),
    ("u1", "read", f"{PV}/u1/", True, "owner_grant"),
    ("u1", "read", f"{PV}/u10/a", False, "not_granted"),
    ("u10", "read", f"{PV}/u1/a", False, "not_granted"),
    ("u1", "read", f"{PV}/u1", False, "no_matching_path"),
    ("u1", "read", f"{PR}//a", False, "no_matching_path"),
    ("u2", "read", f"{PV}/u1/../u2/a", False, "not_granted"),
    ("u9", "read", f"{PV}/u9/a", False, "guest"),
    ("un", "read", f"{RO}/a", False, "guest"),
    ("u1", "delete", f"{SH}/a", False, "not_granted"),
    ("u1", "read", RO, False, "no_matching_path"),
    ("u1", "read", f"{RO}-old/a", False, "no_matching_path"),
    ("u1", "read", "Media-Readonly/a", False, "no_matching_path"),
    ("u1", "rename", f"{RW}/a", False, "not_granted"),
    ("u1", "READ", f"{RW}/a", False, "not_granted"),
    ("u1", " write", f"{RW}/a", False, "not_granted"),
    ("u1", None, f"{RW}/a", False, "not_granted"),
    ("ghost", "read", f"{RO}/a", False, "guest"),
    ("U1", "read", f"{RO}/a", False, "guest"),
    (" u1", "read", f"{RO}/a", False, "guest"),
    (None, "read", f"{RO}/a", False, "guest"),
    ("u1", "read", None, False, "no_matching_path"),
    ("u1", "read", f"{RO}/", True, "authenticated_grant"),
    ("u1", "write", f"{RW}/%2e%2e/a b", True, "authenticated_grant"),
]


def test_edge_cases(spark, policy, identities):
    rows = [(i, None, None, ident, act, key, None) for i, (ident, act, key, _, _) in enumerate(EDGE)]
    req = spark.createDataFrame(rows, ACCESS_REQUESTS).withColumn("ts", F.current_timestamp().cast("timestamp_ntz"))
    got = {r.request_id: (r.allowed, r.reason) for r in authorize_requests(req, identities, policy).collect()}
    for i, (_, _, key, allowed, reason) in enumerate(EDGE):
        assert got[i] == (allowed, reason), (EDGE[i], got[i])


def test_repeated_deliveries_count_once(spark, policy, identities):
    row = (7, None, None, "u1", "read", f"{RO}/a", None)
    req = spark.createDataFrame([row, row, row], ACCESS_REQUESTS)
    assert authorize_requests(req, identities, policy).count() == 1


def test_classification(spark, policy):
    keys = [f"{PR}/u1/a/b", f"{PR}/u1/", f"{RO}/x//y", f"{PV}//a", f"{RO}", "Media-Readonly/a", f"{RW}/..", None]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r.key: (r.zone, r.owner_id, r.relative_key) for r in classify_keys(df, policy).collect()}
    assert got[f"{PR}/u1/a/b"] == (PR, "u1", "a/b")
    assert got[f"{PR}/u1/"] == (PR, "u1", "")
    assert got[f"{RO}/x//y"] == (RO, None, "x//y")
    assert got[f"{PV}//a"] == (None, None, None)
    assert got[RO] == (None, None, None)
    assert got["Media-Readonly/a"] == (None, None, None)
    assert got[f"{RW}/.."] == (RW, None, "..")
    assert got[None] == (None, None, None)
