"""Key classification agrees with a direct reading of the two pattern shapes."""

from hypothesis import given, settings
from hypothesis import strategies as st

from lakegate.operators.access import classify_keys
from lakegate.operators.policy import compile_policy
from lakegate.schemas import ACCESS_RULES

SHARED = {"media-readonly", "shared"}
OWNED = {"private"}
RULES = [
    (1, "media-readonly/*", "authenticated", ["read"]),
    (2, "shared/*", "authenticated", ["read", "write"]),
    (3, "private/{entity_id}/*", "entity:identity", ["read"]),
]


def expected(key):
    if key is None or "/" not in key:
        return (None, None, None)
    zone, rest = key.split("/", 1)
    if zone in SHARED:
        return (zone, None, rest)
    if zone in OWNED and "/" in rest and rest.split("/", 1)[0] != "":
        owner, tail = rest.split("/", 1)
        return (zone, owner, tail)
    return (None, None, None)


segment = st.sampled_from(["media-readonly", "Media-Readonly", "media-readonly-old", "shared", "private", "u1", "u10", "", ".", "..", "a b", "%2F", "é"])
keys = st.lists(st.one_of(st.none(), st.lists(segment, min_size=1, max_size=5).map("/".join)), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(keys=keys)
def test_classification_matches_direct_reading(spark, keys):
    policy = compile_policy(spark.createDataFrame(RULES, ACCESS_RULES))
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i long, key string")
    got = {r.i: (r.zone, r.owner_id, r.relative_key) for r in classify_keys(df, policy).collect()}
    assert got == {i: expected(k) for i, k in enumerate(keys)}
