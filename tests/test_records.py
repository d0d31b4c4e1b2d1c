"""Record replay against a direct, call-by-call simulation."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from lakegate.operators import records as R

T0 = dt.datetime(2026, 3, 1)
IDS = ["a", "b", "c", "A"]


def simulate(start: dict, calls: list[tuple]) -> dict:
    """Apply calls one by one in (ts, op_id) order: the definition of the replay."""
    table = {k: (v, None) for k, v in start.items()}
    for op_id, ts, op, rid, content in sorted(calls, key=lambda c: (c[1], c[0])):
        if rid is None:
            continue
        if op == "create" and rid not in table:
            table[rid] = (content, op_id)
        elif op == "update" and rid in table:
            table[rid] = (content, op_id)
        elif op == "delete":
            table.pop(rid, None)
    return table


calls_strategy = st.lists(
    st.tuples(
        st.integers(0, 20),  # minutes after T0, so equal timestamps happen
        st.sampled_from(["create", "update", "delete", "get", "Create"]),
        st.sampled_from(IDS + [None]),
        st.one_of(st.none(), st.text(alphabet="xyz ", max_size=3)),
    ),
    max_size=25,
)
start_strategy = st.dictionaries(st.sampled_from(IDS), st.one_of(st.none(), st.text(alphabet="pq", max_size=2)), max_size=3)


@settings(max_examples=25, deadline=None)
@given(start=start_strategy, raw=calls_strategy)
def test_replay_matches_simulation(spark, start, raw):
    calls = [(i, T0 + dt.timedelta(minutes=m), op, rid, c) for i, (m, op, rid, c) in enumerate(raw)]
    records = spark.createDataFrame(list(start.items()) or [], "id string, content string")
    cdf = spark.createDataFrame(calls or [], "op_id long, ts timestamp_ntz, op string, record_id string, content string")
    got = {r.id: (r.content, r.last_op_id) for r in R.replay(records, cdf).collect()}
    assert got == simulate(start, calls)


def test_create_update_delete_semantics(spark):
    records = spark.createDataFrame([("k1", "old"), ("k2", "keep"), ("k3", None)], "id string, content string")
    calls = spark.createDataFrame(
        [
            (1, T0, "create", "k1", "dup"),  # exists: ignored
            (2, T0, "create", "n1", "first"),
            (3, T0, "create", "n1", "second"),  # repeat: ignored
            (4, T0, "update", "k1", None),  # update to NULL
            (5, T0, "update", "zz", "x"),  # unknown id: ignored
            (6, T0, "delete", "k2", None),
            (7, T0, "delete", "nope", None),
            (8, T0, "update", "K1", "case"),  # ids are case-sensitive
        ],
        "op_id long, ts timestamp_ntz, op string, record_id string, content string",
    )
    created = {r.id: (r.content, r.created) for r in R.create_records(records, calls).collect()}
    assert created["n1"] == ("first", True) and created["k1"] == ("old", False) and "K1" not in created
    updated = {r.id: (r.content, r.updated_by) for r in R.update_records(records, calls).collect()}
    assert updated == {"k1": (None, 4), "k2": ("keep", None), "k3": (None, None)}
    deleted = {r.id for r in R.delete_records(records, calls).collect()}
    assert deleted == {"k1", "k3"}
    dup = {r.op_id: (r.cause, r.first_op_id) for r in R.duplicate_creates(records, calls).collect()}
    assert dup == {1: ("existing", None), 3: ("repeat", 2)}


def test_validation_order(spark):
    rows = [
        (1, None, None),
        (2, "upsert", "a"),
        (3, "get", None),
        (4, "list", "a"),
        (5, "get", " a"),
        (6, "get", "Ab"),
        (7, "get", "ab"),
        (8, "list", None),
    ]
    df = spark.createDataFrame(rows, "op_id long, op string, record_id string")
    got = {r.op_id: r.problem for r in R.validate_calls(df).collect()}
    assert got == {1: "null_op", 2: "unknown_op", 3: "missing_id", 4: "id_given_for_list", 5: "bad_id", 6: "bad_id", 7: None, 8: None}


def test_guest_only_authorization(spark):
    ids = spark.createDataFrame([("s", True), ("o", False)], "identity_id string, authenticated boolean")
    calls = spark.createDataFrame(
        [(1, None, "get"), (2, "s", "get"), (3, "o", "create"), (4, None, "Create"), (5, "s", None)],
        "op_id long, identity_id string, op string",
    )
    got = {r.op_id: (r.principal, r.allowed, r.reason) for r in R.authorize_records(calls, ids).collect()}
    assert got == {
        1: ("guest", True, "granted"),
        2: ("signed_in", False, "principal_not_allowed"),
        3: ("guest", True, "granted"),
        4: ("guest", False, "unknown_op"),
        5: ("signed_in", False, "unknown_op"),
    }
    both = {r.op_id: r.allowed for r in R.authorize_records(calls, ids, allow=("guest", "signed_in")).collect()}
    assert both[2] is True
