"""Mutation semantics: winners, ties, idempotency and denied requests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakegate.operators import access as A
from lakegate.operators import mutations as M
from lakegate.operators.policy import compile_policy
from lakegate.plans import access as PA
from lakegate.plans import catalog as PC
from lakegate.schemas import ACCESS_REQUESTS, ACCESS_RULES
from tests.helpers import same, spark_rows

T0 = dt.datetime(2026, 3, 1)
RW = "media-readwritedelete"


@pytest.fixture(scope="module")
def small(spark):
    rules = [(1, f"{RW}/*", "authenticated", ["read", "write", "delete"]), (2, "media-readonly/*", "authenticated", ["read"])]
    policy = compile_policy(spark.createDataFrame(rules, ACCESS_RULES))
    ids = spark.createDataFrame([("u1", True), ("u2", False)], "identity_id string, authenticated boolean")
    catalog = spark.createDataFrame(
        [(f"{RW}/a", 1, b"a"), (f"{RW}/b", 1, b"b"), ("media-readonly/c", 1, b"c")], "key string, size long, content binary"
    )
    return policy, ids, catalog


def _requests(spark, rows):
    full = [(rid, ts, ts, who, act, key, body) for rid, ts, who, act, key, body in rows]
    return spark.createDataFrame(full, ACCESS_REQUESTS)


def _decide(req, ids, policy):
    return A.decide(req.select("request_id", "ts", "identity_id", "action", "key", "content"), ids, policy)


def test_equal_timestamps_break_ties_by_request_id(spark, small):
    policy, ids, catalog = small
    req = _requests(spark, [(5, T0, "u1", "write", f"{RW}/a", b"five"), (7, T0, "u1", "write", f"{RW}/a", b"seven"), (6, T0, "u1", "delete", f"{RW}/a", None)])
    got = {r.key: (bytes(r.content), r.request_id, r.size) for r in M.apply_requests(catalog, _decide(req, ids, policy)).collect()}
    assert got[f"{RW}/a"] == (b"seven", 7, 5)


def test_delete_of_a_missing_key_and_denied_requests_change_nothing(spark, small):
    policy, ids, catalog = small
    req = _requests(
        spark,
        [
            (1, T0, "u1", "delete", f"{RW}/missing", None),
            (2, T0, "u2", "delete", f"{RW}/a", None),  # signed out
            (3, T0, "u1", "write", "media-readonly/c", b"x"),  # read-only zone
            (4, T0, None, "write", f"{RW}/b", b"guest"),
            (5, T0, "u1", "delete", f"{RW}", None),  # zone without '/'
        ],
    )
    out = M.apply_requests(catalog, _decide(req, ids, policy))
    assert same(spark_rows(out.select("key", "size", "content"), ["key", "size", "content"]), spark_rows(catalog, ["key", "size", "content"]))
    assert out.filter(F.col("request_id").isNotNull()).count() == 0


def test_null_body_write_has_size_zero(spark, small):
    policy, ids, catalog = small
    req = _requests(spark, [(1, T0, "u1", "write", f"{RW}/new", None)])
    got = {r.key: (r.size, r.content) for r in M.put_objects(catalog, _decide(req, ids, policy)).collect()}
    assert got[f"{RW}/new"] == (0, None)


@pytest.mark.parametrize("op", ["put", "delete", "apply"])
def test_applying_the_log_twice_changes_nothing(spark, sf001, op):
    cat = PC.catalog(spark, sf001, "size", "content")
    d = PA.decided(spark, sf001, "ts", "content")
    fn = {"put": M.put_objects, "delete": M.delete_objects, "apply": M.apply_requests}[op]
    once = fn(cat, d).select("key", "size", "content")
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = fn(once, d).select("key", "size", "content")
    cols = ["key", "size", "content"]
    assert same(spark_rows(twice, cols), spark_rows(once, cols))


def test_reads_report_ok_denied_and_not_found(spark, small):
    policy, ids, catalog = small
    req = _requests(
        spark,
        [
            (1, T0, "u1", "read", f"{RW}/a", None),
            (2, T0, "u1", "read", f"{RW}/zz", None),
            (3, T0, "u2", "read", f"{RW}/a", None),
            (4, T0, "u1", "read", "unmanaged/a", None),
        ],
    )
    got = {r.request_id: (r.status, r.size) for r in M.read_objects(catalog, _decide(req, ids, policy)).collect()}
    assert got == {1: ("ok", 1), 2: ("not_found", None), 3: ("denied", None), 4: ("denied", None)}
