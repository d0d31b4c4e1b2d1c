"""History jobs against one-by-one simulations, with keys split over many short buckets."""

import datetime as dt
import random

import pytest

from lakegate.operators import history as H
from lakegate.plans import erasure, history
from lakegate.plans.history_sql import HISTORY
from tests.helpers import diff, duck, rows, same, spark_rows

T0 = dt.datetime(2026, 3, 1)
CATALOG = [("hot", 7, b"seven"), ("a", 3, None), ("b", 0, b"")]


def made_requests(seed, n=500):
    """Invented requests; several share a moment, and one key takes most of them."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        action = rng.choice(["read", "read", "write", "delete"])
        body = rng.choice([None, b"x", b"long body"]) if action == "write" else None
        key = "hot" if rng.random() < 0.6 else rng.choice("abcd")
        out.append((i, T0 + dt.timedelta(minutes=rng.randrange(300)), action, key, rng.random() < 0.9, body))
    return out


def frames(spark, requests):
    catalog = spark.createDataFrame(CATALOG, "key string, size long, content binary")
    log = spark.createDataFrame(requests, "request_id long, ts timestamp_ntz, action string, key string, allowed boolean, content binary")
    return catalog, log


def test_replayed_requests_equal_a_simulation(spark):
    requests = made_requests(1)
    catalog, log = frames(spark, requests)
    got = {r.request_id: tuple(r)[1:] for r in H.replay_requests(catalog, log.selectExpr("*", "octet_length(content) bytes"), "20 minutes").collect()}
    store = {key: (size, None) for key, size, _ in CATALOG}
    for i, _, action, key, allowed, body in sorted(requests, key=lambda r: (r[1], r[0])):
        was = store.get(key)
        if not allowed:
            want = ("denied", None, None)
        elif action == "read":
            want = ("found", *was) if was else ("not_found", None, None)
        elif action == "delete":
            want = ("removed", *store.pop(key)) if was else ("missing", None, None)
        else:
            store[key] = (len(body or b""), i)
            want = ("replaced" if was else "created", len(body or b""), was and was[1])
        assert got.pop(i) == want
    assert not got


def test_store_as_of_any_moment_equals_a_replay(spark):
    requests = made_requests(2)
    catalog, log = frames(spark, requests)
    moves = log.filter("allowed AND action IN ('write', 'delete')")
    versions = H.object_versions(catalog, moves, log, "20 minutes").cache()
    for minute in (-1, 0, 77, 150, 400):
        moment, store = T0 + dt.timedelta(minutes=minute), {k: (size, body, None) for k, size, body in CATALOG}
        for i, ts, action, key, allowed, body in sorted(requests, key=lambda r: (r[1], r[0])):
            if allowed and ts <= moment and action != "read":
                store.pop(key, None)
                if action == "write":
                    store[key] = (len(body or b""), body, i)
        got = {r.key: (r.size, r.content and bytes(r.content), r.request_id) for r in H.objects_as_of(versions, moment).collect()}
        assert got == store
    assert versions.filter("ended_by IS NULL").groupBy("key").count().filter("count > 1").count() == 0


def test_record_history_equals_a_simulation(spark):
    rng = random.Random(3)
    stored = [("hot", "first"), ("a", None), ("A", "x")]
    calls = []
    for i in range(600):
        rid = "hot" if rng.random() < 0.6 else rng.choice(["a", "A", "new", "never", None])
        op = "get" if rid == "never" else rng.choice(["create", "get", "update", "update", "delete", "list"])
        calls.append((i, T0 + dt.timedelta(minutes=rng.randrange(300)), op, rid, rng.choice([None, f"text {i}"])))
    records = spark.createDataFrame(stored, "id string, content string")
    frame = spark.createDataFrame(calls, "op_id long, ts timestamp_ntz, op string, record_id string, content string")
    got = {r.op_id: tuple(r)[1:] for r in H.record_history(records, frame, "20 minutes").collect()}
    state, place = dict(stored), {}
    for i, ts, op, rid, content in sorted(calls, key=lambda c: (c[1], c[0])):
        if rid is None or op == "list":
            continue
        place[rid] = place.get(rid, 0) + 1
        if op == "delete":
            state.pop(rid, None)
        elif (op == "create") != (rid in state) and op != "get":
            state[rid] = content
        assert got.pop(i) == (rid, place[rid], ts, op, rid in state, state.get(rid))
    assert not got


def test_last_record_states_agree_with_the_published_table(spark, odd):
    from lakegate.plans import records

    last = history.record_history(spark, odd).selectExpr("record_id id", "position", "exists_after", "content_after")
    last = last.groupBy("id").agg({"position": "max"}).withColumnRenamed("max(position)", "position").join(last, ["id", "position"])
    table = records.records_apply(spark, odd).selectExpr("id", "content", "true present")
    both = last.join(table, "id", "left").filter("exists_after <> coalesce(present, false) OR NOT (content_after <=> content)")
    assert last.count() > 100 and both.count() == 0


@pytest.mark.parametrize("name", sorted(HISTORY))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    got = getattr(history, name, None) or getattr(erasure, name)
    got = got(spark, tables_dir)
    a, b = spark_rows(got, got.columns), rows(duck(tables_dir).sql(HISTORY[name]).df(), got.columns)
    assert same(a, b), diff(a, b)


def test_erasing_again_removes_nothing(spark, odd, scratch):
    import os
    import shutil

    out = f"{scratch}/tables"
    ids = [r[0] for r in spark.read.parquet(f"{odd}/identities.parquet").filter("status = 'disabled'").select("identity_id").collect()]
    first = erasure.erase_identities(spark, odd, ids, out).collect()
    assert all(r.rows_removed > 0 for r in first if r.table_name != "body_digests")
    shutil.copy(f"{odd}/access_rules.parquet", os.path.join(out, "access_rules.parquet"))
    assert all(r.rows_removed == 0 for r in erasure.erase_identities(spark, out, ids).collect())
    assert all(r.rows_removed == 0 for r in erasure.erase_identities(spark, out).collect())


def test_an_empty_log_charges_nothing(spark, sf0001, scratch):
    for name in ("access_rules", "identities", "object_inventory", "access_requests"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table.limit(0) if name == "access_requests" else table).write.parquet(f"{scratch}/{name}.parquet")
    assert history.storage_byte_hours(spark, scratch).count() == 0
