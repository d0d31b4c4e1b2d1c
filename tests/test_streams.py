"""Streams resume from their checkpoint and end equal to the batch jobs."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakegate.operators import access as A
from lakegate.operators import catalog as C
from lakegate.operators import mutations as M
from lakegate.operators import records as R
from lakegate.operators.policy import compile_policy
from lakegate.plans import streams as S
from lakegate.sources.tables import read_table
from lakegate.streaming import catalog_table as CT
from lakegate.streaming import jobs as J
from tests.helpers import same, spark_rows


def _split(src_dir, table, dest, parts):
    """Copy a log into ``parts`` arrival-ordered files, oldest first."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    n = t.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        p = os.path.join(dest, f"{table}-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return paths


def _stage(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)
            st = os.stat(p)
            os.utime(target, (st.st_mtime, st.st_mtime))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return {
        "ids": read_table(spark, sf0001, "identities"),
        "policy": compile_policy(read_table(spark, sf0001, "access_rules")),
        "req": read_table(spark, sf0001, "access_requests"),
        "inv": read_table(spark, sf0001, "object_inventory"),
    }


def test_authorize_resumes_without_loss_or_duplicates(spark, sf0001, scratch, inputs):
    paths = _split(sf0001, "access_requests", scratch, 5)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _stage(paths, landing, 2)
    _run(J.start_authorize(spark, landing, out, ckpt, inputs["ids"], inputs["policy"], max_files_per_trigger=1))
    first = spark.read.parquet(out).count()
    _stage(paths, landing, 5)
    _run(J.start_authorize(spark, landing, out, ckpt, inputs["ids"], inputs["policy"], max_files_per_trigger=1))
    got = spark.read.schema(J.DECISIONS).parquet(out)
    assert 0 < first < got.count()
    assert got.count() == got.select("request_id").distinct().count()
    want = A.authorize_requests(inputs["req"], inputs["ids"], inputs["policy"])
    assert same(spark_rows(got, want.columns), spark_rows(want, want.columns))


def test_authorize_stops_mid_stream_and_resumes(spark, sf0001, scratch, inputs):
    paths = _split(sf0001, "access_requests", scratch, 6)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _stage(paths, landing, 6)
    q = J.start_authorize(spark, landing, out, ckpt, inputs["ids"], inputs["policy"], once=False, interval="1 second", max_files_per_trigger=1)
    deadline = time.time() + 120
    while (q.lastProgress is None or q.lastProgress.get("batchId", -1) < 1) and time.time() < deadline:
        time.sleep(0.5)
    q.stop()
    _run(J.start_authorize(spark, landing, out, ckpt, inputs["ids"], inputs["policy"], max_files_per_trigger=2))
    got = spark.read.schema(J.DECISIONS).parquet(out)
    want = A.authorize_requests(inputs["req"], inputs["ids"], inputs["policy"])
    assert got.count() == want.count() == got.select("request_id").distinct().count()


def _applied(inputs):
    base = C.distinct_objects(inputs["inv"], "size", "content")
    log = A.distinct_requests(inputs["req"], "ts", "identity_id", "action", "key", "content")
    return base, M.apply_requests(base, A.decide(log, inputs["ids"], inputs["policy"]))


@pytest.mark.parametrize("fold_every", [0, 1, 3])
def test_catalog_stream_equals_batch_apply(spark, sf0001, scratch, inputs, fold_every):
    paths = _split(sf0001, "access_requests", scratch, 4)
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    base, want = _applied(inputs)
    CT.create_table(spark, table, base)
    for upto in (1, 4):
        _stage(paths, landing, upto)
        _run(J.start_apply(spark, landing, table, ckpt, inputs["ids"], inputs["policy"], max_files_per_trigger=1, fold_every=fold_every))
    assert CT.published(spark, table).number == (4 // fold_every if fold_every else 0)
    assert same(spark_rows(CT.read_catalog(spark, table), want.columns), spark_rows(want, want.columns))


def test_stop_during_a_fold_loses_nothing(spark, sf0001, scratch, inputs, monkeypatch):
    paths = _split(sf0001, "access_requests", scratch, 4)
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    base, want = _applied(inputs)
    CT.create_table(spark, table, base)
    _stage(paths, landing, 4)
    publish, stops = CT._publish, iter(["before", "after"])

    def stopped(spark, root, number, path):
        when = next(stops, None)
        if when != "before":
            publish(spark, root, number, path)
        if when:
            raise RuntimeError("stopped")

    monkeypatch.setattr(CT, "_publish", stopped)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            _run(J.start_apply(spark, landing, table, ckpt, inputs["ids"], inputs["policy"], max_files_per_trigger=1, fold_every=2))
    _run(J.start_apply(spark, landing, table, ckpt, inputs["ids"], inputs["policy"], max_files_per_trigger=1, fold_every=2))
    CT.fold(spark, table)
    assert same(spark_rows(CT.read_base(spark, table), want.columns), spark_rows(want, want.columns))


def test_a_base_that_differs_is_not_published(spark, scratch, monkeypatch):
    table = f"{scratch}/table"
    CT.create_table(spark, table, spark.createDataFrame([("a", 1, b"x")], "key string, size long, content binary"))
    save = CT.save_snapshot
    monkeypatch.setattr(CT, "save_snapshot", lambda df, path, **kw: save(df.limit(0), path, **kw))
    with pytest.raises(CT.FoldMismatch):
        CT.fold(spark, table)
    assert CT.published(spark, table).number == 0 and CT.read_catalog(spark, table).count() == 1


def test_late_older_write_does_not_revive_deleted_key(spark, scratch, inputs):
    from lakegate.schemas import ACCESS_REQUESTS
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1)
    ids = spark.createDataFrame([("u1", True)], "identity_id string, authenticated boolean")
    key = "media-readwritedelete/a"
    delete = (2, t0 + dt.timedelta(hours=2), t0 + dt.timedelta(hours=2), "u1", "delete", key, None)
    late_write = (1, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(days=2), "u1", "write", key, b"old")
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    os.makedirs(landing)
    import pyarrow as pa

    arrow_schema = pq.read_schema(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "access_requests.parquet"))
    for i, row in enumerate([delete, late_write]):
        t = pa.Table.from_pylist([dict(zip(ACCESS_REQUESTS.names, row))], schema=arrow_schema)
        pq.write_table(t, f"{landing}/access_requests-{i}.parquet")
        os.utime(f"{landing}/access_requests-{i}.parquet", (1_700_000_000 + i,) * 2)
    base = spark.createDataFrame([(key, 3, b"abc")], "key string, size long, content binary")
    CT.create_table(spark, table, base)
    _run(J.start_apply(spark, landing, table, ckpt, ids, inputs["policy"], max_files_per_trigger=1, fold_every=1))
    assert CT.read_catalog(spark, table).count() == CT.read_base(spark, table).count() == 0


def test_record_stream_equals_batch_replay(spark, sf0001, scratch):
    paths = _split(sf0001, "record_requests", scratch, 4)
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    records = read_table(spark, sf0001, "records")
    ids = read_table(spark, sf0001, "identities")
    for upto in (2, 4):
        _stage(paths, landing, upto)
        _run(J.start_records(spark, landing, table, ckpt, records, ids, max_files_per_trigger=1))
    got = J.read_records_table(spark, records.select("id", "content"), table)
    calls = R.distinct_calls(read_table(spark, sf0001, "record_requests"), "ts", "identity_id", "op", "record_id", "content")
    want = R.replay(records, R.authorize_records(calls, ids).filter("allowed"))
    assert same(spark_rows(got, want.columns), spark_rows(want, want.columns))


def test_window_counts_resume_and_match_batch(spark, sf0001, scratch, inputs):
    paths = _split(sf0001, "access_requests", scratch, 3)
    landing = f"{scratch}/landing"
    dec, dck = f"{scratch}/decisions", f"{scratch}/dck"
    out, wck = f"{scratch}/windows", f"{scratch}/wck"
    for upto in (1, 3):
        _stage(paths, landing, upto)
        _run(J.start_authorize(spark, landing, dec, dck, inputs["ids"], inputs["policy"], max_files_per_trigger=1))
        q = J.start_windowed(spark, dec, out, wck, J.window_counts)
        _run(q)
    closed = spark.read.parquet(out)
    wm = J.watermark_of(q)
    assert wm is not None
    batch = J.window_counts(J.with_event_time(spark.read.schema(J.DECISIONS).parquet(dec)))
    full = closed.unionByName(batch.filter((F.col("window_start") + F.expr("INTERVAL 5 minutes")) > F.lit(wm)))
    want = (
        A.authorize_requests(inputs["req"], inputs["ids"], inputs["policy"])
        .groupBy(F.window("ts", "5 minutes").start.alias("window_start"), "zone", "allowed")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    assert closed.count() > 0
    assert same(spark_rows(full, want.columns), spark_rows(want, want.columns))


def test_repeated_batch_adds_nothing(spark, scratch, inputs):
    import datetime as dt

    table, t0 = f"{scratch}/table", dt.datetime(2026, 3, 1)
    CT.create_table(spark, table, spark.createDataFrame([("a", 1, b"x")], "key string, size long, content binary"))
    batch = spark.createDataFrame([("a", "delete", 2, t0, None), ("b", "write", 3, t0, b"new")], CT.MUTATION)
    for fold in (False, True, False):
        CT.append_changes(spark, table, batch)
        if fold:
            CT.fold(spark, table)
        assert [tuple(r) for r in CT.read_catalog(spark, table).collect()] == [("b", 3, b"new", 3)]


def test_denial_bursts_fire_at_the_threshold(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, 0, 10)
    # Made-up decisions for the test: 20 denials in one window, 19 in another.
    rows = [(i, t0 + dt.timedelta(seconds=10 * i), "burst", "not_granted" if i % 2 else "guest", False) for i in range(20)]
    rows += [(100 + i, t0 + dt.timedelta(minutes=10, seconds=i), "quiet", "not_granted", False) for i in range(19)]
    rows += [(200, t0, "burst", "authenticated_grant", True)]
    df = spark.createDataFrame(rows, "request_id long, ts timestamp_ntz, identity_id string, reason string, allowed boolean")
    got = J.denial_bursts(J.with_event_time(df)).collect()
    assert [(r.identity_id, r.window_start, r.denied, list(r.reasons)) for r in got] == [
        ("burst", dt.datetime(2026, 3, 1, 0, 10), 20, ["guest", "not_granted"])
    ]


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (0, 2, 3, 1), (3, 2, 1, 0)])
def test_late_files_lose_no_request(spark, sf0001, scratch, inputs, order):
    """One decision per request whatever the order of files, also when a batch is delivered again."""
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    parts = _split(sf0001, "access_requests", scratch, 4)
    os.makedirs(landing)
    for turn, i in enumerate([*order, order[0]]):
        target = os.path.join(landing, f"access_requests-{turn}.parquet")
        pq.write_table(pq.read_table(parts[i]), target)
        _run(J.start_authorize(spark, landing, out, ckpt, inputs["ids"], inputs["policy"]))
    ids = [r[0] for r in J.read_decisions(spark, out).select("request_id").collect()]
    want = {r[0] for r in spark.read.parquet(os.path.join(sf0001, "access_requests.parquet")).select("request_id").collect()}
    assert len(ids) == len(want) and set(ids) == want


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, scratch):
    """Every stream gives the same rows for a folder of part files as for one file."""
    for name in ("access_rules", "identities", "object_inventory", "records", "access_requests", "record_requests", "auth_events"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (S.authorize_request_stream, S.apply_request_stream, S.records_apply_stream, S.signin_state_stream, S.request_window_counts, S.denial_burst_alerts):
        one, many = job(spark, sf0001), job(spark, scratch)
        cols = [c for c in one.columns if c not in ("last_op_id",)]
        assert same(spark_rows(one, cols), spark_rows(many, cols)), job.__name__
