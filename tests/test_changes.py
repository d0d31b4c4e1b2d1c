"""Comparing catalogs and tracing objects, against SQL and one-by-one simulations."""

import datetime as dt
import hashlib
import random

import pytest

from lakegate.operators import mirror, tracing
from lakegate.plans import changes
from lakegate.plans.changes_sql import CHANGES
from tests.helpers import diff, duck, rows, same, spark_rows

T0 = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("name", sorted(CHANGES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    got = getattr(changes, name)(spark, tables_dir)
    a, b = spark_rows(got, got.columns), rows(duck(tables_dir).sql(CHANGES[name]).df(), got.columns)
    assert a and same(a, b), diff(a, b)


def test_steps_take_the_outermost_folder(spark):
    shape = "key string, size long, content binary"
    held = spark.createDataFrame([("a/x", 1, b"x"), ("a/", 0, b""), ("old/b/1", 2, b"12"), ("old/2", 1, None), ("top", 1, b"t"), ("a//n", 0, None)], shape)
    store = spark.createDataFrame([("a/x", 1, b"y"), ("a/", 0, b""), ("a/new/1", 3, b"123"), ("a/new/c/2", 1, b"2"), ("new/", 0, b""), ("a//n", 0, b"")], shape)
    differing = mirror.differing_objects(held, store)
    steps = mirror.sync_steps(differing, mirror.one_sided_folders(differing, held, store))
    assert sorted(tuple(r) for r in steps.collect()) == [
        ("copy_folder", "a/new/", 2, 4),
        ("copy_object", "a//n", 1, 0),
        ("copy_object", "a/x", 1, 1),
        ("copy_object", "new/", 1, 0),
        ("remove_folder", "old/", 2, 3),
        ("remove_object", "top", 1, 1),
    ]


def simulated_moves(catalog, served):
    """Serve the requests in order; each delete takes the latest fitting copy."""
    store = {key: (body, None) for key, body in catalog}
    copies, out = [], []
    for i, ts, _, action, key, body in sorted(served, key=lambda r: (r[1], r[0])):
        if action == "write":
            if key not in store:
                copies.append((ts, i, key, body))
            store[key] = (body, (ts, i))
        elif action == "delete" and key in store:
            gone, since = store.pop(key)
            fits = [c for c in copies if gone and c[3] == gone and c[2] != key and (since is None or c[:2] > since)]
            if fits:
                copies.remove(max(fits))
                out.append((i, key, max(fits)[1], max(fits)[2]))
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_moves_equal_a_simulation(spark, seed):
    """Invented requests over five days; several share a moment, and most bodies are the same."""
    rng = random.Random(seed)
    catalog = [(f"k{i}", rng.choice([None, b"", b"x", b"y"])) for i in range(40)]
    served = []
    for i in range(1500):
        action, body = rng.choice(["read", "write", "delete"]), rng.choice([None, b"", b"x", b"x", b"x", b"y"])
        at = T0 + dt.timedelta(minutes=20 * rng.randrange(360))
        served.append((i + (1 << 60), at, "me", action, f"k{rng.randrange(150)}", body if action == "write" else None))
    digests = [(*r[:5], r[5] if r[5] is None else hashlib.sha256(r[5]).hexdigest()) for r in served]
    frame = spark.createDataFrame(digests, "request_id long, ts timestamp_ntz, identity_id string, action string, key string, body string")
    got = tracing.moved_objects(spark.createDataFrame(catalog, "key string, content binary"), frame)
    want = simulated_moves(catalog, served)
    assert len(want) > 100 and sorted(tuple(r) for r in got.collect()) == want
