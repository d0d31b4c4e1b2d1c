"""Two-level ordered operators against plain per-key scans, with buckets small enough to split keys."""

import datetime as dt
import random

from lakegate.operators.sequences import as_of_state, next_event

T0 = dt.datetime(2026, 3, 1)


def _events(n=300, keys=("hot", "b", "c"), seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = "hot" if rnd.random() < 0.6 else rnd.choice(keys)
        ts = T0 + dt.timedelta(minutes=rnd.randint(0, 600))
        out.append((i, k, ts, rnd.choice(["sign_in", "sign_out"])))
    return out


def test_next_event_matches_scan(spark):
    ev = _events()
    df = spark.createDataFrame(ev, "event_id long, identity_id string, ts timestamp_ntz, event_type string")
    got = {r.event_id: (r.next.event_id if r.next else None) for r in next_event(df, "identity_id", ["ts", "event_id"], ["event_type"], bucket="20 minutes").collect()}
    expect = {}
    for k in {e[1] for e in ev}:
        seq = sorted([e for e in ev if e[1] == k], key=lambda e: (e[2], e[0]))
        for a, b in zip(seq, seq[1:] + [None]):
            expect[a[0]] = b[0] if b else None
    assert got == expect


def test_as_of_matches_scan(spark):
    ev = _events()
    rnd = random.Random(3)
    reqs = [(i, rnd.choice(["hot", "b", "c", "d"]), T0 + dt.timedelta(minutes=rnd.randint(-30, 700))) for i in range(400)]
    # Some requests at exactly an event's time: the event counts.
    reqs += [(1000 + i, e[1], e[2]) for i, e in enumerate(ev[:20])]
    edf = spark.createDataFrame([(e[1], e[2], e[0], e[3] == "sign_in") for e in ev], "identity_id string, ts timestamp_ntz, event_id long, is_in boolean")
    rdf = spark.createDataFrame(reqs, "request_id long, identity_id string, ts timestamp_ntz")
    got = {r.request_id: r.as_of_is_in for r in as_of_state(rdf, edf, "identity_id", "is_in", bucket="20 minutes").collect()}
    for rid, k, ts in reqs:
        prior = [e for e in ev if e[1] == k and e[2] <= ts]
        want = (max(prior, key=lambda e: (e[2], e[0]))[3] == "sign_in") if prior else None
        assert got[rid] == want, (rid, k, ts)
