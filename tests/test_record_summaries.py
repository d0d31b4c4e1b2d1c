"""Batch-by-batch summary merges end in the same record state as a full replay."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from lakegate.operators import record_summaries as RS
from tests.test_records import simulate

T0 = dt.datetime(2026, 3, 1)
CALLS = "op_id long, ts timestamp_ntz, op string, record_id string, content string"

batches_strategy = st.lists(
    st.lists(
        st.tuples(
            st.integers(0, 15),
            st.sampled_from(["create", "update", "delete"]),
            st.sampled_from(["a", "b", "c"]),
            st.one_of(st.none(), st.sampled_from(["x", "y", "z"])),
        ),
        max_size=8,
    ),
    min_size=1,
    max_size=4,
)


@settings(max_examples=20, deadline=None)
@given(start=st.dictionaries(st.sampled_from(["a", "b"]), st.sampled_from(["p", "q"]), max_size=2), batches=batches_strategy)
def test_merged_summaries_equal_replay(spark, start, batches):
    base = spark.createDataFrame(list(start.items()) or [], "id string, content string")
    summaries = spark.createDataFrame([], RS.SUMMARY)
    seen, n = [], 0
    for batch in batches:
        rows = []
        for m, op, rid, c in batch:
            rows.append((n, T0 + dt.timedelta(minutes=m), op, rid, c))
            n += 1
        seen += rows
        calls = spark.createDataFrame(rows or [], CALLS)
        merged, lost = RS.merge(summaries, base, calls)
        history = spark.createDataFrame(seen or [], CALLS)
        rebuilt = RS.summarize(base, history, lost)
        fresh = merged.unionByName(rebuilt)
        summaries = summaries.join(fresh.select("id"), "id", "left_anti").unionByName(fresh)
        summaries = spark.createDataFrame(summaries.collect(), RS.SUMMARY)
    got = {r.id: (r.content, r.last_op_id) for r in RS.state(summaries).filter("present").collect()}
    touched = {r.id for r in summaries.collect()}
    want = simulate(start, seen)
    untouched = {k: (v, None) for k, v in start.items() if k not in touched}
    assert {**untouched, **got} == want


def test_late_delete_between_seen_creates_rebuilds_from_history(spark):
    base = spark.createDataFrame([], "id string, content string")
    first = [(1, T0 + dt.timedelta(minutes=5), "create", "a", "five"), (2, T0 + dt.timedelta(minutes=8), "create", "a", "eight")]
    late = [(3, T0 + dt.timedelta(minutes=6), "delete", "a", None)]
    s1, lost1 = RS.merge(spark.createDataFrame([], RS.SUMMARY), base, spark.createDataFrame(first, CALLS))
    assert lost1.count() == 0
    s1 = spark.createDataFrame(s1.collect(), RS.SUMMARY)
    s2, lost2 = RS.merge(s1, base, spark.createDataFrame(late, CALLS))
    assert [r.id for r in lost2.collect()] == ["a"] and s2.count() == 0
    rebuilt = RS.summarize(base, spark.createDataFrame(first + late, CALLS), lost2)
    assert [(r.content, r.last_op_id) for r in RS.state(rebuilt).collect()] == [("eight", 2)]
