"""Repairs equal a plain search over all edits, and spell the repaired conversation."""

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from lakegate.llm import conversations
from lakegate.llm.conversations import repair_conversations, repaired_turns

AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """The cheapest edits, the least string first, by trying them in order of cost."""
    seen, faults = set(), []
    for role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
            return (*map(faults.count, ("blank", "duplicate", "truncated")), cost, audit, digest)
        if (cost, audit) in done:
            continue
        done.add((cost, audit))
        new = [r for r in "ua" if r in AFTER[last]]
        for r in new:
            heapq.heappush(heap, (cost + 3, audit + "I", at, r, (*out, NAMES[r] + ":")))
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, out))
            if fault in ("", "truncated"):
                more = 3 * (fault == "truncated")
                for r in new:
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, r, (*out, f"{NAMES[r]}:{text}")))
                if role[:1] in AFTER[last]:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[:1], (*out, f"{role}:{text}")))


def made_turns(rng, conversations):
    """Invented chat turns, many of them faulty."""
    rows = []
    for c in range(conversations):
        for turn in range(rng.randrange(9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No!", "Why?", "cut off", " ", "", None, f"Text {rng.randrange(99)}."])
            rows.append((c if c else None, rng.choice([turn, turn, turn + 1, None]), role, text))
    return rows


def test_repairs_equal_a_search_over_all_edits(spark):
    rows = made_turns(random.Random(5), 150)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    repairs = repair_conversations(turns)
    got = {r.conv_id: r for r in repairs.collect()}
    by_id = {}
    for conv_id, turn, role, text in rows:
        by_id.setdefault(conv_id, []).append((turn is not None, turn or 0, role or " ", " " if text is None else text))
    assert got.keys() == by_id.keys()
    for conv_id, found in by_id.items():
        found.sort()
        r, numbers = got[conv_id], [t for known, t, *_ in found if known]
        assert (r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256) == cheapest([x[2:] for x in found])
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert r.illegal == sum(a[2][0] + b[2][0] not in ("su", "ua", "au") for a, b in zip(found, found[1:]))
    lines = repaired_turns(turns, repairs).withColumn("x", F.struct("line", F.concat_ws(":", "role", "text").alias("x")))
    for r in lines.groupBy("conv_id").agg(F.array_sort(F.collect_list("x")).alias("x")).collect():
        digest = hashlib.sha256("\n".join(x.x for x in r.x).encode()).hexdigest()
        assert digest == got[r.conv_id].repaired_sha256


def test_long_conversation_spans_batches_and_spills(spark, monkeypatch):
    monkeypatch.setattr(conversations, "MEMORY", 64)
    text = "An invented turn."
    search = conversations._Repair("c")
    for k in range(1000):
        search.add("user" if k % 2 == 0 else "assistant", f"{text} {k}.", 0, False)
    assert search.back._rolled
    assert search.result()[6:8] == (0, "K" * 1000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        turns = spark.range(500).selectExpr("'c' conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text", "1 n")
        assert repair_conversations(turns).first().audit == "K" * 500
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table_gives_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
