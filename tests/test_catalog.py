"""Listings, folder sums, audits and per-identity views against direct computations."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from lakegate.operators import audits as Q
from lakegate.operators import catalog as C
from lakegate.plans import access as PA
from lakegate.plans import catalog as PC
from lakegate.plans import inputs as I


def test_list_folder_children(spark):
    keys = [
        ("p/", 0),
        ("p/a", 1),
        ("p/a/x", 2),
        ("p/a/y/z", 3),
        ("p//q", 4),
        ("p/b", 5),
        ("p/b", 5),
        ("pp/c", 6),
        ("q/p/d", 7),
    ]
    df = spark.createDataFrame(keys, "key string, size long")
    got = {(r.name, r.kind): r.size for r in C.list_folder(df, "p/").collect()}
    assert got == {("a", "file"): 1, ("a", "folder"): None, ("", "folder"): None, ("b", "file"): 5}


def test_folder_sizes_markers_and_empty_segments(spark):
    df = spark.createDataFrame([("a/b/", 0), ("a/b/c", 2), ("a//d", 3), ("top", 9)], "key string, size long")
    got = {r.folder: (r.depth, r.objects, r.bytes) for r in C.folder_sizes(df).collect()}
    assert got == {"a/": (1, 3, 5), "a/b/": (2, 1, 2), "a//": (2, 1, 3)}


def test_paging_walks_the_whole_listing(spark, sf001):
    full = sorted((r.name, r.kind) for r in PC.list_folder(spark, sf001).collect())
    seen, after = [], None
    while True:
        page = [(r.name, r.kind) for r in PC.list_folder_paged(spark, sf001, page_size=7, after=after).collect()]
        if not page:
            break
        seen += page
        after = page[-1]
    assert seen == full


def test_empty_segments_are_judged_on_the_whole_key(spark):
    keys = spark.createDataFrame([("a//",), ("a/",), ("/",), ("a//b",), ("_x/",)], "key string")
    got = {(r.key, r.issue) for r in Q.key_issues(keys).collect()}
    assert got == {("a//", "empty_segment"), ("/", "empty_segment"), ("a//b", "empty_segment"), ("_x/", "hidden")}


def test_request_problems_first_match(spark):
    # Made-up requests for the test.
    rows = [
        (1, None, "read", None),
        (2, "k", None, None),
        (3, "k", "READ", None),
        (4, "/k", "read", None),
        (5, "a//b", "read", None),
        (6, "a/../b", "read", None),
        (7, "a/b ", "read", None),
        (8, "café", "read", None),
        (9, "a/b", "write", None),
        (10, "a/b", "write", b"x"),
        (11, "café", "read", None),
    ]
    df = spark.createDataFrame(rows, "request_id long, key string, action string, content binary")
    got = {r.request_id: r.problem for r in Q.request_problems(df).collect()}
    assert got == {1: "null_key", 2: "null_action", 3: "unknown_action", 4: "leading_slash", 5: "empty_segment", 6: "dot_segment", 7: "edge_space", 8: "not_nfc", 9: "missing_body", 10: None, 11: None}


def test_visible_objects_agree_with_one_by_one_decisions(spark, sf001):
    who = PA.busiest_identity(I.requests(spark, sf001))
    vis = {r.key for r in PA.visible_objects(spark, sf001, who).collect()}
    from lakegate.operators import access as A

    keys = spark.read.parquet(f"{sf001}/object_inventory.parquet").select("key").distinct()
    asks = keys.select(F.monotonically_increasing_id().alias("request_id"), F.lit(who).alias("identity_id"), F.lit("read").alias("action"), "key")
    d = A.decide(asks, I.identities(spark, sf001), I.policy(spark, sf001))
    assert vis == {r.key for r in d.filter("allowed").collect()}
    assert len(vis) > 0


def test_effective_permissions_agree_with_decisions(spark, sf001):
    from lakegate.operators import access as A

    perms = {(r.identity_id, r.key): set(r.actions) for r in PA.effective_permissions(spark, sf001).collect()}
    pairs = spark.createDataFrame([(i, k) for (i, k) in list(perms)[:400]], "identity_id string, key string")
    asks = pairs.select(F.monotonically_increasing_id().alias("request_id"), "identity_id", "key", F.explode(F.array(F.lit("read"), F.lit("write"), F.lit("delete"))).alias("action"))
    d = A.decide(asks, I.identities(spark, sf001), I.policy(spark, sf001)).filter("allowed")
    allowed = {}
    for r in d.collect():
        allowed.setdefault((r.identity_id, r.key), set()).add(r.action)
    for pair in list(perms)[:400]:
        assert perms[pair] == allowed.get(pair, set())


def test_browse_locations_match_list_folder(spark, sf001):
    got = {(r.identity_id, r.position): (r.prefix, r.files, r.folders, r.bytes) for r in PC.browse_locations(spark, sf001).collect()}
    locs = PA.resolve_locations(spark, sf001).collect()
    assert len(got) == len(locs)
    inv = spark.read.parquet(f"{sf001}/object_inventory.parquet").select("key", "size")
    sample = [l for l in locs if l.position <= 3][:3] + [l for l in locs if l.position > 3][:6]
    for l in sample:
        lf = C.list_folder(inv, l.prefix).collect()
        files = [r for r in lf if r.kind == "file"]
        want = (l.prefix, len(files), sum(1 for r in lf if r.kind == "folder"), sum(r.size for r in files))
        assert got[(l.identity_id, l.position)] == want


def test_daily_batches_end_at_the_batch_result(spark, sf001):
    days = PC.apply_daily_batches(spark, sf001).orderBy("day").collect()
    final = PC.apply_request_batch(spark, sf001)
    last = days[-1]
    assert last.objects == final.count()
    assert last.bytes == final.agg(F.sum("size")).first()[0]
    mid = days[len(days) // 2]
    at = PC.catalog_after_day(spark, sf001, mid.day)
    assert mid.objects == at.count() and mid.bytes == at.agg(F.sum("size")).first()[0]
    assert [d.day for d in days] == [days[0].day + dt.timedelta(days=i) for i in range(len(days))]


def test_records_apply_publishes_rejections(spark, sf0001):
    from lakegate.plans import records as PR

    table = PR.records_apply(spark, sf0001)
    assert table.count() == table.select("id").distinct().count()
    path = table.inputFiles()[0].split("/table/")[0]
    rejected = spark.read.parquet(f"{path}/rejected")
    assert rejected.filter(F.col("reason") == "granted").count() == 0
    assert rejected.count() > 0
