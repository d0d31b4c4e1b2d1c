"""Physical plans: pushed filters, pruned columns, broadcast policy joins, no Python in decisions."""

from lakegate.operators import mutations as M
from lakegate.plans import access as PA
from lakegate.plans import catalog as PC


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decisions_use_hash_joins_and_no_python(spark, sf001):
    p = plan(PA.access_summary(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_decisions_never_read_bodies(spark, sf001):
    p = plan(PA.access_summary(spark, sf001))
    for line in p.splitlines():
        if "access_requests" in line:
            assert "content" not in line


def test_listing_pushes_prefix_and_prunes_bodies(spark, sf001):
    df = PC.list_objects(spark, sf001, "media-readonly/")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(key,media-readonly/)" in text
    for line in text.splitlines():
        if "object_inventory" in line:
            assert "content" not in line


def scans(df, table):
    return [line for line in plan(df).splitlines() if table in line]


def test_winners_are_found_without_bodies(spark, sf001):
    for winners in (M.mutation_winners, M.daily_winners):
        df = winners(PC._decided_mutations(spark, sf001))
        assert "content" not in df.columns and "content" not in plan(df)


def test_volume_reports_carry_only_lengths(spark, sf001):
    for report in (PA.daily_request_volume, PA.write_volume_by_identity):
        moved = [line for line in plan(report(spark, sf001)).splitlines() if "Exchange" in line or "Join" in line]
        assert moved and not any("content" in line for line in moved)


def test_visible_objects_reads_only_folders_that_are_open(spark, sf001):
    found = scans(PA.visible_objects(spark, sf001, identity_id="someone"), "object_inventory")
    assert any("StringStartsWith" in line for line in found)


def test_next_page_starts_at_its_token(spark, sf001):
    df = PC.list_folder_paged(spark, sf001, "media-readonly/", 10, ("m", "file"))
    assert any("GreaterThanOrEqual(key,media-readonly/m)" in line for line in scans(df, "object_inventory"))


def test_visible_objects_has_no_cross_join(spark, sf001):
    v = PA.visible_objects(spark, sf001, identity_id="nobody")
    text = plan(v)
    assert "CartesianProduct" not in text
    assert v.count() == 0


def test_stored_bodies_are_moved_once_for_reads(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(PC.read_objects(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # One exchange for the reads, one for the catalog, which it needs to drop repeated rows anyway.
    assert text.count("Exchange hashpartitioning(key#") == 2
