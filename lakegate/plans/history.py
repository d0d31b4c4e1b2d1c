"""Jobs over the history of the store: versions, replays, charges, and repairs after misuse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import history as H
from lakegate.operators import mutations as M
from lakegate.operators import records as R
from lakegate.plans import inputs as I
from lakegate.plans.access import busiest_identity, decisions
from lakegate.plans.catalog import catalog
from lakegate.session import fresh_path
from lakegate.sources.snapshots import save_snapshot


def _published(df: DataFrame, name: str, sort_by: list[str]) -> DataFrame:
    path = save_snapshot(df, fresh_path(df.sparkSession, name), sort_by=sort_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def object_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the version history of every object; ``operators.history.objects_as_of`` reads any moment of it."""
    moves = decisions(spark, tables_dir, "ts").filter(F.col("allowed") & F.col("action").isin("write", "delete"))
    moves = moves.select("key", "request_id", "ts", "action").distinct()
    found = H.object_versions(catalog(spark, tables_dir, "size", "content"), moves, I.requests(spark, tables_dir))
    return _published(found, "versions", ["key", "valid_from"])


def storage_byte_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-hours per zone and owner over the calendar days of the request log."""
    day = F.to_date("ts")
    first, last = I.requests(spark, tables_dir).agg(F.min(day), F.max(day)).first()
    versions = object_versions(spark, tables_dir)
    if first is None:
        versions, first, last = versions.limit(0), dt.date(1970, 1, 1), dt.date(1970, 1, 1)
    return H.byte_hours(versions, I.policy(spark, tables_dir), first, last + dt.timedelta(days=1))


def replay_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the store answered to every distinct request when it was made."""
    d = decisions(spark, tables_dir, "ts", F.octet_length("content").alias("bytes"))
    d = d.select("request_id", "ts", "action", "key", "allowed", "bytes").distinct()
    return H.replay_requests(catalog(spark, tables_dir, "size"), d)


def record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted record call in order, with the record's state after it."""
    calls = R.distinct_calls(I.table(spark, tables_dir, "record_requests"), "ts", "identity_id", "op", "record_id", "content")
    allowed = R.authorize_records(calls, I.identities(spark, tables_dir)).filter("allowed")
    return H.record_history(I.table(spark, tables_dir, "records"), allowed)


def undo_caller_changes(
    spark: SparkSession, tables_dir: str, identity_id: str | None = None, since: dt.datetime | None = None
) -> DataFrame:
    """Publish the catalog without one caller's writes and deletes and list what differs from now.

    The default caller is the busiest one, the default ``since`` the start of the
    log. Changes by others stand, also later ones.
    """
    if identity_id is None:
        identity_id = busiest_identity(I.requests(spark, tables_dir))
    undone = F.col("identity_id").eqNullSafe(F.lit(identity_id)) & F.lit(identity_id is not None)
    if since is not None:
        undone = undone & (F.col("ts") >= F.lit(since).cast("timestamp_ntz"))
    both = _published(M.winners_without(decisions(spark, tables_dir, "ts"), undone), "winners", ["key"])
    stored, requests = catalog(spark, tables_dir, "size", "content"), I.requests(spark, tables_dir)
    repaired = M.apply_winners(stored, M.with_bodies(both.filter("other IS NOT NULL").select("key", "other.*"), requests))
    repaired = _published(repaired, "repaired-catalog", ["key"])
    touched = both.filter(~F.col("winner").eqNullSafe(F.col("other"))).select("key", "winner.*")
    now = M.apply_winners(stored.join(touched, "key", "left_semi"), M.with_bodies(touched, requests))
    change = F.when(F.col("change") == "added", "restore").when(F.col("change") == "removed", "remove").otherwise("revert")
    changes = M.snapshot_diff(now, repaired.join(touched, "key", "left_semi")).withColumn("change", change)
    set_by = repaired.select("key", "request_id").filter("request_id IS NOT NULL")
    return changes.join(set_by, "key", "left").select(
        "key", "change", F.col("size_before").alias("size_now"), F.col("size_after").alias("size_repaired"), "request_id"
    )
