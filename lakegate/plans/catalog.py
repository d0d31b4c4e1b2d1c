"""Catalog jobs: ingest, snapshots, listings, usage and mutations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.operators import access as A
from lakegate.operators import catalog as C
from lakegate.operators import mutations as M
from lakegate.operators.access_counts import access_totals
from lakegate.operators.audits import verify_bodies
from lakegate.plans import inputs as I
from lakegate.plans.access import decided, decisions
from lakegate.schemas import CATALOG
from lakegate.session import fresh_path
from lakegate.sources.snapshots import load_snapshot, save_snapshot

DEFAULT_PREFIX = "media-readonly/"


def catalog(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Distinct inventory keys with the given columns."""
    return C.distinct_objects(I.inventory(spark, tables_dir), *columns)


def classified(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return A.classify_keys(catalog(spark, tables_dir, *columns), I.policy(spark, tables_dir))


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classified catalog: one row per distinct key, values carried unchanged."""
    inv = I.inventory(spark, tables_dir)
    c = C.distinct_objects(inv, *[f.name for f in inv.schema.fields])
    return A.classify_keys(c, I.policy(spark, tables_dir)).select(*[f.name for f in CATALOG.fields])


def save_catalog(df: DataFrame, path: str) -> str:
    """Publish a classified catalog snapshot partitioned by zone (NULL zone is the catch-all)."""
    return save_snapshot(df, path, partition_by=["zone"], sort_by=["zone", "key"])


def load_catalog(spark: SparkSession, path: str) -> DataFrame:
    return load_snapshot(spark, path, CATALOG)


def ingest_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw listing, classify it and publish it as a new zone-partitioned snapshot."""
    path = save_catalog(build_catalog(spark, tables_dir), fresh_path(spark, "catalog"))
    return load_catalog(spark, path)


def load_catalog_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the catalog to a fresh folder and read it back with the saved schema."""
    return ingest_inventory(spark, tables_dir)


def list_objects(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every distinct stored key under ``prefix``, at any depth."""
    return C.list_objects(catalog(spark, tables_dir, "size"), prefix).select("key", "size")


def list_folder(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Immediate children of a folder."""
    return C.list_folder(I.inventory(spark, tables_dir).select("key", "size"), prefix)


def list_folder_paged(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX, page_size: int = 100, after: tuple[str, str] | None = None) -> DataFrame:
    """One page of a folder listing plus the token that continues it.

    ``next_after_name`` / ``next_after_kind`` of the last row are the token
    for the following page; pass them back as ``after``.
    """
    page = C.list_folder_page(I.inventory(spark, tables_dir).select("key", "size"), prefix, page_size, after)
    return page.select("name", "kind", "size", F.col("name").alias("next_after_name"), F.col("kind").alias("next_after_kind"))


def folder_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.folder_sizes(catalog(spark, tables_dir, "size")).select("folder", "depth", "objects", "bytes")


def zone_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.zone_usage(classified(spark, tables_dir, "size"))


def owner_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.owner_usage(classified(spark, tables_dir, "size"), I.identities(spark, tables_dir))


def orphan_owner_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner folders whose owner segment names no known identity."""
    u = C.owner_usage(classified(spark, tables_dir, "size"), I.identities(spark, tables_dir))
    return u.filter(~F.col("known")).select("zone", "owner_id", "objects", "bytes")


def unmanaged_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.unmanaged_objects(classified(spark, tables_dir, "size"))


def object_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.object_size_histogram(classified(spark, tables_dir, "size"))


def largest_objects_per_zone(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k largest objects of each zone (ties by key)."""
    c = classified(spark, tables_dir, "size").select("zone", "key", "size")
    top = C.top_k_per_group(c, "zone", [F.desc("size"), F.asc("key")], k)
    return top.select("zone", "rank", "key", "size")


def browse_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child files, folders and bytes of every default location of every signed-in identity.

    Shared locations are summarized once and broadcast (their number is the
    number of templates); per-identity locations are joined on the prefix,
    which is unique per identity, so no hot prefix meets a shuffle.
    """
    locs = A.resolve_locations(I.identities(spark, tables_dir), I.table(spark, tables_dir, "browse_prefixes"))
    objs = catalog(spark, tables_dir, "size")
    # Ids in prefixes hold no '/', so a location is as deep as its template.
    templates = I.table(spark, tables_dir, "browse_prefixes").select("template").filter("template IS NOT NULL")
    depths = sorted({r.template.count("/") for r in templates.collect()}) or [1]
    # Each key's folders at the depths a location can have, as (prefix, child).
    segs = F.split("key", "/")
    rows = []
    for d in depths:
        pre = F.concat(F.array_join(F.slice(segs, 1, d), "/"), F.lit("/"))
        rest = F.col("key").substr(F.length(pre) + 1, F.lit(1 << 30))
        rows.append(
            objs.filter(F.size(segs) > d).select(pre.alias("prefix"), rest.alias("_rest"), "size").filter(F.length("_rest") > 0)
        )
    children = rows[0]
    for r in rows[1:]:
        children = children.unionByName(r)
    is_file = F.instr("_rest", "/") == 0
    summary = children.groupBy("prefix").agg(
        F.count_if(is_file).alias("files"),
        F.countDistinct(F.when(~is_file, F.substring_index("_rest", "/", 1))).alias("folders"),
        F.coalesce(F.sum(F.when(is_file, F.col("size"))), F.lit(0)).cast("bigint").alias("bytes"),
    )
    shared_prefixes = locs.filter(~F.col("per_identity")).select("prefix").distinct()
    shared = summary.join(F.broadcast(shared_prefixes), "prefix", "left_semi")
    shared_part = locs.filter(~F.col("per_identity")).join(F.broadcast(shared), "prefix", "left")
    own_part = locs.filter(F.col("per_identity")).join(summary, "prefix", "left")
    out = shared_part.unionByName(own_part)
    return out.select(
        "identity_id",
        "position",
        "prefix",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("folders", F.lit(0)).cast("bigint").alias("folders"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )


# ---- mutations -------------------------------------------------------------


def _decided_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decided requests for winner-only mutations.

    Repeated deliveries are identical, so they win or lose together and the
    per-key winner is the same with or without them; skipping the
    de-duplication saves a full shuffle of the log. Bodies stay behind.
    """
    return decisions(spark, tables_dir, "ts")


def _winners(spark: SparkSession, tables_dir: str, *actions: str) -> DataFrame:
    """The winning write or delete of each key, with bodies fetched for winners only."""
    found = M.mutation_winners(_decided_mutations(spark, tables_dir), actions or ("write", "delete"))
    return M.with_bodies(found, I.requests(spark, tables_dir))


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = save_snapshot(df, fresh_path(spark, name), sort_by=["key"])
    return spark.read.parquet(path)


def put_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the allowed writes into the catalog and publish the new snapshot."""
    out = M.apply_winners(catalog(spark, tables_dir, "size", "content"), _winners(spark, tables_dir, "write"))
    return _publish(spark, out, "put")


def delete_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove keys with an allowed delete and publish the new snapshot."""
    out = M.delete_objects(catalog(spark, tables_dir, "size", "content"), _decided_mutations(spark, tables_dir))
    return _publish(spark, out.select("key", "size", "content"), "delete")


def apply_request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply allowed writes and deletes together and publish the next snapshot."""
    out = M.apply_winners(catalog(spark, tables_dir, "size", "content"), _winners(spark, tables_dir))
    return _publish(spark, out, "applied")


def write_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = decisions(spark, tables_dir, "ts").filter(F.col("allowed") & (F.col("action") == "write"))
    d = d.select("request_id", "ts", "identity_id", "action", "key", "allowed").distinct()
    return M.write_winners(d)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys added, removed or changed by applying the request log."""
    winners = _winners(spark, tables_dir)
    path = save_snapshot(winners, fresh_path(spark, "winners"), sort_by=["key"])
    return M.winner_changes(catalog(spark, tables_dir, "size", "content"), spark.read.schema(winners.schema).parquet(path))


def read_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every read request with ok, denied or not_found and the body."""
    reads = decided(spark, tables_dir, "ts").filter(F.col("action") == "read")
    out = M.read_objects(catalog(spark, tables_dir, "size", "content"), reads)
    return out.select("request_id", "key", "status", "size", "content")


def not_found_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys callers were allowed to read but that are not stored."""
    reads = decided(spark, tables_dir, "ts").filter(F.col("action") == "read")
    out = M.read_objects(catalog(spark, tables_dir).select("key", F.lit(None).cast("bigint").alias("size"), F.lit(None).cast("binary").alias("content")), reads)
    nf = out.filter(F.col("status") == "not_found")
    return nf.groupBy("key").agg(
        F.count(F.lit(1)).alias("reads"),
        F.countDistinct("identity_id").alias("readers"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def cold_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored objects (not folder markers) with no allowed read during the period."""
    read_keys = decisions(spark, tables_dir).filter((F.col("action") == "read") & F.col("allowed")).select("key").distinct()
    objs = catalog(spark, tables_dir, "size", "last_modified").filter(~F.col("key").endswith("/"))
    return objs.join(read_keys, "key", "left_anti").select("key", "size", "last_modified")


def _day_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning write or delete per key and day, kept as one folder per day."""
    changes = M.with_bodies(M.daily_winners(_decided_mutations(spark, tables_dir)), I.requests(spark, tables_dir))
    path = save_snapshot(changes, fresh_path(spark, "daily-batches"), partition_by=["day"], sort_by=["day", "key"])
    return spark.read.schema(changes.schema).parquet(path)


def apply_daily_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the log one day at a time and report objects and bytes after each day.

    Each day's batch of winners is kept as its own snapshot (a folder per
    day); the catalog at the end of any day is ``catalog_at`` over the base
    and those snapshots. The daily totals come from per-key deltas, so no
    day's full catalog has to be rewritten to report it.
    """
    base = catalog(spark, tables_dir, "size", "content")
    deltas = M.daily_states(base, _day_changes(spark, tables_dir))
    totals = base.agg(F.count(F.lit(1)).alias("n0"), F.coalesce(F.sum("size"), F.lit(0)).alias("b0")).collect()[0]
    span = I.requests(spark, tables_dir).agg(F.min(F.to_date("ts")).alias("lo"), F.max(F.to_date("ts")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = days.join(deltas, "day", "left")
    return j.select(
        "day",
        (F.lit(totals.n0) + F.sum(F.coalesce("_dn", F.lit(0))).over(w)).cast("bigint").alias("objects"),
        (F.lit(totals.b0) + F.sum(F.coalesce("_db", F.lit(0))).over(w)).cast("bigint").alias("bytes"),
    )


def catalog_after_day(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2026, 3, 15)) -> DataFrame:
    """The catalog at the end of ``day``, from the base snapshot and the kept change sets up to that day."""
    return M.catalog_at(catalog(spark, tables_dir, "size", "content"), _day_changes(spark, tables_dir), day)


def duplicate_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies stored under several keys after the log is applied, and the bytes that keeping one would free.

    Bodies are compared by length and SHA-256; NULL and empty ones are left out.
    """
    now = M.apply_winners(catalog(spark, tables_dir, "size", "content"), _winners(spark, tables_dir))
    bodies = now.select("key", F.octet_length("content").cast("bigint").alias("size"), F.sha2("content", 256).alias("_sha"))
    same = bodies.filter("size > 0").groupBy("_sha", "size").agg(F.min("key").alias("first_key"), F.count(F.lit(1)).alias("copies"))
    return same.filter("copies > 1").select("first_key", "copies", "size", (F.col("size") * (F.col("copies") - 1)).alias("reclaimable_bytes"))


def verify_object_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stale and corrupt bodies by the digests that uploaders noted."""
    return verify_bodies(I.inventory(spark, tables_dir), I.table(spark, tables_dir, "body_digests"))


def identity_access_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every signed-in identity and action, the objects and bytes it may act on."""
    objects = catalog(spark, tables_dir, "size").select("key", F.lit(1).alias("objects"), F.col("size").alias("bytes"))
    return access_totals(objects, A.signed_in_identities(I.identities(spark, tables_dir)), I.policy(spark, tables_dir))


def object_access_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored object and action, how many signed-in identities may act on it."""
    from lakegate.operators.policy import ACTIONS

    ids = A.signed_in_identities(I.identities(spark, tables_dir))
    n_signed = ids.count()
    c = A.attach_policy(catalog(spark, tables_dir), I.policy(spark, tables_dir))
    c = A.flag_signed_in(c, I.identities(spark, tables_dir), id_col="owner_id", out="_owner_signed_in")
    acts = c.select("*", F.explode(F.array(*[F.lit(a) for a in ACTIONS])).alias("action"))
    by_auth = F.coalesce(F.array_contains("_auth_actions", F.col("action")), F.lit(False))
    by_owner = F.coalesce(F.col("_owner_scoped") & F.array_contains("_owner_actions", F.col("action")), F.lit(False))
    n = F.when(by_auth, F.lit(n_signed)).when(by_owner & F.col("_owner_signed_in"), F.lit(1)).otherwise(F.lit(0))
    return acts.select("key", "action", n.cast("bigint").alias("identities"))


def stale_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored objects whose listed size differs from the byte length of the captured body.

    A stale listing makes usage reports and bulk reads disagree; objects
    whose body was not captured are not judged.
    """
    c = classified(spark, tables_dir, "size", "content").filter(F.col("content").isNotNull())
    body = F.octet_length("content").cast("bigint")
    return c.filter(F.col("size") != body).select(
        "key", "zone", F.col("size").alias("listed_size"), body.alias("body_bytes"), (body - F.col("size")).alias("difference")
    )
