"""Object mutations: allowed writes and deletes applied to a catalog.

Per key the allowed mutation with the greatest ``(ts, request_id)`` wins.
Winners are found with ``max_by`` aggregations, which pre-aggregate on the
map side, so a key written by a third of all requests still costs one row
per task before the shuffle. Applying winners is one join on ``key``
between two key-partitioned sides, which Spark plans without a further
exchange. Nothing here modifies its inputs; callers publish the result as
a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _order() -> F.Column:
    """Mutation order: event time, then request id."""
    return F.struct("ts", "request_id")


def _winner(decided: DataFrame) -> F.Column:
    """What is kept of a winning request; the body only if ``decided`` carries it."""
    return F.struct("action", "request_id", "ts", *[c for c in decided.columns if c == "content"])


def with_bodies(winners: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``content`` from the request log to winners that were found without it.

    Bodies then take no part in decisions or in the search for winners. The
    join is on key and request id, so the writes of a busy key are spread over
    all partitions. Repeated deliveries of a winner give one row; deletes get
    a NULL body.
    """
    on = ["key", "request_id"]
    bodies = requests.filter(F.col("action") == "write").select(*on, "content")
    return winners.join(bodies, on, "left").dropDuplicates(on).select(*winners.columns, "content")


def mutation_winners(decided: DataFrame, actions: tuple[str, ...] = ("write", "delete")) -> DataFrame:
    """Per key, the winning allowed mutation among ``actions``.

    ``decided`` holds decided requests with ``request_id, ts, action, key,
    allowed`` and optionally ``content``. Output: ``key, action, request_id,
    ts``, and ``content`` if it was given.
    """
    muts = decided.filter(F.col("allowed") & F.col("action").isin(*actions) & F.col("key").isNotNull())
    return muts.groupBy("key").agg(F.max_by(_winner(decided), _order()).alias("w")).select("key", "w.*")


def winners_without(decided: DataFrame, undone: F.Column) -> DataFrame:
    """Per key, the winning mutation (``winner``) and the one that wins without the ``undone`` requests (``other``).

    Both come from one aggregation. ``other`` is NULL when only undone requests changed the key.
    """
    muts = decided.filter(F.col("allowed") & F.col("action").isin("write", "delete") & F.col("key").isNotNull())
    w = _winner(decided)
    return muts.groupBy("key").agg(F.max_by(w, _order()).alias("winner"), F.max_by(w, F.when(~undone, _order())).alias("other"))


def apply_winners(catalog: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply per-key winners to a catalog of ``key, size, content``.

    A winning write creates or replaces the object (size = byte length of
    the body, 0 when it is NULL); a winning delete removes the key. Keys
    without a winner keep their values, and their ``request_id`` if the catalog
    has that column; else it is NULL.
    """
    kept = F.col("request_id") if "request_id" in catalog.columns else F.lit(None).cast("bigint")
    c = catalog.select("key", "size", "content", kept.alias("_kept"))
    w = winners.select(
        "key",
        F.col("action").alias("_action"),
        F.col("request_id").alias("_rid"),
        F.col("content").alias("_body"),
    )
    j = c.join(w, "key", "full_outer")
    wrote = F.col("_action") == "write"
    return j.filter(F.coalesce(F.col("_action"), F.lit("")) != "delete").select(
        "key",
        F.when(wrote, F.coalesce(F.octet_length("_body"), F.lit(0)).cast("bigint")).otherwise(F.col("size")).alias("size"),
        F.when(wrote, F.col("_body")).otherwise(F.col("content")).alias("content"),
        F.when(wrote, F.col("_rid")).otherwise(F.col("_kept")).alias("request_id"),
    )


def put_objects(catalog: DataFrame, decided: DataFrame) -> DataFrame:
    """Upsert the allowed writes; deletes are ignored."""
    return apply_winners(catalog, mutation_winners(decided, ("write",)))


def delete_objects(catalog: DataFrame, decided: DataFrame) -> DataFrame:
    """Remove every key with an allowed delete; a delete never removes keys below it."""
    gone = (
        decided.filter(F.col("allowed") & (F.col("action") == "delete") & F.col("key").isNotNull())
        .select("key")
        .distinct()
    )
    return catalog.join(gone, "key", "left_anti")


def apply_requests(catalog: DataFrame, decided: DataFrame) -> DataFrame:
    """Apply allowed writes and deletes together: the next catalog state."""
    return apply_winners(catalog, mutation_winners(decided))


def write_winners(decided: DataFrame) -> DataFrame:
    """Per written key: allowed writes, distinct writers, the winner and whether writes conflicted."""
    writes = decided.filter(F.col("allowed") & (F.col("action") == "write") & F.col("key").isNotNull())
    agg = writes.groupBy("key").agg(
        F.count(F.lit(1)).alias("writes"),
        F.countDistinct("identity_id").alias("writers"),
        F.max_by(F.struct("request_id", "ts"), _order()).alias("w"),
    )
    return agg.select(
        "key",
        "writes",
        "writers",
        F.col("w.request_id").alias("winner"),
        F.col("w.ts").alias("winner_ts"),
        (F.col("writes") > 1).alias("conflict"),
    )


def read_objects(catalog: DataFrame, decided_reads: DataFrame) -> DataFrame:
    """Answer read requests with ``ok``, ``denied`` or ``not_found`` and the body.

    Denied reads go past the join, so they reveal nothing about whether the key
    exists. The others are joined on the key alone, by which the catalog is
    already distributed when it was de-duplicated: its bodies move once.
    Adaptive execution splits the partition of a very hot object.
    """
    more = [c for c in decided_reads.columns if c in ("identity_id", "ts")]
    stored = catalog.select("key", "size", "content", F.lit(True).alias("_found"))
    served = decided_reads.filter("allowed").select("request_id", "key", *more).join(stored, "key", "left")
    status = F.when(F.col("_found"), F.lit("ok")).otherwise(F.lit("not_found"))
    served = served.select("request_id", "key", status.alias("status"), "size", "content", *more)
    nothing = [F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in ("size", "content")]
    denied = decided_reads.filter(~F.col("allowed")).select("request_id", "key", F.lit("denied").alias("status"), *nothing, *more)
    return served.unionByName(denied)


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys added, removed or changed (content or size, NULL-safe) between two catalogs."""
    b = before.select("key", F.col("size").alias("size_before"), F.col("content").alias("_cb"), F.lit(True).alias("_in_b"))
    a = after.select("key", F.col("size").alias("size_after"), F.col("content").alias("_ca"), F.lit(True).alias("_in_a"))
    j = b.join(a, "key", "full_outer")
    change = (
        F.when(F.col("_in_b").isNull(), F.lit("added"))
        .when(F.col("_in_a").isNull(), F.lit("removed"))
        .when(~F.col("_cb").eqNullSafe(F.col("_ca")) | ~F.col("size_before").eqNullSafe(F.col("size_after")), F.lit("changed"))
    )
    return j.select("key", change.alias("change"), "size_before", "size_after").filter(F.col("change").isNotNull())


def winner_changes(catalog: DataFrame, winners: DataFrame) -> DataFrame:
    """What ``snapshot_diff`` finds between ``catalog`` and the same with ``winners`` applied.

    Only keys with a winner can change, so no other object is compared and the
    next catalog need not be built.
    """
    before = catalog.join(winners.select("key"), "key", "left_semi")
    return snapshot_diff(before, apply_winners(before, winners))


def daily_winners(decided: DataFrame) -> DataFrame:
    """Per (day, key), the winning allowed write or delete of that calendar day."""
    muts = decided.filter(F.col("allowed") & F.col("action").isin("write", "delete") & F.col("key").isNotNull())
    days = muts.groupBy(F.to_date("ts").alias("day"), "key")
    return days.agg(F.max_by(_winner(decided), _order()).alias("w")).select("day", "key", "w.*")


def catalog_at(catalog: DataFrame, day_winners: DataFrame, day) -> DataFrame:
    """The catalog at the end of ``day``: the base with each key's latest winner up to that day.

    Days are applied in order and later days hold later timestamps, so the
    result equals applying each day's batch to the previous day's catalog.
    """
    upto = day_winners.filter(F.col("day") <= F.lit(day))
    latest = upto.groupBy("key").agg(F.max_by(F.struct("action", "request_id", "ts", "content"), F.col("day")).alias("w"))
    return apply_winners(catalog, latest.select("key", "w.action", "w.request_id", "w.ts", "w.content"))


def daily_states(catalog: DataFrame, day_winners: DataFrame) -> DataFrame:
    """Objects and bytes of the catalog after each day, without materializing every day.

    For each key, the change a day's winner makes relative to the key's state
    on the previous day is a (count, bytes) delta; summing deltas per day and
    taking running totals gives every day's end state. The per-key window
    holds one row per day that touched the key, so it stays small even for a
    key written on every day.
    """
    from pyspark.sql import Window

    base = catalog.select("key", F.lit(1).alias("_n0"), F.col("size").alias("_b0"))
    days = day_winners.select(
        "day",
        "key",
        F.when(F.col("action") == "write", F.lit(1)).otherwise(F.lit(0)).alias("_n"),
        F.when(F.col("action") == "write", F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("_b"),
    )
    w = Window.partitionBy("key").orderBy("day")
    touched = days.join(base, "key", "left").select(
        "day",
        "key",
        "_n",
        "_b",
        F.coalesce(F.lag("_n").over(w), F.col("_n0"), F.lit(0)).alias("_pn"),
        F.coalesce(F.lag("_b").over(w), F.col("_b0"), F.lit(0).cast("bigint")).alias("_pb"),
    )
    deltas = touched.groupBy("day").agg(
        F.sum(F.col("_n") - F.col("_pn")).alias("_dn"), F.sum(F.col("_b") - F.col("_pb")).alias("_db")
    )
    return deltas
