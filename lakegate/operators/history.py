"""The store and the record table over time: versions, replayed requests, record histories.

Every request or call is placed between those before and after it on the same
key. Keys are split by hour (see ``operators.sequences``), so one that takes a
third of the log is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegate.operators.access import classify_keys
from lakegate.operators.mutations import with_bodies
from lakegate.operators.sequences import DEFAULT_BUCKET, _bucket, next_event, state_before


def object_versions(catalog: DataFrame, mutations: DataFrame, requests: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """One row per version of each object, with the time it was valid.

    ``catalog`` (``key, size, content``) holds the first versions; they have no
    ``request_id`` and no ``valid_from``. ``mutations`` are the distinct allowed
    writes and deletes (``key, request_id, ts, action``). Each write starts a
    version, and the key's next write or delete ends it. Bodies are fetched from
    ``requests`` once the versions are known.
    """
    moves = next_event(mutations.select("key", "request_id", "ts", "action"), "key", ["ts", "request_id"], ["action"], bucket)
    ended = [F.col("next.ts").alias("valid_to"), F.col("next.action").alias("ended_by")]
    written = moves.filter("action = 'write'").select("key", "request_id", F.col("ts").alias("valid_from"), *ended)
    written = with_bodies(written, requests)
    size = F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint")
    written = written.select("key", "request_id", "valid_from", "valid_to", "ended_by", size.alias("size"), "content")
    first = mutations.groupBy("key").agg(F.min(F.struct("ts", "request_id", "action")).alias("next"))
    stored = catalog.select("key", "size", "content").join(first, "key", "left").select(
        "key", F.lit(None).cast("bigint").alias("request_id"), F.lit(None).cast("timestamp_ntz").alias("valid_from"), *ended, "size", "content"
    )
    return stored.unionByName(written)


def objects_as_of(versions: DataFrame, moment) -> DataFrame:
    """The store after all requests up to ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return versions.filter(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("key", "size", "content", "request_id")


def byte_hours(versions: DataFrame, policy: DataFrame, start, end) -> DataFrame:
    """What each zone and owner kept between two moments, as bytes times hours, and the bytes at the end.

    Versions without ``valid_from`` are held from ``start`` on, current ones to ``end``.
    """
    since, until = (F.coalesce(c, F.lit(edge).cast("timestamp_ntz")) for c, edge in (("valid_from", start), ("valid_to", end)))
    held = versions.select("key", "size", since.alias("since"), until.alias("until"), F.col("valid_to").isNull().alias("current"))
    hours = F.expr("timestampdiff(MICROSECOND, since, until)") / F.lit(3.6e9)
    kept = classify_keys(held.withColumn("hours", hours), policy)
    return kept.groupBy("zone", "owner_id").agg(
        F.sum(F.col("size") * F.col("hours")).alias("byte_hours"),
        F.coalesce(F.sum(F.when(F.col("current"), F.col("size"))), F.lit(0)).cast("bigint").alias("end_bytes"),
    )


def replay_requests(catalog: DataFrame, decided: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """What the store answered to each request at its moment.

    ``decided`` holds distinct requests with ``request_id, ts, action, key,
    allowed`` and ``bytes``, the length of the body. ``outcome`` is denied, found
    or not_found for reads, created or replaced for writes, removed or missing for
    deletes. ``size`` is that of the object read, removed or written, and
    ``source_request_id`` the write that had set the object found there.
    """
    bytes_ = F.coalesce("bytes", F.lit(0)).cast("bigint")
    nothing = F.lit(None).cast("bigint")
    state = lambda present, size, source: F.struct(present.alias("present"), size.alias("size"), source.alias("source"))
    sets = F.when(F.col("action") == "write", state(F.lit(True), bytes_, F.col("request_id"))).when(
        F.col("action") == "delete", state(F.lit(False), nothing, nothing)
    )
    served = decided.filter("allowed").select("request_id", "ts", "action", "key", bytes_.alias("bytes"), sets.alias("sets"))
    stored = catalog.select("key", state(F.lit(True), F.col("size"), nothing).alias("sets"))
    seen = state_before(served, "key", ["ts", "request_id"], "sets", stored, bucket)
    there = F.coalesce("before.present", F.lit(False))
    either = lambda yes, no: F.when(there, F.lit(yes)).otherwise(F.lit(no))
    wrote = F.col("action") == "write"
    outcome = F.when(wrote, either("replaced", "created")).when(F.col("action") == "delete", either("removed", "missing")).otherwise(either("found", "not_found"))
    answers = seen.select(
        "request_id", outcome.alias("outcome"), F.when(wrote, F.col("bytes")).otherwise(F.col("before.size")).alias("size"), F.col("before.source").alias("source_request_id")
    )
    denied = decided.filter(~F.col("allowed")).select("request_id", F.lit("denied").alias("outcome"), nothing.alias("size"), nothing.alias("source_request_id"))
    return answers.unionByName(denied)


def _after(rows: DataFrame, keys: list[str], order: list[str], start: Column) -> DataFrame:
    """Add ``after``: the record as each row leaves it, a struct of its content, or NULL when absent.

    A row is a call or several calls taken together. ``clears`` says whether it
    begins by deleting the record, ``makes`` is what it leaves where there was no
    record, ``changes`` what it makes of an existing one (NULL: nothing).
    """
    upto = Window.partitionBy(*keys).orderBy(*order)
    rows = rows.withColumn("_start", start).withColumn("_life", F.sum(F.col("clears").cast("int")).over(upto))
    life = Window.partitionBy(*keys, "_life").orderBy(*order)
    rows = rows.withColumn("_start", F.when(F.col("_life") == 0, F.col("_start")))
    made = F.max(F.col("makes").isNotNull()).over(life.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_there", F.col("_start").isNotNull() | F.coalesce(made, F.lit(False)))
    rows = rows.withColumn("_set", F.when(F.col("clears") | ~F.col("_there"), F.col("makes")).otherwise(F.col("changes")))
    rows = rows.withColumn("after", F.coalesce(F.last("_set", ignorenulls=True).over(life), F.col("_start")))
    return rows.drop("_start", "_life", "_there", "_set")


def record_history(records: DataFrame, calls: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Every accepted call on a record in order, with the record's state after it.

    ``calls`` are distinct allowed calls. The calls of one id and hour together
    act like a single call, so the state is first carried from hour to hour and
    then worked out within each. Ids are exact strings; an id may never exist.
    """
    content = F.struct("content")
    acts = calls.filter(F.col("op").isin("create", "get", "update", "delete") & F.col("record_id").isNotNull()).select(
        "op_id", "record_id", "ts", "op",
        _bucket("ts", bucket).alias("_b"),
        (F.col("op") == "delete").alias("clears"),
        F.when(F.col("op") == "create", content).alias("makes"),
        F.when(F.col("op") == "update", content).alias("changes"),
    )
    order, hour = ["ts", "op_id"], ["record_id", "_b"]
    place = F.struct(*order)
    absent = F.lit(None).cast(acts.schema["makes"].dataType)
    hours = _after(acts, hour, order, absent).groupBy(*hour).agg(
        F.max("clears").alias("clears"),
        F.max_by("after", place).alias("makes"),
        F.max_by("changes", F.when(F.col("changes").isNotNull(), place)).alias("changes"),
        F.count("*").alias("_calls"),
    )
    stored = records.select(F.col("id").alias("record_id"), content.alias("_stored"))
    hours = _after(hours.join(stored, "record_id", "left"), ["record_id"], ["_b"], F.col("_stored"))
    by_hour = Window.partitionBy("record_id").orderBy("_b")
    begun = hours.select(
        *hour,
        F.when(F.row_number().over(by_hour) == 1, F.col("_stored")).otherwise(F.lag("after").over(by_hour)).alias("_begun"),
        (F.sum("_calls").over(by_hour) - F.col("_calls")).alias("_passed"),
    )
    rows = _after(acts.join(begun, hour), hour, order, F.col("_begun"))
    position = F.col("_passed") + F.row_number().over(Window.partitionBy(*hour).orderBy(*order))
    return rows.select(
        "op_id", "record_id", position.alias("position"), "ts", "op", F.col("after").isNotNull().alias("exists_after"), F.col("after.content").alias("content_after")
    )
