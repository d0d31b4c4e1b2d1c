"""What the request log shows only indirectly: overwritten work and moved objects.

Both follow each key's versions with ``operators.sequences.state_before``, which
spreads a busy key over many tasks. Bodies are compared by their SHA-256 and stay
where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.operators.sequences import DEFAULT_BUCKET, state_before
from lakegate.session import fresh_path
from lakegate.sources.snapshots import load_snapshot, save_snapshot

ORDER = ["ts", "request_id"]
MICROS = {"hour": 3_600_000_000, "day": 86_400_000_000}


def _with_found(catalog: DataFrame, served: DataFrame, bucket: str) -> DataFrame:
    """Add ``found``, the version that each served request met, or NULL where the key had none."""
    version = lambda body, *by: F.struct(F.lit(True).alias("there"), body.alias("body"), *by)
    nobody = [F.lit(None).cast(served.schema[c].dataType).alias(c) for c in ("identity_id", *ORDER)]
    wrote = version(F.col("body"), "identity_id", *ORDER)
    gone = F.struct(F.lit(False).alias("there"), F.lit(None).cast("string").alias("body"), *nobody)
    sets = F.when(F.col("action") == "write", wrote).when(F.col("action") == "delete", gone)
    stored = catalog.select("key", version(F.sha2("content", 256), *nobody).alias("sets"))
    seen = state_before(served.withColumn("sets", sets), "key", ORDER, "sets", stored, bucket)
    return seen.withColumn("found", F.when(F.col("before.there"), F.col("before"))).drop("sets", "before")


def lost_updates(catalog: DataFrame, served: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Written versions that another caller replaced without having seen them.

    ``served`` are distinct allowed requests (``request_id, ts, identity_id, action,
    key`` and ``body``, the digest of a write's content), ``catalog`` the objects
    before them. A caller has seen a version that they wrote or that a read of
    theirs found. Replacing equal content loses nothing. ``had_older`` tells
    whether the replacing caller had seen an earlier version of that key.
    """
    seen = _kept(_with_found(catalog, served, bucket), "served-requests")
    found, caller = F.col("found"), F.col("identity_id")
    blind = seen.filter(
        (F.col("action") == "write")
        & found["request_id"].isNotNull()
        & ~found["identity_id"].eqNullSafe(caller)
        & ~found["body"].eqNullSafe(F.col("body"))
    ).select(
        found["request_id"].alias("request_id"),
        "key",
        found["identity_id"].alias("identity_id"),
        F.col("request_id").alias("overwritten_by"),
        caller.alias("_caller"),
        F.struct(*ORDER).alias("_at"),
    )
    reads = seen.filter((F.col("action") == "read") & found.isNotNull())
    knew = reads.select(caller.alias("_reader"), found["request_id"].alias("_version")).filter("_version IS NOT NULL").distinct()
    blind = blind.join(knew, F.col("_caller").eqNullSafe(F.col("_reader")) & (F.col("request_id") == F.col("_version")), "left_anti")
    # Whatever else they saw before was older: the version they replaced was the newest.
    sights = reads.select("identity_id", "key", *ORDER).unionByName(seen.filter("action = 'write'").select("identity_id", "key", *ORDER))
    first = sights.groupBy(caller.alias("_reader"), F.col("key").alias("_key")).agg(F.min(F.struct(*ORDER)).alias("_first"))
    out = blind.join(first, F.col("_caller").eqNullSafe(F.col("_reader")) & (F.col("key") == F.col("_key")), "left")
    older = F.coalesce(F.col("_first") < F.col("_at"), F.lit(False))
    return out.select("request_id", "key", "identity_id", "overwritten_by", older.alias("had_older"))


MATCHED = T.StructType(
    [
        T.StructField("body", T.StringType()),
        T.StructField("at", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("removes", T.BooleanType()),
        T.StructField("since_at", T.LongType()),
        T.StructField("since_id", T.LongType()),
        T.StructField("taken", T.LongType()),
    ]
)


def _latest_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each delete the latest copy of its body that is still free, within one span of time.

    Rows come sorted by body, span and moment. A delete that finds no free copy
    may find one in an earlier span, so it is passed on, as are free copies.
    """
    types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()]
    group, free = None, []

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=MATCHED.names)

    def left() -> list[tuple]:
        return [(group[0], at, request, False, None, None, None) for at, request in free]

    for batch in batches:
        out = []
        columns = (batch.column(c).to_pylist() for c in ("span", "begins", *MATCHED.names[:-1]))
        for span, begins, body, at, request, removes, since_at, since_id in zip(*columns):
            if (body, span) != group:
                out += left()
                group, free = (body, span), []
            delete = (body, at, request, removes, since_at, since_id)
            if not removes:
                free.append((at, request))
            elif not free:
                if since_at is None or since_at < begins:
                    out.append((*delete, None))
            elif since_at is None or free[-1] > (since_at, since_id):
                out.append((*delete, free.pop()[1]))
        yield table(out)
    yield table(left())


def _useful(rows: DataFrame) -> DataFrame:
    """Without the copies that no delete left over can take, and deletes of bodies without a free copy."""
    asks = rows.filter("removes").groupBy("body").agg(F.max("at").alias("_to"), F.min(F.coalesce("since_at", F.lit(-(1 << 63)))).alias("_from"))
    copies = rows.filter("NOT removes").join(asks, "body").filter("at BETWEEN _from AND _to").drop("_from", "_to")
    return copies.unionByName(rows.filter("removes").join(copies.select("body").distinct(), "body", "left_semi"))


def moved_objects(catalog: DataFrame, served: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Deletes whose object lives on under another key, with the write that made the copy.

    ``catalog`` and ``served`` are those of ``lost_updates``. Objects without a body
    never count as moved. A copy is a write that created an
    object with the removed bytes, after the removed version began and before the
    delete. In the order of the deletes each takes the latest copy still free.
    Returns ``delete_id, from_key, write_id, to_key``; no write occurs twice.

    Bodies are settled hour by hour, then day by day, and only what is left over
    in the order of the whole log. A body with a third of all objects is thus
    spread over many tasks; the last one keeps two numbers for each free copy.
    """
    spark = served.sparkSession
    moves = served.filter("action IN ('write', 'delete')")
    seen = _with_found(catalog, moves, bucket)
    micros = lambda c: F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {c})")
    removes = F.col("action") == "delete"
    events = seen.filter(removes == F.col("found").isNotNull()).select(
        F.when(removes, F.col("found.body")).otherwise(F.col("body")).alias("body"),
        micros("ts").alias("at"),
        "request_id",
        removes.alias("removes"),
        micros("found.ts").alias("since_at"),
        F.col("found.request_id").alias("since_id"),
        "key",
    )
    events = _kept(events.filter("body <> sha2('', 256)"), "copies-and-deletes")
    rows, pairs = _useful(events.drop("key")), []
    for width in (MICROS["hour"], MICROS["day"], None):
        span = F.floor(F.col("at") / width) if width else F.lit(0).cast("bigint")
        begins = span * width if width else F.lit(-(1 << 63))
        ordered = rows.withColumn("span", span).withColumn("begins", begins)
        ordered = ordered.repartition("body", "span").sortWithinPartitions("body", "span", "at", "request_id")
        done = _kept(ordered.mapInArrow(_latest_copies, MATCHED), "matched-copies")
        pairs.append(done.filter("taken IS NOT NULL").select(F.col("request_id").alias("delete_id"), F.col("taken").alias("write_id")))
        rows = _useful(done.filter("taken IS NULL").drop("taken"))
    found = pairs[0].union(pairs[1]).union(pairs[2])
    named = lambda request, key: events.select(F.col("request_id").alias(request), F.col("key").alias(key))
    out = found.join(named("delete_id", "from_key"), "delete_id").join(named("write_id", "to_key"), "write_id")
    return out.select("delete_id", "from_key", "write_id", "to_key")


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = save_snapshot(df, fresh_path(df.sparkSession, name))
    return load_snapshot(df.sparkSession, path, df.schema)
