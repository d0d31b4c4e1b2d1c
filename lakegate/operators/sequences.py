"""Ordered per-key operations that stay parallel for very active keys.

Sessions and as-of lookups need each key's events in time order. A plain
window partitioned by the key would put all events of one very active
identity into a single task, so both operators work in two levels: a
window over ``(key, time bucket)`` does the fine-grained work, and a
second window over one summary row per ``(key, bucket)`` carries state
across buckets. The second level holds at most one row per bucket that
the key touched, however many events the key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = "1 hour"


def _bucket(ts: str, width: str) -> F.Column:
    return F.window(F.col(ts), width).start


def next_event(
    events: DataFrame, key: str, order: list[str], carry: list[str], bucket: str = DEFAULT_BUCKET
) -> DataFrame:
    """Add ``next`` (a struct of ``order + carry`` of the key's next event, or NULL).

    ``order`` is the full ordering (e.g. ``["ts", "event_id"]``); its first
    column is the event time used for bucketing.
    """
    fields = [*order, *carry]
    ev = events.withColumn("_b", _bucket(order[0], bucket))
    w = Window.partitionBy(key, "_b").orderBy(*order)
    ev = ev.withColumn("next", F.lead(F.struct(*fields)).over(w))
    # The first event of each (key, bucket), linked to the key's next non-empty bucket.
    firsts = ev.groupBy(key, "_b").agg(F.min_by(F.struct(*fields), F.struct(*order)).alias("_first"))
    wb = Window.partitionBy(key).orderBy("_b")
    links = firsts.select(key, "_b", F.lead("_first").over(wb).alias("_next_bucket_first"))
    inner = ev.filter(F.col("next").isNotNull())
    last = ev.filter(F.col("next").isNull()).join(links, [key, "_b"], "left")
    last = last.withColumn("next", F.col("_next_bucket_first")).drop("_next_bucket_first")
    return inner.unionByName(last).drop("_b")


def as_of_state(
    requests: DataFrame,
    events: DataFrame,
    key: str,
    value: str,
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``as_of_<value>``: ``value`` of the key's latest event at or before the row's ``ts``.

    ``requests`` has ``<key>`` and ``ts`` (all its columns are kept);
    ``events`` has ``<key>, ts, event_id, <value>``, ordered by
    ``(ts, event_id)``. An event at exactly the request's time counts.
    Rows carry their own columns through, so no join back is needed.
    """
    out = f"as_of_{value}"
    cols = requests.columns
    vtype = events.schema[value].dataType
    r = requests.withColumn("_b", _bucket("ts", bucket))
    e = events.select(key, "ts", "event_id", value).withColumn("_b", _bucket("ts", bucket))
    req_t = r.schema.simpleString()
    # Level 1: events and requests of one (key, bucket) in time order; events
    # sort before requests at the same instant.
    both = e.select(
        key, "_b", "ts", F.lit(0).alias("_tag"), "event_id", F.col(value).alias("_v"), F.lit(None).cast(req_t).alias("_req")
    ).unionByName(
        r.select(
            key, "_b", "ts", F.lit(1).alias("_tag"), F.lit(None).cast("bigint").alias("event_id"), F.lit(None).cast(vtype).alias("_v"), F.struct(*r.columns).alias("_req")
        )
    )
    w = Window.partitionBy(key, "_b").orderBy("ts", "_tag", "event_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.withColumn("_in", F.last("_v", ignorenulls=True).over(w)).filter(F.col("_tag") == 1)
    # Level 2: each bucket's last event, carried forward across the key's buckets.
    last_ev = e.groupBy(key, "_b").agg(F.max_by(F.col(value), F.struct("ts", "event_id")).alias("_last"), F.lit(True).alias("_has"))
    req_b = r.select(key, "_b").distinct()
    buckets = last_ev.join(req_b, [key, "_b"], "full_outer")
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.withColumn("_carry", F.last(F.when(F.col("_has"), F.struct(F.col("_last").alias("v"))), ignorenulls=True).over(wb))
    carried = carried.select(key, "_b", F.col("_carry.v").alias("_carry"))
    j = within.select(key, "_b", "_in", "_req").join(carried, [key, "_b"], "left")
    return j.select(*[F.col(f"_req.{c}").alias(c) for c in cols], F.coalesce(F.col("_in"), F.col("_carry")).alias(out))


def state_before(
    events: DataFrame, key: str, order: list[str], value: str, start: DataFrame, bucket: str = DEFAULT_BUCKET
) -> DataFrame:
    """Add ``before``: what the key's latest earlier event had set, or what it started with.

    ``value`` is NULL for events that set nothing. ``start`` has ``key`` and
    ``value`` for keys that have a value before their first event. It meets one
    row per key and bucket, so a key with many events doesn't weigh on the join.
    """
    ev = events.withColumn("_b", _bucket(order[0], bucket))
    earlier = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("before", F.last(value, ignorenulls=True).over(earlier))
    lasts = ev.groupBy(key, "_b").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last"))
    passed = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(key, "_b", F.last("_last", ignorenulls=True).over(passed).alias("_carried"))
    carried = carried.join(start.select(key, F.col(value).alias("_start")), key, "left")
    carried = carried.select(key, "_b", F.coalesce("_carried", "_start").alias("_carried"))
    found = ev.filter(F.col("before").isNotNull())
    rest = ev.filter(F.col("before").isNull()).join(carried, [key, "_b"], "left")
    rest = rest.withColumn("before", F.col("_carried")).drop("_carried")
    return found.unionByName(rest).drop("_b")
