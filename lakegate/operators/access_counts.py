"""How many objects each identity may act on, counted anew or kept up from changes.

What an identity may do with an object depends on the first two segments of its
key alone, whatever the rules. So totals by top folder (``operators.access_counts.
top_folder``) are all that must be kept: new objects add to them, new rules and
sign-ins are applied to them, and no object is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.operators.access import attach_policy
from lakegate.operators.policy import ACTIONS
from lakegate.operators.sequences import DEFAULT_BUCKET, state_before


def access_totals(objects: DataFrame, signed_in: DataFrame, policy: DataFrame) -> DataFrame:
    """For every signed-in identity and action, the ``objects`` and ``bytes`` it may act on.

    ``objects`` has ``key``, ``objects`` and ``bytes``: single objects or whole top
    folders. Shared grants give the same totals to everyone (a three-row table
    that is broadcast); owner grants add each identity's own folders, aggregated
    per owner and joined on the owner id. No identity x object pairs are formed.
    """
    actions = F.explode(F.array(*[F.lit(a) for a in ACTIONS])).alias("action")
    acts = attach_policy(objects, policy).select("*", actions)
    by_auth = F.coalesce(F.array_contains("_auth_actions", F.col("action")), F.lit(False))
    by_owner = F.coalesce(F.col("_owner_scoped") & F.array_contains("_owner_actions", F.col("action")), F.lit(False))
    shared = acts.filter(by_auth).groupBy("action").agg(F.sum("objects").alias("_gn"), F.sum("bytes").alias("_gb"))
    sums = [F.sum(F.when(F.col("action") == a, F.col(c))).alias(f"_{c}_{a}") for a in ACTIONS for c in ("objects", "bytes")]
    own = acts.filter(~by_auth & by_owner).groupBy(F.col("owner_id").alias("identity_id")).agg(*sums)
    # One row per identity crosses the join; its actions are told apart after it.
    by_action = [F.struct(F.lit(a).alias("action"), F.col(f"_objects_{a}").alias("_on"), F.col(f"_bytes_{a}").alias("_ob")) for a in ACTIONS]
    rows = signed_in.select("identity_id").join(own, "identity_id", "left").select("identity_id", F.explode(F.array(*by_action)).alias("_own"))
    j = rows.select("identity_id", "_own.*").join(F.broadcast(shared), "action", "left")
    return j.select(
        "identity_id",
        "action",
        (F.coalesce("_gn", F.lit(0)) + F.coalesce("_on", F.lit(0))).cast("bigint").alias("objects"),
        (F.coalesce("_gb", F.lit(0)) + F.coalesce("_ob", F.lit(0))).cast("bigint").alias("bytes"),
    )


def top_folder(key: str) -> Column:
    """The first two folders of a key ('a/b/' of 'a/b/c/d', 'a/' of 'a/b'); '' if it has none."""
    return F.regexp_extract(key, "^[^/]+/([^/]+/)?", 0)


def folder_totals(objects: DataFrame) -> DataFrame:
    """``objects`` and ``bytes`` by top folder, which takes the place of the ``key``."""
    return objects.groupBy(top_folder("key").alias("key")).agg(F.sum("objects").alias("objects"), F.sum("bytes").alias("bytes"))


def folder_changes(catalog: DataFrame, mutations: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """By day and top folder, how many ``objects`` and ``bytes`` the day's requests added or removed.

    ``catalog`` (``key, size``) is the store before them; ``mutations`` are distinct
    allowed writes and deletes with ``bytes``, the length of the body.
    """
    state = lambda there, size: F.struct(F.lit(there).cast("bigint").alias("objects"), size.cast("bigint").alias("bytes"))
    wrote = F.when(F.col("action") == "write", state(1, F.coalesce("bytes", F.lit(0)))).otherwise(state(0, F.lit(0)))
    moves = mutations.select("key", "ts", "request_id", wrote.alias("sets"))
    seen = state_before(moves, "key", ["ts", "request_id"], "sets", catalog.select("key", state(1, F.col("size")).alias("sets")), bucket)
    more = {c: F.col(f"sets.{c}") - F.coalesce(f"before.{c}", F.lit(0)) for c in ("objects", "bytes")}
    by_day = seen.groupBy(F.to_date("ts").alias("day"), top_folder("key").alias("key"))
    return by_day.agg(*[F.sum(c).alias(name) for name, c in more.items()])


def objects_after(catalog: DataFrame, mutations: DataFrame) -> DataFrame:
    """The store after all ``mutations``, as single objects for ``access_totals``: the arguments of ``folder_changes``."""
    last = mutations.groupBy("key").agg(F.max_by(F.struct("action", "bytes"), F.struct("ts", "request_id")).alias("last"))
    both = catalog.select("key", "size").join(last, "key", "full_outer").filter("last IS NULL OR last.action = 'write'")
    size = F.when(F.col("last").isNull(), F.col("size")).otherwise(F.coalesce("last.bytes", F.lit(0)))
    return both.select("key", F.lit(1).alias("objects"), size.cast("bigint").alias("bytes"))
