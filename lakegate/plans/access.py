"""Access jobs: the policy, decisions over the request log and their reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions.keys import first_segment
from lakegate.operators import access as A
from lakegate.operators.policy import policy_matrix as _policy_matrix
from lakegate.plans import inputs as I


def compile_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate ``access_rules`` and publish one policy row per zone.

    Invalid rules raise before anything is written. The published table is
    what access jobs elsewhere can read instead of recompiling the rules.
    """
    from lakegate.schemas import POLICY
    from lakegate.session import fresh_path
    from lakegate.sources.snapshots import load_snapshot, save_snapshot

    path = save_snapshot(I.policy(spark, tables_dir).coalesce(1), fresh_path(spark, "policy"))
    return load_snapshot(spark, path, POLICY)


def policy_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone x kind of caller x action, with the decision."""
    return _policy_matrix(I.policy(spark, tables_dir))


def authorize_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide every distinct request: zone, owner, allowed and reason."""
    return A.authorize_requests(I.requests(spark, tables_dir), I.identities(spark, tables_dir), I.policy(spark, tables_dir))


def decided(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Distinct requests with their decision, keeping only ``extra`` raw columns besides the basics."""
    base = A.distinct_requests(I.requests(spark, tables_dir), "identity_id", "action", "key", *extra)
    return A.decide(base, I.identities(spark, tables_dir), I.policy(spark, tables_dir))


def decisions(spark: SparkSession, tables_dir: str, *extra: str | Column) -> DataFrame:
    """Every delivered request with its decision, repeated deliveries included.

    ``extra`` names further columns of the log or computes them from it, so
    that a report needing only a body's length leaves the body where it is read.

    The decision joins are broadcasts, so deciding first costs no shuffle;
    reports then project the few columns they aggregate and de-duplicate
    that narrow projection with ``one_per_request``, instead of shuffling
    whole keys and bodies to de-duplicate the raw log.
    """
    cols = ["request_id", "identity_id", "action", "key", *extra]
    return A.decide(I.requests(spark, tables_dir).select(*cols), I.identities(spark, tables_dir), I.policy(spark, tables_dir))


def one_per_request(df: DataFrame, *columns) -> DataFrame:
    """One row per request over the given columns (copies decide identically)."""
    return df.select("request_id", *columns).distinct()


def access_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and allowed requests by first key segment and action."""
    d = one_per_request(decisions(spark, tables_dir), first_segment("key").alias("segment"), "action", "allowed")
    return d.groupBy("segment", "action").agg(F.count(F.lit(1)).alias("requests"), F.count_if("allowed").alias("allowed"))


def signed_in_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose caller is exactly a signed-in identity."""
    return A.signed_in_only(I.requests(spark, tables_dir), I.identities(spark, tables_dir))


def guest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guest requests by cause: null, unknown or signed-out identity."""
    g = A.guest_causes(I.requests(spark, tables_dir), I.identities(spark, tables_dir))
    return g.groupBy("cause").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("identity_id").alias("identities")
    )


def effective_permissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permitted actions for every (caller, key) pair seen in the request log."""
    return A.effective_permissions(
        I.requests(spark, tables_dir), I.identities(spark, tables_dir), I.policy(spark, tables_dir)
    )


def classify_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone, owner and relative path of every distinct stored key."""
    keys = I.inventory(spark, tables_dir).select("key").distinct()
    return A.classify_keys(keys, I.policy(spark, tables_dir)).select("key", "zone", "owner_id", "relative_key")


def resolve_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default browse locations of every signed-in identity."""
    locs = A.resolve_locations(I.identities(spark, tables_dir), I.table(spark, tables_dir, "browse_prefixes"))
    return locs.select("identity_id", "position", "zone", "prefix")


def busiest_identity(requests: DataFrame) -> str | None:
    """The non-null caller with the most distinct requests (ties: smallest id)."""
    top = (
        A.distinct_requests(requests, "identity_id")
        .filter(F.col("identity_id").isNotNull())
        .groupBy("identity_id")
        .count()
        .orderBy(F.desc("count"), F.asc("identity_id"))
        .limit(1)
        .collect()
    )
    return top[0].identity_id if top else None


def visible_objects(spark: SparkSession, tables_dir: str, identity_id: str | None = None, action: str = "read") -> DataFrame:
    """Stored objects one identity may act on; default caller is the busiest one."""
    if identity_id is None:
        identity_id = busiest_identity(I.requests(spark, tables_dir))
    policy = I.policy(spark, tables_dir)
    objects = I.inventory(spark, tables_dir).select("key", "size").filter(A.reachable(policy, identity_id, action))
    v = A.visible_objects(objects.dropDuplicates(["key"]), I.identities(spark, tables_dir), identity_id, policy, action)
    return v.select("key", "zone", "size")


def denial_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denied requests by reason, zone and action."""
    d = one_per_request(decisions(spark, tables_dir).filter(~F.col("allowed")), "reason", "zone", "action", "identity_id")
    return d.groupBy("reason", "zone", "action").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("identity_id").alias("identities")
    )


def cross_user_protected_reads(spark: SparkSession, tables_dir: str, zone: str = "protected-useronlyreadwritedelete") -> DataFrame:
    """Allowed reads of owner folders in ``zone`` by callers other than the owner."""
    d = decisions(spark, tables_dir).filter(
        (F.col("zone") == zone)
        & (F.col("action") == "read")
        & F.col("allowed")
        & (F.col("identity_id") != F.col("owner_id"))
    )
    d = one_per_request(d, "owner_id", "identity_id", "key")
    return d.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("reads"),
        F.countDistinct("identity_id").alias("readers"),
        F.countDistinct("key").alias("keys"),
    )


def top_denied_identities(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k callers with the most denied requests and their most frequent reason."""
    d = decisions(spark, tables_dir).filter(~F.col("allowed") & F.col("identity_id").isNotNull())
    per_reason = one_per_request(d, "identity_id", "reason").groupBy("identity_id", "reason").count()
    per_id = per_reason.groupBy("identity_id").agg(
        F.sum("count").alias("denied"),
        F.min_by("reason", F.struct(-F.col("count"), F.col("reason"))).alias("top_reason"),
    )
    top = per_id.orderBy(F.desc("denied"), F.asc("identity_id")).limit(k)
    return _ranked(top, [F.desc("denied"), F.asc("identity_id")]).select("rank", "identity_id", "denied", "top_reason")


def _ranked(top: DataFrame, order) -> DataFrame:
    """Number the rows of an already limited top-k result (at most k rows)."""
    from pyspark.sql import Window

    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def hot_objects_topk(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k keys with the most allowed reads."""
    d = one_per_request(decisions(spark, tables_dir).filter((F.col("action") == "read") & F.col("allowed")), "key", "identity_id")
    per_key = d.groupBy("key").agg(F.count(F.lit(1)).alias("reads"), F.countDistinct("identity_id").alias("readers"))
    top = per_key.orderBy(F.desc("reads"), F.asc("key")).limit(k)
    return _ranked(top, [F.desc("reads"), F.asc("key")]).select("rank", "key", "reads", "readers")


def daily_request_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, allowed requests, callers and bytes written per day and action."""
    d = decisions(spark, tables_dir, "ts", F.octet_length("content").alias("_bytes"))
    written = F.when(F.col("allowed") & (F.col("action") == "write"), F.col("_bytes")).alias("_written")
    d = one_per_request(d, F.to_date("ts").alias("day"), "action", "allowed", "identity_id", written)
    return d.groupBy("day", "action").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("allowed").alias("allowed"),
        F.countDistinct("identity_id").alias("callers"),
        F.coalesce(F.sum("_written"), F.lit(0)).cast("bigint").alias("bytes_written"),
    )


def write_volume_by_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed writes, bytes and denied write attempts per caller."""
    d = decisions(spark, tables_dir, F.octet_length("content").alias("_bytes")).filter((F.col("action") == "write") & F.col("identity_id").isNotNull())
    d = one_per_request(d, "identity_id", "allowed", "key", F.coalesce("_bytes", F.lit(0)).alias("_n"))
    ok = F.col("allowed")
    return d.groupBy("identity_id").agg(
        F.count_if(ok).alias("writes"),
        F.coalesce(F.sum(F.when(ok, F.col("_n"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(~ok).alias("denied"),
        F.countDistinct(F.when(ok, F.col("key"))).alias("keys"),
    )


def policy_change_impact(spark: SparkSession, tables_dir: str, drop_rule_ids: tuple[int, ...] = (4,), rules: DataFrame | None = None) -> DataFrame:
    """Requests whose decision changes under an alternative rule set.

    The alternative is ``rules`` when given, else the declared rules without
    ``drop_rule_ids``. Both policies are applied in one pass over the log.
    """
    from lakegate.operators.policy import compile_policy as _compile

    declared = I.table(spark, tables_dir, "access_rules")
    alt_rules = rules if rules is not None else declared.filter(~F.col("rule_id").isin(*drop_rule_ids))
    before, after = _compile(declared), _compile(alt_rules)
    base = A.distinct_requests(I.requests(spark, tables_dir), "identity_id", "action", "key")
    d = A.decide(base, I.identities(spark, tables_dir), before)
    d = A.attach_policy(d, after, suffix="_after")
    by_auth, by_owner = A._grant(F.col("action"), suffix="_after")
    allowed_after, reason_after = A.decision_columns(F.col("signed_in"), F.col("zone_after"), by_auth, by_owner)
    return (
        d.select("request_id", F.col("allowed").alias("allowed_before"), allowed_after.alias("allowed_after"), reason_after.alias("reason_after"))
        .filter(F.col("allowed_before") != F.col("allowed_after"))
    )


def owner_exposure_daily(spark: SparkSession, tables_dir: str, zone: str = "protected-useronlyreadwritedelete") -> DataFrame:
    """Per owner and day: allowed reads of the owner's folder in ``zone`` by other callers.

    ``readers`` is the number of distinct other identities; a folder read by
    many different people on one day is widely exposed even though only its
    owner can change it.
    """
    d = decisions(spark, tables_dir, "ts").filter(
        (F.col("zone") == zone) & (F.col("action") == "read") & F.col("allowed") & (F.col("identity_id") != F.col("owner_id"))
    )
    d = one_per_request(d, "owner_id", F.to_date("ts").alias("day"), "identity_id")
    return d.groupBy("owner_id", "day").agg(F.count(F.lit(1)).alias("reads"), F.countDistinct("identity_id").alias("readers"))


def grant_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access review of the policy: how often each declared grant was used and needed."""
    return A.grant_usage(decisions(spark, tables_dir, "ts"), I.table(spark, tables_dir, "access_rules"))
