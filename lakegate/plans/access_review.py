"""The access review, kept current day by day instead of counted anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import access_counts as K
from lakegate.operators.policy import compile_policy
from lakegate.plans import inputs as I
from lakegate.plans.access import decisions
from lakegate.plans.audits import signin_events
from lakegate.plans.catalog import catalog
from lakegate.session import fresh_path
from lakegate.sources.snapshots import load_snapshot, save_snapshot


def _last_signins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By day, the state that the last sign-in event of that day leaves each known identity in."""
    events = signin_events(spark, tables_dir).join(I.identities(spark, tables_dir), "identity_id", "left_semi")
    days = events.groupBy(F.to_date("ts").alias("day"), "identity_id")
    return days.agg((F.max_by("event_type", F.struct("ts", "event_id")) == "sign_in").alias("signed_in"))


def _updated(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Kept totals by top folder and sign-in states by identity, after one day's changes to both."""
    both = state.withColumn("_new", F.lit(0)).unionByName(changes.withColumn("_new", F.lit(1)))
    sums = [F.sum(c).alias(c) for c in ("objects", "bytes")]
    return both.groupBy("key", "identity_id").agg(*sums, F.max_by("signed_in", "_new").alias("signed_in"))


def keep_access_counts(
    spark: SparkSession, tables_dir: str, drop_rule_ids: tuple[int, ...] = (4,), rules: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Objects and bytes that each signed-in identity may act on, after the last day's changes.

    Objects change with the allowed writes and deletes, sign-ins with the event
    log; half-way through the days the declared rules give way to ``rules``, by
    default the declared ones without ``drop_rule_ids``. Each day updates the kept
    totals by top folder and the sign-in states from that day's changes alone and
    publishes the counts in ``out``, a new folder, as ``day=<date>``. At the end
    everything is counted anew from single objects; a difference raises.
    """
    out = out or fresh_path(spark, "access-counts")

    def kept(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
        return load_snapshot(spark, save_snapshot(df, f"{out}/{name}", partition_by=list(partition_by)), df.schema)

    stored = catalog(spark, tables_dir, "size")
    moves = decisions(spark, tables_dir, "ts", F.octet_length("content").alias("bytes"))
    moves = moves.filter(F.col("allowed") & F.col("action").isin("write", "delete")).select("request_id", "ts", "action", "key", "bytes").distinct()
    signins = _last_signins(spark, tables_dir)
    # Kept by day, so that each day reads its own changes only.
    changes = kept(K.folder_changes(stored, moves).unionByName(signins, allowMissingColumns=True), "changes", "day")
    declared = I.table(spark, tables_dir, "access_rules")
    later = compile_policy(declared.filter(~F.col("rule_id").isin(*drop_rule_ids)) if rules is None else rules)

    known = I.identities(spark, tables_dir).select("identity_id", F.coalesce("authenticated", F.lit(False)).alias("signed_in"))
    totals = K.folder_totals(stored.select("key", F.lit(1).alias("objects"), F.col("size").alias("bytes")))
    state = kept(totals.unionByName(known, allowMissingColumns=True), "state/start")
    # One row per calendar day. A log without any still changes the rules.
    days = sorted(r[0] for r in changes.select("day").distinct().collect()) or [None]
    for n, day in enumerate(days):
        state = kept(_updated(state, changes.filter(F.col("day") == F.lit(day)).drop("day")), f"state/day={day}")
        policy = later if n >= len(days) // 2 else I.policy(spark, tables_dir)
        signed_in = state.filter("identity_id IS NOT NULL AND signed_in")
        counts = kept(K.access_totals(state.filter("key IS NOT NULL"), signed_in, policy), f"counts/day={day}")

    last = signins.groupBy("identity_id").agg(F.max_by("signed_in", "day").alias("_last"))
    signed_in = known.join(last, "identity_id", "left").filter(F.coalesce("_last", "signed_in"))
    anew = K.access_totals(K.objects_after(stored, moves), signed_in, later)
    both = counts.withColumn("_n", F.lit(1)).unionByName(anew.withColumn("_n", F.lit(-1)))
    wrong = both.groupBy("identity_id", "action", "objects", "bytes").agg(F.sum("_n").alias("_n")).filter("_n <> 0")
    if not wrong.isEmpty():
        raise RuntimeError(f"the kept access counts in {out} differ from a full count")
    return counts
