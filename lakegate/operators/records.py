"""The keyed record table: create, get, update, delete, list and replay.

Records are ``(id, content)`` with a caller-supplied, exact, case-sensitive
``id``. Calls are ``(op_id, ts, identity_id, op, record_id, content)``;
calls on one id take effect in ``(ts, op_id)`` order.

Replaying a log per id is order-dependent, but it reduces to a few
per-id aggregates, so no id's history is ever gathered into one task:
after the id's last delete the record is absent, the first create after
that brings it back, and the last update after that create (or the
create itself) sets the content. Without a delete, an id present at the
start takes its last update, and an absent one follows its first create.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.operators.access import flag_signed_in
from lakegate.operators.joins import lookup

OPS = ("create", "get", "update", "delete", "list")  # the five record operations


def _pos() -> Column:
    """Call order: event time, then op id."""
    return F.struct("ts", "op_id")


def distinct_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """One row per ``op_id`` (repeated deliveries are identical copies)."""
    cols = ["op_id", *[c for c in columns if c != "op_id"]]
    return calls.select(*cols).distinct()


def authorize_records(calls: DataFrame, identities: DataFrame, allow: tuple[str, ...] = ("guest",)) -> DataFrame:
    """Add ``principal``, ``allowed`` and ``reason`` to record calls.

    The caller is ``signed_in`` when its id exactly equals a signed-in
    identity, else ``guest``. Reasons: ``unknown_op`` (op not exactly one of
    the five), ``principal_not_allowed``, ``granted``.
    """
    j = flag_signed_in(calls, identities, out="_s")
    principal = F.when(F.col("_s"), F.lit("signed_in")).otherwise(F.lit("guest"))
    known = F.coalesce(F.col("op").isin(*OPS), F.lit(False))
    permitted = principal.isin(*allow)
    reason = F.when(~known, F.lit("unknown_op")).when(~permitted, F.lit("principal_not_allowed")).otherwise(F.lit("granted"))
    return (
        j.withColumn("principal", principal)
        .withColumn("allowed", known & permitted)
        .withColumn("reason", reason)
        .drop("_s")
    )


def _ops(calls: DataFrame, op: str) -> DataFrame:
    return calls.filter((F.col("op") == op) & F.col("record_id").isNotNull())


def create_records(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Records plus one row per new id; the earliest create of a new id wins."""
    base = records.select("id", "content")
    firsts = (
        _ops(calls, "create")
        .groupBy(F.col("record_id").alias("id"))
        .agg(F.min_by(F.struct("content"), _pos()).alias("c"))
        .select("id", F.col("c.content").alias("content"))
    )
    new = firsts.join(base.select("id"), "id", "left_anti")
    return base.withColumn("created", F.lit(False)).unionByName(new.withColumn("created", F.lit(True)))


def update_records(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Replace the content of existing ids with their latest update; unknown ids are ignored."""
    last = (
        _ops(calls, "update")
        .groupBy(F.col("record_id").alias("id"))
        .agg(F.max_by(F.struct("content", "op_id"), _pos()).alias("u"))
    )
    j = records.select("id", "content").join(last, "id", "left")
    return j.select(
        "id",
        F.when(F.col("u").isNotNull(), F.col("u.content")).otherwise(F.col("content")).alias("content"),
        F.col("u.op_id").alias("updated_by"),
    )


def delete_records(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Remove every id named by a delete call."""
    gone = _ops(calls, "delete").select(F.col("record_id").alias("id")).distinct()
    return records.select("id", "content").join(gone, "id", "left_anti")


def get_records(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Look up every id named by a get call: ``id, found, content``."""
    ids = _ops(calls, "get").select(F.col("record_id").alias("id")).distinct()
    r = records.select("id", "content", F.lit(True).alias("_f"))
    return ids.join(r, "id", "left").select("id", F.coalesce("_f", F.lit(False)).alias("found"), "content")


def list_records(records: DataFrame) -> DataFrame:
    """All records as ``(id, content)``, content exactly as stored."""
    return records.select("id", "content")


def replay(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Apply create, update and delete calls per id in ``(ts, op_id)`` order.

    Returns ``id, content, last_op_id`` for every id present at the end;
    ``last_op_id`` is the create or update that set the content, NULL when
    the record was untouched.
    """
    muts = calls.filter(F.col("op").isin("create", "update", "delete") & F.col("record_id").isNotNull()).select(
        F.col("record_id").alias("id"), "op", "op_id", "ts", "content"
    )
    # Pass 1: per id, the last delete and the last update overall.
    summary = muts.groupBy("id").agg(
        F.max(F.when(F.col("op") == "delete", _pos())).alias("last_delete"),
        F.max_by(F.when(F.col("op") == "update", F.struct("ts", "op_id", "content")), F.when(F.col("op") == "update", _pos())).alias("last_update"),
    )
    # Pass 2: the first create after the last delete (or the first create when none).
    creates = muts.filter(F.col("op") == "create").join(summary.select("id", "last_delete"), "id", "left")
    after = creates.filter(F.col("last_delete").isNull() | (_pos() > F.col("last_delete")))
    first_create = after.groupBy("id").agg(F.min_by(F.struct("ts", "op_id", "content"), _pos()).alias("first_create"))
    base = records.select("id", F.col("content").alias("_base"), F.lit(True).alias("_present"))
    j = summary.join(first_create, "id", "left").join(base, "id", "full_outer")
    upd_pos = F.struct(F.col("last_update.ts"), F.col("last_update.op_id"))
    cre_pos = F.struct(F.col("first_create.ts"), F.col("first_create.op_id"))
    present_start = F.col("_present").isNotNull() & F.col("last_delete").isNull()
    update_after_create = F.col("last_update").isNotNull() & (upd_pos > cre_pos)
    content = (
        F.when(present_start & F.col("last_update").isNotNull(), F.col("last_update.content"))
        .when(present_start, F.col("_base"))
        .when(update_after_create, F.col("last_update.content"))
        .otherwise(F.col("first_create.content"))
    )
    last_op = (
        F.when(present_start, F.col("last_update.op_id"))
        .when(update_after_create, F.col("last_update.op_id"))
        .otherwise(F.col("first_create.op_id"))
    )
    exists = present_start | F.col("first_create").isNotNull()
    return j.filter(exists).select("id", content.alias("content"), last_op.alias("last_op_id"))


def validate_calls(calls: DataFrame) -> DataFrame:
    """Add ``problem``: the first failed check of a call, NULL when the call is valid."""
    op, rid = F.col("op"), F.col("record_id")
    problem = (
        F.when(op.isNull(), F.lit("null_op"))
        .when(~op.isin(*OPS), F.lit("unknown_op"))
        .when(rid.isNull() & (op != "list"), F.lit("missing_id"))
        .when((op == "list") & rid.isNotNull(), F.lit("id_given_for_list"))
        .when(rid.rlike(r"(?U)^\s|\s$") | (rid != F.lower(rid)), F.lit("bad_id"))
    )
    return calls.withColumn("problem", problem)


def duplicate_creates(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Create calls that do not take effect: ``existing`` id, or a ``repeat`` of an earlier create."""
    creates = _ops(calls, "create").select("op_id", "ts", "record_id")
    first = creates.groupBy("record_id").agg(F.min_by("op_id", _pos()).alias("first_op_id"))
    known = records.select(F.col("id").alias("record_id"), F.lit(True).alias("_exists"))
    j = lookup(creates.join(first, "record_id", "left"), known, "record_id")
    cause = F.when(F.col("_exists"), F.lit("existing")).when(F.col("op_id") != F.col("first_op_id"), F.lit("repeat"))
    return j.select(
        "op_id", "record_id", cause.alias("cause"), F.when(~F.coalesce("_exists", F.lit(False)), F.col("first_op_id")).alias("first_op_id")
    ).filter(F.col("cause").isNotNull())


def missing_record_calls(records: DataFrame, calls: DataFrame) -> DataFrame:
    """get, update and delete calls whose id is neither stored nor ever created."""
    named = calls.filter(F.col("op").isin("get", "update", "delete") & F.col("record_id").isNotNull())
    known = (
        records.select(F.col("id").alias("record_id"))
        .unionByName(_ops(calls, "create").select("record_id"))
        .distinct()
    )
    return named.join(known, "record_id", "left_anti").select("op_id", "op", "record_id")


def is_mutation(op: Column) -> Column:
    return op.isin("create", "update", "delete")
