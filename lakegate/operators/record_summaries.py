"""Fixed-size per-id summaries of record calls, mergeable batch by batch.

A record's state after any set of calls depends only on:

* ``last_delete``  - the latest delete, as (ts, op_id);
* ``last_update``  - the latest update, with its content;
* ``first_create`` - the first create after ``last_delete`` (or the first
  create at all when there is no delete), with its content;
* ``max_create``   - the latest create, as (ts, op_id);
* whether the id was stored before any call, and its stored content.

Merging a new batch of calls into a summary needs no history, except in one
case: a late delete that falls after the summary's ``first_create`` while a
later create exists. The next create after that delete is then among calls
already seen, so those ids are summarized again from their logged calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POS = T.StructType([T.StructField("ts", T.TimestampNTZType()), T.StructField("op_id", T.LongType())])
SET = T.StructType([*POS.fields, T.StructField("content", T.StringType())])
SUMMARY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("base_present", T.BooleanType()),
        T.StructField("base_content", T.StringType()),
        T.StructField("last_delete", POS),
        T.StructField("last_update", SET),
        T.StructField("first_create", SET),
        T.StructField("max_create", POS),
    ]
)


def _pos(c: str) -> Column:
    return F.struct(F.col(f"{c}.ts").alias("ts"), F.col(f"{c}.op_id").alias("op_id"))


def _call_pos() -> Column:
    return F.struct("ts", "op_id")


def _call_set() -> Column:
    return F.struct("ts", "op_id", "content")


def _mutations(calls: DataFrame) -> DataFrame:
    return calls.filter(F.col("op").isin("create", "update", "delete") & F.col("record_id").isNotNull()).select(
        F.col("record_id").alias("id"), "op", "op_id", "ts", "content"
    )


def _batch_aggregates(muts: DataFrame) -> DataFrame:
    op = F.col("op")
    return muts.groupBy("id").agg(
        F.max(F.when(op == "delete", _call_pos())).alias("b_delete"),
        F.max_by(F.when(op == "update", _call_set()), F.when(op == "update", _call_pos())).alias("b_update"),
        F.max(F.when(op == "create", _call_pos())).alias("b_max_create"),
    )


def _greater_set(a: Column, b: Column) -> Column:
    """The (ts, op_id, content) struct with the greater position; NULLs lose."""
    pa = F.struct(a["ts"], a["op_id"])
    pb = F.struct(b["ts"], b["op_id"])
    return F.when(a.isNull(), b).when(b.isNull(), a).when(pa >= pb, a).otherwise(b)


def _earlier_set(a: Column, b: Column) -> Column:
    pa = F.struct(a["ts"], a["op_id"])
    pb = F.struct(b["ts"], b["op_id"])
    return F.when(a.isNull(), b).when(b.isNull(), a).when(pa <= pb, a).otherwise(b)


def merge(old: DataFrame, base: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of calls into the summaries of the ids it touches.

    ``old`` holds the current summaries (any ids), ``base`` the stored
    ``(id, content)`` records, ``calls`` the batch's allowed calls. Returns
    ``(summaries, needs_history)``: new summaries for touched ids that could
    be merged, and the ids whose summary must be rebuilt from their calls.
    """
    muts = _mutations(calls)
    agg = _batch_aggregates(muts)
    b = base.select("id", F.lit(True).alias("_bp"), F.col("content").alias("_bc"))
    j = agg.join(old, "id", "left").join(b, "id", "left")
    base_present = F.coalesce(F.col("base_present"), F.col("_bp"), F.lit(False))
    base_content = F.when(F.col("base_present").isNotNull(), F.col("base_content")).otherwise(F.col("_bc"))
    new_delete = F.greatest(F.col("last_delete"), F.col("b_delete"))
    j = j.select(
        "id",
        base_present.alias("base_present"),
        base_content.alias("base_content"),
        new_delete.alias("last_delete"),
        _greater_set(F.col("last_update"), F.col("b_update")).alias("last_update"),
        F.greatest(F.col("max_create"), F.col("b_max_create")).alias("max_create"),
        F.col("max_create").alias("_old_max_create"),
        F.col("first_create").alias("_old_first"),
    )

    def after(p: Column) -> Column:
        return F.col("last_delete").isNull() | (p > F.col("last_delete"))

    old_first_kept = F.when(F.col("_old_first").isNotNull() & after(_pos("_old_first")), F.col("_old_first"))
    lost = F.col("_old_first").isNotNull() & ~after(_pos("_old_first")) & after(F.col("_old_max_create"))
    creates = muts.filter(F.col("op") == "create").join(j.select("id", "last_delete"), "id")
    firsts = creates.filter(after(_call_pos())).groupBy("id").agg(F.min_by(_call_set(), _call_pos()).alias("_b_first"))
    m = j.join(firsts, "id", "left").withColumn("first_create", _earlier_set(old_first_kept, F.col("_b_first")))
    cols = [f.name for f in SUMMARY.fields]
    return m.filter(~F.coalesce(lost, F.lit(False))).select(*cols), m.filter(F.coalesce(lost, F.lit(False))).select("id")


def summarize(base: DataFrame, calls: DataFrame, ids: DataFrame) -> DataFrame:
    """Build the summaries of ``ids`` from all their calls (skew-safe aggregations)."""
    muts = _mutations(calls).join(ids, "id", "left_semi")
    agg = _batch_aggregates(muts)
    creates = muts.filter(F.col("op") == "create").join(agg.select("id", "b_delete"), "id")
    after = F.col("b_delete").isNull() | (_call_pos() > F.col("b_delete"))
    firsts = creates.filter(after).groupBy("id").agg(F.min_by(_call_set(), _call_pos()).alias("first_create"))
    b = base.select("id", F.lit(True).alias("_bp"), F.col("content").alias("_bc"))
    j = ids.join(agg, "id", "left").join(firsts, "id", "left").join(b, "id", "left")
    return j.select(
        "id",
        F.coalesce("_bp", F.lit(False)).alias("base_present"),
        F.col("_bc").alias("base_content"),
        F.col("b_delete").alias("last_delete"),
        F.col("b_update").alias("last_update"),
        "first_create",
        F.col("b_max_create").alias("max_create"),
    )


def state(summaries: DataFrame) -> DataFrame:
    """``id, content, last_op_id, present`` from summaries."""
    lu, fc = F.col("last_update"), F.col("first_create")
    present_start = F.col("base_present") & F.col("last_delete").isNull()
    upd_after = lu.isNotNull() & fc.isNotNull() & (_pos("last_update") > _pos("first_create"))
    content = (
        F.when(present_start & lu.isNotNull(), lu["content"])
        .when(present_start, F.col("base_content"))
        .when(upd_after, lu["content"])
        .otherwise(fc["content"])
    )
    last_op = F.when(present_start, lu["op_id"]).when(upd_after, lu["op_id"]).otherwise(fc["op_id"])
    present = present_start | fc.isNotNull()
    return summaries.select("id", F.when(present, content).alias("content"), F.when(present, last_op).alias("last_op_id"), present.alias("present"))
