"""Streaming jobs over the request, record-call and sign-in logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakegate.operators import access as A
from lakegate.operators import mutations as M
from lakegate.operators import record_summaries as RS
from lakegate.operators import records as R
from lakegate.streaming import catalog_table as CT
from lakegate.streaming import changelog as CL
from lakegate.streaming.sources import read_log_stream

# Rows up to this late by event time are still counted in windows.
LATENESS = "4 days"
# The changes beside a catalog are folded into a new base after this many micro-batches.
FOLD_EVERY = 50


def event_time(col: str) -> F.Column:
    """The instant of a UTC wall-clock ``timestamp_ntz`` column, as a TIMESTAMP.

    Watermarks need TIMESTAMP columns; the conversion counts microseconds
    from the epoch, so it does not depend on the session time zone.
    """
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})"))


def wall_time(col: F.Column) -> F.Column:
    """The inverse of ``event_time``: a TIMESTAMP back to UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def _trigger(writer, once: bool, interval: str | None):
    if once:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def start_authorize(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    identities: DataFrame,
    policy: DataFrame,
    *,
    once: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append one decision per request to the Parquet table at ``output``.

    The table is partitioned by the day of arrival. Copies of a request share
    their arrival time, so each batch is compared only with the stored days that
    it touches, however late its file comes. A batch that is repeated after a
    failure finds what it had stored and adds the rest.
    """
    s = read_log_stream(spark, source, "access_requests", max_files_per_trigger)
    stored = T.StructType([*DECISIONS.fields, T.StructField(ARRIVAL, T.DateType())])
    spark.createDataFrame([], stored).write.mode("append").parquet(output)

    def append(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.to_date("received_at"), F.lit("1970-01-01").cast("date"))
        batch = batch.withColumn(ARRIVAL, day).dropDuplicates(["request_id"])
        days = [r[0] for r in batch.select(ARRIVAL).distinct().collect()]
        known = spark.read.schema(stored).parquet(output).filter(F.col(ARRIVAL).isin(days)).select("request_id")
        new = A.decide(batch.join(known, "request_id", "left_anti"), identities, policy)
        new.select(*A.DECISION_COLUMNS, ARRIVAL).write.mode("append").partitionBy(ARRIVAL).parquet(output)

    w = s.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return _trigger(w, once, interval).start()


def read_decisions(spark: SparkSession, output: str) -> DataFrame:
    """The decision table written by ``start_authorize``."""
    return spark.read.schema(DECISIONS).parquet(output).select(*DECISIONS.names)


def start_apply(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    identities: DataFrame,
    policy: DataFrame,
    *,
    once: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Apply allowed writes and deletes to the catalog table at ``table`` as they arrive.

    The table was made by ``catalog_table.create_table``. Of each batch the winning
    write or delete of every key is added to it; every ``fold_every`` batches all
    changes are folded into a new base. Requests are decided within the batch, so
    those without a caller are spread over all partitions. Repeated deliveries
    are harmless: copies are identical, so they win or lose together.
    """
    s = read_log_stream(spark, source, "access_requests", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        CT.append_changes(spark, table, M.mutation_winners(A.decide(batch, identities, policy)))
        if fold_every and (batch_id + 1) % fold_every == 0:
            CT.fold(spark, table)

    w = s.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(w, once, interval).start()


CALL = T.StructType(
    [
        T.StructField("op_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)
BATCH = T.StructField("batch_id", T.LongType())


def start_records(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    records: DataFrame,
    identities: DataFrame,
    allow: tuple[str, ...] = ("guest",),
    *,
    once: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge allowed record calls into the record table as they arrive.

    The table is kept as fixed-size per-id summaries (see
    ``operators.record_summaries``): each batch merges its calls into the
    summaries of the ids it touches, so a call that arrives late still takes
    effect in (ts, op_id) order without rereading history. Calls are also
    appended to ``<table>/calls``; only ids hit by a late delete between two
    creates already seen are rebuilt from it.
    """
    s = read_log_stream(spark, source, "record_requests", max_files_per_trigger)
    calls_path, summaries_path = f"{table}/calls", f"{table}/summaries"
    base = records.select("id", "content")
    CL.create(spark, calls_path, CALL)
    CL.create(spark, summaries_path, T.StructType([*RS.SUMMARY.fields, BATCH]))

    def merge(batch: DataFrame, batch_id: int) -> None:
        muts = R.authorize_records(batch, identities, allow)
        muts = muts.filter(F.col("allowed") & R.is_mutation(F.col("op")) & F.col("record_id").isNotNull())
        muts = muts.select(*CALL.names).distinct().persist()
        muts.write.mode("append").parquet(calls_path)
        old = read_summaries(spark, summaries_path).join(muts.select(F.col("record_id").alias("id")).distinct(), "id", "left_semi")
        merged, lost = RS.merge(old, base, muts)
        if lost.limit(1).count() > 0:
            history = spark.read.schema(CALL).parquet(calls_path).distinct()
            merged = merged.unionByName(RS.summarize(base, history, lost))
        merged.select(*RS.SUMMARY.names, F.lit(batch_id).cast("long").alias("batch_id")).write.mode("append").parquet(summaries_path)
        muts.unpersist()

    w = s.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(w, once, interval).start()


def read_summaries(spark: SparkSession, summaries_path: str) -> DataFrame:
    """Each id's latest summary."""
    changes = spark.read.schema(T.StructType([*RS.SUMMARY.fields, BATCH])).parquet(summaries_path)
    return CL.latest(changes, "id", ["batch_id"]).drop("batch_id")


def read_records_table(spark: SparkSession, base: DataFrame, table: str) -> DataFrame:
    """The record table: stored rows not touched by the stream, plus every touched id still present."""
    st = RS.state(read_summaries(spark, f"{table}/summaries"))
    kept = base.select("id", "content", F.lit(None).cast("bigint").alias("last_op_id")).join(st.select("id"), "id", "left_anti")
    return kept.unionByName(st.filter(F.col("present")).select("id", "content", "last_op_id"))


SIGNIN_STATE = T.StructType(
    [
        T.StructField("identity_id", T.StringType()),
        T.StructField("signed_in", T.BooleanType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("last_event_id", T.LongType()),
    ]
)


def start_signin_state(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    once: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each identity's latest sign_in / sign_out as a streaming aggregation.

    The aggregation state holds one row per identity; every batch emits the
    identities it changed, which are upserted into the state table.
    """
    s = read_log_stream(spark, source, "auth_events", max_files_per_trigger)
    ev = s.filter(F.col("identity_id").isNotNull() & F.col("event_type").isin("sign_in", "sign_out"))
    agg = ev.groupBy("identity_id").agg(
        F.max_by(F.struct("event_type", "ts", "event_id"), F.struct("ts", "event_id")).alias("e")
    )
    out = agg.select(
        "identity_id",
        (F.col("e.event_type") == "sign_in").alias("signed_in"),
        F.col("e.ts").alias("as_of"),
        F.col("e.event_id").alias("last_event_id"),
    )

    CL.create(spark, table, SIGNIN_STATE)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(table)

    w = out.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _trigger(w, once, interval).start()


def read_signin_state(spark: SparkSession, table: str) -> DataFrame:
    return CL.latest(spark.read.schema(SIGNIN_STATE).parquet(table), "identity_id", ["as_of", "last_event_id"])


# The partition column of the decision table.
ARRIVAL = "arrival_day"
DECISIONS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("identity_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("owner_id", T.StringType()),
        T.StructField("allowed", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
)


def decisions_stream(spark: SparkSession, decisions: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the decision table written by ``start_authorize``."""
    reader = spark.readStream.schema(T.StructType([*DECISIONS.fields, T.StructField(ARRIVAL, T.DateType())]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(decisions)


def with_event_time(decisions: DataFrame) -> DataFrame:
    return decisions.withColumn("_event", event_time("ts"))


def window_counts(decisions: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Distinct requests per (window, zone, allowed); input rows are already one per request.

    Expects ``_event`` (see ``with_event_time``); windows align to midnight.
    """
    return decisions.groupBy(F.window("_event", width).alias("w"), "zone", "allowed").agg(F.count(F.lit(1)).alias("requests")).select(
        wall_time(F.col("w.start")).alias("window_start"), "zone", "allowed", "requests"
    )


def denial_bursts(decisions: DataFrame, width: str = "10 minutes", threshold: int = 20) -> DataFrame:
    """Callers with at least ``threshold`` denied requests in one window."""
    denied = decisions.filter(~F.col("allowed") & F.col("identity_id").isNotNull())
    agg = denied.groupBy("identity_id", F.window("_event", width).alias("w")).agg(
        F.count(F.lit(1)).alias("denied"), F.collect_set("reason").alias("reasons")
    )
    return agg.filter(F.col("denied") >= threshold).select(
        "identity_id", wall_time(F.col("w.start")).alias("window_start"), "denied", F.array_sort("reasons").alias("reasons")
    )


def start_windowed(
    spark: SparkSession,
    decisions: str,
    output: str,
    checkpoint: str,
    build,
    *,
    once: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Run a windowed report over the decision stream, emitting each window once it closes.

    The watermark trails the latest event time by ``LATENESS``; a window is
    appended to ``output`` when the watermark passes its end, and late rows
    within the allowed lateness are counted before that.
    """
    s = decisions_stream(spark, decisions).withColumn("_event", event_time("ts")).withWatermark("_event", LATENESS)
    w = build(s).writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(w, once, interval).start()


def watermark_of(query: StreamingQuery):
    """The query's current event-time watermark as a naive UTC datetime, or None."""
    import datetime as dt

    prog = query.lastProgress or {}
    wm = (prog.get("eventTime") or {}).get("watermark")
    if not wm:
        return None
    return dt.datetime.strptime(wm[:19], "%Y-%m-%dT%H:%M:%S")
