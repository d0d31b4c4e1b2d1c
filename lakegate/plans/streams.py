"""Streaming jobs run to completion over the logs of a folder.

Each job streams the log files of ``tables_dir`` with a fresh checkpoint
under the scratch root, processes everything available, and returns the
maintained table. Pointing the same functions in ``lakegate.streaming``
at a landing folder with a long-lived checkpoint runs them continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import catalog as C
from lakegate.plans import inputs as I
from lakegate.session import fresh_path
from lakegate.streaming import catalog_table as CT
from lakegate.streaming import jobs as J


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _decisions(spark: SparkSession, tables_dir: str) -> str:
    root = fresh_path(spark, "decisions")
    _run(J.start_authorize(spark, tables_dir, f"{root}/table", f"{root}/_checkpoint", I.identities(spark, tables_dir), I.policy(spark, tables_dir)))
    return f"{root}/table"


def authorize_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide the request log as a stream and return the appended decision table."""
    return J.read_decisions(spark, _decisions(spark, tables_dir))


def apply_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the catalog from the request stream; returns the catalog after the stream."""
    root = fresh_path(spark, "catalog-stream")
    CT.create_table(spark, f"{root}/table", C.distinct_objects(I.inventory(spark, tables_dir), "size", "content"))
    _run(J.start_apply(spark, tables_dir, f"{root}/table", f"{root}/_checkpoint", I.identities(spark, tables_dir), I.policy(spark, tables_dir)))
    return CT.read_catalog(spark, f"{root}/table")


def stream_catalog_compaction(spark: SparkSession, tables_dir: str, arrivals: int = 4, fold_every: int = 2) -> DataFrame:
    """Keep the catalog from the request stream, fold its changes midway and at the end, and return the last base.

    The log is first laid out as files in order of arrival, which the stream reads
    in ``arrivals`` batches. A fold follows every ``fold_every`` of them.
    """
    root = fresh_path(spark, "catalog-folded")
    log = I.requests(spark, tables_dir)
    files = arrivals * max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // arrivals)
    log.repartitionByRange(files, "received_at", "request_id").write.parquet(f"{root}/log/access_requests.parquet")
    CT.create_table(spark, f"{root}/table", C.distinct_objects(I.inventory(spark, tables_dir), "size", "content"))
    _run(
        J.start_apply(
            spark, f"{root}/log", f"{root}/table", f"{root}/_checkpoint", I.identities(spark, tables_dir), I.policy(spark, tables_dir),
            max_files_per_trigger=files // arrivals, fold_every=fold_every,
        )
    )
    CT.fold(spark, f"{root}/table")
    return CT.read_base(spark, f"{root}/table")


def records_apply_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the record-call stream to the record table; returns the table after the stream."""
    root = fresh_path(spark, "records-stream")
    records = I.table(spark, tables_dir, "records")
    _run(J.start_records(spark, tables_dir, f"{root}/table", f"{root}/_checkpoint", records, I.identities(spark, tables_dir)))
    return J.read_records_table(spark, records.select("id", "content"), f"{root}/table")


def signin_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep every identity's sign-in state from the sign-in log stream."""
    root = fresh_path(spark, "signin-stream")
    _run(J.start_signin_state(spark, tables_dir, f"{root}/table", f"{root}/_checkpoint"))
    return J.read_signin_state(spark, f"{root}/table")


def _windowed(spark: SparkSession, tables_dir: str, build, width: str) -> DataFrame:
    decisions = _decisions(spark, tables_dir)
    root = fresh_path(spark, "windows")
    q = J.start_windowed(spark, decisions, f"{root}/closed", f"{root}/_checkpoint", build)
    _run(q)
    closed = spark.read.parquet(f"{root}/closed")
    # Windows the watermark has not passed yet are still open: report their
    # current counts from the decision table so the result covers the log.
    wm = J.watermark_of(q)
    batch = build(J.with_event_time(J.read_decisions(spark, decisions)))
    end = F.col("window_start") + F.expr(f"INTERVAL {width}")
    open_now = batch if wm is None else batch.filter(end > F.lit(wm))
    return closed.unionByName(open_now)


def request_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute request counts by zone and decision from the request stream."""
    return _windowed(spark, tables_dir, J.window_counts, "5 minutes")


def denial_burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callers with 20 or more denied requests in a ten-minute window."""
    return _windowed(spark, tables_dir, J.denial_bursts, "10 minutes")
