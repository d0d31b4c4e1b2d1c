"""Record-table jobs: authorization, CRUD, replay and audits of record calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import records as R
from lakegate.plans import inputs as I
from lakegate.session import fresh_path
from lakegate.sources.snapshots import save_snapshot


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.table(spark, tables_dir, "records")


def _calls(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return R.distinct_calls(I.table(spark, tables_dir, "record_requests"), *cols)


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return spark.read.parquet(save_snapshot(df, fresh_path(spark, name), sort_by=["id"]))


def authorize_records(spark: SparkSession, tables_dir: str, allow: tuple[str, ...] = ("guest",)) -> DataFrame:
    """Decide every distinct record call with the guest-only rule."""
    calls = _calls(spark, tables_dir, "identity_id", "op")
    return R.authorize_records(calls, I.identities(spark, tables_dir), allow).select("op_id", "op", "principal", "allowed", "reason")


def record_access_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = authorize_records(spark, tables_dir)
    return d.groupBy("op", "principal", "allowed").agg(F.count(F.lit(1)).alias("requests"))


def record_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = _calls(spark, tables_dir, "identity_id", "op", "ts", "record_id")
    d = R.authorize_records(calls, I.identities(spark, tables_dir))
    return d.groupBy(F.to_date("ts").alias("day"), "op", "allowed").agg(
        F.count(F.lit(1)).alias("calls"), F.countDistinct("record_id").alias("distinct_records")
    )


def create_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = R.create_records(_records(spark, tables_dir), _calls(spark, tables_dir, "ts", "op", "record_id", "content"))
    return _publish(spark, out, "records-created")


def update_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = R.update_records(_records(spark, tables_dir), _calls(spark, tables_dir, "ts", "op", "record_id", "content"))
    return _publish(spark, out, "records-updated")


def delete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = R.delete_records(_records(spark, tables_dir), _calls(spark, tables_dir, "op", "record_id"))
    return _publish(spark, out, "records-deleted")


def get_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.get_records(_records(spark, tables_dir), _calls(spark, tables_dir, "op", "record_id"))


def list_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir).select("id", "content")


def records_apply(spark: SparkSession, tables_dir: str, allow: tuple[str, ...] = ("guest",)) -> DataFrame:
    """Replay allowed record calls onto the table; publish it and the rejected calls.

    The rejected calls (denied, or an unknown op) are written beside the new
    table with their reason, in a folder named ``rejected``.
    """
    calls = _calls(spark, tables_dir, "ts", "identity_id", "op", "record_id", "content")
    d = R.authorize_records(calls, I.identities(spark, tables_dir), allow)
    out_dir = fresh_path(spark, "records-applied")
    save_snapshot(d.filter(~F.col("allowed")).select("op_id", "ts", "identity_id", "op", "record_id", "reason"), f"{out_dir}/rejected")
    table = R.replay(_records(spark, tables_dir), d.filter(F.col("allowed")))
    return spark.read.parquet(save_snapshot(table, f"{out_dir}/table", sort_by=["id"]))


def record_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside malformed record calls with the first problem; valid calls pass on."""
    calls = _calls(spark, tables_dir, "ts", "received_at", "identity_id", "op", "record_id", "content")
    checked = R.validate_calls(calls)
    out_dir = fresh_path(spark, "record-calls-checked")
    save_snapshot(checked.filter(F.col("problem").isNull()).drop("problem"), f"{out_dir}/valid")
    path = save_snapshot(checked.filter(F.col("problem").isNotNull()).select("op_id", "op", "record_id", "problem"), f"{out_dir}/quarantine")
    return spark.read.parquet(path)


def duplicate_creates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.duplicate_creates(_records(spark, tables_dir), _calls(spark, tables_dir, "ts", "op", "record_id"))


def missing_record_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.missing_record_calls(_records(spark, tables_dir), _calls(spark, tables_dir, "op", "record_id"))
