"""Streaming readers for the request, sign-in and record-call logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegate.schemas import ACCESS_REQUESTS, AUTH_EVENTS, RECORD_REQUESTS

SCHEMAS = {"access_requests": ACCESS_REQUESTS, "auth_events": AUTH_EVENTS, "record_requests": RECORD_REQUESTS}


def read_log_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``.

    Both files and folders of part files are read if they are named
    ``<table>.parquet`` or ``<table>-<anything>.parquet``, oldest first, with the
    declared schema (no inference), so a folder can hold the other tables too
    and new arrivals can be dropped next to old ones.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}{{,-*}}.parquet")
