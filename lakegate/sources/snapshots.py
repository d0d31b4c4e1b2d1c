"""Catalog snapshots: immutable Parquet folders.

A snapshot is written once, into a folder that must not exist yet, and
never overwritten: reading a Parquet folder while overwriting it destroys
it, so every new state of a catalog goes to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def save_snapshot(
    df: DataFrame,
    path: str,
    *,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
) -> str:
    """Write ``df`` to ``path``; fails when ``path`` already holds data.

    With ``partition_by=["zone"]``, rows whose zone is NULL land in Spark's
    default partition, the catch-all for keys no rule covers, and read back
    as NULL. Sorting within each task by (zone, key) keeps one open file per
    task and gives each file tight key ranges, so prefix filters skip row
    groups when the snapshot is read.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def load_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a snapshot back, with the saved schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def save_objects(objects: DataFrame, path: str) -> str:
    """Save an objects catalog as a snapshot partitioned by zone (classify it first).

    A catalog without a ``zone`` column is saved unpartitioned.
    """
    part = ["zone"] if "zone" in objects.columns else None
    order = ["zone", "key"] if part else ["key"]
    return save_snapshot(objects, path, partition_by=part, sort_by=order)


def load_objects(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reload a catalog snapshot written by ``save_objects``."""
    return load_snapshot(spark, path, schema)
