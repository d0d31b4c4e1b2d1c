"""Changes that a stream appends to a plain Parquet table, one row per key and batch.

A batch that is repeated after a failure appends its rows again. They are equal
to the first ones, so the latest row of each key is the same with or without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def create(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Make sure that the table can be read before its first batch."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def latest(changes: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The row of each key that comes last by ``order``."""
    others = [c for c in changes.columns if c != key]
    return changes.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_r")).select(key, "_r.*")
