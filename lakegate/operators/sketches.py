"""Approximate answers with stated error bounds.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``); the
  relative standard deviation is chosen so the stated bound is several
  standard deviations wide.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``);
  accuracy A bounds the rank error by n / A and always returns a value
  present in the data.
* Heavy hitters are counted exactly: Spark adds up each task's rows per key
  before the shuffle and can spill, so no sketch is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(keys: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of rows, with their exact counts as ``requests``.

    ``keys`` has one column, ``key``, with no NULLs.
    """
    counts = keys.groupBy("key").count()
    total = counts.agg(F.sum("count").alias("_n"))
    found = counts.crossJoin(F.broadcast(total)).filter(F.col("count") / F.col("_n") >= share)
    return found.select("key", F.col("count").cast("double").alias("requests"))
