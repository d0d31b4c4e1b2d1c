"""Joins of large logs to lookup tables, and proven row bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows without a key are spread over this many join keys.
NULL_PARTS = 4096


def mark_bounded(df: DataFrame, rows: int) -> DataFrame:
    """Record on this DataFrame object that it holds at most ``rows`` rows.

    Used for tables whose size was proven when they were made (the compiled
    policy); derived DataFrames do not inherit the mark.
    """
    df._lakegate_max_rows = rows
    return df


def is_local(df: DataFrame) -> bool:
    """True for a table whose row bound was proven when it was made."""
    return getattr(df, "_lakegate_max_rows", None) is not None


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup(fact: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Left join ``fact`` to ``dim`` (unique on ``on``), reading each side once.

    There is one plan for all sizes. Spark broadcasts ``dim`` while its size is
    below the session's threshold. Beyond that both sides are shuffled: rows of
    ``fact`` without a key, which match nothing, get a second key made from
    their other columns and so spread over all partitions, and adaptive
    execution splits the partition of a busy key.
    """
    kinds = ("bigint", "int", "string", "timestamp_ntz", "timestamp", "date")
    others = [c for c, kind in fact.dtypes if kind in kinds and c != on][:4]
    if fact.isStreaming or not others:
        return fact.join(dim, on, "left")
    part = F.when(F.col(on).isNull(), F.pmod(F.xxhash64(*others), F.lit(NULL_PARTS))).otherwise(F.lit(0))
    spread = fact.withColumn("_part", part)
    # Zero for every key, but not a constant: Spark would leave a constant out of the join keys.
    zero = F.pmod(F.xxhash64(on), F.lit(1))
    return spread.join(dim.withColumn("_part", zero), [on, "_part"], "left").drop("_part")
