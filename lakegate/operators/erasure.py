"""Erase people from every table that names them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.operators.access import attach_policy
from lakegate.operators.audits import normalized_email
from lakegate.operators.joins import lookup


class NotErased(RuntimeError):
    """A rewritten table still holds rows of an erased identity."""


def erased_addresses(identities: DataFrame, erased: DataFrame) -> DataFrame:
    """Normalized addresses (``email``) of erased identities that no remaining identity has."""
    gone = erased.select("identity_id", F.lit(True).alias("_gone"))
    known = identities.select("identity_id", normalized_email("email").alias("email")).filter("email IS NOT NULL")
    flagged = known.join(gone, "identity_id", "left").groupBy("email").agg(F.bool_and(F.coalesce("_gone", F.lit(False))).alias("all_gone"))
    return flagged.filter("all_gone").select("email")


def mark_erased(table: DataFrame, erased: DataFrame, addresses: DataFrame, policy: DataFrame) -> DataFrame:
    """Add ``erased``: true for rows that an erased identity made, or that lie in its folder.

    The columns of the table decide which rules apply: ``identity_id`` must equal
    an erased id exactly, the owner of ``key`` likewise, and a row with an
    ``email`` but no id goes if its normalized address is one of ``addresses``.
    """
    columns, rules = table.columns, []

    def found(df: DataFrame, named: DataFrame, on: str) -> DataFrame:
        flag = f"_by_{on}"
        rules.append(F.coalesce(flag, F.lit(False)))
        return lookup(df, named.toDF(on).withColumn(flag, F.lit(True)), on)

    ids = erased.select("identity_id").distinct()
    if "identity_id" in columns:
        table = found(table, ids, "identity_id")
    if "key" in columns:
        table = found(attach_policy(table, policy, names=("_zone", "_owner", "_path")), ids, "_owner")
    if "email" in columns:
        anonymous = F.when(F.col("identity_id").isNull(), normalized_email("email"))
        table = found(table.withColumn("_email", anonymous), addresses, "_email")
    flag: Column = rules[0]
    for rule in rules[1:]:
        flag = flag | rule
    return table.select(*columns, flag.alias("erased"))
