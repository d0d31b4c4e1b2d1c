"""Erasure requests: every table written anew without the people who asked to be forgotten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import erasure as E
from lakegate.plans import inputs as I
from lakegate.session import fresh_path
from lakegate.sources.snapshots import save_snapshot
from lakegate.sources.tables import read_table

ERASED_FROM = ("identities", "auth_events", "object_inventory", "body_digests", "access_requests", "record_requests")


def erase_identities(spark: SparkSession, tables_dir: str, identity_ids: Sequence[str] | None = None, out: str | None = None) -> DataFrame:
    """Write six tables anew without the given identities (default: the disabled ones).

    The new tables go to the folder ``out``, named like the old ones, so the next
    job can read that folder; the old tables stay as they are. Each new table is
    searched once more and ``NotErased`` is raised if anything is left. Returns how
    many rows each table had and lost, repeated copies included.
    """
    identities, policy = I.identities(spark, tables_dir), I.policy(spark, tables_dir)
    chosen = F.col("status") == "disabled"
    if identity_ids is None:
        erased = identities.filter(chosen).select("identity_id")
    else:
        erased = spark.createDataFrame([(i,) for i in identity_ids], "identity_id string")
    root = out or fresh_path(spark, "erased")
    # Kept apart from the tables: the new identity table no longer knows these people.
    who = fresh_path(spark, "erased-ids")
    save_snapshot(erased.distinct(), f"{who}/ids")
    erased = spark.read.schema("identity_id string").parquet(f"{who}/ids")
    save_snapshot(E.erased_addresses(identities, erased), f"{who}/addresses")
    addresses = spark.read.schema("email string").parquet(f"{who}/addresses")
    counts = []
    for name in ERASED_FROM:
        table = read_table(spark, tables_dir, name)
        save_snapshot(E.mark_erased(table, erased, addresses, policy).filter("NOT erased").drop("erased"), f"{root}/{name}.parquet")
        kept = spark.read.schema(table.schema).parquet(f"{root}/{name}.parquet")
        left = E.mark_erased(kept, erased, addresses, policy).agg(F.count("*"), F.count_if("erased")).first()
        if left[1]:
            raise E.NotErased(f"{name}: {left[1]} rows of erased identities are left")
        before = table.count()
        counts.append((name, before, before - left[0]))
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_removed long")
