"""Jobs that compare states of the store or trace what happened to its objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import access as A
from lakegate.operators import mirror as M
from lakegate.operators import tracing as T
from lakegate.plans import inputs as I
from lakegate.plans.catalog import apply_request_batch, catalog
from lakegate.session import fresh_path
from lakegate.sources.snapshots import load_snapshot, save_snapshot


def _published(df: DataFrame, name: str) -> DataFrame:
    path = save_snapshot(df, fresh_path(df.sparkSession, name))
    return load_snapshot(df.sparkSession, path, df.schema)


def _served(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """The distinct allowed requests, with the digest of what each wrote."""
    body = F.when(F.col("action") == "write", F.sha2("content", 256)).alias("body")
    narrow = requests.select("request_id", "ts", "identity_id", "action", "key", body)
    decided = A.decide(narrow, I.identities(spark, tables_dir), I.policy(spark, tables_dir))
    return decided.filter("allowed").select(*narrow.columns).distinct()


def plan_mirror_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps that bring a mirror still holding the inventory up to the store after the request log.

    Folders that only one side has are copied or removed whole, other differing
    objects one by one.
    """
    mirror = catalog(spark, tables_dir, "size", "content")
    store = apply_request_batch(spark, tables_dir)
    differing = _published(M.differing_objects(mirror, store), "differing-objects")
    folders = _published(M.one_sided_folders(differing, I.inventory(spark, tables_dir), store), "one-sided-folders")
    return M.sync_steps(differing, folders)


def lost_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions that someone else overwrote with other content, never having seen them."""
    served = _served(spark, tables_dir, I.requests(spark, tables_dir))
    return T.lost_updates(catalog(spark, tables_dir, "content"), served)


def moved_objects(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Moves and renames, each found as a delete and the earlier write of a copy.

    ``requests`` replaces the request log of ``tables_dir`` if given.
    """
    log = I.requests(spark, tables_dir) if requests is None else requests
    return T.moved_objects(catalog(spark, tables_dir, "content"), _served(spark, tables_dir, log))
