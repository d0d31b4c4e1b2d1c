"""A catalog table that a request stream updates.

The table is a published base, a snapshot with one row per stored object, and the
changes appended beside it since. From time to time an ordinary batch job folds
the changes into a new base. Readers that can do without the last changes need
the base alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.operators import mutations as M
from lakegate.session import fresh_path
from lakegate.sources.snapshots import save_snapshot
from lakegate.streaming import changelog as CL

MUTATION = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)
CATALOG = "key string, size long, content binary, request_id long"
# The last change of each key that went into a base, deletes included.
APPLIED = "key string, ts timestamp_ntz, request_id long"
BASES = "number long, path string"


class FoldMismatch(RuntimeError):
    """A new base differs from what readers saw before it; it is not published."""


def _publish(spark: SparkSession, root: str, number: int, path: str) -> None:
    CL.create(spark, f"{path}/changes", MUTATION)
    spark.createDataFrame([(number, path)], BASES).coalesce(1).write.mode("append").parquet(f"{root}/bases")


def create_table(spark: SparkSession, root: str, catalog: DataFrame) -> None:
    """Publish the first base (``key, size, content``) of a new table at ``root``."""
    path = fresh_path(spark, "base")
    save_snapshot(catalog.select("key", "size", "content", F.lit(None).cast("long").alias("request_id")), f"{path}/catalog", sort_by=["key"])
    save_snapshot(spark.createDataFrame([], APPLIED), f"{path}/applied")
    _publish(spark, root, 0, path)


def published(spark: SparkSession, root: str) -> Row:
    """The number and path of the base published last."""
    return spark.read.schema(BASES).parquet(f"{root}/bases").orderBy(F.desc("number"), "path").first()


def read_base(spark: SparkSession, root: str) -> DataFrame:
    """The catalog as of the last fold."""
    return spark.read.schema(CATALOG).parquet(f"{published(spark, root).path}/catalog")


def _pending(spark: SparkSession, path: str) -> DataFrame:
    """The last change of each key since the base, unless the base holds a later one."""
    changes = CL.latest(spark.read.schema(MUTATION).parquet(f"{path}/changes"), "key", ["ts", "request_id"])
    applied = spark.read.schema(APPLIED).parquet(f"{path}/applied").select("key", F.struct("ts", "request_id").alias("_done"))
    newer = F.col("_done").isNull() | (F.struct("ts", "request_id") > F.col("_done"))
    return changes.join(applied, "key", "left").filter(newer).drop("_done")


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with all changes up to now."""
    path = published(spark, root).path
    return M.apply_winners(spark.read.schema(CATALOG).parquet(f"{path}/catalog"), _pending(spark, path))


def append_changes(spark: SparkSession, root: str, winners: DataFrame) -> None:
    """Add one batch's winning write or delete of each key beside the base."""
    winners.select(*MUTATION.names).write.mode("append").parquet(f"{published(spark, root).path}/changes")


def _digest(catalog: DataFrame) -> Row:
    """A count and sums over all rows that differ when any row does."""
    rows = [F.xxhash64(F.lit(seed), "key", "size", "content", "request_id", F.col("content").isNull()) for seed in (1, 2)]
    return catalog.agg(F.count("*"), *[F.sum(r.cast("decimal(20,0)")) for r in rows]).first()


def fold(spark: SparkSession, root: str) -> None:
    """Fold all changes into a new base, and publish it if readers see the same rows.

    Run it when no batch is being written, as ``start_apply`` does between two
    batches. A fold that is cut off leaves the old base and its changes in place,
    and the next one starts anew.
    """
    now = published(spark, root)
    before, path = read_catalog(spark, root), fresh_path(spark, "base")
    save_snapshot(before, f"{path}/catalog", sort_by=["key"])
    applied = spark.read.schema(APPLIED).parquet(f"{now.path}/applied")
    done = applied.unionByName(_pending(spark, now.path).select("key", "ts", "request_id"))
    save_snapshot(CL.latest(done, "key", ["ts", "request_id"]), f"{path}/applied")
    if _digest(before) != _digest(spark.read.schema(CATALOG).parquet(f"{path}/catalog")):
        raise FoldMismatch(f"{path} differs from {now.path} with its changes")
    _publish(spark, root, now.number + 1, path)
