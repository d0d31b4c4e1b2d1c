"""Compare two catalogs and plan the steps that make one equal the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.functions.keys import folder_prefixes


def _parent(path: str) -> Column:
    """The innermost folder that holds a key or folder, NULL at the top."""
    return F.try_element_at(folder_prefixes(path), F.lit(-1))


def differing_objects(mirror: DataFrame, store: DataFrame) -> DataFrame:
    """Keys whose object must be copied from ``store`` to ``mirror`` or removed there.

    Both have distinct ``key`` with ``size`` and ``content``. Bodies are compared
    by their SHA-256, so they stay where they are read. Returns ``op`` (copy or
    remove), ``key``, ``size`` of the object copied or removed, and ``alone``:
    whether the other side has no such key.
    """
    of = lambda df, side: df.select("key", F.struct("size", F.sha2("content", 256)).alias(side), F.col("size").alias(f"{side}_size"))
    both = of(mirror, "held").join(of(store, "wanted"), "key", "full_outer").filter(~F.col("held").eqNullSafe(F.col("wanted")))
    copied = F.col("wanted").isNotNull()
    return both.select(
        F.when(copied, "copy").otherwise("remove").alias("op"),
        "key",
        F.when(copied, F.col("wanted_size")).otherwise(F.col("held_size")).alias("size"),
        (F.col("held").isNull() | F.col("wanted").isNull()).alias("alone"),
    )


def one_sided_folders(differing: DataFrame, mirror: DataFrame, store: DataFrame) -> DataFrame:
    """Folders with keys on one side only: ``op, folder, objects, bytes``, at every depth.

    Such a folder holds nothing but keys that the other side lacks, so only the
    folders of those keys are looked up.
    """
    alone = differing.filter("alone").select("op", F.explode(folder_prefixes("key")).alias("folder"), "size")
    alone = alone.groupBy("op", "folder").agg(F.count("*").alias("objects"), F.sum("size").alias("bytes"))
    known = [
        other.select(F.lit(op).alias("op"), F.explode(folder_prefixes("key")).alias("folder")).distinct()
        for op, other in (("copy", mirror), ("remove", store))
    ]
    return alone.join(known[0].union(known[1]), ["op", "folder"], "left_anti")


def sync_steps(differing: DataFrame, folders: DataFrame) -> DataFrame:
    """The fewest steps of whole folders and single objects: ``op, path, objects, bytes``.

    ``folders`` are those with keys on one side only. The outermost of them are
    copied or removed whole; differing keys outside them one by one.
    """
    inside = folders.select("op", F.col("folder").alias("parent"))
    outermost = folders.withColumn("parent", _parent("folder")).join(inside, ["op", "parent"], "left_anti")
    single = differing.withColumn("parent", _parent("key")).join(inside, ["op", "parent"], "left_anti")
    return outermost.select(F.concat("op", F.lit("_folder")).alias("op"), F.col("folder").alias("path"), "objects", "bytes").unionByName(
        single.select(F.concat("op", F.lit("_object")).alias("op"), F.col("key").alias("path"), F.lit(1).cast("bigint").alias("objects"), F.col("size").alias("bytes"))
    )
