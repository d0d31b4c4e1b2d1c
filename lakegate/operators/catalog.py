"""Catalog operators: distinct objects, listings, folder and zone usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.functions.keys import first_segment, folder_prefixes


def distinct_objects(inventory: DataFrame, *columns: str) -> DataFrame:
    """One row per key: repeated listing rows are identical copies and count once.

    De-duplicating on ``key`` alone leaves the rows hash-partitioned and
    sorted by key, so a following join or aggregation on ``key`` reuses that
    shuffle instead of moving the object bodies a second time.
    """
    cols = ["key", *[c for c in columns if c != "key"]]
    if len(cols) == 1:
        return inventory.select("key").distinct()
    return inventory.select(*cols).dropDuplicates(["key"])


def list_objects(objects: DataFrame, prefix: str) -> DataFrame:
    """Objects whose key starts with ``prefix`` byte for byte, at any depth.

    The literal prefix is pushed to the Parquet scan as ``StringStartsWith``.
    """
    return objects.filter(F.col("key").startswith(prefix))


def _children(objects: DataFrame, prefix: str) -> DataFrame:
    rest = F.col("key").substr(F.lit(len(prefix) + 1), F.lit(1 << 30))
    under = list_objects(objects, prefix).filter(F.length("key") > len(prefix))
    is_file = F.instr(rest, "/") == 0
    return under.select(
        F.when(is_file, rest).otherwise(F.substring_index(rest, "/", 1)).alias("name"),
        F.when(is_file, F.lit("file")).otherwise(F.lit("folder")).alias("kind"),
        F.when(is_file, F.col("size")).alias("size"),
    )


def list_folder(objects: DataFrame, prefix: str) -> DataFrame:
    """Immediate children of ``prefix``: files with sizes, subfolders collapsed.

    Grouping by (name, kind) also collapses repeated listing rows, so the
    raw inventory can be passed directly; the aggregation pre-aggregates on
    the map side, so a folder with millions of keys costs one row per task.
    """
    if not prefix.endswith("/"):
        raise ValueError("a folder prefix ends with '/'")
    return _children(objects, prefix).groupBy("name", "kind").agg(F.max("size").alias("size"))


def list_folder_page(objects: DataFrame, prefix: str, page_size: int = 1000, after: tuple[str, str] | None = None) -> DataFrame:
    """One page of ``list_folder`` in (name, kind) order, starting after a token.

    ``after`` is the (name, kind) of the previous page's last row, which is
    also the continuation token. Each page is a distributed top-k
    (``TakeOrderedAndProject``): every task keeps its first ``page_size``
    rows, so no task or driver ever holds the whole listing.
    """
    if after is not None:
        # Keys before the token belong to earlier pages; the scan skips them.
        objects = objects.filter(F.col("key") >= prefix + after[0])
    listing = list_folder(objects, prefix)
    if after is not None:
        name, kind = after
        listing = listing.filter((F.col("name") > name) | ((F.col("name") == name) & (F.col("kind") > kind)))
    return listing.orderBy("name", "kind").limit(page_size)


def folder_sizes(objects: DataFrame) -> DataFrame:
    """Objects and bytes below every folder, at every depth.

    Each key contributes one row per folder above it (its prefixes ending in
    '/', the key itself excluded); the aggregation pre-aggregates per task,
    so a folder holding most of the store is still one row per task.
    """
    per = objects.select(F.explode(folder_prefixes("key")).alias("folder"), "size")
    return per.groupBy("folder").agg(
        (F.length("folder") - F.length(F.replace(F.col("folder"), F.lit("/"), F.lit("")))).cast("int").alias("depth"),
        F.count(F.lit(1)).alias("objects"),
        F.sum("size").alias("bytes"),
    )


def zone_usage(classified: DataFrame) -> DataFrame:
    """Objects, bytes, distinct owners and folder markers per zone (NULL zone included)."""
    return classified.groupBy("zone").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size").alias("bytes"),
        F.countDistinct("owner_id").alias("owners"),
        F.count_if(F.col("key").endswith("/")).alias("markers"),
    )


def owner_usage(classified: DataFrame, identities: DataFrame) -> DataFrame:
    """Objects and bytes per (owner_id, zone), and whether the owner is a known identity."""
    per = (
        classified.filter(F.col("owner_id").isNotNull())
        .groupBy("owner_id", "zone")
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("size").alias("bytes"))
    )
    raw = identities.select(F.col("identity_id").alias("owner_id"), F.lit(True).alias("_known"))
    known = raw.distinct()
    return per.join(known, "owner_id", "left").select(
        "owner_id", "zone", "objects", "bytes", F.coalesce("_known", F.lit(False)).alias("known")
    )


def unmanaged_objects(classified: DataFrame) -> DataFrame:
    """Objects no rule covers, by first key segment."""
    return (
        classified.filter(F.col("zone").isNull())
        .groupBy(first_segment("key").alias("segment"))
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("size").alias("bytes"))
    )


def size_bucket(size) -> F.Column:
    """0 for size 0, else floor(log2(size)) + 1, computed exactly from the binary length."""
    s = F.col(size) if isinstance(size, str) else size
    return F.when(s <= 0, F.lit(0)).otherwise(F.length(F.bin(s))).cast("int")


def object_size_histogram(classified: DataFrame) -> DataFrame:
    """Objects and bytes per zone and power-of-two size bucket."""
    return classified.groupBy("zone", size_bucket("size").alias("bucket")).agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").alias("bytes")
    )


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, salt_buckets: int = 256) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered ``rank``.

    Two stages keep a big group (one zone may hold most of the store) from
    landing in one task: first rank within (group, salt), where the salt is
    a hash of the row, and keep k candidates per salt; then rank the at most
    ``salt_buckets * k`` candidates of each group.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
    stage1 = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
        .filter(F.col("_r") <= k)
        .drop("_salt", "_r")
    )
    return stage1.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int")).filter(
        F.col("rank") <= k
    )
