"""Scan a directory tree of files into an ``objects`` table.

Spark's ``binaryFile`` source hides names starting with '.' or '_', so it
is not a full inventory. This scan lists the tree itself, entirely in
tasks: it expands the tree breadth-first, one level per job, until there
are enough directories to keep every task busy (so one huge subtree is
split into its subfolders), then lists the remaining subtrees recursively
in parallel. A final stage, repartitioned by path, reads the bodies.
Listing uses ``pyarrow.fs``, which understands local paths and
object-store URIs alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)
OBJECTS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)


def _fs(root: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(root)


def _mtime(info) -> pd.Timestamp:
    return pd.Timestamp(info.mtime_ns, unit="ns").floor("us")


ENTRIES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)


def _list_children(root: str):
    """Immediate children of each directory: files and subdirectories."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, _ = _fs(root)
        for pdf in batches:
            rows = []
            for path in pdf["path"]:
                for i in filesystem.get_file_info(fs.FileSelector(path, recursive=False)):
                    if i.type == fs.FileType.Directory:
                        rows.append((i.path, True, None, None))
                    elif i.type == fs.FileType.File:
                        rows.append((i.path, False, i.size, _mtime(i)))
            yield pd.DataFrame(rows, columns=["path", "is_dir", "size", "modified_at"])

    return run


def _list_entries(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, _ = _fs(root)
        for pdf in batches:
            rows = []
            for path, is_dir in zip(pdf["path"], pdf["is_dir"]):
                infos = (
                    filesystem.get_file_info(fs.FileSelector(path, recursive=True))
                    if is_dir
                    else filesystem.get_file_info([path])
                )
                rows.extend((i.path, i.size, _mtime(i)) for i in infos if i.type == fs.FileType.File)
            yield pd.DataFrame(rows, columns=["path", "size", "modified_at"])

    return run


def _read_bodies(root: str, base: str, with_content: bool):
    cut = len(base.rstrip("/")) + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, _ = _fs(root)
        for pdf in batches:
            bodies = []
            for path in pdf["path"]:
                if with_content:
                    with filesystem.open_input_stream(path) as f:
                        bodies.append(f.read())
                else:
                    bodies.append(None)
            yield pd.DataFrame(
                {
                    "key": [p[cut:] for p in pdf["path"]],
                    "size": pdf["size"],
                    "content": bodies,
                    "modified_at": pdf["modified_at"],
                }
            )

    return run


def scan_objects(
    spark: SparkSession, root: str, with_content: bool = True, parallelism: int | None = None, max_levels: int = 8
) -> DataFrame:
    """Every regular file below ``root`` as ``key, size, content, modified_at``.

    Keys are paths relative to ``root`` with '/' separators, exactly as
    stored (no percent-encoding, no Unicode normalization). Empty files and
    hidden names are included.
    """
    from lakegate.session import scratch_root

    scratch_root(spark)  # each listed level is checkpointed there
    _, base = _fs(root)
    n = parallelism or spark.sparkContext.defaultParallelism
    frontier = spark.createDataFrame([(base,)], "path string")
    files = []
    for _ in range(max_levels):
        listed = frontier.repartition(max(1, n), "path").mapInPandas(_list_children(root), ENTRIES).checkpoint()
        files.append(listed.filter(~F.col("is_dir")).select("path", "size", "modified_at"))
        frontier = listed.filter(F.col("is_dir")).select("path")
        dirs = frontier.limit(4 * n).count()
        if dirs == 0 or dirs >= 4 * n:
            break
    rest = frontier.select("path", F.lit(True).alias("is_dir")).repartition(max(1, n), "path")
    files.append(rest.mapInPandas(_list_entries(root), LISTING))
    listing = files[0]
    for f in files[1:]:
        listing = listing.unionByName(f)
    return listing.repartition(n, "path").mapInPandas(_read_bodies(root, base, with_content), OBJECTS)
