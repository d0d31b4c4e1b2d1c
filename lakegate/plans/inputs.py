"""Shared inputs of the jobs: raw tables and the compiled policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegate.operators.policy import compile_policy_rows, policy_frame
from lakegate.sources.tables import read_table, table_path

# Validated policies by rules-file version, so a session running many jobs
# compiles each version of the rules once. A changed file (size or
# modification time) is compiled and validated again.
_compiled: dict[tuple, list[tuple]] = {}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _version(path: str) -> tuple | None:
    try:
        from pyarrow import fs

        filesystem, p = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
        info = filesystem.get_file_info(p)
        if info.type == fs.FileType.NotFound:
            return None
        # A store that reports no size or time for a folder gives no version: its rules are compiled each time.
        return None if info.size is None or info.mtime_ns is None else (path, info.size, info.mtime_ns)
    except Exception:
        return None


def policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated policy (one row per zone) compiled from ``access_rules``."""
    version = _version(table_path(tables_dir, "access_rules"))
    rows = _compiled.get(version) if version is not None else None
    if rows is None:
        rows = compile_policy_rows(read_table(spark, tables_dir, "access_rules"))
        if version is not None:
            _compiled[version] = rows
    return policy_frame(spark, rows)


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_requests")


def identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "identities")


def inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "object_inventory")
