"""Read the raw tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakegate.schemas import TABLES


class SchemaMismatch(ValueError):
    """A table's stored schema differs from its declared one."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_table(spark: SparkSession, tables_dir: str, name: str, *, check: bool = True) -> DataFrame:
    """Read ``name`` from ``tables_dir`` and verify it against the declared schema.

    The check compares column names and types (nullability is not part of a
    Parquet file's guarantees) and raises ``SchemaMismatch`` before any job runs,
    so a producer that changes a column type fails loudly instead of being
    silently cast.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    declared = TABLES.get(name)
    if check and declared is not None:
        if _shape(df.schema) != _shape(declared):
            raise SchemaMismatch(f"{name}: stored {_shape(df.schema)} != declared {_shape(declared)}")
    return df
