"""What the corpus operators share: reading, written intermediate tables, text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.session import fresh_path
from lakegate.sources.tables import table_path


def small_batches(spark: SparkSession) -> None:
    """Handle texts a few megabytes at a time, so that the memory of executors stays small.

    Sets the session's batch size for Python workers and the size of the row
    groups that Parquet writers hold in memory; jobs over texts call it first.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    spark.conf.set("parquet.block.size", str(16 << 20))


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table, or only the named columns of it."""
    small_batches(spark)
    df = spark.read.parquet(table_path(tables_dir, "documents"))
    return df.select(*columns) if columns else df


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch root and read it back.

    This cuts the lineage (a lost executor never repeats the work above it)
    and lets several later steps read a result that was computed once.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def fold_group(doc_id: str = "doc_id") -> Column:
    """crc32 of the id as text, modulo 4: group 2 is held out from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 4
