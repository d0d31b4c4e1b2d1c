"""Prepare a corpus for training: the stages from raw documents to packed sequences.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm import languages, lines, packing, secrets, simhash
from lakegate.llm.common import fold_group, small_batches, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fit none of the languages learned from the labelled ones."""
    small_batches(spark)
    models = languages.train(docs.filter(F.coalesce(fold_group() != 2, F.lit(True))))
    return languages.identify(docs, models).filter("accepted").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line, and documents that had no others."""
    small_batches(spark)
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    small_batches(spark)
    return simhash.keep_one_per_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    small_batches(spark)
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    small_batches(spark)
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, writing each stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
