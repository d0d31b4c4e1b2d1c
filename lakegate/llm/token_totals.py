"""Token totals by source, language and tokenizer, kept up to date from batches of changes."""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ("source", "lang", "tokenizer")
ENTRIES = "doc_id long, source string, lang string, tokenizer string, n_docs long, n_tokens long"
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
COMMITS = "batch_id long, attempt string"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """One encoding per Python worker."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def token_counter(path: str | None = None) -> Callable:
    """A column function that counts the tokens of a text with a byte-level rank file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()

    @F.pandas_udf(T.LongType())
    def count(texts: pd.Series) -> pd.Series:
        encode = _encoding(ranks).encode_ordinary
        return texts.map(lambda t: len(encode(t)) if t else 0).astype("int64")

    return count


def create(spark: SparkSession, store: str) -> None:
    """Start an empty store of totals in a new folder."""
    spark.createDataFrame([], COMMITS).write.parquet(f"{store}/commits")


def _committed(spark: SparkSession, store: str) -> dict[int, str]:
    """The attempt that counts for each committed batch: one small row a batch."""
    done = spark.read.schema(COMMITS).parquet(f"{store}/commits")
    return {r["batch_id"]: r["attempt"] for r in done.groupBy("batch_id").agg(F.min("attempt").alias("attempt")).collect()}


def _read(spark: SparkSession, store: str, kind: str, schema: str) -> DataFrame:
    paths = [f"{store}/{kind}/{a}" for a in _committed(spark, store).values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def apply_changes(spark: SparkSession, store: str, batch_id: int, changes: DataFrame) -> bool:
    """Commit one batch; returns False, and changes nothing, if it was committed before.

    ``changes`` has ``doc_id, source, lang, tokenizer, n_tokens``: the new count of
    a document under a tokenizer version, or NULL tokens if the document is gone.
    Each change is written as signed entries: what the document counted for
    until now is taken away, then the new count is added. An insert has nothing
    to take away, a delete nothing to add. Totals are sums of entries, so batches
    only add to them and nothing is rewritten.

    Entries go to a folder of their own for each attempt. One row in the commit
    table then makes them count; of two attempts at one batch only one does.
    Rows without an id or tokenizer are left out. Of several changes to one
    document and tokenizer in a batch, the one with the greatest ``seq`` counts;
    among equals, or without that column, the one with the most tokens.
    """
    if batch_id in _committed(spark, store):
        return False
    key = ["doc_id", "tokenizer"]
    order = [c for c in changes.columns if c == "seq"]
    state = F.struct(*order, "n_tokens", "source", "lang")
    new = changes.filter("doc_id IS NOT NULL AND tokenizer IS NOT NULL").groupBy(*key).agg(F.max(state).alias("s")).select(*key, "s.n_tokens", "s.source", "s.lang")
    columns = ["doc_id", *GROUP, "n_docs", "n_tokens"]
    added = new.filter("n_tokens IS NOT NULL").withColumn("n_docs", F.lit(1)).select(*columns)
    before = _read(spark, store, "entries", ENTRIES).join(new.select(*key), key, "left_semi")
    before = before.groupBy("doc_id", *GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    taken = before.filter("n_docs > 0").withColumns({c: -F.col(c) for c in ("n_docs", "n_tokens")}).select(*columns)
    attempt = uuid.uuid4().hex
    added.union(taken).write.parquet(f"{store}/entries/{attempt}")
    entries = spark.read.schema(ENTRIES).parquet(f"{store}/entries/{attempt}")
    delta = entries.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    delta.write.parquet(f"{store}/totals/{attempt}")
    spark.createDataFrame([(batch_id, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{store}/commits")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of each source, language and tokenizer, from the batches' totals alone."""
    deltas = _read(spark, store, "totals", TOTALS).groupBy(*GROUP)
    return deltas.agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).filter("n_docs > 0")
