"""Near-duplicate documents by SimHash, with a self-join of the fingerprints' binary trie."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.common import read_documents, unused, written
from lakegate.llm.components import connected

BITS = 64
SEED = 42
# Shingles whose bits are summed at once, so a very long text needs little memory.
CHUNK = 1 << 15
# Trie levels crossed by one join; a node has at most 2 ** STRIDE children there.
STRIDE = 11


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash over word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set
    when it is set in over half of the shingles' XXH64 values. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for at in range(0, n, CHUNK):
        end = min(n, at + CHUNK)
        runs = zip(*(words[at + k : end + k] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        h = np.fromiter((digest(join(r), SEED) for r in runs), np.uint64, end - at)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle_words: int):
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return run


def _rotated(value: str, left: int) -> Column:
    """The 64 bits of a column turned left."""
    if left % BITS == 0:
        return F.col(value)
    return F.shiftleft(value, left).bitwiseOR(F.shiftrightunsigned(value, BITS - left))


def _prefix(value: str, depth: int) -> Column:
    """The trie node at ``depth`` above a fingerprint: its first ``depth`` bits."""
    return F.shiftrightunsigned(value, BITS - depth) if depth < BITS else F.col(value)


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs ``a < b`` of distinct values of ``print`` that differ in at most ``max_bits`` bits.

    The values form a binary trie, and pairs of its nodes are followed down
    together: a pair of nodes leads to the pairs of their children, differing
    bits add up, and a pair ends once they exceed the budget. Of ``max_bits`` +
    1 equal parts of a fingerprint at least one is the same in both values of a
    pair, so the trie is built once for each part turned to the front, with an
    error budget of zero down to the end of that part. Few node pairs then
    exist above the depth at which the values spread out, and one node never
    meets all others.
    """
    parts = max_bits + 1
    first = BITS // parts
    leaves = prints.filter("print IS NOT NULL").select("print").distinct()
    turned = [leaves.select(F.lit(k).alias("turn"), _rotated("print", k * first).alias("leaf")) for k in range(parts)]
    trie = turned[0]
    for t in turned[1:]:
        trie = trie.union(t)
    # A node with one leaf holds no pair: only shared nodes are followed.
    shared = trie.groupBy("turn", _prefix("leaf", first).alias("top")).count().filter("count > 1").drop("count")
    trie = written(trie.withColumn("top", _prefix("leaf", first)).join(shared, ["turn", "top"]).drop("top"), "trie")
    pairs = trie.select("turn", _prefix("leaf", first).alias("a")).distinct().withColumn("b", F.col("a"))
    depth = first
    while depth < BITS:
        below = min(BITS, depth + STRIDE)
        nodes = trie.select("turn", _prefix("leaf", depth).alias("up"), _prefix("leaf", below).alias("node")).distinct()
        left = nodes.select("turn", F.col("up").alias("a"), F.col("node").alias("a2"))
        right = nodes.select("turn", F.col("up").alias("b"), F.col("node").alias("b2"))
        differ = F.bit_count(F.col("a2").bitwiseXOR(F.col("b2")))
        kept = (differ <= max_bits) & ((F.col("a") != F.col("b")) | (F.col("a2") <= F.col("b2")))
        pairs = pairs.join(left, ["turn", "a"]).join(right, ["turn", "b"]).filter(kept)
        pairs = pairs.select("turn", F.col("a2").alias("a"), F.col("b2").alias("b"))
        depth = below

    def restored(c: str) -> Column:
        out = F.col(c)
        for k in range(1, parts):
            out = F.when(F.col("turn") == k, _rotated(c, BITS - k * first)).otherwise(out)
        return out

    pairs = pairs.filter("a <> b").select(restored("a").alias("a"), restored("b").alias("b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that can be reached. Equal fingerprints
    are joined once, not document by document, so a large group of copies costs
    one trie leaf. NULL, empty and blank texts share fingerprint zero. Repeated
    rows stay repeated. A NULL id is never the smallest; a component without
    any other id gets a NULL ``component_id``.
    """
    rows = written(docs.select(F.col(doc_id).alias("doc_id"), _fingerprints(shingle_words)(text).alias("print")), "fingerprints")
    ids = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected(close_fingerprints(rows, max_bits)).select(F.col("node").alias("print"), "root")
    of = ids.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = of.groupBy("root").agg(F.min("first").alias("component_id"))
    of = written(of.join(lowest, "root").select("print", "component_id"), "components")
    return rows.join(of, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id.

    If several rows of a group have that id, one of them is kept. A NULL id
    comes after all others. Rows with one id but different texts are judged
    each in its own group.
    """
    # The number tells repeated rows apart; writing it fixes it.
    row = unused(docs, "_row")
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    groups = near_duplicates(rows.select(place.alias("place"), "text"), "place", shingle_words=shingle_words, max_bits=max_bits)
    gone = groups.filter("doc_id <> component_id").select(f"doc_id.{row}")
    return rows.join(gone, row, "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, tables_dir, "doc_id", "text"))
