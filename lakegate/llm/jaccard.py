"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Similar documents are first put into groups around one leader. A matrix of
tokens and groups then tells which groups a document can have a partner in,
and only those are opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.common import read_documents, written
from lakegate.llm.components import connected

# Odd constants for mixing 64-bit values; one pair of minima names a group at each level.
MIX = np.uint64(0x9E3779B97F4A7C15)
LEVELS = 3
KEYS = [np.uint64((2 * k + 3) * 0xD6E8FEB86659FD93 % (1 << 64)) for k in range(2 * LEVELS)]
# Frequent tokens come last in the token order. They are looked for in one of SAMPLE texts;
# the order changes how much work there is, never which documents are linked.
SAMPLE = 16
SEEN = 4
MAX_FREQUENT = 1_000_000


def shingles(text: str | None, words: int = 4) -> np.ndarray:
    """The distinct word shingles of a text as sorted 64-bit hashes.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words is one shingle; a text without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    n, size = max(1, len(h) - words + 1), min(words, len(h))
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out + h[k : k + n]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


@lru_cache(maxsize=32)
def _remembered(text: str, words: int) -> np.ndarray:
    """The shingles of a leader's text, which is compared with many others in a row."""
    return shingles(text, words)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate(values) if values else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _needed(n, percent: int):
    """The fewest tokens that a set of ``n`` shares with any partner."""
    return -(-percent * n // 100)


def _described(words: int, percent: int, frequent: np.ndarray):
    """Batches of ``place, text_id, text`` as one row of numbers for each text.

    ``prefix`` holds a set's first tokens, rare ones before frequent ones: two
    sets can only be similar enough if they share one of those.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, rare, keys, first = [], [], [], [], []
            for text in batch.column("text"):
                s = shingles(text.as_py(), words)
                at = np.searchsorted(frequent, s)
                often = frequent[np.minimum(at, len(frequent) - 1)] == s if len(frequent) else np.zeros(len(s), bool)
                ids.append(xxhash.xxh3_64_intdigest(s.tobytes()))
                sizes.append(len(s))
                rare.append(int(len(s) - often.sum()))
                keys.append(np.array([((s ^ (s >> np.uint64(31))) * k).min() for k in KEYS], np.uint64) if len(s) else s)
                first.append(np.concatenate([s[~often], s[often]])[: len(s) - _needed(len(s), percent) + 1] if len(s) else s)
            columns = [
                batch.column("place"),
                batch.column("text_id"),
                pa.array(np.array(ids, np.uint64).view(np.int64)),
                pa.array(sizes, pa.int64()),
                pa.array(rare, pa.int64()),
                _lists(keys),
                _lists(first),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["place", "text_id", "set_id", "n", "rare", "keys", "prefix"])

    return run


def frequent_tokens(texts: DataFrame, words: int) -> np.ndarray:
    """The tokens that many different texts hold, at most ``MAX_FREQUENT`` of them, sorted."""

    @F.pandas_udf("array<long>")
    def tokens(found: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, words).view(np.int64) for t in found])

    some = texts.filter(F.pmod("text_id", F.lit(SAMPLE)) == 0).dropDuplicates(["text_id"])
    counts = some.select(F.explode(tokens("text")).alias("token")).groupBy("token").count().filter(F.col("count") >= SEEN)
    most = counts.orderBy(F.desc("count"), "token").limit(MAX_FREQUENT).select("token").toPandas()
    return np.sort(most["token"].to_numpy(np.int64).view(np.uint64))


def leaders(sets: DataFrame) -> DataFrame:
    """Groups of similar sets, as ``set_id, leader`` for all sets but the leaders.

    Sets whose two smallest mixed tokens are the same meet, and follow the one
    with most copies and fewest tokens of its own, which is usually what the
    others were made from. The leaders meet again by other minima, so a large
    family ends with few groups. Any grouping gives the same links.
    """
    best = F.struct(-F.col("copies"), "rare", "set_id")
    nodes = sets.select("set_id", "copies", "rare", "keys")
    way = None
    for level in range(LEVELS):
        key = [F.col("keys")[2 * level + k].alias(f"key{k}") for k in range(2)]
        met = nodes.select(*key, "set_id", "copies", "rare", "keys")
        first = met.groupBy("key0", "key1").agg(F.min_by(F.struct("set_id", "copies", "rare", "keys"), best).alias("first"), F.count("*").alias("size"))
        step = met.select("key0", "key1", "set_id").join(first.filter("size > 1").select("key0", "key1", F.col("first.set_id").alias("up")), ["key0", "key1"])
        step = step.filter("set_id <> up").select("set_id", "up")
        nodes = first.select("first.*")
        if way is None:
            way = step
        else:
            on = step.select(F.col("set_id").alias("up"), F.col("up").alias("further"))
            way = way.join(on, "up", "left").select("set_id", F.coalesce("further", "up").alias("up")).union(step)
    return way.select("set_id", F.col("up").alias("leader"))


def similar_pairs(texts: DataFrame, pairs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b`` of set ids) whose sets are similar enough, by their whole texts."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = shingles(x, words), _remembered(y, words)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    involved = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    involved = involved.join(sets.select("set_id", "text_id"), "set_id")
    found = texts.join(involved.select("text_id"), "text_id", "left_semi").dropDuplicates(["text_id"])
    found = written(found.join(involved, "text_id").select("set_id", "text"), "compared-texts")
    left = pairs.join(found.select(F.col("set_id").alias("a"), F.col("text").alias("left")), "a")
    both = left.join(found.select(F.col("set_id").alias("b"), F.col("text").alias("right")), "b")
    return written(both.filter(similar("left", "right")).select("a", "b"), "similar")


def _can_link(n_a: Column, n_b: Column, most: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough with ``most`` tokens in common."""
    return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & ((100 + percent) * most >= percent * (n_a + n_b))


def open_groups(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of sets in different groups that can be similar enough.

    The matrix holds, for each token and group, the sizes of the sets with that
    token and how many tokens they have from it on. Groups that share a token
    are opened only if those bounds allow a link; the same bounds are then put
    to their sets. A frequent token costs one row for each group, not for each set.
    """
    of = sets.join(groups, "set_id", "left").select("n", "prefix", "set_id", F.coalesce("leader", "set_id").alias("grp"))
    rows = of.select("set_id", "grp", "n", F.posexplode("prefix").alias("at", "token"))
    rows = rows.select("token", "grp", "set_id", "n", (F.col("n") - F.col("at")).alias("rest"))
    matrix = rows.groupBy("token", "grp").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max("rest").alias("rest"))
    x, y = (matrix.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("grp", "low", "high", "rest")]) for side in "xy")
    # The best case of two groups: their nearest sizes, and all tokens from the shared one on.
    near = (100 * F.col("high_x") >= percent * F.col("low_y")) & (100 * F.col("high_y") >= percent * F.col("low_x"))
    most = (100 + percent) * F.least("rest_x", "rest_y") >= percent * (F.col("low_x") + F.col("low_y"))
    opened = written(x.join(y, "token").filter((F.col("grp_x") < F.col("grp_y")) & near & most).select("token", "grp_x", "grp_y"), "opened")
    a, b = (rows.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("grp", "set_id", "n", "rest")]) for side in "xy")
    met = opened.join(a, ["token", "grp_x"]).join(b, ["token", "grp_y"])
    met = met.filter(_can_link(F.col("n_x"), F.col("n_y"), F.least("rest_x", "rest_y"), percent))
    return met.select(F.col("set_id_x").alias("a"), F.col("set_id_y").alias("b")).distinct()


def linked_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when their sets of word shingles have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest id
    that links lead to. Texts with equal sets are compared once. NULL, empty and
    blank texts have no shingles and are linked with nothing. Repeated rows stay
    repeated, and a NULL id is never the smallest. Shingles and sets are compared
    by 64-bit hashes.
    """
    texts = docs.select(F.col(doc_id).alias("place"), F.xxhash64(text).alias("text_id"), F.col(text).alias("text"))
    known = texts.filter("text IS NOT NULL").select("text_id", "text")
    place = texts.schema["place"].dataType.simpleString()
    shape = f"place {place}, text_id long, set_id long, n long, rare long, keys array<long>, prefix array<long>"
    rows = written(texts.mapInArrow(_described(words, percent, frequent_tokens(known, words)), shape), "shingles")
    ids = rows.filter("n > 0").groupBy("set_id").agg(
        F.min("text_id").alias("text_id"), F.count("*").alias("copies"), F.min("place").alias("first")
    )
    ids = written(ids, "sets")
    one = rows.filter("n > 0").join(ids.select("text_id", "copies"), "text_id").dropDuplicates(["set_id"])
    sets = written(one.select("set_id", "text_id", "copies", "n", "rare", "keys", "prefix"), "distinct-sets")
    followers = written(leaders(sets), "leaders").select(F.col("set_id").alias("a"), F.col("leader").alias("b"))
    grouped = similar_pairs(known, followers, sets, words, percent)
    across = written(open_groups(sets, grouped.select(F.col("a").alias("set_id"), F.col("b").alias("leader")), percent), "across")
    links = grouped.union(similar_pairs(known, across, sets, words, percent))
    roots = connected(links).select(F.col("node").alias("set_id"), "root")
    of = ids.join(roots, "set_id", "left").select("set_id", "first", F.coalesce("root", "set_id").alias("root"))
    lowest = of.groupBy("root").agg(F.min("first").alias("component_id"))
    of = of.join(lowest, "root").select("set_id", "component_id")
    found = rows.filter("n > 0").join(of, "set_id").select("place", "n", "component_id")
    alone = rows.filter("n = 0").select("place", "n", F.col("place").alias("component_id"))
    return found.union(alone).select(F.col("place").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id")


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return linked_documents(read_documents(spark, tables_dir, "doc_id", "text"))
