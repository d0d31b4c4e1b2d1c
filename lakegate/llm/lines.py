"""Remove lines that repeat an earlier line of the corpus, word for word or with one word changed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.llm.common import read_documents, unused, written

# In shorter lines one changed word changes what is said, so they go only if they repeat word for word.
MIN_WORDS = 8
STEP = 0x100000001B3


def halves(words: list[bytes]) -> list[int]:
    """Hashes of a line's beginning and end, one of which two lines within one word edit share.

    An edit leaves either the first half or the rest alone. The partner may have
    one word less, so the halves of that length are taken as well.
    """
    n, out = len(words), set()
    for m in (n - 1, n):
        k = m // 2
        out.add(xxhash.xxh3_64_intdigest(b" ".join(words[:k]), 2 * k) >> 1)
        out.add(xxhash.xxh3_64_intdigest(b" ".join(words[n - (m - k) :]), 2 * (m - k) + 1) >> 1)
    return sorted(out)


def deletions(words: list[bytes]) -> tuple[np.ndarray, int]:
    """Hash of the line without each one of its words, and of the whole line."""
    h = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    n = len(h)
    power = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, STEP, np.uint64))))
    # The hash of a list of words is the sum of word i times STEP ** i.
    before = np.concatenate((np.zeros(1, np.uint64), np.cumsum(h * power[:n])))
    after = np.concatenate((np.cumsum((h[1:] * power[: n - 1])[::-1])[::-1], np.zeros(1, np.uint64)))
    return before[:n] + after, int(before[n])


def _words(line: str) -> list[bytes]:
    return line.encode().lower().split()


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a few hundred at a time, so that few texts are unpacked at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield batch.slice(at, 256)


def _marks(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for no, line in enumerate((text or "").split("\n")):
                    words = _words(line)
                    if words:
                        found = halves(words) if len(words) >= min_words else []
                        out.append((doc_id, no, xxhash.xxh3_128_digest(b" ".join(words)), found))
            if out:
                types = (batch.column(0).type, pa.int32(), pa.binary(), pa.list_(pa.int64()))
                arrays = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "no", "line", "halves"])

    return run


def _line_texts(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            out = {}
            for text in batch.column(0).to_pylist():
                for line in (text or "").split("\n"):
                    words = _words(line)
                    if len(words) >= min_words:
                        body = b" ".join(words)
                        out[xxhash.xxh3_128_digest(body)] = body
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(out.keys(), pa.binary()), pa.array(out.values(), pa.binary())], names=["line", "body"])

    return run


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each word left out: ``key`` of the rest, ``spot`` of the word."""
    for batch in batches:
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("number", "body"))))
        for at in range(0, len(rows), 1000):
            number, key, spot = [], [], []
            for n, body in rows[at : at + 1000]:
                found, _ = deletions(body.split(b" "))
                number.append(np.full(len(found), n, np.int64))
                key.append(found.view(np.int64))
                spot.append(np.arange(len(found), dtype=np.int32))
            arrays = [pa.array(np.concatenate(c)) for c in (number, key, spot)]
            yield pa.RecordBatch.from_arrays(arrays, names=["number", "key", "spot"])


@F.pandas_udf(T.LongType())
def _whole(bodies: pd.Series) -> pd.Series:
    return pd.Series(np.array([deletions(bytes(b).split(b" "))[1] for b in bodies], np.uint64).view(np.int64))


@F.pandas_udf(T.BooleanType())
def _one_edit(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether one word changed, added or left out turns one line into the other."""
    out = []
    for x, y in zip(a, b):
        x, y = bytes(x).split(b" "), bytes(y).split(b" ")
        short, i = min(len(x), len(y)), 0
        while i < short and x[i] == y[i]:
            i += 1
        j = 0
        while j < short - i and x[-1 - j] == y[-1 - j]:
            j += 1
        out.append(max(len(x), len(y)) - i - j <= 1)
    return pd.Series(out, dtype=bool)


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The lines that repeat an earlier one: ``doc_id, no, keep_doc_id, keep_no, edits``.

    Lines are split at ``\\n`` and compared as lists of lower-cased words; blank
    ones stay. Order is that of ``doc_id``, then of the line in its text (``no``,
    from 0). A line of any length goes if an earlier line is equal (``edits`` 0).
    Among lines of at least ``min_words`` words one also goes if an earlier line
    turns into it by changing, adding or removing one word (``edits`` 1).
    ``keep_doc_id`` and ``keep_no`` name the earliest such line.

    Lines without one word are hashed; equal hashes give the candidates, which
    are then compared word by word. In a group of lines with the same hash and
    the same gap all are within one edit, so each is linked to the earliest
    alone and a group of any size costs one row a line. Only lines whose first
    or second half occurs in another line are expanded in this way.

    NULL and empty texts have no lines. Documents without an id take no part.
    Repeated rows of one id are one document.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).filter("doc_id IS NOT NULL")
    id_type = named.schema["doc_id"].dataType.simpleString()
    marks = written(named.mapInArrow(_marks(min_words), f"doc_id {id_type}, no int, line binary, halves array<bigint>"), "line-marks")
    first = marks.groupBy("line").agg(
        F.min(F.struct("doc_id", "no")).alias("place"), F.first("halves").alias("halves"), F.count("*").alias("n")
    )
    first = written(first, "line-firsts")

    half = first.select("line", F.explode("halves").alias("half"))
    shared = half.groupBy("half").count().filter("count > 1").select("half")
    # Written, so that its size is known: while it is small, texts of other lines are dropped where they are read.
    close = written(half.join(shared, "half", "left_semi").select("line").distinct(), "close-lines")
    bodies = named.select("text").mapInArrow(_line_texts(min_words), "line binary, body binary")
    bodies = bodies.join(close, "line", "left_semi").dropDuplicates(["line"]).join(first.select("line", "place"), "line")
    bodies = written(bodies.withColumn("number", F.monotonically_increasing_id()), "line-bodies")

    gaps = bodies.select("number", "body").mapInArrow(_variants, "number long, key long, spot int")
    firsts = bodies.select("number", "place")
    keyed = gaps.join(firsts, "number")
    changed = keyed.groupBy("key", "spot").agg(F.min(F.struct("place", "number")).alias("kept"), F.count("*").alias("n")).filter("n > 1")
    changed = gaps.join(changed, ["key", "spot"]).select("number", F.col("kept.number").alias("other"))
    whole = bodies.select(_whole("body").alias("key"), F.col("number").alias("other"))
    shorter = gaps.join(whole, "key").select("number", "other")
    pairs = changed.union(shorter).filter("number <> other").distinct()
    side = [bodies.select(F.col("number").alias(n), F.col("place").alias(f"{n}_place"), F.col("body").alias(f"{n}_body")) for n in ("number", "other")]
    pairs = pairs.join(side[0], "number").join(side[1], "other").filter(_one_edit("number_body", "other_body"))
    late = pairs.select(
        F.greatest("number_place", "other_place").alias("place"), F.least("number_place", "other_place").alias("kept")
    )
    near = late.groupBy("place").agg(F.min("kept").alias("near"))

    verdict = first.select("line", "place", "n").join(near, "place", "left").filter("n > 1 OR near IS NOT NULL").drop("n")
    here = F.struct("doc_id", "no")
    out = marks.select("doc_id", "no", "line").join(verdict, "line").withColumn("same", here != F.col("place"))
    kept = F.coalesce("near", "place")
    return out.filter("same OR near IS NOT NULL").select(
        "doc_id",
        "no",
        kept["doc_id"].alias("keep_doc_id"),
        kept["no"].alias("keep_no"),
        F.when(F.col("near").isNull(), 0).otherwise(1).alias("edits"),
    ).distinct()


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without their repeated lines; those with nothing else are dropped.

    Expects ``doc_id`` and ``text``; the other columns stay, and ``n_chars`` is
    set to the new length if there is one. Untouched documents stay as they are.
    """
    gone, body = F.col(unused(docs, "_gone")), F.col(unused(docs, "_text"))
    lines = repeated_lines(docs, min_words=min_words).groupBy("doc_id").agg(F.collect_set("no").alias(unused(docs, "_gone")))
    kept = docs.join(lines, "doc_id", "left")

    def rest(found: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(found) - 1), gone)
        return F.array_join(F.transform(numbers, lambda no: F.get(found, no)), "\n")

    # The text is split once, as the only element of an array, and its lines are then taken by number.
    left = F.transform(F.array(F.split("text", "\n", -1)), rest)[0]
    kept = kept.withColumn(unused(docs, "_text"), F.when(gone.isNull(), F.col("text")).otherwise(left))
    kept = kept.filter(gone.isNull() | body.rlike("[^ \\t-\\r]")).withColumn("text", body)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(gone.isNull(), F.col("n_chars")).otherwise(length))
    return kept.select(*docs.columns)


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one."""
    return repeated_lines(read_documents(spark, tables_dir, "doc_id", "text"))
