"""Find the phrases of each language whose words belong together most."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.common import read_documents, written
from lakegate.operators.catalog import top_k_per_group

LONGEST = 5
# At first only phrases whose outer words are at most this many times as frequent as they must be.
OPEN_FIRST = 10
# Sets of ids are handed to tasks as this many bits, however many ids there are.
BITS = 26
# Separators end a piece; a tab is as good as a space.
PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
MIX = np.uint64(0x9E3779B97F4A7C15)


def _pieces(text: str | None) -> list[list[bytes]]:
    """The words of each piece of a text, A-Z in lower case."""
    found = map(bytes.split, (text or "").encode().lower().translate(PIECES).split(b"\n"))
    return [words for words in found if words]


def _word_id(word: bytes, lang: str) -> int:
    """A 64-bit id of a word in one language, never 0."""
    return xxhash.xxh64_intdigest(word, xxhash.xxh32_intdigest(lang)) or 1


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of each batch of ``lang, text``; a NULL word counts all words of a language."""
    for batch in batches:
        counts = defaultdict(Counter)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for words in _pieces(text.as_py()):
                counts[lang].update(words)
        rows = [(lang, word.decode(), n) for lang, c in counts.items() for word, n in c.items()]
        rows += [(lang, None, sum(c.values())) for lang, c in counts.items()]
        langs, words, n = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(n, pa.int64())], ["lang", "word", "n"])


def _has(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids may be in a set; an id of the set always is."""
    slot = ids >> np.uint64(64 - BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def id_bits(ids: DataFrame) -> np.ndarray:
    """The set of the ``id`` column as ``2 ** BITS`` bits."""
    slot = F.shiftrightunsigned("id", 64 - BITS)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    found = ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _encoded(frequent: np.ndarray):
    """Texts as lists of word ids, with one 0 for rare words and ends of pieces in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends = [np.empty(0, np.uint64)], [0]
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                seed = xxhash.xxh32_intdigest(lang)
                digest, words = xxhash.xxh64_intdigest, []
                for piece in _pieces(text.as_py()):
                    words.extend([digest(w, seed) or 1 for w in piece])
                    words.append(0)
                found = np.array(words, np.uint64)
                found[~_has(frequent, found)] = 0
                found = found[(found != 0) | np.append(True, found[:-1] != 0)]
                ids.append(found)
                ends.append(ends[-1] + len(found))
            flat = np.concatenate(ids).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))], ["words"])

    return run


PHRASES = "id long, prefix long, suffix long, last long, a long, left_low long, left_high long, right_low long, right_high long"


def _grown(size: int, opened: np.ndarray, known: np.ndarray | None):
    """Counts of phrases of ``size`` words in each batch of encoded texts.

    A phrase is counted if its first or last word is open and the shorter
    phrases that begin or end it there are frequent. With it come the least and
    greatest word before and after it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.concatenate([np.zeros(1, np.int64), batch.column("words").flatten().to_numpy(), np.zeros(size, np.int64)]).view(np.uint64)
            ids, whole, shorter = words, words != 0, None
            for k in range(1, size):
                shorter, ids = ids, (ids[:-1] * MIX + words[k:])
                ids ^= ids >> np.uint64(32)
                whole = whole[:-1] & (words[k:] != 0)
            can = _has(opened, words) & (words != 0)
            first, last = can[: len(ids)], can[size - 1 :]
            keep = whole & (first | last)
            if known is not None:
                keep &= (~first | _has(known, shorter[:-1])) & (~last | _has(known, shorter[1:]))
            at = np.flatnonzero(keep)
            at = at[np.argsort(ids[at], kind="stable")]
            found = ids[at]
            starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(at) else at
            before, after = words[at - 1].view(np.int64), words[at + size].view(np.int64)
            columns = [found[starts], shorter[:-1][at[starts]], shorter[1:][at[starts]], words[at[starts] + size - 1], np.diff(np.append(starts, len(at)))]
            for side in (before, after):
                columns += [f.reduceat(side, starts) if len(at) else side for f in (np.minimum, np.maximum)]
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], [c.split()[0] for c in PHRASES.split(", ")])

    return run


def _score() -> F.Column:
    """The lowest-scoring cut as ``score, k, l, r``; the first of several.

    The products of counts pass 64 bits, so they are decimals.
    """
    cut = F.expr(
        "transform(ls, (l, i) -> named_struct('score', cast(1000 * a as decimal(19,0)) * cast(n as decimal(18,0)) "
        "div (cast(l as decimal(19,0)) * cast(element_at(rs, -1 - i) as decimal(18,0))), 'k', i, 'l', l, 'r', element_at(rs, -1 - i)))"
    )
    return F.array_min(cut)


def grow(encoded: DataFrame, words: DataFrame, opened: DataFrame, min_count: int) -> DataFrame:
    """Frequent phrases that begin and end with open words: ``lang, phrase, a, l, r, n, score``.

    Phrases get longer by one word in each turn. ``ls`` and ``rs`` hold the counts
    of all shorter phrases that begin and end one; they are handed on from those
    of one word less. A phrase within a longer one that is as frequent always has
    the same word before or after it, and is left out.
    """
    open_bits, known = id_bits(opened), None
    none = F.array().cast("array<long>")
    lasts = words.select(F.col("id").alias("last"), "lang", "n", F.col("word").alias("end"))
    level = words.select("id", "lang", "n", F.col("word").alias("phrase"), "a", none.alias("ls"), none.alias("rs"))
    is_open = opened.select("id", F.lit(True).alias("open"))
    level = written(level.join(is_open, "id", "left").select("*", F.col("open").alias("open_end")), "words")
    out = None
    for size in range(2, LONGEST + 1):
        counts = encoded.mapInArrow(_grown(size, open_bits, known), PHRASES)
        low = [F.min(c).alias(c) for c in ("prefix", "suffix", "last", "left_low", "right_low")]
        counts = counts.groupBy("id").agg(F.sum("a").alias("a"), *low, *[F.max(c).alias(c) for c in ("left_high", "right_high")])
        counts = counts.filter(F.col("a") >= min_count)
        begins = level.select(F.col("id").alias("prefix"), "open", F.col("phrase").alias("begin"), F.concat("ls", F.array("a")).alias("ls"))
        ends = level.select(F.col("id").alias("suffix"), "open_end", F.concat("rs", F.array("a")).alias("rs"))
        level = counts.join(begins, "prefix", "left").join(ends, "suffix", "left").join(lasts, "last").select(
            "id", "lang", "n", F.concat_ws(" ", "begin", "end").alias("phrase"), "a", "ls", "rs", "open", "open_end",
            *[c for c in counts.columns if "_" in c],
        )
        level = written(level, "phrases")
        known = id_bits(level)
        whole = level.filter("open AND open_end")
        if size < LONGEST:
            whole = whole.filter("(left_low <> left_high OR left_low = 0) AND (right_low <> right_high OR right_low = 0)")
        found = whole.select("lang", "phrase", "a", "n", _score().alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        out = found if out is None else out.union(found)
    return out


def collocations(
    docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = 100, best: int = 2000
) -> DataFrame:
    """The ``best`` phrases of 2 to 5 words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are counted in pieces between ``.,;:!?`` and line ends. A phrase with
    ``a`` occurrences, at least ``min_count``, is cut in two where
    ``1000 * a * n / (l * r)`` is lowest, ``l`` and ``r`` being the counts of its
    parts and ``n`` that of all words; this is its score. Phrases inside a longer
    one that is as frequent are left out. Equal scores are ordered by count, then
    by phrase.

    The search is best-first. No phrase with an outer word of count f can score
    over ``1000 * n / f``, so it begins with the less frequent outer words. The
    last score kept then tells which other words can still matter, and only
    those are opened too, ties included. A language with fewer phrases than
    asked for is searched whole.

    A NULL language is ``und``. NULL, empty and blank texts count nothing; repeated
    rows count each time. Phrases are counted by 64-bit ids.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text")).filter("text IS NOT NULL")
    counts = texts.mapInArrow(_counted, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("a"))
    counts = written(counts.filter((F.col("a") >= min_count) | F.col("word").isNull()), "word-counts")
    totals = counts.filter("word IS NULL").select("lang", F.col("a").alias("n"))

    @F.pandas_udf("long")
    def word_id(found: pd.Series, langs: pd.Series) -> pd.Series:
        return pd.Series(np.array([_word_id(w.encode(), of) for w, of in zip(found, langs)], np.uint64).view(np.int64))

    words = counts.filter("word IS NOT NULL").join(totals, "lang").withColumn("id", word_id("word", "lang"))
    words = written(words.select("id", "lang", "word", "a", "n"), "frequent-words")
    encoded = written(texts.mapInArrow(_encoded(id_bits(words)), "words array<long>"), "encoded")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]

    def ranked(opened: DataFrame) -> DataFrame:
        return written(top_k_per_group(grow(encoded, words, opened, min_count), "lang", order, best), "ranked")

    first = min_count * OPEN_FIRST
    found = ranked(words.filter(F.col("a") <= first))
    # How frequent an outer word may be in a phrase that reaches the last score kept.
    last = found.groupBy("lang").agg(F.count("*").alias("kept"), F.min("score").alias("score"))
    reach = F.when((F.col("kept") == best) & (F.col("score") > 0), F.expr("1000 * n div score")).otherwise(F.col("n"))
    reach = written(totals.join(last, "lang", "left").select("lang", reach.alias("reach")), "reach")
    if words.join(reach, "lang").filter((F.col("a") > first) & (F.col("a") <= F.col("reach"))).limit(1).count():
        found = ranked(words.join(reach, "lang").filter(F.col("a") <= F.greatest("reach", F.lit(first))))
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(read_documents(spark, tables_dir, "lang", "text"))
