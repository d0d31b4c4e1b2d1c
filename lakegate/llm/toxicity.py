"""Toxicity by compression: which of two zstandard dictionaries shortens a text's words more."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.llm.common import fold_group, read_documents, written
from lakegate.sources.tables import table_path

WORD = re.compile(r"\w+")
# Labelled documents of each class that are learned from, on average.
SAMPLE = 20_000
TOXIC_SEGMENTS, ORDINARY_SEGMENTS = 3_000, 4_000
# How clearly a segment must belong to toxic text, in standard deviations.
CLEAR = 5.0
# Bytes saved by the toxic dictionary from which a window counts.
SAVED = 4
# Both dictionaries end with these bytes and each window starts with them. They
# compress to one match, so a window's own bytes decide the length from the first on.
CARRIER = b"<0123456789abcdef>"
# Words whose results are remembered, in each of two generations.
REMEMBERED = 400_000


def segments(text: str | None) -> list[str]:
    """The distinct words of a text and their beginnings of 4 to 12 characters, each after a space."""
    words = set(WORD.findall((text or "").lower()))
    return list({" " + w[:k] for w in words for k in range(min(4, len(w)), min(len(w), 12) + 1)})


def dictionaries(toxic: pd.DataFrame, ordinary: pd.DataFrame) -> tuple[bytes, bytes]:
    """The two dictionaries from ``segment`` columns, the best first. Near the end a match costs least."""
    return tuple("".join([*reversed(list(t["segment"])), " "]).encode() + CARRIER for t in (toxic, ordinary))


class Scorer:
    """Counts the windows of a text that the toxic dictionary shortens by ``SAVED`` bytes more.

    A window is one word. Most words repeat, so the newest results are remembered.
    """

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.seen: dict[str, bool] = {}
        self.before: dict[str, bool] = {}
        self.toxic, self.ordinary = self._compressor(toxic), self._compressor(ordinary)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        parameters = zstandard.ZstdCompressionParameters.from_level(
            12, source_size=64, dict_size=len(content), write_content_size=0, write_dict_id=0, min_match=3
        )
        content = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)

    def _saves(self, word: str) -> bool:
        window = CARRIER + b" " + word.encode() + b" "
        return len(self.ordinary.compress(window)) - len(self.toxic.compress(window)) >= SAVED

    def features(self, text: str | None) -> tuple[float, float]:
        """Log-count and share of the windows that count as toxic."""
        n = hits = 0
        for m in WORD.finditer((text or "").lower()):
            word = m[0]
            hit = self.seen.get(word)
            if hit is None:
                if len(self.seen) >= REMEMBERED:
                    self.seen, self.before = {}, self.seen
                hit = self.before.get(word)
                hit = self.seen[word] = self._saves(word) if hit is None else hit
            n += 1
            hits += hit
        return float(np.log1p(hits)), hits / (n + 20)


@lru_cache(maxsize=1)
def _scorer(toxic: bytes, ordinary: bytes) -> Scorer:
    """One scorer per Python worker."""
    return Scorer(toxic, ordinary)


def _fit(x: np.ndarray, y: np.ndarray, stands_for: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a slight pull to zero, by Newton's method.

    Each row counts as often as ``stands_for`` says.
    """
    x = np.column_stack([np.ones(len(x)), x])
    w, pull = np.zeros(x.shape[1]), np.diag([1e-6] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (stands_for * p * (1 - p))[:, None]).T @ x + pull, x.T @ (stands_for * (y - p)) - pull @ w)
    return w


def choose(labels: DataFrame, by: str, sample: int = SAMPLE) -> tuple[DataFrame, list[float]]:
    """About ``sample`` rows of each class of ``toxic``, chosen by a hash of the column ``by``.

    Also returns the share of each class that they are.
    """
    known = labels.withColumn("toxic", F.col("toxic").cast("int")).filter("toxic IN (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    shares = [min(1.0, sample / sizes.get(k, 1)) for k in (0, 1)]
    share = F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0])
    return known.filter(F.pmod(F.xxhash64(by), F.lit(1_000_000)) / 1_000_000 < share), shares


def train(labelled: DataFrame, sample: int = SAMPLE, shares: list[float] | None = None) -> tuple[bytes, bytes, list[float]]:
    """Both dictionaries and the calibration, from ``text`` and ``toxic`` (0 or 1).

    About ``sample`` documents of each class are used, chosen by a hash of the
    text, or all if ``shares`` tells what they were chosen from; two thirds of them fill the dictionaries, the rest sets the
    calibration. There each document stands for all those of its class that it
    was chosen from, so scores follow the share of toxic texts in the whole
    table, whatever its size. The toxic dictionary holds segments that clearly more toxic
    than ordinary texts contain, the ordinary one the most frequent segments of
    ordinary text. Rows without text or label are left out.
    """
    chosen = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter("text IS NOT NULL AND toxic IN (0, 1)")
    if shares is None:
        chosen, shares = choose(chosen, "text", sample)
    chosen = written(chosen, "labelled-texts")
    part = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(3))

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(segments)

    learn = chosen.filter(part != 0)
    a, b = (learn.filter(f"toxic = {k}").count() for k in (1, 0))
    counts = learn.select("toxic", F.explode(cut("text")).alias("segment")).groupBy("segment").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")
    )
    both = (F.col("a") + F.col("b")) / max(a + b, 1)
    z = (F.col("a") / max(a, 1) - F.col("b") / max(b, 1)) / F.sqrt(both * (1 - both) * (1 / max(a, 1) + 1 / max(b, 1)) + 1e-9)
    counts = written(counts.filter("a >= 4 OR b >= 4").withColumn("z", z), "segments")
    toxic = counts.filter(f"a >= 4 AND z > {CLEAR}").orderBy(F.desc("z"), "segment").limit(TOXIC_SEGMENTS).toPandas()
    ordinary = counts.filter("b >= 4").orderBy(F.desc("b"), "segment").limit(ORDINARY_SEGMENTS).toPandas()
    toxic, ordinary = dictionaries(toxic, ordinary)

    def measured(batches):
        for pdf in batches:
            x = [_scorer(toxic, ordinary).features(t) for t in pdf["text"]]
            yield pd.DataFrame(x, columns=["count", "share"]).assign(toxic=pdf["toxic"].to_numpy())

    seen = chosen.filter(part == 0).mapInPandas(measured, "count double, share double, toxic int").toPandas()
    y = seen["toxic"].to_numpy(int)
    stands_for = 1 / np.array(shares)[y]
    weights = _fit(seen[["count", "share"]].to_numpy(float), y, stands_for) if len(seen) else np.array([-3.0, 1, 0])
    return toxic, ordinary, [float(w) for w in weights]


def score_toxicity(docs: DataFrame, model: tuple[bytes, bytes, list[float]], text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for each whole text.

    NULL and empty texts get the score of a text without any toxic window.
    Repeated rows stay; an input column named like a result is replaced.
    """
    toxic, ordinary, weights = model

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([(1.0, *_scorer(toxic, ordinary).features(t)) for t in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ np.array(weights), -30, 30))))

    rest = [c for c in docs.columns if c not in ("score", "predicted")]
    return docs.select(*rest, score(text).alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a quarter of the labels is held out from training."""
    docs = read_documents(spark, tables_dir, "doc_id", "text")
    held_out = F.coalesce(fold_group() == 2, F.lit(False))
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic").filter(~held_out)
    # The sample is bounded, so its ids go to where the texts are.
    chosen, shares = choose(labels, "doc_id")
    model = train(docs.join(F.broadcast(chosen), "doc_id"), shares=shares)
    return score_toxicity(docs.withColumn("held_out", held_out), model).drop("text")
