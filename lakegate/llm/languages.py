"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.llm.common import fold_group, read_documents

UNKNOWN = "und"
ORDER = 4
# Labelled documents per language that the models are counted from, on average.
SAMPLE = 600
# Characters scored at once, so a very long text needs little memory.
WINDOW = 1 << 18
STEP = np.uint64(0x100000001B3)
VERDICT = T.StructType(
    [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space for anything else."""
    table = np.full(0x110000, 32, np.uint64)
    for c in range(0x110000):
        s = chr(c)
        if s.isalpha():
            table[c] = ord(s.lower()[0])
    return table


def letters(text: str) -> np.ndarray:
    """The text as code points: lower-case letters, with one space around each run of them."""
    x = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)]
    return x[np.concatenate(([True], (x[1:] != 32) | (x[:-1] != 32)))]


def grams(x: np.ndarray, order: int) -> np.ndarray:
    """A 64-bit hash of the ``order`` characters that end at each place, from the first full one on."""
    n = len(x) - order + 1
    h = np.zeros(max(0, n), np.uint64)
    for k in range(order if n > 0 else 0):
        h = (h + x[k : k + n] + np.uint64(1)) * STEP
    return h


@dataclass
class Models:
    """One character model per language over shared, sorted arrays of hashes.

    ``keys[k]`` are the hashes of all strings of k + 1 characters seen in any
    language and ``logp[k]`` the log-probability of their last character, one
    row per language. ``rest[k]`` is the log-weight that a context of k + 1
    characters leaves to the shorter context; its hashes are ``contexts[k]``.
    """

    languages: list[str]
    keys: list[np.ndarray]
    logp: list[np.ndarray]
    contexts: list[np.ndarray]
    rest: list[np.ndarray]
    unseen: float
    limits: np.ndarray

    def log_probability(self, x: np.ndarray) -> np.ndarray:
        """For every language the log-probability of the characters after the first ``order - 1``."""
        order = len(self.keys)
        at, found = _find(self.keys[-1], grams(x, order))
        seen = at[found]
        total = np.array([column[seen].sum(dtype=float) for column in self.logp[-1]])
        todo = np.flatnonzero(~found)
        for k in range(order - 1, 0, -1):
            if not len(todo):
                return total
            # What was not seen costs the weight of its context and is looked up one character shorter.
            h = grams(x, k)
            at, found = _find(self.contexts[k - 1], h[order - 1 - k :][todo])
            total += self.rest[k - 1][:, at[found]].sum(axis=1, dtype=float)
            at, found = _find(self.keys[k - 1], h[order - k :][todo])
            total += self.logp[k - 1][:, at[found]].sum(axis=1, dtype=float)
            todo = todo[~found]
        return total + self.unseen * len(todo)

    def cross_entropy(self, text: str | None) -> tuple[np.ndarray, int]:
        """Mean negative log-probability per character in every language, and how many characters."""
        total, n, order = np.zeros(len(self.languages)), 0, len(self.keys)
        if text:
            x = letters(text)
            if len(x) > 2:
                x = np.concatenate((np.full(order - 2, 32, np.uint64), x))
                for at in range(0, len(x) - order + 1, WINDOW):
                    total -= self.log_probability(x[at : at + WINDOW + order - 1])
                n = len(x) - order + 1
        return total / max(n, 1), n


def _find(keys: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(keys, h)
    at[at == len(keys)] = 0
    return at, keys[at] == h if len(keys) else np.zeros(len(h), bool)


def kneser_ney(counts: pd.DataFrame, languages: list[str], order: int = ORDER) -> Models:
    """Models from the counts of the longest strings: columns ``lang``, ``n`` and ``c0`` to ``c{order-1}``.

    Each level takes one discount from its counts and gives what that frees to
    the next shorter context. Shorter levels count in how many different
    strings they are seen, not how often.
    """
    chars = [f"c{k}" for k in range(order)]
    code = counts["lang"].map({l: i for i, l in enumerate(languages)}).to_numpy()
    level = pd.DataFrame({c: counts[c].to_numpy(np.uint64) for c in chars}).assign(lang=code, n=counts["n"].to_numpy())
    tables = []
    for k in range(order, 0, -1):
        tables.append(level)
        level = level.groupby([*chars[order - k + 1 :], "lang"], as_index=False).size().rename(columns={"size": "n"}) if k > 1 else level
    size, unseen = len(languages), float(np.log(1e-5))
    keys, logp, contexts, rest = [], [], [], []
    for k, t in enumerate(reversed(tables), 1):
        own = chars[order - k :]
        discount = (t["n"] == 1).sum() / max(1, (t["n"] == 1).sum() + 2 * (t["n"] == 2).sum())
        discount = min(max(discount, 0.1), 0.9)
        h = grams_of(t, own)
        key = np.unique(h)
        seen = np.zeros((len(key), size))
        seen[np.searchsorted(key, h), t["lang"]] = t["n"]
        if k == 1:
            total = seen.sum(axis=0)
            p = np.maximum(seen - discount, 0) / np.maximum(total, 1) + discount * (seen > 0).sum(axis=0) / np.maximum(total, 1) * 1e-4
            p = np.maximum(p, 1e-5)
        else:
            first = t.assign(h=h).drop_duplicates("h").set_index("h").loc[key]
            context = grams_of(first, own[:-1])
            ckey = np.unique(context)
            at = np.searchsorted(ckey, context)
            total, kinds = np.zeros((len(ckey), size)), np.zeros((len(ckey), size))
            np.add.at(total, at, seen)
            np.add.at(kinds, at, seen > 0)
            free = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            below, found = _find(keys[-1], grams_of(first, own[1:]))
            lower = np.where(found[:, None], np.exp(logp[-1].T[below]), 1e-5)
            p = np.maximum(seen - discount, 0) / np.maximum(total[at], 1) + free[at] * lower
            contexts.append(ckey)
            rest.append(np.log(free).astype(np.float32).T.copy())
        keys.append(key)
        logp.append(np.log(p).astype(np.float32).T.copy())
    return Models(languages, keys, logp, contexts, rest, unseen, np.full(size, np.inf))


def grams_of(t: pd.DataFrame, columns: list[str]) -> np.ndarray:
    """The hash of ``grams`` for strings whose characters are columns."""
    h = np.zeros(len(t), np.uint64)
    for c in columns:
        h = (h + t[c].to_numpy(np.uint64) + np.uint64(1)) * STEP
    return h


def _counts(batches):
    """Counts of the longest strings in a batch of labelled texts."""
    for pdf in batches:
        for lang, texts in pdf.groupby("lang")["text"]:
            x = [np.concatenate((np.full(ORDER - 2, 32, np.uint64), v)) for v in map(letters, texts) if len(v) > 2]
            if x:
                # Strings never span two texts: each one ends before the next begins.
                ends = np.concatenate([np.arange(len(v) - ORDER + 1) + k for v, k in zip(x, np.cumsum([0] + [len(v) for v in x]))])
                x = np.concatenate(x)
                _, first, n = np.unique(grams(x, ORDER)[ends], return_index=True, return_counts=True)
                yield pd.DataFrame({f"c{k}": x[ends[first] + k].astype(np.int64) for k in range(ORDER)}).assign(lang=lang, n=n)


def train(labelled: DataFrame, sample: int = SAMPLE) -> Models:
    """Character models from ``text`` and ``lang``.

    The models and their limits are learned from about ``sample`` documents of
    each language, chosen by a hash of the text, so their size does not grow
    with the table. One in five of those is kept from the counts and shows how
    high the cross-entropy of ordinary text gets: a text is rejected beyond
    twice the excess over the mean of the worst of them, with more room for
    short texts. Rows without text or language are left out. If no others are
    there, the models know no language and every text is ``und``.
    """
    known = labelled.select("lang", "text").filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Models([], [], [], [], [], 0.0, np.empty(0))
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample / n)).otherwise(share)
    spot = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = known.filter(spot < share)
    check = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0
    fields = ", ".join(f"c{k} long" for k in range(ORDER))
    counted = chosen.filter(~check).mapInPandas(_counts, f"{fields}, lang string, n long")
    counts = counted.groupBy("lang", *(f"c{k}" for k in range(ORDER))).agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        counts = chosen.mapInPandas(_counts, f"{fields}, lang string, n long").toPandas()
    models = kneser_ney(counts, sorted(sizes))

    def entropies(batches):
        for pdf in batches:
            rows = [(lang, *models.cross_entropy(t)) for lang, t in zip(pdf["lang"], pdf["text"])]
            yield pd.DataFrame([(l, float(h[models.languages.index(l)]), n) for l, h, n in rows if n >= 50], columns=["lang", "h", "n"])

    for lang, h in chosen.filter(check).mapInPandas(entropies, "lang string, h double, n long").toPandas().groupby("lang")["h"]:
        models.limits[models.languages.index(lang)] = h.mean() + 2 * (h.max() - h.mean()) + 0.5
    return models


def identify(docs: DataFrame, models: Models, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` for each whole text.

    The language with the lowest cross-entropy per character wins; ``score`` is
    its share of the probability, with at most 50 characters' worth of
    evidence. ``accepted`` is false for texts that fit no language. NULL and
    texts without a letter are ``und`` with score 0 and not accepted. Repeated
    rows stay; an input column named like a result is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf(VERDICT)
    def verdict(texts: pd.Series) -> pd.DataFrame:
        m, rows = shared.value, []
        for t in texts:
            h, n = m.cross_entropy(t) if m.languages else (None, 0)
            if not n:
                rows.append((UNKNOWN, 0.0, False))
                continue
            best = int(h.argmin())
            score = 1 / np.exp(-(h - h[best]) * min(n, 50)).sum()
            rows.append((m.languages[best], float(score), bool(h[best] <= m.limits[best] + 8 / np.sqrt(n))))
        return pd.DataFrame(rows, columns=VERDICT.names)

    rest = [c for c in docs.columns if c not in VERDICT.names]
    found = docs.select(*rest, verdict(text).alias("_verdict"))
    return found.select(*rest, *(F.col(f"_verdict.{n}").alias(n) for n in VERDICT.names))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the labels is held out from training."""
    docs = read_documents(spark, tables_dir, "doc_id", "text", "lang")
    held_out = F.coalesce(fold_group() == 2, F.lit(False))
    models = train(docs.filter(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), models).drop("text")
