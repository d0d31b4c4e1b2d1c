"""Phrases equal those of a full count of all word sequences."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lakegate.llm.phrases import collocations


def expected(rows, min_count, best):
    counts, n, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", text or ""):
            w = [x for x in re.split("[ \t]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece)) if x]
            n[lang] += len(w)
            counts[lang].update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if len(p) > 1 and a >= min_count}
        parts = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and c[p[i:j]] <= a}
        rows = []
        for p, a in phrases.items():
            if p not in parts:
                score, _, left, right = min((1000 * a * n[lang] // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("min_count, best", [(3, 10), (3, 10_000), (5, 40)])
def test_phrases_equal_a_full_count(spark, min_count, best):
    # Invented sentences: few common words, many rare ones, and set phrases.
    rng = random.Random(best)
    fixed = [["New", "york", "city"], ["state", "of", "the", "art"], ["ÉTÉ", "indien"], ["of", "the"]]
    rows = [("en", None), (None, "a b. A b"), ("en", ""), ("en", ".,;"), ("xx", "x\ty x  y\x0bx y")]
    for _ in range(250):
        words = []
        for _ in range(rng.randrange(30)):
            words += rng.choice(fixed) if rng.random() < 0.2 else [f"w{int(rng.paretovariate(0.7)) % 300}"]
            words += [rng.choice([",", ".", "\n"])] if rng.random() < 0.1 else []
        rows.append((rng.choice(["en", "fr"]), " ".join(words)))
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations(docs, min_count=min_count, best=best).collect())) == expected(rows, min_count, best)


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string, n long")).collect() == []
