"""Documents linked by shingle similarity equal a comparison of all pairs."""

import random

import pytest

from lakegate.llm.jaccard import linked_documents


def expected(rows, words=4, percent=85):
    sets = {}
    for i, (_, text) in enumerate(rows):
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                root[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(rows))


def made_texts(seed):
    """Invented texts: families of edited copies, a passage that many share, and odd rows."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(4000)}"
    passage = [word() for _ in range(40)]
    texts = [None, "", "  \n", "One", "one", "two words", "Two  Words", "a b c", "same " * 50]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([5, 30, 90, 200]))]
        if rng.random() < 0.5:
            base += passage
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += texts[-5:]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_links_equal_all_pairs(spark, seed):
    rows = made_texts(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, linked_documents(docs).collect())) == expected(rows)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id string, text string, set_id int, token int")
    assert linked_documents(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b", 1), ("x", "A b", 1), ("x", "A b", 1)], "doc_id string, text string, set_id int")
    assert sorted(map(str, (r.component_id for r in linked_documents(docs).collect()))) == ["x", "x", "x"]
