"""Operators that compare texts with each other, against all pairs."""

import random

import pytest

from lakegate.llm import components, lines, simhash, token_totals


def test_close_fingerprints_equal_all_pairs(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(150)]
    for v in values[:60]:
        for _ in range(4):
            for _ in range(rng.randint(1, 4)):
                v ^= 1 << rng.randrange(64)
            values.append(v)
    values += [0, 1, (1 << 64) - 1, (1 << 63)]
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    got = {(r.a, r.b) for r in simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "print long")).collect()}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2}
    assert got == want and len(want) > 50


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    random.Random(1).shuffle(links)
    out = {r.node: r.root for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert components.connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, text), (2, text), (9, text.upper()), (4, None), (5, ""), (6, "other words entirely"), (None, text), (3, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = simhash.near_duplicates(docs).collect()
    assert len(out) == len(rows)
    assert {(r.doc_id, r.component_id) for r in out} == {(3, 2), (2, 2), (9, 2), (4, 4), (5, 4), (6, 6), (None, 2)}
    assert sorted(r.doc_id for r in simhash.keep_one_per_group(docs).collect()) == [2, 4, 6]


def test_one_row_of_each_group_is_kept(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(300)) for x in "abc")
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_per_group(docs).collect()]
    assert len(kept) == 3 and set(kept) == {(1, a), (2, b), (None, c)}


@pytest.fixture(scope="module")
def line_docs(spark):
    rng = random.Random(6)
    vocabulary = [f"v{i}" for i in range(40)]
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(8, 12))] for _ in range(40)]
    rows = []
    for d in range(60):
        text = []
        for _ in range(4):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at, kind = rng.randrange(len(line)), rng.randrange(3)
                if kind == 0:
                    line[at] = rng.choice(vocabulary)
                elif kind == 1:
                    line.insert(at, rng.choice(vocabulary))
                else:
                    del line[at]
            text.append(" ".join(line))
        rows.append((d, "\n".join(text)))
    return rows + [(60, None), (61, ""), (None, rows[0][1])]


def _within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_repeated_lines_equal_all_pairs(spark, line_docs):
    out = lines.repeated_lines(spark.createDataFrame(line_docs, "doc_id long, text string")).collect()
    order = [(d, n, line.split()) for d, t in line_docs if d is not None for n, line in enumerate((t or "").split("\n"))]
    want = {}
    for i, (d, n, words) in enumerate(order):
        if words and any(words == w or min(len(words), len(w)) >= 8 and _within_one_edit(words, w) for _, _, w in order[:i]):
            want[d, n] = True
    assert {(r.doc_id, r.no) for r in out} == set(want) and len(want) > 50
    assert all((r.keep_doc_id, r.keep_no) < (r.doc_id, r.no) for r in out)


def test_documents_lose_repeated_lines(spark):
    long = "one two three four five six seven eight"
    rows = [(1, f"{long}\nshort", 45, 7), (2, f"own\n{long}", 43, 7), (3, long, 39, 7), (4, None, None, 7), (5, "short", 5, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, no int")
    out = {r.doc_id: (r.text, r.n_chars) for r in lines.drop_repeated_lines(docs).collect()}
    assert out == {1: (f"{long}\nshort", 45), 2: ("own", 3), 4: (None, None)}
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_go_only_if_they_repeat_exactly(spark):
    rows = [(1, "All rights reserved.\n\nfirst"), (2, "second\n\nall  rights reserved."), (3, "All rights waived.\n \nFirst"), (4, "first")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {(r.doc_id, r.no, r.keep_doc_id, r.keep_no, r.edits) for r in lines.repeated_lines(docs).collect()}
    assert out == {(2, 2, 1, 0, 0), (3, 2, 1, 2, 0), (4, 0, 1, 2, 0)}
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()} == {1: rows[0][1], 2: "second\n", 3: "All rights waived.\n "}


def test_columns_named_like_helpers_stay(spark):
    many = "\n".join(["again"] * 40_000)
    docs = spark.createDataFrame([(1, many, 5, "a", 7), (2, "other words", 6, "b", 8)], "doc_id long, text string, _gone int, _text string, _row int")
    assert sorted(tuple(r) for r in lines.drop_repeated_lines(docs).collect()) == [(1, "again", 5, "a", 7), (2, "other words", 6, "b", 8)]
    assert {r._row for r in simhash.keep_one_per_group(docs.filter("doc_id = 2")).collect()} == {8}


def test_token_totals_follow_changes(spark, scratch):
    store = f"{scratch}/totals"
    token_totals.create(spark, store)
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long"

    def commit(batch, rows):
        return token_totals.apply_changes(spark, store, batch, spark.createDataFrame(rows, schema))

    def totals():
        return {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in token_totals.totals(spark, store).collect()}

    assert totals() == {}
    first = [(1, "a", "en", "t", 10), (2, "a", "en", "t", 5), (3, "b", None, "t", 7), (None, "b", "de", "t", 9), (1, "a", "en", "t", 10)]
    assert commit(1, first) and not commit(1, first)
    assert totals() == {("a", "en"): (2, 15), ("b", None): (1, 7)}
    assert commit(2, [(1, "b", "en", "t", 12), (2, None, None, "t", None), (8, "a", "en", "t", None)])
    assert totals() == {("b", "en"): (1, 12), ("b", None): (1, 7)}
    assert commit(3, []) and totals() == {("b", "en"): (1, 12), ("b", None): (1, 7)}


def test_last_change_of_a_batch_counts(spark, scratch):
    store = f"{scratch}/totals"
    token_totals.create(spark, store)
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long, seq long"
    rows = [(1, "a", "en", "t", 10, 1), (1, "a", "en", "t", None, 2), (2, "a", "en", "t", None, 1), (2, "a", "en", "t", 3, 5), (2, "a", "en", "t", 8, 4)]
    assert token_totals.apply_changes(spark, store, 1, spark.createDataFrame(rows, schema))
    assert [(r.n_docs, r.n_tokens) for r in token_totals.totals(spark, store).collect()] == [(1, 3)]
