"""Operators that judge one text at a time, against plain versions and on odd rows."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakegate.llm import exact_copies, hosts, languages, packing, secrets, simhash, toxicity

# Invented texts and credentials, made up for these tests.
ODD = [
    (1, None, None),
    (2, "", "a"),
    (3, " \t\n", "a"),
    (4, "one", "a"),
    (5, "The cat sat on the mat.\nThe cat sat on the mat.\nA b c d e f g A b c d e f g", "a"),
    (5, "The cat sat on the mat.\nThe cat sat on the mat.\nA b c d e f g A b c d e f g", "a"),
    (6, "word " * 30_000, "b"),
    (None, "no id here but twelve words of text are in this line now", None),
    (7, "Élan ünïcode 漢字 😀 # $ | <x>", "b"),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(*r, 1, "x") for r in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int, spans string")


def test_quality_counts(spark, odd_docs):
    got = {(r.doc_id, r.n_words): r for r in hosts.judge_by_host(odd_docs).collect()}
    for doc_id, text, _ in ODD:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = {}
        for i, g in enumerate(grams):
            seen.setdefault(g, []).append(i)
        covered = {k for at in seen.values() if len(at) > 1 for i in at for k in range(i, i + 5)}
        r = got[doc_id, len(words)]
        assert r.word_chars == sum(map(len, words)) and r.n_repeat_words == len(covered)
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    assert hosts.judge_by_host(odd_docs.limit(0)).count() == 0


def test_a_bad_host_loses_its_good_texts(spark):
    good, bad = " ".join(f"w{i}" for i in range(40)), "x y"
    rows = [(i, f"h{i % 8}", good) for i in range(400)] + [(i, "spam", bad if i % 10 else good) for i in range(400, 500)]
    rows += [(500, "small", bad), (501, "small", good)]
    out = {r.doc_id: r.kept for r in hosts.judge_by_host(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert all(out[i] for i in range(400)) and not any(out[i] for i in range(400, 500)) and out[501]


def test_chance_condemns_no_small_host(spark):
    """Each invented text fails with the same chance, so no host is worse than another."""
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{i}" for i in range(40)), "x y"]
    rows = [(i, f"h{i // 3}", texts[int(rng.random() < 0.3)]) for i in range(3000)]
    out = hosts.judge_by_host(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert out.filter("kept = base_failed").count() == 0


def test_exact_copies(spark, odd_docs):
    out = exact_copies.exact_copies(odd_docs).collect()
    assert len(out) == len(ODD)
    empty = [r for r in out if r.doc_id in (1, 2, 3)]
    assert {r.keep_id for r in empty} == {3} and {r.group_size for r in empty} == {3}
    assert [r.kept for r in out if r.doc_id == 5].count(True) == 1
    assert exact_copies.exact_copies(odd_docs.limit(0)).count() == 0


def test_clashing_chunk_identifiers_are_numbered_anew(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a ")], "doc_id long, text string")

    def weak_first(chunk, attempt):
        return b"same" if attempt == 0 else exact_copies.chunk_identifier(chunk, attempt)

    out = {r.doc_id: r.keep_id for r in exact_copies.exact_copies(docs, identify=weak_first).collect()}
    assert out == {1: 3, 2: 2, 3: 3}


def test_chunks_join_to_the_text_and_recover_after_an_insert():
    body = np.random.default_rng(1).integers(97, 122, 300_000, np.uint8).tobytes()
    a, b = list(exact_copies.chunks(body)), list(exact_copies.chunks(body[:1000] + b"new" + body[1000:]))
    assert b"".join(a) == body and max(map(len, a)) <= exact_copies.LARGEST
    assert len(set(a) - set(b)) <= 2
    assert list(exact_copies.chunks(b"")) == [b""]
    assert b"".join(exact_copies.chunks(b"x" * 200_000)) == b"x" * 200_000


def test_secrets():
    token = "ghp_" + "z9" * 15
    text = f"İ password = 'abcdefghijkl' secret: token = mnopqrstuvwx AKIA{'A1' * 8} {'0f' * 9} {token}{secrets.token_checksum('z9' * 15)} {token}000000"
    spans = secrets.find_spans(text)
    found = [(secrets.KINDS[k], text[a:b]) for a, k, b in spans]
    assert found == [
        ("assign", "password = 'abcdefghijkl"),
        ("access", f"AKIA{'A1' * 8}"),
        ("hex", "0f" * 9),
        ("code_token", token + secrets.token_checksum("z9" * 15)),
    ]
    plain = [m.span() for m in secrets.ASSIGN.finditer(text) if len(m[2]) >= 12]
    assert [(a, b) for a, k, b in spans if k == 0] == plain


def test_secret_columns_and_redaction(spark, odd_docs):
    out = secrets.scan_secrets(odd_docs)
    assert out.count() == len(ODD) and {r.spans for r in out.collect()} == {""}
    docs = spark.createDataFrame([(1, "a token=abcdefghijklmnop b"), (2, None)], "doc_id long, text string")
    assert [r.text for r in secrets.redact_secrets(docs).orderBy("doc_id").collect()] == ["a [SECRET] b", None]
    assert secrets.scan_secrets(odd_docs.limit(0)).count() == 0


def test_packing_places_every_token_once(spark, odd_docs):
    content = packing.tokenizer_file()
    tokenizer = Tokenizer.from_str(content)
    out = packing.pack_documents(odd_docs, content, max_tokens=64, max_segments=3, with_ids=True).collect()
    expected = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for _, t, _ in ODD)
    assert sum(r.length for r in out) == sum(map(len, expected))
    sequences, documents = {}, {}
    for r in out:
        ids = np.frombuffer(r.ids, "<u4")
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, ids.tolist()))
    for parts in sequences.values():
        parts.sort()
        assert len(parts) <= 3 and sum(n for _, n in parts) <= 64
        assert [a for a, _ in parts] == list(np.cumsum([0] + [n for _, n in parts[:-1]]))
    once = documents[6, 30_001]
    assert sum((ids for _, ids in sorted(once)), []) == next(e for e in expected if len(e) == 30_001)
    assert packing.pack_documents(odd_docs.limit(0), content).count() == 0


def test_short_texts_need_no_padding(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "repeat('word ', int(id % 7)) text")
    out = packing.pack_documents(docs, packing.tokenizer_file(), max_segments=16).groupBy("sequence_id").agg({"length": "sum"})
    lengths = [r[1] for r in out.collect()]
    assert len(lengths) > 200 and all(n & (n - 1) == 0 for n in lengths)


def test_word_ids_equal_those_of_the_tokenizer():
    encode, library = packing.WordEncoder(packing.tokenizer_file()), Tokenizer.from_str(packing.tokenizer_file())
    texts = ["", "It's fine, isn't it?!", "ΑΣ ας Élan e\u0301lan İstanbul", "a\u00a0b x\u0085y 12 ab3 _c_ <|> 漢字😀", "Word word. WORD... " + "ab" * 500]
    for text in texts * 2:
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_keeps_the_loss_limit():
    rng = np.random.default_rng(2)
    tokens = rng.integers(1, 90, 200)
    loss_from = rng.integers(0, 60, 200)
    packed = packing.pack(tokens, loss_from, (100, 5, 40))
    for pieces_ in packed:
        loss = sum(max(0, s + n - max(s, loss_from[i])) for i, s, n in pieces_)
        assert len(pieces_) <= 5 and sum(n for *_, n in pieces_) <= 100 and loss <= 40
    assert sum(n for p in packed for *_, n in p) == tokens.sum()


def _sentence(rng, syllables):
    return " ".join("".join(rng.choice(syllables, 3)) for _ in range(30))


def test_languages_are_told_apart(spark):
    rng = np.random.default_rng(3)
    kinds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ver", "ung"]}
    rows = [(i, _sentence(rng, kinds[lang]), lang) for i in range(120) for lang in kinds]
    models = languages.train(spark.createDataFrame([*rows, (0, None, "aa"), (0, "x", None)], "doc_id long, text string, lang string"))
    new = [(lang, _sentence(rng, kinds[lang])) for lang in kinds for _ in range(10)] + [("und", None), ("und", "12 !?"), ("und", "")]
    new += [("odd", "qqqq xxxx wwww " * 20)]
    out = languages.identify(spark.createDataFrame(new, "want string, text string"), models).collect()
    for r in out:
        assert r.want == "odd" or r.lang_pred == r.want
        assert r.accepted == (r.want in kinds) and 0 <= r.score <= 1


def test_character_model_sums_to_one(spark):
    docs = spark.createDataFrame([("ab ab abba", "x")] * 5, "text string, lang string")
    models = languages.train(docs)
    x = languages.letters("abba")
    context = np.concatenate((np.full(2, 32, np.uint64), x))[:4]
    total = sum(np.exp(models.log_probability(np.append(context[-3:], np.uint64(ord(c))))[0]) for c in "ab ")
    assert 0.97 < total < 1.03


def test_toxic_words_are_learned(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(600):
        words = _sentence(rng, ["ra", "ne", "sto", "li", "ven"]).split()
        if i % 3 == 0:
            words[i % 30] = words[(i + 7) % 30] = ["vilescum", "badmouth"][i % 2]
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.filter("doc_id < 450"))
    out = toxicity.score_toxicity(docs.filter("doc_id >= 450"), model).collect()
    assert np.mean([r.predicted == r.toxic for r in out]) > 0.95
    odd = toxicity.score_toxicity(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert [r.predicted for r in odd] == [0, 0]


def test_toxicity_scores_do_not_depend_on_the_sample(spark):
    # Invented words; a tenth of the texts is toxic, and half of those show no sign of it.
    rng = np.random.default_rng(8)
    rows = []
    for i in range(4000):
        words = _sentence(rng, ["ra", "ne", "sto", "li", "ven"]).split()
        if i % 20 == 0:
            words[i % 30] = words[(i + 7) % 30] = "vilescum"
        rows.append((i, " ".join(words), int(i % 10 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()
    for sample in (4000, 400):
        scores = toxicity.score_toxicity(docs, toxicity.train(docs, sample)).toPandas()["score"]
        assert 0.07 < scores.mean() < 0.13


def test_fingerprint_by_hand():
    import xxhash

    text = "A b C d a b c d"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(6)]
    assert simhash.fingerprint(text) == sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > 6)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
