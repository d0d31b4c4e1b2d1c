"""Quality rules for texts and for the hosts that they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.common import read_documents, written

WINDOW = 5
# Share of a host's documents that may break a rule, after shrinking, before all of them go.
MAX_FAILING = 0.5
RULES = ("base_failed", "symbols_failed", "lines_failed")


def _measured(docs: DataFrame) -> DataFrame:
    """Add the word, symbol, line and repetition counts of each whole text.

    Each step names what the next one reads several times, so that Spark computes
    it once.
    """
    body = F.coalesce("text", F.lit(""))
    spaced = F.translate(body, "\t\n\x0b\x0c\r", " " * 5)
    words = F.filter(F.split(spaced, " "), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^ \t-\r]"))
    n_symbols = F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))
    df = docs.select("doc_id", "host", words.alias("words"), lines.alias("lines"), n_symbols.alias("n_symbols"))
    parts = ", ".join(f"words[i + {k}]" for k in range(WINDOW))
    df = df.select(
        "doc_id", "host",
        F.size("words").cast("long").alias("n_words"),
        F.expr("aggregate(words, 0L, (n, w) -> n + length(w))").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            f"if(size(words) < {WINDOW}, array(), transform(sequence(0, size(words) - {WINDOW}), i -> xxhash64({parts})))"
        ).alias("grams"),
    )
    rest = [c for c in df.columns if c != "grams"]
    # Windows sorted by hash: equal ones are neighbours. Most texts have none and sort nothing.
    df = df.select(
        *rest,
        F.expr(
            "if(size(array_distinct(grams)) = size(grams), array(), sort_array(transform(grams, (g, i) -> struct(g, i))))"
        ).alias("spots"),
    )
    df = df.select(
        *rest,
        F.expr("sort_array(transform(filter(spots, (s, k) -> s.g = get(spots, k - 1).g OR s.g = get(spots, k + 1).g), s -> s.i))").alias(
            "starts"
        ),
    )
    covered = f"aggregate(starts, struct(0 AS n, 0 AS e), (a, i) -> struct(a.n + i + {WINDOW} - greatest(i, a.e) AS n, i + {WINDOW} AS e), a -> a.n)"
    return df.select(*rest, F.expr(covered).cast("long").alias("n_repeat_words"))


def _prior(hosts: DataFrame, rule: str) -> tuple[float, float]:
    """Beta prior of a rule's failure rate, fitted to the hosts' own rates by their mean and variance.

    Rates of small hosts differ by chance alone. What chance explains is taken off
    the variance first, so that only true differences between hosts weaken the prior.
    """
    rate = F.col(rule) / F.col("n_docs")
    mean, variance, chance = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    if variance is None:  # a lone host says nothing about others
        return mean, 1 - mean
    spread = mean * (1 - mean)
    true = (variance - spread * chance) / (1 - chance) if chance < 1 else 0.0
    # Hosts that hardly differ say much about each other.
    weight = min(max(spread / true - 1, 1.0), 1e4) if true > 0 else 1e4
    return mean * weight, (1 - mean) * weight


def judge_by_host(
    docs: DataFrame, doc_id: str = "doc_id", host: str = "source", text: str = "text", max_failing: float = MAX_FAILING
) -> DataFrame:
    """Judge each text by its own rules and by how often its host breaks them.

    Per row: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    five-word windows that occur twice or more, found by their 64-bit hashes) and
    whether a rule is broken: ``base_failed`` (under 10 words, or over 20% repeated
    words), ``symbols_failed`` (a symbol for every two words), ``lines_failed``
    (over half of the lines repeated).

    Failures are summed by host. A host's rate for a rule is shrunk towards that
    of all hosts with a beta prior fitted to the hosts, so a few bad documents do
    not condemn a small host; a host fails if any shrunk rate exceeds
    ``max_failing``. ``kept`` is true for a text that passes the base rules and
    whose host passes. Symbols and lines count only against the host.

    NULL counts as an empty text. Texts without a host are judged by their own
    rules alone. Repeated rows stay and count each.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = written(
        _measured(rows)
        .withColumn("base_failed", base)
        .withColumn("symbols_failed", 2 * F.col("n_symbols") > F.col("n_words"))
        .withColumn("lines_failed", 2 * F.col("n_dup_lines") > F.col("n_lines")),
        "text-quality",
    )
    failures = [F.sum(F.col(r).cast("long")).alias(r) for r in RULES]
    hosts = written(rows.filter("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n_docs"), *failures), "host-quality")
    rates: list[Column] = []
    for rule in RULES:
        a, b = _prior(hosts, rule)
        rates.append((F.col(rule) + a) / (F.col("n_docs") + a + b))
    # Written host totals have a known size: Spark broadcasts them while they are small.
    verdict = hosts.select("host", F.greatest(*rates).alias("host_failing"))
    out = rows.join(verdict, "host", "left")
    kept = ~F.col("base_failed") & (F.coalesce("host_failing", F.lit(0.0)) <= max_failing)
    return out.withColumn("kept", kept).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        *RULES,
        F.col("host").alias("host"),
        "host_failing",
        "kept",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts and verdict of every document, its ``source`` being the host."""
    return judge_by_host(read_documents(spark, tables_dir, "doc_id", "source", "text"))
