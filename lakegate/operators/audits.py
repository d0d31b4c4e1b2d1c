"""Data-quality audits over keys, requests and identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.functions.keys import key_name
from lakegate.functions.text import casefold_nfc, is_nfc, trim_white_space

MAX_KEY_BYTES = 1024  # keys longer than this many UTF-8 bytes are flagged too_long

# Characters that need escaping in URLs or shells: space, '%', '#', '?', backslash, controls.
SPECIAL_CHARS = r"[ %#?\\\x00-\x1F\x7F-\x9F]"


def key_issues(keys: DataFrame) -> DataFrame:
    """One row per (key, issue) for each hygiene issue of a stored key.

    Folder markers are judged on their name without the final '/', but for empty
    segments on the whole key: ``a//`` has one, ``a/`` has none. The NFC check
    only runs for keys with non-ASCII characters (ASCII is always NFC).
    """
    name = key_name("key")
    last = F.substring_index(name, "/", -1)
    segs = F.split(name, "/")
    non_ascii = name.rlike(r"[^\x00-\x7F]")
    k = keys.select("key", name.alias("_name"), last.alias("_last"), segs.alias("_segs"), non_ascii.alias("_na"))
    ascii_part = k.filter(~F.col("_na")).withColumn("_nfc", F.lit(True))
    other = k.filter(F.col("_na")).withColumn("_nfc", is_nfc(F.col("_name")))
    k = ascii_part.unionByName(other)
    checks = [
        ("hidden", F.col("_last").startswith(".") | F.col("_last").startswith("_")),
        ("empty_segment", F.col("key").contains("//") | F.col("key").startswith("/")),
        ("dot_segment", F.exists("_segs", lambda s: s.isin(".", ".."))),
        ("special_char", F.col("_name").rlike(SPECIAL_CHARS)),
        ("not_nfc", ~F.col("_nfc")),
        ("non_ascii", F.col("_na")),
        ("too_long", F.octet_length("_name") > MAX_KEY_BYTES),
    ]
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(label)) for label, cond in checks]), lambda x: x.isNotNull()
    )
    return k.select("key", F.explode(issues).alias("issue"))


def colliding_keys(keys: DataFrame) -> DataFrame:
    """Distinct keys that become equal under NFC plus full case folding.

    Only keys whose folded form occurs twice or more are returned; each
    group's key list is the output itself and holds only the colliding
    variants.
    """
    # ASCII keys are already NFC and fold to their ASCII lower case, so only
    # keys with other characters go through Python.
    non_ascii = F.col("key").rlike(r"[^\x00-\x7F]")
    ascii_keys = keys.filter(~non_ascii).select("key", F.lower("key").alias("normalized"))
    other = keys.filter(non_ascii).select("key", casefold_nfc(F.col("key")).alias("normalized"))
    folded = ascii_keys.unionByName(other)
    return (
        folded.groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("key")).alias("keys"))
        .filter(F.col("n") >= 2)
        .select("normalized", "keys", "n")
    )


def normalized_email(col: str = "email") -> F.Column:
    """Trimmed of white space at both ends and lower-cased; NULL when empty."""
    e = F.lower(trim_white_space(col))
    return F.when(F.length(e) > 0, e)


def duplicate_emails(identities: DataFrame) -> DataFrame:
    """Addresses shared by several identities once case and surrounding spaces are ignored."""
    norm = F.lower(trim_white_space("email"))
    ids = identities.filter(F.col("email").isNotNull()).select(norm.alias("email"), "identity_id")
    counts = ids.groupBy("email").agg(F.countDistinct("identity_id").alias("n")).filter(F.col("n") >= 2)
    shared = ids.join(counts, "email", "left_semi")
    return shared.groupBy("email").agg(F.array_sort(F.collect_set("identity_id")).alias("identity_ids"), F.count(F.lit(1)).alias("n"))


def request_problems(requests: DataFrame) -> DataFrame:
    """Add ``problem``: the first failed check of an object request, NULL when valid.

    The NFC check runs only on keys with non-ASCII characters.
    """
    key, action = F.col("key"), F.col("action")
    na = key.rlike(r"[^\x00-\x7F]")
    base = requests.withColumn("_na", F.coalesce(na, F.lit(False)))
    base = base.filter(~F.col("_na")).withColumn("_nfc", F.lit(True)).unionByName(
        base.filter(F.col("_na")).withColumn("_nfc", is_nfc(key))
    )
    segs = F.split(key, "/")
    problem = (
        F.when(key.isNull(), F.lit("null_key"))
        .when(action.isNull(), F.lit("null_action"))
        .when(~action.isin("read", "write", "delete"), F.lit("unknown_action"))
        .when(key.startswith("/"), F.lit("leading_slash"))
        .when(key.contains("//"), F.lit("empty_segment"))
        .when(F.exists(segs, lambda s: s.isin(".", "..")), F.lit("dot_segment"))
        .when(key.rlike(r"(?U)^\s|\s$"), F.lit("edge_space"))
        .when(~F.col("_nfc"), F.lit("not_nfc"))
        .when((action == "write") & F.col("content").isNull(), F.lit("missing_body"))
    )
    return base.withColumn("problem", problem).drop("_na", "_nfc")


def verify_bodies(objects: DataFrame, digests: DataFrame) -> DataFrame:
    """Compare stored bodies with the SHA-256 digests that their uploaders noted.

    One row per key of either table. ``status`` is ``not_listed``, ``no_digest``,
    ``no_body``, ``ok`` (the latest digest fits), ``stale`` (only an earlier one
    fits) or ``corrupt``; ``matched_digest_id`` is the latest digest that fits.
    Bodies are hashed where they are read, so none is shuffled, and repeated
    rows change nothing.
    """
    bodies = objects.select("key", F.sha2("content", 256).alias("_body"), F.lit(True).alias("_listed"))
    at = F.struct("recorded_at", "digest_id")
    noted = digests.groupBy("key", F.lower("sha256").alias("_sha")).agg(F.max(at).alias("_at"))
    per_key = bodies.join(noted, "key", "full_outer").groupBy("key").agg(
        F.max("_listed").alias("listed"),
        F.max("_body").alias("body"),
        F.max("_at").alias("latest"),
        F.max(F.when(F.col("_sha") == F.col("_body"), F.col("_at"))).alias("fits"),
    )
    status = (
        F.when(F.col("listed").isNull(), "not_listed")
        .when(F.col("latest").isNull(), "no_digest")
        .when(F.col("body").isNull(), "no_body")
        .when(F.col("fits") == F.col("latest"), "ok")
        .when(F.col("fits").isNotNull(), "stale")
        .otherwise("corrupt")
    )
    return per_key.select("key", status.alias("status"), F.col("fits.digest_id").alias("matched_digest_id"))
