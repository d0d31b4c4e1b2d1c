"""Find credentials in text: keyword prefilter, anchored patterns, checksums.

An Aho-Corasick automaton finds every keyword in one pass over the text; the
patterns are then tried only at those places. Tokens that carry a checksum
(GitHub and npm tokens, BIP-32 private keys) count only if it is right. Runs of
hexadecimal digits have no keyword and are searched directly.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.llm.common import read_documents

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CODE_TOKEN = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
PRIVATE_KEY = re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![1-9A-HJ-NP-Za-km-z])")

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "code_token", "private_key")
KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), "assign"),
    "akia": "access",
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), "code_token"),
    "xprv": "private_key",
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
FOUND = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_assign", "n_access", "n_hex")]
    + [T.StructField(n, T.StringType()) for n in ("base_sha256", "spans")]
)


def token_checksum(body: str) -> str:
    """The six base-62 digits of the CRC-32 that end a GitHub or npm token."""
    n, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, d = divmod(n, 62)
        digits = BASE62[d] + digits
    return digits


def base58_valid(key: str) -> bool:
    """Whether the last four bytes are the double SHA-256 of the rest."""
    n = 0
    for c in key:
        n = n * 58 + BASE58.index(c)
    raw = n.to_bytes(82, "big") if n.bit_length() <= 656 else b""
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    a = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        a.add_word(word, (len(word), kind))
    a.make_automaton()
    return a


def _match(kind: str, text: str, at: int) -> tuple[int, bool] | None:
    """End of the pattern anchored at ``at`` and whether it counts, or None."""
    if kind == "assign":
        m = ASSIGN.match(text, at)
        return m and (m.end(), len(m[2]) >= 12)
    if kind == "access":
        m = ACCESS.match(text, at)
        return m and (m.end(), m.end() - at >= 18)
    if kind == "code_token":
        m = CODE_TOKEN.match(text, at)
        return m and (m.end(), token_checksum(m[1]) == m[2])
    m = PRIVATE_KEY.match(text, at)
    return m and (m.end(), base58_valid(m[0]))


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of each secret, sorted; ends are exclusive.

    Matches of one kind never overlap: a match that is too short to count
    still uses up its characters, as in a plain left-to-right search.
    """
    low = text.lower()
    if len(low) != len(text):  # a letter whose lower case is two characters would shift the places
        low = "".join(c.lower() if c < "\x80" else c for c in text)
    used = dict.fromkeys(KINDS, 0)
    found = []
    for last, (length, kind) in _keywords().iter(low):
        at = last - length + 1
        if at >= used[kind] and (m := _match(kind, text, at)):
            used[kind] = m[0]
            if m[1]:
                found.append((at, KINDS.index(kind), m[0]))
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _listed(spans) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


@F.pandas_udf(FOUND)
def _scan(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        spans = find_spans(text or "")
        base = [s for s in spans if s[1] < 3]
        n = [sum(s[1] == k for s in base) for k in range(3)]
        rows.append((*n, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
    return pd.DataFrame(rows, columns=FOUND.names)


@F.pandas_udf(T.StringType())
def _redact(texts: pd.Series) -> pd.Series:
    out = []
    for text in texts:
        parts, end = [], 0
        for a, _, b in find_spans(text or ""):
            if a >= end:
                parts += [text[end:a], "[SECRET]"]
            end = max(end, b)
        out.append("".join(parts) + text[end:] if parts else text)
    return pd.Series(out, dtype=object)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the secrets found in each whole text.

    Columns: counts ``n_assign``, ``n_access``, ``n_hex``; ``spans``, the
    comma-joined ``kind:start:end`` of every secret in code points; and
    ``base_sha256``, a digest of those of the first three kinds. NULL and empty
    texts have no spans. Rows are judged one by one, so repeated rows stay;
    an input column named like a result is replaced.
    """
    rest = [c for c in docs.columns if c not in FOUND.names]
    return docs.select(*rest, _scan(text).alias("_found")).select(*rest, *(F.col(f"_found.{n}").alias(n) for n in FOUND.names))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret in the text by ``[SECRET]``; all rows and columns stay."""
    return docs.withColumn(text, _redact(text))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return scan_secrets(read_documents(spark, tables_dir, "doc_id", "text")).drop("text")
