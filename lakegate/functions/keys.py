"""Expressions over '/'-separated object keys.

Keys are literal and case-sensitive: nothing here trims, folds case or
normalizes Unicode, and '..', '%' and '//' carry no special meaning.
All functions stay inside Spark's code generation (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_segment(key: str | Column) -> Column:
    """Text before the first '/', the whole key when there is none, NULL for NULL."""
    return F.substring_index(_c(key), "/", 1)


def starts_with(key: str | Column, prefix: str) -> Column:
    """Byte-for-byte prefix test; a literal prefix reaches Parquet as a pushed filter."""
    return _c(key).startswith(prefix)


def is_folder_marker(key: str | Column) -> Column:
    return _c(key).endswith("/")


def key_name(key: str | Column) -> Column:
    """The key without one final '/', so folder markers are judged by their name."""
    k = _c(key)
    return F.when(k.endswith("/"), k.substr(F.lit(1), F.length(k) - 1)).otherwise(k)


def folder_prefixes(key: str | Column) -> Column:
    """Array of every prefix of ``key`` that ends in '/', except the key itself.

    'a/b/c' gives ['a/', 'a/b/']; the folder marker 'a/b/' gives ['a/'];
    'a//b' gives ['a/', 'a//'] (empty segments are literal).
    """
    k = _c(key)
    segs = F.split(k, "/")
    n = F.size(segs)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(segs, 1, i), "/"), F.lit("/")),
    )
    return F.when(n > 1, F.filter(prefixes, lambda p: p != k)).otherwise(F.array().cast("array<string>"))
