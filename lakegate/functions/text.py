"""Unicode-aware text helpers.

Spark has no built-in Unicode normalization, so NFC checks and case folding
are Arrow-batched pandas UDFs over single strings; everything else is a
built-in expression.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.BooleanType())
def is_nfc(s: pd.Series) -> pd.Series:
    """True when the string equals its Unicode NFC form (NULL stays NULL)."""
    return pd.Series([None if v is None else unicodedata.is_normalized("NFC", v) for v in s], dtype=object)


@F.pandas_udf(T.StringType())
def casefold_nfc(s: pd.Series) -> pd.Series:
    """NFC normalization followed by full Unicode case folding."""
    return pd.Series([None if v is None else unicodedata.normalize("NFC", v).casefold() for v in s], dtype=object)


def trim_white_space(col: str | Column) -> Column:
    """Remove Unicode white space (spaces, tabs, no-break spaces...) at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
