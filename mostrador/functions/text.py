"""Text normalisation used for status keys, payment methods and contact data."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Precomposed accented Latin letters and the base letter each one maps to.
ACCENTED = "".join(c for c in map(chr, range(0x00C0, 0x0250)) if unicodedata.decomposition(c)[:1] == "0")
UNACCENTED = "".join(unicodedata.normalize("NFD", c)[0] for c in ACCENTED)


def strip_accents(c: Column) -> Column:
    """Remove accents, whether stored precomposed or as combining marks."""
    return F.translate(F.regexp_replace(c, r"\p{M}", ""), ACCENTED, UNACCENTED)


def text_key(c: Column) -> Column:
    """Matching key of a label: trimmed, lower-cased and without accents."""
    return strip_accents(F.lower(F.trim(c)))


def squeeze_spaces(c: Column) -> Column:
    """Trim and turn inner runs of spaces into one space."""
    return F.trim(F.regexp_replace(c, " {2,}", " "))


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition (Spark has no built-in normaliser)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


# Text made only of code points below U+0300 (Latin letters, precomposed
# accents included) is already in NFC; anything else may change under it.
MAY_CHANGE_UNDER_NFC = r"[^\x{0000}-\x{02FF}]"


def with_nfc(df: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` in Unicode NFC.

    Only rows holding code points from U+0300 on (combining marks and the
    like) go through the Python normaliser; all others keep their text on
    the JVM side.
    """
    may_change = F.coalesce(F.col(column).rlike(MAY_CHANGE_UNDER_NFC), F.lit(False))
    stable = df.where(~may_change)
    changed = df.where(may_change).withColumn(column, nfc(F.col(column)))
    return stable.unionByName(changed)


def title_words(c: Column) -> Column:
    """Each space-separated word with an upper-case first letter, rest lower case."""
    return F.initcap(F.lower(c))
