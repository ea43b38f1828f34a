"""Text normalisation expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  The one exception is Unicode NFC normalisation, which Spark
has no function for; ``nfc`` runs it as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Remove surrounding spaces and tabs."""
    return F.btrim(col_(c), F.lit(" \t"))


def upper_ascii(c: Column | str) -> Column:
    """Upper-case ASCII letters only; every other character is kept."""
    return F.translate(col_(c), ASCII_LOWER, ASCII_UPPER)


def code_key(c: Column | str) -> Column:
    """Normalised code: surrounding blanks removed, ASCII letters upper-cased."""
    return upper_ascii(trim_blanks(c))


def upper_trim(c: Column | str) -> Column:
    """Surrounding blanks removed, upper-cased by Unicode rules."""
    return F.upper(trim_blanks(c))


def lower_trim(c: Column | str) -> Column:
    """Surrounding blanks removed, lower-cased by Unicode rules."""
    return F.lower(trim_blanks(c))


def digits_only(c: Column | str) -> Column:
    """Keep ASCII digits only."""
    return F.regexp_replace(col_(c), "[^0-9]", "")


def split_list(c: Column | str, separators: str = ",;") -> Column:
    """Split a free-text list at any of ``separators``; pieces trimmed, empties dropped.

    Positions of the returned array are the positions among kept pieces, so a
    ``posexplode`` of it numbers the pieces without a window.
    """
    pattern = "[" + "".join("\\" + s for s in separators) + "]"
    pieces = F.transform(F.split(col_(c), pattern), lambda p: trim_blanks(p))
    return F.filter(pieces, lambda p: p != F.lit(""))


@F.pandas_udf(StringType())
def _nfc_collapse(s: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        return " ".join(unicodedata.normalize("NFC", v).split())
    return s.map(one)


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of the whole text."""
    return _nfc(col_(c))


def nfc_collapse(c: Column | str) -> Column:
    """NFC form, runs of white space collapsed to one space, surrounding spaces removed."""
    return _nfc_collapse(col_(c))
