"""Integer text parsing with Python ``int()`` rules, and exact numeric comparison of text."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timestamps import _c

# Precision of the exact results: decimal(38, 0) holds any product of a 37-digit integer and 2.
EXACT_INTEGER = "decimal(38,0)"


@lru_cache(maxsize=1)
def _decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII digit, built from the Unicode tables."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


@lru_cache(maxsize=1)
def _whitespace_class() -> str:
    """A regex character class of every character Python's ``str.strip()`` removes."""
    chars = [cp for cp in range(sys.maxunicode + 1) if chr(cp).isspace()]
    return "[" + "".join(f"\\x{{{cp:x}}}" for cp in chars) + "]"


def strip_whitespace(col) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    ws = _whitespace_class()
    return F.regexp_replace(_c(col), f"^{ws}+|{ws}+$", "")


def parse_python_int(col) -> Column:
    """Integer text as Python's ``int()`` reads it, as decimal(38,0); anything else is null.

    Surrounding white space is ignored, a sign is optional, any Unicode decimal digit counts and
    single underscores may separate digits. Values beyond 38 digits give null.
    """
    src, dst = _decimal_digit_table()
    text = F.translate(strip_whitespace(col), src, dst)
    ok = text.rlike(r"^[+-]?[0-9]+(_[0-9]+)*$")
    return F.when(ok, F.regexp_replace(text, "_", "").try_cast(EXACT_INTEGER))


def scale_int(col, factor: int = 2) -> Column:
    """``factor`` times the parsed integer, exact in decimal(38,0); null when not an integer."""
    return F.try_multiply(parse_python_int(col), F.lit(factor).cast(EXACT_INTEGER)).cast(EXACT_INTEGER)


NUMERAL_PATTERN = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?\z"


def numeral_equals(text, exact) -> Column:
    """Three-valued: null when ``text`` is not a signed decimal numeral, else whether it equals ``exact``.

    The numeral may have a fraction, so ``8.0`` equals 8, but nothing around it. The comparison is exact.
    """
    t = _c(text)
    is_num = t.rlike(NUMERAL_PATTERN)
    sign = F.regexp_extract(t, NUMERAL_PATTERN, 1)
    whole = F.regexp_extract(t, NUMERAL_PATTERN, 2)
    frac = F.regexp_extract(t, NUMERAL_PATTERN, 3)
    whole_value = F.concat(sign, whole).try_cast(EXACT_INTEGER)
    equal = frac.rlike("^0*$") & F.coalesce(whole_value == _c(exact), F.lit(False))
    return F.when(is_num, equal)
