"""Property checks: duration text against timedelta, integer parsing against int()."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pelican.functions.numbers import parse_python_int
from pelican.functions.timestamps import duration_text

MS = st.integers(min_value=-10 ** 12, max_value=10 ** 12)

# Text close to integers: digits from several scripts, signs, underscores and white space.
DIGITS = st.sampled_from(list("0123456789") + ["٣", "４", "७", "𝟗"])
PIECES = st.one_of(DIGITS, st.sampled_from(["_", "+", "-", " ", "\t", ".", "e", "x", "　"]))
NEAR_INTEGER = st.lists(PIECES, max_size=12).map("".join)


@settings(max_examples=40, deadline=None)
@given(st.lists(MS, min_size=1, max_size=50))
def test_duration_text_equals_timedelta(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms bigint")
    got = [r.t for r in df.select(duration_text("ms").alias("t")).collect()]
    assert got == [str(dt.timedelta(milliseconds=v)) for v in values]


def python_int(text):
    try:
        v = int(text)
    except ValueError:
        return None
    return v if abs(v) < 10 ** 38 else None


@settings(max_examples=40, deadline=None)
@given(st.lists(NEAR_INTEGER, min_size=1, max_size=50))
def test_integer_parsing_equals_python_int(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(parse_python_int(F.col("s")).alias("v")).collect()]
    want = [python_int(t) for t in texts]
    assert got == [None if w is None else Decimal(w) for w in want]
