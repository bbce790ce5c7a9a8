"""Column functions: time parsing, duration text, hours, hashing and text helpers."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from pelican.functions import hashing, timestamps as T


def one(spark, col, value, kind):
    return spark.createDataFrame([(value,)], f"v {kind}").select(col(F.col("v")).alias("out")).first().out


@pytest.mark.parametrize("ms,want", [
    (0, "0:00:00"), (-3_600_000, "-1 day, 23:00:00"), (90_000_000, "1 day, 1:00:00"),
    (2 * 86_400_000, "2 days, 0:00:00"), (-2 * 86_400_000 - 1, "-3 days, 23:59:59.999000"),
    (1_500, "0:00:01.500000"), (86_399_999, "23:59:59.999000"), (None, None),
])
def test_duration_text_prints_like_a_timedelta(spark, ms, want):
    assert one(spark, T.duration_text, ms, "bigint") == want
    if ms is not None:
        assert str(dt.timedelta(milliseconds=ms)) == want


@pytest.mark.parametrize("ms,hours", [(0, 0), (3_599_999, 0), (3_600_000, 1), (-5_400_000, -1), (None, None)])
def test_whole_hours_truncate_toward_zero(spark, ms, hours):
    assert one(spark, T.whole_hours, ms, "bigint") == hours


@pytest.mark.parametrize("raw,want", [
    ("2026-01-02 03:04:05", dt.datetime(2026, 1, 2, 3, 4, 5)),
    ("2024-02-29 00:00:00", dt.datetime(2024, 2, 29)),
    ("2026-02-29 00:00:00", None), ("2026-01-02 3:04:05", None), ("2026-01-02T03:04:05", None),
    ("started_at", None), ("", None), (None, None), ("2026-01-02 03:04:05 ", None),
])
def test_wall_time_parsing_is_strict(spark, raw, want):
    assert one(spark, T.parse_wall_time, raw, "string") == want


def test_probe_and_instant_parsing(spark):
    assert one(spark, T.parse_probe_time, "2026-01-15 12:00:00 +0000 UTC", "string") == dt.datetime(2026, 1, 15, 12)
    assert one(spark, T.parse_probe_time, "2026-01-15 12:00:00", "string") is None
    assert one(spark, T.parse_utc_instant, "2026-01-15T12:00:00Z", "string") == dt.datetime(2026, 1, 15, 12)
    assert one(spark, T.parse_utc_instant, "0001-01-01T00:00:00Z", "string") is None


def test_duration_ms_is_signed(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 1), dt.datetime(2026, 1, 1))],
                               "s timestamp_ntz, e timestamp_ntz")
    assert df.select(T.duration_ms("s", "e").alias("d")).first().d == -3_600_000


def test_random_int_is_seeded_md5_within_bounds(spark):
    df = spark.range(1, 2001).select(F.col("id").alias("k"))
    rows = df.select("k", hashing.random_int(F.col("k"), 1, 6, 7).alias("v")).collect()
    assert {r.v for r in rows} == set(range(1, 7))
    for r in rows[:50]:
        digest = hashlib.md5(f"7:{r.k}".encode()).hexdigest()
        assert r.v == int(digest[:16], 16) % 6 + 1
