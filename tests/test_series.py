"""Latest readings, rolling peaks and relocations against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pelican.operators import series as S

from .conftest import data_dir


def usable(value):
    return value is not None and not math.isnan(value) and value >= -1000


def best_values(readings, value):
    """Per station, its reading times in order with the highest usable value at each, or None."""
    best = defaultdict(dict)
    for r in readings:
        old, new = best[r.station].get(r.ts), r[value] if usable(r[value]) else None
        best[r.station][r.ts] = new if old is None else old if new is None else max(old, new)
    return {station: sorted(values.items()) for station, values in best.items()}


@pytest.mark.parametrize("hours", [24, 5])
@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_rolling_peaks(spark, sample, hours):
    readings = spark.read.parquet(os.path.join(data_dir(), sample, "wind_readings.parquet"))
    want = []
    for station, values in best_values(readings.collect(), "wind_gust").items():
        for i, (ts, _) in enumerate(values):
            period = [(v, t) for t, v in values[max(0, i - 60):i + 1] if v is not None and t > ts - dt.timedelta(hours=hours)]
            want.append((station, ts, *(max(period) if period else (None, None)), len(period)))
    got = [tuple(r) for r in S.rolling_peak(readings, hours=hours, slice_hours=24).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert S.rolling_peak(readings, hours=hours).count() == len(want)


def test_previous_row_across_slices(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aab"), i, rng.randrange(9)) for i in range(200)]
    got = S.with_previous(spark.createDataFrame(rows, "k string, t int, v int").repartition(4), ["k"], ["t"], ["v"], F.floor(F.col("t") / 7))
    want, last = set(), {}
    for k, t, v in rows:
        want.add((k, t, last.get(k)))
        last[k] = v
    assert {(r.k, r.t, r.previous.v if r.previous else None) for r in got.collect()} == want


def test_rows_without_a_key_have_no_place_in_a_series(spark):
    rows = [("a", 1, None), (None, 2, 5), ("a", 8, 6), (None, 9, 7), ("a", None, 8), ("a", 9, 9), ("a", 30, 1)]
    got = S.with_previous(spark.createDataFrame(rows, "k string, t int, v int"), ["k"], ["t"], ["v"], F.floor(F.col("t") / 7)).collect()
    assert {(r.t, r.previous and tuple(r.previous)) for r in got} == {(1, None), (8, (None,)), (9, (6,)), (30, (9,))}
