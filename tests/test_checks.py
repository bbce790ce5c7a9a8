"""The doubler checks against Python's own integer parsing, on the sample tables and odd text."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pelican.functions.numbers import numeral_equals
from pelican.operators import checks as K
from pelican.operators import memo
from pelican.plans import checks

from .conftest import data_dir

SCHEMA = "case_id bigint, suite string, input string, expected string"

# Made-up cases covering the parsing rules: white space, signs, underscores, non-ASCII digits.
ODD_CASES = [
    (1, "a", " 21 ", "42"), (2, "a", "+4", "8.0"), (3, "a", "-0", "0"), (4, "a", "1_000", "2000"),
    (5, "b", "４", "8"), (6, "b", "٣", "6"), (7, "b", "2.5", "5"), (8, "b", "1e3", "2000"),
    (9, "b", "0x10", "32"), (10, "b", "", "0"), (11, "b", None, "0"), (12, "c", "1__0", "20"),
    (13, "c", "_1", "2"), (14, "c", "9" * 37, "1" + "9" * 36 + "8"), (15, "c", "3", "7"),
    (16, "c", "3", None), (17, "c", "3", "six"), (18, "d", "\t5\n", "10"), (19, "d", "5", "+10.000"),
]


def python_double(text):
    """The parsing rule stated in Python: int() on the stripped text, ASCII or Unicode digits."""
    if text is None:
        return None
    try:
        return 2 * int(text)
    except ValueError:
        return None


def test_parse_and_double_matches_python_int(spark):
    df = spark.createDataFrame(ODD_CASES, SCHEMA)
    got = {r.case_id: r.actual for r in K.doubled(df).collect()}
    for case_id, _suite, text, _expected in ODD_CASES:
        want = python_double(text)
        assert got[case_id] == (None if want is None else Decimal(want)), (case_id, text)


def test_expected_vs_actual_statuses(spark):
    df = spark.createDataFrame(ODD_CASES, SCHEMA)
    rows = {r.case_id: r for r in K.expected_vs_actual(df).collect()}
    assert rows[1].status == "passed" and rows[1].message is None
    assert rows[2].status == "passed"
    assert rows[7].status == "error"
    assert rows[14].status == "passed"
    assert rows[15].status == "failed" and rows[15].message == "for 3, expected 7, got 6"
    assert rows[16].status == "error" and rows[17].status == "error"
    assert rows[19].status == "passed"


def test_suite_results_laws(spark):
    df = spark.createDataFrame(ODD_CASES, SCHEMA)
    suites = {r.suite: r for r in K.suite_results(K.expected_vs_actual(df)).collect()}
    assert set(suites) == {"a", "b", "c", "d"}
    for r in suites.values():
        assert r.passed + r.failed + r.errors == r.cases
        assert r.ok == (r.failed == 0 and r.errors == 0)
    assert suites["a"].ok and suites["d"].ok and not suites["b"].ok


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_parse_and_double_on_tables(spark, sample):
    folder = os.path.join(data_dir(), sample)
    cases = {r.case_id: r.input for r in spark.read.parquet(f"{folder}/assertion_cases.parquet").collect()}
    got = checks.parse_and_double(spark, folder).collect()
    assert len(got) == len(cases)
    for r in got:
        want = python_double(cases[r.case_id])
        if want is not None and abs(want) >= 10 ** 38:
            want = None
        assert r.actual == (None if want is None else Decimal(want)), r
        assert r.ok == (want is not None)


def test_suite_run_fails_when_a_suite_is_not_ok(spark, tmp_path):
    df = spark.createDataFrame(ODD_CASES, SCHEMA)
    with pytest.raises(AssertionError):
        checks.run_suites(spark, df, str(tmp_path / "suites"), fail=True)
    assert spark.read.parquet(str(tmp_path / "suites" / "cases")).count() == len(ODD_CASES)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_memoized_step_second_run_has_no_misses(spark, tmp_path, sample):
    folder = os.path.join(data_dir(), sample)
    log = str(tmp_path / "memo-log")
    first = {r.request_id: (r.hit, r.output) for r in checks.memoized_step(spark, folder, log).collect()}
    second = {r.request_id: (r.hit, r.output) for r in checks.memoized_step(spark, folder, log).collect()}
    assert first.keys() == second.keys()
    assert all(hit for hit, _ in second.values())
    assert {k: out for k, (_, out) in first.items()} == {k: out for k, (_, out) in second.items()}
    misses_per_key: dict = {}
    keys = {r.request_id: r.cache_key for r in spark.read.parquet(f"{folder}/step_requests.parquet").collect()}
    for rid, (hit, _) in first.items():
        if not hit:
            misses_per_key[keys[rid]] = misses_per_key.get(keys[rid], 0) + 1
    assert all(n == 1 for n in misses_per_key.values())


def test_fan_out_parts_double_and_total(spark):
    from pelican.operators import parts as P

    made = P.make_parts(spark, 10).select("part_id", "foo", F.lit(1).cast("bigint").alias("run_id"),
                                          F.monotonically_increasing_id().alias("doc_id"))
    mapped = P.map_parts(made.withColumn("valid", F.lit(True)))
    assert sorted(r.part_id for r in mapped.collect()) == sorted(str(i) for i in range(10))
    assert P.total(mapped).first().total == 110


def test_hot_cache_keys_are_dealt_out(spark):
    # Made-up requests: one key has most of them, one is new, one is stored twice over.
    requests = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(500)], "request_id long, cache_key string")
    store = spark.createDataFrame([("hot", "H"), ("k0", "zero"), ("k1", "one"), ("k2", "two"), ("k2", "two")], "cache_key string, output string")
    store = store.unionByName(spark.createDataFrame([("k3", "three")], "cache_key string, output string"))
    computed = spark.createDataFrame([("k3", 3)], "cache_key string, computed_by long")
    outputs = {"hot": "H", "k0": "zero", "k1": "one", "k2": "two", "k3": "three"}
    want = {(i, k, i != 3, outputs.get(k)) for i, k in ((r.request_id, r.cache_key) for r in requests.collect())}
    for hot_rows in (20, 10**6):
        got = memo.serve(requests, store, computed, hot_rows=hot_rows).collect()
        assert len(got) == 500 and {tuple(r) for r in got} == want


@pytest.mark.parametrize("expected,equal", [("8", True), ("8.0", True), ("+8", True), ("9", False), (" 8 ", None), ("8\n", None), ("", None), (None, None)])
def test_expected_values_are_read_as_written(spark, expected, equal):
    df = spark.createDataFrame([(expected,)], "e string").select(numeral_equals("e", F.lit(8).cast("decimal(38,0)")).alias("equal"))
    assert df.first().equal is equal
