"""Pipeline checks, memoized steps, tag rewrites and random numbers over pipeline records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import random_int
from ..operators import checks as K
from ..operators import manifests as M
from ..operators import memo
from ..session import fresh_dir, read_table


def parse_and_double(spark: SparkSession, tables_dir: str, factor: int = 2) -> DataFrame:
    """Each case's input parsed as an integer and doubled, exactly."""
    return K.doubled(read_table(spark, tables_dir, "assertion_cases"), factor)


def expected_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case: doubled input compared with the expected value as numbers."""
    return K.expected_vs_actual(read_table(spark, tables_dir, "assertion_cases")).select(
        "case_id", "suite", "input", "expected", "actual", "status", "message")


def run_suites(spark: SparkSession, cases: DataFrame, out: str, fail: bool = True) -> DataFrame:
    """Judge every case, write the per-case results, and report per suite.

    With ``fail`` the run raises after writing when any suite is not ok.
    """
    K.expected_vs_actual(cases).write.mode("overwrite").parquet(f"{out}/cases")
    suites = K.suite_results(spark.read.parquet(f"{out}/cases"))
    suites.write.mode("overwrite").parquet(f"{out}/suites")
    written = spark.read.parquet(f"{out}/suites")
    if fail:
        bad = written.where(~F.col("ok")).count()
        if bad:
            raise AssertionError(f"{bad} suites are not ok; see {out}/suites")
    return written


def doubler_assertion_suite(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            fail: bool = False) -> DataFrame:
    """Per suite: case counts by status and whether the suite passed."""
    out = out_dir or fresh_dir(spark, "doubler-suites")
    return run_suites(spark, read_table(spark, tables_dir, "assertion_cases"), out, fail=fail)


def memoized_step(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Serve step requests from the memo store, computing only unseen keys (test transform: upper case)."""
    log = log_dir or fresh_dir(spark, "memo-log")
    requests = read_table(spark, tables_dir, "step_requests")
    store = read_table(spark, tables_dir, "memo_entries")
    return memo.memoize(spark, requests, store, log, F.upper)


def manifest_tag_rewrite(spark: SparkSession, tables_dir: str, new_tag: str = "v9.9.9",
                         out_dir: str | None = None) -> DataFrame:
    """Replace every v1.2.3-style tag with the release tag and write the changed manifests."""
    out = out_dir or fresh_dir(spark, "manifests")
    rewritten = M.rewrite_tags(read_table(spark, tables_dir, "manifests"), new_tag)
    rewritten.write.mode("overwrite").parquet(f"{out}/rewritten")
    table = spark.read.parquet(f"{out}/rewritten")
    M.write_changed(table, f"{out}/files").write.mode("overwrite").parquet(f"{out}/_written")
    return table.select("manifest_id", "replaced", "text")


def deployment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images added, changed or removed in every version of a deployment manifest."""
    return M.image_changes(read_table(spark, tables_dir, "manifests"))


def random_int_column(spark: SparkSession, tables_dir: str, lo: int = 1, hi: int = 100,
                      seed: int = 42) -> DataFrame:
    """A repeatable whole number in [lo, hi] per run id, and the coin side it gives."""
    ids = read_table(spark, tables_dir, "workflow_runs").select("run_id").distinct()
    value = random_int(F.col("run_id"), lo, hi, seed)
    return ids.select("run_id", value.alias("value")).withColumn(
        "coin", F.when(F.col("value") % 2 == 1, "heads").otherwise("tails"))


# Reference SQL (DuckDB, tables as views) stating what these queries return.
SEEDED_RUN_NUMBERS_SQL = """
SELECT run_id, value, CASE WHEN value % 2 = 1 THEN 'heads' ELSE 'tails' END AS coin
FROM (SELECT run_id,
             CAST(CAST(('0x' || substr(md5('42:' || CAST(run_id AS VARCHAR)), 1, 16)) AS UBIGINT) % 100 + 1 AS INTEGER)
               AS value
      FROM (SELECT DISTINCT run_id FROM workflow_runs))
"""

MEMOIZED_RESULTS_SQL = """
WITH f AS (SELECT cache_key, request_id AS first_id, input_text AS first_input FROM step_requests
           QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY requested_at, request_id) = 1)
SELECT r.request_id, r.cache_key, NOT (m.cache_key IS NULL AND r.request_id = f.first_id) AS hit,
       CASE WHEN m.cache_key IS NOT NULL THEN m.output ELSE upper(f.first_input) END AS output
FROM step_requests r JOIN f USING (cache_key) LEFT JOIN memo_entries m USING (cache_key)
"""

RETAGGED_MANIFESTS_SQL = """
SELECT manifest_id, CAST(len(regexp_extract_all(text, 'v[0-9]+\\.[0-9]+\\.[0-9]+')) AS INTEGER) AS replaced,
       regexp_replace(text, 'v[0-9]+\\.[0-9]+\\.[0-9]+', 'v9.9.9', 'g') AS text
FROM manifests
"""

IMAGE_CHANGES_SQL = """
WITH l AS (SELECT manifest_id, k, trim(string_split(text, chr(10))[k], ' ') AS line
           FROM manifests, range(1, 1 + CAST(len(string_split(text, chr(10))) AS BIGINT)) AS r(k)),
n AS (SELECT manifest_id, k, CASE WHEN line LIKE '- name: %' THEN trim(substr(line, 9), ' ') END AS name,
             CASE WHEN line LIKE 'image: %' THEN trim(substr(line, 8), ' ') END AS image FROM l),
o AS (SELECT manifest_id, k, image, last_value(name IGNORE NULLS) OVER (PARTITION BY manifest_id ORDER BY k) AS container FROM n),
i AS (SELECT manifest_id, container, arg_max(image, k) AS image FROM o
      WHERE image IS NOT NULL AND container IS NOT NULL GROUP BY manifest_id, container),
v AS (SELECT manifest_id, repo, path, committed_at,
             lag(manifest_id) OVER (PARTITION BY repo, path ORDER BY committed_at, manifest_id) AS earlier FROM manifests),
c AS (SELECT v.manifest_id, container, image AS new_image, NULL AS old_image FROM v JOIN i USING (manifest_id)
      UNION ALL SELECT v.manifest_id, container, NULL, image FROM v JOIN i ON i.manifest_id = v.earlier),
m AS (SELECT manifest_id, container, max(old_image) AS old_image, max(new_image) AS new_image FROM c GROUP BY manifest_id, container)
SELECT manifest_id, container, repo, path, committed_at,
       CASE WHEN old_image IS NULL THEN 'added' WHEN new_image IS NULL THEN 'removed' ELSE 'changed' END AS change, old_image, new_image
FROM m JOIN v USING (manifest_id) WHERE old_image IS DISTINCT FROM new_image
"""
