"""Run-metric jobs over finished workflow run records."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import runs as R
from ..session import fresh_dir, landed_files, read_table
from ..sinks.documents import write_dated_runs
from ..streaming.runs import failure_rate_stream
from ..streaming.runs import run_metrics_stream as _metrics_stream


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workflow_runs")


def workflow_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-duration gauges, success and failure counters, and the last-run gauge."""
    return R.workflow_run_metrics(_runs(spark, tables_dir))


def run_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Succeeded and Failed runs per name, type and status."""
    return R.outcome_counts(_runs(spark, tables_dir))


def latest_run_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration of the last finished run per name, type and status."""
    return R.latest_duration(_runs(spark, tables_dir))


def last_run_failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when a workflow's last decided run failed, else 0."""
    return R.last_outcome(_runs(spark, tables_dir))


def recency_filter(spark: SparkSession, tables_dir: str,
                   as_of: datetime = datetime(2026, 6, 15, 12, 0, 0), seconds: int = 1200) -> DataFrame:
    """Runs that finished less than ``seconds`` before ``as_of``."""
    return R.recent(_runs(spark, tables_dir), as_of, seconds)


def run_metric_changes(spark: SparkSession, tables_dir: str, earlier: datetime = datetime(2026, 6, 14, 12),
                       later: datetime = datetime(2026, 6, 15, 12), kept: timedelta = timedelta(days=7)) -> DataFrame:
    """Run metrics that appeared, vanished or changed within a day, to see what moved on the dashboard."""
    return R.metric_changes(_runs(spark, tables_dir), earlier, later, kept)


def dated_run_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each run under its dated path and list the relative paths."""
    out = out_dir or fresh_dir(spark, "dated-runs")
    runs = R.distinct_runs(_runs(spark, tables_dir))
    write_dated_runs(runs, f"{out}/runs").write.mode("overwrite").parquet(f"{out}/_written")
    return runs.select("run_id", R.dated_path().alias("path"))


def run_metrics_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run metrics kept by a checkpointed stream over the landed run records."""
    out = out_dir or fresh_dir(spark, "run-metrics-stream")
    return _metrics_stream(spark, landed_files(tables_dir, "workflow_runs"), out)


def failure_rate_windows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each workflow's failure rate over 24 hours, in windows an hour apart, kept by a stream."""
    out = out_dir or fresh_dir(spark, "failure-rates")
    return failure_rate_stream(spark, landed_files(tables_dir, "workflow_runs"), out)


def cluster_concurrency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most workflows running at once in each cluster, and how long it was busy, to size its nodes."""
    return R.cluster_concurrency(_runs(spark, tables_dir))


def workflow_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period in which a workflow's last decided run had failed."""
    return R.outages(_runs(spark, tables_dir))


# Reference SQL (DuckDB, tables as views) stating what the run queries return.
_DISTINCT_RUNS_SQL = "SELECT DISTINCT ON (run_id) * FROM workflow_runs"

DECIDED_RUN_COUNTS_SQL = f"""
SELECT workflow_name, run_type, status, count(*) AS runs FROM ({_DISTINCT_RUNS_SQL})
WHERE status IN ('Succeeded', 'Failed') GROUP BY workflow_name, run_type, status
"""

LATEST_TIMED_RUN_SQL = f"""
SELECT workflow_name, run_type, status, run_id, finished_at, duration_s FROM ({_DISTINCT_RUNS_SQL})
WHERE duration_s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY workflow_name, run_type, status ORDER BY finished_at DESC, run_id DESC) = 1
"""

LAST_DECIDED_RUN_SQL = f"""
SELECT workflow_name, CASE WHEN status = 'Failed' THEN 1 ELSE 0 END AS value, run_id, finished_at
FROM ({_DISTINCT_RUNS_SQL}) WHERE status IN ('Succeeded', 'Failed')
QUALIFY row_number() OVER (PARTITION BY workflow_name ORDER BY finished_at DESC, run_id DESC) = 1
"""

RUN_METRICS_SQL = f"""
SELECT 'exec_duration_gauge' AS metric, workflow_name, run_type, status, duration_s AS value
FROM ({LATEST_TIMED_RUN_SQL})
UNION ALL
SELECT 'result_counter', workflow_name, run_type, status, CAST(runs AS DOUBLE) FROM ({DECIDED_RUN_COUNTS_SQL})
UNION ALL
SELECT 'last_run_gauge', workflow_name, NULL, NULL, CAST(value AS DOUBLE) FROM ({LAST_DECIDED_RUN_SQL})
"""

_DAY_METRICS_SQL = f"""
WITH workflow_runs AS (SELECT * FROM main.workflow_runs
                       WHERE recorded_at > TIMESTAMP '{{since}}' AND recorded_at <= TIMESTAMP '{{until}}')
{RUN_METRICS_SQL}
"""

MOVED_METRICS_SQL = f"""
SELECT coalesce(b.metric, a.metric) AS metric, coalesce(b.workflow_name, a.workflow_name) AS workflow_name,
       coalesce(b.run_type, a.run_type) AS run_type, coalesce(b.status, a.status) AS status,
       CASE WHEN b.metric IS NULL THEN 'added' WHEN a.metric IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.value AS value_before, a.value AS value_after
FROM ({_DAY_METRICS_SQL.format(since="2026-06-07 12:00:00", until="2026-06-14 12:00:00")}) b
FULL JOIN ({_DAY_METRICS_SQL.format(since="2026-06-08 12:00:00", until="2026-06-15 12:00:00")}) a
ON (a.metric, a.workflow_name, coalesce(a.run_type, ''), coalesce(a.status, ''))
 = (b.metric, b.workflow_name, coalesce(b.run_type, ''), coalesce(b.status, ''))
WHERE b.value IS DISTINCT FROM a.value
"""

RECENT_RUNS_SQL = f"""
SELECT run_id, workflow_name, finished_at,
       (epoch_ms(TIMESTAMP '2026-06-15 12:00:00') - epoch_ms(finished_at)) // 1000 AS age_s
FROM ({_DISTINCT_RUNS_SQL})
WHERE (epoch_ms(TIMESTAMP '2026-06-15 12:00:00') - epoch_ms(finished_at)) // 1000 < 1200
"""

DATED_RUN_PATHS_SQL = f"""
SELECT run_id, strftime(started_at, '%Y/%m/%d') || '/' || workflow_name || '/' || CAST(run_id AS VARCHAR) AS path
FROM ({_DISTINCT_RUNS_SQL})
"""

CLUSTER_LOAD_SQL = f"""
WITH r AS ({_DISTINCT_RUNS_SQL}),
c AS (SELECT cluster, started_at AS moment, 1 AS change FROM r WHERE finished_at > started_at
      UNION ALL SELECT cluster, finished_at, -1 FROM r WHERE finished_at > started_at),
i AS (SELECT cluster, moment, sum(change) AS change FROM c GROUP BY cluster, moment),
l AS (SELECT cluster, moment, sum(change) OVER w AS running, lead(moment) OVER w AS next_at
      FROM i WINDOW w AS (PARTITION BY cluster ORDER BY moment)),
p AS (SELECT cluster, max(running) AS peak, arg_min(moment, (-running, moment)) AS peak_at,
             sum(epoch_us(next_at) - epoch_us(moment)) FILTER (WHERE running > 0) / 1e6 AS busy_s
      FROM l GROUP BY cluster)
SELECT a.cluster, a.runs, CAST(coalesce(p.peak, 0) AS BIGINT) AS peak, p.peak_at, coalesce(p.busy_s, 0) AS busy_s
FROM (SELECT cluster, count(*) AS runs FROM r GROUP BY cluster) a
LEFT JOIN p ON p.cluster IS NOT DISTINCT FROM a.cluster
"""

FAILED_SEQUENCES_SQL = f"""
WITH d AS (SELECT workflow_name, run_id, finished_at, status FROM ({_DISTINCT_RUNS_SQL})
           WHERE status IN ('Succeeded', 'Failed')),
n AS (SELECT *, min(CASE WHEN status = 'Succeeded' THEN (finished_at, run_id) END)
                  OVER (PARTITION BY workflow_name ORDER BY finished_at, run_id
                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_success
      FROM d)
SELECT workflow_name, arg_min(run_id, (finished_at, run_id)) AS first_run_id, min(finished_at) AS failed_at,
       count(*) AS failures, next_success[1] AS recovered_at,
       (epoch_us(next_success[1]) - epoch_us(min(finished_at))) / 1e6 AS down_s
FROM n WHERE status = 'Failed' GROUP BY workflow_name, next_success
"""

FAILURE_RATES_SQL = f"""
WITH w AS (SELECT workflow_name, status, date_trunc('hour', finished_at) - to_hours(CAST(k AS INTEGER)) AS window_start
           FROM ({_DISTINCT_RUNS_SQL}), range(24) AS r(k) WHERE status IN ('Succeeded', 'Failed'))
SELECT workflow_name, CAST(window_start AS TIMESTAMP) AS window_start, count(*) AS runs,
       count(*) FILTER (WHERE status = 'Failed') AS failed, count(*) FILTER (WHERE status = 'Failed') / count(*) AS failure_rate
FROM w GROUP BY workflow_name, window_start
"""
