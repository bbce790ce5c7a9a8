"""Webhook jobs: batch views of the landed deliveries and the checkpointed trigger streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import events as E
from ..operators.shapes import body_shapes, schema_report
from ..session import fresh_dir, landed_files, read_table
from ..sources.stages import load_stage, save_stage
from ..streaming import triggers as S


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "webhook_events")


def accepted_pull_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of the accepted pull-request events, one row per event id."""
    return E.match_fields(E.pr_events(_events(spark, tables_dir)).dropDuplicates(["event_id"]))


def event_field_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pull-request events whose action, state and base branch are accepted."""
    return accepted_pull_requests(spark, tables_dir).select("event_id", "action", "pr_number")


def event_to_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run parameters of each accepted pull-request event."""
    return E.bind_pr_parameters(accepted_pull_requests(spark, tables_dir)).select("event_id", "pr_title", "pr_number", "short_sha", "run_name")


def alert_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert notifications that are firing, critical and for the miner alert."""
    return E.alert_filter(_events(spark, tables_dir)).select("event_id", "alerts")


def first_alert_flatten(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four labels of the first alert of each passing notification; empty ones are set aside."""
    out = out_dir or fresh_dir(spark, "first-alerts")
    passed = E.alert_filter(_events(spark, tables_dir)).withColumn("reason", F.when(F.col("alerts") == 0, "no alerts"))
    return E.first_alert_labels(_usable(spark, passed, out, ("event_id",)))


def json_path_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed fields of alert notification bodies; bodies that are not an object are set aside."""
    out = out_dir or fresh_dir(spark, "alert-fields")
    return _usable(spark, E.extract_alert_paths(_events(spark, tables_dir)), out, ("event_id",)).drop("reason")


def explode_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per alert inside every notification."""
    return E.explode_alerts(_events(spark, tables_dir))


def pr_lookup_by_commit(spark: SparkSession, tables_dir: str, is_pr: bool = True, out_dir: str | None = None) -> DataFrame:
    """Pull requests of fetched lists whose head commit is the asked one; other bodies are set aside."""
    out = out_dir or fresh_dir(spark, "pr-lookup")
    return (_usable(spark, E.pr_lookup(_events(spark, tables_dir), is_pr), out, ("event_id",))
            .select("event_id", F.coalesce("prs", F.array()).alias("prs")))


def conditional_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery tagged with each handling branch that applies."""
    return E.route(_events(spark, tables_dir))


def event_stream_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed pull-request records of the ``github``/``example`` feed through a stream."""
    out = out_dir or fresh_dir(spark, "pr-scan")
    return S.event_stream_scan(spark, landed_files(tables_dir, "webhook_events"), out)


def pr_test_trigger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One doubler test run per run name from the landed webhook stream."""
    out = out_dir or fresh_dir(spark, "pr-trigger")
    return S.pr_test_trigger_stream(spark, landed_files(tables_dir, "webhook_events"), out)


def event_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One action per run name across the stream, counting dropped repeats."""
    out = out_dir or fresh_dir(spark, "event-dedup")
    return S.event_dedup_stream(spark, landed_files(tables_dir, "webhook_events"), out)


def alert_remediation_trigger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordered response steps for each accepted alert from the landed stream."""
    out = out_dir or fresh_dir(spark, "alert-steps")
    return S.alert_remediation_stream(spark, landed_files(tables_dir, "webhook_events"), out)


def alert_bursts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Firing notifications of each alert in bursts parted by an hour of quiet, from the landed stream."""
    out = out_dir or fresh_dir(spark, "alert-bursts")
    return S.alert_burst_stream(spark, landed_files(tables_dir, "webhook_events"), out)


def webhook_schema_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every field path and JSON type in each feed's bodies; unreadable bodies are set aside."""
    out = out_dir or fresh_dir(spark, "webhook-schemas")
    return schema_report(_usable(spark, body_shapes(_events(spark, tables_dir)), out, ("event_id",)))


def _usable(spark: SparkSession, read: DataFrame, out: str, keys: tuple[str, ...]) -> DataFrame:
    """Rows of ``read`` without a ``reason``; the others go to ``out/set_aside``. Bodies are parsed once."""
    save_stage(read, f"{out}/read")
    stage = load_stage(spark, f"{out}/read")
    stage.where(F.col("reason").isNotNull()).select(*keys, "reason").write.mode("overwrite").parquet(f"{out}/set_aside")
    return stage.where(F.col("reason").isNull())


def pull_request_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest state of every pull request; events that name none are set aside."""
    out = out_dir or fresh_dir(spark, "pull-requests")
    states = E.pull_request_states(read_table(spark, tables_dir, "webhook_events"))
    return E.latest_pull_requests(_usable(spark, states, out, ("event_id",)))


def alert_incident_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All notifications about one alert as one incident; what can't be identified is set aside."""
    out = out_dir or fresh_dir(spark, "incidents")
    alerts = E.reported_alerts(read_table(spark, tables_dir, "webhook_events"))
    return E.incidents(_usable(spark, alerts, out, ("event_id", "pos")))


# Reference SQL (DuckDB, tables as views) stating what the webhook queries return.
def _typed(path: str, kind: str = "VARCHAR", doc: str = "body") -> str:
    if kind == "VARCHAR":
        return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({doc}, '{path}') AS BIGINT) END")


_DELIVERIES_SQL = ("SELECT DISTINCT ON (event_id) * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) "
                   "FROM webhook_events")
_IS_OBJECT = "(json_valid(body) AND json_type(body) = 'OBJECT')"
_IS_ARRAY = "(json_valid(body) AND json_type(body) = 'ARRAY')"

_PR_FIELDS_SQL = f"""
  SELECT event_id, received_at, coalesce({_IS_OBJECT}, false) AS valid,
         CASE WHEN {_IS_OBJECT} THEN {_typed('$.action')} END AS action,
         CASE WHEN {_IS_OBJECT} THEN {_typed('$.pull_request.number', 'BIGINT')} END AS pr_number,
         CASE WHEN {_IS_OBJECT} THEN {_typed('$.pull_request.title')} END AS title,
         CASE WHEN {_IS_OBJECT} THEN {_typed('$.pull_request.state')} END AS state,
         CASE WHEN {_IS_OBJECT} THEN {_typed('$.pull_request.base.ref')} END AS base_ref,
         CASE WHEN {_IS_OBJECT} THEN {_typed('$.pull_request.head.sha')} END AS head_sha,
         CASE WHEN {_IS_OBJECT} THEN {_typed('$.repository.full_name')} END AS repo
  FROM ({_DELIVERIES_SQL}) WHERE source = 'github' AND event_name = 'example'"""

PULL_REQUEST_RECORDS_SQL = _PR_FIELDS_SQL

_ACCEPTED_PR_SQL = f"""
  SELECT * FROM ({_PR_FIELDS_SQL})
  WHERE action IN ('opened', 'edited', 'reopened', 'synchronize') AND state = 'open' AND base_ref = 'main'"""

ACCEPTED_PULL_REQUESTS_SQL = f"SELECT event_id, action, pr_number FROM ({_ACCEPTED_PR_SQL})"

_PARAMETERS_SQL = f"""
  SELECT event_id, title AS pr_title, pr_number, substr(head_sha, 1, 7) AS short_sha,
         'github-doubler-test-' || CAST(pr_number AS VARCHAR) || '-' || substr(head_sha, 1, 7) AS run_name
  FROM ({_ACCEPTED_PR_SQL})"""

PULL_REQUEST_PARAMETERS_SQL = _PARAMETERS_SQL

FIRST_RUN_PER_NAME_SQL = f"""
SELECT run_name, event_id, pr_number, pr_title, short_sha,
       [{{'input': '2', 'expected': '4'}}, {{'input': '4', 'expected': '8'}}, {{'input': '0', 'expected': '0'}}] AS cases
FROM ({_PARAMETERS_SQL})
QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY event_id) = 1
"""

RUN_NAME_REPEATS_SQL = f"""
SELECT run_name, min(event_id) AS event_id, count(*) - 1 AS dropped FROM ({_PARAMETERS_SQL}) GROUP BY run_name
"""

_ALERTS_SQL = f"""
  SELECT event_id, body,
         CASE WHEN {_IS_OBJECT} THEN {_typed('$.status')} END AS status,
         CASE WHEN {_IS_OBJECT} THEN {_typed('$.commonLabels.severity')} END AS severity,
         CASE WHEN {_IS_OBJECT} THEN {_typed('$.commonLabels.alertname')} END AS alertname,
         CASE WHEN {_IS_OBJECT} AND json_type(body, '$.alerts') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.alerts') AS INTEGER) ELSE 0 END AS alerts
  FROM ({_DELIVERIES_SQL}) WHERE source = 'alertmanager' AND event_name = 'notify'"""

_PASSING_ALERTS_SQL = f"""
  SELECT * FROM ({_ALERTS_SQL})
  WHERE status = 'firing' AND severity = 'critical' AND alertname = 'CryptoMinerDetected'"""

PASSING_ALERTS_SQL = f"SELECT event_id, alerts FROM ({_PASSING_ALERTS_SQL})"

_FIRST_ALERT_SQL = f"""
  SELECT event_id, {_typed('$.alerts[0].labels.pod')} AS pod, {_typed('$.alerts[0].labels.namespace')} AS namespace,
         {_typed('$.alerts[0].labels.instance')} AS instance, {_typed('$.alerts[0].labels.container')} AS container
  FROM ({_PASSING_ALERTS_SQL}) WHERE alerts > 0"""

FIRST_ALERT_LABELS_SQL = _FIRST_ALERT_SQL

RESPONSE_STEPS_SQL = f"""
WITH f AS ({_FIRST_ALERT_SQL}),
s AS (SELECT * FROM (VALUES (1, 'capture-pod-data', NULL), (2, 'isolate-pod', NULL), (3, 'scan-image', NULL),
                            (4, 'notify-team', NULL), (5, 'escalate', 'scan-image not Succeeded'),
                            (6, 'cordon-node', NULL)) AS v(step_no, step, condition))
SELECT f.event_id, CAST(s.step_no AS INTEGER) AS step_no, s.step, f.pod, f.namespace, f.instance, f.container,
       CAST(s.condition AS VARCHAR) AS condition
FROM f CROSS JOIN s
"""


def _instant(expr: str) -> str:
    parsed = (f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') "
              f"THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ') END")
    return f"CASE WHEN year({parsed}) > 1 THEN CAST({parsed} AS TIMESTAMP) END"


ALERT_FIELDS_SQL = f"""
SELECT event_id, {_typed('$.status')} AS status, {_typed('$.commonLabels.severity')} AS severity,
       {_typed('$.commonLabels.alertname')} AS alertname,
       CASE WHEN json_type(body, '$.alerts') = 'ARRAY' THEN CAST(json_array_length(body, '$.alerts') AS INTEGER)
            ELSE 0 END AS n_alerts,
       {_instant(_typed('$.alerts[0].startsAt'))} AS first_starts_at,
       {_instant(_typed('$.alerts[0].endsAt'))} AS first_ends_at
FROM ({_DELIVERIES_SQL}) WHERE source = 'alertmanager' AND {_IS_OBJECT}
"""

ALERT_ITEMS_SQL = f"""
WITH d AS (SELECT event_id, body FROM ({_DELIVERIES_SQL})
           WHERE source = 'alertmanager' AND {_IS_OBJECT} AND json_type(body, '$.alerts') = 'ARRAY'),
i AS (SELECT event_id, json_extract(body, '$.alerts[' || CAST(k AS VARCHAR) || ']') AS a, k + 1 AS pos
      FROM d, range(CAST(json_array_length(body, '$.alerts') AS BIGINT)) AS r(k))
SELECT event_id, CAST(pos AS INTEGER) AS pos, {_typed('$.status', doc='a')} AS status,
       {_typed('$.labels.alertname', doc='a')} AS alertname, {_typed('$.labels.severity', doc='a')} AS severity,
       {_typed('$.labels.pod', doc='a')} AS pod, {_typed('$.fingerprint', doc='a')} AS fingerprint,
       {_typed('$.startsAt', doc='a')} AS starts_at
FROM i
"""

HANDLING_BRANCHES_SQL = f"""
WITH d AS ({_DELIVERIES_SQL}),
b AS (
  SELECT event_id, 'pr_trigger' AS branch FROM ({_ACCEPTED_PR_SQL})
  UNION ALL SELECT event_id, 'alert_response' FROM ({_PASSING_ALERTS_SQL})
  UNION ALL SELECT event_id, 'pr_lookup' FROM d WHERE source = 'github-api' AND event_name = 'pulls' AND {_IS_ARRAY})
SELECT event_id, branch FROM b
UNION ALL
SELECT event_id, 'unmatched' FROM d WHERE event_id NOT IN (SELECT event_id FROM b)
"""

_UPDATED_AT = _typed('$.pull_request.updated_at')

LATEST_PULL_REQUESTS_SQL = f"""
WITH d AS (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM webhook_events
           WHERE source = 'github' AND event_name = 'example'
           QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY event_id) = 1),
e AS (SELECT event_id, {_typed('$.repository.full_name')} AS repo, {_typed('$.pull_request.number', 'BIGINT')} AS pr_number,
             {_typed('$.pull_request.title')} AS title, {_typed('$.pull_request.state')} AS state,
             {_typed('$.pull_request.base.ref')} AS base_ref, {_typed('$.pull_request.head.sha')} AS head_sha,
             CASE WHEN regexp_full_match({_UPDATED_AT}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
                  THEN CAST(try_strptime({_UPDATED_AT}, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) END AS updated_at
      FROM d WHERE {_IS_OBJECT}),
u AS (SELECT * FROM e WHERE repo IS NOT NULL AND pr_number IS NOT NULL AND updated_at IS NOT NULL),
n AS (SELECT repo, pr_number, count(*) AS events, count(DISTINCT head_sha) AS revisions,
             min(updated_at) AS first_at, max(updated_at) AS last_at FROM u GROUP BY repo, pr_number),
l AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY repo, pr_number ORDER BY updated_at DESC, event_id DESC) = 1)
SELECT repo, pr_number, title, state, base_ref, head_sha, events, revisions, first_at, last_at
FROM n JOIN l USING (repo, pr_number)
"""

ALERT_INCIDENTS_SQL = f"""
WITH d AS (SELECT delivery_id, CASE WHEN json_valid(body) THEN body END AS body FROM webhook_events
           WHERE source = 'alertmanager' AND event_name = 'notify'),
o AS (SELECT * FROM d WHERE {_IS_OBJECT} AND json_type(body, '$.alerts') = 'ARRAY'),
i AS (SELECT delivery_id, json_extract(body, '$.alerts[' || CAST(k AS VARCHAR) || ']') AS a
      FROM o, range(CAST(json_array_length(body, '$.alerts') AS BIGINT)) AS r(k)),
f AS (SELECT delivery_id, {_typed('$.fingerprint', doc='a')} AS fingerprint,
             {_instant(_typed('$.startsAt', doc='a'))} AS starts_at,
             {_typed('$.labels.alertname', doc='a')} AS alertname, {_typed('$.labels.instance', doc='a')} AS instance,
             CASE WHEN {_typed('$.status', doc='a')} = 'resolved' THEN {_instant(_typed('$.endsAt', doc='a'))} END AS ended
      FROM i)
SELECT fingerprint, starts_at, min(alertname) AS alertname, min(instance) AS instance,
       count(DISTINCT delivery_id) AS deliveries, max(ended) AS resolved_at,
       (epoch_us(max(ended)) - epoch_us(starts_at)) // 1000000 AS duration_s
FROM f WHERE fingerprint IS NOT NULL AND starts_at IS NOT NULL GROUP BY fingerprint, starts_at
"""

ALERT_BURSTS_SQL = f"""
WITH d AS (SELECT received_at, CASE WHEN json_valid(body) THEN body END AS body FROM webhook_events
           WHERE source = 'alertmanager' AND event_name = 'notify'
           QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY event_id) = 1),
f AS (SELECT received_at, {_typed('$.commonLabels.alertname')} AS alertname, {_typed('$.commonLabels.severity')} AS severity
      FROM d WHERE {_IS_OBJECT} AND {_typed('$.status')} = 'firing'),
q AS (SELECT *, coalesce(received_at > lag(received_at) OVER (PARTITION BY alertname ORDER BY received_at) + INTERVAL 1 HOUR, true) AS opens
      FROM f WHERE alertname IS NOT NULL),
b AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY alertname ORDER BY received_at RANGE UNBOUNDED PRECEDING) AS burst FROM q)
SELECT alertname, min(received_at) AS started_at, max(received_at) AS last_at, count(*) AS notifications,
       count(*) FILTER (WHERE severity = 'critical') AS critical
FROM b GROUP BY alertname, burst
"""
