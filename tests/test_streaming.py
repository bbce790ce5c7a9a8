"""Checkpointed streams give the same final tables for any batching and across a restart."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pelican.operators import events as E
from pelican.plans import events, runs
from pelican.streaming import runs as run_streams
from pelican.streaming import triggers

from .conftest import data_dir, rows_of


def land(table_path: str, folder: str, parts: int, only: range | None = None) -> None:
    """Land a table as ``parts`` files (optionally only some of them) in arrival order."""
    table = pq.read_table(table_path)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in only if only is not None else range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


STREAMS = {
    "pr_test_trigger": (triggers.pr_test_trigger_stream, "webhook_events"),
    "event_dedup": (triggers.event_dedup_stream, "webhook_events"),
    "alert_steps": (triggers.alert_remediation_stream, "webhook_events"),
    "event_scan": (triggers.event_stream_scan, "webhook_events"),
    "alert_bursts": (triggers.alert_burst_stream, "webhook_events"),
    "failure_rates": (run_streams.failure_rate_stream, "workflow_runs"),
    "run_metrics": (run_streams.run_metrics_stream, "workflow_runs"),
}


@pytest.mark.parametrize("name", sorted(STREAMS))
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_batching_and_restart_do_not_change_the_result(spark, tmp_path, name, sample):
    job, table = STREAMS[name]
    source = os.path.join(data_dir(), sample, f"{table}.parquet")

    whole = str(tmp_path / "whole")
    land(source, whole, 4)
    once = rows_of(job(spark, whole, str(tmp_path / "once")))

    landed = str(tmp_path / "landed")
    out = str(tmp_path / "restarted")
    land(source, landed, 4, range(0, 2))
    job(spark, landed, out, max_files_per_trigger=1)
    land(source, landed, 4, range(2, 4))
    again = rows_of(job(spark, landed, out, max_files_per_trigger=1))
    assert again == once


def test_repeats_add_no_runs(spark, tmp_path):
    """Later batches that only repeat known run names append nothing to the action table."""
    source = os.path.join(data_dir(), "sf0.001", "webhook_events.parquet")
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    land(source, landed, 1)
    first = rows_of(triggers.pr_test_trigger_stream(spark, landed, out))
    again = pq.read_table(source)
    ids = again.column("event_id").to_pylist()
    pq.write_table(again.set_column(0, "event_id", pa.array([i + 10**9 for i in ids])), f"{landed}/again.parquet")
    assert rows_of(triggers.pr_test_trigger_stream(spark, landed, out)) == first
    assert spark.read.parquet(f"{out}/runs").count() == len(first) > 0


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_failure_rates_match_plain_counting(spark, sample):
    folder, hour = os.path.join(data_dir(), sample), dt.timedelta(hours=1)
    table = {r["run_id"]: r for r in pq.read_table(f"{folder}/workflow_runs.parquet").to_pylist()}
    want = defaultdict(lambda: [0, 0])
    for r in table.values():
        if r["status"] in ("Succeeded", "Failed"):
            start = r["finished_at"].replace(minute=0, second=0, microsecond=0)
            for back in range(24):
                group = want[r["workflow_name"], start - back * hour]
                group[0] += 1
                group[1] += r["status"] == "Failed"
    got = {(r.workflow_name, r.window_start): (r.runs, r.failed, r.failure_rate) for r in runs.failure_rate_windows(spark, folder).collect()}
    assert want and got == {k: (n, bad, bad / n) for k, (n, bad) in want.items()}


def json_object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return {}
    return value if isinstance(value, dict) else {}


def plain_bursts(rows):
    first, alerts = {}, defaultdict(list)
    for r in rows:
        if (r["source"], r["event_name"]) == ("alertmanager", "notify"):
            first[r["delivery_id"]] = min(first.get(r["delivery_id"], r), r, key=lambda r: r["event_id"])
    for r in first.values():
        body = json_object(r["body"])
        labels = body.get("commonLabels") if isinstance(body.get("commonLabels"), dict) else {}
        if body.get("status") == "firing" and isinstance(labels.get("alertname"), str):
            alerts[labels["alertname"]].append((r["received_at"], labels.get("severity") == "critical"))
    found = set()
    for name, times in alerts.items():
        times.sort()
        burst = [times[0]]
        for last, now in zip(times, times[1:] + [(dt.datetime.max, False)]):
            if now[0] - last[0] > dt.timedelta(hours=1):
                found.add((name, burst[0][0], burst[-1][0], len(burst), sum(c for _, c in burst)))
                burst = []
            burst.append(now)
    return found


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_bursts_match_plain_grouping(spark, sample):
    folder = os.path.join(data_dir(), sample)
    want = plain_bursts(pq.read_table(f"{folder}/webhook_events.parquet").to_pylist())
    got = events.alert_bursts(spark, folder).collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_bursts_part_after_more_than_an_hour(spark):
    # Made-up notifications: one exactly an hour after another belongs to it, a microsecond more does not.
    start, hour = dt.datetime(2026, 5, 1, 10, 30), dt.timedelta(hours=1)
    times = [start, start + hour, start + 2 * hour + dt.timedelta(microseconds=1), start + 9 * hour]
    rows = [(t, "firing", "critical", "a") for t in times]
    df = spark.createDataFrame(rows, "received_at timestamp_ntz, status string, severity string, alertname string")
    assert {(r.started_at, r.last_at, r.notifications) for r in E.bursts(df).collect()} == {
        (times[0], times[1], 2), (times[2], times[2], 1), (times[3], times[3], 1)}
