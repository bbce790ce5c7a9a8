"""Run metrics of finished workflows: counters, latest durations and a last-run gauge.

Everything is derived from one per-group state table, keyed by workflow name, run type and
status, that holds a run count and the latest runs as ``max(struct(finished_at, run_id, ...))``.
The same table is built in one batch aggregate or merged batch by batch from a stream, so both
paths give the same metrics. Latest always means greatest finished_at, ties by greater run id;
arrival order plays no part.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .changes import state_changes
from .ordering import with_running_sums

KEYS = ("workflow_name", "run_type", "status")
DECIDED = ("Succeeded", "Failed")

GROUP_STATE_SCHEMA = ("workflow_name string, run_type string, status string, runs bigint, "
                      "latest_duration struct<finished_at:timestamp_ntz,run_id:bigint,duration_s:double>, "
                      "latest struct<finished_at:timestamp_ntz,run_id:bigint>")


def distinct_runs(runs: DataFrame) -> DataFrame:
    """Collapse exact repeated records; rows equal in run id are copies."""
    return runs.dropDuplicates(["run_id"])


def group_state(runs: DataFrame) -> DataFrame:
    """Per (name, type, status): run count, latest run with a duration, and latest run."""
    dur = F.when(F.col("duration_s").isNotNull(),
                 F.struct("finished_at", "run_id", "duration_s"))
    return runs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(dur).alias("latest_duration"),
        F.max(F.struct("finished_at", "run_id")).alias("latest"))


def merge_group_state(state: DataFrame, more: DataFrame) -> DataFrame:
    """Combine two group-state tables (the merge is associative and commutative)."""
    return state.unionByName(more).groupBy(*KEYS).agg(
        F.sum("runs").alias("runs"), F.max("latest_duration").alias("latest_duration"),
        F.max("latest").alias("latest"))


def metrics_from_state(state: DataFrame) -> DataFrame:
    """``(metric, workflow_name, run_type, status, value)`` rows from group state, in one pass.

    A window over each workflow name (a handful of groups) finds its last decided run; the one
    group holding that run emits the last-run gauge. Every group emits its duration gauge and,
    when decided, its counter. The state is read once, so no stage is computed twice.
    """
    decided = F.col("status").isin(list(DECIDED))
    last_key = F.when(decided, F.struct(F.col("latest.finished_at"), F.col("latest.run_id"), F.col("status")))
    with_last = state.withColumn("__last", F.max(last_key).over(Window.partitionBy("workflow_name")))
    null_text = F.lit(None).cast("string")

    def metric(name: str, run_type, status, value, when):
        return F.when(when, F.struct(F.lit(name).alias("metric"), F.col("workflow_name"),
                                     run_type.alias("run_type"), status.alias("status"),
                                     value.cast("double").alias("value")))

    rows = F.array(
        metric("exec_duration_gauge", F.col("run_type"), F.col("status"), F.col("latest_duration.duration_s"),
               F.col("latest_duration").isNotNull()),
        metric("result_counter", F.col("run_type"), F.col("status"), F.col("runs"), decided),
        metric("last_run_gauge", null_text, null_text, F.when(F.col("status") == "Failed", 1.0).otherwise(0.0),
               decided & (last_key == F.col("__last"))))
    return with_last.select(F.inline(F.filter(rows, lambda r: r.isNotNull())))


def workflow_run_metrics(runs: DataFrame) -> DataFrame:
    """All run metrics over a table of finished runs."""
    return metrics_from_state(group_state(distinct_runs(runs)))


def metric_changes(runs: DataFrame, earlier: datetime, later: datetime, kept: timedelta) -> DataFrame:
    """Metrics that are new, gone or different at ``later``, compared with those at ``earlier``.

    The metrics of a moment cover the runs recorded until then and at most ``kept`` before it, so
    those of a workflow that no longer runs disappear.
    """
    def at(moment: datetime) -> DataFrame:
        since, until = (F.lit(t).cast("timestamp_ntz") for t in (moment - kept, moment))
        return workflow_run_metrics(runs.where((F.col("recorded_at") > since) & (F.col("recorded_at") <= until)))

    changes = state_changes(at(earlier), at(later), ["metric", "workflow_name", "run_type", "status"])
    return changes.select("metric", "workflow_name", "run_type", "status", "change",
                          F.col("before.value").alias("value_before"), F.col("after.value").alias("value_after"))


def outcome_counts(runs: DataFrame) -> DataFrame:
    """Runs per (name, type, status) for Succeeded and Failed runs only."""
    decided = distinct_runs(runs.where(F.col("status").isin(list(DECIDED))))
    return decided.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("runs"))


def latest_duration(runs: DataFrame) -> DataFrame:
    """The most recently finished run with a duration per (name, type, status)."""
    timed = runs.where(F.col("duration_s").isNotNull())  # copies cannot change a maximum
    best = timed.groupBy(*KEYS).agg(F.max(F.struct("finished_at", "run_id", "duration_s")).alias("b"))
    return best.select(*KEYS, "b.run_id", "b.finished_at", "b.duration_s")


def last_outcome(runs: DataFrame) -> DataFrame:
    """Per name: 1 when its last Succeeded-or-Failed run failed, else 0."""
    decided = runs.where(F.col("status").isin(list(DECIDED)))
    best = decided.groupBy("workflow_name").agg(F.max(F.struct("finished_at", "run_id", "status")).alias("b"))
    return best.select("workflow_name", F.when(F.col("b.status") == "Failed", 1).otherwise(0).alias("value"),
                       "b.run_id", "b.finished_at")


def recent(runs: DataFrame, as_of, seconds: int = 1200) -> DataFrame:
    """Runs that finished less than ``seconds`` before ``as_of``; later finish times pass too."""
    age = F.timestamp_diff("SECOND", F.col("finished_at"), F.lit(as_of).cast("timestamp_ntz"))
    late_enough = runs.where(F.col("finished_at") > F.lit(as_of - timedelta(seconds=seconds)).cast("timestamp_ntz"))
    return (distinct_runs(late_enough).select("run_id", "workflow_name", "finished_at", age.alias("age_s"))
                               .where(F.col("age_s") < seconds))


def seconds_between(start: str, end: str) -> F.Column:
    """Seconds from ``start`` to ``end``, fractions kept."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(1e6)


def cluster_concurrency(runs: DataFrame) -> DataFrame:
    """Per cluster: its runs, the most running at once, since when, and the seconds it was busy.

    Every run adds one at its start and takes one away at its finish. Changes are summed per
    cluster and instant, then added up in one global order of cluster and time: a cluster's changes
    sum to zero, so the running sum starts anew at the next cluster, and a large cluster is spread
    over many tasks.
    """
    ran = F.coalesce(F.col("finished_at") > F.col("started_at"), F.lit(False)).cast("int")
    changes = F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("runs"), ran.alias("change")),
                      F.struct(F.col("finished_at").alias("at"), F.lit(0).alias("runs"), (-ran).alias("change")))
    instants = (distinct_runs(runs).select("cluster", F.inline(changes)).groupBy("cluster", "at")
                                   .agg(F.sum("runs").alias("runs"), F.sum("change").alias("change")))
    ordered = with_running_sums(instants, [F.col("cluster").asc(), F.col("at").asc()], {"change": "running"},
                                include_next=["at"])
    busy = F.when(F.col("running") > 0, F.timestamp_diff("MICROSECOND", F.col("at"), F.col("next_at")))
    per_cluster = ordered.groupBy("cluster").agg(
        F.sum("runs").alias("runs"), F.max("running").alias("peak"),
        F.min_by("at", F.struct(-F.col("running"), F.col("at"))).alias("peak_at"),
        (F.coalesce(F.sum(busy), F.lit(0)) / F.lit(1e6)).alias("busy_s"))
    return per_cluster.select("cluster", "runs", "peak", F.when(F.col("peak") > 0, F.col("peak_at")).alias("peak_at"),
                              "busy_s")


def outages(runs: DataFrame) -> DataFrame:
    """Every unbroken sequence of failed runs of a workflow, and the success that ended it.

    Runs are numbered by the successes before them in one global order of workflow and finish time.
    The failures of an outage share that number with the success that follows, so one aggregate
    finds both, however many runs a workflow has.
    """
    succeeded = F.col("status") == "Succeeded"
    decided = distinct_runs(runs.where(F.col("status").isin(list(DECIDED)))).select(
        "workflow_name", "run_id", "finished_at", succeeded.cast("int").alias("success"))
    ordered = with_running_sums(decided, [F.col("workflow_name"), F.col("finished_at"), F.col("run_id")],
                                {"success": "successes"})
    failed = F.col("success") == 0
    sequences = ordered.groupBy("workflow_name", (F.col("successes") - F.col("success")).alias("before")).agg(
        F.min(F.when(failed, F.struct("finished_at", "run_id"))).alias("first"), F.count_if(failed).alias("failures"),
        F.max(F.when(~failed, F.col("finished_at"))).alias("recovered_at"))
    return sequences.where(F.col("failures") > 0).select(
        "workflow_name", F.col("first.run_id").alias("first_run_id"), F.col("first.finished_at").alias("failed_at"),
        "failures", "recovered_at").withColumn("down_s", seconds_between("failed_at", "recovered_at"))


def dated_path(started: str = "started_at") -> F.Column:
    """``YYYY/MM/DD/<workflow_name>/<run_id>`` from the run's start date."""
    return F.concat_ws("/", F.date_format(started, "yyyy"), F.date_format(started, "MM"),
                       F.date_format(started, "dd"), F.col("workflow_name"), F.col("run_id").cast("string"))
