"""Event-driven runs recorded from landed webhook streams.

Each job reads landed deliveries as a stream, keeps its progress in a checkpoint and appends
its actions per micro-batch. Outputs are written under ``batch_id=<id>`` with dynamic partition
overwrite, so a batch replayed after a failure replaces its own output and a restart neither
repeats nor loses actions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import events as E
from .feeds import AppendBatch, read_all, read_landed, run_available, write_batch_partition

WEBHOOK_SCHEMA = ("event_id bigint, received_at timestamp_ntz, source string, event_name string, "
                  "delivery_id string, ref_sha string, body string")

RUN_COLUMNS = ("run_name", "event_id", "pr_number", "pr_title", "short_sha")


def doubler_cases():
    return F.array(*[F.struct(F.lit(i).alias("input"), F.lit(e).alias("expected")) for i, e in E.DOUBLER_CASES])


def pr_parameters(events: DataFrame) -> DataFrame:
    """Accepted pull-request events, one per event id, bound to their run parameters.

    ``batch_time`` is the time of the micro-batch that first brought the event.
    """
    fresh = E.pr_events(events).withColumn("batch_time", F.current_timestamp()).dropDuplicates(["event_id"])
    return E.bind_pr_parameters(E.match_fields(fresh), "batch_time")


def first_events(events: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keyed streaming state: for each ``key`` its event with the lowest id, and how many it had.

    ``events`` have a ``batch_time``. ``is_new`` tells whether this micro-batch brought that event. It
    is false for a key that only saw repeats, so those need no look at earlier output.
    """
    first = F.min_by(F.struct(*columns, "batch_time"), "event_id").alias("first")
    return (events.groupBy(key).agg(first, F.count("*").alias("events"))
            .select(key, "first.*", "events", (F.col("first.batch_time") == F.current_timestamp()).alias("is_new")))


def pr_test_trigger_stream(spark: SparkSession, landed: str, out: str, glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Record one doubler test run per run name from the landed webhook stream.

    Returns the action table: one row per run name from its accepted event with the lowest
    event id, with the fixed assertion cases. A run is appended when its name is first seen, and
    again only if an event with a lower id lands later; the lowest counts.
    """
    parameters = pr_parameters(read_landed_events(spark, landed, glob, max_files_per_trigger))
    runs = first_events(parameters, "run_name", RUN_COLUMNS[1:]).where("is_new")
    writer = runs.select(*RUN_COLUMNS).writeStream.outputMode("update").foreachBatch(AppendBatch(f"{out}/runs"))
    run_available(writer, f"{out}/checkpoint")
    actions = read_all(spark, f"{out}/runs", "run_name string, event_id bigint, pr_number bigint, "
                                             "pr_title string, short_sha string, batch_id bigint")
    first = F.min_by(F.struct(*RUN_COLUMNS[1:]), "event_id").alias("first")
    return actions.groupBy("run_name").agg(first).select("run_name", "first.*", doubler_cases().alias("cases"))


def event_dedup_stream(spark: SparkSession, landed: str, out: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """One action per run name across the stream, with the number of dropped later events."""
    parameters = pr_parameters(read_landed_events(spark, landed, glob, max_files_per_trigger))
    names = first_events(parameters, "run_name", ["event_id"])
    writer = (names.select("run_name", "event_id", (F.col("events") - 1).alias("dropped"))
              .writeStream.outputMode("update").foreachBatch(AppendBatch(f"{out}/names")))
    run_available(writer, f"{out}/checkpoint")
    published = read_all(spark, f"{out}/names", "run_name string, event_id bigint, dropped bigint, batch_id bigint")
    last = F.max_by(F.struct("event_id", "dropped"), "batch_id").alias("last")
    return published.groupBy("run_name").agg(last).select("run_name", "last.*")


class AlertSteps:
    """``foreachBatch`` handler appending response steps and setting aside empty alerts."""

    def __init__(self, steps_path: str, aside_path: str):
        self.steps_path, self.aside_path = steps_path, aside_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        passed = batch.checkpoint(eager=True)
        write_batch_partition(E.response_steps(E.first_alert_labels(passed)), self.steps_path, batch_id)
        aside = passed.where(F.col("alerts") == 0).select("event_id", F.lit("no alerts").alias("reason"))
        write_batch_partition(aside, self.aside_path, batch_id)


def alert_remediation_stream(spark: SparkSession, landed: str, out: str, glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Record the ordered response steps for each accepted alert notification.

    Rows sharing an event id are one delivery and are collapsed with streaming state;
    redeliveries carry new event ids and are kept.
    """
    stream = E.alert_filter(read_landed_events(spark, landed, glob, max_files_per_trigger))
    handler = AlertSteps(f"{out}/steps", f"{out}/set_aside")
    run_available(stream.writeStream.foreachBatch(handler), f"{out}/checkpoint")
    steps = read_all(spark, f"{out}/steps", "event_id bigint, step_no int, step string, pod string, "
                                            "namespace string, instance string, container string, "
                                            "condition string, batch_id bigint")
    return steps.drop("batch_id")


def alert_burst_stream(spark: SparkSession, landed: str, out: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None, quiet: str = "1 hour") -> DataFrame:
    """Bursts of firing notifications of one alert, parted by more than ``quiet`` without any.

    The stream keeps one notification per delivery, the one with the lowest event id, and appends it
    below ``out/notifications``. Bursts are drawn from all of them at the end, so a notification that
    lands late can still join two bursts.
    """
    events = E.notifications(read_landed_events(spark, landed, glob, max_files_per_trigger)).withColumn("batch_time", F.current_timestamp())
    kept = ["event_id", "received_at", "status", "severity", "alertname"]
    fresh = first_events(events, "delivery_id", kept).where("is_new").select("delivery_id", *kept)
    run_available(fresh.writeStream.outputMode("update").foreachBatch(AppendBatch(f"{out}/notifications")), f"{out}/checkpoint")
    landed_so_far = read_all(spark, f"{out}/notifications", "delivery_id string, event_id bigint, received_at timestamp_ntz, "
                                                            "status string, severity string, alertname string, batch_id bigint")
    return E.bursts(E.first_of_delivery(landed_so_far), quiet)


def event_stream_scan(spark: SparkSession, landed: str, out: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None, source: str = "github",
                      name: str = "example") -> DataFrame:
    """Parsed pull-request records of one feed, one per event id, through a checkpointed stream."""
    stream = read_landed_events(spark, landed, glob, max_files_per_trigger)
    parsed = E.pr_events(stream, source, name).dropDuplicates(["event_id"])
    run_available(parsed.writeStream.format("parquet").option("path", f"{out}/table"), f"{out}/checkpoint")
    return spark.read.schema(parsed.schema).parquet(f"{out}/table")


def read_landed_events(spark: SparkSession, landed: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    return read_landed(spark, landed, StructType.fromDDL(WEBHOOK_SCHEMA), glob, max_files_per_trigger)
