"""Run metrics maintained continuously from a stream of run records.

Repeated records are collapsed with streaming state keyed by run id; each micro-batch's group
state is merged into the previous version, written as a new version under ``batch_id=<id>``.
A replayed batch rewrites its own version from the same predecessor, so restarts neither count
a record twice nor lose one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from ..operators import runs as R
from .feeds import AppendBatch, nothing_written, read_all, read_landed, run_available, write_batch_partition

RUN_SCHEMA = ("run_id bigint, workflow_name string, run_type string, status string, cluster string, "
              "started_at timestamp_ntz, finished_at timestamp_ntz, duration_s double, "
              "recorded_at timestamp_ntz")


def _latest_version(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    try:
        versions = spark.read.parquet(path)
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return None
    if below is not None:
        versions = versions.where(F.col("batch_id") < below)
    latest = versions.agg(F.max("batch_id").alias("v")).first().v
    if latest is None:
        return None
    return versions.where(F.col("batch_id") == latest).drop("batch_id")


class MergeRunState:
    """``foreachBatch`` handler folding a batch of new run records into the group state.

    After each batch the metrics are published too, as a new version under ``batch_id=<id>``.
    """

    def __init__(self, state_path: str, metrics_path: str):
        self.state_path = state_path
        self.metrics_path = metrics_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = R.group_state(batch)
        prior = _latest_version(spark, self.state_path, below=batch_id)
        merged = fresh if prior is None else R.merge_group_state(prior, fresh)
        write_batch_partition(merged, self.state_path, batch_id)
        written = _latest_version(spark, self.state_path, below=batch_id + 1)
        write_batch_partition(R.metrics_from_state(written), self.metrics_path, batch_id)


def run_metrics_stream(spark: SparkSession, landed: str, out: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None,
                       dedup_watermark: str | None = None) -> DataFrame:
    """Consume landed run records and return the metrics after the last batch.

    Exact deduplication keeps every run id seen in state. ``dedup_watermark`` (for example
    ``"7 days"`` on ``recorded_at``) bounds that state, at the cost of counting a repeat that
    arrives later than the watermark.
    """
    stream = read_landed(spark, landed, StructType.fromDDL(RUN_SCHEMA), glob, max_files_per_trigger)
    if dedup_watermark:
        stream = stream.withWatermark("recorded_at", dedup_watermark).dropDuplicatesWithinWatermark(["run_id"])
    else:
        stream = stream.dropDuplicates(["run_id"])
    run_available(stream.writeStream.foreachBatch(MergeRunState(f"{out}/state", f"{out}/metrics")), f"{out}/checkpoint")
    state = _latest_version(spark, f"{out}/state")
    if state is None:
        state = spark.createDataFrame([], R.GROUP_STATE_SCHEMA)
    return R.metrics_from_state(state)


def failure_rates(runs: DataFrame, length: str = "24 hours", step: str = "1 hour") -> DataFrame:
    """Decided runs and failures of each workflow in every window of ``length`` that starts each ``step``.

    A run lies in all windows that hold its finish time; windows without a decided run have no row.
    """
    decided = runs.where(F.col("status").isin(*R.DECIDED)).select("run_id", "workflow_name", "status", "finished_at").dropDuplicates(["run_id"])
    return (decided.groupBy("workflow_name", F.window("finished_at", length, step).alias("w"))
            .agg(F.count("*").alias("runs"), F.count_if(F.col("status") == "Failed").alias("failed"))
            .select("workflow_name", F.col("w.start").alias("window_start"), "runs", "failed", (F.col("failed") / F.col("runs")).alias("failure_rate")))


def failure_rate_stream(spark: SparkSession, landed: str, out: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the failure rates from landed run records and return them after the last batch.

    Counts per window and the run ids seen are streaming state without a time limit, so a record
    counts however late it arrives. Each batch publishes the windows that it changed below ``out/rates``.
    """
    rates = failure_rates(read_landed(spark, landed, StructType.fromDDL(RUN_SCHEMA), glob, max_files_per_trigger))
    run_available(rates.writeStream.outputMode("update").foreachBatch(AppendBatch(f"{out}/rates")), f"{out}/checkpoint")
    published = read_all(spark, f"{out}/rates", "workflow_name string, window_start timestamp_ntz, runs bigint, "
                                                "failed bigint, failure_rate double, batch_id bigint")
    last = F.max_by(F.struct("runs", "failed", "failure_rate"), "batch_id").alias("last")
    return published.groupBy("workflow_name", "window_start").agg(last).select("workflow_name", "window_start", "last.*")
