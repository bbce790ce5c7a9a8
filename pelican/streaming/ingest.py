"""Trip archives ingested as they land, each one once.

The stream remembers the ids of all archives it has seen, so a run opens only new ones. Every table
is written per micro-batch under ``batch_id=<id>``; a batch replayed after a failure replaces its
own rows, so no ride is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.trips import timed_rides
from ..sources import archives as A
from .feeds import read_all, read_landed, run_available, write_batch_partition

ARCHIVE_SCHEMA = ("archive_id bigint, url string, fetched_at timestamp_ntz, http_status int, "
                  "content_type string, content binary")
LOG_SCHEMA = "archive_id bigint, outcome string, members bigint, rides bigint, rejected bigint, total_ms bigint"


def archive_log(unpacked: DataFrame, rides: DataFrame) -> DataFrame:
    """The outcome of every archive with its CSV members, valid and rejected rides and their total length."""
    outcome = F.when(F.col("kind") == "read", "ingested").otherwise(F.col("kind"))
    archives = unpacked.where("kind <> 'member'").select("archive_id", outcome.alias("outcome"))
    members = A.members(unpacked).where(A.is_csv_member()).groupBy("archive_id").agg(F.count("*").alias("members"))
    counts = rides.groupBy("archive_id").agg(
        F.count_if(F.col("reason").isNull()).alias("rides"), F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.sum("duration_ms").alias("total_ms"))
    return (archives.join(members, "archive_id", "left").join(counts, "archive_id", "left")
            .select("archive_id", "outcome", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("members", "rides", "rejected", "total_ms")]))


class IngestArchives:
    """``foreachBatch`` handler: unpack new archives, store their members and rides, log the outcome.

    Below ``out``: ``unpacked`` (what each archive held), ``members`` (their files), ``stored``
    (which file each member became), ``rides/table=rides`` (the ride table), ``rides/table=bad_rides``
    (rides without a valid time) and ``log``.
    """

    def __init__(self, out: str):
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, out = batch.sparkSession, self.out
        write_batch_partition(A.unpack(batch, spread=False), f"{out}/unpacked", batch_id)
        unpacked = read_all(spark, f"{out}/unpacked/batch_id={batch_id}", A.UNPACK_SCHEMA)
        members = A.members(unpacked)
        write_batch_partition(A.store_members(members, f"{out}/members"), f"{out}/stored", batch_id)
        timed = timed_rides(A.csv_rides(members))
        table = F.when(F.col("reason").isNull(), "rides").otherwise("bad_rides")
        write_batch_partition(timed.withColumn("table", table), f"{out}/rides", batch_id, "table")
        rides = read_all(spark, f"{out}/rides", RIDES_SCHEMA).where(F.col("batch_id") == batch_id)
        write_batch_partition(archive_log(unpacked, rides), f"{out}/log", batch_id)


RIDES_SCHEMA = f"{A.CSV_RIDES_SCHEMA}, duration_ms bigint, reason string, table string, batch_id bigint"


def ride_ingest_stream(spark: SparkSession, landed: str, out: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the archives landed since the last run with the same ``out``; return the whole log."""
    stream = read_landed(spark, landed, StructType.fromDDL(ARCHIVE_SCHEMA), glob, max_files_per_trigger)
    fresh = stream.select("archive_id", "http_status", "content").dropDuplicates(["archive_id"])
    run_available(fresh.writeStream.foreachBatch(IngestArchives(out)), f"{out}/checkpoint")
    return read_all(spark, f"{out}/log", LOG_SCHEMA).drop("batch_id")


def ride_table(spark: SparkSession, out: str) -> DataFrame:
    """Every valid ride ingested below ``out`` so far, once per occurrence."""
    return read_all(spark, f"{out}/rides", RIDES_SCHEMA).where("table = 'rides'").drop("table", "reason", "batch_id")
