"""Scheduled trip ingest: fetched archives to stored members to a ride report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.trips import TYPE, validated_rides
from ..session import fresh_dir, landed_files, read_table
from ..sources import archives as A
from ..streaming.ingest import ride_ingest_stream


def archive_unpack(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every member of every readable fetched archive; members are also written to storage."""
    out = out_dir or fresh_dir(spark, "archive-unpack")
    unpacked = A.unpack(read_table(spark, tables_dir, "trip_archives"))
    unpacked.write.mode("overwrite").parquet(f"{out}/unpacked")
    stage = spark.read.parquet(f"{out}/unpacked")
    A.set_aside(stage).write.mode("overwrite").parquet(f"{out}/set_aside")
    A.store_members(A.members(stage), f"{out}/members").write.mode("overwrite").parquet(f"{out}/stored")
    return A.members(stage)


def scheduled_ride_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpack archives, store members, and report rides and total length per type."""
    out = out_dir or fresh_dir(spark, "ride-ingest")
    members = archive_unpack(spark, tables_dir, out)
    rides = A.csv_rides(members)
    valid, bad = validated_rides(rides)
    bad.write.mode("overwrite").parquet(f"{out}/bad_rides")
    return valid.groupBy(TYPE).agg(F.count(F.lit(1)).alias("rides"), F.sum("duration_ms").alias("total_ms"))


def incremental_ride_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest only the archives that earlier runs with the same ``out_dir`` have not seen.

    Returns the log: the outcome of every archive so far, with its members and rides. The rides are
    appended to the ride table below ``out_dir`` (see ``streaming.ingest.ride_table``).
    """
    out = out_dir or fresh_dir(spark, "incremental-ingest")
    return ride_ingest_stream(spark, landed_files(tables_dir, "trip_archives"), out)


def archive_fetch(spark: SparkSession, tables_dir: str, timeout: float = 10.0) -> DataFrame:
    """Download every listed archive URL again, keeping URL, status, content and error.

    The session setting ``pelican.fetch.authorization``, if there is one, is sent as the
    ``Authorization`` header of every request.
    """
    secret = spark.conf.get("pelican.fetch.authorization", None)
    urls = read_table(spark, tables_dir, "trip_archives").select("url").distinct()
    return A.fetch(urls, headers={"Authorization": secret} if secret else None, timeout=timeout)
