"""Memoized steps: serve requests from a keyed result store and compute only unseen keys.

A hit depends on the key alone, so a key whose input changed still gets its stored result;
entries never expire. Per key, only the earliest request of a run can miss; its result is
appended to the store before the run's results are served from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_COLUMNS = ("cache_key", "node_id", "output", "created_at", "last_hit_at")


def first_requests(requests: DataFrame, key: str = "cache_key") -> DataFrame:
    """The earliest request per key (by requested_at, then request_id)."""
    first = F.min_by(F.struct("request_id", "input_text", "requested_at", "step_name"),
                     F.struct("requested_at", "request_id"))
    return requests.groupBy(key).agg(first.alias("f")).select(key, "f.*")


def new_entries(requests: DataFrame, store: DataFrame, transform: Callable[[Column], Column],
                key: str = "cache_key") -> DataFrame:
    """Store entries for keys that are neither stored nor seen before, one per key."""
    missing = first_requests(requests, key).join(store.select(key).distinct(), key, "left_anti")
    return missing.select(key, F.col("step_name").alias("node_id"),
                          transform(F.col("input_text")).alias("output"),
                          F.col("requested_at").alias("created_at"),
                          F.lit(None).cast("timestamp_ntz").alias("last_hit_at"),
                          F.col("request_id").alias("computed_by"))


def serve(requests: DataFrame, store: DataFrame, computed: DataFrame, key: str = "cache_key",
          hot_rows: int = 1_000_000) -> DataFrame:
    """One row per request: its key's stored output; a hit unless this request computed it.

    A key with more than ``hot_rows`` requests (or a thousandth of them all, if that is more) is
    dealt out to several tasks. At most a thousand keys can be that frequent, so their list is small.
    """
    made = computed.select(key, F.lit(None).cast("string").alias("output"), "computed_by")
    answers = (store.select(key, "output", F.lit(None).cast("long").alias("computed_by")).unionByName(made)
               .groupBy(key).agg(F.first("output", ignorenulls=True).alias("output"), F.max("computed_by").alias("computed_by")))
    room = max(hot_rows, requests.count() // 1000)
    hot = requests.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > room).select(key, F.ceil(F.col("n") / room).alias("shares"))
    hot = F.broadcast(hot)
    share = F.coalesce(F.pmod(F.xxhash64("request_id"), F.col("shares")), F.lit(0))
    dealt = requests.join(hot, key, "left").withColumn("share", share)
    copied = answers.join(hot, key, "left").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("shares", F.lit(1)) - 1)))
    joined = dealt.drop("shares").join(copied.drop("shares"), [key, "share"], "left")
    hit = F.coalesce(F.col("computed_by") != F.col("request_id"), F.lit(True))
    return joined.select("request_id", key, hit.alias("hit"), "output")


LOG_SCHEMA = ("cache_key string, node_id string, output string, created_at timestamp_ntz, "
              "last_hit_at timestamp_ntz, computed_by bigint")


def memoize(spark: SparkSession, requests: DataFrame, store: DataFrame, log_path: str,
            transform: Callable[[Column], Column], key: str = "cache_key") -> DataFrame:
    """Serve ``requests`` from ``store`` plus the entries appended under ``log_path``.

    The store is the given table together with everything earlier runs appended to the log.
    This run's new entries are computed once (checkpointed), appended, and the results are
    then read from the updated store.
    """
    from ..streaming.feeds import read_all

    def current_store() -> DataFrame:
        logged = read_all(spark, log_path, LOG_SCHEMA)
        return store.select(*STORE_COLUMNS).unionByName(logged.select(*STORE_COLUMNS))

    entries = new_entries(requests, current_store(), transform, key).checkpoint(eager=True)
    entries.write.mode("append").parquet(log_path)
    return serve(requests, current_store(), entries, key)
