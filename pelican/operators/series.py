"""Series read in time: the latest value before a moment, rolling peaks, and a row's predecessor.

One station, bike or file can own a large part of all rows, so no window spans a whole series. A
series is cut into slices of time. Values that reach over a cut come from a row or two per slice, or
from the end of the slice before, which is read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .leaders import eligible, parsed_probes

MICROS_PER_HOUR = 3_600_000_000


def micros(ts) -> Column:
    """A zone-free time as microseconds since 1970."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts) if isinstance(ts, str) else ts)


def time_slice(ts, hours: int) -> Column:
    return F.floor(micros(ts) / (hours * MICROS_PER_HOUR))


def latest_at_probe(probes: DataFrame, readings: DataFrame, slice_hours: int = 24 * 7) -> DataFrame:
    """For every readable probe and every station, its latest usable reading at or before the probe.

    Returns ``seq, station, ts, reading_at, wind_speed, age_s``; the last three are null where a station
    has no such reading. Of several usable readings at one time the highest counts.
    """
    known = parsed_probes(probes)
    usable = (readings.where(eligible()).groupBy("station", "ts").agg(F.max("wind_speed").alias("wind_speed"))
              .select("station", "ts", F.struct(F.col("ts").alias("reading_at"), "wind_speed").alias("reading")))
    # Every station answers every probe time. Stations are dealt to parts, and each part gets all times.
    parts = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stations = readings.select("station").distinct().withColumn("part", F.pmod(F.xxhash64("station"), F.lit(parts)))
    times = known.select("ts").distinct().withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    asked = stations.join(times, "part").select("station", "ts", F.lit(None).cast(usable.schema["reading"].dataType).alias("reading"), F.lit(True).alias("asked"))
    rows = usable.withColumn("asked", F.lit(False)).unionByName(asked).withColumn("slice", time_slice("ts", slice_hours))
    inside = Window.partitionBy("station", "slice").orderBy("ts", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("station").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("station", "slice").agg(F.max("reading").alias("last"))
               .select("station", "slice", F.last("last", ignorenulls=True).over(before).alias("earlier")))
    found = (rows.withColumn("reading", F.last("reading", ignorenulls=True).over(inside)).where("asked")
             .join(earlier, ["station", "slice"])
             .select("station", "ts", F.coalesce("reading", "earlier").alias("reading")))
    age = F.timestamp_diff("MICROSECOND", F.col("reading.reading_at"), F.col("ts")) / 1e6
    return known.join(found, "ts").select("seq", "station", "ts", "reading.*", age.alias("age_s"))


def rolling_peak(readings: DataFrame, value: str = "wind_gust", hours: int = 24, slice_hours: int = 24 * 30) -> DataFrame:
    """The highest eligible ``value`` of the last ``hours`` at every station and reading time.

    Returns ``station, ts, peak, peak_at, readings``: the latest time with the peak, and how many times
    had an eligible value. The period excludes its start and may not be longer than a slice.
    """
    best = (readings.groupBy("station", "ts").agg(F.max(F.when(eligible(value), F.col(value))).alias("value"))
            .withColumn("at", micros("ts")).withColumn("own", time_slice("ts", slice_hours)))
    reach = hours * MICROS_PER_HOUR - 1
    next_too = F.floor((F.col("at") + reach) / (slice_hours * MICROS_PER_HOUR))
    copied = best.withColumn("slice", F.explode(F.sequence("own", next_too)))
    period = Window.partitionBy("station", "slice").orderBy("at").rangeBetween(-reach, 0)
    peak = F.max(F.when(F.col("value").isNotNull(), F.struct("value", "ts"))).over(period)
    return (copied.select("station", "ts", "own", "slice", peak.alias("peak"), F.count("value").over(period).alias("readings"))
            .where("slice = own")
            .select("station", "ts", F.col("peak.value").alias("peak"), F.col("peak.ts").alias("peak_at"), "readings"))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], slice: Column,
                  name: str = "previous") -> DataFrame:
    """Add the row before each one in ``order`` among those with equal ``keys``, as a struct of ``columns``.

    It is null for the first row. ``slice`` must rise with ``order``; no task gets more than one slice
    of a key, or the first and last rows of its slices. Rows that lack a key or a slice are left out.
    """
    df = df.withColumn("__slice", slice)
    for c in (*keys, "__slice"):
        df = df.where(F.col(c).isNotNull())
    inside = Window.partitionBy(*keys, "__slice").orderBy(*order)
    df = df.withColumns({"__first": F.lag(F.lit(False), 1, True).over(inside), "__last": F.lead(F.lit(False), 1, True).over(inside),
                         **{f"__{c}": F.lag(c).over(inside) for c in columns}})
    # The first and last rows of all slices of a key meet again, to link each slice to the one before.
    df = df.withColumn("__apart", F.when(~F.col("__first") & ~F.col("__last"), F.col("__slice")))
    ends = Window.partitionBy(*keys, "__apart").orderBy("__slice", "__last")
    row = F.struct(*[F.when(F.col("__first"), F.lag(c).over(ends)).otherwise(F.col(f"__{c}")).alias(c) for c in columns])
    return (df.withColumn(name, F.when(~F.col("__first") | (F.row_number().over(ends) > 1), row))
            .drop("__slice", "__first", "__last", "__apart", *[f"__{c}" for c in columns]))
