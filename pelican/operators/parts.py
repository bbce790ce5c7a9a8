"""Fan-out parts: parse stored part documents, transform each part and total the results.

Values are exact whole numbers: ``bar = 2 * foo`` is computed in decimal(38,0), so a 64-bit
``foo`` never overflows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J

EXACT = "decimal(38,0)"


def parse_parts(docs: DataFrame, body: str = "body", keep=("doc_id", "run_id", "part_id")) -> DataFrame:
    """Each document with ``valid`` (one JSON object) and its 64-bit integer ``foo`` or null."""
    v = J.parse_object(F.col(body))
    return docs.select(*keep, v.isNotNull().alias("valid"), J.field(v, "$.foo", "bigint").alias("foo"))


def readable_parts(parsed: DataFrame) -> DataFrame:
    """Documents that are one JSON object, with foo (possibly null)."""
    return parsed.where("valid").drop("valid")


def set_aside(parsed: DataFrame) -> DataFrame:
    """Unusable documents with the reason."""
    reason = F.when(~F.col("valid"), F.lit("not one JSON object")).otherwise(F.lit("foo is not a 64-bit integer"))
    return parsed.where(~F.col("valid") | F.col("foo").isNull()).select("doc_id", reason.alias("reason"))


def double(value: Column) -> Column:
    """The demo transform: twice the value, exact."""
    return value.cast(EXACT) * F.lit(2).cast(EXACT)


def map_parts(parsed: DataFrame, transform: Callable[[Column], Column] = double) -> DataFrame:
    """One output row per usable part: ``bar = transform(foo)``."""
    usable = parsed.where(F.col("valid") & F.col("foo").isNotNull())
    return usable.select("doc_id", "run_id", "part_id", transform(F.col("foo")).cast(EXACT).alias("bar"))


def total(mapped: DataFrame) -> DataFrame:
    """``(parts, total)`` over all results; the total starts from 0."""
    return mapped.agg(F.count(F.lit(1)).alias("parts"),
                      F.coalesce(F.sum("bar"), F.lit(0)).cast(EXACT).alias("total"))


def reduce_runs(parsed: DataFrame, transform: Callable[[Column], Column] = double) -> DataFrame:
    """Per run: used and skipped documents and the total of the transformed values."""
    used = F.col("valid") & F.col("foo").isNotNull()
    return parsed.groupBy("run_id").agg(
        F.count_if(used).alias("used"), F.count_if(~used).alias("skipped"),
        F.coalesce(F.sum(F.when(used, transform(F.col("foo")))), F.lit(0)).cast(EXACT).alias("total"))


def make_parts(spark, n: int = 10) -> DataFrame:
    """Split step of the fan-out demo: part ids ``"0"`` to ``"n-1"`` with value id + 1."""
    return spark.range(n).select(F.col("id").cast("string").alias("part_id"), (F.col("id") + 1).alias("foo"))
