"""Stage hand-off: a table written by one job and read back by a later, separate job.

Parquet keeps column names, order and types, doubles bit for bit (NaN apart from null) and
the row id, so later stages align rows by id rather than by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_stage(df: DataFrame, path: str) -> None:
    """Write a stage table; saving again to the same path replaces it."""
    df.write.mode("overwrite").parquet(path)


def load_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a stage table written by ``save_stage``."""
    return spark.read.parquet(path)
