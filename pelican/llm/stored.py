"""Tables that a job writes to the shared folder and reads again, so that lost executors cost little."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return it as read from there.

    This cuts lineage and fixes values that a recomputation could change, such as generated row
    ids. The files stay for as long as the returned DataFrame may be read.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
