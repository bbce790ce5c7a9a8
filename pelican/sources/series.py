"""Per-entity series files: one Parquet file per weather station, named ``<station>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_station_files(spark: SparkSession, folder: str, stations: Sequence[str] | None = None,
                       entity: str = "station") -> DataFrame:
    """All station files as one long table, the station taken from each file name.

    With ``stations`` only those files are read; otherwise every ``*.parquet`` file in the
    folder. Values come back unchanged.
    """
    root = folder.rstrip("/")
    if stations is not None:
        df = spark.read.parquet(*[f"{root}/{s}.parquet" for s in stations])
    else:
        df = spark.read.option("pathGlobFilter", "*.parquet").parquet(root)
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.parquet$", 1)
    return df.select(name.alias(entity), *df.columns)
