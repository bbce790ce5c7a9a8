"""Landed-record streams: read a folder of landed files as a stream and run it to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from ..session import allow_repeated_keys


def read_landed(spark: SparkSession, folder: str, schema: StructType | str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landed in ``folder`` (optionally only those matching ``glob``)."""
    allow_repeated_keys(spark)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything landed so far, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def write_batch_partition(df: DataFrame, path: str, batch_id: int, *above: str) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``; a replayed batch replaces itself.

    Columns named in ``above`` become folders over those of the batches.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*above, "batch_id").parquet(path))


class AppendBatch:
    """``foreachBatch`` handler that writes the rows of each batch under its id."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, self.path, batch_id)


def nothing_written(error: AnalysisException) -> bool:
    """Whether a read failed because its folder is missing or empty, not because it is damaged."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every batch written to ``path``; an empty table of ``schema`` when none was."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return spark.createDataFrame([], schema)
