"""Headered CSV sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Stands for an absent value while parsing, so that quoted empty text isn't taken for one.
NO_VALUE = "\0"


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Headered CSV files with every value as text and columns named by the header.

    Quoting follows RFC 4180 (a doubled quote inside quotes). An empty field reads as null and
    a quoted empty one as empty text.
    ``multiline`` allows quoted line breaks, which makes each file one split, so parallelism
    comes from the number of files.
    """
    return (spark.read.option("header", True).option("inferSchema", False).option("nullValue", NO_VALUE)
                 .option("escape", '"').option("multiLine", multiline).csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Headered CSV of numeric columns, typed from the values unless a schema is given.

    Whole-number columns become int (bigint beyond 32 bits), other numeric columns double.
    Inference costs an extra pass over the data; pass ``schema`` to skip it.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
