"""Shared fixtures: one local Spark session and the folder holding the sample table sets."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    """Folder holding the sample table sets ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pelican-tests-")
    session = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/shared")
        session.sparkContext.setCheckpointDir(f"{scratch}/shared/checkpoints")
    yield session


@pytest.fixture()
def tables(spark, tmp_path):
    """Write small tables built by a test as ``<name>.parquet`` files; return their folder."""
    folder = tmp_path / "tables"
    folder.mkdir()

    def write(**named):
        for name, (rows, schema) in named.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)
    return write


def rows_of(df, order=None) -> list[tuple]:
    """Rows of a DataFrame as tuples, sorted for comparison."""
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=repr) if order is None else rows


def frame(df) -> pd.DataFrame:
    return df.toPandas()
