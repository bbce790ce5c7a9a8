"""Addressed document sinks: part results, run totals, dated run records and manifests.

Each document has an exact relative path, such as ``results/<run_id>/<part_id>.json`` or
``2026/01/05/<workflow_name>/<run_id>/record.json``. A partitioned writer can only name
``key=value`` folders, so tasks write each document straight to its path. Paths are fixed by
the data, so writing again, or a retried task, replaces exactly those files and leaves every
other address alone. Name segments that could leave their folder are percent-encoded, and a
path that would still escape the root is refused and reported with a null ``stored_as``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..session import arrow_filesystem, ship_package


def path_segment(col) -> Column:
    """One folder or file name: unchanged when safe, URL-encoded when it could leave its folder."""
    c = F.col(col) if isinstance(col, str) else col
    unsafe = c.contains("/") | c.contains("%") | c.contains("\\") | c.isin("", ".", "..")
    return F.when(unsafe, F.url_encode(c)).otherwise(c)


def safe_relative_path(path: str | None) -> str | None:
    """A normalized relative path, or None when the path would leave the target folder."""
    if path is None:
        return None
    name = path.replace("\\", "/")
    if name.startswith("/") or (len(name) > 1 and name[1] == ":"):
        return None
    norm = posixpath.normpath(name)
    if norm in (".", "") or norm == ".." or norm.startswith("../"):
        return None
    return norm


def _document_writer(root: str, keep: list[str]):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = arrow_filesystem(root)
        for pdf in batches:
            stored, sizes = [], []
            for path, text in zip(pdf["path"], pdf["text"]):
                rel = safe_relative_path(path)
                if rel is None or text is None:
                    stored.append(None)
                    sizes.append(None)
                    continue
                target = f"{base}/{rel}"
                filesystem.create_dir(posixpath.dirname(target), recursive=True)
                data = text.encode("utf-8")
                with filesystem.open_output_stream(target) as f:
                    f.write(data)
                stored.append(rel)
                sizes.append(len(data))
            out = pdf[keep + ["path"]].reset_index(drop=True)
            out["stored_as"] = pd.Series(stored, dtype=object)
            out["size"] = pd.array(sizes, dtype="Int64")
            yield out
    return write


def write_documents(docs: DataFrame, root: str, keep=()) -> DataFrame:
    """Write each row's ``text`` to ``<root>/<path>``; paths must be unique within ``docs``.

    Lazy: returns the ``keep`` columns with ``(path, stored_as, size)`` and writes when that
    result is computed, once.
    """
    ship_package(docs.sparkSession)
    cols = list(keep)
    schema = StructType([docs.schema[c] for c in cols] + [
        StructField("path", StringType()), StructField("stored_as", StringType()), StructField("size", LongType())])
    return docs.select(*cols, "path", "text").mapInPandas(_document_writer(root, cols), schema)


def part_documents(mapped: DataFrame) -> DataFrame:
    """``(run_id, part_id, document)``: one ``{"bar": n}`` per part; the later doc id wins a clash."""
    latest = mapped.groupBy("run_id", "part_id").agg(F.max_by("bar", "doc_id").alias("bar"))
    return latest.select("run_id", "part_id", F.to_json(F.struct("bar")).alias("document"))


def total_documents(mapped: DataFrame) -> DataFrame:
    """``(run_id, document)``: one ``{"total": n}`` per run, every part counted."""
    totals = mapped.groupBy("run_id").agg(F.sum("bar").cast("decimal(38,0)").alias("total"))
    return totals.select("run_id", F.to_json(F.struct("total")).alias("document"))


def write_part_documents(mapped: DataFrame, root: str) -> DataFrame:
    """Write ``results/<run_id>/<part_id>.json`` and ``total/<run_id>.json`` under ``root``.

    Lazy: returns every document with its address and where it was stored (a part id that
    could leave its folder is stored percent-encoded).
    """
    run = F.col("run_id").cast("string")
    parts = part_documents(mapped).select(
        F.format_string("results/%s/%s.json", run, F.col("part_id")).alias("address"),
        F.format_string("results/%s/%s.json", run, path_segment("part_id")).alias("path"),
        F.col("document").alias("text"))
    totals = total_documents(mapped).select(
        F.format_string("total/%s.json", run).alias("address"),
        F.format_string("total/%s.json", run).alias("path"), F.col("document").alias("text"))
    docs = parts.unionByName(totals).withColumn("document", F.col("text"))
    written = write_documents(docs, root, keep=("address", "document"))
    return written.select(F.col("address").alias("path"), "document", "stored_as")


def write_dated_runs(runs: DataFrame, root: str) -> DataFrame:
    """Write each run's record as ``<root>/YYYY/MM/DD/<workflow_name>/<run_id>/record.json``.

    The date is the run's start date; run ids must be unique. Lazy, like ``write_documents``:
    returns ``(run_id, stored_as, size)``.
    """
    folder = F.concat_ws("/", F.date_format("started_at", "yyyy/MM/dd"), path_segment("workflow_name"),
                         F.col("run_id").cast("string"))
    docs = runs.select("run_id", F.concat(folder, F.lit("/record.json")).alias("path"),
                       F.to_json(F.struct(*[F.col(c) for c in runs.columns])).alias("text"))
    written = write_documents(docs, root, keep=("run_id",))
    return written.select("run_id", F.regexp_replace("stored_as", "/record\\.json$", "").alias("stored_as"), "size")


def write_manifests(rewritten: DataFrame, root: str) -> DataFrame:
    """Write each manifest's text to ``<root>/<repo>/<path>`` (an ``owner/name`` repo is two folders).

    When several manifests land on one path, the latest commit's text is written; a path that
    would leave the root is refused. Lazy: returns ``(manifest_id, stored_as, size)``.
    """
    target = F.concat_ws("/", F.col("repo"), F.col("path"))
    latest = rewritten.groupBy(target.alias("path")).agg(
        F.max_by(F.struct("manifest_id", "text"), F.struct("committed_at", "manifest_id")).alias("m"))
    docs = latest.select("m.manifest_id", "path", F.col("m.text").alias("text"))
    return write_documents(docs, root, keep=("manifest_id",)).select("manifest_id", "stored_as", "size")
