"""The scheduled ingest over fetched archives against a plain zipfile and csv reading."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import zipfile
import zlib

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from pelican.plans import ingest
from pelican.streaming.ingest import ride_ingest_stream, ride_table

from .conftest import data_dir

WALL = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def wall_time(text):
    if not text or not WALL.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def opened(row: dict) -> zipfile.ZipFile | str:
    """The archive in a row, or why there is none."""
    if row["http_status"] != 200 or row["content"] is None:
        return "failed"
    try:
        zf = zipfile.ZipFile(io.BytesIO(row["content"]))
        return zf if zf.testzip() is None else "unreadable"
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError):
        return "unreadable"


def archive_rows(folder: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, "trip_archives.parquet")).to_pylist()


def python_report(rows: list[dict]) -> dict:
    report: dict = {}
    for row in rows:
        zf = opened(row)
        if isinstance(zf, str):
            continue
        for info in zf.infolist():
            name = info.filename
            if not name.lower().endswith(".csv") or name.startswith("__MACOSX/"):
                continue
            text = zf.read(info).decode("utf-8-sig", errors="replace")
            for rec in csv.DictReader(io.StringIO(text, newline="")):
                s, e = wall_time(rec.get("started_at")), wall_time(rec.get("ended_at"))
                if s is None or e is None:
                    continue
                key = rec.get("rideable_type") or None
                n, total = report.get(key, (0, 0))
                report[key] = (n + 1, total + int((e - s).total_seconds() * 1000))
    return report


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_ingest_report_matches_plain_reading(spark, tmp_path, sample):
    folder = os.path.join(data_dir(), sample)
    got = {r.rideable_type: (r.rides, r.total_ms)
           for r in ingest.scheduled_ride_ingest(spark, folder, str(tmp_path / "out")).collect()}
    assert got == python_report(archive_rows(folder))


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_archives_are_ingested_once_each(spark, tmp_path, sample):
    table = pq.read_table(os.path.join(data_dir(), sample, "trip_archives.parquet"))
    rows, half = table.to_pylist(), table.num_rows // 2
    landed, out = tmp_path / "landed", str(tmp_path / "out")
    landed.mkdir()
    pq.write_table(table.slice(0, half), landed / "a.parquet")
    first = {r.archive_id: r for r in ride_ingest_stream(spark, str(landed), out).collect()}
    assert set(first) == {r["archive_id"] for r in rows[:half]}
    before = {r.archive_id for r in spark.read.parquet(f"{out}/unpacked").select("archive_id", "batch_id").distinct().collect()}

    # The second delivery repeats an archive of the first; it stays unopened.
    pq.write_table(table.slice(half - 1), landed / "b.parquet")
    log = ride_ingest_stream(spark, str(landed), out, max_files_per_trigger=1).collect()
    opened_in = spark.read.parquet(f"{out}/unpacked").select("archive_id", "batch_id").distinct().collect()
    assert len(opened_in) == len({r.archive_id for r in opened_in}) == len(rows) and before == set(first)

    def totals(row):
        zf, report = opened(row), python_report([row])
        if isinstance(zf, str):
            return zf, 0, 0, 0
        csvs = [n for n in zf.namelist() if n.lower().endswith(".csv") and not n.startswith("__MACOSX/")]
        return "ingested", len(csvs), sum(n for n, _ in report.values()), sum(ms for _, ms in report.values())
    assert {r.archive_id: (r.outcome, r.members, r.rides, r.total_ms) for r in log} == {r["archive_id"]: totals(r) for r in rows}
    per_type = ride_table(spark, out).groupBy("rideable_type").agg(F.count("*").alias("n"), F.sum("duration_ms").alias("ms"))
    assert {r.rideable_type: (r.n, r.ms) for r in per_type.collect()} == python_report(rows)
    rejected = spark.read.parquet(f"{out}/rides/table=bad_rides").count() if any(r.rejected for r in log) else 0
    assert sum(r.rejected for r in log) == rejected
