"""Fetched trip archives: download, unpack ZIP members, store them and read their CSV rides.

An archive cannot be split, so each one is handled whole inside one task with Python's
``zipfile``; parallelism comes from the number of archives. Members stream out one row each,
and CSV members stream out in row batches, so no task holds more than one input batch plus one
batch of rows. Input batches are capped by ``spark.sql.execution.arrow.maxBytesPerBatch``
(64 MiB by default), so a batch holds one large archive or a few small ones.
"""

from __future__ import annotations

import csv
import io
import lzma
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import arrow_filesystem, ship_package
from ..sinks.documents import safe_relative_path

UNPACK_SCHEMA = ("kind string, archive_id bigint, member_no int, member string, size bigint, "
                 "content binary, reason string")
RIDE_FIELDS = ("ride_id", "bike_id", "rideable_type", "started_at", "ended_at", "start_station_id",
               "start_station_name", "end_station_id", "end_station_name", "start_lat", "start_lng",
               "end_lat", "end_lng", "member_casual")
BATCH_ROWS = 20_000


def _unpack_one(archive_id, status, content) -> Iterator[dict]:
    """The members of one archive, one at a time, then a row that says it was read.

    A failed, damaged or locked archive gives only the reason.
    """
    if status != 200 or content is None:
        yield dict(kind="failed", archive_id=archive_id, reason=f"fetch failed with status {status}")
        return
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            broken = zf.testzip()  # reads every member once, so nothing is given out of a bad archive
            if broken is not None:
                raise zipfile.BadZipFile(f"bad checksum in {broken}")
            number = 0
            for info in zf.infolist():
                if info.is_dir() and info.file_size == 0:
                    continue
                data = zf.read(info)
                number += 1
                yield dict(kind="member", archive_id=archive_id, member_no=number, member=info.filename,
                           size=len(data), content=data)
            yield dict(kind="read", archive_id=archive_id)
    except (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, ValueError,
            RuntimeError) as exc:  # an encrypted or unsupported member is a RuntimeError
        yield dict(kind="unreadable", archive_id=archive_id, reason=f"unreadable archive: {exc}")


def _frame(rows: list[dict], schema: str) -> pd.DataFrame:
    """A pandas frame for ``schema`` with None (not NaN) for missing values."""
    cols = {}
    for spec in schema.split(", "):
        name, kind = spec.split()
        values = [r.get(name) for r in rows]
        if kind in ("bigint", "int"):
            cols[name] = pd.array(values, dtype="Int64" if kind == "bigint" else "Int32")
        else:
            cols[name] = pd.Series(values, dtype=object)
    return pd.DataFrame(cols)


def _unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for archive_id, status, content in zip(pdf["archive_id"], pdf["http_status"], pdf["content"]):
            for row in _unpack_one(int(archive_id), None if pd.isna(status) else int(status), content):
                yield _frame([row], UNPACK_SCHEMA)


def _spread(df: DataFrame, key: str) -> DataFrame:
    """Deal rows that each mean much work to as many tasks as a shuffle has."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def unpack(archives: DataFrame, spread: bool = True) -> DataFrame:
    """Every member of every readable archive, and one row that tells how each archive fared.

    ``kind`` is ``member`` (with member_no, member name, size and bytes); or, once per archive,
    ``read``, ``failed`` (not fetched) or ``unreadable`` (a cut-off or non-ZIP body, or a bad
    checksum), the latter two with the reason. Archives are dealt out to tasks first, unless
    ``spread`` is false because they already are.
    """
    ship_package(archives.sparkSession)
    src = archives.select("archive_id", "http_status", "content")
    return (_spread(src, "archive_id") if spread else src).mapInPandas(_unpack_batches, UNPACK_SCHEMA)


def members(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(F.col("kind") == "member").select("archive_id", "member_no", "member", "size", "content")


def set_aside(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(F.col("kind").isin("failed", "unreadable")).select("archive_id", "reason")


def _writer(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = arrow_filesystem(root)
        for pdf in batches:
            out = []
            for archive_id, member_no, member, content in zip(pdf["archive_id"], pdf["member_no"],
                                                                pdf["member"], pdf["content"]):
                rel = safe_relative_path(member)
                path = None
                if rel is not None:
                    path = f"{base}/{int(archive_id)}/{rel}"
                    filesystem.create_dir(posixpath.dirname(path), recursive=True)
                    with filesystem.open_output_stream(path) as f:
                        f.write(content)
                out.append(dict(archive_id=int(archive_id), member_no=int(member_no),
                                stored_as=None if rel is None else f"{int(archive_id)}/{rel}"))
            yield _frame(out, "archive_id bigint, member_no int, stored_as string")
    return write


def store_members(member_rows: DataFrame, root: str) -> DataFrame:
    """Write each member's bytes to ``root/<archive_id>/<member>``; unsafe names are not written.

    Returns ``(archive_id, member_no, stored_as)`` with ``stored_as`` null for refused names.
    """
    ship_package(member_rows.sparkSession)
    return member_rows.select("archive_id", "member_no", "member", "content").mapInPandas(
        _writer(root), "archive_id bigint, member_no int, stored_as string")


def is_csv_member(col="member"):
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).endswith(".csv") & ~c.startswith("__MACOSX/")


CSV_RIDES_SCHEMA = "archive_id bigint, member string, " + ", ".join(f"{f} string" for f in RIDE_FIELDS)


def _csv_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    schema = CSV_RIDES_SCHEMA
    csv.field_size_limit(sys.maxsize)
    for pdf in batches:
        for archive_id, member, content in zip(pdf["archive_id"], pdf["member"], pdf["content"]):
            text = bytes(content).decode("utf-8-sig", errors="replace")
            reader = csv.DictReader(io.StringIO(text, newline=""))
            rows = []
            for rec in reader:
                row = {f: (rec.get(f) or None) for f in RIDE_FIELDS}
                row.update(archive_id=int(archive_id), member=member)
                rows.append(row)
                if len(rows) >= BATCH_ROWS:
                    yield _frame(rows, schema)
                    rows = []
            if rows:
                yield _frame(rows, schema)


def csv_rides(member_rows: DataFrame) -> DataFrame:
    """Rides of every CSV member (not ``__MACOSX/``), fields by header name, empty as null."""
    schema = CSV_RIDES_SCHEMA
    ship_package(member_rows.sparkSession)
    src = member_rows.where(is_csv_member()).select("archive_id", "member", "content")
    return src.mapInPandas(_csv_batches, schema)


def _fetcher(headers: dict[str, str], timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import urllib.error
        import urllib.request

        for pdf in batches:
            out = []
            for url in pdf["url"]:
                status, content, error = None, None, None
                try:
                    req = urllib.request.Request(url, headers=headers)
                    with urllib.request.urlopen(req, timeout=timeout) as resp:
                        status = getattr(resp, "status", None) or 200
                        content = resp.read()
                except urllib.error.HTTPError as exc:
                    status, error = exc.code, str(exc)
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                out.append(dict(url=url, status=status, content=content, error=error))
            yield _frame(out, "url string, status int, content binary, error string")
    return fetch


def fetch(urls: DataFrame, headers: dict[str, str] | None = None, timeout: float = 30.0) -> DataFrame:
    """Download each URL (``http``, ``https`` or ``file``) and keep URL, status, content and error.

    Credentials are passed as request headers. Failed downloads keep their row with a null
    status or the HTTP error status.
    """
    ship_package(urls.sparkSession)
    return _spread(urls.select("url"), "url").mapInPandas(_fetcher(dict(headers or {}), timeout),
                                          "url string, status int, content binary, error string")
