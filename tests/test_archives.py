"""Archive unpacking and member storage on archives built by the test."""

from __future__ import annotations

import io
import os
import zipfile

from pelican.sources import archives as A

SCHEMA = "archive_id bigint, http_status int, content binary"


def zipped(members: dict[str, bytes], dirs=()) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for d in dirs:
            zf.writestr(zipfile.ZipInfo(d), b"")
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


# Made-up ride export lines for the test.
RIDES_CSV = (b"ride_id,bike_id,rideable_type,started_at,ended_at\n"
             b"r1,b1,classic_bike,2026-01-01 00:00:00,2026-01-01 00:10:00\n"
             b'r2,b2,"electric, bike",2026-01-01 00:00:00,\n')


def archives(spark):
    good = zipped({"data/rides.csv": RIDES_CSV, "__MACOSX/data/._rides.csv": b"meta", "inner.zip": zipped({"x": b"1"})},
                  dirs=("data/",))
    unsafe = zipped({"../evil.csv": b"x", "/abs.csv": b"y", "ok/fine.txt": b"z"})
    # Made up for the test: a cut-off archive, bytes that are no archive, a failed and an empty fetch.
    rows = [(1, 200, good), (2, 200, good[: len(good) // 2]), (3, 200, b"not a zip"), (4, 404, b""),
            (5, 200, None), (6, 200, unsafe)]
    return spark.createDataFrame(rows, SCHEMA)


def test_unpack_lists_members_and_sets_aside_the_rest(spark):
    unpacked = A.unpack(archives(spark)).cache()
    members = sorted((r.archive_id, r.member_no, r.member, r.size) for r in A.members(unpacked).collect())
    inner_size = len(zipped({"x": b"1"}))
    assert members[:3] == [(1, 1, "data/rides.csv", len(RIDES_CSV)), (1, 2, "__MACOSX/data/._rides.csv", 4),
                           (1, 3, "inner.zip", inner_size)]
    assert [m[2] for m in members if m[0] == 6] == ["../evil.csv", "/abs.csv", "ok/fine.txt"]
    aside = {r.archive_id for r in A.set_aside(unpacked).collect()}
    assert aside == {2, 3, 4, 5}


def test_members_are_stored_inside_the_target_only(spark, tmp_path):
    root = str(tmp_path / "members")
    stored = {(r.archive_id, r.member_no): r.stored_as
              for r in A.store_members(A.members(A.unpack(archives(spark))), root).collect()}
    assert stored[(6, 1)] is None and stored[(6, 2)] is None and stored[(6, 3)] == "6/ok/fine.txt"
    assert open(os.path.join(root, "1", "data", "rides.csv"), "rb").read() == RIDES_CSV
    assert not os.path.exists(tmp_path / "evil.csv")


def test_csv_members_read_by_header(spark):
    rides = A.csv_rides(A.members(A.unpack(archives(spark))))
    got = sorted((r.ride_id, r.rideable_type, r.ended_at) for r in rides.collect())
    assert got == [("r1", "classic_bike", "2026-01-01 00:10:00"), ("r2", "electric, bike", None)]


def test_fetch_keeps_content_status_and_errors(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(b"some bytes")
    urls = [((tmp_path / "a.zip").as_uri(),), ((tmp_path / "missing.zip").as_uri(),), ("no url at all",)]
    got = {r.url: r for r in A.fetch(spark.createDataFrame(urls, "url string")).collect()}
    assert bytes(got[urls[0][0]].content) == b"some bytes" and got[urls[0][0]].status == 200 and got[urls[0][0]].error is None
    assert all(got[u].content is None and got[u].status is None and got[u].error for (u,) in urls[1:])
