"""Whole tables however they are stored, strict text forms, damaged archives, and large counts."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from pelican.functions.json import parse_object
from pelican.functions.timestamps import parse_probe_time, parse_wall_time
from pelican.operators import classifier as C
from pelican.plans import classifier, events, ingest, parts, runs
from pelican.session import allow_repeated_keys, arrow_uri

from .conftest import data_dir, rows_of


@pytest.mark.parametrize("job, table", [
    (events.event_stream_scan, "webhook_events"), (events.pr_test_trigger, "webhook_events"),
    (events.event_dedup, "webhook_events"), (events.alert_remediation_trigger, "webhook_events"),
    (runs.run_metrics_stream, "workflow_runs")])
def test_streams_read_files_and_folders_alike(spark, tmp_path, job, table):
    one = f"{data_dir()}/sf0.001"
    spark.read.parquet(f"{one}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    want = rows_of(job(spark, one))
    assert want and rows_of(job(spark, str(tmp_path))) == want


def test_times_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("2026-03-01 10:00:00",), ("2026-03-01 10:00:00\n",)], "t string")
    assert [r[0] is not None for r in df.select(parse_wall_time("t")).collect()] == [True, False]
    probe = df.select(F.replace("t", F.lit(":00:00"), F.lit(":00:00 +0000 UTC")).alias("t"))
    assert [r[0] is not None for r in probe.select(parse_probe_time("t")).collect()] == [True, False]


def test_exactly_one_json_object(spark):
    allow_repeated_keys(spark)
    texts = {'{"foo":5}': True, ' {"foo":5}\n': True, '{"foo":5}]': False, '{"foo":5}}': False, '{"foo":1,"foo":2}': True,
             '{"foo":1} {"foo":2}': False, '{"foo":1},{"foo":2}': False, '[{}]': False, '{"foo":5} x': False, "": False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", parse_object("t").isNotNull().alias("ok")).collect()} == texts


def test_bad_archives_are_set_aside(spark, tables, tmp_path):
    def archive(text: bytes, lock: bool = False) -> bytes:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            zf.writestr("a.csv", text)
        data = bytearray(out.getvalue())
        if lock:  # the flag that marks an encrypted member, in both of its headers
            data[6] |= 1
            data[data.index(b"PK\x01\x02") + 8] |= 1
        return bytes(data)

    good = archive(b"x" * 5000)
    damaged = bytearray(archive(os.urandom(50) * 40))  # made-up damage to the compressed bytes
    damaged[40:60] = b"\xff" * 20
    rows = [(1, 200, good), (2, 200, bytes(damaged)), (3, 200, archive(b"secret", lock=True))]
    folder = tables(trip_archives=(rows, "archive_id long, http_status int, content binary"))
    assert [(r.archive_id, r.size) for r in ingest.archive_unpack(spark, folder, f"{tmp_path}/out").collect()] == [(1, 5000)]
    assert {r.archive_id for r in spark.read.parquet(f"{tmp_path}/out/set_aside").collect()} == {2, 3}


def test_returned_and_set_aside_parts_are_all_parts(spark, tmp_path):
    folder = f"{data_dir()}/odd"
    kept = parts.json_parts_scan(spark, folder, str(tmp_path)).count()
    aside = spark.read.parquet(f"{tmp_path}/set_aside").count()
    assert aside and kept + aside == spark.read.parquet(f"{folder}/part_docs.parquet").count()


def test_patients_without_a_label_are_scored(spark, tmp_path):
    patients = spark.read.parquet(f"{data_dir()}/sf0.001/patients.parquet")
    classifier.train_classifier(spark, patients, f"{tmp_path}/model").collect()
    unlabelled = patients.withColumn("outcome", F.lit(None).cast("int"))
    unlabelled.write.parquet(f"{tmp_path}/patients.parquet")
    scored = classifier.patient_batch_scoring(spark, str(tmp_path), f"{tmp_path}/model/model")
    assert scored.count() == C.complete_rows(patients, C.FEATURES).count() > 0


def test_area_of_counts_beyond_64_bits(spark):
    counts = spark.createDataFrame([(4_000_000_000, 8_000_000_000, 4_000_000_000)], "pos long, cum_neg long, neg long")
    twice = counts.agg(C._twice_won()).first()[0]
    assert twice == 4e9 * 12e9


def test_roots_for_arrow():
    assert [arrow_uri(r) for r in ("/a", "file:/a", "file:///a", "s3a://b/c", "hdfs://n/c")] == [
        "file:///a", "file:///a", "file:///a", "s3://b/c", "hdfs://n/c"]
