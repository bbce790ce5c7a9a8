"""Mixing, archives and nearest neighbours against plain Python."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pelican.llm import mixing, neighbours, warc


def test_mix_meets_its_targets(odd_docs, no_docs):
    rows = mixing.mix_totals(odd_docs, block=16).collect()
    texts = sizes_of(odd_docs)
    assert sorted((r.doc_id, r.size) for r in rows) == texts
    assert all(r.taken <= 2 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert sum(r.taken for r in rows if r.target == target) == pytest.approx(target, abs=1)
    assert sum({r.target for r in rows}) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert sorted(map(tuple, mixing.mix_totals(odd_docs, block=16).collect())) == sorted(map(tuple, rows))
    assert mixing.mix_totals(no_docs).count() == 0


def sizes_of(docs):
    return sorted((r.doc_id, len((r.text or "").split())) for r in docs.collect())


def test_mixed_texts_hold_the_taken_words(odd_docs):
    taken = sum(r.taken for r in mixing.mix_totals(odd_docs.withColumn("doc_id", F.lit(1)), block=16).collect())
    mixed = mixing.mixed_documents(odd_docs, block=16)
    assert mixed.columns == odd_docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == taken


@pytest.mark.parametrize("size", [1, 2, 7, 100])
def test_permutation_hits_every_index_once(spark, size):
    df = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit(5)).alias("p"))
    assert sorted(r.p for r in df.collect()) == list(range(size))


def test_archive_gives_back_every_record(spark, tmp_path):
    rows = [(3, "http://a/\r\nX: y", "<p>é</p>"), (1, "http://b", "<p>é</p>"), (2, None, None), (4, "u", ""), (5, "u", "\r\n\r\nWARC-Type: no\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/all")
    got = {r.id: r for r in warc.read_archive(spark, f"{tmp_path}/all").collect()}
    for page_id, _, html in rows:
        payload, record = (html or "").encode(), got[page_id]
        assert bytes(record.payload) == payload and record.intact
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        head, _, body = bytes(record.record).partition(b"\r\n\r\n")
        length = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert body[length:] == b"\r\n\r\n"
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: " + record.record_type.encode())
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", "1"), 4: ("revisit", "2"), 5: ("response", None)}
    assert spark.read.parquet(f"{tmp_path}/all/payloads").count() == 3
    warc.write_archive(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_archive(spark, f"{tmp_path}/none").count() == 0


def test_nearest_vectors_match_a_full_search(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = [(i, [float(x) for x in centres[i % 12] + 0.3 * rng.normal(size=16)]) for i in range(3000)]
    vectors += [(3000 + i, vectors[0][1]) for i in range(40)]  # copies of one vector
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0, 2.0]), (9004, [None] * 16)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 50 = 0")).collect()
    ids = np.array([i for i, _ in vectors])
    matrix = np.array([v for _, v in vectors])
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in got}
    right = total = 0
    for q in range(0, 3040, 50):
        cosine = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((ids, -cosine)) if i != q][:5]
        mine = [found[q, rank][0] for rank in range(1, 6)]
        right, total = right + len(set(mine) & set(best)), total + 5
        assert [found[q, rank][1] for rank in range(1, 6)] == pytest.approx([float(unit[i] @ unit[q]) for i in mine])
    assert right / total >= 0.9 and len(found) == total
    assert [found[0, rank][0] for rank in range(1, 6)] == [3000, 3001, 3002, 3003, 3004]
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0
