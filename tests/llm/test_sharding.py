"""Shards of near equal size, against sums over the collected rows."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from pelican.llm.sharding import assign_shards, write_shards


def check(rows, texts, shards):
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in rows), key=str) == sorted(
        ((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts), key=str)
    slots, sizes = defaultdict(list), Counter({s: 0 for s in range(shards)})
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(shards))
    assert max(sizes.values()) - min(sizes.values()) < 2 * max(r.size for r in rows)


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_hold_near_equal_bytes(odd_docs, shards):
    rows = assign_shards(odd_docs, shards).collect()
    check(rows, [(r.doc_id, r.text) for r in odd_docs.collect()], shards)
    assert sorted(map(tuple, assign_shards(odd_docs.repartition(3), shards).collect())) == sorted(map(tuple, rows))


def test_hot_text_fills_several_shards_and_others_stay_together(spark):
    # Made-up rows: one text makes up a third of them, many under one id; others come in pairs.
    texts = [(i % 50, "the same words again") for i in range(20_000)] + [(i, f"text number {i // 2}") for i in range(40_000)]
    rows = assign_shards(spark.createDataFrame(texts, "doc_id int, text string").repartition(9), 24).collect()
    check(rows, texts, 24)
    homes = defaultdict(set)
    for r in rows:
        homes[r.text_crc32].add(r.shard)
    assert len(homes[zlib.crc32(b"the same words again")]) >= 8
    assert sum(len(h) > 1 for h in homes.values()) <= 24


def test_written_shards_keep_every_row(spark, odd_docs, no_docs, tmp_path):
    clashing = odd_docs.withColumnRenamed("turn", "shard").withColumnRenamed("digest", "slot")
    write_shards(clashing, f"{tmp_path}/shards", 5)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(tuple, back.select("document.*").collect()), key=str) == sorted(map(tuple, clashing.collect()), key=str)
    assert back.select("shard", "slot").distinct().count() == odd_docs.count()
    assert assign_shards(no_docs).count() == 0
