"""The corpus jobs over small tables: result columns, held-out rows and phrase counts in plain Python."""

from __future__ import annotations

import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from pelican.llm import jobs

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@pytest.fixture(scope="module")
def folder(spark, odd_docs, tmp_path_factory):
    """Tables of made-up documents; texts of licence words in random order, and insults, come on top."""
    rng = random.Random(8)
    words = [w for phrase in PHRASES for w in phrase.split()] + ["Under", "THE", "mit,", "é", "2.0"]
    texts = [" ".join(rng.choice([*words, *PHRASES, "Apache-License\nVersion 2"]) for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += [f"you {rng.choice(['stupid idiot', 'pathetic loser'])} number {i}" for i in range(60)]
    extra = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = odd_docs.unionByName(extra, allowMissingColumns=True).withColumn("lang", F.when(F.col("doc_id") % 7 > 0, "en"))
    path = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{path}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") >= 160).cast("int").alias("toxic"), F.lit(1).alias("quality")).distinct().write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("job,modulus,rest,columns", [
    (jobs.toxic_documents, 5, 0, ["doc_id", "held_out", "score", "predicted"]),
    (jobs.document_languages, 4, 2, ["doc_id", "held_out", "lang_pred", "score"]),
    (jobs.text_likelihood, 10, 0, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])])
def test_held_out_rows(spark, folder, job, modulus, rest, columns):
    got = job(spark, folder)
    assert got.columns[:len(columns)] == columns
    ids = [r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    rows = got.collect()
    assert sorted((r.doc_id, r.held_out) for r in rows) == sorted((i, zlib.crc32(str(i).encode()) % modulus == rest) for i in ids)
    if job is not jobs.text_likelihood:
        assert all(0 <= r.score <= 1 for r in rows)


def test_insults_are_found_in_held_out_texts(spark, folder):
    rows = [r for r in jobs.toxic_documents(spark, folder).collect() if r.held_out]
    right = sum(r.predicted == (r.doc_id >= 160) for r in rows)
    assert right >= 0.9 * len(rows)


def test_licence_phrases(spark, folder):
    def base(text):
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in found]
        return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))

    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = jobs.license_notices(spark, folder).collect()
    mine = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got), key=str)
    assert mine == sorted(((r.doc_id, *base(r.text)) for r in texts), key=str)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in got)


def test_mix_follows_the_weights_of_sources(spark, folder):
    docs = [(r.doc_id, r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")))
            for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text").collect()]
    sources = sorted({source for _, source, _ in docs}, key=lambda source: (source is None, source or ""))
    sizes = {source: sum(n for _, at, n in docs if at == source) for source in sources}
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    left, targets, free = 1.5 * sum(sizes.values()), {}, set(sources)
    while free:
        share = left / sum(weights[source] for source in free)
        full = {source for source in free if weights[source] * share > 2 * sizes[source]}
        targets |= {source: 2 * sizes[source] if source in full else weights[source] * share for source in full or free}
        left -= sum(2 * sizes[source] for source in full)
        free = free - full if full else set()

    got = jobs.source_mix(spark, folder).collect()
    assert sorted(((r.doc_id, r.size, r.source_size, round(r.target, 4)) for r in got), key=str) == sorted(
        ((i, n, sizes[source], round(float(targets[source]), 4)) for i, source, n in docs), key=str)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    for size, target in {(r.source_size, r.target) for r in got}:
        alike = [source for source in sources if (sizes[source], round(float(targets[source]), 4)) == (size, round(target, 4))]
        taken = sum(r.taken for r in got if (r.source_size, r.target) == (size, target))
        assert abs(taken - len(alike) * target) <= len(alike)


def test_mix_and_copies_cover_every_document(spark, folder):
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (jobs.source_mix, jobs.exact_copies, jobs.near_copies, jobs.document_shards, jobs.encode_and_decode):
        assert job(spark, folder).count() == n
