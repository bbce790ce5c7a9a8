"""Stages of the corpus pipeline on rows that repeat ids or have none."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from pelican.llm.exact_dedup import distinct_texts

from .conftest import sentence


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_row_stays_of_each_text(spark, stage):
    # Made-up texts: one delivered again and again under one id, one without any id, one with both.
    one, two, three, four = (sentence(random.Random(i), 80) for i in range(4))
    rows = [(7, one)] * 20 + [(None, two)] * 5 + [(None, three), (3, three), (3, three)] + [(7, four), (None, None)]
    got = stage(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(4), "")
    assert got.columns == ["doc_id", "text"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(7, one), (None, two), (3, three), (7, four), (None, None)], key=str)


@pytest.mark.parametrize("rows", [0, 1])
def test_whole_pipeline(spark, odd_docs, tmp_path, rows):
    odd = odd_docs.withColumn("lang", F.lit("en")).where(f"{rows} = 1")
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    before = odd
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, before, str(tmp_path))
        assert name == "encode" or made.columns == odd.columns
        made.write.parquet(f"{tmp_path}/{name}")
        before = spark.read.schema(made.schema).parquet(f"{tmp_path}/{name}")
    result = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "source", "decoded", "n_tokens")
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, before.select(*result.columns).collect()), key=str)
    assert (result.count() > 0) == (rows > 0)
    if rows:
        texts = {r.doc_id: r.text for r in odd.collect()}
        assert {r.doc_id for r in result.collect()} <= {i for i, t in texts.items() if any(c.isalpha() for c in t or "")}


def test_distinct_texts_keep_whole_rows(odd_docs, no_docs):
    rows = odd_docs.collect()
    last = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        last[r.text or ""] = r
    got = distinct_texts(odd_docs)
    assert got.columns == odd_docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, last.values()), key=str)
    assert distinct_texts(no_docs).count() == 0
