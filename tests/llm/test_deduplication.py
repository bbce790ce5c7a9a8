"""Exact and near copies against plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pelican.llm.components import components
from pelican.llm.exact_dedup import exact_groups
from pelican.llm.near_dedup import dart_signatures, near_duplicates

from .conftest import sentence


@pytest.mark.parametrize("digest", [lambda c: F.sha2(c, 256), lambda c: F.substring(F.sha2(c, 256), 1, 1)])
def test_exact_groups_match_plain_grouping(odd_docs, digest):
    rows = odd_docs.collect()
    groups: dict[str, list[int]] = {}
    for row in rows:
        groups.setdefault(row.text or "", []).append(row.doc_id)
    want = sorted((r.doc_id, max(g), len(g), r.doc_id == max(g)) for r in rows for g in [groups[r.text or ""]])
    assert sorted(tuple(r)[:4] for r in exact_groups(odd_docs, digest=digest).collect()) == want


def test_no_documents(no_docs):
    assert exact_groups(no_docs).count() == near_duplicates(no_docs).count() == 0


def all_pairs_groups(texts: list[str | None]) -> list[int]:
    """The least place in its group of near copies for every text, by comparing all pairs."""
    def runs(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [runs(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            same = sets[a] == sets[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
            if same and group[a] != group[b]:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return group


def test_near_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = sentence(rng, 150).split()
        for changes in (0, 0, 1, 2, 4, 9, 30):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(999))
            texts.append(" ".join(copy))
    texts += ["", None, "too short", "too short"]

    group = all_pairs_groups(texts)
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in got} == dict(enumerate(group))
    assert all(r.kept == (r.doc_id == r.group_id) for r in got)


def test_groups_hold_together_without_their_hub(spark):
    """Made-up chains: each text is like the next ones, but not like the one that most texts are like."""
    rng = random.Random(11)
    texts = []
    for _ in range(6):
        words = sentence(rng, 200).split()
        for step in range(25):
            texts.append(" ".join(words))
            for _ in range(3):
                words[rng.randrange(len(words))] = "step" + str(rng.randrange(9999))
    want = all_pairs_groups(texts)
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in got} == dict(enumerate(want))


def test_one_row_of_each_group_stays(odd_docs):
    got = near_duplicates(odd_docs)
    assert got.count() == odd_docs.count()
    assert got.where("kept").count() == got.select("group_id").distinct().count()


def test_signatures_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**63, 60).astype(np.uint64)
    a, b = rng.uniform(0.2, 3, 60), rng.uniform(0.2, 3, 60)
    one, two = dart_signatures(np.concatenate([keys, keys]), np.array([60, 60]), 4000, np.concatenate([a, b]))
    assert (one == two).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 140)]
    got = {r.node: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}
