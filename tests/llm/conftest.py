"""Small made-up documents with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

from ..conftest import spark


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "river", "stone", "cloud", "amber"]) + str(rng.randrange(60)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, copies, and columns named like those that operators add."""
    rng = random.Random(3)
    base = sentence(rng, 120)
    texts = [base, base, base + " one more", base.upper(), None, "", "  \n", "12 34 !!", "short", sentence(rng, 30_000),
             *[sentence(rng, rng.randrange(1, 200)) for _ in range(40)]]
    rows = [(i, text, [None, "b", "a", "b"][i % 4], len(text or ""), "x", 1.5, i) for i, text in enumerate(texts)]
    rows.append((3, texts[3], "b", 9, "x", 1.5, 3))  # a repeated row
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, digest string, score double, turn int").repartition(4).cache()


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.limit(0)
