"""Near words and variant groups against comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pelican.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def groups_by_definition(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("tile", [1024, 5])
def test_groups_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(4)
    counts = {"a": 4, "ab": 9, "b": 1, "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 30, "x" * 3000: 8, "x" * 2999 + "y": 3}
    for _ in range(60):
        word = "".join(rng.choice("abcé") for _ in range(rng.randrange(4, 12)))
        for _ in range(4):
            counts[word] = rng.choice([3, 3, 6, 12, 24, 50, 200])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é", word[at] + "b"]) + word[at + 1:]
    counts.pop("", None)
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    got = spelling.variant_groups(words).collect()
    assert len(got) == len(counts) and {tuple(r) for r in got} == groups_by_definition(counts)


def test_counted_words(odd_docs, no_docs):
    counts = Counter()
    for row in odd_docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            counts["".join(c.lower() if "A" <= c <= "Z" else c for c in run)] += 1
    want = {(w, n) for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert want and {tuple(r) for r in spelling.count_words(odd_docs).collect()} == want
    assert spelling.variant_groups(spelling.count_words(no_docs)).count() == 0
