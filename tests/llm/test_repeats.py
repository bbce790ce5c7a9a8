"""Lyndon arrays, periodic runs and collapsed texts against their definitions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pelican.llm.repeats import find_runs, lyndon_array, word_runs


def longest_lyndon_words(text):
    def lyndon(word):
        return all(word < word[k:] for k in range(1, len(word)))
    return [max(j - i for j in range(i + 1, len(text) + 1) if lyndon(text[i:j])) for i in range(len(text))]


def test_lyndon_arrays_match_their_definition():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(14))]
        assert lyndon_array(text) == longest_lyndon_words(text)


def runs_by_definition(words, periods, shortest):
    runs, n = [], len(words)
    for q in range(1, n):
        start = 0
        while start + q < n:
            stop = start
            while stop + q < n and words[stop] == words[stop + q]:
                stop += 1
            length = stop + q - start
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, q))
            if stop > start and length >= max(shortest, periods * q) and not smaller:
                runs.append((start, length, q))
            start = stop + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def looping_text(rng):
    """A made-up list of few different words, some of it repeated several times."""
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(25))]
    for _ in range(rng.randrange(3)):
        phrase = [rng.randrange(3) for _ in range(rng.randrange(1, 5))]
        words += phrase * rng.randrange(1, 8) + phrase[:rng.randrange(len(phrase))] + [rng.randrange(9)]
    return words


@pytest.mark.parametrize("periods,shortest", [(4, 6), (2, 2), (3, 3), (2, 5)])
def test_runs_match_their_definition(periods, shortest):
    rng = random.Random(periods)
    for _ in range(400):
        texts = [looping_text(rng) for _ in range(rng.randrange(1, 4))]
        ends = np.cumsum([len(t) for t in texts])
        want = [(end - len(t) + start, length, q) for t, end in zip(texts, ends) for start, length, q in runs_by_definition(t, periods, shortest)]
        assert [tuple(r) for r in word_runs(np.array(sum(texts, []), np.int32), ends, periods, shortest)] == want


def test_collapsed_texts(spark, odd_docs, no_docs):
    rng = random.Random(9)
    texts = [None, "", " \n ", "one", "é " * 50, "a b " * 30_000, "so " * 5, "\tso\x0bso so  so so so.", "w1 w2 w3"]
    for _ in range(60):
        texts.append("".join(f"w{w}" + rng.choice([" ", "\n", "  "]) for w in looping_text(rng)))
    df = spark.createDataFrame(list(enumerate(texts)), "runs long, text string").repartition(3)  # the id's name is replaced
    got = {r.text: r for r in find_runs(df).collect()}
    for text in texts:
        words, row = (text or "").split(), got[text]
        want = [(0, 60_000, 2)] if len(words) == 60_000 else runs_by_definition(words, 4, 6)
        gone = {i for start, length, q in want for i in range(start + q, start + length)}
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), want)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert find_runs(no_docs).count() == 0
    assert find_runs(odd_docs).count() == odd_docs.count()
