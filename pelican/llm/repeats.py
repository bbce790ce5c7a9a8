"""Periodic runs of words, such as a phrase that a broken export or a looping model repeats.

A run is a stretch with smallest period ``q`` that can't be extended. Every run holds a Lyndon word
of its period (a word smaller than all its proper suffixes) under one of two opposite orders of the
alphabet, and that word is the longest one at its place. So three steps find all runs:

1. Group the suffixes by their longest Lyndon prefix, for both orders. This is the first phase of
   Baier's suffix sorting; the sizes of its final groups are the Lyndon arrays.
2. Extend each of these roots to both sides for as long as its period holds. The number of equal
   words from two places on is looked up in tables of names for blocks of 1, 2, 4, ... words.
3. Keep what spans enough periods.

Only stretches of words that stand in a repeated group of a few words take part, as all words of a
run of several periods do. In ordinary texts that is a small part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from .flat import add_columns, flat_bytes


def lyndon_array(text: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place of ``text``.

    Suffixes start in groups by their first letter. Groups are taken from the highest down. Each
    member passes its group's word on to the nearest place before it whose group is lower: that place gets a
    longer word, and moves with its like to a new group just above its old one.
    """
    n = len(text)
    by_letter: dict[int, list[int]] = {}
    for place, letter in enumerate(text):
        by_letter.setdefault(letter, []).append(place)
    letters = sorted(by_letter)
    rank = {letter: g for g, letter in enumerate(letters)}
    group = [rank[letter] for letter in text]
    members = [by_letter[letter] for letter in letters]
    size = [1] * len(letters)
    below = list(range(-1, len(letters) - 1))
    above = [*range(1, len(letters)), -1]
    # Places whose group is still to be taken, linked in order; -1 ends the list at the left.
    left, right = list(range(-1, n)), list(range(1, n + 2))
    lengths = [1] * n
    g = len(letters) - 1
    while g >= 0:
        word = size[g]
        passed: dict[int, int] = {}
        for place in members[g]:
            if group[place] != g:
                continue
            lengths[place] = word
            before, after = left[place], right[place]
            left[after] = before
            if before >= 0:
                right[before] = after
                passed[before] = passed.get(before, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, times in passed.items():
            moved.setdefault((times, group[place]), []).append(place)
        for times, old in sorted(moved, reverse=True):
            new, places = len(size), moved[times, old]
            members.append(places)
            size.append(size[old] + times * word)
            upper = above[old]
            below.append(old)
            above.append(upper)
            above[old] = new
            if upper >= 0:
                below[upper] = new
            for place in places:
                group[place] = new
        g = below[g]
    return lengths


class Names:
    """Names of all blocks of 1, 2, 4, ... letters: two blocks have one name exactly if they are equal."""

    def __init__(self, text: np.ndarray, longest: int):
        self.levels = [text]
        while 2 << (len(self.levels) - 1) <= longest:
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            pairs = last[:-half].astype(np.int64) * (int(last.max()) + 1) + last[half:]
            self.levels.append(pd.factorize(pairs)[0])

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many letters from ``a`` and from ``b`` on are equal; with ``back``, read to the left."""
        found = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names, width = self.levels[level], 1 << level
            x, y = (a - found - width + 1, b - found - width + 1) if back else (a + found, b + found)
            inside = np.flatnonzero((np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(names)))
            found[inside[names[x[inside]] == names[y[inside]]]] += width
        return found


def repeated_stretches(words: np.ndarray, ends: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that stand in a group of ``gram`` words found twice in their text.

    The second array marks the first word of each unbroken stretch. ``ends`` says where texts end.
    """
    n = len(words)
    if n < gram:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    text = np.searchsorted(ends, np.arange(n), "right")
    key = text.astype(np.uint64)
    for i in range(gram):  # equal groups get equal keys; a chance match only adds a stretch without runs
        key = key[:n - gram + 1] * np.uint64(0x9E3779B97F4A7C15) + words[i:n - gram + 1 + i].astype(np.uint64)
        key ^= key >> np.uint64(29)
    whole = text[:n - gram + 1] == text[gram - 1:]
    twice = np.flatnonzero(whole)[pd.Series(key[whole]).duplicated(keep=False).to_numpy()]
    covers = np.zeros(n + 1, np.int64)
    np.add.at(covers, twice, 1)
    np.add.at(covers, twice + gram, -1)
    places = np.flatnonzero(np.cumsum(covers[:n]) > 0)
    first = np.ones(len(places), bool)
    first[1:] = (np.diff(places) > 1) | (np.diff(text[places]) > 0)
    return places, first


def word_runs(words: np.ndarray, ends: np.ndarray, periods: int = 4, shortest: int = 6) -> np.ndarray:
    """All runs in the texts that ``words`` (numbered from 0) hold end to end: rows of start, length, period.

    Runs span at least ``periods`` (two or more) periods and ``shortest`` words. They are sorted by
    start, then period.
    """
    gram = min(max(shortest, periods * q) - q for q in range(1, shortest + 1))
    places, first = repeated_stretches(words, ends, gram)
    none = np.zeros((0, 3), np.int64)
    if not len(places):
        return none
    # Stretches end to end, each after a separator of its own that is below all words.
    number = np.cumsum(first)
    stretches = int(number[-1])
    at = np.arange(len(places)) + number
    letters = np.arange(len(places) + stretches + 1)
    letters[at[first] - 1] = np.arange(stretches)
    letters[-1] = stretches
    own = words[places].astype(np.int64)
    letters[at] = own + stretches + 1
    width = np.bincount(number)[number]
    names = Names(letters, int(width.max()))
    place_of = np.zeros(len(letters), np.int64)
    place_of[at] = places
    found = [none]
    for order in (own, own.max() - own):
        letters = letters.copy()
        letters[at] = order + stretches + 1
        period = np.array(lyndon_array(letters.tolist()), np.int64)[at]
        fits = period * periods <= width
        root, period = at[fits], period[fits]
        before = names.common(root - 1, root - 1 + period, back=True)
        length = before + period + names.common(root, root + period)
        kept = length >= np.maximum(shortest, periods * period)
        found.append(np.stack([place_of[(root - before)[kept]], length[kept], period[kept]], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words (runs without white space) start and end in ``data``, and words up to each text's end."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True  # a text's first word doesn't continue the text before it
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets[1:])


def gathered(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of several ranges end to end, and the offset of each."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)], offsets


def text_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()) -> pa.Array:
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def find_runs(docs: DataFrame, text: str = "text", periods: int = 4, shortest: int = 6) -> DataFrame:
    """Add the periodic runs of every text, and the text with each run cut down to one period.

    New columns: ``n_words``; ``runs``, a list of ``start, length, period`` in words numbered from 0,
    by start, then period; ``collapsed``, the words that no run holds after its first period, joined
    by one space. Words are runs without white space and are compared exactly.

    Null and empty texts have no words, an empty list and an empty ``collapsed``. Repeated rows each
    get their result, an empty table stays empty, and a column named like a new one is replaced.
    """
    def compute(column: pa.Array) -> list[pa.Array]:
        data, offsets = flat_bytes(column)
        starts, ends, upto = split_words(data, offsets)
        lengths = ends - starts
        distinct = text_array(*gathered(data, starts, lengths), pa.binary()).dictionary_encode()
        runs = word_runs(distinct.indices.to_numpy(), upto, periods, shortest)
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        # Each kept word brings the space after it, but for the last of its text.
        kept_upto = np.searchsorted(kept, upto)
        room = lengths[kept] + 1
        room[np.unique(kept_upto[kept_upto > 0]) - 1] -= 1
        padded = np.append(data, np.uint8(32))
        joined, joined_at = gathered(padded, starts[kept], room)
        spaces = joined_at[1:][room > lengths[kept]] - 1
        joined[spaces] = 32
        first = np.concatenate([[0], upto[:-1]])
        texts = np.searchsorted(upto, runs[:, 0], "right")
        fields = [pa.array(runs[:, 0] - first[texts]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
        ends_of = np.concatenate([[0], np.cumsum(np.bincount(texts, minlength=len(upto)))]).astype(np.int32)
        listed = pa.ListArray.from_arrays(pa.array(ends_of), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        return [pa.array(upto - first), listed, text_array(joined, joined_at[np.concatenate([[0], kept_upto])])]

    return add_columns(docs, text, compute, "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
