"""Licence texts and notices in documents, found with a suffix automaton of known templates.

The automaton holds every run of words of every template. Streaming a document's words through it
gives, at each word, the longest run ending there that stands in some template. Long runs of one
template that follow each other are chained into a span; its coverage is the share of the
template's words that it holds.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from .flat import add_columns

#: Phrases that name a licence by themselves.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the [{}] as published
 by the Free Software Foundation, either [version {}] of the License, or (at your option) any later version"""

#: Notices and opening paragraphs of common licences, as their publishers word them. Words in
#: brackets tell a licence from others with nearly the same notice.
TEMPLATES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""),
    ("apache-2", """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
     that the following conditions are met"""),
    ("gpl-3", _GNU.format("GNU General Public License", "3")),
    ("gpl-2", _GNU.format("GNU General Public License", "2")),
    ("gpl-2", """This program is free software; you can redistribute it and/or modify it under the terms of the
     [GNU General Public License version 2] as published by the Free Software Foundation"""),
    ("lgpl-3", _GNU.format("GNU Lesser General Public License", "3")),
    ("lgpl-2.1", _GNU.format("GNU Lesser General Public License", "2.1")),
    ("lgpl-2", _GNU.format("GNU Lesser General Public License", "2").replace("2] of", "2 of]")),
    ("lgpl-2", _GNU.format("GNU Library General Public License", "2")),
    ("agpl-3", _GNU.format("GNU Affero General Public License", "3")),
    *[(f"gpl-{n}", f"licensed under the [GNU General Public License{v}{n}]") for n in (2, 3) for v in (", version ", " v")],
    ("mpl-2", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    *[(label, f"This work is licensed under a Creative Commons [{name} {version}] License")
      for label, name in [("cc-by", "Attribution"), ("cc-by-sa", "Attribution-ShareAlike"), ("cc-by-nc", "Attribution-NonCommercial"),
                          ("cc-by-nd", "Attribution-NoDerivatives"), ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
                          ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives")]
      for version in ("4.0 International", "3.0 Unported")],
]

_WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, A-Z as a-z."""
    return _WORDS.findall((text or "").encode("utf-8", "surrogatepass").lower())


class TemplateAutomaton:
    """A generalised suffix automaton over the words of phrases and templates."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]):
        self.phrases = [(label, words_of(text)) for label, text in phrases.items()]
        self.labels = [label for label, _ in templates]
        self.sizes = [len(words_of(text)) for _, text in templates]
        self.deciding = [[b" %b " % b" ".join(words_of(part)) for part in re.findall(r"\[(.*?)\]", text, re.DOTALL)] for _, text in templates]
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        at: list[dict[int, int]] = [{}]  # per state, a place where its runs end in each template
        for number, words in enumerate([words_of(text) for _, text in templates] + [words for _, words in self.phrases]):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                at.extend({} for _ in range(len(self.next) - len(at)))
                if number < len(templates):
                    at[last].setdefault(number, place)
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True)
        for state in by_length:
            for number, place in at[state].items():
                at[self.link[state]].setdefault(number, place)
        self.places = at
        whole: dict[int, list[tuple[int, str]]] = {}
        for label, words in self.phrases:
            state = 0
            for word in words:
                state = self.next[state][word]
            whole.setdefault(state, []).append((len(words), label))
        # Phrases that end where a state's run ends: its own and those of its shorter suffixes.
        self.ending = [[] for _ in self.next]
        for state in reversed(by_length):
            self.ending[state] = whole.get(state, []) + self.ending[self.link[state]]

    def _state(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for exactly one word more than ``state``; cut out of a longer one if needed."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def scan(self, words: list[bytes], shortest: int) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, int]]]:
        """Phrases found (first word, words, label) and the longest runs (end, words, state).

        A run counts if it can't be made longer to the right and has ``shortest`` words.
        """
        found, runs, state, length = [], [], 0, 0
        moves, known = self.next, self.next[0]
        for i, word in enumerate(words):
            if word not in known:  # in no template at all
                if length >= shortest:
                    runs.append((i, length, state))
                state = length = 0
                continue
            if word not in moves[state]:
                if length >= shortest:
                    runs.append((i, length, state))
                while word not in moves[state]:
                    state = self.link[state]
                length = self.length[state]
            state, length = moves[state][word], length + 1
            for size, label in self.ending[state]:
                if size <= length:
                    found.append((i - size + 1, size, label))
        if length >= shortest:
            runs.append((len(words), length, state))
        return found, runs

    def chains(self, runs: list[tuple[int, int, int]], gap: int) -> list[tuple[int, int, int, float]]:
        """Spans (template, first word, words, coverage) of runs that follow each other in a template."""
        open_: dict[int, list[int]] = {}
        spans = []

        def close(number: int) -> None:
            first, end, _, covered = open_.pop(number)
            spans.append((number, first, end - first, min(1.0, covered / self.sizes[number])))

        for end, length, state in runs:
            for number, place in self.places[state].items():
                first = end - length
                if number in open_ and (first > open_[number][1] + gap or place <= open_[number][2]):
                    close(number)
                if number not in open_:
                    open_[number] = [first, end, place, length]
                else:
                    chain = open_[number]
                    chain[3] += length - max(0, chain[1] - first)
                    chain[1], chain[2] = end, place
        for number in list(open_):
            close(number)
        return spans

    def quotes(self, words: list[bytes], runs: list[tuple[int, int, int]], gap: int, coverage: float) -> list[tuple[str, int, int, float]]:
        """Spans (label, first word, words, coverage) that hold enough of a template and all its deciding words.

        Where spans overlap, that of the best covered template stays, and the longest of equals.
        """
        best: list[tuple[int, int, int, float]] = []
        for span in sorted(self.chains(runs, gap), key=lambda s: (-s[3], -s[2], s[1], s[0])):
            number, first, n, share = span
            if share < coverage:
                break
            inside = b" %b " % b" ".join(words[first:first + n])
            if all(part in inside for part in self.deciding[number]) and all(first >= at + m or at >= first + n for _, at, m, _ in best):
                best.append(span)
        return [(self.labels[number], *place) for number, *place in sorted(best, key=lambda s: s[1])]


def scan_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES, shortest: int = 4, gap: int = 12, coverage: float = 0.6) -> DataFrame:
    """Add what licences each text names or quotes.

    New columns: ``n_words``; ``phrases``, a list of ``label, first_word`` for every place where a
    phrase's words stand in a row; ``spans``, a list of ``label, first_word, words, coverage`` for
    chained runs of ``shortest`` or more words, at most ``gap`` words apart, that cover at least
    ``coverage`` of a template and all its words in brackets; of overlapping ones the best. Null, empty and wordless texts get 0 and empty lists. Columns of
    these names are replaced, all others pass through.
    """
    built: list[TemplateAutomaton] = []

    def work(column: pa.Array) -> list[pa.Array]:
        if not built:
            built.append(TemplateAutomaton(phrases, templates))
        counts, named, quoted = [], [], []
        for text in column.to_pylist():
            words = words_of(text)
            found, runs = built[0].scan(words, shortest)
            counts.append(len(words))
            named.append([{"label": label, "first_word": first} for first, _, label in found])
            quoted.append([{"label": label, "first_word": first, "words": n, "coverage": share}
                           for label, first, n, share in built[0].quotes(words, runs, gap, coverage)])
        place = [("label", pa.string()), ("first_word", pa.int64())]
        return [pa.array(counts, pa.int64()), pa.array(named, pa.list_(pa.struct(place))),
                pa.array(quoted, pa.list_(pa.struct([*place, ("words", pa.int64()), ("coverage", pa.float64())])))]

    return add_columns(docs, text, work, "n_words long, phrases array<struct<label: string, first_word: bigint>>, "
                       "spans array<struct<label: string, first_word: bigint, words: bigint, coverage: double>>")
