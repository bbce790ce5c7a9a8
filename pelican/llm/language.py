"""Language of every word of a text, and of the text as a whole.

Ranges of code points give each word's script, and the scripts seen in training narrow down its
candidate languages. A word's score for a language is the log probability of its three-letter
pieces. The best path through all words, with a penalty for each change of language, labels the
spans of mixed-language texts (Viterbi's algorithm, run over many texts side by side).
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .flat import add_columns, runs

#: First code points of the ranges that tell scripts apart; a range ends where the next begins.
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0700: "other", 0x0900: "devanagari", 0x0980: "bengali", 0x0A00: "indic", 0x0E00: "thai", 0x0E80: "other",
    0x10A0: "georgian", 0x1100: "hangul", 0x1200: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other",
    0x2C60: "latin", 0x2C80: "other", 0x3040: "kana", 0x3100: "han", 0xAC00: "hangul", 0xD7B0: "other",
    0xF900: "han", 0xFB00: "latin", 0xFB1D: "hebrew", 0xFB50: "arabic", 0xFE00: "other", 0xFF21: "latin",
    0xFF66: "kana", 0xFFA0: "hangul", 0xFFE0: "other", 0x20000: "han", 0x323B0: "other",
}
_NAMES = sorted(set(SCRIPTS.values()))
_SIZE = 1 << 16


@cache
def _letters() -> np.ndarray:
    """The lower-case form of every letter, and 0 for every other code point."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        letter = chr(code)
        if letter.isalpha():
            low = letter.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters: hashes of all their three-letter pieces, where each word starts among the
    pieces, the word's text, and its script."""
    texts = [text or "" for text in column.to_pylist()]
    codes = np.frombuffer("\n".join([*texts, "", ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    row_ends = np.cumsum([len(text) + 1 for text in texts])
    letters = _letters()[codes]
    # Pieces end at a letter or at the gap after a word, so short words have pieces of their own.
    after = np.flatnonzero((letters[1:] != 0) | (letters[:-1] != 0)) + 1
    if len(letters) and letters[0]:
        after = np.concatenate([[0], after])
    two = letters[np.maximum(after - 2, 0)] * (letters[np.maximum(after - 1, 0)] != 0)
    mix = (letters[after] * np.uint32(0x9E3779B1)) ^ (letters[np.maximum(after - 1, 0)] * np.uint32(0x85EBCA77)) ^ (two * np.uint32(0xC2B2AE3D))
    pieces = (mix ^ (mix >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    starts = np.flatnonzero((letters[after] != 0) & ((after == 0) | (letters[after - 1] == 0)))
    first = after[starts]
    ranges = np.searchsorted(np.array(list(SCRIPTS)), codes[first], "right") - 1
    script = np.array([_NAMES.index(name) for name in SCRIPTS.values()])[ranges]
    return pieces, starts, np.searchsorted(row_ends, first, "right"), script


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """Counts of hashed letter pieces and of scripts per language, from all rows with a language.

    The counts are summed by Spark; what returns is bounded by the languages and the 65,536 values
    of the hash. Rows whose language is null or whose text has no letter teach nothing.
    """
    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start, stop in runs(batch.column(1)):
                langs = batch.column(0).slice(start, stop - start).dictionary_encode()
                pieces, starts, row, script = _words(batch.column(1).slice(start, stop - start))
                of = langs.indices.to_numpy()[row].astype(np.int64) * 2 * _SIZE
                keys = [np.repeat(of, np.diff(np.append(starts, len(pieces)))) + pieces, of + _SIZE + script]
                table = sum(np.bincount(key, minlength=len(langs.dictionary) * 2 * _SIZE) for key in keys)
                for name, part in zip(langs.dictionary.to_pylist(), table.reshape(-1, 2 * _SIZE)):
                    sums[name] = sums.get(name, 0) + part
        for name, table in sums.items():
            piece = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(piece), pa.string()), pa.array(piece.astype(np.int32)),
                                              pa.array(table[piece].astype(np.int64))], names=["lang", "piece", "n"])

    ship_package(docs.sparkSession)
    known = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sums = (known.mapInArrow(count, "lang string, piece int, n long")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(sums["lang"].unique())
    table = np.zeros((len(names), 2 * _SIZE))
    table[np.searchsorted(names, sums["lang"]), sums["piece"]] = sums["n"]
    pieces, scripts = table[:, :_SIZE], table[:, _SIZE:_SIZE + len(_NAMES)]
    chance = np.log((pieces + 0.1) / (pieces.sum(1, keepdims=True) + 0.1 * _SIZE))
    # A language is a candidate in the scripts that hold at least one in a thousand of its words.
    return {"names": names, "chance": chance.T.astype(np.float32).copy(),
            "writes": scripts.T >= 0.001 * np.maximum(scripts.sum(1), 1), "words": scripts.sum(1)}


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word, for texts with ``counts`` words each, longest text first.

    ``scores`` has a row per word and a column per label; changing the label costs ``penalty``.
    """
    starts = np.cumsum(counts) - counts
    back = np.zeros(scores.shape, bool)  # whether it is better to have changed the label here
    best_before = np.zeros(len(scores), np.int16)
    longest = int(counts[0]) if len(counts) else 0
    open_at = np.searchsorted(-counts, -np.arange(longest), "left")  # texts that have a word at each step
    value = scores[starts[:open_at[0]]].copy() if longest else None
    last = np.zeros(len(counts), np.int64)
    for step in range(1, longest):
        n = open_at[step]
        if n < len(value):
            last[n:len(value)] = value[n:].argmax(1)
            value = value[:n]
        at = starts[:n] + step
        top = value.argmax(1)
        change = value[np.arange(n), top][:, None] - penalty
        changed = change > value
        back[at], best_before[at] = changed, top
        value = np.maximum(value, change) + scores[at]
    if longest:
        last[:len(value)] = value.argmax(1)
    label = np.zeros(len(scores), np.int64)
    now = last.copy()
    for step in range(longest - 1, -1, -1):
        n = open_at[step]
        at = starts[:n] + step
        label[at] = now[:n]
        now[:n] = np.where(back[at, now[:n]], best_before[at], now[:n])
    return label


def label_languages(docs: DataFrame, model: dict, text: str = "text", penalty: float = 12.0, spans: bool = True) -> DataFrame:
    """Add ``lang_pred``, ``score`` and, if asked for, ``lang_spans`` to every row.

    ``lang_pred`` is the language of most letters, ``score`` their share (0 to 1) of all letters,
    and ``lang_spans`` lists ``lang, first_word, words`` for runs of words in one language, where
    words are runs of letters. Null, empty and letterless texts get ``und``, 0 and no spans; so do
    all texts if the model knows no language. Ties go to the first language by name. Words in a
    script that no learned language uses fit all languages alike. Columns of these names are
    replaced, all others pass through.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def work(column: pa.Array) -> list[pa.Array]:
        known, names = sent.value, [*sent.value["names"], "und"]
        n_langs, rows = len(known["names"]), len(column)
        pieces, starts, row, script = _words(column)
        if not n_langs:
            pieces, starts, row, script = pieces[:0], starts[:0], row[:0], script[:0]
        counts = np.bincount(row, minlength=rows)
        sizes = np.diff(np.append(starts, len(pieces)))
        scores = np.zeros((len(starts), max(n_langs, 1)), np.float32)
        if len(starts):
            for lang in range(n_langs):
                scores[:, lang] = np.add.reduceat(known["chance"][:, lang][pieces], starts)
            fits = known["writes"][script]
            scores = np.where(fits | ~fits.any(1, keepdims=True), scores, scores.max(1, keepdims=True) - 50)
        order = np.argsort(-counts, kind="stable")
        begins = np.cumsum(counts) - counts
        shuffled = np.repeat(begins[order] - (np.cumsum(counts[order]) - counts[order]), counts[order]) + np.arange(len(row))
        label = np.zeros(len(row), np.int64)
        label[shuffled] = best_path(scores[shuffled], counts[order], penalty)
        share = np.bincount(row * max(n_langs, 1) + label, weights=sizes - 1, minlength=rows * max(n_langs, 1)).reshape(rows, -1)
        top, letters = share.argmax(1), share.sum(1)
        pred = np.where(letters > 0, top, n_langs)
        score = np.divide(share.max(1), letters, out=np.zeros(rows), where=letters > 0)
        out = [pa.array(names).take(pa.array(pred)), pa.array(score)]
        if spans:
            cut = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (label[1:] != label[:-1])])[:len(row)])
            offsets = np.searchsorted(row[cut], np.arange(rows + 1)).astype(np.int32)
            made = pa.StructArray.from_arrays([pa.array(names).take(pa.array(label[cut])), pa.array(cut - begins[row[cut]]),
                                               pa.array(np.diff(np.append(cut, len(row))))], ["lang", "first_word", "words"])
            out.append(pa.ListArray.from_arrays(pa.array(offsets), made))
        return out

    fields = "lang_pred string, score double" + ", lang_spans array<struct<lang: string, first_word: bigint, words: bigint>>" * spans
    return add_columns(docs, text, work, fields)


def remainder(id: Column | str, parts: int) -> Column:
    """A fixed split of rows into ``parts``: the CRC-32 of the id as text, modulo ``parts``."""
    return F.crc32((F.col(id) if isinstance(id, str) else id).cast("string").cast("binary")) % parts
