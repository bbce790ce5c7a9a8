"""Byte-pair encoding and decoding with a public vocabulary, many words at a time.

The symbols of all new words of a batch lie in one flat array. In each round the ranks of all
neighbouring pairs are found by binary search over the sorted pair keys, and every word merges its
lowest-ranked pair wherever it stands. Rounds end when no word has a pair left to merge. Pieces of text
met before are looked up, and the token ids of whole texts are gathered from those of their pieces.

A long word also merges every pair that ranks lowest within the length of the longest token around
it. Nothing further away can reach that pair before its turn, since the parts of a token are always
merged before the token itself. So the number of rounds doesn't grow with the length of a word.
"""

from __future__ import annotations

import json
import os
import unicodedata
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .flat import add_columns, list_array

_NONE = np.iinfo(np.int64).max
_SPACES = regex.compile(r"\s+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from
    256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class _Numbers(dict):
    """Numbers its keys from 0 on, in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def lowest_near(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of the values at most ``reach`` places away from each, itself included.

    Every such window covers the end of one block and the start of the next, whose running minima
    are known.
    """
    width = 2 * reach + 1
    blocks = np.full((len(values) // width + 2) * width, _NONE)
    blocks[reach:reach + len(values)] = values
    blocks = blocks.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:len(values)], onward[width - 1:width - 1 + len(values)])


class Vocabulary:
    """Merges, tokens and splitting rules read from the JSON text of a ``tokenizers`` BPE file.

    Supported are byte-level vocabularies with an end-of-word suffix whose texts are normalised by
    NFC and lower case and split by one pattern. Anything else is refused.
    """

    def __init__(self, text: str, cached_words: int = 200_000):
        file = json.loads(text)
        model, suffix = file["model"], file["model"]["end_of_word_suffix"]
        steps = [step["type"] for step in file["normalizer"]["normalizers"]]
        split, level = file["pre_tokenizer"]["pretokenizers"]
        if not suffix or steps != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed" or not split["invert"] \
                or level["type"] != "ByteLevel" or level["add_prefix_space"] or level["use_regex"] or file["decoder"]:
            raise ValueError("this kind of vocabulary is not supported")
        ids = model["vocab"]
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}
        names = {i: token for token, i in [*ids.items(), *self.special.items()]}
        self.tokens = [names.get(i, "") for i in range(max(names) + 1)]
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.last = np.array([ids[c + suffix] for c in letters], np.int64)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.made = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.reach = max(len(token.removesuffix(suffix)) for token in ids)
        self.cached_words = cached_words
        self._forget()

    def _forget(self) -> None:
        self.seen = _Numbers()
        self.lengths = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def _ranks(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The ranks of the pairs that begin ``at`` these places; no pair spans two words."""
        after = np.minimum(at + 1, len(symbol) - 1)
        pair = symbol[at] << 32 | symbol[after]
        found = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where((self.keys[found] == pair) & (word[at] == word[after]) & (after > at), self.order[found], _NONE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` end to end, and how many each has. Words are not empty."""
        sizes = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        symbol, word = self.inner[data], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        symbol[ends] = self.last[data[ends]]
        rank = self._ranks(symbol, word, np.arange(len(symbol)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            left = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), left)
            over = lowest == _NONE
            if over.any():
                done.append((word[over], symbol[over]))
            if left.max() > 2 * self.reach:
                lowest = np.maximum(lowest, lowest_near(rank, self.reach))
            place = np.flatnonzero((rank <= lowest) & (rank < _NONE))
            # In a run such as "aaa" the pairs overlap: take every other one from the left. A run
            # whose left end has to wait waits as a whole.
            fresh = np.concatenate([[True], np.diff(place) != 1])[:len(place)]
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(place)), 0))
            waits = (place > 0) & (rank[place - 1] == rank[place])
            place = place[((np.arange(len(place)) - run) % 2 == 0) & ~waits[run]]
            symbol[place] = self.made[rank[place]]
            keep = ~over
            keep[place + 1] = False
            changed = np.cumsum(keep)[place] - 1
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            rank[changed] = self._ranks(symbol, word, changed)
        if not done:
            return np.zeros(0, np.int32), sizes
        word, symbol = (np.concatenate(parts) for parts in zip(*done))
        return symbol[np.argsort(word, kind="stable")].astype(np.int32), np.bincount(word, minlength=len(words))

    def split(self, text: str) -> list[str]:
        """The text cut at white space, which no word spans, with special tokens on their own."""
        parts = self.specials.split(text) if self.specials and "<" in text else [text]
        pieces: list[str] = []
        for i, part in enumerate(parts):
            if i % 2:
                pieces.append(part)
                continue
            if not part.isascii():  # each letter is lowered on its own: no special form for a final sigma
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            # str.split() also cuts at four control characters that are not white space.
            odd = any(c in part for c in "\x1c\x1d\x1e\x1f")
            pieces += _SPACES.split(part.lower()) if odd else part.lower().split()
        return pieces

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and how many each text has."""
        if len(self.seen) > self.cached_words:
            self._forget()
        known, found = len(self.seen), []
        for text in texts:
            pieces = self.split(text)
            found.append(np.fromiter(map(self.seen.__getitem__, pieces), np.int64, len(pieces)))
        new = list(islice(self.seen, known, None))
        if new:
            flat, lengths = self._encode_pieces(new)
            self.flat, self.lengths = np.concatenate([self.flat, flat]), np.concatenate([self.lengths, lengths])
        index = np.concatenate([np.zeros(0, np.int64), *found])
        starts, lengths = np.cumsum(self.lengths) - self.lengths, self.lengths[index]
        ends = np.cumsum(lengths)
        ids = self.flat[np.repeat(starts[index] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[np.cumsum([0, *map(len, found)])]
        return ids, np.diff(cuts)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [[] if piece in self.special else self.words.findall(piece) for piece in pieces]
        ids, lengths = self.merge([word.encode("utf-8", "surrogatepass") for found in words for word in found])
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, words)])]
        special = [i for i, piece in enumerate(pieces) if piece in self.special]
        ids = np.insert(ids, ends[special], [self.special[pieces[i]] for i in special]).astype(np.int32)
        lengths = np.diff(ends)
        lengths[special] = 1
        return ids, lengths

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts joined by one space; numbers outside the vocabulary are left out."""
        tokens, size = self.tokens, len(self.tokens)
        return " ".join([tokens[i] for i in ids.tolist() if 0 <= i < size])


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class _Shared:
    """A vocabulary sent to executors once as text and built once per task, so its caches end there."""

    def __init__(self, df: DataFrame, vocabulary: str):
        self.sent = df.sparkSession.sparkContext.broadcast(vocabulary)
        self.built: Vocabulary | None = None

    def get(self) -> Vocabulary:
        if self.built is None:
            self.built = Vocabulary(self.sent.value)
        return self.built


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", drop_text: bool = False) -> DataFrame:
    """Add the column ``ids``: the token ids of every whole text, as an array of ints.

    ``vocabulary`` is the text that ``read_vocabulary`` returns. Null, empty and blank texts get an
    empty array. Special tokens are recognised where a text spells them out, and none are added.
    All other columns and rows pass through; one named ``ids`` is replaced.
    """
    shared = _Shared(docs, vocabulary)

    def work(column: pa.Array) -> list[pa.Array]:
        return [list_array(*shared.get().encode([text or "" for text in column.to_pylist()]))]

    return add_columns(docs, text, work, f"`{ids}` array<int>", drop=(text,) if drop_text else (), limit=1_500_000)


def decode(tokens: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: the texts of all tokens in ``ids``, joined by one space.

    Word ends stay marked as in the vocabulary. Null and empty arrays give an empty text, null
    ids and unknown ones nothing. A column named ``text`` is replaced.
    """
    shared = _Shared(tokens, vocabulary)

    def work(column: pa.Array) -> list[pa.Array]:
        lists = column.fill_null([]) if column.null_count else column
        flat = lists.values.fill_null(-1).to_numpy(zero_copy_only=False)
        ends = lists.offsets.to_numpy()
        return [pa.array([shared.get().decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())]

    return add_columns(tokens, ids, work, f"`{text}` string", limit=1_000_000)
