"""Log probability of whole texts under a byte model trained on the corpus, and under word counts.

The byte model predicts by partial matching. It knows every byte run of up to six bytes seen in
training; each byte is predicted from the longest known context. A context that hasn't seen the
byte escapes to the next shorter one, which leaves out the bytes that the longer one knew. The
chance of an escape is that of meeting as many new bytes as the context has distinct followers.

What a byte costs depends only on the run that ends with it. So each distinct run is priced once,
in a task that holds all runs with the same three bytes before the last. The prices of frequent
runs go to all tasks; the others meet the texts in a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .flat import add_columns, flat_bytes, list_array, runs, word_hashes
from .stored import stored


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, each with a zero byte at its end, and where each ends."""
    data, offsets = flat_bytes(column)
    low = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    out = np.zeros(len(data) + len(offsets) - 1, np.uint8)
    out[np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))] = low
    return out, offsets[1:] + np.arange(1, len(offsets))


def _grams(data: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
    """Every byte with up to ``order`` bytes before it as one number, the length on top.

    One zero stands before each text, as the end of another text would.
    """
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    place = np.arange(len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data))))
    gram = data | np.minimum(place + 2, order + 1) << 8 * (order + 1)
    for back in range(1, order + 1):
        gram[back:] |= np.where(place[back:] >= back, data[:-back].astype(np.int64) << 8 * back, 0)
    return gram


def _levels(grams: np.ndarray, counts: np.ndarray, order: int, first: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted runs of ``first + 1`` to ``order + 1`` bytes and their counts, from those of ``_grams``."""
    levels = []
    for k in range(first, order + 1):
        long_enough = grams >> 8 * (order + 1) > k
        runs_, of = np.unique(grams[long_enough] & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
        levels.append((runs_, np.bincount(of, counts[long_enough], len(runs_))))
    return levels


class ByteModel:
    """The byte runs as one table per length, and the costs of hits and escapes."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels[k]``: the sorted runs of ``k + 1`` bytes as numbers, and their counts."""
        self.grams = [grams for grams, _ in levels]
        self.contexts, self.hit, self.open, self.after = [], [], [], []
        before = None
        for k, (grams, counts) in enumerate(levels):
            contexts, of = np.unique(grams >> 8, return_inverse=True)
            total, kinds = np.bincount(of, counts, len(contexts)), np.bincount(of, minlength=len(contexts))
            self.contexts.append(contexts)
            self.hit.append(np.log10(counts))
            self.open.append(self._costs(total, kinds))
            if k:  # what the shorter context has left once the followers of this one are out
                shorter = np.searchsorted(self.contexts[k - 1], contexts & ((1 << 8 * (k - 1)) - 1))
                known = np.searchsorted(self.grams[k - 1], grams & ((1 << 8 * k) - 1))
                out = np.bincount(of, levels[k - 1][1][known], len(contexts))
                self.after.append(self._costs(before[0][shorter] - out, before[1][shorter] - kinds))
            before = total, kinds
        self.unknown = -np.log10(max(1, 256 - len(self.grams[0])))

    @staticmethod
    def _costs(total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Per context: the log of what hits are divided by, the log chance of an escape, and 1."""
        whole = total + kinds
        escape = np.where(kinds > 0, np.log10(np.maximum(kinds, 1) / np.maximum(whole, 1)), 0)
        return np.append(np.stack([np.log10(np.maximum(whole, 1)), escape, np.ones(len(total))], 1), [[0, 0, 0]], 0)

    @staticmethod
    def _find(table: np.ndarray, asked: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Places in the sorted ``table``; its length for what it lacks or isn't ``there``."""
        at = np.searchsorted(table, asked)
        there = there & (at < len(table))
        there[there] = table[at[there]] == asked[there]
        return np.where(there, at, len(table))

    def price(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each run (as ``_grams`` makes them) after the others."""
        order = len(self.grams) - 1
        size = grams >> 8 * (order + 1)
        logs = np.zeros(len(grams))
        left = np.arange(len(grams))
        escaped = np.zeros(len(grams), bool)
        longer = np.zeros(len(grams), np.int64)
        for k in range(order, -1, -1):
            run = grams[left] & ((1 << 8 * (k + 1)) - 1)
            inside = size[left] > k
            context, at = self._find(self.contexts[k], run >> 8, inside), self._find(self.grams[k], run, inside)
            costs = self.open[k][context]
            if escaped.any():
                costs[escaped] = self.after[k][longer[escaped]]
            found = at < len(self.grams[k])
            logs[left[found]] += self.hit[k][at[found]] - costs[found, 0]
            logs[left[~found]] += costs[~found, 1]
            escaped = (escaped | (self.open[k][context][:, 2] > 0))[~found]
            left, longer = left[~found], context[~found]
        logs[left] += self.unknown
        return logs

    def score(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log10 probability of each text with its end."""
        first = np.concatenate([[0], ends[:-1]])[:len(ends)].astype(np.int64)
        return np.add.reduceat(self.price(_grams(data, ends, len(self.grams) - 1)), first) if len(first) else np.zeros(0)


class PriceTable:
    """Prices of runs in an open hash table, for quick lookups of many runs at once."""

    def __init__(self, grams: np.ndarray, prices: np.ndarray):
        self.bits = max(4, len(grams).bit_length() + 1)
        self.keys, self.prices = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits)
        slot = self._slots(grams)
        while len(grams):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = grams[free]
            placed = self.keys[slot] == grams
            self.prices[slot[placed]] = prices[placed]
            grams, prices, slot = grams[~placed], prices[~placed], (slot[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The price of each run, 0 for runs that the table lacks, and the places of those."""
        slot = self._slots(grams)
        key = self.keys[slot]
        out = np.where(key == grams, self.prices[slot], 0)
        left, missing = np.flatnonzero(key != grams), []
        slot = slot[left]
        while len(left):
            empty = self.keys[slot] < 0
            missing.append(left[empty])
            left, slot = left[~empty], (slot[~empty] + 1) & (len(self.keys) - 1)
            hit = self.keys[slot] == grams[left]
            out[left[hit]] = self.prices[slot[hit]]
            left, slot = left[~hit], slot[~hit]
        return out, np.sort(np.concatenate(missing)) if missing else left


def count_bytes(docs: DataFrame, text: str = "text", order: int = 5) -> DataFrame:
    """``gram, n``: how often each byte stands in the corpus after the ``order`` bytes before it."""
    def count(batches):
        for batch in batches:
            for start, stop in runs(batch.column(0)):
                grams, n = np.unique(_grams(*_bytes(batch.column(0).slice(start, stop - start)), order), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n.astype(np.int64))], names=["gram", "n"])

    ship_package(docs.sparkSession)
    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "gram long, n long")
    return stored(counted.groupBy("gram").agg(F.sum("n").alias("n")), "byte-runs")


def _collected(table: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in table.toArrow().columns]


def learn_bytes(docs: DataFrame, text: str = "text", order: int = 5) -> list[tuple[np.ndarray, np.ndarray]]:
    """All runs of up to ``order + 1`` bytes of a small corpus, as ``ByteModel`` takes them."""
    return _levels(*_collected(count_bytes(docs, text, order)), order)


def short_runs(counted: DataFrame, order: int = 5) -> list[tuple[np.ndarray, np.ndarray]]:
    """All runs of up to three bytes, of which any corpus has a bounded number, as levels."""
    size = F.least(F.shiftright("gram", 8 * (order + 1)), F.lit(3))
    short = counted.groupBy(F.shiftleft(size, 24).bitwiseOR(F.col("gram").bitwiseAND(0xFFFFFF)).alias("gram")).agg(F.sum("n").alias("n"))
    return _levels(*_collected(short), 2)


def price_runs(asked: DataFrame, counted: DataFrame, short: Broadcast, order: int = 5) -> DataFrame:
    """``gram, price`` for each row of ``asked`` (``gram``), under the model of all of ``counted``.

    Longer contexts that end with the same three bytes, and all that follows them, meet in one task.
    """
    def price(batches):
        parts = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
        if not parts:
            return
        grams, n = (np.concatenate(column) for column in zip(*parts))
        wanted = grams[n == 0]
        if len(wanted):
            model = ByteModel(short.value + _levels(grams[n > 0], n[n > 0], order, 3))
            yield pa.RecordBatch.from_arrays([pa.array(wanted), pa.array(model.price(wanted))], names=["gram", "price"])

    both = counted.select("gram", "n").union(asked.select("gram", F.lit(0).cast("long")))
    return both.repartition(F.shiftright("gram", 8).bitwiseAND(0xFFFFFF)).mapInArrow(price, "gram long, price double")


def frequent_runs(counted: DataFrame, most: int) -> DataFrame:
    """The most frequent runs of ``counted``: at most ``most``, cut where counts differ by a twelfth or so."""
    step = F.floor(8 * F.log2("n"))
    least, held = 0, 0
    for row in sorted(counted.groupBy(step.alias("step")).agg(F.count("*").alias("runs")).collect(), reverse=True):
        held += row["runs"]
        if held > most:
            least = row["step"] + 1
            break
    return counted.where(step >= least)


def _hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, counts = word_hashes(*flat_bytes(column))
    return words.view(np.int64), counts


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: how often each word (as a 64-bit hash) stands in the corpus."""
    def count(batches):
        for batch in batches:
            for start, stop in runs(batch.column(0)):
                words, n = np.unique(_hashed_words(batch.column(0).slice(start, stop - start))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n.astype(np.int64))], names=["word", "n"])

    ship_package(docs.sparkSession)
    return docs.select(F.col(text).cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, id: str = "doc_id", text: str = "text", common: int = 50_000,
                common_runs: int = 1_000_000) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    ``score`` is the byte model's log10 probability of the text (A-Z as a-z) with its end. Tokens
    are the words between white space and one end per text; ``base_score`` adds up
    ``log10((c + 0.1) / (N + 0.1 (V + 1)))`` over them, with a token's count ``c`` in ``training``,
    ``N`` tokens there and ``V`` distinct ones. Null and empty texts are just an end. Without
    training texts nothing is known and all bytes are equally likely. Repeated rows and ids are
    scored one by one. Other columns are ignored.

    Words with at least one part in ``common`` of all tokens, at most ``common`` words, go to all
    tasks. The rest meet their counts in a join, where no word can be frequent. In the same way
    the prices of the ``common_runs`` most frequent byte runs go to all tasks, and texts meet those
    of all others in a join. The split decides where a price is looked up, never what it is.
    """
    ends = training.count()
    counts = stored(count_words(training, text), "words")
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = words + ends, distinct + (ends > 0)
    frequent = counts.where(F.col("n") >= max(total, 1) / common).toPandas().sort_values("word")
    floor = total + 0.1 * (distinct + 1)
    context = docs.sparkSession.sparkContext
    counted = count_bytes(training, text)
    short = context.broadcast(short_runs(counted))
    sent = context.broadcast(
        (_collected(price_runs(frequent_runs(counted, common_runs), counted, short)), frequent["word"].to_numpy(np.int64), np.log10((frequent["n"].to_numpy(np.float64) + 0.1) / floor)))
    end_cost = float(np.log10((ends + 0.1) / floor))

    built: list[PriceTable] = []

    def work(column: pa.Array) -> list[pa.Array]:
        priced, head, cost = sent.value
        if not built:
            built.append(PriceTable(*priced))
        found, n = _hashed_words(column)
        row = np.repeat(np.arange(len(n)), n)
        at = np.minimum(np.searchsorted(head, found), max(len(head) - 1, 0))
        known = head[at] == found if len(head) else np.zeros(len(found), bool)
        base = np.bincount(row[known], cost[at[known]], len(n)) if len(head) else np.zeros(len(n))
        data, ends = _bytes(column)
        grams = _grams(data, ends, 5)
        prices, missing = built[0].find(grams)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        per_row = np.bincount(np.searchsorted(ends, missing, "right"), minlength=len(n))
        return [pa.array(n + 1), pa.array(np.bincount(row[known], minlength=len(n)) + (ends > 0)), pa.array(base + end_cost),
                pa.array(np.add.reduceat(prices, starts)), list_array(found[~known], np.bincount(row[~known], minlength=len(n))),
                list_array(grams[missing], per_row)]

    made = "n_tokens long, head_known long, head_score double, head_runs double, rare array<bigint>, rare_runs array<bigint>"
    scored = stored(add_columns(docs.select(F.col(id).alias("doc_id"), F.col(text).cast("string").alias("__text")), "__text", work, made, drop=("__text",))
                    .withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / floor)).alias("rare_score")))
    met = scored.select("row", F.explode("rare_runs").alias("gram"))
    prices = stored(price_runs(met.select("gram").distinct(), counted, short), "prices")
    runs_left = met.join(prices, "gram").groupBy("row").agg(F.sum("price").alias("runs_score"))
    return scored.join(rare, "row", "left").join(runs_left, "row", "left").select(
        "doc_id", "n_tokens", (F.col("head_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("head_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("head_runs") + F.coalesce("runs_score", F.lit(0.0))).alias("score"))
