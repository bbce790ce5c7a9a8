"""Grouping of spelling variants: words one edit away from a much more frequent word.

Two words are near if one inserted, deleted or replaced code point turns one into the other. Their
common prefix and common suffix then reach the longer length minus one. That is tested densely: a
tile of words is a padded matrix of code points, and two tiles are compared as a whole, column by
column.

Only tiles that can hold near words meet. One edit leaves the first or the second half of the
shorter word untouched, so words are dealt out by each half. Halves that very many words share make
several tiles, and every two of them are compared, so no task holds more than two tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .stored import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
TILE = 1024
TILE_LETTERS = 1_000_000


def count_words(docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, n``: runs of Latin letters with A-Z taken as a-z, and how often they occur in all texts.

    Words of fewer than ``shortest`` code points or ``least`` occurrences are left out. Null and
    empty texts have none.
    """
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(0))).alias("run"))
    word = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (found.where(F.char_length("run") >= shortest).groupBy(word.alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= least))


def code_points(words: pa.Array, width: int, right: bool) -> np.ndarray:
    """A row of code points per word, padded to ``width``; with ``right``, words end in the last column."""
    texts = words.to_pylist()
    padded = "".join(t.rjust(width, "\0") if right else t.ljust(width, "\0") for t in texts)
    return np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(len(texts), width)


def common_prefixes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The length of the common prefix of every row of ``a`` with every row of ``b``."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros((len(a), len(b)), np.int32)
    for column in range(a.shape[1]):
        same &= a[:, column, None] == b[None, :, column]
        if not same.any():
            break
        length += same
    return length


def near_in_tiles(a: pa.Array, b: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the near words of two tiles, and the length of each pair's common prefix."""
    sizes = [np.array([len(t) for t in tile.to_pylist()], np.int32) for tile in (a, b)]
    width = int(max(sizes[0].max(), sizes[1].max()))
    prefix = common_prefixes(code_points(a, width, False), code_points(b, width, False))
    suffix = common_prefixes(code_points(a, width, True)[:, ::-1], code_points(b, width, True)[:, ::-1])
    longer = np.maximum(sizes[0][:, None], sizes[1][None, :])
    # Padding matches padding, so a prefix or suffix of equal words reaches the whole width.
    near = (prefix + suffix >= longer - 1) & (prefix < longer) & (np.abs(sizes[0][:, None] - sizes[1][None, :]) <= 1)
    i, j = np.nonzero(near)
    return i, j, prefix[i, j]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every near pair of the distinct words in ``words`` (``word, n``), both ways round."""
    ship_package(words.sparkSession)
    length = F.char_length("word")
    # A pair's shorter length is that of either word, or one less for the longer one.
    halves = F.explode(F.array(*[F.struct((length - less).alias("length"), F.lit(end).alias("end")) for less in (0, 1) for end in (False, True)]))
    half = F.floor(F.col("h.length") / 2).cast("int")
    part = F.when(F.col("h.end"), F.substr("word", length - (F.col("h.length") - half) + 1)).otherwise(F.substr("word", F.lit(1), half))
    keyed = words.select("word", "n", halves.alias("h")).select("word", "n", "h.length", "h.end", F.xxhash64(part).alias("half"))
    key = ["length", "end", "half"]
    room = F.greatest(F.lit(2), F.least(F.lit(TILE), F.expr(f"{TILE_LETTERS} div greatest(1, length)")))
    sizes = (keyed.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1")
             .withColumn("tiles", F.ceil(F.col("size") / room).cast("int")))
    dealt = keyed.join(sizes, key).withColumn("tile", F.pmod(F.xxhash64("word", F.lit(1)), F.col("tiles")).cast("int"))
    # A tile meets itself and every other tile of its half once.
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    pairs = (dealt.withColumn("other", other).groupBy(*key, F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))
             .agg(F.collect_list(F.struct("word", "n", "tile")).alias("rows")).where("size(rows) > 1"))

    def compare(batches):
        for batch in batches:
            lists, ends, a = batch.column("rows"), batch.column("end").to_pylist(), batch.column("a").to_pylist()
            b, lengths = batch.column("b").to_pylist(), batch.column("length").to_pylist()
            for row in range(batch.num_rows):
                members = lists[row].values
                word, n, tile = members.field("word"), members.field("n"), members.field("tile").to_numpy()
                one, two = np.flatnonzero(tile == a[row]), np.flatnonzero(tile == b[row])
                if not len(one) or not len(two):
                    continue
                i, j, prefix = near_in_tiles(word.take(pa.array(one)), word.take(pa.array(two)))
                i, j = one[i], two[j]
                size = np.array([len(t) for t in word.to_pylist()])
                # Each pair counts once: under its shorter length, by the first half if that is common.
                kept = (np.minimum(size[i], size[j]) == lengths[row]) & ((prefix < lengths[row] // 2) == ends[row])
                i, j = i[kept], j[kept]
                if a[row] != b[row]:
                    i, j = np.concatenate([i, j]), np.concatenate([j, i])
                yield pa.RecordBatch.from_arrays([word.take(pa.array(i)), word.take(pa.array(j)), n.take(pa.array(j))], names=["word", "near", "near_n"])

    return pairs.mapInArrow(compare, "word string, near string, near_n long")


def variant_groups(words: DataFrame, factor: int = 2) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    ``words`` holds distinct words and their numbers of occurrences ``n``. A word's ``form`` is its
    near word of largest ``n`` (ties: the first in code-point order) if that is at least ``factor`` (over 1) times its own,
    else null. ``root`` is where following the forms ends, the word itself if it has none. An empty
    table gives an empty result.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left").withColumn("form_n", -F.col("best.minus_n"))
    rises = F.col("form_n") >= factor * F.col("n")
    forms = stored(known.select("word", F.when(rises, F.col("best.form")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(rises, F.col("form_n")).alias("form_n")), "forms")
    # Every step at least doubles the distance looked ahead. Forms rise in n, so paths end.
    steps = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "steps")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "steps")
        steps = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    return (forms.join(steps, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
