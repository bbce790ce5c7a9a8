"""Toxicity of whole texts: boosted trees over a few dense features, then isotonic calibration.

The features are rates of insulting words (a short given list, and word stems that the labelled
texts show to be toxic), how often one stands near a second-person word, capitals, punctuation, and words
disguised with digits or symbols.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .flat import add_columns
from .stored import stored

#: Common English insults.
INSULTS = ["clown", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic",
           "scum", "stupid", "trash", "ugly", "worthless"]
#: Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "tu", "toi", "vous", "votre", "du", "dich", "dein", "ihr",
                 "usted", "ustedes", "tus"]
#: Characters that stand in for letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

#: Lengths of the word beginnings that are learned from labels.
STEM_LETTERS = (4, 5, 6, 7, 8)

_WORD = re.compile(r"\w+")
_DISGUISED = re.compile(r"(?=\w*[^\W\d_])\w*[0-9@$!*]+[^\W\d_][\w@$!*]*")
FEATURES = ["given", "given_count", "learned", "learned_sum", "learned_most", "disguised_insults", "near_you", "capitals", "punctuation",
            "exclamations", "disguised", "length"]


def text_features(text: str, given: frozenset[str], learned: dict[str, float], gate: frozenset[str],
                  you: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for one text; all 0 for an empty one.

    ``gate`` holds the first four letters of the stems in ``learned``.
    """
    if not text:
        return [0.0] * len(FEATURES)
    low = text.lower()
    words = _WORD.findall(low)
    hits = [] if given.isdisjoint(words) else [i for i, word in enumerate(words) if word in given]
    likely = [word for word in words if word[:4] in gate]
    more = [max(learned.get(word[:n], 0.0) for n in STEM_LETTERS) for word in likely]
    near = sum(not you.isdisjoint(words[max(0, i - 3):i + 4]) for i in hits)
    disguised = _DISGUISED.findall(low)
    hidden = sum(word.translate(DISGUISES).replace("*", "") in given for word in disguised)
    n, size = max(1, len(words)), len(text)
    letters = max(1, sum(map(len, words)))
    capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = sum(map(low.count, ".,;:!?*#$%&@"))
    return [100 * len(hits) / n, len(hits), 100 * sum(more) / n, sum(more), max(more, default=0.0), hidden, near, capitals / letters, marks / size,
            low.count("!") / size, len(disguised) / n, float(np.log1p(n))]


def toxic_stems(labelled: DataFrame) -> dict[str, float]:
    """Beginnings of words that mark toxic texts, from ``text`` and ``label`` (1: toxic), with weights.

    Stems of 4 to 8 letters also catch endings that no labelled text has. The weight is the log of
    how many times as frequent a stem is in toxic texts as in others, with its count in toxic texts
    lowered by two standard errors. All stems for which that is four times or more are taken, so a
    rare insult needs only a few texts (five, if no other text has it), whatever their share.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w{4,}"), F.lit(0))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(*[F.substring(w, 1, n) for n in STEM_LETTERS]))))
    sums = labelled.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = sums[0] or 0, sums[1] - (sums[0] or 0)
    counted = (labelled.select("label", F.explode(stems).alias("stem")).groupBy("stem")
               .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")))
    sure = F.col("bad") - 2 * F.sqrt("bad")
    weight = F.log(sure * (clean + 1) / ((F.col("good") + 0.5) * max(toxic, 1)))
    rows = counted.where(sure > 0).withColumn("weight", weight).where(F.col("weight") >= math.log(4)).select("stem", "weight").collect()
    return {row["stem"]: row["weight"] for row in rows}


def labelled_texts(docs: DataFrame, labels: DataFrame, id: str = "doc_id", most: int = 50_000) -> DataFrame:
    """``docs`` joined with about ``most`` of the rows in ``labels``, all if there are fewer.

    Labelled rows are picked by a hash of their id before any text is read. They are few enough to
    go to every task, so no text is moved that isn't picked.
    """
    labels = labels.where(F.col(id).isNotNull()).distinct()
    share = min(1.0, most / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64(id), F.lit(10**12)) < 10**12 * share)
    return docs.join(F.broadcast(picked), id)


def score_toxicity(docs: DataFrame, labelled: DataFrame, id: str = "doc_id", text: str = "text",
                   sample: int = 20_000, given: list[str] = INSULTS) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the probability (0 to 1) that its text is toxic.

    ``labelled`` has ``text`` and ``label`` (1: toxic, 0: not); copies of a text with one label
    count once. The words are learned from all of it, the trees and calibration from about
    ``sample`` of its texts, picked by a hash; a quarter of them is for calibration only. Null and
    empty texts are scored like others, with all features 0. Without labels of both kinds every
    text gets the share of toxic labels, or 0 if there are none. Null texts and labels teach
    nothing. Repeated rows are scored one by one.
    """
    texts = stored(labelled.where(F.col("text").isNotNull() & F.col("label").isNotNull())
                   .select("text", F.col("label").cast("int").alias("label")).distinct(), "labelled")
    learned = toxic_stems(texts)
    share = min(1.0, sample / max(1, texts.count()))
    picked = texts.withColumn("place", F.xxhash64("text")).where(F.pmod(F.shiftright("place", 2), F.lit(1_000_000)) < 1_000_000 * share)
    gate = frozenset(stem[:4] for stem in learned)
    known, you = frozenset(given), frozenset(SECOND_PERSON)

    def work(column: pa.Array) -> list[pa.Array]:
        return [pa.array([text_features(text or "", known, learned, gate, you) for text in column.to_pylist()], pa.list_(pa.float64()))]

    def featured(df: DataFrame) -> DataFrame:
        values = add_columns(df, "text", work, "values array<double>", drop=("text",))
        return values.withColumn("features", array_to_vector("values")).drop("values")

    rows = featured(docs.select(F.col(id).alias("doc_id"), F.col(text).cast("string").alias("text")))
    training = stored(featured(picked), "features")
    fit, check = training.where(F.pmod("place", F.lit(4)) > 0), training.where(F.pmod("place", F.lit(4)) == 0)
    if any(part.select("label").distinct().count() < 2 for part in (fit, check)):
        share = training.agg(F.avg("label")).first()[0] or 0.0
        return rows.select("doc_id", F.lit(float(share)).alias("score"))
    trees = GBTClassifier(labelCol="label", maxDepth=3, maxIter=20, stepSize=0.3, seed=1).fit(fit)

    def raw(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("raw", vector_to_array("probability")[1])

    curve = IsotonicRegression(labelCol="label", featuresCol="raw", predictionCol="even").fit(raw(check))
    # A little of the uncalibrated score keeps the order within the curve's flat steps.
    return curve.transform(raw(rows)).select("doc_id", (0.98 * F.col("even") + 0.02 * F.col("raw")).alias("score"))
