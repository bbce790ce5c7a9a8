"""Encoding, languages, likelihood, licences and toxicity on small texts with known answers."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pelican.llm import bpe, language, licenses, perplexity, toxicity


def test_tokens_equal_those_of_the_public_library(odd_docs, no_docs):
    from tokenizers import Tokenizer

    vocabulary = bpe.read_vocabulary()
    known = Tokenizer.from_str(vocabulary)
    odd = ["aaaa aaaaaaa", "ΑΣ Σ İ ẞ ﬁ ½", "<|endoftext|>Hi<|startoftext|>", "don't I'LL", "a\x1cb\x85c​d", "😀漢字é é", "b" * 3000]
    ids, counts = bpe.Vocabulary(vocabulary).encode(odd)
    assert ids.tolist() == [i for text in odd for i in known.encode(text, add_special_tokens=False).ids]
    rows = bpe.decode(bpe.encode(odd_docs.withColumn("ids", odd_docs.doc_id), vocabulary), vocabulary).collect()
    for row in rows:
        assert row.ids == known.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == known.decode(row.ids, skip_special_tokens=False)
        assert row.digest == "x"
    assert bpe.encode(no_docs, vocabulary).count() == 0


def test_long_words_get_the_tokens_of_the_public_library():
    """Made-up words of up to 200,000 letters: syllables, runs of one letter and repeated signs."""
    from tokenizers import Tokenizer

    vocabulary = bpe.read_vocabulary()
    known, draw = Tokenizer.from_str(vocabulary), np.random.default_rng(3)
    parts = ["th", "e", "ing", "s" * 9, "a" * 41, "hahaha", "lo", "😂" * 9, "é", "str"]
    words = ["".join(parts[i] for i in draw.integers(0, len(parts), n)) for n in [1, 9, 30, 31, 32, 33, 80, 700, 40_000]]
    words += ["ab" * 5000, "x" + "a" * 5000 + "b", "".join(map(chr, draw.integers(97, 123, 5000)))]
    ids, counts = bpe.Vocabulary(vocabulary).encode(words)
    found = np.split(ids, np.cumsum(counts)[:-1])
    for word, mine in zip(words, found, strict=True):
        assert mine.tolist() == known.encode(word, add_special_tokens=False).ids


def test_least_value_nearby():
    values = np.random.default_rng(5).integers(0, 50, 400)
    for n in (1, 2, 7, 400):
        for reach in (1, 3, 32):
            near = [values[max(0, i - reach):min(n, i + reach + 1)].min() for i in range(n)]
            assert bpe.lowest_near(values[:n], reach).tolist() == near


def test_mixed_text_gets_a_span_for_each_language(spark, odd_docs, no_docs):
    en, de = "the house and the garden with other things", "der Baum und die Straße nicht über einen"
    ru = "это очень хороший дом"
    docs = spark.createDataFrame([(1, en, "en"), (2, de, "de"), (3, ru, "ru"), (4, None, "en"), (5, en, None)], "id int, text string, lang string")
    model = language.learn_languages(docs)
    asked = spark.createDataFrame([(f"{en} {en} {de} {de}",), (ru,), ("1 2 3",), (None,)], "text string")
    mixed, russian, digits, null = language.label_languages(asked, model).collect()
    assert [(s.lang, s.words) for s in mixed.lang_spans] == [("en", 16), ("de", 16)]
    assert (russian.lang_pred, russian.score) == ("ru", 1.0)
    assert {digits.lang_pred, null.lang_pred} == {"und"} and digits.score == 0
    assert language.label_languages(odd_docs, model).count() == odd_docs.count()
    nothing = language.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language.label_languages(asked, nothing).collect()} == {"und"}


def test_best_path_is_the_best_of_all_paths():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(6, 3)).astype(np.float32)
    from itertools import product
    def worth(path):
        return sum(scores[i, p] for i, p in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
    assert tuple(language.best_path(scores, np.array([6]), 0.7)) == max(product(range(3), repeat=6), key=worth)


def test_base_scores_match_plain_counts(odd_docs):
    training = odd_docs.where("doc_id % 3 > 0")
    counts = Counter()
    for row in training.collect():
        counts.update([*(row.text or "").lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for row in perplexity.score_texts(odd_docs, training, common=20).collect():
        tokens = [*(texts[row.doc_id] or "").lower().split(), None]
        want = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens)
        assert row.base_score == pytest.approx(want) and row.train_tokens == total
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert row.score < 0


def test_byte_probabilities_add_up_to_one(spark):
    import pyarrow as pa
    docs = spark.createDataFrame([("abracadabra",), ("abc",), ("",), (None,)], "text string")
    model = perplexity.ByteModel(perplexity.learn_bytes(docs, order=3))
    # The chance of a text without its end is the sum over all next bytes.
    def chance(data: bytes) -> float:
        return 10 ** model.score(np.frombuffer(data, np.uint8), np.array([len(data)]))[0]
    assert sum(chance(bytes([b])) for b in range(256)) == pytest.approx(1)
    assert sum(chance(b"ab" + bytes([b])) for b in range(256)) == pytest.approx(chance(b"ab"))
    assert perplexity.learn_bytes(docs.limit(0))[0][0].size == 0
    assert model.score(*perplexity._bytes(pa.array(["abra"])))[0] > model.score(*perplexity._bytes(pa.array(["rbaa"])))[0]


def test_phrases_and_quotes_of_licences(spark, odd_docs):
    quote = " ".join(licenses.TEMPLATES[0][1].split()[:40])
    rows = [("Under the MIT-License! under the mit license",), (f"x {quote} y",), ("under the under the mit license cc by cc by nc",), (None,)]
    phrases, quoted, mixed, null = licenses.scan_licenses(spark.createDataFrame(rows, "text string")).collect()
    assert [(p.label, p.first_word) for p in phrases.phrases] == [("mit", 0), ("mit", 4)]
    assert [(s.label, s.first_word) for s in quoted.spans] == [("mit", 1)] and not quoted.phrases
    assert [(p.label, p.first_word) for p in mixed.phrases] == [("mit", 2), ("cc-by-nc", 8)]
    assert (null.n_words, null.phrases, null.spans) == (0, [], [])
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count()


def test_toxicity_separates_made_up_insults(spark, odd_docs, no_docs):
    # Half of the toxic texts hold a known insult, the other half a made-up one with varying endings.
    kinds = ["nice text{0} about river{0}", "you idiot, text{0}", "a text{0} about stones", "text{0} about grumblix{0}"]
    rows = [(kinds[i % 4].format(i), i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "text string, label int")
    asked = spark.createDataFrame([(1, "what a grumblixen"), (2, "a river"), (3, None)], "doc_id int, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, labelled).collect()}
    assert score[1] > 0.5 > score[2] and 0 <= score[3] <= 1
    assert {r.score for r in toxicity.score_toxicity(odd_docs, labelled.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(no_docs, labelled).count() == 0


@pytest.fixture()
def many_tasks(spark):
    """Small shuffles stay in several tasks, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rare_byte_runs_count_however_large_the_corpus_is(spark, odd_docs, many_tasks):
    # Made up: one name stands three times among many copies of another text.
    training = spark.createDataFrame([("the river and the stone " * 40,)] * 900 + [("zyqwov",)] * 3, "text string")
    asked = spark.createDataFrame([(1, "zyqwov"), (2, "zyvowq"), (3, None)], "doc_id int, text string")
    model = perplexity.ByteModel(perplexity.learn_bytes(training))
    for common in (5, 1_000_000):  # the result doesn't depend on where prices are looked up
        score = {r.doc_id: r.score for r in perplexity.score_texts(asked, training, common_runs=common).collect()}
        for row in asked.collect():
            assert score[row.doc_id] == pytest.approx(model.score(*perplexity._bytes(pa.array([row.text], pa.string())))[0])
        # Once the first letter is known, the others of the name are far likelier than not.
        assert score[1] > -9 and score[1] > score[2] + 6
    few, all_ = (perplexity.score_texts(odd_docs, odd_docs, common_runs=n) for n in (50, 1_000_000))
    assert sorted(r.score for r in few.collect()) == pytest.approx(sorted(r.score for r in all_.collect()))


def test_many_copies_and_rare_insults_among_labels(spark):
    # Made up: one harmless text fills the sample if copies count, and one insult is in 8 of 1,500 toxic texts.
    rows = [("you idiot, text{0}" if i % 2 else "text{0} about stones").format(i) for i in range(3000)]
    rows = [(text, i % 2) for i, text in enumerate(rows)] + [(f"text{i} about grumblix{i}", 1) for i in range(8)]
    copied = spark.range(2000).selectExpr("concat('copied ', id) AS text").orderBy(F.xxhash64("text")).first()["text"]
    labelled = spark.createDataFrame(rows + [(copied, 0)] * 3000, "text string, label int")
    assert "grumblix" in toxicity.toxic_stems(labelled.distinct())
    asked = spark.createDataFrame([(1, "you idiot"), (2, "a river")], "doc_id int, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, labelled, sample=1000).collect()}
    assert score[1] > 0.5 > score[2]


GNU_NOTICE = """/* This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public
 * License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version. */"""


@pytest.mark.parametrize("label, words", [("gpl-2", ("program", "", "2")), ("gpl-3", ("program", "", "3")), ("lgpl-2.1", ("library", "Lesser ", "2.1")),
                                          ("lgpl-2", ("library", "Library ", "2")), ("lgpl-2", ("library", "Lesser ", "2")),
                                          ("lgpl-3", ("library", "Lesser ", "3")), ("agpl-3", ("program", "Affero ", "3"))])
def test_notices_that_differ_in_a_word_get_their_own_label(label, words):
    automaton = licenses.TemplateAutomaton(licenses.PHRASES, licenses.TEMPLATES)
    text = licenses.words_of(GNU_NOTICE.format(*words))
    assert [span[0] for span in automaton.quotes(text, automaton.scan(text, 4)[1], 12, 0.6)] == [label]
