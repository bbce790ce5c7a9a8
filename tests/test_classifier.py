"""Classifier metrics and training against brute-force statements of the same definitions."""

from __future__ import annotations

import hashlib
import math
import os
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pelican.operators import classifier as C
from pelican.plans import classifier

from .conftest import data_dir

# Made-up scored rows: repeated scores, ties across classes, exact copies.
SCORED = [(0.9, 1), (0.9, 1), (0.8, 0), (0.8, 1), (0.7, 0), (0.6, 1), (0.6, 1), (0.5, 0),
          (0.4, 0), (0.4, 1), (0.3, 0), (0.3, 0), (0.2, 0), (0.2, 0), (0.1, 1), (0.05, 0)]


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in product(pos, neg))
    return won / (len(pos) * len(neg))


def brute_roc(rows):
    """The ROC points by their definition: cumulative counts per distinct score, collinear points dropped."""
    scores = sorted({s for s, _ in rows}, reverse=True)
    tp = [sum(1 for s, y in rows if s >= t and y == 1) for t in scores]
    fp = [sum(1 for s, y in rows if s >= t and y == 0) for t in scores]
    keep = [i for i in range(len(scores))
            if i in (0, len(scores) - 1) or not (tp[i + 1] - 2 * tp[i] + tp[i - 1] == 0
                                                  and fp[i + 1] - 2 * fp[i] + fp[i - 1] == 0)]
    P = sum(1 for _, y in rows if y == 1)
    N = len(rows) - P
    points = [(math.inf, 0, 0)] + [(scores[i], tp[i], fp[i]) for i in keep]
    return [(k + 1, t, fp_ / N if N else math.nan, tp_ / P if P else math.nan)
            for k, (t, tp_, fp_) in enumerate(points)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(SCORED, "probability double, label int").repartition(5)


def test_roc_auc_counts_ties_as_half(scored):
    assert C.roc_auc(scored).first().auc == pytest.approx(brute_auc(SCORED), abs=1e-12)


def test_roc_auc_null_for_one_class(spark):
    only = spark.createDataFrame([(0.3, 1), (0.4, 1)], "probability double, label int")
    assert C.roc_auc(only).first().auc is None


def test_roc_curve_matches_definition(scored):
    got = [tuple(r) for r in C.roc_curve(scored).orderBy("pos").collect()]
    want = brute_roc(SCORED)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[0] == b[0] and a[1] == b[1]
        assert a[2] == pytest.approx(b[2]) and a[3] == pytest.approx(b[3])


def test_classification_report_matches_counts(spark):
    rows = [(1, 1), (1, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 1)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    got = {r.row: r for r in C.classification_report(df).collect()}
    tp, fp, fn, tn = 3, 1, 1, 2
    p1, r1 = tp / (tp + fp), tp / (tp + fn)
    p0, r0 = tn / (tn + fn), tn / (tn + fp)
    assert got["1"].precision == pytest.approx(p1) and got["1"].recall == pytest.approx(r1)
    assert got["0"].f1 == pytest.approx(2 * p0 * r0 / (p0 + r0))
    assert got["accuracy"].f1 == pytest.approx(5 / 7) and got["accuracy"].support == 7
    assert got["weighted avg"].precision == pytest.approx((p0 * 3 + p1 * 4) / 7)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_binned_auc_close_to_exact_and_symmetric(spark, sample):
    folder = os.path.join(data_dir(), sample)
    preds = classifier.fixed_model_predictions(spark, folder)
    exact = C.roc_auc(preds).first().auc
    binned = C.roc_auc_binned(preds).first().auc
    swapped = C.roc_auc_binned(preds.withColumn("label", 1 - F.col("label"))).first().auc
    assert 0.0 <= binned <= 1.0
    assert abs(binned - exact) <= 0.005
    assert abs((1 - swapped) - exact) <= 0.005


def test_split_has_exact_size_and_ignores_partitioning(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    rows = classifier.complete_patients(spark, folder)
    a = {(r.row_id, r.split) for r in C.train_test_split(rows).collect()}
    b = {(r.row_id, r.split) for r in C.train_test_split(rows.repartition(13)).collect()}
    assert a == b
    n = rows.count()
    assert C.train_test_split(rows).where(F.col("split") == "test").count() == math.ceil(0.2 * n)


def newton_logistic(x, y, c=1.0, iters=50):
    """Minimize c * sum(log-loss) + |w|^2 / 2 with a free intercept, by Newton's method."""
    X = np.hstack([np.ones((x.shape[0], 1)), x])
    w = np.zeros(X.shape[1])
    reg = np.eye(X.shape[1])
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-X @ w))
        grad = c * X.T @ (p - y) + reg @ w
        hess = c * (X.T * (p * (1 - p))) @ X + reg
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_fit_matches_newton_solution(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    got = {r.term: r.coefficient for r in classifier.logistic_fit(spark, folder).collect()}
    split = classifier.split_patients(spark, folder)
    train = split.where(F.col("split") == "train")
    stats = C.stats_dict(C.scaler_fit(train))
    scaled = C.scale(train, stats, keep=(C.LABEL,)).toPandas()
    w = newton_logistic(scaled[list(C.FEATURES)].to_numpy(float), scaled[C.LABEL].to_numpy(float))
    assert got["intercept"] == pytest.approx(w[0], abs=1e-4)
    for f, v in zip(C.FEATURES, w[1:]):
        assert got[f] == pytest.approx(v, abs=1e-4)


def test_saved_model_scores_like_the_fitted_one(spark, tmp_path):
    folder = os.path.join(data_dir(), "sf0.01")
    reloaded = {r.row_id: r.probability for r in classifier.model_roundtrip(spark, folder, str(tmp_path)).collect()}
    split = classifier.split_patients(spark, folder)
    train = split.where(F.col("split") == "train")
    stats = C.stats_dict(C.scaler_fit(train))
    coefs = C.coefficients(C.logistic_fit(C.scale(train, stats, keep=(C.LABEL,))))
    direct = C.score(C.scale(split.where(F.col("split") == "test"), stats, keep=("row_id",)), coefs)
    want = {r.row_id: r.probability for r in direct.collect()}
    assert reloaded.keys() == want.keys()
    for k, v in want.items():
        assert reloaded[k] == pytest.approx(v, abs=1e-12)


def test_training_report_reaches_useful_accuracy(spark, tmp_path):
    folder = os.path.join(data_dir(), "sf0.01")
    report = {r.row: r for r in classifier.classifier_training_report(spark, folder, str(tmp_path)).collect()}
    assert report["accuracy"].f1 > 0.6
    assert 0.5 < report["auc"].f1 <= 1.0


def test_batch_scoring_matches_the_exact_minimizer(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    got = classifier.patient_batch_scoring(spark, folder).toPandas()
    complete = classifier.complete_patients(spark, folder)
    assert len(got) == complete.count()
    split = classifier.split_patients(spark, folder)
    train = split.where(F.col("split") == "train")
    stats = C.stats_dict(C.scaler_fit(train))
    scaled_train = C.scale(train, stats, keep=(C.LABEL,)).toPandas()
    w = newton_logistic(scaled_train[list(C.FEATURES)].to_numpy(float), scaled_train[C.LABEL].to_numpy(float))
    rows = complete.toPandas()
    x = np.column_stack([(rows[f].to_numpy(float) - stats[f][0]) / stats[f][1] for f in C.FEATURES])
    margin = w[0] + x @ w[1:]
    want = 1.0 / (1.0 + np.exp(-margin))
    by_id = dict(zip(rows["row_id"], want))
    margins = dict(zip(rows["row_id"], margin))
    for row_id, p, label in zip(got["row_id"], got["probability"], got["prediction"]):
        assert p == pytest.approx(by_id[row_id], abs=1e-5)
        if abs(margins[row_id]) > 1e-4:
            assert label == int(margins[row_id] > 0)


@pytest.mark.parametrize("accuracy", [10, 100_000])
def test_split_band_search_is_exact(spark, accuracy):
    from collections import Counter

    ids = [i for i in range(3000)] + [7] * 40 + [1234] * 25
    df = spark.createDataFrame([(i,) for i in ids], "row_id bigint").repartition(6)
    got = Counter((r.row_id, r.split) for r in C.train_test_split(df, accuracy=accuracy).collect())
    direct = Counter((r.row_id, r.split) for r in C.train_test_split(df).collect())
    assert got == direct
    order = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    k = math.ceil(0.2 * len(ids))
    want = Counter((i, "test" if pos < k else "train") for pos, i in enumerate(order))
    assert got == want


def test_penalty_search_matches_newton_solutions(spark, tmp_path):
    folder = os.path.join(data_dir(), "sf0.01")
    strengths = (0.01, 1.0, 100.0)
    got = {r.c: r for r in classifier.classifier_penalty_search(spark, folder, strengths, out_dir=str(tmp_path)).collect()}
    rows = classifier.split_patients(spark, folder).where(F.col("split") == "train").toPandas()
    digests = [hashlib.md5(f"42:{i}".encode()).hexdigest() for i in rows["row_id"]]
    fold = np.array([int(d[-4:], 16) % 5 for d in digests])
    x, y = rows[list(C.FEATURES)].to_numpy(float), rows[C.LABEL].to_numpy(float)
    want = {}
    for c in strengths:
        losses = []
        for k in range(5):
            mean, std = x[fold != k].mean(axis=0), x[fold != k].std(axis=0)
            w = newton_logistic((x[fold != k] - mean) / std, y[fold != k], c)
            margin = w[0] + ((x[fold == k] - mean) / std) @ w[1:]
            losses.extend(np.logaddexp(0, -(2 * y[fold == k] - 1) * margin))
        want[c] = np.mean(losses)
        assert got[c].log_loss == pytest.approx(want[c], abs=1e-6)
    assert [c for c in strengths if got[c].best] == [min(want, key=want.get)]


def test_penalty_search_needs_both_classes_outside_each_fold(spark):
    rows = spark.createDataFrame([(float(i), i % 2, 0 if i % 2 else i % 5) for i in range(20)], "x double, outcome int, fold int")
    with pytest.raises(ValueError, match="lack a class"):
        C.penalty_losses(rows, [1.0], features=("x",))


def test_feature_effects_match_plain_scrambling(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    rows = classifier.split_patients(spark, folder).toPandas()
    train, test = (rows[rows.split == part].sort_values("row_id").reset_index() for part in ("train", "test"))
    names = list(C.FEATURES)
    x, mean, std = train[names].to_numpy(float), train[names].mean().to_numpy(float), train[names].std(ddof=0).to_numpy(float)
    w = newton_logistic((x - mean) / std, train[C.LABEL].to_numpy(float))

    def loss(values):
        margins = w[0] + (values - mean) / std @ w[1:]
        return np.mean(np.logaddexp(0, np.where(test[C.LABEL] == 1, -margins, margins)))

    values = test[names].to_numpy(float)
    got = {r.feature: r for r in classifier.feature_effects(spark, folder).collect()}
    assert set(got) == set(names)
    for i, name in enumerate(names):
        order = sorted(range(len(test)), key=lambda k: (hashlib.md5(f"42:{name}:{test.row_id[k]}".encode()).hexdigest(), test.row_id[k]))
        scrambled = values.copy()
        scrambled[:, i] = values[order, i]
        assert (got[name].base_loss, got[name].shuffled_loss) == pytest.approx((loss(values), loss(scrambled)), abs=1e-6)


def test_loss_of_large_margins(spark):
    rows = spark.createDataFrame([(m, y) for m in (-800.0, -1.0, 0.0, 3.0, 800.0) for y in (0, 1)], "m double, y int")
    for r in rows.select("m", "y", C.log_loss(F.col("m"), F.col("y")).alias("loss")).collect():
        assert r.loss == pytest.approx(np.logaddexp(0, -r.m if r.y else r.m))
