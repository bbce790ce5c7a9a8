"""Binary classifier pipeline: split, scale, fit, predict and evaluate.

Only small results ever reach the driver: the row count, one mean and scale per feature and the
fitted coefficients. Splitting, scaling, scoring and every metric run as Spark aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import seeded_md5
from .ordering import renumbered, with_position, with_running_sums

FEATURES = ("pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi",
            "pedigree", "age")
LABEL = "outcome"
ROW_ID = "row_id"


def feature_columns(df: DataFrame, label: str = LABEL, row_id: str = ROW_ID) -> list[str]:
    """Every column except the row id and the label, in table order."""
    return [c for c in df.columns if c not in (label, row_id)]


def feature_label_split(df: DataFrame, label: str = LABEL, row_id: str = ROW_ID) -> DataFrame:
    """``(row_id, features array<double>, label)``; nulls stay null elements."""
    feats = feature_columns(df, label, row_id)
    return df.select(row_id, F.array(*[F.col(c).cast("double") for c in feats]).alias("features"),
                     F.col(label).alias("label"))


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null among ``columns``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def train_test_split(df: DataFrame, row_id: str = ROW_ID, test: float = 0.2, seed: int = 42,
                     name: str = "split", accuracy: int = 100_000) -> DataFrame:
    """Tag each row ``train`` or ``test``: exact test size ``ceil(test * n)``, no stratification.

    Rows are ordered by the MD5 of ``'<seed>:<row_id>'`` (then by row id) and the first rows form
    the test split. The order depends on the row id only, so any repartitioning gives the same
    split; exact copies of a row are interchangeable.

    No global sort of all rows is needed: approximate quantiles of a 60-bit hash prefix give a narrow band around the
    cut, rows below the band are test, rows above are train, and only the band is ordered
    exactly. The band is widened until its bounds provably bracket the cut, so the split is
    exact whatever the quantile error.
    """
    h60 = F.conv(F.substring("__h", 1, 15), 16, 10).cast("long")
    keyed = df.withColumn("__h", seeded_md5(row_id, seed)).withColumn("__h60", h60)
    n = keyed.count()
    k = math.ceil(float(test) * n)
    tag = F.lit("test") if k >= n else F.lit("train")
    if k == 0 or k >= n:
        return keyed.withColumn(name, tag).drop("__h", "__h60")
    delta = 4.0 / accuracy
    while True:
        lo_q, hi_q = max(0.0, k / n - delta), min(1.0, k / n + delta)
        lo, hi = keyed.agg(F.percentile_approx("__h60", [lo_q, hi_q], accuracy).alias("q")).first().q
        if lo_q == 0.0:
            lo = -1
        if hi_q == 1.0:
            hi = 1 << 61
        counts = keyed.agg(F.count_if(F.col("__h60") < lo).alias("below"),
                           F.count_if(F.col("__h60").between(lo, hi)).alias("band")).first()
        if counts.below <= k <= counts.below + counts.band:
            break
        delta *= 8
    below = keyed.where(F.col("__h60") < lo).withColumn(name, F.lit("test"))
    above = keyed.where(F.col("__h60") > hi).withColumn(name, F.lit("train"))
    band = with_position(keyed.where(F.col("__h60").between(lo, hi)), [F.col("__h"), F.col(row_id)], name="__pos")
    band = band.withColumn(name, F.when(F.col("__pos") <= k - counts.below, "test").otherwise("train")).drop("__pos")
    return below.unionByName(above).unionByName(band).drop("__h", "__h60")


def scaler_fit(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``(feature, mean, scale)``: mean and population deviation, scale 1 for a constant feature."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"),
                 F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    one = train.agg(*aggs)
    stack = ", ".join(f"'{f}', m_{f}, s_{f}" for f in features)
    stats = one.selectExpr(f"stack({len(features)}, {stack}) as (feature, mean, std)")
    return stats.select("feature", "mean",
                        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"))


def stats_dict(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Scaler statistics on the driver: one pair per feature, so bounded by the feature count."""
    return {r.feature: (r.mean, r.scale) for r in stats.collect()}


def scale(df: DataFrame, stats: dict[str, tuple[float, float]], keep: Sequence[str] = ()) -> DataFrame:
    """Replace each feature by ``(value - mean) / scale`` using the given (training) statistics."""
    scaled = [((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f) for f, (m, s) in stats.items()]
    return df.select(*keep, *scaled)


def logistic_fit(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
                 C: float = 1.0, max_iter: int = 1000, tol: float = 1e-10):
    """Fit ``C * sum(log-loss) + |w|^2 / 2`` with an unpenalized intercept, using MLlib.

    MLlib minimizes ``mean(log-loss) + regParam * |w|^2 / 2``, the same problem divided by
    ``C * n`` when ``regParam = 1 / (C * n)``. Features are used as given
    (``standardization=False``): they are already scaled.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    n = train.count()
    if n == 0:
        raise ValueError("no training rows")
    assembled = VectorAssembler(inputCols=list(features), outputCol="__features").transform(
        train.select(*features, F.col(label).cast("double").alias("__label")))
    lr = LogisticRegression(featuresCol="__features", labelCol="__label", regParam=1.0 / (C * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol, family="binomial")
    return lr.fit(assembled)


def coefficients(model, features: Sequence[str] = FEATURES) -> dict[str, float]:
    """Fitted weights by feature name, plus ``intercept``."""
    out = {"intercept": float(model.intercept)}
    out.update({f: float(w) for f, w in zip(features, model.coefficients.toArray())})
    return out


def margin(weights: dict[str, float], intercept: float = 0.0) -> Column:
    """``intercept + sum(w * x)`` over the weighted columns, in doubles."""
    total = F.lit(float(intercept))
    for f, w in weights.items():
        total = total + F.lit(float(w)) * F.col(f).cast("double")
    return total


def probability(m: Column) -> Column:
    """Probability of class 1 for a margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def predicted_label(m: Column) -> Column:
    """1 exactly when the margin is strictly positive."""
    return F.when(m > 0, 1).otherwise(0).cast("int")


def score(df: DataFrame, coefs: dict[str, float], keep: Sequence[str] = (ROW_ID,)) -> DataFrame:
    """Margin, probability and predicted label of a fitted linear model over scaled features."""
    weights = {k: v for k, v in coefs.items() if k != "intercept"}
    m = margin(weights, coefs["intercept"])
    return (df.select(*keep, m.alias("margin"))
              .select(*keep, "margin", probability(F.col("margin")).alias("probability"),
                      predicted_label(F.col("margin")).alias("prediction")))


def tie_score(margin: str = "margin") -> Column:
    """The score that ranks rows: the margin to 9 decimals, so its last bits never decide a tie."""
    return F.round(margin, 9)


def penalty_losses(train: DataFrame, strengths: Sequence[float], fold: str = "fold",
                   features: Sequence[str] = FEATURES, label: str = LABEL, parallel: int = 4) -> DataFrame:
    """``(c, log_loss, best)``: cross-validated loss of each penalty strength; ties go to the smaller.

    For each fold, scaler statistics and models come from the other folds only. Up to ``parallel``
    models are fitted at a time; all rows are then scored for all strengths in one pass.
    """
    sizes = {r[0]: (r.pos, r.neg) for r in train.groupBy(fold).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")).collect()}
    for k in sizes:
        if any(sum(n[side] for other, n in sizes.items() if other != k) == 0 for side in (0, 1)):
            raise ValueError(f"the rows outside fold {k} lack a class")
    stats = {k: stats_dict(scaler_fit(train.where(F.col(fold) != k), features)) for k in sizes}

    def fitted(job: tuple[int, float]) -> dict[str, float]:
        k, c = job
        return coefficients(logistic_fit(scale(train.where(F.col(fold) != k), stats[k], keep=(label,)), features, label, c), features)

    jobs = [(k, c) for k in sizes for c in strengths]
    with ThreadPoolExecutor(parallel) as pool:
        models = dict(zip(jobs, pool.map(fitted, jobs)))

    def loss(c: float) -> Column:
        m = F.lit(None).cast("double")
        for k in sizes:
            w = {f: models[k, c][f] / s for f, (_, s) in stats[k].items()}
            shift = models[k, c]["intercept"] - sum(w[f] * mean for f, (mean, _) in stats[k].items())
            m = F.when(F.col(fold) == k, margin(w, shift)).otherwise(m)
        z = F.when(F.col(label) == 1, -m).otherwise(m)
        return F.avg(F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))))  # log(1 + exp(z)) without overflow

    losses = train.agg(*[loss(c).alias(str(i)) for i, c in enumerate(strengths)]).first()
    best = min(range(len(strengths)), key=lambda i: (losses[i], strengths[i]))
    return train.sparkSession.createDataFrame(
        [(float(c), losses[i], i == best) for i, c in enumerate(strengths)], "c double, log_loss double, best boolean")


def accuracy(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """``(n, correct, accuracy)``; accuracy is null when there are no rows."""
    agg = df.agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col(label) == F.col(pred)).alias("correct"))
    return agg.select("n", "correct",
                      F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def classification_report(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted rows.

    Classes are the labels 0 and 1 seen in either column; any 0/0 gives 0.0.
    """
    l, p = F.col(label), F.col(pred)
    c = df.agg(F.count_if((l == 1) & (p == 1)).alias("tp"), F.count_if((l == 0) & (p == 1)).alias("fp"),
               F.count_if((l == 1) & (p == 0)).alias("fn"), F.count_if((l == 0) & (p == 0)).alias("tn"))
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    total = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    seen1 = (tp + fn + fp) > 0
    seen0 = (tn + fp + fn) > 0
    k = seen0.cast("int") + seen1.cast("int")

    def mean(a0: Column, a1: Column) -> Column:
        return _ratio(F.when(seen0, a0).otherwise(0.0) + F.when(seen1, a1).otherwise(0.0), k)

    def weighted(a0: Column, a1: Column) -> Column:
        return _ratio(a0 * s0 + a1 * s1, total)

    def row(name, prec, rec, f1, sup, keep):
        return F.struct(F.lit(name).alias("row"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        sup.cast("long").alias("support"), keep.alias("keep"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f1_0, s0, seen0),
        row("1", p1, r1, f1_1, s1, seen1),
        row("accuracy", none, none, _ratio(tp + tn, total), total, F.lit(True)),
        row("macro avg", mean(p0, p1), mean(r0, r1), mean(f1_0, f1_1), total, F.lit(True)),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total, F.lit(True)))
    return c.select(F.inline(rows)).where("keep").drop("keep")


def _score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def roc_curve(df: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """``(pos, threshold, fpr, tpr)``: one point per distinct score from high to low.

    An interior point is dropped when the next score adds the same numbers of positives and
    negatives as this one (both second differences are zero). A first point at threshold
    +Infinity with no positives is added. Rates are NaN when a class is absent.
    """
    run = with_running_sums(_score_counts(df, label, score), [F.col("score").desc()], {"pos": "tp", "neg": "fp"},
                            name="__i", include_next=["pos", "neg"], keep_order=True)
    totals = run.agg(F.max("tp").alias("P"), F.max("fp").alias("N")).first()
    P, N = int(totals.P or 0), int(totals.N or 0)
    interior_same = ((F.col("__i") > 1) & F.col("next_pos").isNotNull()
                     & (F.col("next_pos") == F.col("pos")) & (F.col("next_neg") == F.col("neg")))
    kept = renumbered(run.where(~interior_same), "__k").withColumnRenamed("score", "threshold")
    first = kept.sparkSession.createDataFrame([(math.inf, 0, 0, 0)], "threshold double, tp long, fp long, __k long")
    points = first.unionByName(kept.select("threshold", "tp", "fp", "__k"))

    def rate(c: str, d: int) -> Column:
        return F.lit(float("nan")) if d == 0 else F.col(c) / F.lit(float(d))

    return points.select((F.col("__k") + 1).cast("int").alias("pos"), "threshold",
                         rate("fp", N).alias("fpr"), rate("tp", P).alias("tpr"))


def _twice_won() -> Column:
    """Twice the pairs ranked right, ties counting half; products of counts can exceed 64 bits."""
    wide = F.col("pos").cast("decimal(19,0)") * (2 * F.col("cum_neg") - F.col("neg")).cast("decimal(19,0)")
    return F.sum(wide).cast("double")


def roc_auc(df: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """Exact ROC area: share of (positive, negative) pairs ranked right, ties counting half.

    Per distinct score, each positive beats the negatives with lower scores and ties with the
    negatives at its score; counts stay integers until the final division.
    """
    counts = _score_counts(df, label, score)
    run = with_running_sums(counts, [F.col("score").asc()], {"neg": "cum_neg"})
    agg = run.agg(_twice_won().alias("twice"),
                  F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(F.when(ok, F.col("twice") / (2.0 * F.col("P") * F.col("N"))).alias("auc"))


def roc_auc_binned(df: DataFrame, label: str = "label", score: str = "probability",
                   bins: int = 1000, accuracy: int = 100_000) -> DataFrame:
    """Approximate ROC area from at most ``bins`` score ranges of about equal row counts.

    Bin edges are approximate quantiles (one small array on the driver); pairs inside one bin
    count as ties. No global sort of the scores is needed.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / bins for i in range(1, bins)]
    edges = df.agg(F.percentile_approx(F.col(score), probs, accuracy).alias("e")).first().e or []
    splits = [-math.inf] + sorted({float(e) for e in edges if e is not None and not math.isnan(e)}) + [math.inf]
    binned = Bucketizer(splits=splits, inputCol="__s", outputCol="__bin", handleInvalid="keep").transform(
        df.select(F.col(score).cast("double").alias("__s"), F.col(label).alias("__l")))
    per_bin = binned.groupBy("__bin").agg(F.count_if(F.col("__l") == 1).alias("pos"),
                                         F.count_if(F.col("__l") == 0).alias("neg"))
    # At most ``bins`` rows remain, so an ordered window over them is cheap.
    w = Window.orderBy("__bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = per_bin.withColumn("cum_neg", F.sum("neg").over(w))
    agg = run.agg(_twice_won().alias("twice"),
                  F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(F.when(ok, F.col("twice") / (2.0 * F.col("P") * F.col("N"))).alias("auc"))


def log_loss(m: Column, label: Column) -> Column:
    """The loss of a margin for a 0/1 label, without overflow for large margins."""
    right = F.when(label == 1, m).otherwise(-m)
    return F.greatest(-right, F.lit(0.0)) + F.log1p(F.exp(-F.abs(right)))


def feature_effects(test: DataFrame, stats: dict[str, tuple[float, float]], coefs: dict[str, float], seed: int = 42,
                    label: str = LABEL, row_id: str = ROW_ID) -> DataFrame:
    """``feature, base_loss, shuffled_loss``: the mean loss, and that with one feature's values dealt anew.

    The k-th row by ``row_id`` takes the value of the k-th row by an MD5 of seed, feature and row id. All
    features are dealt out in one global order, so there is one sort for them all.
    """
    features = list(stats)
    n = test.count()
    scaled = scale(test.withColumn("__values", F.array(*[F.col(f).cast("double") for f in features])), stats, keep=(row_id, label, "__values"))
    base = with_position(scaled.withColumn("__m", margin({f: coefs[f] for f in features}, coefs["intercept"]))
                         .select(row_id, label, "__values", "__m"), [F.col(row_id)], name="__k")
    dealt = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.md5(F.concat(F.lit(f"{seed}:{f}:"), F.col(row_id).cast("string")).cast("binary")).alias("h"),
                                         F.col(f).cast("double").alias("taken")) for i, f in enumerate(features)]))
    other = with_position(test.select(row_id, dealt.alias("d")).select(row_id, "d.*"), [F.col("i"), F.col("h"), F.col(row_id)], name="__k")
    other = other.select("i", "taken", (F.col("__k") - F.col("i") * n).alias("__k"))
    step = F.get(F.array(*[F.lit(coefs[f] / stats[f][1]) for f in features]), F.col("i"))
    changed = F.col("__m") + step * (F.col("taken") - F.get("__values", F.col("i")))
    return (base.join(other, "__k").groupBy("i")
            .agg(F.avg(log_loss(F.col("__m"), F.col(label))).alias("base_loss"), F.avg(log_loss(changed, F.col(label))).alias("shuffled_loss"))
            .select(F.get(F.array(*[F.lit(f) for f in features]), F.col("i")).alias("feature"), "base_loss", "shuffled_loss"))


def align(labels: DataFrame, predictions: DataFrame, row_id: str = ROW_ID,
          label: str = "label", pred: str = "prediction") -> DataFrame:
    """Pair each labelled row with its prediction by row id, one output row per labelled row.

    Predictions are reduced to one per row id first, so copies of a row never multiply.
    """
    one = predictions.groupBy(row_id).agg(F.first(pred).alias(pred))
    return labels.join(one, row_id).select(row_id, label, pred)
