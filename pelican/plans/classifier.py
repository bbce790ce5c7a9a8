"""Classifier jobs over the labelled patient table.

The training job keeps every stage (split, scaler statistics, scaled rows, model, predictions)
as a table keyed by ``row_id`` so later jobs load them instead of recomputing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import seeded_md5
from ..operators import classifier as C
from ..operators.columnar_json import documents_to_rows, rows_to_documents
from ..session import fresh_dir, read_table
from ..sources.stages import load_stage, save_stage

# The fixed linear model used to check scoring and metrics:
# margin = 0.035*(glucose-120) + 0.09*(bmi-32) + 0.03*(age-33) + 0.1*(pregnancies-4) - 0.5
CHECK_MODEL_TERMS = (("glucose", 0.035, 120.0), ("bmi", 0.09, 32.0), ("age", 0.03, 33.0),
                     ("pregnancies", 0.1, 4.0))
CHECK_MODEL_BIAS = -0.5


def check_model_margin():
    """The fixed model's margin over raw features, computed in doubles left to right."""
    total = None
    for name, weight, centre in CHECK_MODEL_TERMS:
        term = F.lit(weight) * (F.col(name).cast("double") - F.lit(centre))
        total = term if total is None else total + term
    return total + F.lit(CHECK_MODEL_BIAS)


def _patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "patients")


def fixed_model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows scored by the fixed model: row id, label, margin, probability and prediction."""
    p = C.complete_rows(_patients(spark, tables_dir), ["glucose", "bmi", "age", "pregnancies", C.LABEL])
    m = check_model_margin()
    return p.select("row_id", F.col(C.LABEL).alias("label"), m.alias("margin")).select(
        "row_id", "label", "margin", C.probability(F.col("margin")).alias("probability"),
        C.predicted_label(F.col("margin")).alias("prediction"))


def predict_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class 1 exactly when the fixed model's margin is strictly positive."""
    return fixed_model_predictions(spark, tables_dir).select("row_id", "margin", "prediction")


def predict_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed model's probability of class 1 per row."""
    return fixed_model_predictions(spark, tables_dir).select("row_id", "probability")


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows whose fixed-model prediction equals the label."""
    return C.accuracy(fixed_model_predictions(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class and average precision, recall and F1 of the fixed model."""
    return C.classification_report(fixed_model_predictions(spark, tables_dir))


def ranked_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the fixed model's rows with the score that ranks them."""
    return fixed_model_predictions(spark, tables_dir).select("label", C.tie_score().alias("score"))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of the fixed model; thresholds are probabilities."""
    points = C.roc_curve(ranked_predictions(spark, tables_dir), score="score")
    first = F.col("pos") == 1  # its threshold is infinite
    return points.withColumn("threshold", F.when(first, F.col("threshold")).otherwise(C.probability(F.col("threshold"))))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of the fixed model."""
    return C.roc_auc(ranked_predictions(spark, tables_dir), score="score")


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area from at most 1000 score bins, for inputs too large to sort."""
    return C.roc_auc_binned(ranked_predictions(spark, tables_dir), score="score")


def prediction_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels paired with predictions by row id, whatever the order of either."""
    scored = fixed_model_predictions(spark, tables_dir)
    labels = scored.select("row_id", "label")
    predictions = scored.select("row_id", "prediction")
    return C.align(labels, predictions)


def feature_label_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row id, feature array and label of every patient row."""
    return C.feature_label_split(_patients(spark, tables_dir))


def complete_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient rows with no null feature or label."""
    return C.complete_rows(_patients(spark, tables_dir), list(C.FEATURES) + [C.LABEL])


def split_patients(spark: SparkSession, tables_dir: str, seed: int = 42, test: float = 0.2) -> DataFrame:
    return C.train_test_split(complete_patients(spark, tables_dir), seed=seed, test=test)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-size seeded split of the complete patient rows."""
    return split_patients(spark, tables_dir).select("row_id", "split")


def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-split mean and population deviation per feature."""
    split = split_patients(spark, tables_dir)
    return C.scaler_fit(split.where(F.col("split") == "train"))


def scaler_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both splits standardized with the training statistics."""
    split = split_patients(spark, tables_dir)
    stats = C.stats_dict(C.scaler_fit(split.where(F.col("split") == "train")))
    return C.scale(split, stats, keep=("row_id", "split"))


def logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the penalized logistic regression on the scaled training split."""
    split = split_patients(spark, tables_dir)
    train = split.where(F.col("split") == "train")
    stats = C.stats_dict(C.scaler_fit(train))
    model = C.logistic_fit(C.scale(train, stats, keep=(C.LABEL,)))
    coefs = C.coefficients(model)
    return spark.createDataFrame(list(coefs.items()), "term string, coefficient double")


def feature_effects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much worse the classifier predicts the test rows when one feature is scrambled."""
    out = out_dir or fresh_dir(spark, "feature-effects")
    save_stage(split_patients(spark, tables_dir), f"{out}/split")
    split = load_stage(spark, f"{out}/split")
    train = split.where(F.col("split") == "train")
    stats = C.stats_dict(C.scaler_fit(train))
    coefs = C.coefficients(C.logistic_fit(C.scale(train, stats, keep=(C.LABEL,))))
    return C.feature_effects(split.where(F.col("split") == "test"), stats, coefs)


def train_classifier(spark: SparkSession, patients: DataFrame, out: str, seed: int = 42,
                     test: float = 0.2) -> DataFrame:
    """Split, scale, fit, predict and evaluate, keeping every stage under ``out``.

    Returns the report over the test split: per-class rows, accuracy, macro and weighted
    averages, and an ``auc`` row holding the exact ROC area in ``f1``.
    """
    complete = C.complete_rows(patients, list(C.FEATURES) + [C.LABEL])
    save_stage(C.train_test_split(complete, seed=seed, test=test), f"{out}/split")
    split = load_stage(spark, f"{out}/split")
    train = split.where(F.col("split") == "train")
    save_stage(C.scaler_fit(train), f"{out}/stats")
    stats_df = load_stage(spark, f"{out}/stats")
    stats = C.stats_dict(stats_df)
    save_stage(C.scale(split, stats, keep=("row_id", "split", C.LABEL)), f"{out}/scaled")
    scaled = load_stage(spark, f"{out}/scaled")
    model = C.logistic_fit(scaled.where(F.col("split") == "train"))
    save_model(model, stats_df, f"{out}/model")
    coefs = C.coefficients(model)
    test_rows = scaled.where(F.col("split") == "test")
    save_stage(C.score(test_rows, coefs, keep=("row_id", C.LABEL)), f"{out}/predictions")
    preds = load_stage(spark, f"{out}/predictions").withColumnRenamed(C.LABEL, "label")
    report = C.classification_report(preds)
    auc = C.roc_auc(preds.withColumn("score", C.tie_score()), score="score").select(F.lit("auc").alias("row"), F.lit(None).cast("double").alias("precision"),
                                  F.lit(None).cast("double").alias("recall"), F.col("auc").alias("f1"),
                                  F.lit(None).cast("long").alias("support"))
    return report.unionByName(auc)


def classifier_training_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole training workflow over the patient table."""
    out = out_dir or fresh_dir(spark, "classifier")
    return train_classifier(spark, _patients(spark, tables_dir), out)


def save_model(model, stats: DataFrame, path: str) -> None:
    """Save the fitted model and its scaler statistics together; replaces an earlier save."""
    model.write().overwrite().save(f"{path}/model")
    stats.write.mode("overwrite").parquet(f"{path}/stats")


def load_model(spark: SparkSession, path: str):
    """Load a model saved by ``save_model``: (coefficients by name, scaler statistics)."""
    from pyspark.ml.classification import LogisticRegressionModel

    model = LogisticRegressionModel.load(f"{path}/model")
    stats = C.stats_dict(spark.read.parquet(f"{path}/stats"))
    return C.coefficients(model, list(stats.keys())), stats


def score_with_saved(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Scale rows with the saved statistics and score them with the saved model."""
    coefs, stats = load_model(spark, path)
    scaled = C.scale(rows, stats, keep=("row_id",))
    return C.score(scaled, coefs)


def patient_batch_scoring(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every complete patient row with a saved classifier (trained first when not given)."""
    if model_dir is None:
        out = fresh_dir(spark, "classifier")
        train_classifier(spark, _patients(spark, tables_dir), out).collect()
        model_dir = f"{out}/model"
    rows = C.complete_rows(_patients(spark, tables_dir), C.FEATURES)  # a label isn't needed
    return score_with_saved(spark, rows, model_dir).select("row_id", "probability", "prediction")


def model_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the model with its statistics, reload it in a new session and score the test rows."""
    out = out_dir or fresh_dir(spark, "roundtrip")
    split = split_patients(spark, tables_dir)
    save_stage(split, f"{out}/split")
    split = load_stage(spark, f"{out}/split")
    train = split.where(F.col("split") == "train")
    save_stage(C.scaler_fit(train), f"{out}/stats")  # a second computation could differ in the last bit
    stats_df = load_stage(spark, f"{out}/stats")
    stats = C.stats_dict(stats_df)
    model = C.logistic_fit(C.scale(train, stats, keep=(C.LABEL,)))
    save_model(model, stats_df, f"{out}/model")
    other = spark.newSession()
    test_rows = other.read.parquet(f"{out}/split").where(F.col("split") == "test")
    return score_with_saved(other, test_rows, f"{out}/model").select("row_id", "probability")


def classifier_penalty_search(spark: SparkSession, tables_dir: str, strengths: Sequence[float] = (0.01, 0.1, 1.0, 10.0, 100.0),
                              seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Loss of each penalty strength by five-fold cross-validation on the training split, the best one marked."""
    out = out_dir or fresh_dir(spark, "penalties")
    train = split_patients(spark, tables_dir, seed).where(F.col("split") == "train")
    fold = F.conv(F.right(seeded_md5("row_id", seed), F.lit(4)), 16, 10).cast("int") % 5
    save_stage(train.select(*C.FEATURES, C.LABEL, fold.alias("fold")), f"{out}/train")
    return C.penalty_losses(load_stage(spark, f"{out}/train"), strengths)


def column_json_to_rows(spark: SparkSession, tables_dir: str, chunk: int = 1000) -> DataFrame:
    """Distinct patient rows written as column-oriented JSON documents and parsed back."""
    patients = _patients(spark, tables_dir).distinct()
    columns = [c for c in patients.columns if c != "row_id"]
    docs = rows_to_documents(patients, "row_id", columns, chunk)
    return documents_to_rows(docs, patients.schema)


def stage_handoff(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the patient table as a stage and load it in a separate session."""
    out = out_dir or fresh_dir(spark, "stage")
    save_stage(_patients(spark, tables_dir), f"{out}/patients")
    return load_stage(spark.newSession(), f"{out}/patients")


# Reference SQL (DuckDB, tables as views) stating what the classifier queries return.
_CHECK_SCORES_SQL = """
  SELECT row_id, outcome AS label,
         CAST(0.035 AS DOUBLE) * (CAST(glucose AS DOUBLE) - CAST(120 AS DOUBLE))
         + CAST(0.09 AS DOUBLE) * (bmi - CAST(32 AS DOUBLE))
         + CAST(0.03 AS DOUBLE) * (CAST(age AS DOUBLE) - CAST(33 AS DOUBLE))
         + CAST(0.1 AS DOUBLE) * (CAST(pregnancies AS DOUBLE) - CAST(4 AS DOUBLE))
         + CAST(-0.5 AS DOUBLE) AS margin
  FROM patients
  WHERE glucose IS NOT NULL AND bmi IS NOT NULL AND age IS NOT NULL AND pregnancies IS NOT NULL
    AND outcome IS NOT NULL"""

_CHECK_PREDICTIONS_SQL = f"""
  SELECT row_id, label, margin, 1.0 / (1.0 + exp(-margin)) AS probability,
         CAST(CASE WHEN margin > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction
  FROM ({_CHECK_SCORES_SQL})"""

CHECK_MODEL_LABELS_SQL = f"SELECT row_id, margin, prediction FROM ({_CHECK_PREDICTIONS_SQL})"

CHECK_MODEL_PROBABILITIES_SQL = f"SELECT row_id, probability FROM ({_CHECK_PREDICTIONS_SQL})"

CHECK_MODEL_ACCURACY_SQL = f"""
SELECT count(*) AS n, count(*) FILTER (WHERE prediction = label) AS correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE prediction = label)) / count(*) END AS accuracy
FROM ({_CHECK_PREDICTIONS_SQL})
"""

CHECK_MODEL_REPORT_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM ({_CHECK_PREDICTIONS_SQL})),
m AS (
  SELECT *, tp + fp + fn + tn AS total,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
    tp + fn + fp > 0 AS seen1, tn + fp + fn > 0 AS seen0
  FROM c),
f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
            CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0,
            CAST(seen0 AS INTEGER) + CAST(seen1 AS INTEGER) AS k
  FROM m)
SELECT '0' AS row, p0 AS precision, r0 AS recall, f1_0 AS f1, tn + fp AS support FROM f WHERE seen0
UNION ALL SELECT '1', p1, r1, f1_1, tp + fn FROM f WHERE seen1
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total = 0 THEN 0.0 ELSE (tp + tn) / total END, total FROM f
UNION ALL SELECT 'macro avg',
  CASE WHEN k = 0 THEN 0.0 ELSE ((CASE WHEN seen0 THEN p0 ELSE 0 END) + (CASE WHEN seen1 THEN p1 ELSE 0 END)) / k END,
  CASE WHEN k = 0 THEN 0.0 ELSE ((CASE WHEN seen0 THEN r0 ELSE 0 END) + (CASE WHEN seen1 THEN r1 ELSE 0 END)) / k END,
  CASE WHEN k = 0 THEN 0.0 ELSE ((CASE WHEN seen0 THEN f1_0 ELSE 0 END) + (CASE WHEN seen1 THEN f1_1 ELSE 0 END)) / k END,
  total FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN total = 0 THEN 0.0 ELSE (p0 * (tn + fp) + p1 * (tp + fn)) / total END,
  CASE WHEN total = 0 THEN 0.0 ELSE (r0 * (tn + fp) + r1 * (tp + fn)) / total END,
  CASE WHEN total = 0 THEN 0.0 ELSE (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / total END,
  total FROM f
"""

_SCORE_COUNTS_SQL = f"""
  SELECT round(margin, 9) AS score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM ({_CHECK_PREDICTIONS_SQL}) GROUP BY round(margin, 9)"""

CHECK_MODEL_ROC_AREA_SQL = f"""
WITH s AS ({_SCORE_COUNTS_SQL}),
r AS (SELECT score, pos, neg, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg FROM s),
a AS (SELECT sum(pos * (2 * cum_neg - neg)) AS twice, sum(pos) AS p, sum(neg) AS n FROM r)
SELECT CASE WHEN p > 0 AND n > 0 THEN twice / (2.0 * p * n) END AS auc FROM a
"""

CHECK_MODEL_ROC_POINTS_SQL = f"""
WITH s AS ({_SCORE_COUNTS_SQL}),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM s),
r AS (SELECT score, pos, neg,
             sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
             sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
             row_number() OVER (ORDER BY score DESC) AS i,
             lead(pos) OVER (ORDER BY score DESC) AS next_pos, lead(neg) OVER (ORDER BY score DESC) AS next_neg
      FROM s),
k AS (SELECT score, tp, fp FROM r
      WHERE NOT (i > 1 AND next_pos IS NOT NULL AND next_pos = pos AND next_neg = neg)),
pts AS (SELECT CAST('inf' AS DOUBLE) AS threshold, 0 AS tp, 0 AS fp, 0 AS j
        UNION ALL SELECT 1 / (1 + exp(-score)), tp, fp, row_number() OVER (ORDER BY score DESC) FROM k)
SELECT CAST(j + 1 AS INTEGER) AS pos, threshold,
       CASE WHEN tot.n = 0 THEN CAST('nan' AS DOUBLE) ELSE fp / tot.n END AS fpr,
       CASE WHEN tot.p = 0 THEN CAST('nan' AS DOUBLE) ELSE tp / tot.p END AS tpr
FROM pts, tot
"""

CHECK_MODEL_ALIGNED_SQL = f"SELECT row_id, label, prediction FROM ({_CHECK_PREDICTIONS_SQL})"

FEATURE_ARRAYS_SQL = """
SELECT row_id,
       [CAST(pregnancies AS DOUBLE), CAST(glucose AS DOUBLE), CAST(blood_pressure AS DOUBLE),
        CAST(skin_thickness AS DOUBLE), CAST(insulin AS DOUBLE), bmi, pedigree, CAST(age AS DOUBLE)] AS features,
       outcome AS label
FROM patients
"""

_COMPLETE_PATIENTS_SQL = """
  SELECT * FROM patients
  WHERE pregnancies IS NOT NULL AND glucose IS NOT NULL AND blood_pressure IS NOT NULL
    AND skin_thickness IS NOT NULL AND insulin IS NOT NULL AND bmi IS NOT NULL AND pedigree IS NOT NULL
    AND age IS NOT NULL AND outcome IS NOT NULL"""

_SPLIT_SQL = f"""
  SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id)
                      <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS split
  FROM ({_COMPLETE_PATIENTS_SQL})"""

HASH_SPLIT_SQL = f"SELECT row_id, split FROM ({_SPLIT_SQL})"

_FEATURE_NAMES = ("pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi", "pedigree", "age")

TRAINING_SCALER_SQL = f"""
WITH t AS (SELECT * FROM ({_SPLIT_SQL}) WHERE split = 'train')
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, avg(CAST({f} AS DOUBLE)) AS mean, "
    f"CASE WHEN stddev_pop(CAST({f} AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST({f} AS DOUBLE)) END AS scale FROM t"
    for f in _FEATURE_NAMES)

SCALED_SPLITS_SQL = f"""
WITH s AS ({_SPLIT_SQL}),
st AS ({TRAINING_SCALER_SQL})
SELECT s.row_id, s.split, """ + ", ".join(
    f"(CAST(s.{f} AS DOUBLE) - (SELECT mean FROM st WHERE feature = '{f}')) / "
    f"(SELECT scale FROM st WHERE feature = '{f}') AS {f}" for f in _FEATURE_NAMES) + " FROM s"

DISTINCT_PATIENTS_SQL = "SELECT DISTINCT * FROM patients"

PATIENTS_SQL = "SELECT * FROM patients"
