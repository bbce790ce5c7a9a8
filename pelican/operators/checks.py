"""Expected-versus-actual checks of the doubler step, case by case and per suite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import numeral_equals, scale_int


def doubled(cases: DataFrame, factor: int = 2) -> DataFrame:
    """Each case's input parsed as an integer and multiplied by ``factor``; ``ok`` when it parsed."""
    actual = scale_int(F.col("input"), factor)
    return cases.select("case_id", "input", actual.alias("actual"), actual.isNotNull().alias("ok"))


def expected_vs_actual(cases: DataFrame, factor: int = 2) -> DataFrame:
    """Per case: actual output, status (passed, failed, error) and a message for failures."""
    actual = scale_int(F.col("input"), factor)
    with_actual = cases.select("case_id", "suite", "input", "expected", actual.alias("actual"))
    eq = numeral_equals(F.col("expected"), F.col("actual"))
    status = (F.when(F.col("actual").isNull() | eq.isNull(), F.lit("error"))
               .when(eq, F.lit("passed")).otherwise(F.lit("failed")))
    out = with_actual.withColumn("status", status)
    message = F.when(F.col("status") == "failed",
                     F.format_string("for %s, expected %s, got %s", F.col("input"), F.col("expected"),
                                     F.col("actual").cast("string")))
    return out.withColumn("message", message)


def suite_results(results: DataFrame) -> DataFrame:
    """Per suite: case counts by status and ``ok`` when nothing failed or errored."""
    agg = results.groupBy("suite").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("status") == "passed").alias("passed"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "error").alias("errors"))
    return agg.withColumn("ok", (F.col("failed") == 0) & (F.col("errors") == 0))
