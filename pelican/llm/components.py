"""Connected components of a table of links, by spreading the least label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (``a``, ``b``): the least node it can reach.

    Each pass takes the least label among the neighbours, then the label of that label, which
    halves long chains. Passes end when no label changes. Links stay in Spark throughout, and a
    hub with very many links is combined before its shuffle.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                    .select("node", F.least("node", "least").alias("label")), "labels")
    while True:
        nearest = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        jump = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        new = stored(labels.join(nearest, "node").withColumn("near", F.least("label", "near"))
                     .join(jump, "near").select("node", F.least("near", "far").alias("label"),
                                                F.col("label").alias("old")), "labels")
        if new.where("label <> old").isEmpty():
            return new.select("node", "label")
        labels = new.select("node", "label")
