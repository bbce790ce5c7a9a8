"""Exact deduplication that stays even when one text makes up a third of all rows.

Copies are merged three times, always comparing whole texts: inside each input task (the partial
aggregate before the first shuffle), within salted groups, and across the salts of a text. No task
ever receives more rows of one text than there are salts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", salts: int = 16,
                 normalise: Callable[[Column], Column] = lambda c: c,
                 digest: Callable[[Column], Column] = lambda c: F.sha2(c, 256)) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the largest id among the rows with the same text after ``normalise``, and
    ``kept`` marks the rows with that id. Null texts count as empty, so all null and empty texts
    are one group. Rows that repeat an id are counted one by one, and all those with the largest
    id are kept. A group in which every id is null has a null ``keep_id`` and keeps its rows. An
    empty table gives an empty result. Other columns are not looked at.

    ``digest`` spreads the texts over tasks. Rows find their group by it and an MD5 sum, so even a
    weak digest gives right groups.
    """
    whole = F.coalesce(normalise(F.coalesce(F.col(text), F.lit(""))), F.lit(""))
    rows = docs.select(F.col(id).alias("doc_id"), whole.alias("text")).withColumn("digest", digest(F.col("text")))
    salted = (rows.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n")))
    winners = (salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
               .select("digest", F.md5("text").alias("check"), "keep_id", "group_size"))
    return (rows.select("doc_id", "digest", F.md5("text").alias("check"), F.sha2("text", 256).alias("text_sha256"))
            .join(winners, ["digest", "check"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def distinct_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", salts: int = 16) -> DataFrame:
    """One whole row of ``docs`` for each text: one with the largest id, or with none if no row has one.

    Texts are merged as in ``exact_groups``, but the row that stays travels with its text, so texts
    need no further join. Null and empty texts are equal. Of rows with equal text and id any one stays.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    whole, part = F.col(f"`{text}`"), F.spark_partition_id() % salts
    rows = docs.select(F.coalesce(whole, F.lit("")).alias("text"), F.struct(F.col(f"`{id}`").alias("id")).alias("place"),
                       F.struct(whole.isNull().alias("none"), F.struct(*others).alias("rest")).alias("row"))
    last = F.max_by("row", "place").alias("row")
    merged = (rows.withColumn("digest", F.sha2("text", 256)).groupBy("digest", part.alias("salt"), "text").agg(F.max("place").alias("place"), last)
              .groupBy("digest", "text").agg(last))
    return merged.select(*[(F.when(~F.col("row.none"), F.col("text")) if c == text else F.col(f"row.rest.`{c}`")).alias(c) for c in docs.columns])
