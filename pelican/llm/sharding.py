"""Shards of near equal byte size, cut from one long row of documents.

The documents are put in one order, that of a digest of their texts. Running sums of their sizes
come from the totals of range partitions and sums inside them, so no task sees more than its part.
Cuts at equal byte targets then give contiguous shards. Equal texts stand next to each other and
share a shard, except where a cut falls among them: a text that makes up a third of all bytes must
fill many shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored


def assign_shards(docs: DataFrame, shards: int = 24, id: str = "doc_id", text: str = "text", overhead: int = 8,
                  part_rows: int = 1_000_000) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the number of UTF-8 bytes of the text plus ``overhead``; a null text has none. The
    byte sizes of two shards differ by less than twice the largest document, so some shards stay empty if
    there are fewer documents than shards. ``slot`` counts the documents of a shard from 0.

    Repeated rows and ids are separate documents; null ids come first among equal texts. Equal
    input rows give equal results, whatever their order. An empty table gives an empty result. Other
    columns are not looked at. A task orders about ``part_rows`` documents at most.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    sizes = stored(docs.select(F.col(id).alias("doc_id"), (F.octet_length(whole) + F.lit(overhead)).cast("long").alias("size"),
                               F.crc32(whole.cast("binary")).alias("text_crc32"), F.xxhash64(whole).alias("digest"))
                   .withColumn("row", F.monotonically_increasing_id()), "sizes")
    order = ["digest", "text_crc32", "doc_id", "row"]
    rows, tasks = sizes.count(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(rows // 10_000, max(tasks, rows // part_rows)))
    ranged = stored(sizes.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "ranged")

    # One row per range partition from here on; the windows over all of them order that short list.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = (ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
               .select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"), F.sum("bytes").over(everything).alias("total")))
    inside = Window.partitionBy("part").orderBy(*order)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = (ranged.select("*", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("at"), (F.row_number().over(inside) - 1).alias("place"))
              .join(F.broadcast(offsets), "part")
              .select("doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("place")).alias("place"),
                      # A document belongs where its middle lies; twice that keeps to whole numbers.
                      F.expr(f"cast(least({shards - 1}, (2 * (bytes_before + at) + size) * cast({shards} as decimal(10)) "
                             "div greatest(1, 2 * total)) as int)").alias("shard")))
    placed = stored(placed, "placed")
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))  # one row per shard
    return (placed.join(F.broadcast(starts), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot")))


def write_shards(docs: DataFrame, folder: str, shards: int = 24, **options) -> DataFrame:
    """Write ``docs``, all columns kept, below ``folder/shard=<n>`` and return what was assigned.

    The rows carry a ``slot`` that gives their order in the shard. Options are those of ``assign_shards``.
    """
    text = options.get("text", "text")
    numbered = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.monotonically_increasing_id().alias("number")), "numbered")
    keys = numbered.select(F.col("number").alias("doc_id"), F.col("document").getField(text).alias("text"))
    assigned = stored(assign_shards(keys, shards, **{k: v for k, v in options.items() if k not in ("id", "text")}), "assigned")
    (numbered.join(assigned.select(F.col("doc_id").alias("number"), "shard", "slot"), "number")
     .select("document", "slot", "shard").write.partitionBy("shard").parquet(folder))
    return assigned
