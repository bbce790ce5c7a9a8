"""Mixing sources to target weights by drawing fixed-length blocks of words.

The documents of a source, in a fixed pseudorandom order, form one long run of words that is cut
into blocks. A source's target is a number of words; it becomes slots of one block each. Slots are
thrown to output shards, so the count of each source in a shard is a multinomial draw, while every
source's total stays at its target. A slot finds its block through a pseudorandom permutation of
the source's block numbers: no block is drawn again before all others had their turn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

WORD = r"[^\x20\x09-\x0D]+"


def permuted(index: Column, size: Column, key: Column, steps: int = 24) -> Column:
    """A pseudorandom permutation of ``0 .. size - 1``, one for each ``key``.

    Each step pairs ``x`` with ``k - x`` modulo ``size`` and swaps the pair if a hash of its larger
    member says so (the "swap or not" shuffle), so any size works without a table.
    """
    def step(x: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, i), size) - x, size)
        return F.when(F.xxhash64(key, i, F.greatest(x, other)).bitwiseAND(1) == 1, other).otherwise(x)
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), index.cast("long"), step)


def source_targets(sizes: DataFrame, share: float, limit: float, weights: Sequence[float]) -> DataFrame:
    """``source, number, source_size, target``: words of each source, and how many to take.

    Sources in code point order, null last, take ``weights`` in turn. Together they get ``share``
    times all words. No source gets more than ``limit`` times its own; the rest is shared out among
    the others by weight. That is one common level per unit of weight, found from running sums
    over the sources ordered by how early they reach their limit.
    """
    # One row per source from here on; the windows below order that short list.
    named = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(named) - 1)
               .withColumn("weight", F.get(turn, F.col("number") % len(weights)))
               .withColumn("most", limit * F.col("source_size"))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    before = Window.orderBy("full_at", "number").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("full_at", "number").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    sources = sources.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return sources.select("source", "number", "source_size",
                          F.coalesce(F.least("most", F.col("weight") * reached), F.col("most")).alias("target"))


def mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", share: float = 1.5,
        limit: int = 2, weights: Sequence[float] = (5, 2, 1), block: int = 512, shard_slots: int = 4096,
        seed: int = 7, key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes, and the mix as spans of their words.

    Returns two tables. Sizes: ``row`` (a number for each input row), ``doc_id, size, source_size,
    target``. Spans: ``shard, slot`` (place in the mix), ``row, turn`` (how often the block was
    drawn before), ``start`` (first word of the document, from 0), ``words``.

    Words are runs without white space; null and empty texts have none and give no spans. Null is a
    source of its own. Repeated rows and ids are separate documents. Equal input rows with equal
    ``seed`` give equal totals; an empty table gives two empty ones. Other columns are ignored,
    except ``key``: if it is given, its values stand for the ids in the sizes.
    """
    sizes = stored(docs.select(F.col(key or id).alias("doc_id"), F.col(source).alias("source"),
                               F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                               F.xxhash64(F.lit(seed), F.col(id), F.col(text)).alias("place"))
                   .withColumn("row", F.monotonically_increasing_id()), "sizes")
    targets = stored(source_targets(sizes, share, limit, weights), "targets")
    known = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))

    # Word positions in a source: a running sum in chunks of bounded size, then over the chunks.
    chunks = max(1, sizes.count() // 20_000)
    filled = known.where("size > 0").withColumn("chunk", F.pmod("place", F.lit(chunks)))
    inside = Window.partitionBy("number", "chunk").orderBy("place", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = (filled.groupBy("number", "chunk").agg(F.sum("size").alias("in_chunk"))
             .select("number", "chunk", F.coalesce(F.sum("in_chunk").over(earlier), F.lit(0)).alias("base")))
    pieces = (filled.select("number", "chunk", "row", "size", F.coalesce(F.sum("size").over(inside), F.lit(0)).alias("at"))
              .join(bases, ["number", "chunk"]).withColumn("at", F.col("at") + F.col("base"))
              .select("number", "row", "size", "at", F.explode(F.expr(f"sequence(at div {block}, (at + size - 1) div {block})")).alias("block"))
              .withColumn("from", F.greatest(F.col("at"), F.col("block") * block))
              .withColumn("to", F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block))
              .select("number", "block", "row", (F.col("from") - F.col("at")).alias("start"),
                      (F.col("from") - F.col("block") * block).alias("offset"), (F.col("to") - F.col("from")).alias("words")))

    # Slots: whole turns through all blocks, then one turn that stops at the target. The last slot
    # of that turn takes part of a block.
    turns = (targets.where("source_size > 0").withColumn("goal", F.round("target").cast("long"))
             .withColumn("full", F.expr(f"source_size div {block}"))
             .withColumn("turn", F.explode(F.expr("sequence(0L, goal div source_size)")))
             .withColumn("goal", F.least(F.col("source_size"), F.col("goal") - F.col("turn") * F.col("source_size")))
             .where("goal > 0").withColumn("slots", F.expr(f"(goal + {block} - 1) div {block}")))
    total = turns.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    shards = max(1, -(-total // shard_slots))
    key = F.xxhash64(F.lit(seed), "number", "turn")
    slots = (turns.withColumn("part", F.explode(F.expr("sequence(0L, (slots - 1) div 10000)")))
             .repartition(int(max(1, min(total // 20_000, 10_000))), "number", "turn", "part")  # a given count isn't merged again
             .withColumn("i", F.explode(F.expr("sequence(part * 10000, least(part * 10000 + 9999, slots - 1))")))
             .select("number", "turn", F.xxhash64(key, "i").alias("slot"),
                     F.when(F.col("i") < F.col("full"), permuted(F.col("i"), F.col("full"), key)).otherwise(F.col("i")).alias("block"),
                     F.least(F.lit(block), F.col("goal") - F.col("i") * block).alias("take"))
             .withColumn("shard", F.pmod("slot", F.lit(shards))))
    # Both sides grow with the corpus, though the slots look few before they are made.
    spans = (slots.hint("merge").join(pieces, ["number", "block"]).where("take > offset")
             .select("shard", "slot", "row", "turn", "start", F.least(F.col("words"), F.col("take") - F.col("offset")).alias("words")))
    return known.select("row", "doc_id", "size", "source_size", "target"), spans


def mix_totals(docs: DataFrame, **options) -> DataFrame:
    """How much of each document the mix takes: ``doc_id, size, source_size, target, taken``."""
    sizes, spans = mix(docs, **options)
    taken = spans.groupBy("row").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "row", "left").select("doc_id", "size", "source_size", "target",
                                                   F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, text: str = "text", row: str | None = None, **options) -> DataFrame:
    """The mix as documents: a row for each turn in which the mix takes words of a document.

    A document taken whole keeps its exact text; of others the taken words stay, in order, with the
    white space before them. ``n_chars``, if there is such a column, is counted anew. ``row`` names a
    column that tells all rows apart however often they are read; it is left out of the result.
    Without it a numbered copy of ``docs`` is stored.
    """
    if row:
        rows = docs.withColumnRenamed(row, "__row")
    else:
        rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    sizes, spans = mix(rows, text=text, key="__row", **options)
    taken = (spans.join(sizes.select("row", F.col("doc_id").alias("__row"), "size"), "row")
             .groupBy("__row", "turn").agg(F.sum("words").alias("__taken"), F.first("size").alias("__size"),
                                           F.sort_array(F.collect_list(F.struct("start", "words"))).alias("__spans")).drop("turn"))
    words = F.regexp_extract_all(F.col(text), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.array_join(F.transform("__spans", lambda s: F.array_join(F.slice(words, s["start"].cast("int") + 1, s["words"].cast("int")), "")), "")
    out = rows.join(taken, "__row").withColumn(text, F.when(F.col("__taken") == F.col("__size"), F.col(text)).otherwise(cut))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns if c != row])
