"""Near-duplicate documents by weighted minwise hashing with darts.

Every element (a run of five words) of weight ``w`` owns the region below height ``w`` of a strip
that is endless along a rank axis. Hashes of the element throw darts into the strip, about one per
unit of area, each aimed at one signature coordinate. A document keeps the earliest dart per
coordinate; two documents agree on a coordinate with the probability of their weighted Jaccard
similarity. Small signatures of long texts are cheap, since only darts before a rank limit set by
the text's total weight are thrown at all.

Documents that agree on a whole band of coordinates meet in a bucket. No bucket is expanded into
all its pairs: its members are compared with its hub, the member that meets most documents in all
its buckets, and those that differ from the hub are compared with a hub of their own, until a pass
finds no new link. Members that are then still in different groups are compared one by one. A link
is kept when the exact Jaccard similarity reaches the threshold. ``near_duplicates`` gives every
element the weight 1, so that signatures estimate the same similarity that decides about links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .flat import add_columns, flat_bytes, list_array, mixed, word_hashes
from .stored import stored

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` words, how many each text has, and a digest of each text.

    A text with fewer words is one shingle, one without words has none. The digest is of all
    words in order (two 64-bit numbers).
    """
    hashes, counts = word_hashes(*flat_bytes(column))
    ends = np.cumsum(counts)
    starts = ends - counts
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - starts[row]
    sums = np.zeros((2, len(counts)), np.uint64)
    full = counts > 0
    if full.any():
        for i in range(2):
            sums[i, full] = np.add.reduceat(mixed(hashes + (place.astype(np.uint64) + np.uint64(1 + i)) * _STEP), starts[full])
    n_each = np.where(full, np.maximum(counts - words + 1, 1), 0)
    first = np.repeat(starts, n_each) + np.arange(n_each.sum()) - np.repeat(np.cumsum(n_each) - n_each, n_each)
    limit = np.repeat(ends, n_each)
    run = np.zeros(len(first), np.uint64)
    for i in range(words):
        inside = first + i < limit
        run = run * _STEP + np.where(inside, hashes[np.minimum(first + i, max(len(hashes) - 1, 0))], np.uint64(0))
    return mixed(run), n_each, sums


def dart_signatures(keys: np.ndarray, counts: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """The rank of the earliest dart for each of ``size`` coordinates, a row per set.

    ``keys`` holds the elements of all sets end to end, ``counts`` the elements of each set.
    An element listed twice without weights counts once. Sets without weight get infinite ranks.
    """
    row = np.repeat(np.arange(len(counts)), counts)
    height = None
    if weights is not None:  # a region higher than 1 is a pile of cells, the last one cut
        cells = np.ceil(weights).astype(np.int64)
        level = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
        row, height = np.repeat(row, cells), np.repeat(weights, cells) - level
        keys = mixed(np.repeat(keys, cells) + level.astype(np.uint64) * _STEP)
    best = np.full((len(counts), size), np.inf)
    total = np.bincount(row, weights=None if height is None else np.minimum(height, 1), minlength=len(counts))
    limit = np.divide(size * (np.log(size) + 3), total, out=np.zeros(len(counts)), where=total > 0)
    while len(row):
        at, key, rank, step = row, keys, np.zeros(len(row)), 0
        tall = height
        while len(at):
            step += 1
            dart = mixed(key + np.uint64(step * int(_STEP) % 2**64))
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            on = rank <= limit[at]
            at, key, rank, dart = at[on], key[on], rank[on], dart[on]
            aim = mixed(dart)
            hit = slice(None)
            if tall is not None:
                tall = tall[on]
                hit = (aim >> np.uint64(32)).astype(np.float64) * 2.0**-32 < tall
            np.minimum.at(best.reshape(-1), at[hit] * size + (aim[hit] & np.uint64(0xFFFFFFFF)).astype(np.int64) % size, rank[hit])
        open_ = np.isinf(best).any(axis=1)
        again = open_[row]
        row, keys, height = row[again], keys[again], None if height is None else height[again]
        limit = limit * 2
    return best


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates."""
    bits = signatures.view(np.uint64).reshape(len(signatures), -1, rows)
    key = np.broadcast_to(np.arange(bits.shape[1], dtype=np.uint64), bits.shape[:2])
    for i in range(rows):
        key = mixed(key * _STEP + bits[:, :, i])
    return key


def _sketch(words: int, bands: int, rows: int):
    def sketch(column: pa.Array) -> list[pa.Array]:
        keys, counts, digest = shingles(column, words)
        some = counts > 0
        made = band_keys(dart_signatures(keys, counts, bands * rows), rows)[some]
        row = np.repeat(np.arange(len(counts)), counts).astype(np.uint64)
        # Sorted distinct 32-bit shingles per text, for the exact comparison.
        packed = np.sort((row << np.uint64(32)) | (keys >> np.uint64(32)))
        packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])] if len(packed) else packed
        each = np.bincount((packed >> np.uint64(32)).astype(np.int64), minlength=len(counts))
        return [pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                list_array(made.reshape(-1).view(np.int64), np.where(some, bands, 0)),
                list_array(packed.astype(np.uint32).view(np.int32), each)]
    return sketch


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = 0.8,
                    words: int = 5, bands: int = 24, rows: int = 6) -> DataFrame:
    """One row per document: ``doc_id``, the class of equal texts, the group of near copies.

    ``text_id`` is the smallest id with the same words in order, ``group_id`` the smallest id of
    all documents linked through similarities of ``threshold`` or more, ``group_size`` their
    number, and ``kept`` is true for exactly one row of each group: the one with ``group_id``.

    Words are split at white space and A-Z count as a-z. Null, empty and blank texts have no
    words and form one class. Shorter texts than ``words`` are compared as a whole. Rows that
    repeat an id are separate documents; one of those with the group's id is kept. Null ids come
    last. An empty table gives an empty result; other columns are not looked at.
    """
    sketches = stored(
        add_columns(docs.select(F.col(id).alias("doc_id"), F.col(text).alias("__text")), "__text",
                    _sketch(words, bands, rows), "hi long, lo long, bands array<long>, grams array<int>", drop=("__text",))
        .withColumn("row", F.monotonically_increasing_id()), "sketches")
    texts = stored(sketches.groupBy("hi", "lo").agg(F.min("row").alias("row")), "texts")
    labels = linked_groups(sketches.join(texts.select("row"), "row", "left_semi"), threshold)
    classes = (texts.join(labels.withColumnRenamed("node", "row"), "row")
               .select("hi", "lo", "label", F.col("row").alias("text_row")))
    members = stored(sketches.select("doc_id", "row", "hi", "lo").join(classes, ["hi", "lo"])
                     .select("doc_id", "row", "label", "text_row"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first")
    groups = members.groupBy("label").agg(first, F.count("*").alias("group_size"))
    copies = members.groupBy("text_row").agg(F.min("doc_id").alias("text_id"))
    return (members.join(groups, "label").join(copies, "text_row")
            .select("doc_id", "text_id", F.col("first.doc_id").alias("group_id"), "group_size",
                    (F.col("row") == F.col("first.row")).alias("kept"), "row"))


def similar_pairs(pairs: DataFrame, grams: DataFrame, threshold: float) -> DataFrame:
    """``pairs`` (``a``, ``b``) with ``similar``: whether the similarity of their texts reaches ``threshold``."""
    both = F.size(F.array_intersect("grams", "others"))
    return (pairs.join(grams.select(F.col("row").alias("a"), "grams"), "a")
            .join(grams.select(F.col("row").alias("b"), F.col("grams").alias("others")), "b")
            .withColumn("similar", both >= threshold * (F.size("grams") + F.size("others") - both)).drop("grams", "others"))


def linked_groups(texts: DataFrame, threshold: float) -> DataFrame:
    """``node, label`` for every text (``row``, ``bands``, ``grams``): the least row that links lead to.

    Comparing with hubs joins most of each group at a cost in proportion to its size. Every pair of
    a bucket whose texts are then still in different groups is compared directly, so no link
    between groups is lost. The largest group of a bucket is never paired with itself.
    """
    placed = texts.select("row", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    placed = stored(placed.join(shared, "bucket"), "buckets")
    met = placed.groupBy("row").agg(F.sum("members").alias("met"))
    active = stored(placed.select("bucket", "row").join(met, "row"), "buckets")
    grams = stored(texts.join(met.select("row"), "row", "left_semi").select("row", "grams"), "grams")
    tried = texts.sparkSession.createDataFrame([], "a long, b long, similar boolean")
    while True:
        hubs = active.groupBy("bucket").agg(F.max(F.struct("met", "row")).alias("hub"), F.count("*").alias("left"))
        active = active.join(hubs.where("left > 1").select("bucket", F.col("hub.row").alias("hub")), "bucket").where("row <> hub")
        active = stored(active, "buckets")
        pairs = active.select(F.col("row").alias("a"), F.col("hub").alias("b")).distinct()
        compared = stored(similar_pairs(pairs, grams, threshold), "compared")
        tried = tried.union(compared)
        found = compared.where("similar")
        if found.isEmpty():
            break
        active = (active.join(found.select(F.col("a").alias("row"), F.col("b").alias("hub")), ["row", "hub"], "left_anti")
                  .select("bucket", "row", "met"))
    linked = components(tried.where("similar"))
    labels = stored(texts.select(F.col("row").alias("node")).join(linked, "node", "left")
                    .select("node", F.coalesce("label", "node").alias("label")), "labels")
    between = links_between(placed.where("members > 2").select("bucket", F.col("row").alias("node")).join(labels, "node"),
                            tried, grams, threshold)
    if between.isEmpty():
        return labels
    merged = components(between).select(F.col("node").alias("label"), F.col("label").alias("least"))
    return labels.join(merged, "label", "left").select("node", F.coalesce("least", "label").alias("label"))


def shared_sizes(nodes: DataFrame, grams: DataFrame) -> DataFrame:
    """``node, size, common``: how many shingles each text has, and how many that another of ``nodes`` has too."""
    inside = grams.withColumnRenamed("row", "node").join(nodes.distinct(), "node", "left_semi")
    own = (inside.select("node", F.explode("grams").alias("gram"))
           .groupBy("gram").agg(F.min("node").alias("node"), F.count("*").alias("texts")).where("texts = 1")
           .groupBy("node").agg(F.count("*").alias("own")))
    return (inside.select("node", F.size("grams").alias("size")).join(own, "node", "left")
            .select("node", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common")))


def links_between(members: DataFrame, tried: DataFrame, grams: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` between the groups that still meet in a bucket of ``members`` (``bucket, node, label``).

    Two texts share at most the shingles that neither has alone. Pairs for which that is too few
    can't be similar and are never made; this spares most texts at the edge of a large group.
    """
    main = (members.groupBy("bucket", "label").agg(F.count("*").alias("n"))
            .groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("main"), F.count("*").alias("groups"))
            .where("groups > 1").select("bucket", F.col("main.label").alias("main")))
    members = stored(members.join(main, "bucket"), "mixed-buckets")
    for _ in range(2):  # texts that go leave others with more shingles of their own
        sizes = shared_sizes(members.select("node"), grams).where(F.col("common") >= threshold * F.col("size"))
        members = stored(members.select("bucket", "node", "label", "main").join(sizes, "node"), "mixed-buckets")
    members = members.join(members.groupBy("node").agg(F.collect_set("bucket").alias("buckets")), "node")
    rest = members.where("label <> main").select("bucket", *[F.col(c).alias("one_" + c) for c in ("node", "label", "size", "common", "buckets")])
    most = F.least("one_common", "common")
    first = F.array_min(F.array_intersect("one_buckets", "buckets"))  # a pair is made once, however often it meets
    pairs = (rest.join(members, "bucket").where("one_label <> label and (label = main or one_node < node)")
             .where((most >= threshold * (F.col("one_size") + F.col("size") - most)) & (first == F.col("bucket")))
             .select(F.col("one_node").alias("a"), F.col("node").alias("b"), "one_label", "label"))
    known = tried.select("a", "b").union(tried.select("b", "a"))
    return stored(similar_pairs(pairs.join(known, ["a", "b"], "left_anti"), grams, threshold).where("similar")
                  .select(F.col("one_label").alias("a"), F.col("label").alias("b")).distinct(), "links")
