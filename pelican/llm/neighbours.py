"""Approximate nearest neighbours by cosine, through partitions that a classifier has learned.

A bounded sample of vectors is linked to its nearest neighbours, and that graph is cut into parts
of equal size which keep neighbours together. A small classifier learns in which parts a vector's
neighbours lie. It puts every vector of the table into its most probable part, and sends a query to
as many of the most probable parts as it takes to reach a given probability. There the query meets
all vectors, in blocks of bounded size, and they are ranked by their exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .stored import stored


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """Indexes of the nearest other rows of every row; ``vectors`` have length 1."""
    out = np.empty((len(vectors), neighbours), np.int64)
    for start in range(0, len(vectors), 500):
        near = vectors[start:start + 500] @ vectors.T
        near[np.arange(len(near)), start + np.arange(len(near))] = -np.inf
        out[start:start + 500] = np.argpartition(-near, neighbours - 1, axis=1)[:, :neighbours]
    return out


def balanced_parts(graph: np.ndarray, halvings: int, seed: int = 0) -> np.ndarray:
    """Cut a neighbour graph into ``2 ** halvings`` parts whose sizes differ by one at most.

    Each part is halved at the median of a random value per node that has been averaged over
    neighbours again and again: what remains varies slowly along the links, so few links are cut.
    """
    rng, part = np.random.default_rng(seed), np.zeros(len(graph), np.int64)
    for _ in range(halvings):
        value = rng.standard_normal(len(graph))
        inside = part[graph] == part[:, None]
        links = np.maximum(inside.sum(1), 1)
        sizes = np.bincount(part)
        for _ in range(60):
            value = 0.5 * value + 0.5 * (value[graph] * inside).sum(1) / links
            value -= (np.bincount(part, value) / sizes)[part]
            value /= np.sqrt(np.bincount(part, value * value) / sizes + 1e-30)[part]
        order = np.lexsort((value, part))
        place = np.arange(len(graph)) - (np.cumsum(sizes) - sizes)[part[order]]
        half = np.empty(len(graph), np.int64)
        half[order] = place >= (sizes[part[order]] + 1) // 2
        part = 2 * part + half
    return part


class Router:
    """Softmax over the parts from one hidden layer, fitted to where each vector's neighbours lie."""

    def __init__(self, vectors: np.ndarray, target: np.ndarray, hidden: int = 128, steps: int = 400, seed: int = 0):
        rng = np.random.default_rng(seed)
        sizes = [(vectors.shape[1], hidden), (hidden, target.shape[1])]
        self.weights = [rng.standard_normal(size).astype(np.float32) / np.sqrt(size[0]) * 2 for size in sizes]
        mean, spread = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(vectors), min(1024, len(vectors)))
            x, y = vectors[rows], target[rows]
            inner = np.maximum(x @ self.weights[0], 0)
            error = (self._softmax(inner @ self.weights[1]) - y) / len(rows)
            slopes = [x.T @ ((error @ self.weights[1].T) * (inner > 0)), inner.T @ error]
            for w, slope, m, s in zip(self.weights, slopes, mean, spread):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope * slope - s)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(1, keepdims=True))
        return x / x.sum(1, keepdims=True)

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return self._softmax(np.maximum(vectors @ self.weights[0], 0) @ self.weights[1])


def halvings_for(rows: int, sampled: int) -> int:
    """How often to halve: 32 parts or more, of about 50,000 rows; each with 20 sampled rows to learn from."""
    return max(0, min(max(5, (rows // 50_000).bit_length()), (sampled // 20).bit_length() - 1))


def learn_router(sample: np.ndarray, halvings: int, neighbours: int = 20) -> Router | None:
    """A router for ``2 ** halvings`` parts, or None for a single part."""
    if halvings < 1:
        return None
    neighbours = min(neighbours, len(sample) - 1)
    unit = (sample / np.linalg.norm(sample, axis=1, keepdims=True)).astype(np.float32)
    graph = neighbour_graph(unit, neighbours)
    part = balanced_parts(graph, halvings)
    target = np.zeros((len(unit), 2**halvings), np.float32)
    np.add.at(target, (np.repeat(np.arange(len(unit)), neighbours + 1), part[np.column_stack([np.arange(len(unit)), graph])].ravel()), 1)
    return Router(unit, target / (neighbours + 1))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id: str = "vec_id", vector: str = "embedding",
            reach: float = 0.93, sample: int = 10_000, block: int = 8_000) -> DataFrame:
    """The ``k`` nearest rows found for every query: ``query_id, rank, <id>, score``.

    ``score`` is the cosine in double precision. Ranks count from 1, ties go to the smaller id, and
    a row with the query's own id is no candidate. Every row is indexed; only the router is fitted
    to a ``sample`` of that many distinct vectors. Queries with one id are one query, with the vector
    that comes first in order. Vectors that
    are null, zero or hold a null or non-finite component take no part, nor do those whose length
    isn't the most common one. Null ids take no part either. Empty tables give an empty result.
    """
    ship_package(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        return (df.where(F.col(id).isNotNull()).select(F.col(id).alias("id"), values.alias("v"))
                .where(F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)))

    # Copies of a vector: only the k + 1 smallest ids can ever be among the k nearest of a query.
    first = Window.partitionBy("v").orderBy("id")
    few = usable(vectors).distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    base = stored(few.groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    common = base.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, rows = (common["size"], common["count"]) if common else (0, 0)
    base = base.where(F.size("v") == size)
    picked = base.orderBy(F.xxhash64("v"), "v").limit(sample).select("v").toArrow()["v"]
    halvings = halvings_for(rows, len(picked))
    router, parts = learn_router(_matrix(picked), halvings) if rows else None, 2**halvings
    sent = vectors.sparkSession.sparkContext.broadcast(router)

    def route(share: float, spread: bool):
        def work(batches):
            for batch in batches:
                if not len(batch):
                    continue
                v = _matrix(batch.column(1))
                chance = sent.value.probabilities((v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32)) if sent.value else np.ones((len(v), 1))
                order = np.argsort(-chance, axis=1, kind="stable")
                before = np.cumsum(np.take_along_axis(chance, order, 1), axis=1) - np.take_along_axis(chance, order, 1)
                take = before < share if spread else before < 0
                take[:, 0] = True
                row, place = np.nonzero(take)
                rows = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(order[row, place].astype(np.int32))], names=[*batch.schema.names, "part"])
        return work

    id_type = vectors.schema[id].dataType.simpleString()
    blocks = max(1, -(-rows // (parts * block)))
    asked = usable(queries).where(F.size("v") == size).groupBy("id").agg(F.min("v").alias("v"))
    sought = stored(asked.mapInArrow(route(reach, True), f"id {id_type}, v array<double>, part int"), "queries")
    # A part's vectors are copied once per block of the queries that come to it, and dropped if none does.
    asking = sought.groupBy("part").agg(F.ceil(F.count("*") / block).cast("int").alias("query_blocks"))  # one row per part
    placed = (base.select("ids", "v").mapInArrow(route(0, False), f"ids array<{id_type}>, v array<double>, part int")
              .withColumn("block", F.pmod(F.xxhash64("v"), F.lit(blocks)).cast("int"))
              .join(F.broadcast(asking), "part")
              .withColumn("of", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1))).drop("query_blocks"))
    sought = (sought.join(F.broadcast(asking), "part")
              .withColumn("of", F.pmod(F.xxhash64("id"), F.col("query_blocks")).cast("int")).drop("query_blocks")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(left) and len(right):
            q, v, ids = _matrix(left["v"]), _matrix(right["v"]), right["ids"].to_pylist()
            q_size, v_size, own = np.linalg.norm(q, axis=1), np.linalg.norm(v, axis=1), left["id"].to_pylist()
            least = np.array([i[0] for i in ids])
            for start in range(0, len(q), 256):
                near = (q[start:start + 256] @ v.T) / v_size
                for i, row in enumerate(near, start):
                    # All rows as near as the (k + 1)th, a rounding error allowed for; then exactly.
                    edge = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else -np.inf
                    at = np.flatnonzero(row >= edge - 1e-9 * q_size[i])
                    score = np.array([np.dot(q[i], v[j]) for j in at]) / (q_size[i] * v_size[at])
                    best = [(own[i], other, float(score[j])) for j in np.lexsort((least[at], -score)) for other in ids[at[j]] if other != own[i]]
                    found += sorted(best, key=lambda x: (-x[2], x[1]))[:k]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], left["id"].type), "id": pa.array(columns[1], left["id"].type), "score": pa.array(columns[2], pa.float64())})

    keys = ["part", "block", "of"]
    met = sought.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(rank, f"query_id {id_type}, id {id_type}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id), "score"))
