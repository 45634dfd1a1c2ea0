"""Exact search for the vectors with the greatest inner product, through an index of pivot distances.

An extra coordinate gives all vectors the same length, so the greatest inner product is
the smallest distance. The index keeps each vector under its nearest pivot, sorted by the distance
to it: rings around the pivots. By the triangle inequality no vector of a ring can be nearer to a query
than the ring's distance from the query's own, so a ring is skipped as soon as a query has enough
better neighbours. A query starts with what lies in its own ring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .common import read_table, saved, slices
from .whitening import matrix, on_grid

PIVOTS = 64
# Pivots are chosen among about this many vectors.
PIVOT_SAMPLE = 10_000
RING_ROWS = 512
# Numbers sent to every task at a time: the coordinates of at most so many queries.
QUERY_NUMBERS = 2_000_000
# Distances are compared with this relative slack, so that rounding never hides a neighbour.
SLACK = 1e-9


def squared(x: np.ndarray) -> np.ndarray:
    return np.square(x.astype(float)).sum(axis=1)


def products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products of whole-number vectors: as doubles while these can hold them, else as longs."""
    if largest < 2.0 ** 52:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


class Pivots:
    """Distances to fixed points, in the space with one more coordinate; ``largest`` is the greatest squared length."""

    def __init__(self, sample: np.ndarray, largest: float):
        self.largest = largest
        self.points = self.lifted(sample)

    def lifted(self, x: np.ndarray) -> np.ndarray:
        return np.c_[x, np.sqrt(np.maximum(self.largest - squared(x), 0))]

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        d = squared(lifted)[:, None] + squared(self.points) - 2 * lifted @ self.points.T
        return np.sqrt(np.maximum(d, 0))


def build_index(points: DataFrame, n_pivots: int) -> tuple[DataFrame, Pivots]:
    """``points`` (``vec_id``, ``x``) with ``pivot`` and ``distance``, saved in that order; pivots are chosen by hash."""
    largest = points.agg(F.max(F.aggregate("x", F.lit(0.0), lambda s, v: s + v.cast("double") * v))).first()[0] or 0.0
    one_in = F.lit(points.count() // PIVOT_SAMPLE + 1)
    sample = points.select("x").filter(F.pmod(F.xxhash64("x"), one_in) == 0).distinct()
    chosen = sample.orderBy(F.xxhash64(F.lit("pivot"), "x"), "x").limit(n_pivots).collect() or points.select("x").take(1)
    pivots = Pivots(np.array([r.x for r in chosen] or [[0]]), largest)

    def place(batches):
        for batch in slices(batches, 1024):
            d = pivots.distances(pivots.lifted(matrix(batch.column("x"))))
            nearest = d.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32()), pa.array(d[np.arange(len(d)), nearest])],
                                             names=["vec_id", "x", "pivot", "distance"])

    placed = points.select("vec_id", "x").mapInArrow(place, "vec_id bigint, x array<bigint>, pivot int, distance double")
    # The id is part of the order, so copies of one vector spread over tasks.
    order = ["pivot", "distance", "vec_id"]
    return saved(placed.repartitionByRange(*order).sortWithinPartitions(*order), "pivot-index"), pivots


def rings(batches: Iterator[pa.RecordBatch]):
    """Neighbours in the index: ``pivot``, least and greatest distance, ids and vectors."""
    for batch in slices(batches, RING_ROWS):
        pivot = batch.column("pivot").to_numpy()
        starts = np.flatnonzero(np.r_[True, pivot[1:] != pivot[:-1]])
        for start, end in zip(starts, [*starts[1:], len(pivot)]):
            part = batch.slice(start, end - start)
            distance = part.column("distance").to_numpy()
            yield pivot[start], distance.min(), distance.max(), part.column("vec_id").to_numpy(), matrix(part.column("x"))


class Best:
    """The ``k`` best rows found so far for each of ``n`` queries, ties to the smaller id."""

    def __init__(self, n: int, k: int, floor: np.ndarray):
        self.k, self.floor = k, floor.copy()
        self.rows = [np.zeros(0, np.int64)] * 3

    def add(self, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        query, score, vec_id = (np.r_[a, b] for a, b in zip(self.rows, (query, score, vec_id)))
        order = np.lexsort((vec_id, -score, query))
        query, score, vec_id = query[order], score[order], vec_id[order]
        first = np.maximum.accumulate(np.where(np.r_[True, query[1:] != query[:-1]], np.arange(len(query)), 0))
        rank = np.arange(len(query)) - first
        last = rank == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])
        keep = rank < self.k
        self.rows = [query[keep], score[keep], vec_id[keep]]


LOWEST = np.iinfo(np.int64).min


def with_first_bound(index: DataFrame, every: int, k: int, largest: float) -> DataFrame:
    """The queries, each with the score of the ``k``-th best in its own ring (``floor``)."""
    def run(batches):
        for _, _, _, ids, x in rings(batches):
            at = np.flatnonzero(ids % every == 0)
            if not len(at):
                continue
            scores = products(x[at], x, largest)
            scores[ids[at][:, None] == ids] = LOWEST
            floor = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(at), LOWEST)
            yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(list(x[at]), pa.list_(pa.int64())), pa.array(floor)],
                                             names=["vec_id", "x", "floor"])

    return saved(index.mapInArrow(run, "vec_id bigint, x array<bigint>, floor bigint"), "search-queries")


def search(index: DataFrame, pivots: Pivots, queries: list, k: int) -> DataFrame:
    """Candidates for the ``k`` best of each query from every task: ``query_id``, ``vec_id``, ``score``."""
    shared = index.sparkSession.sparkContext.broadcast(
        (np.array([r.vec_id for r in queries]), np.array([r.x for r in queries]), np.array([r.floor for r in queries])))

    def run(batches):
        query_ids, q, floor = shared.value
        best = Best(len(q), k, floor)
        to_pivots = pivots.distances(np.c_[q, np.zeros(len(q))])
        reach = squared(q) + pivots.largest
        for batch in batches:
            found = list(rings([batch]))
            # Rings nearest to the queries first: their finds let the others be skipped.
            gaps = [np.maximum(np.maximum(low - to_pivots[:, p], to_pivots[:, p] - high), 0) for p, low, high, _, _ in found]
            for i in sorted(range(len(found)), key=lambda i: gaps[i].mean()):
                _, _, _, ids, x = found[i]
                most = (reach - np.square(gaps[i])) / 2 + SLACK * reach
                at = np.flatnonzero(most >= best.floor)
                for part in np.array_split(at, len(at) // 4096 + 1):
                    scores = products(q[part], x, pivots.largest)
                    row, column = np.nonzero((scores >= best.floor[part][:, None]) & (query_ids[part][:, None] != ids))
                    if len(row):
                        best.add(part[row], scores[row, column], ids[column])
        query, score, vec_id = best.rows
        good = score >= best.floor[query]
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[query[good]]), pa.array(vec_id[good]), pa.array(score[good])],
                                         names=["query_id", "vec_id", "score"])

    return index.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")


def most_similar(points: DataFrame, every: int, k: int = 5, n_pivots: int = PIVOTS) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others with the greatest inner product.

    Reads ``vec_id`` and ``x`` (equally long lists of whole numbers); returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, ties to the smaller id. Rows with a query's own id are not its neighbours. Rows that
    repeat an id and a vector count once, an id with several vectors once for each; rows without an id take no
    part. Fewer than ``k`` others: all of them. An empty table gives no rows.

    The index is read once for every two million query numbers, which are sent to all tasks; scores are exact up to 2^63.
    """
    points = saved(points.select(F.col("vec_id").cast("bigint").alias("vec_id"), "x").filter("vec_id IS NOT NULL").distinct(), "vectors")
    index, pivots = build_index(points, n_pivots)
    queries = with_first_bound(index, every, k, pivots.largest)
    size = queries.agg(F.sum(F.size("x"))).first()[0] or 0
    rounds = size // QUERY_NUMBERS + 1
    found = None
    for i in range(rounds):
        some = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == i).collect()
        if some:
            part = saved(search(index, pivots, some, k), "search-results")
            found = part if found is None else found.unionByName(part)
    if found is None:
        return queries.selectExpr("vec_id AS query_id", "0 AS rank", "vec_id", "floor AS score").limit(0)
    by_score = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding, entries rounded down to 1/256."""
    return most_similar(on_grid(read_table(spark, tables_dir, "embeddings"), 256), every=50)
