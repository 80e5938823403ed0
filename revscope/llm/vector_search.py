"""Exact search for the vectors with the highest inner products, by two cover trees.

A node of a cover tree has a centre and a radius that covers its vectors; the
centres below it are picked farthest first, so they lie at least as far apart
as their radii. Queries are indexed in one tree, a block of candidates in
another. For query centre q with radius r and candidate centre c with radius s,
no inner product between the two nodes exceeds q.c + |q|s + |c|r + rs. A pair of
nodes is skipped when that is below the worst kth score of the query node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.llm.text_bytes import spread

FAN_OUT, LEAF = 8, 256
QUERIES_AT_ONCE, CANDIDATES_AT_ONCE = 1 << 15, 1 << 14


class Node:
    """A node over `rows` of the vectors that its tree was built from, the centre first."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        here = vectors[rows]
        self.rows, self.centre = rows, here[0]
        away = ((here - self.centre) ** 2).sum(1)
        self.radius, self.norm, self.below = float(np.sqrt(away.max())), float(np.linalg.norm(self.centre)), []
        if len(rows) > LEAF and self.radius > 0:
            nearest, centres = np.zeros(len(rows), np.int64), [0]
            while len(centres) < FAN_OUT and away.max() > 0:
                centres.append(int(away.argmax()))
                new = ((here - here[centres[-1]]) ** 2).sum(1)
                nearest[new < away] = len(centres) - 1
                away = np.minimum(away, new)
            for k, centre in enumerate(centres):
                others = np.flatnonzero(nearest == k)
                self.below.append(Node(vectors, rows[np.concatenate([[centre], others[others != centre]])]))

    def bound(self, other: Node) -> float:
        """No inner product between the two nodes' vectors is higher, rounding included."""
        reach = self.norm * other.radius + other.norm * self.radius + self.radius * other.radius
        return float(self.centre @ other.centre) + reach * (1 + 1e-9) + 1e-3


class Best:
    """The k best (score, id) so far of each query, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.tree = Node(vectors, np.arange(len(ids))) if len(ids) else None

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take a block of candidates into account."""
        if not len(ids) or self.tree is None:
            return
        other = Node(vectors, np.arange(len(ids)))
        pairs = [(self.tree, other)]
        while pairs:
            mine, theirs = pairs.pop()
            if mine.bound(theirs) < self.scores[mine.rows, -1].min():
                continue
            if mine.below and (not theirs.below or mine.radius >= theirs.radius):
                pairs += [(node, theirs) for node in mine.below]
            elif theirs.below:
                pairs += sorted(((mine, node) for node in theirs.below), key=lambda p: float(mine.centre @ p[1].centre))
            else:
                self._compare(mine.rows, ids[theirs.rows], vectors[theirs.rows])

    def _compare(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors[rows] @ vectors.T
        scores[self.ids[rows][:, None] == ids] = -np.inf
        some = (scores >= self.scores[rows, -1:]).any(0)
        scores = np.hstack([self.scores[rows], scores[:, some]])
        found = np.hstack([self.found[rows], np.broadcast_to(ids[some], (len(rows), int(some.sum())))])
        order = np.lexsort((found, -scores))[:, :self.k]
        self.scores[rows], self.found[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of whole numbers; shorter ones are filled up with 0."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), sizes), spread(np.zeros(len(sizes), np.int64), sizes)] = column.flatten().to_numpy()
    return out


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, id, score): each query's k best rows but its own, from rank 1.

    A component x counts as floor(scale * x). Ties go to the smaller id. Rows
    whose id or vector is null, or whose vector has a null, infinite or NaN
    component, take no part; vectors of different lengths are compared as if
    the shorter one ended in zeros. With fewer than k other rows, all are
    returned. Rows that repeat a query's id count as the query's own, and the
    smallest of their vectors, component by component, is searched for.
    Components so large that a score could pass 2**53 raise an error.

    Every task holds at most QUERIES_AT_ONCE queries; more are searched in
    turns over all candidates. Scores among the queries themselves give each a
    first bound, so tasks return few rows that are not among the best.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & vector.isNotNull() & sound)
    rows = rows.select(F.col(id_column).cast("long").alias("id"), whole.alias("v"), is_query.alias("asks"))
    width, count, largest = (x or 0 for x in rows.agg(
        F.max(F.size("v")), F.count_if("asks"), F.max(F.array_max(F.transform("v", F.abs)))).first())
    if largest**2 * width >= 1 << 53:
        raise ValueError(f"components of up to {largest:.0f} give scores beyond 2**53, which are not exact")
    queries, rows = rows.where("asks").drop("asks"), rows.drop("asks")
    turns = -(-count // QUERIES_AT_ONCE)
    found = []
    for turn in range(max(turns, 1)):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(max(turns, 1))) == turn).groupBy("id").agg(F.min("v").alias("v")).toArrow().combine_chunks()
        ids = part.column("id").to_numpy().astype(np.int64)
        held = _matrix(part.column("v").combine_chunks(), width) if len(part) else np.zeros((0, width))
        best = Best(ids, held, k)
        best.search(ids, held)
        given = spark.sparkContext.broadcast((ids, held, best.scores[:, -1]))
        found.append(rows.mapInArrow(_searcher(given, width, k), "query_id long, id long, score long"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def _searcher(given, width: int, k: int):
    def run(batches):
        ids, held, least = given.value
        best = Best(ids, held, k)
        best.scores[:] = least[:, None] - 0.5
        waiting, size = [], 0

        def search():
            best.search(np.concatenate([i for i, _ in waiting]), np.concatenate([v for _, v in waiting]))

        for batch in batches:
            if len(batch):
                waiting.append((batch.column("id").to_numpy().astype(np.int64), _matrix(batch.column("v"), width)))
                size += len(batch)
            if size >= CANDIDATES_AT_ONCE:
                search()
                waiting, size = [], 0
        if waiting:
            search()
        row, place = np.nonzero((best.found < np.iinfo(np.int64).max) & (best.scores > -np.inf))
        yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(best.found[row, place]),
                                          pa.array(best.scores[row, place].astype(np.int64))], ["query_id", "id", "score"])
    return run
