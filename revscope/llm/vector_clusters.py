"""Exact k-means over vectors of whole numbers, with bounds from Ptolemy's inequality.

For a vector x, a centroid c and two pivots p and q, Ptolemy's inequality gives

    |x - c| >= | |x - p| |c - q| - |x - q| |c - p| | / |p - q|.

The distances of every vector to a few fixed pairs of pivots are stored once,
so each turn bounds its distance to every centroid from below without reading
its components. Bounds are lowered by more than the rounding error. Centroids
that may still be the nearest are measured in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.scratch import Scratch
from revscope.llm.text_bytes import id_and

PAIRS = 8
AT_ONCE = 4096
#: Components up to this size keep every squared distance within 64 bits for vectors of up to 128 components.
LARGEST = 1 << 27


def _measure(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The squared distance of each vector to the point of its row, or to the only point."""
    away = vectors - points
    return np.einsum("ij,ij->i", away, away)


class Centroids:
    """Centroids with their distances to the pivots; pivots 0 and 1 are a pair, 2 and 3 the next."""

    def __init__(self, places: np.ndarray, pivots: np.ndarray):
        self.places, self.pivots = places, pivots
        self.away = self.to_pivots(places)
        self.between = np.sqrt(_measure(pivots[::2], pivots[1::2]).astype(float))

    def to_pivots(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.stack([_measure(vectors, p) for p in self.pivots], 1).astype(float)) if len(self.pivots) else np.zeros((len(vectors), 0))

    def bounds(self, away: np.ndarray) -> np.ndarray:
        """A lower bound of each vector's squared distance to each centroid."""
        low = np.zeros((len(away), len(self.places)))
        for pair, between in enumerate(self.between):
            one = away[:, 2 * pair, None] * self.away[:, 2 * pair + 1]
            two = away[:, 2 * pair + 1, None] * self.away[:, 2 * pair]
            np.maximum(low, (np.abs(one - two) - (one + two) * 1e-14) / between, out=low)
        return low * low * (1 - 1e-12)

    def nearest(self, vectors: np.ndarray, away: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, squared distance) of each vector's nearest centroid; ties go to the smaller number."""
        low = self.bounds(away)
        number = low.argmin(1)
        best = _measure(vectors, self.places[number])
        for k, place in enumerate(self.places):
            rows = np.flatnonzero((low[:, k] <= best) & (number != k))
            found = _measure(vectors[rows], place)
            closer = (found < best[rows]) | ((found == best[rows]) & (k < number[rows]))
            rows, found = rows[closer], found[closer]
            number[rows], best[rows] = k, found
        return number, best


def _whole(vectors: np.ndarray) -> np.ndarray:
    if len(vectors) and np.abs(vectors).max() > LARGEST:
        raise ValueError(f"a component is larger than {LARGEST}")
    return vectors.astype(np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _pivots(places: np.ndarray) -> np.ndarray:
    """Pairs of different vectors out of the first centroids."""
    different = np.unique(places, axis=0, return_index=True)[1]
    few = np.sort(different)[:2 * PAIRS]
    return places[few[:len(few) // 2 * 2]]


def clusters(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, width: int = 64, scale: int = 256,
             id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Each vector's cluster, and the clusters.

    The first table has (id, cluster, distance), distance being squared; the
    second (cluster, centroid, inertia), inertia summing the distances.

    A component x counts as floor(scale * x). Only vectors of `width`
    components take part, none of them null, NaN or infinite; one beyond
    LARGEST raises an error. The first centroids are the k vectors with the
    smallest SHA-256 of "<seed>:<id>"; ties go by the vectors. Each round moves
    every centroid to the mean of its vectors, rounded down; a centroid without
    vectors stays. Repeated rows are vectors of their own; rows without an id
    take part after all others in the choice of centroids. With fewer than k
    vectors there are fewer clusters, with none both tables are empty. Other
    columns are not read.

    Only k centroids, and the sums for them, pass through the driver.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vector-clusters")
    vector = F.col(vector_column)
    sound = (F.size(vector) == width) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(vector.isNotNull() & sound).select(
        F.col(id_column).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(digest.asc_nulls_last(), "v").limit(k).select("v").toPandas()["v"]
    places = _whole(np.array(first.tolist(), float).reshape(-1, width))
    start = Centroids(places, _pivots(places))

    def describe(batches):
        for batch in batches:
            found = _whole(_matrix(batch.column("v"), width))
            away = start.to_pivots(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.FixedSizeListArray.from_arrays(pa.array(found.astype(np.int32).ravel()), width).cast(pa.list_(pa.int32())),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * away.shape[1], pa.int32()), pa.array(away.ravel()))],
                ["id", "v", "away"])

    stored = scratch.save(rows.mapInArrow(describe, id_and(rows, "v array<int>, away array<double>")), "vectors")

    def pieces(batches):
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                yield part, _matrix(part.column("v"), width).astype(np.int64), _matrix(part.column("away"), len(start.pivots)) if len(
                    start.pivots) else np.zeros((len(part), 0))

    for _ in range(rounds if len(places) else 0):
        now = Centroids(places, start.pivots)

        def add_up(batches, now=now):
            sums, counts = np.zeros_like(now.places), np.zeros(len(now.places), np.int64)
            for _, found, away in pieces(batches):
                number, _ = now.nearest(found, away)
                order = np.argsort(number, kind="stable")
                some, begin = np.unique(number[order], return_index=True)
                sums[some] += np.add.reduceat(found[order], begin)
                counts += np.bincount(number, minlength=len(counts))
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([[*sums[c], counts[c]] for c in some], pa.list_(pa.int64()))],
                                             ["cluster", "sums"])

        total = (stored.select("v", "away").mapInArrow(add_up, "cluster long, sums array<long>")
                 .select("cluster", F.posexplode("sums").alias("place", "part"))
                 .groupBy("cluster", "place").agg(F.sum("part").alias("total")).toPandas())
        table = np.zeros((len(places), width + 1), np.int64)
        table[total["cluster"], total["place"]] = total["total"]
        some = table[:, -1] > 0
        places = places.copy()
        places[some] = table[some, :-1] // table[some, -1:]

    last = Centroids(places, start.pivots)

    def assign(batches):
        for part, found, away in pieces(batches):
            number, best = last.nearest(found, away)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(number.astype(np.int32)), pa.array(best)], ["id", "cluster", "distance"])

    assigned = scratch.save(stored.mapInArrow(assign, id_and(stored, "cluster int, distance long")), "assigned")
    scratch.drop("vectors")
    made = spark.createDataFrame([(i, row) for i, row in enumerate(places.tolist())], "cluster int, centroid array<long>")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia"))
    made = made.join(inertia, "cluster", "left").select("cluster", "centroid", F.coalesce("inertia", F.lit(0)).alias("inertia"))
    return assigned.withColumnRenamed("id", id_column), made
