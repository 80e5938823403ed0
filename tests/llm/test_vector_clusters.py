"""Clusters of small made-up vectors against a plain k-means in whole numbers."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from revscope.llm import vector_clusters


def plain(rows, k, rounds, width):
    vectors = [(i, np.floor(np.array(v, float) * 256).astype(int)) for i, v in rows
               if v and len(v) == width and None not in v and np.isfinite(v).all()]
    places = [v for _, v in sorted(vectors, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1].tolist()))[:k]]
    for turn in range(rounds + 1):
        nearest = [min((int(((v - c) ** 2).sum()), j) for j, c in enumerate(places)) for _, v in vectors]
        for j in range(len(places) if turn < rounds else 0):
            own = [v for (_, v), (_, number) in zip(vectors, nearest) if number == j]
            places[j] = np.array([int(x) // len(own) for x in sum(own)]) if own else places[j]
    return sorted((i, j, d) for (i, _), (d, j) in zip(vectors, nearest)), [p.tolist() for p in places]


@pytest.mark.parametrize("rows, k", [(400, 12), (5, 12), (1, 3)])
def test_matches_plain_k_means(spark, rows, k):
    draw = np.random.default_rng(rows)
    table = [(i, (draw.normal(0, 0.2, 6) + i % 5 * (i % 3)).astype(np.float32).tolist()) for i in range(rows)]
    table += [(0, table[0][1]), (7000, None), (7001, [1.0] * 5), (7002, [float("nan")] * 6), (7003, [float("inf")] * 6), (7004, [None] * 6)]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("clash"))
    assigned, made = vector_clusters.clusters(vectors, k=k, width=6)
    want, places = plain(table, k, 5, 6)
    assert sorted(map(tuple, assigned.collect())) == want
    made = made.orderBy("cluster").collect()
    assert [r.centroid for r in made] == places
    assert [r.inertia for r in made] == [sum(d for _, c, d in want if c == j) for j in range(len(places))]


def test_bounds_never_exceed_distances():
    draw = np.random.default_rng(2)
    vectors, places = draw.integers(-1000, 1000, (500, 4)), draw.integers(-1000, 1000, (20, 4))
    vectors[:20] = places
    given = vector_clusters.Centroids(places, places[:6])
    exact = ((vectors[:, None] - places) ** 2).sum(2)
    bounds = given.bounds(given.to_pivots(vectors))
    assert (bounds <= exact).all() and (bounds > 0).mean() > 0.9


def test_empty_table_and_huge_components(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert [t.collect() for t in vector_clusters.clusters(empty)] == [[], []]
    with pytest.raises(Exception, match="larger than"):
        vector_clusters.clusters(spark.createDataFrame([(1, [1e30])], "vec_id long, embedding array<float>"), width=1)
