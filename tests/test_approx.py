"""Estimates stay within their stated error bounds."""

import random
from collections import Counter

import pytest

from revscope.operators import approx


def test_frequent_cities(spark):
    rnd = random.Random(3)
    cities = [f"c{int(rnd.paretovariate(1.2)) % 400}" for _ in range(20000)] + [None] * 1500
    df = spark.createDataFrame([(c,) for c in cities], "city string").repartition(6)
    exact = Counter(cities)
    got = [(r.city, r.approx_count) for r in approx.frequent_cities(df, k=10).collect()]
    assert got == sorted(exact.items(), key=lambda x: (-x[1], x[0] is None, x[0] or ""))[:10]


def test_median_and_distinct(spark):
    rows = [("A", float(s)) for s in [1, 2, 3, 4, 5, 5, 5]] + [("B", float("nan")), ("B", 2.0), (None, 4.0),
                                                                ("C", None)]
    df = spark.createDataFrame(rows, "city string, review_stars float")
    got = {r.city: (r.median_stars, r.rated) for r in approx.approx_median_review_stars_by_city(df).collect()}
    assert got == {"A": (4.0, 7), "B": (2.0, 1), None: (4.0, 1)}
    names = spark.createDataFrame([(f"n{i % 300}", f"c{i % 20}") for i in range(3000)] + [(None, None)],
                                  "name string, city string")
    r = approx.approx_distinct_names_cities(names).first()
    assert abs(r.distinct_names - 300) <= 15 and abs(r.distinct_cities - 20) <= 1


def _prepared_rows(data_root, scale):
    from revscope.plans.sql_fragments import PREPARED_WITH_IDS
    from tests.helpers import duck_rows
    return duck_rows(f"{data_root}/{scale}", f"SELECT name, city, review_stars FROM {PREPARED_WITH_IDS}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_on_stored_tables_within_bounds(spark, data_root, scale):
    from revscope.plans import approx as jobs
    rows = _prepared_rows(data_root, scale)
    n = len(rows)
    # Distinct names and cities within 5%.
    d = jobs.approx_distinct_names_cities(spark, f"{data_root}/{scale}").first()
    names = {r[0] for r in rows if r[0] is not None}
    cities = {r[1] for r in rows if r[1] is not None}
    assert abs(d.distinct_names - len(names)) <= max(1, round(0.05 * len(names)))
    assert abs(d.distinct_cities - len(cities)) <= max(1, round(0.05 * len(cities)))
    # Frequent cities within 1% of n, and the right set up to 2% of n.
    exact = {}
    for r in rows:
        exact[r[1]] = exact.get(r[1], 0) + 1
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    top = {r.city: r.approx_count for r in jobs.approx_top_cities_by_rows(spark, f"{data_root}/{scale}").collect()}
    for c, est in top.items():
        assert abs(est - exact[c]) <= 0.01 * n and exact[c] >= tenth - 0.02 * n
    for c, cnt in exact.items():
        if cnt > tenth + 0.02 * n:
            assert c in top
    # Medians within the rank bound.
    stars = {}
    for r in rows:
        if r[2] is not None and r[2] != "NaN":
            stars.setdefault(r[1], []).append(r[2])
    med = {r.city: r for r in jobs.approx_median_review_stars_by_city(spark, f"{data_root}/{scale}").collect()}
    assert set(med) == set(stars)
    for c, vals in stars.items():
        vals.sort()
        m = len(vals)
        assert med[c].rated == m
        ranks = [i + 1 for i, v in enumerate(vals) if v == pytest.approx(med[c].median_stars)]
        assert any(abs(rk - m / 2) <= 0.01 * m + 1 for rk in ranks)
