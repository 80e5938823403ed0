"""Related businesses, ratings corrected for reviewers, and ratings by attribute, against plain Python on small made-up rows."""

import ast
import random
from collections import defaultdict

import numpy as np
import pytest

from revscope import schemas
from revscope.operators.adjusted import adjusted_ratings
from revscope.operators.attributes import attribute_ratings, literal_entries
from revscope.operators.related import related_businesses
from tests import fixtures
from tests.helpers import plan, plans_written


def _related(likes, k):
    fans = defaultdict(set)
    for user, business in likes:
        if user is not None and business is not None:
            fans[business].add(user)
    for one, mine in fans.items():
        found = [(-len(mine & theirs) / len(mine | theirs), -len(mine & theirs), other) for other, theirs in fans.items() if other != one and mine & theirs]
        yield from ((one, rank, other, -n, -share) for rank, (share, n, other) in enumerate(sorted(found)[:k], 1))


@pytest.mark.parametrize("busy_likes,hot_rows", [(1000, 100_000), (12, 100_000), (3, 5)])
def test_related_businesses_match_all_pairs(spark, tmp_out, busy_likes, hot_rows):
    """Users who like nearly everything, many ties, repeated likes and null ids."""
    draw = random.Random(busy_likes)
    likes = [(f"busy{i}", f"b{j}") for i in range(10) for j in range(60) if draw.random() < 0.95 - 0.08 * i]
    likes += [(f"u{draw.randrange(40)}", f"b{min(draw.randrange(60), draw.randrange(60))}") for _ in range(90)]
    likes += [("one", "alone"), (None, "b1"), ("u1", None), (None, "b2")] + likes[:20]
    got = related_businesses(spark.createDataFrame(likes, "user_id string, business_id string"), tmp_out, 4, busy_likes, hot_rows)
    assert sorted(map(tuple, got.collect())) == sorted(_related(likes, 4))


def test_busy_users_are_never_paired_out(spark, tmp_out):
    """However many users like much, only the others' likes are compared pair by pair; lists are compared in many blocks."""
    draw = random.Random(5)
    likes = [(f"busy{i}", f"b{j}") for i in range(20) for j in range(40) if draw.random() < 0.6] + [(f"u{draw.randrange(9)}", f"b{draw.randrange(50)}") for _ in range(40)]
    got = related_businesses(spark.createDataFrame(likes, "user_id string, business_id string"), tmp_out, 3, 10, block_lists=15)
    assert sorted(map(tuple, got.collect())) == sorted(_related(likes, 3))
    assert spark.read.parquet(f"{tmp_out}/counted").groupBy("user_id").count().agg({"count": "max"}).first()[0] <= 10


def test_nothing_is_related_without_likes(spark, tmp_out):
    assert related_businesses(spark.createDataFrame([], "user_id string, business_id string"), tmp_out).collect() == []


def _adjusted(rows, penalty=5.0):
    """The offsets from the whole system of equations."""
    rows = [r for r in rows if r[0] is not None and r[3] is not None and np.isfinite(r[3])]
    at = {key: i for i, key in enumerate(dict.fromkeys([("b", r[1]) for r in rows] + [("u", r[0]) for r in rows]))}
    stars = np.array([r[3] for r in rows], dtype=float)
    held = np.zeros((len(rows), len(at)))
    for i, (user, business, *_) in enumerate(rows):
        held[i, at["b", business]] = held[i, at["u", user]] = 1
    offsets = np.linalg.solve(held.T @ held + penalty * np.eye(len(at)), held.T @ (stars - stars.mean()))
    return {b: (held[:, i].sum(), stars[held[:, i] > 0].mean(), stars.mean() + offsets[i]) for (kind, b), i in at.items() if kind == "b"}


def _check_adjusted(got, rows):
    want = _adjusted(rows)
    assert len(got) == len(want)
    for r in got:
        assert (r.reviews, r.mean_stars, r.adjusted_stars) == pytest.approx(want[r.business_id], abs=2e-4)


def test_adjusted_ratings_solve_the_whole_system(spark, tmp_out):
    """A harsh user with most reviews, a business with most reviews, and pairs that repeat."""
    draw = random.Random(3)
    rows = [("harsh", f"b{draw.randrange(30)}", "x", draw.choice([1.0, 1.5, 2.0])) for _ in range(400)]
    rows += [(f"u{draw.randrange(50)}", "b0", "x", draw.choice([4.0, 5.0])) for _ in range(300)]
    rows += [(f"u{draw.randrange(50)}", f"b{draw.randrange(40)}", "x", float(draw.randint(1, 5))) for _ in range(200)]
    rows += [(None, "b1", "x", 5.0), ("u1", "b1", "x", None), ("u1", "b1", "x", float("nan")), ("u1", "b1", "x", float("inf")), ("only", "lone", None, 3.0)]
    schema = "user_id string, business_id string, name string, stars float"
    _check_adjusted(adjusted_ratings(spark.createDataFrame(rows, schema), tmp_out).collect(), rows)
    equal = [("u1", "b1", "x", 4.0), ("u2", "b2", "x", 4.0)]
    assert {r.adjusted_stars for r in adjusted_ratings(spark.createDataFrame(equal, schema), tmp_out).collect()} == {4.0}
    assert adjusted_ratings(spark.createDataFrame([], schema), tmp_out).collect() == []


def test_adjusted_ratings_gather_no_table_on_the_driver(spark, tmp_out, monkeypatch):
    plans = plans_written(monkeypatch)
    rows = [("u1", "b1", "x", 1.0), ("u1", "b2", "x", 2.0), ("u2", "b2", "x", 5.0)]
    found = adjusted_ratings(spark.createDataFrame(rows, "user_id string, business_id string, name string, stars float"), tmp_out)
    joins = "\n".join([*plans, plan(found)])
    assert "SortMergeJoin" in joins and "Broadcast" not in joins


@pytest.mark.parametrize("text,entries", [
    ("u'free'", [("A", "free")]), (" 'free' ", [("A", "free")]), ("True", [("A", "True")]), (" 2 ", [("A", "2")]), ("1.50", [("A", "1.50")]),
    ("None", []), ("", []), ("  ", []), ("''", []), ("{}", []), ("free", [("A", "free")]), ("{'a': free}", [("A", "{'a': free}")]),
    ("{'a': None, 'b': {'c': u'é x', 'd': False}, 'e': '', 1: [1,  2]}", [("A.b.c", "é x"), ("A.b.d", "False"), ("A.1", "[1,  2]")]),
    ("{'a': 1, 'a': 2}", [("A.a", "2")]), ("'\\ud800'", [("A", "'\\ud800'")]), ("{[]: 1}", [("A", "{[]: 1}")]), ("(" * 5000, [("A", "(" * 5000)]),
])
def test_literal_entries(text, entries):
    assert literal_entries("A", text) == entries


def test_attributes_of_a_repeated_business_count_once(spark):
    rows = [("b1", 4.0, 1, {"WiFi": "u'free'", "P": "{'lot': True}", "P.lot": "True"}), ("b2", 3.0, 1, {"WiFi": "'free'", "P": None}), ("b3", 1.0, 0, {"WiFi": "'no'"}),
            ("b4", None, 1, {"WiFi": "'no'"}), ("b5", float("nan"), 1, {"WiFi": "'no'"}), ("b6", 2.0, 1, None), ("b7", 2.0, 1, {})]
    table = fixtures.frame(spark, [dict(business_id=b, stars=s, is_open=o, attributes=a) for b, s, o, a in rows * 2], schemas.BUSINESSES)
    assert sorted(map(tuple, attribute_ratings(table).collect())) == [("P.lot", "True", 1, 4.0), ("WiFi", "free", 2, 3.5)]
    assert attribute_ratings(table.limit(0)).collect() == []
