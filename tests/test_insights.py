"""Jobs beyond the standard reports: against DuckDB on the stored tables, and on small made-up rows."""

import datetime as dt
import math
import random

import pytest

from revscope import schemas
from revscope.operators import nearby, vocabulary
from tests import fixtures


def test_lexicon_and_keywords_without_reviews(spark, tmp_out):
    reviews = spark.createDataFrame([], "business_id string, name string, stars float, text string")
    assert vocabulary.sentiment_lexicon(reviews, f"{tmp_out}/a").collect() == []
    assert vocabulary.business_keywords(reviews, f"{tmp_out}/b").collect() == []


@pytest.mark.parametrize("hot_rows", [100_000, 5])
def test_neighbours_match_all_pairs(spark, hot_rows):
    """Crowded spots, equal positions, a pole and the 180th meridian."""
    draw, rows = random.Random(4), []
    for lat, lon in [(36.1, -115.2), (89.99, 10.0), (-12.0, 179.99), (0.0, 0.0)]:
        for _ in range(25):
            there = (lat + draw.gauss(0, 0.03), lon + draw.gauss(0, 0.03) * (40 if lat > 80 else 1))
            there = (min(there[0], 90.0), (there[1] + 180) % 360 - 180)
            rows += [(*there, draw.choice([1.0, 3.5, 5.0]))] * draw.choice([1, 1, 3])
    rows += [(None, 1.0, 3.0), (91.0, 1.0, 3.0), (1.0, float("nan"), 3.0), (1.0, 1.0, float("nan")), (50.0, 50.0, 2.0)]
    table = fixtures.frame(spark, [dict(business_id=str(i), latitude=a, longitude=b, stars=s, is_open=1) for i, (a, b, s) in enumerate(rows)],
                           schemas.BUSINESSES)
    stored = {r.business_id: (r.latitude, r.longitude, r.stars) for r in table.collect()}
    stored = {i: p for i, p in stored.items() if None not in p and not any(map(math.isnan, p)) and abs(p[0]) <= 90}

    def away(a, b):
        (lat, lon), (lat2, lon2) = ((math.radians(p[0]), math.radians(p[1])) for p in (a, b))
        root = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(root)))

    got = {r.business_id: r for r in nearby.nearby_ratings(table.union(table), hot_rows=hot_rows).collect()}
    assert got.keys() == stored.keys()
    for i, here in stored.items():
        near = [p[2] for j, p in stored.items() if j != i and away(here, p) <= 5]
        row = got[i]
        assert (row.neighbours, row.better_neighbours) == (len(near), sum(s > here[2] for s in near))
        assert row.neighbour_stars == (pytest.approx(sum(near) / len(near)) if near else None)
