"""Reviews stored in buckets join without being moved, however popular a business is."""

from collections import Counter

import pytest

from revscope.sources.buckets import BucketedReviews
from tests.test_plans import plan


@pytest.fixture()
def no_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, -1)
    yield
    spark.conf.set(key, before)


def test_join_of_stored_tables_moves_nothing_and_splits_hot_businesses(spark, tmp_out, no_broadcast):
    first = [(f"r{i}", "hot") for i in range(300)] + [("r300", "cold"), ("r300", "cold"), ("r301", None), ("r302", "unknown")]
    later = [(f"s{i}", "hot") for i in range(100)] + [("s100", "cold"), ("s101", "new"), ("s102", None)]
    shops = [("hot", "H"), ("cold", "C"), ("cold", "C"), ("new", None), (None, "N")]
    stored = BucketedReviews(spark, "bucket_test", f"{tmp_out}/tables")
    reviews = lambda rows: spark.createDataFrame(rows, "review_id string, business_id string")
    stored.store(reviews(first), spark.createDataFrame(shops, "business_id string, name string"), buckets=5, hot_rows=40)
    stored.add(reviews(later))

    joined = stored.join(["review_id"], ["name"])
    assert "Exchange" not in plan(joined) and "SortMergeJoin" in plan(joined)
    want = Counter((b, r, n) for r, b in first + later for s, n in shops if b is not None and b == s)
    assert Counter(map(tuple, joined.collect())) == want
    assert stored.reviews().count() == len(first + later)
    parts = [r["count"] for r in stored.reviews().where("business_id = 'hot'").groupBy("part").count().collect()]
    assert len(parts) > 4 and max(parts) < 150


def test_empty_tables_join_to_nothing(spark, tmp_out):
    stored = BucketedReviews(spark, "bucket_test_empty", f"{tmp_out}/tables")
    stored.store(spark.createDataFrame([], "review_id string, business_id string"),
                 spark.createDataFrame([], "business_id string, name string"), buckets=3)
    assert stored.join(["review_id"], ["name"]).collect() == []
