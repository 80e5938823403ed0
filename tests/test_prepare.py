"""Preparation job and reports on the hand-made fixture; the salted join."""

from pyspark.sql import functions as F

from revscope.operators import prepare, reports
from revscope.operators.skew import salted_join
from tests import fixtures


def _prepared(spark, **kw):
    return prepare.prepare_enriched(fixtures.reviews(spark), fixtures.businesses(spark), keep_id=True, **kw)


def test_prepare_keeps_expected_reviews(spark):
    got = {r.review_id: r for r in _prepared(spark).collect()}
    assert sorted(got) == ["r1", "r2", "r3", "r4", "r5", "r6"]
    assert got["r1"].text == "great food" and got["r5"].text == " " and got["r6"].text is None
    assert got["r4"].review_stars is None and got["r1"].business_stars == 4.5
    assert got["r2"].text == "café ñandú"


def test_prepare_columns(spark):
    df = prepare.prepare_enriched(fixtures.reviews(spark), fixtures.businesses(spark))
    assert df.columns == ["business_id", "review_stars", "useful", "funny", "cool", "text", "date", "name",
                          "city", "state", "latitude", "longitude", "business_stars", "review_count", "is_open"]
    wide = prepare.prepare_enriched(fixtures.reviews(spark), fixtures.businesses(spark), wide=True)
    assert wide.columns[-3:] == ["attributes", "categories", "hours"]
    maps = {r.business_id: r.attributes for r in wide.collect()}
    assert maps["b1"] == {"WiFi": "free"} and maps["b2"] is None


def test_reports_on_fixture(spark):
    df = _prepared(spark)
    assert [tuple(r) for r in reports.top_names_by_reviews(df).collect()] == [("Taco Hut", 4), ('Joe "A|B" Diner', 1)]
    assert [tuple(r) for r in reports.top_names_by_business_ratings(df).collect()] == [
        ("Taco Hut", 4), ('Joe "A|B" Diner', 2)]
    assert [tuple(r) for r in reports.top_cities_by_rows(df).collect()] == [("Reno", 4), ("Tampa", 2)]
    assert [tuple(r) for r in reports.most_reviewed_businesses(df).collect()] == [
        ('Joe "A|B" Diner', 300, "Reno", 2.0), ("Taco Hut", 120, "Reno", 4.5), ("Taco Hut", 40, "Tampa", 2.5)]
    assert [tuple(r) for r in reports.review_star_distribution(df).collect()] == [
        (5.0, 1), (4.0, 2), (2.0, 1), (1.0, 1), (None, 0)]
    assert [tuple(r) for r in reports.business_star_distribution(df).collect()] == [(4.5, 2), (3.0, 2), (2.0, 2)]
    assert [tuple(r) for r in reports.sentiment_distribution(df).collect()] == [(1, 3), (0, 1), (-1, 2)]
    assert reports.row_count(df).first().n_rows == 6


def test_stacked_reports_match_single_reports(spark):
    df = _prepared(spark)
    aggs = reports.report_aggregates(df.select("name", "city", "review_stars", "business_stars", "review_count"))
    stacked = reports.stacked_from_aggregates(aggs)
    singles = reports.stack_reports({
        "top10_result_review": reports.top_names_by_reviews(df),
        "top10_business_review": reports.top_names_by_business_ratings(df),
        "top10_city_review": reports.top_cities_by_business_ratings(df),
        "top10_city_business_count": reports.top_cities_by_rows(df),
        "top10_most_reviewed_business": reports.most_reviewed_businesses(df),
        "review_stars_dist": reports.review_star_distribution(df),
        "business_stars_dist": reports.business_star_distribution(df),
        "sentiment_dist": reports.sentiment_distribution(df),
    })
    assert sorted(map(tuple, stacked.collect()), key=str) == sorted(map(tuple, singles.collect()), key=str)


def test_top_k_ties_in_name_order(spark):
    df = spark.createDataFrame([(f"n{i:02d}", 1.0) for i in range(12)] + [(None, 1.0)],
                               "name string, review_stars float")
    got = [r.name for r in reports.top_names_by_reviews(df).collect()]
    assert got == [f"n{i:02d}" for i in range(10)]


def test_salted_join_equals_plain_join(spark):
    # One hot key holding most rows, repeats on both sides, and null keys.
    left = spark.createDataFrame(
        [("hot", i % 7) for i in range(300)] + [("cold", 1), ("cold", 1), (None, 2), ("lonely", 3)],
        "k string, v int")
    right = spark.createDataFrame([("hot", "H"), ("hot", "H2"), ("cold", "C"), (None, "N"), ("unused", "U")],
                                  "k string, w string")
    plain = sorted(map(tuple, left.join(right, "k").collect()))
    salted = salted_join(left, right, "k", hot_rows=20)
    assert sorted(map(tuple, salted.collect())) == plain
    left_join = salted_join(left, right, "k", how="left", hot_rows=20)
    assert left_join.count() == left.join(right, "k", "left").count()


def test_grid_join_with_hot_keys_on_both_sides(spark):
    # Copies of one row on each side, a key hot on the right only, and null keys.
    left = spark.createDataFrame([("both", 1)] * 90 + [("right_hot", 2)] * 3 + [("plain", 3)] * 2
                                 + [(None, 4)], "k string, v int")
    right = spark.createDataFrame([("both", "B")] * 40 + [("right_hot", "R")] * 70 + [("plain", "P"), (None, "N")],
                                  "k string, w string")
    want = sorted(map(tuple, left.join(right, "k").collect()))
    got = salted_join(left, right, "k", hot_rows=25)
    assert sorted(map(tuple, got.collect())) == want
    assert len(want) == 90 * 40 + 3 * 70 + 2
    cells = got.groupBy("k").count().collect()
    assert {r.k: r["count"] for r in cells} == {"both": 3600, "right_hot": 210, "plain": 2}


def test_only_keys_above_an_even_share_are_hot(spark):
    from revscope.operators.skew import hot_keys
    rows = spark.createDataFrame([(f"k{i % 40}",) for i in range(4000)] + [("hot",)] * 1000, "k string")
    assert hot_keys(rows, "k", hot_rows=10) == {"hot": 2}  # 5000 rows over 8 partitions


def test_building_the_prepared_table_does_not_run_the_join(spark):
    from revscope.operators.skew import hot_grid
    reviews, businesses = fixtures.reviews(spark), fixtures.businesses(spark)
    jobs = {}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name, build in (("keys", lambda: hot_grid(reviews, businesses, "business_id")),
                            ("table", lambda: prepare.prepare_enriched(reviews, businesses))):
            spark.sparkContext.setJobGroup(name, name)
            build()
            jobs[name] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs["table"] <= jobs["keys"]


def test_hot_copies_are_spread(spark):
    from revscope.operators.skew import hot_grid
    left = spark.createDataFrame([("hot", 1)] * 300, "k string, v int")
    right = spark.createDataFrame([("hot", "H")] * 120, "k string, w string")
    assert hot_grid(left, right, "k", hot_rows=50) == [("hot", 6, 3)]
    assert hot_grid(left, right, "k", hot_rows=50, split_right=False) == [("hot", 6, 1)]


def test_prepare_salted_equals_unsalted(spark):
    a = sorted(map(tuple, _prepared(spark, hot_rows=1).collect()), key=str)
    b = sorted(map(tuple, _prepared(spark, hot_rows=None).collect()), key=str)
    assert a == b


def test_prepare_pushes_filters_to_scan(spark, tmp_out):
    fixtures.reviews(spark).write.parquet(f"{tmp_out}/reviews.parquet")
    fixtures.businesses(spark).write.parquet(f"{tmp_out}/businesses.parquet")
    from revscope.sources import tables
    df = prepare.prepare_enriched(tables.reviews(spark, tmp_out), tables.businesses(spark, tmp_out))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date" in plan and "EqualTo(is_open,1)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_categories_counts_each_review_once_per_category(spark):
    df = spark.createDataFrame(
        [("Food, Bars",), ("Food, Food",), ("Bars",), (None,), ("",), (" Cafe ,Food",)], "categories string")
    got = [tuple(r) for r in reports.top_categories_by_reviews(df).collect()]
    assert got == [("Food", 3), ("Bars", 2), ("Cafe", 1)]
