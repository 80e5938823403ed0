"""Bounded-memory estimates over prepared review rows.

* distinct counts use HyperLogLog++ (`approx_count_distinct`), a fixed-size
  sketch per group merged across partitions;
* medians use Spark's Greenwald-Khanna summary (`percentile_approx`) with
  rank error at most n / accuracy;
* frequent cities use Spark's frequent-item sketch (`approx_top_k`), which
  keeps at most TRACKED cities per partition and in the merged result. Up to
  about that many distinct cities the counts are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.operators.reports import top_k

RSD = 0.01
MEDIAN_ACCURACY = 10_000
TRACKED = 10_000


def approx_distinct_names_cities(df: DataFrame, rsd: float = RSD) -> DataFrame:
    return df.agg(F.approx_count_distinct("name", rsd).alias("distinct_names"),
                  F.approx_count_distinct("city", rsd).alias("distinct_cities"))


def approx_median_review_stars_by_city(df: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    rated = df.where(F.col("review_stars").isNotNull() & ~F.isnan("review_stars"))
    return rated.groupBy("city").agg(
        F.percentile_approx("review_stars", 0.5, accuracy).alias("median_stars"),
        F.count(F.lit(1)).alias("rated"))


def frequent_cities(df: DataFrame, k: int = 10, tracked: int = TRACKED) -> DataFrame:
    """The k cities with the most rows, by merged frequent-item sketches; a null city is one of them."""
    found = df.agg(F.expr(f"approx_top_k(city, {k}, {tracked})").alias("top"))
    return top_k(found.select(F.inline("top")).toDF("city", "approx_count"), "approx_count", k, ties=("city",))
