"""Estimates over the prepared rows of the stored reviews and businesses."""

from pyspark.sql import DataFrame, SparkSession

from revscope.operators import approx
from revscope.plans.tables import prepared_with_ids


def approx_distinct_names_cities(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct business names and cities of prepared reviews."""
    return approx.approx_distinct_names_cities(prepared_with_ids(spark, root))


def approx_top_cities_by_rows(spark: SparkSession, root: str) -> DataFrame:
    """Estimated ten cities with the most prepared reviews, in one bounded-memory pass."""
    return approx.frequent_cities(prepared_with_ids(spark, root))


def approx_median_review_stars_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median review rating per city, with exact rated-row counts."""
    return approx.approx_median_review_stars_by_city(prepared_with_ids(spark, root))
