"""Report jobs over the typed interchange rows."""

from pyspark.sql import DataFrame, SparkSession

from revscope.operators import reports
from revscope.plans import sql_fragments as sq
from revscope.plans.tables import typed_enriched
from revscope.session import job_dir
from revscope.sources.delimited import read_report, write_report


def _rows(spark, root):
    # Reports read only the grouping and rating columns; the projection
    # reaches the Parquet scan, so the review text is never read.
    return typed_enriched(spark, root).select(
        "name", "city", "review_stars", "business_stars", "review_count")


def top_categories_by_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Ten business categories with the most prepared reviews since 2020."""
    from revscope.operators.prepare import prepare_enriched
    from revscope.sources import tables
    prepared = prepare_enriched(tables.reviews(spark, root), tables.businesses(spark, root), wide=True)
    return reports.top_categories_by_reviews(prepared.select("categories"))


def _publish(spark: SparkSession, root: str, name: str, report: DataFrame) -> DataFrame:
    """Write one report as comma-delimited text (replacing earlier output) and read it back.

    The report is small and written as one ordered file, so reading it back
    keeps its row order.
    """
    out = job_dir(spark, "reports", root)
    write_report(report, f"{out}/{name}")
    return read_report(spark, out, name)


def top_names_by_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Ten names with the most rows carrying a review rating; published as top10_result_review."""
    return _publish(spark, root, "top10_result_review", reports.top_names_by_reviews(_rows(spark, root)))


def top_names_by_business_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ten names with the most rows whose business rating is known; published as top10_business_review."""
    return _publish(spark, root, "top10_business_review",
                    reports.top_names_by_business_ratings(_rows(spark, root)))


def top_cities_by_business_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ten cities with the most rows whose business rating is known; published as top10_city_review."""
    return _publish(spark, root, "top10_city_review", reports.top_cities_by_business_ratings(_rows(spark, root)))


def top_cities_by_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ten cities with the most rows (the dashboard's business count); published as top10_city_business_count."""
    return _publish(spark, root, "top10_city_business_count", reports.top_cities_by_rows(_rows(spark, root)))


def most_reviewed_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Ten businesses with the largest stored review count and their mean rating."""
    return _publish(spark, root, "top10_most_reviewed_business",
                    reports.most_reviewed_businesses(_rows(spark, root)))


def review_star_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per review rating; published as review_stars_dist."""
    return _publish(spark, root, "review_stars_dist", reports.review_star_distribution(_rows(spark, root)))


def business_star_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per business rating, weighted by reviews; published as business_stars_dist."""
    return _publish(spark, root, "business_stars_dist", reports.business_star_distribution(_rows(spark, root)))


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per star-derived sentiment; published as sentiment_dist."""
    return _publish(spark, root, "sentiment_dist", reports.sentiment_distribution(_rows(spark, root)))


# ---------------------------------------------------------------------------
# The same reports stated in DuckDB SQL over the stored interchange rows.

_T = sq.TYPED_ENRICHED


def _top(key, measure, alias):
    return (f"SELECT {key}, {measure} AS {alias} FROM {_T} GROUP BY {key} "
            f"ORDER BY {alias} DESC, {key} ASC NULLS LAST LIMIT 10")


TOP_NAMES_BY_REVIEWS_SQL = _top("name", "count(review_stars)", "review_stars_total")
TOP_NAMES_BY_BUSINESS_RATINGS_SQL = _top("name", "count(business_stars)", "business_stars_total")
TOP_CITIES_BY_BUSINESS_RATINGS_SQL = _top("city", "count(business_stars)", "business_stars_total")
TOP_CITIES_BY_ROWS_SQL = _top("city", "count(*)", "count")

MOST_REVIEWED_BUSINESSES_SQL = f"""
SELECT name, review_count, city, avg(review_stars) AS review_stars_average FROM {_T}
GROUP BY name, review_count, city
ORDER BY review_count DESC NULLS LAST, name ASC NULLS LAST, city ASC NULLS LAST LIMIT 10"""

REVIEW_STAR_DISTRIBUTION_SQL = f"""
SELECT review_stars, count(review_stars) AS review_stars_total FROM {_T}
GROUP BY review_stars ORDER BY review_stars DESC NULLS LAST"""

BUSINESS_STAR_DISTRIBUTION_SQL = f"""
SELECT business_stars, count(business_stars) AS business_stars_total FROM {_T}
GROUP BY business_stars ORDER BY business_stars DESC NULLS LAST"""

SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT {sq.sentiment('review_stars')} AS sentiment, count(*) AS sentiment_total FROM {_T}
GROUP BY 1 ORDER BY 1 DESC"""


def stacked_reports_sql(source: str) -> str:
    """All eight reports stacked, with positions, over a typed source relation."""
    def top(report, key_cols, measure, order):
        keys = ", ".join(key_cols)
        return (f"SELECT '{report}' AS report, row_number() OVER (ORDER BY {order}) AS position, * FROM ("
                f"SELECT {keys}, {measure} FROM {source} GROUP BY {keys} ORDER BY {order} LIMIT 10)")

    def dist(report, key, measure):
        return (f"SELECT '{report}' AS report, row_number() OVER (ORDER BY {key} DESC NULLS LAST) "
                f"AS position, * FROM (SELECT {key}, {measure} FROM {source} GROUP BY {key})")

    parts = {
        "a": top("top10_result_review", ["name"], "count(review_stars) AS total",
                 "total DESC, name ASC NULLS LAST"),
        "b": top("top10_business_review", ["name"], "count(business_stars) AS total",
                 "total DESC, name ASC NULLS LAST"),
        "c": top("top10_city_review", ["city"], "count(business_stars) AS total",
                 "total DESC, city ASC NULLS LAST"),
        "d": top("top10_city_business_count", ["city"], "count(*) AS total",
                 "total DESC, city ASC NULLS LAST"),
        "e": top("top10_most_reviewed_business", ["name", "review_count", "city"],
                 "avg(review_stars) AS average",
                 "review_count DESC NULLS LAST, name ASC NULLS LAST, city ASC NULLS LAST"),
        "f": dist("review_stars_dist", "review_stars", "count(review_stars) AS total"),
        "g": dist("business_stars_dist", "business_stars", "count(business_stars) AS total"),
        "h": (f"SELECT 'sentiment_dist' AS report, row_number() OVER (ORDER BY sentiment DESC) AS position, * "
              f"FROM (SELECT {sq.sentiment('review_stars')} AS sentiment, count(*) AS total FROM {source} "
              f"GROUP BY 1)"),
    }
    cols = {
        "a": "name, NULL, NULL, NULL, NULL, total, NULL",
        "b": "name, NULL, NULL, NULL, NULL, total, NULL",
        "c": "NULL, city, NULL, NULL, NULL, total, NULL",
        "d": "NULL, city, NULL, NULL, NULL, total, NULL",
        "e": "name, city, NULL, NULL, review_count, NULL, average",
        "f": "NULL, NULL, review_stars, NULL, NULL, total, NULL",
        "g": "NULL, NULL, business_stars, NULL, NULL, total, NULL",
        "h": "NULL, NULL, NULL, sentiment, NULL, total, NULL",
    }
    selects = [
        f"SELECT report, CAST(position AS INTEGER) AS position, "
        + ", ".join(f"CAST({v} AS {t}) AS {n}" for v, (n, t) in zip(
            cols[k].split(", "),
            [("name", "VARCHAR"), ("city", "VARCHAR"), ("stars", "FLOAT"), ("sentiment", "INTEGER"),
             ("review_count", "INTEGER"), ("total", "BIGINT"), ("average", "DOUBLE")]))
        + f" FROM ({parts[k]})"
        for k in "abcdefgh"]
    return "\nUNION ALL\n".join(selects)


BUILD_REPORTS_SQL = stacked_reports_sql(_T)

TOP_CATEGORIES_BY_REVIEWS_SQL = f"""
WITH prepared AS (
  SELECT b.categories
  FROM reviews r JOIN businesses b ON r.business_id = b.business_id
  WHERE r.date >= TIMESTAMP '2020-01-01 00:00:00' AND b.is_open = 1
    AND {sq.normalize('r.text')} IS DISTINCT FROM ''
), cats AS (
  SELECT unnest(list_distinct(list_transform(string_split(categories, ','), lambda c: trim(c)))) AS category
  FROM prepared
)
SELECT category, count(*) AS reviews FROM cats WHERE category <> ''
GROUP BY category ORDER BY reviews DESC, category ASC LIMIT 10"""
