"""Jobs that clean, filter, join and type the stored tables."""

from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revscope.functions.sentiment import sentiment
from revscope.functions.text import normalize
from revscope.operators import interchange, prepare
from revscope.plans import sql_fragments as sq
from revscope.session import checkpoint_root
from revscope.sources import tables
from revscope.sources.buckets import BucketedReviews


def prepared_with_ids(spark: SparkSession, root: str) -> DataFrame:
    """Prepared rows with review ids, from the stored reviews and businesses."""
    return prepare.prepare_enriched(tables.reviews(spark, root), tables.businesses(spark, root),
                                    keep_id=True)


def typed_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The interchange rows typed for analysis."""
    return interchange.load_enriched(tables.enriched_rows(spark, root))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Every review's id and cleaned text, repeats kept."""
    r = prepare.spread(tables.reviews(spark, root).select("review_id", "text"))
    return r.select("review_id", normalize("text").alias("text"))


def drop_empty_text(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose cleaned text is not exactly empty, with that text."""
    r = prepare.drop_empty_text(tables.reviews(spark, root).select("review_id", "text"))
    return prepare.spread(r).select("review_id", normalize("text").alias("text"))


def reviews_since(spark: SparkSession, root: str) -> DataFrame:
    """Reviews written on or after 2020-01-01 00:00:00."""
    return prepare.reviews_since(tables.reviews(spark, root))


def open_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Open businesses narrowed to the analysis columns, stars as business_stars."""
    b = prepare.qualify_stars(prepare.project_businesses(
        prepare.open_businesses(tables.businesses(spark, root))), "business")
    return b.select("business_id", "name", "city", "state", "latitude", "longitude",
                    "business_stars", "review_count", "is_open")


def join_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Every review attached to every business row with its id, no filters."""
    r = prepare.qualify_stars(tables.reviews(spark, root).select("review_id", "business_id", "stars"),
                              "review")
    b = prepare.qualify_stars(tables.businesses(spark, root).select(
        "business_id", "stars", "name", "city", "is_open"), "business")
    j = prepare.join_businesses(r, b)
    return j.select("review_id", "business_id", "review_stars", "business_stars", "name", "city", "is_open")


def join_stored_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Every review attached to its business, from tables stored so that this and later joins move no reviews.

    The reviews are stored in two deliveries, as they would arrive: those before 2022 with the businesses, then the rest.
    """
    run = uuid4().hex
    stored = BucketedReviews(spark, f"run_{run}", f"{checkpoint_root(spark)}/buckets-{run}")
    reviews = prepare.qualify_stars(tables.reviews(spark, root).select("review_id", "business_id", "stars", "date"), "review")
    businesses = prepare.qualify_stars(tables.businesses(spark, root).select(
        "business_id", "stars", "name", "city", "is_open"), "business")
    later = F.coalesce(F.col("date") >= F.lit("2022-01-01").cast("timestamp_ntz"), F.lit(False))
    stored.store(reviews.where(~later), businesses)
    stored.add(reviews.where(later))
    return stored.join(["review_id", "review_stars"], ["business_stars", "name", "city", "is_open"]).select(
        "review_id", "business_id", "review_stars", "business_stars", "name", "city", "is_open")


def label_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Each review's id, stars and star-derived sentiment."""
    r = tables.reviews(spark, root)
    return r.select("review_id", "stars", sentiment("stars").alias("sentiment"))


def cast_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Interchange rows with the nine lenient numeric casts, date left as text."""
    return interchange.cast_enriched(tables.enriched_rows(spark, root))


def load_enriched(spark: SparkSession, root: str, observation: Observation = None) -> DataFrame:
    """Typed interchange rows, with cast failures counted in the same scan.

    The frame carries a named observation ("cast_failures" unless one is
    given): when an action runs, Spark reports the per-column counts of
    values that failed to cast with the query's metrics, and
    `observation.get` returns them.
    """
    obs = observation or Observation("cast_failures")
    return interchange.load_enriched(tables.enriched_rows(spark, root), obs)


def cast_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric column: values present and values that fail to cast."""
    return interchange.cast_failure_counts(tables.enriched_rows(spark, root))


def sample_enriched(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible ~1% sample of the interchange rows, keyed on review_id."""
    return interchange.sample_enriched(tables.enriched_rows(spark, root))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of interchange rows."""
    return tables.enriched_rows(spark, root).agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over views of the stored tables.

NORMALIZE_TEXT_SQL = f"SELECT review_id, {sq.normalize('text')} AS text FROM reviews"

DROP_EMPTY_TEXT_SQL = f"""
SELECT review_id, {sq.normalize('text')} AS text FROM reviews
WHERE {sq.normalize('text')} IS DISTINCT FROM ''"""

REVIEWS_SINCE_SQL = "SELECT * FROM reviews WHERE date >= TIMESTAMP '2020-01-01 00:00:00'"

OPEN_BUSINESSES_SQL = """
SELECT business_id, name, city, state, latitude, longitude, stars AS business_stars, review_count, is_open
FROM businesses WHERE is_open = 1"""

JOIN_BUSINESSES_SQL = """
SELECT r.review_id, r.business_id, r.stars AS review_stars, b.stars AS business_stars, b.name, b.city,
       b.is_open
FROM reviews r JOIN businesses b ON r.business_id = b.business_id"""

LABEL_SENTIMENT_SQL = f"SELECT review_id, stars, {sq.sentiment('stars')} AS sentiment FROM reviews"

CAST_ENRICHED_SQL = f"SELECT {sq.typed_interchange(date_too=False)} FROM enriched_rows"

LOAD_ENRICHED_SQL = f"SELECT {sq.typed_interchange()} FROM enriched_rows"

CAST_FAILURE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS present, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND "
    f"{sq.lenient_float(c) if c in sq.FLOATS else sq.lenient_int(c)} IS NULL) AS failed FROM enriched_rows"
    for c in sq.FLOATS + sq.INTS)

SAMPLE_ENRICHED_SQL = "SELECT * FROM enriched_rows WHERE substr(md5('42:' || review_id), 1, 8) < '028f5c29'"

ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM enriched_rows"
