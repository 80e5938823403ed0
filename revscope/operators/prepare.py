"""The preparation job: reviews since a cutoff joined to open businesses.

Reviews dated at or after the cutoff (inclusive, null dates dropped) are
joined on business_id to businesses with is_open = 1. Null ids match nothing;
a repeated business row repeats its reviews and repeated reviews stay
repeated. Review text is cleaned (see `revscope.functions.text`) and rows
whose cleaned text is exactly '' are dropped; null text and a lone space stay.

Filters on date and is_open reach the Parquet scans, projections prune
columns there, and the empty-text test runs on the review side before the
join, so only surviving reviews are shuffled.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.text import cleans_to_empty, normalize
from revscope.operators.skew import HOT_ROWS, salted_join

SINCE = dt.datetime(2020, 1, 1)
REVIEW_DROPPED = ["review_id", "user_id"]
BUSINESS_DROPPED = ["address", "postal_code", "attributes", "categories", "hours"]
BUSINESS_DROPPED_WIDE = ["address", "postal_code"]
BUSINESS_COLUMNS = ["name", "city", "state", "latitude", "longitude", "business_stars",
                    "review_count", "is_open"]


def reviews_since(reviews: DataFrame, since=SINCE) -> DataFrame:
    """Reviews whose date >= `since` (a naive datetime or its ISO text); null dates dropped.

    The bound is written as wall-clock text cast to timestamp_ntz, so neither
    the Python process's nor the session's time zone can shift it.
    """
    if isinstance(since, str):
        since = dt.datetime.fromisoformat(since)
    bound = F.lit(since.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return reviews.where(F.col("date") >= bound)


def open_businesses(businesses: DataFrame) -> DataFrame:
    return businesses.where(F.col("is_open") == 1)


def project_reviews(reviews: DataFrame, keep_id: bool = False) -> DataFrame:
    """Drop the author id, and the review id unless `keep_id`."""
    return reviews.drop(*(REVIEW_DROPPED[1:] if keep_id else REVIEW_DROPPED))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name; columns a batch lacks become null.

    Repeats are kept (no distinct).
    """
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def qualify_stars(df: DataFrame, prefix: str) -> DataFrame:
    """Rename `stars` to `<prefix>_stars` so both ratings survive the join."""
    return df.withColumnRenamed("stars", f"{prefix}_stars")


def project_businesses(businesses: DataFrame, wide: bool = False) -> DataFrame:
    return businesses.drop(*(BUSINESS_DROPPED_WIDE if wide else BUSINESS_DROPPED))


def drop_empty_text(df: DataFrame, column: str = "text") -> DataFrame:
    """Drop rows whose text cleans to exactly ''; null and ' ' stay."""
    return df.where(F.coalesce(~cleans_to_empty(column), F.lit(True)))


def spread(df: DataFrame, scan: DataFrame = None) -> DataFrame:
    """Round-robin the rows over the cores when the scan gives too few partitions.

    The partitions are those of `scan`, by default `df`. It must be read without
    a shuffle: counting the partitions of a shuffle's result would run it.

    A small table stored as one Parquet row group is read by one task, which
    would then clean all text alone. Large inputs already have many splits
    and pass through untouched, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if (df if scan is None else scan).rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def normalize_text(df: DataFrame, column: str = "text") -> DataFrame:
    return df.withColumn(column, normalize(column))


def join_businesses(reviews: DataFrame, businesses: DataFrame, hot_rows: int = HOT_ROWS,
                    hot_from: DataFrame = None) -> DataFrame:
    """Inner equi-join on business_id, hot businesses split across tasks.

    `hot_rows=None` gives a plain equi-join, without counting keys first.
    """
    if hot_rows is None:
        return reviews.join(businesses, "business_id", "inner")
    return salted_join(reviews, businesses, "business_id", "inner", hot_rows=hot_rows,
                       hot_from=hot_from)


def prepare_enriched(reviews: DataFrame, businesses: DataFrame, since=SINCE, wide: bool = False,
                     keep_id: bool = False, hot_rows: int = HOT_ROWS) -> DataFrame:
    """The enriched table: one row per surviving (review, business row) pair."""
    dated = reviews_since(reviews, since)
    r = drop_empty_text(dated)
    r = qualify_stars(project_reviews(r, keep_id), "review")
    b = qualify_stars(project_businesses(open_businesses(businesses), wide), "business")
    joined = join_businesses(r, b, hot_rows=hot_rows, hot_from=dated)
    cols = (["review_id"] if keep_id else []) + [
        "business_id", "review_stars", "useful", "funny", "cool", "text", "date", *BUSINESS_COLUMNS]
    if wide:
        cols += ["attributes", "categories", "hours"]
    # The join reads the scans directly, so its cell draws are reproducible if
    # a task is recomputed; the spreading for small inputs comes after it.
    return normalize_text(spread(joined.select(*cols), reviews))
