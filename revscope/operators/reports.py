"""Ranking and distribution reports over prepared review rows.

Every count counts review rows, whatever the column is called: a
`*_stars_total` counts rows whose rating is not null, and the city "business
count" counts review rows. Groups use exact text (case, spaces and accents
distinguish; null is a group of its own). Top-k ties are broken by the group
keys ascending in binary order, nulls last, so results are reproducible.

Top-k runs as a bounded per-partition top-k followed by a merge
(TakeOrderedAndProject), never as a full sort; every aggregate is a two-phase
hash aggregate, so a hot name or city is collapsed map-side before the
shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.sentiment import sentiment

K = 10


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def top_k(df: DataFrame, by: str, k: int = K, ties=()) -> DataFrame:
    """First k rows by `by` descending (nulls last), then `ties` ascending."""
    return df.orderBy(F.col(by).desc_nulls_last(), *[_asc(t) for t in ties]).limit(k)


def sort_descending(df: DataFrame, by: str) -> DataFrame:
    """All rows by `by` descending: NaN first, null last."""
    return df.orderBy(F.col(by).desc_nulls_last())


def top_names_by_reviews(df: DataFrame, k: int = K) -> DataFrame:
    agg = df.groupBy("name").agg(F.count("review_stars").alias("review_stars_total"))
    return top_k(agg, "review_stars_total", k, ties=("name",))


def top_names_by_business_ratings(df: DataFrame, k: int = K) -> DataFrame:
    agg = df.groupBy("name").agg(F.count("business_stars").alias("business_stars_total"))
    return top_k(agg, "business_stars_total", k, ties=("name",))


def top_cities_by_business_ratings(df: DataFrame, k: int = K) -> DataFrame:
    agg = df.groupBy("city").agg(F.count("business_stars").alias("business_stars_total"))
    return top_k(agg, "business_stars_total", k, ties=("city",))


def top_cities_by_rows(df: DataFrame, k: int = K) -> DataFrame:
    agg = df.groupBy("city").agg(F.count(F.lit(1)).alias("count"))
    return top_k(agg, "count", k, ties=("city",))


def most_reviewed_businesses(df: DataFrame, k: int = K) -> DataFrame:
    """Largest stored review_count per (name, review_count, city) group.

    review_count is the business record's own count, not a count of rows;
    the average covers only the prepared reviews of the group.
    """
    agg = (df.groupBy("name", "review_count", "city")
           .agg(F.avg("review_stars").alias("review_stars_average")))
    return top_k(agg, "review_count", k, ties=("name", "city"))


def review_star_distribution(df: DataFrame) -> DataFrame:
    agg = df.groupBy("review_stars").agg(F.count("review_stars").alias("review_stars_total"))
    return sort_descending(agg, "review_stars")


def business_star_distribution(df: DataFrame) -> DataFrame:
    agg = df.groupBy("business_stars").agg(F.count("business_stars").alias("business_stars_total"))
    return sort_descending(agg, "business_stars")


def with_sentiment(df: DataFrame) -> DataFrame:
    """Adds the star-derived `sentiment` (see `revscope.functions.sentiment`)."""
    return df.withColumn("sentiment", sentiment("review_stars"))


label_sentiment = with_sentiment


def sentiment_distribution(df: DataFrame) -> DataFrame:
    """Star-derived sentiment per row (not a prediction); null text counts too."""
    agg = (with_sentiment(df).groupBy("sentiment")
           .agg(F.count("sentiment").alias("sentiment_total")))
    return sort_descending(agg, "sentiment")


def top_categories_by_reviews(df: DataFrame, k: int = K) -> DataFrame:
    """The k categories with the most prepared review rows.

    A business's comma-separated category list is split and trimmed; each
    review counts once for every distinct category of its business. A
    category on most businesses is a hot group, collapsed map-side by the
    partial aggregation before the shuffle. Reviews are counted by category
    list first, so a list is split once and not for each review.
    """
    df = df.where(F.col("categories").isNotNull()).groupBy("categories").agg(F.count(F.lit(1)).alias("reviews"))
    cats = F.array_distinct(F.transform(F.split(F.col("categories"), ","), lambda c: F.trim(c)))
    exploded = df.select(F.explode(cats).alias("category"), "reviews").where(F.col("category") != "")
    agg = exploded.groupBy("category").agg(F.sum("reviews").alias("reviews"))
    return top_k(agg, "reviews", k, ties=("category",))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------------------
# All eight reports from one scan.

# Each report: (name, grouping keys, measure, the ranking in stacked form).
_SETS = {
    "top10_result_review": ["name"],
    "top10_business_review": ["name"],
    "top10_city_review": ["city"],
    "top10_city_business_count": ["city"],
    "top10_most_reviewed_business": ["name", "review_count", "city"],
    "review_stars_dist": ["review_stars"],
    "business_stars_dist": ["business_stars"],
    "sentiment_dist": ["sentiment"],
}
_KEYS = ["name", "city", "review_count", "review_stars", "business_stars", "sentiment"]


def report_aggregates(df: DataFrame) -> DataFrame:
    """Every report's groups in one pass: one scan, one shuffle.

    A single GROUPING SETS aggregation computes the counts and the average
    for all six distinct groupings; `_gid` tells the groupings apart (and a
    null key from a key not grouped). The result has one row per group, far
    smaller than the input, and the eight reports are cheap ranks over it.
    """
    d = with_sentiment(df).select(*_KEYS)
    sets = [["name"], ["city"], ["name", "review_count", "city"], ["review_stars"],
            ["business_stars"], ["sentiment"]]
    return (d.groupingSets(sets, *_KEYS)
            .agg(F.grouping_id(*_KEYS).alias("_gid"),
                 F.count("review_stars").alias("n_review_stars"),
                 F.count("business_stars").alias("n_business_stars"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.avg("review_stars").alias("avg_review_stars")))


def _gid(keys) -> int:
    # grouping_id sets a bit, most significant first, for each key NOT grouped.
    bits = "".join("0" if k in keys else "1" for k in _KEYS)
    return int(bits, 2)


def _group(aggs: DataFrame, report: str) -> DataFrame:
    return aggs.where(F.col("_gid") == _gid(_SETS[report]))


def reports_from_aggregates(aggs: DataFrame, k: int = K) -> dict:
    """The eight report frames, keyed by their output names."""
    def g(report):
        return _group(aggs, report)

    return {
        "top10_result_review": top_k(
            g("top10_result_review").select("name", F.col("n_review_stars").alias("review_stars_total")),
            "review_stars_total", k, ("name",)),
        "top10_business_review": top_k(
            g("top10_business_review").select("name", F.col("n_business_stars").alias("business_stars_total")),
            "business_stars_total", k, ("name",)),
        "top10_city_review": top_k(
            g("top10_city_review").select("city", F.col("n_business_stars").alias("business_stars_total")),
            "business_stars_total", k, ("city",)),
        "top10_city_business_count": top_k(
            g("top10_city_business_count").select("city", F.col("n_rows").alias("count")),
            "count", k, ("city",)),
        "top10_most_reviewed_business": top_k(
            g("top10_most_reviewed_business").select(
                "name", "review_count", "city", F.col("avg_review_stars").alias("review_stars_average")),
            "review_count", k, ("name", "city")),
        "review_stars_dist": sort_descending(
            g("review_stars_dist").select("review_stars", F.col("n_review_stars").alias("review_stars_total")),
            "review_stars"),
        "business_stars_dist": sort_descending(
            g("business_stars_dist").select(
                "business_stars", F.col("n_business_stars").alias("business_stars_total")),
            "business_stars"),
        "sentiment_dist": sort_descending(
            g("sentiment_dist").select("sentiment", F.col("n_rows").alias("sentiment_total")),
            "sentiment"),
    }


def _order(name: str) -> list:
    """Order of a report's rows, as used to number its positions."""
    by_total = [F.col("total").desc_nulls_last()]
    return {
        "top10_result_review": by_total + [_asc("name")],
        "top10_business_review": by_total + [_asc("name")],
        "top10_city_review": by_total + [_asc("city")],
        "top10_city_business_count": by_total + [_asc("city")],
        "top10_most_reviewed_business": [F.col("review_count").desc_nulls_last(), _asc("name"), _asc("city")],
        "review_stars_dist": [F.col("stars").desc_nulls_last()],
        "business_stars_dist": [F.col("stars").desc_nulls_last()],
        "sentiment_dist": [F.col("sentiment").desc_nulls_last()],
    }[name]


def stack_report(name: str, df: DataFrame) -> DataFrame:
    """One report in the stacked layout, with its 1-based row position.

    Reports are bounded (top-k, or one row per rating or sentiment value), so
    numbering them in one window partition is cheap.
    """
    cols = set(df.columns)

    def pick(c, t):
        return (F.col(c) if c in cols else F.lit(None)).cast(t)

    total = next(c for c in df.columns if c.endswith("_total") or c == "count") \
        if name != "top10_most_reviewed_business" else None
    stars = next((c for c in ("review_stars", "business_stars") if c in cols), None)
    s = df.select(
        F.lit(name).alias("report"),
        pick("name", "string").alias("name"),
        pick("city", "string").alias("city"),
        (F.col(stars) if stars else F.lit(None)).cast("float").alias("stars"),
        pick("sentiment", "int").alias("sentiment"),
        pick("review_count", "int").alias("review_count"),
        (F.col(total) if total else F.lit(None)).cast("bigint").alias("total"),
        pick("review_stars_average", "double").alias("average"),
    )
    w = Window.partitionBy("report").orderBy(*_order(name))
    return s.withColumn("position", F.row_number().over(w).cast("int")).select(
        "report", "position", "name", "city", "stars", "sentiment", "review_count", "total", "average")


def stack_reports(reports: dict) -> DataFrame:
    out = None
    for name, df in reports.items():
        s = stack_report(name, df)
        out = s if out is None else out.unionByName(s)
    return out


# Each report's own columns, as taken back out of the stacked layout.
_UNSTACK = {
    "top10_result_review": [("name", "name"), ("total", "review_stars_total")],
    "top10_business_review": [("name", "name"), ("total", "business_stars_total")],
    "top10_city_review": [("city", "city"), ("total", "business_stars_total")],
    "top10_city_business_count": [("city", "city"), ("total", "count")],
    "top10_most_reviewed_business": [("name", "name"), ("review_count", "review_count"), ("city", "city"),
                                     ("average", "review_stars_average")],
    "review_stars_dist": [("stars", "review_stars"), ("total", "review_stars_total")],
    "business_stars_dist": [("stars", "business_stars"), ("total", "business_stars_total")],
    "sentiment_dist": [("sentiment", "sentiment"), ("total", "sentiment_total")],
}


def unstack_report(stacked: DataFrame, name: str) -> DataFrame:
    """One report with its own columns, in position order, from the stacked table.

    A report is small and bounded, so it is gathered into one partition and
    ordered there, without a range shuffle.
    """
    return (stacked.where(F.col("report") == name).coalesce(1).sortWithinPartitions("position")
            .select(*[F.col(src).alias(dst) for src, dst in _UNSTACK[name]]))


# How each report sits in the stacked layout: its group keys, its columns and
# its ranking keys (k1 descending, then k2 and k3 ascending, nulls last).
_LAYOUT = {
    "top10_result_review": dict(name="name", total="n_review_stars", k1="n_review_stars", k2="name"),
    "top10_business_review": dict(name="name", total="n_business_stars", k1="n_business_stars", k2="name"),
    "top10_city_review": dict(city="city", total="n_business_stars", k1="n_business_stars", k2="city"),
    "top10_city_business_count": dict(city="city", total="n_rows", k1="n_rows", k2="city"),
    "top10_most_reviewed_business": dict(name="name", city="city", review_count="review_count",
                                         average="avg_review_stars", k1="review_count", k2="name",
                                         k3="city"),
    "review_stars_dist": dict(stars="review_stars", total="n_review_stars", k1="review_stars"),
    "business_stars_dist": dict(stars="business_stars", total="n_business_stars", k1="business_stars"),
    "sentiment_dist": dict(sentiment="sentiment", total="n_rows", k1="sentiment"),
}
_STACKED_TYPES = [("name", "string"), ("city", "string"), ("stars", "float"), ("sentiment", "int"),
                  ("review_count", "int"), ("total", "bigint"), ("average", "double")]
_RANKED = [r for r in _LAYOUT if r.startswith("top10_")]


def stacked_from_aggregates(aggs: DataFrame, k: int = K) -> DataFrame:
    """All eight reports in the stacked layout, positioned, from the group table.

    Two window passes rank every report at once: the rankings keep their
    first k rows (Spark limits each window partition before the shuffle, so
    a report never gathers all its groups in one task), and the
    distributions keep every group.
    """
    def part(report):
        lay = _LAYOUT[report]

        def pick(c):
            return F.col(lay[c]) if c in lay else F.lit(None)

        return _group(aggs, report).select(
            F.lit(report).alias("report"),
            *[pick(c).cast(t).alias(c) for c, t in _STACKED_TYPES],
            pick("k1").cast("double").alias("_k1"), pick("k2").cast("string").alias("_k2"),
            pick("k3").cast("string").alias("_k3"))

    def ranked(reports_):
        out = None
        for r in reports_:
            out = part(r) if out is None else out.unionByName(part(r))
        w = Window.partitionBy("report").orderBy(F.col("_k1").desc_nulls_last(), _asc("_k2"), _asc("_k3"))
        return out.withColumn("position", F.row_number().over(w).cast("int"))

    tops = ranked(_RANKED).where(F.col("position") <= k)
    dists = ranked([r for r in _LAYOUT if r not in _RANKED])
    cols = ["report", "position"] + [c for c, _ in _STACKED_TYPES]
    return tops.select(*cols).unionByName(dists.select(*cols))
