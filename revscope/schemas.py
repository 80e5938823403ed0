"""Declared schemas of the sources, the interchange table and the reports."""

from pyspark.sql import types as T

S, F_, I, L, D = T.StringType(), T.FloatType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()
STR_MAP = T.MapType(T.StringType(), T.StringType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REVIEWS = _struct(
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", F_),
    ("useful", I), ("funny", I), ("cool", I), ("text", S), ("date", TS),
)

BUSINESSES = _struct(
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", F_), ("longitude", F_), ("stars", F_),
    ("review_count", I), ("is_open", I), ("attributes", STR_MAP),
    ("categories", S), ("hours", STR_MAP),
)

# The prepared table: one review joined to one business row.
ENRICHED_COLUMNS = [
    "business_id", "review_stars", "useful", "funny", "cool", "text", "date",
    "name", "city", "state", "latitude", "longitude", "business_stars",
    "review_count", "is_open",
]
ENRICHED = _struct(
    ("business_id", S), ("review_stars", F_), ("useful", I), ("funny", I),
    ("cool", I), ("text", S), ("date", TS), ("name", S), ("city", S),
    ("state", S), ("latitude", F_), ("longitude", F_), ("business_stars", F_),
    ("review_count", I), ("is_open", I),
)
ENRICHED_WITH_ID = T.StructType([T.StructField("review_id", S, True)] + ENRICHED.fields)
ENRICHED_WIDE = T.StructType(
    ENRICHED.fields
    + [T.StructField("attributes", STR_MAP, True), T.StructField("categories", S, True),
       T.StructField("hours", STR_MAP, True)]
)

# The interchange table as delimited text gives it: every column a string.
INTERCHANGE_COLUMNS = ["review_id"] + ENRICHED_COLUMNS
INTERCHANGE_TEXT = T.StructType([T.StructField(c, S, True) for c in INTERCHANGE_COLUMNS])

FLOAT_COLUMNS = ["review_stars", "business_stars", "latitude", "longitude"]
INT_COLUMNS = ["useful", "funny", "cool", "review_count", "is_open"]

# Report tables as the dashboard reads them.
REPORT_SCHEMAS = {
    "top10_result_review": _struct(("name", S), ("review_stars_total", L)),
    "top10_business_review": _struct(("name", S), ("business_stars_total", L)),
    "top10_city_review": _struct(("city", S), ("business_stars_total", L)),
    "top10_city_business_count": _struct(("city", S), ("count", L)),
    "top10_most_reviewed_business": _struct(
        ("name", S), ("review_count", I), ("city", S), ("review_stars_average", D)),
    "review_stars_dist": _struct(("review_stars", F_), ("review_stars_total", L)),
    "business_stars_dist": _struct(("business_stars", F_), ("business_stars_total", L)),
    "sentiment_dist": _struct(("sentiment", I), ("sentiment_total", L)),
}
REPORT_NAMES = list(REPORT_SCHEMAS)

# All reports stacked into one table.
STACKED_REPORTS = _struct(
    ("report", S), ("position", I), ("name", S), ("city", S), ("stars", F_),
    ("sentiment", I), ("review_count", I), ("total", L), ("average", D),
)

RESULT = _struct(("model", S), ("accuracy", D))
