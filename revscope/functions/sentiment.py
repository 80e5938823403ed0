"""Three-class sentiment derived from a star rating."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_AT = 3.5  # stars at or above: positive
NEGATIVE_AT = 2.5  # stars at or below: negative


def sentiment(stars="review_stars", positive: float = POSITIVE_AT, negative: float = NEGATIVE_AT) -> Column:
    """1 when stars >= positive, -1 when stars <= negative, otherwise 0.

    Null stars give 0. NaN gives 1, because Spark orders NaN above every number.
    """
    s = F.col(stars) if isinstance(stars, str) else stars
    return F.when(s >= positive, 1).when(s <= negative, -1).otherwise(0).cast("int")
