"""Reviews and businesses stored in buckets, so that joining them moves no reviews.

A join by business normally shuffles all reviews each time. Here they are
shuffled once, when they are stored: both tables are cut into the same number
of buckets by (business_id, part), and Spark joins bucket with bucket.

A business with more reviews than an even share has its reviews dealt over
several parts by their ids, and its business row is stored once for each part.
Reviews without a business id match nothing and are dealt over all buckets.

Reviews that arrive later are added to the same buckets, and only they are
moved. They keep to the parts there were at first: store both tables anew when
another business has become that popular.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.operators.skew import HOT_ROWS, hot_keys

KEYS = ["business_id", "part"]


class BucketedReviews:
    """The catalogue tables `<name>_reviews` and `<name>_businesses`, with their files under `path`."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark, self.name, self.path = spark, name, path.rstrip("/")

    def store(self, reviews: DataFrame, businesses: DataFrame, buckets: int | None = None, hot_rows: int = HOT_ROWS) -> None:
        """Write both tables. `buckets` is by default the number of shuffle partitions; tables of that name are an error."""
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        parts = self.spark.createDataFrame(sorted(hot_keys(reviews, "business_id", hot_rows).items()), "business_id string, parts int")
        parts.coalesce(1).write.parquet(f"{self.path}/parts")
        every_part = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
        repeated = businesses.join(F.broadcast(parts), "business_id", "left").withColumn("part", every_part).drop("parts")
        for kind, rows in (("reviews", self._dealt(reviews, buckets)), ("businesses", repeated)):
            (rows.repartition(buckets, *KEYS).write.bucketBy(buckets, *KEYS).sortBy(*KEYS)
             .option("path", f"{self.path}/{kind}").saveAsTable(f"{self.name}_{kind}"))

    def add(self, reviews: DataFrame) -> None:
        """Add later reviews to their buckets; columns they lack become null."""
        stored = self.reviews()
        buckets = int(self.spark.sql(f"DESCRIBE EXTENDED {self.name}_reviews").where("col_name = 'Num Buckets'").first()["data_type"])
        rows = stored.limit(0).unionByName(self._dealt(reviews, buckets), allowMissingColumns=True)
        rows.select(*stored.columns).repartition(buckets, *KEYS).write.insertInto(f"{self.name}_reviews")

    def _dealt(self, reviews: DataFrame, buckets: int) -> DataFrame:
        parts = self.spark.read.schema("business_id string, parts int").parquet(f"{self.path}/parts")
        count = F.when(F.col("business_id").isNull(), buckets).otherwise(F.coalesce("parts", F.lit(1)))
        return (reviews.join(F.broadcast(parts), "business_id", "left")
                .withColumn("part", F.pmod(F.xxhash64("review_id"), count).cast("int")).drop("parts"))

    def reviews(self) -> DataFrame:
        return self.spark.table(f"{self.name}_reviews")

    def businesses(self) -> DataFrame:
        """The business rows, repeated for each of their parts."""
        return self.spark.table(f"{self.name}_businesses")

    def join(self, review_columns: list[str], business_columns: list[str]) -> DataFrame:
        """Every review with every row of its business: business_id and the named columns."""
        reviews, businesses = self.reviews().select(*KEYS, *review_columns), self.businesses().select(*KEYS, *business_columns)
        return reviews.join(businesses, KEYS).drop("part")
