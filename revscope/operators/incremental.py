"""A sentiment classifier that learns new reviews without reading the old ones again.

Everything the model is made of can be added up: rows by class and share,
document frequencies, and term frequencies by class. Each batch of reviews is
counted once and its counts are kept; the model is made from the sums.

    <path>/rows/batch=<name>      the batch's hashed rows, by review id
    <path>/classes/batch=<name>   its rows by sentiment and share
    <path>/buckets/batch=<name>   its counts by hashed word
    <path>/model                  the model of all batches

A batch that is learned again under its name replaces its counts. Reviews that
another batch holds are left out by their ids, so neither a repeated delivery
nor a different cut into batches changes the model.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.operators import model as nb

SENTIMENTS = (-1, 0, 1)


class GrowingClassifier:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, part: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/{part}").withColumn("batch", F.col("batch").cast("string"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def batches(self) -> set[str]:
        """The names of all batches that are fully counted."""
        done = self._read("buckets")
        return set() if done is None else {r.batch for r in done.select("batch").distinct().collect()}

    def learn(self, rows: DataFrame, batch: str) -> None:
        """Count a batch of (review_id, text, sentiment) rows with non-null texts, each review once.

        A name must hold a letter, so that folders keep it as it is.
        """
        rows, known = rows.dropDuplicates(["review_id"]), self._read("rows")
        if known is not None:
            rows = rows.join(known.where(F.col("batch") != batch).select("review_id"), "review_id", "left_anti")
        table = nb.model_table(rows.select("review_id", "text", "sentiment"), f"{self.path}/rows/batch={batch}")
        table.groupBy("sentiment", "in_train").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{self.path}/classes/batch={batch}")
        nb.bucket_counts(table, SENTIMENTS).write.mode("overwrite").parquet(f"{self.path}/buckets/batch={batch}")

    def model(self, min_doc_freq: int = 0) -> nb.SentimentModel:
        """The model of everything learned so far, saved in place of the last one."""
        classes = self._read("classes").groupBy("sentiment", "in_train").agg(F.sum("n").alias("n"))
        shares = {(r.sentiment, r.in_train): r.n for r in classes.collect()}
        tf = [F.sum(F.col("tf")[SENTIMENTS.index(s)]) for s in nb.sentiments_of(shares)]
        buckets = self._read("buckets").groupBy("bucket").agg(F.sum("df").alias("df"), F.array(*tf).alias("tf"))
        return nb.from_counts(shares, buckets, f"{self.path}/model", min_doc_freq)

    def rows(self) -> DataFrame:
        """The hashed rows of all batches, with the column `batch`."""
        return self._read("rows")
