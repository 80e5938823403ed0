"""Multinomial naive Bayes sentiment model on TF-IDF of review text.

The model follows the classification job:

1. model rows (review id, text, star sentiment) are tokenized and hashed
   (see `revscope.operators.features`) and written once as a table, cutting
   the lineage before the passes that follow;
2. document frequencies, and so the IDF weights, and the label index are
   taken over all model rows, test rows included;
3. rows are split by key: a row trains when md5('<seed>:<review_id>') falls
   below the 80% bound, so the split is reproducible, independent of
   partitioning, and keeps repeated rows together;
4. naive Bayes (smoothing 1) is fitted on the training share only.

For class c with n_c of n training rows and C classes, the log prior is
ln((n_c+1)/(n+C)). With S_cj the summed TF-IDF weight x_j of bucket j over
the class's training rows and S_c = sum_j S_cj, the log likelihood of bucket
j is ln((S_cj+1)/(S_c+2^20)). A row is scored for each class as
log prior + sum_j x_j * log likelihood and predicted as the best class; ties
go to the smaller label index. Since the log likelihood is
ln(1/(S_c+2^20)) + ln(S_cj+1), the score is

    prior_c + default_c * X + sum_j x_j * ln(S_cj + 1),   X = sum_j x_j,

so only buckets a class has seen need a table entry.

Fitting is one aggregation of sparse (row, bucket) entries by bucket; partial
aggregation collapses hot buckets map-side, so no task ever merges dense
2^20-wide vectors and nothing data-sized reaches the driver. The bucket table
(IDF and per-class ln(S_cj+1) for every bucket seen) has at most 2^20 rows
whatever the data size. Every task holds it and scores rows where they lie. A class indexed but missing from training, or an empty
test share, fails clearly instead of giving a model whose labels do not line
up with its classes.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.keys import in_keyed_share
from revscope.operators import features as fx
from revscope.operators.prepare import spread

TRAIN_FRACTION = 0.8
SEED = 42
SMOOTHING = 1.0
MODEL_NAME = "Naive Bayes Classification"


class ModelDataError(ValueError):
    """Training data cannot give a model whose labels line up with classes."""


def split_column(key: str = "review_id", train: float = TRAIN_FRACTION, seed: int = SEED):
    return in_keyed_share(key, train, seed)


def model_table(rows: DataFrame, path: str, train: float = TRAIN_FRACTION, seed: int = SEED) -> DataFrame:
    """Write hashed model rows to `path`; return the written table.

    Columns: those of `rows` without the text, in_train, buckets and tfs (the
    sparse term frequencies).
    """
    hashed = fx.term_frequencies(spread(rows))
    raw = F.unwrap_udt("raw_features")
    table = hashed.select(
        *[c for c in rows.columns if c != "text"],
        split_column("review_id", train, seed).alias("in_train"),
        raw.indices.alias("buckets"), raw["values"].alias("tfs"))
    table.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def entries(table: DataFrame) -> DataFrame:
    """One row per stored (row, bucket) term frequency."""
    ex = F.explode(F.arrays_zip("buckets", "tfs"))
    keep = [c for c in table.columns if c not in ("buckets", "tfs")]
    return (table.select(*keep, ex.alias("_e"))
            .select(*keep, F.col("_e.buckets").alias("bucket"), F.col("_e.tfs").alias("tf")))


def idf_weights(entries_: DataFrame, n_rows: int, min_doc_freq: int = 0) -> DataFrame:
    """(bucket, df, idf): idf = ln((N+1)/(df+1)), or 0 when df < min_doc_freq.

    A row's sparse vector holds each bucket once, so counting entries per
    bucket counts the rows holding it.
    """
    df = entries_.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    return df.select("bucket", "df", idf_of("df", n_rows, min_doc_freq).alias("idf"))


def idf_of(df: str, n_rows: int, min_doc_freq: int):
    return F.when(F.col(df) >= min_doc_freq, F.ln(F.lit(n_rows + 1.0) / (F.col(df) + 1.0))).otherwise(0.0)


def tf_idf(table: DataFrame, min_doc_freq: int = 0) -> DataFrame:
    """(review_id, bucket, tf, weight) for every stored entry of a keyed model table.

    weight = tf * ln((N+1)/(df+1)) over all rows of the table (zero below
    `min_doc_freq`); the IDF table has at most one row per bucket, which
    bounds its broadcast.
    """
    e = entries(table.select("review_id", "buckets", "tfs"))
    idf = idf_weights(e, table.count(), min_doc_freq)
    return (e.join(F.broadcast(idf.select("bucket", "idf")), "bucket")
            .select("review_id", F.col("bucket").cast("int"), "tf", (F.col("tf") * F.col("idf")).alias("weight")))


@dataclass
class SentimentModel:
    """A fitted model: class parameters on the driver, the bucket table in storage."""

    sentiments: list        # sentiment by label index
    train_rows: list        # n_c
    log_prior: list
    weight_total: list      # S_c
    n_rows: int             # N, for IDF of buckets unseen at fit time
    min_doc_freq: int
    num_features: int
    buckets: DataFrame      # bucket, df, idf, d (array of ln(S_cj + smoothing) - ln(smoothing))
    smoothing: float = SMOOTHING

    @property
    def log_default(self) -> list:
        s = self.smoothing
        return [float(math.log(s) - math.log(w + s * self.num_features)) for w in self.weight_total]

    def unseen_idf(self) -> float:
        return 0.0 if self.min_doc_freq > 0 else float(math.log(self.n_rows + 1.0))

    def save(self, path: str) -> None:
        spark = self.buckets.sparkSession
        self.buckets.write.mode("overwrite").parquet(f"{path}/buckets")
        classes = [(i, int(s), int(n), float(p), float(w), int(self.n_rows), int(self.min_doc_freq),
                    int(self.num_features), float(self.smoothing))
                   for i, (s, n, p, w) in enumerate(zip(self.sentiments, self.train_rows, self.log_prior,
                                                        self.weight_total))]
        spark.createDataFrame(classes, CLASSES_SCHEMA).write.mode("overwrite").parquet(f"{path}/classes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        rows = sorted(spark.read.parquet(f"{path}/classes").collect(), key=lambda r: r.label)
        r0 = rows[0]
        return cls([r.sentiment for r in rows], [r.train_rows for r in rows], [r.log_prior for r in rows],
                   [r.weight_total for r in rows], r0.n_rows, r0.min_doc_freq, r0.num_features,
                   spark.read.parquet(f"{path}/buckets"), r0.smoothing)

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Per class: sentiment, label, train_rows, log_prior, weight_total."""
        return spark.createDataFrame(
            [(int(s), float(i), int(n), float(p), float(w)) for i, (s, n, p, w) in
             enumerate(zip(self.sentiments, self.train_rows, self.log_prior, self.weight_total))],
            "sentiment int, label double, train_rows bigint, log_prior double, weight_total double")

    def scorer(self):
        """A column function (buckets, tfs) -> predicted sentiment.

        The bucket table has at most 2^20 rows, whatever the data, so it is held
        as arrays by every task and each row is scored where it lies. Rows
        without words get the class with the largest prior.
        """
        rows = self.buckets.select("bucket", "idf", "d").toArrow()
        classes = len(self.sentiments)
        idf = np.full(self.num_features, self.unseen_idf())
        weights = np.zeros((self.num_features, classes))
        bucket = rows.column("bucket").to_numpy()
        idf[bucket] = rows.column("idf").to_numpy()
        weights[bucket] = rows.column("d").combine_chunks().flatten().to_numpy().reshape(-1, classes)
        held = self.buckets.sparkSession.sparkContext.broadcast((idf, weights))
        prior, default, sentiments = (np.array(x) for x in (self.log_prior, self.log_default, self.sentiments))

        @F.pandas_udf("int")
        def predict(buckets: pd.Series, tfs: pd.Series) -> pd.Series:
            idf, weights = held.value
            row = np.repeat(np.arange(len(buckets)), buckets.map(len))
            at = np.concatenate([np.zeros(0, np.int64), *buckets]).astype(np.int64)
            x = np.concatenate([np.zeros(0), *tfs]) * idf[at]
            scores = prior + np.outer(np.bincount(row, x, len(buckets)), default)
            for c in range(len(prior)):
                scores[:, c] += np.bincount(row, x * weights[at, c], len(buckets))
            return pd.Series(sentiments[scores.argmax(axis=1)])

        return predict

    def predict(self, table: DataFrame, carry=("review_id", "sentiment")) -> DataFrame:
        """Predicted sentiment for every row of a hashed table (see `model_table`), without a shuffle."""
        return table.select(*carry, self.scorer()("buckets", "tfs").alias("predicted"))


CLASSES_SCHEMA = ("label int, sentiment int, train_rows bigint, log_prior double, weight_total double, "
                  "n_rows bigint, min_doc_freq int, num_features int, smoothing double")


def label_order(counts: dict) -> list:
    """Sentiments by descending frequency; ties by the sentiment as text."""
    return sorted(counts, key=lambda s: (-counts[s], str(s)))


def class_counts(table: DataFrame) -> dict:
    """{(sentiment, in_train): rows} of a keyed model table."""
    return {(r["sentiment"], r["in_train"]): r["n"] for r in
            table.groupBy("sentiment", "in_train").agg(F.count(F.lit(1)).alias("n")).collect()}


def bucket_counts(table: DataFrame, sentiments) -> DataFrame:
    """(bucket, df, tf): rows with the bucket, and its term frequencies in the training rows of each sentiment.

    The IDF of a bucket is the same for all rows, so a class's summed weight is
    the IDF times its summed term frequency: one aggregation gives both. Counts
    of different rows can be added up.
    """
    e = entries(table.select("sentiment", "in_train", "buckets", "tfs"))
    return e.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"), *[
        F.coalesce(F.sum(F.when(F.col("in_train") & (F.col("sentiment") == int(s)), F.col("tf"))), F.lit(0.0)).alias(f"_t{i}")
        for i, s in enumerate(sentiments)]).select("bucket", "df", F.array(*[f"_t{i}" for i in range(len(sentiments))]).alias("tf"))


def sentiments_of(shares: dict) -> list:
    """The classes of `class_counts` in label order; fails when one has no training rows or nothing is left to test."""
    totals = {}
    for (s, _), n in shares.items():
        totals[s] = totals.get(s, 0) + n
    sentiments = label_order(totals)
    missing = [s for s in sentiments if shares.get((s, True), 0) == 0]
    if missing:
        raise ModelDataError(f"training share lacks sentiment class(es) {missing}")
    if sum(n for (_, t), n in shares.items() if not t) == 0:
        raise ModelDataError("test share is empty")
    return sentiments


def fit(table: DataFrame, path: str, min_doc_freq: int = 0, smoothing: float = SMOOTHING) -> SentimentModel:
    """Fit on a keyed model table; the model is written under `path` and returned."""
    shares = class_counts(table)
    return from_counts(shares, bucket_counts(table, sentiments_of(shares)), path, min_doc_freq, smoothing)


def from_counts(shares: dict, per_bucket: DataFrame, path: str, min_doc_freq: int = 0, smoothing: float = SMOOTHING) -> SentimentModel:
    """The model of counted rows; `tf` of the buckets follows the order of `sentiments_of(shares)`."""
    spark, sentiments, n_rows = per_bucket.sparkSession, sentiments_of(shares), sum(shares.values())
    train_rows = [shares[(s, True)] for s in sentiments]
    n_train, n_classes = sum(train_rows), len(sentiments)
    log_prior = [math.log((c + smoothing) / (n_train + n_classes * smoothing)) for c in train_rows]
    weighted = per_bucket.select("bucket", "df", idf_of("df", n_rows, min_doc_freq).alias("idf"), "tf")
    weighted.select("bucket", "df", "idf", F.transform("tf", lambda t: t * F.col("idf")).alias("s")).write.mode(
        "overwrite").parquet(f"{path}/_sums")
    sums = spark.read.parquet(f"{path}/_sums")
    weight_total = [float(x or 0.0) for x in sums.agg(*[F.sum(F.col("s")[i]) for i in range(n_classes)]).first()]
    buckets = sums.select("bucket", "df", "idf", F.transform("s", lambda x: F.ln((x + smoothing) / smoothing)).alias("d"))
    model = SentimentModel(sentiments, train_rows, log_prior, weight_total, n_rows, min_doc_freq,
                           fx.NUM_FEATURES, buckets, smoothing)
    model.save(path)
    model.buckets = spark.read.parquet(f"{path}/buckets")
    return model


def test_predictions(model: SentimentModel, table: DataFrame) -> DataFrame:
    """Test rows scored by the model: review_id, sentiment, predicted."""
    return model.predict(table.where(~F.col("in_train")))


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: share of rows whose predicted sentiment equals the sentiment."""
    return predictions.agg(F.avg((F.col("predicted") == F.col("sentiment")).cast("double")).alias("accuracy"))


def result(predictions: DataFrame) -> DataFrame:
    """One row: model name and test accuracy."""
    return accuracy(predictions).select(F.lit(MODEL_NAME).alias("model"), "accuracy")


def accuracy_breakdown(predictions: DataFrame) -> DataFrame:
    """Accuracy and its complement ('Error'), from a single scoring pass."""
    acc = accuracy(predictions)
    rows = F.inline(F.array(
        F.struct(F.lit(MODEL_NAME).alias("model"), F.col("accuracy")),
        F.struct(F.lit("Error").alias("model"), (F.lit(1.0) - F.col("accuracy")).alias("accuracy"))))
    return acc.select(rows)


def classify(rows: DataFrame, work: str, min_doc_freq: int = 0, train: float = TRAIN_FRACTION,
             seed: int = SEED):
    """The classification job over model rows (review_id, text, sentiment).

    Intermediate tables and the model go under `work`. Returns (model, keyed
    table, test predictions, one-row result).
    """
    table = model_table(rows, f"{work}/rows", train, seed)
    model = fit(table, f"{work}/model", min_doc_freq)
    predictions = test_predictions(model, table)
    return model, table, predictions, result(predictions)


def score(model: SentimentModel, rows: DataFrame, carry=("review_id",)) -> DataFrame:
    """Predicted sentiment of new rows (with a non-null text): the `carry` columns and predicted."""
    raw = F.unwrap_udt("raw_features")
    hashed = fx.term_frequencies(rows, model.num_features)
    return hashed.select(*carry, model.scorer()(raw.indices, raw["values"]).alias("predicted"))


def feature_table(table: DataFrame, carry, n_rows: int) -> DataFrame:
    """The `carry` columns and each row's words as three lists: buckets, raw_features (tf) and features (TF-IDF).

    The document frequencies, at most one for each bucket, are held by every task.
    """
    idf = idf_weights(entries(table.select("buckets", "tfs")), n_rows).select("bucket", "idf").toArrow()
    weights = np.zeros(fx.NUM_FEATURES)
    weights[idf.column("bucket").to_numpy()] = idf.column("idf").to_numpy()
    held = table.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("array<double>")
    def weigh(buckets: pd.Series, tfs: pd.Series) -> pd.Series:
        return pd.Series([tf * held.value[b.astype(np.int64)] for b, tf in zip(buckets, tfs)])

    return table.select(*carry, "buckets", F.col("tfs").alias("raw_features"), weigh("buckets", "tfs").alias("features"))
