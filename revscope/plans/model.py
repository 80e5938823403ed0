"""Sentiment model jobs over the typed interchange rows."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.functions.sentiment import sentiment
from revscope.operators import features as fx
from revscope.operators import model as nb
from revscope.plans import sql_fragments as sq
from revscope.plans.tables import prepared_with_ids, typed_enriched
from revscope.session import job_dir
from revscope.sources import tables
from revscope.sources.delimited import write_report


def _model_rows(spark, root) -> DataFrame:
    return fx.model_rows(typed_enriched(spark, root))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased whitespace tokens of every model row."""
    return fx.tokenize(_model_rows(spark, root)).select("review_id", "tokens")


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every model row without English stop words."""
    return fx.remove_stop_words(_model_rows(spark, root)).select("review_id", "words")


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """(review_id, bucket, tf): hashed word counts of every model row."""
    tf = fx.term_frequencies(_model_rows(spark, root)).select("review_id", "raw_features")
    return fx.sparse_entries(tf, "raw_features").select(
        "review_id", F.col("bucket").cast("int"), F.col("raw_features").alias("tf"))


def _tf_idf(spark, root, min_doc_freq, job) -> DataFrame:
    table = nb.model_table(_model_rows(spark, root), f"{job_dir(spark, job, root)}/rows")
    return nb.tf_idf(table, min_doc_freq)


def tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """(review_id, bucket, tf, weight) with IDF fitted over all model rows."""
    return _tf_idf(spark, root, 0, "tf_idf")


def tf_idf_min_df(spark: SparkSession, root: str) -> DataFrame:
    """As tf_idf, with zero weight for buckets in fewer than five model rows."""
    return _tf_idf(spark, root, 5, "tf_idf_min_df")


def index_labels(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment classes with their label index (by descending frequency) and row counts."""
    counts = _model_rows(spark, root).groupBy("sentiment").agg(F.count(F.lit(1)).alias("rows"))
    # One row per class (at most three): the order is fixed on the driver.
    order = nb.label_order({r["sentiment"]: r["rows"] for r in counts.collect()})
    label = F.array_position(F.array(*[F.lit(int(s)) for s in order]), F.col("sentiment")) - 1
    return counts.select("sentiment", label.cast("double").alias("label"), "rows")


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Each model row's reproducible train (80%) or test share."""
    return _model_rows(spark, root).select("review_id", nb.split_column().alias("in_train"))


def _fit(spark, root, job, min_doc_freq=0):
    work = job_dir(spark, job, root)
    table = nb.model_table(_model_rows(spark, root), f"{work}/rows")
    return nb.fit(table, f"{work}/model", min_doc_freq), table


def fit_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Per-class parameters of the naive Bayes model fitted on the training share."""
    model, _ = _fit(spark, root, "fit_naive_bayes")
    return model.parameters(spark)


def predict_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Predicted sentiment of every test row."""
    model, table = _fit(spark, root, "predict_sentiment")
    return nb.test_predictions(model, table)


def _accuracy(spark, root, job, min_doc_freq) -> float:
    model, table = _fit(spark, root, job, min_doc_freq)
    return float(nb.accuracy(nb.test_predictions(model, table)).first()["accuracy"])


def _classify(spark, root, min_doc_freq, job) -> DataFrame:
    acc = _accuracy(spark, root, job, min_doc_freq)
    out = spark.createDataFrame([(nb.MODEL_NAME, acc)], "model string, accuracy double")
    write_report(out, f"{job_dir(spark, job, root)}/result")
    return out


def classify_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Train the classifier, publish its test accuracy as a one-row result."""
    return _classify(spark, root, 0, "classify_sentiment")


def classify_sentiment_min_df(spark: SparkSession, root: str) -> DataFrame:
    """The classifier with buckets seen in fewer than five model rows ignored."""
    return _classify(spark, root, 5, "classify_sentiment_min_df")


def compare_min_doc_freq(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy with minimum document frequency 0 and 5, on one hashed table."""
    work = job_dir(spark, "compare_min_doc_freq", root)
    table = nb.model_table(_model_rows(spark, root), f"{work}/rows")
    out = []
    for m in (0, 5):
        model = nb.fit(table, f"{work}/model_{m}", m)
        out.append((m, float(nb.accuracy(nb.test_predictions(model, table)).first()["accuracy"])))
    return spark.createDataFrame(out, "min_doc_freq int, accuracy double")


def accuracy_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """The model's test accuracy and its complement as an 'Error' row."""
    model, table = _fit(spark, root, "accuracy_breakdown")
    rows = nb.accuracy_breakdown(nb.test_predictions(model, table)).collect()
    out = spark.createDataFrame([tuple(r) for r in rows], "model string, accuracy double")
    write_report(out, f"{job_dir(spark, 'accuracy_breakdown', root)}/result")
    return out


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Test rows per (star sentiment, predicted sentiment) pair of the classifier."""
    model, table = _fit(spark, root, "confusion_matrix")
    return (nb.test_predictions(model, table).groupBy("sentiment", "predicted")
            .agg(F.count(F.lit(1)).alias("rows")))


def fit_and_save(spark: SparkSession, root: str, refit: bool = False) -> str:
    """The saved classifier fitted on the interchange rows; returns its path.

    A model already saved for the very same files (by this library version) is
    reused unless `refit`, so batch and streaming scoring share one fit.
    """
    work = job_dir(spark, "sentiment_model", root, tables.fingerprint(spark, root, "enriched_rows"))
    path = f"{work}/model"
    if not refit:
        try:
            nb.SentimentModel.load(spark, path)
            return path
        except AnalysisException:
            pass
    nb.fit(nb.model_table(_model_rows(spark, root), f"{work}/rows"), path)
    return path


def score_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Predict sentiment of freshly prepared reviews with the saved classifier."""
    model = nb.SentimentModel.load(spark, fit_and_save(spark, root))
    rows = prepared_with_ids(spark, root).where(F.col("text").isNotNull()).select("review_id", "text")
    return nb.score(model, rows)


def project_features(spark: SparkSession, root: str) -> DataFrame:
    """Per model row: business rating, stored review count, sentiment, and its raw and weighted word features."""
    typed = typed_enriched(spark, root).where(F.col("text").isNotNull())
    rows = typed.select("review_id", "business_stars", "review_count", sentiment("review_stars").alias("sentiment"), "text")
    table = nb.model_table(rows, f"{job_dir(spark, 'project_features', root)}/rows")
    return nb.feature_table(table, ["review_id", "business_stars", "review_count", "sentiment"], table.count())


def review_length_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Model rows per star sentiment and number of words, with the share of that sentiment's rows up to that length."""
    words = F.size(F.filter("tokens", lambda t: t != ""))
    counts = (fx.tokenize(_model_rows(spark, root)).groupBy("sentiment", words.alias("words"))
              .agg(F.count(F.lit(1)).alias("reviews")))
    of_sentiment = Window.partitionBy("sentiment")
    up_to = F.sum("reviews").over(of_sentiment.orderBy("words"))
    return counts.withColumn("share_up_to", up_to / F.sum("reviews").over(of_sentiment))


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the stored interchange rows.

_MODEL_ROWS = f"(SELECT review_id, text, {sq.sentiment('review_stars')} AS sentiment FROM {sq.TYPED_ENRICHED} WHERE text IS NOT NULL)"

SPLIT_TRAIN_TEST_SQL = (f"SELECT review_id, substr(md5('42:' || review_id), 1, 8) < 'cccccccd' AS in_train "
                        f"FROM {_MODEL_ROWS}")

INDEX_LABELS_SQL = f"""
SELECT sentiment, CAST(row_number() OVER (ORDER BY rows DESC, CAST(sentiment AS VARCHAR)) - 1 AS DOUBLE) AS label,
       rows
FROM (SELECT sentiment, count(*) AS rows FROM {_MODEL_ROWS} GROUP BY sentiment)"""

TOKENIZE_SQL = rf"""
SELECT review_id,
       CASE WHEN regexp_full_match(lower(text), '[ \t\n\x0B\f\r]*') THEN []::VARCHAR[]
            ELSE regexp_split_to_array(regexp_replace(lower(text), '[ \t\n\x0B\f\r]+$', ''),
                                       '[ \t\n\x0B\f\r]')
       END AS tokens
FROM {_MODEL_ROWS}"""

REMOVE_STOP_WORDS_SQL = (f"SELECT review_id, {sq.without_stop_words(sq.tokens('text'))} AS words "
                         f"FROM {_MODEL_ROWS}")

TERM_FREQUENCIES_SQL = sq.model_ctes(0) + "SELECT review_id, bucket, tf FROM tf"

TF_IDF_SQL = sq.model_ctes(0) + "SELECT review_id, bucket, tf, x AS weight FROM w"

TF_IDF_MIN_DF_SQL = sq.model_ctes(5) + "SELECT review_id, bucket, tf, x AS weight FROM w"

FIT_NAIVE_BAYES_SQL = sq.model_ctes(0) + (
    "SELECT sentiment, CAST(label AS DOUBLE) AS label, n_c AS train_rows, log_prior, weight_total FROM params")

PREDICT_SENTIMENT_SQL = sq.model_ctes(0) + "SELECT review_id, sentiment, predicted FROM pred"

_ACCURACY = ("SELECT 'Naive Bayes Classification' AS model, avg(CAST(predicted = sentiment AS DOUBLE)) AS accuracy "
             "FROM pred")

CLASSIFY_SENTIMENT_SQL = sq.model_ctes(0) + _ACCURACY

CLASSIFY_SENTIMENT_MIN_DF_SQL = sq.model_ctes(5) + _ACCURACY

COMPARE_MIN_DOC_FREQ_SQL = " UNION ALL ".join(
    f"SELECT {m} AS min_doc_freq, accuracy FROM ({sq.model_ctes(m)}{_ACCURACY})" for m in (0, 5))

ACCURACY_BREAKDOWN_SQL = sq.model_ctes(0) + (
    ", acc AS (SELECT avg(CAST(predicted = sentiment AS DOUBLE)) AS a FROM pred) "
    "SELECT 'Naive Bayes Classification' AS model, a AS accuracy FROM acc "
    "UNION ALL SELECT 'Error' AS model, 1.0 - a AS accuracy FROM acc")

CONFUSION_MATRIX_SQL = sq.model_ctes(0) + "SELECT sentiment, predicted, count(*) AS rows FROM pred GROUP BY ALL"

SCORE_REVIEWS_SQL = sq.model_ctes(0, score_rows=sq.PREPARED_WITH_IDS) + "SELECT review_id, predicted FROM scored"

REVIEW_LENGTH_BY_SENTIMENT_SQL = f"""
SELECT sentiment, words, reviews,
       sum(reviews) OVER (PARTITION BY sentiment ORDER BY words) / sum(reviews) OVER (PARTITION BY sentiment) AS share_up_to
FROM (SELECT sentiment, words, count(*) AS reviews
      FROM (SELECT sentiment, CAST(len(list_filter(regexp_split_to_array(text, '[ \\t\\n\\x0B\\f\\r]'), lambda x: x <> '')) AS INT) AS words
            FROM {_MODEL_ROWS}) GROUP BY ALL)"""
