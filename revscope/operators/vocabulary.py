"""Whole words of cleaned review texts: what they say about sentiment and about businesses.

Unlike the classifier's hashed buckets, words here are exact. A text's words
are its pieces between spaces, without English stop words, each once.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.sentiment import sentiment


def distinct_words(text: str | Column) -> Column:
    """The different words of a cleaned text; none for null."""
    stop = F.array(*map(F.lit, ["", *StopWordsRemover.loadDefaultStopWords("english")]))
    text = F.col(text) if isinstance(text, str) else text
    return F.array_except(F.split(F.coalesce(text, F.lit("")), " "), stop)


def sentiment_lexicon(reviews: DataFrame, path: str) -> DataFrame:
    """(word, positive_reviews, negative_reviews, ratio) from (stars, text) of cleaned reviews, one row each.

    ratio compares the smoothed shares of positive and of negative reviews that
    hold the word: ((p + 1) / (P + 2)) / ((n + 1) / (M + 2)). Neutral reviews and
    null texts are left out. Counts are written to `path` in one pass: each
    review also counts for the null word, whose counts are P and M.
    """
    opinion = reviews.where("text is not null").select(sentiment("stars").alias("sentiment"), distinct_words("text").alias("words"))
    counts = (opinion.where("sentiment <> 0").select("sentiment", F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("word"))
              .groupBy("word").agg(F.count_if(F.col("sentiment") == 1).alias("positive_reviews"),
                                   F.count_if(F.col("sentiment") == -1).alias("negative_reviews")))
    counts.write.mode("overwrite").parquet(path)
    counts = reviews.sparkSession.read.parquet(path)
    total = counts.where("word is null").first() or (None, 0, 0)
    positive, negative = ((F.col(f"{kind}_reviews") + 1.0) / (total[i] + 2.0) for i, kind in ((1, "positive"), (2, "negative")))
    return counts.where("word is not null").withColumn("ratio", positive / negative)


def business_keywords(reviews: DataFrame, path: str, k: int = 10) -> DataFrame:
    """The k words most typical of each business, from (business_id, name, text) of cleaned reviews, one row each.

    Columns: business_id, rank, name, word, reviews, businesses, score. A word's
    score is the number of the business's reviews that hold it, times
    ln((N + 1) / (businesses that have it + 1)), rounded to six decimals. Ties go
    by word. Counts per business and word are written to `path`; each review
    also counts for the null word, which gives N, also for reviews without words.
    """
    spark = reviews.sparkSession
    words = F.concat(distinct_words("text"), F.array(F.lit(None).cast("string")))
    (reviews.where("text is not null").select("business_id", "name", F.explode(words).alias("word"))
     .groupBy("business_id", "word").agg(F.first("name").alias("name"), F.count(F.lit(1)).alias("reviews")).write.mode("overwrite").parquet(path))
    counts = spark.read.parquet(path)
    total = counts.where("word is null").count()
    spread = counts.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("businesses"))
    score = F.round(F.col("reviews") * F.ln((total + 1.0) / (F.col("businesses") + 1.0)), 6)
    best = Window.partitionBy("business_id").orderBy(F.desc("score"), "word")
    return (counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("business_id", "rank", "name", "word", "reviews", "businesses", "score"))
