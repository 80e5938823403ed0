"""Text features of the sentiment model, built from MLlib stages.

Model rows are typed interchange rows with non-null text (the tokenizer
rejects null). Features are:

* tokens: the text lower-cased and split at every single whitespace
  character (space, tab, LF, VT, FF, CR); trailing empty pieces are dropped,
  others kept, so ' ' has no tokens and ' wow' gives '', 'wow' (the
  empty text, which cleaning never leaves in prepared rows, gives one
  empty token, as Java's split does);
* words: tokens without Spark's default English stop words, matched
  ignoring case. Cleaning has already removed apostrophes, so 'dont' stays;
* raw term frequencies: MurmurHash3 (x86, 32-bit, seed 42) of each word's
  UTF-8 bytes modulo 2^20, counts adding up on collisions;
* TF-IDF: tf * ln((N+1)/(df+1)) with N and df over all model rows (train and
  test), zero below a minimum document frequency; not normalized.

The three steps are row-local MLlib transformers. Vectors stay sparse;
their indices and values are read with `unwrap_udt` and handled as
(row, bucket) entries, never densified to 2^20-wide arrays (see
`revscope.operators.model` for the IDF and the classifier).
"""

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.sentiment import sentiment

NUM_FEATURES = 1 << 20


def model_rows(typed: DataFrame) -> DataFrame:
    """review_id, text and star-derived sentiment of rows with text."""
    return (typed.where(F.col("text").isNotNull())
            .select("review_id", "text", sentiment("review_stars").alias("sentiment")))


def tokenizer() -> Tokenizer:
    return Tokenizer(inputCol="text", outputCol="tokens")


def stop_words_remover() -> StopWordsRemover:
    return StopWordsRemover(inputCol="tokens", outputCol="words", caseSensitive=False, locale="en_US")


def hashing_tf(num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol="words", outputCol="raw_features", numFeatures=num_features)


def tokenize(rows: DataFrame) -> DataFrame:
    return tokenizer().transform(rows)


def remove_stop_words(rows: DataFrame) -> DataFrame:
    return stop_words_remover().transform(tokenize(rows))


def term_frequencies(rows: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    return hashing_tf(num_features).transform(remove_stop_words(rows))


def sparse_entries(df: DataFrame, *vectors: str) -> DataFrame:
    """One row per stored entry of sparse vectors sharing their indices.

    Output keeps the other columns and adds `bucket` and one value column per
    vector, named after it.
    """
    first = F.unwrap_udt(vectors[0])
    zipped = F.arrays_zip(first.indices.alias("bucket"),
                          *[F.unwrap_udt(v)["values"].alias(v) for v in vectors])
    keep = [c for c in df.columns if c not in vectors]
    return (df.select(*keep, F.explode(zipped).alias("_e"))
            .select(*keep, F.col("_e.bucket").alias("bucket"), *[F.col(f"_e.{v}").alias(v) for v in vectors]))
