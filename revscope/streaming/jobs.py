"""Streaming versions of the preparation, report and scoring jobs.

Reviews (or export lines) are read as a file stream in table order, at most
`max_files` files per micro-batch (bounding each micro-batch's size);
businesses are a fixed table. Each job
runs with an available-now trigger: it processes everything that has
arrived, records its progress in its checkpoint and stops; run again, it
resumes from the saved progress and adds only what arrived since. Nothing is
dropped for lateness: a review arriving long after its date is judged by its
date. A file counts as read for good, so one that is written anew under the same
name is an error; it takes a new checkpoint and table to read everything again.
"""

from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope import schemas
from revscope.operators import model as nb
from revscope.operators import prepare as prep
from revscope.operators import reports
from revscope.plans import sql_fragments as sq
from revscope.plans.model import fit_and_save
from revscope.session import job_dir
from revscope.sources import json_lines as jl
from revscope.sources import tables
from revscope.streaming import sinks

MAX_FILES = 64


def as_glob(path: str) -> str:
    """The same path as a one-match glob, so a file works as well as a folder.

    The file stream source rejects a plain file path; a glob that matches
    exactly that name is accepted whether it names a file or a folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def replaced_files(spark: SparkSession, path: str, checkpoint: str) -> int:
    """How many of the files that a checkpoint lists as read were written anew since."""
    try:
        log = spark.read.text(f"{checkpoint}/sources/*/*").where("value like '{%'")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    # The log has encoded paths, where a plus sign stands for itself.
    place = lambda name: F.regexp_replace(name, "^file:/+", "file:/")
    read = log.select(F.from_json("value", "path string, timestamp long").alias("file")).select(
        place(F.url_decode(F.replace("file.path", F.lit("+"), F.lit("%2B")))).alias("file"), "file.timestamp")
    now = spark.read.format("binaryFile").load(as_glob(path)).select(
        place("path").alias("file"), F.unix_millis("modificationTime").alias("changed"))
    return read.join(now, "file").where("changed <> timestamp").count()


def read_stream(spark: SparkSession, path: str, schema, max_files: int = MAX_FILES, checkpoint: str = None) -> DataFrame:
    """A Parquet file or folder as a stream of its files, oldest first.

    With the checkpoint of a query that read from it before, a replaced file is an error.
    """
    replaced = replaced_files(spark, path, checkpoint) if checkpoint else 0
    if replaced:
        raise ValueError(f"{replaced} files under {path} were written anew after they were read; start with a new checkpoint and table")
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("latestFirst", "false").parquet(as_glob(path)))


def _base(spark, job, root, name, *inputs):
    """A job's folder for its checkpoint and results: the same one again until a file that it has read is replaced."""
    base = job_dir(spark, job, root, *inputs)
    return next(f"{base}/{turn}" for turn in count()
                if not replaced_files(spark, tables.table_path(root, name), f"{base}/{turn}/checkpoint"))


def _dirs(spark, job, root, name="reviews"):
    base = _base(spark, job, root, name)
    return f"{base}/checkpoint", f"{base}/table"


# ---------------------------------------------------------------------------
# Stateless streams: every micro-batch appends its own rows.

def ingest_review_lines_stream(spark: SparkSession, lines_path: str, table: str, checkpoint: str, max_files: int = MAX_FILES):
    """Parse arriving review export lines once; typed rows and malformed lines go to the two parts of one table."""
    src = read_stream(spark, lines_path, "line_id bigint, dataset string, line string", max_files, checkpoint)
    src = src.where(F.col("dataset") == "review")

    def handle(batch: DataFrame, batch_id: int):
        jl.write_classified(batch, "review", sinks.batch_path(table, batch_id))

    return sinks.run(src, handle, checkpoint)


def stream_ingest_review_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed review rows of every well-formed arrived line, each exactly once."""
    ckpt, table = _dirs(spark, "stream_ingest_review_lines", root, "json_lines")
    ingest_review_lines_stream(spark, tables.table_path(root, "json_lines"), table, ckpt)
    return jl.read_typed(spark, table, "review")


def score_review_lines_stream(spark: SparkSession, lines_path: str, model_path: str, table: str, lines_table: str,
                              checkpoint: str, max_files: int = MAX_FILES):
    """Score arriving review export lines with a saved classifier.

    Each batch is parsed once into `lines_table`, which keeps its malformed
    lines, and its reviews are scored from there into `table`. A batch that is
    run again after a stop replaces both of its folders.
    """
    src = read_stream(spark, lines_path, "line_id bigint, dataset string, line string", max_files, checkpoint)
    model = nb.SentimentModel.load(spark, model_path)

    def handle(batch: DataFrame, batch_id: int):
        lines = sinks.batch_path(lines_table, batch_id)
        jl.write_classified(batch, "review", lines)
        rows = prep.normalize_text(prep.drop_empty_text(jl.read_typed(spark, lines, "review")))
        sinks.write_batch(nb.score(model, rows.where("text is not null"), ("line_id", "review_id")), table, batch_id)

    return sinks.run(src.where(F.col("dataset") == "review"), handle, checkpoint)


def stream_score_review_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of every well-formed arrived review line with text, by a classifier fitted once and saved."""
    model_path = fit_and_save(spark, root)
    base = _base(spark, "stream_score_review_lines", root, "json_lines", model_path)
    score_review_lines_stream(spark, tables.table_path(root, "json_lines"), model_path, f"{base}/table", f"{base}/lines",
                              f"{base}/checkpoint")
    return sinks.read_appended(spark, f"{base}/table")


def prepare_stream(spark: SparkSession, reviews_path: str, businesses: DataFrame, table: str,
                   checkpoint: str, max_files: int = MAX_FILES, model_path: str = None,
                   available_now: bool = True, processing_time: str = None):
    """Append prepared rows (with review ids) of each micro-batch of reviews.

    Each micro-batch is prepared by the batch job, hot businesses salted per
    batch. With `model_path`, rows with text are scored by the saved
    classifier instead (loaded once, not refitted), and (review_id,
    predicted) is appended.
    """
    src = read_stream(spark, reviews_path, schemas.REVIEWS, max_files, checkpoint)
    model = nb.SentimentModel.load(spark, model_path) if model_path else None

    def handle(batch: DataFrame, batch_id: int):
        prepared = prep.prepare_enriched(batch, businesses, keep_id=True)
        if model is not None:
            rows = prepared.where(F.col("text").isNotNull()).select("review_id", "text")
            prepared = nb.score(model, rows)
        sinks.write_batch(prepared, table, batch_id)

    return sinks.run(src, handle, checkpoint, available_now=available_now, processing_time=processing_time)


def stream_prepare_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Prepared rows of every arrived review, appended once each."""
    ckpt, table = _dirs(spark, "stream_prepare_enriched", root)
    prepare_stream(spark, tables.table_path(root, "reviews"), tables.businesses(spark, root), table, ckpt)
    return sinks.read_appended(spark, table)


def stream_score_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of every arrived prepared review, by a classifier fitted once and saved."""
    model_path = fit_and_save(spark, root)
    base = _base(spark, "stream_score_reviews", root, "reviews", model_path)
    ckpt, table = f"{base}/checkpoint", f"{base}/table"
    prepare_stream(spark, tables.table_path(root, "reviews"), tables.businesses(spark, root), table,
                   ckpt, model_path=model_path)
    return sinks.read_appended(spark, table)


# ---------------------------------------------------------------------------
# Running counts, in the streaming state store or as each batch's own counts.

def counts_stream(stream: DataFrame, keys, table: str, checkpoint: str, measure=None):
    """Maintain counts per group of `keys` in update mode; changed groups appended per batch."""
    counted = stream.groupBy(*keys).agg((measure if measure is not None else F.count(F.lit(1))).alias("n"))

    def handle(batch: DataFrame, batch_id: int):
        sinks.write_batch(batch, table, batch_id)

    return sinks.run(counted, handle, checkpoint, output_mode="update")


def prepared_counts_stream(spark: SparkSession, reviews_path: str, businesses: DataFrame, key: str, measure: Column,
                           table: str, checkpoint: str, max_files: int = MAX_FILES):
    """Append each micro-batch's counts of prepared reviews by `key`; their sums are the counts so far.

    A micro-batch is joined by the batch job, which splits hot businesses
    whatever the size of either side. Only its few counts are kept.
    """
    def handle(batch: DataFrame, batch_id: int):
        prepared = prep.prepare_enriched(batch, businesses)
        sinks.write_batch(prepared.groupBy(key).agg(measure.alias("n")), table, batch_id)

    return sinks.run(read_stream(spark, reviews_path, schemas.REVIEWS, max_files, checkpoint), handle, checkpoint)


def _prepared_counts(spark, root, job, key, measure, name) -> DataFrame:
    ckpt, table = _dirs(spark, job, root)
    prepared_counts_stream(spark, tables.table_path(root, "reviews"), tables.businesses(spark, root), key, measure, table, ckpt)
    return sinks.read_appended(spark, table).groupBy(key).agg(F.sum("n").alias(name))


def stream_review_star_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Running count of prepared reviews per review rating."""
    counts = _prepared_counts(spark, root, "stream_review_star_distribution", "review_stars", F.count("review_stars"),
                              "review_stars_total")
    return reports.sort_descending(counts, "review_stars")


def stream_top_cities_by_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ten cities with the most prepared reviews so far."""
    counts = _prepared_counts(spark, root, "stream_top_cities_by_rows", "city", F.count(F.lit(1)), "count")
    return reports.top_k(counts, "count", ties=("city",))


def business_ratings_stream(spark: SparkSession, reviews_path: str, businesses: DataFrame, table: str, checkpoint: str,
                            max_files: int = MAX_FILES):
    """Append each micro-batch's sums of new ratings per open business; their totals are the ratings so far.

    The state holds the id of every review counted, so a copy counts neither in
    its own batch nor in any later one, however late. It grows with the reviews:
    for very many, choose Spark's RocksDB state store, which keeps it on disk.
    """
    src = prep.drop_empty_text(prep.reviews_since(read_stream(spark, reviews_path, schemas.REVIEWS, max_files, checkpoint)))
    rated = src.where(F.col("stars").isNotNull() & ~F.isnan("stars") & F.col("business_id").isNotNull())
    new = rated.select("review_id", "business_id", "stars", "date").dropDuplicates(["review_id"])
    open_ = prep.open_businesses(businesses).select("business_id", "name").dropDuplicates(["business_id"])

    def handle(batch: DataFrame, batch_id: int):
        # Summed up before the join, a large business is a single row.
        sums = batch.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum(F.col("stars").cast("double")).alias("stars"),
                                                F.max("date").alias("last_review"))
        sinks.write_batch(sums.join(open_, "business_id"), table, batch_id)

    return sinks.run(new, handle, checkpoint)


def business_ratings_so_far(spark: SparkSession, table: str) -> DataFrame:
    """(business_id, name, reviews, mean_stars, last_review) from the sums of all micro-batches."""
    return sinks.read_appended(spark, table).groupBy("business_id").agg(
        F.first("name", ignorenulls=True).alias("name"), F.sum("reviews").alias("reviews"),
        (F.sum("stars") / F.sum("reviews")).alias("mean_stars"), F.max("last_review").alias("last_review"))


def stream_business_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every open business's rating since 2020 from the reviews arrived so far, each counted once."""
    ckpt, table = _dirs(spark, "stream_business_ratings", root)
    business_ratings_stream(spark, tables.table_path(root, "reviews"), tables.businesses(spark, root), table, ckpt)
    return business_ratings_so_far(spark, table)


def month_start(ts) -> F.Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def stream_monthly_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count of reviews per calendar month of their date, late reviews included.

    State is one row per month, so no watermark is needed to bound it and no
    late review is ever dropped.
    """
    ckpt, table = _dirs(spark, "stream_monthly_review_counts", root)
    src = read_stream(spark, tables.table_path(root, "reviews"), schemas.REVIEWS, checkpoint=ckpt)
    months = src.where(F.col("date").isNotNull()).select(month_start("date").alias("month_start"))
    counts_stream(months, ["month_start"], table, ckpt)
    cur = sinks.read_latest(spark, table, ["month_start"])
    return cur.select("month_start", (F.col("month_start") + F.expr("INTERVAL 1 MONTH")).alias("month_end"),
                      F.col("n").alias("reviews"))


# ---------------------------------------------------------------------------
# Final results stated in DuckDB SQL over views of the stored tables.

STREAM_PREPARE_ENRICHED_SQL = f"SELECT * FROM {sq.PREPARED_WITH_IDS}"

STREAM_REVIEW_STAR_DISTRIBUTION_SQL = f"""
SELECT review_stars, count(review_stars) AS review_stars_total FROM {sq.PREPARED_WITH_IDS}
GROUP BY review_stars ORDER BY review_stars DESC NULLS LAST"""

STREAM_TOP_CITIES_BY_ROWS_SQL = f"""
SELECT city, count(*) AS count FROM {sq.PREPARED_WITH_IDS}
GROUP BY city ORDER BY count DESC, city ASC NULLS LAST LIMIT 10"""

STREAM_MONTHLY_REVIEW_COUNTS_SQL = """
SELECT CAST(date_trunc('month', date) AS TIMESTAMP) AS month_start,
       CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMP) AS month_end, count(*) AS reviews
FROM reviews WHERE date IS NOT NULL GROUP BY 1, 2"""

STREAM_BUSINESS_RATINGS_SQL = f"""
SELECT business_id, any_value(name) AS name, count(*) AS reviews, avg(review_stars) AS mean_stars, max(date) AS last_review
FROM (SELECT DISTINCT review_id, business_id, name, review_stars, date FROM {sq.PREPARED_WITH_IDS})
WHERE review_stars IS NOT NULL AND NOT isnan(review_stars) GROUP BY business_id"""
