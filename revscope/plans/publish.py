"""Jobs that publish tables: the enriched interchange, reports and the whole run.

Every publishing step overwrites its own folder, and every result is a
deterministic function of the inputs (keyed split, total tie orders), so a
rerun after a stop, or after completion, leaves the same outputs and nothing
partial or doubled.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revscope import schemas
from revscope.operators import features as fx
from revscope.operators import model as nb
from revscope.operators import prepare as prep
from revscope.operators import reports
from revscope.operators.interchange import load_enriched
from revscope.plans import sql_fragments as sq
from revscope.plans.reports import stacked_reports_sql
from revscope.plans.tables import typed_enriched
from revscope.session import job_dir
from revscope.sources import delimited, tables


def _prepare_and_publish(spark, root, job, wide=False, keep_id=False) -> DataFrame:
    prepared = prep.prepare_enriched(tables.reviews(spark, root), tables.businesses(spark, root),
                                     wide=wide, keep_id=keep_id)
    path = f"{job_dir(spark, job, root)}/enriched"
    delimited.write_interchange(prepared, path)
    schema = schemas.ENRICHED_WIDE if wide else (schemas.ENRICHED_WITH_ID if keep_id else schemas.ENRICHED)
    return delimited.read_interchange(spark, path, schema)


def prepare_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Prepare and publish the enriched table as pipe-delimited text; returns it read back."""
    return _prepare_and_publish(spark, root, "prepare_enriched")


def prepare_enriched_wide(spark: SparkSession, root: str) -> DataFrame:
    """The enriched table keeping attributes, categories and hours (maps as JSON text)."""
    return _prepare_and_publish(spark, root, "prepare_enriched_wide", wide=True)


def prepare_enriched_with_ids(spark: SparkSession, root: str) -> DataFrame:
    """The enriched table with each review's id as its first column."""
    return _prepare_and_publish(spark, root, "prepare_enriched_with_ids", keep_id=True)


def enriched_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Interchange rows written as pipe-delimited text and read back unchanged."""
    path = f"{job_dir(spark, 'enriched_csv_round_trip', root)}/enriched"
    delimited.write_interchange(tables.enriched_rows(spark, root), path)
    return delimited.read_interchange(spark, path)


def _report_input(typed: DataFrame) -> DataFrame:
    return typed.select("name", "city", "review_stars", "business_stars", "review_count")


def publish_reports(typed: DataFrame, out: str) -> DataFrame:
    """Write the eight reports under `out`, one folder each; returns them stacked.

    One GROUPING SETS aggregation scans the input once for all eight reports
    and its groups are written as a table, cutting the lineage. The stacked
    reports (at most ten rows per ranking, one row per rating or
    sentiment value) are written once and read back, and each report folder
    is written from that small table.
    """
    spark = typed.sparkSession
    # The group table is written once (one row per group, far smaller than
    # the input), so the eight rankings read it rather than the input.
    reports.report_aggregates(_report_input(typed)).write.mode("overwrite").parquet(f"{out}/_groups")
    aggs = spark.read.parquet(f"{out}/_groups")
    stacked_path = f"{out}/_stacked"
    reports.stacked_from_aggregates(aggs).write.mode("overwrite").parquet(stacked_path)
    stacked = spark.read.parquet(stacked_path)
    # Eight small independent writes: submitted together, they run as
    # concurrent Spark jobs instead of queueing one after another.
    with ThreadPoolExecutor(max_workers=len(schemas.REPORT_NAMES)) as pool:
        done = [pool.submit(delimited.write_report, reports.unstack_report(stacked, name), f"{out}/{name}")
                for name in schemas.REPORT_NAMES]
        for f in done:
            f.result()
    return stacked


def build_reports(spark: SparkSession, root: str) -> DataFrame:
    """The eight reports from one scan, published as CSV folders, returned stacked."""
    out = f"{job_dir(spark, 'build_reports', root)}/reports"
    return publish_reports(typed_enriched(spark, root), out)


def reports_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Publish the eight reports, load each folder back by name, return them stacked."""
    out = f"{job_dir(spark, 'reports_round_trip', root)}/reports"
    publish_reports(typed_enriched(spark, root), out)
    return reports.stack_reports({name: delimited.read_report(spark, out, name)
                                  for name in schemas.REPORT_NAMES})


def typed_text(spark: SparkSession, path: str) -> DataFrame:
    """A pipe-delimited enriched table typed for analysis; its header may name the columns in any order.

    Fails when a column is missing, review_id among them: the classifier's
    train and test shares are drawn by it.
    """
    header = delimited.read_header(spark, path)
    missing = [c for c in schemas.INTERCHANGE_COLUMNS if c not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    schema = StructType([StructField(c, StringType()) for c in header])
    return load_enriched(delimited.read_enriched(spark, path, schema=schema).select(*schemas.INTERCHANGE_COLUMNS))


def analyze(enriched: DataFrame, out: str, min_doc_freq: int = 0) -> DataFrame:
    """The analysis half of the application over typed enriched rows with review ids.

    Publishes the eight reports under `out/<report>` and the classifier's
    one-row result under `out/result`; returns the reports stacked plus a
    `result` row carrying the test accuracy in `average`.
    """
    spark = enriched.sparkSession

    def accuracy():
        _, _, _, res = nb.classify(fx.model_rows(enriched), f"{out}/_model", min_doc_freq)
        return float(res.first()["accuracy"])

    # The reports and the model read the same published table and do not
    # depend on each other, so their jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        reports_done = pool.submit(publish_reports, enriched, out)
        model_done = pool.submit(accuracy)
        stacked, acc = reports_done.result(), model_done.result()
    result = spark.createDataFrame([(nb.MODEL_NAME, acc)], schemas.RESULT)
    delimited.write_report(result, f"{out}/result")
    result_row = result.select(
        F.lit("result").alias("report"), F.lit(1).alias("position"), F.col("model").alias("name"),
        F.lit(None).cast("string").alias("city"), F.lit(None).cast("float").alias("stars"),
        F.lit(None).cast("int").alias("sentiment"), F.lit(None).cast("int").alias("review_count"),
        F.lit(None).cast("bigint").alias("total"), F.col("accuracy").alias("average"))
    return stacked.unionByName(result_row)


def run_application(reviews: DataFrame, businesses: DataFrame, out: str, min_doc_freq: int = 0) -> DataFrame:
    """The whole application: prepare, publish the enriched table, then analyze it.

    The enriched table (with review ids) is written under `out/enriched` and
    read back, which cuts the lineage before the model's several passes; the
    reports and result go under `out`.
    """
    spark = reviews.sparkSession
    prepared = prep.prepare_enriched(reviews, businesses, keep_id=True)
    prepared.write.mode("overwrite").parquet(f"{out}/enriched")
    return analyze(spark.read.parquet(f"{out}/enriched"), out, min_doc_freq)


def review_analytics_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole application, from the stored reviews and businesses to reports and result.

    Returns the eight reports stacked, plus a `result` row carrying the
    classifier's test accuracy in `average`.
    """
    out = job_dir(spark, "review_analytics_run", root)
    return run_application(tables.reviews(spark, root), tables.businesses(spark, root), out)


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over views of the stored tables.

PREPARE_ENRICHED_WITH_IDS_SQL = f"SELECT * FROM {sq.PREPARED_WITH_IDS}"

PREPARE_ENRICHED_SQL = f"SELECT * EXCLUDE (review_id) FROM {sq.PREPARED_WITH_IDS}"

PREPARE_ENRICHED_WIDE_SQL = f"""
SELECT r.business_id, r.stars AS review_stars, r.useful, r.funny, r.cool, {sq.normalize('r.text')} AS text,
       r.date, b.name, b.city, b.state, b.latitude, b.longitude, b.stars AS business_stars, b.review_count,
       b.is_open, b.attributes, b.categories, b.hours
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
WHERE r.date >= TIMESTAMP '2020-01-01 00:00:00' AND b.is_open = 1
  AND {sq.normalize('r.text')} IS DISTINCT FROM ''"""

ENRICHED_CSV_ROUND_TRIP_SQL = "SELECT * FROM enriched_rows"

BUILD_REPORTS_SQL = stacked_reports_sql(sq.TYPED_ENRICHED)

REPORTS_ROUND_TRIP_SQL = BUILD_REPORTS_SQL

def application_sql(source: str) -> str:
    """The reports and the classifier's result over prepared rows with ids."""
    return f"""{stacked_reports_sql(source)}
UNION ALL
SELECT 'result' AS report, 1 AS position, model AS name, CAST(NULL AS VARCHAR) AS city,
       CAST(NULL AS FLOAT) AS stars, CAST(NULL AS INTEGER) AS sentiment, CAST(NULL AS INTEGER) AS review_count,
       CAST(NULL AS BIGINT) AS total, accuracy AS average
FROM ({sq.model_ctes(0, source=source)}
      SELECT 'Naive Bayes Classification' AS model, avg(CAST(predicted = sentiment AS DOUBLE)) AS accuracy FROM pred)"""


REVIEW_ANALYTICS_RUN_SQL = application_sql(sq.PREPARED_WITH_IDS)
