"""Keeps the published prepared table up to date with new exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope import schemas
from revscope.operators import features as fx
from revscope.operators import model as nb
from revscope.operators import prepare as prep
from revscope.operators.incremental import GrowingClassifier
from revscope.plans import publish
from revscope.plans import sql_fragments as sq
from revscope.plans.tables import typed_enriched
from revscope.session import job_dir
from revscope.sources import json_lines, tables
from revscope.sources.versions import PublishedTable


def prepared_once(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """The prepared rows with ids, each review once: repeated reviews and business records are copies."""
    prepared = prep.prepare_enriched(reviews, businesses.dropDuplicates(["business_id"]), keep_id=True)
    return prepared.dropDuplicates(["review_id"]).select(*schemas.INTERCHANGE_COLUMNS)


def refresh(table: PublishedTable, prepared: DataFrame, work: str) -> DataFrame:
    """Put prepared rows into the published table and return it.

    A review that is prepared again replaces its published row as a whole; all
    other published rows stay. The new table is published in one step, so a
    stop leaves the old one. Refreshing again with the same rows changes nothing.
    """
    prepared.write.mode("overwrite").parquet(f"{work}/prepared")
    new = table.spark.read.parquet(f"{work}/prepared")
    kept = table.read().join(new.select("review_id"), "review_id", "left_anti")
    return table.publish(kept.unionByName(new))


def refresh_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The published interchange rows, brought up to date with the stored reviews and businesses."""
    work = job_dir(spark, "refresh_enriched", root, tables.fingerprint(spark, root, "enriched_rows"))
    table = PublishedTable(spark, f"{work}/enriched")
    if table.current() is None:
        table.publish(typed_enriched(spark, root))
    return refresh(table, prepared_once(tables.reviews(spark, root), tables.businesses(spark, root)), work)


def latest_records(lines: DataFrame, dataset: str, work: str) -> DataFrame:
    """The typed records of an export's lines (line_id, line), of each id only the one with the largest line_id.

    Records without an id are left out. Malformed lines are kept under
    `work/<dataset>_lines` (see `json_lines.read_quarantined`), and the records
    under `work/<dataset>_latest`.
    """
    spark, key = lines.sparkSession, f"{dataset}_id"
    json_lines.write_classified(lines, dataset, f"{work}/{dataset}_lines")
    typed = json_lines.read_typed(spark, f"{work}/{dataset}_lines", dataset)
    fields = [name for name, _ in json_lines.FIELDS[dataset]]
    latest = typed.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(F.struct(*fields), "line_id").alias("record"))
    latest.select("record.*").write.mode("overwrite").parquet(f"{work}/{dataset}_latest")
    return spark.read.parquet(f"{work}/{dataset}_latest")


def apply_export(table: PublishedTable, review_lines: DataFrame, business_lines: DataFrame, out: str) -> DataFrame:
    """The whole application on a new export: load its lines, refresh the published table, then analyze all of it.

    The reports and the classifier's result go under `out`, one folder each, and
    are returned stacked. Applying the same export again changes nothing.
    """
    reviews = latest_records(review_lines, "review", f"{out}/_export")
    businesses = latest_records(business_lines, "business", f"{out}/_export")
    return publish.analyze(refresh(table, prepared_once(reviews, businesses), f"{out}/_export"), out)


def update_from_export(spark: SparkSession, root: str) -> DataFrame:
    """Reports and classifier result of the published interchange rows after the stored export lines are applied."""
    work = job_dir(spark, "update_from_export", root, tables.fingerprint(spark, root, "enriched_rows"))
    table = PublishedTable(spark, f"{work}/enriched")
    if table.current() is None:
        table.publish(typed_enriched(spark, root))
    lines = tables.json_lines(spark, root)
    return apply_export(table, lines.where("dataset = 'review'"), lines.where("dataset = 'business'"), f"{work}/reports")


def update_classifier(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Predicted sentiment of the new reviews' test share, after the classifier of the published rows has learned them.

    The new reviews are learned in batches. A run after a stop learns only those that are missing.
    """
    prints = [tables.fingerprint(spark, root, name) for name in ("enriched_rows", "reviews", "businesses")]
    work = job_dir(spark, "update_classifier", root, *prints)
    classifier = GrowingClassifier(spark, f"{work}/classifier")
    done = classifier.batches()
    if "published" not in done:
        classifier.learn(fx.model_rows(typed_enriched(spark, root)), "published")
    left = [i for i in range(batches) if f"new-{i}" not in done]
    if left:
        fx.model_rows(prepared_once(tables.reviews(spark, root), tables.businesses(spark, root))).write.mode("overwrite").parquet(f"{work}/new")
    for i in left:
        part = F.pmod(F.xxhash64("review_id"), F.lit(batches)) == i
        classifier.learn(spark.read.parquet(f"{work}/new").where(part), f"new-{i}")
    new = classifier.rows().where("batch <> 'published'")
    return nb.test_predictions(classifier.model(), new)


# The same results stated in DuckDB SQL over views of the stored tables.
REFRESH_ENRICHED_SQL = f"""
WITH new AS (SELECT DISTINCT ON (review_id) * FROM {sq.PREPARED_WITH_IDS})
SELECT {', '.join(schemas.INTERCHANGE_COLUMNS)} FROM {sq.TYPED_ENRICHED} WHERE review_id NOT IN (SELECT review_id FROM new)
UNION ALL SELECT {', '.join(schemas.INTERCHANGE_COLUMNS)} FROM new"""

# Over views `reviews` and `businesses` that hold the export's latest records.
APPLY_EXPORT_SQL = publish.application_sql(f"({REFRESH_ENRICHED_SQL})")

_NEW = f"""(
SELECT DISTINCT ON (review_id) review_id, text, review_stars FROM {sq.PREPARED_WITH_IDS}
WHERE text IS NOT NULL AND review_id NOT IN (SELECT review_id FROM enriched_rows WHERE text IS NOT NULL))"""
_BOTH = f"(SELECT review_id, text, review_stars FROM {sq.TYPED_ENRICHED} UNION ALL SELECT review_id, text, review_stars FROM {_NEW})"
UPDATE_CLASSIFIER_SQL = sq.model_ctes(0, source=_BOTH) + (
    f"SELECT review_id, sentiment, predicted FROM pred WHERE review_id IN (SELECT review_id FROM {_NEW})")
