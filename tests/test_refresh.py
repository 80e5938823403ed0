"""The published table: refreshed as a whole, and complete after a stop at any step."""

import json
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from revscope.operators import model as nb
from revscope.operators.incremental import GrowingClassifier
from revscope.plans import refresh
from revscope.schemas import BUSINESSES, REPORT_NAMES, REVIEWS
from revscope.sources.versions import PublishedTable
from tests import fixtures
from tests.helpers import duck_rows, norm, spark_rows


def test_refresh_matches_sql_and_repeats(spark, data_root):
    for scale in ("sf0.01", "odd"):
        root = f"{data_root}/{scale}"
        want = Counter(duck_rows(root, refresh.REFRESH_ENRICHED_SQL))
        assert Counter(spark_rows(refresh.refresh_enriched(spark, root))) == want, scale
        assert Counter(spark_rows(refresh.refresh_enriched(spark, root))) == want, scale


def test_a_prepared_review_replaces_its_published_row(spark, tmp_out):
    new = refresh.prepared_once(fixtures.reviews(spark), fixtures.businesses(spark).union(fixtures.businesses(spark)))
    old = new.where("review_id in ('r1', 'r6')").withColumn("text", F.lit("old")).withColumn("funny", F.lit(7))
    table = PublishedTable(spark, f"{tmp_out}/table")
    table.publish(old.union(old.where("review_id = 'r1'").withColumn("review_id", F.lit("R1"))))
    rows = {r.review_id: r for r in refresh.refresh(table, new, tmp_out).collect()}
    assert rows["r1"].text == "great food" and rows["r6"].text is None and rows["r6"].funny is None and rows["R1"].text == "old"
    assert set(rows) == {r.review_id for r in new.collect()} | {"R1"}


def test_a_stop_leaves_a_complete_table(spark, tmp_out, monkeypatch):
    table = PublishedTable(spark, f"{tmp_out}/table")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(3))
    with pytest.raises(Exception):
        table.publish(spark.range(9).select(F.raise_error(F.lit("stopped")).alias("id")))
    assert table.read().count() == 3
    # Stopped after all rows are written and before they are published.
    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.publish(spark.range(9))
    assert table.read().count() == 3
    assert table.publish(table.read().union(spark.range(1))).count() == table.read().count() == 4


def test_updated_classifier_matches_sql(spark, data_root):
    for scale in ("sf0.01", "odd"):
        root = f"{data_root}/{scale}"
        want = Counter(duck_rows(root, refresh.UPDATE_CLASSIFIER_SQL))
        assert Counter(spark_rows(refresh.update_classifier(spark, root))) == want, scale


def test_batches_in_any_cut_and_order_give_the_full_fit(spark, tmp_out):
    words = {1: "great tasty lovely", 0: "fine plain okay", -1: "bad awful cold"}
    rows = spark.createDataFrame([(f"r{i}", f"{words[i % 3 - 1]} word{i % 7}", i % 3 - 1) for i in range(90)], "review_id string, text string, sentiment int")
    full = nb.fit(nb.model_table(rows, f"{tmp_out}/rows"), f"{tmp_out}/full")
    grown = GrowingClassifier(spark, f"{tmp_out}/grown")
    for name, part in (("b", "review_id > 'r5'"), ("a", "review_id < 'r7'"), ("b", "review_id > 'r5'"), ("c", "true")):
        grown.learn(rows.where(part), name)
    assert grown.batches() <= {"a", "b", "c"} and grown.rows().count() == 90
    model = grown.model()
    assert (model.sentiments, model.train_rows, model.n_rows) == (full.sentiments, full.train_rows, full.n_rows)
    assert model.log_default == pytest.approx(full.log_default)
    counts = lambda m: {r.bucket: (r.df, [round(d, 9) for d in r.d]) for r in m.buckets.collect()}
    assert counts(model) == counts(full)
