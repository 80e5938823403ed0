"""Saved classifiers, scored export lines, assembled features and the analysis of delimited text."""

import json

import pytest
from pyspark.sql import functions as F

from revscope.operators import model as nb
from revscope.plans import model, publish
from revscope.sources import delimited, tables
from revscope.streaming import jobs as streams
from tests.helpers import duck_rows, spark_rows


def _store(spark, root, good_word):
    """Made-up interchange rows whose good reviews say one word, and export lines to score."""
    columns = tables.schemas.INTERCHANGE_COLUMNS
    words = {"5.0": good_word, "1.0": "bad", "3.0": "plain"}
    rows = [{"review_id": f"r{i}", "review_stars": s, "text": f"{words[s]} meal", "name": f"n{i % 3}"}
            for i in range(300) for s in [["5.0", "1.0", "3.0"][i % 3]]]
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], tables.schemas.INTERCHANGE_TEXT).coalesce(
        1).write.mode("overwrite").parquet(f"{root}/enriched_rows.parquet")
    lines = [json.dumps({"review_id": "a", "text": "Lovely!"}), json.dumps({"review_id": "b", "text": "!!!"}),
             '{"review_id": "c"', "", json.dumps({"review_id": None, "text": "bad"}), json.dumps({"text": None})]
    spark.createDataFrame([(i, "review", x) for i, x in enumerate(lines)], "line_id bigint, dataset string, line string").coalesce(
        1).write.mode("overwrite").parquet(f"{root}/json_lines.parquet")


def test_lines_are_scored_by_a_model_of_the_present_rows(spark, tmp_out):
    _store(spark, tmp_out, "lovely")
    first = model.fit_and_save(spark, tmp_out)
    assert model.fit_and_save(spark, tmp_out) == first
    got = {tuple(r) for r in streams.stream_score_review_lines(spark, tmp_out).collect()}
    assert got == {(0, "a", 1), (4, None, -1)}
    assert {tuple(r) for r in streams.stream_score_review_lines(spark, tmp_out).collect()} == got
    _store(spark, tmp_out, "splendid")
    new = nb.SentimentModel.load(spark, model.fit_and_save(spark, tmp_out))
    row = spark.createDataFrame([("x", "splendid")], "review_id string, text string")
    assert [r.predicted for r in nb.score(new, row).collect()] == [1]


def test_scoring_adds_no_shuffle(spark, tmp_out):
    _store(spark, tmp_out, "lovely")
    saved = nb.SentimentModel.load(spark, model.fit_and_save(spark, tmp_out))
    rows = spark.createDataFrame([("x", "bad meal")], "review_id string, text string")
    assert "Exchange" not in nb.score(saved, rows)._jdf.queryExecution().executedPlan().toString()


def test_project_features_lists_match_tf_idf(spark, sf):
    rows = model.project_features(spark, sf).collect()
    listed = {(r.review_id, b): (tf, pytest.approx(w)) for r in rows for b, tf, w in zip(r.buckets, r.raw_features, r.features)}
    assert listed == {(r.review_id, r.bucket): (r.tf, r.weight) for r in model.tf_idf(spark, sf).collect()}
    assert all(r.buckets == sorted(r.buckets) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_review_lengths_match_sql(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = spark_rows(model.review_length_by_sentiment(spark, root))
    assert sorted(got) == sorted(duck_rows(root, model.REVIEW_LENGTH_BY_SENTIMENT_SQL))


def test_analysis_of_delimited_text(spark, sf, tmp_out):
    rows = tables.enriched_rows(spark, sf)
    delimited.write_interchange(rows, f"{tmp_out}/text")
    got = publish.analyze(publish.typed_text(spark, f"{tmp_out}/text"), f"{tmp_out}/out")
    accuracy = model.classify_sentiment(spark, sf).first().accuracy
    assert got.where(F.col("report") == "result").first().average == pytest.approx(accuracy)
    assert got.where(F.col("report") != "result").count() == publish.build_reports(spark, sf).count()
    delimited.write_interchange(rows.drop("review_id"), f"{tmp_out}/unnamed")
    with pytest.raises(ValueError, match="review_id"):
        publish.typed_text(spark, f"{tmp_out}/unnamed")
