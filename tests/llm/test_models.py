"""Classifiers reach a stated accuracy on documents that they were not fitted on."""

import pytest
from pyspark.sql import functions as F

from revscope.llm import jobs, language, quality, toxicity
from revscope.sources.tables import read_table

# Made-up texts: nulls, no letters, an empty text, control characters and a text longer than a slice.
ODD = [(1, None), (2, ""), (3, "12 !? —"), (4, "\0\n\n..."), (None, "the end"), (5, "the end. " * 300_000), (5, "the end")]


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.1"


def _accuracy(found, truth, predicted):
    held_out = found.where("held_out").join(truth.where("truth is not null"), "doc_id")
    return held_out.agg(F.avg((F.col(predicted) == F.col("truth")).cast("double"))).first()[0]


def test_languages(spark, root):
    truth = read_table(spark, root, "documents").select("doc_id", F.col("lang").alias("truth"))
    assert _accuracy(jobs.document_languages(spark, root), truth, "lang_pred") > 0.99


def test_quality(spark, root):
    truth = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("truth"))
    assert _accuracy(jobs.document_quality(spark, root), truth, "predicted") > 0.97


def test_toxicity(spark, root):
    truth = read_table(spark, root, "labels").select("doc_id", F.col("toxic").alias("truth"))
    assert _accuracy(jobs.document_toxicity(spark, root), truth, "predicted") > 0.96


def _labelled(spark, good, bad):
    rows = [(f"{good} {i}", 0, 1.0) for i in range(40)] + [(f"some words. {bad} {i}! and more", 1, 1.0) for i in range(40)]
    return spark.createDataFrame(rows, "text string, label int, weight double")


def test_toxic_sentences_are_located(spark):
    model = toxicity.fit(_labelled(spark, "some words. and more", "awful slur"))
    text = "Some words. An awful slur! And more."
    row = toxicity.score(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert row.score > 0.5
    assert [text.encode()[s.start:s.end].decode() for s in row.sentences] == ["An awful slur"]


def test_words_that_switch_language(spark):
    rows = [("the cat and the dog", "a"), ("la maison est grande", "b")] * 60
    model = language.fit(spark.createDataFrame(rows, "text string, label string"))
    docs = spark.createDataFrame([(1, "the cat and the dog la maison est grande")], "doc_id long, text string")
    shares = language.identify(docs, model).first().shares
    assert abs(shares["a"] - 5 / 9) < 0.1 and abs(shares["b"] - 4 / 9) < 0.1


@pytest.mark.parametrize("empty", [False, True])
def test_odd_texts_have_scores(spark, empty):
    docs = spark.createDataFrame([] if empty else ODD, "doc_id long, text string").withColumn("score", F.lit("clash"))
    two = _labelled(spark, "fine", "bad")
    named = language.identify(docs, language.fit(two.select("text", F.lit("en").alias("label")))).collect()
    assert [r.lang_pred for r in named] == ([] if empty else ["und"] * 4 + ["en"] * 3)
    for scored in (quality.score(docs, quality.fit(two)), toxicity.score(docs, toxicity.fit(two))):
        rows = scored.collect()
        assert [r.doc_id for r in rows] == [i for i, _ in ([] if empty else ODD)]
        assert all(0 <= r.score <= 1 for r in rows)


def test_models_of_no_labels(spark):
    none = _labelled(spark, "fine", "bad").where("false")
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    assert quality.score(docs, quality.fit(none)).count() == toxicity.score(docs, toxicity.fit(none)).count() == len(ODD)
    assert {r.lang_pred for r in language.identify(docs, language.fit(none)).collect()} == {"und"}
