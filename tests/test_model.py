"""Sentiment model: features, split and naive Bayes checked against a plain statement."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.ml.feature import StopWordsRemover

from revscope.operators import features as fx
from revscope.operators import model as nb
from tests.helpers import bucket

N = 1 << 20


def python_tokens(text):
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def in_train(review_id):
    return hashlib.md5(f"42:{review_id}".encode()).hexdigest()[:8] < "cccccccd"


def make_rows(n=240, seed=7):
    # Made-up review texts drawn from a tiny vocabulary, with odd rows.
    rnd = random.Random(seed)
    vocab = {1: ["good", "great", "tasty", "love", "the", "food"],
             -1: ["bad", "awful", "cold", "not", "food", "the"],
             0: ["ok", "fine", "average", "food", "was"]}
    rows = []
    for i in range(n):
        s = rnd.choice([1, 1, 1, -1, -1, 0])
        words = [rnd.choice(vocab[s]) for _ in range(rnd.randint(1, 6))]
        text = " ".join(words)
        if i % 37 == 0:
            text = " " + text
        if i % 41 == 0:
            text = " "
        rows.append((f"id{i}", text, s))
    return rows


def brute_force(rows, min_doc_freq=0):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    docs = {}
    for rid, text, s in rows:
        tf = {}
        for w in python_tokens(text):
            if w.lower() in stop:
                continue
            b = bucket(w)
            tf[b] = tf.get(b, 0.0) + 1.0
        docs[rid] = (tf, s)
    n = len(rows)
    df = {}
    for tf, _ in docs.values():
        for b in tf:
            df[b] = df.get(b, 0) + 1
    idf = {b: (0.0 if c < min_doc_freq else math.log((n + 1) / (c + 1))) for b, c in df.items()}
    counts = {}
    for _, _, s in rows:
        counts[s] = counts.get(s, 0) + 1
    labels = sorted(counts, key=lambda s: (-counts[s], str(s)))
    train = [rid for rid, _, _ in rows if in_train(rid)]
    n_train = len(train)
    C = len(labels)
    prior = {}
    sums = {s: {} for s in labels}
    for rid in train:
        tf, s = docs[rid]
        prior[s] = prior.get(s, 0) + 1
        for b, v in tf.items():
            sums[s][b] = sums[s].get(b, 0.0) + v * idf[b]
    params = {}
    for s in labels:
        total = sum(sums[s].values())
        params[s] = (prior.get(s, 0), math.log((prior.get(s, 0) + 1) / (n_train + C)), total)
    preds = {}
    for rid, (tf, s) in docs.items():
        if in_train(rid):
            continue
        scores = []
        for s2 in labels:
            _, lp, total = params[s2]
            sc = lp + sum(v * idf[b] * math.log((sums[s2].get(b, 0.0) + 1) / (total + N)) for b, v in tf.items())
            scores.append(sc)
        preds[rid] = labels[int(np.argmax(scores))]
    return labels, params, preds, idf, docs


def test_bucket_values(spark):
    words = ["", "a", "ok", "bad", "good", "great", "café"]
    df = spark.createDataFrame([(f"r{i}", [w]) for i, w in enumerate(words)], "review_id string, words array<string>")
    tf = fx.sparse_entries(fx.hashing_tf().transform(df).select("review_id", "raw_features"), "raw_features")
    got = {r.review_id: r.bucket for r in tf.collect()}
    assert [got[f"r{i}"] for i in range(len(words))] == [1035612, 369251, 198197, 669668, 899864, 524014, 769485]
    assert [bucket(w) for w in words] == [got[f"r{i}"] for i in range(len(words))]


def test_tokens_and_stop_words(spark):
    df = spark.createDataFrame([("a", " wow"), ("b", " "), ("c", "dont not go"), ("d", "x\ty\n")],
                               "review_id string, text string")
    got = {r.review_id: (r.tokens, r.words) for r in fx.remove_stop_words(df).collect()}
    assert got["a"] == (["", "wow"], ["", "wow"])
    assert got["b"] == ([], [])
    assert got["c"] == (["dont", "not", "go"], ["dont", "go"])
    assert got["d"][0] == ["x", "y"]


@pytest.mark.parametrize("min_doc_freq", [0, 5])
def test_model_matches_brute_force(spark, tmp_out, min_doc_freq):
    rows = make_rows()
    df = spark.createDataFrame(rows, "review_id string, text string, sentiment int").repartition(3)
    table = nb.model_table(df, f"{tmp_out}/rows")
    model = nb.fit(table, f"{tmp_out}/model", min_doc_freq)
    labels, params, preds, idf, _ = brute_force(rows, min_doc_freq)
    assert [int(x) for x in model.sentiments] == labels
    got = {r.review_id: r.predicted for r in nb.test_predictions(model, table).collect()}
    assert got == preds
    p = {r.sentiment: r for r in model.parameters(spark).collect()}
    for s, (n_c, lp, total) in params.items():
        assert p[s].train_rows == n_c
        assert p[s].log_prior == pytest.approx(lp, abs=1e-9)
        assert p[s].weight_total == pytest.approx(total, rel=1e-9)
    # Scoring new rows with the saved model gives the same predictions.
    loaded = nb.SentimentModel.load(spark, f"{tmp_out}/model")
    test_rows = df.where(~nb.split_column()).select("review_id", "text")
    again = {r.review_id: r.predicted for r in nb.score(loaded, test_rows).collect()}
    assert again == preds


def test_repeated_rows_count_as_often_as_they_occur(spark, tmp_out):
    rows = make_rows(120, seed=11)
    doubled = rows + rows[:40]
    df = spark.createDataFrame(doubled, "review_id string, text string, sentiment int")
    model = nb.fit(nb.model_table(df, f"{tmp_out}/rows"), f"{tmp_out}/model")
    _, params, _, _, _ = brute_force_multiset(doubled)
    got = {r.sentiment: (r.train_rows, r.weight_total) for r in model.parameters(spark).collect()}
    for s, (n_c, _, total) in params.items():
        assert got[s][0] == n_c and got[s][1] == pytest.approx(total, rel=1e-9)


def brute_force_multiset(rows):
    """As brute_force, but rows sharing a review id are separate documents."""
    keyed = [(f"{rid}#{i}", t, s) for i, (rid, t, s) in enumerate(rows)]
    split = {f"{rid}#{i}": in_train(rid) for i, (rid, _, _) in enumerate(rows)}
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    n = len(keyed)
    docs = {}
    for k, text, s in keyed:
        tf = {}
        for w in python_tokens(text):
            if w not in stop:
                tf[bucket(w)] = tf.get(bucket(w), 0.0) + 1.0
        docs[k] = (tf, s)
    df = {}
    for tf, _ in docs.values():
        for b in tf:
            df[b] = df.get(b, 0) + 1
    idf = {b: math.log((n + 1) / (c + 1)) for b, c in df.items()}
    params = {}
    for k, (tf, s) in docs.items():
        if split[k]:
            c, _, w = params.get(s, (0, 0.0, 0.0))
            params[s] = (c + 1, 0.0, w + sum(v * idf[b] for b, v in tf.items()))
    return None, params, None, idf, docs


def test_split_is_stable_under_repartitioning(spark):
    rows = make_rows(100)
    a = spark.createDataFrame(rows, "review_id string, text string, sentiment int")
    s1 = {r.review_id: r.t for r in a.select("review_id", nb.split_column().alias("t")).collect()}
    s2 = {r.review_id: r.t for r in a.repartition(7).select("review_id", nb.split_column().alias("t")).collect()}
    assert s1 == s2 == {rid: in_train(rid) for rid, _, _ in rows}


def test_missing_training_class_fails(spark, tmp_out):
    rows = make_rows(60)
    # Every negative row is moved to the test share by giving it a test-share id.
    test_ids = [f"t{i}" for i in range(5000) if not in_train(f"t{i}")]
    rows = [(test_ids.pop() if s == -1 else rid, t, s) for rid, t, s in rows]
    df = spark.createDataFrame(rows, "review_id string, text string, sentiment int")
    table = nb.model_table(df, f"{tmp_out}/rows")
    with pytest.raises(nb.ModelDataError, match="lacks"):
        nb.fit(table, f"{tmp_out}/model")


def test_empty_test_share_fails(spark, tmp_out):
    rows = [(f"x{i}", "good food", 1 if i % 2 else -1) for i in range(200) if in_train(f"x{i}")]
    df = spark.createDataFrame(rows, "review_id string, text string, sentiment int")
    table = nb.model_table(df, f"{tmp_out}/rows")
    with pytest.raises(nb.ModelDataError, match="empty"):
        nb.fit(table, f"{tmp_out}/model")


def test_accuracy_breakdown_sums_to_one(spark):
    df = spark.createDataFrame([("a", 1, 1), ("b", 0, 1), ("c", -1, -1)],
                               "review_id string, sentiment int, predicted int")
    rows = {r.model: r.accuracy for r in nb.accuracy_breakdown(df).collect()}
    assert rows[nb.MODEL_NAME] == pytest.approx(2 / 3) and rows["Error"] == pytest.approx(1 / 3)
    assert sum(rows.values()) == pytest.approx(1.0)


def test_confusion_matrix_agrees_with_accuracy(spark, sf):
    from revscope.plans import model as jobs
    cells = jobs.confusion_matrix(spark, sf).collect()
    total = sum(r.rows for r in cells)
    correct = sum(r.rows for r in cells if r.sentiment == r.predicted)
    acc = jobs.classify_sentiment(spark, sf).first().accuracy
    assert total > 0 and correct / total == pytest.approx(acc)


@pytest.mark.parametrize("min_doc_freq", [0, 5])
def test_tf_idf_matches_brute_force(spark, tmp_out, min_doc_freq):
    rows = make_rows(150, seed=5)
    df = spark.createDataFrame(rows, "review_id string, text string, sentiment int")
    table = nb.model_table(df, f"{tmp_out}/rows")
    _, _, _, idf, docs = brute_force(rows, min_doc_freq)
    want = {(rid, b): (tf, tf * idf[b]) for rid, (tfs, _) in docs.items() for b, tf in tfs.items()}
    got = {(r.review_id, r.bucket): (r.tf, r.weight) for r in nb.tf_idf(table, min_doc_freq).collect()}
    assert set(got) == set(want)
    for k, (tf, w) in want.items():
        assert got[k][0] == tf and got[k][1] == pytest.approx(w, abs=1e-12)


@pytest.mark.parametrize("min_doc_freq", [0, 5])
def test_predictions_equal_mllib_naive_bayes(spark, sf, tmp_out, min_doc_freq):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IDF, StringIndexer

    from revscope.plans.tables import typed_enriched
    rows = fx.model_rows(typed_enriched(spark, sf))
    table = nb.model_table(rows, f"{tmp_out}/rows")
    model = nb.fit(table, f"{tmp_out}/model", min_doc_freq)
    mine = {r.review_id: r.predicted for r in nb.test_predictions(model, table).collect()}
    stages = [StringIndexer(inputCol="sentiment", outputCol="label"), fx.tokenizer(), fx.stop_words_remover(),
              fx.hashing_tf(), IDF(inputCol="raw_features", outputCol="features", minDocFreq=min_doc_freq)]
    fm = Pipeline(stages=stages).fit(rows)
    feats = fm.transform(rows).withColumn("in_train", nb.split_column())
    mllib = NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0).fit(feats.where("in_train"))
    labels = [int(x) for x in fm.stages[0].labels]
    theirs = {r.review_id: labels[int(r.prediction)]
              for r in mllib.transform(feats.where("not in_train")).select("review_id", "prediction").collect()}
    assert labels == model.sentiments
    assert mine == theirs
