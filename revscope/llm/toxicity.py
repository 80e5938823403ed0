"""Toxicity of documents and of their sentences, learned from document labels alone.

A sentence's score is a logistic function of its words and their beginnings. A
document is toxic unless none of its sentences is (noisy-or):
P = 1 - product of (1 - p) over its sentences. The gradient of the documents'
likelihood trains the sentences' scores, which then tell where the toxic
passages are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.decontaminate import ENDS
from revscope.llm.text_bytes import Texts, find_words, folding, id_and, mix, text_slices, word_hashes
from revscope.llm.training import Adam, sigmoid

FOLD = folding(ENDS)
STOPS = np.isin(np.arange(256), list(b".!?\n"))
BEGINNINGS = (4, 5, 6)
LEAST_DOCS, STEPS = 4, 150
L1, L2 = 1e-5, 1e-5
TRAINING_SLICE = 1 << 19


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes [words, features], each word's sentence, each sentence's row, and [sentences, 2] first and last byte."""
    folded = FOLD[texts.data]
    words = find_words(texts, folded)
    columns, begun = [word_hashes(folded, words)], np.zeros(len(words.starts), np.uint64)
    longer = np.append(folded, np.zeros(max(BEGINNINGS), np.uint8))
    for k in range(max(BEGINNINGS)):
        begun = begun * np.uint64(257) + longer[words.starts + k]
        if k + 1 in BEGINNINGS:
            columns.append(mix(begun + np.uint64(k)) * (words.ends - words.starts > k).astype(np.uint64))
    ends = np.concatenate([[0], np.cumsum(STOPS[texts.data])])
    row = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(words.bounds))
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (ends[words.starts[1:]] != ends[words.starts[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1 if len(first) else first
    places = np.stack([words.starts[first], words.ends[last]], 1) - texts.offsets[row[first]][:, None]
    return np.stack(columns, 1), np.cumsum(new) - 1, row[first], places


class ToxicityModel:
    """Weights of the known features, by ascending hash, and the weight that every sentence has."""

    def __init__(self, known: np.ndarray, weights: np.ndarray, base: float):
        self.known, self.weights, self.base = known, weights, base

    def sentences(self, hashes: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        """The log-odds of each sentence."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        weight = np.where(self.known[at] == hashes, self.weights[at], 0).sum(1)
        return self.base + np.bincount(sentence, weight, count)


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit on (text, label, weight) rows, which the driver holds: give it a bounded sample.

    A row's weight tells for how many such documents it stands. Null labels are left out.
    """
    rows = labelled.where("label is not null")
    return fit_table(rows.select("text", F.col("label").cast("double"), F.col("weight").cast("double")).toArrow())


def _known(column: pa.ChunkedArray) -> np.ndarray:
    """Hashes of the features that LEAST_DOCS texts have, ascending."""
    found = [np.zeros(0, np.uint64)]
    for texts in text_slices(column, TRAINING_SLICE):
        hashes, sentence, row, _ = features(texts)
        of_row = mix(hashes + row[sentence].astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15))
        found.append(hashes.ravel()[np.unique(of_row, return_index=True)[1]])
    known, docs = np.unique(np.concatenate(found), return_counts=True)
    known = known[(docs >= LEAST_DOCS) & (known != 0)]
    return known if len(known) else np.ones(1, np.uint64)


def fit_table(table: pa.Table) -> ToxicityModel:
    labels, weight, known = table.column("label").to_numpy(), table.column("weight").to_numpy(), _known(table.column("text"))
    parts, sentences, rows = [], 0, len(labels)
    for texts in text_slices(table.column("text"), TRAINING_SLICE):
        hashes, sentence, row, _ = features(texts)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        word, column = np.nonzero(known[at] == hashes)
        parts.append((at[word, column].astype(np.int32), (sentence[word] + sentences).astype(np.int32), row + texts.first))
        sentences += len(row)
    if not sentences:
        return ToxicityModel(known, np.zeros(len(known)), -5.0)
    at, sentence, row = (np.concatenate(x) for x in zip(*parts))
    del parts
    weights, base = np.zeros(len(known)), np.full(1, -5.0)
    adam, share = Adam(weights, base, rate=0.1), weight / weight.sum()
    for _ in range(STEPS):
        odds = base[0] + np.bincount(sentence, weights[at], sentences)
        total = np.maximum(np.bincount(row, np.logaddexp(0, odds), rows), 1e-9)
        pull = np.where(labels > 0, -np.exp(-total) / -np.expm1(-total), 1.0) * share
        slope = pull[row] * sigmoid(odds)
        adam.step(np.bincount(at, slope[sentence], len(known)) + L1 * np.sign(weights) + L2 * weights, np.array([slope.sum()]))
    return ToxicityModel(known, weights, float(base[0]))


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text",
          located_from: float = 0.5) -> DataFrame:
    """(id, score, sentences): each document's probability to be toxic and where.

    `sentences` lists (start, end, score) of each sentence whose own score is at
    least `located_from`, in bytes of the UTF-8 text. Sentences end at . ! ? and
    line breaks. Texts that are null or have no words have score 0 and no
    sentences. Repeated rows are each scored. Other columns are not read.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    given = docs.sparkSession.sparkContext.broadcast(model)
    place = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                hashes, sentence, row, places = features(texts)
                rows = len(texts.offsets) - 1
                odds = given.value.sentences(hashes, sentence, len(row))
                total = np.bincount(row, np.logaddexp(0, odds), rows)
                each = sigmoid(odds)
                toxic = np.flatnonzero(each >= located_from)
                spans = pa.StructArray.from_arrays([places[toxic, 0], places[toxic, 1], each[toxic]], fields=list(place))
                bounds = np.searchsorted(row[toxic], np.arange(rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(texts.first, rows), pa.array(-np.expm1(-total)),
                     pa.ListArray.from_arrays(bounds, spans)], ["id", "score", "sentences"])

    scored = docs.mapInArrow(run, id_and(docs, "score double, sentences array<struct<start: long, end: long, score: double>>"))
    return scored.withColumnRenamed("id", id_column)
