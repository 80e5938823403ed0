"""Quality of documents by a convolutional network over bytes.

FILTERS learned filters, each WIDTH bytes wide, slide over the whole text. The
text is covered by chunks of CHUNK bytes, each overlapping the next by CELL.
The highest response of each filter in a chunk, if above 0, feeds a logistic
unit; the mean of the chunks' log-odds gives the document's probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.text_bytes import id_and, spread, text_slices
from revscope.llm.training import SEED, Adam, sigmoid

WIDTH, FILTERS, CELL, CELLS = 6, 24, 128, 4
CHUNK = CELL * CELLS
AT_ONCE = 1 << 15
ROUNDS, BATCH = 6, 64


class QualityModel:
    """filters[k, b] is what byte b at place k adds to each filter's response."""

    def __init__(self):
        random = np.random.default_rng(SEED)
        self.filters = random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.weights = random.normal(0, 0.3, FILTERS).astype(np.float32)
        self.base = np.zeros(1, np.float32)

    def responses(self, data: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Each filter's response at each place of the bytes."""
        total = self.filters[0].take(data[places], 0)
        for k in range(1, WIDTH):
            total += self.filters[k].take(data[places + k], 0)
        return total

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of each row. A row is filled up with zeros by WIDTH bytes."""
        rows, sizes = len(offsets) - 1, np.diff(offsets)
        filled = np.zeros(len(data) + rows * WIDTH, np.uint8)
        start = offsets[:-1] + np.arange(rows) * WIDTH
        filled[spread(start, sizes)] = data
        cells = np.maximum(-(-sizes // CELL), 1)
        first = np.cumsum(cells) - cells
        at = spread(np.zeros(rows, np.int64), cells) * CELL
        size = np.minimum(np.repeat(np.maximum(sizes, 1), cells) - at, CELL)
        at += np.repeat(start, cells)
        highest = np.empty((len(at), FILTERS), np.float32)
        for low in range(0, len(at), AT_ONCE // CELL):
            some = slice(low, low + AT_ONCE // CELL)
            found = self.responses(filled, spread(at[some], size[some]))
            highest[some] = np.maximum.reduceat(found, np.cumsum(size[some]) - size[some])
        chunks = np.maximum(-(-(cells - 1) // (CELLS - 1)), 1)
        row = np.repeat(np.arange(rows), chunks)
        begin = first[row] + spread(np.zeros(rows, np.int64), chunks) * (CELLS - 1)
        last = first[row] + cells[row] - 1
        pooled = highest[begin]
        for k in range(1, CELLS):
            pooled = np.maximum(pooled, highest[np.minimum(begin + k, last)])
        odds = np.maximum(pooled, 0) @ self.weights + self.base
        return sigmoid(np.bincount(row, odds, rows) / chunks)


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on (text, label, weight) rows, which the driver holds: give it a bounded sample.

    A row's weight tells for how many such documents it stands. Null labels are
    left out. Each step takes some chunks with their document's label; all chunks of a
    document together weigh as much as it does.
    """
    table = labelled.where("label is not null").select(
        "text", F.col("label").cast("double"), F.col("weight").cast("double")).toArrow()
    random, chunks, labels, weights = np.random.default_rng(SEED), [], [], []
    given, weight = table.column("label").to_numpy(), table.column("weight").to_numpy()
    for texts in text_slices(table.column("text")):
        for i, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
            starts = range(a, max(b - CHUNK // 2, a + 1), CHUNK)
            for start in starts:
                chunk = np.zeros(CHUNK + WIDTH, np.uint8)
                chunk[:min(b - start, CHUNK)] = texts.data[start:min(b, start + CHUNK)]
                chunks.append(chunk)
                labels.append(given[texts.first + i])
                weights.append(weight[texts.first + i] / len(starts))
    model = QualityModel()
    if not chunks:
        return model
    chunks, labels, weights = np.stack(chunks), np.array(labels), np.array(weights) / np.mean(weights)
    size = np.maximum((chunks > 0).sum(1), 1)
    adam = Adam(model.filters, model.weights, model.base, rate=0.01)
    for turn in range(ROUNDS):
        adam.rate = 0.01 * (1 - turn / ROUNDS) + 0.001
        for some in np.array_split(random.permutation(len(chunks)), -(-len(chunks) // BATCH)):
            data = chunks[some]
            places = (np.arange(len(some)) * data.shape[1])[:, None] + np.arange(CHUNK)
            found = model.responses(data.ravel(), places.ravel()).reshape(len(some), CHUNK, FILTERS)
            found[np.arange(CHUNK) >= size[some][:, None]] = -1e9
            where = found.argmax(1)
            pooled = np.maximum(np.take_along_axis(found, where[:, None], 1)[:, 0], 0)
            slope = ((sigmoid(pooled @ model.weights + model.base) - labels[some]) * weights[some] / len(some)).astype(np.float32)
            back = slope[:, None] * model.weights * (pooled > 0)
            change = np.zeros_like(model.filters)
            for k in range(WIDTH):
                byte = np.take_along_axis(data, where + k, 1).astype(np.int64)
                change[k] = np.bincount((byte * FILTERS + np.arange(FILTERS)).ravel(), back.ravel(), 256 * FILTERS).reshape(256, FILTERS)
            adam.step(change, slope @ pooled + 1e-4 * model.weights, slope.sum(keepdims=True))
    return model


def score(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score): each document's probability of good quality, from its whole text.

    Null and empty texts are scored as one empty chunk. Repeated rows are each
    scored. Other columns are not read.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    given = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                found = given.value.score(texts.data, texts.offsets)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(texts.first, len(found)), pa.array(found)], ["id", "score"])

    return docs.mapInArrow(run, id_and(docs, "score double")).withColumnRenamed("id", id_column)
