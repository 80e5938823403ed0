"""Finds passages of benchmark items in documents, by Wu-Manber search over words.

A test string is a run of `window` neighbouring words of an item, or the whole
item where it is shorter. The search looks at the last two words of the place
where a string could end. A table of shifts, filled from every two-word block
of the strings, tells how many places can be skipped because no string has that
block so near its end. At shift 0 the hash of the suffix and of the words before
it selects the strings of one bucket, and these are compared with the document
letter by letter.

Many places of many documents are searched at once: each lane walks through its
own stretch of possible string ends. Strings of each length are searched apart.

A benchmark of any size is searched in parts that a task can hold, and what the
parts find in a document is merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.llm.text_bytes import find_words, folding, id_and, mix, spread, text_slices, word_hashes

#: Bytes that end a word: all ASCII but digits and letters.
ENDS = bytes(b for b in range(128) if not chr(b).isalnum())
FOLD = folding(ENDS)
LANE = 256
#: Text of the benchmark that is searched at once, and words of one item. A task holds about seven times PART_BYTES.
PART_BYTES, PIECE_WORDS = 16 << 20, 1 << 18
FACTOR = np.uint64(0xD6E8FEB86659FD93)
RUNS = "array<struct<first: bigint, end: bigint>>"


def _ending(hashes: np.ndarray, ends: np.ndarray, words: int) -> np.ndarray:
    """A hash of the last `words` words up to and with each end."""
    total = hashes[ends]
    for k in range(1, words):
        total = mix(total * FACTOR + hashes[ends - k])
    return total


class Strings:
    """Different test strings of one length with their shift table and buckets.

    `first` is each string's first word among the words of its part, whose
    hashes are `words`. Its items are `items[bounds[i]:bounds[i + 1]]`.
    """

    def __init__(self, words: np.ndarray, numbers: np.ndarray, first: np.ndarray, items: np.ndarray, length: int):
        self.words, self.length, self.block = words, length, min(2, length)
        buckets = _ending(words, first + length - 1, length)
        order = np.argsort(buckets, kind="stable")
        first, buckets = first[order], buckets[order]
        new = np.ones(len(first), bool)
        new[1:] = buckets[1:] != buckets[:-1]
        for k in range(length):
            new[1:] |= numbers[first[1:] + k] != numbers[first[:-1] + k]
        self.first, self.buckets = first[new].astype(np.int32), buckets[new]
        self.items, self.bounds = items[order].astype(np.int32), np.append(np.flatnonzero(new), len(new)).astype(np.int32)
        last, furthest = self.first + length - 1, length - self.block + 1
        self.bits = np.uint64(64 - max(12, (len(words) * 8).bit_length()))
        self.shifts = np.full(1 << (64 - int(self.bits)), furthest, np.min_scalar_type(furthest))
        for back in range(furthest - 1, -1, -1):
            self.shifts[self._cells(words, last - back)] = back

    def _cells(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (_ending(hashes, ends, self.block) >> self.bits).astype(np.int64)

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, string) of each occurrence within a row, as far as word hashes tell."""
        first = bounds[:-1] + self.length - 1
        ends = np.maximum(bounds[1:] - first, 0)
        lanes = -(-ends // LANE)
        row = np.repeat(np.arange(len(lanes)), lanes)
        at = first[row] + LANE * (np.arange(len(row)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        stop = np.minimum(at + LANE, bounds[1:][row])
        hits = [np.zeros(0, np.int64)]
        while len(at):
            shift = self.shifts[self._cells(hashes, at)]
            hits.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        ends = np.concatenate(hits)
        bucket = _ending(hashes, ends, self.length)
        low, high = (np.searchsorted(self.buckets, bucket, side) for side in ("left", "right"))
        return np.repeat(ends, high - low) - self.length + 1, spread(low, high - low)


class Part:
    """Pieces of items, as (item, words), with the test strings in them."""

    def __init__(self, pieces: list[tuple[str | None, list[bytes]]], window: int):
        known: dict[bytes, int] = {}
        numbers = np.array([known.setdefault(w, len(known)) for _, words in pieces for w in words], np.int32)
        distinct = pa.array([w.decode() for w in known], pa.large_string())
        hashes = np.concatenate([word_hashes(t.data, find_words(t, t.data)) for t in text_slices(distinct)])[numbers]
        self.names = [item for item, _ in pieces]
        self.text = b" ".join(w for _, words in pieces for w in words)
        letters = np.fromiter(map(len, known), np.int64, len(known))[numbers] + 1
        self.starts = np.concatenate([[0], np.cumsum(letters)])
        sizes = np.array([len(words) for _, words in pieces])
        before, lengths = np.cumsum(sizes) - sizes, np.minimum(sizes, window)
        self.strings = []
        for length in np.unique(lengths).tolist():
            of = np.flatnonzero(lengths == length)
            count = sizes[of] - length + 1
            self.strings.append(Strings(hashes, numbers, spread(before[of], count), np.repeat(of, count), length))

    def occurrences(self, folded: np.ndarray, words, hashes: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, word after the last, items) of each occurrence in some rows' words."""
        for group in self.strings:
            for start, string in zip(*(x.tolist() for x in group.search(hashes, words.bounds))):
                end, first = start + group.length, int(group.first[string])
                text = folded[words.starts[start]:words.ends[end - 1]].tobytes().replace(b"\0", b" ")
                if b" ".join(text.split()) == self.text[self.starts[first]:self.starts[first + group.length] - 1]:
                    items = group.items[group.bounds[string]:group.bounds[string + 1]].tolist()
                    yield start, end, {self.names[i] for i in items} - {None}


def benchmark_parts(benchmark: DataFrame, window: int) -> Iterator[Part]:
    """The (item, text) rows in parts of about PART_BYTES. Pieces of a long item overlap, so that no test string is cut."""
    pieces, size = [], 0
    for item, text in benchmark.where("text is not null").toLocalIterator():
        words = FOLD[np.frombuffer(text.encode(), np.uint8)].tobytes().replace(b"\0", b" ").split()
        for i in range(0, max(len(words) - window + 1, min(len(words), 1)), PIECE_WORDS):
            pieces.append((item, words[i:i + PIECE_WORDS + window - 1]))
            size += sum(map(len, pieces[-1][1])) + len(pieces[-1][1])
            if size >= PART_BYTES:
                yield Part(pieces, window)
                pieces, size = [], 0
    if pieces:
        yield Part(pieces, window)


def _runs(hit: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The runs of hit words in each row, counted from the row's first word."""
    edge = np.zeros(len(hit) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(hit & (edge[:-1] | ~np.append(False, hit[:-1])))
    ends = np.flatnonzero(hit & (edge[1:] | ~np.append(hit[1:], False))) + 1
    offsets = np.searchsorted(starts, bounds)
    base = np.repeat(bounds[:-1], np.diff(offsets))
    runs = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["first", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)


def _search(docs: DataFrame, part: Part | None, only_hits: bool) -> DataFrame:
    """(id, n_words, runs, items) of (id, text) rows: the runs of words inside test strings of one part."""
    held = docs.sparkSession.sparkContext.broadcast(part)

    def search(batches):
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                folded = FOLD[texts.data]
                words = find_words(texts, folded)
                count = len(texts.offsets) - 1
                hit, items = np.zeros(len(words.starts), bool), [set() for _ in range(count)]
                if held.value:
                    for start, end, found in held.value.occurrences(folded, words, word_hashes(folded, words)):
                        hit[start:end] = True
                        items[int(np.searchsorted(words.bounds, start, "right")) - 1] |= found
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(texts.first, count), pa.array(np.diff(words.bounds)),
                     _runs(hit, words.bounds), pa.array(map(sorted, items), pa.list_(pa.string()))],
                    ["id", "n_words", "runs", "items"])

    found = docs.select("id", "text").mapInArrow(search, id_and(docs, f"n_words long, runs {RUNS}, items array<string>"))
    return found.where(F.size("runs") > 0) if only_hits else found


def _covered(runs: Column) -> Column:
    """How many words lie in any of the runs, which are in order."""
    return F.aggregate(runs, F.expr("struct(0L AS end, 0L AS n)"), lambda done, run: F.struct(
        F.greatest(done.end, run.end).alias("end"),
        (done.n + F.greatest(F.lit(0), run.end - F.greatest(run.first, done.end))).alias("n")), lambda done: done.n)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", window: int = 10) -> DataFrame:
    """(id, n_words, n_hit, items) for each document.

    Words are runs of digits, letters and non-ASCII characters, lower-cased in
    A to Z. n_hit counts the document's words inside any occurrence of a test
    string; items lists the items (as strings, in order) with an occurrence.

    Documents and items without text have no words, and nothing is found there.
    Repeated rows are each searched. A passage of an item without an id counts
    in n_hit only. Other columns are not read. An empty benchmark finds
    nothing. One of several PART_BYTES takes a further pass over the documents
    for each part.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    parts = benchmark_parts(items, window)
    first, second = next(parts, None), next(parts, None)
    if second is None:
        found = _search(docs, first, False)
    else:
        # What is found depends on the text alone, so rows that repeat an id and a text share their result.
        docs = docs.select(F.struct("id", F.sha2("text", 256).alias("text")).alias("id"), "text")
        found = _search(docs, first, False)
        others = [_search(docs, second, True), *(_search(docs, part, True) for part in parts)]
        more = (reduce(DataFrame.union, others).groupBy("id")
                .agg(F.flatten(F.collect_set("runs")).alias("more_runs"), F.flatten(F.collect_set("items")).alias("more_items")))
        both = lambda column, kind: F.concat(column, F.coalesce(f"more_{column}", F.array().cast(kind)))
        found = found.join(more, "id", "left").select(
            "id.id", "n_words", F.array_sort(both("runs", RUNS)).alias("runs"),
            F.array_sort(F.array_distinct(both("items", "array<string>"))).alias("items"))
    return found.select(F.col("id").alias(id_column), "n_words", _covered(F.col("runs")).alias("n_hit"), "items")
