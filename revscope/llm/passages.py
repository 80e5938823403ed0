"""Removes passages that occur earlier in the corpus, by longest-previous-factor arrays.

A byte is removed when it lies in a string of `length` bytes that also starts
earlier: in a document before, or further up in the same one.

Strings that start next to each other mostly share an anchor: the run of GRAM
bytes with the smallest hash among all runs in the string. Neighbouring strings
with one anchor form a piece of text, and equal strings lie in pieces with
equal anchors. So pieces are compared by anchor, in three steps:

1. Only hashes are shuffled. Of equal pieces the earliest stays and the others
   are removed. A piece whose anchor no different piece has is settled.
2. The text of the other pieces is gathered by anchor. All strings there are
   sorted as suffixes. The previous and the next one in that order that start
   earlier in the corpus share the most with each; the longer of the two shared
   beginnings is its longest previous factor, and strings where it reaches
   `length` are removed. An anchor with very many different pieces is taken
   apart into single strings, grouped by their own hashes.
3. Each document is joined with what is to be removed from it.

Runs that a sample found to be common are chosen as anchors only where a string
has no other, so that a phrase of many documents does not gather them all. This
only guides the search: it cannot change the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.llm.ngram_join import TABLE_BITS, marked
from revscope.llm.scratch import Scratch
from revscope.llm.text_bytes import Texts, id_and, mix, spread, text_slices

GRAM = 16
SLICE = 1 << 18
SAMPLE_DOCS, COMMON = 2048, 4
SLOTS = 1 << 16
MANY = 4096
STRINGS_AT_ONCE = 1 << 17
FACTOR = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on; the last places have none."""
    found, size = mix((data.astype(np.uint64) + np.uint64(1)) * FACTOR), 1
    while size < GRAM:
        found = found[:-size] * FACTOR + found[size:] if len(found) > size else found[:0]
        found ^= found >> np.uint64(29)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        found ^= found >> np.uint64(32)
        size *= 2
    return found


def _string_hashes(grams: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` bytes from each of some places on."""
    total = np.zeros(len(at), np.uint64)
    for step in [*range(0, length - GRAM, GRAM), length - GRAM]:
        total = mix(total * FACTOR + grams[at + step])
    return total


def pieces(texts: Texts, length: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, start, strings, anchor, content) of each piece: so many strings start from `start` on; the others are hashes."""
    none = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    if len(texts.data) < length:
        return none
    grams = gram_hashes(texts.data)
    usual = common[(grams & np.uint64(len(common) - 1)).astype(np.int64)]
    least = ((grams >> np.uint64(33)) | (usual.astype(np.uint64) << np.uint64(31))) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    wide, span = length - GRAM + 1, 1
    while span * 2 <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wide:
        least = np.minimum(least[:len(least) - (wide - span)], least[wide - span:])
    chosen = (least & LOW).astype(np.int64)
    sizes = np.maximum(np.diff(texts.offsets) - length + 1, 0)
    at = spread(texts.offsets[:-1], sizes)
    if not len(at):
        return none
    row, anchor = np.repeat(np.arange(len(sizes)), sizes), chosen[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    strings = np.diff(np.append(first, len(at)))
    begin, row = at[first], row[first]
    content = mix(_string_hashes(grams, begin, length) * FACTOR + _string_hashes(grams, begin + strings - 1, length) + strings.astype(np.uint64))
    return row, begin - texts.offsets[row], strings, grams[anchor[first]], content


class Earliest:
    """The earliest place that a task met lately of each piece, so that many copies of one give few rows."""

    def __init__(self):
        self.content, self.doc, self.start = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)

    def repeats(self, content: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Which pieces are known to occur earlier."""
        order = np.lexsort((start, doc, content))
        again = np.zeros(len(order), bool)
        again[order[1:]] = content[order[1:]] == content[order[:-1]]
        first = order[~again[order]]
        slot = (content[first] & np.uint64(SLOTS - 1)).astype(np.int64)
        known = self.content[slot] == content[first]
        later = known & ((self.doc[slot] < doc[first]) | ((self.doc[slot] == doc[first]) & (self.start[slot] < start[first])))
        again[first[later]] = True
        slot, one = np.unique(slot[~later], return_index=True)
        first = first[~later][one]
        self.content[slot], self.doc[slot], self.start[slot] = content[first], doc[first], start[first]
        return again


def longest_previous(suffixes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How much each suffix has in common with the beginning of some suffix at a smaller place.

    Suffixes are rows of bytes, places whole numbers. Both neighbours that can
    share the most are found by following smaller and smaller places.
    """
    size, width = suffixes.shape
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").ravel(), kind="stable")
    place, sorted_rows = place[order], suffixes[order]
    differ = sorted_rows[1:] != sorted_rows[:-1]
    shared = np.where(differ.any(1), differ.argmax(1), width)
    best = np.zeros(size, np.int64)
    for step in (1, -1):
        at, common = place[::step], np.concatenate([[0], shared[::step]])
        near = np.arange(size) - 1
        while True:
            on = np.flatnonzero((near >= 0) & (common > 0) & (at[near] >= at))
            if not len(on):
                break
            common[on], near[on] = np.minimum(common[on], common[near[on]]), near[near[on]]
        found = np.where(near >= 0, common, 0)
        best = np.maximum(best, found[::step])
    out = np.empty(size, np.int64)
    out[order] = best
    return out


def _repeated_strings(length: int):
    """Sorted rows (key, doc, start, piece) -> (doc, start, size) of what strings with an earlier occurrence cover."""
    def settle(part: pa.Table) -> pa.RecordBatch:
        doc, start = (part.column(c).to_numpy() for c in ("doc", "start"))
        texts = part.column("piece").combine_chunks().cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)
        strings = np.diff(ends) - length + 1
        row, at = np.repeat(np.arange(len(doc)), strings), spread(ends[:-1], strings)
        begin = start[row] + at - ends[row]
        rank = np.empty(len(row), np.int64)
        order = np.lexsort((begin, doc[row]))
        new = np.ones(len(row), bool)
        new[1:] = (np.diff(doc[row][order]) != 0) | (np.diff(begin[order]) != 0)
        rank[order] = np.cumsum(new)
        suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[at]
        hit = np.flatnonzero(longest_previous(suffixes, rank) >= length)
        first = np.ones(len(hit), bool)
        first[1:] = (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)
        first = np.flatnonzero(first)
        size = np.diff(np.append(first, len(hit))) + length - 1
        return pa.RecordBatch.from_arrays([pa.array(doc[row[hit[first]]]), pa.array(begin[hit[first]]), pa.array(size)], ["doc", "start", "size"])

    def run(batches):
        waiting, held = None, 0
        for batch in batches:
            for low in range(0, len(batch), 1024):
                part = pa.Table.from_batches([batch.slice(low, 1024)])
                waiting = part if waiting is None else pa.concat_tables([waiting, part])
                held += part.column("piece").nbytes - (length - 1) * len(part)
                if held < STRINGS_AT_ONCE:
                    continue
                key = waiting.column("key").to_numpy()
                last = int(np.searchsorted(key, key[-1]))
                if last:
                    yield settle(waiting.slice(0, last))
                    waiting = waiting.slice(last)
                elif len(waiting) > 2 * MANY:
                    # So many pieces of one key are copies of one string, of which the first is the earliest.
                    yield settle(waiting)
                    waiting = waiting.slice(0, 1)
                held = waiting.column("piece").nbytes - (length - 1) * len(waiting)
        if waiting is not None and len(waiting):
            yield settle(waiting)

    return run


def _common_grams(docs: DataFrame) -> np.ndarray:
    """A table over hashed runs of GRAM bytes that marks common ones, from a sample of about SAMPLE_DOCS documents."""
    def count(batches):
        seen = np.zeros(1 << TABLE_BITS, np.int32)
        for batch in batches:
            for texts in text_slices(batch.column("text"), SLICE):
                seen += np.bincount((gram_hashes(texts.data) & np.uint64(len(seen) - 1)).astype(np.int64), minlength=len(seen)).astype(np.int32)
        slot = np.flatnonzero(seen > 1)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(seen[slot].astype(np.int64))], ["slot", "n"])

    part = docs.where(F.rand(7) < min(1.0, SAMPLE_DOCS / max(docs.count(), 1))).select("text")
    return marked(part.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
                  .where(F.col("n") >= COMMON).select(F.col("slot").alias("a")))


def _numbered(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc, id, text): documents with whole numbers in the order of their ids, then texts. Unique whole ids stay as they are."""
    whole = docs.schema["id"].dataType.typeName() in ("byte", "short", "integer", "long")
    if whole and docs.groupBy("id").count().where("id is null or count > 1").isEmpty():
        return docs.select(F.col("id").cast("long").alias("doc"), "id", "text")
    keys = ["id", F.xxhash64("text")]
    return scratch.save(docs.repartitionByRange(*keys).sortWithinPartitions(*keys)
                        .select(F.monotonically_increasing_id().alias("doc"), "id", "text"), "documents")


def without_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, kept, removed) for each document.

    `removed` lists the runs of removed bytes as (start, size); `kept` holds
    the other bytes. They are UTF-8 as long as no character was cut in two.
    Strings are judged on the texts as given, so what removed copies hold still
    counts as an occurrence. Null texts are empty, and texts shorter than
    `length` stay whole. Documents go by their ids, then by their texts' hashes;
    those without an id come first; of repeated rows one stays. An empty table
    gives an empty one. Other columns are not read.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    spark = docs.sparkSession
    scratch = Scratch(spark, "passages")
    docs = _numbered(docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")), scratch)
    common = spark.sparkContext.broadcast(_common_grams(docs))

    def describe(batches):
        earliest = Earliest()
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            for texts in text_slices(batch.column("text"), SLICE):
                row, start, strings, anchor, content = pieces(texts, length, common.value)
                doc = ids[texts.first + row]
                known = earliest.repeats(content, doc, start)
                # A piece known to be a copy needs no comparison: it is spread by its own place.
                anchor = np.where(known, mix(doc.astype(np.uint64) * FACTOR + start.astype(np.uint64)), anchor)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64), mask=known), pa.array(doc), pa.array(start.astype(np.int32)),
                     pa.array(strings.astype(np.int32))], ["anchor", "content", "doc", "start", "strings"])

    described = docs.select("doc", "text").mapInArrow(describe, "anchor long, content long, doc long, start int, strings int")
    of_anchor = Window.partitionBy("anchor")
    before = F.lag("content").over(of_anchor.orderBy("content", "doc", "start"))
    copy = F.col("content").isNull() | (F.coalesce(before == F.col("content"), F.lit(False)))
    found = scratch.save(
        described.select("*", copy.alias("copy"), (F.min("content").over(of_anchor) < F.max("content").over(of_anchor)).alias("varied"))
        .withColumn("pieces", F.count_if(~F.col("copy")).over(of_anchor)).where("copy or varied")
        .select("doc", "start", "strings", F.when(~F.col("copy"), F.col("anchor")).alias("anchor"), (F.col("pieces") > MANY).alias("many")), "pieces")

    asked = found.where("anchor is not null").groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "strings", "many")).alias("asked"))
    data = F.col("text").cast("binary")
    cut = F.transform("asked", lambda a: F.struct(a["anchor"].alias("key"), a["start"].alias("start"), a["many"].alias("many"),
                                                  F.substring(data, a["start"] + 1, a["strings"] + length - 1).alias("piece")))
    gathered = docs.select("doc", "text").join(asked, "doc").select("doc", F.inline(cut))
    single = F.transform(F.sequence(F.lit(0), F.length("piece") - length), lambda i: F.struct(
        (F.col("start") + i).alias("start"), F.substring(F.col("piece"), i + 1, F.lit(length)).alias("piece")))
    alone = gathered.where("many").select("doc", F.inline(single)).select(F.xxhash64("piece").alias("key"), "doc", "start", "piece")
    gathered = gathered.where("not many").select("key", "doc", "start", "piece").union(alone)
    repeated = scratch.save(gathered.repartition("key").sortWithinPartitions("key", "doc", "start")
                            .mapInArrow(_repeated_strings(length), "doc long, start long, size long"), "repeated")

    spans = found.where("anchor is null").select("doc", F.col("start").cast("long"), (F.col("strings") + length - 1).cast("long").alias("size"))
    spans = spans.union(repeated).groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", "size"))).alias("spans"))

    def remove(batches):
        for batch in batches:
            rows = []
            for raw, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                kept, removed, at = [], [], 0
                for span in spans or []:
                    start, end = span["start"], span["start"] + span["size"]
                    if removed and start <= at:
                        removed[-1][1] = max(at, end) - removed[-1][0]
                    else:
                        kept.append(raw[at:start])
                        removed.append([start, end - start])
                    at = max(at, end)
                kept.append(raw[at:])
                rows.append((len(raw), b"".join(kept), [{"start": s, "size": n} for s, n in removed]))
            sizes, kept, removed = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())])))], ["id", "n_bytes", "kept", "removed"])

    return (docs.join(spans, "doc", "left").select("id", data.alias("text"), "spans")
            .mapInArrow(remove, id_and(docs, "n_bytes long, kept binary, removed array<struct<start: long, size: long>>"))
            .withColumnRenamed("id", id_column))
