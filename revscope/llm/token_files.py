"""Token-id files: documents in ascending order of their keys, coded with one shared frequency table.

A folder holds `frequencies` and `documents`, both in Parquet. A document's row
has its coded blocks (see revscope.llm.rans) as a list, so that a reader can
start at any block, and a checksum of each block's ids. `part` and `before`
tell where its ids stand in the whole sequence: `before` counts the ids ahead
of it in its part, and the parts follow each other.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.llm import rans
from revscope.llm.scratch import Scratch
from revscope.llm.text_bytes import SPACES, find_words, text_slices, word_keys
from revscope.llm.word_memo import WordMemo

IDS_AT_ONCE = 2 << 20
WORDS_AT_ONCE = 1000
PROBE = "It's <b>the</b> end... of 3 words,one|two <|endoftext|>(Été)  and\tmore"
#: ASCII letters 1, other ASCII signs 2; joined to their neighbours 0: white space, non-ASCII, ' and |.
KINDS = np.array([0 if chr(b) in "'|" or chr(b).isspace() or b > 127 else 1 if chr(b).isalpha() else 2 for b in range(256)], np.uint8)
GAPS = np.array([0 if b in SPACES else b or 255 for b in range(256)], np.uint8)


class WordTokenizer:
    """Encodes distinct words with a tokenizer that never joins ids over white space or from a letter to a sign."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        #: By id: whether it ends a word. None does where some words may have no such id.
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        if (suffix and all(byte + suffix in vocabulary for byte in ByteLevel.alphabet())
                and not any(token.content.isalpha() for token in self.tokenizer.get_added_tokens_decoder().values())):
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        whole = self._ids([PROBE])[0]
        part = next(text_slices(pa.array([PROBE])))
        words = self.words(part)
        split = self.encode([PROBE.encode()[a:b].decode() for a, b in zip(words.starts, words.ends)])
        if [i for ids in split for i in ids] != whole:
            raise ValueError("the tokenizer does not encode words apart from each other")

    @staticmethod
    def words(part):
        kinds = KINDS[part.data]
        cuts = np.zeros(len(kinds), bool)
        cuts[1:] = kinds[1:] * kinds[:-1] == 2
        return find_words(part, GAPS[part.data], cuts)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word. Words of letters go many in one text, which takes half the time."""
        out: list[list[int]] = [[]] * len(words)
        together = np.fromiter(map(str.isalpha, words), bool, len(words)) & self.last.any()
        alone, together = np.flatnonzero(~together).tolist(), np.flatnonzero(together).tolist()
        groups = [together[i:i + WORDS_AT_ONCE] for i in range(0, len(together), WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._ids([" ".join([words[i] for i in group]) for group in groups])):
            stops = (np.flatnonzero(self.last[ids]) + 1).tolist()
            if len(stops) != len(group):  # normalizing has split a word
                alone += group
                continue
            for i, start, stop in zip(group, [0, *stops], stops):
                out[i] = ids[start:stop]
        for i, ids in zip(alone, self._ids([words[i] for i in alone])):
            out[i] = ids
        return out


@lru_cache(1)
def _known(definition: str) -> tuple[WordTokenizer, WordMemo]:
    """The tokenizer and the words that this Python process knows, kept from task to task."""
    tokenizer = WordTokenizer(definition)
    return tokenizer, WordMemo(tokenizer.encode, room=64 << 20)


def id_type(tokenizer_path: str, end_id: int) -> str:
    """How ids are kept between the steps: in little-endian 16 bits where all of them fit, else in 32."""
    from tokenizers import Tokenizer
    return "<u2" if max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()) < 1 << 16 else "<u4"


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(id, ids) of (id, text) rows: token ids of `id_type` in binary, end_id last. A null text is empty."""
    kind = np.dtype(id_type(tokenizer_path, end_id))
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text())

    def run(batches):
        tokenizer, memo = _known(definition.value)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = tokenizer.words(part)
                ids, bounds = memo(part.data, words, word_keys(part.data, words))
                ids = np.insert(ids, bounds[1:], end_id).astype(kind)
                bounds = bounds + np.arange(len(bounds))
                binary = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * kind.itemsize), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, len(bounds) - 1), binary.cast(pa.binary())], ["id", "ids"])

    return docs.mapInArrow(run, docs.select("id").schema.add("ids", "binary"))


def _id_slices(column: pa.Array, kind: str):
    """(first row, ids, bounds) for some rows of a column of binary ids at a time."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] // np.dtype(kind).itemsize
    values = np.frombuffer(column.buffers()[2] or b"", kind, int(ends[-1]))
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + IDS_AT_ONCE, "right")) - 1)
        yield at, values[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to


def count_ids(tokens: DataFrame, kind: str) -> rans.Frequencies:
    """The frequency table of all ids. Only one count for each id of the vocabulary reaches the driver."""
    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for _, ids, _ in _id_slices(batch.column("ids"), kind):
                more = np.bincount(ids, minlength=len(total))
                more[:len(total)] += total
                total = more
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = counts.sort_values("id")
    return rans.Frequencies.of(counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenize all documents and write them to a new folder, in ascending order of their ids.

    Null and empty texts consist of end_id alone. Rows without an id come
    first; repeated rows are all written. An empty table gives empty files.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "tokens")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    tokenize(docs, tokenizer_path, end_id).write.option("compression", "zstd").parquet(scratch.path("tokens"))
    tokens = spark.read.parquet(scratch.path("tokens"))
    kind = id_type(tokenizer_path, end_id)
    counted = count_ids(tokens, kind)
    table = spark.sparkContext.broadcast(counted)
    spark.createDataFrame(zip(counted.ids.tolist(), counted.scaled.tolist()), "id long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")

    def run(batches):
        before = 0
        for batch in batches:
            for first, ids, bounds in _id_slices(batch.column("ids"), kind):
                sizes = np.diff(bounds)
                coded = rans.encode(ids, bounds, table.value)
                raw = ids.astype("<u4").tobytes()
                checks = [[zlib.crc32(raw[4 * i:4 * min(i + rans.BLOCK, b)]) for i in range(a, b, rans.BLOCK)]
                          for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("part").slice(first, len(sizes)), pa.array(before + bounds[:-1]),
                     batch.column("id").slice(first, len(sizes)), pa.array(sizes),
                     pa.array(checks, pa.list_(pa.int64())), pa.array(coded, pa.list_(pa.binary()))],
                    ["part", "before", "id", "n_tokens", "checks", "blocks"])
                before += int(bounds[-1])

    key = docs.schema["id"].dataType.simpleString()
    (tokens.repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
     .mapInArrow(run, f"part int, before long, id {key}, n_tokens long, checks array<long>, blocks array<binary>")
     .write.option("compression", "none").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids) of each document: the ids in binary, start counting all ids before its own.

    A block whose ids do not match their checksum raises an error.
    """
    rows = spark.read.parquet(f"{path}/frequencies").orderBy("id").toPandas()
    table = spark.sparkContext.broadcast((rows["id"].to_numpy(np.int64), rows["frequency"].to_numpy(np.int64)))
    stored = spark.read.parquet(f"{path}/documents")

    def run(batches):
        frequencies = rans.Frequencies(*table.value)
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            groups = (np.cumsum(sizes) - sizes) // IDS_AT_ONCE
            for first, to in zip(starts := np.flatnonzero(np.diff(groups, prepend=-1)), [*starts[1:], len(sizes)]):
                part = batch.slice(first, to - first)
                blocks, checks = (part.column(c).flatten().to_pylist() for c in ("blocks", "checks"))
                lengths = np.array([min(rans.BLOCK, n - i) for n in sizes[first:to].tolist() for i in range(0, n, rans.BLOCK)], np.int64)
                raw = rans.decode(blocks, lengths, frequencies).astype("<u4").tobytes()
                ends = np.cumsum(lengths * 4).tolist()
                for a, b, check in zip([0, *ends], ends, checks):
                    if zlib.crc32(raw[a:b]) != check:
                        raise ValueError("a block of token ids does not match its checksum")
                ends = np.cumsum(sizes[first:to] * 4).tolist()
                yield pa.RecordBatch.from_arrays(
                    [part.column("part"), part.column("before"), part.column("id"), part.column("n_tokens"),
                     pa.array([raw[a:b] for a, b in zip([0, *ends], ends)], pa.binary())],
                    ["part", "before", "id", "n_tokens", "ids"])

    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    schema = stored.select("part", "before", "id", "n_tokens").schema.add("ids", "binary")
    return (stored.mapInArrow(run, schema).join(F.broadcast(parts), "part")
            .select("id", (F.col("ahead") + F.col("before")).alias("start"), "n_tokens", "ids"))
