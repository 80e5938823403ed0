"""Encodes texts with the merge-type vocabulary of a SentencePiece model, and decodes them.

A word starts as its characters. An agenda holds the neighbouring pairs that
form a piece of the vocabulary, the best score first and the leftmost among
equals. Each step merges the first pair and enters the pairs that arise. In a
long word the agenda is a heap; in a short one a plain list is faster.
Characters outside the vocabulary become their UTF-8 bytes' pieces.

No piece of such a vocabulary goes on from one word into the next, so each
distinct word is encoded once. The words of every Arrow batch that are new to
the task are checked against the sentencepiece library.
"""

from __future__ import annotations

import heapq
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.text_bytes import find_words, id_and, spread, text_slices, word_hashes
from revscope.llm.word_memo import WordMemo

SPACE = "▁"
#: Words of so many characters at most have a list as their agenda.
SHORT = 48
NEVER = float("inf")
PROBE = "  Two  words,\nthen \n\n a 漢́ \U0001f600 line.  "


class PieceVocabulary:
    """The pieces of a model with the agenda that merges them."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in ids]
        self.bytes = [i for i in ids if self.library.is_byte(i)]
        self.ids = {p: i for i, p in enumerate(pieces)
                    if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))}
        self.ranks = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        joins = any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids)
        if joins or len(self.bytes) != 256 or self.encode_text(PROBE) != self.library.encode(PROBE):
            raise ValueError("the model is not of the merge type with byte pieces, a leading space and texts left as they are")

    def merge(self, word: str) -> list[str]:
        """The pieces of one word, whose spaces are written as in the vocabulary."""
        return self._merge_short(word) if len(word) <= SHORT else self._merge_long(word)

    def _merge_short(self, word: str) -> list[str]:
        parts, rank = list(word), self.ranks.get
        agenda = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            parts[i] += parts.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank(parts[i] + parts[i + 1], NEVER)
            if i:
                agenda[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
        return parts

    def _merge_long(self, word: str) -> list[str]:
        parts, ranks = list(word), self.ranks
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(ranks[p], i, p) for i, p in enumerate(map("".join, zip(parts, parts[1:]))) if p in ranks]
        heapq.heapify(agenda)
        while agenda:
            _, i, piece = heapq.heappop(agenda)
            j = after[i]
            if not parts[i] or j >= size or parts[i] + parts[j] != piece:
                continue
            parts[i], parts[j] = piece, ""
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (p := piece + parts[k]) in ranks:
                    heapq.heappush(agenda, (ranks[p], i, p))
            h = before[i]
            if h >= 0 and (p := parts[h] + piece) in ranks:
                heapq.heappush(agenda, (ranks[p], h, p))
        return [p for p in parts if p]

    def encode_word(self, word: str) -> list[int]:
        out, ids = [], self.ids
        for piece in self.merge(word.replace(" ", SPACE)):
            if piece in ids:
                out.append(ids[piece])
            else:
                out.extend(self.bytes[b] for b in piece.encode())
        return out

    def encode_text(self, text: str) -> list[int]:
        """A whole text as one word: slower, and the same."""
        return self.encode_word(" " + text) if text else []

    def encode_checked(self, words: list[str]) -> list[list[int]]:
        """The ids of words, compared with the library's. A line break before each keeps it from adding a space."""
        found = list(map(self.encode_word, words))
        lead = len(self.library.encode("\n"))
        for word, mine, theirs in zip(words, found, self.library.encode(["\n" + w for w in words], num_threads=1)):
            if mine != theirs[lead:]:
                raise RuntimeError(f"sentencepiece encodes {word!r} as {theirs[lead:]}, not {mine}")
        return found


@lru_cache(1)
def _memo(model: bytes) -> WordMemo:
    """The words that this Python process knows, kept from task to task."""
    return WordMemo(PieceVocabulary(model).encode_checked)


def encode(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids) with the token ids of each whole text, without begin or end ids.

    Null and empty texts have no ids. Repeated rows are each encoded. Other
    columns are not read. The model file is read once, by the driver.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    # The vocabulary writes a space as this sign, so the sign in a text is the same as a space.
    text = F.translate(F.col(text_column), SPACE, " ")
    docs = docs.select(F.col(id_column).alias("id"), F.when(text != "", F.concat(F.lit(" "), text)).alias("text"))

    def run(batches):
        memo = _memo(model.value)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                data = part.data
                shown = np.where(data == 0, np.uint8(255), data)
                space, line = data == 32, data == 10
                cuts = line.copy()
                cuts[1:] |= line[:-1] | (space[1:] & ~space[:-1])
                words = find_words(part, shown, cuts)
                ids, bounds = memo(data, words, word_hashes(shown, words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, len(bounds) - 1),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids))], ["id", "ids"])

    return docs.mapInArrow(run, id_and(docs, "ids array<int>")).withColumnRenamed("id", id_column)


class PieceTexts:
    """The text of every piece as bytes, so that ids are decoded by copying."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in ids]
        self.byte = np.array([self.library.is_byte(i) for i in ids])
        #: Other pieces have texts of their own, and a space given as a byte is never dropped: the library decodes documents with them.
        self.plain = np.array([not (self.library.is_control(i) or self.library.is_unknown(i) or byte and p in ("<0x00>", "<0x20>"))
                               for i, p, byte in zip(ids, pieces, self.byte.tolist())])
        texts = [b"" if not plain else bytes([int(p[1:-1], 16)]) if byte else p.replace(SPACE, " ").encode()
                 for p, plain, byte in zip(pieces, self.plain.tolist(), self.byte.tolist())]
        self.sizes = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        probe = self.library.encode(PROBE)
        if self.decode(pa.array([probe], pa.list_(pa.int32()))).to_pylist() != [self.library.decode(probe)]:
            self.plain[:] = False

    def decode(self, column: pa.Array) -> pa.Array:
        """The text of each row of ids; the library drops one leading space, and so does this."""
        column = column.fill_null([])
        bounds = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])
        ids = column.flatten().to_numpy()
        size = self.sizes[ids]
        data = self.data[spread(self.starts[ids], size)]
        ends = np.concatenate([[0], np.cumsum(size)])[bounds]
        filled = np.flatnonzero(np.diff(ends) > 0)
        leading = ends[filled][data[ends[filled]] == 32]
        ends = ends - np.searchsorted(leading, ends)
        texts = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(ends), pa.py_buffer(np.delete(data, leading))).cast(pa.string())
        odd = ~self.plain[ids]
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:  # some bytes form no character
            odd |= self.byte[ids]
        rows = np.unique(np.searchsorted(bounds, np.flatnonzero(odd), "right") - 1)
        if not len(rows):
            return texts
        texts = texts.cast(pa.binary()).to_pylist()
        for row in rows.tolist():
            texts[row] = self.library.decode(column[row].as_py()).encode()
        return pa.array(texts, pa.binary()).cast(pa.string())


def decode(encoded: DataFrame, model_path: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """The rows with the text of their ids in text_column; null or no ids give the empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    kept = encoded.drop(text_column)
    schema = kept.select("*", F.lit("").alias(text_column)).schema

    def run(batches):
        texts = PieceTexts(model.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, texts.decode(part.column(ids_column))], schema.names)

    return kept.mapInArrow(run, schema)
