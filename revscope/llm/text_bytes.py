"""Words and their hashes from Arrow text, computed over whole byte buffers.

Texts are taken as UTF-8 bytes. A word is a maximal run of word bytes, which
is exact for word classes that treat every non-ASCII character alike. All
functions work on slices of a few megabytes, so a task's memory does not grow
with its input, save for a single text longer than a slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPACES = b" \t\n\v\f\r"
#: By number: a mask of so many bytes at the start of eight.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def id_and(docs: DataFrame, others: str) -> StructType:
    """A schema of the column `id`, which may have any type, and others."""
    return StructType([docs.schema["id"], *StructType.fromDDL(others)])


class Texts(NamedTuple):
    """Neighbouring rows of a text column: row i holds data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word j covers bytes starts[j] to ends[j]; row i has words bounds[i] to bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of a string column in order, some megabytes at a time; a null text is empty."""
    first = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.fill_null("").cast(pa.large_string())
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        ends = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, "right")) - 1)
            yield Texts(first + at, raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
            at = to
        first += len(chunk)


def folding(separators: bytes) -> np.ndarray:
    """A byte table that lower-cases A to Z and turns every separator into 0 (and byte 0 into one no text has)."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[65:91] += 32
    table[list(separators)] = 0
    return table


def find_words(texts: Texts, folded: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Maximal runs of non-zero bytes; a run ends where its row ends, and before each byte that cuts marks."""
    inside = np.zeros(len(folded) + 2, bool)
    inside[1:-1] = folded != 0
    before, after = inside[:-2].copy(), inside[2:].copy()
    filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    before[filled] = False
    after[filled[1:] - 1] = False
    if cuts is not None:
        before &= ~cuts
        after[:-1] &= ~cuts[1:]
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(folded: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's folded bytes, the same wherever the word stands.

    Every byte is mixed together with its place in the word before they are added up.
    """
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    first = int(words.starts[0])
    begin = np.repeat(words.starts, np.diff(np.append(words.starts, len(folded))))
    codes = (np.arange(first, len(folded)) - begin).astype(np.uint64) << np.uint64(8) | folded[first:]
    codes = mix((codes + np.uint64(1)) * np.uint64(BASE))
    codes[folded[first:] == 0] = 0
    return mix(np.add.reduceat(codes, words.starts - first))


def word_keys(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes for looking words up: eight bytes at a time, so much faster than word_hashes."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    sizes = words.ends - words.starts
    count = (sizes + 7) // 8
    first = np.cumsum(count) - count
    place = np.arange(int(count.sum())) - np.repeat(first, count)
    at = np.repeat(words.starts, count) + 8 * place
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    codes = np.ndarray(len(data), "<u8", padded, strides=(1,))[at] & FIRST_BYTES[np.minimum(np.repeat(words.ends, count) - at, 8)]
    codes = mix(codes + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))
    return mix(np.add.reduceat(codes, first) + sizes.astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of size neighbouring values, by where the run starts."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + hashes[k : k + count]
    return mix(total)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions starts[i], starts[i] + 1, ... of counts[i] neighbours each, one after the other."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + counts, counts) + np.arange(total)
