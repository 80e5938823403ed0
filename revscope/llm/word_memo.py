"""Token ids of texts whose words are encoded one by one, each distinct word once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pandas as pd

from revscope.llm.text_bytes import Words, spread

Encode = Callable[[list[str]], Sequence[Sequence[int]]]


class WordMemo:
    """Remembers the ids of a task's words, up to `room` bytes, then starts afresh.

    Words are looked up by their hashes, and their bytes are compared.
    """

    def __init__(self, encode: Encode, room: int = 32 << 20):
        self.encode, self.room = encode, room
        self._forget()

    def _forget(self) -> None:
        #: The hashes in ascending order, and the number of each one's word.
        self.keys, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        #: By word: where its ids and its bytes start, and how many there are of each.
        self.known = np.zeros((0, 4), np.int64)
        self.ids, self.bytes = np.zeros(0, np.int32), np.zeros(0, np.uint8)

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, one after the other, and their numbers."""
        raw = data.tobytes()
        ids = self.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum())), sizes

    def __call__(self, data: np.ndarray, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and the bounds of the rows among them."""
        if self.known.nbytes + self.keys.nbytes + self.numbers.nbytes + self.ids.nbytes + self.bytes.nbytes > self.room:
            self._forget()
        which, keys = pd.factorize(hashes)
        first = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))
        starts, ends = words.starts[first], words.ends[first]
        place = np.searchsorted(self.keys, keys)
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == keys[known]
        new = np.flatnonzero(~known)
        if len(new):
            new = new[np.argsort(keys[new])]
            ids, count = self._encode(data, starts[new], ends[new])
            size = (ends - starts)[new]
            rows = np.stack([len(self.ids) + np.cumsum(count) - count, count, len(self.bytes) + np.cumsum(size) - size, size], 1)
            self.ids = np.concatenate([self.ids, ids])
            self.bytes = np.concatenate([self.bytes, data[spread(starts[new], size)]])
            at = place[new]
            self.keys = np.insert(self.keys, at, keys[new])
            self.numbers = np.insert(self.numbers, at, len(self.known) + np.arange(len(new)))
            self.known = np.concatenate([self.known, rows])
            place = np.searchsorted(self.keys, keys)
        # Another word under the same hash is encoded by itself.
        held = self.known[self.numbers[place]]
        other = held[:, 3] != ends - starts
        same = np.flatnonzero(~other)
        differ = self.bytes[spread(held[same, 2], held[same, 3])] != data[spread(starts[same], held[same, 3])]
        if differ.any():
            other[np.repeat(same, held[same, 3])[differ]] = True
        pool, begin, count = self.ids, held[:, 0].copy(), held[:, 1].copy()
        if other.any():
            ids, count[other] = self._encode(data, starts[other], ends[other])
            begin[other] = len(pool) + np.cumsum(count[other]) - count[other]
            pool = np.concatenate([pool, ids])
        sizes = count[which]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[words.bounds]
        return pool[spread(begin[which], sizes)], bounds
