"""Static range asymmetric numeral system over token ids, in numpy.

One frequency table serves all data. Ids are coded in independent blocks of up
to BLOCK ids. A block has LANES interleaved states: lane l codes the ids at l,
l + LANES and so on, and all lanes share one stream of 32-bit words. A block
stores the final states and its words. Blocks are coded side by side, each
numpy step taking one id in every lane.
"""

from __future__ import annotations

import numpy as np

BLOCK, LANES, SCALE = 4096, 4, 20
LOW, WORD = np.uint64(1 << 31), np.uint64(32)
SHIFT, SLOTS = np.uint64(SCALE), np.uint64((1 << SCALE) - 1)


class Frequencies:
    """Counts of all ids scaled to a sum of 2^SCALE, at least 1 for each id that occurs."""

    def __init__(self, ids: np.ndarray, scaled: np.ndarray):
        self.ids, self.scaled = ids, scaled
        self.share = np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self.below = np.zeros_like(self.share)
        self.share[ids] = scaled
        self.below[ids] = np.cumsum(scaled) - scaled
        self.id_of = np.repeat(ids, scaled).astype(np.uint32)

    @classmethod
    def of(cls, ids: np.ndarray, counts: np.ndarray) -> Frequencies:
        if len(ids) > 1 << (SCALE - 1):
            raise ValueError(f"{len(ids)} different ids are too many for frequencies of {SCALE} bits")
        room = (1 << SCALE) - len(ids)
        exact = counts * (room / max(int(counts.sum()), 1))
        scaled = 1 + exact.astype(np.int64)
        scaled[np.argsort(scaled - exact, kind="stable")[: (1 << SCALE) - scaled.sum()]] += 1
        return cls(ids, scaled)


def _blocks(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first id, ids) of each block, and the bounds of the rows among the blocks."""
    sizes = np.diff(bounds)
    count = -(-sizes // BLOCK)
    upto = np.concatenate([[0], np.cumsum(count)])
    start = np.repeat(bounds[:-1], count) + BLOCK * (np.arange(upto[-1]) - np.repeat(upto[:-1], count))
    return start, np.minimum(np.repeat(bounds[1:], count) - start, BLOCK), upto


def encode(ids: np.ndarray, bounds: np.ndarray, table: Frequencies) -> list[list[bytes]]:
    """The coded blocks of each row of ids."""
    start, size, rows = _blocks(bounds)
    first = (start[:, None] + np.arange(LANES)).ravel()
    steps = (np.maximum(size[:, None] - np.arange(LANES) + LANES - 1, 0) // LANES).ravel()
    order = np.argsort(-steps, kind="stable")
    active = np.searchsorted(-steps[order], -np.arange(steps.max(initial=0)), "left")
    states = np.full(len(steps), LOW, np.uint64)
    words, sent = np.zeros(len(ids), np.uint32), np.zeros(len(ids), bool)
    first = first[order]
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = first[:n] + step * LANES
        share, below = table.share[ids[at]], table.below[ids[at]]
        x = states[:n]
        over = x >= share << np.uint64(63 - SCALE)
        words[at[over]] = x[over].astype(np.uint32)
        sent[at[over]] = True
        x = np.where(over, x >> WORD, x)
        part = x // share
        states[:n] = (part << SHIFT) + (x - part * share) + below
    final = np.empty_like(states)
    final[order] = states
    final = final.reshape(-1, LANES)
    upto = np.concatenate([[0], np.cumsum(sent)])
    stream = words[sent]
    low, high = upto[start], upto[start + size]
    coded = [final[i].tobytes() + stream[a:b].tobytes() for i, (a, b) in enumerate(zip(low.tolist(), high.tolist()))]
    return [coded[a:b] for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())]


def decode(blocks: list[bytes], sizes: np.ndarray, table: Frequencies) -> np.ndarray:
    """The ids of coded blocks of the given sizes, one block after the other. Any blocks can be decoded alone."""
    start = np.cumsum(sizes) - sizes
    ids = np.zeros(int(sizes.sum()), np.uint32)
    states = np.array([np.frombuffer(b, np.uint64, LANES) for b in blocks], np.uint64).reshape(-1, LANES)
    stream = np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(b, np.uint32, offset=8 * LANES) for b in blocks), [0]]).astype(np.uint32)
    lengths = np.array([len(b) // 4 - 2 * LANES for b in blocks], np.int64)
    order = np.argsort(-sizes, kind="stable")
    states, start, sizes, at = states[order], start[order], sizes[order], (np.cumsum(lengths) - lengths)[order]
    for step in range(0, int(sizes.max(initial=0)), LANES):
        n = int(np.searchsorted(-sizes, -step, "left"))
        on = step + np.arange(LANES) < sizes[:n, None]
        x = states[:n]
        slot = x & SLOTS
        found = table.id_of[slot.astype(np.int64)]
        ids[(start[:n, None] + step + np.arange(LANES))[on]] = found[on]
        x = np.where(on, table.share[found] * (x >> SHIFT) + slot - table.below[found], x)
        more = on & (x < LOW)
        taken = np.cumsum(more, axis=1)
        x = np.where(more, (x << WORD) | stream[np.minimum(at[:n, None] + taken - 1, len(stream) - 1)], x)
        at[:n] += taken[:, -1]
        states[:n] = x
    return ids
