"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

The join is exact and uses PartEnum signatures. Two sets of sizes a <= b with
Jaccard similarity of at least t percent differ in at most
k = (a + b) * (100 - t) / (100 + t) elements. For each band of sizes the
domain of all shingles is hashed into first-level partitions, each of these
into second-level ones. Some first-level partition then holds at most
k / first-level partitions of the differences, and one of its subsets of
second-level partitions holds none, so both sets have the same elements there
and share that subset's signature.

Empty subsets would match everything, so they give no signature. That loses
nothing while one of the two sets fills enough partitions; a set that fills too
few gives signatures for a finer division as well, and so does its partner.
The first divisions leave out shingles that a sample found to be common
(leaving out the same elements everywhere cannot raise a difference), so that a
passage shared by many documents does not make them candidates.

Equal sets form one class beforehand. Small groups of candidates are compared
as pairs, large ones inside a task, and a signature held by more than BLOCK
classes as pairs of blocks. All first meet as bit sketches, which differ in at
most as many places as the sets do; what passes is compared on the whole sets.
A class is in as many large groups as it shares signatures, so only the parts
that sketches leave of them, each once, get whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.components import components
from revscope.llm.scratch import Scratch
from revscope.llm.text_bytes import (SPACES, Texts, find_words, folding, id_and, mix, spread, text_slices,
                                      window_hashes, word_hashes)

LEAST_PERCENT = 70
SLACK = 1.3
BLOCK = 1024
PAIRS_UP_TO = 64
SAMPLE_DOCS = 16_384
COMMON = 8
TABLE_BITS = 22
FOLD = folding(SPACES)
M32 = np.uint64(0xFFFFFFFF)
#: (leave out common shingles, second-level partitions, of which may differ, factor of the first-level partitions)
DIVISIONS = [(True, 2, 1, 1), (True, 1, 0, 4), (False, 2, 1, 1), *((False, 1, 0, 4**n) for n in range(1, 16))]


class Bands:
    """Size bands: band i holds pairs whose smaller set has edges[i] to edges[i + 1] - 1 elements.

    A band is wide enough for a set's partners to lie in its own band or the next one.
    """

    def __init__(self, percent: int, largest: int):
        edges = [1]
        while edges[-1] <= largest:
            edges.append(max(edges[-1] + 1, edges[-1] * 112 // percent))
        self.percent, self.edges = percent, np.array(edges)
        small = self.edges[1:] - 1
        self.differ = (small + small * 100 // percent) * (100 - percent) // (100 + percent)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, sizes, "right") - 1


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes, ascending, one row after the other, and the bounds of the rows."""
    folded = FOLD[texts.data]
    found = find_words(texts, folded)
    hashes = word_hashes(folded, found)
    windows = window_hashes(hashes, words)
    counts = np.diff(found.bounds)
    of = np.repeat(np.arange(len(counts)), np.maximum(counts - words + 1, 0))
    values = windows[spread(found.bounds[:-1], np.maximum(counts - words + 1, 0))]
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        whole = [mix(window_hashes(hashes[found.bounds[i]:found.bounds[i + 1]], int(counts[i])) + np.uint64(counts[i]))
                 for i in short]
        of, values = np.concatenate([of, short]), np.concatenate([values, *whole])
    order = np.lexsort((values, of))
    of, values = of[order], values[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(of[new], np.arange(len(counts) + 1))


def set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set, the same for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def sketches(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Each set as bits, at least one for each element: a bit is set where an odd number of elements falls."""
    sizes = np.diff(bounds)
    bits = 64 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    base = np.concatenate([[0], np.cumsum(bits)])
    at = np.repeat(base[:-1], sizes) + (values & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(at, minlength=int(base[-1])) & 1
    return pa.ListArray.from_arrays((base // 64).astype(np.int32),
                                    _signed(np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)))


def _may_be_similar(percent: int) -> str:
    """Whether sets of n and m elements with sketches x and y can be similar enough."""
    half = "zip_with(slice({0}, 1, size({0}) div 2), slice({0}, size({0}) div 2 + 1, size({0}) div 2), (p, q) -> p ^ q)"
    x, y = (f"if(size({a}) > size({b}), {half.format(a)}, {a})" for a, b in ("xy", "yx"))
    differ = f"aggregate(zip_with({x}, {y}, (p, q) -> bit_count(p ^ q)), 0, (p, q) -> p + q)"
    return (f"least(n, m) * 100 >= greatest(n, m) * {percent} and "
            f"{differ} * {100 + percent} <= (n + m) * {100 - percent}")


def signatures(values: np.ndarray, bounds: np.ndarray, percent: int,
               common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The PartEnum signatures of the sets, and the set that each belongs to."""
    sizes = np.diff(bounds)
    bands = Bands(percent, int(sizes.max(initial=1)))
    own, lower = bands.of(sizes), bands.of(-(-sizes * percent // 100))
    of = np.repeat(np.arange(len(sizes)), sizes)
    rare = ~common[(values & np.uint64(len(common) - 1)).astype(np.int64)]
    out, owners = [], []
    for band, takes in ((own, sizes > 0), (lower, (sizes > 0) & (lower < own))):
        differ = bands.differ[np.maximum(band, 0)]
        left = takes & (differ > 0)
        for step, (only_rare, split, may, factor) in enumerate(DIVISIONS):
            if not left.any():
                break
            needed = differ // (may + 1) + 1
            parts = np.where(left, (needed * SLACK).astype(np.int64) + 1, 0) * factor
            base = np.concatenate([[0], np.cumsum(parts * split)])
            use = left[of] & (rare | (not only_rare))
            row = of[use]
            salt = (band[row] * len(DIVISIONS) + step + 1).astype(np.uint64)
            code = mix(values[use] + salt * np.uint64(0xD1B54A32D192ED03))
            cell = base[row] + (((code >> np.uint64(32)) * (parts * split)[row].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            code, cells = mix(code), int(base[-1])
            filled = np.bincount(cell, minlength=cells).reshape(-1, split) > 0
            total = (np.bincount(cell, (code & M32).astype(float), cells).astype(np.uint64)
                     + (np.bincount(cell, (code >> np.uint64(32)).astype(float), cells).astype(np.uint64) << np.uint64(32)))
            total, first = total.reshape(-1, split), np.repeat(np.arange(len(sizes)), parts)
            for chosen in combinations(range(split), split - may):
                some = filled[:, chosen].any(1)
                out.append(mix(total[:, chosen].sum(1, dtype=np.uint64)[some]))
                owners.append(first[some])
            full = np.bincount(first[filled.sum(1) > may], minlength=len(sizes))
            left = left & (full < needed)
    return np.concatenate([np.zeros(0, np.uint64), *out]), np.concatenate([np.zeros(0, np.int64), *owners])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


class Unseen:
    """Drops ids that this task met lately, so that many copies of one text give few rows."""

    def __init__(self, slots: int = 1 << 16):
        self.slots = np.zeros(slots, np.uint64)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        at = (ids & np.uint64(len(self.slots) - 1)).astype(np.int64)
        new = np.flatnonzero(self.slots[at] != ids)
        new = new[np.unique(ids[new], return_index=True)[1]]
        self.slots[at[new]] = ids[new]
        return new


def _each_slice(work: Callable[[Texts, pa.RecordBatch], pa.RecordBatch]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                yield work(texts, batch)
    return run


def _take(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(bounds)[rows]
    return values[spread(bounds[rows], counts)], np.concatenate([[0], np.cumsum(counts)])


def _common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """A table over hashed shingles that marks common ones, from a sample of about SAMPLE_DOCS documents.

    It only guides the search: any table gives the same groups.
    """
    def count(batches):
        seen = np.zeros(1 << TABLE_BITS, np.int32)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                values, _ = shingle_sets(texts, words)
                seen += np.bincount((values & np.uint64(len(seen) - 1)).astype(np.int64), minlength=len(seen)).astype(np.int32)
        slot = np.flatnonzero(seen > 1)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(seen[slot].astype(np.int64))], ["slot", "n"])

    total = docs.count()
    part = docs.where(F.rand(7) < min(1.0, SAMPLE_DOCS / max(total, 1))).select("text")
    slots = (part.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= COMMON).select("slot").toPandas()["slot"].to_numpy(np.int64))
    table = np.zeros(1 << TABLE_BITS, bool)
    table[slots] = True
    return table


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (signature, class) in order -> the classes of each signature that has several, at most BLOCK a row.

    Only blocks of a signature that fills more than one carry it in "signature".
    """
    sig, ids, passed = np.zeros(0, np.int64), np.zeros(0, np.int64), 0

    def blocks(sig, ids, passed):
        new = np.ones(len(sig), bool)
        new[1:] = (sig[1:] != sig[:-1]) | (ids[1:] != ids[:-1])
        sig, ids = sig[new], ids[new]
        runs = np.flatnonzero(np.concatenate([[True], sig[1:] != sig[:-1]]))
        sizes = np.diff(np.append(runs, len(sig)))
        at = np.arange(len(sig)) - np.repeat(runs, sizes)
        starts = np.flatnonzero(at % BLOCK == 0)
        counts = np.diff(np.append(starts, len(sig)))
        many = np.repeat(sizes, -(-sizes // BLOCK)) > BLOCK
        many |= (sig[starts] == sig[0]) & (passed > 0)
        keep = (counts > 1) | many
        member = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts[keep])]).astype(np.int32),
                                          pa.array(ids[np.repeat(keep, counts)]))
        return pa.RecordBatch.from_arrays([pa.array(sig[starts][keep], mask=~many[keep]), member], ["signature", "members"])

    for batch in batches:
        sig = np.concatenate([sig, batch.column(0).to_numpy()])
        ids = np.concatenate([ids, batch.column(1).to_numpy()])
        if not len(sig):
            continue
        last = int(np.searchsorted(sig, sig[-1]))
        if last:
            yield blocks(sig[:last], ids[:last], passed)
            sig, ids, passed = sig[last:], ids[last:], 0
        if len(sig) > 2 * BLOCK:
            full = (len(sig) - BLOCK) // BLOCK * BLOCK
            yield blocks(sig[:full], ids[:full], 1)
            sig, ids, passed = sig[full:], ids[full:], 1
    if len(sig):
        yield blocks(sig, ids, passed)


def _reached(linked: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(seed, row, rows first reached from it) for a table of links; each connected part has one seed, its first row."""
    free = np.ones(len(linked), bool)
    for seed in range(len(linked)):
        queue = [seed] if free[seed] else []
        free[seed] = False
        while queue:
            at = queue.pop()
            near = np.flatnonzero(linked[at] & free)
            free[near] = False
            queue.extend(near.tolist())
            yield seed, at, near


def _similar_parts(percent: int) -> Callable[[pa.Table], pa.Table]:
    """The parts of one group that sketches leave connected: no link leads from one part to another."""
    def part(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids, sizes = group.column("id").to_numpy(), group.column("n").to_numpy()
        sketch = group.column("sketch").combine_chunks()
        sketch = sketch.chunk(0) if isinstance(sketch, pa.ChunkedArray) else sketch
        words, bounds = sketch.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sketch.value_lengths().to_numpy())])
        width = int(np.diff(bounds).min())
        folded = np.stack([np.bitwise_xor.reduce(words[a:b].reshape(-1, width), 0) for a, b in zip(bounds, bounds[1:])])
        both = np.zeros((len(ids), len(ids)), np.float32)
        for low in range(0, width, 32):
            has = np.unpackbits(np.ascontiguousarray(folded[:, low:low + 32]).view(np.uint8), axis=1).astype(np.float32)
            both += has @ has.T
        ones = np.diag(both)
        differ = (ones[:, None] + ones - 2 * both).astype(np.int64)
        linked = ((differ * (100 + percent) <= (sizes[:, None] + sizes) * (100 - percent))
                  & (np.minimum(sizes[:, None], sizes) * 100 >= np.maximum(sizes[:, None], sizes) * percent))
        parts = {}
        for seed, _, near in _reached(linked):
            parts.setdefault(seed, [seed]).extend(near.tolist())
        members = [np.sort(ids[rows]) for rows in parts.values() if len(rows) > 1]
        return pa.table({"members": pa.array(members, pa.list_(pa.int64()))})
    return part


def _links_within(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links that join up the classes of one group as all its links would, from their whole sets."""
    def link(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        sets = group.column("shingles").combine_chunks()
        sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
        sizes = np.diff(sets.offsets.to_numpy())
        of = np.repeat(np.arange(len(ids)), sizes)
        _, column, count = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = count > 1
        column, of, width = (np.cumsum(shared) - 1)[column[shared[column]]], of[shared[column]], int(shared.sum())
        order = np.argsort(column, kind="stable")
        column, of = column[order], of[order]
        both = np.zeros((len(ids), len(ids)), np.float32)
        for low in range(0, width, 2048):
            a, b = np.searchsorted(column, [low, low + 2048])
            has = np.zeros((len(ids), 2048), np.float32)
            has[of[a:b], column[a:b] - low] = 1
            both += has @ has.T
        linked = 100 * both.astype(np.int64) >= percent * (sizes[:, None] + sizes - both.astype(np.int64))
        a, b = [], []
        for _, at, near in _reached(linked):
            a.extend([ids[at]] * len(near))
            b.extend(ids[near])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return link


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for each document.

    A document's set holds its distinct runs of `words` words, lower-cased in A
    to Z and split at white space; with fewer words, the whole sequence. Two
    documents are linked when their sets' Jaccard similarity is at least
    `percent` percent, which may be LEAST_PERCENT to 100: less similar sets can
    differ in more elements than they have, and then share no signature.
    component_id is the smallest id that links lead to.

    Texts that are null or hold no word have no shingles and are linked with
    nothing. Repeated rows stay and share a component. Rows without an id take
    part, but never name a component. Other columns of `docs` are not read.
    Shingles and sets are told apart by 64-bit hashes.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {LEAST_PERCENT} to 100, not {percent}")
    scratch = Scratch(docs.sparkSession, "ngram-join")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def describe(texts, batch):
        values, bounds = shingle_sets(texts, words)
        sizes = np.diff(bounds)
        return pa.RecordBatch.from_arrays(
            [batch.column("id").slice(texts.first, len(sizes)), pa.array(sizes.astype(np.int64)),
             pa.array(set_ids(values, bounds).view(np.int64), mask=sizes == 0), sketches(values, bounds)],
            ["id", "n_shingles", "class", "sketch"])

    described = scratch.save(docs.mapInArrow(
        _each_slice(describe), id_and(docs, "n_shingles long, class long, sketch array<long>")), "sets")

    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(_common_shingles(docs, words))

    def sign(batches):
        unseen = Unseen()
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                values, bounds = shingle_sets(texts, words)
                ids = set_ids(values, bounds)
                new = unseen(ids)
                found, of = signatures(*_take(values, bounds, new), percent, common.value)
                yield pa.RecordBatch.from_arrays([_signed(found), _signed(ids[new][of])], ["signature", "class"])

    signed = docs.select("text").mapInArrow(sign, "signature long, class long")
    shared = scratch.save(
        signed.repartition("signature").sortWithinPartitions("signature", "class")
        .mapInArrow(_shared, "signature long, members array<long>").distinct(), "shared")

    alone = shared.where("signature is null").select("members")
    left, right = (shared.where("signature is not null").select("signature", F.col("members").alias(m)) for m in "xy")
    large = (alone.where(F.size("members") > PAIRS_UP_TO)
             .union(left.join(right, "signature").where("x < y").select(F.array_union("x", "y")))
             .select(F.xxhash64("members").alias("group"), F.explode("members").alias("id")))
    outline = described.where("class is not null").select("class", "n_shingles", "sketch").dropDuplicates(["class"])
    parts = (large.join(outline.toDF("id", "n", "sketch"), "id")
             .groupBy("group").applyInArrow(_similar_parts(percent), "members array<long>").distinct())
    groups = scratch.save(parts.select(F.xxhash64("members").alias("group"), F.array_min("members").alias("least"),
                                       F.explode("members").alias("id")), "groups")
    # Of a large group, only the pairs with its least class are listed.
    pairs = (alone.where(F.size("members") <= PAIRS_UP_TO)
             .select("members", F.explode("members").alias("a")).select("a", F.explode("members").alias("b"))
             .union(groups.select("least", "id")).where("a < b").distinct())
    paired = scratch.save(pairs, "paired")
    classes = described.where("class is not null").groupBy("class").agg(
        F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
    pairs = (paired.join(outline.toDF("a", "n", "x"), "a").join(outline.toDF("b", "m", "y"), "b")
             .where(_may_be_similar(percent)).select("a", "b"))
    pairs = scratch.save(pairs, "pairs")
    scratch.drop("shared", "paired")

    marks = spark.sparkContext.broadcast(marked(pairs.select("a").union(pairs.select("b")).union(groups.select("id"))))

    def wanted_sets(batches):
        unseen = Unseen()
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                values, bounds = shingle_sets(texts, words)
                ids = set_ids(values, bounds)
                new = unseen(ids)
                new = new[marks.value[(ids[new] & np.uint64(len(marks.value) - 1)).astype(np.int64)]]
                values, bounds = _take(values, bounds, new)
                yield pa.RecordBatch.from_arrays(
                    [_signed(ids[new]), pa.ListArray.from_arrays(bounds.astype(np.int32), _signed(values))], ["id", "shingles"])

    sets = scratch.save(docs.select("text").mapInArrow(wanted_sets, "id long, shingles array<long>")
                        .dropDuplicates(["id"]), "wanted")
    both = F.size(F.array_intersect("x", "y"))

    def similar(some):
        return (some.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
                .select("a", "b", both.alias("both"), (F.size("x") + F.size("y")).alias("sizes"))
                .where(F.col("both") * 100 >= (F.col("sizes") - F.col("both")) * percent).select("a", "b"))

    # Whole sets are long, and in a group of near copies nearly all pairs are linked. So each class
    # is first compared with one partner; after that only pairs and groups that are still apart are.
    links = scratch.save(similar(pairs.groupBy("b").agg(F.min("a").alias("a"))), "first-links")
    joined = components(links, Scratch(spark, "ngram-links"))
    root_of = [joined.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")) for end in "ab"]
    apart = pairs.join(root_of[0], "a", "left").join(root_of[1], "b", "left").where(
        F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    root = F.coalesce("root", "id")
    split = (groups.join(joined.withColumnRenamed("node", "id"), "id", "left").groupBy("group")
             .agg(F.min(root).alias("low"), F.max(root).alias("high")).where("low < high").select("group"))
    within = (groups.join(split, "group").select("group", "id").join(sets, "id")
              .groupBy("group").applyInArrow(_links_within(percent), "a long, b long"))
    roots = components(links.union(similar(apart)).union(within), scratch)

    classes = classes.join(roots.withColumnRenamed("node", "class"), "class", "left")
    linked = classes.where("root is not null")
    of_root = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    named = scratch.save(linked.join(of_root, "root").select("class", "component_id")
                         .union(classes.where("root is null and copies > 1").select("class", "least")), "named")
    return (described.drop("sketch").join(named, "class", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id")))


def marked(ids: DataFrame) -> np.ndarray:
    """A table of fixed size over hashed ids that marks at least those given in column a."""
    slot = F.col("a").bitwiseAND((1 << TABLE_BITS) - 1)
    words = ids.groupBy(F.shiftright(slot, 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(a & 31 as int))")).alias("bits")).toPandas()
    table = np.zeros((1 << TABLE_BITS) // 32, np.uint32)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)
