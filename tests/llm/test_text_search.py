"""Near copies, benchmark passages and top matches against brute force on small made-up rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from revscope.llm import decontaminate, ngram_join, vector_search


def _words(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _near_copies(seed):
    """Texts of a small vocabulary with chains of edited copies, exact copies, and a passage that many share."""
    draw = random.Random(seed)
    text = lambda n: [draw.choice("ab cd ef gh ij kl mn op qr st".split()) + str(draw.randrange(40)) for _ in range(n)]
    passage, rows = text(30), [None, "", " \t", "one two", "one two", "One TWO three", "a\0b a\0b c d e", "a b a b c d e"]
    for _ in range(40):
        words = text(draw.choice([6, 12, 40, 120]))
        for _ in range(draw.choice([1, 1, 2, 6])):
            rows.append(" ".join(words))
            words = list(words)
            for _ in range(draw.choice([0, 1, 2])):
                words[draw.randrange(len(words))] = "new" + str(draw.randrange(99))
    rows += [" ".join(text(20) + passage + text(20)) for _ in range(60)]
    draw.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("percent, pairs_up_to, seed", [(80, 64, 1), (80, 3, 2), (70, 64, 3)])
def test_groups_match_brute_force(spark, monkeypatch, percent, pairs_up_to, seed):
    monkeypatch.setattr(ngram_join, "PAIRS_UP_TO", pairs_up_to)
    rows = _near_copies(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("class", F.lit("clash"))
    sets = {}
    for i, text in rows:
        w = _words(text, r"[^\x20\x09-\x0D]+")
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in sets) and not any(
                sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
                for a in sets for b in sets):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs, percent=percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_sketches_part_a_group_without_losing_links():
    """Sets that only share a passage go apart, so their whole sets are not moved for every signature of the passage."""
    import pyarrow as pa
    draw = np.random.default_rng(6)
    passage, sets = draw.integers(0, 2**63, 40), []
    for size in (180, 230, 300):
        first = np.concatenate([passage, draw.integers(0, 2**63, size)])
        sets += [first, np.concatenate([first[10:], draw.integers(0, 2**63, 10)])]
    sets += [np.concatenate([passage, draw.integers(0, 2**63, 250)]) for _ in range(60)]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    group = pa.table({"id": pa.array(range(len(sets))), "n": pa.array(np.diff(bounds)),
                      "sketch": ngram_join.sketches(np.concatenate(sets).astype(np.uint64), bounds)})
    assert ngram_join._similar_parts(80)(group).column("members").to_pylist() == [[0, 1], [2, 3], [4, 5]]


def test_groups_of_too_different_sets_are_refused(spark):
    with pytest.raises(ValueError, match="percent"):
        ngram_join.similar_groups(spark.createDataFrame([], "doc_id long, text string"), percent=50)


@pytest.mark.parametrize("percent", [70, 75, 80, 90])
def test_sets_at_the_threshold_share_a_signature(percent):
    draw, none = np.random.default_rng(percent), np.zeros(1024, bool)
    for size in [*range(3, 40), 120, 333]:
        every = draw.integers(0, 2**63, size * 3, dtype=np.int64).astype(np.uint64)
        differ = size * (100 - percent) // (100 + percent)
        for a, b in ((every[:size], every[:size * 100 // percent]), (every[:size], every[differ:size + differ])):
            bounds = np.array([0, len(a), len(a) + len(b)])
            found, of = ngram_join.signatures(np.concatenate([a, b]), bounds, percent, none)
            assert len(a) == len(b) and (a == b).all() or len(np.intersect1d(found[of == 0], found[of == 1])), size


def test_groups_of_an_empty_table(spark):
    assert ngram_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_signatures_shared_by_many_come_in_blocks():
    import pyarrow as pa
    size = 3 * ngram_join.BLOCK + 5
    sig = np.concatenate([[1, 2, 2], np.full(size, 7), [9]])
    ids = np.concatenate([[1, 1, 2], np.arange(size), [4]])
    batches = [pa.RecordBatch.from_arrays([pa.array(sig[i:i + 500]), pa.array(ids[i:i + 500])], ["signature", "class"])
               for i in range(0, len(sig), 500)]
    rows = [r for b in ngram_join._shared(iter(batches)) for r in b.to_pylist()]
    assert rows[0] == {"signature": None, "members": [1, 2]}
    assert all(r["signature"] == 7 and len(r["members"]) <= ngram_join.BLOCK for r in rows[1:])
    assert sorted(i for r in rows[1:] for i in r["members"]) == list(range(size))


@pytest.mark.parametrize("part_bytes, piece_words", [(1 << 20, 1 << 10), (60, 3)])
def test_passages_match_brute_force(spark, monkeypatch, part_bytes, piece_words):
    monkeypatch.setattr(decontaminate, "PART_BYTES", part_bytes)
    monkeypatch.setattr(decontaminate, "PIECE_WORDS", piece_words)
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["a", "b", "É", "c1", "D"]) + draw.choice(["", ".", "\n", "--"]) for _ in range(n))
    items = [(str(i), text(draw.choice([3, 9, 10, 11, 14]))) for i in range(12)] + [("none", None), ("none", "..."), (None, text(12))]
    docs = [(i, text(draw.choice([0, 2, 40, 700])) + " " + draw.choice(items)[1:][0].__str__() + text(30)) for i in range(60)] + [(99, None)]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    found = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    for i, body in docs:
        w, hit, names = _words(body, pattern), set(), set()
        for item, passage in items:
            p = _words(passage, pattern)
            size = min(10, len(p))
            windows = {tuple(p[k:k + size]) for k in range(len(p) - size + 1)} if p else set()
            for k in range(len(w) - size + 1 if windows else 0):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    names.update([item] if item else [])
        assert got[i] == (len(w), len(hit), sorted(names)), i


def test_top_matches_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF", 8)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + draw.normal(0, 0.05, 6)).round(2).tolist()) for i in range(400)]
    rows += [(i + 400, v) for i, v in rows[:50]]
    odd = [(None, [1.0] * 6), (900, None), (950, [float("nan")] * 6), (951, [float("inf")] * 6), (952, [None] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    got = [tuple(r) for r in vector_search.top_matches(df, F.col("vec_id") % 50 == 0, k=4).collect()]
    whole, want = {i: np.floor(256 * np.array(v)) for i, v in rows}, []
    for q in range(0, 450, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(got) == want


def test_top_matches_of_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.top_matches(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    again = df.union(spark.createDataFrame([(0, [-1.0])], df.schema))
    assert [tuple(r) for r in vector_search.top_matches(again, F.col("vec_id") == 0).collect()] == [(0, 1, 1, -256 * 512)]
    assert vector_search.top_matches(df.where("false"), F.col("vec_id") == 0).collect() == []
