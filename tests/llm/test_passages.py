"""Removal of repeated passages against brute force on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revscope.llm import passages


def expected(texts, length):
    """(kept, removed) of texts in order, string by string."""
    seen, out = set(), []
    for text in texts:
        hit = [False] * len(text)
        for i in range(len(text) - length + 1):
            string = text[i:i + length]
            if string in seen:
                hit[i:i + length] = [True] * length
            seen.add(string)
        runs = [i for i, h in enumerate(hit) if h and not (i and hit[i - 1])]
        out.append((bytes(b for b, h in zip(text, hit) if not h), [(i, next((j for j in range(i, len(text)) if not hit[j]), len(text)) - i) for i in runs]))
    return out


def corpus(seed):
    """Texts with shared passages, edited and exact copies, repeated letters and one common line."""
    draw = random.Random(seed)
    text = lambda n: "".join(draw.choice("abcdefgh é\n") for _ in range(n))
    passage, line, rows = text(300), text(50), ["", "short", "x" * 400, "y" + "x" * 150, "ab" * 120, text(99), "\0" * 120, "a" + "\0" * 130]
    for _ in range(50):
        base = text(draw.choice([80, 150, 600]))
        for _ in range(draw.choice([1, 1, 3, 6])):
            rows.append(base)
            cut = draw.randrange(len(base))
            base = base[:cut] + draw.choice(["", "Q", text(30)]) + base[cut + draw.choice([0, 1]):]
    rows += [text(draw.randrange(150)) + passage[draw.randrange(100):] + text(60) for _ in range(30)]
    rows += [text(70) + line + text(70) for _ in range(60)]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed, many, at_once, common", [(1, 4096, 1 << 17, 8), (2, 3, 500, 10**9), (3, 2, 1, 2)])
def test_matches_brute_force(spark, monkeypatch, seed, many, at_once, common):
    for name, value in (("MANY", many), ("STRINGS_AT_ONCE", at_once), ("COMMON", common)):
        monkeypatch.setattr(passages, name, value)
    rows = corpus(seed)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("anchor", F.lit("clash"))
    got = {r.doc_id: r for r in passages.without_repeats(docs.repartition(5, "text")).collect()}
    for i, (text, (kept, removed)) in enumerate(zip(rows, expected([r.encode() for r in rows], 100))):
        assert (got[i].n_bytes, bytes(got[i].kept), [tuple(s) for s in got[i].removed]) == (len(text.encode()), kept, removed), i


def test_repeated_null_and_odd_ids(spark):
    long = "".join(chr(97 + i * i % 23) + str(i) for i in range(60))
    rows = [("b", long), ("a", long), ("a", long), (None, long), (None, None), ("c", "x" + long), ("c", "")]
    docs = spark.createDataFrame(rows, "doc_id string, text string").withColumn("doc", F.lit(1))
    kept = sorted((str(r.doc_id), len(r.kept)) for r in passages.without_repeats(docs).collect())
    assert kept == [("None", 0), ("None", len(long)), ("a", 0), ("a", 0), ("b", 0), ("c", 0), ("c", 1)]


def test_empty_table_and_too_short_strings(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.without_repeats(docs).collect() == []
    with pytest.raises(ValueError, match="length"):
        passages.without_repeats(docs, length=20)


def test_longest_previous_factors():
    draw = np.random.default_rng(5)
    rows = draw.integers(97, 99, (200, 12)).astype(np.uint8)
    place = draw.permutation(200)
    shared = lambda a, b: next((k for k in range(12) if a[k] != b[k]), 12)
    want = [max((shared(rows[i], rows[j]) for j in range(200) if place[j] < place[i]), default=0) for i in range(200)]
    assert passages.longest_previous(rows, place).tolist() == want
