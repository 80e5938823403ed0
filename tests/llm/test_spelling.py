"""Spelling variants of made-up words against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from revscope.llm import spelling
from tests.helpers import plan, plans_written


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    n = {w: c for w, c in Counter(words).items() if len(w) >= 7 and c >= 2}
    around = {w: [x for x in n if near(w, x)] for w in n}
    best = {w: min(found, key=lambda x: (-n[x], x), default=None) for w, found in around.items()}
    form = {w: b if b and n[b] >= 10 * n[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n[w], len(around[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(spark, seed):
    draw, words = random.Random(seed), []
    letters = "abcdéÿ"
    for _ in range(50):
        base = "".join(draw.choice(letters) for _ in range(draw.randrange(6, 11)))
        words += [base] * draw.choice([2, 3, 40, 500])
        for _ in range(4):
            at, letter = draw.randrange(len(base)), draw.choice(letters)
            words += [base[:at] + draw.choice(["", letter, letter + base[at]]) + base[at + 1:]] * draw.choice([1, 2, 3, 30])
    for size, count in ((7, 2), (8, 30), (9, 400), (10, 9), (3000, 2), (3001, 20)):
        words += ["a" * size] * count
    words += ["a" * 6 + "b"] * 3
    table = spark.createDataFrame([(w, 1) for w in words] + [(None, 1)], "word string, at int")
    assert {r.word: tuple(r)[1:] for r in spelling.spelling_forms(table).collect()} == expected(words)


def test_empty_table_and_no_neighbours(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string")).collect() == []
    alone = spark.createDataFrame([("separate",), ("separate",)], "word string")
    assert [tuple(r) for r in spelling.spelling_forms(alone).collect()] == [("separate", None, "separate", 2, 0, None)]


def test_letter_runs(spark):
    rows = spark.createDataFrame([("Été ÉCOLE-x1y a×b÷c",), (None,)], "text string")
    assert [r[0] for r in rows.select(spelling.letter_runs("text")).collect()] == [["Été", "École", "x", "y", "a×b÷c"], None]


def test_no_table_is_gathered_on_the_driver(spark, monkeypatch):
    """Small files may hold many rows, so even these few words are not broadcast."""
    plans = plans_written(monkeypatch)
    forms = spelling.spelling_forms(spark.createDataFrame([("spelling",)] * 20 + [("speling",)] * 2, "word string"))
    joins = "\n".join([*plans, plan(forms)])
    assert "SortMergeJoin" in joins and "Broadcast" not in joins
    assert {tuple(r)[:3] for r in forms.collect()} == {("spelling", None, "spelling"), ("speling", "spelling", "spelling")}
