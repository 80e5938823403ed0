"""Groups spelling variants: words one edit apart, each pointed at a much more frequent form.

All words form a trie. A node is a place where words part or end, so an edge
may carry several letters. The search keeps a table of states (word, at, node,
edits): the word's first `at` letters match the path to the node with so many
edits. Level by level the states are joined with the trie's edges, until none
is left. A state without an edit spends one on an edge: it replaces, leaves out
or inserts a letter. States that reach the end of another word with one edit
give its neighbours.

Near its root a trie has an edge for nearly every letter, and hardly any edit
there leads on. But of two words one edit apart, the first or the last half is
the same. So the search is done in a trie of the words and in one of the
reversed words, and each time only looks for edits past the first half. Words
then start on their own path, at or above that half.

The tables joined here hold as many rows as there are words or more, but their
files are small. All joins are therefore merge joins: judged by its files, a
table would be gathered by Spark's driver and sent to every task.
"""

from __future__ import annotations

import hashlib
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from revscope.llm.scratch import Scratch
from revscope.operators.skew import salted_join


def letter_runs(text: str | Column) -> Column:
    """All runs of the letters A to Z, a to z and U+00C0 to U+00FF, in order; only A to Z are lower-cased."""
    text = F.col(text) if isinstance(text, str) else text
    low = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(low, F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def _prefixes(top: int):
    """Every word -> (word, letters, node, next): the key of so many first letters, from `top` on, and the letter after them or ''."""
    def run(batches):
        for batch in batches:
            rows = []
            for word in batch.column("word").to_pylist():
                path = hashlib.blake2b(word[:top].encode(), digest_size=8)
                whole = int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little", signed=True)
                for i in range(top, len(word)):
                    rows.append((whole, i, int.from_bytes(path.digest(), "little", signed=True), word[i]))
                    path.update(word[i].encode())
                rows.append((whole, len(word), whole, ""))
                if len(rows) > 1 << 15:
                    yield out(rows)
                    rows = []
            if rows:
                yield out(rows)

    def out(rows):
        types = (pa.int64(), pa.int32(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["key", "letters", "node", "next"])

    return run


def _keys(batches):
    for batch in batches:
        keys = [int.from_bytes(hashlib.blake2b(w.encode(), digest_size=8).digest(), "little", signed=True) for w in batch.column("word").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(keys, pa.int64())], ["word", "key"])


def trie(words: DataFrame, top: int, scratch: Scratch, name: str) -> tuple[DataFrame, DataFrame]:
    """The nodes with their edges, and every word's own path, from its first `top` letters down.

    An edge has its letters, the node below, the first letters of the edges
    that follow, and the word that ends there.
    """
    prefixes = words.select("word").mapInArrow(_prefixes(top), "key long, letters int, node long, next string")
    parting = (prefixes.groupBy("node").agg(F.min("next").alias("low"), F.max("next").alias("high"), F.min("letters").alias("letters"))
               .where((F.col("low") < F.col("high")) | (F.col("letters") == top)).select("node"))
    # Only the keys of words and nodes are moved here; the letters come from the words themselves.
    stops = (prefixes.where("next <> ''").join(parting.hint("merge"), "node", "left_semi").groupBy("key")
             .agg(F.array_sort(F.collect_list(F.struct("letters", "node"))).alias("stops")))
    own = F.struct(F.length("word").alias("letters"), F.col("key").alias("node"))
    keyed = words.select("word").mapInArrow(_keys, "word string, key long")
    paths = scratch.save(keyed.join(stops.hint("merge"), "key").select("word", F.concat("stops", F.array(own)).alias("stops")), f"{name}-paths")
    edges = F.zip_with(F.slice("stops", 1, F.size("stops") - 1), F.slice("stops", 2, F.size("stops")), lambda a, b: F.struct(
        a["node"].alias("node"), F.substring(F.col("word"), a["letters"] + 1, b["letters"] - a["letters"]).alias("label"),
        b["node"].alias("child"), F.when(b["letters"] == F.length("word"), F.col("word")).alias("ends")))
    edge = scratch.save(paths.select(F.inline(edges)).groupBy("node", "label", "child").agg(F.max("ends").alias("ends")), f"{name}-edges")
    onward = edge.groupBy(F.col("node").alias("child")).agg(F.array_join(F.collect_set(F.substring("label", 1, 1)), "").alias("onward"))
    nodes = edge.join(onward.hint("merge"), "child", "left").groupBy("node").agg(
        F.collect_list(F.struct("label", "child", F.coalesce("onward", F.lit("")).alias("onward"), "ends")).alias("edges"))
    return scratch.save(nodes, f"{name}-nodes"), paths


#: Whether the edge's letters are the next ones of the word.
_SAME = "substring(word, at + 1, length(label)) = label"


def _follow(reached: DataFrame) -> DataFrame:
    """Goes down the edges that match; `to` is the place in the word."""
    return reached.where(_SAME).withColumn("to", F.expr("at + length(label)"))


def _edit(reached: DataFrame) -> DataFrame:
    """Spends one edit on an edge that does not match as it is, past the letters that have to be the same.

    An edge that matches is no place for an edit: that can be made at the first
    letter that differs, further down. Only a last letter of the word may follow it.
    """
    tried = reached.withColumn("more", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn("to", F.expr("at + length(label) + more"))
    leads_on = "to = length(word) and ends is not null or contains(onward, nullif(substring(word, to + 1, 1), ''))"
    kept = "left(label, greatest(same - at, 0)) = substring(word, at + 1, greatest(same - at, 0))"
    one_edit = "levenshtein(substring(word, at + 1, length(label) + more), label, 1) = 1"
    return tried.where(leads_on).where(f"if({_SAME}, more = 1 and to = length(word) and ends is not null, {kept} and {one_edit})")


_ENDED = "at = length(word) and other is not null"
_ALIVE = "at < length(word) and contains(onward, substring(word, at + 1, 1))"


def _near_past_half(words: DataFrame, top: int, half: str, scratch: Scratch, name: str) -> DataFrame:
    """(word, near) for near words that share the first letters, as many as the expression `half` says."""
    nodes, paths = trie(words, top, scratch, name)
    after = F.transform("stops", lambda s, i: F.struct(
        s["letters"].alias("at"), s["node"].alias("node"), F.get("stops", i + 1)["letters"].alias("next")))
    states = scratch.save(paths.select("word", F.inline(after), F.expr(half).alias("same")).where("next is null or next >= same").drop("next"), f"{name}-0")
    step, found, level = _edit, None, 0
    while True:
        seen, level = Observation(), level + 1
        reached = salted_join(states, nodes, "node", "left", merge=True).select(*[c for c in states.columns if c != "node"], F.inline("edges"))
        moved = step(reached).selectExpr("word", "to as at", "child as node", "ends as other", "onward").where(f"({_ENDED}) or ({_ALIVE})")
        moved = scratch.save(moved.observe(seen, F.count_if(F.expr(_ALIVE)).alias("alive")), f"{name}-{level}")
        # Different letters may share a node's key, if very rarely, so the words themselves are compared.
        near = moved.where(_ENDED).where("levenshtein(word, other, 1) = 1").select("word", F.col("other").alias("near"))
        found = near if found is None else found.union(near)
        if not seen.get["alive"]:
            return found
        states, step = moved.where(_ALIVE).select("word", "at", "node"), _follow


def near_words(words: DataFrame, least_letters: int, scratch: Scratch) -> DataFrame:
    """(word, near): every word with each other word that one inserted, deleted or replaced letter makes of it."""
    top = least_letters // 2
    back = words.select(F.reverse("word").alias("word"))
    front = _near_past_half(words, top, "length(word) div 2", scratch, "front")
    back = _near_past_half(back, top, "length(word) - length(word) div 2", scratch, "back")
    return front.union(back.select(F.reverse("word"), F.reverse("near"))).distinct()


def spelling_forms(occurrences: DataFrame, word_column: str = "word", least_letters: int = 7, least_count: int = 2,
                   factor: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least so many letters and occurrences.

    n counts the word's rows, n_near its near words: those that one inserted,
    deleted or replaced letter makes of it. `form` is the near word with the
    largest n (ties: the first in code-point order) if that is at least
    `factor` times the word's own, and form_n its n. `root` is where following
    the forms leads, or the word itself. Null words are left out; an empty
    table gives an empty one. Other columns are not read.
    """
    scratch = Scratch(occurrences.sparkSession, "spelling")
    word = F.col(word_column)
    counts = scratch.save(occurrences.where(F.length(word) >= least_letters).groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))
                          .where(F.col("n") >= least_count), "words")
    pairs = near_words(counts, least_letters, scratch).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    larger = -F.col("best.n") >= F.col("n") * factor
    forms = scratch.save(counts.join(best.hint("merge"), "word", "left").select(
        "word", F.when(larger, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(larger, -F.col("best.n")).alias("form_n")), "forms")
    return forms.join(_roots(forms, scratch).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, root) of the words with a form. Each turn doubles the steps taken; each step multiplies n, so few are needed."""
    steps, turn = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        seen = Observation()
        steps = scratch.save(steps.join(onward.hint("merge"), "root", "left").observe(seen, F.count("next").alias("moved"))
                             .select("word", F.coalesce("next", "root").alias("root")), f"roots-{turn}")
        if not seen.get["moved"]:
            return steps
        turn += 1
