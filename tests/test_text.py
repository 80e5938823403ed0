"""Text cleaning: the five-step rule, Unicode whitespace, and the cheap empty test."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revscope.functions.text import cleans_to_empty, normalize
from revscope.operators.prepare import drop_empty_text
from tests.helpers import expected_cleaning

CASES = [
    ("  Great FOOD!!  ", "great food"),
    ("Don't go", "dont go"),
    ("Café Ñandú", "café ñandú"),
    ("well-done, 5/5", "welldone 55"),
    ("snake_case", "snake_case"),
    ("a\n\nb\tc", "a b c"),
    ("½ off", "½ off"),
    ("好吃！", "好吃"),
    ("- wow", " wow"),
    ("wow !", "wow "),
    ("! !", " "),
    ("!!!", ""),
    (None, None),
    ("x  y \U0001F600 é\r\n", "x y é"),
    (" tab　sep\u0085", "tab sep"),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, text string")
    got = {r.i: r.n for r in df.select("i", normalize("text").alias("n")).collect()}
    assert [got[i] for i in range(len(CASES))] == [want for _, want in CASES]


def test_empty_test_keeps_null_and_space(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "text string")
    kept = sorted((r.text for r in drop_empty_text(df).collect()), key=lambda x: (x is None, x or ""))
    assert "!!!" not in kept and None in kept and "! !" in kept
    assert len(kept) == len(CASES) - 1


ALPHABET = st.sampled_from(list("aZ09_ é½好!?'-,.\t\n\r\x0b\x0c\x1c\x1f   　\u0085")
                           + ["\U0001F600", "́", "Ñ", "ß"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=20))
def test_cleaning_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: (r.n, r.e) for r in df.select(
        "i", normalize("text").alias("n"), cleans_to_empty("text").alias("e")).collect()}
    for i, t in enumerate(texts):
        want = expected_cleaning(t)
        assert got[i][0] == want, (t, got[i][0], want)
        assert got[i][1] == (want == ""), (t, want)


def test_cleaning_plan_has_no_python(spark):
    df = spark.createDataFrame([("A b",)], "text string")
    plan = drop_empty_text(df).select(normalize("text")).select(F.col("*"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
