"""Lenient casts of interchange text, and the typed load."""

import datetime as dt
import math

from revscope.functions.casts import lenient_float, lenient_int, parse_timestamp
from revscope.functions.sentiment import sentiment
from revscope.operators.interchange import cast_failure_counts, load_enriched
from revscope.schemas import INTERCHANGE_COLUMNS


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.x for r in df.select("i", expr("v").alias("x")).collect()}
    return [got[i] for i in range(len(values))]


def test_int_casts(spark):
    vals = ["3.0", "3.7", "-3.7", " 4 ", "x", "", "3000000000", "1e2", "+5", ".5", "-0.2", None, "12.",
            "2147483647", "-2147483648", "2147483648", "N/A", "seven", "-"]
    want = [3, 3, -3, 4, None, None, None, None, 5, 0, 0, None, 12,
            2147483647, -2147483648, None, None, None, None]
    assert _one(spark, vals, lenient_int) == want


def test_float_casts(spark):
    vals = [" 4 ", "1e2", "nan", "N/A", "4.5", "-Infinity", "x", "", None, "2.5E-1", "seven", "-"]
    got = _one(spark, vals, lenient_float)
    assert got[0] == 4.0 and got[1] == 100.0 and math.isnan(got[2]) and got[3] is None
    assert got[4] == 4.5 and got[5] == float("-inf") and got[6] is None and got[7] is None
    assert got[8] is None and got[9] == 0.25 and got[10] is None and got[11] is None


def test_timestamps(spark):
    vals = ["2020-01-01 00:00:00", "2020-01-01", "2020-13-01 00:00:00", "x", None, "2021-03-04 10:00:00"]
    assert _one(spark, vals, parse_timestamp) == [
        dt.datetime(2020, 1, 1), None, None, None, None, dt.datetime(2021, 3, 4, 10)]


def test_sentiment_rule(spark):
    df = spark.createDataFrame([(1.0,), (2.5,), (3.0,), (None,), (3.5,), (5.0,), (float("nan"),)], "s float")
    assert [r.x for r in df.select(sentiment("s").alias("x")).collect()] == [-1, -1, 0, 0, 1, 1, 1]


def _interchange(spark, rows):
    full = [tuple(r.get(c) for c in INTERCHANGE_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in INTERCHANGE_COLUMNS))


def test_failure_counts_and_observation(spark):
    from pyspark.sql import Observation
    # Made-up interchange rows with deliberately bad numbers.
    df = _interchange(spark, [
        {"review_id": "a", "review_stars": "nan", "useful": "3.0", "is_open": "1.0", "date": "2020-01-01 00:00:00"},
        {"review_id": "b", "review_stars": "N/A", "useful": "1e2", "is_open": None, "text": " "},
        {"review_id": "c", "review_stars": " 4 ", "useful": "seven", "is_open": "1"},
    ])
    counts = {r.column: (r.present, r.failed) for r in cast_failure_counts(df).collect()}
    assert counts["review_stars"] == (3, 1)
    assert counts["useful"] == (3, 2)
    assert counts["is_open"] == (2, 0)
    obs = Observation("failures")
    typed = load_enriched(df, obs)
    got = {r.review_id: r for r in typed.collect()}
    assert got["a"].useful == 3 and got["a"].is_open == 1 and got["a"].date == dt.datetime(2020, 1, 1)
    assert got["b"].review_stars is None and got["b"].text == " "
    assert obs.get["useful_failed"] == 2 and obs.get["review_stars_failed"] == 1
