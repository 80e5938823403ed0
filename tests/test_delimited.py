"""Delimited interchange and report files round-trip exactly."""

import datetime as dt

from pyspark.sql import types as T

from revscope import schemas
from revscope.sources import delimited

# Made-up text values, each one an edge case of delimited files.
EDGE_TEXT = ["a|b", 'q"uote', "line\nbreak", "  edge  ", " ", None, "", "café ñ", '"', "\\", "\\N", "a,b",
             "x\r\ny", "#hash", "tab\tin", "lone\rcr", "trailing\n", "\u0085next", "a\u2028b"]


def test_interchange_round_trip(spark, tmp_out):
    rows = [tuple([f"r{i}"] + [t] * 15) for i, t in enumerate(EDGE_TEXT)]
    df = spark.createDataFrame(rows, schemas.INTERCHANGE_TEXT)
    delimited.write_interchange(df, f"{tmp_out}/x")
    back = delimited.read_interchange(spark, f"{tmp_out}/x")
    assert back.columns == schemas.INTERCHANGE_COLUMNS
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_typed_round_trip_with_maps(spark, tmp_out):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("x", T.FloatType()),
                           T.StructField("d", T.TimestampNTZType()),
                           T.StructField("m", T.MapType(T.StringType(), T.StringType()))])
    rows = [("a", 1.5, dt.datetime(2020, 1, 1, 3, 4, 5), {"WiFi": "u'free'", "k": 'q"|'}),
            ("b", float("nan"), None, None), ("c", None, dt.datetime(2021, 12, 31, 23, 59, 59), {})]
    df = spark.createDataFrame(rows, schema)
    delimited.write_delimited(df, f"{tmp_out}/y")
    back = {r.id: r for r in delimited.read_delimited(spark, f"{tmp_out}/y", schema).collect()}
    assert back["a"].m == rows[0][3] and back["a"].d == rows[0][2] and back["a"].x == 1.5
    assert back["b"].x != back["b"].x and back["b"].m is None and back["c"].m == {}


def test_report_round_trip(spark, tmp_out):
    df = spark.createDataFrame([("Joe, \"A|B\" Diner", 300, "Réno", 2.0), (None, 40, "Tampa", None)],
                               schemas.REPORT_SCHEMAS["top10_most_reviewed_business"])
    delimited.write_report(df, f"{tmp_out}/top10_most_reviewed_business")
    back = delimited.read_report(spark, tmp_out, "top10_most_reviewed_business")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]


def test_parts_of_seconds_and_control_characters_survive(spark, tmp_out):
    when = dt.datetime(2020, 1, 1, 2, 3, 4, 567890)
    df = spark.createDataFrame([("\u0001", when), ("", when.replace(microsecond=0)), (None, None)], "a string, b timestamp_ntz")
    delimited.write_delimited(df, f"{tmp_out}/exact")
    back = delimited.read_delimited(spark, f"{tmp_out}/exact", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
