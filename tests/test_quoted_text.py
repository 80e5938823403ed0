"""One delimited file read by many tasks gives the same rows as read by one."""

import random
from collections import Counter

import pytest

from revscope import schemas
from revscope.sources import delimited
from tests.helpers import spark_rows


@pytest.fixture()
def small_parts(spark):
    """Parts of so few bytes that borders fall on every kind of place."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}

    def use(size):
        for name in names:
            spark.conf.set(name, size)

    yield use
    for name, value in before.items():
        spark.conf.set(name, value)


def _table(spark, rows=400):
    """Made-up values full of quotes, separators and line breaks, some longer than a part."""
    draw = random.Random(8)
    parts = ['"', "|", "\n", "\r\n", "\r", "a", " ", "é", '""', "\n\n", "\\"]
    value = lambda: draw.choice([None, "", "plain", " ", "".join(draw.choices(parts, k=draw.choice([1, 3, 12, 12, 300])))])
    return spark.createDataFrame([(str(i), value(), value()) for i in range(rows)], "id string, text string, name string")


@pytest.mark.parametrize("size", [61, 997, 20_000])
def test_same_rows_whatever_the_parts(spark, tmp_out, small_parts, size):
    table = _table(spark).coalesce(1)
    delimited.write_interchange(table, f"{tmp_out}/one")
    want = Counter(spark_rows(delimited.read_interchange(spark, f"{tmp_out}/one", table.schema)))
    assert want == Counter(spark_rows(table))
    small_parts(size)
    got = delimited.read_interchange(spark, f"{tmp_out}/one", table.schema, in_parts=True)
    assert Counter(spark_rows(got)) == want


def test_stored_rows_in_several_files(spark, data_root, tmp_out, small_parts):
    table = spark.read.parquet(f"{data_root}/sf0.01/enriched_rows.parquet")
    delimited.write_interchange(table.repartition(3), f"{tmp_out}/three")
    small_parts(10_000)
    got = delimited.read_interchange(spark, f"{tmp_out}/three", schemas.INTERCHANGE_TEXT, in_parts=True)
    assert Counter(spark_rows(got)) == Counter(spark_rows(table))


def test_large_files_are_noticed(spark, tmp_out):
    delimited.write_interchange(_table(spark, 50).coalesce(1), f"{tmp_out}/one")
    assert not delimited.has_large_file(spark, f"{tmp_out}/one")
    assert delimited.has_large_file(spark, f"{tmp_out}/one", large=100)
