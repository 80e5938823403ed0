"""Properties that hold on the stored tables whatever their contents."""

import pytest

from revscope.plans import model as model_jobs
from revscope.plans import publish
from revscope.plans import reports as report_jobs
from revscope.plans import tables as table_jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sentiment_totals_sum_to_row_count(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    total = sum(r.sentiment_total for r in report_jobs.sentiment_distribution(spark, root).collect())
    assert total == table_jobs.row_count(spark, root).first().n_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_partitions_model_rows(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    split = model_jobs.split_train_test(spark, root).collect()
    tokens = model_jobs.tokenize(spark, root).count()
    assert len(split) == tokens
    train = sum(r.in_train for r in split)
    assert 0 < train < len(split)
    assert 0.7 < train / len(split) < 0.9


def test_interchange_round_trip_is_exact(spark, data_root):
    root = f"{data_root}/odd"
    from revscope.sources import tables
    want = sorted(map(tuple, tables.enriched_rows(spark, root).collect()), key=str)
    got = sorted(map(tuple, publish.enriched_csv_round_trip(spark, root).collect()), key=str)
    assert got == want


def test_stacked_positions_are_dense(spark, sf):
    rows = publish.build_reports(spark, sf).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r.report, []).append(r.position)
    assert len(by_report) == 8
    for report, positions in by_report.items():
        assert sorted(positions) == list(range(1, len(positions) + 1)), report
        if report.startswith("top10_"):
            assert len(positions) <= 10


def test_whole_run_is_repeatable_without_doubling(spark, tmp_out):
    from revscope import schemas
    from revscope.sources import delimited
    from tests import fixtures
    from tests.test_cli import _more_reviews
    reviews = fixtures.frame(spark, _more_reviews(), schemas.REVIEWS)
    businesses = fixtures.businesses(spark)
    first = sorted(map(tuple, publish.run_application(reviews, businesses, tmp_out).collect()), key=str)
    enriched_rows = spark.read.parquet(f"{tmp_out}/enriched").count()
    # A rerun over the same folder (as after a stop, or after completion).
    second = sorted(map(tuple, publish.run_application(reviews, businesses, tmp_out).collect()), key=str)
    assert first == second
    assert spark.read.parquet(f"{tmp_out}/enriched").count() == enriched_rows
    for name in schemas.REPORT_NAMES:
        assert delimited.read_report(spark, tmp_out, name).count() == sum(1 for r in second if r[0] == name)
    result = delimited.read_delimited(spark, f"{tmp_out}/result", schemas.RESULT, sep=",").collect()
    assert len(result) == 1
