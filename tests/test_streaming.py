"""Streaming jobs: every arrived row once, across batches and restarts."""

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revscope import schemas
from revscope.operators import prepare
from revscope.streaming import jobs, sinks
from tests import fixtures


def _write_arrivals(spark, df, folder, parts):
    """Split rows into arrival files, in order, one file per part."""
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(folder)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_prepare_stream_resumes_without_loss_or_repeats(spark, tmp_out):
    reviews = fixtures.reviews(spark)
    biz = fixtures.businesses(spark)
    src = f"{tmp_out}/reviews"
    table, ckpt = f"{tmp_out}/enriched", f"{tmp_out}/ckpt"
    all_rows = reviews.collect()
    # First arrival: two files; run; then two more files arrive and the job runs again.
    spark.createDataFrame(all_rows[:4], schemas.REVIEWS).coalesce(1).write.parquet(src, mode="append")
    spark.createDataFrame(all_rows[4:7], schemas.REVIEWS).coalesce(1).write.parquet(src, mode="append")
    jobs.prepare_stream(spark, src, biz, table, ckpt, max_files=1)
    first = sinks.read_appended(spark, table).count()
    spark.createDataFrame(all_rows[7:10], schemas.REVIEWS).coalesce(1).write.parquet(src, mode="append")
    spark.createDataFrame(all_rows[10:], schemas.REVIEWS).coalesce(1).write.parquet(src, mode="append")
    jobs.prepare_stream(spark, src, biz, table, ckpt, max_files=1)
    jobs.prepare_stream(spark, src, biz, table, ckpt, max_files=1)  # nothing new: no change
    got = sinks.read_appended(spark, table)
    want = prepare.prepare_enriched(reviews, biz, keep_id=True)
    assert first <= got.count()
    assert _sorted(got.select(*want.columns).collect()) == _sorted(want.collect())


def test_replaced_files_are_an_error_or_start_the_job_afresh(spark, tmp_out):
    path = Path(tmp_out, "a b+c", "reviews.parquet")
    path.parent.mkdir()
    write = lambda n: pq.write_table(fixtures.reviews(spark).limit(n).toArrow(), path)
    count = lambda: sum(r.reviews for r in jobs.stream_monthly_review_counts(spark, str(path.parent)).collect())
    read = lambda: jobs.read_stream(spark, str(path), schemas.REVIEWS, checkpoint=f"{tmp_out}/ckpt")
    ignore = lambda batch, batch_id: None
    write(3)
    first = count()
    sinks.run(read(), ignore, f"{tmp_out}/ckpt")
    sinks.run(read(), ignore, f"{tmp_out}/ckpt")
    assert count() == first
    write(6)
    os.utime(path, (2e9, 2e9))
    assert count() > first
    with pytest.raises(ValueError, match="written anew"):
        read()


def test_batch_replay_overwrites_its_own_folder(spark, tmp_out):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    sinks.write_batch(df, f"{tmp_out}/t", 3)
    sinks.write_batch(df, f"{tmp_out}/t", 3)
    assert sinks.read_appended(spark, f"{tmp_out}/t").count() == 2


def test_stateful_counts_across_runs(spark, tmp_out):
    # Late rows (old dates arriving last) still count in their month.
    rows = [(f"r{i}", dt.datetime(2021, 1 + i % 3, 5)) for i in range(9)] + [("late", dt.datetime(2019, 6, 1)),
                                                                           ("nodate", None)]
    df = spark.createDataFrame(rows, "review_id string, date timestamp_ntz")
    src, table, ckpt = f"{tmp_out}/src", f"{tmp_out}/counts", f"{tmp_out}/ckpt"
    spark.createDataFrame(rows[:5], df.schema).coalesce(1).write.parquet(src, mode="append")
    stream = jobs.read_stream(spark, src, df.schema)
    months = stream.where(F.col("date").isNotNull()).select(jobs.month_start("date").alias("month_start"))
    jobs.counts_stream(months, ["month_start"], table, ckpt)
    spark.createDataFrame(rows[5:], df.schema).coalesce(1).write.parquet(src, mode="append")
    stream = jobs.read_stream(spark, src, df.schema)
    months = stream.where(F.col("date").isNotNull()).select(jobs.month_start("date").alias("month_start"))
    jobs.counts_stream(months, ["month_start"], table, ckpt)
    got = {r.month_start: r.n for r in sinks.read_latest(spark, table, ["month_start"]).collect()}
    assert got == {dt.datetime(2021, 1, 1): 3, dt.datetime(2021, 2, 1): 3, dt.datetime(2021, 3, 1): 3,
                   dt.datetime(2019, 6, 1): 1}


def test_stream_star_distribution_matches_batch(spark, sf):
    got = _sorted(jobs.stream_review_star_distribution(spark, sf).collect())
    from revscope.operators import reports
    from revscope.plans.tables import prepared_with_ids
    want = _sorted(reports.review_star_distribution(prepared_with_ids(spark, sf)).collect())
    assert got == want


def test_stream_top_cities_add_up_over_batches(spark, tmp_out):
    reviews, businesses = fixtures.reviews(spark), fixtures.businesses(spark)
    _write_arrivals(spark, reviews, f"{tmp_out}/reviews", 3)
    for _ in range(2):  # the second run finds nothing new
        jobs.prepared_counts_stream(spark, f"{tmp_out}/reviews", businesses, "city", F.count(F.lit(1)),
                                    f"{tmp_out}/counts", f"{tmp_out}/ckpt", max_files=1)
    got = sinks.read_appended(spark, f"{tmp_out}/counts").groupBy("city").agg(F.sum("n"))
    assert _sorted(got.collect()) == _sorted(prepare.prepare_enriched(reviews, businesses).groupBy("city").count().collect())


def test_stream_scores_match_batch_scores(spark, sf):
    from revscope.plans.model import score_reviews
    assert _sorted(jobs.stream_score_reviews(spark, sf).collect()) == _sorted(score_reviews(spark, sf).collect())


def test_ratings_count_repeated_deliveries_once(spark, tmp_out):
    """Copies in one file, in later files and after a restart, and repeated business records."""
    reviews, businesses = fixtures.reviews(spark), fixtures.businesses(spark)
    rows, src, table, ckpt = reviews.collect(), f"{tmp_out}/reviews", f"{tmp_out}/ratings", f"{tmp_out}/ckpt"
    for arrived in (rows[:3] * 2, rows[1:9], rows[::-1]):
        spark.createDataFrame(arrived, schemas.REVIEWS).coalesce(1).write.parquet(src, mode="append")
        jobs.business_ratings_stream(spark, src, businesses.union(businesses), table, ckpt, max_files=1)
    got = [tuple(r) for r in jobs.business_ratings_so_far(spark, table).orderBy("business_id").collect()]
    assert got == [("b1", "Taco Hut", 2, 4.5, dt.datetime(2021, 3, 4, 10)), ("b2", "Taco Hut", 2, 2.5, dt.datetime(2021, 3, 8, 10)),
                   ("b3", 'Joe "A|B" Diner', 1, 2.0, dt.datetime(2021, 3, 7, 10))]
