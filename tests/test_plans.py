"""Physical plans: pushdown, pruning, no Python in the hot path, bounded top-k."""

import contextlib
import io

from revscope.operators import reports
from revscope.operators.skew import salted_join
from revscope.plans import tables as table_jobs


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_preparation_pushes_filters_and_prunes(spark, sf):
    p = plan(table_jobs.prepared_with_ids(spark, sf))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2020-01-01T00:00)" in p
    assert "EqualTo(is_open,1)" in p
    read = [line for line in p.splitlines() if line.startswith("ReadSchema")]
    assert read and all(c not in line for line in read for c in ("attributes", "hours", "postal_code"))
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_reports_read_only_needed_columns(spark, sf):
    p = plan(reports.top_cities_by_rows(table_jobs.typed_enriched(spark, sf)))
    read = [line for line in p.splitlines() if line.startswith("ReadSchema")]
    assert read and all("text" not in line for line in read)
    assert "TakeOrderedAndProject" in p
    assert "PythonUDF" not in p


def test_stacked_reports_limit_before_shuffle(spark, sf):
    typed = table_jobs.typed_enriched(spark, sf)
    aggs = reports.report_aggregates(typed.select("name", "city", "review_stars", "business_stars",
                                                  "review_count"))
    p = plan(reports.stacked_from_aggregates(aggs))
    assert "WindowGroupLimit" in p and "Expand" in p


def test_salted_join_spreads_hot_keys(spark):
    left = spark.createDataFrame([("hot", i) for i in range(500)] + [("cold", 1)], "k string, v int")
    right = spark.createDataFrame([("hot", "H"), ("cold", "C")], "k string, w string")
    p = plan(salted_join(left, right, "k", hot_rows=50))
    assert "Generate" in p and "rand(" in p
    plain = plan(salted_join(left, right, "k", hot_rows=10_000))
    assert "Generate" not in plain


def test_empty_text_filter_runs_before_join_and_cleaning_once(spark, sf):
    p = plan(table_jobs.prepared_with_ids(spark, sf))
    assert p.count("regexp_replace(regexp_replace(lower(regexp_replace(text") == 1
    assert "RLIKE(text" in p
