"""The command line runs the application over JSON Lines exports."""

import json
import os

import pytest

from revscope import schemas
from revscope.__main__ import main
from revscope.sources import delimited
from tests import fixtures


def _dump(rows, path, extra=()):
    with open(path, "w", encoding="utf-8") as f:
        for r in rows:
            r = {k: (v.strftime("%Y-%m-%d %H:%M:%S") if hasattr(v, "strftime") else v) for k, v in r.items()}
            f.write(json.dumps(r, ensure_ascii=False) + "\n")
        for line in extra:
            f.write(line + "\n")


def _more_reviews():
    # Made-up reviews so that every sentiment class reaches both shares.
    out = list(fixtures.REVIEWS)
    words = {5.0: "great tasty food", 1.0: "awful cold food", 3.0: "ok average food"}
    for i in range(120):
        stars = [5.0, 1.0, 3.0][i % 3]
        out.append(dict(review_id=f"m{i}", business_id=["b1", "b2", "b3"][i % 3], stars=stars,
                        text=words[stars], date=fixtures._d("2021-06-01 12:00:00")))
    return out


def test_run_over_json_lines(spark, tmp_out):
    _dump(_more_reviews(), f"{tmp_out}/reviews.json")
    _dump(fixtures.BUSINESSES, f"{tmp_out}/businesses.json")
    out = f"{tmp_out}/out"
    main(["run", "--reviews", f"{tmp_out}/reviews.json", "--businesses", f"{tmp_out}/businesses.json",
          "--out", out])
    for name in schemas.REPORT_NAMES + ["result", "enriched"]:
        assert os.path.isdir(f"{out}/{name}"), name
    result = delimited.read_delimited(spark, f"{out}/result", schemas.RESULT, sep=",").first()
    assert result.model == "Naive Bayes Classification" and 0.9 <= result.accuracy <= 1.0
    cities = delimited.read_report(spark, out, "top10_city_business_count").collect()
    assert cities[0].city == "Reno"


def test_stream_command_resumes(spark, tmp_out):
    from revscope.streaming import sinks
    src = f"{tmp_out}/reviews"
    fixtures.reviews(spark).coalesce(1).write.parquet(src)
    fixtures.businesses(spark).write.parquet(f"{tmp_out}/businesses")
    args = ["stream", "--reviews", src, "--businesses", f"{tmp_out}/businesses", "--format", "parquet",
            "--out", f"{tmp_out}/out"]
    main(args)
    main(args)
    assert sinks.read_appended(spark, f"{tmp_out}/out/enriched").count() == 6
