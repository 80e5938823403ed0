"""Command line: run the preparation, the analysis, or the whole application.

    spark-submit -m revscope prepare --reviews R --businesses B --out OUT
    spark-submit -m revscope analyze --enriched OUT/enriched --out OUT
    spark-submit -m revscope analyze --enriched OUT/enriched_text --enriched-format text --out OUT
    spark-submit -m revscope run --reviews R --businesses B --out OUT
    spark-submit -m revscope stream --reviews DIR --businesses B --out OUT [--every "1 minute"]

Inputs are JSON Lines exports (`--format json`, loaded strictly: a malformed
line fails the job) or Parquet tables (`--format parquet`). The enriched
table is published as Parquet, and with `--interchange` also as
pipe-delimited text. Every output folder is overwritten, so a rerun after a
stop leaves complete, single copies.

`stream` watches a folder of Parquet review files and appends prepared rows
of every new file to `OUT/enriched`, keeping its progress in
`OUT/_checkpoint`; without `--every` it processes what has arrived and stops,
and a later run resumes where it stopped.
"""

import argparse
from uuid import uuid4

from pyspark.sql import SparkSession

from revscope import schemas
from revscope.operators import prepare as prep
from revscope.plans import publish
from revscope.session import job_dir
from revscope.sources import delimited
from revscope.sources.json_lines import read_json_lines
from revscope.streaming.jobs import prepare_stream


def _load(spark, path, fmt, dataset):
    if fmt == "json":
        # Several passes follow, so the export is parsed once and kept as typed rows.
        typed = f"{job_dir(spark, 'typed_export', path, str(uuid4()))}/{dataset}"
        read_json_lines(spark, path, dataset, strict=True).write.parquet(typed)
        return spark.read.parquet(typed)
    schema = schemas.REVIEWS if dataset == "review" else schemas.BUSINESSES
    return spark.read.schema(schema).parquet(path)


def main(argv=None):
    p = argparse.ArgumentParser(prog="revscope")
    p.add_argument("command", choices=["prepare", "analyze", "run", "stream"])
    p.add_argument("--reviews")
    p.add_argument("--businesses")
    p.add_argument("--enriched", help="published enriched table for analyze")
    p.add_argument("--enriched-format", choices=["parquet", "text"], default="parquet",
                   help="text: pipe-delimited with a header and a review_id column")
    p.add_argument("--out", required=True)
    p.add_argument("--format", choices=["json", "parquet"], default="json")
    p.add_argument("--since", default="2020-01-01 00:00:00")
    p.add_argument("--min-doc-freq", type=int, default=0)
    p.add_argument("--interchange", action="store_true", help="also write pipe-delimited text")
    p.add_argument("--every", help="stream: keep running, one micro-batch per interval")
    a = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"revscope-{a.command}").getOrCreate()
    if a.command == "analyze":
        enriched = (publish.typed_text(spark, a.enriched) if a.enriched_format == "text"
                    else spark.read.parquet(a.enriched))
        publish.analyze(enriched, a.out, a.min_doc_freq).show(100, truncate=False)
        return
    if a.command == "stream":
        q = prepare_stream(spark, a.reviews, _load(spark, a.businesses, a.format, "business"),
                           f"{a.out}/enriched", f"{a.out}/_checkpoint",
                           available_now=a.every is None, processing_time=a.every)
        if a.every is not None:
            q.awaitTermination()
        return
    reviews = _load(spark, a.reviews, a.format, "review")
    businesses = _load(spark, a.businesses, a.format, "business")
    if a.command == "prepare":
        prepared = prep.prepare_enriched(reviews, businesses, since=a.since, keep_id=True)
        prepared.write.mode("overwrite").parquet(f"{a.out}/enriched")
        if a.interchange:
            delimited.write_interchange(spark.read.parquet(f"{a.out}/enriched"), f"{a.out}/enriched_text")
        return
    publish.run_application(reviews, businesses, a.out, a.min_doc_freq).show(100, truncate=False)


if __name__ == "__main__":
    main()
