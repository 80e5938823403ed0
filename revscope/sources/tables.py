"""Typed scans of the stored tables.

Each table is a Parquet file or folder named after it under one root. Scans
declare their schema, so no inference pass runs and filters and projections
reach the Parquet reader.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def fingerprint(spark: SparkSession, root: str, name: str) -> str:
    """A value that changes with the stored files of a table: their names, sizes and times of change."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(root, name))
    seen = files.select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    return str(seen.agg(F.sum(F.col("file").cast("decimal(20,0)"))).first()[0])


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews", schemas.REVIEWS)


def businesses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "businesses", schemas.BUSINESSES)


def enriched_rows(spark: SparkSession, root: str) -> DataFrame:
    """The interchange table as text, every column a string."""
    return read_table(spark, root, "enriched_rows", schemas.INTERCHANGE_TEXT)


def json_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "json_lines", "line_id bigint, dataset string, line string")
