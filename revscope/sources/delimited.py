"""Delimited text: the pipe-delimited interchange table and the CSV reports.

Interchange files are pipe-delimited with a header and double-quote quoting
and escaping on both sides, so names such as `Joe "A|B" Diner`, embedded
newlines, edge spaces and a lone space round-trip. Whitespace is never
trimmed. Null is written as an empty unquoted field and the empty string as
`""`; the reader keeps the two apart. Maps, which CSV cannot hold, are written
as JSON objects and parsed back.

Quoted values may hold line breaks, so Spark's own reader gives each file to one
task. That suits tables written here, with a file for each partition. Tables
from elsewhere may be one large file: `read_enriched` reads such files in parts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscope import schemas
from revscope.sources import quoted_text

# Read-side marker for an unquoted empty field, which stands for null.
_NULL_MARK = "\u0001 no value in this field \u0001"

_COMMON = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false"}
#: Files beyond this many bytes are read by several tasks each.
LARGE_FILE = 256 << 20
_AS_TEXT = (T.MapType, T.TimestampNTZType)


def _to_text(df: DataFrame) -> DataFrame:
    """Maps as JSON, and dates with as many decimals as they have."""
    return df.select(*[
        F.to_json(c.name).alias(c.name) if isinstance(c.dataType, T.MapType)
        else F.col(c.name).cast("string").alias(c.name) if isinstance(c.dataType, _AS_TEXT) else F.col(c.name)
        for c in df.schema.fields])


def write_delimited(df: DataFrame, path: str, sep: str = "|", mode: str = "overwrite") -> None:
    """Write with a header, replacing earlier output at `path`."""
    (_to_text(df).write.mode(mode)
     .options(sep=sep, header="true", emptyValue='""', lineSep="\n", **_COMMON)
     .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|", in_parts: bool = False) -> DataFrame:
    """Read back with multi-line values; map columns are parsed from JSON.

    With `in_parts` many tasks share each file, which is then read more than once.
    """
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, _AS_TEXT) else f.dataType, True)
        for f in schema.fields])
    options = dict(sep=sep, multiLine="true", nullValue=_NULL_MARK, emptyValue="", mode="FAILFAST", **_COMMON)
    if in_parts:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in text_schema.fields)
        records = quoted_text.records(spark, path)
        df = records.select(F.from_csv("record", ddl, options | {"lineSep": "\n"}).alias("row")).select("row.*")
    else:
        df = spark.read.schema(text_schema).options(header="true", **options).csv(path)
    return df.select(*[F.from_json(f.name, f.dataType).alias(f.name) if isinstance(f.dataType, T.MapType)
                       else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_header(spark: SparkSession, path: str, sep: str = "|") -> list:
    """The column names in the files' header."""
    return spark.read.options(sep=sep, header="true", multiLine="true", **_COMMON).csv(path).columns


def write_interchange(df: DataFrame, path: str) -> None:
    write_delimited(df, path, sep="|")


def read_interchange(spark: SparkSession, path: str, schema=schemas.INTERCHANGE_TEXT, in_parts: bool = False) -> DataFrame:
    return read_delimited(spark, path, schema, sep="|", in_parts=in_parts)


def has_large_file(spark: SparkSession, path: str, large: int = LARGE_FILE) -> bool:
    files = spark.read.format("binaryFile").load(path)
    return not files.where(F.col("length") > large).select("length").isEmpty()


def write_enriched(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Publish an enriched table as pipe-delimited text ("csv") or Parquet, replacing `path`."""
    if fmt == "csv":
        write_interchange(df, path)
    elif fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unknown format {fmt}")


def read_enriched(spark: SparkSession, path: str, fmt: str = "csv", schema=schemas.INTERCHANGE_TEXT) -> DataFrame:
    """Load a published enriched table; delimited text comes back as text columns, large files read in parts."""
    if fmt == "csv":
        return read_interchange(spark, path, schema, has_large_file(spark, path))
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unknown format {fmt}")


def write_report(df: DataFrame, path: str) -> None:
    """One report as comma-delimited text with a header, in one ordered file.

    Reports are small and bounded (top-k rows or one row per rating value),
    so a single file keeps their order for the dashboard.
    """
    write_delimited(df.coalesce(1), path, sep=",")


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_delimited(spark, f"{root.rstrip('/')}/{name}", schemas.REPORT_SCHEMAS[name], sep=",")
