"""Typing the text interchange table for analysis.

The interchange rows arrive as text. Nine columns are cast leniently (see
`revscope.functions.casts`); the date is parsed when it is exactly
'yyyy-MM-dd HH:mm:ss'; every other column is kept exactly as text.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from revscope.functions.casts import lenient_float, lenient_int, parse_timestamp
from revscope.functions.keys import in_keyed_share
from revscope.schemas import FLOAT_COLUMNS, INT_COLUMNS, INTERCHANGE_COLUMNS

CAST_COLUMNS = FLOAT_COLUMNS + INT_COLUMNS


def _cast(c: str):
    if c in FLOAT_COLUMNS:
        return lenient_float(c)
    if c in INT_COLUMNS:
        return lenient_int(c)
    return F.col(c)


def cast_enriched(df: DataFrame) -> DataFrame:
    """The nine numeric casts; date and other columns stay text."""
    return df.select(*[_cast(c).alias(c) for c in df.columns])


def load_enriched(df: DataFrame, observation: Observation = None) -> DataFrame:
    """Typed interchange rows: numeric casts plus the date as timestamp_ntz.

    With an `observation`, the same scan also counts per column the values
    present as text that failed to cast (`<column>_failed`), readable from
    the observation once an action has run; no extra pass is made. The
    counts are a report, not a result: a stage Spark recomputes after losing
    an executor may add its rows again; `cast_failure_counts` gives exact
    figures.
    """
    typed = df.select(*[
        (parse_timestamp(c) if c == "date" else _cast(c)).alias(c) for c in df.columns])
    if observation is None:
        return typed
    metrics = [F.count(F.when(F.col(c).isNotNull() & _cast(c).isNull(), 1)).alias(f"{c}_failed")
               for c in CAST_COLUMNS if c in df.columns]
    checked = df.observe(observation, *metrics)
    return checked.select(*[
        (parse_timestamp(c) if c == "date" else _cast(c)).alias(c) for c in df.columns])


def cast_failure_counts(df: DataFrame) -> DataFrame:
    """Per cast column: values present, and present values that fail to cast.

    One aggregation pass over the text rows, unpivoted to one row per column.
    Text that casts to NaN is not a failure.
    """
    aggs = []
    for c in CAST_COLUMNS:
        aggs.append(F.count(c).alias(f"{c}__present"))
        aggs.append(F.count(F.when(F.col(c).isNotNull() & _cast(c).isNull(), 1)).alias(f"{c}__failed"))
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__present").alias("present"),
                 F.col(f"{c}__failed").alias("failed")) for c in CAST_COLUMNS]))
    return wide.select(stacked.alias("s")).select("s.column", "s.present", "s.failed")


def sample_enriched(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows whose review_id falls in a reproducible keyed share (about 1%)."""
    return df.where(in_keyed_share("review_id", fraction, seed))


def interchange_text(df: DataFrame) -> DataFrame:
    """Columns in interchange order, every value as text."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in INTERCHANGE_COLUMNS])
