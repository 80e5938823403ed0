"""Exactly-once table sinks for micro-batch streams.

Two shapes of output are kept:

* append tables: each micro-batch writes its rows to `<table>/batch_id=<n>`
  with overwrite. A batch replayed after a stop (same input offsets, from the
  checkpoint) rewrites the same folder, so no row is lost or doubled;
* keyed snapshots of a stateful aggregation in update mode: each micro-batch
  writes only the groups it changed to `<table>/batch_id=<n>`; a group's
  current value is its row in the highest batch. Only changed groups are
  written, whatever the size of the state.

Progress (source offsets, aggregation state) lives in the query's checkpoint
folder, so a restarted query resumes where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(batch_path(table, batch_id))


def run(stream: DataFrame, handle, checkpoint: str, output_mode: str = "append",
        available_now: bool = True, processing_time: str = None):
    """Start `stream` with `handle(batch_df, batch_id)` per micro-batch.

    With `available_now` the query processes everything available (in as many
    micro-batches as the source's limits give) and this call waits for it to
    finish; otherwise the running query is returned.
    """
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handle))
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return q
    return writer.trigger(processingTime=processing_time or "10 seconds").start()


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """All rows of an append table, without the batch column."""
    return spark.read.parquet(table).drop(BATCH_COLUMN)


def read_latest(spark: SparkSession, table: str, keys) -> DataFrame:
    """Current value of every group of a keyed snapshot table.

    Groups are matched null-safely (a null key is a group of its own) by
    ranking each key's rows by batch; the state is one row per group, so the
    window only ever sees a group's few updates.
    """
    df = spark.read.parquet(table)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return (df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .drop("_rank", BATCH_COLUMN))
