"""Places rows in weighted shards by rendezvous hashing of a stable key.

Every shard gives a row a score from the hash of the row's key and the shard's
number; the highest score wins. A shard's chance is its share of all weights.
A shard that is added takes rows only into itself, since the other scores stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.llm.scratch import Scratch

ROWS_A_PIECE = 100_000


def shard_of(key: str | Column, weights: Sequence[float]) -> Column:
    """The number of the shard, from 0, that wins the key. A null key is a key like any other."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be a non-empty list of positive numbers")
    key = F.col(key) if isinstance(key, str) else key

    def score(weight: Column, shard: Column) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, shard), 11).cast("double") + 0.5) / float(1 << 53)
        return F.struct((-weight / F.ln(unit)).alias("score"), (-shard).alias("shard"))

    return -F.array_max(F.transform(F.array(*map(F.lit, map(float, weights))), score))["shard"]


def place(rows: DataFrame, key_column: str, weights: Sequence[float]) -> DataFrame:
    """The rows with `shard` and `slot`, a row's place in its shard: 0, 1, 2 ... without gaps.

    Rows with equal or null keys share a shard. Slots are counted in pieces of
    about ROWS_A_PIECE rows, each with an offset from the sizes of the pieces
    before it, so no task sorts a whole shard. An empty table gives an empty
    result. Columns named shard or slot are replaced.
    """
    scratch = Scratch(rows.sparkSession, "sharding")
    given = [c for c in rows.columns if c not in ("shard", "slot")]
    pieces = max(1, rows.count() // (ROWS_A_PIECE * len(weights)))
    numbered = rows.select(F.struct(*(F.col(f"`{c}`") for c in given)).alias("row"), F.monotonically_increasing_id().alias("number"),
                           shard_of(F.col(f"`{key_column}`"), weights).alias("shard"))
    placed = scratch.save(numbered.withColumn("piece", F.pmod(F.xxhash64("number"), F.lit(pieces))), "placed")
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "piece").count().select(
        "shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "piece").orderBy("number")
    return (placed.withColumn("within", F.row_number().over(within)).join(offsets, ["shard", "piece"])
            .select("row.*", "shard", (F.col("offset") + F.col("within") - 1).alias("slot")))
