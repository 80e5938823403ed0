"""Equi-join that splits hot keys across tasks, on either side.

A plain shuffle join sends every row of one key to one task, so a business
holding a third of all reviews, or a business row delivered in a great many
copies, would make one task do a third of the work. Here the rows of each
side are counted per key first (a partial aggregation over the key column
only). A key is hot on a side when it has more rows there than `hot_rows` and
than an even share of the side's rows over the shuffle partitions; call the
larger of the two the bound. For a hot key the join runs on a grid of a x b
cells, where a = ceil(left rows / left bound) and b = ceil(right rows / right
bound):

* each left row of the key draws a row index i < a and is sent to the b
  cells (i, 0..b-1);
* each right row draws a column index j < b and is sent to the a cells
  (0..a-1, j);

so every (left, right) pair meets in exactly one cell, (i, j), and no cell
holds more than about that bound of either side. When only one side is
hot, the other side is simply repeated for each part of the hot side. Keys
that are not hot keep cell 0 and join as usual.

The draw is random, so identical copies of one row are spread too; which
cell a row lands in never changes the result. The draws are seeded per
partition, so they repeat exactly when a lost task re-reads the same input
partition: join the scans (or other inputs whose partitions are
reproducible) directly, not the output of an unordered shuffle. There are
fewer hot keys than shuffle partitions, so fetching and broadcasting them is
bounded. Without hot keys the join is left to Spark as it is: broadcast when a
side's checked size allows, else sort-merge with AQE's skew handling.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOT_ROWS = 100_000
SEED = 17


def hot_keys(rows: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> dict:
    """{key: number of parts to split it into} for the hot keys.

    Fewer keys than shuffle partitions can have more than an even share of the
    rows, so fetching as many of the heaviest keys misses none.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seen = Observation()
    counts = (rows.select(key).where(F.col(key).isNotNull()).groupBy(key).count()
              .observe(seen, F.sum("count").alias("rows")))
    heaviest = counts.where(F.col("count") > hot_rows).orderBy(F.desc("count")).limit(partitions).collect()
    bound = max(hot_rows, -(-(seen.get["rows"] or 0) // partitions))
    return {r[key]: -(-r["count"] // bound) for r in heaviest if r["count"] > bound}


def hot_grid(left: DataFrame, right: DataFrame, key: str, hot_rows: int = HOT_ROWS,
             split_right: bool = True) -> list:
    """[(key, a, b)] for every hot key: the grid each hot key is joined on."""
    a = hot_keys(left, key, hot_rows)
    b = hot_keys(right, key, hot_rows) if split_right else {}
    return [(k, a.get(k, 1), b.get(k, 1)) for k in sorted(set(a) | set(b), key=str)]


def salted_join(large: DataFrame, small: DataFrame, key: str, how: str = "inner",
                hot_rows: int = HOT_ROWS, hot_from: DataFrame = None, merge: bool = False) -> DataFrame:
    """`large.join(small, key, how)` for how in inner/left, robust to hot keys.

    `hot_from` is a cheaper frame to count the large side's keys on (for
    example the large side before costly filters); which keys count as hot
    only affects balance, never the result. A left join splits only the left
    side, so that each left row without a match appears once. `merge` never
    broadcasts the small side: Spark judges a stored table by its files, and
    compressed ones can be many times smaller than the rows.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    grid = hot_grid(large if hot_from is None else hot_from, small, key, hot_rows,
                    split_right=(how == "inner"))
    if not grid:
        return large.join(small.hint("merge") if merge else small, key, how)
    spark = large.sparkSession
    schema = T.StructType([T.StructField(key, large.schema[key].dataType),
                           T.StructField("_a", T.IntegerType()), T.StructField("_b", T.IntegerType())])
    cells = F.broadcast(spark.createDataFrame(grid, schema))
    a, b = F.coalesce(F.col("_a"), F.lit(1)), F.coalesce(F.col("_b"), F.lit(1))

    # Left rows: one drawn row index per row, repeated over the b columns.
    left = (large.join(cells, key, "left")
            .withColumn("_i", F.floor(F.rand(SEED) * a).cast("int"))
            .withColumn("_cell", F.explode(F.transform(F.sequence(F.lit(0), b - 1),
                                                       lambda j: F.col("_i") * b + j)))
            .drop("_a", "_b", "_i"))
    # Right rows: one drawn column index per row, repeated over the a rows.
    right = (small.join(cells, key, "left")
             .withColumn("_j", F.floor(F.rand(SEED + 1) * b).cast("int"))
             .withColumn("_cell", F.explode(F.transform(F.sequence(F.lit(0), a - 1),
                                                        lambda r: r * b + F.col("_j"))))
             .drop("_a", "_b", "_j"))
    return left.join(right.hint("merge") if merge else right, [key, "_cell"], how).drop("_cell")
