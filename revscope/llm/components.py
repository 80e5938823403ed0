"""Connected components of a link table, by alternating star contractions.

Each round points every node's neighbours at the smallest node that it knows.
The rounds grow with the logarithm of the longest chain. Links stay in tables;
only their count and a checksum reach the driver. The minimum per node is a
partial aggregation and the join on nodes can be split, so one node with very
many links does not hold up a round.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.scratch import Scratch


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links (a > b), every node's larger or smaller neighbours joined to its smallest one."""
    if larger:
        around = links.select(F.col("a").alias("n"), F.col("b").alias("m")).union(links.select("b", "a"))
    else:
        around = links.select(F.col("a").alias("n"), F.col("b").alias("m"))
    least = around.groupBy("n").agg(F.least(F.min("m"), F.first("n")).alias("low"))
    moved = around.join(least, "n")
    if larger:
        out = moved.where("m > n").select(F.col("m").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.select(F.col("m").alias("a"), F.col("low").alias("b")).union(least.select("n", "low"))
    return out.where("a <> b").distinct()


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node of links (a, b); root is the smallest node of its component.

    Repeated, reversed and self links are allowed; a null end drops the link.
    """
    now = scratch.save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a is not null and b is not null and a <> b").distinct(), "links-0")
    state = None
    for turn in range(1, 1000):
        now = scratch.save(_star(_star(now, True), False), f"links-{turn}")
        scratch.drop(f"links-{turn - 1}")
        was, state = state, now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == was:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
