"""Businesses that share most of their happy reviewers.

Counting shared users pair by pair costs the square of what a user likes, and
some users like so much that this can't be done for them. Each business
therefore keeps a list of its busy users, those with more than `busy_likes`
likes. For pairs that share only such users, businesses with the same number of
common ones differ only in how many users like them, so the least liked few of
them are enough to find the most similar ones. They are looked for once for
each different list, block by block. All other users are counted pair by pair,
which makes at most `busy_likes` pairs of each like, and the common busy users
are added to every pair found either way. The result is exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.operators.skew import HOT_ROWS, salted_join

BUSY_LIKES = 1000
BLOCK_LISTS = 8192


def _first(rows: DataFrame, count: int, by: list, order: list) -> DataFrame:
    ranked = rows.withColumn("_n", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col("_n") <= count).drop("_n")


def _least_liked(k: int):
    """For each list of users and number of common ones, the first k + 1 of the other businesses, least liked first."""
    def find(lists: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by([("fans", "ascending"), ("business_id", "ascending")])
        of, users = [], []
        for table in (lists, others):
            column = table.column("busy").combine_chunks()
            of.append(np.repeat(np.arange(len(table)), column.value_lengths().to_numpy(zero_copy_only=False)))
            users.append(column.flatten().to_numpy())
        known, at = np.unique(np.concatenate(users), return_inverse=True)
        has = np.zeros((len(others), len(known)), np.float32)
        has[of[1], at[len(users[0]):]] = 1
        rows, common, found = [], [], []
        for low in range(0, len(lists), 64):
            a, b = np.searchsorted(of[0], [low, low + 64])
            mine = np.zeros((min(64, len(lists) - low), len(known)), np.float32)
            mine[of[0][a:b] - low, at[a:b]] = 1
            for row, counts in enumerate(mine @ has.T, low):
                for n in range(1, int(counts.max(initial=0)) + 1):
                    first = np.flatnonzero(counts == n)[:k + 1]
                    rows.append(np.full(len(first), row))
                    common.append(np.full(len(first), n))
                    found.append(first)
        rows, common, found = (np.concatenate([np.zeros(0, np.int64), *c]) for c in (rows, common, found))
        other = others.select(["business_id", "fans", "busy"]).take(pa.array(found))
        return pa.table([lists.column("busy").take(pa.array(rows)), pa.array(common), *other.columns],
                        ["busy", "common", "other_id", "other_fans", "other_busy"])
    return find


def _busy_candidates(liked: DataFrame, work: str, k: int, block_lists: int) -> DataFrame:
    """(one, other): per business, those that can be among its k most similar by busy users alone."""
    liked = liked.where(F.size("busy") > 0)
    _first(liked, k + 1, ["busy"], ["fans", "business_id"]).write.mode("overwrite").parquet(f"{work}/least")
    others = liked.sparkSession.read.parquet(f"{work}/least")
    lists = others.select("busy").distinct()
    blocks = -(-lists.count() // block_lists) or 1
    block, every = F.pmod(F.xxhash64("busy"), F.lit(blocks)), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    lists = lists.select("busy", block.alias("row"), every.alias("column"))
    others = others.select("business_id", "fans", "busy", every.alias("row"), block.alias("column"))
    near = lists.groupBy("row", "column").cogroup(others.groupBy("row", "column")).applyInArrow(
        _least_liked(k), "busy array<long>, common long, other_id string, other_fans long, other_busy array<long>")
    other = F.struct(F.col("other_id").alias("business_id"), F.col("other_fans").alias("fans"), F.col("other_busy").alias("busy"))
    best = _first(near, k + 1, ["busy", "common"], ["other_fans", "other_id"]).groupBy("busy").agg(F.collect_list(other).alias("others"))
    return liked.join(best.hint("merge"), "busy").select(F.struct("business_id", "fans", "busy").alias("one"), F.explode("others").alias("other"))


def related_businesses(likes: DataFrame, work: str, k: int = 10, busy_likes: int = BUSY_LIKES, hot_rows: int = HOT_ROWS,
                       block_lists: int = BLOCK_LISTS) -> DataFrame:
    """(business_id, rank, related_business_id, shared_users, similarity): each business's k most similar others.

    Takes (user_id, business_id) rows; repeated ones add nothing and null ids
    are left out. similarity is the share of users who like both among those who
    like either. Ties go to more shared users, then to the smaller id. Businesses
    that share no user are not related. Intermediate tables go under `work`.
    """
    spark = likes.sparkSession

    def saved(rows, name):
        rows.write.mode("overwrite").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    likes = saved(likes.select("user_id", "business_id").dropna().distinct(), "likes")
    busy = saved(likes.groupBy("user_id").count().where(F.col("count") > busy_likes)
                 .select("user_id", F.monotonically_increasing_id().alias("busy")), "busy")
    likes = likes.join(busy, "user_id", "left")
    liked = saved(likes.groupBy("business_id").agg(F.count(F.lit(1)).alias("fans"), F.array_sort(F.collect_list("busy")).alias("busy")), "liked")

    business = F.struct("business_id", "fans", "busy")
    counted = salted_join(likes.where("busy is null").drop("busy"), liked, "business_id", hot_rows=hot_rows)
    counted = saved(counted.select("user_id", business.alias("one")), "counted")
    met = salted_join(counted, counted.withColumnRenamed("one", "other"), "user_id", hot_rows=hot_rows)
    pairs = met.where("one.business_id < other.business_id").select("one", "other", F.lit(1).alias("n"))
    found = _busy_candidates(liked, work, k, block_lists).where("one.business_id <> other.business_id")
    pairs = pairs.union(found.select(F.least("one", "other"), F.greatest("one", "other"), F.lit(0)))
    shared = F.sum("n") + F.size(F.array_intersect("one.busy", "other.busy"))
    pairs = pairs.groupBy("one", "other").agg(shared.alias("shared_users"))
    similarity = F.col("shared_users") / (F.col("one.fans") + F.col("other.fans") - F.col("shared_users"))
    both = F.array(*(F.struct(F.col(f"{a}.business_id").alias("business_id"), F.col(f"{b}.business_id").alias("related_business_id"))
                     for a, b in (("one", "other"), ("other", "one"))))
    sides = pairs.select("shared_users", similarity.alias("similarity"), F.inline(both))
    order = Window.partitionBy("business_id").orderBy(F.desc("similarity"), F.desc("shared_users"), "related_business_id")
    return sides.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "business_id", "rank", "related_business_id", "shared_users", "similarity")
