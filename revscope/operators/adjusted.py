"""Business ratings corrected for harsh and generous reviewers.

Every user and every business has an offset from the overall mean. The offsets
are those with the smallest squared error over all reviews, plus a penalty on
their squares that keeps offsets known from few reviews small. That is one
large system of linear equations. Users are eliminated from it, and the rest
is solved by conjugate gradients: each turn sends a number per business to the
users who reviewed it and back, as two joins and two sums.

In each equation the diagonal exceeds the sum of all other entries by at least
the penalty. No offset can therefore be further off than the largest remainder
divided by the penalty, and this bound decides when to stop.

Each turn joins tables with a row per user or business. They are merged, not
broadcast, so that no turn gathers them on Spark's driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adjusted_ratings(rated: DataFrame, work: str, penalty: float = 5.0, tolerance: float = 1e-4) -> DataFrame:
    """(business_id, name, reviews, mean_stars, adjusted_stars) from (user_id, business_id, name, stars), one row per review.

    Reviews without a user or without finite stars are left out. adjusted_stars
    is the overall mean plus the business's offset, at most `tolerance` off.
    Intermediate tables go under `work`.
    """
    spark = rated.sparkSession
    stars = F.col("stars").cast("double")

    def saved(rows, name):
        rows.write.mode("overwrite").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    known = rated.where(F.col("user_id").isNotNull() & (F.abs(stars) < float("inf")) & ~F.isnan(stars))
    pairs = saved(known.groupBy("user_id", "business_id").agg(
        F.first("name").alias("name"), F.count(F.lit(1)).alias("n"), F.sum(stars).alias("stars")), "pairs")
    mean = pairs.agg(F.sum("stars") / F.sum("n")).first()[0] or 0.0
    above = F.col("stars") - mean * F.col("n")

    def by_users(values: DataFrame) -> DataFrame:
        """(business_id, back): what users pass on to businesses of the values `v` that reach them."""
        users = values.groupBy("user_id").agg((F.sum("v") / (F.sum("n") + penalty)).alias("offset"))
        return pairs.join(users.hint("merge"), "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("offset")).alias("back"))

    totals = pairs.groupBy("business_id").agg(
        F.first("name").alias("name"), F.sum("n").alias("reviews"), F.sum("stars").alias("stars"), F.sum(above).alias("above"))
    totals = saved(totals.join(by_users(pairs.withColumn("v", above)).hint("merge"), "business_id"), "totals")

    weight = F.col("reviews") + penalty
    remainder = F.col("above") - F.col("back")
    state = totals.select("business_id", "reviews", F.lit(0.0).alias("offset"), remainder.alias("left"), (remainder / weight).alias("way"))
    measure = [F.sum(F.col("left") ** 2 / weight), F.max(F.abs("left"))]
    size, worst = state.agg(*measure).first()
    turn = 0
    while worst and worst > penalty * tolerance:
        back = by_users(pairs.join(state.select("business_id", "way").hint("merge"), "business_id").withColumn("v", F.col("n") * F.col("way")))
        # Two folders in turn: the new state is read from the old one while it is written.
        state = saved(state.join(back.hint("merge"), "business_id").withColumn("pull", weight * F.col("way") - F.col("back")), f"state-{turn % 2}")
        length = size / state.agg(F.sum(F.col("way") * F.col("pull"))).first()[0]
        state = state.select("business_id", "reviews", (F.col("offset") + length * F.col("way")).alias("offset"),
                             (F.col("left") - length * F.col("pull")).alias("left"), "way")
        last, (size, worst) = size, state.agg(*measure).first()
        state = state.withColumn("way", F.col("left") / weight + size / last * F.col("way"))
        turn += 1
    return totals.join(state.select("business_id", "offset").hint("merge"), "business_id").select(
        "business_id", "name", "reviews", (F.col("stars") / F.col("reviews")).alias("mean_stars"), (mean + F.col("offset")).alias("adjusted_stars"))
