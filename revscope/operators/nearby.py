"""Ratings of businesses compared with those around them.

Positions are turned into points on a sphere, measured in kilometres along
three axes and put into cubes as wide as the distance looked at. Two points
that close lie in the same or in neighbouring cubes, near the poles and across
the 180th meridian as well.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.operators.prepare import open_businesses
from revscope.operators.skew import HOT_ROWS, salted_join

EARTH_KM = 6371.0


def nearby_ratings(businesses: DataFrame, km: float = 5.0, hot_rows: int = HOT_ROWS) -> DataFrame:
    """(business_id, name, business_stars, neighbours, neighbour_stars, better_neighbours) of open businesses.

    Neighbours are the other open businesses at most `km` away; their mean
    stars are null if there are none. Businesses without a finite rating or a
    valid position take no part, and a repeated record counts once.

    Businesses with the same position and rating are one point with a weight.
    Points meet cube by cube, crowded cubes in parts, and are summed up where
    they meet: pairs are not moved.
    """
    stars, lat, lon = (F.col(c).cast("double") for c in ("stars", "latitude", "longitude"))
    known = lat.between(-90, 90) & lon.between(-180, 180) & (F.abs(stars) < float("inf")) & ~F.isnan("stars")
    rated = open_businesses(businesses).where(known).dropDuplicates(["business_id"])
    place = ["latitude", "longitude", "stars"]
    down, along = F.radians(lat), F.radians(lon)
    at = [EARTH_KM * F.cos(down) * F.cos(along), EARTH_KM * F.cos(down) * F.sin(along), EARTH_KM * F.sin(down)]
    points = rated.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).select(*place, "n", *(a.alias(c) for a, c in zip(at, "xyz")))

    def cube(*steps):
        return F.concat_ws(" ", *(F.floor(F.col(c) / km) + step for c, step in zip("xyz", steps)))

    around = F.array(*(cube(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)))
    asking = points.drop("n").withColumn("cube", F.explode(around))
    others = points.select(cube(0, 0, 0).alias("cube"), F.col("stars").cast("double").alias("s"), "n", *(F.col(c).alias(f"{c}2") for c in "xyz"))
    # The straight line through the sphere between two points `km` apart on its surface.
    straight = 2 * EARTH_KM * math.sin(km / 2 / EARTH_KM)
    gap = sum((F.col(c) - F.col(f"{c}2")) ** 2 for c in "xyz")
    found = (salted_join(asking, others, "cube", hot_rows=hot_rows).where(gap <= straight**2).groupBy(*place)
             .agg(F.sum("n").alias("all"), F.sum(F.col("s") * F.col("n")).alias("total"),
                  F.sum(F.when(F.col("s") > F.col("stars"), F.col("n")).otherwise(0)).alias("better")))
    neighbours = F.col("all") - 1
    return rated.join(found, place).select(
        "business_id", "name", F.col("stars").alias("business_stars"), neighbours.alias("neighbours"),
        F.when(neighbours > 0, (F.col("total") - stars) / neighbours).alias("neighbour_stars"), F.col("better").alias("better_neighbours"))
