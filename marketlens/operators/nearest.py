"""The nearest sellers of each shopper, without comparing all pairs."""

from __future__ import annotations

from functools import reduce
from math import pi

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.indicators import EARTH_RADIUS_KM, distance_km
from marketlens.sources.stored import written

FIRST_RADIUS_KM = 8.0


def _cells(points: DataFrame, radius_km: float, reach: int) -> DataFrame:
    """``points`` with the cubes of edge ``radius_km`` around their places on the globe: their
    own, and with ``reach`` 1 also its neighbours, which hold all that lies within the radius."""
    edge = radius_km / EARTH_RADIUS_KM * (1 + 1e-9)
    lat, lng = F.radians("lat"), F.radians("lng")
    steps = F.array(*[F.lit(i) for i in range(-reach, reach + 1)])
    for name, place in {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}.items():
        points = (points.withColumn("step", F.explode(steps))
                  .withColumn(name, F.floor(place / edge) + F.col("step")).drop("step"))
    return points


def nearest_sellers(shoppers: DataFrame, sellers: DataFrame, geo_points: DataFrame, n: int = 5) -> DataFrame:
    """(customer_id, rank, seller_id, distance_km): each shopper's ``n`` nearest sellers, equally
    near ones by id.

    A postcode lies at the mean of its map points; people without one are left out.  Distances
    are taken once per postcode, and only to the first ``n`` sellers of each other postcode, as
    further ones there can't be among the nearest.  The search starts close by and
    goes four times as far each round, for the postcodes that still lack sellers.
    """
    points = written(geo_points.groupBy("zip_prefix").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
                     .where("lat is not null and lng is not null"), "postcodes")
    first = Window.partitionBy("zip_prefix").orderBy("seller_id")
    offered = written(sellers.select("seller_id", "zip_prefix").withColumn("place", F.row_number().over(first))
                      .where(F.col("place") <= n).join(points, "zip_prefix")
                      .select("seller_id", F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"),
                              "lat", "lng"), "offered-sellers")
    left = written(points.join(shoppers.select("zip_prefix"), "zip_prefix", "left_semi"), "shopper-postcodes")
    distance = distance_km(F.col("lat"), F.col("lng"), F.col("seller_lat"), F.col("seller_lng"))
    nearest = Window.partitionBy("zip_prefix").orderBy("distance_km", "seller_id")
    found, radius = [], FIRST_RADIUS_KM
    while not left.isEmpty():
        last = radius > pi * EARTH_RADIUS_KM
        near = (_cells(left, radius, reach=1)
                .join(_cells(offered, radius, reach=0).drop("lat", "lng"), ["x", "y", "z"])
                .select("zip_prefix", "seller_id", distance.alias("distance_km"))
                .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= n))
        if not last:  # a seller beyond the radius may not be the nearest one left
            near = near.withColumn("within", F.count_if(F.col("distance_km") <= radius).over(
                Window.partitionBy("zip_prefix"))).where(F.col("within") == n).drop("within")
        near = written(near, "near-sellers")
        found.append(near)
        if last:
            break
        left = written(left.join(near, "zip_prefix", "left_anti"), "postcodes-left")
        radius *= 4
    if not found:
        found = [left.select("zip_prefix", F.lit("").alias("seller_id"), F.lit(0.0).alias("distance_km"),
                             F.lit(0).alias("rank"))]
    return (shoppers.select("customer_id", "zip_prefix").join(reduce(DataFrame.union, found), "zip_prefix")
            .select("customer_id", "rank", "seller_id", "distance_km"))
