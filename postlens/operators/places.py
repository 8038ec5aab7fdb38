"""Filling in missing states from the nearest place whose state is known.

Coordinates become points on a unit sphere, cut into cubes as wide as the search radius:
whatever lies within the radius is in a point's own cube or one next to it, at the poles
and the date line as anywhere else.  Points that find a place within a short distance are
done; only the others are searched again with wider cubes, so crowded areas never
compare all their points with all their places.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.columns import known_state

EARTH_KM = 6371.0
#: The radii, as shares of the greatest one, that are searched one after another.
STEPS = (0.02, 0.15, 1.0)


def _usable() -> Column:
    """Whether both coordinates are finite and on the globe; NaN is greater than any number."""
    return F.coalesce((F.abs("lat") <= 90) & (F.abs("lng") <= 180), F.lit(False))


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(width: float) -> list[Column]:
    lat, lng = F.radians("lat"), F.radians("lng")
    sphere = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(v / width).cast("int") for v in sphere]


def known_places(posts: DataFrame) -> DataFrame:
    """(lat, lng, state) for each exact coordinate pair with a state: the state that most
    of its posts have, the first by name if several do."""
    named = posts.where(_usable() & known_state()).groupBy("lat", "lng", "state").agg(F.count(F.lit(1)).alias("n"))
    return named.groupBy("lat", "lng").agg(F.min(F.struct((-F.col("n")).alias("n"), "state")).alias("s")) \
        .select("lat", "lng", "s.state")


def nearest_places(points: DataFrame, places: DataFrame, max_km: float) -> DataFrame:
    """(lat, lng, state, distance_km): the nearest place at most ``max_km`` away from each
    distinct point that has one; of equally near ones that with the lowest lat, then lng."""
    found = None
    for share in STEPS:
        radius = share * max_km
        # A little wider than the chord of the radius, so that rounding loses no place.
        width = 2.001 * math.sin(radius / EARTH_KM / 2) + 1e-9
        around = F.array(*(F.struct(*(F.lit(d).alias(a) for a, d in zip("xyz", (x, y, z))))
                           for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)))
        own = [c.alias(a) for a, c in zip("xyz", _cube(width))]
        asking = points.select("lat", "lng", F.struct(*own).alias("own"), F.explode(around).alias("step")).select(
            "lat", "lng", *((F.col(f"own.{a}") + F.col(f"step.{a}")).alias(a) for a in "xyz"))
        offered = places.select(F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), "state", *own)
        met = asking.join(offered, ["x", "y", "z"]).withColumn(
            "km", distance_km(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng"))).where(F.col("km") <= radius)
        near = F.struct(F.round("km", 9).alias("about"), "_lat", "_lng", "state", "km")
        best = met.groupBy("lat", "lng").agg(F.min(near).alias("p")).select(
            "lat", "lng", "p.state", F.col("p.km").alias("distance_km"))
        found = best if found is None else found.unionByName(best)
        points = points.join(best, ["lat", "lng"], "left_anti")
    return found


def fill_missing_states(posts: DataFrame, max_km: float = 50.0) -> DataFrame:
    """(tweet_id, state, filled, distance_km), one row per post.

    A post with coordinates but no state takes that of the nearest known place at most
    ``max_km`` away; all other posts keep theirs.
    """
    missing = _usable() & ~F.coalesce(known_state(), F.lit(False))
    rows = posts.select("tweet_id", "state", "lat", "lng")
    asking = rows.where(missing)
    near = nearest_places(asking.select("lat", "lng").distinct(), known_places(posts), max_km)
    filled = asking.withColumnRenamed("state", "_own").join(near, ["lat", "lng"], "left").select(
        "tweet_id", F.coalesce("state", "_own").alias("state"), F.col("distance_km").isNotNull().alias("filled"),
        "distance_km")
    kept = rows.where(~missing).select("tweet_id", "state", F.lit(False).alias("filled"),
                                       F.lit(None).cast("double").alias("distance_km"))
    return kept.unionByName(filled)
