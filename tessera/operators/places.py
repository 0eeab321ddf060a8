"""Nearest places on the globe, found through a grid."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_dir, store

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two positions in degrees, along the surface."""
    rise, turn = (F.sin(F.radians(a - b) / 2) for a, b in ((lat2, lat1), (lon2, lon1)))
    half = rise * rise + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * turn * turn
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cells(size: float) -> list[Column]:
    """The cube of side ``size`` that a position lies in, on a globe of radius 1: no seams at the poles or the 180th meridian."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [F.floor(axis / size) for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """``id, place, distance_m``: for each of ``points(id, lat, lon)`` the nearest of ``places(place, lat, lon)``.

    A place may have several positions; equally near ones go by name. Each round
    looks into the cubes around a point, which hold everything nearer than a
    cube's side. Points without a place that near go on to larger cubes, so no
    point is compared with more than its surroundings. Without places there are no rows.
    """
    spark = points.sparkSession
    places = store(places.distinct(), fresh_dir(spark, "places"))
    count = places.count()
    left, found = points.select("id", F.col("lat").cast("double"), F.col("lon").cast("double")), []
    # Cubes begin about as wide as places lie apart; those of side 2 and their neighbours hold the whole globe.
    size = min(2.0, math.sqrt(4 * math.pi / count)) if count else 4.0
    while size < 4.0:
        around = F.explode(F.array(*[F.struct(*[(c + s).alias(n) for c, s, n in zip(_cells(size), (x, y, z), "xyz", strict=True)])
                                     for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]))
        spots = places.select("place", F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon"),
                              F.struct(*[c.alias(n) for c, n in zip(_cells(size), "xyz", strict=True)]).alias("cell"))
        metres = great_circle_m(F.col("lat"), F.col("lon"), F.col("place_lat").cast("double"), F.col("place_lon").cast("double"))
        nearest = (left.withColumn("cell", around).join(spots, "cell").groupBy("id")
                   .agg(F.min(F.struct(metres.alias("distance_m"), "place")).alias("best")))
        # All places within a straight line of one side were seen; the last round has seen every place.
        straight = 2 * F.sin(F.col("best.distance_m") / EARTH_RADIUS_M / 2)
        judged = store(left.join(nearest, "id", "left").withColumn("sure", F.coalesce(straight < 0.999 * size, F.lit(False)) | F.lit(size >= 2.0)),
                       fresh_dir(spark, "nearest"))
        found.append(judged.where("sure").select("id", "best.place", "best.distance_m"))
        left = judged.where("NOT sure").select("id", "lat", "lon")
        if left.isEmpty():
            break
        size = 2.0 if size < 2.0 <= 4 * size else 4 * size
    if not found:
        return left.select("id", F.lit(None).cast("string").alias("place"), F.lit(None).cast("double").alias("distance_m")).limit(0)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
