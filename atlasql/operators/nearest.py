"""Nearest-neighbour join on a sphere.

Points become unit vectors, and space is cut into cubes of one size: whatever
lies within one cube's width of a point is in its cube or the 26 around it.
That holds across longitude 180 and over the poles alike.  Each round looks
points up in the 27 cubes; a point is done when its nearest candidate is no
farther than a cube's width, so that no other can be nearer.  The others go on
with cubes four times as wide.  The first size is the widest at which no cube
holds more than ``CROWD`` places, so points never meet all places of a city.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlasql.operators.sizing import broadcast_if_small
from atlasql.sources.catalog import checkpoint_root

EARTH_RADIUS_KM = 6371.0
# Candidates this much farther than the nearest count as equally near.
TIE_KM = 1e-6
CROWD, WIDEN, FINEST = 64, 4, 2.0 / 4**9
_PER_AXIS = 1 << 20


def usable_position(lon: str, lat: str) -> Column:
    inside = F.col(lon).between(-180, 180) & F.col(lat).between(-90, 90)
    return inside & ~F.isnan(lon) & ~F.isnan(lat)


def with_vector(df: DataFrame, name: str) -> DataFrame:
    """Add the unit vector of ``lon`` and ``lat``; longitudes 180 and -180 are one."""
    lon, lat = F.radians(F.when(F.col("lon") == -180, 180.0).otherwise(F.col("lon"))), F.radians("lat")
    return df.withColumn(name, F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")))


def angle_between(a: str, b: str) -> Column:
    """The angle between two unit vectors, exact for near and far ones."""
    p, q = ([F.col(f"{v}.{c}") for c in "xyz"] for v in (a, b))
    cross = [p[i] * q[j] - p[j] * q[i] for i, j in ((1, 2), (2, 0), (0, 1))]
    dot = p[0] * q[0] + p[1] * q[1] + p[2] * q[2]
    return F.atan2(F.sqrt(cross[0] * cross[0] + cross[1] * cross[1] + cross[2] * cross[2]), dot)


def _cube(vector: str, width: float) -> Column:
    index = [F.floor((F.col(f"{vector}.{c}") + 1) / width) + 1 for c in "xyz"]
    return (index[0] * _PER_AXIS + index[1]) * _PER_AXIS + index[2]


def _first_width(places: DataFrame) -> float:
    widths = [FINEST * WIDEN**k for k in range(10)]
    cubes = places.select(F.explode(F.array(*(F.struct(F.lit(w).alias("width"), _cube("place", w).alias("cube")) for w in widths))).alias("at"))
    crowds = cubes.groupBy("at").count().groupBy("at.width").agg(F.max("count").alias("most")).where(F.col("most") <= CROWD)
    return crowds.agg(F.max("width")).first()[0] or FINEST


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """``(lon, lat, place_id, distance_km)`` for each distinct usable position
    of ``points`` (``lon``, ``lat``): the nearest row of ``places``
    (``place_id``, ``lon``, ``lat``) by great-circle distance, the least id
    among equally near ones.  Without a usable place the result is empty."""
    checkpoint_root(points.sparkSession)
    places = places.where(usable_position("lon", "lat")).groupBy("lon", "lat").agg(F.min("place_id").alias("place_id"))
    places = with_vector(places, "place").select("place_id", "place").checkpoint()
    rest = with_vector(points.where(usable_position("lon", "lat")).select("lon", "lat").distinct(), "point").checkpoint()
    width, found = _first_width(places), []
    around = [(x * _PER_AXIS + y) * _PER_AXIS + z for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    while True:
        # a chord as long as a cube is wide
        reach = EARTH_RADIUS_KM * 2 * math.asin(min(1.0, width / 2))
        cubes = rest.withColumn("cube", F.explode(F.array(*(_cube("point", width) + step for step in around))))
        met = cubes.join(broadcast_if_small(places.withColumn("cube", _cube("place", width))), "cube")
        met = met.select("lon", "lat", "place_id", (angle_between("point", "place") * EARTH_RADIUS_KM).alias("km"))
        least = F.min("km").over(Window.partitionBy("lon", "lat"))
        near = met.withColumn("distance_km", least).where(F.col("km") <= F.col("distance_km") + TIE_KM)
        near = near.groupBy("lon", "lat").agg(F.min("place_id").alias("place_id"), F.min("distance_km").alias("distance_km"))
        last = width >= 2
        done = near if last else near.where(F.col("distance_km") + TIE_KM <= reach)
        found.append(done.checkpoint())
        if last:
            break
        rest = rest.join(found[-1].select("lon", "lat"), ["lon", "lat"], "left_anti").checkpoint()
        if rest.isEmpty():
            break
        width *= WIDEN
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
