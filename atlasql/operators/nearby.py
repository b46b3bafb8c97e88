"""Events near one another in space and time.

Distances are great-circle distances on a sphere, so longitudes 180 and -180
meet and the poles need no care.  Space is cut into cubes sized by the distance
asked for, and a position looks for partners only in those it reaches into.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasql.functions.timefmt import MICROS_PER_DAY
from atlasql.operators.components import connected_components
from atlasql.operators.nearest import EARTH_RADIUS_KM, angle_between, usable_position, with_vector
from atlasql.sources.catalog import checkpoint_root

_PER_AXIS = 1 << 20


def located(features: DataFrame, point: str = "geom") -> DataFrame:
    """Add ``lon`` and ``lat``; both null where the point is missing, incomplete
    or off the globe.  Longitude -180 becomes 180."""
    split = features.withColumns({"lon": F.col(point).getField("x"), "lat": F.col(point).getField("y")})
    usable = usable_position("lon", "lat")
    lon = F.when(F.col("lon") == -180, 180.0).otherwise(F.col("lon"))
    return split.withColumns({"lon": F.when(usable, lon), "lat": F.when(usable, F.col("lat"))})


def _chord(km: float) -> float:
    """The chord of a distance, a little longer so that rounding hides no partner."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2) + 1e-9


def _cubes(vector: str, km: float, reach: bool, wide: int = 4) -> Column:
    """The cube of a vector, or with ``reach`` all cubes that hold any position
    within ``km`` of it, as an array of keys.  A cube is ``wide`` times as wide
    as the distance: narrow ones hold fewer strangers, but more are reached."""
    chord = _chord(km)
    width, around = wide * chord, chord if reach else 0.0

    def along(c: str) -> Column:
        low, high = (F.floor((F.col(f"{vector}.{c}") + 1 + d) / width) + 1 for d in (-around, around))
        return F.sequence(low, high)

    def keys(x: Column, y: Column) -> Column:
        return F.transform(along("z"), lambda z: (x * _PER_AXIS + y) * _PER_AXIS + z)

    return F.flatten(F.transform(along("x"), lambda x: F.flatten(F.transform(along("y"), lambda y: keys(x, y)))))


def _within(a: str, b: str, km: float) -> Column:
    # the chord rules most pairs out, at a fraction of the angle's cost
    x, y, z = (F.col(f"{a}.{c}") - F.col(f"{b}.{c}") for c in "xyz")
    return (x * x + y * y + z * z <= _chord(km) ** 2) & (angle_between(a, b) * EARTH_RADIUS_KM <= km)


# ------------------------------------------------------------ repeated reports


def grouped_reports(reports: DataFrame, km: float) -> DataFrame:
    """``(fid, event_fid, n_reports)`` for each row of ``reports`` (``fid``,
    ``who``, ``dtg``, ``lon``, ``lat``): reports of equal ``who``, at most 24
    hours and ``km`` apart, belong together, as do those linked through others.
    A report with a null in any of these columns stands alone.

    Reports of one day and position are always linked, so they are one node,
    known by its least fid and its first and last time.  Nodes of one day are
    linked when they are near each other, nodes of neighbouring days when also
    the first time of the later day is within 24 hours of the last time of the
    earlier one.  However often an event is reported, only its nodes are
    compared."""
    checkpoint_root(reports.sparkSession)
    place = ["who", "day", "lon", "lat"]
    micros = F.unix_micros("dtg")
    day = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("long")
    reports = reports.withColumns({"at": micros, "day": day})
    complete = F.lit(True)
    for c in place:
        complete = complete & F.col(c).isNotNull()
    nodes = reports.where(complete).groupBy(place).agg(
        F.min("fid").alias("node"), F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last")
    ).checkpoint()

    placed = with_vector(nodes, "v").select("who", "day", "node", "v", "first", "last")
    right = placed.select("who", "day", F.explode(_cubes("v", km, False)).alias("cube"), *(F.col(c).alias(f"{c}2") for c in ("node", "v", "first")))
    left = placed.withColumn("cube", F.explode(_cubes("v", km, True)))
    left = left.withColumn("step", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("day", F.col("day") + F.col("step"))
    in_time = F.when(F.col("step") == 0, F.col("node") < F.col("node2")).otherwise(F.col("first2") - F.col("last") <= MICROS_PER_DAY)
    links = left.join(right, ["who", "day", "cube"]).where(in_time & _within("v", "v2", km))
    labels = connected_components(nodes.select("node"), links.select(F.col("node").alias("src"), F.col("node2").alias("dst")))

    labelled = nodes.join(labels, "node").checkpoint()
    sizes = labelled.groupBy("label").agg(F.sum("n").alias("n_reports"))
    groups = labelled.join(sizes, "label").select(*place, "label", "n_reports")
    return reports.join(groups, place, "left").select(
        "fid", F.coalesce("label", "fid").alias("event_fid"), F.coalesce("n_reports", F.lit(1)).alias("n_reports")
    )


# ------------------------------------------------------------ counts before and after


def counts_around(events: DataFrame, others: DataFrame, km: float, hours: int) -> DataFrame:
    """``(fid, n_before, n_after)`` for each row of ``events`` (``fid``,
    ``dtg``, ``lon``, ``lat``, none null): the rows of ``others`` (``dtg``,
    ``lon``, ``lat``) at most ``km`` away and at most ``hours`` earlier, or
    later.  Equal times count in neither.

    Events of one position and time are compared once, and so are others.  Two
    of them meet only where both place and time may be near: in the other's
    cube, and in the event's block of time, which others of the blocks before and
    after join.  A busy place is thus spread over its blocks, and the pairs
    compared are a small multiple of those counted."""
    span = hours * 3_600_000_000
    at = F.unix_micros("dtg").alias("at")
    events, others = (df.select(*first, at, "lon", "lat") for df, first in ((events, ["fid"]), (others, [])))
    asked = with_vector(events.select("lon", "lat", "at").distinct(), "v")
    counted = with_vector(others.groupBy("lon", "lat", "at").agg(F.count("*").alias("n")), "v2")

    block = F.floor(F.col("at") / span)
    left = asked.withColumn("block", block).withColumn("cube", F.explode(_cubes("v", km, True, 1)))
    right = counted.select(F.col("at").alias("at2"), "n", "v2", _cubes("v2", km, False, 1)[0].alias("cube"), F.explode(F.sequence(block - 1, block + 1)).alias("block"))
    # The work follows the pairs, not the bytes, so small partitions stay apart.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (side.repartition(tasks, "cube", "block") for side in (left, right))
    apart = F.col("at2") - F.col("at")
    pairs = left.join(right.hint("shuffle_hash"), ["cube", "block"]).where(apart.between(-span, span) & _within("v", "v2", km))
    found = pairs.groupBy("lon", "lat", "at").agg(F.sum(F.when(apart < 0, F.col("n"))).alias("n_before"), F.sum(F.when(apart > 0, F.col("n"))).alias("n_after"))
    none = F.lit(0).cast("long")
    return events.join(found, ["lon", "lat", "at"], "left").select("fid", *(F.coalesce(c, none).alias(c) for c in ("n_before", "n_after")))
