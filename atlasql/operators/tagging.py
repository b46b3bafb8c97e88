"""DataFrame-level operators that add derived columns: points, polygons,
boxes, geohash cells, day labels and geometry text.

Each keeps every input column and appends one column computed by a built-in
expression, so they chain freely and cost no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasql.constants import DTG, GEOM
from atlasql.functions import geohash as gh
from atlasql.functions.geometry import make_box, make_point, point_wkt, polygon_wkt, with_polygon
from atlasql.functions.timefmt import day_text


def make_points(df: DataFrame, lon: str, lat: str, out: str = "point") -> DataFrame:
    """Add a point built from two coordinate columns (text or numbers)."""
    return df.withColumn(out, make_point(lon, lat))


def polygons_from_text(df: DataFrame, wkt: str, out: str = "polygon") -> DataFrame:
    """Add the polygon decoded from a well-known-text column."""
    return with_polygon(df, wkt, out)


def make_boxes(df: DataFrame, xmin: str, ymin: str, xmax: str, ymax: str, out: str = "box") -> DataFrame:
    """Add the rectangle polygon of four bound columns."""
    return df.withColumn(out, make_box(xmin, ymin, xmax, ymax))


def tag_geohash(
    df: DataFrame,
    bits: int,
    geom: str | None = GEOM,
    lon: str | None = None,
    lat: str | None = None,
    cell: str = "cell",
    text: str = "geohash",
) -> DataFrame:
    """Add the ``bits``-bit cell and its text, from a point column or from
    two coordinate columns."""
    c = gh.cell_from_lonlat(lon, lat, bits) if lon is not None and lat is not None else gh.cell_of(geom, bits)
    return df.withColumn(cell, c).withColumn(text, gh.geohash_text(F.col(cell), bits))


def tag_day(df: DataFrame, time: str = DTG, tz: str = "UTC", out: str = "day") -> DataFrame:
    """Add the calendar day of ``time`` in zone ``tz`` as ``yyyyMMdd``."""
    return df.withColumn(out, day_text(time, tz))


def geometry_to_text(df: DataFrame, geom: str, out: str | None = None) -> DataFrame:
    """Add the well-known text of a point or polygon column."""
    field_names = {f.name for f in df.schema[geom].dataType.fields}
    text = polygon_wkt(geom) if "rings" in field_names else point_wkt(geom)
    return df.withColumn(out or f"{geom}_wkt", text)
