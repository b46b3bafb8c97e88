"""Selections of point features by box, period, polygon and containment.

Every filter is a plain ``where`` on the feature's point struct and time, so
Catalyst pushes it into the Parquet scan (``PushedFilters`` shows
``geom.x``, ``geom.y`` and ``dtg`` bounds) and prunes the columns that the
rest of the query does not read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasql.constants import DTG, GEOM
from atlasql.functions.geometry import contains_constant, parse_constant_polygon, polygon_contains
from atlasql.functions.timefmt import instant

Box = tuple[float, float, float, float]
Period = tuple[datetime | str, datetime | str]


def _check_box(box: Box) -> Box:
    xmin, ymin, xmax, ymax = (float(v) for v in box)
    if not (xmin <= xmax and ymin <= ymax):
        raise ValueError(f"box minimum exceeds its maximum: {box!r}")
    return xmin, ymin, xmax, ymax


def bbox_predicate(box: Box, geom: str = GEOM) -> Column:
    """Point in a box, edges and corners included ("not disjoint").
    Null points never match."""
    xmin, ymin, xmax, ymax = _check_box(box)
    x, y = F.col(geom).getField("x"), F.col(geom).getField("y")
    return F.col(geom).isNotNull() & (x >= xmin) & (x <= xmax) & (y >= ymin) & (y <= ymax)


def during_predicate(period: Period, time: str = DTG) -> Column:
    """Instant strictly inside a period: ``start < t < end``.  Null never matches."""
    start, end = period
    t = F.col(time)
    return t.isNotNull() & (t > instant(start)) & (t < instant(end))


def filter_bbox(df: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float, geom: str = GEOM) -> DataFrame:
    """Keep features whose point lies in the box, edges included."""
    return df.where(bbox_predicate((xmin, ymin, xmax, ymax), geom))


def filter_during(df: DataFrame, start: datetime | str, end: datetime | str, time: str = DTG) -> DataFrame:
    """Keep features whose time lies strictly inside the period."""
    return df.where(during_predicate((start, end), time))


def filter_space_time(df: DataFrame, bbox: Box, period: Period, geom: str = GEOM, time: str = DTG) -> DataFrame:
    """Box and period together, as one conjunctive ``where``."""
    return df.where(bbox_predicate(bbox, geom) & during_predicate(period, time))


def polygon_predicate(wkt: str, geom: str = GEOM) -> Column:
    """Strict containment of the point in a constant polygon given as text.
    The text is decoded once while planning, and the test is unrolled into
    comparisons with literal coefficients.  The envelope bounds stay
    top-level conjuncts, so Parquet skips row groups outside them."""
    return F.col(geom).isNotNull() & contains_constant(parse_constant_polygon(wkt), F.col(geom))


def filter_polygon(df: DataFrame, wkt: str, geom: str = GEOM) -> DataFrame:
    """Keep features strictly inside a constant polygon (edges, vertices and
    holes excluded)."""
    return df.where(polygon_predicate(wkt, geom))


def filter_contains(df: DataFrame, container: Column | str, point: Column | str) -> DataFrame:
    """Keep rows where a polygon expression strictly contains a point
    expression; either may be a stored column, a derived column or an inline
    expression."""
    return df.where(F.coalesce(polygon_contains(container, point), F.lit(False)))


def box_contains_predicate(box: Box, geom: str = GEOM) -> Column:
    """Strict containment in a rectangle: ``xmin < x < xmax`` and
    ``ymin < y < ymax``; edges and corners are out."""
    xmin, ymin, xmax, ymax = _check_box(box)
    x, y = F.col(geom).getField("x"), F.col(geom).getField("y")
    return F.col(geom).isNotNull() & (x > xmin) & (x < xmax) & (y > ymin) & (y < ymax)


def select_attributes(df: DataFrame, names: list[str], geom: str = GEOM) -> DataFrame:
    """Project named attributes plus the default geometry; the scan reads only
    those columns."""
    cols = list(dict.fromkeys([*names, geom]))
    return df.select(*cols)


def take_features(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows of a result.  Without an order any ``n`` rows are
    returned and the scan stops early; with one, each partition keeps its own
    top ``n`` before a single merge (no global sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
