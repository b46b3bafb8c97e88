"""Points, polygons and the polygon-contains-point predicate as Spark columns.

Geometries are plain structs so that Parquet can store them, Catalyst can
push comparisons on their fields into the scan, and every function below is a
built-in expression:

* point:   ``struct<x: double, y: double>`` (x = longitude, y = latitude)
* polygon: ``struct<xmin, ymin, xmax, ymax: double,
  rings: array<array<struct<x: double, y: double>>>>``; ring 0 is the shell,
  the others are holes, vertices in text order, each ring closed.  The empty
  polygon has no rings and null bounds and contains nothing.

Containment is strict: a point on an edge or vertex of any ring, or inside a
hole, is not contained.  It is tested with the even-odd rule: a ray from the
point towards +x crosses an odd number of edges over all rings.  For an edge
``a -> b`` let ``c = (b.x - a.x) * (p.y - a.y) - (b.y - a.y) * (p.x - a.x)``.
The point is on the edge when ``c = 0`` and it lies in the edge's own box; the
edge is crossed when ``(a.y > p.y) != (b.y > p.y)`` and ``(c > 0) = (b.y > a.y)``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
POLYGON_TYPE = T.StructType(
    [
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
        T.StructField("rings", T.ArrayType(T.ArrayType(POINT_TYPE))),
    ]
)

# Grammar of accepted polygon text (Java regex, also valid in Python): the word
# POLYGON in any case, then one or more parenthesised rings of "x y" pairs
# separated by commas, spaces optional; or POLYGON EMPTY.
NUMBER_RE = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
PAIR_RE = rf"{NUMBER_RE}\s+{NUMBER_RE}"
RING_RE = rf"\(\s*{PAIR_RE}(?:\s*,\s*{PAIR_RE})*\s*\)"
POLYGON_RE = rf"(?i)^\s*POLYGON\s*\(\s*{RING_RE}(?:\s*,\s*{RING_RE})*\s*\)\s*$"
EMPTY_POLYGON_RE = r"(?i)^\s*POLYGON\s+EMPTY\s*$"
DECIMAL_RE = rf"^{NUMBER_RE}$"

# Long texts (hundreds of vertices) are checked on a skeleton rather than with
# POLYGON_RE itself, whose repeated groups make Java's backtracking matcher
# recurse once per vertex: every "x y" pair becomes the letter P, spaces are
# dropped, and the skeleton must read POLYGON((P,P,...),(P,...)) with no two
# P or two commas in a row.
SKELETON_RE = r"^POLYGON\(\(#[#,]*\)(?:,\(#[#,]*\))*\)$"
# The keyword in one piece, before white space is taken out.
KEYWORD_RE = r"(?i)^\s*POLYGON\s*\("


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))


# ---------------------------------------------------------------- points


def parse_decimal(text) -> Column:
    """Read trimmed decimal text (exponent allowed) as a double; null when the
    text is null, empty, not a number, NaN or infinite.  Numeric columns pass
    through the same finiteness check."""
    t = _col(text)
    trimmed = F.trim(t.cast("string"))
    value = F.when(trimmed.rlike(DECIMAL_RE), trimmed.try_cast("double"))
    return F.when(_finite(value), value)


def make_point(lon, lat) -> Column:
    """Point from a longitude and a latitude column (text or numbers); null
    when either coordinate is null, unparsable, NaN or infinite."""
    x = parse_decimal(lon)
    y = parse_decimal(lat)
    return F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y")))


# ---------------------------------------------------------------- polygons


def _ring_points(ring_text: Column) -> Column:
    pairs = F.split(F.trim(ring_text), r"\s*,\s*")

    def to_point(pair: Column) -> Column:
        parts = F.split(F.trim(pair), r"\s+")
        return F.struct(
            F.get(parts, F.lit(0)).try_cast("double").alias("x"),
            F.get(parts, F.lit(1)).try_cast("double").alias("y"),
        )

    return F.transform(pairs, to_point)


def _ring_ok(ring: Column) -> Column:
    n = F.size(ring)
    first = F.element_at(ring, 1)
    last = F.element_at(ring, -1)
    closed = (first.getField("x") == last.getField("x")) & (first.getField("y") == last.getField("y"))
    finite = F.forall(ring, lambda p: _finite(p.getField("x")) & _finite(p.getField("y")))
    return (n >= 4) & closed & finite


def polygon_rings(text) -> Column:
    """Rings decoded from polygon text: an empty array for POLYGON EMPTY, null
    for anything that is not a valid polygon (other types, unclosed rings,
    rings under four vertices, trailing characters, null or blank text)."""
    t = _col(text)
    rings = F.transform(F.regexp_extract_all(t, F.lit(r"\(([^()]*)\)"), 1), _ring_points)
    return (
        F.when(t.rlike(EMPTY_POLYGON_RE), F.array().cast(T.ArrayType(T.ArrayType(POINT_TYPE))))
        .when(well_formed_polygon_text(t) & F.forall(rings, _ring_ok), rings)
    )


def well_formed_polygon_text(text) -> Column:
    """Whether text has the shape of a polygon with at least one ring (see
    ``SKELETON_RE``); ring sizes and closure are checked after decoding."""
    t = _col(text)
    skeleton = F.regexp_replace(F.regexp_replace(F.upper(t), PAIR_RE, "#"), r"\s+", "")
    return (
        t.rlike(KEYWORD_RE)
        & ~t.contains("#")
        & skeleton.rlike(SKELETON_RE)
        & ~skeleton.contains("##")
        & ~skeleton.contains(",,")
        & ~skeleton.contains(",)")
    )


def polygon_from_rings(rings) -> Column:
    """Polygon struct with bounds from decoded rings; null for null rings."""
    r = _col(rings)
    xs = F.flatten(F.transform(r, lambda ring: F.transform(ring, lambda p: p.getField("x"))))
    ys = F.flatten(F.transform(r, lambda ring: F.transform(ring, lambda p: p.getField("y"))))
    return F.when(
        r.isNotNull(),
        F.struct(
            F.array_min(xs).alias("xmin"),
            F.array_min(ys).alias("ymin"),
            F.array_max(xs).alias("xmax"),
            F.array_max(ys).alias("ymax"),
            r.alias("rings"),
        ),
    )


def polygon_from_text(text) -> Column:
    """Polygon struct decoded from well-known text (see :func:`polygon_rings`)."""
    return polygon_from_rings(polygon_rings(text))


def with_polygon(df: DataFrame, text: str, out: str = "polygon") -> DataFrame:
    """Add the polygon decoded from column ``text``.  Decoding runs once in its
    own projection and the bounds are computed from its result, so the rings
    are not parsed again for each bound."""
    tmp = f"__{out}_rings"
    return df.withColumn(tmp, polygon_rings(text)).withColumn(out, polygon_from_rings(tmp)).drop(tmp)


def make_box(xmin, ymin, xmax, ymax) -> Column:
    """Rectangle polygon from four bounds: one closed ring (xmin, ymin),
    (xmin, ymax), (xmax, ymax), (xmax, ymin), (xmin, ymin).  Null when a bound
    is null or NaN or a minimum exceeds its maximum; zero width is allowed."""
    x0, y0, x1, y1 = (_col(c).cast("double") for c in (xmin, ymin, xmax, ymax))

    def pt(x: Column, y: Column) -> Column:
        return F.struct(x.alias("x"), y.alias("y"))

    ok = F.lit(True)
    for v in (x0, y0, x1, y1):
        ok = ok & v.isNotNull() & ~F.isnan(v)
    ok = ok & (x0 <= x1) & (y0 <= y1)
    ring = F.array(pt(x0, y0), pt(x0, y1), pt(x1, y1), pt(x1, y0), pt(x0, y0))
    return F.when(
        ok,
        F.struct(x0.alias("xmin"), y0.alias("ymin"), x1.alias("xmax"), y1.alias("ymax"), F.array(ring).alias("rings")),
    )


# ---------------------------------------------------------------- containment


def _edges(ring: Column) -> Column:
    n = F.size(ring)
    return F.arrays_zip(
        F.slice(ring, 1, n - 1).alias("a"),
        F.slice(ring, 2, n - 1).alias("b"),
    )


def edge_meets_ray(ax: Column, ay: Column, bx: Column, by: Column, px: Column, py: Column) -> tuple[Column, Column]:
    """Whether the edge from a to b holds the point p, and whether the ray from
    p in +x direction crosses it (an end at the ray's height counts as below)."""
    c = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    on = (
        (c == 0)
        & (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
        & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by))
    )
    return on, ((ay > py) != (by > py)) & ((c > 0) == (by > ay))


def polygon_contains(polygon, point) -> Column:
    """True when the polygon strictly contains the point; false for the empty
    polygon; null when either side is null.

    The strict envelope test comes first and is a plain conjunct, so when the
    polygon is a literal it reaches the Parquet scan; the ring walk runs only
    for points inside the envelope."""
    poly = _col(polygon)
    p = _col(point)
    px, py = p.getField("x"), p.getField("y")

    def step(acc: Column, edge: Column) -> Column:
        a, b = edge.getField("a"), edge.getField("b")
        ax, ay, bx, by = a.getField("x"), a.getField("y"), b.getField("x"), b.getField("y")
        on, cross = edge_meets_ray(ax, ay, bx, by, px, py)
        return F.struct(
            (acc.getField("on") | on).alias("on"),
            (acc.getField("odd") != cross).alias("odd"),
        )

    start = F.struct(F.lit(False).alias("on"), F.lit(False).alias("odd"))
    walk = F.aggregate(
        poly.getField("rings"),
        start,
        lambda acc, ring: F.aggregate(_edges(ring), acc, step),
    )
    inside_env = (
        (px > poly.getField("xmin")) & (px < poly.getField("xmax"))
        & (py > poly.getField("ymin")) & (py < poly.getField("ymax"))
    )
    result = F.coalesce(inside_env, F.lit(False)) & ~walk.getField("on") & walk.getField("odd")
    return F.when(poly.isNotNull() & p.isNotNull(), result)


@dataclass(frozen=True)
class ConstantPolygon:
    """A polygon known when the query is planned, as Python numbers."""

    rings: tuple[tuple[tuple[float, float], ...], ...]

    @property
    def empty(self) -> bool:
        return not self.rings

    @property
    def bounds(self) -> tuple[float, float, float, float] | None:
        if self.empty:
            return None
        xs = [x for r in self.rings for x, _ in r]
        ys = [y for r in self.rings for _, y in r]
        return min(xs), min(ys), max(xs), max(ys)

    def is_rectangle(self) -> bool:
        """One ring of four axis-parallel edges spanning its bounds."""
        if len(self.rings) != 1 or len(self.rings[0]) != 5:
            return False
        xmin, ymin, xmax, ymax = self.bounds
        ring = self.rings[0]
        corners = {(x, y) for x, y in ring[:4]}
        if corners != {(xmin, ymin), (xmin, ymax), (xmax, ymax), (xmax, ymin)}:
            return False
        return all(a[0] == b[0] or a[1] == b[1] for a, b in zip(ring, ring[1:]))

    def literal(self) -> Column:
        """The polygon as a struct literal column."""
        if self.empty:
            return F.struct(
                *(F.lit(None).cast("double").alias(n) for n in ("xmin", "ymin", "xmax", "ymax")),
                F.array().cast(T.ArrayType(T.ArrayType(POINT_TYPE))).alias("rings"),
            )
        xmin, ymin, xmax, ymax = self.bounds
        rings = F.array(
            *(
                F.array(*(F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y")) for x, y in r))
                for r in self.rings
            )
        )
        return F.struct(
            F.lit(xmin).alias("xmin"), F.lit(ymin).alias("ymin"),
            F.lit(xmax).alias("xmax"), F.lit(ymax).alias("ymax"),
            rings.alias("rings"),
        )


def parse_constant_polygon(wkt: str) -> ConstantPolygon:
    """Decode a polygon literal given as query text, under the same grammar as
    :func:`polygon_rings`.  Raises ``ValueError`` for text that column decoding
    would turn into null."""
    if re.match(EMPTY_POLYGON_RE, wkt):
        return ConstantPolygon(())
    if not re.match(POLYGON_RE, wkt):
        raise ValueError(f"not a polygon: {wkt!r}")
    rings = []
    for body in re.findall(r"\(([^()]*)\)", wkt):
        ring = []
        for pair in re.split(r"\s*,\s*", body.strip()):
            x, y = re.split(r"\s+", pair.strip())
            ring.append((float(x), float(y)))
        if len(ring) < 4 or ring[0] != ring[-1]:
            raise ValueError(f"ring must be closed with at least four vertices: {wkt!r}")
        if any(v != v or v in (float("inf"), float("-inf")) for p in ring for v in p):
            raise ValueError(f"coordinates must be finite: {wkt!r}")
        rings.append(tuple(ring))
    return ConstantPolygon(tuple(rings))


def contains_constant(poly: ConstantPolygon, point) -> Column:
    """Strict containment in a constant polygon, unrolled into plain
    comparisons with literal coefficients: no lambdas, so the predicate stays
    in whole-stage code generation, and the envelope bounds are top-level
    conjuncts that Parquet can use.  A null point gives null."""
    p = _col(point)
    px, py = p.getField("x"), p.getField("y")
    if poly.empty:
        return F.when(p.isNotNull(), F.lit(False))
    xmin, ymin, xmax, ymax = poly.bounds
    envelope = (px > F.lit(xmin)) & (px < F.lit(xmax)) & (py > F.lit(ymin)) & (py < F.lit(ymax))
    if poly.is_rectangle():
        return envelope
    on_edge = F.lit(False)
    crossings = F.lit(0)
    for ring in poly.rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            c = F.lit(bx - ax) * (py - F.lit(ay)) - F.lit(by - ay) * (px - F.lit(ax))
            on = (
                (c == 0)
                & (px >= F.lit(min(ax, bx))) & (px <= F.lit(max(ax, bx)))
                & (py >= F.lit(min(ay, by))) & (py <= F.lit(max(ay, by)))
            )
            on_edge = on_edge | on
            if ay != by:
                straddles = (py >= F.lit(min(ay, by))) & (py < F.lit(max(ay, by)))
                right = (c > 0) if by > ay else (c < 0)
                crossings = crossings + F.when(straddles & right, 1).otherwise(0)
    return envelope & ~on_edge & (crossings % 2 == 1)


# ---------------------------------------------------------------- text output


def _bind(value: Column, body) -> Column:
    """Evaluate ``body`` on ``value`` computed once (a one-element transform),
    so a long text rewrite does not copy its input expression at every use."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _expand_exponent(sci: Column) -> Column:
    # sci is unsigned "d.dddE[-]n", Spark's notation outside [1e-3, 1e7)
    def with_parts(parts: Column) -> Column:
        def with_digits(digits: Column) -> Column:
            e = parts.getItem(1).cast("int")
            n = F.length(digits)
            return (
                F.when(e < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits))
                .when(e >= n - 1, F.concat(digits, F.repeat(F.lit("0"), e - n + 1)))
                .otherwise(F.concat(F.substring(digits, 1, e + 1), F.lit("."), F.substring(digits, e + 2, 1 << 30)))
            )

        return _bind(F.regexp_replace(parts.getItem(0), r"\.", ""), with_digits)

    return _bind(F.split(sci, "E"), with_parts)


def number_text(v) -> Column:
    """Shortest plain decimal text of a double: no exponent, no trailing zeros,
    no ``.0``; zero is ``0``.  Spark's double-to-text cast gives the shortest
    digits, in scientific notation outside [1e-3, 1e7); this rewrites that
    notation as plain digits with string functions."""

    def render(s: Column) -> Column:
        neg = s.startswith("-")
        body = F.regexp_replace(s, "^-", "")
        plain = F.when(body.contains("E"), _expand_exponent(body)).otherwise(body)

        def finish(p: Column) -> Column:
            trimmed = F.when(p.contains("."), F.regexp_replace(p, r"\.?0+$", "")).otherwise(p)
            return F.when(neg & (trimmed != "0"), F.concat(F.lit("-"), trimmed)).otherwise(trimmed)

        return _bind(plain, finish)

    value = _col(v).cast("double")
    return F.when(value.isNotNull(), _bind(value.cast("string"), render))


def _coords_text(p: Column) -> Column:
    return F.concat(number_text(p.getField("x")), F.lit(" "), number_text(p.getField("y")))


def point_wkt(point) -> Column:
    """``POINT (x y)`` text of a point; null for a null point."""
    p = _col(point)
    return F.when(p.isNotNull(), F.concat(F.lit("POINT ("), _coords_text(p), F.lit(")")))


def polygon_wkt(polygon) -> Column:
    """``POLYGON ((x y, ...), (...))`` text of a polygon, ``POLYGON EMPTY`` for
    the empty one; null for a null polygon."""
    poly = _col(polygon)
    rings = poly.getField("rings")
    ring_texts = F.transform(
        rings, lambda r: F.concat(F.lit("("), F.array_join(F.transform(r, _coords_text), ", "), F.lit(")"))
    )
    return (
        F.when(poly.isNull(), F.lit(None).cast("string"))
        .when(F.size(rings) == 0, F.lit("POLYGON EMPTY"))
        .otherwise(F.concat(F.lit("POLYGON ("), F.array_join(ring_texts, ", "), F.lit(")")))
    )
