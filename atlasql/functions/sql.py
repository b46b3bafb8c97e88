"""Spatial functions for Spark SQL, and a runner for spatial SQL text.

``register_spatial_functions`` defines four SQL functions in the session:

* ``st_makePoint(x, y)``: a point from two coordinates (numbers or text);
  null when either is null, not a number, NaN or infinite.
* ``st_polygonFromText(wkt)``: a polygon decoded from well-known text.
* ``st_makeBBox(xmin, ymin, xmax, ymax)``: a rectangle polygon.
* ``st_contains(polygon, point)``: strict containment.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN expr``), not
Python UDFs: Catalyst inlines their bodies into the plan, folds them when the
arguments are literals, and pushes the envelope comparisons of
``st_contains`` into the Parquet scan.  The bodies compute what the column
functions of :mod:`atlasql.functions.geometry` compute.

Catalyst does not fold the decoding of polygon text, as it runs functions over
arrays.  ``spatial_sql`` therefore decodes each polygon that stands in the SQL
text once, into a session variable, so its bounds reach the scan too.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from atlasql.functions.geometry import DECIMAL_RE, EMPTY_POLYGON_RE, KEYWORD_RE, PAIR_RE, SKELETON_RE

POINT_SQL_TYPE = "STRUCT<x: DOUBLE, y: DOUBLE>"
POLYGON_SQL_TYPE = (
    "STRUCT<xmin: DOUBLE, ymin: DOUBLE, xmax: DOUBLE, ymax: DOUBLE, rings: ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>"
)


def _lit(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _finite(v: str) -> str:
    return f"({v} IS NOT NULL AND NOT isnan({v}) AND abs({v}) < double('infinity'))"


def _number(v: str) -> str:
    t = f"trim(CAST({v} AS STRING))"
    return f"(CASE WHEN {t} RLIKE {_lit(DECIMAL_RE)} THEN try_cast({t} AS DOUBLE) END)"


# cross product of an edge (e.a -> e.b) with the vector from e.a to the point p
_CROSS = "((e.b.x - e.a.x) * (p.y - e.a.y) - (e.b.y - e.a.y) * (p.x - e.a.x))"

FUNCTIONS = {
    "_st_number": (
        "v STRING",
        "DOUBLE",
        f"CASE WHEN {_finite(_number('v'))} THEN {_number('v')} END",
    ),
    "st_makePoint": (
        "x STRING, y STRING",
        POINT_SQL_TYPE,
        "CASE WHEN _st_number(x) IS NOT NULL AND _st_number(y) IS NOT NULL "
        "THEN named_struct('x', _st_number(x), 'y', _st_number(y)) END",
    ),
    "_st_rings": (
        "wkt STRING",
        "ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>",
        "transform(regexp_extract_all(wkt, " + _lit(r"\(([^()]*)\)") + ", 1), "
        "r -> transform(split(trim(r), " + _lit(r"\s*,\s*") + "), "
        "p -> named_struct('x', try_cast(get(split(trim(p), " + _lit(r"\s+") + "), 0) AS DOUBLE), "
        "'y', try_cast(get(split(trim(p), " + _lit(r"\s+") + "), 1) AS DOUBLE))))",
    ),
    "_st_skeleton": (
        "wkt STRING",
        "STRING",
        f"regexp_replace(regexp_replace(upper(wkt), {_lit(PAIR_RE)}, '#'), {_lit(r'\s+')}, '')",
    ),
    "_st_wellFormed": (
        "wkt STRING",
        "BOOLEAN",
        f"wkt RLIKE {_lit(KEYWORD_RE)} AND NOT contains(wkt, '#') "
        f"AND _st_skeleton(wkt) RLIKE {_lit(SKELETON_RE)} AND NOT contains(_st_skeleton(wkt), '##') "
        "AND NOT contains(_st_skeleton(wkt), ',,') AND NOT contains(_st_skeleton(wkt), ',)')",
    ),
    "_st_polygonFromRings": (
        "rings ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>",
        POLYGON_SQL_TYPE,
        "named_struct("
        "'xmin', array_min(flatten(transform(rings, r -> transform(r, p -> p.x)))), "
        "'ymin', array_min(flatten(transform(rings, r -> transform(r, p -> p.y)))), "
        "'xmax', array_max(flatten(transform(rings, r -> transform(r, p -> p.x)))), "
        "'ymax', array_max(flatten(transform(rings, r -> transform(r, p -> p.y)))), "
        "'rings', rings)",
    ),
    "st_polygonFromText": (
        "wkt STRING",
        POLYGON_SQL_TYPE,
        f"CASE WHEN wkt RLIKE {_lit(EMPTY_POLYGON_RE)} "
        "THEN _st_polygonFromRings(CAST(array() AS ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>)) "
        "WHEN _st_wellFormed(wkt) AND forall(_st_rings(wkt), r -> size(r) >= 4 "
        "AND r[0].x = r[size(r) - 1].x AND r[0].y = r[size(r) - 1].y "
        f"AND forall(r, p -> {_finite('p.x')} AND {_finite('p.y')})) "
        "THEN _st_polygonFromRings(_st_rings(wkt)) END",
    ),
    "st_makeBBox": (
        "xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE",
        POLYGON_SQL_TYPE,
        "CASE WHEN xmin IS NOT NULL AND ymin IS NOT NULL AND xmax IS NOT NULL AND ymax IS NOT NULL "
        "AND NOT isnan(xmin) AND NOT isnan(ymin) AND NOT isnan(xmax) AND NOT isnan(ymax) "
        "AND xmin <= xmax AND ymin <= ymax THEN named_struct('xmin', xmin, 'ymin', ymin, 'xmax', xmax, 'ymax', ymax, "
        "'rings', array(array(named_struct('x', xmin, 'y', ymin), named_struct('x', xmin, 'y', ymax), "
        "named_struct('x', xmax, 'y', ymax), named_struct('x', xmax, 'y', ymin), named_struct('x', xmin, 'y', ymin)))) END",
    ),
    "st_contains": (
        f"g {POLYGON_SQL_TYPE}, p {POINT_SQL_TYPE}",
        "BOOLEAN",
        "p.x > g.xmin AND p.x < g.xmax AND p.y > g.ymin AND p.y < g.ymax "
        "AND aggregate("
        "g.rings, "
        "named_struct('on', false, 'odd', false), "
        "(acc, r) -> aggregate("
        "transform(sequence(1, size(r) - 1), i -> named_struct('a', r[i - 1], 'b', r[i])), "
        "acc, "
        "(s, e) -> named_struct("
        "'on', s.on OR (" + _CROSS + " = 0 "
        "AND p.x >= least(e.a.x, e.b.x) AND p.x <= greatest(e.a.x, e.b.x) "
        "AND p.y >= least(e.a.y, e.b.y) AND p.y <= greatest(e.a.y, e.b.y)), "
        "'odd', s.odd != ((e.a.y > p.y) != (e.b.y > p.y) AND (" + _CROSS + " > 0) = (e.b.y > e.a.y)))), "
        "w -> CASE WHEN p IS NULL THEN NULL ELSE w.odd AND NOT w.on END)",
    ),
}


def register_spatial_functions(spark: SparkSession) -> None:
    """Define the spatial SQL functions in the session (idempotent)."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


# A polygon decoded from constant text, or what may hold such text without calling
# the function: a string, a quoted name or a comment.
_CONSTANT_POLYGON_RE = re.compile(
    r"""\bst_polygonFromText\s*\(\s*(?P<text>'[^'\\]*'|"[^"\\]*")\s*\)"""
    r"""|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/""",
    re.IGNORECASE | re.DOTALL,
)


def with_constant_polygons(spark: SparkSession, sql: str) -> str:
    """``sql`` with each polygon decoded from constant text replaced by a
    session variable that holds it.  Equal texts share a variable."""

    def stored(match: re.Match) -> str:
        text = match["text"]
        if text is None:
            return match[0]
        name = "st_polygon_" + hashlib.sha256(text.encode("utf-8")).hexdigest()[:32]
        spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {POLYGON_SQL_TYPE}")
        spark.sql(f"SET VARIABLE {name} = (SELECT st_polygonFromText({text}))")
        return f"system.session.{name}"

    return _CONSTANT_POLYGON_RE.sub(stored, sql)


def spatial_sql(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL text over the given DataFrames, each registered as a
    temporary view under its keyword name, with the spatial functions
    available."""
    register_spatial_functions(spark)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(with_constant_polygons(spark, sql))
