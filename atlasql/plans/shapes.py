"""Jobs that build geometries from delimited shape rows and saved windows.

A shape row carries a label, a free-text point that is never parsed, a
polygon as well-known text, and its own point as latitude and longitude text.
All decoding is built-in string and array expressions, row by row inside the
scan's stage; nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasql.constants import SQUARE_BOX
from atlasql.functions.geometry import make_box, make_point, point_wkt, polygon_contains, polygon_wkt, with_polygon
from atlasql.operators.selection import box_contains_predicate
from atlasql.operators.sizing import spread_for_cpu
from atlasql.sources.catalog import load_table, table_path
from atlasql.sources.delimited import SHAPE_ROW_SCHEMA, read_delimited, read_shape_rows

SHAPE_COLUMNS = ["name", "point_text", "polygon_text", "latitude", "longitude"]


def with_geometry(df: DataFrame, wkt: str = "polygon_text", lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Keep every column and add ``polygon`` (decoded from ``wkt``) and
    ``point`` (built from ``lon`` and ``lat``)."""
    return with_polygon(df, wkt, "polygon").withColumn("point", make_point(lon, lat))


def shape_rows_to_geometry(spark: SparkSession, catalog: str) -> DataFrame:
    """Shape rows read with their declared text schema, plus point and polygon."""
    rows = spread_for_cpu(read_shape_rows(spark, table_path(spark, catalog, "shape_rows")))
    return with_geometry(rows).select(*SHAPE_COLUMNS, "point", "polygon")


def geometry_to_wkt(spark: SparkSession, catalog: str) -> DataFrame:
    """Shape rows with their point and polygon rendered as well-known text."""
    geo = shape_rows_to_geometry(spark, catalog)
    return geo.select(*SHAPE_COLUMNS, point_wkt("point").alias("point_wkt"), polygon_wkt("polygon").alias("polygon_wkt"))


def polygon_text_rejects(spark: SparkSession, catalog: str) -> DataFrame:
    """Polygon texts that do not decode, with the number of rows carrying each."""
    geo = shape_rows_to_geometry(spark, catalog)
    return geo.where(F.col("polygon").isNull()).groupBy("polygon_text").agg(F.count(F.lit(1)).alias("n"))


def shape_contains_own_point(spark: SparkSession, catalog: str) -> DataFrame:
    """Whether each row's polygon strictly contains the row's own point."""
    geo = shape_rows_to_geometry(spark, catalog)
    return geo.select(*SHAPE_COLUMNS, polygon_contains("polygon", "point").alias("contains"))


def shape_rows_in_square(spark: SparkSession, catalog: str) -> DataFrame:
    """Rows whose point lies strictly inside the box (0, 0, 90, 90).  The
    point is built once in a projection and the predicate reads it."""
    rows = read_shape_rows(spark, table_path(spark, catalog, "shape_rows"))
    with_point = rows.withColumn("point", make_point("longitude", "latitude"))
    return with_point.where(box_contains_predicate(SQUARE_BOX, "point"))


def delimited_rows_in_square(spark: SparkSession, path: str) -> DataFrame:
    """Rows of dash-separated text files (quoted values, doubled quotes) whose
    point lies strictly inside the box (0, 0, 90, 90), with their geometries."""
    rows = read_delimited(spark, path, SHAPE_ROW_SCHEMA, sep="-", escape='"')
    inside = rows.withColumn("point", make_point("longitude", "latitude")).where(box_contains_predicate(SQUARE_BOX, "point"))
    return with_polygon(inside, "polygon_text", "polygon").select(*SHAPE_COLUMNS, "point", "polygon")


SHAPE_ROWS_IN_SQUARE_SQL = """
SELECT name, point_text, polygon_text, latitude, longitude, {'x': x, 'y': y} AS point FROM (
  SELECT *, CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS x,
            CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS y
  FROM shape_rows)
WHERE isfinite(x) AND isfinite(y) AND x > 0 AND x < 90 AND y > 0 AND y < 90
"""


def window_boxes(spark: SparkSession, catalog: str) -> DataFrame:
    """The rectangle polygon of each saved window and its text."""
    w = load_table(spark, catalog, "watch_windows")
    boxes = w.select("window_id", make_box("xmin", "ymin", "xmax", "ymax").alias("box"))
    return boxes.select("window_id", "box", polygon_wkt("box").alias("box_wkt"))


def quadrant_sql_sample(spark: SparkSession, catalog: str, n: int = 10) -> DataFrame:
    """Through spatial SQL text: up to ``n`` whole features whose point lies
    strictly inside the box (0, 0, 180, 90)."""
    from atlasql.functions.sql import spatial_sql
    from atlasql.sources.catalog import load_features

    sql = f"SELECT * FROM features WHERE st_contains(st_makeBBox(0.0, 0.0, 180.0, 90.0), geom) LIMIT {int(n)}"
    return spatial_sql(spark, sql, features=load_features(spark, catalog))


def _shape_rows_sql() -> str:
    from atlasql.plans import sqltext as q

    return (
        "SELECT *, " + q.decimal("longitude") + " AS x, " + q.decimal("latitude") + " AS y, "
        + q.decoded_rings("polygon_text") + " AS rings FROM shape_rows"
    )


def _bounds_sql(rings: str) -> str:
    def agg(fn: str, field: str) -> str:
        return f"{fn}(flatten(list_transform({rings}, lambda r: list_transform(r, lambda p: p.{field}))))"

    return (
        f"{{'xmin': {agg('list_min', 'x')}, 'ymin': {agg('list_min', 'y')}, "
        f"'xmax': {agg('list_max', 'x')}, 'ymax': {agg('list_max', 'y')}, 'rings': {rings}}}"
    )


SHAPE_ROWS_TO_GEOMETRY_SQL = (
    "SELECT name, point_text, polygon_text, latitude, longitude, "
    "CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN {'x': x, 'y': y} END AS point, "
    f"CASE WHEN rings IS NOT NULL THEN {_bounds_sql('rings')} END AS polygon FROM ({_shape_rows_sql()})"
)


def _contains_sql() -> str:
    from atlasql.plans import sqltext as q

    return (
        "SELECT name, point_text, polygon_text, latitude, longitude, "
        f"CASE WHEN x IS NULL OR y IS NULL THEN NULL ELSE {q.contains('rings', 'x', 'y')} END AS contains "
        f"FROM ({_shape_rows_sql()})"
    )


SHAPE_CONTAINS_OWN_POINT_SQL = _contains_sql()

POLYGON_TEXT_REJECTS_SQL = f"SELECT polygon_text, count(*) AS n FROM ({_shape_rows_sql()}) WHERE rings IS NULL GROUP BY 1"


def _wkt_sql() -> str:
    from atlasql.plans import sqltext as q

    point = "CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN {'x': x, 'y': y} END"
    return (
        "SELECT name, point_text, polygon_text, latitude, longitude, "
        f"{q.point_text('pt')} AS point_wkt, {q.polygon_text('rings')} AS polygon_wkt "
        f"FROM (SELECT *, {point} AS pt FROM ({_shape_rows_sql()}))"
    )


def _boxes_sql() -> str:
    from atlasql.plans import sqltext as q

    ok = (
        "xmin IS NOT NULL AND ymin IS NOT NULL AND xmax IS NOT NULL AND ymax IS NOT NULL "
        "AND NOT isnan(xmin) AND NOT isnan(ymin) AND NOT isnan(xmax) AND NOT isnan(ymax) AND xmin <= xmax AND ymin <= ymax"
    )
    ring = (
        "[[{'x': xmin, 'y': ymin}, {'x': xmin, 'y': ymax}, {'x': xmax, 'y': ymax}, "
        "{'x': xmax, 'y': ymin}, {'x': xmin, 'y': ymin}]]"
    )
    return (
        "SELECT window_id, CASE WHEN ok THEN {'xmin': xmin, 'ymin': ymin, 'xmax': xmax, 'ymax': ymax, 'rings': rings} END AS box, "
        f"CASE WHEN ok THEN {q.polygon_text('rings')} END AS box_wkt "
        f"FROM (SELECT *, {ok} AS ok, {ring} AS rings FROM watch_windows)"
    )


GEOMETRY_TO_WKT_SQL = _wkt_sql()
WINDOW_BOXES_SQL = _boxes_sql()
