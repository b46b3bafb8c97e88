"""Geohash cells, containment, day labels and geometry text on hand-built rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from atlasql.functions import geohash as gh
from atlasql.functions.geometry import (
    contains_constant,
    make_box,
    make_point,
    number_text,
    parse_constant_polygon,
    point_wkt,
    polygon_contains,
    polygon_from_text,
    polygon_wkt,
    with_polygon,
)
from atlasql.functions.timefmt import day_text

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def bisect_cell(lon, lat, bits):
    """Plain bisection, one bit at a time, longitude first."""
    lo_x, hi_x, lo_y, hi_y = -180.0, 180.0, -90.0, 90.0
    cell = 0
    for i in range(bits):
        if i % 2 == 0:
            mid = (lo_x + hi_x) / 2
            bit = 1 if lon >= mid else 0
            lo_x, hi_x = (mid, hi_x) if bit else (lo_x, mid)
        else:
            mid = (lo_y + hi_y) / 2
            bit = 1 if lat >= mid else 0
            lo_y, hi_y = (mid, hi_y) if bit else (lo_y, mid)
        cell = (cell << 1) | bit
    return cell


def text_of(cell, bits):
    chars = -(-bits // 5)
    padded = cell << (5 * chars - bits)
    return "".join(ALPHABET[(padded >> (5 * (chars - 1 - i))) & 31] for i in range(chars))


VECTORS = [
    (35.0, -80.0, 9, 261, "hb"),
    (35.0, -80.0, 25, 17148250, "hcbbu"),
    (-80.0, 35.0, 25, 13260453, "dnpp5"),
    (-79.5, 35.5, 25, 13261950, "dnr3y"),
    (2.0, 1.0, 25, 25167481, "s01mt"),
    (0.0, 0.0, 25, 25165824, "s0000"),
    (180.0, 90.0, 25, 33554431, "zzzzz"),
    (-180.0, -90.0, 25, 0, "00000"),
    (-5.6, 42.6, 25, 14672002, "ezs42"),
    (10.40744, 57.64911, 55, 29438044021676913, "u4pruydqqvj"),
]


def test_geohash_vectors(spark):
    df = spark.createDataFrame([(a, b) for a, b, *_ in VECTORS], "lon double, lat double")
    for lon, lat, bits, cell, text in VECTORS:
        row = df.where((F.col("lon") == lon) & (F.col("lat") == lat)).select(
            gh.cell_from_lonlat("lon", "lat", bits).alias("c")
        ).select("c", gh.geohash_text("c", bits).alias("t")).first()
        assert (row.c, row.t) == (cell, text)


def test_geohash_matches_bisection_on_odd_points(spark):
    pts = [(-1e-20, -1e-20), (179.99999999, 89.9999999), (-179.9999, 0.0), (0.1, -0.1), (-79.3125, 35.4375)]
    pts += [(-180 + i * 0.7371, -90 + i * 0.3687) for i in range(480)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    for bits in (1, 9, 20, 25, 40, 60):
        got = df.select("lon", "lat", gh.cell_from_lonlat("lon", "lat", bits).alias("c")).select(
            "lon", "lat", "c", gh.geohash_text("c", bits).alias("t")
        ).collect()
        for r in got:
            want = bisect_cell(r.lon, r.lat, bits)
            assert r.c == want, (r.lon, r.lat, bits)
            assert r.t == text_of(want, bits)


def test_bad_points_have_no_cell(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0), (181.0, 0.0), (0.0, -90.5)], "lon double, lat double")
    assert all(r.c is None for r in df.select(gh.cell_from_lonlat("lon", "lat", 25).alias("c")).collect())


def test_cell_centre_round_trips(spark):
    df = spark.createDataFrame([(-79.5, 35.5), (10.1, -33.3)], "lon double, lat double")
    out = df.select(gh.cell_from_lonlat("lon", "lat", 20).alias("c")).select(
        "c", gh.cell_center_lon("c", 20).alias("x"), gh.cell_center_lat("c", 20).alias("y")
    ).select("c", gh.cell_from_lonlat("x", "y", 20).alias("c2")).collect()
    assert all(r.c == r.c2 for r in out)


CONTAINMENT = [
    ("POLYGON((0 0, 0 90, 90 90, 90 0, 0 0))", [(2, 1)], [(0, 45), (90, 90), (91, 1)]),
    ("POLYGON((0 0,1 0,2 2,0 0))", [(1, 0.5)], [(1, 1), (0, 0), (2, 1)]),
    ("POLYGON((0 0,4 0,4 4,0 4,0 0),(1 1,3 1,3 3,1 3,1 1))", [(0.5, 0.5)], [(2, 2), (1, 2)]),
]


@pytest.mark.parametrize("wkt,inside,outside", CONTAINMENT)
def test_containment_vectors(spark, wkt, inside, outside):
    pts = [(float(x), float(y), True) for x, y in inside] + [(float(x), float(y), False) for x, y in outside]
    df = spark.createDataFrame(pts, "x double, y double, want boolean").withColumn("p", make_point("x", "y"))
    poly = polygon_from_text(F.lit(wkt))
    got = df.select("want", polygon_contains(poly, "p").alias("a"), contains_constant(parse_constant_polygon(wkt), F.col("p")).alias("b"))
    for r in got.collect():
        assert r.a == r.want and r.b == r.want


def test_polygon_text_rules(spark):
    rows = [
        ("POLYGON((0 0,1 0,2 2))", None),
        ("POLYGON((0 0,1 1,0 0))", None),
        ("POINT(1 2)", None),
        ("", None),
        (None, None),
        ("POLYGON((0 0,1 0,2 2,0 0)) trailing", None),
        ("polygon empty", "POLYGON EMPTY"),
        ("Polygon((-8.0E1 3.5e1,-7.9e1 3.5E1,-7.9E1 3.6e1,-8.0e1 3.6E1,-8.0E1 3.5e1))", "POLYGON ((-80 35, -79 35, -79 36, -80 36, -80 35))"),
        ("POLYGON ((0.00001 0, 1 0, 2 2, 0.00001 0))", "POLYGON ((0.00001 0, 1 0, 2 2, 0.00001 0))"),
    ]
    df = with_polygon(spark.createDataFrame(rows, "t string, want string"), "t")
    for r in df.select("want", polygon_wkt("polygon").alias("w")).collect():
        assert r.w == r.want


def test_long_polygon_text_decodes(spark):
    # a made-up ring of 900 vertices around the origin
    import math

    ring = [(round(10 * math.cos(2 * math.pi * i / 899), 6), round(10 * math.sin(2 * math.pi * i / 899), 6)) for i in range(899)]
    ring.append(ring[0])
    wkt = "POLYGON((" + ",".join(f"{x} {y}" for x, y in ring) + "))"
    df = with_polygon(spark.createDataFrame([(wkt,)], "t string"), "t")
    r = df.select(F.size(F.col("polygon.rings")[0]).alias("n"), polygon_contains("polygon", F.struct(F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))).alias("c")).first()
    assert r.n == 900 and r.c is True


def test_points_from_text(spark):
    rows = [(" 134.5 ", "-29.125 ", (134.5, -29.125)), ("7.762500e+01", "5.075000e+01", (77.625, 50.75)), ("x", "1", None), ("1", "NaN", None), ("Infinity", "1", None), ("1", "1e400", None), (" ", "1", None), (None, "1", None)]
    df = spark.createDataFrame(rows, "lon string, lat string, want struct<x: double, y: double>")
    for r in df.select("want", make_point("lon", "lat").alias("p")).collect():
        assert (r.p is None and r.want is None) or (tuple(r.p) == tuple(r.want))


def test_number_text(spark):
    values = [0.00001, 3.4, 2.0, -0.0, 1e21, 123.456, -33.84206173905128, -1.5e-7, 1e7, 0.001, 100.0, 5e-324]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", number_text("v").alias("t")).collect():
        assert "e" not in r.t.lower() and float(r.t) == r.v
        assert not re.search(r"\.\d*0$", r.t) and not r.t.endswith(".")
    assert df.where(F.col("v") == 0).select(number_text("v")).first()[0] == "0"


def test_point_and_box_text(spark):
    df = spark.createDataFrame([(3.4, 5.6)], "x double, y double")
    assert df.select(point_wkt(make_point("x", "y"))).first()[0] == "POINT (3.4 5.6)"
    boxes = spark.createDataFrame([(-80.0, 35.0, -79.0, 36.0), (-79.0, 35.0, -80.0, 36.0), (1.0, 1.0, 1.0, 2.0), (None, 1.0, 2.0, 2.0)], "a double, b double, c double, d double")
    got = [r[0] for r in boxes.select(polygon_wkt(make_box("a", "b", "c", "d"))).collect()]
    assert got == ["POLYGON ((-80 35, -80 36, -79 36, -79 35, -80 35))", None, "POLYGON ((1 1, 1 2, 1 2, 1 1, 1 1))", None]


def test_day_labels_ignore_session_zone(spark):
    rows = ["2018-01-20T00:00:00Z", "2018-01-20T00:00:00.001Z", "2018-01-20T20:00:00Z", "2019-01-31T11:59:59.999Z", None]
    df = spark.createDataFrame([(r,) for r in rows], "s string").select(F.col("s").cast("timestamp").alias("t"))
    got = [(r.u, r.l) for r in df.select(day_text("t").alias("u"), day_text("t", "Asia/Shanghai").alias("l")).collect()]
    assert got == [("20180120", "20180120"), ("20180120", "20180120"), ("20180120", "20180121"), ("20190131", "20190131"), (None, None)]


def test_tagging_operators_keep_columns(spark):
    from atlasql.operators import tagging

    df = spark.createDataFrame([("a", "-79.5", "35.5", "POLYGON((0 0,1 0,2 2,0 0))")], "name string, lon string, lat string, wkt string")
    out = tagging.make_points(df, "lon", "lat")
    out = tagging.polygons_from_text(out, "wkt")
    out = tagging.tag_geohash(out, 25, geom="point")
    out = tagging.geometry_to_text(tagging.geometry_to_text(out, "point"), "polygon")
    r = out.first()
    assert r.name == "a" and r.cell == 13261950 and r.geohash == "dnr3y"
    assert r.point_wkt == "POINT (-79.5 35.5)" and r.polygon_wkt == "POLYGON ((0 0, 1 0, 2 2, 0 0))"


def test_broken_polygon_text_is_null_in_both_forms(spark):
    from atlasql.functions.geometry import polygon_from_text
    from atlasql.functions.sql import spatial_sql

    broken = ["POLYGON((0 0,1 0,p,0 0))", "POLY GON((0 0,1 0,1 1,0 0))", "POLYGON((0 0,1 0,#,0 0))", "POLYGON((0 0,1,1 1,0 0))", "POLYGON((0 0 0,1 0 0,1 1 0,0 0 0))"]
    rows = spark.createDataFrame([(t,) for t in [*broken, "polygon ((0 0, 1 0, 1 1, 0 0))"]], "t string")
    column = [r[0] is None for r in rows.select(polygon_from_text("t")).collect()]
    assert column == [r[0] is None for r in spatial_sql(spark, "SELECT st_polygonFromText(t) FROM rows", rows=rows).collect()]
    assert column == [True] * len(broken) + [False]
