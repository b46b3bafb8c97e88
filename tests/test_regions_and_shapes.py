"""Polygon and window matching, and shape rows, against brute force."""

from __future__ import annotations

import math
import random

import duckdb
from pyspark.sql import functions as F

from atlasql.operators import spatial_join as sj
from atlasql.plans import regions, shapes
from tests import brute
from tests.compare import assert_same, duck


def _areas(sf):
    con = duckdb.connect()
    return con.execute(f"SELECT area_id, area_name, wkt FROM '{sf}/areas.parquet'").fetchall()


def _points(sf, cols="fid, geom.x, geom.y"):
    con = duckdb.connect()
    return con.execute(f"SELECT {cols} FROM '{sf}/geo_events.parquet' WHERE geom IS NOT NULL").fetchall()


def test_events_in_areas_brute_force(spark, sf_small):
    areas = [(aid, brute.parse_polygon(w)) for aid, _, w in _areas(sf_small)]
    want = {
        (aid, fid)
        for aid, rings in areas
        if rings is not None
        for fid, x, y in _points(sf_small)
        if brute.contains(rings, x, y)
    }
    got = {tuple(r) for r in regions.events_in_areas(spark, sf_small).collect()}
    assert got == want and len(got) > 0


def test_area_counts_law_and_both_joins(spark, sf_small):
    counts = {r.area_id: r.n for r in regions.area_counts(spark, sf_small).collect()}
    usable = {aid for aid, _, w in _areas(sf_small) if brute.parse_polygon(w) is not None}
    assert set(counts) == usable
    from atlasql.sources.catalog import load_features

    feats = load_features(spark, sf_small).select("fid", "geom")
    polys = regions.usable_areas(spark, sf_small).select("area_id", "polygon")
    fast = {tuple(r) for r in sj.join_polygons(feats, polys, "area_id").select("area_id", "fid").collect()}
    shuffled = {tuple(r) for r in sj.join_polygons(feats, polys, "area_id", broadcast_bytes=0).select("area_id", "fid").collect()}
    assert fast == shuffled
    assert sum(counts.values()) == len(fast)


def test_covers_of_odd_polygons_hold_what_the_plain_test_holds(spark):
    """Stars, combs, rings and triangles from a street to the globe and beyond,
    with points on vertices, edges and cell borders."""
    rng = random.Random(7)
    shapes_, pts = [], [(x, y) for x in (-180.0, -90.0, 0.0, 45.0, 180.0) for y in (-90.0, -45.0, 0.0, 90.0)]
    for i in range(60):
        x, y, size, n = rng.uniform(-170, 170), rng.uniform(-80, 80), 10 ** rng.uniform(-4, 2.5), rng.choice([3, 4, 9, 60, 700])
        if i % 5 == 0:
            x, y, size = round(x / 45) * 45.0, round(y / 45) * 45.0, 45.0
        turn = [2 * math.pi * k / n for k in range(n)]
        far = [size * rng.choice([1.0, rng.uniform(0.1, 1)]) for _ in turn]
        rings = [[(x + r * math.cos(t), y + r * math.sin(t)) for t, r in zip(turn, far)]]
        if i % 3 == 0:
            rings.append([(x + 0.05 * size * a, y + 0.05 * size * b) for a, b in ((-1, -1), (1, -1), (1, 1), (-1, 1))])
        if i % 5 == 0:
            rings[0] = [(x, y), (x + size, y), (x + size, y + size), (x, y + size)]
        rings = [[*r, r[0]] for r in rings]
        shapes_.append((i, {"rings": [[{"x": a, "y": b} for a, b in r] for r in rings]}, rings))
        for r in rings:
            for (ax, ay), (bx, by) in rng.sample(list(zip(r, r[1:])), min(4, len(r) - 1)):
                pts += [(ax, ay), ((ax + bx) / 2, (ay + by) / 2), (ax - 0.1 * size, ay), (rng.uniform(ax, bx), rng.uniform(ay, by))]
        pts += [(x + size * rng.uniform(-1, 1), y + size * rng.uniform(-1, 1)) for _ in range(30)]
    pts = [(a, b) for a, b in pts if -180 <= a <= 180 and -90 <= b <= 90]
    polygons = spark.createDataFrame(
        [(i, p) for i, p, _ in shapes_] + [(99, None), (98, {"rings": []})],
        "id int, polygon struct<rings: array<array<struct<x: double, y: double>>>>",
    )
    points = spark.createDataFrame([(k, {"x": a, "y": b}) for k, (a, b) in enumerate(pts)] + [(-1, None)], "fid int, geom struct<x: double, y: double>")
    want = {(i, k) for i, _, rings in shapes_ for k, (a, b) in enumerate(pts) if brute.contains(rings, a, b)}
    for limit in (sj.DEFAULT_BROADCAST_BYTES, 0):
        got = sj.join_polygons(points, polygons, "id", broadcast_bytes=limit).select("id", "fid").collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_boxes_of_all_sizes_meet_their_points(spark):
    """Boxes from a street to the globe, some over the globe's edges, cover few
    cells each and find the points that a plain comparison finds."""
    rng = random.Random(5)
    pts = [(i, {"x": rng.uniform(-180, 180), "y": rng.uniform(-90, 90)}) for i in range(400)] + [(400, None)]
    boxes = [(0, -180.0, -90.0, 180.0, 90.0), (1, -200.0, -95.0, -179.0, -80.0), (2, 170.0, 80.0, 180.0, 90.0)]
    for i in range(3, 120):
        x, y = pts[i][1]["x"], pts[i][1]["y"]
        w, h = 10 ** rng.uniform(-5, 2), 10 ** rng.uniform(-5, 2)
        boxes.append((i, x - w, y - h, x + w * rng.random(), y + h * rng.random()))
    boxes.append((120, None, 0.0, 1.0, 1.0))
    points = spark.createDataFrame(pts, "fid int, geom struct<x: double, y: double>")
    regions_ = spark.createDataFrame(boxes, "box int, xmin double, ymin double, xmax double, ymax double")
    inside = lambda p: p.x.between(F.col("xmin"), F.col("xmax")) & p.y.between(F.col("ymin"), F.col("ymax"))
    want = {
        (b, f) for b, x0, y0, x1, y1 in boxes[:-1] for f, p in pts[:-1] if x0 <= p["x"] <= x1 and y0 <= p["y"] <= y1
    }
    for limit in (sj.DEFAULT_BROADCAST_BYTES, 0):
        got = sj.join_regions(points, regions_, inside, broadcast_bytes=limit).select("box", "fid").collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_windows_match_sql(spark, sf_mid):
    con = duck(sf_mid)
    assert_same(regions.window_counts(spark, sf_mid), con, regions.WINDOW_COUNTS_SQL)
    assert_same(regions.window_matches(spark, sf_mid), con, regions.WINDOW_MATCHES_SQL)


def test_shape_rows_brute_force(spark, sf_mid):
    geo = shapes.shape_rows_to_geometry(spark, sf_mid).collect()
    assert len(geo) == duckdb.connect().execute(f"SELECT count(*) FROM '{sf_mid}/shape_rows.parquet'").fetchall()[0][0]
    for r in geo:
        rings = brute.parse_polygon(r.polygon_text)
        if rings is None:
            assert r.polygon is None, r.polygon_text
        else:
            assert [[(p.x, p.y) for p in ring] for ring in r.polygon.rings] == rings
        x, y = brute.parse_number(r.longitude), brute.parse_number(r.latitude)
        if x is None or y is None:
            assert r.point is None
        else:
            assert (r.point.x, r.point.y) == (x, y)
    for r in shapes.shape_contains_own_point(spark, sf_mid).collect():
        rings = brute.parse_polygon(r.polygon_text)
        x, y = brute.parse_number(r.longitude), brute.parse_number(r.latitude)
        want = None if rings is None or x is None or y is None else brute.contains(rings, x, y)
        assert r.contains == want


def test_wkt_round_trip_and_rejects(spark, sf_mid):
    from pyspark.sql import functions as F

    from atlasql.functions.geometry import with_polygon

    wkt = shapes.geometry_to_wkt(spark, sf_mid).where(F.col("polygon_wkt").isNotNull())
    back = with_polygon(with_polygon(wkt, "polygon_text", "a"), "polygon_wkt", "b")
    assert back.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    rejects = shapes.polygon_text_rejects(spark, sf_mid).collect()
    decoded = shapes.shape_rows_to_geometry(spark, sf_mid).where(F.col("polygon").isNotNull()).count()
    total = shapes.shape_rows_to_geometry(spark, sf_mid).count()
    assert sum(r.n for r in rejects) + decoded == total
    assert all(r.polygon_text is None or "EMPTY" not in r.polygon_text.upper() for r in rejects)


def test_square_rows_inline_or_stored(spark, sf_mid):
    from atlasql.functions.geometry import make_point
    from atlasql.sources.catalog import table_path
    from atlasql.sources.delimited import read_shape_rows

    rows = read_shape_rows(spark, table_path(spark, sf_mid, "shape_rows"))
    p = make_point("longitude", "latitude")
    inline = rows.where(p.isNotNull() & (p.x > 0) & (p.x < 90) & (p.y > 0) & (p.y < 90)).count()
    stored = shapes.shape_rows_in_square(spark, sf_mid)
    assert stored.count() == inline
    assert_same(stored, duck(sf_mid), shapes.SHAPE_ROWS_IN_SQUARE_SQL)


def test_spatial_sql_pushes_the_box_into_the_scan(spark, sf_mid):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df = shapes.quadrant_sql_sample(spark, sf_mid)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(geom.x,0.0)" in plan and "LessThan(geom.y,90.0)" in plan
    rows = df.collect()
    assert len(rows) == 10 and len({r.fid for r in rows}) == 10
    assert all(0 < r.geom.x < 180 and 0 < r.geom.y < 90 for r in rows)


def test_polygon_jobs_match_sql(spark, sf_mid, data_root):
    for sf in (sf_mid, f"{data_root}/odd"):
        con = duck(sf)
        assert_same(shapes.shape_rows_to_geometry(spark, sf), con, shapes.SHAPE_ROWS_TO_GEOMETRY_SQL)
        assert_same(shapes.shape_contains_own_point(spark, sf), con, shapes.SHAPE_CONTAINS_OWN_POINT_SQL)
        assert_same(shapes.polygon_text_rejects(spark, sf), con, shapes.POLYGON_TEXT_REJECTS_SQL)
        assert_same(regions.events_in_areas(spark, sf), con, regions.EVENTS_IN_AREAS_SQL)
        assert_same(regions.area_counts(spark, sf), con, regions.AREA_COUNTS_SQL)
        assert_same(regions.area_daily_counts(spark, sf), con, regions.AREA_DAILY_COUNTS_SQL)


def test_text_jobs_match_sql(spark, sf_mid, data_root):
    for sf in (sf_mid, f"{data_root}/odd"):
        con = duck(sf)
        assert_same(shapes.geometry_to_wkt(spark, sf), con, shapes.GEOMETRY_TO_WKT_SQL)
        assert_same(shapes.window_boxes(spark, sf), con, shapes.WINDOW_BOXES_SQL)
