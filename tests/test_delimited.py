"""Delimited text read with a declared schema, then turned into geometries."""

from __future__ import annotations

import os
import tempfile


from atlasql.functions.geometry import polygon_contains
from atlasql.operators.selection import box_contains_predicate
from atlasql.plans.shapes import with_geometry
from atlasql.sources.delimited import SHAPE_ROW_SCHEMA, read_delimited


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="delimited-")
    path = os.path.join(folder, "rows.csv")
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_dash_separated_row_builds_point_and_polygon(spark):
    # a made-up row in the dash-separated layout: name, free-text point, polygon, latitude, longitude
    path = _write("harbour east-near the pier-POLYGON((10 20,14 20,14 26,10 26,10 20))-21.5-12.25")
    rows = read_delimited(spark, path, SHAPE_ROW_SCHEMA, sep="-", timestamp_format="yyyy/MM/dd HH:mm:ss ZZ")
    geo = with_geometry(rows).withColumn("inside", polygon_contains("polygon", "point")).first()
    assert geo.name == "harbour east" and geo.point_text == "near the pier"
    assert (geo.point.x, geo.point.y) == (12.25, 21.5)
    assert (geo.polygon.xmin, geo.polygon.ymin, geo.polygon.xmax, geo.polygon.ymax) == (10.0, 20.0, 14.0, 26.0)
    assert geo.inside is True
    assert with_geometry(rows).where(box_contains_predicate((0, 0, 90, 90), "point")).count() == 1


def test_quoted_negative_survives_dash_separator(spark):
    # made-up rows: a quoted negative value reads whole; an unquoted one splits the row
    path = _write('a-x-POLYGON EMPTY-"-80"-"35"\nb-x-POLYGON EMPTY--80-35\n')
    rows = read_delimited(spark, path, SHAPE_ROW_SCHEMA, sep="-")
    got = {r.name: (r.latitude, r.longitude) for r in rows.collect()}
    assert got["a"] == ("-80", "35")
    assert got["b"] != ("-80", "35")


def test_doubled_quotes_and_spaces_come_back(spark):
    # made-up values that a plain split would misread
    path = _write('" a ""b"" "-"-"-"POLYGON EMPTY"-" 5 "-"-6"\n')
    row = read_delimited(spark, path, SHAPE_ROW_SCHEMA, sep="-", escape='"').first()
    assert tuple(row) == (' a "b" ', "-", "POLYGON EMPTY", " 5 ", "-6")
