"""Count lines and their read-back."""

from __future__ import annotations

import os
import tempfile

from atlasql.sources.sinks import read_counts, write_counts


def test_count_lines_round_trip(spark):
    # made-up counts, a null key among them
    df = spark.createDataFrame([("20180120", 3), ("20180121", 1), (None, 2)], "day string, n long")
    out = os.path.join(tempfile.mkdtemp(prefix="counts-"), "lines")
    write_counts(df, out, "day")
    lines = sorted(
        line.rstrip("\n")
        for name in os.listdir(out)
        if name.startswith("part-")
        for line in open(os.path.join(out, name))
    )
    assert lines == sorted(["20180120\t3", "20180121\t1", "\t2"])
    back = {(r.day, r.n) for r in read_counts(spark, out, "day").collect()}
    assert back == {("20180120", 3), ("20180121", 1), (None, 2)}


def test_geojson_keeps_null_properties_and_null_geometry(spark):
    import json
    from datetime import datetime, timezone

    from atlasql.sources.sinks import geojson_column

    # made-up features: one complete, one with a missing point and attributes
    rows = [
        (1, datetime(2018, 1, 20, 0, 0, 0, 1000, tzinfo=timezone.utc), (-79.5, 35.5), "US"),
        (2, None, None, None),
    ]
    df = spark.createDataFrame(rows, "fid long, dtg timestamp, geom struct<x: double, y: double>, actor1_country string")
    docs = {r.fid: json.loads(r.j) for r in df.select("fid", geojson_column(df).alias("j")).collect()}
    assert docs[1]["geometry"] == {"type": "Point", "coordinates": [-79.5, 35.5]}
    assert docs[1]["properties"] == {"dtg": "2018-01-20T00:00:00.001000Z", "actor1_country": "US"}
    assert docs[2]["geometry"] is None
    assert docs[2]["properties"] == {"dtg": None, "actor1_country": None}


def test_box_from_nan_bound_is_null(spark):
    from atlasql.functions.geometry import make_box

    df = spark.createDataFrame([(float("nan"), 1.0, 2.0, 2.0), (0.0, 0.0, 1.0, 1.0)], "a double, b double, c double, d double")
    got = [r[0] is None for r in df.select(make_box("a", "b", "c", "d")).collect()]
    assert got == [True, False]
