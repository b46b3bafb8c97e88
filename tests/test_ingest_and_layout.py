"""Export-line ingest, upserts, resumable file application and the month
layout, checked against plain Python and SQL over the same tables."""

from __future__ import annotations

import os
import tempfile
from datetime import timezone

import duckdb
import pytest
from atlasql.plans import layout
from tests import brute


def _lines(sf):
    return duckdb.connect().execute(f"SELECT src_file, line_no, line FROM '{sf}/event_lines.parquet'").fetchall()


def _expected_latest(sf):
    best = {}
    for src, no, line in _lines(sf):
        status, info = brute.classify_line(line)
        if status != "valid":
            continue
        key = (info["ingested_at"], src, no)
        if info["fid"] not in best or key > best[info["fid"]][0]:
            best[info["fid"]] = (key, info)
    return best


def _utc(ts):
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def test_geojson_lines(spark, sf_small):
    import json

    out = layout.export_features_geojson(spark, sf_small).collect()
    want = duckdb.connect().execute(
        f"SELECT fid, geom.x, geom.y FROM '{sf_small}/geo_events.parquet' WHERE geom.x BETWEEN -80 AND -79 "
        "AND geom.y BETWEEN 35 AND 36 AND dtg > TIMESTAMPTZ '2018-01-20 00:00:00+00' AND dtg < TIMESTAMPTZ '2019-01-31 12:00:00+00'"
    ).fetchall()
    assert len(out) == len(want)
    coords = {fid: [x, y] for fid, x, y in want}
    for r in out:
        doc = json.loads(r.geojson)
        assert doc["type"] == "Feature" and doc["id"] == r.fid
        assert doc["geometry"] == {"type": "Point", "coordinates": coords[r.fid]}
        assert "dtg" in doc["properties"] and doc["properties"]["dtg"].endswith("Z")
