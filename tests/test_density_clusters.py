"""DBSCAN on the grid against a brute-force DBSCAN over the same points."""

from __future__ import annotations

import math

import pytest

from atlasql.operators import density_clusters as dc


def brute_dbscan(points, eps, min_pts):
    n = len(points)
    nb = [[j for j in range(n) if math.sqrt((points[i][1] - points[j][1]) ** 2 + (points[i][2] - points[j][2]) ** 2) <= eps] for i in range(n)]
    core = [len(nb[i]) >= min_pts for i in range(n)]
    label = [-1] * n
    for i in range(n):
        if core[i] and label[i] < 0:
            stack, label[i] = [i], i
            while stack:
                j = stack.pop()
                for k in nb[j]:
                    if core[k] and label[k] < 0:
                        label[k] = i
                        stack.append(k)
    least = {}
    for i in range(n):
        if core[i]:
            least[label[i]] = min(least.get(label[i], points[i][0]), points[i][0])
    allowed = {}
    for i in range(n):
        if core[i]:
            allowed[points[i][0]] = {least[label[i]]}
        else:
            allowed[points[i][0]] = {least[label[k]] for k in nb[i] if core[k]} or {None}
    return {points[i][0]: core[i] for i in range(n)}, allowed


def _made_up_points():
    # made up for the test: two dense blobs joined by a thin bridge, a far blob,
    # a stack of repeated coordinates, and scattered noise
    pts = []
    fid = 1
    for cx, cy, k, step in ((0.0, 0.0, 60, 0.0011), (0.05, 0.0, 60, 0.0013), (0.2, 0.2, 40, 0.0009)):
        for i in range(k):
            pts.append((fid, cx + (i % 8) * step, cy + (i // 8) * step))
            fid += 1
    for i in range(12):
        pts.append((fid, 0.012 + i * 0.003, 0.004))
        fid += 1
    for _ in range(25):
        pts.append((fid, 0.5, 0.5))
        fid += 1
    for i in range(30):
        pts.append((fid, 1.0 + i * 0.037, -1.0 + (i * 7 % 11) * 0.021))
        fid += 1
    return pts


@pytest.mark.parametrize("small_side", [32, 1])
def test_dbscan_matches_brute_force(spark, monkeypatch, small_side):
    monkeypatch.setattr(dc, "SMALL_SIDE", small_side)
    pts = _made_up_points()
    df = spark.createDataFrame(pts, "fid long, x double, y double")
    got = {r.fid: (r.is_core, r.cluster) for r in dc.dbscan(df, 0.01, 20).collect()}
    core, allowed = brute_dbscan(pts, 0.01, 20)
    assert set(got) == set(core)
    for f, (is_core, cluster) in got.items():
        assert is_core == core[f]
        assert cluster in allowed[f]


def test_dbscan_on_box_points(spark, sf_small):
    import duckdb

    from atlasql.plans import analytics

    rows = duckdb.connect().execute(
        f"SELECT fid, geom.x, geom.y FROM '{sf_small}/geo_events.parquet' WHERE geom IS NOT NULL AND geom.x BETWEEN -80 AND -79 "
        "AND geom.y BETWEEN 35 AND 36 AND dtg > TIMESTAMPTZ '2018-01-20 00:00:00+00' AND dtg < TIMESTAMPTZ '2019-01-31 12:00:00+00'"
    ).fetchall()
    got = {r.fid: (r.is_core, r.cluster) for r in analytics.dbscan_event_clusters(spark, sf_small).collect()}
    core, allowed = brute_dbscan(rows, 0.01, 20)
    assert set(got) == set(core)
    assert all(got[f][0] == core[f] and got[f][1] in allowed[f] for f in got)
