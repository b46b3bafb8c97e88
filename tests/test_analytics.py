"""Adaptive grid, busy-cell clusters, k-means and forecast against plain
Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta, timezone

import duckdb
import numpy as np

from atlasql.plans import analytics, feature_counts
from tests.test_geometry import bisect_cell


def _points(sf, where="geom IS NOT NULL"):
    return duckdb.connect().execute(f"SELECT fid, geom.x, geom.y, dtg FROM '{sf}/geo_events.parquet' WHERE {where}").fetchall()


def test_adaptive_split_matches_recursive_split(spark, sf_small):
    pts = [(x, y) for _, x, y, _ in _points(sf_small)]
    max_rows = 40
    want = set()

    def split(bits, cell, members):
        if len(members) <= max_rows or bits == 30:
            want.add((bits, cell, len(members)))
            return
        kids = defaultdict(list)
        for x, y in members:
            kids[bisect_cell(x, y, bits + 1)].append((x, y))
        for c, m in kids.items():
            split(bits + 1, c, m)

    top = defaultdict(list)
    for x, y in pts:
        top[bisect_cell(x, y, 5)].append((x, y))
    for c, m in top.items():
        split(5, c, m)
    feats = spark.read.parquet(f"{sf_small}/geo_events.parquet").select("geom")
    got = {(r.bits, r.cell, r.n) for r in analytics.adaptive_cells(feats, max_rows=max_rows, last_bits=30).collect()}
    assert got == want


def test_hot_cell_clusters_match_union_find(spark, sf_mid):
    cells = {r.cell: r.n for r in feature_counts.geohash_counts_box_period(spark, sf_mid).collect()}
    hot = {c: n for c, n in cells.items() if n >= 5}

    def col_row(c):
        ix = iy = 0
        for i in range(13):
            ix |= ((c >> (2 * i)) & 1) << i
        for i in range(12):
            iy |= ((c >> (2 * i + 1)) & 1) << i
        return ix, iy

    pos = {col_row(c): c for c in hot}
    parent = {c: c for c in hot}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for (ix, iy), c in pos.items():
        for d in ((1, 0), (0, 1)):
            other = pos.get((ix + d[0], iy + d[1]))
            if other is not None:
                a, b = find(c), find(other)
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for c in hot:
        groups[find(c)].append(c)
    want = {c: (min(g), sum(hot[x] for x in g)) for g in groups.values() for c in g}
    got = {r.cell: (r.cluster, r.cluster_n) for r in analytics.hot_cell_clusters(spark, sf_mid).collect()}
    assert got == want


def test_kmeans_assigns_every_point(spark, sf_mid):
    out = analytics.kmeans_hotspots(spark, sf_mid).collect()
    total = feature_counts.count_box_period(spark, sf_mid).first().n
    assert len(out) == 8 and sum(r.n for r in out) == total
    assert all(-80 <= r.x <= -79 and 35 <= r.y <= 36 for r in out if r.n > 0)
    # Lloyd's steps from 60 random starts
    xy = np.array([(r.geom.x, r.geom.y) for r in feature_counts.reference_selection(spark, sf_mid).select("geom").collect()])
    places, weight = np.unique(xy, axis=0, return_counts=True)
    rng, best = np.random.default_rng(3), np.inf
    for _ in range(60):
        centres = xy[rng.choice(len(xy), 8, replace=False)]
        for _ in range(40):
            nearest = ((places[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([np.average(places[nearest == i], axis=0, weights=weight[nearest == i]) if (nearest == i).any() else centres[i] for i in range(8)])
        best = min(best, (((places[:, None] - centres) ** 2).sum(2).min(1) * weight).sum())
    assert sum(r.sse for r in out) <= 1.02 * best


def test_forecast_beats_the_plain_mean(spark, sf_mid):
    """Over held-out days; counts and means equal those of plain Python."""
    days = [
        (bisect_cell(x, y, 20), t.astimezone(timezone.utc).date())
        for _, x, y, t in _points(sf_mid, "geom IS NOT NULL AND dtg IS NOT NULL")
    ]
    cut = max(d for _, d in days) - timedelta(days=7)
    length = (cut - min(d for _, d in days)).days + 1
    past, real = Counter(c for c, d in days if d <= cut), Counter((c, f"{d:%Y%m%d}") for c, d in days if d > cut)
    rows = analytics.forecast_backtest(spark, sf_mid).collect()
    assert len(rows) == 7 * len(past) and {r.cell for r in rows} == set(past)
    for r in rows:
        assert r.n == real[r.cell, r.day] and abs(r.n_mean - past[r.cell] / length) < 1e-9 and r.n_forecast >= 0
    assert sum((r.n_forecast - r.n) ** 2 for r in rows) < sum((r.n_mean - r.n) ** 2 for r in rows)


def test_analytics_match_sql(spark, sf_mid, data_root):
    from tests.compare import assert_same, duck

    for sf in (sf_mid, f"{data_root}/odd"):
        con = duck(sf)
        assert_same(analytics.adaptive_cell_split(spark, sf), con, analytics.ADAPTIVE_CELL_SPLIT_SQL)
        assert_same(analytics.hot_cell_clusters(spark, sf), con, analytics.HOT_CELL_CLUSTERS_SQL)
        assert_same(analytics.forecast_daily_cell_counts(spark, sf), con, analytics.FORECAST_DAILY_CELL_COUNTS_SQL)
