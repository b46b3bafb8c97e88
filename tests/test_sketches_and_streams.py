"""Sketch estimates within their error bounds, and streaming jobs that
restart from their checkpoints."""

from __future__ import annotations

import os
import tempfile

import duckdb
from atlasql.plans import feature_counts, sketches
from atlasql.sources.catalog import load_features


def test_distinct_estimates(spark, sf_mid):
    con = duckdb.connect()
    exact = dict(con.execute(
        f"SELECT actor1_country, count(DISTINCT actor1_code) FROM '{sf_mid}/geo_events.parquet' "
        "WHERE actor1_country IS NOT NULL AND actor1_code IS NOT NULL GROUP BY 1").fetchall())
    est = {r.actor1_country: r.n_actors_est for r in sketches.approx_distinct_actors_by_country(spark, sf_mid).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] and est[k] >= 1 for k in exact)
    exact_days = {r.day: r.n_cells for r in feature_counts.distinct_cells_per_day(spark, sf_mid).collect()}
    est_days = {r.day: r.n_cells_est for r in sketches.approx_distinct_cells_per_day(spark, sf_mid).collect()}
    assert set(est_days) == set(exact_days)
    assert all(abs(est_days[d] - exact_days[d]) <= 0.2 * exact_days[d] for d in exact_days)


def test_quantiles_and_top_places(spark, sf_mid):
    con = duckdb.connect()
    rows = con.execute(f"SELECT event_root_code, avg_tone FROM '{sf_mid}/geo_events.parquet' WHERE avg_tone IS NOT NULL").fetchall()
    groups = {}
    for code, tone in rows:
        groups.setdefault(code, []).append(tone)
    for r in sketches.approx_tone_quantiles_by_root(spark, sf_mid).collect():
        vals = sorted(groups[r.event_root_code])
        m = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * m) for k in range(ranks[0], ranks[-1] + 1)) <= 0.01 * m + 1
    counts = dict(con.execute(f"SELECT place_id, count(*) FROM '{sf_mid}/geo_events.parquet' WHERE place_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    top = {r.place_id: r.n_est for r in sketches.approx_top_places(spark, sf_mid).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(top)
    assert all(counts[p] >= 0.005 * n and abs(top[p] - counts[p]) <= 0.001 * n for p in top)


def _stage(spark, sf, folder, files):
    feats = load_features(spark, sf)
    feats.repartitionByRange(files, "ingested_at").write.parquet(folder)
    return feats.schema, sorted(os.path.join(folder, n) for n in os.listdir(folder) if n.endswith(".parquet"))
