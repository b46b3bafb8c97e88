"""Hot spots, unusual days, nearest places, and what follows a merge."""

from __future__ import annotations

import math
import os
import random

import pytest

from atlasql.operators.nearest import EARTH_RADIUS_KM, nearest_places
from atlasql.plans import analytics, anomalies, upkeep
from atlasql.sources.catalog import load_features
from tests.compare import assert_same, duck

JOBS = [
    (anomalies.space_time_hotspots, anomalies.SPACE_TIME_HOTSPOTS_SQL),
    (anomalies.area_unusual_days, anomalies.AREA_UNUSUAL_DAYS_SQL),
    (upkeep.feature_change_feed, upkeep.FEATURE_CHANGE_FEED_SQL),
    (upkeep.refresh_cell_counts_after_ingest, upkeep.CELL_COUNTS_AFTER_INGEST_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, job, sql, which):
    folder = os.path.join(data_root, which)
    assert_same(job(spark, folder), duck(folder), sql)


# ------------------------------------------------------------ nearest places


def _vector(lon, lat):
    lon, lat = math.radians(lon), math.radians(lat)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def _km(a, b):
    p, q = _vector(*a), _vector(*b)
    cross = [p[i] * q[j] - p[j] * q[i] for i, j in ((1, 2), (2, 0), (0, 1))]
    return EARTH_RADIUS_KM * math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(p, q)))


def _check_nearest(found, points, places):
    assert set(found) == set(points)
    for point, (place, km) in found.items():
        distances = {i: _km(point, at) for i, at in places.items()}
        least = min(distances.values())
        assert abs(km - least) < 1e-6 and km <= 20016
        near = [i for i, d in distances.items() if d <= least + 1e-6]
        assert place == min(near), (point, place, near)


def test_nearest_places_equal_all_pairs(spark):
    rng = random.Random(4)
    places = {i: (rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1)))) for i in range(100, 160)}
    places |= {i: (8 + rng.uniform(0, 0.01), 47 + rng.uniform(0, 0.01)) for i in range(200, 500)}  # a city
    places |= {1: (179.9, 10.0), 2: (-179.9, -10.0), 3: (12.0, 89.9), 4: (100.0, -90.0), 5: (0.0, 0.0), 6: (2.0, 0.0), 7: (2.0, 0.0)}
    points = [(180.0, 10.0), (-180.0, 10.0), (-179.99, 10.0), (179.99, -10.0), (-168.0, 90.0), (5.0, -89.0), (1.0, 0.0), (2.0, 0.0), (8.005, 47.005), (10.0, 50.0)]
    points += [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(300)]
    odd = [(None, 1.0), (1.0, None), (float("nan"), 0.0), (181.0, 0.0), (0.0, -91.0)]
    place_rows = [(i, *at) for i, at in places.items()] + [(0, *p) for p in odd]
    found = nearest_places(
        spark.createDataFrame(points + points[:3] + odd, "lon double, lat double"), spark.createDataFrame(place_rows, "place_id long, lon double, lat double")
    )
    rows = found.collect()
    assert len(rows) == len(points)
    found = {(r.lon, r.lat): (r.place_id, r.distance_km) for r in rows}
    _check_nearest(found, points, places)
    assert found[2.0, 0.0] == (6, 0.0) and found[180.0, 10.0] == found[-180.0, 10.0]


def test_a_single_place_is_nearest_to_all_and_none_to_nobody(spark):
    points = spark.createDataFrame([(-170.0, -45.0), (10.0, 45.0)], "lon double, lat double")
    one = spark.createDataFrame([(9, 10.0, 45.0)], "place_id long, lon double, lat double")
    found = {r.lon: r.distance_km for r in nearest_places(points, one).collect()}
    assert found[10.0] == 0 and abs(found[-170.0] - math.pi * EARTH_RADIUS_KM) < 1e-6
    assert nearest_places(points, one.limit(0)).count() == 0


def test_unplaced_features_get_their_nearest_place(spark, sf_small):
    features = load_features(spark, sf_small).where("place_id is null and geom.x is not null and geom.y is not null").collect()
    found = {r.fid: (r.place_id, r.distance_km) for r in anomalies.nearest_place_for_unplaced(spark, sf_small).collect()}
    usable = {f.fid: (f.geom.x, f.geom.y) for f in features if abs(f.geom.x) <= 180 and abs(f.geom.y) <= 90}
    assert set(found) == set(usable)
    places = {r.place_id: (r.lon, r.lat) for r in spark.read.parquet(f"{sf_small}/places.parquet").collect()}
    sample = dict(random.Random(1).sample(sorted(usable.items()), 60))
    for fid, at in sample.items():
        _check_nearest({at: found[fid]}, [at], places)


# ------------------------------------------------------------ unusual days


def test_an_exact_tie_is_not_unusual(spark):
    # 28 days with 14 times 2 and 14 times 4: mean 3, deviation 1, so 6 is a tie
    days = [f"201802{d:02d}" for d in range(1, 29)]
    rows = [(a, day, 2 + 2 * (i % 2)) for a in (1, 2, 3) for i, day in enumerate(days)]
    rows += [(1, "20180301", 6), (2, "20180301", 7), (3, "20180302", 7), (4, "20180301", 5), (5, "20180301", 4), (6, "20180216", 50)]
    found = anomalies.unusual_days(spark.createDataFrame(rows, "area_id long, day string, n long")).collect()
    s, q = 82, 278  # the 28 days before 2018-03-02 lack the first one and hold an empty one
    third = 28 * 7 > s and (28 * 7 - s) ** 2 > 9 * (28 * q - s * s)
    want = {(2, "20180301", 7, 3.0), (4, "20180301", 5, 0.0)} | ({(3, "20180302", 7, s / 28)} if third else set())
    assert {tuple(r) for r in found} == want


# ------------------------------------------------------------ after a merge


def test_points_off_the_globe_are_counted(spark):
    rows = [((float(x), 95.0),) for x in range(30)] + [((1.0, 2.0),)] * 4 + [(None,)]
    cells = analytics.adaptive_cells(spark.createDataFrame(rows, "geom struct<x: double, y: double>"), max_rows=10).collect()
    assert sorted((r.bits is None, r.n) for r in cells) == [(False, 4), (True, 30)]
