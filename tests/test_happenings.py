"""Repeated reports, counts around an event, hosts of source links, the history
of features, news per area, and polygons in SQL text."""

from __future__ import annotations

import math
import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from atlasql.functions.sql import spatial_sql, with_constant_polygons
from atlasql.operators.nearby import counts_around, grouped_reports, located
from atlasql.plans import happenings, layout, upkeep
from tests.compare import assert_same, duck

JOBS = [
    (happenings.group_repeated_reports, happenings.GROUP_REPEATED_REPORTS_SQL),
    (happenings.violence_around_protests, happenings.VIOLENCE_AROUND_PROTESTS_SQL),
    (happenings.source_url_hosts, happenings.SOURCE_URL_HOSTS_SQL),
    (layout.sql_features_in_polygon_text, layout.SQL_FEATURES_IN_POLYGON_TEXT_SQL),
    (upkeep.feature_history_table, upkeep.FEATURE_HISTORY_TABLE_SQL),
    (upkeep.area_news_after_ingest, upkeep.AREA_NEWS_AFTER_INGEST_SQL),
]
START = datetime(2018, 3, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, job, sql, which):
    folder = os.path.join(data_root, which)
    assert_same(job(spark, folder), duck(folder), sql)


def _km(a, b):
    (ax, ay), (bx, by) = ((math.radians(x), math.radians(y)) for x, y in (a, b))
    h = math.sin((by - ay) / 2) ** 2 + math.cos(ay) * math.cos(by) * math.sin((bx - ax) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _crowded(rng, n, spread_km, days):
    """Made-up ``(fid, at, x, y)`` close together at the date line, a pole and a
    town, some at the same place or time."""
    rows, degrees = [], spread_km / 111
    for fid in range(1, n + 1):
        x, y = rng.choice([(180, 10), (30, 89.95), (8, 47)])
        x, y = x + rng.uniform(-degrees, degrees), min(90.0, y + rng.uniform(-degrees, degrees))
        at = START + timedelta(hours=rng.choice([6, 1, 0.37]) * rng.randrange(int(days * 4)))
        if rows and rng.random() < 0.3:
            x, y = rng.choice(rows)[2:]
        rows.append((fid, at, x - 360 if x > 180 else x, y))
    return rows


SCHEMA = "fid long, dtg timestamp, geom struct<x: double, y: double>"


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(7)
    rows = _crowded(rng, 500, 40, 30)
    # exactly a day apart, a little more, and both sides of the date line
    rows += [(600, START, 50.0, 1.0), (601, START + timedelta(days=1), 50.0, 1.0), (602, START + timedelta(days=2, microseconds=1), 50.0, 1.0)]
    rows += [(603, START, 180.0, -5.0), (604, START, -180.0, -5.0)]
    who = {r[0]: rng.choice([("A", None), (None, "A"), ("A", "B")]) if r[0] < 600 else ("A", None) for r in rows}
    data = [(f, t, (x, y), *who[f]) for f, t, x, y in rows]
    odd = [(700, None, (50.0, 1.0), "A", None), (701, START, None, "A", None), (702, START, (50.0, None), "A", None),
           (703, START, (float("nan"), 1.0), "A", None), (704, START, (181.0, 1.0), "A", None), (705, START, (50.0, 1.0), None, None)]
    df = located(spark.createDataFrame(data + odd, SCHEMA + ", a string, b string"))
    df = df.withColumn("who", F.when(F.coalesce("a", "b").isNotNull(), F.struct("a", "b")))
    found = {r.fid: (r.event_fid, r.n_reports) for r in grouped_reports(df, 10.0).collect()}

    group = {r[0]: r[0] for r in rows}

    def top(f):
        while group[f] != f:
            f = group[f]
        return f

    for i, (f, t, *p) in enumerate(rows):
        for g, u, *q in rows[:i]:
            if who[f] == who[g] and abs(t - u) <= timedelta(days=1) and _km(p, q) <= 10:
                low, high = sorted((top(f), top(g)))
                group[high] = low
    tops = [top(r[0]) for r in rows]
    want = {r[0]: (t, tops.count(t)) for r, t in zip(rows, tops)} | {f: (f, 1) for f in range(700, 706)}
    assert max(tops.count(t) for t in set(tops)) > 5 and len(set(tops)) > 50
    assert found == want
    assert found[601] == (600, 2) and found[602] == (602, 1) and found[604] == (603, 2)


def test_counts_around_equal_those_of_all_pairs(spark):
    rows = _crowded(random.Random(8), 600, 120, 40)
    week = timedelta(hours=168)
    rows += [(700, START + week, 50.0, 1.0)] + [(701 + i, START + d, 50.0, 1.0) for i, d in enumerate((week, timedelta(0), 2 * week, 2 * week + timedelta(microseconds=1)))]
    df = located(spark.createDataFrame([(f, t, (x, y)) for f, t, x, y in rows], SCHEMA))
    asked = (F.col("fid") % 3 == 1) & (F.col("fid") <= 700)
    found = {r.fid: (r.n_before, r.n_after) for r in counts_around(df.where(asked), df.where(~asked), 50.0, 168).collect()}
    others = [r for r in rows if not (r[0] % 3 == 1 and r[0] <= 700)]
    want = {}
    for f, t, *p in rows:
        if f % 3 == 1 and f <= 700:
            near = [u - t for _, u, *q in others if abs(u - t) <= week and _km(p, q) <= 50]
            want[f] = sum(d < timedelta(0) for d in near), sum(d > timedelta(0) for d in near)
    assert found == want and found[700] == (1, 1)
    assert max(b for b, _ in want.values()) > 10
    nothing = counts_around(df.where(asked), df.limit(0), 50.0, 168).collect()
    assert {(r.n_before, r.n_after) for r in nothing} == {(0, 0)} and len(nothing) == len(want)


def test_a_crowded_place_is_compared_within_its_weeks_only(spark):
    # all within 50 km of one another, at 20,000 positions on each side: 400 million pairs over 20 years
    hours = spark.range(40_000).select(
        F.col("id").alias("fid"), F.timestamp_seconds(F.col("id") * 15_768).alias("dtg"), (F.col("id") / 400_000).alias("lon"), F.lit(0.5).alias("lat")
    )
    found = counts_around(hours.where("fid % 2 = 0"), hours.where("fid % 2 = 1"), 50.0, 168)
    # a week holds 38.4 steps, so 19 odd ones on either side
    middle = found.where("fid between 40 and 39950").agg(*(f(c) for c in ("n_before", "n_after") for f in (F.min, F.max))).first()
    assert tuple(middle) == (19, 19, 19, 19) and found.count() == 20_000


def test_hosts_of_odd_links(spark, tmp_path):
    links = {
        "HTTPS://me@News.Example:8080?u=a/b": "news.example", "  http://a.example/x@y ": "a.example", "http://u:p@x@b.example:": "b.example",
        "http://": None, "http://@:80/": None, "//c.example/": None, "1http://c.example": None, "see http://c.example": None, "": None, None: None,
        "git+ssh://www.d.example#top": "www.d.example", "http://e.example:80:90": "e.example:80",
    }
    rows = [(START, link) for link in links]
    spark.createDataFrame(rows, "dtg timestamp, source_url string").write.parquet(f"{tmp_path}/geo_events.parquet")
    found = {r.host: r.n for r in happenings.source_url_hosts(spark, str(tmp_path)).collect()}
    hosts = list(links.values())
    assert found == {h: hosts.count(h) for h in hosts}


# ------------------------------------------------------------ history and news


# ------------------------------------------------------------ polygons in SQL text


def test_a_polygon_in_sql_text_narrows_the_scan(spark, sf_small, capsys):
    layout.sql_features_in_polygon_text(spark, sf_small).explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert pushed and all("GreaterThan(geom.x,-82.0)" in line and "LessThan(geom.y,39.0)" in line for line in pushed)


def test_only_calls_with_constant_text_are_replaced(spark):
    square = "POLYGON((0 0,0 2,2 2,2 0,0 0))"
    points = spark.createDataFrame([(1, (1.0, 1.0), square), (2, (3.0, 1.0), square)], "id long, p struct<x: double, y: double>, wkt string")
    sql = f"""SELECT id, st_contains(ST_polygonFromText( '{square}' ), p) AS a, /* st_polygonFromText('x') */
      st_contains(st_polygonFromText(wkt), p) AS b, "st_polygonFromText('y')" AS c, st_polygonFromText('POLYGON((0 0))') AS d FROM points"""
    rows = spatial_sql(spark, sql, points=points).collect()
    assert [tuple(r) for r in sorted(rows)] == [(1, True, True, "st_polygonFromText('y')", None), (2, False, False, "st_polygonFromText('y')", None)]
    text = with_constant_polygons(spark, sql)
    assert text.count("system.session.") == 2 and "/* st_polygonFromText('x') */" in text
