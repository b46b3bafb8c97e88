"""Jobs that read features as happenings: which of them report the same one,
what followed it nearby, and which outlets reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasql.functions.timefmt import month_text
from atlasql.operators.nearby import counts_around, grouped_reports, located
from atlasql.plans import sqltext as q
from atlasql.sources.catalog import load_features

SAME_EVENT_KM = 10.0
NEARBY_KM, NEARBY_HOURS = 50.0, 168
PROTEST, VIOLENCE = "14", ("18", "19", "20")


def group_repeated_reports(spark: SparkSession, catalog: str) -> DataFrame:
    """Each feature with the least id and the number of the features that
    report the same happening: equal event root and actors (not both unknown),
    linked by steps of at most 24 hours and 10 km."""
    features = located(load_features(spark, catalog).select("fid", "dtg", "geom", "event_root_code", "actor1_code", "actor2_code"))
    known = F.col("actor1_code").isNotNull() | F.col("actor2_code").isNotNull()
    # a struct with null fields equals another one with the same nulls
    who = F.when(known, F.struct("event_root_code", "actor1_code", "actor2_code"))
    return grouped_reports(features.select("fid", "dtg", "lon", "lat", who.alias("who")), SAME_EVENT_KM)


def violence_around_protests(spark: SparkSession, catalog: str) -> DataFrame:
    """Each protest with the violent events at most 50 km away in the week
    before and in the week after it."""
    features = load_features(spark, catalog).where(F.col("event_root_code").isin(PROTEST, *VIOLENCE) & F.col("dtg").isNotNull())
    features = located(features.select("fid", "dtg", "geom", "event_root_code")).where("lon is not null")
    is_protest = F.col("event_root_code") == PROTEST
    return counts_around(features.where(is_protest), features.where(~is_protest), NEARBY_KM, NEARBY_HOURS)


def source_url_hosts(spark: SparkSession, catalog: str) -> DataFrame:
    """Features per UTC month and host of their source link; null where there
    is no time, or no link with a host."""
    authority = F.regexp_extract(F.trim("source_url"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":[0-9]*\z", ""))
    features = load_features(spark, catalog).select(month_text("dtg").alias("ym"), F.nullif(host, F.lit("")).alias("host"))
    return features.groupBy("ym", "host").agg(F.count("*").alias("n"))


SOURCE_URL_HOSTS_SQL = f"""
SELECT {q.utc_month('dtg')} AS ym,
       nullif(lower(regexp_replace(regexp_replace(
         regexp_extract(trim(source_url, ' '), '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@', '', 's'), ':[0-9]*$', '')), '') AS host,
       count(*) AS n
FROM geo_events GROUP BY 1, 2
"""

# The same by comparing all pairs, with the haversine distance.
_KM = (
    "12742 * asin(least(1, sqrt(sin(radians(b.y - a.y) / 2) ** 2 "
    "+ cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ** 2)))"
)
_LOCATED_SQL = (
    "SELECT *, geom.x AS x, geom.y AS y FROM geo_events "
    "WHERE dtg IS NOT NULL AND geom.x BETWEEN -180 AND 180 AND geom.y BETWEEN -90 AND 90"
)

VIOLENCE_AROUND_PROTESTS_SQL = f"""
WITH e AS ({_LOCATED_SQL})
SELECT a.fid, count(b.fid) FILTER (b.dtg < a.dtg) AS n_before, count(b.fid) FILTER (b.dtg > a.dtg) AS n_after
FROM (SELECT * FROM e WHERE event_root_code = '14') a
LEFT JOIN (SELECT * FROM e WHERE event_root_code IN ('18', '19', '20')) b
  ON abs(epoch_us(a.dtg) - epoch_us(b.dtg)) <= 168 * 3600000000 AND {_KM} <= 50
GROUP BY a.fid
"""

GROUP_REPEATED_REPORTS_SQL = f"""
WITH RECURSIVE e AS ({_LOCATED_SQL} AND (actor1_code IS NOT NULL OR actor2_code IS NOT NULL)),
links AS (
  SELECT a.fid AS f, b.fid AS g FROM e a JOIN e b
    ON a.event_root_code = b.event_root_code AND coalesce(a.actor1_code, '-') = coalesce(b.actor1_code, '-')
   AND coalesce(a.actor2_code, '-') = coalesce(b.actor2_code, '-')
  WHERE a.fid != b.fid AND abs(epoch_us(a.dtg) - epoch_us(b.dtg)) <= 86400000000 AND {_KM} <= 10),
reached AS (SELECT fid AS f, fid AS g FROM geo_events UNION SELECT r.f, l.g FROM reached r JOIN links l ON r.g = l.f),
least AS (SELECT f AS fid, min(g) AS event_fid FROM reached GROUP BY f)
SELECT fid, event_fid, count(*) OVER (PARTITION BY event_fid) AS n_reports FROM least
"""
