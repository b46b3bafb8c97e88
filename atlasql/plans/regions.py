"""Jobs that match stored features against tables of regions: polygons of
interest and saved box-and-period query windows.

Both use the grid-keyed join of :mod:`atlasql.operators.spatial_join`, so a
feature meets only the regions whose envelope covers its grid cell, and the
exact test (strict polygon containment, or box-and-period membership) runs
on those candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasql.constants import REFERENCE_PERIOD
from atlasql.functions.geometry import with_polygon
from atlasql.functions.timefmt import day_text
from atlasql.operators.selection import during_predicate
from atlasql.operators.sizing import spread_for_cpu
from atlasql.operators.spatial_join import join_polygons, join_regions
from atlasql.sources.catalog import checkpoint_root, load_features, load_table


def usable_areas(spark: SparkSession, catalog: str) -> DataFrame:
    """Areas whose text decodes to a polygon.

    The decoded table is checkpointed to the shared checkpoint folder: each
    polygon is decoded once, and the plans that use it read stored structs
    instead of repeating the decoder at every reference to a bound."""
    checkpoint_root(spark)
    areas = with_polygon(load_table(spark, catalog, "areas"), "wkt", "polygon").where(F.col("polygon").isNotNull())
    return areas.select("area_id", "area_name", "polygon").checkpoint(eager=True)


def _area_matches(
    spark: SparkSession, catalog: str, feature_cols: list[str], areas: DataFrame | None = None, only: Column | None = None
) -> DataFrame:
    features = load_features(spark, catalog)
    features = features if only is None else features.where(only)
    features = spread_for_cpu(features.select(*dict.fromkeys(["fid", "geom", *feature_cols])))
    areas = (areas if areas is not None else usable_areas(spark, catalog)).select("area_id", "polygon")
    return join_polygons(features, areas, "area_id")


def events_in_areas(spark: SparkSession, catalog: str) -> DataFrame:
    """Every (area, feature) pair where the area strictly contains the point."""
    return _area_matches(spark, catalog, []).select("area_id", "fid")


def area_counts(spark: SparkSession, catalog: str) -> DataFrame:
    """Per usable area, the features strictly inside it (0 when none)."""
    areas = usable_areas(spark, catalog)
    counts = _area_matches(spark, catalog, [], areas).groupBy("area_id").agg(F.count(F.lit(1)).alias("n"))
    named = areas.select("area_id", "area_name")
    return named.join(counts, "area_id", "left").select("area_id", "area_name", F.coalesce("n", F.lit(0)).alias("n"))


def area_daily_counts(spark: SparkSession, catalog: str) -> DataFrame:
    """Per usable area and UTC day, features strictly inside it during the
    reference period."""
    matches = _area_matches(spark, catalog, ["dtg"], only=during_predicate(REFERENCE_PERIOD))
    return matches.groupBy("area_id", day_text("dtg").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def area_hourly_profile(spark: SparkSession, catalog: str) -> DataFrame:
    """Per usable area and hour of the UTC day, the features strictly inside it,
    and those of them whose time is not exactly midnight."""
    matches = _area_matches(spark, catalog, ["dtg"], only=F.col("dtg").isNotNull())
    of_day = F.pmod(F.unix_micros("dtg"), F.lit(86_400_000_000))
    hour = F.floor(of_day / 3_600_000_000).cast("int").alias("hour")
    return matches.groupBy("area_id", hour).agg(F.count("*").alias("n"), F.count_if(of_day != 0).alias("n_timed"))


def valid_windows(spark: SparkSession, catalog: str) -> DataFrame:
    """Saved windows with all six bounds present and ordered."""
    w = load_table(spark, catalog, "watch_windows")
    ok = F.lit(True)
    for c in ("xmin", "ymin", "xmax", "ymax", "t_start", "t_end"):
        ok = ok & F.col(c).isNotNull()
    for c in ("xmin", "ymin", "xmax", "ymax"):
        ok = ok & ~F.isnan(c)
    ok = ok & (F.col("xmin") <= F.col("xmax")) & (F.col("ymin") <= F.col("ymax")) & (F.col("t_start") <= F.col("t_end"))
    return w.where(ok)


def window_matches(spark: SparkSession, catalog: str) -> DataFrame:
    """Every (window, feature) pair where the feature's point lies in the
    window's box, edges included, strictly inside its period."""
    features = load_features(spark, catalog).select("fid", "geom", "dtg")
    windows = valid_windows(spark, catalog).select("window_id", "xmin", "ymin", "xmax", "ymax", "t_start", "t_end")

    def in_window(p):
        x, y = p.getField("x"), p.getField("y")
        return (
            (x >= F.col("xmin")) & (x <= F.col("xmax")) & (y >= F.col("ymin")) & (y <= F.col("ymax"))
            & (F.col("dtg") > F.col("t_start")) & (F.col("dtg") < F.col("t_end"))
        )

    return join_regions(features, windows, in_window).select("window_id", "fid")


def window_counts(spark: SparkSession, catalog: str) -> DataFrame:
    """Per saved window, the matching features; null for an invalid window."""
    counts = window_matches(spark, catalog).groupBy("window_id").agg(F.count(F.lit(1)).alias("n"))
    valid = valid_windows(spark, catalog).select("window_id", F.lit(True).alias("_valid"))
    windows = load_table(spark, catalog, "watch_windows").select("window_id")
    out = windows.join(valid, "window_id", "left").join(counts, "window_id", "left")
    return out.select("window_id", F.when(F.col("_valid"), F.coalesce("n", F.lit(0))).cast("long").alias("n"))


_WINDOW_MATCH_SQL = """
SELECT w.window_id, e.fid FROM watch_windows w JOIN geo_events e
  ON e.geom IS NOT NULL AND e.geom.x >= w.xmin AND e.geom.x <= w.xmax AND e.geom.y >= w.ymin AND e.geom.y <= w.ymax
 AND e.dtg > w.t_start AND e.dtg < w.t_end
WHERE w.xmin IS NOT NULL AND w.ymin IS NOT NULL AND w.xmax IS NOT NULL AND w.ymax IS NOT NULL
  AND w.t_start IS NOT NULL AND w.t_end IS NOT NULL
  AND w.xmin <= w.xmax AND w.ymin <= w.ymax AND w.t_start <= w.t_end
"""

WINDOW_MATCHES_SQL = _WINDOW_MATCH_SQL

WINDOW_COUNTS_SQL = f"""
SELECT w.window_id,
       CASE WHEN w.xmin IS NOT NULL AND w.ymin IS NOT NULL AND w.xmax IS NOT NULL AND w.ymax IS NOT NULL
             AND w.t_start IS NOT NULL AND w.t_end IS NOT NULL
             AND w.xmin <= w.xmax AND w.ymin <= w.ymax AND w.t_start <= w.t_end
            THEN coalesce(m.n, 0) END AS n
FROM watch_windows w LEFT JOIN (SELECT window_id, count(*) AS n FROM ({_WINDOW_MATCH_SQL}) GROUP BY 1) m
  ON w.window_id = m.window_id
"""


def area_pairs_sql(extra_cols: str = "", features: str = "geo_events") -> str:
    from atlasql.plans import sqltext as q

    usable = (
        "SELECT area_id, area_name, rings, "
        "list_min(flatten(list_transform(rings, lambda r: list_transform(r, lambda p: p.x)))) AS xmin, "
        "list_max(flatten(list_transform(rings, lambda r: list_transform(r, lambda p: p.x)))) AS xmax, "
        "list_min(flatten(list_transform(rings, lambda r: list_transform(r, lambda p: p.y)))) AS ymin, "
        "list_max(flatten(list_transform(rings, lambda r: list_transform(r, lambda p: p.y)))) AS ymax "
        f"FROM (SELECT area_id, area_name, {q.decoded_rings('wkt')} AS rings FROM areas) WHERE rings IS NOT NULL"
    )
    return (
        f"SELECT a.area_id, e.fid{extra_cols} FROM ({usable}) a JOIN {features} e "
        "ON e.geom.x > a.xmin AND e.geom.x < a.xmax AND e.geom.y > a.ymin AND e.geom.y < a.ymax "
        f"WHERE {q.contains('a.rings', 'e.geom.x', 'e.geom.y')}"
    )


def _usable_areas_sql() -> str:
    from atlasql.plans import sqltext as q

    return f"SELECT area_id, area_name FROM areas WHERE {q.decoded_rings('wkt')} IS NOT NULL"


EVENTS_IN_AREAS_SQL = area_pairs_sql()

AREA_COUNTS_SQL = (
    f"SELECT u.area_id, u.area_name, coalesce(c.n, 0) AS n FROM ({_usable_areas_sql()}) u "
    f"LEFT JOIN (SELECT area_id, count(*) AS n FROM ({area_pairs_sql()}) GROUP BY 1) c ON u.area_id = c.area_id"
)

STREAM_AREA_COUNTS_SQL = f"SELECT area_id, count(*) AS n FROM ({area_pairs_sql()}) GROUP BY 1"

AREA_DAILY_COUNTS_SQL = (
    "SELECT area_id, strftime(make_timestamp(epoch_us(dtg)), '%Y%m%d') AS day, count(*) AS n "
    f"FROM ({area_pairs_sql(', e.dtg')}) "
    "WHERE dtg > TIMESTAMPTZ '2018-01-20 00:00:00+00' AND dtg < TIMESTAMPTZ '2019-01-31 12:00:00+00' GROUP BY 1, 2"
)
