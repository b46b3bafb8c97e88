"""Counting jobs over a stored feature table.

Each job takes a Spark session and a catalog root and returns a lazy
DataFrame.  The reference selection is the box (-80, 35, -79, 36), edges
included, during 2018-01-20T00:00Z to 2019-01-31T12:00Z, ends excluded.  The
filters are plain comparisons that reach the Parquet scan; groups are keyed
on numbers and labelled after the aggregate.

Beside each job, a ``*_SQL`` constant states the same result in plain SQL
over the raw tables (DuckDB dialect), used by the tests as an independent
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasql.constants import REFERENCE_BOX, REFERENCE_PERIOD, SQUARE_BOX
from atlasql.functions import geohash as gh
from atlasql.functions.timefmt import day_text, micros_between, month_text, utc_date
from atlasql.operators import aggregates as agg
from atlasql.operators.selection import (
    bbox_predicate,
    box_contains_predicate,
    during_predicate,
    filter_space_time,
)
from atlasql.plans import sqltext as q
from atlasql.sources.catalog import load_features, work_folder
from atlasql.sources.sinks import read_counts, write_counts


def reference_selection(spark: SparkSession, catalog: str) -> DataFrame:
    """Features in the reference box during the reference period."""
    return filter_space_time(load_features(spark, catalog), REFERENCE_BOX, REFERENCE_PERIOD)


# ------------------------------------------------------------ per day


def daily_counts_box_period(spark: SparkSession, catalog: str, out: str | None = None) -> DataFrame:
    """Features in the reference box and period per UTC day, written as
    ``day<TAB>n`` lines to ``out`` (a new folder by default) and returned as
    read back from those lines."""
    counts = agg.count_by_day(reference_selection(spark, catalog))
    out = out or work_folder(spark, "daily_counts_box_period")
    write_counts(counts, out, "day")
    return read_counts(spark, out, "day")


DAILY_COUNTS_BOX_PERIOD_SQL = f"""
SELECT {q.utc_day('dtg')} AS day, count(*) AS n
FROM geo_events WHERE {q.BOX_PERIOD_WHERE}
GROUP BY 1
"""


def daily_counts_box_period_local(spark: SparkSession, catalog: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """Reference selection per calendar day of ``tz``; the period stays in UTC."""
    return agg.count_by_day(reference_selection(spark, catalog), tz=tz)


DAILY_COUNTS_BOX_PERIOD_LOCAL_SQL = f"""
SELECT strftime(make_timestamp(epoch_us(dtg) + 28800000000), '%Y%m%d') AS day, count(*) AS n
FROM geo_events WHERE {q.BOX_PERIOD_WHERE}
GROUP BY 1
"""


def daily_counts_all(spark: SparkSession, catalog: str) -> DataFrame:
    """Every feature per UTC day; null times form one row with a null day."""
    return agg.count_by_day(load_features(spark, catalog))


DAILY_COUNTS_ALL_SQL = f"SELECT {q.utc_day('dtg')} AS day, count(*) AS n FROM geo_events GROUP BY 1"


def monthly_counts(spark: SparkSession, catalog: str) -> DataFrame:
    """Every feature per UTC month ``yyyyMM``; null times form one row."""
    return agg.count_by_month(load_features(spark, catalog))


MONTHLY_COUNTS_SQL = f"SELECT {q.utc_month('dtg')} AS ym, count(*) AS n FROM geo_events GROUP BY 1"


def daily_counts_rolling(spark: SparkSession, catalog: str) -> DataFrame:
    """Reference selection per UTC day with the trailing seven-day total."""
    return agg.trailing_day_sums(agg.count_by_day(reference_selection(spark, catalog)), 7)


DAILY_COUNTS_ROLLING_SQL = f"""
WITH d AS (
  SELECT CAST(make_timestamp(epoch_us(dtg)) AS DATE) AS d, count(*) AS n
  FROM geo_events WHERE {q.BOX_PERIOD_WHERE} GROUP BY 1)
SELECT strftime(a.d, '%Y%m%d') AS day, a.n AS n,
       (SELECT sum(b.n) FROM d b WHERE b.d BETWEEN a.d - INTERVAL 6 DAY AND a.d) AS n_7d
FROM d a
"""


def top_days(spark: SparkSession, catalog: str, k: int = 10) -> DataFrame:
    """The ``k`` UTC days with the most reference features, ties by day."""
    daily = agg.count_by_day(reference_selection(spark, catalog))
    ranked = agg.top_k(daily, k, [F.col("n").desc(), F.col("day").asc()])
    return ranked.select("rank", "day", "n")


TOP_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, day) AS INTEGER) AS rank, day, n FROM (
  SELECT {q.utc_day('dtg')} AS day, count(*) AS n FROM geo_events WHERE {q.BOX_PERIOD_WHERE} GROUP BY 1)
ORDER BY n DESC, day LIMIT 10
"""


def mean_tone_by_day_box(spark: SparkSession, catalog: str) -> DataFrame:
    """Reference selection per UTC day: row count and mean non-null tone."""
    sel = reference_selection(spark, catalog)
    out = sel.groupBy(F.unix_date(utc_date("dtg")).alias("_d")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("avg_tone").alias("mean_tone")
    )
    return out.select(F.date_format(F.date_from_unix_date("_d"), "yyyyMMdd").alias("day"), "n", "mean_tone")


MEAN_TONE_BY_DAY_BOX_SQL = f"""
SELECT {q.utc_day('dtg')} AS day, count(*) AS n, avg(avg_tone) AS mean_tone
FROM geo_events WHERE {q.BOX_PERIOD_WHERE} GROUP BY 1
"""


# ------------------------------------------------------------ per cell


def geohash_counts_box_period(spark: SparkSession, catalog: str, out: str | None = None) -> DataFrame:
    """Reference selection per 25-bit cell, written as ``geohash<TAB>n`` lines
    to ``out`` (a new folder by default).  The counts are computed once and
    stored as Parquet; the lines are written from that small result."""
    counts = agg.count_by_cell(reference_selection(spark, catalog), 25)
    out = out or work_folder(spark, "geohash_counts_box_period")
    counts.write.mode("errorifexists").parquet(f"{out}/counts")
    stored = spark.read.parquet(f"{out}/counts")
    write_counts(stored, f"{out}/lines", "geohash")
    return stored


GEOHASH_COUNTS_BOX_PERIOD_SQL = f"""
SELECT cell, {q.geohash('cell', 25)} AS geohash, n FROM (
  SELECT {q.cell('geom', 25)} AS cell, count(*) AS n FROM geo_events WHERE {q.BOX_PERIOD_WHERE} GROUP BY 1)
"""


def density_grid(spark: SparkSession, catalog: str, bits: int = 20) -> DataFrame:
    """Every feature per ``bits``-bit cell with the cell's text and centre;
    features without a point form one row with null cell."""
    return agg.count_by_geohash(load_features(spark, catalog), bits)


DENSITY_GRID_SQL = f"""
SELECT {q.geohash('cell', 20)} AS geohash, cell, 20 AS bits,
       -180 + ((list_sum([((cell >> (2 * i + 1)) & 1) << i for i in range(10)])) + 0.5) * 360.0 / 1024 AS lon,
       -90 + ((list_sum([((cell >> (2 * i)) & 1) << i for i in range(10)])) + 0.5) * 180.0 / 1024 AS lat,
       n
FROM (SELECT {q.cell('geom', 20)} AS cell, count(*) AS n FROM geo_events GROUP BY 1)
"""


def daily_cell_counts(spark: SparkSession, catalog: str) -> DataFrame:
    """Reference selection per UTC day and 25-bit cell."""
    return agg.count_by_day_and_cell(reference_selection(spark, catalog), 25)


DAILY_CELL_COUNTS_SQL = f"""
SELECT day, cell, {q.geohash('cell', 25)} AS geohash, n FROM (
  SELECT {q.utc_day('dtg')} AS day, {q.cell('geom', 25)} AS cell, count(*) AS n
  FROM geo_events WHERE {q.BOX_PERIOD_WHERE} GROUP BY 1, 2)
"""


def geohash_rollup(spark: SparkSession, catalog: str) -> DataFrame:
    """Reference selection per cell at 5, 10, 15, 20 and 25 bits."""
    return agg.count_by_geohash_levels(reference_selection(spark, catalog), [5, 10, 15, 20, 25])


GEOHASH_ROLLUP_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({b} AS INTEGER) AS bits, cell, {q.geohash('cell', b)} AS geohash, n FROM ("
    f"SELECT {q.cell('geom', b)} AS cell, count(*) AS n FROM geo_events WHERE {q.BOX_PERIOD_WHERE} GROUP BY 1)"
    for b in (5, 10, 15, 20, 25)
)


def distinct_cells_per_day(spark: SparkSession, catalog: str) -> DataFrame:
    """Reference selection per UTC day: rows and distinct 25-bit cells."""
    return agg.distinct_cells_by_day(reference_selection(spark, catalog), 25)


DISTINCT_CELLS_PER_DAY_SQL = f"""
SELECT {q.utc_day('dtg')} AS day, count(*) AS n, count(DISTINCT {q.cell('geom', 25)}) AS n_cells
FROM geo_events WHERE {q.BOX_PERIOD_WHERE} GROUP BY 1
"""


def first_last_seen_per_cell(spark: SparkSession, catalog: str) -> DataFrame:
    """Reference selection per 25-bit cell: count, first and last time."""
    return agg.first_last_by_cell(reference_selection(spark, catalog), 25)


FIRST_LAST_SEEN_PER_CELL_SQL = f"""
SELECT cell, {q.geohash('cell', 25)} AS geohash, n, first_dtg, last_dtg FROM (
  SELECT {q.cell('geom', 25)} AS cell, count(*) AS n, min(dtg) AS first_dtg, max(dtg) AS last_dtg
  FROM geo_events WHERE {q.BOX_PERIOD_WHERE} GROUP BY 1)
"""


def top_cells(spark: SparkSession, catalog: str, k: int = 20) -> DataFrame:
    """The ``k`` 25-bit cells with the most reference features, ties by cell."""
    cells = agg.count_by_cell(reference_selection(spark, catalog), 25)
    ranked = agg.top_k(cells, k, [F.col("n").desc(), F.col("cell").asc()])
    return ranked.select("rank", "cell", "geohash", "n")


TOP_CELLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, cell) AS INTEGER) AS rank, cell, {q.geohash('cell', 25)} AS geohash, n
FROM (SELECT {q.cell('geom', 25)} AS cell, count(*) AS n FROM geo_events WHERE {q.BOX_PERIOD_WHERE} GROUP BY 1)
ORDER BY n DESC, cell LIMIT 20
"""


def cell_counts_by_month(spark: SparkSession, catalog: str, bits: int = 20) -> DataFrame:
    """Features with a time and a point per UTC month and ``bits``-bit cell."""
    f = load_features(spark, catalog).where(F.col("dtg").isNotNull() & F.col("geom").isNotNull())
    counts = f.groupBy(month_text("dtg").alias("ym"), gh.cell_of("geom", bits).alias("cell")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select("ym", "cell", gh.geohash_text("cell", bits).alias("geohash"), "n")


CELL_COUNTS_BY_MONTH_SQL = f"""
SELECT ym, cell, {q.geohash('cell', 20)} AS geohash, n FROM (
  SELECT {q.utc_month('dtg')} AS ym, {q.cell('geom', 20)} AS cell, count(*) AS n
  FROM geo_events WHERE dtg IS NOT NULL AND geom IS NOT NULL GROUP BY 1, 2)
"""


# ------------------------------------------------------------ totals


def count_box_period(spark: SparkSession, catalog: str) -> DataFrame:
    """One row: features in the reference box, in the reference period, and
    in both, from a single scan."""
    f = load_features(spark, catalog)
    in_box = bbox_predicate(REFERENCE_BOX)
    in_period = during_predicate(REFERENCE_PERIOD)
    return f.agg(
        F.count_if(F.coalesce(in_box, F.lit(False))).alias("n_box"),
        F.count_if(F.coalesce(in_period, F.lit(False))).alias("n_period"),
        F.count_if(F.coalesce(in_box & in_period, F.lit(False))).alias("n"),
    )


COUNT_BOX_PERIOD_SQL = f"""
SELECT count(*) FILTER (WHERE {q.BOX_WHERE}) AS n_box,
       count(*) FILTER (WHERE {q.PERIOD_WHERE}) AS n_period,
       count(*) FILTER (WHERE {q.BOX_PERIOD_WHERE}) AS n
FROM geo_events
"""


def square_polygon_count(spark: SparkSession, catalog: str) -> DataFrame:
    """Features strictly inside POLYGON((0 0, 0 90, 90 90, 90 0, 0 0))."""
    from atlasql.constants import SQUARE_WKT
    from atlasql.operators.selection import filter_polygon

    return agg.count_features(filter_polygon(load_features(spark, catalog), SQUARE_WKT))


SQUARE_POLYGON_COUNT_SQL = "SELECT count(*) AS n FROM geo_events WHERE geom.x > 0 AND geom.x < 90 AND geom.y > 0 AND geom.y < 90"


def square_polygon_count_and_sample(spark: SparkSession, catalog: str, n: int = 10) -> DataFrame:
    """Ten features strictly inside the square (0, 0, 90, 90), each with the
    total count of such features; the total is a scalar subquery over the
    same selection, so both come from one plan."""
    inside = load_features(spark, catalog).where(box_contains_predicate(SQUARE_BOX))
    total = inside.agg(F.count(F.lit(1))).scalar()
    return inside.select("fid", "dtg", "geom").limit(n).withColumn("n_total", total)


def country_relations_by_month(spark: SparkSession, catalog: str) -> DataFrame:
    """Per UTC month and directed pair of acting and receiving country, the
    events and their mean impact score."""
    known = load_features(spark, catalog).where("dtg is not null and actor1_country is not null and actor2_country is not null")
    score = F.when(~F.isnan("goldstein"), F.col("goldstein"))
    return known.groupBy(month_text("dtg").alias("ym"), "actor1_country", "actor2_country").agg(F.count("*").alias("n"), F.avg(score).alias("mean_goldstein"))


COUNTRY_RELATIONS_BY_MONTH_SQL = f"""
SELECT {q.utc_month('dtg')} AS ym, actor1_country, actor2_country, count(*) AS n,
       avg(goldstein) FILTER (WHERE NOT isnan(goldstein)) AS mean_goldstein
FROM geo_events WHERE dtg IS NOT NULL AND actor1_country IS NOT NULL AND actor2_country IS NOT NULL GROUP BY ALL
"""


def feature_table_quality(spark: SparkSession, catalog: str) -> DataFrame:
    """One row of health figures for the feature table:
    rows, missing times and points, bad coordinates, repeated ids, the time
    range and rows stored more than 48 hours after their event."""
    f = load_features(spark, catalog)
    x, y = F.col("geom.x"), F.col("geom.y")
    bad = F.col("geom").isNotNull() & (
        x.isNull() | y.isNull() | F.isnan(x) | F.isnan(y) | (x < -180) | (x > 180) | (y < -90) | (y > 90)
    )
    late = micros_between("ingested_at", "dtg") > F.lit(48 * 3600 * 1_000_000)
    count_if = lambda c, name: F.count_if(F.coalesce(c, F.lit(False))).alias(name)
    figures = f.agg(
        F.count("*").alias("n_rows"),
        count_if(F.col("dtg").isNull(), "n_null_dtg"),
        count_if(F.col("geom").isNull(), "n_null_geom"),
        count_if(bad, "n_bad_geom"),
        F.min("dtg").alias("min_dtg"),
        F.max("dtg").alias("max_dtg"),
        count_if(late, "n_late"),
    )
    # only ids are shuffled
    ids = f.groupBy("fid").count().agg(F.count("*").alias("n_ids"))
    return figures.join(ids, F.lit(True)).select(
        "n_rows", "n_null_dtg", "n_null_geom", "n_bad_geom", (F.col("n_rows") - F.col("n_ids")).alias("n_repeated_fid"), "min_dtg", "max_dtg", "n_late"
    )


FEATURE_TABLE_QUALITY_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE dtg IS NULL) AS n_null_dtg,
       count(*) FILTER (WHERE geom IS NULL) AS n_null_geom,
       count(*) FILTER (WHERE geom IS NOT NULL AND (geom.x IS NULL OR geom.y IS NULL OR isnan(geom.x) OR isnan(geom.y)
                        OR geom.x < -180 OR geom.x > 180 OR geom.y < -90 OR geom.y > 90)) AS n_bad_geom,
       count(*) - count(DISTINCT fid) AS n_repeated_fid,
       min(dtg) AS min_dtg, max(dtg) AS max_dtg,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(dtg) > 172800000000) AS n_late
FROM geo_events
"""


def late_rows_by_month(spark: SparkSession, catalog: str) -> DataFrame:
    """Per UTC month of event time: rows, rows stored more than 48 hours
    after the event, and the longest delay in hours."""
    f = load_features(spark, catalog).where(F.col("dtg").isNotNull())
    delay = micros_between("ingested_at", "dtg")
    out = f.groupBy(month_text("dtg").alias("ym")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(delay > F.lit(48 * 3600 * 1_000_000), F.lit(False))).alias("n_late"),
        F.max(delay).alias("_max_delay"),
    )
    return out.select("ym", "n", "n_late", (F.col("_max_delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours"))


LATE_ROWS_BY_MONTH_SQL = f"""
SELECT {q.utc_month('dtg')} AS ym, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(dtg) > 172800000000) AS n_late,
       max(epoch_us(ingested_at) - epoch_us(dtg)) / 3600000000.0 AS max_delay_hours
FROM geo_events WHERE dtg IS NOT NULL GROUP BY 1
"""


# ------------------------------------------------------------ by attribute


def event_root_counts_box_period(spark: SparkSession, catalog: str) -> DataFrame:
    """Reference selection per event root code: rows and summed mentions."""
    return reference_selection(spark, catalog).groupBy("event_root_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("num_mentions").cast("long")).alias("mentions")
    )


EVENT_ROOT_COUNTS_BOX_PERIOD_SQL = f"""
SELECT event_root_code, count(*) AS n, sum(num_mentions) AS mentions
FROM geo_events WHERE {q.BOX_PERIOD_WHERE} GROUP BY 1
"""


def place_counts_box_period(spark: SparkSession, catalog: str) -> DataFrame:
    """Reference selection per gazetteer place with its name and country.

    The rows are counted per place first; only the per-place counts meet the
    gazetteer, so the join sees one row per place and Spark is free to
    broadcast whichever side its size statistics show to be small."""
    from atlasql.sources.catalog import load_table

    counts = reference_selection(spark, catalog).groupBy("place_id").agg(F.count(F.lit(1)).alias("n"))
    places = load_table(spark, catalog, "places").select("place_id", "place_name", "country_code")
    joined = counts.join(places, counts.place_id == places.place_id, "left")
    return joined.select(counts.place_id, "place_name", "country_code", "n")


PLACE_COUNTS_BOX_PERIOD_SQL = f"""
SELECT c.place_id, p.place_name, p.country_code, c.n
FROM (SELECT place_id, count(*) AS n FROM geo_events WHERE {q.BOX_PERIOD_WHERE} GROUP BY 1) c
LEFT JOIN places p ON c.place_id = p.place_id
"""


# ------------------------------------------------------------ labels


def tag_geohash_cells(spark: SparkSession, catalog: str) -> DataFrame:
    """Every feature with its cell at 25 and at 9 bits, as numbers and text."""
    f = load_features(spark, catalog).select("fid", "geom")
    return f.select(
        "fid",
        gh.cell_of("geom", 25).alias("cell_25"),
        gh.cell_of("geom", 9).alias("cell_9"),
    ).select(
        "fid",
        "cell_25",
        gh.geohash_text("cell_25", 25).alias("geohash_25"),
        "cell_9",
        gh.geohash_text("cell_9", 9).alias("geohash_9"),
    )


TAG_GEOHASH_CELLS_SQL = f"""
SELECT fid, cell_25, {q.geohash('cell_25', 25)} AS geohash_25, cell_9, {q.geohash('cell_9', 9)} AS geohash_9
FROM (SELECT fid, {q.cell('geom', 25)} AS cell_25, {q.cell('geom', 9)} AS cell_9 FROM geo_events)
"""


def tag_local_day(spark: SparkSession, catalog: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """Every feature with its UTC day and its day in zone ``tz``."""
    f = load_features(spark, catalog).select("fid", "dtg")
    return f.select("fid", day_text("dtg").alias("day_utc"), day_text("dtg", tz).alias("day_local"))


TAG_LOCAL_DAY_SQL = f"""
SELECT fid, {q.utc_day('dtg')} AS day_utc,
       strftime(make_timestamp(epoch_us(dtg) + 28800000000), '%Y%m%d') AS day_local
FROM geo_events
"""


def polygon_with_hole_filter(spark: SparkSession, catalog: str) -> DataFrame:
    """Features strictly inside the square ring around the reference box (a
    shell with the box as its hole); the constant polygon is unrolled into
    comparisons that keep whole-stage code generation and reach the scan."""
    from atlasql.constants import RING_AROUND_BOX_WKT
    from atlasql.operators.selection import filter_polygon

    return filter_polygon(load_features(spark, catalog), RING_AROUND_BOX_WKT).select("fid", "dtg", "geom")


POLYGON_WITH_HOLE_FILTER_SQL = """
SELECT fid, dtg, geom FROM geo_events
WHERE geom IS NOT NULL AND geom.x > -82 AND geom.x < -76 AND geom.y > 33 AND geom.y < 37
  AND NOT (geom.x >= -80 AND geom.x <= -79 AND geom.y >= 35 AND geom.y <= 36)
"""
