"""What stands out in the feature table: hot spots in space and time, unusual
days of an area, and features that no place was given for."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atlasql.constants import REFERENCE_BOX, REFERENCE_PERIOD
from atlasql.functions import geohash as gh
from atlasql.functions.timefmt import utc_date
from atlasql.operators.nearest import nearest_places
from atlasql.operators.sizing import broadcast_if_small
from atlasql.plans import regions
from atlasql.plans.feature_counts import DAILY_CELL_COUNTS_SQL, reference_selection
from atlasql.sources.catalog import load_features, load_table

BITS = 25
DAYS_BEFORE, LEAST_FEATURES, DEVIATIONS = 28, 5, 3


def nearest_place_for_unplaced(spark: SparkSession, catalog: str) -> DataFrame:
    """The nearest gazetteer place, and its distance, for each feature that
    has a point but no place."""
    features = load_features(spark, catalog).where("place_id is null")
    features = features.select("fid", F.col("geom.x").alias("lon"), F.col("geom.y").alias("lat"))
    near = nearest_places(features, load_table(spark, catalog, "places").select("place_id", "lon", "lat"))
    # many features share a position
    return features.join(broadcast_if_small(near), ["lon", "lat"]).select("fid", "place_id", "distance_km")


# ------------------------------------------------------------ hot spots


def _indices(low: float, high: float, least: float, n: int) -> tuple[int, int]:
    """First and last of 2^n slices, from ``-least`` to ``least``, that touch [low, high]."""
    return tuple(min(int((v + least) / (2 * least) * (1 << n)), (1 << n) - 1) for v in (low, high))


def space_time_hotspots(spark: SparkSession, catalog: str) -> DataFrame:
    """The Getis-Ord Gi* score of each occupied day and 25-bit cell of the
    reference selection: how far the features on the same and neighbouring
    days and cells exceed what their number in the whole cube lets expect.

    Only occupied entries are stored and compared.  The cube's extent bounds
    their number whatever the table's size, so they are sent to all tasks."""
    days = [(d.date() - date(1970, 1, 1)).days for d in REFERENCE_PERIOD]
    columns = _indices(REFERENCE_BOX[0], REFERENCE_BOX[2], 180.0, gh.lon_bits(BITS))
    rows = _indices(REFERENCE_BOX[1], REFERENCE_BOX[3], 90.0, gh.lat_bits(BITS))
    axes = {"d": days, "cx": columns, "cy": rows}
    size = 1
    for first, last in axes.values():
        size *= last - first + 1
    day = F.unix_date(utc_date("dtg"))
    cube = reference_selection(spark, catalog).groupBy(day.alias("d"), gh.cell_of("geom", BITS).alias("cell")).agg(F.count("*").alias("n"))
    cube = cube.withColumns({"cx": gh.cell_column_index("cell", BITS), "cy": gh.cell_row_index("cell", BITS)}).checkpoint()
    total = cube.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0)).alias("squares")).first()

    steps = F.array(*(F.struct(*(F.lit(v).alias(f"s{a}") for a, v in zip(axes, (i, j, k)))) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)))
    around = cube.withColumn("s", F.explode(steps)).select("d", "cell", "cx", "cy", "n", *((F.col(a) + F.col(f"s.s{a}")).alias(f"at_{a}") for a in axes))
    others = cube.select(*(F.col(a).alias(f"at_{a}") for a in axes), F.col("n").alias("other"))
    near = around.join(F.broadcast(others), [f"at_{a}" for a in axes]).groupBy("d", "cell", "cx", "cy", "n").agg(F.sum("other").alias("n_near"))
    w = F.lit(1)
    for a, (first, last) in axes.items():
        w = w * (1 + (F.col(a) > first).cast("int") + (F.col(a) < last).cast("int"))
    mean = total["n"] / size
    deviation = max(0, size * total["squares"] - total["n"] ** 2) ** 0.5 / size
    spread = F.lit(deviation) * F.sqrt((size * w - w * w) / (size - 1))
    return near.select(
        F.date_format(F.date_from_unix_date("d"), "yyyyMMdd").alias("day"),
        "cell",
        gh.geohash_text("cell", BITS).alias("geohash"),
        "n",
        "n_near",
        F.when(spread > 0, (F.col("n_near") - F.lit(mean) * w) / spread).alias("z"),
    )


# The same scores by comparing all occupied entries, on cell numbers taken apart.
SPACE_TIME_HOTSPOTS_SQL = f"""
WITH cube AS (
  SELECT *, CAST(strptime(day, '%Y%m%d') AS DATE) AS d,
         CAST(list_sum([((cell >> (2 * i)) & 1) << i for i in range(13)]) AS BIGINT) AS cx,
         CAST(list_sum([((cell >> (2 * i + 1)) & 1) << i for i in range(12)]) AS BIGINT) AS cy
  FROM ({DAILY_CELL_COUNTS_SQL})),
t AS (SELECT sum(n) / 217152 AS m, sqrt(sum(n * n) / 217152 - (sum(n) / 217152) ** 2) AS s FROM cube),
near AS (
  SELECT a.day, a.cell, a.geohash, a.n, CAST(sum(b.n) AS BIGINT) AS n_near,
         any_value((CASE WHEN a.day IN ('20180120', '20190131') THEN 2 ELSE 3 END)
                   * (CASE WHEN a.cx IN (2275, 2298) THEN 2 ELSE 3 END) * (CASE WHEN a.cy IN (2844, 2867) THEN 2 ELSE 3 END)) AS w
  FROM cube a JOIN cube b ON abs(a.d - b.d) <= 1 AND abs(a.cx - b.cx) <= 1 AND abs(a.cy - b.cy) <= 1 GROUP BY 1, 2, 3, 4)
SELECT day, cell, geohash, n, n_near, (n_near - m * w) / (s * sqrt((217152 * w - w * w) / 217151)) AS z FROM near, t
"""


# ------------------------------------------------------------ unusual days


def unusual_days(daily: DataFrame) -> DataFrame:
    """``(area_id, day, n, mean_before)``: of daily counts ``(area_id, day, n)``
    in the reference period, the days with at least five features and more than
    the mean of the 28 days before plus three standard deviations.

    Days without features count as 0.  With ``s`` and ``q`` the sums of the
    counts and of their squares, the comparison is made on whole numbers,
    ``(28 n - s)^2 > 9 (28 q - s^2)``, so an exact tie stays one."""
    number = F.unix_date(F.to_date("day", "yyyyMMdd"))
    before = Window.partitionBy("area_id").orderBy("number").rangeBetween(-DAYS_BEFORE, -1)
    whole = F.col("n").cast("decimal(14,0)")
    sums = daily.withColumn("number", number).withColumns(
        {
            "s": F.coalesce(F.sum("n").over(before), F.lit(0)).cast("decimal(17,0)"),
            "q": F.coalesce(F.sum((whole * whole).cast("decimal(28,0)")).over(before), F.lit(0)).cast("decimal(34,0)"),
        }
    )
    above = (F.lit(DAYS_BEFORE) * whole - F.col("s")).cast("decimal(18,0)")
    spread = F.lit(DEVIATIONS**2) * (F.lit(DAYS_BEFORE) * F.col("q") - F.col("s") * F.col("s"))
    first = F.date_format(F.date_add(F.lit(REFERENCE_PERIOD[0].date()), DAYS_BEFORE), "yyyyMMdd")
    unusual = (F.col("n") >= LEAST_FEATURES) & (F.col("day") >= first) & (above > 0) & (above * above > spread)
    return sums.where(unusual).select("area_id", "day", "n", (F.col("s").cast("double") / DAYS_BEFORE).alias("mean_before"))


def area_unusual_days(spark: SparkSession, catalog: str) -> DataFrame:
    """Days on which a polygon of interest saw far more features than in the
    four weeks before."""
    return unusual_days(regions.area_daily_counts(spark, catalog))


AREA_UNUSUAL_DAYS_SQL = f"""
WITH daily AS (SELECT *, CAST(strptime(day, '%Y%m%d') AS DATE) AS d FROM ({regions.AREA_DAILY_COUNTS_SQL})),
sums AS (SELECT a.area_id, a.day, a.n, CAST(coalesce(sum(b.n), 0) AS HUGEINT) AS s, CAST(coalesce(sum(b.n * b.n), 0) AS HUGEINT) AS q
         FROM daily a LEFT JOIN daily b ON a.area_id = b.area_id AND b.d BETWEEN a.d - 28 AND a.d - 1 GROUP BY 1, 2, 3)
SELECT area_id, day, n, s / 28 AS mean_before FROM sums
WHERE n >= 5 AND day >= '20180217' AND 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)
"""
