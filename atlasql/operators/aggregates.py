"""Counts of features: in total, per day, per geohash cell, and their
roll-ups, rankings and trailing sums.

Groups are keyed on compact numbers (the UTC day as an ``int``, the cell as a
``bigint``) and text labels are derived after the aggregate, so the shuffle
carries 12-byte keys and partial (map-side) aggregation collapses hot keys
before they leave the task: a place holding a third of all rows sends one
partial count per task, not a third of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlasql.constants import DTG, GEOM
from atlasql.functions import geohash as gh
from atlasql.functions.timefmt import local_date, utc_date


def _day_number(time: str, tz: str) -> Column:
    return F.unix_date(local_date(F.col(time), tz))


def _day_label(day_number: Column) -> Column:
    return F.date_format(F.date_from_unix_date(day_number), "yyyyMMdd")


def count_features(df: DataFrame) -> DataFrame:
    """One row ``n``: the number of rows; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_by_day(df: DataFrame, time: str = DTG, tz: str = "UTC") -> DataFrame:
    """``(day, n)`` per calendar day of ``time`` in zone ``tz``, day as
    ``yyyyMMdd``; rows with a null time form one row with a null day."""
    counts = df.groupBy(_day_number(time, tz).alias("_d")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(_day_label(F.col("_d")).alias("day"), "n")


def count_by_month(df: DataFrame, time: str = DTG) -> DataFrame:
    """``(ym, n)`` per UTC month of ``time`` as ``yyyyMM``; null times form one
    row with a null month."""
    month_start = F.trunc(utc_date(F.col(time)), "month")
    counts = df.groupBy(month_start.alias("_m")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.date_format("_m", "yyyyMM").alias("ym"), "n")


def count_by_cell(df: DataFrame, bits: int = 25, geom: str = GEOM) -> DataFrame:
    """``(cell, geohash, n)`` per ``bits``-bit cell; rows without a cell (null
    or out-of-range points) form one row with null cell and text."""
    counts = df.groupBy(gh.cell_of(geom, bits).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("cell", gh.geohash_text("cell", bits).alias("geohash"), "n")


def count_by_geohash(df: DataFrame, bits: int = 25, geom: str = GEOM) -> DataFrame:
    """Density grid: ``(geohash, cell, bits, lon, lat, n)`` per cell, with the
    cell's centre as ``lon``, ``lat``."""
    counts = df.groupBy(gh.cell_of(geom, bits).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        gh.geohash_text("cell", bits).alias("geohash"),
        "cell",
        F.lit(bits).cast("int").alias("bits"),
        gh.cell_center_lon("cell", bits).alias("lon"),
        gh.cell_center_lat("cell", bits).alias("lat"),
        "n",
    )


def count_by_geohash_levels(df: DataFrame, levels: list[int], geom: str = GEOM) -> DataFrame:
    """``(bits, cell, geohash, n)`` at several precisions in one pass.

    Rows are first counted at the finest level; coarser cells are bit
    prefixes of finer ones, so the coarse counts are sums over the (much
    smaller) fine counts rather than another pass over the rows."""
    levels = sorted(set(levels))
    finest = levels[-1]
    fine = df.where(F.col(geom).isNotNull()).groupBy(gh.cell_of(geom, finest).alias("cell")).agg(
        F.count(F.lit(1)).alias("n")
    ).where(F.col("cell").isNotNull())
    level_col = F.explode(F.array(*(F.lit(b) for b in levels))).alias("bits")
    exploded = fine.select(level_col, "cell", "n").select(
        "bits", F.expr(f"shiftright(cell, {finest} - bits)").alias("cell"), "n"
    )
    rolled = exploded.groupBy("bits", "cell").agg(F.sum("n").alias("n"))
    return rolled.select(
        F.col("bits").cast("int").alias("bits"),
        "cell",
        gh.geohash_text_any("cell", "bits").alias("geohash"),
        F.col("n").cast("long").alias("n"),
    )


def count_by_day_and_cell(df: DataFrame, bits: int = 25, time: str = DTG, geom: str = GEOM) -> DataFrame:
    """Space-time cube: ``(day, cell, geohash, n)`` per UTC day and cell."""
    counts = df.groupBy(
        _day_number(time, "UTC").alias("_d"), gh.cell_of(geom, bits).alias("cell")
    ).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(_day_label(F.col("_d")).alias("day"), "cell", gh.geohash_text("cell", bits).alias("geohash"), "n")


def distinct_cells_by_day(df: DataFrame, bits: int = 25, time: str = DTG, geom: str = GEOM) -> DataFrame:
    """``(day, n, n_cells)``: rows and distinct cells per UTC day, as two
    stacked aggregates (per day and cell, then per day) that both combine
    map-side instead of one distinct aggregate."""
    per_cell = df.groupBy(
        _day_number(time, "UTC").alias("_d"), gh.cell_of(geom, bits).alias("cell")
    ).agg(F.count(F.lit(1)).alias("n"))
    per_day = per_cell.groupBy("_d").agg(F.sum("n").alias("n"), F.count("cell").alias("n_cells"))
    return per_day.select(_day_label(F.col("_d")).alias("day"), F.col("n").cast("long").alias("n"), "n_cells")


def first_last_by_cell(df: DataFrame, bits: int = 25, time: str = DTG, geom: str = GEOM) -> DataFrame:
    """``(cell, geohash, n, first_dtg, last_dtg)`` per cell."""
    agg = df.groupBy(gh.cell_of(geom, bits).alias("cell")).agg(
        F.count(F.lit(1)).alias("n"), F.min(time).alias("first_dtg"), F.max(time).alias("last_dtg")
    )
    return agg.select("cell", gh.geohash_text("cell", bits).alias("geohash"), "n", "first_dtg", "last_dtg")


def trailing_day_sums(daily: DataFrame, days: int = 7) -> DataFrame:
    """Add ``n_{days}d``, the sum of ``n`` over the ``days`` calendar days
    ending on each day (missing days count zero).

    Each day's count is sent to the ``days`` days it contributes to and summed
    there, a shuffle on the day key; no window over the whole table funnels
    every day into one task."""
    d = daily.select(F.unix_date(F.to_date("day", "yyyyMMdd")).alias("_d"), "n")
    spread = d.select("_d", "n", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k")).select(
        (F.col("_d") + F.col("_k")).alias("_d"), "n"
    )
    sums = spread.groupBy("_d").agg(F.sum("n").alias(f"n_{days}d"))
    out = d.join(sums, "_d", "left")
    return out.select(_day_label(F.col("_d")).alias("day"), "n", F.col(f"n_{days}d").cast("long").alias(f"n_{days}d"))


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``rank``.  Each
    task keeps its own top ``k`` and one merge picks the winners (Spark's
    ``TakeOrderedAndProject``); only ``k`` rows reach the numbering step."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(_single_window(order)).cast(T.IntegerType()))


def _single_window(order: list[Column]):
    from pyspark.sql import Window

    # numbers at most k rows that a limit has already gathered into one partition
    return Window.orderBy(*order)
