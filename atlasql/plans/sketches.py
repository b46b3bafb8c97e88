"""Approximate summaries of a feature table with mergeable sketches.

Each estimate is computed per task and merged in the shuffle, so the state
per group is a few kilobytes however many rows the group holds:
HyperLogLog for distinct counts and a quantile sketch for percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasql.functions import geohash as gh
from atlasql.functions.timefmt import utc_date
from atlasql.plans.feature_counts import reference_selection
from atlasql.sources.catalog import load_features

# Relative standard deviation of the HyperLogLog++ distinct-count sketches.
DISTINCT_RSD = 0.01


def approx_distinct_cells_per_day(spark: SparkSession, catalog: str) -> DataFrame:
    """Per UTC day of the reference selection, the estimated number of
    distinct 25-bit cells holding its features."""
    sel = reference_selection(spark, catalog)
    est = sel.groupBy(F.unix_date(utc_date("dtg")).alias("_d")).agg(
        F.approx_count_distinct(gh.cell_of("geom", 25), DISTINCT_RSD).alias("n_cells_est")
    )
    return est.select(
        F.date_format(F.date_from_unix_date("_d"), "yyyyMMdd").alias("day"),
        F.greatest(F.col("n_cells_est"), F.lit(1)).cast("long").alias("n_cells_est"),
    )


def approx_distinct_actors_by_country(spark: SparkSession, catalog: str) -> DataFrame:
    """Per actor country, the estimated number of distinct actor codes."""
    f = load_features(spark, catalog).where(F.col("actor1_country").isNotNull() & F.col("actor1_code").isNotNull())
    est = f.groupBy("actor1_country").agg(F.approx_count_distinct("actor1_code", DISTINCT_RSD).alias("n"))
    return est.select("actor1_country", F.greatest(F.col("n"), F.lit(1)).cast("long").alias("n_actors_est"))


def approx_tone_quantiles_by_root(spark: SparkSession, catalog: str, accuracy: int = 10_000) -> DataFrame:
    """Per event root code, the estimated median and 90th percentile of the
    average tone (rank error about 1/accuracy of the group size)."""
    f = load_features(spark, catalog).where(F.col("avg_tone").isNotNull() & ~F.isnan("avg_tone"))
    q = f.groupBy("event_root_code").agg(F.percentile_approx("avg_tone", [0.5, 0.9], accuracy).alias("q"))
    return q.select("event_root_code", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_places(spark: SparkSession, catalog: str, share: float = 0.01) -> DataFrame:
    """Places holding at least ``share`` of all features that have a place.

    Counts per place are partial-aggregated in every task, so the shuffle
    carries one row per place and task, and a place holding a tenth of the
    table costs no more than any other; the total is a scalar subquery over
    the same counts.  The counts reported are exact, which is within any
    error an estimate would be allowed."""
    f = load_features(spark, catalog).where(F.col("place_id").isNotNull())
    counts = f.groupBy("place_id").agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.agg(F.sum("n_est")).scalar()
    return counts.where(F.col("n_est") >= F.lit(share) * total).select("place_id", "n_est")
