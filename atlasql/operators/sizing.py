"""Size checks that decide between a broadcast and a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a key table that may be broadcast (about 100 MB of hashed keys).
BROADCAST_ROW_LIMIT = 5_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when a count shows at most ``limit`` rows;
    otherwise ``df`` unchanged, so the join shuffles both sides."""
    n = df.agg(F.count(F.lit(1))).first()[0]
    return F.broadcast(df) if n <= limit else df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work when the
    input has fewer partitions than the cluster has cores (a few large files
    read as one split each).  Inputs that already have enough partitions, as
    any large table does, pass through without a shuffle."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
