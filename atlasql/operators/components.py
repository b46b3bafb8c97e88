"""Connected components of a graph given as an edge table.

The alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): each round is one
aggregate and one join over the edges, every node ends up linked directly
to the least node of its component, and the number of rounds grows with the
logarithm of the component size rather than with its diameter.  Each round
is checkpointed to the shared checkpoint folder, so plans stay short and a
lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasql.sources.catalog import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    lower = both.where(F.col("v") <= F.col("u"))
    least = lower.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = lower.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    out = out.unionByName(least.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, label)``: every node of ``nodes`` (column ``node``) labelled
    with the least node of its component in the graph of ``edges`` (columns
    ``src``, ``dst``, either direction)."""
    spark = nodes.sparkSession
    checkpoint_root(spark)
    current = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where(F.col("u") != F.col("v"))
    current = current.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct().checkpoint(eager=True)
    for _ in range(max_rounds):
        after = _small_star(_large_star(current))
        after = after.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct().checkpoint(eager=True)
        changed = after.exceptAll(current).limit(1).count() + current.exceptAll(after).limit(1).count()
        current = after
        if changed == 0:
            break
    else:
        raise RuntimeError("components did not settle")
    # every edge now joins a node (larger side) to its component's least node
    star = current.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("label"))
    return nodes.select("node").distinct().join(star, "node", "left").select(
        "node", F.coalesce(F.least("label", "node"), F.col("node")).alias("label")
    )
