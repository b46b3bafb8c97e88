"""Density-based clustering (DBSCAN) of points, exact, on a grid.

A point is core when at least ``min_pts`` points (itself included) lie within
``eps`` of it; clusters are the groups of core points linked through pairs
within ``eps``; a non-core point within ``eps`` of a core point joins one of
their clusters.  Distances are planar.

The work is bounded per point rather than per group:

* Equal coordinates are merged into one location with a multiplicity.
* Locations fall in square cells of side ``eps / 2``; any two points of a
  cell are within ``eps``, so a cell holding ``min_pts`` points makes all of
  them core with no distance computed.  Only locations of the other, sparse
  cells (fewer than ``min_pts`` each) are paired with the locations of the
  cells around them, so each location meets at most a fixed number of
  partners.
* Core points of one cell are linked to each other.  Two nearby cells are
  linked when some pair of their core points is within ``eps``: decided from
  the cells' core bounding boxes when those are entirely within or beyond
  ``eps``, by the point pairs when one side has few core locations, and
  otherwise by splitting both cells into quarters and deciding the quarter
  pairs the same way, level by level.
* Linked cells form clusters through the connected components of their links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasql.operators.components import connected_components
from atlasql.sources.catalog import checkpoint_root

# Grid levels below the eps/2 cells; coordinates at the finest level are
# floor(x / (eps / 2 / 2**DEPTH)), and every coarser level is a shift of it.
DEPTH = 20
# A cell pair whose smaller side has at most this many core locations is
# decided from its point pairs instead of being split further.
SMALL_SIDE = 32
# Neighbouring cells searched around a cell of side eps/2 (covers eps with a
# cell to spare for rounding at cell edges).
REACH = 3
_OFFSET = 1 << 30


def _dist(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return F.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by))


def _offsets(reach: int, half: bool) -> Column:
    pairs = [
        (dx, dy)
        for dx in range(-reach, reach + 1)
        for dy in range(-reach, reach + 1)
        if not half or (dx, dy) > (0, 0)
    ]
    return F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in pairs))


def _cell_key(cx: Column, cy: Column) -> Column:
    return F.shiftleft(cx + _OFFSET, 31).bitwiseOR(cy + _OFFSET)


def dbscan(points: DataFrame, eps: float, min_pts: int, id_col: str = "fid") -> DataFrame:
    """``(id, is_core, cluster)`` for every row of ``points`` (columns
    ``id_col``, ``x``, ``y``); ``cluster`` is the least id among the core
    points of the row's cluster, null for noise."""
    spark = points.sparkSession
    checkpoint_root(spark)
    fine = eps / 2 / (1 << DEPTH)
    locs = (
        points.groupBy("x", "y")
        .agg(F.count(F.lit(1)).alias("m"), F.min(id_col).alias("min_id"))
        .withColumn("gx", F.floor(F.col("x") / F.lit(fine)))
        .withColumn("gy", F.floor(F.col("y") / F.lit(fine)))
        .withColumn("cx", F.shiftright("gx", DEPTH))
        .withColumn("cy", F.shiftright("gy", DEPTH))
        .checkpoint(eager=True)
    )
    cells = locs.groupBy("cx", "cy").agg(F.sum("m").alias("cell_n"))
    located = locs.join(cells, ["cx", "cy"])

    # -- core points: dense cells at once, sparse cells by bounded pairs
    sparse = located.where(F.col("cell_n") < min_pts).select(
        F.col("x").alias("px"), F.col("y").alias("py"), "cx", "cy", F.explode(_offsets(REACH, False)).alias("o")
    ).select("px", "py", (F.col("cx") + F.col("o.dx")).alias("qcx"), (F.col("cy") + F.col("o.dy")).alias("qcy"))
    partners = locs.select(F.col("cx").alias("qcx"), F.col("cy").alias("qcy"), F.col("x").alias("qx"), F.col("y").alias("qy"), "m")
    counted = (
        sparse.join(partners, ["qcx", "qcy"])
        .where(_dist(F.col("px"), F.col("py"), F.col("qx"), F.col("qy")) <= eps)
        .groupBy(F.col("px").alias("x"), F.col("py").alias("y"))
        .agg(F.sum("m").alias("nbrs"))
    )
    flagged = (
        located.join(counted, ["x", "y"], "left")
        .withColumn("is_core", (F.col("cell_n") >= min_pts) | (F.coalesce("nbrs", F.lit(0)) >= min_pts))
        .drop("nbrs")
        .checkpoint(eager=True)
    )
    core = flagged.where("is_core")

    # -- links between cells holding core points
    edges = _cell_links(core, eps)
    core_cells = core.select(_cell_key(F.col("cx"), F.col("cy")).alias("node")).distinct()
    labels = connected_components(core_cells, edges)
    cluster_of_cell = (
        core.select(_cell_key(F.col("cx"), F.col("cy")).alias("node"), "min_id")
        .join(labels, "node")
        .groupBy("label")
        .agg(F.min("min_id").alias("cluster"))
        .join(labels, "label")
        .select("node", "cluster")
    )
    core_out = core.select("x", "y", "cx", "cy", _cell_key(F.col("cx"), F.col("cy")).alias("node")).join(
        cluster_of_cell, "node"
    ).drop("node").checkpoint(eager=True)

    # -- border points: non-core locations (only in sparse cells) near a core point
    border = flagged.where(~F.col("is_core")).select(
        F.col("x").alias("px"), F.col("y").alias("py"), "cx", "cy", F.explode(_offsets(REACH, False)).alias("o")
    ).select("px", "py", (F.col("cx") + F.col("o.dx")).alias("qcx"), (F.col("cy") + F.col("o.dy")).alias("qcy"))
    near = (
        border.join(
            core_out.select(F.col("cx").alias("qcx"), F.col("cy").alias("qcy"), F.col("x").alias("qx"), F.col("y").alias("qy"), "cluster"),
            ["qcx", "qcy"],
        )
        .where(_dist(F.col("px"), F.col("py"), F.col("qx"), F.col("qy")) <= eps)
        .groupBy(F.col("px").alias("x"), F.col("py").alias("y"))
        .agg(F.min("cluster").alias("cluster"))
    )
    per_loc = (
        flagged.select("x", "y", "is_core")
        .join(core_out.select("x", "y", F.col("cluster").alias("core_cluster")), ["x", "y"], "left")
        .join(near, ["x", "y"], "left")
        .select("x", "y", "is_core", F.coalesce("core_cluster", "cluster").alias("cluster"))
    )
    return points.join(per_loc, ["x", "y"]).select(id_col, "is_core", "cluster")


def _node_stats(core: DataFrame, level: int) -> DataFrame:
    shift = DEPTH - level
    return core.groupBy(
        "cx", "cy", F.shiftright("gx", shift).alias("nx"), F.shiftright("gy", shift).alias("ny")
    ).agg(
        F.count(F.lit(1)).alias("k"),
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
    )


def _classify(pairs: DataFrame, eps: float) -> DataFrame:
    gx = F.greatest(F.lit(0.0), F.col("a.x0") - F.col("b.x1"), F.col("b.x0") - F.col("a.x1"))
    gy = F.greatest(F.lit(0.0), F.col("a.y0") - F.col("b.y1"), F.col("b.y0") - F.col("a.y1"))
    wx = F.greatest(F.col("a.x1") - F.col("b.x0"), F.col("b.x1") - F.col("a.x0"))
    wy = F.greatest(F.col("a.y1") - F.col("b.y0"), F.col("b.y1") - F.col("a.y0"))
    return pairs.withColumn(
        "verdict",
        F.when(F.sqrt(gx * gx + gy * gy) > eps, F.lit("far"))
        .when(F.sqrt(wx * wx + wy * wy) <= eps, F.lit("near"))
        .when(F.least("a.k", "b.k") <= SMALL_SIDE, F.lit("points"))
        .otherwise(F.lit("split")),
    )


def _cell_links(core: DataFrame, eps: float) -> DataFrame:
    """Pairs of cell keys ``(src, dst)`` linked by some core pair within eps."""
    top = _node_stats(core, 0)
    a = top.select(F.struct(*top.columns).alias("a"))
    around = a.select("a", F.explode(_offsets(REACH, True)).alias("o")).select(
        "a", (F.col("a.cx") + F.col("o.dx")).alias("bcx"), (F.col("a.cy") + F.col("o.dy")).alias("bcy")
    )
    b = top.select(F.struct(*top.columns).alias("b"), F.col("cx").alias("bcx"), F.col("cy").alias("bcy"))
    pairs = _classify(around.join(b, ["bcx", "bcy"]).select("a", "b"), eps).checkpoint(eager=True)
    linked = []
    for level in range(0, DEPTH + 1):
        linked.append(pairs.where(F.col("verdict") == "near").select("a.cx", "a.cy", F.col("b.cx").alias("bx"), F.col("b.cy").alias("by")))
        small = pairs.where((F.col("verdict") == "points") | ((F.col("verdict") == "split") & F.lit(level == DEPTH)))
        linked.append(_point_links(core, small, level, eps))
        split = pairs.where((F.col("verdict") == "split") & F.lit(level < DEPTH))
        if level == DEPTH or split.limit(1).count() == 0:
            break
        children = _node_stats(core, level + 1)
        kids = children.select(
            F.struct(*children.columns).alias("n"),
            "cx", "cy", F.shiftright("nx", 1).alias("px"), F.shiftright("ny", 1).alias("py"),
        )
        ka = kids.select(F.col("n").alias("ca"), F.col("cx").alias("acx"), F.col("cy").alias("acy"), F.col("px").alias("apx"), F.col("py").alias("apy"))
        kb = kids.select(F.col("n").alias("cb"), F.col("cx").alias("bcx"), F.col("cy").alias("bcy"), F.col("px").alias("bpx"), F.col("py").alias("bpy"))
        parents = split.select(
            F.col("a.cx").alias("acx"), F.col("a.cy").alias("acy"), F.col("a.nx").alias("apx"), F.col("a.ny").alias("apy"),
            F.col("b.cx").alias("bcx"), F.col("b.cy").alias("bcy"), F.col("b.nx").alias("bpx"), F.col("b.ny").alias("bpy"),
        )
        child_pairs = parents.join(ka, ["acx", "acy", "apx", "apy"]).join(kb, ["bcx", "bcy", "bpx", "bpy"])
        pairs = _classify(child_pairs.select(F.col("ca").alias("a"), F.col("cb").alias("b")), eps).checkpoint(eager=True)
    out = linked[0]
    for part in linked[1:]:
        out = out.unionByName(part)
    keyed = out.select(
        _cell_key(F.col("cx"), F.col("cy")).alias("src"), _cell_key(F.col("bx"), F.col("by")).alias("dst")
    ).where(F.col("src") != F.col("dst")).distinct()
    return keyed.checkpoint(eager=True)


def _point_links(core: DataFrame, pairs: DataFrame, level: int, eps: float) -> DataFrame:
    """Cell links of node pairs decided by their core point pairs."""
    shift = DEPTH - level
    pts = core.select(
        "cx", "cy", F.shiftright("gx", shift).alias("nx"), F.shiftright("gy", shift).alias("ny"), "x", "y"
    )
    pa = pts.select(F.col("cx").alias("acx"), F.col("cy").alias("acy"), F.col("nx").alias("a_nx"), F.col("ny").alias("a_ny"), F.col("x").alias("ax"), F.col("y").alias("ay"))
    pb = pts.select(F.col("cx").alias("bcx"), F.col("cy").alias("bcy"), F.col("nx").alias("b_nx"), F.col("ny").alias("b_ny"), F.col("x").alias("bx_"), F.col("y").alias("by_"))
    keys = pairs.select(
        F.col("a.cx").alias("acx"), F.col("a.cy").alias("acy"), F.col("a.nx").alias("a_nx"), F.col("a.ny").alias("a_ny"),
        F.col("b.cx").alias("bcx"), F.col("b.cy").alias("bcy"), F.col("b.nx").alias("b_nx"), F.col("b.ny").alias("b_ny"),
    )
    joined = keys.join(pa, ["acx", "acy", "a_nx", "a_ny"]).join(pb, ["bcx", "bcy", "b_nx", "b_ny"])
    hits = joined.where(_dist(F.col("ax"), F.col("ay"), F.col("bx_"), F.col("by_")) <= eps)
    return hits.select(F.col("acx").alias("cx"), F.col("acy").alias("cy"), F.col("bcx").alias("bx"), F.col("bcy").alias("by")).distinct()
