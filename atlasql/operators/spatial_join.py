"""Joins of point features with a table of regions (polygons or boxes).

Spark has no spatial join, and a join on a non-equality condition becomes a
nested loop over every (point, region) pair.  Here both sides are keyed on
geohash grids of a few sizes instead.  Each region goes to the finest grid
whose cells are at least half as wide and high as its envelope, so a city
and a continent both cover at most nine cells (only regions wider than half
the globe take up to sixteen).  Each point goes to its one cell in every grid
that some region uses.  An equi-join on the cells pairs a point only with the
regions near it; the exact predicate then runs on those candidates.

The region side is broadcast only when its size in bytes, measured first with
one small aggregate, is under ``broadcast_bytes``.  Beyond that the join
shuffles both sides on ``(cell, salt)``: every point gets one of ``salts``
salt values and every region cell is copied once per salt, so a cell holding a
third of all points is spread over ``salts`` tasks instead of one.  The salt is a
hash of the point's row: a task that runs again deals its rows as before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasql.functions import geohash as gh
from atlasql.operators import polygon_cover
from atlasql.operators.sizing import spread_for_cpu
from atlasql.sources.catalog import checkpoint_root

GRID_BITS = (4, 8, 12, 16, 20, 24)
DEFAULT_BROADCAST_BYTES = 64 << 20
DEFAULT_SALTS = 32


def covering_keys(xmin: str, ymin: str, xmax: str, ymax: str, grid: str) -> Column:
    """Keys of the cells that meet the box (bounds clamped to the globe) in the
    grid of as many bits as column ``grid`` says.  A key is the cell with a one
    before its bits, which no cell of another grid has."""
    finest = GRID_BITS[-1]
    coarser = (F.lit(finest) - F.col(grid)) / 2

    def along(low: Column, high: Column, end: float, bits: int) -> Column:
        first = gh.axis_index(F.greatest(low, F.lit(-end)), -end, end, bits)
        last = gh.axis_index(F.least(high, F.lit(end)), -end, end, bits)
        cells = F.pow(F.lit(2.0), coarser)
        return F.sequence(F.floor(first / cells), F.floor(last / cells))

    cols = along(F.col(xmin), F.col(xmax), 180.0, gh.lon_bits(finest))
    rows = along(F.col(ymin), F.col(ymax), 90.0, gh.lat_bits(finest))
    mark = F.pow(F.lit(2.0), F.col(grid)).cast("long")
    return F.flatten(F.transform(cols, lambda ix: F.transform(rows, lambda iy: gh.interleave(ix, iy, finest) + mark)))


def grid_of(xmin: str, ymin: str, xmax: str, ymax: str) -> Column:
    """Bits of the finest grid whose cells are at least half as wide and high as the box."""
    fits = F.lit(GRID_BITS[0])
    for bits in GRID_BITS[1:]:
        wide = F.col(xmax) - F.col(xmin) <= 2 * 360.0 / (1 << gh.lon_bits(bits))
        high = F.col(ymax) - F.col(ymin) <= 2 * 180.0 / (1 << gh.lat_bits(bits))
        fits = F.when(wide & high, F.lit(bits)).otherwise(fits)
    return fits


def join_regions(
    points: DataFrame,
    regions: DataFrame,
    predicate: Callable[[Column], Column],
    point: str = "geom",
    bounds: tuple[str, str, str, str] = ("xmin", "ymin", "xmax", "ymax"),
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Pair each point row with each region row for which
    ``predicate(point_struct_column, region_row_columns)`` holds.

    ``regions`` must carry the region's envelope in the ``bounds`` columns;
    regions with a null bound never match.  The predicate receives the
    point column and is evaluated on the joined row, so it may refer to any
    column of either side by name."""
    xmin, ymin, xmax, ymax = bounds
    usable = regions.where(
        F.col(xmin).isNotNull() & F.col(ymin).isNotNull() & F.col(xmax).isNotNull() & F.col(ymax).isNotNull()
        & (F.col(xmin) <= F.col(xmax)) & (F.col(ymin) <= F.col(ymax))
        & (F.col(xmax) >= -180) & (F.col(xmin) <= 180) & (F.col(ymax) >= -90) & (F.col(ymin) <= 90)
    )
    sized = usable.withColumn("_bits", grid_of(*bounds))
    region_cells = sized.withColumn("_cell", F.explode(covering_keys(*bounds, "_bits"))).drop("_bits")

    width = F.octet_length(F.to_json(F.struct(*regions.columns)))
    grids = {r["_bits"]: r["bytes"] for r in sized.groupBy("_bits").agg(F.sum(F.lit(16) * width).alias("bytes")).collect()}
    joined = _meet(points, region_cells, grids, point, broadcast_bytes, salts)
    return joined.where(F.coalesce(predicate(F.col(point)), F.lit(False))).drop("_cell")


def _meet(
    points: DataFrame, cells: DataFrame, grids: dict[int, int], point: str, broadcast_bytes: int, salts: int
) -> DataFrame:
    """Pair each point row with the rows of ``cells`` whose ``_cell`` holds the
    point.  ``grids`` gives the bits of the grids in use and the bytes of their
    cells."""
    finest = max(grids, default=GRID_BITS[0])
    # a cell of a coarser grid is the first bits of the finest one
    own = F.array(*(F.shiftright("_cell", finest - bits) + F.lit(1 << bits) for bits in sorted(grids) or [finest]))
    keyed_points = points.where(F.col(point).isNotNull()).withColumn("_cell", gh.cell_of(point, finest))
    keyed_points = keyed_points.where(F.col("_cell").isNotNull()).withColumn("_cell", F.explode(own))
    if sum(grids.values()) <= broadcast_bytes:
        return keyed_points.join(F.broadcast(cells), "_cell")
    salted_points = keyed_points.withColumn("_salt", F.pmod(F.xxhash64(*points.columns), F.lit(salts)).cast("int"))
    salted_cells = cells.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_points.join(salted_cells, ["_cell", "_salt"]).drop("_salt")


def join_polygons(
    points: DataFrame,
    polygons: DataFrame,
    key: str,
    point: str = "geom",
    polygon: str = "polygon",
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Pair each point row with each polygon (identified by ``key``) that
    strictly contains its point.  The output has the columns of ``points``
    without the point struct, and ``key``.

    Polygons of any size are covered with cells first (see
    :mod:`atlasql.operators.polygon_cover`): points in cells wholly inside a
    polygon match without a test, the others meet only the edges near their
    cell.  The covers are computed once, in the shared checkpoint folder."""
    checkpoint_root(points.sparkSession)
    cells = polygon_cover.covers(spread_for_cpu(polygons), key, polygon).checkpoint(eager=True)
    width = F.lit(96) + 48 * F.size("_edges") + 8 * F.size("_ends")
    grids = {r["_bits"]: r["bytes"] for r in cells.groupBy("_bits").agg(F.sum(width).alias("bytes")).collect()}
    joined = _meet(points, cells.drop("_bits"), grids, point, broadcast_bytes, salts)
    kept = [c for c in points.columns if c != point]
    return joined.where(polygon_cover.holds(F.col(point))).select(*kept, key)
