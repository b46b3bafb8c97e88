"""Covers of polygons by geohash cells, for joins with many points.

A polygon is cut along geohash grids.  A cell that lies wholly inside it needs
no test: every point in the cell matches.  A cell that its boundary crosses
keeps only the edges that come near the cell, and is cut into finer cells while
there are many of them.  Cells outside are left out.  So a point is compared
with a few edges at most, whether the polygon has four vertices or a million,
and the number of cells grows in proportion to the vertices.

A point is inside when a ray from it in +x direction crosses an odd number of
edges and no edge holds it.  Edges to the left of a cell are never crossed from
it.  Of an edge to its right only the heights of its two ends matter: it is
crossed when exactly one of them is above the point.  Ends that two such edges
share cancel out, and ends above the whole cell count alike for all its points,
so they shrink to one bit and, near the boundary, a few heights.  Near edges are
tested with the arithmetic of :func:`atlasql.functions.geometry.polygon_contains`,
and both give the same answers.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlasql.functions.geometry import edge_meets_ray

# The batch function below runs in the executors' Python workers.  Shipping
# this module's functions by value lets them run where the library is not
# installed, for instance when it is only on the submitting machine's path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bits of the grids; each cuts a cell of the one before into 8 x 8.
GRIDS = (4, 10, 16, 22, 28, 34)
# Cells across a polygon's envelope, at most, in its first grid.
CELLS_ACROSS = 8
# A cell with more near edges than this is cut further.
EDGES_PER_CELL = 16
# Degrees around a cell within which an edge is near: far above the rounding
# error of the crossing test for coordinates up to FAR_OUT.
MARGIN = 1e-6
FAR_OUT = 1e6
ROWS_PER_BATCH = 10_000


def _cell_key(ix: int, iy: int, bits: int) -> int:
    """The geohash cell with a one before its bits, which tells grids apart."""
    key = 1
    for b in reversed(range(bits // 2)):
        key = key << 2 | (ix >> b & 1) << 1 | iy >> b & 1
    return key


def _reach_in_strip(edges: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest x of each edge between two heights that it reaches."""
    ax, ay, bx, by = edges
    rise = np.where(by == ay, 1.0, by - ay)
    t = np.clip(np.stack([(low - ay) / rise, (high - ay) / rise]), 0.0, 1.0)
    x = ax + t * (bx - ax)
    flat = by == ay
    first = np.where(flat, np.minimum(ax, bx), x.min(axis=0))
    last = np.where(flat, np.maximum(ax, bx), x.max(axis=0))
    wild = ~(np.abs(edges).max(axis=0) <= FAR_OUT)
    return np.where(wild, -np.inf, first), np.where(wild, np.inf, last)


def _first_cells(edges: np.ndarray) -> tuple[int, range, range] | None:
    """Number of the first grid for a polygon and the columns and rows of its envelope."""
    ax, ay = edges[0], edges[1]
    x0, x1, y0, y1 = max(ax.min(), -180.0), min(ax.max(), 180.0), max(ay.min(), -90.0), min(ay.max(), 90.0)
    if x0 > x1 or y0 > y1:
        return None
    level = 0
    for i, bits in enumerate(GRIDS):
        n = 1 << bits // 2
        if (x1 - x0) / 360.0 * n <= CELLS_ACROSS and (y1 - y0) / 180.0 * n <= CELLS_ACROSS:
            level = i
    n = 1 << GRIDS[level] // 2

    def along(low: float, high: float, start: float, width: float) -> range:
        first, last = (int((v - start) / width * n) for v in (low, high))
        return range(max(first - 1, 0), min(last + 1, n - 1) + 1)

    return level, along(x0, x1, -180.0, 360.0), along(y0, y1, -90.0, 180.0)


def cover(edges: np.ndarray) -> Iterator[tuple[int, int, bool, np.ndarray, np.ndarray]]:
    """Cells of the polygon with the given edges (rows ax, ay, bx, by): grid
    bits, key, whether an odd number of far edges is crossed from anywhere in
    the cell, heights of further far ends, and near edges."""
    start = _first_cells(edges) if edges.shape[1] else None
    if start is None:
        return
    todo = [(*start, edges, np.zeros(0), False)]
    while todo:
        level, columns, rows, around, heights, odd = todo.pop()
        bits = GRIDS[level]
        wide, high = 360.0 / (1 << bits // 2), 180.0 / (1 << bits // 2)
        for iy in rows:
            y0 = -90.0 + iy * high
            y1 = y0 + high
            reached = (np.maximum(around[1], around[3]) >= y0 - MARGIN) & (np.minimum(around[1], around[3]) <= y1 + MARGIN)
            strip = around[:, reached]
            first, last = _reach_in_strip(strip, y0 - MARGIN, y1 + MARGIN)
            for ix in columns:
                x0 = -180.0 + ix * wide
                right = first > x0 + wide + MARGIN
                near = strip[:, ~right & (last >= x0 - MARGIN)]
                ends = np.concatenate([heights, strip[1, right], strip[3, right]])
                cell_odd = odd ^ bool(np.count_nonzero(ends > y1) % 2)
                ends, times = np.unique(ends[(ends > y0) & (ends <= y1)], return_counts=True)
                ends = ends[times % 2 == 1]
                if near.shape[1] > EDGES_PER_CELL and level + 1 < len(GRIDS):
                    inner = range(8 * ix, 8 * ix + 8), range(8 * iy, 8 * iy + 8)
                    todo.append((level + 1, *inner, near, ends, cell_odd))
                elif near.shape[1] or len(ends) or cell_odd:
                    yield bits, _cell_key(ix, iy, bits), cell_odd, ends, near


def covers(polygons: DataFrame, key: str, polygon: str = "polygon") -> DataFrame:
    """One row per polygon and cell: ``key``, ``_bits`` and ``_cell`` (the key of
    :func:`cover`), and what :func:`holds` needs.  Null and empty polygons have
    no rows."""
    rings = F.col(polygon).getField("rings")

    def ends(axis: str, skip: int) -> Column:
        return F.flatten(F.transform(rings, lambda r: F.transform(F.slice(r, 1 + skip, F.size(r) - 1), lambda p: p.getField(axis))))

    flat = polygons.where(F.col(polygon).isNotNull() & (F.size(rings) > 0)).select(
        key, ends("x", 0).alias("ax"), ends("y", 0).alias("ay"), ends("x", 1).alias("bx"), ends("y", 1).alias("by")
    )
    numbers = T.ArrayType(T.DoubleType())
    schema = T.StructType([polygons.schema[key]])
    schema = schema.add("_bits", T.IntegerType()).add("_cell", T.LongType()).add("_odd", T.BooleanType())
    for name in ("_ends", "ax", "ay", "bx", "by"):
        schema = schema.add(name, numbers)
    for name in ("_xmin", "_ymin", "_xmax", "_ymax"):
        schema = schema.add(name, T.DoubleType())
    names = schema.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for k, *sides in pdf.itertuples(index=False):
                edges = np.array([np.asarray(s, dtype=np.float64) for s in sides])
                if not edges.shape[1]:
                    continue
                box = edges[0].min(), edges[1].min(), edges[0].max(), edges[1].max()
                for bits, cell, odd, far, near in cover(edges):
                    rows.append((k, bits, cell, odd, far, *near, *box))
                    if len(rows) == ROWS_PER_BATCH:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
            if rows:
                yield pd.DataFrame(rows, columns=names)

    cells = flat.mapInPandas(run, schema)
    return cells.select(
        key, "_bits", "_cell", "_odd", "_ends", F.arrays_zip("ax", "ay", "bx", "by").alias("_edges"),
        "_xmin", "_ymin", "_xmax", "_ymax",
    )


def holds(point: Column) -> Column:
    """Whether the polygon of a row of :func:`covers` strictly contains a point
    that lies in the row's cell."""
    x, y = point.getField("x"), point.getField("y")
    in_box = (x > F.col("_xmin")) & (x < F.col("_xmax")) & (y > F.col("_ymin")) & (y < F.col("_ymax"))

    def step(seen: Column, e: Column) -> Column:
        on, cross = edge_meets_ray(*(e.getField(n) for n in ("ax", "ay", "bx", "by")), x, y)
        return F.struct((seen.getField("on") | on).alias("on"), (seen.getField("odd") != cross).alias("odd"))

    far = F.aggregate("_ends", F.col("_odd"), lambda odd, end: odd != (end > y))
    seen = F.aggregate("_edges", F.struct(F.lit(False).alias("on"), far.alias("odd")), step)
    whole = (F.size("_edges") == 0) & (F.size("_ends") == 0)
    tested = F.transform(F.array(seen), lambda s: ~s.getField("on") & s.getField("odd"))[0]
    return whole | (in_box & tested)
