"""Analytic jobs over the feature table: an adaptive density grid, clusters
of busy cells, k-means hot spots and a short-term forecast of cell counts.

All of them are aggregations and joins over counts that Spark computes from
the whole table; iterative steps work on aggregated cells (a few per busy
area), never on single rows, and cut their lineage with a checkpoint each
round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasql.functions import geohash as gh
from atlasql.functions.timefmt import utc_date
from atlasql.plans.feature_counts import reference_selection
from atlasql.sources.catalog import checkpoint_root, load_features

# ------------------------------------------------------------ adaptive grid


def adaptive_cells(
    points: DataFrame, max_rows: int = 1000, first_bits: int = 5, last_bits: int = 50, levels: int = 9
) -> DataFrame:
    """Split cells one bit at a time, from ``first_bits`` down to at most
    ``last_bits``, until none holds more than ``max_rows`` rows.

    Rows are counted once at ``last_bits``; every coarser count is a sum of
    finer ones.  Each round sums up the next ``levels`` sizes and passes only
    the crowded cells of its finest size on, so sparse regions leave early.  A
    cell is final when it is at ``first_bits`` or its parent held more than
    ``max_rows`` rows, and it holds at most ``max_rows`` rows or cannot be
    split further.  Points off the globe have no cell to split and form one row
    without bits and cell, so the counts add up to all points."""
    checkpoint_root(points.sparkSession)
    counted = points.where(F.col("geom").isNotNull()).groupBy(gh.cell_of("geom", last_bits).alias("cell")).agg(
        F.count(F.lit(1)).alias("n")
    ).checkpoint(eager=True)
    rest, final = counted.where("cell is not null"), None
    for coarsest in range(first_bits, last_bits + 1, levels):
        finest = min(coarsest + levels - 1, last_bits)
        sums = rest.groupBy(F.shiftright("cell", last_bits - finest).alias("cell")).agg(F.sum("n").alias("n"))
        sums = sums.select(F.explode(F.sequence(F.lit(coarsest), F.lit(finest))).alias("bits"), "cell", "n")
        counts = sums.groupBy("bits", F.expr(f"shiftright(cell, {finest} - bits)").alias("cell")).agg(
            F.sum("n").cast("long").alias("n")
        ).checkpoint(eager=True)
        crowded = counts.where(F.col("n") > max_rows)
        parents = crowded.select((F.col("bits") + 1).alias("bits"), F.col("cell").alias("parent"))
        split = counts.withColumn("parent", F.shiftright("cell", 1)).join(parents, ["bits", "parent"], "left_semi")
        reached = counts.where(F.col("bits") == coarsest).unionByName(split.drop("parent"))
        done = reached.where((F.col("n") <= max_rows) | (F.col("bits") == last_bits))
        final = done if final is None else final.unionByName(done)
        open_cells = crowded.where(F.col("bits") == finest).select(F.col("cell").alias("open"))
        if finest == last_bits or open_cells.isEmpty():
            break
        inside = F.shiftright("cell", last_bits - finest) == F.col("open")
        rest = rest.join(open_cells, inside, "left_semi").checkpoint(eager=True)
    nowhere = counted.where("cell is null").select(F.lit(None).cast("int").alias("bits"), "cell", "n")
    return final.unionByName(nowhere).select(
        F.col("bits").cast("int").alias("bits"), "cell", gh.geohash_text_any("cell", "bits").alias("geohash"), "n"
    )


def adaptive_cell_split(spark: SparkSession, catalog: str) -> DataFrame:
    """Adaptive density grid of all stored features: cells of 5 to 50 bits
    holding at most 1000 features each (50-bit cells may hold more)."""
    return adaptive_cells(load_features(spark, catalog).select("geom"))


# ------------------------------------------------------------ busy cell clusters


def _neighbours(cell: str, bits: int) -> list:
    nx, ny = gh.lon_bits(bits), gh.lat_bits(bits)
    ix, iy = gh.cell_column_index(cell, bits), gh.cell_row_index(cell, bits)
    out = []
    for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1)):
        jx, jy = ix + dx, iy + dy
        ok = (jx >= 0) & (jx < (1 << nx)) & (jy >= 0) & (jy < (1 << ny))
        out.append(F.when(ok, gh.interleave(jx, jy, bits)))
    return out


def connected_cells(cells: DataFrame, bits: int) -> DataFrame:
    """Label each cell of ``cells`` (column ``cell``) with the least cell of
    its group of edge-sharing neighbours (see
    :func:`atlasql.operators.components.connected_components`)."""
    from atlasql.operators.components import connected_components

    checkpoint_root(cells.sparkSession)
    nodes = cells.select(F.col("cell").alias("node")).distinct().checkpoint(eager=True)
    links = nodes.select(F.col("node").alias("src"), F.explode(F.array(*_neighbours("node", bits))).alias("dst"))
    links = links.join(nodes.select(F.col("node").alias("dst")), "dst")
    labels = connected_components(nodes, links)
    return labels.select(F.col("node").alias("cell"), "label")


def hot_cell_clusters(spark: SparkSession, catalog: str, bits: int = 25, min_rows: int = 5) -> DataFrame:
    """Busy cells (at least ``min_rows`` reference features) grouped into
    clusters of edge-sharing cells, with each cluster's least cell and total."""
    counts = reference_selection(spark, catalog).groupBy(gh.cell_of("geom", bits).alias("cell")).agg(
        F.count(F.lit(1)).alias("n")
    )
    hot = counts.where(F.col("n") >= min_rows).checkpoint(eager=True)
    labels = connected_cells(hot, bits)
    joined = hot.join(labels, "cell").withColumnRenamed("label", "cluster")
    totals = joined.groupBy("cluster").agg(F.sum("n").cast("long").alias("cluster_n"))
    return joined.join(totals, "cluster").select(
        "cell", gh.geohash_text("cell", bits).alias("geohash"), "n", "cluster", "cluster_n"
    )


# ------------------------------------------------------------ k-means


def kmeans_hotspots(spark: SparkSession, catalog: str, k: int = 8, seed: int = 7, starts: int = 12) -> DataFrame:
    """Eight centres of the reference selection minimising the squared
    distance of each feature to its nearest centre (Spark ML k-means with
    k-means|| initialisation, distributed over the rows; the best of ``starts``
    runs, as each ends in a local minimum), with the number of
    features and the summed squared distance of each centre."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = reference_selection(spark, catalog).select(F.col("geom.x").alias("x"), F.col("geom.y").alias("y"))
    if pts.limit(1).count() == 0:
        return spark.createDataFrame([], "centre int, x double, y double, n bigint, sse double")
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(pts)
    vec = vec.select("x", "y", "features").persist()
    runs = (KMeans(k=k, seed=seed + i, maxIter=50, tol=1e-6).fit(vec) for i in range(starts))
    model = min(runs, key=lambda m: m.summary.trainingCost)
    vec.unpersist()
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())], "centre int, x double, y double"
    )
    assigned = model.transform(vec).select(F.col("prediction").alias("centre"), "x", "y")
    stats = assigned.join(F.broadcast(centres.withColumnRenamed("x", "cx").withColumnRenamed("y", "cy")), "centre")
    per = stats.groupBy("centre").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("x") - F.col("cx")) ** 2 + (F.col("y") - F.col("cy")) ** 2).alias("sse"),
    )
    return centres.join(per, "centre", "left").select(
        "centre", "x", "y", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("sse", F.lit(0.0)).alias("sse")
    )


# ------------------------------------------------------------ forecast


def daily_cell_rows(features: DataFrame, bits: int = 20) -> DataFrame:
    """``(cell, d, n)``: rows per cell and UTC day, the day as days since 1970."""
    placed = features.where(F.col("dtg").isNotNull()).select(
        gh.cell_of("geom", bits).alias("cell"), F.unix_date(utc_date("dtg")).alias("d")
    )
    return placed.where(F.col("cell").isNotNull()).groupBy("cell", "d").agg(F.count(F.lit(1)).alias("n"))


def forecast_cells(past: DataFrame, first: Column, last: Column, horizon: int = 7) -> DataFrame:
    """``(cell, past_rows, d, n_mean, n_hat)`` for every cell of ``past`` (as
    :func:`daily_cell_rows` returns it, days ``first`` to ``last``) and each of
    the ``horizon`` days that follow.

    ``n_mean`` is the cell's mean per day, days without rows included.  The
    forecast ``n_hat`` scales it by how busy that weekday is over all cells: one
    cell alone has too few rows for a weekly rhythm of its own."""
    rows = past.groupBy("cell").agg(F.sum("n").alias("past_rows"))
    weekdays = past.groupBy(F.pmod("d", F.lit(7)).alias("wd")).agg(F.sum("n").alias("wd_rows"))
    ahead = rows.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).select(
        "cell", "past_rows", (F.col("h") + last).alias("d"), (F.lit(1) + last - first).alias("days"),
        F.pmod(F.col("h") + last, F.lit(7)).alias("wd"), (F.lit(0) + first).alias("first"), (F.lit(0) + last).alias("last"),
        (F.lit(0) + past.agg(F.sum("n")).scalar()).alias("all_rows"),
    )
    # how often the weekday occurs among the past days
    times = F.floor((F.col("last") - F.col("wd")) / 7) - F.floor((F.col("first") - 1 - F.col("wd")) / 7)
    mean = F.col("past_rows") / F.col("days")
    busy = F.coalesce("wd_rows", F.lit(0)) / times / (F.col("all_rows") / F.col("days"))
    joined = ahead.join(F.broadcast(weekdays), "wd", "left")  # seven rows at most
    return joined.select(
        "cell", "past_rows", "d", mean.alias("n_mean"), F.when(times > 0, mean * busy).otherwise(mean).alias("n_hat")
    )


def _date_text(d: str) -> Column:
    return F.date_format(F.date_from_unix_date(F.col(d).cast("int")), "yyyyMMdd")


def forecast_daily_cell_counts(spark: SparkSession, catalog: str) -> DataFrame:
    """Forecast of the next seven daily feature counts of each busy 20-bit cell:
    one that holds at least as many features as the mean occupied cell."""
    daily = daily_cell_rows(load_features(spark, catalog))
    ahead = forecast_cells(daily, daily.agg(F.min("d")).scalar(), daily.agg(F.max("d")).scalar())
    typical = daily.agg(F.sum("n") / F.count_distinct("cell")).scalar()
    busy = ahead.where(F.col("past_rows") >= typical)
    return busy.select("cell", gh.geohash_text("cell", 20).alias("geohash"), _date_text("d").alias("day"), "n_hat")


def forecast_backtest(spark: SparkSession, catalog: str, days: int = 7) -> DataFrame:
    """How good the forecast is: the last ``days`` days of each 20-bit cell,
    forecast from the days before, beside the plain mean and the real count."""
    daily = daily_cell_rows(load_features(spark, catalog))
    cut = daily.agg(F.max("d") - days).scalar()
    ahead = forecast_cells(daily.where(F.col("d") <= cut), daily.agg(F.min("d")).scalar(), cut, days)
    real = daily.where(F.col("d") > cut)
    return ahead.join(real, ["cell", "d"], "left").select(
        "cell", _date_text("d").alias("day"), F.coalesce("n", F.lit(0)).alias("n"), "n_mean", F.col("n_hat").alias("n_forecast")
    )


# ------------------------------------------------------------ density clusters


def dbscan_event_clusters(spark: SparkSession, catalog: str, eps: float = 0.01, min_pts: int = 20) -> DataFrame:
    """DBSCAN of the reference selection: eps 0.01 degrees, at least 20
    points per neighbourhood; per feature whether it is core and its
    cluster (the least fid among the cluster's core points), null for noise."""
    from atlasql.operators.density_clusters import dbscan

    pts = reference_selection(spark, catalog).select("fid", F.col("geom.x").alias("x"), F.col("geom.y").alias("y"))
    return dbscan(pts, eps, min_pts)


# ------------------------------------------------------------ the same results in plain SQL

def _adaptive_sql() -> str:
    from atlasql.plans import sqltext as q

    levels = "\nUNION ALL\n".join(
        f"SELECT {b} AS bits, cell, {q.geohash('cell', b)} AS geohash, n FROM ("
        f"SELECT {q.cell('geom', b)} AS cell, count(*) AS n FROM geo_events WHERE geom IS NOT NULL GROUP BY 1)"
        for b in range(5, 51)
    )
    return (
        f"WITH counts AS ({levels}) "
        "SELECT CAST(c.bits AS INTEGER) AS bits, c.cell, c.geohash, c.n FROM counts c "
        "LEFT JOIN counts p ON p.bits = c.bits - 1 AND p.cell = c.cell >> 1 "
        "WHERE (c.bits = 5 OR p.n > 1000) AND (c.n <= 1000 OR c.bits = 50)"
    )


def _hot_cells_sql() -> str:
    from atlasql.plans import sqltext as q

    return (
        "WITH RECURSIVE cells AS ("
        f"SELECT cell, count(*) AS n FROM (SELECT {q.cell('geom', 25)} AS cell FROM geo_events WHERE {q.BOX_PERIOD_WHERE}) GROUP BY 1), "
        "hot AS (SELECT cell, n, list_sum([((cell >> (2 * i)) & 1) << i for i in range(13)]) AS col, "
        "list_sum([((cell >> (2 * i + 1)) & 1) << i for i in range(12)]) AS row FROM cells WHERE n >= 5), "
        "edges AS (SELECT a.cell AS src, b.cell AS dst FROM hot a JOIN hot b "
        "ON (a.row = b.row AND abs(a.col - b.col) = 1) OR (a.col = b.col AND abs(a.row - b.row) = 1)), "
        "r(a, b) AS (SELECT cell, cell FROM hot UNION SELECT r.a, e.dst FROM r JOIN edges e ON r.b = e.src), "
        "labels AS (SELECT a AS cell, min(b) AS cluster FROM r GROUP BY a), "
        "totals AS (SELECT l.cluster, sum(h.n) AS cluster_n FROM labels l JOIN hot h USING (cell) GROUP BY 1) "
        f"SELECT h.cell, {q.geohash('h.cell', 25)} AS geohash, h.n, l.cluster, t.cluster_n "
        "FROM hot h JOIN labels l USING (cell) JOIN totals t USING (cluster)"
    )


def _forecast_sql() -> str:
    from atlasql.plans import sqltext as q

    return (
        f"WITH rows AS (SELECT {q.cell('geom', 20)} AS cell, CAST(floor(epoch_us(dtg) / 86400000000) AS BIGINT) AS d "
        "FROM geo_events WHERE dtg IS NOT NULL AND geom IS NOT NULL), "
        "placed AS (SELECT * FROM rows WHERE cell IS NOT NULL), "
        "span AS (SELECT min(d) AS first, max(d) AS last, count(*) AS total, count(DISTINCT cell) AS cells FROM placed), "
        "past_days AS (SELECT unnest(range(first, last + 1)) AS d FROM span), "
        "times AS (SELECT d % 7 AS wd, count(*) AS times FROM past_days GROUP BY 1), "
        "wd_rows AS (SELECT d % 7 AS wd, count(*) AS wd_rows FROM placed GROUP BY 1), "
        "weekday AS (SELECT wd, times, coalesce(wd_rows, 0) AS wd_rows FROM times LEFT JOIN wd_rows USING (wd)), "
        "busy AS (SELECT cell, count(*) AS n FROM placed GROUP BY cell HAVING count(*) >= (SELECT total / cells FROM span)) "
        f"SELECT b.cell, {q.geohash('b.cell', 20)} AS geohash, "
        "strftime(DATE '1970-01-01' + CAST(s.last + t.h AS INTEGER), '%Y%m%d') AS day, "
        "coalesce(b.n * w.wd_rows / w.times / s.total, b.n / (s.last - s.first + 1)) AS n_hat "
        "FROM busy b CROSS JOIN span s CROSS JOIN range(1, 8) t(h) LEFT JOIN weekday w ON w.wd = (s.last + t.h) % 7"
    )


ADAPTIVE_CELL_SPLIT_SQL = _adaptive_sql()
HOT_CELL_CLUSTERS_SQL = _hot_cells_sql()
FORECAST_DAILY_CELL_COUNTS_SQL = _forecast_sql()
