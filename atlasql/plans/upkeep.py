"""What follows a merge: a feed of the changed features, what they mean for the
areas of interest, and a stored summary brought up to date.  Beside them stands
a table that keeps every version of each feature.

The first three compare two versions of the feature table.  A version names its
data files, so only the files that one of the two has alone are read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atlasql.functions import geohash as gh
from atlasql.functions.timefmt import day_text, instant
from atlasql.operators.sizing import broadcast_if_small
from atlasql.operators.spatial_join import join_polygons
from atlasql.plans import ingest, regions
from atlasql.plans import sqltext as q
from atlasql.sources import feature_store as store
from atlasql.sources.catalog import load_features, work_folder

CELL_BITS = 20
# Parts of a summary that are added up on reading before they are rewritten as one.
MOST_PARTS = 32
PART_SCHEMA = "day string, cell long, n long"


def replaced_rows(spark: SparkSession, root: str, before: int, after: int) -> tuple[DataFrame, DataFrame]:
    """Rows of the files that only version ``before`` has, and of those that
    only version ``after`` has.  Unchanged rows may be in both."""
    old, new = ({f for files in store.read_commit(spark, root, v)["months"].values() for f in files} for v in (before, after))
    gone = store.read_table(spark, root, version=before, files=sorted(old - new))
    added = store.read_table(spark, root, version=after, files=sorted(new - old))
    return gone.drop(store.MONTH), added.drop(store.MONTH)


# ------------------------------------------------------------ change feed


def _differs(name: str) -> Column:
    """Whether an attribute changed; two nulls are equal, as are two NaNs, and 0.0 and -0.0."""
    old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
    if name != "geom":
        return ~old.eqNullSafe(new)
    parts = [~old[c].eqNullSafe(new[c]) for c in ("x", "y")]
    return parts[0] | parts[1] | (old.isNull() != new.isNull())


def changes_between(spark: SparkSession, root: str, before: int, after: int) -> DataFrame:
    """``(fid, change, changed_columns, ...)``: the features that version
    ``after`` has and ``before`` lacked (``insert``) or had with other values
    (``update``, with the names of the columns that differ), as whole rows."""
    gone, added = replaced_rows(spark, root, before, after)
    names = [c for c in added.columns if c != "fid"]
    both = added.alias("new").join(gone.alias("old"), F.col("new.fid") == F.col("old.fid"), "left")
    known = F.col("old.fid").isNotNull()
    changed = F.when(known, F.array_compact(F.array(*(F.when(_differs(c), F.lit(c)) for c in names))))
    feed = both.select("new.fid", F.when(known, "update").otherwise("insert").alias("change"), changed.alias("changed_columns"), *(f"new.{c}" for c in names))
    return feed.where("changed_columns is null or size(changed_columns) > 0")


def feature_change_feed(spark: SparkSession, catalog: str, root: str | None = None) -> DataFrame:
    """Merge new export lines into the stored feature table, write what that
    changed as a table under ``<root>/_changes``, and return it."""
    root = root or work_folder(spark, "feature_change_feed")
    before = store.write_table(load_features(spark, catalog), root)
    parsed = ingest.classify(spark, ingest.read_lines(spark, catalog))
    after = ingest.upsert_into_table(spark, root, ingest.ing.latest_versions(parsed))
    feed = changes_between(spark, root, before, after)
    path = f"{root.rstrip('/')}/_changes/{after}"
    feed.write.parquet(path)
    return spark.read.schema(feed.schema).parquet(path)


_COLUMNS = [c for c in ingest.ing.FEATURE_COLUMNS if c != "fid"]
_DIFFERS_SQL = ", ".join(
    f"CASE WHEN o.{c} IS DISTINCT FROM m.{c} THEN '{c}' END" for c in _COLUMNS
)
FEATURE_CHANGE_FEED_SQL = f"""
WITH merged AS ({ingest.UPSERT_EVENT_LINES_INTO_FEATURES_SQL}),
feed AS (
  SELECT m.fid, CASE WHEN o.fid IS NULL THEN 'insert' ELSE 'update' END AS change,
         CASE WHEN o.fid IS NOT NULL THEN list_filter([{_DIFFERS_SQL}], lambda c: c IS NOT NULL) END AS changed_columns,
         {', '.join(f'm.{c}' for c in _COLUMNS)}
  FROM merged m LEFT JOIN geo_events o ON o.fid = m.fid)
SELECT * FROM feed WHERE changed_columns IS NULL OR len(changed_columns) > 0
"""


# ------------------------------------------------------------ news per area


def area_news(spark: SparkSession, root: str, before: int, after: int, areas: DataFrame) -> DataFrame:
    """``(area_id, area_name, n_new, n_updated, n_entered, n_left)``: for each
    of ``areas`` (``area_id``, ``area_name``, ``polygon``) with any news, the new
    features inside it, and the changed ones that stayed, came or went, between
    two versions of the feature table."""
    gone, added = replaced_rows(spark, root, before, after)
    both = added.alias("new").join(gone.alias("old"), F.col("new.fid") == F.col("old.fid"), "left")
    known, differs = F.col("old.fid").isNotNull(), F.lit(False)
    for c in added.columns:
        if c != "fid":
            differs = differs | _differs(c)
    points = F.array(*(F.struct(F.lit(side == "new").alias("is_new"), F.col(f"{side}.geom").alias("geom")) for side in ("old", "new")))
    changed = both.where(~known | differs).select("new.fid", known.alias("known"), F.explode(points).alias("at")).select("fid", "known", "at.*")
    inside = join_polygons(changed, areas.select("area_id", "polygon"), "area_id")
    seen = inside.groupBy("area_id", "fid", "known").agg(F.max("is_new").alias("now"), F.max(~F.col("is_new")).alias("earlier"))
    known, now, earlier = F.col("known"), F.col("now"), F.col("earlier")
    counts = seen.groupBy("area_id").agg(
        F.count_if(~known).alias("n_new"),
        F.count_if(known & now & earlier).alias("n_updated"),
        F.count_if(known & now & ~earlier).alias("n_entered"),
        F.count_if(known & ~now).alias("n_left"),
    )
    return areas.select("area_id", "area_name").join(counts, "area_id")


def area_news_after_ingest(spark: SparkSession, catalog: str, root: str | None = None) -> DataFrame:
    """Merge new export lines into the stored feature table and report what
    they brought to each polygon of interest."""
    root = root or work_folder(spark, "area_news_after_ingest")
    before = store.write_table(load_features(spark, catalog), root)
    parsed = ingest.classify(spark, ingest.read_lines(spark, catalog))
    ingest.write_quarantine(parsed, f"{root.rstrip('/')}/_quarantine")
    after = ingest.upsert_into_table(spark, root, ingest.ing.latest_versions(parsed))
    return area_news(spark, root, before, after, regions.usable_areas(spark, catalog))


AREA_NEWS_AFTER_INGEST_SQL = f"""
WITH merged AS ({ingest.UPSERT_EVENT_LINES_INTO_FEATURES_SQL}),
changed AS (
  SELECT m.fid, o.fid IS NOT NULL AS known FROM merged m LEFT JOIN geo_events o ON o.fid = m.fid
  WHERE o.fid IS NULL OR {' OR '.join(f'o.{c} IS DISTINCT FROM m.{c}' for c in _COLUMNS)}),
now AS ({regions.area_pairs_sql(features='merged')}),
earlier AS ({regions.area_pairs_sql()}),
pairs AS (
  SELECT area_id, fid, known, n.fid IS NOT NULL AS is_in, e.fid IS NOT NULL AS was_in
  FROM now n FULL JOIN earlier e USING (area_id, fid) JOIN changed USING (fid))
SELECT area_id, area_name, count(*) FILTER (NOT known) AS n_new, count(*) FILTER (known AND is_in AND was_in) AS n_updated,
       count(*) FILTER (known AND is_in AND NOT was_in) AS n_entered, count(*) FILTER (known AND NOT is_in) AS n_left
FROM pairs JOIN areas USING (area_id) GROUP BY 1, 2
"""


# ------------------------------------------------------------ history


def with_history(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every version of each feature, from the ``stored`` features and the valid
    ones of the ``parsed`` export lines, with ``valid_to``: the time at which the
    feature's next version came, null for its newest.

    Of versions that came at the same time one stays: a line rather than the
    stored row, then the one with the greatest file and line number.  Stored
    features without a line are neither shuffled nor sorted."""
    columns, source = ingest.ing.FEATURE_COLUMNS, ["src_file", "line_no"]
    lines = ingest.ing.valid_versions(parsed)
    ids = broadcast_if_small(lines.select("fid").distinct())
    none = [F.lit(None).cast(t).alias(c) for c, t in zip(source, ("string", "long"))]
    versions = stored.join(ids, "fid", "left_semi").select(*columns, F.lit(0).alias("is_line"), *none)
    versions = versions.unionByName(lines.select(*columns, F.lit(1).alias("is_line"), *source))
    # partitioned by feature once, for the choice and for the spans
    chosen = versions.repartition("fid").groupBy("fid", "ingested_at").agg(F.max_by(F.struct(*columns), F.struct("is_line", *source)).alias("row"))
    following = F.lead("ingested_at").over(Window.partitionBy("fid").orderBy("ingested_at"))
    spans = chosen.withColumn("valid_to", following).select("row.*", "valid_to")
    alone = stored.join(ids, "fid", "left_anti").select(*columns, F.lit(None).cast("timestamp").alias("valid_to"))
    return alone.unionByName(spans)


def features_at(history: DataFrame, time: str) -> DataFrame:
    """The feature table as it was at ``time`` (ISO-8601 text with an offset)."""
    then = instant(time)
    return history.where((F.col("ingested_at") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then))).drop("valid_to")


def feature_history_table(spark: SparkSession, catalog: str, root: str | None = None) -> DataFrame:
    """Write every version of each feature, stored or exported, with the time
    until which it was current, and return that table."""
    root = root or work_folder(spark, "feature_history_table")
    parsed = ingest.classify(spark, ingest.read_lines(spark, catalog))
    ingest.write_quarantine(parsed, f"{root.rstrip('/')}/_quarantine")
    store.write_table(with_history(load_features(spark, catalog), parsed), root)
    return store.read_table(spark, root).drop(store.MONTH)


FEATURE_HISTORY_TABLE_SQL = (
    ingest.CLASSIFIED_LINES_SQL
    + f""", versions AS (
  SELECT *, 0 AS is_line, NULL AS src_file, NULL AS line_no FROM geo_events
  UNION ALL SELECT {ingest.FEATURE_SELECT}, 1, src_file, line_no FROM c WHERE status = 'valid'),
chosen AS (SELECT *, row_number() OVER (PARTITION BY fid, ingested_at ORDER BY is_line DESC, src_file DESC, line_no DESC) AS r FROM versions)
SELECT * EXCLUDE (is_line, src_file, line_no, r), lead(ingested_at) OVER (PARTITION BY fid ORDER BY ingested_at) AS valid_to
FROM chosen WHERE r = 1"""
)


# ------------------------------------------------------------ stored cell counts


def _cell_counts(features: DataFrame, sign: int = 1) -> DataFrame:
    """Located features per UTC day and cell."""
    located = features.select(day_text("dtg").alias("day"), gh.cell_of("geom", CELL_BITS).alias("cell")).where("day is not null and cell is not null")
    return located.groupBy("day", "cell").agg((F.count("*") * sign).alias("n"))


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day", "cell").agg(F.sum("n").alias("n")).where("n != 0")


def _parts(spark: SparkSession, summary: str) -> DataFrame:
    names = store.read_commit(spark, summary)["parts"]
    return spark.read.schema(PART_SCHEMA).parquet(*(f"{summary}/{name}" for name in names))


def refresh_cell_counts(spark: SparkSession, root: str, summary: str) -> None:
    """Bring the summary at ``summary`` up to the newest version of the feature
    table at ``root``.

    The summary is a list of parts that add up: the counts of the first
    version, then signed changes, one row for each day and cell that a merge
    affected.  Its commit names the feature version it stands for.  After a
    stop between the two tables' commits, the next call finds the difference
    and makes up for it; without one it changes nothing."""
    newest, version = store.latest_version(spark, root), store.latest_version(spark, summary)
    record = store.read_commit(spark, summary, version) if version else {"parts": [], "features_version": 0}
    if record["features_version"] == newest:
        return
    if version:
        gone, added = replaced_rows(spark, root, record["features_version"], newest)
        rows = _summed(_cell_counts(added).unionByName(_cell_counts(gone, -1)))
        if len(record["parts"]) >= MOST_PARTS:
            rows, record = _summed(rows.unionByName(_parts(spark, summary))), record | {"parts": []}
    else:
        rows = _cell_counts(store.read_table(spark, root, version=newest))
    part = f"parts/{uuid.uuid4().hex}"
    rows.write.parquet(f"{summary}/{part}")
    store.commit(spark, summary, {"parts": [*record["parts"], part], "features_version": newest}, version)


def read_cell_counts(spark: SparkSession, summary: str) -> DataFrame:
    """``(day, cell, geohash, n)`` as the summary's newest commit has them."""
    return _summed(_parts(spark, summary)).select("day", "cell", gh.geohash_text("cell", CELL_BITS).alias("geohash"), "n")


def refresh_cell_counts_after_ingest(spark: SparkSession, catalog: str, root: str | None = None) -> DataFrame:
    """Store the feature table and its daily cell counts beside it, merge new
    export lines, and bring the counts up to date from what the merge changed."""
    root = (root or work_folder(spark, "refresh_cell_counts_after_ingest")).rstrip("/")
    summary = f"{root}/_cell_counts"
    if store.latest_version(spark, root) == 0:
        store.write_table(load_features(spark, catalog), root)
    refresh_cell_counts(spark, root, summary)
    parsed = ingest.classify(spark, ingest.read_lines(spark, catalog))
    ingest.upsert_into_table(spark, root, ingest.ing.latest_versions(parsed))
    refresh_cell_counts(spark, root, summary)
    return read_cell_counts(spark, summary)


CELL_COUNTS_AFTER_INGEST_SQL = f"""
SELECT day, cell, {q.geohash('cell', CELL_BITS)} AS geohash, n FROM (
  SELECT {q.utc_day('dtg')} AS day, {q.cell('geom', CELL_BITS)} AS cell, count(*) AS n
  FROM ({ingest.UPSERT_EVENT_LINES_INTO_FEATURES_SQL}) WHERE dtg IS NOT NULL GROUP BY 1, 2)
WHERE cell IS NOT NULL
"""
