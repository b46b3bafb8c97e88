"""Jobs over the month-laid-out feature table: write it, read a box and
period from it with pruning, compact it, drop old months, and export.

See :mod:`atlasql.sources.feature_store` for the layout and its commits.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasql.constants import REFERENCE_BOX, REFERENCE_PERIOD, SQUARE_WKT
from atlasql.functions.geometry import parse_constant_polygon
from atlasql.functions.sql import spatial_sql
from atlasql.operators.ingest import FEATURE_COLUMNS
from atlasql.operators.selection import Box, Period, bbox_predicate, during_predicate, filter_space_time, polygon_predicate
from atlasql.plans import sqltext as q
from atlasql.sources import feature_store as store
from atlasql.sources.catalog import load_features, work_folder
from atlasql.sources.sinks import export_geojson


def write_features(df: DataFrame, root: str) -> int:
    """Lay a feature table out by month at ``root`` (rows sorted by cell in
    each month) and commit it as the table's new version."""
    return store.write_table(df, root, notes={"written": "features"})


def write_feature_layout(spark: SparkSession, catalog: str, root: str | None = None) -> DataFrame:
    """Write the stored feature table laid out by month and return it read
    back, with ``ym``."""
    root = root or work_folder(spark, "write_feature_layout")
    write_features(load_features(spark, catalog), root)
    return store.read_table(spark, root)


def _utc(value: datetime | str) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    return value.astimezone(timezone.utc)


def _month(value: datetime | str) -> str:
    return _utc(value).strftime("%Y%m")


def _micros(value: datetime | str) -> int:
    return (_utc(value) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def query_features(
    spark: SparkSession,
    root: str,
    bbox: Box | None = None,
    period: Period | None = None,
    polygon: str | None = None,
) -> DataFrame:
    """Read from a laid-out table only what a box, a polygon (well-known
    text, strict containment) and a period can match.

    The period selects the month folders to open.  The period, the box and the
    polygon's envelope select the data files, by the bounds that each commit
    lists.  Box and period also become Parquet filters on ``geom.x``, ``geom.y``
    and ``dtg``, which skip row groups whose statistics cannot match; cells
    sorted within each month keep those statistics tight."""
    months = (_month(period[0]), _month(period[1])) if period else None
    within: dict[str, tuple[float, float]] = {}
    shape = parse_constant_polygon(polygon) if polygon is not None else None
    boxes = [b for b in (bbox, shape.bounds if shape and not shape.empty else None) if b is not None]
    if boxes:
        within["x"] = max(b[0] for b in boxes), min(b[2] for b in boxes)
        within["y"] = max(b[1] for b in boxes), min(b[3] for b in boxes)
    if period:
        within["t"] = tuple(_micros(t) for t in period)
    df = store.read_table(spark, root, months=months, within=within)
    cond = F.lit(True)
    if bbox is not None:
        cond = cond & bbox_predicate(bbox)
    if period is not None:
        cond = cond & during_predicate(period)
    if polygon is not None:
        cond = cond & polygon_predicate(polygon)
    return df.where(cond)


def query_features_pruned(spark: SparkSession, catalog: str, root: str | None = None) -> DataFrame:
    """Lay the feature table out, then read only the features in the
    reference box during the reference period from it."""
    layout = root or work_folder(spark, "query_features_pruned")
    write_features(load_features(spark, catalog), layout)
    return query_features(spark, layout, REFERENCE_BOX, REFERENCE_PERIOD).drop(store.MONTH)


def query_features_by_polygon(spark: SparkSession, catalog: str, root: str | None = None, polygon: str = SQUARE_WKT) -> DataFrame:
    """Lay the feature table out, then read only the features strictly inside
    ``polygon``, from the files whose bounds meet its envelope."""
    layout = root or work_folder(spark, "query_features_by_polygon")
    write_features(load_features(spark, catalog), layout)
    return query_features(spark, layout, polygon=polygon).drop(store.MONTH)


def sql_features_in_polygon_text(spark: SparkSession, catalog: str, root: str | None = None) -> DataFrame:
    """Lay the feature table out, and select the features strictly inside a
    triangle through SQL text that holds it as well-known text.  The scan skips
    the row groups outside the triangle's bounds."""
    layout = root or work_folder(spark, "sql_features_in_polygon_text")
    write_features(load_features(spark, catalog), layout)
    return spatial_sql(spark, FEATURES_IN_TRIANGLE, features=store.read_table(spark, layout))


def clean_up_feature_files(spark: SparkSession, catalog: str) -> DataFrame:
    """Lay the feature table out, compact it, drop its old months, delete the
    data files that only earlier versions used, and return the table."""
    root = work_folder(spark, "clean_up_feature_files")
    write_features(load_features(spark, catalog), root)
    store.compact(spark, root)
    store.drop_months_before(spark, root, "201803")
    store.remove_unused_files(spark, root)
    return store.read_table(spark, root)


def compact_feature_table(spark: SparkSession, catalog: str, root: str | None = None) -> DataFrame:
    """Lay the feature table out in many small files, compact it into few
    large files per month, and return the compacted table."""
    root = root or work_folder(spark, "compact_feature_table")
    store.write_table(load_features(spark, catalog), root, partitions=4 * spark.sparkContext.defaultParallelism)
    store.compact(spark, root)
    return store.read_table(spark, root)


def retention_drop_old_months(spark: SparkSession, catalog: str, root: str | None = None, first_kept: str = "201803") -> DataFrame:
    """Lay the feature table out, drop every month before ``first_kept``, and
    return what remains.  The dropped month folders, written by this same
    call, are deleted; other months' files are untouched."""
    made_here = root is None
    root = root or work_folder(spark, "retention_drop_old_months")
    write_features(load_features(spark, catalog), root)
    store.drop_months_before(spark, root, first_kept, purge=made_here)
    return store.read_table(spark, root)


def export_features_geojson(spark: SparkSession, catalog: str, out: str | None = None) -> DataFrame:
    """Write the reference selection as GeoJSON lines to ``out`` (a new folder
    by default) and return ``(fid, geojson)`` for the written features."""
    out = out or work_folder(spark, "export_features_geojson")
    sel = filter_space_time(load_features(spark, catalog), REFERENCE_BOX, REFERENCE_PERIOD)
    export_geojson(sel, out)
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$.id").cast("long").alias("fid"), F.col("value").alias("geojson"))


FEATURES_IN_TRIANGLE = f"""
SELECT {', '.join(FEATURE_COLUMNS)} FROM features
WHERE st_contains(st_polygonFromText('POLYGON((-82 33,-76 33,-76 39,-82 33))'), geom)
"""

# The triangle's sides as inequalities.
SQL_FEATURES_IN_POLYGON_TEXT_SQL = "SELECT * FROM geo_events WHERE geom.y > 33 AND geom.x < -76 AND geom.y < geom.x + 115"

WRITE_FEATURE_LAYOUT_SQL = f"SELECT *, {q.utc_month('dtg')} AS ym FROM geo_events"

QUERY_FEATURES_PRUNED_SQL = f"SELECT * FROM geo_events WHERE {q.BOX_PERIOD_WHERE}"

RETENTION_DROP_OLD_MONTHS_SQL = (
    f"SELECT *, {q.utc_month('dtg')} AS ym FROM geo_events "
    "WHERE dtg IS NULL OR dtg >= TIMESTAMPTZ '2018-03-01 00:00:00+00'"
)


__all__ = [
    "write_features",
    "write_feature_layout",
    "query_features",
    "query_features_pruned",
    "query_features_by_polygon",
    "sql_features_in_polygon_text",
    "clean_up_feature_files",
    "compact_feature_table",
    "retention_drop_old_months",
    "export_features_geojson",
]
