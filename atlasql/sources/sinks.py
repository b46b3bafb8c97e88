"""Writers for results: tab-separated count lines and GeoJSON lines.

Results leave the cluster from the executors that computed them; nothing is
collected to Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasql.constants import FID, GEOM

GEOJSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def write_counts(df: DataFrame, path: str, key: str, n: str = "n") -> None:
    """Write one ``key<TAB>n`` text line per row, in no set order; a null
    key or count is written as an empty field."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (key, n)]
    lines = df.select(F.concat(text[0], F.lit("\t"), text[1]).alias("value"))
    lines.write.mode("errorifexists").text(path)


def read_counts(spark, path: str, key: str, key_type: str = "string") -> DataFrame:
    """Read count lines written by :func:`write_counts` with a declared schema."""
    schema = f"{key} {key_type}, n bigint"
    return spark.read.schema(schema).option("sep", "\t").csv(path)


def geojson_column(df: DataFrame, geom: str = GEOM, fid: str = FID) -> Column:
    """One GeoJSON Feature (RFC 7946) per row as JSON text: ``id`` is the
    feature id, ``geometry`` a Point with ``[lon, lat]``, and ``properties``
    every other column, nulls kept, instants as UTC text with microseconds."""
    props = [c for c in df.columns if c not in (geom, fid)]
    g = F.col(geom)
    geometry = F.when(
        g.isNotNull(),
        F.struct(F.lit("Point").alias("type"), F.array(g.getField("x"), g.getField("y")).alias("coordinates")),
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col(fid).alias("id"),
        geometry.alias("geometry"),
        F.struct(*(F.col(c) for c in props)).alias("properties"),
    )
    return F.to_json(
        feature,
        {"timestampFormat": GEOJSON_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "false"},
    )


def export_geojson(df: DataFrame, path: str, geom: str = GEOM, fid: str = FID) -> None:
    """Write each feature as one GeoJSON line of text."""
    df.select(geojson_column(df, geom, fid).alias("value")).write.mode("errorifexists").text(path)
