"""Query plans keep filters in the scan and work in the JVM; the spatial SQL
functions agree with the column functions."""

from __future__ import annotations

import pytest

from atlasql.functions.geometry import make_point, polygon_contains, with_polygon
from atlasql.functions.sql import register_spatial_functions
from atlasql.operators.selection import box_contains_predicate
from atlasql.plans import feature_counts as fc
from atlasql.sources.catalog import load_features, table_path
from atlasql.sources.delimited import read_shape_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [fc.daily_counts_box_period_local, fc.daily_cell_counts, fc.top_cells, fc.count_box_period])
def test_counting_plans_push_filters_and_stay_in_jvm(spark, sf_mid, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(job(spark, sf_mid))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    if job is not fc.count_box_period:
        for bound in ("GreaterThanOrEqual(geom.x,-80.0)", "LessThanOrEqual(geom.y,36.0)", "GreaterThan(dtg,", "LessThan(dtg,"):
            assert bound in plan


def test_scan_reads_only_needed_columns(spark, sf_mid):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(fc.daily_counts_all(spark, sf_mid))
    assert "ReadSchema: struct<dtg:timestamp>" in plan


def test_sql_and_dataframe_forms_agree(spark, sf_mid):
    register_spatial_functions(spark)
    feats = load_features(spark, sf_mid)
    feats.createOrReplaceTempView("feats")
    via_sql = spark.sql("SELECT count(*) FROM feats WHERE st_contains(st_makeBBox(0.0, 0.0, 90.0, 90.0), geom)").first()[0]
    via_df = feats.where(box_contains_predicate((0, 0, 90, 90))).count()
    assert via_sql == via_df == fc.square_polygon_count(spark, sf_mid).first().n
    rows = read_shape_rows(spark, table_path(spark, sf_mid, "shape_rows"))
    rows.createOrReplaceTempView("shapes")
    sql_rows = spark.sql(
        "SELECT name, polygon_text, latitude, longitude, st_polygonFromText(polygon_text) AS polygon, "
        "st_makePoint(longitude, latitude) AS point, "
        "st_contains(st_polygonFromText(polygon_text), st_makePoint(longitude, latitude)) AS c FROM shapes"
    )
    df_rows = with_polygon(rows, "polygon_text").withColumn("point", make_point("longitude", "latitude"))
    df_rows = df_rows.withColumn("c", polygon_contains("polygon", "point"))
    cols = ["name", "polygon_text", "latitude", "longitude", "polygon", "point", "c"]
    a = sorted(map(repr, sql_rows.select(*cols).collect()))
    b = sorted(map(repr, df_rows.select(*cols).collect()))
    assert a == b


def test_select_and_take(spark, sf_mid):
    import duckdb

    from atlasql.operators.selection import select_attributes, take_features

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    feats = load_features(spark, sf_mid)
    picked = select_attributes(feats, ["fid", "dtg"])
    assert picked.columns == ["fid", "dtg", "geom"]
    assert "ReadSchema: struct<fid:bigint,dtg:timestamp,geom:struct<x:double,y:double>>" in _plan(picked)
    top = [r.fid for r in take_features(picked, 10, ["fid"]).collect()]
    want = [r[0] for r in duckdb.connect().execute(f"SELECT fid FROM '{sf_mid}/geo_events.parquet' ORDER BY fid LIMIT 10").fetchall()]
    assert top == want
    assert take_features(picked, 7).count() == 7
