"""Counting jobs against plain SQL over the same tables, at sf0.01."""

from __future__ import annotations

import pytest

from atlasql.plans import feature_counts as fc
from tests.compare import assert_same, duck

CASES = [
    (fc.daily_counts_box_period, fc.DAILY_COUNTS_BOX_PERIOD_SQL),
    (fc.daily_counts_box_period_local, fc.DAILY_COUNTS_BOX_PERIOD_LOCAL_SQL),
    (fc.daily_counts_all, fc.DAILY_COUNTS_ALL_SQL),
    (fc.monthly_counts, fc.MONTHLY_COUNTS_SQL),
    (fc.daily_counts_rolling, fc.DAILY_COUNTS_ROLLING_SQL),
    (fc.top_days, fc.TOP_DAYS_SQL),
    (fc.mean_tone_by_day_box, fc.MEAN_TONE_BY_DAY_BOX_SQL),
    (fc.geohash_counts_box_period, fc.GEOHASH_COUNTS_BOX_PERIOD_SQL),
    (fc.density_grid, fc.DENSITY_GRID_SQL),
    (fc.daily_cell_counts, fc.DAILY_CELL_COUNTS_SQL),
    (fc.geohash_rollup, fc.GEOHASH_ROLLUP_SQL),
    (fc.distinct_cells_per_day, fc.DISTINCT_CELLS_PER_DAY_SQL),
    (fc.first_last_seen_per_cell, fc.FIRST_LAST_SEEN_PER_CELL_SQL),
    (fc.top_cells, fc.TOP_CELLS_SQL),
    (fc.cell_counts_by_month, fc.CELL_COUNTS_BY_MONTH_SQL),
    (fc.count_box_period, fc.COUNT_BOX_PERIOD_SQL),
    (fc.square_polygon_count, fc.SQUARE_POLYGON_COUNT_SQL),
    (fc.polygon_with_hole_filter, fc.POLYGON_WITH_HOLE_FILTER_SQL),
    (fc.feature_table_quality, fc.FEATURE_TABLE_QUALITY_SQL),
    (fc.late_rows_by_month, fc.LATE_ROWS_BY_MONTH_SQL),
    (fc.event_root_counts_box_period, fc.EVENT_ROOT_COUNTS_BOX_PERIOD_SQL),
    (fc.place_counts_box_period, fc.PLACE_COUNTS_BOX_PERIOD_SQL),
    (fc.tag_geohash_cells, fc.TAG_GEOHASH_CELLS_SQL),
    (fc.tag_local_day, fc.TAG_LOCAL_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), duck(odd), sql)
