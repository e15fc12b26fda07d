"""Report, query-page and board jobs against independent SQL statements of their results."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from trailcount.jobs import board, calendar, counters, models, reports
from trailcount.plans import reports_sql as Q

CASES = [
    (reports, "resample_totals", Q.RESAMPLE_TOTALS_SQL),
    (reports, "monthly_profile", Q.MONTHLY_PROFILE_SQL),
    (reports, "yearly_growth", Q.YEARLY_GROWTH_SQL),
    (reports, "seasonal_decompose", Q.SEASONAL_DECOMPOSE_SQL),
    (reports, "sensor_correlation", Q.SENSOR_CORRELATION_SQL),
    (reports, "detection_counts", Q.DETECTION_COUNTS_SQL),
    (reports, "activity_counts", Q.ACTIVITY_COUNTS_SQL),
    (reports, "location_totals", Q.LOCATION_TOTALS_SQL),
    (reports, "profile_columns", Q.PROFILE_COLUMNS_SQL),
    (reports, "running_occupancy", Q.RUNNING_OCCUPANCY_SQL),
    (reports, "regularize_grid", Q.REGULARIZE_GRID_SQL),
    (reports, "latest_counts", Q.LATEST_COUNTS_SQL),
    (reports, "future_grid", Q.FUTURE_GRID_SQL),
    (reports, "query_date_range", Q.QUERY_DATE_RANGE_SQL),
    (reports, "query_month", Q.QUERY_MONTH_SQL),
    (reports, "query_season", Q.QUERY_SEASON_SQL),
    (counters, "pivot_direction", Q.PIVOT_DIRECTION_SQL),
    (counters, "entry_exit_gaps", Q.ENTRY_EXIT_GAPS_SQL),
    (counters, "sensor_monthly_availability", Q.SENSOR_MONTHLY_AVAILABILITY_SQL),
    (counters, "stable_sensor_panel", Q.STABLE_SENSOR_PANEL_SQL),
    (board, "traffic_board", Q.TRAFFIC_BOARD_SQL),
    (board, "horizon_peak", Q.HORIZON_PEAK_SQL),
    (board, "forecast_day_view", Q.FORECAST_DAY_VIEW_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, module, name, sql):
    assert_same(getattr(module, name)(spark, sf001), duck(sf001), sql)




ALIGNED_CASES = [
    (calendar, "align_hourly_sources", Q.ALIGN_HOURLY_SOURCES_SQL),
    (models, "trim_leading_nulls", Q.TRIM_LEADING_NULLS_SQL),
    (models, "one_hot_encode", Q.ONE_HOT_ENCODE_SQL),
    (models, "cyclic_encode", Q.CYCLIC_ENCODE_SQL),
    (models, "standardize_features", Q.STANDARDIZE_FEATURES_SQL),
    (reports, "region_covariates", Q.REGION_COVARIATES_SQL),
]


@pytest.mark.parametrize("module,name,sql", ALIGNED_CASES, ids=[c[1] for c in ALIGNED_CASES])
def test_aligned_matches_sql(spark, sf001, module, name, sql):
    assert_same(getattr(module, name)(spark, sf001), duck(sf001), sql)
