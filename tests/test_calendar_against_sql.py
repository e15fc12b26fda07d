"""Calendar and weather jobs against independent SQL statements of their results."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from trailcount.jobs import calendar
from trailcount.plans import calendar_sql as Q

CASES = [
    ("clean_calendar", Q.CLEAN_CALENDAR_SQL),
    ("calendar_hourly", Q.CALENDAR_HOURLY_SQL),
    ("calendar_sigma_outliers", Q.CALENDAR_SIGMA_OUTLIERS_SQL),
    ("nearest_holiday_distance", Q.NEAREST_HOLIDAY_DISTANCE_SQL),
    ("ingest_weather", Q.INGEST_WEATHER_SQL),
    ("weather_peaks", Q.WEATHER_PEAKS_SQL),
    ("rolling_weather_zscore", Q.ROLLING_WEATHER_ZSCORE_SQL),
    ("fill_forward_backward", Q.FILL_FORWARD_BACKWARD_SQL),
    ("impute_weather", Q.IMPUTE_WEATHER_SQL),
    ("holiday_check", Q.HOLIDAY_CHECK_SQL),
    ("nearest_stations", Q.NEAREST_STATIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(calendar, name)(spark, sf001), duck(sf001), sql)
