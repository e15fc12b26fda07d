"""Parking jobs against independent SQL statements of their results."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from trailcount.jobs import parking
from trailcount.plans import parking_sql as Q

CASES = [
    ("ingest_parking_history", Q.INGEST_PARKING_HISTORY_SQL),
    ("ingest_occupancy_snapshots", Q.INGEST_OCCUPANCY_SNAPSHOTS_SQL),
    ("cap_occupancy", Q.CAP_OCCUPANCY_SQL),
    ("over_capacity_rows", Q.OVER_CAPACITY_ROWS_SQL),
    ("over_rate_rows", Q.OVER_RATE_ROWS_SQL),
    ("rate_consistency", Q.RATE_CONSISTENCY_SQL),
    ("sampling_intervals", Q.SAMPLING_INTERVALS_SQL),
    ("rate_of_change_anomalies", Q.RATE_OF_CHANGE_ANOMALIES_SQL),
    ("lot_centroid", Q.LOT_CENTROID_SQL),
    ("interpolate_parking_history", Q.INTERPOLATE_PARKING_HISTORY_SQL),
    ("parking_quality_check", Q.PARKING_QUALITY_CHECK_SQL),
    ("floor_time", Q.FLOOR_TIME_SQL),
    ("store_history_by_lot", Q.STORE_HISTORY_BY_LOT_SQL),
    ("hourly_parking", Q.HOURLY_PARKING_SQL),
    ("full_lot_episodes", Q.FULL_LOT_EPISODES_SQL),
    ("lot_status_map", Q.LOT_STATUS_MAP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(parking, name)(spark, sf001), duck(sf001), sql)
