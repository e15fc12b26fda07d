"""Counter jobs against independent SQL statements of their results."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from trailcount.jobs import counters
from trailcount.plans import counts_sql as Q

CASES = [
    ("parse_counter_times", Q.PARSE_COUNTER_TIMES_SQL),
    ("ingest_counter_exports", Q.INGEST_COUNTER_EXPORTS_SQL),
    ("canonical_channel_readings", Q.CANONICAL_CHANNEL_READINGS_SQL),
    ("repair_clock_gap", Q.REPAIR_CLOCK_GAP_SQL),
    ("mask_device_validity", Q.MASK_DEVICE_VALIDITY_SQL),
    ("stitch_devices", Q.STITCH_DEVICES_SQL),
    ("clean_counts", Q.CLEAN_COUNTS_SQL),
    ("region_traffic_targets", Q.REGION_TRAFFIC_TARGETS_SQL),
    ("counter_quality_report", Q.COUNTER_QUALITY_REPORT_SQL),
    ("flatten_registry", Q.FLATTEN_REGISTRY_SQL),
    ("mask_count_outliers", Q.MASK_COUNT_OUTLIERS_SQL),
    ("duplicate_timestamps", Q.DUPLICATE_TIMESTAMPS_SQL),
    ("select_channels", Q.SELECT_CHANNELS_SQL),
    ("normalize_channel_names", Q.NORMALIZE_CHANNEL_NAMES_SQL),
    ("split_channel_names", Q.SPLIT_CHANNEL_NAMES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(counters, name)(spark, sf001), duck(sf001), sql)


def test_rejected_time_cells_are_counted(spark, sf001):
    sql = "WITH " + Q._CELLS + " SELECT count(*) FROM cells WHERE ts IS NULL"
    assert counters.rejected_time_cells(spark, sf001) == duck(sf001).sql(sql).fetchall()[0][0]
