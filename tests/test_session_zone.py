"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from tests.compare import rows_of_spark
from trailcount.jobs import board, calendar, parking, reports

JOBS = [(board, "traffic_board"), (calendar, "ingest_weather"), (parking, "floor_time"), (reports, "query_month"),
        (reports, "future_grid")]


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_same_in_other_zone(spark, sf0001, module, name):
    utc = rows_of_spark(getattr(module, name)(spark, sf0001))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = getattr(module, name)(spark, sf0001)
        # instants are compared as instants: collect renders them in UTC either way
        assert rows_of_spark(other) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
