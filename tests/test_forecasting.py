"""Forecasters and the sensor-effects model on planted signals, and the query page's filters."""

from __future__ import annotations

import datetime as dt
import math
import random
from trailcount.plans import query as Q

T = dt.datetime


def test_query_page_filters(spark):
    rows = [("s", T(2023, 12, 31, 23)), ("s", T(2024, 1, 1, 0)), ("s", T(2024, 1, 31, 23)), ("s", T(2024, 2, 1, 0)),
            ("s", T(2024, 12, 5, 1)), ("t", T(2024, 1, 15, 12))]
    df = spark.createDataFrame([(s, t, 1.0, 2.0, 3.0) for s, t in rows],
                               "site string, ts timestamp_ntz, in_count double, out_count double, total double")
    jan = Q.query_date_range(df, dt.date(2024, 1, 1), dt.date(2024, 1, 31)).collect()
    assert sorted(r.ts for r in jan) == [T(2024, 1, 1, 0), T(2024, 1, 15, 12), T(2024, 1, 31, 23)]
    assert {r.month_name for r in jan} == {"January"} and {r.season for r in jan} == {1}
    assert Q.query_month(df, 1, 2024, site="t").count() == 1
    winter = sorted(r.ts for r in Q.query_season(df, "Winter", 2024).collect())
    assert winter == [T(2024, 1, 1, 0), T(2024, 1, 15, 12), T(2024, 1, 31, 23), T(2024, 2, 1, 0), T(2024, 12, 5, 1)]
    page = Q.query_dataset(df, "ts", "site", month=2, year=2024).collect()
    assert [(r.ts, r.day_of_month, r.season) for r in page] == [(T(2024, 2, 1, 0), 1, 1)]
