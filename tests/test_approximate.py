"""Approximate profiles and sampling intervals against the exact jobs, within their stated tolerances."""

from __future__ import annotations

import bisect

from pyspark.sql import Window
from pyspark.sql import functions as F

from trailcount.jobs import calendar, parking, reports


def _rank_ok(values: list[float], approx: float, p: float, slack: float) -> bool:
    """``approx`` is one of ``values`` and its rank lies within ``slack`` ranks of position p*(n-1)."""
    if approx is None:
        return not values
    lo, hi = bisect.bisect_left(values, approx), bisect.bisect_right(values, approx) - 1
    target = p * (len(values) - 1)
    return lo <= hi and (lo - slack <= target <= hi + slack)


def test_approx_profile(spark, sf001):
    exact = {r.column: r for r in reports.profile_columns(spark, sf001).collect()}
    approx = {r.column: r for r in reports.approx_profile_columns(spark, sf001).collect()}
    weather = calendar.weather(spark, sf001)
    for col, e in exact.items():
        a = approx[col]
        for f in ["spark_type", "n_rows", "nulls", "zeros", "min", "max"]:
            assert a[f] == e[f], (col, f)
        assert abs(a.distinct - e.distinct) <= 0.05 * e.distinct
        values = sorted(float(r[0]) for r in weather.select(col).where(F.col(col).isNotNull()).collect())
        for p, f in [(0.25, "q25"), (0.5, "median"), (0.75, "q75")]:
            assert _rank_ok(values, a[f], p, max(1, 0.01 * e.n_rows)), (col, f)


def test_approx_sampling_intervals(spark, sf001):
    exact = {r.lot: r for r in parking.sampling_intervals(spark, sf001).collect()}
    approx = {r.lot: r for r in parking.approx_sampling_intervals(spark, sf001).collect()}
    w = Window.partitionBy("lot").orderBy("ts")
    gaps = (parking.history(spark, sf001).select("lot", "ts").distinct()
            .withColumn("g", F.timestamp_diff("MICROSECOND", F.lag("ts").over(w), F.col("ts")) / 1e6)
            .where(F.col("g").isNotNull()).groupBy("lot").agg(F.sort_array(F.collect_list("g")).alias("gs")))
    by_lot = {r.lot: list(r.gs) for r in gaps.collect()}
    for lot, e in exact.items():
        a = approx[lot]
        for f in ["n_gaps", "min_s", "max_s"]:
            assert a[f] == e[f], (lot, f)
        assert (a.mean_s is None and e.mean_s is None) or abs(a.mean_s - e.mean_s) < 1e-9
        values = by_lot.get(lot, [])
        for p, f in [(0.25, "q25_s"), (0.5, "median_s"), (0.75, "q75_s")]:
            assert _rank_ok(values, a[f], p, max(1, 0.01 * e.n_gaps)), (lot, f)
