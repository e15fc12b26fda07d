"""Changes of published totals, outage estimates and the report on uploaded cells."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math

from pyspark.sql import functions as F

from trailcount.catalog import SCHEMAS, Tables
from trailcount.jobs import counters
from trailcount.plans import outages, revisions
from trailcount.plans.counts import clean_counts
from trailcount.sources.counters import ingest_counter_exports


def _replayed(rows, channels, devices):
    """Revisions by cleaning, for each landing day, all rows landed so far."""
    last, found = {}, set()
    for day in sorted({r.d for r in rows.select(F.to_date("landed_at").alias("d")).distinct().collect()}):
        counts = clean_counts(ingest_counter_exports(rows.where(F.to_date("landed_at") <= F.lit(day))), channels, devices)
        now = {(r.site, r.m): (r.t, r.n) for r in counts.groupBy("site", F.trunc("ts", "month").alias("m"))
               .agg(F.sum("total").alias("t"), F.count("*").alias("n")).collect()}
        for key in now.keys() | last.keys():
            total, n = now.get(key, (0.0, 0))
            number, before = last.get(key, (0, None))
            if before is None or abs(total - before) >= 0.001:
                last[key] = (number + 1, total)
                found.add((*key, day, number + 1, round(total, 6), n, None if before is None else round(total - before, 6)))
    return found


def test_revisions_equal_cleaning_anew_for_every_landing_day(spark):
    # made-up exports: a corrected reading, a file landed twice, a line moved to another month, a clock change at a month's start
    lines = [("a.csv", i, f"2023-0{1 + i // 4}-0{1 + i % 4} 0{i}:00:00", 10.0 + i, 1) for i in range(8)]
    lines += [("a_korrigiert.csv", 1, "2023-01-02 01:00:00", 50.0, 3), ("a_korrigiert.csv", 0, "2023-03-01 00:00:00", 10.0, 4)]
    lines += [(f, i, t, x, 5 + (f == "a.csv")) for f, i, t, x, _ in lines[:8]]
    lines += [("b.csv", 0, "2023-04-30 22:00:00", 1.0, 2), ("b.csv", 1, "2023-05-01 00:00:00", 2.0, 2), ("b.csv", 2, "2023-05-01 00:00:00", 4.0, 2),
              ("c.csv", 0, "2023-06-01 00:00:00", 7.0, 7), ("c.csv", 0, "unreadable", 7.0, 8), ("c.csv", 1, None, None, 8)]
    rows = spark.createDataFrame([("s", f, i, t, "Gate IN", x, dt.datetime(2023, 7, d, 12)) for f, i, t, x, d in lines], SCHEMAS["counter_rows"])
    channels = spark.createDataFrame([("s", "Gate IN", "dev", "all", "IN", False)], SCHEMAS["channels"])
    devices = spark.createDataFrame([("s", "dev", "gate", 1, dt.datetime(2020, 1, 1), None, None)], SCHEMAS["devices"])
    got = {(r.site, r.month, r.known_on, r.revision, round(r.total, 6), r.n_hours, None if r.change is None else round(r.change, 6))
           for r in revisions.count_revisions(revisions.cell_history(rows), channels, devices).collect()}
    want = _replayed(rows, channels, devices)
    assert got == want and any(r[5] == 0 for r in want) and max(r[3] for r in want) > 2


def test_last_revisions_agree_with_the_clean_counts(spark, sf0001):
    latest = {(r.site, r.month): (r.t, r.n) for r in counters.count_revisions(spark, sf0001).groupBy("site", "month").agg(
        F.max_by("total", "revision").alias("t"), F.max_by("n_hours", "revision").alias("n")).collect()}
    counts = counters.clean(spark, sf0001).groupBy("site", F.trunc("ts", "month").alias("m")).agg(F.sum("total").alias("t")).collect()
    assert counts and all(abs(latest[r.site, r.m][0] - r.t) < 0.01 for r in counts)


def test_outages_are_filled_and_better_than_the_mean(spark, sf001):
    rows = counters.outage_adjusted_totals(spark, sf001).collect()
    assert rows and all(math.isclose(r.adjusted, r.observed + r.estimated) and r.estimated >= 0 for r in rows)
    tested = [r for r in rows if r.n_test]
    assert sum(r.mae * r.n_test for r in tested) < sum(r.baseline_mae * r.n_test for r in tested)
    known = counters.series(spark, sf001).where("value is not null").groupBy().agg(F.count("*"), F.sum("value")).first()
    assert sum(r.n_known for r in rows) == known[0] and math.isclose(sum(r.observed for r in rows), known[1])


def test_an_outage_takes_the_usual_hour(spark):
    start = dt.datetime(2023, 5, 1)
    hours = [start + dt.timedelta(hours=h) for h in range(24 * 28)]
    gone = lambda t: t.day == 10
    rows = [("s", x, "IN", "f", i, t, None if x == "a" and gone(t) else float(t.hour)) for x in "ab" for i, t in enumerate(hours)]
    rows += [("s", "a", "IN", "f", 9000, dt.datetime(2019, 1, 1), None)]  # before the sensor was there
    series = spark.createDataFrame(rows, "site string, sensor string, direction string, source_file string, line_no int, ts timestamp_ntz, value double")
    devices = spark.createDataFrame([("s", x, x, 1, dt.datetime(2020, 1, 1), None, None) for x in "ab"], SCHEMAS["devices"])
    filled = outages.fill_outages(outages.known_or_missing(series, devices)).where("estimated").collect()
    assert len(filled) == 24 and all(abs(r.value - r.ts.hour) < 2.5 for r in filled)


def test_revisions_of_several_sensors(spark, tmp_path):
    # made-up exports: two sensors land on their own days, and a corrected file takes an hour away again
    at = lambda day: dt.datetime(2023, 7, day, 12)
    lines = [("a.csv", 4, "2023-06-01 10:00:00", "A IN", 5.0, 1), ("a.csv", 5, "2023-06-01 11:00:00", "A IN", 6.0, 1),
             ("b.csv", 4, "2023-06-01 10:00:00", "B Fuß IN", 1.0, 3), ("b.csv", 4, "2023-06-01 10:00:00", "B Rad IN", 2.0, 3),
             ("a_korrigiert.csv", 5, "n/a", "A IN", 6.0, 5), ("a_korrigiert.csv", 4, "2023-06-01 10:00:00", "A IN", 7.0, 6)]
    rows = spark.createDataFrame([("s", f, i, t, c, x, at(d)) for f, i, t, c, x, d in lines], SCHEMAS["counter_rows"])
    channels = spark.createDataFrame([("s", "A IN", "A", "all", "IN", False), ("s", "B Fuß IN", "B", "pedestrian", "IN", False),
                                      ("s", "B Rad IN", "B", "cyclist", "IN", False)], SCHEMAS["channels"])
    devices = spark.createDataFrame([("s", x, x, 1, dt.datetime(2020, 1, 1), None, None) for x in "AB"], SCHEMAS["devices"])
    for name, registry in (("channels", channels), ("devices", devices)):
        registry.write.parquet(str(tmp_path / name))
    channels, devices = (spark.read.parquet(str(tmp_path / name)) for name in ("channels", "devices"))
    history = revisions.cell_history(rows)
    history = spark.createDataFrame(history.collect(), history.schema)
    found = revisions.count_revisions(history, channels, devices)
    assert [(r.known_on.day, r.total, r.n_hours) for r in found.orderBy("revision").collect()] == [(1, 11, 2), (3, 14, 2), (5, 8, 1), (6, 10, 1)]
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        found.explain()
    # cells are dealt out by sensor and month once, not again for each cleaning step
    assert not [x for x in text.getvalue().split("\n") if "Exchange hashpartitioning(" in x and "line_no" in x]
