"""Sheet corrections, weather history, forecast replay and the pooled model."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from trailcount.jobs import calendar, counters, reports
from trailcount.plans import backtest, calendar_sql, counts_sql, pooled
from trailcount.plans.sheet import correct_calendar, unapplied_corrections
from trailcount.plans.weather import site_weather_history

CASES = [
    (calendar.correct_calendar, calendar_sql.CORRECT_CALENDAR_SQL),
    (calendar.infer_flag_columns, calendar_sql.INFER_FLAG_COLUMNS_SQL),
    (counters.mode_split, counts_sql.MODE_SPLIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_forecast_accuracy_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    # a bias that cancels out to nothing depends on the order of summing in its last digits
    found = calendar.weather_forecast_accuracy(spark, tables).withColumn("bias", F.round("bias", 9))
    assert_same(found, duck(tables), f"SELECT * REPLACE (round(bias, 9) AS bias) FROM ({calendar_sql.WEATHER_FORECAST_ACCURACY_SQL})")


def test_corrections_apply_once_and_void_ones_are_listed(spark, sf001):
    sheet = calendar.Tables(spark, sf001).centre_days
    site, day = sheet.where("day is not null").select("site", "day").first()
    at = dt.datetime(2024, 1, 1)
    rows = [(1, site, day, " CARS ", 7.0, at), (2, site, day, "cars", 8.0, at), (3, site, day, "cars", 8.5, at),
            (4, site, day, "snow", 1.0, at), (5, site, dt.date(1900, 1, 1), "cars", 1.0, at), (6, site, day, "temp_mean", None, at)]
    fixes = spark.createDataFrame(rows, "correction_id long, site string, day date, field string, value double, entered_at timestamp")
    once = correct_calendar(sheet, fixes)
    assert {(r.cars, r.temp_mean, r.n_corrected) for r in once.where((F.col("site") == site) & (F.col("day") == day)).collect()} == {(8, None, 2)}
    again = correct_calendar(once.drop("n_corrected"), fixes)
    assert again.exceptAll(once).isEmpty() and once.count() == sheet.count()
    assert {(r.correction_id, r.reason) for r in unapplied_corrections(sheet, fixes).collect()} == {
        (3, "void"), (4, "void"), (5, "no such day")}


def test_the_archive_fills_only_what_the_station_lacks(spark):
    schema = "site string, ts timestamp_ntz, temperature double, humidity double, wind_speed double, condition int"
    hours = [dt.datetime(2024, 1, 1, h) for h in range(3)]
    station = spark.createDataFrame([("a", hours[0], 1.0, None, 3.0, None)], schema)
    archive = spark.createDataFrame([("a", hours[0], 9.0, 8.0, 7.0, None), ("a", hours[1], 5.0, None, None, 2)], schema)
    found = site_weather_history(spark.createDataFrame([("a", h) for h in hours], "site string, ts timestamp_ntz"), station, archive)
    assert [tuple(r)[2:] for r in found.orderBy("ts").collect()] == [
        (1.0, 8.0, 3.0, None, 1), (5.0, None, None, 2, 2), (None, None, None, None, 0)]


def test_query_page_answers_are_parts_of_the_whole(spark, sf001):
    first, last = dt.date(2023, 7, 1), dt.date(2023, 10, 31)
    for dataset in ("parking", "counts", "calendar", "weather"):
        whole = reports.query_page(spark, sf001, dataset)
        entity, name = whole.where(F.to_date("ts").between(first, last)).select("entity", "property").first() or ("none", None)
        part = reports.query_page(spark, sf001, dataset, entity=entity, properties=[name] if name else [], start_date=first, end_date=last)
        same = whole.where((F.col("entity") == entity) & (F.col("property") == name) & F.to_date("ts").between(first, last))
        assert part.exceptAll(same).isEmpty() and same.exceptAll(part).isEmpty()
    with pytest.raises(ValueError):
        reports.query_page(spark, sf001, "counts", properties=["occupancy"])
    with pytest.raises(ValueError):
        reports.query_page(spark, sf001, "boats")


def _planted(spark, last_week_factor=1.0):
    """Two made-up sites with daily and weekly rhythm over eight weeks from a Monday."""
    start, draw = dt.datetime(2024, 1, 1), random.Random(1)
    rows = []
    for h in range(8 * 168):
        ts = start + dt.timedelta(hours=h)
        value = max(0.0, 20 + 10 * (ts.weekday() > 4) + (ts.hour - 12) / 2 + draw.uniform(-6, 6))
        rows += [(s, ts, value * k * (last_week_factor if h >= 7 * 168 else 1)) for s, k in (("a", 1.0), ("b", 3.0))]
    counts = spark.createDataFrame(rows, "site string, ts timestamp_ntz, total double")
    none = counts.limit(0).select("site", "ts")
    weather = none.select("*", *[F.lit(0.0).alias(c) for c in ("temperature", "humidity", "wind_speed")], F.lit(1).alias("condition"))
    flags = none.select("*", *[F.lit(False).alias(c) for c in pooled.CALENDAR_FLAGS])
    return counts, weather, flags


def test_replayed_forecasts_use_earlier_counts_only(spark):
    seen = {}
    for factor in (1.0, 50.0):
        found = backtest.week_ahead_backtest(backtest.weekly_terms(*_planted(spark, factor))).collect()
        seen[factor] = {(r.site, r.origin, r.lead_day): r.predicted_total for r in found}
        assert {r.n_hours for r in found} == {24} and {r.lead_day for r in found} == set(range(1, 8))
        assert min(r.origin for r in found) == dt.datetime(2024, 1, 15) and len(found) == 2 * 6 * 7
        if factor == 1.0:
            assert sum(r.mae for r in found) < 0.9 * sum(r.naive_mae for r in found)
    assert seen[1.0] == pytest.approx(seen[50.0])


def test_pooled_model_holds_out_the_same_tenth_and_beats_the_mean(spark):
    counts, weather, flags = _planted(spark)
    targets = counts.select("site", "ts", F.explode(F.array(F.lit("North IN"), F.lit("in"))).alias("target"), F.col("total").alias("value"))
    rows = pooled.examples(targets, weather, flags)
    assert rows.count() == counts.count()
    drawn = pooled.hold_out_tenth(rows, ["site", "target", "ts"], 42)
    other = pooled.hold_out_tenth(rows.repartition(7, "ts"), ["site", "target", "ts"], 42)
    held = drawn.where("held_out").select("site", "ts")
    assert held.count() == -(-counts.count() // 10)
    assert held.exceptAll(other.where("held_out").select("site", "ts")).isEmpty()
    known = pooled.with_usual(drawn).cache()
    found = pooled.fit(known, 42).transform(known.where("held_out")).withColumnRenamed("value", "actual")
    counted = known.groupBy("site", "target").agg(F.count("*").alias("n_examples"), F.count_if("held_out").alias("n_test"))
    for r in pooled.evaluation(counted, found).collect():
        assert r.n_train + r.n_test == r.n_examples and r.mae < r.baseline_mae
