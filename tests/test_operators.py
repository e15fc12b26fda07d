"""Operators on small rows built here, including NULLs, ties and clock changes."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from trailcount.functions import parse_local_time, traffic_band
from trailcount.operators.series import interpolate_by_position, local_peaks, repair_clock_gap, rolling_zscore
from trailcount.plans import calendar as K
from trailcount.plans import counts as C
from trailcount.plans import reports as R
from trailcount.plans import weather as W
from trailcount.plans.features import sequence_windows, FEATURES

T = dt.datetime


def col(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_time_cells(spark):
    cells = ["3. März 2023 14:00", "2023-03-03 14:00:00", " 2023-03-03 14:00 ", "31. Feb. 2023 01:00",
             "2023-03-03 25:00:00", "n/a", "--", "", None, "3. märz 2023 14:00", "Export 1. Okt. 2024 02:00 MEZ"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, t string")
    got = col(df.select("i", parse_local_time(F.col("t")).alias("ts")), "ts", "i")
    want = [T(2023, 3, 3, 14), T(2023, 3, 3, 14), T(2023, 3, 3, 14), None, None, None, None, None, None, None,
            T(2024, 10, 1, 2)]
    assert got == want


def test_clock_gap_repair(spark):
    rows = [("a", "c", "f", 1, T(2024, 3, 31, 1), 1.0), ("a", "c", "f", 2, T(2024, 3, 31, 3), None),
            ("a", "c", "f", 3, T(2024, 3, 31, 3), 7.0),
            ("a", "d", "f", 1, T(2024, 3, 31, 1), 1.0), ("a", "d", "f", 2, T(2024, 3, 31, 3), 5.0),
            ("a", "d", "f", 3, T(2024, 3, 31, 4), 7.0)]
    df = spark.createDataFrame(rows, "site string, channel string, source_file string, line_no int, ts timestamp_ntz, reading double")
    out = repair_clock_gap(df, ["site", "channel"]).orderBy("channel", "line_no").collect()
    assert [(r.ts.hour, r.reading) for r in out[:3]] == [(1, 1.0), (2, 7.0), (3, 7.0)]
    assert [(r.ts.hour, r.reading) for r in out[3:]] == [(1, 1.0), (3, 5.0), (4, 7.0)]


def test_built_all_mode_and_masks(spark):
    channels = spark.createDataFrame([
        ("s", "D P IN", "D", "pedestrian", "IN", False), ("s", "D C IN", "D", "cyclist", "IN", False),
        ("s", "bad", "D", "all", "OUT", True)], "site string, channel string, device string, mode string, direction string, dropped boolean")
    readings = spark.createDataFrame([
        ("s", "f", 1, T(2024, 1, 1, 10), "D P IN", 2.0), ("s", "f", 1, T(2024, 1, 1, 10), "D C IN", None),
        ("s", "f", 2, T(2024, 1, 1, 11), "D P IN", None), ("s", "f", 2, T(2024, 1, 1, 11), "D C IN", None),
        ("s", "f", 3, T(2024, 1, 1, 12), "D P IN", 3.0), ("s", "f", 3, T(2024, 1, 1, 12), "D C IN", 4.0),
        ("s", "f", 3, T(2024, 1, 1, 12), "bad", 9.0), ("s", "f", 3, T(2024, 1, 1, 12), "unknown", 1.0)],
        "site string, source_file string, line_no int, ts timestamp_ntz, channel string, reading double")
    out = C.canonical_channel_readings(readings, channels)
    built = out.where("channel = 'D IN'").orderBy("line_no").collect()
    assert [r.reading for r in built] == [None, None, 7.0]
    assert out.where("channel = 'bad'").count() == 0
    assert out.where("channel = 'unknown'").first().device is None


def test_device_validity_and_stitch(spark):
    devices = spark.createDataFrame([
        ("s", "old", "X", 1, T(2020, 1, 1), None, T(2024, 1, 1, 12)),
        ("s", "new", "X", 2, T(2020, 1, 1), T(2024, 1, 1, 12), None),
        ("s", "late", "Y", 1, T(2024, 1, 1, 12), None, None)],
        "site string, device string, sensor string, priority int, installed_at timestamp_ntz, valid_after timestamp_ntz, valid_through timestamp_ntz")
    rows = []
    for i, h in enumerate([11, 12, 13]):
        rows += [("s", "f", i, T(2024, 1, 1, h), f"old {i}", "old", "all", "IN", float(i + 1)),
                 ("s", "f", i, T(2024, 1, 1, h), f"new {i}", "new", "all", "IN", float(i + 7)),
                 ("s", "f", i, T(2024, 1, 1, h), f"late {i}", "late", "all", "IN", float(i + 4))]
    df = spark.createDataFrame(rows, "site string, source_file string, line_no int, ts timestamp_ntz, channel string, device string, mode string, direction string, reading double")
    masked = C.mask_device_validity(df, devices)
    by = {(r.device, r.ts.hour): r.reading for r in masked.collect()}
    assert [by[("old", h)] for h in (11, 12, 13)] == [1.0, 2.0, None]
    assert [by[("new", h)] for h in (11, 12, 13)] == [None, None, 9.0]
    assert [by[("late", h)] for h in (11, 12, 13)] == [None, 5.0, 6.0]
    stitched = C.stitch_devices(masked, devices).where("sensor = 'X'")
    assert col(stitched, "value") == [1.0, 2.0, 9.0]


def test_count_limit_and_totals(spark):
    series = spark.createDataFrame([
        ("s", "a", "IN", "f", 1, T(2024, 1, 1), 800.0), ("s", "b", "IN", "f", 1, T(2024, 1, 1), 801.0),
        ("s", "a", "OUT", "f", 1, T(2024, 1, 1), None), ("s", "a", "IN", "f", 2, T(2024, 1, 1, 1), None)],
        "site string, sensor string, direction string, source_file string, line_no int, ts timestamp_ntz, value double")
    totals = C.site_totals(C.mask_above(series, "value")).orderBy("ts").collect()
    assert [(r.in_count, r.out_count, r.total) for r in totals] == [(800.0, 0.0, 800.0), (0.0, 0.0, 0.0)]


def test_interpolation_and_zero_share(spark):
    vals = [None, 1.0, None, None, 7.0, None]
    df = spark.createDataFrame([("x", T(2024, 1, 1, i), v) for i, v in enumerate(vals)], "k string, ts timestamp_ntz, v double")
    assert col(interpolate_by_position(df, ["k"], ["ts"], ["v"]), "v") == [None, 1.0, 3.0, 5.0, 7.0, 7.0]

    def imputed(values):
        rows = [("s", T(2024, 1, 1) + dt.timedelta(hours=i), v, 50.0, 3.0, 1) for i, v in enumerate(values)]
        w = spark.createDataFrame(rows, "station_id string, ts timestamp_ntz, temperature double, humidity double, wind_speed double, condition int")
        return col(W.impute_weather(w), "temperature")
    assert imputed([0.0] * 6 + [2.0, None, 4.0, 5.0])[7] == 3.0
    assert imputed([0.0] * 7 + [2.0, None, 4.0])[8] == 0.0


def test_peaks_and_zscores(spark):
    temps = [9.0, 1.0, 3.0, 1.0, 4.0, 4.0, 1.0, 9.0, None, 30.0, 2.0]
    df = spark.createDataFrame([("s", T(2024, 1, 1, i), t) for i, t in enumerate(temps)], "station_id string, ts timestamp_ntz, temperature double")
    peaks = local_peaks(df, ["station_id"], ["ts"], "temperature").where("peak")
    assert col(peaks, "temperature") == [3.0]
    days = spark.createDataFrame([("s", dt.date(2024, 1, d), float(d), 5.0) for d in range(1, 6)], "k string, day date, x double, c double")
    z = rolling_zscore(days, ["k"], ["day"], ["x", "c"]).orderBy("day").collect()
    assert [r.z_x for r in z[:4]] == [None] * 4 and math.isclose(z[4].z_x, 1.264911, rel_tol=1e-6)
    assert z[4].z_c == 0.0


def test_holiday_distance_and_sigma(spark):
    cal = spark.createDataFrame([("s", dt.date(2024, 1, d), d in (2, 6), False) for d in range(1, 7)],
                                "site string, day date, public_holiday boolean, public_holiday_abroad boolean")
    out = K.nearest_holiday_distance(cal).orderBy("day").collect()
    assert [r.days_to_holiday for r in out] == [1, 0, 1, 2, 1, 0]
    assert all(r.days_to_holiday_abroad is None for r in out)
    sheet = spark.createDataFrame([("s", i, dt.date(2024, 1, 1), 0.0) for i in range(99)] + [("s", 99, dt.date(2024, 1, 1), 1000.0)]
                                  + [("t", i, dt.date(2024, 1, 1), 0.0) for i in range(49)] + [("t", 49, dt.date(2024, 1, 1), 1000.0)],
                                  "site string, row_no int, day date, visitors_main double")
    hits = K.calendar_sigma_outliers(sheet).collect()
    assert [(r.site, r.row_no) for r in hits] == [("s", 99)]


def test_bands(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 0.05, 0.4, 0.41, 1.0, None]], "r double")
    assert [r.b for r in df.select(traffic_band(F.col("r")).alias("b")).collect()] == ["green", "blue", "blue", "red", "red", "blue"]


def test_week_labels(spark):
    counts = spark.createDataFrame([("s", T(2024, 1, 7, 23), 1.0, 1.0, 2.0), ("s", T(2024, 1, 8, 0), 1.0, 0.0, 1.0),
                                    ("s", T(2024, 1, 22, 0), 1.0, 0.0, 1.0)],
                                   "site string, ts timestamp_ntz, in_count double, out_count double, total double")
    out = R.resample_totals(counts, "week").orderBy("period_end").collect()
    assert [(r.period_end.isoformat(), r.total) for r in out] == [("2024-01-07", 2.0), ("2024-01-14", 1.0),
                                                                  ("2024-01-21", 0.0), ("2024-01-28", 1.0)]


def test_sequence_windows(spark):
    feats = spark.createDataFrame([tuple(["s", T(2024, 1, 1, i)] + [float(i)] * len(FEATURES) + [float(i)]) for i in range(1, 5)],
                                  "site string, ts timestamp_ntz, " + ", ".join(f"{c} double" for c in FEATURES) + ", label double")
    splits = feats.select("site", "ts", F.lit("train").alias("split"))
    out = sequence_windows(feats, splits, n=2).orderBy("ts").collect()
    assert [([w[0] for w in r.window], r.label) for r in out] == [([1.0, 2.0], 3.0), ([2.0, 3.0], 4.0)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_nearest_stations_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    sensors = [(f"site{i}", "a", "r", "north", rnd.uniform(-89, 89), rnd.uniform(-179.9, 179.9)) for i in range(25)]
    stations = [(f"st{j:03d}", "n", rnd.choice(["DE", "AT", "CZ", "CH"]), rnd.uniform(-89, 89), rnd.uniform(-179.9, 179.9), 0.0)
                for j in range(60)]
    # a dense cluster so that fine grid levels settle some sites
    stations += [(f"cl{j:03d}", "n", "DE", 48 + rnd.uniform(-0.3, 0.3), 11 + rnd.uniform(-0.3, 0.3), 0.0) for j in range(10)]
    sensors += [("cluster", "a", "r", "north", 48.0, 11.0)]
    sdf = spark.createDataFrame(sensors, "site string, sensor string, region string, zone string, latitude double, longitude double")
    tdf = spark.createDataFrame(stations, "station_id string, name string, country string, latitude double, longitude double, elevation double")
    got = {(r.site, r.rank): r.station_id for r in W.nearest_stations(sdf, tdf, k=3).collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(x))
    want = {}
    for site, _, _, _, lat, lon in sensors:
        cands = sorted((hav(lat, lon, s[3], s[4]), s[0]) for s in stations if s[2] in ("DE", "AT", "CZ"))
        for r, (_, sid) in enumerate(cands[:3], 1):
            want[(site, r)] = sid
    assert got == want


def test_table_round_trip(spark, tmp_path):
    from trailcount.sources.io import read_table, write_table
    df = spark.createDataFrame([("Fußgänger", 1.5, T(2024, 3, 31, 2)), ("b", None, None)], "name string, v double, ts timestamp_ntz")
    for fmt in ["csv", "parquet"]:
        write_table(df, str(tmp_path), "t", fmt)
        back = read_table(spark, str(tmp_path), "t", fmt, schema="name string, v double, ts timestamp_ntz", header="true")
        assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(ValueError):
        read_table(spark, str(tmp_path), "t", "xlsx")


def test_registry_round_trip(spark, sf0001):
    from trailcount.catalog import Tables
    t = Tables(spark, sf0001)
    flat = C.flatten_registry(t.channels, t.devices, t.sensors)
    back = C.registry_from_flat(flat).select("site", "channel")
    live = (t.channels.where("NOT dropped").join(t.devices.where("sensor IS NOT NULL"), ["site", "device"], "left_semi")
            .select("site", "channel").distinct())
    assert sorted(back.collect()) == sorted(live.collect())


def test_display_rate(spark):
    from trailcount.functions.codes import display_rate, rate_label, status_colour
    df = spark.createDataFrame([(x,) for x in [1.0, 59.994, 60.0, 80.0, 120.0, None]], "r double")
    out = df.select(display_rate(F.col("r")).alias("d"), rate_label(F.col("r")).alias("l"),
                    status_colour(F.col("r")).alias("c")).collect()
    assert [r.d for r in out] == [5.0, 59.994, 60.0, 80.0, 100.0, None]
    assert [r.l for r in out] == ["1.00", "59.99", "60.00", "80.00", "120.00", "N/A"]
    assert [r.c for r in out] == ["green", "green", "yellow", "red", "red", "green"]


def test_read_counter_exports(spark, tmp_path):
    from trailcount.sources.counters import read_counter_exports
    # a made-up export in a legacy encoding: two preamble lines, a repeated header and an empty last column
    text = ("Zählstelle Test\nExport vom 1.4.2024\nTime,Weg 1 IN,Weg 1 IN,Weg 1 OUT,\n"
            "31. März 2024 01:00,1,2,3,\n31. März 2024 03:00,,,,\n31. März 2024 03:00,4,n/a,6,\n")
    (tmp_path / "teststelle_2024-03.csv").write_bytes(text.encode("iso-8859-1"))
    rows = read_counter_exports(spark, str(tmp_path / "*.csv"), encoding="ISO-8859-1")
    got = sorted((r.site, r.line_no, r.time_text, r.channel, r.reading) for r in rows.collect())
    assert got[:3] == [("teststelle", 4, "31. März 2024 01:00", "Weg 1 IN", 1.0),
                       ("teststelle", 4, "31. März 2024 01:00", "Weg 1 IN.1", 2.0),
                       ("teststelle", 4, "31. März 2024 01:00", "Weg 1 OUT", 3.0)]
    assert len(got) == 9 and ("teststelle", 6, "31. März 2024 03:00", "Weg 1 IN.1", None) in got


def test_latest_snapshot_and_manifest(spark, tmp_path):
    import os
    import time
    from trailcount.sources.io import file_manifest, read_latest_snapshot
    spark.createDataFrame([(1,)], "a int").coalesce(1).write.parquet(str(tmp_path / "old"))
    time.sleep(1.1)
    spark.createDataFrame([(2,)], "a int").coalesce(1).write.parquet(str(tmp_path / "new"))
    for f in os.listdir(tmp_path / "new"):
        if f.endswith(".parquet"):
            os.utime(tmp_path / "new" / f)
    assert file_manifest(spark, str(tmp_path / "*" / "*.parquet")).count() == 2
    assert read_latest_snapshot(spark, str(tmp_path / "*" / "*.parquet")).first().a == 2


def test_exact_quartiles_equal_percentile_on_uneven_values(spark):
    import random

    from trailcount.plans.reports import profile_columns

    rng = random.Random(6)
    rows = [(rng.choice([0.0, 1e-9, 5.5]), 10.0 ** rng.randint(-300, 300), rng.gauss(0, 1), None) for _ in range(997)]
    df = spark.createDataFrame(rows + [(None, None, None, None)], "many_equal double, far_apart double, even double, missing double")
    found = {r["column"]: (r.q25, r.median, r.q75) for r in profile_columns(df, df.columns).collect()}
    for column in df.columns[:3]:
        assert found[column] == tuple(df.selectExpr(f"percentile({column}, array(0.25, 0.5, 0.75))").first()[0])
    assert found["missing"] == (None, None, None)
    single = profile_columns(spark.createDataFrame([(3.5,)], "one double"), ["one"]).first()
    assert (single.q25, single.median, single.q75) == (3.5, 3.5, 3.5)


def test_a_week_of_the_board_reads_only_its_months(spark, sf0001):
    import datetime as dt

    from trailcount.jobs import board

    plan = board.traffic_board(spark, sf0001, dt.date(2024, 4, 29))._jdf.queryExecution().toString()
    assert "month" in plan.split("PartitionFilters:")[1].split("]")[0] and "2024-04" in plan


def test_query_dataset_picks_one_entity(spark, sf0001):
    from trailcount.jobs import reports

    for dataset, entity in (("counts", "site"), ("parking", "lot"), ("calendar", "site"), ("weather", "station_id")):
        whole = reports.query_dataset(spark, sf0001, dataset)
        one = whole.agg({entity: "min"}).first()[0]
        found = reports.query_dataset(spark, sf0001, dataset, one)
        assert found.columns == whole.columns and found.count() == whole.where(whole[entity] == one).count() > 0


def test_hourly_parking_weights_readings_by_time(spark):
    import datetime as dt

    from trailcount.plans.parking import hourly_parking

    at = lambda h, m: dt.datetime(2024, 7, 1, h, m, tzinfo=dt.timezone.utc)
    rows = [("p", at(8, 50), 10.0), ("p", at(9, 30), 20.0), ("p", at(9, 40), None), ("q", at(3, 0), 5.0)]
    found = hourly_parking(spark.createDataFrame(rows, "lot string, ts timestamp, occupancy double")).orderBy("lot", "hour").collect()
    assert [(r.lot, r.local_hour.hour, r.covered_minutes, r.mean_occupancy, r.max_occupancy) for r in found] == [
        ("p", 10, 10.0, 10.0, 10.0), ("p", 11, 60.0, 15.0, 20.0), ("p", 12, 30.0, 20.0, 20.0), ("q", 5, 60.0, 5.0, 5.0)]
