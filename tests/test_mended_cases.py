"""Cases in which stored tables, clock changes, short series or empty files gave wrong results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from trailcount.functions.timeparse import parse_local_time
from trailcount.functions.zones import local_to_utc, utc_to_local
from trailcount.plans.reports import sensor_correlation
from trailcount.storage import rename_if_free, input_version, materialize


def test_of_two_builds_one_is_published_whole(spark, tmp_path):
    for name in ("a", "b", "target"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part").write_text(name)
    assert not rename_if_free(spark, str(tmp_path / "a"), str(tmp_path / "target"))
    assert os.listdir(tmp_path / "target") == ["part"] and (tmp_path / "target" / "part").read_text() == "target"
    assert rename_if_free(spark, str(tmp_path / "b"), str(tmp_path / "new" / "v"))


def test_a_replaced_file_of_equal_size_rebuilds_the_table(spark, tmp_path):
    source = tmp_path / "in" / "day=1"
    source.mkdir(parents=True)
    seen = []
    for i, text in enumerate(("old", "new")):
        (source / "f.csv").write_text(text)
        os.utime(source / "f.csv", (1000 + i, 1000 + i))
        os.utime(tmp_path / "in", (1000, 1000))
        table = materialize(spark, str(tmp_path / "out"), [str(tmp_path / "in")], lambda: spark.read.text(str(source)), "value string")
        seen.append((input_version(spark, [str(tmp_path / "in")]), table.first().value))
    assert seen[0][0] != seen[1][0] and [v for _, v in seen] == ["old", "new"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_zone_conversion_over_every_hour_of_clock_changes(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        starts = [dt.datetime(2023, *d, tzinfo=dt.timezone.utc) for d in ((3, 12), (3, 25), (10, 28), (11, 5))]
        seconds = [int(s.timestamp()) + 3600 * h for s in starts for h in range(48)]
        rows = spark.createDataFrame([(s,) for s in seconds], "s long").select("s", F.timestamp_seconds("s").alias("t"))
        got = rows.select("s", utc_to_local(F.col("t")).cast("string").alias("wall"), F.unix_seconds(local_to_utc(utc_to_local(F.col("t")))).alias("back")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    from zoneinfo import ZoneInfo

    for r in got:
        assert r.wall == dt.datetime.fromtimestamp(r.s, ZoneInfo("Europe/Berlin")).strftime("%Y-%m-%d %H:%M:%S")
        assert r.back in (r.s, r.s - 3600)  # the autumn hour that comes twice


def test_sensors_without_a_shared_month_are_a_pair(spark):
    rows = spark.createDataFrame([("s", "a", "2023-01-01 00:00:00", 1.0), ("s", "b", "2023-05-01 00:00:00", 2.0)], "site string, sensor string, ts string, value double")
    found = sensor_correlation(rows.withColumn("ts", F.col("ts").cast("timestamp_ntz"))).collect()
    assert [(r.sensor_a, r.sensor_b, r.n_days, r.corr) for r in found] == [("a", "b", 0, None)]


def test_time_cells_are_trimmed_of_any_white_space(spark):
    rows = spark.createDataFrame([("\t2023-03-03 14:00:00 \n",), ("3. März 2023 4:00",)], "t string").select(parse_local_time(F.col("t")).cast("string").alias("t"))
    assert [r.t for r in rows.collect()] == ["2023-03-03 14:00:00", None]
