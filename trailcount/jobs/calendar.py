"""Calendar and weather jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.catalog import SCHEMAS, Tables, table_path
from trailcount.functions.zones import utc_to_local
from trailcount.plans import calendar as K
from trailcount.plans import sheet as SH
from trailcount.plans import weather as W
from trailcount.sources import weather as SW
from trailcount.storage import job_dir, materialize

WEATHER_SCHEMA = ("station_id string, ts timestamp_ntz, temperature double, humidity double, wind_speed double, "
                  "condition int, month string")

SITE_WEATHER_SCHEMA = ("site string, ts timestamp_ntz, temperature double, humidity double, wind_speed double, "
                       "condition int, from_archive int")
NEAREST_SCHEMA = "site string, rank int, station_id string, distance_km double"
REVIEW_SCHEMA = ("correction_id long, site string, day date, field string, value double, entered_at timestamp, "
                 "reason string")
CORRECTED_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["centre_days"].fields) + ", n_corrected int"
DAILY_SCHEMA = ("site string, day date, weekday string, weekend boolean, month int, year int, season int, "
                "visitors_main long, visitors_second long, cars long, buses long, school_holiday boolean, "
                "school_holiday_abroad boolean, public_holiday boolean, public_holiday_abroad boolean, "
                "centre_open boolean, hut_open boolean, foliage boolean, temp_mean double, precip_mm double, "
                "snow_cm double, sunshine_h double")
HOURLY_SCHEMA = ("site string, ts timestamp_ntz, day date, weekday string, weekend boolean, season int, "
                 "visitors_main long, visitors_second long, school_holiday boolean, school_holiday_abroad boolean, "
                 "public_holiday boolean, public_holiday_abroad boolean, centre_open boolean, hut_open boolean, "
                 "foliage boolean")


def _calendar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(spark, job_dir(spark, tables_dir, "calendar_daily"), [table_path(tables_dir, "centre_days")],
                       lambda: K.clean_calendar(Tables(spark, tables_dir).centre_days), DAILY_SCHEMA)


def _hourly_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(spark, job_dir(spark, tables_dir, "calendar_hourly"), [table_path(tables_dir, "centre_days")],
                       lambda: K.calendar_hourly(calendar(spark, tables_dir)), HOURLY_SCHEMA)


def calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily calendar, rebuilt when missing or out of date."""
    return _calendar_table(spark, tables_dir)


def clean_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build (for the current inputs) the daily calendar and its hourly expansion; return the daily table."""
    daily = _calendar_table(spark, tables_dir)
    _hourly_table(spark, tables_dir)
    return daily


def calendar_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hourly_table(spark, tables_dir)


def correct_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sheet with staff's corrections; those that could not be applied are stored beside it for review."""
    t = Tables(spark, tables_dir)
    inputs = [table_path(tables_dir, n) for n in ("centre_days", "calendar_corrections")]
    materialize(spark, job_dir(spark, tables_dir, "calendar_corrections_to_review"), inputs,
                lambda: SH.unapplied_corrections(t.centre_days, t.calendar_corrections), REVIEW_SCHEMA)
    return materialize(spark, job_dir(spark, tables_dir, "corrected_sheet"), inputs,
                       lambda: SH.correct_calendar(t.centre_days, t.calendar_corrections), CORRECTED_SCHEMA)


def infer_flag_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.infer_flag_columns(Tables(spark, tables_dir).centre_days)


def calendar_sigma_outliers(spark: SparkSession, tables_dir: str, k: float = 7.0) -> DataFrame:
    return K.calendar_sigma_outliers(Tables(spark, tables_dir).centre_days, k)


def nearest_holiday_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.nearest_holiday_distance(calendar(spark, tables_dir))


def _weather_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(
        spark, job_dir(spark, tables_dir, "weather_hourly"), [table_path(tables_dir, "weather_obs")],
        lambda: SW.ingest_weather(Tables(spark, tables_dir).weather_obs).withColumn("month", F.date_format("ts", "yyyy-MM")),
        WEATHER_SCHEMA, ["month"]).drop("month")


def weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hourly observed weather, rebuilt when missing or out of date."""
    return _weather_table(spark, tables_dir)


def ingest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build (for the current input) the hourly observed weather table partitioned by month and return it."""
    return _weather_table(spark, tables_dir)


def impute_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.impute_weather(weather(spark, tables_dir))


def weather_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.weather_peaks(weather(spark, tables_dir))


def rolling_weather_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.rolling_weather_zscore(weather(spark, tables_dir))


def fill_forward_backward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.fill_forward_backward(weather(spark, tables_dir))


def nearest_stations(spark: SparkSession, tables_dir: str, k: int = 3, countries=("DE", "AT", "CZ")) -> DataFrame:
    """The ``k`` nearest stations of each site; searched once per version of sensors and stations."""
    t = Tables(spark, tables_dir)
    return materialize(spark, job_dir(spark, tables_dir, "nearest_stations", "-".join([str(k), *countries])),
                       [table_path(tables_dir, n) for n in ("sensors", "stations")],
                       lambda: W.nearest_stations(t.sensors, t.stations, k, countries), NEAREST_SCHEMA)


def holiday_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.holiday_check(Tables(spark, tables_dir).centre_days)


def site_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed hourly weather of each site's nearest station."""
    return W.rank1_station_weather(nearest_stations(spark, tables_dir), W.impute_weather(weather(spark, tables_dir)))


def site_weather_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather of every clean-count hour, from the nearest station and else the archive; stored once per input version."""
    from trailcount.jobs.counters import clean

    def build() -> DataFrame:
        first = nearest_stations(spark, tables_dir).where(F.col("rank") == 1).select("site", "station_id")
        return W.site_weather_history(clean(spark, tables_dir), first.join(weather(spark, tables_dir), "station_id"),
                                      SW.ingest_weather_archive(Tables(spark, tables_dir).weather_archive))

    names = ("counter_rows", "channels", "devices", "sensors", "stations", "weather_obs", "weather_archive")
    return materialize(spark, job_dir(spark, tables_dir, "site_weather_history"), [table_path(tables_dir, n) for n in names],
                       build, SITE_WEATHER_SCHEMA)


def complete_site_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour that a site's nearest station or its archive knows, each measure from the station if it has it."""
    def build() -> DataFrame:
        first = nearest_stations(spark, tables_dir).where(F.col("rank") == 1).select("site", "station_id")
        station = first.join(weather(spark, tables_dir), "station_id")
        archive = SW.ingest_weather_archive(Tables(spark, tables_dir).weather_archive)
        hours = station.select("site", "ts").union(archive.select("site", "ts")).distinct()
        return W.site_weather_history(hours, station, archive)

    return materialize(spark, job_dir(spark, tables_dir, "complete_site_weather"),
                       [table_path(tables_dir, n) for n in ("sensors", "stations", "weather_obs", "weather_archive")],
                       build, SITE_WEATHER_SCHEMA)


def weather_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.weather_forecast_accuracy(Tables(spark, tables_dir).weather_obs)


def align_hourly_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trailcount.jobs.counters import clean
    return W.align_hourly_sources(clean(spark, tables_dir), calendar_hourly(spark, tables_dir),
                                  site_weather(spark, tables_dir))


def common_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in both a site's clean counts and its weather, from the nearest station or the archive; fails when there are none."""
    from trailcount.jobs.counters import clean
    first = nearest_stations(spark, tables_dir).where(F.col("rank") == 1).select("site", "station_id")
    station = first.join(weather(spark, tables_dir).select("station_id", "ts"), "station_id").select("site", "ts")
    archive = Tables(spark, tables_dir).weather_archive.select("site", utc_to_local(F.col("obs_time")).alias("ts"))
    both = clean(spark, tables_dir).select("site", "ts").join(station.union(archive), ["site", "ts"], "left_semi")
    if both.isEmpty():
        raise ValueError("no site has an hour in both its clean counts and its weather")
    return both
