"""Report and query-page jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.catalog import Tables
from trailcount.jobs import calendar as JC
from trailcount.jobs import counters as JK
from trailcount.jobs import parking as JP
from trailcount.plans import query as Q
from trailcount.plans import reports as R


def stored_clean_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored clean counts with their ``month`` partition column, for month pruning."""
    return JK._clean_table(spark, tables_dir)


def resample_totals(spark: SparkSession, tables_dir: str, period: str = "week") -> DataFrame:
    return R.resample_totals(JK.clean(spark, tables_dir), period)


def monthly_profile(spark, tables_dir):
    return R.monthly_profile(resample_totals(spark, tables_dir, "month"))


def yearly_growth(spark, tables_dir):
    return R.yearly_growth(resample_totals(spark, tables_dir, "year"))


def seasonal_decompose(spark, tables_dir):
    return R.seasonal_decompose(resample_totals(spark, tables_dir, "month"))


def sensor_correlation(spark, tables_dir):
    return R.sensor_correlation(JK.series(spark, tables_dir))


def detection_counts(spark, tables_dir):
    return R.detection_counts(Tables(spark, tables_dir).detections)


def activity_counts(spark, tables_dir):
    return R.activity_counts(Tables(spark, tables_dir).detections)


def location_totals(spark, tables_dir):
    return R.location_totals(Tables(spark, tables_dir).detections)


WEATHER_PROFILE = ["temperature", "humidity", "wind_speed", "condition"]


def profile_columns(spark, tables_dir):
    return R.profile_columns(JC.weather(spark, tables_dir), WEATHER_PROFILE)


def approx_profile_columns(spark, tables_dir):
    return R.profile_columns(JC.weather(spark, tables_dir), WEATHER_PROFILE, approximate=True)


def running_occupancy(spark, tables_dir):
    return R.running_occupancy(JK.clean(spark, tables_dir))


def regularize_grid(spark, tables_dir):
    return R.regularize_grid(JK.clean(spark, tables_dir))


def latest_counts(spark, tables_dir, n: int = 24):
    return R.latest_counts(JK.clean(spark, tables_dir), n)


def future_grid(spark, tables_dir, start: dt.datetime = dt.datetime(2025, 1, 1, 0),
                end: dt.datetime = dt.datetime(2025, 1, 7, 23)):
    return R.future_grid(Tables(spark, tables_dir).sensors, start, end)


def region_covariates(spark, tables_dir):
    return R.region_covariates(JK.series(spark, tables_dir), Tables(spark, tables_dir).sensors,
                               JC.align_hourly_sources(spark, tables_dir))


def query_date_range(spark, tables_dir, start_date: dt.date = dt.date(2024, 1, 1),
                     end_date: dt.date = dt.date(2024, 1, 31), site: str | None = None):
    return Q.query_date_range(stored_clean_counts(spark, tables_dir), start_date, end_date, site)


def query_month(spark, tables_dir, month: int = 1, year: int = 2024, site: str | None = None):
    return Q.query_month(stored_clean_counts(spark, tables_dir), month, year, site)


def query_season(spark, tables_dir, season: str = "winter", year: int = 2024, site: str | None = None):
    return Q.query_season(stored_clean_counts(spark, tables_dir), season, year, site)


def query_dataset(spark: SparkSession, tables_dir: str, dataset: str = "counts", entity: str | None = None, **filters) -> DataFrame:
    """The query page over clean counts, clean calendar, hourly weather or parking history; only the one asked for is read.

    ``entity`` picks one site (counts, calendar), weather station or parking lot.
    """
    sources = {"counts": (stored_clean_counts, "ts"), "calendar": (JC.calendar, "day"), "weather": (JC.weather, "ts"), "parking": (JP.history, "ts")}
    if dataset not in sources:
        raise ValueError(f"no dataset {dataset!r}; there are {sorted(sources)}")
    read, time_column = sources[dataset]
    return Q.query_dataset(read(spark, tables_dir), time_column, Q.PAGE_DATASETS[dataset][0], entity, **filters)


def query_page(spark: SparkSession, tables_dir: str, dataset: str = "parking", **request) -> DataFrame:
    """Answer one request of the query page; only the dataset asked for is read."""
    sources = {
        "parking": JP.history,
        "counts": JK.clean,
        "calendar": lambda *where: JC.calendar(*where).withColumn("ts", F.col("day")),
        "weather": JC.weather,
    }
    if dataset not in sources:
        raise ValueError(f"no dataset {dataset!r}; there are {sorted(sources)}")
    return Q.query_page(sources[dataset](spark, tables_dir), dataset, **request)


def forecast_per_series(spark, tables_dir, h: int = 336):
    from trailcount.plans.forecasting import forecast_per_series as fps
    return fps(JK.series(spark, tables_dir), h)


def seasonal_ar_forecast(spark, tables_dir):
    from trailcount.plans.forecasting import seasonal_ar_forecast as sar
    return sar(resample_totals(spark, tables_dir, "month"))


def sensor_effects_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather and calendar effects on hourly two-way sensor traffic with a shrunken intercept per sensor."""
    from trailcount.plans.counts import pivot_direction
    from trailcount.plans.forecasting import EFFECT_FEATURES, sensor_effects_model as sem
    per_sensor = pivot_direction(JK.series(spark, tables_dir)).select(
        "site", "sensor", "ts", (F.col("in_count") + F.col("out_count")).alias("traffic"))
    cal = JC.calendar_hourly(spark, tables_dir).select("site", "ts", "weekend")
    cov = JC.align_hourly_sources(spark, tables_dir).select(
        "site", "ts", "temperature", "humidity", "wind_speed", "public_holiday", "school_holiday", "centre_open")
    rows = per_sensor.join(cov, ["site", "ts"]).join(cal, ["site", "ts"])
    rows = rows.select("site", "sensor", "traffic", *[F.col(c).cast("double").alias(c) for c in EFFECT_FEATURES])
    return sem(rows.dropna())
