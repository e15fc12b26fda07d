"""Board jobs over observed counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from trailcount.jobs.counters import clean, region_traffic_targets
from trailcount.plans import board as B


def latest_week(spark: SparkSession, tables_dir: str) -> dt.date:
    """Monday of the week holding the latest clean-count hour ("this week" of the data)."""
    row = clean(spark, tables_dir).agg(F.max("ts")).first()
    last = row[0].date() if row is not None and row[0] is not None else dt.date.today()
    return last - dt.timedelta(days=last.weekday())


def _week_targets(spark: SparkSession, tables_dir: str, week_start: dt.date) -> DataFrame:
    """Targets of the one or two months that a week touches."""
    months = sorted({(week_start + dt.timedelta(days=d)).strftime("%Y-%m") for d in range(7)})
    return region_traffic_targets(spark, tables_dir, months)


def traffic_board(spark: SparkSession, tables_dir: str, week_start: dt.date | None = None) -> DataFrame:
    """The board for the week from ``week_start`` (default: the latest week with counts)."""
    week_start = week_start or latest_week(spark, tables_dir)
    return B.traffic_board(_week_targets(spark, tables_dir, week_start), week_start)


def forecast_day_view(spark: SparkSession, tables_dir: str, site: str | None = None, area: str = B.SITE_AREA,
                      day: dt.date | None = None, mode: str = "relative",
                      week_start: dt.date | None = None) -> DataFrame:
    week_start = week_start or latest_week(spark, tables_dir)
    board = traffic_board(spark, tables_dir, week_start)
    if site is None:
        first = board.agg({"site": "min"}).first()
        site = first[0] if first else ""
    return B.forecast_day_view(board, site, area, day or week_start, mode)


def horizon_peak(spark: SparkSession, tables_dir: str, week_start: dt.date | None = None) -> DataFrame:
    week_start = week_start or latest_week(spark, tables_dir)
    return B.horizon_peak(_week_targets(spark, tables_dir, week_start), week_start)
