"""The query page: one dataset, its date parts and season, filtered by date range, month or season.

Filters compare the raw time column with literal bounds, so Spark pushes them into
the Parquet scan; on stored tables partitioned by month the matching month
partitions are selected as well.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from trailcount.functions.calendar import month_name, season_code, season_months
from trailcount.functions.zones import local_to_utc, utc_to_local, wall_clock


def _bounds(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    return (ts >= wall_clock(start)) & (ts < wall_clock(end))


def _by_month(df: DataFrame) -> bool:
    return "month" in df.columns and df.schema["month"].dataType == StringType()


def _month_filter(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Prune ``month`` ('yyyy-MM') partitions of a stored table to the months touched."""
    if not _by_month(df):
        return df
    return df.where((F.col("month") >= first.strftime("%Y-%m")) & (F.col("month") <= last.strftime("%Y-%m")))


def _site(df: DataFrame, site: str | None) -> DataFrame:
    return df if site is None else df.where(F.col("site") == site)


def query_date_range(counts: DataFrame, start_date: dt.date, end_date: dt.date, site: str | None = None) -> DataFrame:
    """Rows whose local date lies in [start_date, end_date], with month name, year and season."""
    start = dt.datetime.combine(start_date, dt.time())
    end = dt.datetime.combine(end_date + dt.timedelta(days=1), dt.time())
    rows = _site(_month_filter(counts, start_date, end_date), site).where(_bounds(F.col("ts"), start, end))
    return rows.select("site", "ts", "in_count", "out_count", "total", month_name(F.col("ts")).alias("month_name"),
                       F.year("ts").alias("year"), season_code(F.col("ts")).alias("season"))


def query_month(counts: DataFrame, month: int, year: int, site: str | None = None) -> DataFrame:
    first = dt.date(year, month, 1)
    nxt = dt.date(year + month // 12, month % 12 + 1, 1)
    rows = _site(_month_filter(counts, first, first), site).where(
        _bounds(F.col("ts"), dt.datetime.combine(first, dt.time()), dt.datetime.combine(nxt, dt.time())))
    return rows.select("site", "ts", "in_count", "out_count", "total")


def query_season(counts: DataFrame, season: str, year: int, site: str | None = None) -> DataFrame:
    """Rows of one season of one calendar year; winter is January, February and December of that year."""
    months = season_months(season)
    start = dt.datetime(year, 1, 1)
    end = dt.datetime(year + 1, 1, 1)
    rows = _site(_month_filter(counts, start.date(), dt.date(year, 12, 31)), site)
    rows = rows.where(_bounds(F.col("ts"), start, end) & F.month("ts").isin(*months))
    return rows.select("site", "ts", "in_count", "out_count", "total")


def with_date_parts(df: DataFrame, time_col: str) -> DataFrame:
    t = F.col(time_col)
    return df.withColumns({"day_of_month": F.dayofmonth(t), "month": F.month(t), "year": F.year(t),
                           "hour": F.hour(t), "month_name": month_name(t), "date_label": F.date_format(t, "dd-MM-yyyy"),
                           "season": season_code(t)})


def query_dataset(df: DataFrame, time_col: str, entity_col: str, entity: str | None = None, *, start_date: dt.date | None = None,
                  end_date: dt.date | None = None, month: int | None = None, year: int | None = None,
                  season: str | None = None) -> DataFrame:
    """One entity of a dataset or all, with date parts and season, under one time filter.

    With start/end dates the closed date range is kept; with month and year that
    month; with season and year that season; with none of them every row.
    """
    t = F.col(time_col)
    if entity is not None:
        df = df.where(F.col(entity_col) == entity)
    if start_date is not None and end_date is not None:
        lo = dt.datetime.combine(start_date, dt.time())
        hi = dt.datetime.combine(end_date + dt.timedelta(days=1), dt.time())
        kind = df.schema[time_col].dataType
        df = _month_filter(df, start_date, end_date).where((t >= wall_clock(lo).cast(kind)) & (t < wall_clock(hi).cast(kind)))
    elif month is not None and year is not None:
        df = _month_filter(df, dt.date(year, month, 1), dt.date(year, month, 1)).where((F.year(t) == year) & (F.month(t) == month))
    elif season is not None and year is not None:
        df = _month_filter(df, dt.date(year, 1, 1), dt.date(year, 12, 31)).where((F.year(t) == year) & F.month(t).isin(*season_months(season)))
    return with_date_parts(df.drop("month") if _by_month(df) else df, time_col)


#: What the query page offers: the column that names an entity, and the properties of each dataset.
PAGE_DATASETS = {
    "parking": ("lot", ["occupancy", "capacity", "rate"]),
    "counts": ("site", ["in_count", "out_count", "total"]),
    "calendar": ("site", ["visitors_main", "visitors_second", "cars", "buses"]),
    "weather": ("station_id", ["temperature", "humidity", "wind_speed"]),
}


def query_page(rows: DataFrame, dataset: str, entity: str | None = None, properties: Sequence[str] | None = None,
               start_date: dt.date | None = None, end_date: dt.date | None = None) -> DataFrame:
    """Chosen properties of one entity or all, long, for local dates from ``start_date`` to ``end_date``.

    ``rows`` has a time column ``ts``: an instant, a wall-clock time or a day. The bounds
    are compared with it as stored, so they reach the scan. Unknown properties are an error.
    """
    entity_column, offered = PAGE_DATASETS[dataset]
    chosen = list(dict.fromkeys(offered if properties is None else properties))
    if unknown := set(chosen) - set(offered):
        raise ValueError(f"{dataset} has no {sorted(unknown)}; it offers {offered}")
    kind = rows.schema["ts"].dataType
    bound = lambda day: local_to_utc(wall_clock(day)) if kind == TimestampType() else wall_clock(day).cast(kind)
    if entity is not None:
        rows = rows.where(F.col(entity_column) == entity)
    if start_date is not None:
        rows = rows.where(F.col("ts") >= bound(start_date))
    if end_date is not None:
        rows = rows.where(F.col("ts") < bound(end_date + dt.timedelta(days=1)))
    local = utc_to_local(F.col("ts")) if kind == TimestampType() else F.col("ts").cast("timestamp_ntz")
    values = F.array(*[F.struct(F.lit(p).alias("property"), F.col(p).cast("double").alias("value")) for p in chosen])
    if not chosen:
        values = F.array().cast("array<struct<property: string, value: double>>")
    return rows.select(F.col(entity_column).alias("entity"), local.alias("ts"), F.explode(values).alias("p")).select("entity", "ts", "p.*")
