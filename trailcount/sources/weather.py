"""Weather feed: landed station hours to a typed hourly table on local wall-clock time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcount.functions.codes import recode_condition
from trailcount.functions.zones import utc_to_local

WEATHER_COLUMNS = ["station_id", "ts", "temperature", "humidity", "wind_speed", "condition"]


def _num(c: str) -> Column:
    return F.when(~F.isnan(c), F.col(c))


def typed_weather(weather_obs: DataFrame) -> DataFrame:
    """Measures renamed (NaN as NULL), condition recoded, ``ts`` as local wall-clock hour."""
    return weather_obs.select(
        "station_id", "kind", "obs_time", "issued_at", utc_to_local(F.col("obs_time")).alias("ts"),
        _num("temp").alias("temperature"), _num("rhum").alias("humidity"), _num("wspd").alias("wind_speed"),
        recode_condition(_num("coco")).alias("condition"))


def latest_per_hour(typed: DataFrame, order: list[Column]) -> DataFrame:
    """One row per (station_id, ts): the greatest by ``order`` (a keyed aggregation, no sort).

    Rows equal in ``order`` are told apart by their values, greatest first (NULL
    lowest), so the choice does not depend on row order.
    """
    values = F.struct(*[F.col(c) for c in ["temperature", "humidity", "wind_speed", "condition"]])
    return (typed.groupBy("station_id", "ts")
            .agg(F.max_by(values, F.struct(*order, values)).alias("v"))
            .select("station_id", "ts", "v.*"))


def ingest_weather(weather_obs: DataFrame) -> DataFrame:
    """Observed hours per station: latest issue wins, then the later UTC hour (autumn 02:00 twice)."""
    observed = typed_weather(weather_obs.where(F.col("kind") == "observed"))
    return latest_per_hour(observed, [F.col("issued_at"), F.col("obs_time")])


def ingest_weather_archive(weather_archive: DataFrame) -> DataFrame:
    """Archived hours per site, typed like observed ones: the latest fetch wins whole, then the later UTC hour."""
    as_feed = weather_archive.select(F.col("site").alias("station_id"), F.lit("archive").alias("kind"), "obs_time",
                                     F.col("fetched_at").alias("issued_at"), "temp", "rhum", "wspd", "coco")
    return latest_per_hour(typed_weather(as_feed), [F.col("issued_at"), F.col("obs_time")]).withColumnRenamed("station_id", "site")
