"""Weather jobs: gap filling, peaks, rolling z-scores, nearest stations and hourly alignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcount.functions.geo import haversine_km
from trailcount.operators.series import fill_backward, fill_forward, interpolate_by_position, local_peaks, rolling_zscore
from trailcount.sources.weather import typed_weather
from trailcount.storage import cut_lineage

MEASURES = ["temperature", "humidity", "wind_speed"]


def impute_weather(weather: DataFrame, keys: Sequence[str] = ("station_id",), zero_share: float = 0.6) -> DataFrame:
    """Fill gaps per station, column by column; only columns holding a NULL change.

    A measure that is 0 on more than ``zero_share`` of the station's rows gets 0;
    any other measure is interpolated by row position and the whole column rounded
    to 2 decimals (half to even). The condition is carried forward.
    """
    keys = list(keys)
    whole = Window.partitionBy(*keys)
    stats = {}
    for c in MEASURES:
        stats[f"_nulls_{c}"] = F.count_if(F.col(c).isNull()).over(whole)
        stats[f"_zeros_{c}"] = F.count_if(F.col(c) == 0).over(whole) / F.count("*").over(whole)
    out = weather.withColumns(stats)
    for c in MEASURES:
        out = out.withColumn(f"_raw_{c}", F.col(c))
    out = interpolate_by_position(out, keys, ["ts"], MEASURES)
    out = fill_forward(out, keys, ["ts"], "condition")
    filled = {}
    for c in MEASURES:
        filled[c] = (F.when(F.col(f"_nulls_{c}") == 0, F.col(f"_raw_{c}"))
                     .when(F.col(f"_zeros_{c}") > zero_share, F.coalesce(F.col(f"_raw_{c}"), F.lit(0.0)))
                     .otherwise(F.bround(F.col(c), 2)))
    drop = [f"_{p}_{c}" for c in MEASURES for p in ("nulls", "zeros", "raw")]
    return out.withColumns(filled).drop(*drop)


def weather_peaks(weather: DataFrame, hot_above: float = 26.0) -> DataFrame:
    """Hours with temperature strictly above both neighbours, flagged hot above ``hot_above``."""
    return (local_peaks(weather, ["station_id"], ["ts"], "temperature").where("peak")
            .select("station_id", "ts", "temperature", (F.col("temperature") > hot_above).alias("hot")))


def daily_maxima(weather: DataFrame, key: str = "station_id") -> DataFrame:
    return (weather.groupBy(key, F.to_date("ts").alias("day"))
            .agg(*[F.max(c).alias(f"max_{c}") for c in MEASURES]))


def rolling_weather_zscore(weather: DataFrame, rows: int = 5, key: str = "station_id") -> DataFrame:
    """Daily maxima per station (or other ``key``) and their z-scores against the last ``rows`` daily rows."""
    daily = daily_maxima(weather, key)
    z = rolling_zscore(daily, [key], ["day"], [f"max_{c}" for c in MEASURES], rows=rows, prefix="z_")
    return z.select(key, "day", *[f"max_{c}" for c in MEASURES],
                    *[F.col(f"z_max_{c}").alias(f"z_{c}") for c in MEASURES])


def fill_forward_backward(weather: DataFrame) -> DataFrame:
    """Condition carried forward, then the head filled backward from the first known one."""
    out = fill_forward(weather, ["station_id"], ["ts"], "condition", "condition_ffill")
    out = fill_backward(out, ["station_id"], ["ts"], "condition", "_next")
    return out.select("station_id", "ts", "condition_ffill",
                      F.coalesce("condition_ffill", "_next").alias("condition_filled"))


def site_centres(sensors: DataFrame) -> DataFrame:
    """Mean position of each site's sensors that have both coordinates."""
    located = sensors.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy("site").agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))


# Grid cell sizes (degrees) tried in turn; the last covers the whole globe.
_CELL_DEGREES = [0.25, 1.0, 4.0, 16.0, 64.0, 360.0]


def nearest_stations(sensors: DataFrame, stations: DataFrame, k: int = 3,
                     countries: Sequence[str] = ("DE", "AT", "CZ")) -> DataFrame:
    """The ``k`` nearest stations of each site by great-circle distance, ties by station_id.

    Exact search by growing grid rings: at each cell size a site is joined (by
    equality on cell ids) to the stations of its own and the eight neighbouring
    cells. A site is settled once its k-th candidate is closer than any point
    outside that block can be; unsettled sites move to the next, coarser size. No
    site is ever paired with every station unless nothing nearer settles it.
    """
    centres = site_centres(sensors)
    cands = stations.where(F.col("country").isin(*countries)).select(
        "station_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"))
    pending = centres
    settled = []
    for size in _CELL_DEGREES:
        last = size >= 360.0
        offsets = F.explode(F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj"))
                                      for a in (-1, 0, 1) for b in (-1, 0, 1)])).alias("o")
        block = pending.select("*", offsets).select(
            "site", "lat", "lon",
            (F.floor(F.col("lat") / size) + F.col("o.di")).alias("ci"),
            (F.floor(F.col("lon") / size) + F.col("o.dj")).alias("cj"))
        cells = cands.select("*", F.floor(F.col("s_lat") / size).alias("ci"),
                             F.floor(F.col("s_lon") / size).alias("cj"))
        pairs = block.join(cells, ["ci", "cj"], "inner").drop("ci", "cj")
        if last:
            radius = F.lit(float("inf"))
        else:
            i0, j0 = F.floor(F.col("lat") / size), F.floor(F.col("lon") / size)
            d_lat = F.least(F.col("lat") - (i0 - 1) * size, (i0 + 2) * size - F.col("lat"))
            d_lon = F.least(F.col("lon") - (j0 - 1) * size, (j0 + 2) * size - F.col("lon"),
                            180 - F.col("lon"), F.col("lon") + 180)
            lat_km = F.radians(d_lat) * 6371.0
            # nearest point at least d_lon away in longitude; beyond 90 degrees it lies over the pole
            lon_km = F.asin(F.sin(F.radians(F.least(d_lon, F.lit(90.0)))) * F.cos(F.radians(F.col("lat")))) * 6371.0
            radius = F.least(lat_km, lon_km)
        ranked = (pairs.withColumn("distance_km", haversine_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon")))
                  .withColumn("_radius", radius)
                  .withColumn("rank", F.row_number().over(
                      Window.partitionBy("site").orderBy("distance_km", "station_id")).cast("int")))
        top = ranked.where(F.col("rank") <= k)
        if last:
            settled.append(top.select("site", "rank", "station_id", "distance_km"))
            break
        ok = (top.groupBy("site").agg(F.count("*").alias("n"), F.max("distance_km").alias("kth"),
                                      F.first("_radius").alias("r"))
              .where((F.col("n") == k) & (F.col("kth") < F.col("r"))).select("site"))
        settled.append(cut_lineage(top.join(ok, "site", "left_semi").select("site", "rank", "station_id", "distance_km")))
        pending = cut_lineage(pending.join(ok, "site", "left_anti"))
        if pending.isEmpty():
            break
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out


def site_weather_history(hours: DataFrame, station_hours: DataFrame, archive_hours: DataFrame) -> DataFrame:
    """Weather of every (site, ts) of ``hours``: the station's measures, and the archive's where those lack.

    ``from_archive`` counts the measures that the archive filled; nothing is interpolated.
    """
    measures = ["temperature", "humidity", "wind_speed", "condition"]
    archive = archive_hours.select("site", "ts", *[F.col(m).alias(f"_{m}") for m in measures])
    filled = sum(((F.col(m).isNull() & F.col(f"_{m}").isNotNull()).cast("int") for m in measures), F.lit(0))
    return (hours.select("site", "ts").join(station_hours.select("site", "ts", *measures), ["site", "ts"], "left")
            .join(archive, ["site", "ts"], "left")
            .select("site", "ts", *[F.coalesce(m, f"_{m}").alias(m) for m in measures], filled.alias("from_archive")))


def weather_forecast_accuracy(weather_obs: DataFrame) -> DataFrame:
    """Error of every issued forecast against the observed hour, by station, measure and days ahead."""
    measures = ["temperature", "humidity", "wind_speed"]
    typed = typed_weather(weather_obs)
    truth = (typed.where("kind = 'observed'").groupBy("station_id", "obs_time")
             .agg(F.max(F.struct("issued_at", *measures)).alias("o")))
    forecasts = (typed.where("kind = 'forecast' and issued_at < obs_time").groupBy("station_id", "obs_time", "issued_at")
                 .agg(F.max(F.struct(*measures)).alias("f")))
    ahead = F.ceil((F.unix_micros("obs_time") - F.unix_micros("issued_at")) / 86_400_000_000).cast("int")
    pairs = forecasts.join(truth, ["station_id", "obs_time"]).select("station_id", ahead.alias("lead_day"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), (F.col(f"f.{m}") - F.col(f"o.{m}")).alias("e")) for m in measures])).alias("p"))
    return (pairs.select("station_id", "p.measure", "lead_day", "p.e").where(F.col("e").isNotNull())
            .groupBy("station_id", "measure", "lead_day")
            .agg(F.count("*").alias("n"), F.avg("e").alias("bias"), F.avg(F.abs("e")).alias("mae"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse")))


def rank1_station_weather(nearest: DataFrame, weather: DataFrame) -> DataFrame:
    """Each site's hourly weather from its nearest station."""
    first = nearest.where(F.col("rank") == 1).select("site", "station_id")
    return first.join(weather, "station_id", "inner").drop("station_id")


def full_outer_on(keys: list[str], *frames: DataFrame) -> DataFrame:
    """N-way full outer join of frames that are unique on ``keys`` and share no other column.

    Written as a union and one keyed aggregation: a row for every key present in
    any frame, each column taken from the one frame that has it. One shuffle instead
    of a sort-merge join per frame.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    values = [c for c in out.columns if c not in keys]
    return out.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values])


def align_hourly_sources(counts: DataFrame, hourly_calendar: DataFrame, site_weather: DataFrame) -> DataFrame:
    """Counts, hourly calendar and nearest-station weather on one row per (site, ts) present in any."""
    c = counts.select("site", "ts", "in_count", "out_count", "total")
    w = site_weather.select("site", "ts", "temperature", "humidity", "wind_speed", "condition")
    cal = hourly_calendar.select("site", "ts", "visitors_main", "public_holiday", "school_holiday", "centre_open")
    return full_outer_on(["site", "ts"], c, w, cal).select(
        "site", "ts", "in_count", "out_count", "total", "temperature", "humidity", "wind_speed", "condition",
        "visitors_main", "public_holiday", "school_holiday", "centre_open")
