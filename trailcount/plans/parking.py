"""Parking history checks and reports, and the per-lot history store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcount.functions.zones import utc_to_local
from trailcount.operators.series import interpolate_by_position
from trailcount.storage import write_parquet

HISTORY_SCHEMA = "lot string, ts timestamp, occupancy double, rate double, capacity double"


def cap_occupancy(history: DataFrame) -> DataFrame:
    """Occupancy capped at the largest capacity the lot ever reported; a missing occupancy takes the cap."""
    caps = history.groupBy("lot").agg(F.max("capacity").alias("cap"))
    occ = F.when(F.col("cap").isNull(), F.col("occupancy")).otherwise(F.least("occupancy", "cap"))
    return history.join(caps, "lot", "left").select("lot", "ts", occ.alias("occupancy"), "cap")


def over_capacity_rows(history: DataFrame) -> DataFrame:
    """Rows with occupancy above capacity, for lots whose highest occupancy exceeds their highest capacity."""
    lots = (history.groupBy("lot").agg(F.max("occupancy").alias("mo"), F.max("capacity").alias("mc"))
            .where(F.col("mo") > F.col("mc")).select("lot"))
    return (history.join(lots, "lot", "left_semi").where(F.col("occupancy") > F.col("capacity"))
            .select("lot", "ts", "occupancy", "capacity"))


def over_rate_rows(history: DataFrame, limit: float = 100.0) -> DataFrame:
    return history.where(F.col("rate") > limit).select("lot", "ts", "rate", "occupancy", "capacity")


def rate_consistency(history: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Rows whose rate is more than ``tolerance`` from 100 x occupancy / capacity, or cannot be checked."""
    expected = F.when(F.col("capacity") != 0, 100 * F.col("occupancy") / F.col("capacity"))
    out = history.withColumn("expected_rate", expected)
    ok = F.abs(F.col("rate") - F.col("expected_rate")) <= tolerance
    return (out.where(~F.coalesce(ok, F.lit(False)))
            .select("lot", "ts", "occupancy", "capacity", "rate", "expected_rate"))


def _gaps(history: DataFrame) -> DataFrame:
    w = Window.partitionBy("lot").orderBy("ts")
    points = history.select("lot", "ts").distinct()
    return points.withColumn("gap", F.timestamp_diff("MICROSECOND", F.lag("ts").over(w), F.col("ts")) / 1e6)


def sampling_intervals(history: DataFrame, approximate: bool = False, accuracy: int = 100000) -> DataFrame:
    """Seconds between consecutive readings per lot: count, mean, sd, min, quartiles, max.

    Exact quartiles interpolate between ranks; ``approximate`` uses
    ``percentile_approx`` (a mergeable sketch) for histories too large to sort.
    """
    g = F.col("gap")
    if approximate:
        q = F.percentile_approx(g, [0.25, 0.5, 0.75], accuracy)
    else:
        q = F.percentile(g, [0.25, 0.5, 0.75])
    return (_gaps(history).groupBy("lot")
            .agg(F.count(g).alias("n_gaps"), F.avg(g).alias("mean_s"), F.stddev_samp(g).alias("sd_s"),
                 F.min(g).alias("min_s"), q.alias("_q"), F.max(g).alias("max_s"))
            .select("lot", "n_gaps", "mean_s", "sd_s", "min_s",
                    *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["q25_s", "median_s", "q75_s"])],
                    "max_s"))


def rate_of_change_anomalies(history: DataFrame, limit: float = 0.03) -> DataFrame:
    """Readings whose occupancy changes faster than ``limit`` per second from the previous reading."""
    w = Window.partitionBy("lot").orderBy("ts")
    out = history.select("lot", "ts", "occupancy",
                         F.lag("ts").over(w).alias("prev_ts"), F.lag("occupancy").over(w).alias("prev_occupancy"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("ts")) / 1e6
    out = out.withColumn("change_per_s", F.try_divide(F.col("occupancy") - F.col("prev_occupancy"), seconds))
    return (out.where(F.abs("change_per_s") > limit)
            .select("lot", "ts", "prev_ts", "occupancy", "prev_occupancy", "change_per_s"))


def lot_centroid(lots: DataFrame) -> DataFrame:
    return lots.groupBy("site").agg(F.count("*").alias("n_lots"), F.avg("latitude").alias("latitude"),
                                    F.avg("longitude").alias("longitude"))


def store_history_by_lot(spark: SparkSession, history: DataFrame, path: str) -> None:
    """Write the history with one storage partition (folder) per lot, replacing the table."""
    write_parquet(history, path, partition_by=["lot"])


def read_lot_history(spark: SparkSession, path: str, lot: str) -> DataFrame:
    """Only the chosen lot's partition is read (partition pruning on the lot folder)."""
    return (spark.read.schema(HISTORY_SCHEMA).parquet(path).where(F.col("lot") == lot)
            .select("lot", "ts", "occupancy", "rate", "capacity"))


def interpolate_parking_history(history: DataFrame) -> DataFrame:
    return interpolate_by_position(history, ["lot"], ["ts"], ["occupancy", "rate", "capacity"])


def parking_quality_check(history: DataFrame) -> DataFrame:
    """Per lot and metric: rows, NULLs, NULL share, first NULL time and rows with a rate above 100."""
    stacked = history.select("lot", "ts", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ["occupancy", "rate", "capacity"]
    ])).alias("m")).select("lot", "ts", "m.metric", "m.value")
    missing = F.col("value").isNull()
    return (stacked.groupBy("lot", "metric")
            .agg(F.count("*").alias("rows"), F.count_if(missing).alias("nulls"),
                 F.min(F.when(missing, F.col("ts"))).alias("first_null_ts"),
                 F.count_if((F.col("metric") == "rate") & (F.col("value") > 100)).alias("over_100"))
            .select("lot", "metric", "rows", "nulls", (F.col("nulls") / F.col("rows")).alias("null_share"),
                    "first_null_ts", "over_100"))


def floor_time(lot_polls: DataFrame) -> DataFrame:
    """Local quarter hour, hour and midnight of every poll."""
    local = F.col("local")
    hour = F.try_make_timestamp_ntz(F.year(local), F.month(local), F.dayofmonth(local), F.hour(local), F.lit(0), F.lit(0))
    quarter = hour + F.make_dt_interval(mins=(F.floor(F.minute(local) / 15) * 15).cast("int"))
    return (lot_polls.select("lot", "polled_at").distinct()
            .withColumn("local", utc_to_local(F.col("polled_at")))
            .select("lot", "polled_at", "local", quarter.alias("quarter"), hour.alias("hour"),
                    F.to_date(local).cast("timestamp_ntz").alias("midnight")))


def lot_status_map(snapshots: DataFrame, lots: DataFrame) -> DataFrame:
    """Each lot's latest snapshot as a map point: status, display rate (clamped to [5, 100]),
    rate label, colour, and the mean position of its site's lots for centring the map."""
    from trailcount.functions.codes import display_rate, rate_label, status_colour
    latest = (snapshots.groupBy("lot")
              .agg(F.max_by(F.struct("polled_at", "site", "latitude", "longitude", "occupancy", "capacity", "rate",
                                     "availability", "status"), F.col("polled_at")).alias("s"))
              .select("lot", "s.*"))
    centres = lot_centroid(lots).select("site", F.col("latitude").alias("site_latitude"),
                                        F.col("longitude").alias("site_longitude"))
    return (latest.join(centres, "site", "left")
            .select("lot", "site", "polled_at", "latitude", "longitude", "occupancy", "capacity", "availability",
                    "status", display_rate(F.col("rate")).alias("display_rate"), rate_label(F.col("rate")).alias("rate_label"),
                    status_colour(F.col("rate")).alias("colour"), "site_latitude", "site_longitude"))


def full_lot_episodes(history: DataFrame, threshold: float = 80.0, max_gap_minutes: float = 60.0) -> DataFrame:
    """Longest runs of a lot's readings with a rate of at least ``threshold`` percent.

    Readings without a rate are as if absent. Neighbours more than ``max_gap_minutes``
    apart belong to different episodes.
    """
    by_time = Window.partitionBy("lot").orderBy("ts")
    micros = F.unix_micros("ts")
    rows = (history.where(F.col("rate").isNotNull())
            .select("lot", "ts", "rate", F.lag("rate").over(by_time).alias("_rate"), (micros - F.lag(micros).over(by_time)).alias("_gap")))
    starts = F.col("_rate").isNull() | (F.col("_rate") < threshold) | (F.col("_gap") > max_gap_minutes * 60e6)
    full = rows.where(F.col("rate") >= threshold).withColumn("_episode", F.count_if(starts).over(by_time))
    return (full.groupBy("lot", "_episode")
            .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.max("rate").alias("peak_rate"), F.count("*").alias("n_readings"))
            .select("lot", "started_at", "ended_at",
                    ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 60e6).alias("minutes"), "peak_rate", "n_readings"))


HOURLY_SCHEMA = "lot string, hour timestamp, local_hour timestamp_ntz, covered_minutes double, mean_occupancy double, max_occupancy double"


def hourly_parking(history: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Hourly occupancy of each lot, weighted by time.

    A reading holds until the lot's next one, but for ``max_gap_minutes`` at most. Hours
    in which no reading holds have no row; nothing is interpolated.
    """
    hour = 3_600_000_000
    readings = history.where(F.col("occupancy").isNotNull()).select("lot", "occupancy", F.unix_micros("ts").alias("start"))
    following = F.lead("start").over(Window.partitionBy("lot").orderBy("start"))
    gap = F.col("start") + max_gap_minutes * 60_000_000
    held = readings.withColumn("end", F.least(gap, F.coalesce(following, gap))).where("end > start")
    pieces = held.withColumn("h", F.explode(F.sequence(F.expr(f"start div {hour}"), F.expr(f"(end - 1) div {hour}")))).withColumn(
        "held", F.least("end", (F.col("h") + 1) * hour) - F.greatest("start", F.col("h") * hour))
    start = F.timestamp_micros(F.col("h") * hour)
    return (pieces.groupBy("lot", "h").agg(
        (F.sum("held") / 60_000_000).alias("covered_minutes"), (F.sum(F.col("occupancy") * F.col("held")) / F.sum("held")).alias("mean_occupancy"),
        F.max("occupancy").alias("max_occupancy"))
        .select("lot", start.alias("hour"), utc_to_local(start).alias("local_hour"), "covered_minutes", "mean_occupancy", "max_occupancy"))
