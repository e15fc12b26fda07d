"""Forecasting features: cyclic time, flags, one-hot classes, holiday distances, weather z-scores.

Training and inference share every transform; scaling statistics are fitted once on
training rows, stored as a small table, and joined back by site at inference.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcount.functions.calendar import iso_weekday, season_code
from trailcount.functions.zones import wall_clock

STANDARDIZED = ["temperature", "humidity", "wind_speed", "z_temperature", "z_humidity", "z_wind_speed",
                "days_to_holiday", "days_to_holiday_abroad"]
CYCLIC = {"day": (F.dayofmonth, 31), "month": (F.month, 12), "hour": (F.hour, 24), "weekday": (iso_weekday, 7)}
CYCLIC_COLUMNS = [f"{n}_{f}" for n in CYCLIC for f in ("sin", "cos")]
FLAGS = ["weekend", "foliage", "school_holiday", "school_holiday_abroad", "public_holiday", "public_holiday_abroad",
         "centre_open", "hut_open"]
CONDITIONS = [f"condition_{k}" for k in range(1, 7)]
SEASONS = [f"season_{k}" for k in range(1, 5)]
FEATURES = STANDARDIZED + CYCLIC_COLUMNS + FLAGS + CONDITIONS + SEASONS


def cyclic_encode(df: DataFrame, ts: str = "ts", periods: dict[str, float] | None = None) -> DataFrame:
    """sin and cos of 2*pi*x/p for day of month, month, hour and weekday (1 Monday .. 7 Sunday)."""
    cols = {}
    for name, (part, p) in CYCLIC.items():
        period = (periods or {}).get(name, p)
        angle = 2 * math.pi * part(F.col(ts)) / F.lit(float(period))
        cols[f"{name}_sin"] = F.sin(angle)
        cols[f"{name}_cos"] = F.cos(angle)
    return df.withColumns(cols)


def observed_periods(df: DataFrame, ts: str = "ts") -> dict[str, float]:
    """The largest observed value of each cyclic part (one small aggregate row)."""
    row = df.agg(*[F.max(part(F.col(ts))).alias(name) for name, (part, _) in CYCLIC.items()]).first()
    return {name: float(row[name]) for name in CYCLIC if row is not None and row[name]}


def one_hot(df: DataFrame, ts: str = "ts") -> DataFrame:
    """condition_1..6 and season_1..4 indicators; every level always present, NULL condition all zeros."""
    cols = {f"condition_{k}": F.coalesce((F.col("condition") == k).cast("int"), F.lit(0)) for k in range(1, 7)}
    season = season_code(F.col(ts))
    cols.update({f"season_{k}": (season == k).cast("int") for k in range(1, 5)})
    return df.withColumns(cols)


def trim_leading_nulls(df: DataFrame, keys: Sequence[str], order: str, column: str) -> DataFrame:
    """Drop each series' rows before its first non-NULL ``column``; a series without any keeps none."""
    first = F.min(F.when(F.col(column).isNotNull(), F.col(order))).over(Window.partitionBy(*keys))
    return df.withColumn("_first", first).where(F.col(order) >= F.col("_first")).drop("_first")


def fit_standardizer(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Long statistics table: keys, feature, mean, sd (sample) of non-NULL values."""
    stacked = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in columns])).alias("s"))
    return (stacked.groupBy(*keys, "s.feature")
            .agg(F.avg("s.v").alias("mean"), F.stddev_samp("s.v").alias("sd")))


def apply_standardizer(df: DataFrame, stats: DataFrame, keys: Sequence[str], columns: Sequence[str],
                       suffix: str = "") -> DataFrame:
    """(x - mean) / sd with stored statistics; NULL when x or the statistics are NULL, or sd is 0."""
    wide = stats.groupBy(*keys).agg(*[
        F.max(F.when(F.col("feature") == c, F.struct("mean", "sd"))).alias(f"_st_{c}") for c in columns])
    out = df.join(wide, list(keys), "left")
    scaled = {f"{c}{suffix}": F.try_divide(F.col(c) - F.col(f"_st_{c}.mean"),
                                           F.when(F.col(f"_st_{c}.sd") != 0, F.col(f"_st_{c}.sd")))
              for c in columns}
    return out.withColumns(scaled).drop(*[f"_st_{c}" for c in columns])


def flags_to_int(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    return df.withColumns({f: F.col(f).cast("int") for f in flags})


def assemble_features(base: DataFrame, holidays: DataFrame, zscores: DataFrame, hourly_calendar: DataFrame) -> DataFrame:
    """Unscaled feature rows: base (site, ts, weather, total) plus day-grain and calendar features."""
    flags = hourly_calendar.select("site", "ts", *FLAGS)
    out = (base.withColumn("day", F.to_date("ts"))
           .join(holidays.select("site", "day", "days_to_holiday", "days_to_holiday_abroad"), ["site", "day"], "left")
           .join(zscores.select("site", "day", "z_temperature", "z_humidity", "z_wind_speed"), ["site", "day"], "left")
           .join(flags, ["site", "ts"], "left"))
    out = cyclic_encode(out)
    out = one_hot(out)
    out = flags_to_int(out, FLAGS)
    return out.withColumns({c: F.col(c).cast("double") for c in STANDARDIZED})


def complete_rows(df: DataFrame, columns: Sequence[str]) -> Column:
    test = F.lit(True)
    for c in columns:
        test = test & F.col(c).isNotNull()
    return test


def training_rows(aligned: DataFrame, holidays: DataFrame, zscores: DataFrame, hourly_calendar: DataFrame,
                  train_start: dt.datetime, train_end: dt.datetime) -> DataFrame:
    """Complete, not yet scaled, hourly training rows per site with the site traffic label."""
    base = trim_leading_nulls(aligned.select("site", "ts", "temperature", "humidity", "wind_speed", "condition",
                                             "total"), ["site"], "ts", "temperature")
    rows = assemble_features(base, holidays, zscores, hourly_calendar).withColumn("label", F.col("total"))
    lo, hi = wall_clock(train_start), wall_clock(train_end)
    final = rows.where((F.col("ts") >= lo) & (F.col("ts") <= hi) & complete_rows(rows, FEATURES + ["label"]))
    return final.select("site", "ts", *FEATURES, "label")


def scale_rows(rows: DataFrame, stats: DataFrame) -> DataFrame:
    return apply_standardizer(rows, stats, ["site"], STANDARDIZED).select("site", "ts", *FEATURES, "label")


def split_train_test(keys_ts: DataFrame, mode: str = "time", train_end: dt.date | None = None,
                     share: float = 0.9) -> DataFrame:
    """'train' / 'test' per row: the first floor(share * n) rows of each site in time, or by a date boundary."""
    if mode == "dates":
        if train_end is None:
            raise ValueError("mode 'dates' needs train_end")
        split = F.when(F.to_date("ts") <= F.lit(train_end), "train").otherwise("test")
        return keys_ts.select("site", "ts", split.alias("split"))
    w = Window.partitionBy("site").orderBy("ts")
    n = F.count("*").over(Window.partitionBy("site"))
    split = F.when(F.row_number().over(w) <= F.floor(n * share), "train").otherwise("test")
    return keys_ts.select("site", "ts", split.alias("split"))


def sequence_windows(features: DataFrame, splits: DataFrame, n: int = 168) -> DataFrame:
    """Each run of ``n`` feature rows paired with the next row's label, within (site, split)."""
    w = Window.partitionBy("site", "split").orderBy("ts")
    vec = F.array(*[F.col(c).cast("double") for c in FEATURES])
    rows = features.join(splits, ["site", "ts"], "inner").select("site", "split", "ts", "label", vec.alias("_v"))
    win = F.collect_list("_v").over(w.rowsBetween(-n, -1))
    return (rows.withColumn("window", win).where(F.size("window") == n)
            .select("site", "split", "ts", "window", "label"))


def fit_preprocessor(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """Training-row statistics for sequence-model inputs: mean and population sd of the weather
    measures, and the condition levels present (first level dropped)."""
    train = rows.join(splits.where(F.col("split") == "train"), ["site", "ts"], "left_semi")
    numeric = train.select("site", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in ["temperature", "humidity", "wind_speed"]
    ])).alias("s")).groupBy("site", "s.feature").agg(F.avg("s.v").alias("mean"), F.stddev_pop("s.v").alias("sd"))
    numeric = numeric.select("site", "feature", F.lit("numeric").alias("kind"), "mean", "sd")
    levels = train.where(F.col("condition").isNotNull()).select("site", "condition").distinct()
    ranked = levels.withColumn("_r", F.row_number().over(Window.partitionBy("site").orderBy("condition")))
    kept = ranked.where(F.col("_r") > 1).select(
        "site", F.concat(F.lit("condition_"), F.col("condition").cast("string")).alias("feature"),
        F.lit("level").alias("kind"), F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("sd"))
    return numeric.unionByName(kept)
