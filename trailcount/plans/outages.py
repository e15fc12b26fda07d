"""What counters missed during outages, estimated from their usual hours and the day's traffic elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcount.plans.pooled import hold_out_tenth

SERIES = ["site", "sensor", "direction"]
HOUR = ["season_month", "weekend", "hour"]
#: So many readings weigh as much as the wider mean that a narrow mean leans on.
LEAN = 3.0
#: So many people weigh as much as the assumption that a day is like any other.
DAY_LEAN = 20.0


def known_or_missing(series: DataFrame, devices: DataFrame) -> DataFrame:
    """The series without empty readings from before the sensor's first device was installed."""
    first = devices.where(F.col("sensor").isNotNull()).groupBy("site", "sensor").agg(F.min("installed_at").alias("_first"))
    early = F.coalesce(F.col("ts") < F.col("_first"), F.lit(False))
    return series.join(first, ["site", "sensor"], "left").where(F.col("value").isNotNull() | ~early).drop("_first")


def estimate(rows: DataFrame, known: Column) -> DataFrame:
    """Add ``estimate`` and ``series_mean`` to every row, learned from the values of ``known`` rows alone.

    A series' usual value at an hour leans from the same month, kind of day and hour to the
    same kind of day and hour, and from there to the mean of the series. The day's factor
    says how busy all sensors of the site were against their usual values.
    """
    rows = rows.select("*", F.when(known, F.col("value")).alias("_known"), F.month("ts").alias("season_month"),
                       (F.weekday("ts") >= 5).alias("weekend"), F.hour("ts").alias("hour"), F.to_date("ts").alias("_day"))
    hours = rows.groupBy(*SERIES, *HOUR).agg(F.coalesce(F.sum("_known"), F.lit(0.0)).alias("_s"), F.count("_known").alias("_n"))

    def mean(wider, *keys):
        group = Window.partitionBy(*SERIES, *keys)  # a few hundred rows a series
        return (F.sum("_s").over(group) + LEAN * wider) / (F.sum("_n").over(group) + LEAN)

    whole = Window.partitionBy(*SERIES)
    usual = (hours.withColumn("series_mean", F.coalesce(F.try_divide(F.sum("_s").over(whole), F.sum("_n").over(whole)), F.lit(0.0)))
             .withColumn("_like", mean(F.col("series_mean"), "weekend", "hour"))
             .withColumn("_usual", (F.col("_s") + LEAN * F.col("_like")) / (F.col("_n") + LEAN))
             .select(*SERIES, *HOUR, "series_mean", "_usual"))
    rows = rows.join(usual, [*SERIES, *HOUR])
    days = rows.where(F.col("_known").isNotNull()).groupBy("site", "_day").agg(
        ((F.sum("_known") + DAY_LEAN) / (F.sum("_usual") + DAY_LEAN)).alias("_busy"))
    return (rows.join(days, ["site", "_day"], "left")
            .withColumn("estimate", F.greatest(F.col("_usual") * F.coalesce("_busy", F.lit(1.0)), F.lit(0.0)))
            .drop("_known", "_day", "_usual", "_busy", *HOUR))


def fill_outages(rows: DataFrame) -> DataFrame:
    """The series with missing values filled in and marked by ``estimated``."""
    filled = estimate(rows, F.col("value").isNotNull())
    return filled.select(*SERIES, "source_file", "line_no", "ts", F.coalesce("value", "estimate").alias("value"),
                         F.col("value").isNull().alias("estimated"))


def hidden_errors(rows: DataFrame, seed: int) -> DataFrame:
    """Per site and month: errors on a random tenth of the sensor-days, hidden and estimated from the rest."""
    known = rows.where(F.col("value").isNotNull()).withColumn("day", F.to_date("ts"))
    hidden = hold_out_tenth(known.select("site", "sensor", "day").distinct(), ["site", "sensor", "day"], seed)
    tried = estimate(known.join(hidden, ["site", "sensor", "day"]), ~F.col("held_out")).where("held_out")
    error = lambda guess: F.avg(F.abs(F.col("value") - F.col(guess)))
    return (tried.groupBy("site", F.trunc("ts", "month").alias("month"))
            .agg(F.count("*").alias("n_test"), error("estimate").alias("mae"), error("series_mean").alias("baseline_mae")))


def outage_adjusted_totals(filled: DataFrame, errors: DataFrame) -> DataFrame:
    """Monthly totals with and without estimates, beside the errors of ``hidden_errors``."""
    def total(of):
        return F.coalesce(F.sum(F.when(of, F.col("value"))), F.lit(0.0))

    months = (filled.groupBy("site", F.trunc("ts", "month").alias("month"))
              .agg(F.count_if(~F.col("estimated")).alias("n_known"), F.count_if("estimated").alias("n_missing"),
                   total(~F.col("estimated")).alias("observed"), total(F.col("estimated")).alias("estimated")))
    return (months.withColumn("adjusted", F.col("observed") + F.col("estimated"))
            .join(errors, ["site", "month"], "left").fillna(0, ["n_test"])
            .select("site", "month", "n_known", "n_missing", "observed", "estimated", "adjusted", "n_test", "mae", "baseline_mae"))
