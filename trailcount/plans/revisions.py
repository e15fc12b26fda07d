"""How each month's visitor total changed as late and corrected export files landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcount.plans.counts import COUNT_LIMIT, DEFAULT_START, counting_channels, sensor_series
from trailcount.sources.counters import CORRECTED_SUFFIX, base_file_name, landing_rank, with_times

CELL = ["site", "source_file", "line_no", "channel"]
#: Totals closer than this are the same.
LEAST_CHANGE = 0.001


def _utc_day(instant: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_millis(instant) / 86_400_000).cast("int"))


def _months_near(ts: Column) -> Column:
    """Months whose totals a reading can touch: the clock repair looks two hours around it."""
    return F.array_distinct(F.transform(F.array(*[ts + F.expr(f"INTERVAL {h} HOUR") for h in (-2, 0, 2)]),
                                        lambda t: F.trunc(t, "month")))


def cell_history(counter_rows: DataFrame) -> DataFrame:
    """Every export cell as it stood from ``known_on`` until before ``until`` (NULL: still), with what it was before."""
    landed = (with_times(counter_rows)
              .select("site", base_file_name(F.col("source_file")).alias("source_file"), "line_no", "channel", "ts",
                      F.when(~F.isnan("reading"), F.col("reading")).alias("reading"), _utc_day(F.col("landed_at")).alias("known_on"),
                      landing_rank(F.col("landed_at"), F.col("source_file").endswith(CORRECTED_SUFFIX)).alias("landing"))
              .repartition(*CELL)  # serves the grouping and the window
              .groupBy(*CELL, "known_on").agg(F.max_by("ts", "landing").alias("ts"), F.max_by("reading", "landing").alias("reading")))
    # a cell lands a few times at most
    landings = Window.partitionBy(*CELL).orderBy("known_on")
    return landed.select("*", F.lead("known_on").over(landings).alias("until"), F.lag("ts").over(landings).alias("ts_before"),
                         F.lag("reading").over(landings).alias("reading_before"),
                         (F.row_number().over(landings) == 1).alias("first_landing"))


def _month_states(units: DataFrame) -> DataFrame:
    """Total and number of hours of each month on every day that touched it, from its sensors' totals and hours."""
    before = Window.partitionBy("site", "unit", "month").orderBy("known_on")
    total, hours = F.coalesce("total", F.lit(0.0)), F.coalesce("hours", F.array().cast("array<timestamp_ntz>"))

    def changes(ts, total, n):
        return F.struct(ts.cast("timestamp_ntz").alias("ts"), total.cast("double").alias("total"), F.lit(n).alias("n"))

    steps = (units.select("site", "unit", "month", "known_on", total.alias("total"), hours.alias("hours"))
             .select("site", "month", "known_on", (F.col("total") - F.lag("total", 1, 0.0).over(before)).alias("total"), "hours",
                     F.coalesce(F.lag("hours").over(before), F.array().cast("array<timestamp_ntz>")).alias("hours_before"))
             .select("site", "month", "known_on", F.inline(F.concat(
                 F.array(changes(F.lit(None), F.col("total"), 0)),
                 F.transform(F.array_except("hours", "hours_before"), lambda t: changes(t, F.lit(0), 1)),
                 F.transform(F.array_except("hours_before", "hours"), lambda t: changes(t, F.lit(0), -1)))))
             .groupBy("site", "month", "ts", "known_on").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    # an hour counts as long as any sensor has it
    sensors = F.sum("n").over(Window.partitionBy("site", "month", "ts").orderBy("known_on"))
    days = (steps.withColumn("sensors", sensors)
            .withColumn("n_hours", (F.col("sensors") > 0).cast("long") - (F.col("sensors") > F.col("n")).cast("long"))
            .groupBy("site", "month", "known_on").agg(F.sum("total").alias("total"), F.sum("n_hours").alias("n_hours")))
    so_far = Window.partitionBy("site", "month").orderBy("known_on")
    return days.select("site", "month", "known_on", F.sum("total").over(so_far).alias("total"), F.sum("n_hours").over(so_far).alias("n_hours"))


def count_revisions(history: DataFrame, channels: DataFrame, devices: DataFrame,
                    start: dt.datetime | None = DEFAULT_START, limit: float = COUNT_LIMIT) -> DataFrame:
    """One row per month's total that became known or changed on a landing day.

    ``history`` are rows of ``cell_history``. Nothing in a sensor's series depends on other
    sensors, so a landing counts anew only the months of the sensors that it touched, from
    their cells as they stood on that day; the cleaning steps keep each such state apart.
    A month's total and hours then follow from what changed between a sensor's states.
    Export columns without a name belong to no device and never count.
    """
    state = ["unit", "month", "known_on"]
    units = (counting_channels(channels).join(devices.where(F.col("sensor").isNotNull()), ["site", "device"])
             .select("site", "channel", F.col("sensor").alias("unit")).distinct())
    cells = history.join(F.broadcast(units), ["site", "channel"])
    changed = F.col("first_landing") | ~(F.col("ts").eqNullSafe(F.col("ts_before")) & F.col("reading").eqNullSafe(F.col("reading_before")))
    touched = (cells.where(changed)
               .select("site", "unit", "known_on", F.explode(F.array("ts", "ts_before")).alias("ts")).where(F.col("ts").isNotNull())
               .select("site", "unit", "known_on", F.explode(_months_near(F.col("ts"))).alias("month")).distinct())
    standing = cells.where(F.col("ts").isNotNull()).select(
        *CELL, "unit", "ts", "reading", F.col("known_on").alias("since"), "until", F.explode(_months_near(F.col("ts"))).alias("month"))
    readings = (standing.repartition("site", "unit", "month")  # serves the cleaning steps too
                .join(touched.hint("merge"), ["site", "unit", "month"])
                .where((F.col("since") <= F.col("known_on")) & (F.col("until").isNull() | (F.col("until") > F.col("known_on"))))
                .select(*state, "site", "source_file", "line_no", "ts", "channel", "reading"))
    counted = (sensor_series(readings, channels, devices, start, limit, state)
               .where((F.col("sensor") == F.col("unit")) & (F.trunc("ts", "month") == F.col("month")))
               .groupBy("site", *state).agg(F.sum(F.when(F.col("direction").isin("IN", "OUT"), F.col("value"))).alias("total"),
                                            F.collect_set("ts").alias("hours")))
    states = _month_states(touched.join(counted.hint("merge"), ["site", *state], "left"))

    def keep_changes(kept, state):
        last = F.try_element_at(kept, F.lit(-1))
        new = F.when(F.size(kept) == 0, state.n_hours > 0).otherwise(F.abs(state.total - last.total) >= LEAST_CHANGE)
        return F.when(new, F.concat(kept, F.array(state))).otherwise(kept)

    none = F.array().cast("array<struct<known_on:date,total:double,n_hours:bigint>>")
    return (states.groupBy("site", "month").agg(F.sort_array(F.collect_list(F.struct("known_on", "total", "n_hours"))).alias("days"))
            .withColumn("kept", F.aggregate("days", none, keep_changes))
            .select("site", "month", "kept", F.posexplode("kept").alias("place", "now"))
            .select("site", "month", "now.known_on", (F.col("place") + 1).alias("revision"), "now.total", "now.n_hours",
                    (F.col("now.total") - F.get("kept", F.col("place") - 1)["total"]).alias("change")))
