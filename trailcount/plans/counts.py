"""Counter cleaning: raw export cells to per-sensor series and hourly site totals.

The steps, in order: type and resolve landed cells; map vendor channel names to
devices (building missing all-mode series); repair the spring clock gap; blank
readings outside a device's valid period; stitch old and new devices of a sensor;
keep the all-mode series; blank counts above a limit; total per site and hour.
Dimension tables (channels, devices, sensors) are joined by key; Spark broadcasts
them when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcount.functions.zones import wall_clock
from trailcount.operators.series import repair_clock_gap
from trailcount.sources.counters import dealt_by_file

CANONICAL_COLUMNS = ["site", "source_file", "line_no", "ts", "channel", "device", "mode", "direction", "reading"]
SERIES_COLUMNS = ["site", "sensor", "direction", "source_file", "line_no", "ts", "value"]
DEFAULT_START = dt.datetime(2016, 5, 10, 3, 0)
COUNT_LIMIT = 800.0


def _series_to_build(channels: DataFrame) -> DataFrame:
    """Devices and directions that have pedestrian and cyclist channels but no all-mode one."""
    return (channels.where(~F.col("dropped")).groupBy("site", "device", "direction")
            .agg(F.count_if(F.col("mode") == "pedestrian").alias("ped"),
                 F.count_if(F.col("mode") == "cyclist").alias("cyc"),
                 F.count_if(F.col("mode") == "all").alias("all_"))
            .where("ped > 0 AND cyc > 0 AND all_ = 0")
            .select("site", "device", "direction"))


def all_mode_channels(channels: DataFrame) -> DataFrame:
    """(site, channel, device) of every all-mode series, landed or built; a row may come twice."""
    built = _series_to_build(channels).select("site", F.concat_ws(" ", "device", "direction").alias("channel"), "device")
    return channels.where(F.col("mode") == "all").select("site", "channel", "device").unionByName(built)


def counting_channels(channels: DataFrame) -> DataFrame:
    """(site, channel, device) of all cells that the all-mode series depend on; a row may come twice."""
    parts = (channels.where(F.col("mode").isin("pedestrian", "cyclist"))
             .join(_series_to_build(channels), ["site", "device", "direction"], "left_semi"))
    return all_mode_channels(channels).unionByName(parts.select("site", "channel", "device"))


def canonical_channel_readings(readings: DataFrame, channels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach device, mode and direction; drop known-bad channels; build missing all-mode series.

    A device and direction whose (non-dropped) registry channels hold a pedestrian
    and a cyclist channel but no all-mode channel gets ``<device> <direction>`` =
    pedestrian + cyclist per line, NULL if either is NULL or absent. Readings that differ
    in the columns ``by`` are kept apart, here and in the steps that follow.
    """
    registry = channels.select("site", "channel", "device", "mode", "direction", "dropped")
    mapped = (readings.join(registry, ["site", "channel"], "left")
              .where(~F.coalesce(F.col("dropped"), F.lit(False))).drop("dropped"))
    parts = (mapped.where(F.col("mode").isin("pedestrian", "cyclist"))
             .join(_series_to_build(channels), ["site", "device", "direction"], "left_semi"))

    def complete(mode):
        is_mode = F.col("mode") == mode
        return (F.count_if(is_mode) > 0) & (F.count_if(is_mode) == F.count_if(is_mode & F.col("reading").isNotNull()))

    built = (parts.groupBy(*by, "site", "source_file", "line_no", "device", "direction")
             .agg(F.min("ts").alias("ts"),
                  F.when(complete("pedestrian") & complete("cyclist"), F.sum("reading")).alias("reading"))
             .select(*by, "site", "source_file", "line_no", "ts",
                     F.concat_ws(" ", "device", "direction").alias("channel"), "device",
                     F.lit("all").alias("mode"), "direction", "reading"))
    return mapped.select(*by, *CANONICAL_COLUMNS).unionByName(built)


def mask_device_validity(canonical: DataFrame, devices: DataFrame) -> DataFrame:
    """Blank readings before installation or on the wrong side of a replacement cutover.

    The old device counts up to and including ``valid_through``; the new one
    strictly after ``valid_after``. Rows are never removed.
    """
    dev = devices.select("site", "device", "installed_at", "valid_after", "valid_through")
    ts = F.col("ts")
    invalid = ((ts < F.col("installed_at"))
               | (F.col("valid_through").isNotNull() & (ts > F.col("valid_through")))
               | (F.col("valid_after").isNotNull() & (ts <= F.col("valid_after"))))
    return (canonical.join(dev, ["site", "device"], "left")
            .withColumn("reading", F.when(F.coalesce(invalid, F.lit(False)), F.lit(None)).otherwise(F.col("reading")))
            .select(*canonical.columns))


def stitch_devices(masked: DataFrame, devices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One value per sensor, mode, direction and line: the non-NULL reading of the lowest priority device."""
    dev = devices.where(F.col("sensor").isNotNull()).select("site", "device", "sensor", "priority")
    return (dealt_by_file(masked.join(dev, ["site", "device"], "inner"))
            .groupBy(*by, "site", "sensor", "mode", "direction", "source_file", "part", "line_no")
            .agg(F.min("ts").alias("ts"),
                 F.expr("min_by(reading, CAST(priority AS BIGINT) * 4294967296 + CAST(hash(device) AS BIGINT) + 2147483648) "
                        "FILTER (WHERE reading IS NOT NULL)").alias("value"))
            .select(*by, "site", "sensor", "mode", "direction", "source_file", "line_no", "ts", "value"))


def mask_above(df: DataFrame, column: str, limit: float = COUNT_LIMIT) -> DataFrame:
    """A value strictly above ``limit`` becomes NULL; the row stays."""
    return df.withColumn(column, F.when(F.col(column) <= limit, F.col(column)))


def sensor_series(readings: DataFrame, channels: DataFrame, devices: DataFrame,
                  start: dt.datetime | None = DEFAULT_START, limit: float = COUNT_LIMIT, by: Sequence[str] = ()) -> DataFrame:
    """Cleaned per-sensor all-mode series: site, sensor, direction, source_file, line_no, ts, value.

    Cells of other channels are left out before the series are put in order. A series'
    order takes in every cell under its name, whatever the mode.
    """
    if start is not None:
        readings = readings.where(F.col("ts") >= wall_clock(start))
    readings = readings.join(counting_channels(channels), ["site", "channel"], "left_semi")
    canonical = canonical_channel_readings(readings, channels, by).join(all_mode_channels(channels), ["site", "channel"], "left_semi")
    repaired = repair_clock_gap(canonical, keys=[*by, "site", "channel"])
    stitched = stitch_devices(mask_device_validity(repaired, devices), devices, by)
    return mask_above(stitched.where(F.col("mode") == "all"), "value", limit).select(*by, *SERIES_COLUMNS)


def site_totals(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hourly IN, OUT and both per site; NULLs skipped, no value at all gives 0."""
    def total(direction):
        return F.coalesce(F.sum(F.when(F.col("direction") == direction, F.col("value"))), F.lit(0.0))
    return (series.groupBy(*by, "site", "ts")
            .agg(total("IN").alias("in_count"), total("OUT").alias("out_count"))
            .withColumn("total", F.col("in_count") + F.col("out_count")))


def clean_counts(readings: DataFrame, channels: DataFrame, devices: DataFrame,
                 start: dt.datetime | None = DEFAULT_START, limit: float = COUNT_LIMIT, by: Sequence[str] = ()) -> DataFrame:
    return site_totals(sensor_series(readings, channels, devices, start, limit, by), by)


def region_traffic_targets(series: DataFrame, counts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Forecast targets per site and hour, long: site, ts, target, value.

    'traffic', 'in' and 'out' treat an all-NULL hour as 0. '<region> IN' and
    '<region> OUT' are NULL when none of the region's sensors has a value; every
    region of the site gets a row at every hour of the clean counts.
    """
    site_targets = counts.select("site", "ts", F.explode(F.array(
        F.struct(F.lit("traffic").alias("target"), F.col("total").alias("value")),
        F.struct(F.lit("in").alias("target"), F.col("in_count").alias("value")),
        F.struct(F.lit("out").alias("target"), F.col("out_count").alias("value")))).alias("t")
    ).select("site", "ts", "t.target", "t.value")
    regions = sensors.select("site", "sensor", "region")
    region_sums = (series.join(regions, ["site", "sensor"], "inner")
                   .groupBy("site", "ts", "region", "direction").agg(F.sum("value").alias("value"))
                   .select("site", "ts", F.concat_ws(" ", "region", "direction").alias("target"), "value"))
    region_targets = regions.select("site", "region").distinct().select(
        "site", F.explode(F.array(F.concat_ws(" ", "region", F.lit("IN")),
                                  F.concat_ws(" ", "region", F.lit("OUT")))).alias("target"))
    grid = counts.select("site", "ts").join(region_targets, "site", "inner")
    return site_targets.unionByName(grid.join(region_sums, ["site", "ts", "target"], "left"))


def counter_quality_report(readings: DataFrame) -> DataFrame:
    """Per (site, channel): rows, NULLs, coverage bounds, first NULL hour and surplus rows sharing a time."""
    has = F.col("reading").isNotNull()
    return (readings.groupBy("site", "channel")
            .agg(F.count("*").alias("rows"),
                 F.count_if(~has).alias("nulls"),
                 F.min(F.when(has, F.col("ts"))).alias("first_ts"),
                 F.max(F.when(has, F.col("ts"))).alias("last_ts"),
                 F.min(F.when(~has, F.col("ts"))).alias("first_null_ts"),
                 F.count_distinct("ts").alias("n_ts"))
            .select("site", "channel", "rows", "nulls", (F.col("nulls") / F.col("rows")).alias("null_share"),
                    "first_ts", "last_ts", "first_null_ts", (F.col("rows") - F.col("n_ts")).alias("surplus_rows")))


def duplicate_timestamps(readings: DataFrame) -> DataFrame:
    """Readings sharing (site, channel, ts) with another, with surplus = group size - 1."""
    groups = (readings.groupBy("site", "channel", "ts").agg(F.count("*").alias("n"))
              .where("n > 1").select("site", "channel", "ts", (F.col("n") - 1).alias("surplus")))
    return (readings.join(groups, ["site", "channel", "ts"], "inner")
            .select("site", "source_file", "line_no", "channel", "ts", "reading", "surplus"))


def select_channels(canonical: DataFrame, direction: str = "IN", totals_only: bool = True) -> DataFrame:
    """Readings of one direction, optionally only all-mode channels."""
    keep = F.col("direction") == direction
    if totals_only:
        keep = keep & (F.col("mode") == "all")
    return canonical.where(keep)


def normalize_channel_names(counter_rows: DataFrame) -> DataFrame:
    """A clean identifier per raw channel: no MERGED label, single spaces trimmed, lower case, underscores."""
    name = F.regexp_replace(F.lower(F.trim(F.regexp_replace(
        F.regexp_replace(F.col("channel"), "MERGED", ""), " +", " "))), " ", "_")
    return counter_rows.select("channel").distinct().select("channel", name.alias("name"))


def split_channel_names(counter_rows: DataFrame, channels: DataFrame) -> DataFrame:
    """Raw channel names split at the last space into sensor and direction parts."""
    c = F.col("channel")
    has_space = F.instr(c, " ") > 0
    sensor_part = F.when(has_space, F.regexp_extract(c, r"^(.*) [^ ]*$", 1)).otherwise(c)
    direction_part = F.when(has_space, F.regexp_extract(c, r" ([^ ]*)$", 1))
    known = channels.select("site", "channel").distinct().withColumn("in_registry", F.lit(True))
    return (counter_rows.select("site", "channel").distinct()
            .join(known, ["site", "channel"], "left")
            .select("site", "channel", sensor_part.alias("sensor_part"), direction_part.alias("direction_part"),
                    F.coalesce(F.col("in_registry"), F.lit(False)).alias("in_registry")))


def flatten_registry(channels: DataFrame, devices: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row per site, region, sensor and direction with its sorted raw channel names joined by ', '."""
    dev = devices.where(F.col("sensor").isNotNull()).select("site", "device", "sensor")
    reg = sensors.select("site", "sensor", "region")
    names = F.array_sort(F.collect_set("channel"))
    return (channels.where(~F.col("dropped")).join(dev, ["site", "device"], "inner")
            .join(reg, ["site", "sensor"], "left")
            .groupBy("site", "region", "sensor", "direction")
            .agg(F.array_join(names, ", ").alias("channel_list"), F.size(names).cast("long").alias("n_channels")))


def registry_from_flat(flat: DataFrame) -> DataFrame:
    """The flat registry back to one row per (site, region, sensor, direction, channel)."""
    return flat.select("site", "region", "sensor", "direction",
                       F.explode(F.split(F.col("channel_list"), ", ")).alias("channel"))


def pivot_direction(series: DataFrame, fill_zero: bool = False) -> DataFrame:
    """One row per sensor and hour with IN and OUT side by side; missing stays NULL unless ``fill_zero``."""
    out = series.groupBy("site", "sensor", "ts").pivot("direction", ["IN", "OUT"]).agg(F.sum("value"))
    out = out.withColumnsRenamed({"IN": "in_count", "OUT": "out_count"})
    if fill_zero:
        out = out.fillna(0.0, ["in_count", "out_count"])
    return out.select("site", "sensor", "ts", "in_count", "out_count")


def sensor_monthly_availability(series: DataFrame) -> DataFrame:
    """Share of (direction, line) values per sensor and month that hold a reading after cleaning."""
    return (series.groupBy("site", "sensor", F.trunc(F.col("ts"), "month").alias("month"))
            .agg(F.count("*").alias("rows"), F.count("value").alias("present"))
            .withColumn("share", F.col("present") / F.col("rows")))


def stable_sensor_panel(series: DataFrame, at: dt.datetime) -> DataFrame:
    """Totals from ``at`` on over only the sensors that had a value at ``at``."""
    at_lit = wall_clock(at)
    panel = (series.where((F.col("ts") == at_lit) & F.col("value").isNotNull())
             .select("site", "sensor").distinct())
    sizes = panel.groupBy("site").agg(F.count("*").alias("n_panel"))
    member = panel.withColumn("_member", F.lit(True))
    return (series.where(F.col("ts") >= at_lit).join(member, ["site", "sensor"], "left")
            .groupBy("site", "ts")
            .agg(F.coalesce(F.sum(F.when(F.col("_member"), F.col("value"))), F.lit(0.0)).alias("panel_total"))
            .join(sizes, "site", "inner"))


def mode_split(stitched: DataFrame, limit: float = COUNT_LIMIT) -> DataFrame:
    """Monthly pedestrians and cyclists per sensor over the lines on which both were counted.

    A line with only one of the two readings is left out, so an outage of one mode does
    not shift the share.
    """
    def reading(mode):
        return F.max(F.when(F.col("mode") == mode, F.col("value")))

    lines = (mask_above(stitched.where(F.col("mode").isin("pedestrian", "cyclist")), "value", limit)
             .groupBy("site", "sensor", "direction", "source_file", "line_no")
             .agg(F.min("ts").alias("ts"), reading("pedestrian").alias("p"), reading("cyclist").alias("c"))
             .where(F.col("p").isNotNull() & F.col("c").isNotNull()))
    return (lines.groupBy("site", "sensor", F.trunc("ts", "month").alias("month"))
            .agg(F.count("*").alias("n_pairs"), F.sum("p").alias("pedestrians"), F.sum("c").alias("cyclists"))
            .withColumn("cyclist_share", F.try_divide(F.col("cyclists"), F.col("pedestrians") + F.col("cyclists"))))


def entry_exit_gaps(by_direction: DataFrame) -> DataFrame:
    """Per sensor: how far entries and exits differ over the hours that have both, its share of the site's gaps and its rank.

    ``by_direction`` are rows of ``pivot_direction``. An hour without one direction is left
    out, so an outage makes no gap. A negative gap means that more people leave than enter.
    """
    site = Window.partitionBy("site")
    both = by_direction.where(F.col("in_count").isNotNull() & F.col("out_count").isNotNull())
    sums = both.groupBy("site", "sensor").agg(F.count("*").alias("n_hours"), F.sum("in_count").alias("in_total"), F.sum("out_count").alias("out_total"))
    return (sums.withColumn("gap", F.col("in_total") - F.col("out_total"))
            .withColumn("gap_share", F.try_divide(F.abs("gap"), F.sum(F.abs("gap")).over(site)))
            .withColumn("rank", F.row_number().over(site.orderBy(F.abs("gap").desc(), "sensor")).cast("int")))
