"""Counter jobs: ingest, cleaning, targets and counter reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.catalog import Tables, table_path
from trailcount.plans import counts as C
from trailcount.plans import outages as O
from trailcount.plans import revisions as R
from trailcount.sources import counters as S
from trailcount.snapshots import refresh
from trailcount.storage import cut_lineage, job_dir, read_ordered, write_parquet

READINGS_SCHEMA = "site string, source_file string, line_no int, ts timestamp_ntz, channel string, reading double, month string"
CLEAN_SCHEMA = "site string, ts timestamp_ntz, in_count double, out_count double, total double, month string"
SERIES_SCHEMA = ("site string, sensor string, direction string, source_file string, line_no int, ts timestamp_ntz, "
                 "value double, month string")
FILLED_SCHEMA = ("site string, sensor string, direction string, source_file string, line_no int, ts timestamp_ntz, "
                 "value double, estimated boolean")


def _inputs(tables_dir: str, *names: str) -> list[str]:
    return [table_path(tables_dir, n) for n in names]


def _by_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.date_format("ts", "yyyy-MM"))


def _current(spark: SparkSession, tables_dir: str, name: str, others: tuple[str, ...], schema: str, build,
             gathered: bool = False) -> DataFrame:
    """A stored table by site and month; new export files build only the sites they hold."""
    counter_rows, *others = _inputs(tables_dir, "counter_rows", *others)
    return refresh(spark, job_dir(spark, tables_dir, f"{name}_by_site"), counter_rows, others, "site", ["site", "month"], schema,
                   lambda sites: _by_month(build(sites)), gathered)


def _of(rows: DataFrame, sites: list[str] | None) -> DataFrame:
    return rows if sites is None else rows.where(F.col("site").isin(sites))


def _readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, and under an empty month the cells whose time could not be read."""
    return _current(spark, tables_dir, "readings", (), READINGS_SCHEMA,
                    lambda sites: S.all_cells(_of(Tables(spark, tables_dir).counter_rows, sites)), gathered=True)


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored readings table, built by the ingest job when missing or out of date."""
    return _readings_table(spark, tables_dir).where("month is not null").drop("month")


def _series_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    def build(sites):
        t = Tables(spark, tables_dir)
        return C.sensor_series(_of(readings(spark, tables_dir), sites), t.channels, t.devices)
    return _current(spark, tables_dir, "sensor_series", ("channels", "devices"), SERIES_SCHEMA, build, gathered=True)


def _in_months(stored: DataFrame, months: list[str] | None) -> DataFrame:
    """Rows of some months ('yyyy-MM') of a stored table, read from those partitions alone."""
    return (stored if months is None else stored.where(F.col("month").isin(months))).drop("month")


def series(spark: SparkSession, tables_dir: str, start: dt.datetime | None = C.DEFAULT_START) -> DataFrame:
    """Cleaned per-sensor series; the stored side table of the cleaning job for the default start."""
    if start == C.DEFAULT_START:
        return _series_table(spark, tables_dir).drop("month")
    t = Tables(spark, tables_dir)
    return C.sensor_series(readings(spark, tables_dir), t.channels, t.devices, start)


def _clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current(spark, tables_dir, "clean_counts", ("channels", "devices"), CLEAN_SCHEMA,
                    lambda sites: C.site_totals(_of(series(spark, tables_dir), sites)))


def clean(spark: SparkSession, tables_dir: str, start: dt.datetime | None = C.DEFAULT_START) -> DataFrame:
    """Clean hourly counts; the stored table of the cleaning job for the default start."""
    if start == C.DEFAULT_START:
        return _clean_table(spark, tables_dir).drop("month")
    return C.site_totals(series(spark, tables_dir, start))


def parse_counter_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.parse_counter_times(Tables(spark, tables_dir).counter_rows)


def ingest_counter_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table partitioned by site and month, brought up to date with the landed files.

    Cells whose time cannot be read are kept with it, out of the readings' months.
    """
    return readings(spark, tables_dir)


def rejected_time_cells(spark: SparkSession, tables_dir: str) -> int:
    return _readings_table(spark, tables_dir).where("month is null").count()


def canonical_channel_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.canonical_channel_readings(readings(spark, tables_dir), Tables(spark, tables_dir).channels)


def repair_clock_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trailcount.operators.series import repair_clock_gap as repair
    return repair(readings(spark, tables_dir), keys=["site", "channel"]).select(
        "site", "channel", "source_file", "line_no", "ts", "reading")


def mask_device_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.mask_device_validity(canonical_channel_readings(spark, tables_dir), Tables(spark, tables_dir).devices)


def stitch_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.stitch_devices(mask_device_validity(spark, tables_dir), Tables(spark, tables_dir).devices)


def clean_counts(spark: SparkSession, tables_dir: str, start: dt.datetime | None = C.DEFAULT_START) -> DataFrame:
    """The per-sensor series (side table) and the clean counts, both by site and month, built once per
    input version; returns the counts."""
    if start != C.DEFAULT_START:
        return clean(spark, tables_dir, start)
    _series_table(spark, tables_dir)
    return _clean_table(spark, tables_dir).drop("month")


def count_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a month's total since its first export file landed."""
    t = Tables(spark, tables_dir)
    counting = t.counter_rows.join(C.counting_channels(t.channels), ["site", "channel"], "left_semi")
    return R.count_revisions(cut_lineage(R.cell_history(counting)), t.channels, t.devices)


def outage_adjusted_totals(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Write the sensor series with outages filled in and marked; return monthly totals with them."""
    rows = O.known_or_missing(series(spark, tables_dir), Tables(spark, tables_dir).devices)
    path = job_dir(spark, tables_dir, "series_without_outages")
    write_parquet(O.fill_outages(rows).transform(_by_month), path, ["site", "month"])
    return O.outage_adjusted_totals(read_ordered(spark, path, FILLED_SCHEMA), O.hidden_errors(rows, seed))


def mode_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.mode_split(stitch_devices(spark, tables_dir))


def region_traffic_targets(spark: SparkSession, tables_dir: str, months: list[str] | None = None) -> DataFrame:
    """Hourly targets of every site and region, of all months or some."""
    return C.region_traffic_targets(_in_months(_series_table(spark, tables_dir), months), _in_months(_clean_table(spark, tables_dir), months),
                                    Tables(spark, tables_dir).sensors)


def counter_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.counter_quality_report(readings(spark, tables_dir))


def flatten_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.flatten_registry(t.channels, t.devices, t.sensors)


def mask_count_outliers(spark: SparkSession, tables_dir: str, limit: float = C.COUNT_LIMIT) -> DataFrame:
    return C.mask_above(readings(spark, tables_dir), "reading", limit)


def duplicate_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.duplicate_timestamps(readings(spark, tables_dir))


def select_channels(spark: SparkSession, tables_dir: str, direction: str = "IN", totals_only: bool = True) -> DataFrame:
    return C.select_channels(canonical_channel_readings(spark, tables_dir), direction, totals_only)


def normalize_channel_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.normalize_channel_names(Tables(spark, tables_dir).counter_rows)


def split_channel_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.split_channel_names(t.counter_rows, t.channels)


def pivot_direction(spark: SparkSession, tables_dir: str, fill_zero: bool = False) -> DataFrame:
    return C.pivot_direction(series(spark, tables_dir), fill_zero)


def entry_exit_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.entry_exit_gaps(pivot_direction(spark, tables_dir))


def sensor_monthly_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.sensor_monthly_availability(series(spark, tables_dir))


def stable_sensor_panel(spark: SparkSession, tables_dir: str, at: dt.datetime = dt.datetime(2023, 8, 15, 12)) -> DataFrame:
    return C.stable_sensor_panel(series(spark, tables_dir), at)


def export_clean_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export clean counts as a CSV folder with a header (replacing it) and read it back typed."""
    counts = clean(spark, tables_dir)
    path = job_dir(spark, tables_dir, "export", "clean_counts_csv")
    opts = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    counts.write.mode("overwrite").options(**opts).csv(path)
    schema = "site string, ts timestamp_ntz, in_count double, out_count double, total double"
    return spark.read.schema(schema).options(**opts).csv(path)
