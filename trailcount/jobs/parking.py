"""Parking jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from trailcount.catalog import Tables
from trailcount.plans import parking as P
from trailcount.sources import parking as SP
from trailcount.catalog import table_path
from trailcount.storage import job_dir, materialize, write_parquet


def _history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    invalid = Observation("invalid_history_bodies")

    def record(folder: str) -> None:
        n = invalid.get.get("invalid_bodies", 0)
        spark.createDataFrame([(int(n),)], "invalid_bodies long").coalesce(1).write.mode("overwrite") \
            .json(folder.replace("/parking_history/", "/parking_history_invalid/"))

    return materialize(spark, job_dir(spark, tables_dir, "parking_history"), [table_path(tables_dir, "lot_history")],
                       lambda: SP.ingest_parking_history(Tables(spark, tables_dir).lot_history, invalid),
                       P.HISTORY_SCHEMA, ["lot"], record).select("lot", "ts", "occupancy", "rate", "capacity")


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored aligned parking history, built once per input version."""
    return _history_table(spark, tables_dir)


def ingest_parking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aligned history partitioned by lot; the count of invalid bodies is written beside it."""
    return _history_table(spark, tables_dir)


def ingest_occupancy_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return SP.ingest_occupancy_snapshots(t.lot_polls, t.lots)


def hourly_parking(spark: SparkSession, tables_dir: str, max_gap_minutes: int = 60) -> DataFrame:
    """The hourly occupancy table, stored by lot once per input version."""
    return materialize(spark, job_dir(spark, tables_dir, "hourly_parking", f"max_gap={max_gap_minutes}"), [table_path(tables_dir, "lot_history")],
                       lambda: P.hourly_parking(history(spark, tables_dir), max_gap_minutes), P.HOURLY_SCHEMA, ["lot"])


def cap_occupancy(spark, tables_dir):
    return P.cap_occupancy(history(spark, tables_dir))


def over_capacity_rows(spark, tables_dir):
    return P.over_capacity_rows(history(spark, tables_dir))


def over_rate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a rate above 100, written per lot for review."""
    rows = P.over_rate_rows(history(spark, tables_dir))
    path = job_dir(spark, tables_dir, "over_rate_rows")
    write_parquet(rows, path, ["lot"])
    return spark.read.schema("ts timestamp, rate double, occupancy double, capacity double, lot string").parquet(path) \
        .select("lot", "ts", "rate", "occupancy", "capacity")


def rate_consistency(spark, tables_dir):
    return P.rate_consistency(history(spark, tables_dir))


def sampling_intervals(spark, tables_dir):
    return P.sampling_intervals(history(spark, tables_dir))


def approx_sampling_intervals(spark, tables_dir):
    return P.sampling_intervals(history(spark, tables_dir), approximate=True)


def rate_of_change_anomalies(spark, tables_dir, limit: float = 0.03):
    return P.rate_of_change_anomalies(history(spark, tables_dir), limit)


def full_lot_episodes(spark, tables_dir, threshold: float = 80.0, max_gap_minutes: float = 60.0):
    return P.full_lot_episodes(history(spark, tables_dir), threshold, max_gap_minutes)


def lot_centroid(spark, tables_dir):
    return P.lot_centroid(Tables(spark, tables_dir).lots)


def store_history_by_lot(spark: SparkSession, tables_dir: str, lot: str | None = None) -> DataFrame:
    """Store the history one folder per lot, then read back one lot (the first lot by name by default)."""
    path = job_dir(spark, tables_dir, "history_by_lot")
    P.store_history_by_lot(spark, history(spark, tables_dir), path)
    if lot is None:
        first = Tables(spark, tables_dir).lots.agg({"lot": "min"}).first()
        lot = first[0] if first else ""
    return P.read_lot_history(spark, path, lot)


def interpolate_parking_history(spark, tables_dir):
    return P.interpolate_parking_history(history(spark, tables_dir))


def parking_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lot and metric missing values; rows with a rate above 100 are written per lot."""
    h = history(spark, tables_dir)
    write_parquet(P.over_rate_rows(h), job_dir(spark, tables_dir, "over_rate_rows"), ["lot"])
    return P.parking_quality_check(h)


def floor_time(spark, tables_dir):
    return P.floor_time(Tables(spark, tables_dir).lot_polls)


def lot_status_map(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return P.lot_status_map(SP.ingest_occupancy_snapshots(t.lot_polls, t.lots), t.lots)
