"""Landed tables with declared schemas.

A folder holds one Parquet file (or folder) per table, ``<name>.parquet``. Reading
with a declared schema keeps types stable at every boundary and lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, NTZ, DATE = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "counter_rows": _schema(
        ("site", S), ("source_file", S), ("line_no", I), ("time_text", S), ("channel", S),
        ("reading", D), ("landed_at", TS)),
    "channels": _schema(
        ("site", S), ("channel", S), ("device", S), ("mode", S), ("direction", S), ("dropped", B)),
    "devices": _schema(
        ("site", S), ("device", S), ("sensor", S), ("priority", I), ("installed_at", NTZ),
        ("valid_after", NTZ), ("valid_through", NTZ)),
    "sensors": _schema(
        ("site", S), ("sensor", S), ("region", S), ("zone", S), ("latitude", D), ("longitude", D)),
    "centre_days": _schema(
        ("site", S), ("row_no", I), ("day", DATE), ("weekday", S), ("visitors_main", D),
        ("visitors_second", D), ("cars", L), ("buses", L), ("school_holiday", L),
        ("school_holiday_abroad", L), ("public_holiday", L), ("public_holiday_abroad", L),
        ("centre_open", L), ("hut_open", L), ("foliage", L), ("temp_mean", D), ("precip_mm", D),
        ("snow_cm", D), ("sunshine_h", D)),
    "calendar_corrections": _schema(
        ("correction_id", L), ("site", S), ("day", DATE), ("field", S), ("value", D), ("entered_at", TS)),
    "weather_archive": _schema(
        ("site", S), ("obs_time", TS), ("fetched_at", TS), ("temp", D), ("rhum", D), ("wspd", D),
        ("prcp", D), ("coco", D)),
    "stations": _schema(
        ("station_id", S), ("name", S), ("country", S), ("latitude", D), ("longitude", D),
        ("elevation", D)),
    "weather_obs": _schema(
        ("station_id", S), ("obs_time", TS), ("issued_at", TS), ("kind", S), ("temp", D),
        ("dwpt", D), ("prcp", D), ("wdir", D), ("wspd", D), ("wpgt", D), ("pres", D),
        ("tsun", D), ("snow", D), ("rhum", D), ("coco", D)),
    "lots": _schema(
        ("lot", S), ("name", S), ("site", S), ("vendor_id", S), ("latitude", D),
        ("longitude", D), ("nominal_capacity", L)),
    "lot_history": _schema(("lot", S), ("metric", S), ("fetched_at", TS), ("body", S)),
    "lot_polls": _schema(("lot", S), ("polled_at", TS), ("landed_at", TS), ("body", S)),
    "detections": _schema(
        ("detection_id", L), ("recorded_at", NTZ), ("location_id", S), ("category", S),
        ("x", D), ("y", D)),
    "upload_files": _schema(
        ("upload_id", L), ("site", S), ("category", S), ("file_name", S), ("uploaded_at", TS),
        ("content", S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, d).counter_rows``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
