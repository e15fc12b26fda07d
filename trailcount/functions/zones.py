"""Conversion between UTC instants and Central European wall-clock time.

Both directions go through UTC and never through the session's own wall clock, whose
clock changes would move or merge hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Berlin"


def utc_to_local(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """A ``timestamp`` instant as ``timestamp_ntz`` wall-clock time of ``zone``."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_to_utc(wall: Column, zone: str = LOCAL_ZONE) -> Column:
    """A ``timestamp_ntz`` wall-clock time of ``zone`` as a ``timestamp`` instant."""
    return F.concat(F.convert_timezone(F.lit(zone), F.lit("UTC"), wall).cast("string"), F.lit("Z")).cast("timestamp")


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal of a wall-clock date or datetime, independent of any time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")
