"""Column expressions: built-in Spark functions composed into the domain's rules."""

from trailcount.functions.timeparse import parse_local_time
from trailcount.functions.calendar import (
    german_weekday,
    month_name,
    season_code,
    season_months,
    week_end_sunday,
)
from trailcount.functions.codes import occupancy_status, recode_condition, traffic_band
from trailcount.functions.geo import haversine_km
from trailcount.functions.zones import local_to_utc, utc_to_local

__all__ = [
    "parse_local_time", "german_weekday", "month_name", "season_code", "season_months",
    "week_end_sunday", "occupancy_status", "recode_condition", "traffic_band", "haversine_km",
    "local_to_utc", "utc_to_local",
]
