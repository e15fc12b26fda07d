"""Calendar parts of dates and wall-clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# German weekday names, Monday first.
GERMAN_WEEKDAYS = ["Montag", "Dienstag", "Mittwoch", "Donnerstag", "Freitag", "Samstag", "Sonntag"]
# English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]
# Meteorological seasons: code, English name, months.
SEASONS = {1: ("winter", (12, 1, 2)), 2: ("spring", (3, 4, 5)), 3: ("summer", (6, 7, 8)), 4: ("autumn", (9, 10, 11))}


def iso_weekday(d: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(d) + 1


def german_weekday(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in GERMAN_WEEKDAYS]), iso_weekday(d))


def month_name(ts: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(ts))


def season_code(ts: Column) -> Column:
    """1 winter (Dec-Feb), 2 spring, 3 summer, 4 autumn."""
    return F.floor((F.month(ts) % 12 + 3) / 3).cast("int")


def season_months(name: str) -> tuple[int, ...]:
    wanted = name.strip().lower()
    for _, (label, months) in SEASONS.items():
        if label == wanted:
            return months
    raise ValueError(f"unknown season {name!r}")


def week_end_sunday(d: Column) -> Column:
    """The Sunday that ends the Monday-to-Sunday week holding ``d``."""
    return F.date_add(d, 7 - iso_weekday(d))
