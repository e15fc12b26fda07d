"""Typing of the ``Time`` cells of counter exports.

Exports write local wall-clock times either in German (``3. März 2023 14:00``, with
abbreviated month names) or as ISO text (``2023-03-03 14:00:00``). Both are parsed
with regular expressions and ``try_make_timestamp_ntz``, so impossible dates and
hours give NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# German month tokens as exports write them, January to December.
GERMAN_MONTHS = ["Jan.", "Feb.", "März", "Apr.", "Mai", "Juni", "Juli", "Aug.", "Sep.", "Okt.", "Nov.", "Dez."]

_MONTH_ALTERNATION = "|".join(m.replace(".", r"\.") for m in GERMAN_MONTHS)
# day. month year hour:minute, anywhere in the cell
GERMAN_PATTERN = r"(\d{1,2})\. (" + _MONTH_ALTERNATION + r") (\d{4}) (\d{2}):(\d{2})"
# the whole cell: year-month-day hour:minute, seconds optional
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(:(\d{2}))?$"


def _month_number(token: Column) -> Column:
    pairs = []
    for i, m in enumerate(GERMAN_MONTHS):
        pairs += [F.lit(m), F.lit(i + 1)]
    return F.try_element_at(F.create_map(*pairs), token)


def _part(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).cast("int")


def parse_local_time(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of an export time cell, NULL when unreadable."""
    t = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    german = F.try_make_timestamp_ntz(
        _part(t, GERMAN_PATTERN, 3), _month_number(F.regexp_extract(t, GERMAN_PATTERN, 2)),
        _part(t, GERMAN_PATTERN, 1), _part(t, GERMAN_PATTERN, 4), _part(t, GERMAN_PATTERN, 5), F.lit(0))
    seconds = F.when(F.regexp_extract(t, ISO_PATTERN, 7) == "", F.lit(0)).otherwise(_part(t, ISO_PATTERN, 7))
    iso = F.try_make_timestamp_ntz(
        _part(t, ISO_PATTERN, 1), _part(t, ISO_PATTERN, 2), _part(t, ISO_PATTERN, 3),
        _part(t, ISO_PATTERN, 4), _part(t, ISO_PATTERN, 5), seconds)
    return (F.when(t.rlike(GERMAN_PATTERN), german)
            .when(t.rlike(ISO_PATTERN) & (seconds <= 59), iso))
