"""Fixed recodings: weather condition classes, traffic bands and parking status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather condition codes 1-27 grouped into six classes:
# 1 sunny, 2 cloudy, 3 rainy, 4 snowy, 5 extreme, 6 stormy.
CONDITION_CLASSES = {
    1: (1, 2),
    2: (3, 4, 5),
    3: (7, 8, 9, 17, 18, 19),
    4: (14, 15, 16, 21, 22),
    5: (6, 10, 11, 12, 13, 20),
    6: (23, 24, 25, 26, 27),
}


def recode_condition(code: Column) -> Column:
    """Six-class condition of a raw code; any other value or NULL gives NULL."""
    out = None
    for klass, codes in CONDITION_CLASSES.items():
        test = code.isin(*[float(c) for c in codes])
        out = F.when(test, F.lit(klass)) if out is None else out.when(test, F.lit(klass))
    return out.cast("int")


def traffic_band(relative: Column) -> Column:
    """Above 0.40 red, below 0.05 green, otherwise (bounds and NULL included) blue."""
    return F.when(relative > 0.40, "red").when(relative < 0.05, "green").otherwise("blue")


def occupancy_status(rate: Column) -> Column:
    """Rate in percent: 80 and above high, 60 and above moderate, otherwise low."""
    return F.when(rate >= 80, "high").when(rate >= 60, "moderate").otherwise("low")


def status_colour(rate: Column) -> Column:
    """Map colour of a lot: red from 80 %, yellow from 60 %, otherwise green."""
    return F.when(rate >= 80, "red").when(rate >= 60, "yellow").otherwise("green")


def display_rate(rate: Column) -> Column:
    """Rate shown on the map: clamped to [5, 100]; a missing rate stays missing."""
    return F.when(rate.isNotNull(), F.least(F.greatest(rate, F.lit(5.0)), F.lit(100.0)))


def rate_label(rate: Column) -> Column:
    """Rate as text with two decimals, or 'N/A' when missing."""
    return F.when(rate.isNull(), F.lit("N/A")).otherwise(F.format_string("%.2f", rate))
