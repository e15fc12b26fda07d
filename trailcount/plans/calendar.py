"""Visitor-centre calendar: typed sheet rows to clean daily and hourly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcount.functions.calendar import german_weekday, iso_weekday, season_code
from trailcount.operators.series import fill_forward, fill_backward

FLAGS = ["school_holiday", "school_holiday_abroad", "public_holiday", "public_holiday_abroad",
         "centre_open", "hut_open", "foliage"]
VISITOR_COUNTS = ["visitors_main", "visitors_second"]
OUTLIER_MEASURES = ["visitors_main", "visitors_second", "cars", "buses"]
MEASURES = ["temp_mean", "precip_mm", "snow_cm", "sunshine_h"]
CALENDAR_COLUMNS = ["site", "day", "weekday", "weekend", "month", "year", "season", "visitors_main",
                    "visitors_second", "cars", "buses", *FLAGS, *MEASURES]
HOURLY_COLUMNS = ["site", "ts", "day", "weekday", "weekend", "season", "visitors_main", "visitors_second", *FLAGS]


def sigma_bounds(df: DataFrame, keys: list[str], column: str, k: float) -> DataFrame:
    """Per-key mean and sample deviation of ``column`` joined back as ``mean`` and ``sd``."""
    stats = df.groupBy(*keys).agg(F.avg(column).alias("mean"), F.stddev_samp(column).alias("sd"))
    return df.join(stats, keys, "left")


def calendar_sigma_outliers(centre_days: DataFrame, k: float = 7.0) -> DataFrame:
    """Sheet rows whose main-centre count lies strictly outside mean ± k sample deviations of its site."""
    v = F.col("visitors_main")
    out = sigma_bounds(centre_days, ["site"], "visitors_main", k)
    return (out.where((v < F.col("mean") - k * F.col("sd")) | (v > F.col("mean") + k * F.col("sd")))
            .select("site", "row_no", "day", "visitors_main", "mean", "sd"))


def mask_sigma_outliers(df: DataFrame, keys: list[str], columns: list[str], k: float = 7.0) -> DataFrame:
    """Values strictly outside mean ± k sample deviations of their key become NULL (one pass, outlier included)."""
    w = Window.partitionBy(*keys)
    masked = {}
    for c in columns:
        mean, sd = F.avg(c).over(w), F.stddev_samp(c).over(w)
        outside = (F.col(c) < mean - k * sd) | (F.col(c) > mean + k * sd)
        masked[c] = F.when(F.coalesce(outside, F.lit(False)), F.lit(None)).otherwise(F.col(c))
    return df.withColumns(masked)


def dated_rows(centre_days: DataFrame) -> DataFrame:
    """Sheet rows that have a day; a day typed twice becomes the next day on its second row."""
    by_row = Window.partitionBy("site").orderBy("row_no")
    return centre_days.where(F.col("day").isNotNull()).withColumn(
        "day", F.when(F.col("day") == F.lag("day").over(by_row), F.date_add("day", 1)).otherwise(F.col("day")))


def clean_calendar(centre_days: DataFrame, k: float = 7.0) -> DataFrame:
    """One clean row per site and day.

    Empty footer rows and rows without a day go; a day typed twice becomes the next
    day on its second row; flag typo 11 means 1 and a missing flag is false;
    fractional visitor counts round up; weekday, weekend, month, year and season are
    derived from the day; outlying counts per site are blanked.
    """
    rows = dated_rows(centre_days)
    typed = {f: F.coalesce(F.when(F.col(f) == 11, 1).otherwise(F.col(f)) == 1, F.lit(False)) for f in FLAGS}
    typed.update({c: F.ceil(c).cast("long") for c in VISITOR_COUNTS})
    d = F.col("day")
    typed.update({
        "weekday": german_weekday(d),
        "weekend": iso_weekday(d).isin(6, 7),
        "month": F.month(d),
        "year": F.year(d),
        "season": season_code(d),
    })
    rows = rows.withColumns(typed)
    return mask_sigma_outliers(rows, ["site"], OUTLIER_MEASURES, k).select(*CALENDAR_COLUMNS)


def calendar_hourly(calendar: DataFrame) -> DataFrame:
    """Each clean day as its 24 wall-clock hours, values copied (never divided)."""
    hour = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")
    return (calendar.select("*", hour)
            .withColumn("ts", F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("_h")))
            .select(*HOURLY_COLUMNS))


def nearest_holiday_distance(calendar: DataFrame) -> DataFrame:
    """Whole days to the nearest public holiday at home and abroad, looking both ways; NULL without any."""
    out = calendar.select("site", "day", "public_holiday", "public_holiday_abroad")
    for flag, name in [("public_holiday", "days_to_holiday"), ("public_holiday_abroad", "days_to_holiday_abroad")]:
        out = out.withColumn("_h", F.when(F.col(flag), F.col("day")))
        out = fill_forward(out, ["site"], ["day"], "_h", "_before")
        out = fill_backward(out, ["site"], ["day"], "_h", "_after")
        out = out.withColumn(name, F.least(F.datediff("day", "_before"), F.datediff("_after", "day")).cast("int"))
    return out.select("site", "day", "days_to_holiday", "days_to_holiday_abroad")


HOLIDAY_FLAGS = ["school_holiday", "school_holiday_abroad", "public_holiday", "public_holiday_abroad"]


def holiday_check(centre_days: DataFrame) -> DataFrame:
    """Holiday cells that are empty or contradict what most sites say of that day.

    Holidays are the same everywhere, so each sheet row votes: 1 (or the typing error 11)
    for yes, 0 for no. Days without a majority settle nothing.
    """
    cells = dated_rows(centre_days).select("site", "row_no", "day", F.explode(F.array(*[
        F.struct(F.lit(flag).alias("field"), F.col(flag).cast("long").alias("value")) for flag in HOLIDAY_FLAGS])).alias("c")).select("site", "row_no", "day", "c.*")
    yes, no = F.coalesce(F.col("value").isin(1, 11), F.lit(False)), F.coalesce(F.col("value") == 0, F.lit(False))
    votes = (cells.groupBy("day", "field").agg(F.count_if(yes).alias("n_yes"), F.count_if(no).alias("n_no")).where("n_yes <> n_no")
             .withColumn("agreed", (F.col("n_yes") > F.col("n_no")).cast("int")))
    return (cells.join(votes, ["day", "field"]).where(~F.when(F.col("agreed") == 1, yes).otherwise(no))
            .select("site", "row_no", "day", "field", "value", "agreed", "n_yes", "n_no"))
