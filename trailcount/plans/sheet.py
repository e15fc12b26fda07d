"""The visitor-centre calendar sheet as typed: keyed corrections and yes/no columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from trailcount.catalog import SCHEMAS

#: Numeric columns of the sheet with their types, in sheet order.
CELLS = {f.name: f.dataType for f in SCHEMAS["centre_days"].fields if f.name not in ("site", "row_no", "day", "weekday")}


def _storable(value: Column) -> Column:
    """Whether a correction's value fits its column exactly; NULL empties a cell and always fits."""
    whole = [name for name, kind in CELLS.items() if kind == LongType()]
    finite = ~F.isnan(value) & (F.abs(value) != float("inf"))
    fits_long = (value == F.rint(value)) & (value >= -(2.0**63)) & (value < 2.0**63)
    return value.isNull() | (finite & (~F.col("field").isin(whole) | fits_long))


def checked_corrections(corrections: DataFrame) -> DataFrame:
    """Corrections with ``field`` as the sheet spells it and ``valid``."""
    return (corrections.withColumn("given_field", F.col("field"))
            .withColumn("field", F.lower(F.regexp_replace("field", r"^\s+|\s+$", "")))
            .withColumn("valid", F.coalesce(F.col("field").isin(*CELLS) & _storable(F.col("value")), F.lit(False))))


def correct_calendar(sheet: DataFrame, corrections: DataFrame) -> DataFrame:
    """The sheet with each cell's latest valid correction, and how many cells of a row have one."""
    latest = F.max_by(F.struct("value"), F.struct("entered_at", "correction_id"))
    cells = checked_corrections(corrections).where("valid").groupBy("site", "day", "field").agg(latest.alias("new"))
    by_day = cells.groupBy("site", "day").agg(*[
        F.max(F.when(F.col("field") == name, F.col("new"))).alias(f"_{name}") for name in CELLS])
    corrected = {name: F.when(F.col(f"_{name}").isNotNull(), F.col(f"_{name}.value").cast(kind)).otherwise(F.col(name))
                 for name, kind in CELLS.items()}
    n = sum((F.col(f"_{name}").isNotNull().cast("int") for name in CELLS), F.lit(0))
    return (sheet.join(by_day, ["site", "day"], "left").withColumn("n_corrected", n).withColumns(corrected)
            .select(*sheet.columns, "n_corrected"))


def unapplied_corrections(sheet: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections for staff to review: void ones, and those whose site and day the sheet lacks."""
    days = sheet.select("site", "day").distinct().withColumn("_known", F.lit(True))
    reason = F.when(~F.col("valid"), "void").when(F.col("_known").isNull(), "no such day")
    return (checked_corrections(corrections).join(days, ["site", "day"], "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("correction_id", "site", "day", F.col("given_field").alias("field"), "value", "entered_at", "reason"))


def infer_flag_columns(sheet: DataFrame) -> DataFrame:
    """Per site and numeric column: how many cells are empty, 0, 1 or anything else; a flag has no others."""
    def tally(name: str) -> Column:
        value = F.col(name).cast("double")
        empty = value.isNull() | F.isnan(value)
        return F.struct(F.lit(name).alias("column_name"), F.count_if(empty).alias("n_null"), F.count_if(value == 0).alias("n_zero"),
                        F.count_if(value == 1).alias("n_one"), F.count_if(~empty & ~value.isin(0.0, 1.0)).alias("n_other"))

    # one aggregate row per site, turned into one row per column afterwards
    tallies = sheet.groupBy("site").agg(*[tally(name).alias(name) for name in CELLS])
    return (tallies.select("site", F.explode(F.array(*CELLS)).alias("t")).select("site", "t.*")
            .select("site", "column_name", (F.col("n_other") == 0).alias("is_flag"), "n_null", "n_zero", "n_one", "n_other"))
