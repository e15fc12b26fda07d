"""Weekly forecasts replayed on past weeks, each from earlier counts alone.

An hour is forecast from the same hour of the four weeks before its week, adjusted for
the site's recent level, weather and holidays. How much each of these matters is learned
by least squares over all sites. The sums that least squares needs are added up per week,
so the weights of every week follow from running sums over earlier weeks: one pass over
the counts serves all forecasts, and none sees its own week or a later one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a forecast adds up, and the weights it has before anything is learned.
TERMS = {"usual": 0.6, "last_week": 0.4, "trend": 0.0, "warmer": 0.0, "wetter": 0.0, "holiday": 0.0, "school_break": 0.0}

#: Hours' worth of trust in those first weights.
PRIOR_HOURS = 200.0


def weekly_terms(counts: DataFrame, weather: DataFrame, hourly_calendar: DataFrame) -> DataFrame:
    """Hours of ``counts`` with their week's ``origin``, the terms and the site's recent ``level``.

    Terms use counts before the origin only, in units of ``level``; unknown ones are 0.
    """
    week = F.floor(F.datediff("ts", F.lit("1970-01-05")) / 7).cast("long")
    flags = hourly_calendar.select("site", "ts", F.col("public_holiday").cast("double").alias("holiday"),
                                   F.col("school_holiday").cast("double").alias("school"))
    rows = (counts.select("site", "ts", "total")
            .join(weather.select("site", "ts", "temperature", F.when(F.col("condition") > 2, 1.0).otherwise(0.0).alias("wet")), ["site", "ts"], "left")
            .join(flags, ["site", "ts"], "left")
            .withColumn("week", week).withColumn("hour_of_week", F.weekday("ts") * 24 + F.hour("ts")))
    levels = rows.groupBy("site", "week").agg(F.avg("total").alias("mean"), F.min("ts").alias("first"))
    by_week = Window.partitionBy("site").orderBy("week")
    levels = levels.select("site", "week", F.avg("mean").over(by_week.rangeBetween(-4, -1)).alias("level"),
                           F.avg("mean").over(by_week.rangeBetween(-1, -1)).alias("newest"),
                           F.min("first").over(Window.partitionBy("site")).alias("first"))
    same_hour = Window.partitionBy("site", "hour_of_week").orderBy("week")
    recent = lambda c: F.avg(c).over(same_hour.rangeBetween(-4, -1))
    rows = rows.select("*", F.avg("total").over(same_hour.rangeBetween(-1, -1)).alias("week_before"), recent("total").alias("_usual"),
                       *[recent(c).alias(f"_{c}") for c in ("temperature", "wet", "holiday", "school")])
    scale = F.col("level") + 1.0
    usual = F.col("_usual") / scale
    terms = {
        "usual": usual,
        "last_week": F.coalesce("week_before", "_usual") / scale,
        "trend": usual * (F.least((F.col("newest") + 1) / scale, F.lit(3.0)) - 1),
        "warmer": usual * (F.col("temperature") - F.col("_temperature")) / 10,
        "wetter": usual * (F.col("wet") - F.col("_wet")),
        "holiday": usual * (F.col("holiday") - F.col("_holiday")),
        "school_break": usual * (F.col("school") - F.col("_school")),
    }
    return rows.join(levels, ["site", "week"]).select(
        "site", "ts", "week", "total", "week_before", "first", F.coalesce(scale, F.lit(1.0)).alias("level"),
        (F.lit("1970-01-05").cast("timestamp_ntz") + F.make_dt_interval(F.col("week").cast("int") * 7)).alias("origin"),
        *[F.coalesce(value, F.lit(0.0)).alias(name) for name, value in terms.items()])


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n = len(TERMS)
    first = np.array(list(TERMS.values()))
    for batch in batches:
        products = np.array(batch.column(1).to_pylist(), float).reshape(-1, n, n + 1)
        weights = [np.linalg.solve(p[:, :n] + PRIOR_HOURS * np.eye(n), p[:, n] + PRIOR_HOURS * first) for p in products]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([w.tolist() for w in weights], pa.list_(pa.float64()))], ["week", "weights"])


def weights_by_week(terms: DataFrame) -> DataFrame:
    """(week, weights): least squares over the hours of all earlier weeks, all sites together."""
    label = F.col("total") / F.col("level")
    products = [F.sum(F.col(a) * b) for a in TERMS for b in (*map(F.col, TERMS), label)]
    sums = terms.groupBy("week").agg(*[p.alias(f"p{i}") for i, p in enumerate(products)])
    # one row per calendar week, however many sites and hours there are
    earlier = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    running = F.array(*[F.coalesce(F.sum(f"p{i}").over(earlier), F.lit(0.0)) for i in range(len(products))])
    return sums.select("week", running.alias("products")).mapInArrow(_solve, "week long, weights array<double>")


def week_ahead_backtest(terms: DataFrame, warm_up_days: int = 14) -> DataFrame:
    """Forecast error per site, origin and day ahead, beside that of repeating the week before.

    ``terms`` come from ``weekly_terms``; it is read twice, so pass a stored table. Origins
    are Mondays at least ``warm_up_days`` after a site's first hour.
    """
    weights = weights_by_week(terms)
    summed = sum((F.col("weights")[i] * F.col(name) for i, name in enumerate(TERMS)), F.lit(0.0))
    scored = (terms.where(F.col("week_before").isNotNull() & (F.col("origin") >= F.col("first") + F.make_dt_interval(F.lit(warm_up_days))))
              .join(weights, "week").withColumn("predicted", F.greatest(F.lit(0.0), summed * F.col("level"))))
    return (scored.groupBy("site", "origin", (F.datediff("ts", "origin") + 1).alias("lead_day"))
            .agg(F.count("*").alias("n_hours"), F.sum("total").alias("actual_total"), F.sum("predicted").alias("predicted_total"),
                 F.avg(F.abs(F.col("predicted") - F.col("total"))).alias("mae"),
                 F.avg(F.abs(F.col("week_before") - F.col("total"))).alias("naive_mae")))
