"""Reports over clean counts, per-sensor series and camera detections."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcount.functions.calendar import week_end_sunday
from trailcount.functions.zones import wall_clock

COUNT_COLUMNS = ["in_count", "out_count", "total"]
PERIODS = ("day", "week", "month", "year")


def period_end(d: Column, period: str) -> Column:
    """Last day of the day, Monday-Sunday week, month or year holding date ``d``."""
    if period == "day":
        return d
    if period == "week":
        return week_end_sunday(d)
    if period == "month":
        return F.last_day(d)
    if period == "year":
        return F.make_date(F.year(d), F.lit(12), F.lit(31))
    raise ValueError(f"period must be one of {PERIODS}")


def _period_sequence(first: Column, last: Column, period: str) -> Column:
    if period == "day":
        return F.sequence(first, last, F.expr("INTERVAL 1 DAY"))
    if period == "week":
        return F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))
    if period == "month":
        starts = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
        return F.transform(starts, lambda s: F.last_day(s))
    starts = F.sequence(F.year(first), F.year(last))
    return F.transform(starts, lambda y: F.make_date(y, F.lit(12), F.lit(31)))


def resample_totals(counts: DataFrame, period: str = "week", columns=COUNT_COLUMNS) -> DataFrame:
    """Per-site sums by period, labelled by the period's last day; empty periods in range are 0."""
    sums = (counts.groupBy("site", period_end(F.to_date("ts"), period).alias("period_end"))
            .agg(*[F.sum(c).alias(c) for c in columns]))
    grid = (sums.groupBy("site").agg(F.min("period_end").alias("a"), F.max("period_end").alias("b"))
            .select("site", F.explode(_period_sequence(F.col("a"), F.col("b"), period)).alias("period_end")))
    return (grid.join(sums, ["site", "period_end"], "left")
            .select("site", "period_end", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in columns]))


def monthly_profile(monthly: DataFrame) -> DataFrame:
    """Mean monthly total per month of the year."""
    return (monthly.groupBy("site", F.month("period_end").alias("month"))
            .agg(F.count("*").alias("n_months"), F.avg("total").alias("mean_total")))


def yearly_growth(yearly: DataFrame) -> DataFrame:
    """Year-on-year change of the total in percent; NULL for the first year or after a zero year."""
    w = Window.partitionBy("site").orderBy("period_end")
    prev = F.lag("total").over(w)
    return yearly.select("site", F.year("period_end").alias("year"), "total",
                         (100 * (F.try_divide(F.col("total"), F.when(prev != 0, prev)) - 1)).alias("growth_pct"))


def seasonal_decompose(monthly: DataFrame) -> DataFrame:
    """Additive split of monthly totals into a centred 2x12 trend, a zero-centred seasonal effect and a residual."""
    w = Window.partitionBy("site").orderBy("period_end")
    frame = w.rowsBetween(-6, 6)
    x = F.col("total")
    trend = F.when(F.count(x).over(frame) == 13,
                   (F.sum(x).over(frame) - 0.5 * (F.lag(x, 6).over(w) + F.lead(x, 6).over(w))) / 12)
    out = monthly.select("site", "period_end", "total", trend.alias("trend"))
    by_month = Window.partitionBy("site", F.month("period_end"))
    out = out.withColumn("_s", F.avg(F.col("total") - F.col("trend")).over(by_month))
    site_months = (out.select("site", F.month("period_end").alias("_m"), "_s").distinct()
                   .groupBy("site").agg(F.avg("_s").alias("_centre")))
    out = out.join(site_months, "site", "left").withColumn("seasonal", F.col("_s") - F.col("_centre"))
    return out.select("site", "period_end", "total", "trend", "seasonal",
                      (F.col("total") - F.col("trend") - F.col("seasonal")).alias("residual"))


def sensor_correlation(series: DataFrame) -> DataFrame:
    """Pearson correlation of daily two-way counts for each pair of sensors of a site.

    Daily counts are packed into one map per sensor and month; pairs are formed per
    (site, month) and their sums of x, y, x², y², xy over shared days are computed
    inside the row with higher-order functions, then added over months. Pair rows
    thus number pairs x months, not pairs x days.
    """
    daily = (series.groupBy("site", "sensor", F.to_date("ts").alias("day")).agg(F.sum("value").alias("v"))
             .where(F.col("v").isNotNull()))
    packed = (daily.groupBy("site", "sensor", F.trunc("day", "month").alias("month"))
              .agg(F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("day"), F.col("v")))).alias("m")))
    a = packed.select("site", "month", F.col("sensor").alias("sensor_a"), F.col("m").alias("ma"))
    b = packed.select("site", "month", F.col("sensor").alias("sensor_b"), F.col("m").alias("mb"))
    pairs = a.join(b, ["site", "month"], "inner").where(F.col("sensor_a") < F.col("sensor_b"))
    zero = F.struct(*[F.lit(0.0).alias(n) for n in ["n", "sx", "sy", "sxx", "syy", "sxy"]])

    def step(acc, i):
        x, y = F.try_element_at(F.col("ma"), i), F.try_element_at(F.col("mb"), i)
        both = x.isNotNull() & y.isNotNull()

        def add(name, v):
            return acc[name] + F.when(both, v).otherwise(F.lit(0.0))

        return F.struct(add("n", F.lit(1.0)).alias("n"), add("sx", x).alias("sx"), add("sy", y).alias("sy"),
                        add("sxx", x * x).alias("sxx"), add("syy", y * y).alias("syy"), add("sxy", x * y).alias("sxy"))

    partial = pairs.select("site", "sensor_a", "sensor_b",
                           F.aggregate(F.sequence(F.lit(1), F.lit(31)), zero, step).alias("p"))
    sums = partial.groupBy("site", "sensor_a", "sensor_b").agg(
        *[F.sum(f"p.{n}").alias(n) for n in ["n", "sx", "sy", "sxx", "syy", "sxy"]])
    n = F.col("n")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    corr = F.when((n >= 2) & (vx > 0) & (vy > 0), (n * F.col("sxy") - F.col("sx") * F.col("sy")) / F.sqrt(vx * vy))
    # pairs that never share a month have no sums, but are pairs of the site all the same
    sensors = series.select("site", "sensor").distinct()
    every = (sensors.withColumnRenamed("sensor", "sensor_a").join(sensors.withColumnRenamed("sensor", "sensor_b"), "site")
             .where(F.col("sensor_a") < F.col("sensor_b")))
    return every.join(sums, ["site", "sensor_a", "sensor_b"], "left").select(
        "site", "sensor_a", "sensor_b", F.coalesce(n.cast("long"), F.lit(0).cast("long")).alias("n_days"), corr.alias("corr"))


def _day_grid(bounds: DataFrame, keys: list[str]) -> DataFrame:
    return bounds.select(*keys, F.explode(F.sequence("a", "b")).alias("day"))


def detection_counts(detections: DataFrame) -> DataFrame:
    """Distinct detections per location and day, and overall (location NULL), with 0 for empty days in range."""
    day = F.to_date("recorded_at").alias("day")
    per = detections.groupBy("location_id", day).agg(F.count_distinct("detection_id").alias("n"))
    per_grid = _day_grid(per.groupBy("location_id").agg(F.min("day").alias("a"), F.max("day").alias("b")),
                         ["location_id"])
    per_out = per_grid.join(per, ["location_id", "day"], "left")
    overall = detections.groupBy(day).agg(F.count_distinct("detection_id").alias("n"))
    all_grid = _day_grid(overall.agg(F.min("day").alias("a"), F.max("day").alias("b")), [])
    all_out = all_grid.join(overall, "day", "left").select(F.lit(None).cast("string").alias("location_id"), "day", "n")
    return (per_out.unionByName(all_out)
            .select("location_id", "day", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def activity_counts(detections: DataFrame) -> DataFrame:
    """Distinct detections per category as stored, NULL left out, ranked by count then name."""
    counts = (detections.where(F.col("category").isNotNull()).groupBy("category")
              .agg(F.count_distinct("detection_id").alias("n")))
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), "category")).cast("int"))


def location_totals(detections: DataFrame) -> DataFrame:
    """Distinct detections per location and the coordinates of its earliest located detection."""
    first = F.expr("min_by(struct(x, y), struct(recorded_at, detection_id)) "
                   "FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)")
    return (detections.groupBy("location_id")
            .agg(F.count_distinct("detection_id").alias("n"), first.alias("p"))
            .select("location_id", "n", F.col("p.x").alias("x"), F.col("p.y").alias("y")))


#: Bins of one narrowing step of ``values_at_ranks``.
RANK_BINS = 1024


def values_at_ranks(values: DataFrame, wanted: dict[str, list[int]], extent: dict[str, tuple[float, float]]) -> dict[tuple[str, int], float]:
    """The exact value at given ranks (from 0) of each column of ``values`` (column, v), without sorting a column.

    ``extent`` holds each column's least and greatest value. Each step counts the values around
    every rank in bins and goes on inside the rank's bin, until that holds one value. A
    task never holds more than counts, and the driver sees ``RANK_BINS`` rows per rank at most.
    """
    spark, found = values.sparkSession, {}
    # (column, rank) -> how many values lie below the range, and the range
    open_ranks = {(c, r): (0, *extent[c]) for c, ranks in wanted.items() for r in ranks}
    while open_ranks:
        found |= {key: low for key, (_, low, high) in open_ranks.items() if low / 2 == high / 2}
        open_ranks = {key: at for key, at in open_ranks.items() if key not in found}
        if not open_ranks:
            break
        ranges = sorted({(c, low, high) for (c, _), (_, low, high) in open_ranks.items()})
        share = (F.col("v") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        counted = (values.join(F.broadcast(spark.createDataFrame(ranges, "column string, low double, high double")), "column")
                   .where("v between low and high")
                   .groupBy("column", "low", "high", F.least(F.floor(share * RANK_BINS), F.lit(RANK_BINS - 1)).alias("bin"))
                   .agg(F.count("*").alias("n"), F.min("v").alias("least"), F.max("v").alias("greatest")))
        bins: dict[tuple, list] = {}
        for row in counted.orderBy("bin").collect():
            bins.setdefault((row["column"], row["low"], row["high"]), []).append(row)
        for (column, rank), (below, low, high) in open_ranks.items():
            for row in bins[column, low, high]:
                if rank < below + row["n"]:
                    open_ranks[column, rank] = (below, row["least"], row["greatest"])
                    break
                below += row["n"]
    return found


def profile_columns(df: DataFrame, columns: list[str], approximate: bool = False, rsd: float = 0.01,
                    accuracy: int = 100000) -> DataFrame:
    """Per-column statistics: type, rows, NULLs, distinct, zeros, range, mean, sd and quartiles."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("spark_type"), F.col(c).cast("double").alias("v"))
        for c in columns])).alias("s")).select("s.*")
    v, quarters = F.col("v"), {"q25": 0.25, "median": 0.5, "q75": 0.75}
    distinct = F.approx_count_distinct(v, rsd) if approximate else F.count_distinct(v)
    estimate = [F.percentile_approx(v, list(quarters.values()), accuracy).alias("_q")] if approximate else []
    out = stacked.groupBy("column", "spark_type").agg(
        F.count("*").alias("n_rows"), F.count_if(v.isNull()).alias("nulls"), distinct.cast("long").alias("distinct"),
        F.count_if(v == 0).alias("zeros"), F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"), *estimate)
    if approximate:
        return out.select(*[c for c in out.columns if c != "_q"], *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(quarters)])
    rows = out.collect()  # one row per column
    place = {r["column"]: {n: p * (r["n_rows"] - r["nulls"] - 1) for n, p in quarters.items()} for r in rows if r["n_rows"] > r["nulls"]}
    at = values_at_ranks(stacked.select("column", "v").where("v is not null"),
                         {c: sorted({r for p in places.values() for r in (math.floor(p), math.ceil(p))}) for c, places in place.items()},
                         {r["column"]: (r["min"], r["max"]) for r in rows if r["column"] in place})

    def between(column: str, p: float) -> float:
        low, high = at[column, math.floor(p)], at[column, math.ceil(p)]
        return low if low == high else (math.ceil(p) - p) * low + (p - math.floor(p)) * high

    found = [(*r, *[between(r["column"], place[r["column"]][n]) if r["column"] in place else None for n in quarters]) for r in rows]
    return df.sparkSession.createDataFrame(found, out.schema.add("q25", "double").add("median", "double").add("q75", "double"))


def running_occupancy(counts: DataFrame) -> DataFrame:
    """Net people per site and hour (IN - OUT) and its running sum."""
    w = Window.partitionBy("site").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.col("in_count") - F.col("out_count")
    return counts.select("site", "ts", net.alias("net")).withColumn("running", F.sum("net").over(w))


def regularize_grid(counts: DataFrame) -> DataFrame:
    """Every whole hour from each site's first to last hour, values NULL where absent."""
    on_hour = (F.minute("ts") == 0) & (F.second("ts") == 0)
    hourly = counts.where(on_hour)
    bounds = hourly.groupBy("site").agg(F.min("ts").alias("a"), F.max("ts").alias("b"))
    grid = bounds.select("site", F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    return grid.join(hourly, ["site", "ts"], "left").select("site", "ts", *COUNT_COLUMNS)


def latest_counts(counts: DataFrame, n: int = 24) -> DataFrame:
    """The newest ``n`` hours per site, newest first."""
    w = Window.partitionBy("site").orderBy(F.desc("ts"))
    return (counts.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)
            .select("site", "position", "ts", *COUNT_COLUMNS))


def future_grid(sites: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Empty hourly rows per site for every whole hour in [start, end]."""
    first = wall_clock(start)
    hours = F.sequence(first, wall_clock(end), F.expr("INTERVAL 1 HOUR"))
    return sites.select("site").distinct().select("site", F.explode(hours).alias("ts")).where(
        (F.minute("ts") == 0) & (F.second("ts") == 0))


def region_covariates(series: DataFrame, sensors: DataFrame, aligned: DataFrame) -> DataFrame:
    """Hourly IN and OUT per region with the hour's weather and holiday flag."""
    reg = sensors.where(F.col("region").isNotNull()).select("site", "sensor", "region")
    v = F.col("value")
    sums = (series.join(reg, ["site", "sensor"], "inner").groupBy("site", "region", "ts")
            .agg(F.sum(F.when(F.col("direction") == "IN", v)).alias("in_count"),
                 F.sum(F.when(F.col("direction") == "OUT", v)).alias("out_count"),
                 F.count_distinct(F.when(v.isNotNull(), F.col("sensor"))).alias("n_sensors")))
    cov = aligned.select("site", "ts", "temperature", "condition", "public_holiday")
    return sums.join(cov, ["site", "ts"], "left").select(
        "site", "region", "ts", "in_count", "out_count", "n_sensors", "temperature", "condition", "public_holiday")
