"""One traffic model for all regions of all sites, judged on a random tenth of the hours."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcount.plans.board import REGION_TARGET, SITE_TARGETS
from trailcount.plans.models import regression_metrics

CALENDAR_FLAGS = ["weekend", "public_holiday", "school_holiday", "centre_open"]
FEATURES = ["usual", "usual_hour", "inbound", "hour", "weekday", "month", "temperature", "humidity", "wind_speed", "condition",
            *CALENDAR_FLAGS]


def examples(targets: DataFrame, weather: DataFrame, hourly_calendar: DataFrame) -> DataFrame:
    """Region targets with the hour's features; a missing feature becomes -1 and drops nothing."""
    rows = (targets.where(~F.col("target").isin(SITE_TARGETS) & F.col("target").rlike(REGION_TARGET) & F.col("value").isNotNull())
            .join(weather.drop("from_archive"), ["site", "ts"], "left")
            .join(hourly_calendar.select("site", "ts", *CALENDAR_FLAGS), ["site", "ts"], "left"))
    known = ["temperature", "humidity", "wind_speed", "condition", *CALENDAR_FLAGS]
    return rows.select("site", "ts", "target", "value", F.col("target").endswith(" IN").cast("double").alias("inbound"),
                       F.hour("ts").alias("hour"), F.weekday("ts").alias("weekday"), F.month("ts").alias("month"),
                       *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in known])


def hold_out_tenth(rows: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Add ``held_out``: true for exactly a tenth of all rows (rounded up), picked by a seeded hash of ``keys``.

    The hash decides, not the order of the rows. Its upper bits split the rows into cells;
    running cell counts tell which cells are held out whole, and the cell on the border is
    cut by rank.
    """
    drawn = rows.withColumn("_draw", F.xxhash64(F.lit(seed), *keys)).withColumn("_cell", F.shiftright("_draw", 52))
    cells = drawn.groupBy("_cell").agg(F.count("*").alias("_n"))
    # at most 4096 cells, whatever the number of rows
    earlier = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    room = F.ceil(F.sum("_n").over(Window.partitionBy()) / 10) - F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_draw", *keys))
    return (drawn.join(cells.select("_cell", room.alias("_room")), "_cell")
            .withColumn("held_out", rank <= F.col("_room")).drop("_draw", "_cell", "_room"))


def with_usual(rows: DataFrame) -> DataFrame:
    """Add the mean of a target's training rows, over all hours and at the same hour of like days.

    A training row's own value is left out of the second mean, so the model cannot read it there.
    """
    train = F.when(~F.col("held_out"), F.col("value"))
    sums = rows.groupBy("site", "target", "hour", "weekend").agg(F.sum(train).alias("_s"), F.count(train).alias("_n"))
    means = sums.groupBy("site", "target").agg(F.try_divide(F.sum("_s"), F.sum("_n")).alias("usual"))
    own = F.coalesce(train, F.lit(0.0))
    others = F.col("_n") - (~F.col("held_out")).cast("int")
    return (rows.join(sums, ["site", "target", "hour", "weekend"]).join(means, ["site", "target"])
            .withColumn("usual_hour", F.coalesce(F.try_divide(F.coalesce("_s", F.lit(0.0)) - own, others), "usual")).drop("_s", "_n"))


def fit(rows: DataFrame, seed: int) -> PipelineModel:
    """One forest over the training rows of every target."""
    learner = RandomForestRegressor(featuresCol="features", labelCol="value", predictionCol="predicted", numTrees=20, maxDepth=10,
                                    minInstancesPerNode=5, featureSubsetStrategy="0.6", subsamplingRate=0.7, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), learner]).fit(rows.where("not held_out").fillna(-1.0, FEATURES))


def evaluation(targets: DataFrame, held_out: DataFrame) -> DataFrame:
    """One row per (site, target): counts, the error of its training mean, and the model's errors.

    ``targets`` holds site, target, n_examples and n_test; ``held_out`` the stored predictions.
    """
    baseline = held_out.groupBy("site", "target").agg(F.avg(F.abs(F.col("actual") - F.col("usual"))).alias("baseline_mae"))
    return (targets.join(baseline, ["site", "target"], "left").join(regression_metrics(held_out).drop("n", "mse"), ["site", "target"], "left")
            .select("site", "target", "n_examples", (F.col("n_examples") - F.col("n_test")).alias("n_train"), "n_test", "baseline_mae",
                    "mae", "rmse", "r2", "rmsle", "mape"))
