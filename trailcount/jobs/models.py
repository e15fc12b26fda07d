"""Feature, training, scoring and evaluation jobs.

Tables are kept under the shared folder: the training rows (unscaled), their
scaling statistics and the scaled feature table; each run of the trainer under
``runs/<run_id>`` with its models, hold-out predictions, statistics and manifest;
forecasts under ``forecasts/run_id=/as_of=``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.catalog import Tables, table_path
from trailcount.functions.zones import utc_to_local, wall_clock
from trailcount.jobs import calendar as JC
from trailcount.jobs import counters as JK
from trailcount.plans import backtest as BT
from trailcount.plans import board as B
from trailcount.plans import features as FT
from trailcount.plans import inference as INF
from trailcount.plans import models as M
from trailcount.plans import pooled as PM
from trailcount.plans import weather as W
from trailcount.storage import cut_lineage, input_version, job_dir, materialize, path_exists, write_parquet

TRAIN_START = dt.datetime(2023, 1, 1, 0)
TRAIN_END = dt.datetime(2024, 12, 31, 23)
DEFAULT_RUN = "baseline"
FEATURE_INPUTS = ["counter_rows", "channels", "devices", "sensors", "centre_days", "weather_obs", "weather_archive", "stations"]
INT_FEATURES = set(FT.FLAGS + FT.CONDITIONS + FT.SEASONS)
FEATURE_SCHEMA = "site string, ts timestamp_ntz, " + ", ".join(
    f"{c} {'int' if c in INT_FEATURES else 'double'}" for c in FT.FEATURES) + ", label double"
STATS_SCHEMA = "site string, feature string, mean double, sd double"
TARGET_SCHEMA = "site string, ts timestamp_ntz, target string, label double"
SPLIT_SCHEMA = "site string, ts timestamp_ntz, split string"
FORECAST_SCHEMA = "site string, ts timestamp_ntz, target string, prediction long, run_id string"


def _inputs(tables_dir: str) -> list[str]:
    return [table_path(tables_dir, n) for n in FEATURE_INPUTS]


def site_zscores(spark: SparkSession, tables_dir: str, weather: DataFrame) -> DataFrame:
    """Daily weather z-scores of each site's nearest station, keyed by (site, day)."""
    z = W.rolling_weather_zscore(weather)
    first = JC.nearest_stations(spark, tables_dir).where(F.col("rank") == 1).select("site", "station_id")
    return first.join(z, "station_id", "inner").drop("station_id")


def _feature_tables(spark: SparkSession, tables_dir: str, train_start: dt.datetime = TRAIN_START,
                    train_end: dt.datetime = TRAIN_END) -> tuple[DataFrame, DataFrame]:
    """(scaled feature rows, statistics), stored once per input version."""
    base = job_dir(spark, tables_dir, "features")
    if (train_start, train_end) != (TRAIN_START, TRAIN_END):
        base = job_dir(spark, tables_dir, "features", f"{train_start:%Y%m%d%H}-{train_end:%Y%m%d%H}")
    inputs = _inputs(tables_dir)

    def build() -> DataFrame:
        weather = JC.complete_site_weather(spark, tables_dir).drop("from_archive")
        hours = JK.clean(spark, tables_dir).select("site", "ts", "total").join(W.impute_weather(weather, ["site"]), ["site", "ts"], "left")
        return FT.training_rows(hours, JC.nearest_holiday_distance(spark, tables_dir), W.rolling_weather_zscore(weather, key="site"),
                                JC.calendar_hourly(spark, tables_dir), train_start, train_end)

    raw = materialize(spark, base + "/unscaled", inputs, build, FEATURE_SCHEMA)
    stats = materialize(spark, base + "/stats", inputs,
                        lambda: FT.fit_standardizer(raw, ["site"], FT.STANDARDIZED), STATS_SCHEMA)
    rows = materialize(spark, base + "/rows", inputs, lambda: FT.scale_rows(raw, stats), FEATURE_SCHEMA)
    return rows, stats


def training_features(spark: SparkSession, tables_dir: str, train_start: dt.datetime = TRAIN_START,
                      train_end: dt.datetime = TRAIN_END) -> DataFrame:
    """The training feature table with its scaling statistics stored beside it; return the rows."""
    return _feature_tables(spark, tables_dir, train_start, train_end)[0]


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_tables(spark, tables_dir)[0]


def align(spark, tables_dir):
    return JC.align_hourly_sources(spark, tables_dir)


def trim_leading_nulls(spark, tables_dir):
    return FT.trim_leading_nulls(align(spark, tables_dir), ["site"], "ts", "temperature").select(
        "site", "ts", "temperature", "total")


def cyclic_encode(spark: SparkSession, tables_dir: str, observed_max: bool = False) -> DataFrame:
    keys = JK.clean(spark, tables_dir).select("site", "ts")
    periods = FT.observed_periods(keys) if observed_max else None
    return FT.cyclic_encode(keys, periods=periods).select("site", "ts", *FT.CYCLIC_COLUMNS)


def one_hot_encode(spark, tables_dir):
    return FT.one_hot(align(spark, tables_dir)).select("site", "ts", *FT.CONDITIONS, *FT.SEASONS)


def standardize_features(spark: SparkSession, tables_dir: str, train_start: dt.datetime = TRAIN_START,
                         train_end: dt.datetime = TRAIN_END) -> DataFrame:
    """Per-site weather scaling fitted on training hours (stored for inference), applied to every hour."""
    rows = align(spark, tables_dir)
    cols = ["temperature", "humidity", "wind_speed"]
    lo, hi = wall_clock(train_start), wall_clock(train_end)
    path = job_dir(spark, tables_dir, "weather_scaling", f"{train_start:%Y%m%dT%H%M%S}-{train_end:%Y%m%dT%H%M%S}")
    stats = materialize(spark, path, _inputs(tables_dir),
                        lambda: FT.fit_standardizer(rows.where((F.col("ts") >= lo) & (F.col("ts") <= hi)), ["site"], cols),
                        STATS_SCHEMA)
    return FT.apply_standardizer(rows, stats, ["site"], cols, suffix="_std").select(
        "site", "ts", *[f"{c}_std" for c in cols])


def _targets_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(spark, job_dir(spark, tables_dir, "targets"), _inputs(tables_dir),
                       lambda: JK.region_traffic_targets(spark, tables_dir)
                       .withColumnRenamed("value", "label"), TARGET_SCHEMA)


def unpivot_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every target's label at the training feature hours; NULL labels dropped."""
    keys = features(spark, tables_dir).select("site", "ts")
    return (_targets_table(spark, tables_dir).join(keys, ["site", "ts"], "left_semi")
            .where(F.col("label").isNotNull()))


def split_train_test(spark: SparkSession, tables_dir: str, mode: str = "time", train_end: dt.date | None = None) -> DataFrame:
    return FT.split_train_test(features(spark, tables_dir).select("site", "ts"), mode, train_end)


def sequence_windows(spark: SparkSession, tables_dir: str, n: int = 168) -> DataFrame:
    f = features(spark, tables_dir)
    return FT.sequence_windows(f, FT.split_train_test(f.select("site", "ts")), n)


def fit_preprocessor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on training rows and store the statistics for test and inference rows."""
    rows = align(spark, tables_dir)
    splits = FT.split_train_test(features(spark, tables_dir).select("site", "ts"))
    path = job_dir(spark, tables_dir, "sequence_preprocessor")
    return materialize(spark, path, _inputs(tables_dir), lambda: FT.fit_preprocessor(rows, splits),
                       "site string, feature string, kind string, mean double, sd double")


def run_dir(spark: SparkSession, tables_dir: str, run_id: str) -> str:
    return job_dir(spark, tables_dir, "runs", run_id)


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = features(spark, tables_dir)
    return M.labelled_rows(f, unpivot_targets(spark, tables_dir), FT.split_train_test(f.select("site", "ts")))


def train_traffic_models(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Train, evaluate and store one forest per (site, target) under ``run_id``; return the evaluation."""
    rd = run_dir(spark, tables_dir, run_id)
    _, stats = _feature_tables(spark, tables_dir)
    write_parquet(stats, rd + "/stats")
    result = M.train_models(spark, _labelled(spark, tables_dir), rd, run_id, version=input_version(spark, _inputs(tables_dir)))
    write_parquet(result, rd + "/evaluation")
    return spark.read.parquet(rd + "/evaluation")


def ensure_run(spark: SparkSession, tables_dir: str, run_id: str) -> str:
    """The folder of a stored run. Only training replaces a run; the default one is trained here if there is none."""
    rd = run_dir(spark, tables_dir, run_id)
    if run_id == DEFAULT_RUN and not path_exists(spark, rd + "/evaluation/_SUCCESS"):
        train_traffic_models(spark, tables_dir, run_id)
    return rd


def holdout(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    rd = ensure_run(spark, tables_dir, run_id)
    if not path_exists(spark, rd + "/holdout"):
        return spark.createDataFrame([], M.HOLDOUT_SCHEMA)
    return spark.read.schema(M.HOLDOUT_SCHEMA).parquet(rd + "/holdout").where(F.col("run_id") == run_id)


def save_load_run(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    rd = ensure_run(spark, tables_dir, run_id)
    if not path_exists(spark, rd + "/manifest/_SUCCESS"):
        return spark.createDataFrame([], "site string, target string, run_id string, n_predictions long, matches boolean")
    return M.reload_check(spark, rd, run_id)


def regression_metrics(spark, tables_dir, run_id: str = DEFAULT_RUN):
    return M.regression_metrics(holdout(spark, tables_dir, run_id))


def daily_error(spark, tables_dir, run_id: str = DEFAULT_RUN):
    return M.daily_error(holdout(spark, tables_dir, run_id))


def worst_error_days(spark, tables_dir, run_id: str = DEFAULT_RUN, k: int = 50):
    return M.worst_error_days(M.daily_error(holdout(spark, tables_dir, run_id)), k)


def feature_importance(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    rd = ensure_run(spark, tables_dir, run_id)
    if not path_exists(spark, rd + "/manifest/_SUCCESS"):
        return spark.createDataFrame([], "site string, target string, rank int, feature string, importance double")
    return M.feature_importance(spark, rd)


def _cross_validated(spark, tables_dir, judge, **how):
    """``judge`` over the train rows of every (site, target), pairs with test rows alone included."""
    rows = _labelled(spark, tables_dir)
    return judge(spark, rows.where(F.col("split") == "train"), job_dir(spark, tables_dir, "cross_validation"), pairs=M.pairs_of(rows), **how)


def cross_validate(spark, tables_dir, k: int = 5):
    return _cross_validated(spark, tables_dir, M.cross_validate, k=k)


def compare_models(spark, tables_dir, k: int = 5):
    return _cross_validated(spark, tables_dir, M.compare_models, k=k)


def grid_search(spark, tables_dir):
    rows = _labelled(spark, tables_dir)
    return M.grid_search(spark, rows.where(F.col("split") == "train"), pairs=M.pairs_of(rows))


def week_ahead_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly forecast replayed on every past week of every site."""
    terms = BT.weekly_terms(JK.clean(spark, tables_dir), JC.site_weather_history(spark, tables_dir), JC.calendar_hourly(spark, tables_dir))
    return BT.week_ahead_backtest(cut_lineage(terms))


def pooled_region_model(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Train, judge and store one model for all regions; returns the evaluation per (site, target).

    The model and the held-out predictions are stored under ``pooled_region_model/seed=<seed>``.
    """
    path = job_dir(spark, tables_dir, "pooled_region_model", f"seed={seed}")
    drawn = PM.hold_out_tenth(PM.examples(JK.region_traffic_targets(spark, tables_dir), JC.site_weather_history(spark, tables_dir),
                                          JC.calendar_hourly(spark, tables_dir)), ["site", "target", "ts"], seed)
    rows = cut_lineage(PM.with_usual(cut_lineage(drawn)))
    held_out = rows.where("held_out").fillna(-1.0, ["usual_hour"])
    if rows.where("not held_out").isEmpty():
        predicted = held_out.withColumn("predicted", F.lit(None).cast("double"))
    else:
        PM.fit(rows, seed).write().overwrite().save(f"{path}/model")
        # a target without training rows has no usual value: the model sees -1, its baseline stays NULL
        predicted = (PipelineModel.load(f"{path}/model").transform(held_out.withColumn("_usual", F.col("usual")).fillna(-1.0, ["usual"]))
                     .withColumn("usual", F.col("_usual")))
    write_parquet(predicted.select("site", "ts", "target", F.col("value").alias("actual"), "usual", "predicted"), f"{path}/held_out")
    counted = rows.groupBy("site", "target").agg(F.count("*").alias("n_examples"), F.count_if("held_out").alias("n_test"))
    return PM.evaluation(counted, spark.read.parquet(f"{path}/held_out"))


def default_as_of(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """The local midnight after the latest forecast issue of a site's nearest station whose
    calendar covers the following week, of sites with training features if there are any."""
    first = JC.nearest_stations(spark, tables_dir).where(F.col("rank") == 1).select("site", "station_id")
    issues = (Tables(spark, tables_dir).weather_obs.where(F.col("kind") == "forecast")
              .groupBy("station_id").agg(F.max(F.to_date(utc_to_local(F.col("issued_at")))).alias("d")))
    cand = first.join(issues, "station_id").select("site", F.date_add("d", 1).alias("start"))
    days = JC.calendar(spark, tables_dir).select("site", "day")
    covered = (cand.join(days, "site").where((F.col("day") >= F.col("start")) & (F.col("day") < F.date_add("start", 7)))
               .groupBy("site", "start").agg(F.count_distinct("day").alias("n")).where(F.col("n") == 7))
    trained = features(spark, tables_dir).select("site").distinct().withColumn("trained", F.lit(True))
    row = covered.join(trained, "site", "left").agg(F.coalesce(F.max(F.when(F.col("trained"), F.col("start"))), F.max("start"))).first()
    if row is None or row[0] is None:
        row = cand.agg(F.max("start")).first()
    day = row[0] if row is not None and row[0] is not None else dt.date(2024, 12, 1)
    return dt.datetime.combine(day, dt.time())


def inference_features(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                       run_id: str | None = None) -> DataFrame:
    """The coming week's features from ``as_of``, scaled with the stored training statistics."""
    as_of = as_of or default_as_of(spark, tables_dir)
    if run_id is not None:
        stats = spark.read.schema(STATS_SCHEMA).parquet(ensure_run(spark, tables_dir, run_id) + "/stats")
    else:
        stats = _feature_tables(spark, tables_dir)[1]
    outlook = INF.outlook_weather(Tables(spark, tables_dir).weather_obs, JC.weather(spark, tables_dir), as_of)
    first = JC.nearest_stations(spark, tables_dir).where(F.col("rank") == 1).select("site", "station_id")
    site_weather = first.join(outlook, "station_id").drop("station_id")
    return INF.inference_features(JC.calendar_hourly(spark, tables_dir), site_weather,
                                  JC.nearest_holiday_distance(spark, tables_dir),
                                  site_zscores(spark, tables_dir, outlook), stats, as_of)


def score_forecast(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Score the run's models on the week's features; write the forecast keyed by run and as_of."""
    as_of = as_of or default_as_of(spark, tables_dir)
    rd = ensure_run(spark, tables_dir, run_id)
    models = M.load_models(spark, rd) if path_exists(spark, rd + "/manifest/_SUCCESS") else []
    inference = inference_features(spark, tables_dir, as_of, run_id).persist()
    scored = M.score(models, inference, run_id)
    path = job_dir(spark, tables_dir, "forecasts", f"run_id={run_id}", f"as_of={as_of:%Y-%m-%d}")
    write_parquet(scored, path)
    inference.unpersist()
    return spark.read.schema(FORECAST_SCHEMA).parquet(path)


def pivot_forecast(spark, tables_dir, run_id: str = DEFAULT_RUN, as_of: dt.datetime | None = None):
    return B.pivot_forecast(score_forecast(spark, tables_dir, run_id, as_of))


def weekly_forecast_board(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Features, scoring and the regional board for the coming week, written keyed by run and as_of."""
    as_of = as_of or default_as_of(spark, tables_dir)
    fc = score_forecast(spark, tables_dir, run_id, as_of)
    hours = INF.inference_hours(JC.calendar_hourly(spark, tables_dir), as_of)
    board = B.forecast_board(fc, hours, Tables(spark, tables_dir).sensors)
    path = job_dir(spark, tables_dir, "boards", f"run_id={run_id}", f"as_of={as_of:%Y-%m-%d}")
    write_parquet(board, path)
    return spark.read.parquet(path)
