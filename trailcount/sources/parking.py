"""Parking payloads: history bodies ``{"data": [[time, value], ...]}`` and live JSON-LD snapshots.

Bodies are parsed with ``try_parse_json`` into variants, so a truncated body is
NULL (and counted) instead of failing the job, and a value's JSON type can be
checked: only JSON numbers become values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trailcount.functions.codes import occupancy_status

METRICS = ["occupancy", "rate", "capacity"]
HISTORY_COLUMNS = ["lot", "ts", "occupancy", "rate", "capacity"]
# full ISO 8601 date-time with a UTC offset or Z
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$"
NUMERIC_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]


def _json_number(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    numeric = kind.isin(*NUMERIC_TYPES) | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def history_points(lot_history: DataFrame, invalid: Observation | None = None) -> DataFrame:
    """One row per payload point: lot, metric, fetched_at, ts (instant), value."""
    parsed = lot_history.select("lot", "metric", "fetched_at", F.try_parse_json("body").alias("v"))
    if invalid is not None:
        parsed = parsed.observe(invalid, F.count_if(F.col("v").isNull()).alias("invalid_bodies"))
    points = parsed.select("lot", "metric", "fetched_at",
                           F.explode(F.try_variant_get("v", "$.data", "array<variant>")).alias("p"))
    time_text = F.try_variant_get("p", "$[0]", "string")
    return (points.select("lot", "metric", "fetched_at",
                          F.when(time_text.rlike(ISO_INSTANT), F.try_to_timestamp(time_text)).alias("ts"),
                          _json_number(F.try_variant_get("p", "$[1]", "variant")).alias("value"))
            .where(F.col("ts").isNotNull()))


def ingest_parking_history(lot_history: DataFrame, invalid: Observation | None = None) -> DataFrame:
    """Occupancy, rate and capacity of each lot at the times all three metrics share.

    Per (lot, metric, ts) the value fetched last wins. One keyed aggregation on
    (lot, ts) both resolves repeats and aligns the three metrics.
    """
    pts = history_points(lot_history, invalid)
    aggs = []
    for m in METRICS:
        aggs.append(F.expr(f"max_by(value, struct(fetched_at, value)) FILTER (WHERE metric = '{m}')").alias(m))
        aggs.append(F.count_if(F.col("metric") == m).alias(f"_n_{m}"))
    out = pts.groupBy("lot", "ts").agg(*aggs)
    return out.where(" AND ".join(f"_n_{m} > 0" for m in METRICS)).select(*HISTORY_COLUMNS)


def _snapshot_value(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f'$["@graph"][0]["{key}"]', "double")


def ingest_occupancy_snapshots(lot_polls: DataFrame, lots: DataFrame, default_capacity: int = 40) -> DataFrame:
    """Live status per (lot, polled_at) with fixed fill rules, location and a low/moderate/high grade."""
    polls = lot_polls.dropDuplicates(["lot", "polled_at"])
    v = F.try_parse_json("body")
    raw = polls.select("lot", "polled_at",
                       _snapshot_value(v, "dcls:currentOccupancy").alias("occ"),
                       _snapshot_value(v, "dcls:currentCapacity").alias("cap"),
                       _snapshot_value(v, "dcls:currentOccupancyRate").alias("rate"))
    return snapshot_status(raw, lots, default_capacity)


def snapshot_status(raw: DataFrame, lots: DataFrame, default_capacity: int = 40) -> DataFrame:
    """Apply the fill rules to (lot, polled_at, occ, cap, rate) and attach the lot's site and position."""
    cap = F.coalesce(F.col("cap"), F.lit(float(default_capacity)))
    occ = F.coalesce(F.col("occ"), cap)
    rate = F.coalesce(F.col("rate"), F.try_divide(100 * occ, F.when(cap != 0, cap)))
    typed = raw.select("lot", "polled_at", occ.cast("long").alias("occupancy"), cap.cast("long").alias("capacity"),
                       rate.alias("rate"))
    where = lots.select("lot", "site", "latitude", "longitude")
    return (typed.join(where, "lot", "left")
            .select("lot", "polled_at", "site", "latitude", "longitude", "occupancy", "capacity", "rate",
                    (F.col("capacity") - F.col("occupancy")).alias("availability"),
                    occupancy_status(F.col("rate")).alias("status")))
