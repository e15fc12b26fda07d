"""Operators over ordered series.

Every operator takes its series keys and order columns explicitly: Spark rows have
no order, and a window without a partition key would pull a whole table into one
task. Look-ahead values come from a running frame in descending order rather than a
frame ending at ``unboundedFollowing``, which Spark recomputes for every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(keys: Sequence[str], order: Sequence[str | Column], descending: bool = False):
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if descending:
        cols = [c.desc() for c in cols]
    return Window.partitionBy(*keys).orderBy(*cols)


def _running(keys, order, descending=False):
    return _window(keys, order, descending).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def repair_clock_gap(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("ts", "line_no", "source_file"),
                     ts: str = "ts", value: str = "reading") -> DataFrame:
    """Repair the spring clock-change gap of each series.

    A row exactly two hours after the previous row, whose next row has the same
    time, moves back one hour and takes the next row's value; the next row is left
    as it is. A plain two-hour outage (no repeated time) is not touched.
    """
    w = _window(keys, order)
    prev_ts = F.lag(ts).over(w)
    next_ts = F.lead(ts).over(w)
    next_value = F.lead(value).over(w)
    gap = (F.col(ts) == prev_ts + F.expr("INTERVAL 2 HOURS")) & (next_ts == F.col(ts))
    return df.withColumns({
        "_gap": F.coalesce(gap, F.lit(False)),
        "_next_value": next_value,
    }).withColumns({
        ts: F.when(F.col("_gap"), F.col(ts) - F.expr("INTERVAL 1 HOUR")).otherwise(F.col(ts)),
        value: F.when(F.col("_gap"), F.col("_next_value")).otherwise(F.col(value)),
    }).drop("_gap", "_next_value")


def interpolate_by_position(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                            columns: Sequence[str]) -> DataFrame:
    """Linear interpolation by row position, not elapsed time.

    Gaps between two known rows lie on the straight line between them; trailing
    NULLs take the last known value; leading NULLs stay NULL.
    """
    pos = "_pos"
    out = df.withColumn(pos, F.row_number().over(_window(keys, order)))
    up = _running(keys, [pos])
    down = _running(keys, [pos], descending=True)
    for c in columns:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(c).alias("v")))
        out = out.withColumns({f"_prev_{c}": F.last(known, ignorenulls=True).over(up),
                               f"_next_{c}": F.last(known, ignorenulls=True).over(down)})
    fills = {}
    for c in columns:
        prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        line = prev["v"] + (nxt["v"] - prev["v"]) * (F.col(pos) - prev["p"]) / (nxt["p"] - prev["p"])
        fills[c] = (F.when(F.col(c).isNotNull(), F.col(c))
                    .when(prev.isNotNull() & nxt.isNotNull(), line)
                    .when(prev.isNotNull(), prev["v"]))
    drop = [pos] + [f"_{s}_{c}" for c in columns for s in ("prev", "next")]
    return out.withColumns(fills).drop(*drop)


def fill_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, out: str | None = None) -> DataFrame:
    """The latest non-NULL value at or before each row."""
    return df.withColumn(out or column, F.last(column, ignorenulls=True).over(_running(keys, order)))


def fill_backward(df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, out: str | None = None) -> DataFrame:
    """The earliest non-NULL value at or after each row."""
    return df.withColumn(out or column, F.last(column, ignorenulls=True).over(_running(keys, order, descending=True)))


def local_peaks(df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str) -> DataFrame:
    """Adds ``peak``: strictly above both neighbouring rows (ends, plateaus and NULL neighbours never)."""
    w = _window(keys, order)
    v = F.col(column)
    return df.withColumn("peak", F.coalesce((v > F.lag(column).over(w)) & (v > F.lead(column).over(w)), F.lit(False)))


def rolling_zscore(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
                   rows: int = 5, epsilon: float = 1e-8, prefix: str = "z_") -> DataFrame:
    """(x - mean) / (sample sd + epsilon) over the last ``rows`` rows, this one included.

    NULL unless all ``rows`` rows exist and hold a value.
    """
    w = _window(keys, order).rowsBetween(-(rows - 1), Window.currentRow)
    z = {}
    for c in columns:
        n = F.count(c).over(w)
        z[f"{prefix}{c}"] = F.when(n == rows, (F.col(c) - F.avg(c).over(w)) / (F.stddev_samp(c).over(w) + epsilon))
    return df.withColumns(z)
