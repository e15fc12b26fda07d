"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.storage import cut_lineage

#: Rows up to which a slim table (a few numbers a row) is broadcast; a larger one is shuffled.
BROADCAST_ROWS = 1_000_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def sized(slim: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Write a slim table down and mark it for broadcast if its counted rows allow it."""
    kept = cut_lineage(slim)
    return F.broadcast(kept) if kept.limit(max_rows + 1).count() <= max_rows else kept


def content_key(text: str = "text") -> list[Column]:
    """Two hashes that identify a text; a null counts as empty."""
    value = F.coalesce(F.col(text), F.lit(""))
    return [F.xxhash64(value).alias("key_a"), F.xxhash64(F.lit(1), value).alias("key_b")]


def running_start(df: DataFrame, groups: list[str], cells: list[str], amounts: dict[str, str]) -> DataFrame:
    """For each (group, cell): the sums of ``amounts`` over the group's earlier cells.

    Only one row per cell enters the window, so a group holding most rows costs no more
    than a small one.
    """
    from pyspark.sql import Window

    totals = df.groupBy(*groups, *cells).agg(*[F.sum(v).alias(k) for k, v in amounts.items()])
    before = Window.partitionBy(*groups).orderBy(*cells).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*groups, *cells, *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(k) for k in amounts])


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
