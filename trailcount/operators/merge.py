"""Keyed merges into stored Parquet tables, for upserts and stream sinks.

A merge reads only the stored partitions the incoming rows touch, keeps per key
the row that is greatest by the given order columns, and puts the result in place of
those partitions all at once (see ``trailcount.snapshots``). A lost merge changes nothing,
and merging the same rows twice gives the same table, so a replayed micro-batch is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.snapshots import merge
from trailcount.storage import schema_names


def latest_by_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (then by all values, so the choice is deterministic)."""
    values = [c for c in rows.columns if c not in keys]
    ranked = (rows.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.struct(*[F.col(c) for c in order], F.struct(*values))).alias("_v")))
    return ranked.select(*keys, "_v.*").select(*rows.columns)


def merge_latest(spark: SparkSession, incoming: DataFrame, store: str, keys: Sequence[str], order: Sequence[str],
                 partition_by: Sequence[str], schema: str) -> DataFrame:
    """Merge ``incoming`` into the table at ``store`` (created if absent); returns the stored table."""
    def combine(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        return latest_by_key(new if stored is None else stored.unionByName(new), keys, order)

    return merge(spark, store, incoming.select(*schema_names(schema)), partition_by, schema, combine)
