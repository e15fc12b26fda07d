"""Contiguous shards of near equal byte size, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcount.storage import cut_lineage


def balanced_shards(rows: DataFrame, order: list[str], size: str, shards: int, cells: int | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless place in the shard) to ``rows``.

    Rows are put in ``order`` by a range partitioning. Each partition's total size and
    row count give every partition its start in the whole table; running sums inside the
    partitions complete the global prefix sums, which are cut at equal targets. A shard
    is a contiguous stretch of the order and misses its target by at most one row's size.
    Sizes must be positive. Nulls in the order columns come first; rows equal in all of
    them follow each other in any order. An empty table gives an empty result. ``rows`` should
    carry only keys and sizes: they are written down once, so all sums see one partitioning.
    """
    cells = cells or max(2 * shards, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = cut_lineage(rows.repartitionByRange(cells, *order).withColumn("_cell", F.spark_partition_id()))
    totals = dealt.groupBy("_cell").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    # one row per partition: this window does not grow with the data
    earlier = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "_cell",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_all_bytes"),
    )
    within = Window.partitionBy("_cell").orderBy(*order)
    placed = (
        dealt.join(F.broadcast(starts), "_cell")
        .withColumn("_rank", F.col("_rows_before") + F.row_number().over(within) - 1)
        .withColumn("_end", F.col("_bytes_before") + F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)))
        # the middle of a row decides, so no cut is off by more than half a row
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(
            (F.col("_end") - F.col(size) / 2) * shards / F.col("_all_bytes"))).cast("int"))
    )
    first = placed.groupBy("shard").agg(F.min("_rank").alias("_first"))
    return (placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("_rank") - F.col("_first"))
            .select(*rows.columns, "shard", "slot"))
