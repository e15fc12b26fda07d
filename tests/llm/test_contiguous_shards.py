"""Balanced shards against the law they promise."""

from pyspark.sql import functions as F

from trailcount.llm.sharding import balanced_shards


def check(rows, order, shards):
    out = balanced_shards(rows, order, "size", shards).toPandas()
    assert len(out) == rows.count()
    for _, own in out.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    if len(out):
        target = out["size"].sum() / shards
        sums = out.groupby("shard")["size"].sum().reindex(range(shards), fill_value=0)
        assert (sums - target).abs().max() <= out["size"].max()
    return out


def test_sizes_are_near_equal_and_shards_contiguous(spark):
    rows = spark.range(5000).withColumn("size", (F.pmod(F.xxhash64("id"), F.lit(900)) + 1).cast("long"))
    out = check(rows, ["id"], 8).sort_values("id")
    assert out["shard"].is_monotonic_increasing


def test_nulls_ties_giants_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, 1, "x")] * 40 + [(7, 3, None)] * 40 + [(8, 5000, "y")], "id long, size long, slot string").drop("slot")
    assert len(check(rows, ["id", "size"], 4)) == 81
    assert balanced_shards(rows.limit(0), ["id"], "size", 4).count() == 0
