"""How counter exports are read when they are too large to broadcast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trailcount.plans.revisions import cell_history
from trailcount.sources.counters import all_cells

SCHEMA = "site string, source_file string, line_no int, time_text string, channel string, reading double, landed_at timestamp"
LANDED = dt.datetime(2024, 2, 1)


@pytest.fixture
def rows(spark):
    # made-up export cells, one with a time that nobody can read
    return spark.createDataFrame([
        ("a", "a_1.csv", 3, "1. Jan. 2024 10:00", "Gate IN", 4.0, LANDED),
        ("a", "a_1.csv", 3, "1. Jan. 2024 10:00", "Unnamed: 2", None, LANDED),
        ("a", "a_1.csv", 4, "soon", "Gate IN", 5.0, LANDED),
        ("a", "a_1.csv", 4, "soon", "Unnamed: 2", None, LANDED),
        ("a", "a_1.csv", 5, None, "Gate IN", 6.0, LANDED),
        ("a", "a_1_korrigiert.csv", 3, "2024-01-01 11:00", "Gate IN", 7.0, LANDED)], SCHEMA)


@pytest.mark.parametrize("step", [all_cells, cell_history])
def test_times_are_joined_without_a_shuffle_of_the_rows_by_time(spark, rows, step):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = step(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [time_text" in plan and "SortMergeJoin [time_text" not in plan


def test_unreadable_times_are_kept_apart_and_empty_columns_left_out(rows):
    found = {(r.line_no, r.channel, r.ts, r.reading) for r in all_cells(rows).collect()}
    assert found == {(3, "Gate IN", dt.datetime(2024, 1, 1, 11), 7.0), (4, "Gate IN", None, 5.0), (4, "Unnamed: 2", None, None),
                     (5, "Gate IN", None, 6.0)}


def test_the_cells_of_a_file_stay_together(spark):
    # made-up exports of two months
    landed = [("a", f"a_{m}.csv", i, f"2024-0{m}-01 {i:02}:00", c, 1.0, LANDED) for m in (1, 2) for i in range(24) for c in ("X IN", "X OUT")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = all_cells(spark.createDataFrame(landed, SCHEMA)).groupBy("source_file", F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r.source_file, r["count"]) for r in tasks) == [("a_1.csv", 48), ("a_2.csv", 48)]
