"""Stored tables behind a manifest: whole changes, several writers, and builds of only what new files reach."""

from __future__ import annotations

import os

import pytest

from trailcount import snapshots
from trailcount.operators.merge import merge_latest
from trailcount.snapshots import current, read_snapshot, refresh, unused_data

SCHEMA = "k long, v long, part string"


def merge(spark, store, rows):
    return merge_latest(spark, spark.createDataFrame(rows, SCHEMA), store, ["k"], ["v"], ["part"], SCHEMA)


def content(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_readers_see_the_table_before_or_after_a_merge(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    before = merge(spark, store, [(1, 1, "a"), (2, 1, "b/ü 1"), (5, 1, None)])
    expected = content(before)
    publish = snapshots._publish

    def looked_at(*args):
        assert content(read_snapshot(spark, store, SCHEMA)) == expected  # all rows are written, nothing is switched yet
        return publish(*args)

    monkeypatch.setattr(snapshots, "_publish", looked_at)
    after = merge(spark, store, [(1, 7, "a"), (2, 7, "b/ü 1"), (3, 7, "c")])
    assert content(after) == sorted([(1, 7, "a"), (2, 7, "b/ü 1"), (3, 7, "c"), (5, 1, None)], key=str)
    assert content(before) == expected  # a reader that began earlier still finds its files


def test_a_lost_merge_changes_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    merge(spark, store, [(1, 1, "a"), (2, 1, "b")])
    with monkeypatch.context() as lost:
        lost.setattr(snapshots, "_publish", lambda *args: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            merge(spark, store, [(3, 1, "a")])
    assert content(read_snapshot(spark, store, SCHEMA)) == [(1, 1, "a"), (2, 1, "b")]
    assert len(unused_data(spark, store)) == 1
    assert content(merge(spark, store, [(3, 1, "a")])) == [(1, 1, "a"), (2, 1, "b"), (3, 1, "a")]


def test_a_merge_starts_over_when_another_writer_was_faster(spark, tmp_path, monkeypatch):
    store, replace, others = str(tmp_path / "store"), snapshots.replace, [[(8, 1, "a")], [(9, 1, "b")]]
    merge(spark, store, [(1, 1, "a")])

    def late(*args):
        if others:
            rows = others.pop(0)
            with monkeypatch.context() as calm:
                calm.setattr(snapshots, "replace", replace)
                merge(spark, store, rows)
        return replace(*args)

    monkeypatch.setattr(snapshots, "replace", late)
    merge(spark, store, [(2, 1, "a")])
    assert content(read_snapshot(spark, store, SCHEMA)) == [(1, 1, "a"), (2, 1, "a"), (8, 1, "a"), (9, 1, "b")]


def test_many_small_changes_are_gathered_and_plain_folders_are_taken_over(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "MOST_COMMITS", 3)
    store = str(tmp_path / "store")
    spark.createDataFrame([(i, 0, f"p{i}") for i in range(4)], SCHEMA).write.partitionBy("part").parquet(store)
    for i in range(6):
        merge(spark, store, [(i, 1, f"p{i}")])
    assert content(read_snapshot(spark, store, SCHEMA)) == [(i, 1, f"p{i}") for i in range(6)]
    assert len(set(current(spark, store).parts.values())) <= 3


def test_a_new_file_builds_only_its_groups_and_replaces_only_changed_partitions(spark, tmp_path):
    raw, store, built = str(tmp_path / "raw"), str(tmp_path / "table"), []
    land = lambda rows: spark.createDataFrame(rows, "site string, day int, n long").coalesce(1).write.mode("append").parquet(raw)

    def build(sites):
        built.append(sites)
        rows = spark.read.parquet(raw)
        rows = rows if sites is None else rows.where(rows.site.isin(sites))
        return rows.groupBy("site", "day").sum("n").toDF("site", "day", "n")

    table = lambda: refresh(spark, store, raw, [], "site", ["site", "day"], "site string, day int, n long", build)
    land([("a", 1, 1), ("a", 2, 1), ("b", 1, 1), ("b", 2, 1)])
    first = table()
    parts = current(spark, store).parts
    assert content(table()) == content(first) and built == [None]
    land([("b", 2, 5), ("b", 3, 5)])
    assert content(table()) == [("a", 1, 1), ("a", 2, 1), ("b", 1, 1), ("b", 2, 6), ("b", 3, 5)] and built == [None, ["b"]]
    changed = {part for part, commit in current(spark, store).parts.items() if parts.get(part) != commit}
    assert changed == {"site=b/day=2", "site=b/day=3"}
    spark.createDataFrame([("a", 1, 1)], "site string, day int, n long").write.mode("overwrite").parquet(raw)
    assert content(table()) == [("a", 1, 1)] and built[2:] == [None]


def test_counter_tables_after_a_landed_file_equal_a_full_build(spark, sf001, tmp_path):
    from trailcount.jobs import counters

    for name in ("channels", "devices"):
        os.symlink(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    rows, raw = spark.read.parquet(f"{sf001}/counter_rows.parquet"), str(tmp_path / "counter_rows.parquet")
    site = rows.groupBy("site").count().orderBy("count", "site").first().site
    late = f"site = '{site}' and landed_at >= timestamp '{rows.where(rows.site == site).selectExpr('percentile_approx(landed_at, 0.7)').first()[0]}'"
    rows.where(f"not ({late})").write.parquet(raw)
    counters.clean_counts(spark, str(tmp_path))
    assert not rows.where(late).isEmpty()
    rows.where(late).write.mode("append").parquet(raw)
    assert content(counters.clean_counts(spark, str(tmp_path))) == content(counters.clean_counts(spark, sf001))
    assert content(counters.readings(spark, str(tmp_path))) == content(counters.readings(spark, sf001))
    assert counters.rejected_time_cells(spark, str(tmp_path)) == counters.rejected_time_cells(spark, sf001)
