"""Stored tables whose partitions change behind a manifest.

A table's folder holds ``data/<commit>/<partition>/`` folders, written once, and numbered
files ``manifests/<n>.json``. A manifest names the commit that holds each partition. A change
writes the partitions it replaces as a new commit and then publishes the next manifest with
one rename, so a reader sees the table before or after the change and never a mix, and a
change that is lost half way leaves no trace in the table. A plain partitioned Parquet folder
is read as a table without a manifest and gets one with its first change.

``refresh`` keeps a derived table current: when files were only added to its growing input, it
builds anew just the groups (sites) those files reach, and replaces just the partitions that differ.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.storage import code_version, delete_own_path, hadoop_path, rename_if_free, schema_names, write_parquet

#: With more commits than this in use, a change gathers the smaller ones into one.
MOST_COMMITS = 24


class Conflict(RuntimeError):
    """Another writer replaced the same partitions in the meantime."""


@dataclass(frozen=True)
class Snapshot:
    """The state of a table: its manifest's number, the commit of each partition, and what it was built from."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    made_from: dict = field(default_factory=dict)


def _listed(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def _partitions(spark: SparkSession, folder: str) -> list[str]:
    """Partition folders below ``folder``, such as ``site=a/month=2024-01``."""
    found, pattern = [], folder
    while deeper := _listed(spark, pattern := f"{pattern}/*=*"):
        found = deeper
    depth = pattern.count("/*=*") - 1
    return ["/".join(path.split("/")[-depth:]) for path in found]


def current(spark: SparkSession, store: str) -> Snapshot | None:
    """The newest snapshot, or None if there is no such table."""
    manifests = _listed(spark, f"{store}/manifests/*.json")
    if not manifests:
        parts = _partitions(spark, store)
        return Snapshot(parts=dict.fromkeys(parts, "")) if parts else None
    fs, path = hadoop_path(spark, max(manifests))
    stream = fs.open(path)
    try:
        return Snapshot(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def _folder(store: str, commit: str) -> str:
    return f"{store}/data/{commit}" if commit else store


def read_snapshot(spark: SparkSession, store: str, schema: str, snapshot: Snapshot | None = None) -> DataFrame:
    """The table as of ``snapshot`` (else the newest), columns in declared order; empty if there is none."""
    snapshot, table = snapshot or current(spark, store), None
    by_commit: dict[str, list[str]] = {}
    for part, commit in (snapshot.parts if snapshot else {}).items():
        by_commit.setdefault(commit, []).append(part)
    for commit, parts in sorted(by_commit.items()):
        base = _folder(store, commit)
        rows = spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{part}" for part in sorted(parts)])
        table = rows if table is None else table.union(rows)
    return (spark.createDataFrame([], schema) if table is None else table).select(*schema_names(schema))


def _publish(spark: SparkSession, store: str, base: Snapshot | None, new: dict[str, str], gone: set[str], made_from: dict) -> Snapshot:
    """Put ``new`` partitions in and take ``gone`` ones out, if nobody else changed them since ``base``."""
    before = base.parts if base else {}
    while True:
        now = current(spark, store) or Snapshot()
        if any(now.parts.get(part) != before.get(part) for part in {*new, *gone}) or made_from and now.number != (base.number if base else 0):
            raise Conflict(f"partitions of {store} were replaced by another writer")
        parts = {part: commit for part, commit in now.parts.items() if part not in gone} | new
        made = Snapshot(now.number + 1, parts, made_from or now.made_from)
        staged = f"{store}/staged/{uuid.uuid4().hex}.json"
        fs, path = hadoop_path(spark, staged)
        stream = fs.create(path)
        stream.write(json.dumps(made.__dict__, ensure_ascii=False).encode("utf-8"))
        stream.close()
        if rename_if_free(spark, staged, f"{store}/manifests/{made.number:09d}.json"):
            return made
        delete_own_path(spark, staged)


def _write(df: DataFrame, store: str, partition_by: Sequence[str], gathered: bool = False) -> tuple[str, list[str]]:
    commit = uuid.uuid4().hex
    write_parquet(df, _folder(store, commit), list(partition_by), gathered)
    return commit, _partitions(df.sparkSession, _folder(store, commit))


def replace(df: DataFrame, store: str, partition_by: Sequence[str], schema: str, base: Snapshot | None) -> None:
    """Put ``df`` in place of the partitions it reaches; ``base`` is the snapshot that it was made from."""
    spark = df.sparkSession
    commit, parts = _write(df, store, partition_by)
    made = _publish(spark, store, base, dict.fromkeys(parts, commit), set(), {})
    sizes = {c: sum(1 for x in made.parts.values() if x == c) for c in set(made.parts.values())}
    if len(sizes) > MOST_COMMITS:
        largest = max(sizes, key=sizes.get)
        small = Snapshot(made.number, {part: c for part, c in made.parts.items() if c != largest})
        commit, parts = _write(read_snapshot(spark, store, schema, small), store, partition_by)
        try:
            _publish(spark, store, made, dict.fromkeys(parts, commit), set(), {})
        except Conflict:  # a later change gathers them
            delete_own_path(spark, _folder(store, commit))


def merge(spark: SparkSession, store: str, incoming: DataFrame, partition_by: Sequence[str], schema: str,
          combine: Callable[[DataFrame | None, DataFrame], DataFrame], attempts: int = 5) -> DataFrame:
    """Replace the partitions that ``incoming`` reaches by ``combine(stored rows of them, incoming)``; returns the table.

    If another writer got in between with the same partitions, the merge starts over from the new state.
    """
    for attempt in range(attempts):
        base = current(spark, store)
        stored = None
        if base is not None:
            touched = incoming.select(*partition_by).distinct()
            stored = read_snapshot(spark, store, schema, base).join(touched, list(partition_by), "left_semi").select(*schema_names(schema))
        try:
            replace(combine(stored, incoming), store, partition_by, schema, base)
            return read_snapshot(spark, store, schema)
        except Conflict:
            if attempt == attempts - 1:
                raise


def unused_data(spark: SparkSession, store: str) -> list[str]:
    """Data folders that the newest snapshot doesn't use, for the retention policy of the shared folder."""
    used = set((current(spark, store) or Snapshot()).parts.values())
    return [path for path in _listed(spark, f"{store}/data/*") if path.split("/")[-1] not in used]


def _input_files(spark: SparkSession, path: str) -> dict[str, str]:
    fs, place = hadoop_path(spark, path)
    files, found = fs.listFiles(place, True), {}
    while files.hasNext():
        status = files.next()
        if status.getPath().getName().startswith(("_", ".")):
            continue  # marks of writers, not data
        found[status.getPath().toString()] = f"{status.getLen()}:{status.getModificationTime()}"
    return found


def _digests(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return rows.groupBy(*partition_by).agg(F.count("*").alias("n"), F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")).alias("digest"))


def refresh(spark: SparkSession, store: str, growing: str, others: Sequence[str], group: str, partition_by: Sequence[str], schema: str,
            build: Callable[[list | None], DataFrame], gathered: bool = False) -> DataFrame:
    """The table that ``build`` derives from the files of ``growing`` and ``others``, brought up to date first.

    ``build(groups)`` returns the rows of some groups (all for None), each of which depends on
    the rows of its own group alone. ``group`` is the first partition column. If files were only
    added to ``growing`` since the last build, only groups with rows in them are built;
    anything else that changed, this code included, builds all. Partitions that come out
    equal stay as they are stored. ``gathered`` tells that a partition's rows come from few tasks.
    """
    while True:
        files = _input_files(spark, growing)
        made_from = {"code": code_version(), "growing": files, "others": {path: _input_files(spark, path) for path in others}}
        base = current(spark, store)
        if base is not None and base.made_from == made_from:
            return read_snapshot(spark, store, schema, base)
        known, groups = base.made_from if base else {}, None
        if known and all(known[k] == made_from[k] for k in ("code", "others")) and known["growing"].items() <= files.items():
            added = sorted(files.keys() - known["growing"].keys())
            groups = [row[0] for row in spark.read.parquet(*added).select(group).distinct().collect()]
        commit, parts = _write(build(groups), store, partition_by, gathered)
        new, gone = dict.fromkeys(parts, commit), set()
        if base is not None:
            stored = read_snapshot(spark, store, schema, base)
            if groups is not None:
                stored = stored.where(F.col(group).isin(groups))
            fresh = read_snapshot(spark, store, schema, Snapshot(parts=new))
            same = _digests(stored, partition_by).join(_digests(fresh, partition_by), [*partition_by, "n", "digest"], "left_semi")
            kept = set(_names(spark, same.select(*partition_by), partition_by))
            gone = set(_names(spark, stored.select(*partition_by).distinct(), partition_by)) - set(parts)
            for part in kept & set(new):
                delete_own_path(spark, f"{_folder(store, commit)}/{part}")
                del new[part]
        try:
            return read_snapshot(spark, store, schema, _publish(spark, store, base, new, gone, made_from))
        except Conflict:
            delete_own_path(spark, _folder(store, commit))


def _names(spark: SparkSession, rows: DataFrame, partition_by: Sequence[str]) -> list[str]:
    """Folder names of partition values, escaped as Spark's writer does."""
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    name = lambda column, value: f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None or value == '' else escape(str(value))}"
    return ["/".join(name(c, row[c]) for c in partition_by) for row in rows.collect()]
