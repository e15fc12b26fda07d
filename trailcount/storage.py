"""Where jobs keep the tables they write.

Written tables live under the shared folder the cluster names in
``spark.checkpoint.dir``; that folder is read from the session. A local session that
has no such setting gets a fresh folder of its own, and a cluster session without it
is refused, because a machine-local folder would not be visible to executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="trailcount-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder for one job's output, keyed by the input folder it was built from.

    The optional session setting ``trailcount.storage.namespace`` keeps separate sets
    of stored tables for the same input folder (for example per environment).
    """
    namespace = spark.conf.get("trailcount.storage.namespace", "") or ""
    key = hashlib.sha1(f"{namespace}|{os.path.abspath(tables_dir)}".encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_root(spark), "trailcount", key, *parts])


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, gathered: bool = False) -> None:
    """Replace the table at ``path``. ``gathered`` rows lie together by partition already and are not shuffled for it."""
    if partition_by and not gathered:
        # AQE merges small partitions and splits skewed ones before files are written
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format("parquet").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this package created in the same run (staging folders only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


_CODE_VERSION: list[str] = []


def code_version() -> str:
    """A fingerprint of this package's source, so stored results of older code are rebuilt.

    The corpus operators keep no tables between runs and are left out.
    """
    if not _CODE_VERSION:
        digest = hashlib.sha1()
        package = os.path.dirname(os.path.abspath(__file__))
        for folder, _, files in sorted(os.walk(package)):
            if os.path.basename(folder) == "llm":
                continue
            for name in sorted(files):
                if name.endswith(".py"):
                    with open(os.path.join(folder, name), "rb") as f:
                        digest.update(f.read())
        _CODE_VERSION.append(digest.hexdigest())
    return _CODE_VERSION[0]


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """A fingerprint of every input file (path, length, modification time) and of the code."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [code_version()]
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        files, listed = fs.listFiles(p, True), []
        while files.hasNext():
            f = files.next()
            listed.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
        parts += [path, *sorted(listed)]
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()


def rename_if_free(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename a file or folder unless the target exists; a plain file system rename would move it inside."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    a, b = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fs = a.getFileSystem(conf)
    fs.mkdirs(b.getParent())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
            fs.makeQualified(a), fs.makeQualified(b), options)
    except Py4JJavaError:
        if fs.exists(b):
            return False
        raise
    return True


def materialize(spark: SparkSession, path: str, inputs: list[str], build, schema: str,
                partition_by: list[str] | None = None, on_built=None) -> DataFrame:
    """The table built by ``build()`` from the current version of ``inputs`` (and of this code).

    Each version lives in its own folder ``<path>/v=<fingerprint>``, so a run never
    reads a table built from other inputs or code, and concurrent runs never touch
    each other's files. A build is written to a staging folder made by this call and
    published with one rename, so readers see a whole table or none. A rerun over the
    same version finds the published table, which equals what it would write.
    ``on_built(version_folder)`` runs after this call published a new build.
    """
    version = input_version(spark, inputs)[:20]
    target = f"{path.rstrip('/')}/v={version}"
    if not path_exists(spark, target + "/_SUCCESS"):
        staging = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
        write_parquet(build(), staging, partition_by)
        if rename_if_free(spark, staging, target):
            if on_built is not None:
                on_built(target)
        else:
            delete_own_path(spark, staging)
    return read_ordered(spark, target, schema)


def schema_names(schema: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in schema.split(",")]


def read_ordered(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stored table with its declared schema, columns in declared order
    (partition columns otherwise come last)."""
    return spark.read.schema(schema).parquet(path).select(*schema_names(schema))
