"""Generic table input and output: CSV or Parquet folders with declared options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FORMATS = ("csv", "parquet")


def _with_extension(name: str, fmt: str) -> str:
    return name if name.endswith(f".{fmt}") else f"{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet", schema: StructType | str | None = None,
               **options) -> DataFrame:
    """Read ``<folder>/<name>.<fmt>``, adding the extension if absent and passing options through."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{folder.rstrip('/')}/{_with_extension(name, fmt)}")


def write_table(df: DataFrame, folder: str, name: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                **options) -> str:
    """Replace ``<folder>/<name>.<fmt>`` with ``df`` (CSV gets a header line unless told otherwise)."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    if fmt == "csv":
        options = {"header": "true", **options}
    path = f"{folder.rstrip('/')}/{_with_extension(name, fmt)}"
    writer = df.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Stored files under ``path`` (a folder or glob) as a table: path, modificationTime, length.

    Only file metadata is read; the content column is never selected.
    """
    return spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")


def read_latest_snapshot(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The rows of the most recently modified file under ``path`` (ties: the greater path)."""
    latest = file_manifest(spark, path).agg(F.max_by("path", F.struct("modificationTime", "path"))).first()
    if latest is None or latest[0] is None:
        raise FileNotFoundError(f"no files under {path}")
    return spark.read.format(fmt).options(**options).load(latest[0])
