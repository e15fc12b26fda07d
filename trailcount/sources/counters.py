"""Counter exports: landed cells to a typed long readings table.

Exports land as one row per data line and column. A file can land twice, and a
``*_korrigiert.csv`` file re-lands a prefix of an earlier file with corrected
readings. Resolving those is a keyed ``max_by`` aggregation (partial aggregation
on the map side, no sort), so the result does not depend on landing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.functions.timeparse import parse_local_time

READING_COLUMNS = ["site", "source_file", "line_no", "ts", "channel", "reading"]
CORRECTED_SUFFIX = "_korrigiert.csv"
PART_LINES = 4096


def base_file_name(source_file):
    """The file a corrected export belongs to: ``x_korrigiert.csv`` -> ``x.csv``."""
    return F.regexp_replace(source_file, "_korrigiert\\.csv$", ".csv")


def parse_counter_times(counter_rows: DataFrame) -> DataFrame:
    """Every distinct raw time cell with its parsed wall-clock time."""
    return (counter_rows.select("time_text").where(F.col("time_text").isNotNull()).distinct()
            .select("time_text", parse_local_time(F.col("time_text")).alias("ts")))


def with_times(counter_rows: DataFrame) -> DataFrame:
    """Cells with their parsed time ``ts``, NULL if it cannot be read.

    Cells repeat on every column of a line, so each distinct one is parsed once. Only those
    that can be read are joined back: a few spellings of each hour that the exports span,
    however many rows there are. They are broadcast, so the cells need no shuffle or sort.
    """
    # a time that hangs on the count is parsed after counting, not on every row
    counted = counter_rows.groupBy("time_text").agg(F.count("*").alias("n"))
    known = (counted.select("time_text", F.when(F.col("n") > 0, parse_local_time(F.col("time_text"))).alias("ts"))
             .where(F.col("ts").isNotNull()))
    return counter_rows.join(F.broadcast(known), "time_text", "left")


def dealt_by_file(rows: DataFrame) -> DataFrame:
    """Rows dealt out by export file, long files in parts of ``PART_LINES`` lines; adds the part's number ``part``.

    All cells of a line meet in one task, and with ``part`` among its keys a grouping of
    lines needs no further shuffle. A file spans few months, so the result can be written by
    site and month as it lies, and its repeated names compress well on the way.
    """
    return rows.withColumn("part", F.floor(F.col("line_no") / PART_LINES)).repartition("site", "source_file", "part")


def landing_rank(landed_at, corrected):
    """One long ordering landings: later landing first, a corrected file first within the same millisecond."""
    return F.unix_millis(landed_at) * 2 + corrected.cast("long")


def latest_landed_cells(counter_rows: DataFrame) -> DataFrame:
    """One row per (site, base file, line, channel): the cell landed last, its time already parsed.

    Rows equal in file, line and channel are copies, so the landing order alone
    decides; it is one long, which keeps the values and their ordering fixed-width and
    the resolution a hash aggregation (no sort). Most cells land once, so rows are dealt
    out by file first: aggregating them before that would fill the memory for nothing.
    """
    corrected = F.col("source_file").endswith(CORRECTED_SUFFIX)
    reading = F.when(~F.isnan("reading"), F.col("reading"))
    cells = (with_times(counter_rows)
             .select("site", base_file_name(F.col("source_file")).alias("source_file"), "line_no", "channel",
                     "ts", reading.alias("reading"), landing_rank(F.col("landed_at"), corrected).alias("landing")))
    return (dealt_by_file(cells).groupBy("site", "source_file", "part", "line_no", "channel")
            .agg(F.max_by("ts", "landing").alias("ts"), F.max_by("reading", "landing").alias("reading"))
            .select("site", "source_file", "line_no", "channel", "ts", "reading"))


def _drop_empty_unnamed(cells: DataFrame) -> DataFrame:
    """Leave out readable cells of ``Unnamed: N`` columns whose reading is NULL on every such cell of the site."""
    readable = F.col("ts").isNotNull()
    empty = (cells.where(readable & F.col("channel").startswith("Unnamed")).groupBy("site", "channel")
             .agg(F.count("reading").alias("n")).where("n = 0").select("site", "channel", F.lit(True).alias("_empty")))
    # a few columns of a site at most; joined by a shuffle they would move every cell
    return cells.join(F.broadcast(empty), ["site", "channel"], "left").where(~readable | F.col("_empty").isNull())


def all_cells(counter_rows: DataFrame) -> DataFrame:
    """Typed readings, and in the same shape the cells whose time cannot be read (``ts`` is NULL)."""
    return _drop_empty_unnamed(latest_landed_cells(counter_rows)).select(*READING_COLUMNS)


def ingest_counter_exports(counter_rows: DataFrame) -> DataFrame:
    """Typed readings: site, source_file (base name), line_no, ts, channel, reading; cells whose time cannot be read are rejected."""
    return all_cells(counter_rows).where(F.col("ts").isNotNull())


def _numbered_duplicates(names):
    """Repeated header names get '.1', '.2', ... in order of appearance, as spreadsheet exports do."""
    def rename(x, i):
        seen = F.size(F.filter(F.slice(names, 1, i), lambda y: y == x))
        return F.when(seen > 0, F.concat(x, F.lit("."), seen.cast("string"))).otherwise(x)
    return F.transform(names, rename)


def read_counter_exports(spark, path: str, site: str | None = None, sep: str = ",", encoding: str = "UTF-8",
                         preamble: int = 2) -> DataFrame:
    """Raw counter CSV exports as landed cells (the ``counter_rows`` shape).

    Each file has ``preamble`` lines, then a header line (``Time`` first) and data
    lines. Files are read whole with ``binaryFile`` and decoded with ``encoding`` so
    exports that are not UTF-8 work, and lines are numbered inside each file without a
    shuffle. Columns are matched by position per file; an empty trailing column is
    dropped; repeated header names get a '.1' suffix. ``site`` defaults to the file
    name up to its last underscore.
    """
    files = (spark.read.format("binaryFile").load(path)
             .select("path", F.col("modificationTime").alias("landed_at"),
                     F.split(F.decode("content", encoding), "\r?\n").alias("lines")))
    header = _numbered_duplicates(F.split(F.element_at("lines", preamble + 1), sep, -1))
    first_data = preamble + 2
    body = F.slice("lines", first_data, F.greatest(F.size("lines") - first_data + 1, F.lit(0)))
    rows = (files.select("path", "landed_at", header.alias("header"), F.posexplode(body).alias("pos", "line"))
            .where(F.trim("line") != "")
            .select("path", "landed_at", "header", (F.col("pos") + first_data).cast("int").alias("line_no"),
                    F.split("line", sep, -1).alias("cells")))
    cells = rows.select("path", "landed_at", "line_no", F.element_at("cells", 1).alias("time_text"),
                        F.posexplode(F.arrays_zip("header", "cells")).alias("i", "c"))
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    site_col = F.lit(site) if site is not None else F.regexp_extract(name, r"^(.*)_[^_]*$", 1)
    return (cells.where((F.col("i") > 0) & (F.trim(F.coalesce(F.col("c.header"), F.lit(""))) != ""))
            .select(site_col.alias("site"), name.alias("source_file"), "line_no", "time_text",
                    F.col("c.header").alias("channel"), F.trim("c.cells").try_cast("double").alias("reading"),
                    "landed_at"))
