"""WARC archives written and read with Spark's text source.

Archives have no index: a reader finds records by their first bytes, but pages may hold
those bytes too. So every place that looks like a record names its successor, by the
length it declares, and only places that the file's start leads to are records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcount.llm.frames import sized
from trailcount.storage import cut_lineage

MAGIC = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a payload: 5 hexadecimal digits make 4 of base 32."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   least_bytes: int = 0) -> None:
    """Write one record per page into archives under ``path``, a new folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the largest
    id is stored, the others revisit it. A null payload is empty, a null url is left out,
    line breaks in urls are dropped. Ids should be unique: equal rows are written as often
    as they come, and a null id is written as an empty one.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(page_id).alias("id"), F.regexp_replace(F.col(url), "[\r\n]", "").alias("url"), body.alias("body"),
                        payload_digest(body).alias("digest"), F.octet_length(body).alias("n"))
    stored = sized(rows.select("id", "digest", "n").where(F.col("n") >= least_bytes).groupBy("digest")
                   .agg(F.max("id").alias("stored"), F.count("*").alias("copies")).where("copies > 1").select("digest", "stored"))
    rows = rows.join(stored, "digest", "left")
    revisit = (F.col("n") >= least_bytes) & F.coalesce(F.col("stored") != F.col("id"), F.lit(False))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.concat(F.lit(_HTTP), "n", F.lit(_END), F.when(revisit, "").otherwise(F.col("body")))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", urn("id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn("stored")), line(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(block), F.lit(_END), block)
    rows.select(record).write.option("lineSep", _END).text(path)


def _reachable(candidates: DataFrame) -> DataFrame:
    """Candidates (file, at, next) that successors lead to from the start of their file.

    Neighbours that follow each other form stretches, so only jumps over false starts
    remain. Those are followed by doubling: each round joins every stretch's jump with
    the jump that starts where it lands.
    """
    order = Window.partitionBy("file").orderBy("at")
    breaks = F.coalesce((F.lag("next").over(order) != F.col("at")) | F.lag("next").over(order).isNull(), F.lit(True))
    marked = cut_lineage(candidates.withColumn("stretch", F.sum(breaks.cast("long")).over(order)))
    jumps = marked.groupBy("file", "stretch").agg(F.max_by("next", "at").alias("next"))
    landing = marked.select("file", F.col("at").alias("next"), F.col("stretch").alias("to"))
    jumps = cut_lineage(jumps.join(landing, ["file", "next"]).select("file", "stretch", "to", F.col("next").alias("land")))
    # a stretch is entered where a reached stretch lands, and read from there on
    reached = marked.where("at = 0").select("file", "stretch")
    far = jumps.select("file", "stretch", "to")
    known = -1
    while True:
        reached = cut_lineage(reached.union(reached.join(far, ["file", "stretch"]).select("file", F.col("to").alias("stretch"))).distinct())
        now = reached.count()
        if now == known:
            break
        known = now
        step = far.select("file", F.col("stretch").alias("to"), F.col("to").alias("beyond"))
        far = cut_lineage(far.join(step, ["file", "to"]).select("file", "stretch", F.col("beyond").alias("to")))
    entries = (jumps.join(reached, ["file", "stretch"]).groupBy("file", F.col("to").alias("stretch")).agg(F.min("land").alias("entry"))
               .union(marked.where("at = 0").select("file", "stretch", F.lit(0).cast("long"))).groupBy("file", "stretch").agg(F.min("entry").alias("entry")))
    return marked.join(entries, ["file", "stretch"]).where("at >= entry").select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the uncompressed archives under ``path``: their header fields and payload.

    Files are split over tasks at the record mark. Marks inside a payload are not records;
    their pieces are put back together. A revisit has the size and digest of the payload
    that it refers to, but no payload. Damaged parts that no record leads to are skipped.
    """
    parts = (spark.read.option("lineSep", MAGIC).text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row")))
    head = F.substring_index("value", _END, 1)
    head_bytes = F.octet_length(head) + 4
    declared = F.regexp_extract(head, r"(?i)(?:^|\r\n)Content-Length: *(\d+)", 1).try_cast("long")
    order = Window.partitionBy("file").orderBy("block", "row")
    # lengths only: the text itself does not enter the window
    places = (parts.select("file", "block", "row", F.octet_length("value").cast("long").alias("n"), (head_bytes + declared).alias("own"))
              .withColumn("at", F.sum(F.col("n") + len(MAGIC)).over(order) - F.col("n") - 2 * len(MAGIC)))
    places = cut_lineage(places.where("at >= 0").withColumn("next", F.col("at") + len(MAGIC) + F.col("own") + 4).select("file", "block", "row", "at", "next"))
    records = _reachable(places.select("file", "at", "next")).withColumn("record", F.col("at"))
    owned = places.join(records, ["file", "at"], "left").withColumn(
        "record", F.last("record", ignorenulls=True).over(Window.partitionBy("file").orderBy("at")))
    # only pieces of records that hold a false mark have to meet again
    split = owned.where("at <> record").select("file", "record").distinct()
    pieces = sized(owned.join(split, ["file", "record"]).select("file", "block", "row", "at", "record"))
    found = parts.join(pieces, ["file", "block", "row"], "left")
    glued = (found.where("record is not null").groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("p"))
             .select(F.array_join("p.value", MAGIC).alias("value")))
    values = found.where("record is null").select("value").union(glued)

    field = lambda name: F.nullif(F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}: *([^\r]*)", 1), F.lit(""))
    page = lambda name: F.nullif(F.regexp_extract(field(name), "<urn:page:(.*)>", 1), F.lit(""))
    block = F.expr("substring(cast(value as binary), cast(head_bytes + 1 as int), cast(declared as int))").cast("string")
    payload = F.expr(f"substr(block, length(substring_index(block, '{_END}', 1)) + 5)".replace("\r\n", r"\r\n"))
    return (values.withColumn("head_bytes", head_bytes).withColumn("declared", declared).where("declared is not null").withColumn("block", block)
            .select(field("WARC-Type").alias("record_type"), page("WARC-Record-ID").alias("page_id"), field("WARC-Target-URI").alias("url"),
                    page("WARC-Refers-To").alias("refers_to"), F.substring(field("WARC-Payload-Digest"), 6, 32).alias("payload_digest"),
                    F.regexp_extract("block", r"(?i)\r\nContent-Length: *(\d+)", 1).try_cast("long").alias("payload_bytes"),
                    F.when(field("WARC-Type") != "revisit", payload).alias("payload")))
