"""From raw documents to packed training sequences.

``run`` applies the stages in order; each one's result is written as Parquet in the shared
folder and read again by the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.llm import decontamination, packing, quality, repeats, similar_sets
from trailcount.llm.frames import table, tokenizer_file
from trailcount.storage import job_dir

#: Repeated passages of about this many bytes (some forty words) are cut.
PASSAGE_BYTES = 200


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return quality.quality_verdicts(docs).where("kept").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group sharing four fifths of their five-word shingles."""
    return similar_sets.one_of_each(similar_sets.similar_documents(docs, size=5, percent=80)).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once from the texts; the documents stay."""
    found = repeats.repeated_spans(docs, length=PASSAGE_BYTES)
    # a passage may begin or end inside a character: what is left of it goes too
    left = F.make_valid_utf8(repeats.kept_bytes().cast("string"))
    cut = F.when(F.size("repeats") > 0, F.replace(left, F.lit("\ufffd"), F.lit(""))).otherwise(F.col("text"))
    return found.withColumn("text", cut).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_hits(decontamination.benchmark_hits(docs, table(spark, tables_dir, "benchmark"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4096."""
    return packing.pack(packing.token_pieces(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality_rules", keep_good_text),
    ("similar_documents", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    folder, docs = job_dir(spark, tables_dir, "pipeline", uuid.uuid4().hex), table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
