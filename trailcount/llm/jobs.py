"""The corpus operators over a folder of tables, each reduced to keys, counts and digests.

Every job takes ``(spark, tables_dir)`` and works on all rows and whole texts.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.llm import (centroids, decontamination, html_text, language, lm_scoring, packing, quality, repeats, sharding,
                            similar_sets, toxicity, warc)
from trailcount.llm.frames import sized, table, tokenizer_file
from trailcount.storage import job_dir


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, whether it fails the base rules, and whether it is kept."""
    judged = quality.quality_verdicts(table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their place in sequences of 4096 tokens."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(documents, tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight contiguous shards of near equal byte size over all documents."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.balanced_shards(rows, ["doc_id", "text_crc32", "size"], "size", 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that benchmark passages cover, and the items they come from."""
    found = decontamination.benchmark_hits(table(spark, tables_dir, "documents").select("doc_id", "text"),
                                           table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x.end_word - x.first_word)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return similar_sets.similar_documents(documents, size=3, percent=90).select("doc_id", "n_shingles", "component_id")


def cut_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur more than once."""
    found = repeats.repeated_spans(table(spark, tables_dir, "documents").select("doc_id", "text"), length=400)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start)
    return found.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("repeats").cast("long").alias("n_spans"), F.sha2(repeats.kept_bytes(), 256).alias("kept_sha256"),
                        F.make_valid_utf8(repeats.kept_bytes().cast("string")).alias("text"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder and read back."""
    path = job_dir(spark, tables_dir, "warc", uuid.uuid4().hex)
    warc.write_archives(table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes",
        F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(warc.payload_digest(F.col("payload"))).alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    found = html_text.extract_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _held_out(doc_id: str) -> Column:
    """A quarter of all documents, from which nothing is learned."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def predict_document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest can test it."""
    documents = table(spark, tables_dir, "documents")
    network = language.fit_network(language.labelled_words(documents.where(~_held_out("doc_id")), "doc_id", "text", "lang"))
    found = language.predict_language(documents.select("doc_id", "text"), network)
    return found.select("doc_id", _held_out("doc_id").alias("held_out"), "lang_pred", "score", "shares")


#: Toxic texts that the chain learns from (and twice as many others), whatever the corpus size.
LABELLED_TEXTS = 3000


def score_documents_for_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest can test it."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~_held_out("doc_id"))
    chain = toxicity.fit_chain(*toxicity.labelled_sample(documents, labels, "doc_id", "text", "toxic", LABELLED_TEXTS))
    scored = toxicity.score_toxicity(documents, chain)
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "offences")


def score_documents_for_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close every document is to those labelled as good: low scores are closest."""
    good = sized(table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct().withColumn("good", F.lit(True)))
    documents = table(spark, tables_dir, "documents").select("doc_id", "text").join(good, "doc_id", "left")
    return lm_scoring.score_likeness(documents, "good").select("doc_id", "n_tokens", "target_loss", "corpus_loss", "score")


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with its distance and the spread of its cluster and of all."""
    placed, centres = centroids.cluster_vectors(table(spark, tables_dir, "embeddings"))
    spread = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = spread.agg(F.sum("cluster_inertia").alias("inertia"))
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres.tolist()]
    digest = F.array(*map(F.lit, digests))[F.col("cluster")] if digests else F.lit(None).cast("string")
    return placed.join(F.broadcast(spread), "cluster").join(F.broadcast(whole)).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
