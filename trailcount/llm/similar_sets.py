"""Documents whose word shingles overlap: an exact Jaccard join on token combinations.

Two sets that reach the similarity share their rarest common shingle inside a short
prefix of both (rare shingles first). A shingle that few sets hold is a good key by
itself. One that many hold is not: for it the prefix is longer and the key is a pair of
neighbouring shingles. Sets that share a key form candidate clusters, in which overlaps are
counted exactly. Links are never written pair by pair, only as stars.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailcount.llm.components import connected_components
from trailcount.llm.frames import sized
from trailcount.llm.text_arrays import mix, slices, windows, words
from trailcount.storage import cut_lineage

#: Sets compared with each other in one task; larger clusters are compared block by block.
BLOCK_SETS = 1500

#: A shingle held by more sets than this (or than a prefix is long) is combined with a second one.
FREQUENT = 32


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int):
    """Sorted distinct shingle hashes of every row, the row bounds, and a key of each row's set."""
    n_rows = len(offsets) - 1
    word, row, _, _ = words(data, offsets)
    counts = np.bincount(row, minlength=n_rows)
    hashes, first = windows(word, row, size)
    of = row[first]
    for n in range(1, size):  # a text of fewer words is one shingle
        short = counts[row] == n
        if short.any():
            h, first = windows(word[short], row[short], n)
            hashes, of = np.concatenate((hashes, h)), np.concatenate((of, row[short][first]))
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    hashes, of = hashes[new], of[new]
    bounds = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=n_rows))))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
    return hashes, bounds, mix(total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def with_set_key(documents: DataFrame, text: str, size: int) -> DataFrame:
    """``documents`` with ``set_key`` (equal for equal shingle sets) and ``n_shingles``."""
    documents = documents.drop("set_key", "n_shingles")
    at = documents.columns.index(text)
    schema = StructType(documents.schema.fields + StructType.fromDDL("set_key long, n_shingles long").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(at)):
                _, bounds, keys = _shingles(data, offsets, size)
                rows = batch.slice(first, len(keys))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(keys), pa.array(np.diff(bounds))], schema.names)

    return documents.mapInArrow(run, schema)


def _sets(documents: DataFrame, text: str, size: int, share: float = 1.0) -> DataFrame:
    """(set_key, n_shingles, tokens) per document; ``share`` keeps the same part of all shingles everywhere."""
    limit = np.uint64(min(2**64 - 1, int(share * 2**64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                hashes, bounds, keys = _shingles(data, offsets, size)
                counts = np.diff(bounds)
                kept = hashes <= limit
                ends = np.concatenate(([0], np.cumsum(kept)))[bounds]
                tokens = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes[kept].view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts), tokens], ["set_key", "n", "tokens"])

    return documents.select(text).mapInArrow(run, "set_key long, n long, tokens array<long>")


def _with_partners(documents: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """Keys of sets that can have a partner at all.

    A linked set has at most ``100 - percent`` percent of its shingles to itself. A fixed
    part of all shingles is enough to see when a set has more than that.
    """
    part = min(1.0, 1.7 * (100 - percent) / 100)
    tokens = _sets(documents, text, size, part).select("set_key", F.explode("tokens").alias("token"))
    alone = (tokens.groupBy("token").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("other"))
             .where("set_key = other").groupBy("set_key").agg(F.count("*").alias("alone")))
    known = with_set_key(documents.select(text), text, size).select("set_key", "n_shingles").where("n_shingles > 0").distinct()
    return (known.join(alone, "set_key", "left")
            .where(f"coalesce(alone, 0) <= floor(n_shingles * {100 - percent} / 100)").select("set_key"))


def _signatures(percent: int):
    """Keys of a set: single rare shingles of its prefix, pairs of neighbours from the first frequent one on.

    Let two linked sets have prefixes of p and q shingles. Then they hold at most p - 1 and
    q - 1 shingles that the other lacks, too few to stand in each of the p + q - 1 gaps between
    their first p + q common shingles. So some pair stands side by side in both, within the first
    2p + q - 1 shingles. Sets too small to have so many in common use all pairs of a prefix longer by one.
    """
    ratio, apart = 100 / percent * 1.0001, (100 - percent) / 100
    enough = 2 / (1 - 3 * apart) + 1 if apart < 0.33 else math.inf

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            lists = batch.column("shared")
            bounds, values = lists.offsets.to_numpy(), lists.values
            all_held, all_tokens = (values.field(name).to_numpy() for name in ("held", "token"))
            for n, key, a, b in zip(batch.column("n").to_pylist(), batch.column("set_key").to_pylist(), bounds[:-1], bounds[1:]):
                # shingles of one set alone come first in the order, so they use up the prefix
                room = n - -(-n * percent // 100) + 1 - (n - int(b - a))
                if room <= 0:
                    continue
                largest = n * 100 // percent
                reach = 2 * room + largest - -(-largest * percent // 100)
                held, token = all_held[a: b][:reach], all_tokens[a: b][:reach].view(np.uint64)
                level = int(math.log(n) / math.log(ratio))
                for of in (level, level + 1):  # the partner may be one size class larger
                    salt = np.uint64(of + 1)
                    rare = int(np.searchsorted(held, max(FREQUENT, 2 * apart * ratio**of), "right"))
                    own = [mix(token[: min(room, rare)] + salt)]
                    if ratio ** (of - 1) >= enough and rare < room:
                        own.append(mix(mix(token[rare: -1] + salt) * np.uint64(3) + token[rare + 1:]))
                    else:
                        own += [mix(mix(token[i: i + 1] + salt) * np.uint64(3) + token[i + 1: room + 1]) for i in range(rare, min(room, len(token)))]
                    own = np.concatenate(own)
                    found.append(own)
                    keys.append(np.full(len(own), key))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in ([f.view(np.int64) for f in found], keys)],
                ["signature", "set_key"])

    return run


def _compare(percent: int):
    """Stars of linked sets within each cluster block; rows come sorted by block."""

    def links(keys: np.ndarray, sizes: np.ndarray, tokens: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        value, at = np.unique(np.concatenate(tokens), return_inverse=True)
        of = np.repeat(np.arange(len(keys)), [len(t) for t in tokens])
        common = np.bincount(at, minlength=len(value)) > 1
        column = np.cumsum(common) - 1
        of, at = of[common[at]], column[at[common[at]]]
        overlap = np.zeros((len(keys), len(keys)), np.float32)
        order = np.argsort(at, kind="stable")
        of, at = of[order], at[order]
        width = max(256, 4_000_000 // len(keys))
        for left in range(0, int(common.sum()), width):
            a, b = np.searchsorted(at, [left, left + width])
            held = np.zeros((len(keys), width), np.float32)
            held[of[a:b], at[a:b] - left] = 1
            overlap += held @ held.T
        linked = (100 + percent) * overlap >= percent * (sizes[:, None] + sizes[None, :]) - 1e-3 * (overlap > 0)
        label = np.arange(len(keys))
        while True:
            least = np.where(linked, label[None, :], len(keys)).min(axis=1)
            least = np.minimum(least, label)
            least = least[least]
            if np.array_equal(least, label):
                break
            label = least
        for i in np.flatnonzero(label != np.arange(len(keys))):
            yield int(keys[i]), int(keys[label[i]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from itertools import groupby

        rows = (r for batch in batches for r in zip(*(batch.column(i).to_pylist() for i in range(4)), batch.column(4)))
        for _, group in groupby(rows, key=lambda r: r[:2]):
            own = list(group)
            found = list(links(np.array([r[2] for r in own]), np.array([r[3] for r in own], np.float64),
                               [r[4].values.to_numpy() for r in own])) if len(own) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return run


def linked_sets(documents: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """(node, root) of all shingle sets that are linked with a different one."""
    partners = sized(_with_partners(documents, text, size, percent))
    sets = cut_lineage(_sets(documents, text, size).join(partners, "set_key", "left_semi")
                       .groupBy("set_key").agg(F.first("n").alias("n"), F.first("tokens").alias("tokens")))
    tokens = sets.select("set_key", F.explode("tokens").alias("token"))
    held = tokens.groupBy("token").agg(F.count("*").alias("held")).where("held > 1")
    shared = cut_lineage(tokens.join(held, "token").groupBy("set_key")
                         .agg(F.sort_array(F.collect_list(F.struct("held", "token"))).alias("shared"))
                         .join(sets.select("set_key", "n"), "set_key"))
    signatures = cut_lineage(shared.mapInArrow(_signatures(percent), "signature long, set_key long"))
    leaders = signatures.groupBy("signature").agg(F.min("set_key").alias("b"), F.max("set_key").alias("last")).where("b <> last")
    clusters = connected_components(signatures.join(leaders, "signature").select(F.col("set_key").alias("a"), "b"))
    counts = clusters.groupBy("root").agg(F.count("*").alias("_all"))
    blocks = F.ceil(F.col("_all") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks)
    # a set meets every block of its cluster once: a cluster within BLOCK_SETS is one block
    members = (clusters.join(counts, "root").select(
        F.col("node").alias("set_key"), "root", own.alias("_own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other"))
        .select("root", (F.greatest("_own", "_other") * 100_000 + F.least("_own", "_other")).alias("pair"), "set_key"))
    found = (members.join(shared.select("set_key", "n", F.col("shared.token").alias("tokens")), "set_key")
             .select("root", "pair", "set_key", "n", "tokens")
             .repartition("root", "pair").sortWithinPartitions("root", "pair")
             .mapInArrow(_compare(percent), "a long, b long"))
    return connected_components(cut_lineage(found))


def similar_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                      percent: int = 80) -> DataFrame:
    """``documents`` with ``n_shingles``, ``set_key``, ``component_id`` and ``component_key``.

    Shingles are ``size`` consecutive words (white-space separated, A-Z lower-cased), a
    text of fewer words being one shingle. Two documents are linked when ``100 *
    intersection >= percent * union``; ``component_id`` is the least id that links lead to.
    Texts without words (null, empty, blank) are linked with nothing and keep their own id.
    Ids may repeat or be null: a null id never names a component that has another one.
    ``component_key`` tells components apart whatever their ids; it is null for a row alone.
    """
    keyed = with_set_key(documents.drop("component_id", "component_key"), text, size)
    roots = linked_sets(documents, text, size, percent)
    slim = keyed.where("n_shingles > 0").select(F.col(doc_id).alias("_id"), "set_key")
    named = slim.groupBy("set_key").agg(F.min("_id").alias("_id"), F.count("*").alias("_n"))
    named = named.join(roots, named.set_key == roots.node, "left").withColumn("_root", F.coalesce("root", "set_key"))
    least = named.groupBy("_root").agg(F.min("_id").alias("component_id"), F.sum("_n").alias("_n")).where("_n > 1")
    names = sized(named.select("set_key", "_root").join(least, "_root")
                  .select("set_key", F.col("component_id").alias("_least"), F.col("_root").alias("component_key")))
    return (keyed.join(names, "set_key", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("_least", doc_id)).otherwise(F.col(doc_id)))
            .withColumn("component_key", F.when(F.col("n_shingles") > 0, F.col("component_key")))
            .select(*keyed.columns, "component_id", "component_key"))


def one_of_each(found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row of every component of ``similar_documents``, one with the least id; rows without words all stay."""
    named = found.where(F.col(doc_id).eqNullSafe(F.col("component_id")))
    # several rows can have the least id, or none; only components of more than one row are looked at for that
    shared = named.where("component_key is not null").dropDuplicates(["component_key"])
    return named.where("component_key is null").union(shared).drop("n_shingles", "set_key", "component_id", "component_key")
