"""How much more a text resembles target documents than the corpus: cross-entropy difference.

Two n-gram models, one of the target documents and one of all, share their vocabulary,
n-gram list and smoothing, so their losses differ only by what the texts say. Every word
and word pair of the corpus counts, however rare; only a text's own words are left out of
both models when it is scored, so marked and unmarked texts can be ranked together. The
counts are too many for one machine: documents are dealt into blocks once, each block sends
its n-grams to be added up by ranges of their hash, and gets back the totals of just those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailcount.llm.text_arrays import mix, slices, words

#: Words of about one block of documents, which bounds a task's memory; results do not depend on it.
BLOCK_WORDS = 1 << 20


def _pairs(word: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Each word with the one before it; a text's first word follows a mark of its own."""
    before = np.concatenate((np.zeros(1, np.uint64), word[:-1])) if len(word) else word
    before[np.flatnonzero(np.diff(row, prepend=-1))] = 0
    return mix(before * np.uint64(3) + word)


def _grams(texts: pa.ChunkedArray):
    """Sorted distinct hashes of words and pairs; for each word its place there, its pair's place, and its row."""
    parts = [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for first, data, offsets in slices(texts):
        word, row, _, _ = words(data, offsets)
        parts.append((word, _pairs(word, row), first + row))
    word, pair, row = map(np.concatenate, zip(*parts))
    keys, at = np.unique(np.concatenate((word, pair)), return_inverse=True)
    return keys, at[: len(word)], at[len(word):], row


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers by byte place: the high bytes of counts and gaps, nearly all zero, stand together and compress well."""
    return numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: list[bytes]) -> np.ndarray:
    parts = [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for x in packed]
    return np.concatenate([np.empty(0, np.int64), *parts])


def _marked(table: pa.Table | pa.RecordBatch, target: str) -> np.ndarray:
    return np.array([bool(x) for x in table.column(target).to_pylist()], bool)


def _own(gram: np.ndarray, row: np.ndarray, n_grams: int) -> np.ndarray:
    """For each word: how often its own text holds the same n-gram."""
    _, at, n = np.unique(row * n_grams + gram, return_inverse=True, return_counts=True)
    return n[at]


def _totals(documents: DataFrame, text: str, target: str) -> tuple[int, ...]:
    """Words and texts with words of all documents, the same of target documents, and distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aimed = _marked(batch, target)
            for first, data, offsets in slices(batch.column(0)):
                word, row, _, _ = words(data, offsets)
                keys, at = np.unique(word, return_inverse=True)
                begins = np.diff(row, prepend=-1) != 0
                counts = [np.append(np.bincount(at, weights=w, minlength=len(keys)), w[begins].sum()).astype(np.int64)
                          for w in (np.ones(len(row)), aimed[first + row])]
                # the line without a word counts texts
                yield pa.RecordBatch.from_arrays([pa.array([*keys.view(np.int64).tolist(), None], pa.int64()), *map(pa.array, counts)],
                                                 ["word", "n", "aimed"])

    counted = (documents.select(text, target).mapInArrow(run, "word long, n long, aimed long")
               .groupBy("word").agg(F.sum("n").alias("n"), F.sum("aimed").alias("aimed")))
    sums = [F.sum(F.when(lines, F.col(c))) for c in ("n", "aimed") for lines in (F.col("word").isNotNull(), F.col("word").isNull())]
    return tuple(x or 0 for x in counted.agg(*sums, F.count("word")).first())


def _corpus_counts(blocks: DataFrame, text: str, target: str, n_ranges: int) -> DataFrame:
    """For each block and hash range: the corpus counts of the block's n-grams, in the order of their hashes."""

    def send(block: pa.Table) -> pa.Table:
        keys, word, pair, row = _grams(block.column(text))
        at, aimed = np.concatenate((word, pair)), np.tile(_marked(block, target)[row], 2)
        n, n_aimed = np.bincount(at, minlength=len(keys)), np.bincount(at[aimed], minlength=len(keys))
        of = (keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
        ends = np.searchsorted(of, np.arange(n_ranges + 1, dtype=np.uint64))
        filled = np.flatnonzero(np.diff(ends))
        parts = [slice(ends[i], ends[i + 1]) for i in filled]
        return pa.table({
            "range": pa.array(filled, pa.int32()), "_block": pa.array([block.column("_block")[0].as_py()] * len(filled), pa.int32()),
            "keys": pa.array([_pack(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
            "n": pa.array([_pack(n[p]) for p in parts], pa.binary()), "aimed": pa.array([_pack(n_aimed[p]) for p in parts], pa.binary())})

    def add_up(sent: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack([x]).view(np.uint64), dtype=np.uint64) for x in sent.column("keys").to_pylist()]
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        totals = [np.bincount(at, weights=_unpack(sent.column(c).to_pylist()))[at] for c in ("n", "aimed")]
        return pa.table({"range": sent.column("range"), "_block": sent.column("_block"),
                         **{c: pa.array([_pack(x) for x in np.split(t, ends)], pa.binary()) for c, t in zip(("n", "aimed"), totals)}})

    sent = blocks.groupBy("_block").applyInArrow(send, "range int, _block int, keys binary, n binary, aimed binary")
    return sent.groupBy("range").applyInArrow(add_up, "range int, _block int, n binary, aimed binary")


def score_likeness(documents: DataFrame, target: str, text: str = "text", share: float = 0.6) -> DataFrame:
    """``documents`` with ``n_tokens``, ``target_loss``, ``corpus_loss`` and ``score`` (nats a word).

    ``target`` is a boolean column that marks the documents to resemble (null: not marked).
    ``score`` is the mean of the words' loss differences, target minus corpus: the lower,
    the closer to the target. Words are separated by white space, A-Z lower-cased. ``share``
    is the weight of word pairs against single words. A text's own words count in neither
    model when it is scored; other copies of it do. Texts without words score 0; without
    target documents all words are equally likely under the target model. Columns named
    like a result are replaced.
    """
    documents = documents.drop("n_tokens", "target_loss", "corpus_loss", "score")
    n_words, n_texts, n_aimed, n_aimed_texts, vocabulary = _totals(documents, text, target)
    n_blocks = 1 + n_words // BLOCK_WORDS
    # all columns take part, so copies of one text are spread over the blocks
    hashed = [f.name for f in documents.schema.fields if "map<" not in f.dataType.simpleString()]
    blocks = documents.withColumn("_block", F.pmod(F.xxhash64(*hashed), F.lit(n_blocks)).cast("int")).repartition(2 * n_blocks, "_block")
    counts = _corpus_counts(blocks, text, target, n_blocks)
    documents_columns = documents.columns
    schema = StructType(documents.schema.fields + StructType.fromDDL(
        "n_tokens long, target_loss double, corpus_loss double, score double").fields)

    def score(rows: pa.Table) -> pa.Table:
        of_counts = rows.column("_range").is_valid()
        counted = rows.select(["_range", "_n", "_aimed"]).filter(of_counts).sort_by("_range")
        block = rows.select(documents_columns).filter(pc.invert(of_counts))
        _, word, pair, row = _grams(block.column(text))
        begins = np.diff(row, prepend=-1) != 0
        count = np.bincount(row, minlength=len(block))
        n_grams = 1 + max(word.max(initial=0), pair.max(initial=0))
        own_word, own_pair = _own(word, row, n_grams), _own(pair, row, n_grams)
        losses = []
        for name, total, texts, inside in (("_aimed", n_aimed, n_aimed_texts, _marked(block, target)[row]), ("_n", n_words, n_texts, True)):
            seen = _unpack(counted.column(name).to_pylist())
            alone, both = seen[word] - inside * own_word, seen[pair] - inside * own_pair
            context = np.where(begins, texts - np.int64(1) * inside, np.roll(alone, 1))
            losses.append(-np.log(share * both / np.maximum(context, 1) + (1 - share) * (alone + 1) / (total - inside * count[row] + vocabulary + 1)))
        aimed, corpus = losses
        mean = [np.bincount(row, weights=x, minlength=len(block)) / np.maximum(count, 1) for x in (aimed, corpus, aimed - corpus)]
        return pa.table([*block.columns, pa.array(count, pa.int64()), *map(pa.array, mean)], schema.names)

    # dealt out like the documents, which then stay where they are
    counts = counts.select("_block", *[F.col(c).alias(f"_{c}") for c in ("range", "n", "aimed")]).repartition(2 * n_blocks, "_block")
    return blocks.unionByName(counts, allowMissingColumns=True).groupBy("_block").applyInArrow(score, schema)
