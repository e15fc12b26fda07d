"""Benchmark passages inside corpus documents: a prefix-filtered set join.

An item is cut into windows of consecutive words. A window can only occur in a document
that holds its rarest words, so documents are searched for those few words alone; what
they hit is checked against the length and place of the whole window and then word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailcount.llm.text_arrays import LETTERS, slices, words
from trailcount.storage import cut_lineage

#: Benchmark windows held by a task at a time (about 100 bytes each); more are taken in blocks.
BLOCK_WINDOWS = 500_000


class Windows:
    """Item windows with their necessary word: the rarest one, which a document must hold."""

    def __init__(self, items: list[tuple[str, str]], size: int, counts: dict[int, int] | None = None):
        column = pa.array([text for _, text in items], pa.large_string())
        self.item, rows = [], []
        for first, data, offsets in slices(column):
            word, row, _, _ = words(data, offsets, LETTERS)
            for i in range(len(offsets) - 1):
                own = word[row == i]
                for start in range(max(1, len(own) - size + 1)) if len(own) else ():
                    rows.append(own[start: start + size])
                    self.item.append(items[first + i][0])
        self.vocabulary = np.unique(np.concatenate(rows)) if rows else np.empty(0, np.uint64)
        if counts is not None:
            keys = np.fromiter(counts, np.uint64, len(counts))
            order = np.argsort(keys)
            keys, seen = keys[order], np.fromiter(counts.values(), np.int64, len(counts))[order]
            # a word that no document holds makes its window impossible
            self.by_word: dict[int, list[tuple[int, np.ndarray, str]]] = {}
            for window, item in zip(rows, self.item):
                at = np.minimum(np.searchsorted(keys, window), max(0, len(keys) - 1))
                found = keys[at] == window if len(keys) else np.zeros(len(window), bool)
                if found.all():
                    place = int(np.argmin(seen[at]))
                    self.by_word.setdefault(int(window[place]), []).append((place, window, item))
            self.needed = np.array(sorted(self.by_word), np.uint64)


def _member(sorted_values: np.ndarray, x: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(x), bool)
    return sorted_values[np.minimum(np.searchsorted(sorted_values, x), len(sorted_values) - 1)] == x


def _count_words(documents: DataFrame, text: str, vocabulary: np.ndarray) -> dict[int, int]:
    """How often the corpus uses each benchmark word; one row per word comes back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                word = words(data, offsets, LETTERS)[0]
                seen += np.bincount(np.searchsorted(vocabulary, word[_member(vocabulary, word)]), minlength=len(vocabulary))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary[some].view(np.int64)), pa.array(seen[some])], ["word", "n"])

    counted = documents.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {w % 2**64: n for w, n in counted.collect()}


def _search(block: Windows, text_at: int):
    """Per document: word count, hit stretches (first word, end word) and items found."""

    def hits(word: np.ndarray, row: np.ndarray, n_rows: int):
        counts = np.bincount(row, minlength=n_rows)
        first = np.concatenate(([0], np.cumsum(counts)))
        spans: list[list[tuple[int, int]]] = [[] for _ in range(n_rows)]
        found: list[set[str]] = [set() for _ in range(n_rows)]
        for at in np.flatnonzero(_member(block.needed, word)).tolist():
            r = row[at]
            for place, window, item in block.by_word[int(word[at])]:
                start = at - place
                if start >= first[r] and start + len(window) <= first[r + 1] and np.array_equal(word[start: start + len(window)], window):
                    spans[r].append((int(start - first[r]), int(start - first[r] + len(window))))
                    found[r].add(item)
        return counts, spans, found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, data, offsets in slices(batch.column(text_at)):
                n = len(offsets) - 1
                word, row, start, end = words(data, offsets, LETTERS)
                counts, spans, found = hits(word, row, n)
                first = np.concatenate(([0], np.cumsum(counts)))
                merged = []
                for r, own in enumerate(spans):
                    joined: list[list[int]] = []
                    for a, b in sorted(own):
                        if joined and a <= joined[-1][1]:
                            joined[-1][1] = max(joined[-1][1], b)
                        else:
                            joined.append([a, b])
                    merged.append([{"first_word": a, "end_word": b,
                                    "first_byte": int(start[first[r] + a] - offsets[r]),
                                    "end_byte": int(end[first[r] + b - 1] - offsets[r])} for a, b in joined])
                rows = batch.slice(begin, n)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(counts, pa.int64()), pa.array(merged, _SPANS),
                     pa.array([sorted(x) for x in found], pa.list_(pa.string()))],
                    [*rows.schema.names, "n_words", "hits", "item_ids"])

    return run


_SPANS = pa.list_(pa.struct([(x, pa.int64()) for x in ("first_word", "end_word", "first_byte", "end_byte")]))
_HITS = ("n_words long, hits array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>, "
         "item_ids array<string>")


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = 10) -> DataFrame:
    """``documents`` with ``n_words``, ``hits`` (stretches covered by benchmark windows) and ``item_ids``.

    Words are runs of letters, digits and non-ASCII bytes, A-Z lower-cased. A window is
    ``window`` consecutive words of an item; an item of fewer words is one window, an item
    without words is none. A null text has no words and no hits; null items are ignored,
    items with one id count as one. Columns of ``documents`` named like a result column are
    replaced. Benchmarks are small beside a corpus: their windows travel to the tasks in
    blocks of at most ``BLOCK_WINDOWS``, one pass over the documents each.
    """
    documents = documents.drop("n_words", "hits", "item_ids")
    schema = StructType(documents.schema.fields + StructType.fromDDL(_HITS).fields)
    items = benchmark.select(F.col(item_id).cast("string"), F.col(item_text).cast("string")).dropna()
    at = documents.columns.index(text)
    found = []
    for block in _blocks(items, window):
        counts = _count_words(documents, text, Windows(block, window).vocabulary)
        found.append(documents.mapInArrow(_search(Windows(block, window, counts), at), schema))
    if len(found) == 1:
        return found[0]
    # several blocks: only documents with hits meet again, by the text they belong to
    key = F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_key")
    parts = reduce(DataFrame.unionByName, [x.where(F.size("item_ids") > 0).select(key, "hits", "item_ids") for x in found])
    merged = cut_lineage(parts.groupBy("_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("hits")))).alias("_hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("_items")))
    joined = found[0].withColumn("_key", key).join(merged, "_key", "left")
    return joined.select(*documents.columns, "n_words", F.coalesce(_union("_hits"), "hits").alias("hits"),
                         F.coalesce("_items", "item_ids").alias("item_ids"))


def _union(spans: str):
    """Merge overlapping or touching stretches of a sorted array."""
    return F.expr(f"""aggregate({spans}, cast(array() as array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>),
        (done, x) -> case when size(done) > 0 and x.first_word <= element_at(done, -1).end_word
            then concat(slice(done, 1, size(done) - 1), array(named_struct('first_word', element_at(done, -1).first_word,
                'end_word', greatest(element_at(done, -1).end_word, x.end_word), 'first_byte', element_at(done, -1).first_byte,
                'end_byte', greatest(element_at(done, -1).end_byte, x.end_byte))))
            else concat(done, array(x)) end)""")


def _blocks(items: DataFrame, window: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in blocks of a bounded number of windows; one empty block for an empty table."""
    block, size, any_block = [], 0, False
    for item, text in items.toLocalIterator():
        n = max(1, len(text) // 2 - window)
        if block and size + n > BLOCK_WINDOWS:
            yield block
            block, size, any_block = [], 0, True
        block.append((item, text))
        size += n
    if block or not any_block:
        yield block


def without_hits(found: DataFrame, text: str = "text") -> DataFrame:
    """Documents of ``benchmark_hits`` that hold no benchmark passage, without its columns."""
    return found.where(F.size("item_ids") == 0).drop("n_words", "hits", "item_ids")
