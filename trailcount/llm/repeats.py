"""Byte strings that occur more than once in a corpus, found with sparse suffix arrays.

A full suffix array of a corpus is many times its size. But every string of ``length``
bytes holds an anchor: the place where its smallest hashed gram begins, which depends on
the string alone. So equal strings have equal anchors, and only the suffixes that begin
at anchors occurring more than once are gathered, each with the bytes before it. Each
task sorts its suffixes, takes the common prefixes of neighbours, and reads off the
prefix intervals with a stack: an interval holds all suffixes that share its prefix.
Within an interval the bytes to the left are compared too; where they begin to differ,
the repeat ends on that side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcount.llm.frames import sized
from trailcount.llm.text_arrays import mix, prefix_sums, slices, span_hash
from trailcount.storage import cut_lineage

GRAM = 32

#: Suffixes of one anchor handled together; more are taken block against block.
BLOCK_SUFFIXES = 4000

_PLACE = np.uint64((1 << 30) - 1)


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor places and hashes of all texts, and the prefix sums they came from."""
    sums, n = prefix_sums(data), len(data) - length + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64), sums
    begin = np.arange(len(data) - GRAM + 1)
    least = (span_hash(sums, begin, begin + GRAM) & ~_PLACE) | begin.astype(np.uint64)
    width, wanted = 1, length - GRAM + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[: width - wanted], least[wanted - width:])
    whole = np.ones(n, bool)  # strings that stay within one text
    for end in offsets[1:-1]:
        whole[max(0, end - length + 1): end] = False
    place = (least[whole] & _PLACE).astype(np.int64)
    if len(place):
        place = place[np.concatenate(([True], place[1:] != place[:-1]))]
    return place, span_hash(sums, place, place + GRAM), sums


def _places(length: int):
    """Every anchor of every text with a hash of its surroundings: all strings that hold it.

    Texts that a task meets more than twice add nothing new and are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[int, int] = {}
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, data, offsets in slices(batch.column(1)):
                place, hashes, sums = _anchors(data, offsets, length)
                row = np.searchsorted(offsets, place, "right") - 1
                new = np.zeros(len(offsets) - 1, bool)
                for i, key in enumerate(keys[first: first + len(new)].tolist()):
                    met[key] = met.get(key, 0) + 1
                    new[i] = met[key] <= 2
                place, hashes, row = place[new[row]], hashes[new[row]], row[new[row]]
                begin = offsets[row]
                start = np.maximum(place - (length - GRAM), begin)
                end = np.minimum(place + length, offsets[row + 1])
                around = mix(span_hash(sums, start, end) + (place - start).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (hashes.view(np.int64), around.view(np.int64), keys[first + row], place - begin, start - begin, end - begin)],
                    ["anchor", "around", "text_key", "at", "start", "end"])

    return run


def _suffixes(length: int):
    """The suffixes at the wanted places, and what stands before them, read backwards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for key, text, wanted in zip(*(batch.column(i) for i in range(3))):
                if key.as_py() in met:
                    continue
                met.add(key.as_py())
                raw = text.as_buffer().to_pybytes()
                anchor, at, n = (wanted.values.field(i) for i in range(3))
                places = at.to_pylist()
                yield pa.RecordBatch.from_arrays([
                    anchor, n, pa.array([key.as_py()] * len(at), pa.int64()), at, pa.array([raw[i: i + length] for i in places], pa.binary()),
                    pa.array([raw[max(0, i - length + GRAM): i][::-1] for i in places], pa.binary())],
                    ["anchor", "n", "text_key", "at", "right", "left"])

    return run


def _matrix(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    size = np.fromiter(map(len, rows), np.int64, len(rows))
    width = max(1, int(size.max()))
    return np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), np.uint8).reshape(len(rows), width), size


def _common(rows: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of rows ``a`` and ``b``."""
    out = np.minimum(size[a], size[b])
    for i in range(0, len(a), 4096):
        differ = rows[a[i: i + 4096]] != rows[b[i: i + 4096]]
        first = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
        out[i: i + 4096] = np.minimum(out[i: i + 4096], first)
    return out


def _repeats(group: np.ndarray, right: list[bytes], left: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far the repeats through each anchor reach to the left and to the right (0, 0: none).

    Rows are sorted by group and right side: a suffix array. Its intervals are found by a
    stack over neighbours' common prefixes. In an interval, a suffix has its longest left
    match next to it when the interval is ordered by the left sides.
    """
    n = len(right)
    rows, size = _matrix(right)
    prefix = np.zeros(n + 1, np.int64)
    prefix[1:n] = np.where(group[1:] == group[:-1], _common(rows, size, np.arange(n - 1), np.arange(1, n)), 0)
    by_left = np.empty(n, np.int64)
    by_left[sorted(range(n), key=left.__getitem__)] = np.arange(n)
    first, second, depth = [], [], []
    stack = [(0, 0)]
    for i, now in enumerate(prefix[1:].tolist(), 1):
        begin = i - 1
        while now < stack[-1][0]:
            deep, begin = stack.pop()
            if i - begin == 2:
                first.append(np.array([begin]))
                second.append(np.array([begin + 1]))
            else:
                own = begin + np.argsort(by_left[begin:i])
                first.append(own[:-1])
                second.append(own[1:])
            depth.append(np.full(len(first[-1]), deep))
        if now > stack[-1][0]:
            stack.append((now, begin))
    to_left, to_right = np.zeros(n, np.int64), np.zeros(n, np.int64)
    if first:
        a, b, deep = np.concatenate(first), np.concatenate(second), np.concatenate(depth)
        back = _common(*_matrix(left), a, b)
        long = back + deep >= length
        for x in (a[long], b[long]):
            np.maximum.at(to_left, x, back[long])
            np.maximum.at(to_right, x, deep[long])
    return to_left, to_right


def _scan(length: int):
    def spans(rows: list[tuple]) -> pa.RecordBatch:
        group = np.cumsum([0, *(a[:2] != b[:2] for a, b in zip(rows, rows[1:]))])
        to_left, to_right = _repeats(group, [r[4] for r in rows], [r[5] for r in rows], length)
        at = np.array([r[3] for r in rows])
        hit = np.flatnonzero(to_right)
        keys = np.array([r[2] for r in rows], np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[hit], (at - to_left)[hit], (at + to_right)[hit])],
                                          ["text_key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            for r in zip(*(c.to_pylist() for c in batch.columns)):
                if len(waiting) >= BLOCK_SUFFIXES and r[:2] != waiting[-1][:2]:
                    yield spans(waiting)
                    waiting = []
                waiting.append(r)
        if waiting:
            yield spans(waiting)

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping and touching spans of each text."""
    for batch in batches:
        merged = []
        for own in batch.column(1):
            start, end = (own.values.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(start)
            start, end = start[order], np.maximum.accumulate(end[order])
            new = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
            merged.append([{"start": int(a), "end": int(b)} for a, b in zip(start[new], end[np.append(new[1:], len(end)) - 1])])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["_text_key", "_spans"])


def repeated_spans(documents: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """``documents`` with ``repeats``: the byte spans covered by strings of ``length`` bytes that occur again.

    A string counts when it starts at any other place of any text, the same text included;
    overlaps count and strings never cross texts. Spans are sorted and do not touch, their
    ends are exclusive. Texts are taken as UTF-8; null, empty and shorter texts have none.
    Repeated rows are repeats of each other. Texts are told apart by a 64-bit hash.
    """
    documents = documents.drop("repeats")
    keyed = documents.select(F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_key"), F.col(text).alias("text"))
    long = keyed.where(F.octet_length("text") >= length)
    places = cut_lineage(long.mapInArrow(_places(length), "anchor long, around long, text_key long, at long, start long, end long"))
    kinds = places.groupBy("around").agg(F.count("*").alias("copies"), F.min("anchor").alias("anchor"), F.min(F.struct("text_key", "at")).alias("one"))
    # equal surroundings are repeats from end to end; one of them stands for all in the suffix arrays
    whole = places.join(kinds.where("copies > 1").select("around"), "around", "left_semi").select("text_key", "start", "end")
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    wanted = sized(kinds.join(shared, "anchor").groupBy("one.text_key").agg(F.collect_list(F.struct("anchor", "one.at", "n")).alias("wanted")))
    suffixes = (long.join(wanted, "text_key").select("text_key", "text", "wanted")
                .mapInArrow(_suffixes(length), "anchor long, n long, text_key long, at long, right binary, left binary"))
    blocks = F.ceil(F.col("n") / BLOCK_SUFFIXES).cast("int")
    own = F.pmod(F.xxhash64("text_key", "at"), blocks)
    # a suffix meets every block of its anchor once; nearly all anchors are one block
    found = (
        suffixes.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("anchor", (F.greatest("_own", "_other") * 100_000 + F.least("_own", "_other")).alias("pair"), "text_key", "at", "right", "left")
        .repartition("anchor", "pair").sortWithinPartitions("anchor", "pair", "right")
        .mapInArrow(_scan(length), "text_key long, start long, end long").union(whole))
    merged = sized(found.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
                   .mapInArrow(_merge, "_text_key long, _spans array<struct<start: long, end: long>>"))
    return (documents.withColumn("_key", F.xxhash64(F.coalesce(F.col(text), F.lit("")))).join(merged, F.col("_key") == F.col("_text_key"), "left")
            .select(*documents.columns, F.coalesce("_spans", F.array().cast("array<struct<start: long, end: long>>")).alias("repeats")))


def kept_bytes(text: str = "text", spans: str = "repeats") -> Column:
    """The bytes of a text outside its spans, joined."""
    return F.expr(f"""case when size({spans}) = 0 then cast(coalesce({text}, '') as binary) else aggregate(
        zip_with(concat(array(0L), transform({spans}, x -> x.end)), concat(transform({spans}, x -> x.start), array(cast(octet_length({text}) as long))),
                 (a, b) -> substring(cast({text} as binary), cast(a + 1 as int), cast(b - a as int))),
        cast('' as binary), (done, x) -> concat(done, x)) end""")
