"""Stretches of words that repeat with a fixed period, such as looping output or pasted lines.

A run is found from its Lyndon root. Positions are grouped by their longest Lyndon word, the
first phase of Baier's suffix sorting, once for an order of the words and once for its
reverse; one of the two always holds the root of a run. A root is then extended to both sides
as far as words one period apart agree. Most text holds no run, so stretches in which none can
lie are ruled out beforehand: inside a run every five words come again one period away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailcount.llm.text_arrays import mix, runs, slices, windows, words

#: Least length of a run in words, and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words in a row that come again one period away, anywhere in a run of that length.
GRAM = 5


def lyndon_lengths(word: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of ``word`` (numbers from 0).

    Groups are visited from the highest down. A member's predecessor is the nearest place
    before it in a group not visited yet; that place's Lyndon word swallows the member's, and
    places that swallow equally often leave their group for a new one just above it.
    """
    n, kinds = len(word), max(word, default=-1) + 1
    group, members = list(word), [[] for _ in range(kinds)]
    for place, kind in enumerate(word):
        members[kind].append(place)
    length, lower, upper = [1] * kinds, list(range(-1, kinds - 1)), list(range(1, kinds + 1))
    lower.append(kinds - 1)  # a group above all others, so that every group has an upper neighbour
    upper.append(-1)
    length.append(0)
    members.append([])
    open_before = list(range(n + 1))  # place + 1 -> nearest unvisited place + 1; 0 stands for none
    now = kinds - 1
    while now >= 0:
        inside = [place for place in members[now] if group[place] == now]
        for place in inside:
            open_before[place + 1] = place
        swallowed: dict[int, int] = {}
        for place in inside:
            at = place
            while open_before[at] != at:
                open_before[at] = open_before[open_before[at]]
                at = open_before[at]
            if at:
                swallowed[at - 1] = swallowed.get(at - 1, 0) + 1
        split: dict[tuple[int, int], list[int]] = {}
        for place, times in swallowed.items():
            split.setdefault((-times, group[place]), []).append(place)
        for (times, old), places in sorted(split.items()):
            new, above = len(length), upper[old]
            length.append(length[old] - times * length[now])
            members.append(places)
            lower.append(old)
            upper.append(above)
            upper[old] = lower[above] = new
            for place in places:
                group[place] = new
        now = lower[now]
    return [length[kind] for kind in group]


def _common(values: np.ndarray, a: int, b: int) -> int:
    """How many values agree from places ``a`` and ``b`` on."""
    at, step = 0, 16
    while True:
        left, right = values[a + at: a + at + step], values[b + at: b + at + step]
        size = min(len(left), len(right))
        differ = np.flatnonzero(left[:size] != right[:size])
        if len(differ):
            return at + int(differ[0])
        at += size
        if size < step:
            return at
        step *= 2


def find_runs(word: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of hashes, by start and period."""
    n, found = len(word), set()
    ranks = np.unique(word, return_inverse=True)[1]
    backward = ranks[::-1]
    for order in (ranks, ranks.max(initial=0) - ranks):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        place = np.flatnonzero(LEAST_PERIODS * period <= n)
        place = place[ranks[place] == ranks[np.minimum(place + period[place], n - 1)]]
        seen: dict[int, int] = {}
        for i, p in zip(place.tolist(), period[place].tolist()):
            if i + p < seen.get(p, 0):
                continue  # lies in the stretch found last for this period
            start, end = i - _common(backward, n - i, n - i - p), i + p + _common(ranks, i, i + p)
            seen[p] = end
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * p):
                found.add((start, end - start, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(word: np.ndarray, row: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges outside which no run can lie; each lies in one row."""
    gram, place = windows(word, row, GRAM)
    gram = mix(gram + row[place].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(gram, kind="stable")
    again = gram[order][1:] == gram[order][:-1]
    away = np.full(len(place) + 1, np.iinfo(np.int64).max)
    step = np.where(again, np.diff(place[order]), away[0])
    away[order[1:]] = step
    away[order[:-1]] = np.minimum(away[order[:-1]], step)
    away = away[:-1]
    place, away = place[away < len(word)], away[away < len(word)]
    while True:
        bounds = runs(place - np.arange(len(place)))
        sizes = np.diff(bounds)
        near = LEAST_PERIODS * away <= np.repeat(sizes, sizes) + GRAM - 1
        if near.all():
            return [(int(place[a]), int(place[b - 1]) + GRAM) for a, b in zip(bounds[:-1], bounds[1:]) if b > a]
        place, away = place[near], away[near]


def _joined(data: np.ndarray, offsets: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given words of every row, joined by one space."""
    edge = np.zeros(len(data) + 1, np.int8)
    edge[start] += 1
    edge[end] -= 1
    taken, text = np.cumsum(edge[:-1], dtype=np.int8).astype(bool), data.copy()
    between = end[:-1][row[1:] == row[:-1]]
    taken[between], text[between] = True, 32
    ends = np.concatenate(([0], np.cumsum(taken, dtype=np.int32)))[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(text[taken]))


def periodic_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed``.

    ``runs`` lists (start, length, period) in words, by start and period: stretches of at
    least six words and four periods that no neighbouring word continues, with their smallest
    period. ``collapsed`` is the text without what repeats: words of a run after its first
    period are dropped, the others joined by one space. Words are divided by ASCII white
    space. Null and empty texts have no runs and an empty ``collapsed``. Columns named like a
    result are replaced.
    """
    documents = documents.drop("runs", "collapsed")
    at = documents.columns.index(text)
    schema = StructType(documents.schema.fields + StructType.fromDDL(
        "runs array<struct<start: long, length: long, period: long>>, collapsed string").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(at)):
                word, row, start, end = words(data, offsets, lower=False)
                begin, found, kept = np.searchsorted(row, np.arange(len(offsets))), [], np.ones(len(word), bool)
                for a, b in _stretches(word, row):
                    for place, length, period in find_runs(word[a:b]):
                        found.append((row[a], a + place - begin[row[a]], length, period))
                        kept[a + place + period: a + place + length] = False
                found = np.array(found, np.int64).reshape(-1, 4)
                lists = np.searchsorted(found[:, 0], np.arange(len(offsets))).astype(np.int32)
                parts = pa.StructArray.from_arrays([pa.array(found[:, c]) for c in (1, 2, 3)], ["start", "length", "period"])
                rows = batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(pa.array(lists), parts), _joined(data, offsets, row[kept], start[kept], end[kept])],
                    schema.names)

    return documents.mapInArrow(run, schema)


def run_digests(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the number of runs, its longest run, and digests of all runs and of the collapsed text."""
    found = periodic_runs(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
