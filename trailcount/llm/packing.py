"""Documents into training sequences of a fixed token budget with little padding.

Planning works on the histogram of piece lengths: best-fit over counts, so it costs the
same for a thousand pieces and for a trillion. Pieces then take the planned places by
their rank among pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailcount.llm.frames import running_start
from trailcount.llm.text_arrays import slices
from trailcount.storage import cut_lineage

#: Distinct words whose token ids a task remembers before it starts anew.
REMEMBERED_WORDS = 500_000

#: New words encoded in one call, with ``MARK`` between them: a call costs more than a word.
WORDS_A_CALL = 200
MARK = "\u266a"


class _WordIds(dict):
    """Token ids (little-endian, 4 bytes each) of white-space separated chunks of text.

    Right for vocabularies that drop white space: their tokens never cross it.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, chunks: Iterable[bytes]) -> None:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = [x for x in set(chunks) if x not in self]
        groups = [new[i: i + WORDS_A_CALL] for i in range(0, len(new), WORDS_A_CALL)]
        alone = []
        for group, ids in zip(groups, self._encode([f" {MARK} ".encode().join(g).decode("utf-8", "replace") for g in groups])):
            cuts = np.flatnonzero(ids == self.mark) if self.mark is not None else ()
            if len(cuts) != len(group) - 1:  # a word holds the mark itself
                alone += group
                continue
            raw, ends = ids.tobytes(), [*(4 * cuts).tolist(), 4 * len(ids)]
            self.update(zip(group, (raw[a:b] for a, b in zip([0, *(x + 4 for x in ends[:-1])], ends))))
        for chunk, ids in zip(alone, self._encode([x.decode("utf-8", "replace") for x in alone])):
            self[chunk] = ids.tobytes()


@cache
def _word_ids(vocabulary: str) -> _WordIds:
    """One table per worker process, so later tasks start with the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return _WordIds(vocabulary)


def token_pieces(documents: DataFrame, vocabulary: str, text: str = "text", budget: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: its other columns, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its token ids and ``end_id``; only one longer than ``budget`` is cut, into
    pieces of ``budget`` tokens and a last one. ``vocabulary`` is a file of the tokenizers
    library whose tokens do not span white space. A null or empty text is just ``end_id``.
    """
    carried = documents.drop("piece", "start", "length", "ids_crc32", text)
    schema = StructType(carried.schema.fields + StructType.fromDDL(
        "piece int, start long, length long, ids_crc32 long").fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = _word_ids(vocabulary), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for first, data, offsets in slices(batch.column(batch.num_columns - 1)):
                raw = data.tobytes()
                chunks = [raw[a:b].split() for a, b in zip(offsets[:-1], offsets[1:])]
                known.learn(chain.from_iterable(chunks))
                for i, own in enumerate(chunks):
                    ids = b"".join(map(known.__getitem__, own)) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * budget)):
                        own = ids[at: at + 4 * budget]
                        rows.append(first + i)
                        pieces.append(piece)
                        starts.append(at // 4)
                        lengths.append(len(own) // 4)
                        sums.append(zlib.crc32(own))
            kept = batch.select(range(batch.num_columns - 1)).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                schema.names)

    return documents.select(*carried.columns, F.col(text)).mapInArrow(cut, schema)


def plan_places(histogram: dict[int, int], budget: int) -> np.ndarray:
    """Best-fit decreasing over counts.

    Rows of the result are (length, first rank, first sequence, offset): pieces of that
    length from that rank on take the same offset in consecutive sequences, until the
    length's next row. Sequences in the same state are handled as one range, so the work
    depends on the number of distinct lengths alone.
    """
    plan, room, open_rooms, sequences = [], {}, [], 0

    def leave(left: int, first: int, count: int) -> None:
        if left and count:
            if left not in room:
                insort(open_rooms, left)
            room.setdefault(left, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, waiting = 0, histogram[length]
        while waiting:
            at = bisect_left(open_rooms, length)
            if at < len(open_rooms):
                left = open_rooms[at]
                first, count = room[left].pop()
                if not room[left]:
                    del room[left], open_rooms[at]
                taken = min(count, waiting)
                leave(left, first + taken, count - taken)
                plan.append((length, rank, first, budget - left))
                leave(left - length, first, taken)
                rank, waiting = rank + taken, waiting - taken
                continue
            fits = budget // length
            count, over = divmod(waiting, fits)
            for n, each in ((count, fits), (1, over)):
                if n and each:
                    for k in range(each):
                        plan.append((length, rank, sequences, k * length))
                        rank += n
                    leave(budget - each * length, sequences, n)
                    sequences += n
            waiting = 0
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, length: str = "length", budget: int = 4096, cell_rows: int = 200_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence exceeds ``budget`` tokens or has gaps.

    Lengths must lie between 1 and ``budget``. Ranks within a length are counted in cells
    of about ``cell_rows`` rows, so a length that most pieces share is still spread over
    tasks. Equal rows take places of their own. An empty table gives an empty result.
    """
    kept = cut_lineage(pieces.drop("sequence_id", "offset"))
    histogram = {r[0]: r[1] for r in kept.groupBy(length).count().collect()}
    plan = plan_places(histogram, budget)
    first_at = {n: int(i) for n, i in zip(*np.unique(plan[:, 0], return_index=True))}
    cells = max(1, -(-sum(histogram.values()) // cell_rows))
    placed = (kept.withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_cell", F.pmod("_row", F.lit(cells))))
    before = running_start(placed.withColumn("_one", F.lit(1)), [length], ["_cell"], {"_before": "_one"})
    ranked = (placed.join(before, [length, "_cell"])
              .withColumn("_rank", F.row_number().over(Window.partitionBy(length, "_cell").orderBy("_row")) - 1 + F.col("_before"))
              .select(*kept.columns, F.col("_rank").cast("long")))
    schema = StructType(kept.schema.fields + StructType.fromDDL("sequence_id long, offset long").fields)
    length_at = kept.columns.index(length)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(length_at).to_numpy(zero_copy_only=False).astype(np.int64)
            ranks = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            at = np.empty(len(lengths), np.int64)
            for n in np.unique(lengths):
                own, start = lengths == n, first_at[int(n)]
                stop = int(np.searchsorted(plan[:, 0], n, "right"))
                at[own] = start + np.searchsorted(plan[start:stop, 1], ranks[own], "right") - 1
            rows = batch.select(range(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(plan[at, 2] + ranks - plan[at, 1]), pa.array(plan[at, 3])], schema.names)

    return ranked.mapInArrow(take, schema)
