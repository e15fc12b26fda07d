"""Clustering of vectors around centroids, with a heap of bounds per cluster.

Vectors lie in blocks of a few thousand. A block keeps one heap per cluster, ordered by how
much nearer a vector is to its centroid than to any other. When centroids move, a cluster's
drift says by how much that gap may have shrunk at most; only vectors whose gap is used up
are popped and measured again. Blocks stay in their partition, so rounds shuffle nothing but
sums per cluster, and a lost partition is computed again from the vectors and the centroids
of each round. All coordinates are integers, so results are exact however rows are dealt out.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcount.storage import cut_lineage

#: Vectors of one block at most.
BLOCK_ROWS = 8192
#: Largest coordinate; beyond it squared distances of 64 coordinates may leave 64 bits.
LARGEST = 1 << 27
#: Rounding of bounds: a gap is taken as smaller, a drift as larger by this share.
SLACK = 1e-12

def whole_numbers(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every coordinate."""
    scaled = np.floor(scale * values.astype(np.float64))
    if scaled.size and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a coordinate times {scale} exceeds {LARGEST}: squared distances would not fit 64 bits")
    return scaled.astype(np.int32)


def complete(vector: str, size: int) -> Column:
    """Whether a vector has ``size`` coordinates, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def _blocks(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Pack rows (id, vector) into blocks, in the order and partitions they come in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(first, BLOCK_ROWS)
                points = whole_numbers(rows.column(1).flatten().to_numpy(zero_copy_only=False), scale)
                ids = pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column(0))
                nothing = pa.nulls(1)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([points.tobytes()]), nothing.cast(pa.list_(pa.binary())), nothing.cast(pa.list_(pa.int64()))],
                    ["ids", "points", "heaps", "moved"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"ids array<{id_type}>, points binary, heaps array<binary>, moved array<long>")


def _squares(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    away = points.astype(np.int64) - centre
    return np.einsum("ij,ij->i", away, away)


def rescan(points: np.ndarray, heaps: list[list[tuple[float, int]]] | None, centres: np.ndarray, drift: np.ndarray):
    """Pop every vector whose gap is used up and push it to the heap of its nearest centroid.

    ``drift`` is what each cluster's gaps have lost since the start, so an entry's key (its
    gap plus the drift at its entry) is compared as it stands. Returns the heaps and, per
    cluster, the change of its number of vectors and of their sum.
    """
    if heaps is None:
        heaps, due, left = [[] for _ in centres], list(range(len(points))), None
    else:
        due, left = [], []
        for number, heap in enumerate(heaps):
            while heap and heap[0][0] <= drift[number]:
                due.append(int(heapq.heappop(heap)[1]))
                left.append(number)
    moved = np.zeros((len(centres), points.shape[1] + 1), np.int64)
    if due:
        chosen = points[due]
        squares = np.stack([_squares(chosen, centre) for centre in centres], axis=1)
        nearest = squares.argmin(axis=1)
        far = np.sqrt(np.sort(squares, axis=1)[:, :2].astype(np.float64))
        # a single centroid has no rival
        keys = far[:, 1] - far[:, 0] - SLACK * far.sum(axis=1) + drift[nearest] if len(centres) > 1 else np.full(len(due), np.inf)
        for number, key, row in zip(nearest.tolist(), keys.tolist(), due):
            heapq.heappush(heaps[number], (key, row))
        for number in range(len(centres)):
            for sign, there in ((1, nearest == number), (-1, np.equal(left, number) if left is not None else None)):
                if there is not None and there.any():
                    moved[number, 0] += sign * there.sum()
                    moved[number, 1:] += sign * chosen[there].sum(axis=0, dtype=np.int64)
    return heaps, moved


def _open(heaps: list[bytes]) -> list[list[tuple[float, int]]]:
    return [[(key, int(row)) for key, row in np.frombuffer(heap).reshape(-1, 2).tolist()] for heap in heaps]


def _round(blocks: DataFrame, centres: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Blocks with their vectors assigned anew; a block whose gaps all hold is passed on as it is."""
    size, nothing = centres.shape[1], [0] * (centres.size + len(centres))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, kept = batch.slice(row, 1), batch.column("heaps")[row].as_py()
                moved = nothing
                if kept is None or any(heap and np.frombuffer(heap, count=1)[0] <= d for heap, d in zip(kept, drift)):
                    points = np.frombuffer(batch.column("points")[row].as_buffer(), np.int32).reshape(-1, size)
                    heaps, changes = rescan(points, kept and _open(kept), centres, drift)
                    kept, moved = [np.array(heap, np.float64).tobytes() for heap in heaps], changes.ravel().tolist()
                yield pa.RecordBatch.from_arrays(
                    [*block.columns[:2], pa.array([kept], pa.list_(pa.binary())), pa.array([moved], pa.list_(pa.int64()))], block.schema.names)

    return blocks.mapInArrow(run, blocks.schema)


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 1024,
                    clusters: int = 8, rounds: int = 10, seed: str = "3") -> tuple[DataFrame, np.ndarray]:
    """(``vec_id``, ``cluster``, ``distance``) of every complete vector, and the final centroids.

    Coordinates become ``floor(scale * x)``. The first centroids are the vectors whose
    ``seed:id`` hashes lowest; each round assigns every vector to its nearest centroid (the
    smaller number on ties) and moves centroids to the rounded-down mean of their vectors;
    then vectors are assigned once more. ``distance`` is squared. Vectors that are null,
    of another size or not finite throughout are left out; repeated rows count each. With
    fewer vectors than ``clusters`` there are as many centroids as vectors.
    """
    rows = vectors.where(complete(vector, size)).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    order = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), F.col("vector")]
    first = [row.vector for row in rows.orderBy(*order).limit(clusters).collect()]
    id_type = vectors.schema[vec_id].dataType.simpleString()
    result = f"`{vec_id}` {id_type}, cluster int, distance long"
    if not first:
        return vectors.sparkSession.createDataFrame([], result), np.empty((0, size), np.int64)
    centres = whole_numbers(np.array(first), scale).astype(np.int64)
    blocks = _blocks(rows, size, scale)
    totals, drift = np.zeros((len(centres), size + 1), object), np.zeros(len(centres))
    for turn in range(rounds + 1):
        before, blocks = blocks, _round(blocks, centres, drift).persist()
        changes = (blocks.select(F.posexplode("moved").alias("at", "change"))
                   .groupBy("at").agg(F.sum(F.col("change").cast("decimal(20,0)")).alias("change"))).collect()
        before.unpersist()
        if turn == rounds:
            break
        for row in changes:
            totals[row.at // (size + 1), row.at % (size + 1)] += int(row.change)
        moved = centres.copy()
        for number, (count, *sums) in enumerate(totals.tolist()):
            if count:
                moved[number] = [total // count for total in sums]
        shift = np.sqrt(((moved - centres) ** 2).sum(axis=1).astype(np.float64))
        if not shift.any():
            break  # further rounds would repeat this assignment
        rivals = np.array([np.delete(shift, c).max(initial=0.0) for c in range(len(shift))])
        centres, drift = moved, drift + (shift + rivals) * (1 + SLACK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                points = np.frombuffer(batch.column("points")[row].as_buffer(), np.int32).reshape(-1, size)
                cluster, distance = np.empty(len(points), np.int32), np.empty(len(points), np.int64)
                for number, heap in enumerate(_open(batch.column("heaps")[row].as_py())):
                    own = [place for _, place in heap]
                    cluster[own], distance[own] = number, _squares(points[own], centres[number])
                yield pa.RecordBatch.from_arrays([batch.column("ids")[row].values, pa.array(cluster), pa.array(distance)],
                                                 [vec_id, "cluster", "distance"])

    placed = cut_lineage(blocks.mapInArrow(run, result))
    blocks.unpersist()
    return placed, centres
