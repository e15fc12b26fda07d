"""Clusters compared with plain rounds over all vectors, on made-up vectors."""

import hashlib

import numpy as np

from trailcount.llm.centroids import cluster_vectors


def plain_clusters(rows, size, clusters=8, rounds=10):
    """Nearest centroid of every vector, every time."""
    kept = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    order = sorted(range(len(kept)), key=lambda r: hashlib.sha256(f"3:{kept[r][0]}".encode()).hexdigest())
    centres = [kept[r][1] for r in order[:clusters]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    place = lambda: [min(range(len(centres)), key=lambda c: (square(v, centres[c]), c)) for _, v in kept]
    for _ in range(rounds):
        at = place()
        for c in range(len(centres)):
            own = [v for (_, v), a in zip(kept, at) if a == c]
            if own:
                centres[c] = [sum(xs) // len(own) for xs in zip(*own)]
    return sorted((i, c, square(v, centres[c])) for (i, v), c in zip(kept, place())), centres


def check(spark, rows, size):
    found, centres = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string"), size=size)
    expected, plain = plain_clusters([r[:2] for r in rows], size)
    assert sorted(map(tuple, found.collect())) == expected
    assert centres.tolist() == plain


def test_clusters_equal_plain_rounds_with_odd_and_repeated_rows(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 4))
    rows = [(i, (middles[i % 6] + rng.normal(scale=0.6, size=4)).tolist(), "x") for i in range(400)]
    rows += [(1000 + i, [0.5, 0.5, 0.5, 0.5], None) for i in range(150)]
    rows += [(2000, None, "x"), (2001, [], "x"), (2002, [1.0, 2.0, 3.0], "x"), (2003, [1.0, None, 3.0, 4.0], "x"),
             (2004, [1.0, float("nan"), 3.0, 4.0], "x"), (2005, [1.0, float("inf"), 3.0, 4.0], "x")]
    check(spark, rows, 4)


def test_ties_and_fewer_vectors_than_clusters(spark):
    check(spark, [(i, [float(i % 3), 0.0], None) for i in range(30)], 2)
    check(spark, [(7, [1.0, 2.0], None), (8, [1.0, 2.0], None), (9, [-3.0, 0.25], None)], 2)


def test_no_vectors(spark):
    found, centres = cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>"), size=2)
    assert found.collect() == [] and len(centres) == 0
