"""Toxic spans and document scores from a linear-chain conditional random field.

Labels name documents, not words. Words of the labelled sample are tagged first: a word,
or its beginning, counts as offending when toxic documents use it in far more different
surroundings than chance allows (copies of one text share their surroundings and so count
once). The chain learns from these tags how strong the evidence of a word must be and how
tags follow each other. Its forward-backward marginals give spans and document scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailcount.llm.text_arrays import LETTERS, mix, prefix_sums, slices, span_hash, words

#: Bytes of a word's beginning that are looked at besides the whole word (0).
BEGINNINGS = (0, 4, 5, 6, 7)


@dataclass
class Chain:
    """Known word features with their evidence, and the chain's weights."""

    features: np.ndarray
    evidence: np.ndarray
    strength: float = 1.0
    bias: float = -4.0
    stay: float = 0.0

    def emissions(self, evidence: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(self.bias + self.strength * evidence, -30, 30))

    def step(self) -> np.ndarray:
        return np.array([[1.0, 1.0], [1.0, np.exp(self.stay)]])


def _features(data: np.ndarray, offsets: np.ndarray):
    """Word rows and spans, and one array of feature hashes per beginning (0: word too short)."""
    _, row, start, end = words(data, offsets, LETTERS)
    sums = prefix_sums(data, lower=True)
    kinds = [span_hash(sums, start, end)]
    for n in BEGINNINGS[1:]:
        kinds.append(np.where(end - start > n, span_hash(sums, start, np.minimum(start + n, end)) + np.uint64(n), np.uint64(0)))
    return row, start, end, kinds


def _evidence(chain: Chain, kinds: list[np.ndarray]) -> np.ndarray:
    best = np.zeros(len(kinds[0]))
    if len(chain.features):
        for kind in kinds:
            at = np.minimum(np.searchsorted(chain.features, kind), len(chain.features) - 1)
            best = np.maximum(best, np.where(chain.features[at] == kind, chain.evidence[at], 0))
    return best


def _marginals(chain: Chain, places: np.ndarray, evidence: np.ndarray, n: int) -> np.ndarray:
    """Probability of the toxic tag at words with evidence; runs of other words are one matrix power."""
    plain = chain.step() * np.array([1.0, chain.emissions(np.zeros(1))[0]])
    plain /= np.abs(np.linalg.eigvals(plain)).max()
    power = lambda k: np.linalg.matrix_power(plain, int(k))
    own = [chain.step() * np.array([1.0, e]) for e in chain.emissions(evidence)]
    forward, state, last = [], np.array([1.0, 0.0]), -1
    for place, m in zip(places, own):
        state = state @ power(place - last - 1) @ m
        state, last = state / state.sum(), place
        forward.append(state)
    out, back, last = np.empty(len(places)), np.ones(2), n
    for i in range(len(places) - 1, -1, -1):
        back = power(last - places[i] - 1) @ back
        both = forward[i] * back
        out[i] = both[1] / both.sum()
        back, last = own[i] @ back, places[i]
        back /= back.sum()
    return out


def fit_chain(texts: list[str], toxic: list[int], rounds: int = 40) -> Chain:
    """Learn features and weights from labelled texts; without toxic ones nothing is ever toxic."""
    labels = np.array(toxic, bool)
    column, known = pa.array(texts, pa.large_string()), {}
    for k in range(len(BEGINNINGS)):
        # one kind of feature at a time, so memory holds three numbers a word
        parts = [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, bool))]
        for first, data, offsets in slices(column):
            row, _, _, kinds = _features(data, offsets)
            near = kinds[0]
            parts.append((kinds[k], mix(np.roll(near, 1) + np.uint64(3) * np.roll(near, -1)), labels[first + row]))
        feature, around, bad = map(np.concatenate, zip(*parts))
        del parts
        _, once = np.unique(mix(feature + np.uint64(7) * around), return_index=True)
        once = once[feature[once] != 0]
        values, at = np.unique(feature[once], return_inverse=True)
        hits = np.bincount(at, weights=bad[once], minlength=len(values))
        total = np.bincount(at, minlength=len(values))
        share = max(bad[once].mean(), 1e-9) if len(once) else 0.5
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.nan_to_num(hits * np.log(hits / total / share)) + np.nan_to_num((total - hits) * np.log((1 - hits / total) / (1 - share)))
        # more than chance would give the best of so many features, and mostly toxic
        sure = (hits > 0.8 * total) & (gain > np.log(len(values) + 1) + 6) if len(values) else np.zeros(0, bool)
        known |= dict(zip(values[sure].tolist(), np.log((hits + 0.5) / (total - hits + 0.5))[sure].tolist()))
    features = np.array(sorted(known), np.uint64)
    chain = Chain(features, np.array([known[f] for f in features.tolist()]))
    sequences = []
    for first, data, offsets in slices(column):
        row, _, _, kinds = _features(data, offsets)
        evidence = _evidence(chain, kinds)
        marked, begin = np.flatnonzero(evidence), np.searchsorted(row, np.arange(len(offsets)))
        for r in np.unique(row[marked]):
            own = marked[np.searchsorted(marked, begin[r]): np.searchsorted(marked, begin[r + 1])]
            sequences.append((own - begin[r], evidence[own], labels[first + r], int(begin[r + 1] - begin[r])))
    if any(bad for _, _, bad, _ in sequences):
        _learn_weights(chain, sequences, rounds)
    return chain


class _TaggedTexts:
    """Whole texts as their words with evidence and the number of other words between them.

    Texts are ordered by their number of such words, so the n-th ones of all texts that have
    so many lie side by side.
    """

    def __init__(self, sequences: list[tuple[np.ndarray, np.ndarray, bool, int]]):
        sequences = sorted(sequences, key=lambda s: -len(s[0]))
        sizes = np.array([len(places) for places, *_ in sequences])
        flat = lambda parts: np.concatenate([np.asarray(part, np.float64) for part in parts])
        turn = flat(np.arange(n) for n in sizes).astype(np.int64)
        order = np.argsort(turn, kind="stable")
        gaps = flat(np.diff(places, prepend=-1) - 1 for places, *_ in sequences)
        cuts = np.cumsum(np.bincount(turn))[:-1]
        self.gaps = np.split(gaps[order], cuts)
        self.evidence = np.split(flat(evidence for _, evidence, *_ in sequences)[order], cuts)
        self.rest = np.array([n - places[-1] - 1 for places, _, _, n in sequences], np.float64)
        tagged = [(places, evidence) for places, evidence, bad, _ in sequences if bad]
        #: Evidence, number and neighbours of the tagged words.
        self.observed = np.array([sum(e.sum() for _, e in tagged), sum(len(p) for p, _ in tagged), sum((np.diff(p) == 1).sum() for p, _ in tagged)])

    def log_total(self, weights: np.ndarray) -> np.ndarray:
        """Log of the summed weight of all tag sequences of all texts, per row (strength, bias, stay) of ``weights``."""
        strength, bias, stay = weights.T[..., None]
        plain, keep = np.exp(np.clip(bias, -30, 30)), np.exp(stay)
        # k words without evidence are the k-th power of one 2 x 2 matrix, taken by its eigenvalues
        root = np.sqrt((1 - keep * plain) ** 2 + 4 * plain)
        top, low = (1 + keep * plain + root) / 2, (1 + keep * plain - root) / 2

        def skip(a, b, k):
            x, y, faded = a + b, plain * (a + keep * b), (low / top) ** k
            return ((x - low * a) + faded * (top * a - x)) / root, ((y - low * b) + faded * (top * b - y)) / root

        clean, toxic = np.ones((len(weights), len(self.rest))), np.zeros((len(weights), len(self.rest)))
        logs = np.zeros(len(weights))
        for gap, evidence in zip(self.gaps, self.evidence):
            n = len(gap)
            a, b = skip(clean[:, :n], toxic[:, :n], gap)
            a, b = a + b, (a + keep * b) * np.exp(np.clip(bias + strength * evidence, -30, 30))
            logs += np.log(a + b).sum(axis=1) + (np.log(top) * gap).sum(axis=1)
            clean[:, :n], toxic[:, :n] = a / (a + b), b / (a + b)
        a, b = skip(clean, toxic, self.rest)
        return logs + np.log(a + b).sum(axis=1) + (np.log(top) * self.rest).sum(axis=1)


def _learn_weights(chain: Chain, sequences: list[tuple[np.ndarray, np.ndarray, bool, int]], rounds: int) -> None:
    """The weights that make the tags of all texts likeliest, less a small penalty on large weights.

    The likelihood has one peak, which damped Newton steps over its three weights climb.
    """
    texts, step = _TaggedTexts(sequences), 1e-3
    worth = lambda weights: (weights @ texts.observed - texts.log_total(weights)) / texts.observed[1] - 0.005 * (weights ** 2).sum(axis=1)
    sides = step * np.array([[x, y, z] for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)], np.float64)
    near = lambda *at: 13 + sum(s * {0: 9, 1: 3, 2: 1}[i] for i, s in at)
    weights = np.array([chain.strength, chain.bias, chain.stay])
    for _ in range(rounds):
        value = worth(weights + sides)
        slope = np.array([value[near((i, 1))] - value[near((i, -1))] for i in range(3)]) / (2 * step)
        bend = np.array([[value[near((i, 1))] - 2 * value[13] + value[near((i, -1))] if i == j else
                          (value[near((i, 1), (j, 1))] - value[near((i, 1), (j, -1))] - value[near((i, -1), (j, 1))] + value[near((i, -1), (j, -1))]) / 4
                          for j in range(3)] for i in range(3)]) / step ** 2
        way = np.linalg.solve(np.eye(3) * 1e-3 - bend, slope)
        tries = weights + way * (0.5 ** np.arange(12))[:, None]
        reached = worth(tries)
        best = int(reached.argmax())
        if not reached[best] > value[13] + 1e-9:
            break
        weights = tries[best]
    chain.strength, chain.bias, chain.stay = map(float, weights)


def labelled_sample(documents: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, rows: int) -> tuple[list[str], list[int]]:
    """Up to ``rows`` toxic and twice as many other labelled texts, picked by a hash of their id."""
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).dropna()
    picked = known.where("_label = 1").orderBy(F.xxhash64("_id")).limit(rows).union(
        known.where("_label = 0").orderBy(F.xxhash64("_id")).limit(2 * rows))
    found = (documents.join(F.broadcast(picked), F.col(doc_id) == F.col("_id")).where(F.col(text).isNotNull())
             .select(F.col(text).alias("t"), F.col("_label").alias("l")).limit(3 * rows).toArrow().to_pydict())
    return found["t"], found["l"]


def score_toxicity(documents: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``offences``: byte spans tagged as toxic, with their probability.

    The score is the chance that at least one word with evidence is toxic. Texts without
    such words, null and empty ones too, score 0. Columns named like a result are replaced.
    """
    documents = documents.drop("score", "offences")
    at = documents.columns.index(text)
    schema = StructType(documents.schema.fields + StructType.fromDDL(
        "score double, offences array<struct<first_byte: long, end_byte: long, probability: double>>").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(at)):
                n = len(offsets) - 1
                row, start, end, kinds = _features(data, offsets)
                evidence = _evidence(chain, kinds)
                begin = np.searchsorted(row, np.arange(n + 1))
                scores, spans = np.zeros(n), [[] for _ in range(n)]
                marked = np.flatnonzero(evidence)
                for r in np.unique(row[marked]):
                    own = marked[np.searchsorted(marked, begin[r]): np.searchsorted(marked, begin[r + 1])]
                    p = _marginals(chain, own - begin[r], evidence[own], int(begin[r + 1] - begin[r]))
                    scores[r] = 1 - np.prod(1 - p)
                    spans[r] = [{"first_byte": int(start[w] - offsets[r]), "end_byte": int(end[w] - offsets[r]), "probability": float(q)}
                                for w, q in zip(own, p) if q >= 0.5]
                rows = batch.slice(first, n)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores), pa.array(spans, schema_arrow)], schema.names)

    schema_arrow = pa.list_(pa.struct([("first_byte", pa.int64()), ("end_byte", pa.int64()), ("probability", pa.float64())]))
    return documents.mapInArrow(run, schema)
