"""The language of texts from a bidirectional gated recurrent network over bytes.

The network reads each word's bytes in both directions and gives every position a probability
per language; a document pools the positions of all its words. As it starts anew at each word,
a word met before is looked up instead of read again. It is trained in numpy, by
backpropagation through time, on words of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailcount.llm.text_arrays import prefix_sums, slices, span_hash, words

#: Labelled texts to learn from, per language (as many as expected from a draw by hash), and distinct words of them.
LEARNED_TEXTS, LEARNED_WORDS = 500, 300_000
#: Longer words are read in pieces of this many bytes.
PIECE = 24
#: Words whose result a task remembers.
REMEMBERED = 1 << 19

#: Bytes that belong to a word: ASCII letters and all of non-ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True
#: Capital ASCII letters are read as small ones.
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Two gated recurrent layers, one per direction, under one softmax for every position."""

    def __init__(self, languages: list[str], hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(hidden)).astype(np.float32)
        self.languages, self.hidden = languages, hidden
        #: Per direction: input by byte, recurrent weights and bias (reset, update and candidate side by side); then the softmax.
        self.weights = [draw(256, 3 * hidden), draw(hidden, 3 * hidden), np.zeros(3 * hidden, np.float32),
                        draw(256, 3 * hidden), draw(hidden, 3 * hidden), np.zeros(3 * hidden, np.float32),
                        draw(2 * hidden, len(languages)), np.zeros(len(languages), np.float32)]

    def _read(self, text: np.ndarray, layer: int, trace: list | None = None) -> np.ndarray:
        """States after each byte of ``text`` (position x word)."""
        by_byte, recurrent, bias = self.weights[3 * layer: 3 * layer + 3]
        n = self.hidden
        state, states = np.zeros((text.shape[1], n), np.float32), np.empty((*text.shape, n), np.float32)
        for t, byte in enumerate(text):
            given, back = by_byte[byte], state @ recurrent + bias
            gates = _sigmoid(given[:, : 2 * n] + back[:, : 2 * n])
            reset, update = gates[:, :n], gates[:, n:]
            candidate = np.tanh(given[:, 2 * n:] + reset * back[:, 2 * n:])
            if trace is not None:
                trace.append((state, reset, update, candidate, back[:, 2 * n:]))
            state = candidate + update * (state - candidate)
            states[t] = state
        return states

    def log_probabilities(self, text: np.ndarray, traces: tuple[list, list] = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """(position x word x language) for words of equal length, and the states behind them."""
        states = np.concatenate([self._read(text, 0, traces[0]), self._read(text[::-1], 1, traces[1])[::-1]], axis=2)
        scores = states @ self.weights[6] + self.weights[7]
        scores -= scores.max(axis=2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True)), states

    def gradients(self, text: np.ndarray, language: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all positions and its gradient for every weight."""
        traces = ([], [])
        logs, states = self.log_probabilities(text, traces)
        n, picked = self.hidden, (slice(None), np.arange(text.shape[1]), language)
        off = np.exp(logs)
        off[picked] -= 1
        off /= text.size
        to_states = off @ self.weights[6].T
        top = [np.einsum("tbi,tbj->ij", states, off), off.sum(axis=(0, 1))]
        layers = []
        for layer, (bytes_read, down) in enumerate([(text, to_states[..., :n]), (text[::-1], to_states[::-1, :, n:])]):
            recurrent = self.weights[3 * layer + 1]
            given, d_recurrent, d_bias = np.empty((*text.shape, 3 * n), np.float32), np.zeros_like(recurrent), np.zeros(3 * n, np.float32)
            later = np.zeros((text.shape[1], n), np.float32)
            for t in range(len(text) - 1, -1, -1):
                state, reset, update, candidate, back = traces[layer][t]
                total = down[t] + later
                inner = total * (1 - update) * (1 - candidate ** 2)
                given[t] = np.concatenate([inner * back * reset * (1 - reset), total * (state - candidate) * update * (1 - update), inner], axis=1)
                backward = given[t].copy()
                backward[:, 2 * n:] *= reset
                d_recurrent += state.T @ backward
                d_bias += backward.sum(axis=0)
                later = total * update + backward @ recurrent.T
            by_byte, order = np.zeros((256, 3 * n), np.float32), np.argsort(bytes_read, axis=None, kind="stable")
            values, first = np.unique(bytes_read.ravel()[order], return_index=True)
            by_byte[values] = np.add.reduceat(given.reshape(-1, 3 * n)[order], first)
            layers += [by_byte, d_recurrent, d_bias]
        return float(-logs[picked].mean()), layers + top

    def learn(self, pieces: list[bytes], language: np.ndarray, counts: np.ndarray, steps: int = 800, batch: int = 256, rate: float = 0.01,
              seed: int = 11) -> None:
        """Adam over batches of equally long words, drawn as often as they occur in their language."""
        rng, sizes = np.random.default_rng(seed), np.array([len(piece) for piece in pieces])
        share = counts / np.bincount(language, counts)[language]
        groups = []
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            text = SMALL[np.frombuffer(b"".join(pieces[i] for i in own), np.uint8)].reshape(-1, size).T
            groups.append((text, language[own], np.cumsum(share[own]), share[own].sum() * size))
        chance = np.array([group[3] for group in groups])
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step, at in enumerate(rng.choice(len(groups), steps, p=chance / chance.sum()), 1):
            text, known, reach, _ = groups[at]
            drawn = np.minimum(np.searchsorted(reach, rng.random(batch) * reach[-1], "right"), len(reach) - 1)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for weight, gradient, m, v in zip(self.weights, self.gradients(text[:, drawn], known[drawn])[1], first, second):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient ** 2 - v)
                weight -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)


def _pieces(data: np.ndarray, offsets: np.ndarray):
    """Words of every row, long ones in pieces: (hash, row number, first byte, length)."""
    _, row, start, end = words(data, offsets, WORD_BYTES)
    parts = -((start - end) // PIECE)
    place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    row, start, end = np.repeat(row, parts), np.repeat(start, parts) + place * PIECE, np.repeat(end, parts)
    end = np.minimum(end, start + PIECE)
    return span_hash(prefix_sums(data, lower=True), start, end), row, start, end - start


def labelled_words(documents: DataFrame, doc_id: str, text: str, lang: str, texts: int = LEARNED_TEXTS, limit: int = LEARNED_WORDS) -> DataFrame:
    """(lang, word, n): how often words occur in about ``texts`` texts of each language, up to ``limit`` rows.

    Texts and words are drawn by their hashes, so the draw does not depend on the order of rows.
    """
    known = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    share = known.groupBy("lang").agg((F.lit(texts) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit(17)), F.lit(1_000_000)) / 1_000_000
    drawn = known.join(F.broadcast(share), "lang").where(place < F.col("share")).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                hashed, row, start, size = _pieces(data, offsets)
                small = SMALL[data].tobytes()
                order = np.lexsort((hashed, row))
                kept = hashed[order], row[order]
                new = np.flatnonzero(np.r_[len(order) > 0, (kept[0][1:] != kept[0][:-1]) | (kept[1][1:] != kept[1][:-1])])
                at = order[new]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + row[at])), pa.array([small[a: a + n] for a, n in zip(start[at], size[at])], pa.binary()),
                     pa.array(np.diff(new, append=len(order)))], ["lang", "word", "n"])

    found = drawn.mapInArrow(run, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return found.orderBy(F.xxhash64("word"), "lang").limit(limit)


def fit_network(found: DataFrame, **how) -> Network:
    """Train on the table of ``labelled_words``."""
    rows = found.toArrow().to_pydict()
    languages = sorted(set(rows["lang"]))
    network = Network(languages)
    if len(languages) > 1:
        numbers = {name: i for i, name in enumerate(languages)}
        network.learn(rows["word"], np.array([numbers[name] for name in rows["lang"]]), np.array(rows["n"], np.float64), **how)
    return network


class _Reader:
    """Sums over a word's positions: probabilities, and how often each language is likeliest."""

    def __init__(self, network: Network):
        self.network, self.places = network, {}
        self.sums = np.empty((0, 2 * len(network.languages)), np.float32)

    def __call__(self, data: np.ndarray, hashed: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        values, first, inverse = np.unique(hashed, return_index=True, return_inverse=True)
        if len(self.places) > REMEMBERED:
            self.places, self.sums = {}, self.sums[:0]
        at = np.array([self.places.get(value, -1) for value in values.tolist()], np.int64)
        new = np.flatnonzero(at < 0)
        if len(new):
            at[new] = len(self.sums) + np.arange(len(new))
            self.places.update(zip(values[new].tolist(), at[new].tolist()))
            self.sums = np.concatenate([self.sums, self._sum(SMALL[data], start[first[new]], size[first[new]])])
        return self.sums[at][inverse]

    def _sum(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        n = len(self.network.languages)
        out = np.empty((len(start), 2 * n), np.float32)
        for length in np.unique(size):
            own = np.flatnonzero(size == length)
            for part in np.array_split(own, -(-len(own) // 2048)):
                logs, _ = self.network.log_probabilities(data[start[part] + np.arange(length)[:, None]])
                out[part, :n] = np.exp(logs).sum(axis=0)
                out[part, n:] = (logs.argmax(axis=2)[..., None] == np.arange(n)).sum(axis=0)
        return out


def predict_language(documents: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` and ``shares``.

    The score is the pooled probability of the predicted language: the mean over all
    positions. ``shares`` gives, for each language that positions were labelled with, its share
    of them. Null texts and texts without a
    letter get ``und``, a score of 0 and no shares, and so does every text if the network knows no
    language. Columns named like a result are replaced.
    """
    documents = documents.drop("lang_pred", "score", "shares")
    at, names = documents.columns.index(text), np.array([*network.languages, "und"], object)
    schema = StructType(documents.schema.fields + StructType.fromDDL("lang_pred string, score double, shares map<string, double>").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, n = _Reader(network), len(network.languages)
        for batch in batches:
            for first, data, offsets in slices(batch.column(at)):
                rows = len(offsets) - 1
                best, score, shares = np.full(rows, n), np.zeros(rows), [[] for _ in range(rows)]
                if n:
                    hashed, row, start, size = _pieces(data, offsets)
                    sums = read(data, hashed, start, size)
                    pooled = np.stack([np.bincount(row, column, rows) for column in sums.T], axis=1)
                    total = np.bincount(row, size, rows)
                    some = np.flatnonzero(total)
                    chance = pooled[some, :n] / total[some, None]
                    best[some], score[some] = chance.argmax(axis=1), np.minimum(chance.max(axis=1), 1)
                    for r in some:
                        shares[r] = [(names[i], pooled[r, n + i] / total[r]) for i in np.flatnonzero(pooled[r, n:])]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, rows).columns, pa.array(names[best].tolist(), pa.string()), pa.array(score),
                     pa.array(shares, pa.map_(pa.string(), pa.float64()))], schema.names)

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return documents.mapInArrow(run, schema).withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise("und"), "score": F.when(letters, F.col("score")).otherwise(0.0),
        "shares": F.when(letters, F.col("shares")).otherwise(F.create_map().cast("map<string, double>"))})
