"""Token pieces against the tokenizer itself, and packed sequences without gaps."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from trailcount.llm.packing import pack, plan_places, token_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_equal_the_tokenizer(spark):
    rng = random.Random(5)
    odd = ["It's", " ", "é", "́x", "<|endoftext|>", "\x1c", " ", "ÉTÉ", "İ", "42%", "\x85", "日本", "a​b", "Σας"]
    texts = [None, "", " "] + ["".join(rng.choice(odd + [" ", "\n", " \t"]) for _ in range(rng.randint(1, 90))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    got = {}
    for r in token_pieces(docs, VOCABULARY, budget=32).orderBy("doc_id", "piece").collect():
        got.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32))
    plain = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        cuts = [ids[a: a + 32] for a in range(0, len(ids), 32)]
        assert got[i] == [(32 * k, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for k, c in enumerate(cuts)], text


def gapless(out, budget):
    for _, own in out.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert list(own["offset"]) == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() <= budget
    return out["sequence_id"].nunique()


def best_fit(lengths, budget):
    """Best-fit decreasing piece by piece: the number of sequences it opens."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else budget) - n)
    return len(rooms)


def test_sequences_are_gapless_and_as_few_as_best_fit_gives(spark):
    rng = random.Random(6)
    lengths = [rng.randint(1, 100) for _ in range(3000)] + [40] * 2000 + [100] * 50
    pieces = spark.createDataFrame([(None, n, 0) for n in lengths], "doc_id long, length long, offset int")
    out = pack(pieces, budget=100, cell_rows=300).toPandas()
    assert sorted(out["length"]) == sorted(lengths)
    assert gapless(out, 100) == best_fit(lengths, 100)
    assert pack(pieces.limit(0), budget=100).count() == 0


def test_plan_does_not_grow_with_counts():
    small = plan_places({n: 3 for n in range(1, 200)}, 200)
    large = plan_places({n: 3_000_000_000 for n in range(1, 200)}, 200)
    assert len(large) <= 2 * len(small) + 200
