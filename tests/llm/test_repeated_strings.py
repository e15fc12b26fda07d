"""Repeated byte strings against a dictionary of all strings, on invented texts."""

import random
from collections import Counter

import pytest

from trailcount.llm import repeats
from trailcount.llm.repeats import kept_bytes, repeated_spans


def plain(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i: i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i: i + length]] > 1:
                gone[i: i + length] = b"\1" * length
        out.append((sum(gone), bytes(b for b, g in zip(t, gone) if not g)))
    return out


def invented(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé\0") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(rng.randint(10, 60)) for _ in range(6)]
    texts = [None, "", "short", "a" * 700, "a" * 90, "ab" * 150, passages[0], passages[0]]
    for _ in range(50):
        parts = [rng.choice(passages) if rng.random() < 0.5 else prose(rng.randint(0, 60)) for _ in range(rng.randint(1, 6))]
        text = prose(rng.randint(0, 2)).join(parts)
        texts += [text] * rng.choice([1, 1, 1, 2]) + [text[: len(text) // 2] + "!" + text[len(text) // 2:]] * rng.choice([0, 1])
    return texts


@pytest.mark.parametrize("length,block", [(100, 4000), (60, 5)])
def test_removed_bytes_equal_a_full_search(spark, monkeypatch, length, block):
    monkeypatch.setattr(repeats, "BLOCK_SUFFIXES", block)
    texts = invented(length)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = repeated_spans(docs, length=length).withColumn("kept", kept_bytes())
    got = {r.doc_id: (sum(s.end - s.start for s in r.repeats), bytes(r.kept)) for r in found.collect()}
    assert got == dict(enumerate(plain(texts, length)))


def test_an_empty_table_gives_no_rows(spark):
    assert repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
