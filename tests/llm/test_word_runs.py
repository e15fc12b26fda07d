"""Runs of repeated words against a plain search of every period, on made-up texts."""

import hashlib
import random

import numpy as np

from trailcount.llm.word_runs import find_runs, lyndon_lengths, periodic_runs, run_digests


def plain_lyndon(word):
    """A Lyndon word is smaller than all its proper suffixes."""
    whole = lambda part: all(part < part[i:] for i in range(1, len(part)))
    return [max(j - i for j in range(i + 1, len(word) + 1) if whole(word[i:j])) for i in range(len(word))]


def plain_runs(word):
    found = {}
    for period in range(1, len(word) // 4 + 1):
        start = 0
        while start + period < len(word):
            end = start + period
            while end < len(word) and word[end] == word[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = []
    while len(words) < rng.randint(0, 60):
        piece = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 6))]
        words += (piece * 12)[: rng.choice([1, len(piece), 4 * len(piece) - 1, 4 * len(piece), 5 * len(piece) + 1])]
    return words


def test_lyndon_lengths_equal_plain_search():
    rng = random.Random(1)
    for _ in range(400):
        word = np.unique([rng.randint(0, rng.randint(0, 3)) for _ in range(rng.randint(1, 14))], return_inverse=True)[1].tolist()
        assert lyndon_lengths(word) == plain_lyndon(word), word
    assert lyndon_lengths([]) == []


def test_runs_equal_plain_search():
    rng = random.Random(2)
    for _ in range(600):
        word = made_up_words(rng)
        assert find_runs(np.array([ord(w) for w in word], np.uint64)) == plain_runs(word), word


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(3)
    texts = [" ".join(made_up_words(rng)) for _ in range(300)] + [
        None, "", " \t\n", "ja ja ja ja ja ja", "ja ja ja ja ja", "Ja ja JA ja ja ja", "für dich\vfür  dich für dich\nfür dich!",
        "so it goes on and " * 30_000]
    found = periodic_runs(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts) and found.columns == ["doc_id", "text", "runs", "collapsed"]
    for i, text in enumerate(texts[:-1]):
        word = (text or "").replace("\v", " ").split()
        expected = plain_runs(word)
        dropped = {w for s, n, p in expected for w in range(s + p, s + n)}
        assert [tuple(r) for r in rows[i].runs] == expected
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(word) if k not in dropped)
    assert [tuple(r) for r in rows[len(texts) - 1].runs] == [(0, 150_000, 5)] and rows[len(texts) - 1].collapsed == "so it goes on and"


def test_digests_name_the_longest_run(spark):
    rows = run_digests(spark.createDataFrame([(1, "x a a a a a a y b b b b b b"), (2, None)], "doc_id int, text string")).orderBy("doc_id").collect()
    assert tuple(rows[0])[:6] == (1, 2, 1, 6, 1, 6000)
    assert rows[0].runs_sha256 == hashlib.sha256(b"1,6,1\n8,6,1\n").hexdigest()
    assert rows[0].collapsed_sha256 == hashlib.sha256(b"x a y b").hexdigest()
    assert tuple(rows[1])[:6] == (2, 0, None, None, None, None)
    assert rows[1].runs_sha256 == rows[1].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_no_documents(spark):
    assert run_digests(spark.createDataFrame([], "doc_id int, text string")).collect() == []
