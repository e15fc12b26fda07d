"""Losses against plain counting, and texts told apart, on invented rows."""

import math
import random
from collections import Counter

from trailcount.llm import lm_scoring
from trailcount.llm.lm_scoring import score_likeness


def invented(rng, kind):
    return " ".join(rng.choice(["sun", "moon", "sea", *(["Law", "court"] * 4 if kind else ["ball", "goal"] * 4)]) for _ in range(rng.randint(1, 60)))


def test_losses_equal_plain_counts_and_separate_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(i, invented(rng, i % 3 == 0), i % 3 == 0 and i < 300, 1.5) for i in range(450)] + [(900, None, None, 0.0), (901, " ", True, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, wanted boolean, score double")
    got = {r.doc_id: r for r in score_likeness(docs, "wanted").collect()}
    assert len(got) == len(rows) and got[900].score == got[901].score == 0
    single, pair = [Counter(), Counter()], [Counter(), Counter()]
    tokens = {i: (t or "").lower().split() for i, t, *_ in rows}
    marked = {i: bool(wanted) for i, _, wanted, _ in rows}
    for i, _, wanted, _ in rows:
        for m in range(1 + bool(wanted)):
            single[m].update(tokens[i])
            pair[m].update(zip(["^", *tokens[i]], tokens[i]))
    for i, own in tokens.items():
        for m, name in enumerate(("corpus_loss", "target_loss")):
            texts = [t for j, t in tokens.items() if t and j != i and (not m or marked[j])]  # a text's own words are left out
            mine = own if not m or marked[i] else []
            alone, both = single[m] - Counter(mine), pair[m] - Counter(zip(["^", *mine], mine))
            alone["^"], size, all_words = len(texts), len(single[0]), sum(map(len, texts))
            want = [-math.log(0.6 * both[a, b] / max(1, alone[a]) + 0.4 * (alone[b] + 1) / (all_words + size + 1)) for a, b in zip(["^", *own], own)]
            assert math.isclose(getattr(got[i], name), sum(want) / max(1, len(want)), rel_tol=1e-9, abs_tol=1e-12)
    near, far = ([r.score for i, r in got.items() if len(tokens[i]) > 5 and (i % 3 == 0) == kind] for kind in (True, False))
    assert max(near) < min(far)  # marked texts and those held out alike


def test_rare_words_count_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_WORDS", 100_000)
    rows = [(i, "sun moon sea sky " * 2500, False) for i in range(80)]
    rows += [(100, "sun quorum writ", True), (101, "sun quorum writ", False), (102, "sun dribble offside", False), (103, "sun dribble offside", False)]
    got = {r.doc_id: r for r in score_likeness(spark.createDataFrame(rows, "doc_id long, text string, wanted boolean"), "wanted").collect()}
    assert len(got) == len(rows) and got[101].score < got[102].score - 1
    plain = lambda n: 0.4 * (n + 1) / (800_009 + 8 + 1)
    want = [0.6 * 83 / 83 + plain(200_003), 0.6 * 1 / 200_003 + plain(1), 0.6 * 1 / 1 + plain(1)]  # one other text says "quorum writ"
    assert math.isclose(got[101].corpus_loss, -sum(map(math.log, want)) / 3, rel_tol=1e-9)


def test_an_empty_table_gives_no_rows(spark):
    assert score_likeness(spark.createDataFrame([], "doc_id long, text string, wanted boolean"), "wanted").count() == 0
