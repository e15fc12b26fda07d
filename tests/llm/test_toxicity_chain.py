"""Toxic words planted in invented prose must be found in texts the chain never saw."""

import itertools
import random

import numpy as np

from trailcount.llm.toxicity import Chain, _evidence, _features, _marginals, _TaggedTexts, fit_chain, score_toxicity


def invented(rng, n, toxic):
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n)]
    for _ in range(toxic):  # made-up insults: one fixed word, one stem with changing ends
        words.insert(rng.randrange(len(words) + 1), rng.choice(["Zomp", "vrekk" + "".join(rng.choice("aeiou") for _ in range(3))]))
    return " ".join(words)


def test_held_out_texts_and_spans(spark):
    rng = random.Random(4)
    labels = [int(i % 6 == 0) for i in range(1500)]
    texts = [invented(rng, rng.randint(5, 150), rng.randint(1, 4) * t) for t in labels]
    texts[1::200] = [texts[0].replace("Zomp", "x").replace("vrekk", "y")] * len(texts[1::200])
    chain = fit_chain(texts[:900], labels[:900])
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] + [(9000, None, ""), (9001, "", ""), (9002, "zomp " * 40000, "")],
                                 "doc_id long, text string, score string")
    got = {r.doc_id: r for r in score_toxicity(docs, chain).collect()}
    held = [i for i in range(900, 1500) if i % 200 != 1]
    assert sum((got[i].score >= 0.3) == labels[i] for i in held) >= 0.98 * len(held)
    assert (got[9000].score, got[9001].score) == (0, 0) and got[9002].score > 0.9
    found = [texts[i].encode()[s.first_byte: s.end_byte].decode() for i in held for s in got[i].offences]
    assert found and all(w == "Zomp" or w.startswith("vrekk") for w in found)


def test_without_toxic_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert score_toxicity(docs, fit_chain(["a b", "c d"], [0, 0])).first().score == 0
    assert score_toxicity(docs, fit_chain([], [])).first().score == 0


def all_tag_sequences(chain, evidence):
    """Weight of every tag sequence of a text, written out."""
    emit, weights = chain.emissions(np.array(evidence, float)), {}
    for tags in itertools.product((0, 1), repeat=len(evidence)):
        weight = 1.0
        for i, tag in enumerate(tags):
            weight *= (emit[i] if tag else 1.0) * (np.exp(chain.stay) if i and tag and tags[i - 1] else 1.0)
        weights[tags] = weight
    return weights


def test_marginals_and_total_equal_a_sum_over_all_tag_sequences():
    rng = np.random.default_rng(3)
    for _ in range(30):
        evidence = np.where(rng.random(9) < 0.4, rng.random(9) * 4, 0)
        evidence[rng.integers(9)] = 2.5
        chain = Chain(np.empty(0), np.empty(0), strength=rng.normal(), bias=rng.normal(), stay=rng.normal())
        weights, places = all_tag_sequences(chain, evidence), np.flatnonzero(evidence)
        total = sum(weights.values())
        expected = [sum(w for tags, w in weights.items() if tags[p]) / total for p in places]
        assert np.allclose(_marginals(chain, places, evidence[places], 9), expected)
        texts = _TaggedTexts([(places, evidence[places], True, 9)] * 2)
        assert np.allclose(texts.log_total(np.array([[chain.strength, chain.bias, chain.stay]])), 2 * np.log(total))


def test_offences_late_in_long_texts_are_learned():
    rng = random.Random(8)  # made-up words; "vexgrub" stands for an offence
    words = [f"w{i}" for i in range(500)]
    plain = lambda n: rng.choices(words, k=n)
    long_toxic = [" ".join(plain(700 + i) + ["vexgrub"] + plain(3)) for i in range(150)]
    short_toxic = [" ".join(plain(9) + ["vexgrub"] + plain(9)) for _ in range(40)]
    clean = [" ".join(plain(60)) for _ in range(300)]
    chain = fit_chain(long_toxic + short_toxic + clean, [1] * 190 + [0] * 300)
    assert abs(chain.bias) < 100
    score = lambda text: 1 - np.prod(1 - _marginals(chain, *marked(chain, text)))
    assert all(score(" ".join(plain(20) + ["vexgrub"] + plain(n))) > 0.5 for n in (0, 5, 900))
    assert all(score(text) < 0.1 for text in clean[:20])


def marked(chain, text):
    data = np.frombuffer(text.encode(), np.uint8)
    row, _, _, kinds = _features(data, np.array([0, len(data)]))
    evidence = _evidence(chain, kinds)
    places = np.flatnonzero(evidence)
    return places, evidence[places], len(row)
