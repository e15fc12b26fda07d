"""The language network: gradients against differences, and accuracy on texts it has not seen."""

import random

import numpy as np

from trailcount.llm.language import Network, fit_network, labelled_words, predict_language

#: Made-up syllables of three invented languages.
SYLLABLES = {"aa": ["lo", "mi", "ne", "ra", "tu"], "bb": ["sch", "ung", "ter", "kei", "mi"], "cc": ["éa", "ñu", "que", "oi", "ra"]}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words))


def test_gradients_match_differences():
    network = Network(["a", "b", "c"], hidden=3)
    network.weights = [w.astype(np.float64) for w in network.weights]
    rng = np.random.default_rng(1)
    text, language = rng.integers(97, 100, (5, 4)).astype(np.uint8), np.array([0, 2, 1, 2])
    _, gradients = network.gradients(text, language)
    for weight, gradient in zip(network.weights, gradients):
        for _ in range(12):
            at = tuple(rng.integers(0, n) for n in weight.shape)
            if weight.shape[0] == 256:
                at = (int(rng.integers(97, 100)), at[1])
            kept, losses = weight[at], []
            for step in (1e-3, -1e-3):
                weight[at] = kept + step
                losses.append(network.gradients(text, language)[0])
            weight[at] = kept
            assert abs((losses[0] - losses[1]) / 2e-3 - gradient[at]) < 1e-3


def test_unseen_texts_get_their_language(spark):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, lang, 40), lang, "x") for i in range(90) for lang in SYLLABLES]
    rows += [(900, None, "aa", "x"), (901, "text without a language " * 5, None, "x"), (902, "", "bb", "x")]
    network = fit_network(labelled_words(spark.createDataFrame(rows, "doc_id int, text string, lang string, score string"), "doc_id", "text", "lang"), steps=300)
    assert network.languages == ["aa", "bb", "cc"]
    tests = [(i, made_up_text(rng, lang, 1 + i % 30), lang) for i in range(60) for lang in SYLLABLES]
    tests += [(1000, None, "und"), (1001, "", "und"), (1002, "12 + 3 = ? — …", "und"), (1003, "ungterschkei" * 20_000, "bb"),
              (1004, (made_up_text(rng, "aa", 30) + " ").upper(), "aa")]
    found = predict_language(spark.createDataFrame(tests, "doc_id int, text string, score string"), network)
    assert found.columns == ["doc_id", "text", "lang_pred", "score", "shares"]
    rows = found.collect()
    expected = sorted(t[2] for t in tests if t[0] >= 1000)
    assert sorted(r.lang_pred for r in rows if r.doc_id >= 1000) == expected
    truth = {text: lang for _, text, lang in tests}
    assert sum(r.lang_pred == truth[r.text] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    assert all(abs(sum(r.shares.values()) - 1) < 1e-6 for r in rows if r.lang_pred != "und")


def test_nothing_to_learn_from(spark):
    nothing = spark.createDataFrame([(1, "some text", None)], "doc_id int, text string, lang string")
    found = predict_language(nothing, fit_network(labelled_words(nothing, "doc_id", "text", "lang")))
    assert [(r.lang_pred, r.score, r.shares) for r in found.collect()] == [("und", 0.0, {})]
    assert predict_language(nothing.limit(0), Network(["aa", "bb"])).collect() == []
