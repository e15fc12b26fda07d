"""Quality measures against plain counting, and thresholds that follow their group."""

import random
import re
from collections import Counter

from trailcount.llm.quality import quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_counting(spark):
    rng = random.Random(1)
    word = lambda: rng.choice(["a", "b", "c#", "ähm", " x", "|", "𝄞"])
    texts = [None, "", " \n\t", "\r\n", "x\n x\nx\n\n", "a b c d e f g h a b c d e f g h", "a " * 30, "a b " * 9]
    texts += [rng.choice([" ", "\n", "\t"]).join(word() for _ in range(rng.randint(1, 70))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, None if i % 3 else "en", None, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_words int")
    got = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r, want = got[i], plain(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_limits_follow_the_source(spark):
    rng = random.Random(2)
    prose = lambda letters: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, letters))) for _ in range(60))
    rows = [(i, prose(8), "en", "blog") for i in range(300)] + [(300 + i, prose(24), "en", "chemistry") for i in range(300)]
    rows += [(900, prose(24), "en", "blog"), (901, prose(24), "en", "chemistry"), (902, " ".join("ab#$%*" for _ in range(60)), "en", "blog")]
    kept = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert (kept[900], kept[901], kept[902]) == (False, True, False)
    assert sum(kept.values()) == 601


def test_a_small_source_keeps_its_own_style(spark):
    rng = random.Random(3)
    prose = lambda letters: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, letters))) for _ in range(60))
    rows = [(i, prose(8), "en", "blog") for i in range(300)] + [(300 + i, prose(24), "en", "chemistry") for i in range(150)]
    rows += [(900, " ".join("ab#$%*" for _ in range(60)), "en", "chemistry"), (901, " ".join("ab#$%*" for _ in range(60)), "en", "only one text")]
    kept = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {i for i, k in kept.items() if not k} == {900, 901}


def test_an_empty_table_gives_no_rows(spark):
    assert quality_verdicts(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
