"""Benchmark hits against a plain search, on invented rows."""

import random
import re

from trailcount.llm import decontamination
from trailcount.llm.decontamination import benchmark_hits, without_hits

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text, items, size):
    words = WORD.findall(re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
    hit, found = set(), set()
    for item, body in items:
        own = WORD.findall((body or "").encode().lower())
        for i in range(max(1, len(own) - size + 1)) if own else ():
            window = own[i: i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at: at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def rows():
    rng = random.Random(3)
    word = lambda: rng.choice(["tree", "Hill", "water", "ébène", "so", "far", "x1", "lake"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([14, 10, 3, 25, 1])] + [(90, ""), (91, None), (92, "!?")]
    texts = [None, "", " \n", "\x00", "LAKE", *(", ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(60))]
    texts += [f"so {items[0][1].upper()}\nfar", f"{items[3][1]}; {items[3][1]}", items[1][1]]
    return [(i, t, "kept", -1) for i, t in enumerate(texts)], items


def results(spark, docs, items):
    found = benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string, hits string, n_words int"),
                           spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["doc_id", "text", "n_words", "hits", "item_ids"]
    return found, {r.doc_id: (r.n_words, sum(h.end_word - h.first_word for h in r.hits), r.item_ids) for r in found.collect()}


def test_hits_equal_a_plain_search(spark):
    docs, items = rows()
    found, got = results(spark, docs, items)
    assert got == {i: plain(t, items, 10) for i, t, *_ in docs}
    assert {r.doc_id for r in without_hits(found).collect()} == {i for i, (_, n, _) in got.items() if n == 0}


def test_a_benchmark_in_several_blocks_gives_the_same(spark, monkeypatch):
    docs, items = rows()
    whole = results(spark, docs, items)[1]
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 20)
    assert results(spark, docs, items)[1] == whole


def test_empty_benchmark_and_empty_corpus(spark):
    docs, items = rows()
    assert all(n == 0 for _, n, _ in results(spark, docs, [(1, None)])[1].values())
    found = benchmark_hits(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert found.count() == 0
