"""Components of similar documents against all pairs, on invented texts."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from trailcount.llm import similar_sets
from trailcount.llm.similar_sets import _signatures, one_of_each, similar_documents


def plain(rows, size, percent):
    sets, root = {}, {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j: j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
        root[i] = i
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def invented(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") * rng.randint(1, 3)
    texts = [None, "", " \n", "One", "one ", "one two", "ONE TWO"]
    passage = [word() for _ in range(30)]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(1, 120))] + passage * rng.randint(0, 1)
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy[rng.choice([0, 0, 1]):]))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size,percent,frequent,block", [(3, 90, 32, 1500), (5, 80, 2, 1500), (3, 80, 1, 5)])
def test_components_equal_all_pairs(spark, monkeypatch, size, percent, frequent, block):
    monkeypatch.setattr(similar_sets, "FREQUENT", frequent)
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", block)
    rows = invented(size * percent + frequent)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = similar_documents(docs, size=size, percent=percent)
    want = plain(rows, size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == want
    assert {r.doc_id for r in one_of_each(found).collect()} == {i for i, (_, c) in want.items() if i == c}


def test_null_ids_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (4, "p q r s"), (None, "x y z"), (None, "x y z"), (None, "u v w"), (None, None), (None, None)], "doc_id long, text string")
    kept = sorted(((r.doc_id, r.text) for r in one_of_each(similar_documents(docs)).collect()), key=str)
    assert kept == sorted([(4, "a b c d"), (4, "p q r s"), (None, "x y z"), (None, "u v w"), (None, None), (None, None)], key=str)
    assert similar_documents(docs.limit(0)).count() == 0


def keys_of(sets, held, percent):
    """Keys of each set, given how many sets hold each shingle."""
    shared = [[{"held": held[t], "token": t} for t in sorted(s, key=lambda t: (held[t], t))] for s in sets]
    kind = pa.list_(pa.struct([("held", pa.int64()), ("token", pa.int64())]))
    batch = pa.RecordBatch.from_arrays([pa.array([len(s) for s in sets]), pa.array(range(len(sets))), pa.array(shared, kind)], ["n", "set_key", "shared"])
    out = next(_signatures(percent)(iter([batch]))).to_pydict()
    return [{s for s, k in zip(out["signature"], out["set_key"]) if k == i} for i in range(len(sets))]


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_linked_sets_share_a_key_however_frequent_their_shingles(percent):
    rng = random.Random(percent)
    for _ in range(3000):
        common = rng.choice([rng.randint(1, 12), rng.randint(1, 300)])
        apart = common * (100 - percent) // percent
        if not apart:
            continue  # equal sets are one set
        left = rng.randint(0, apart)
        numbers = rng.sample(range(1, 2**40), common + apart)
        held = {t: rng.choice([2, 20, 40, 10**6, 10**6 + rng.randint(0, 50)]) for t in numbers}
        a, b = keys_of([numbers[:common + left], numbers[:common] + numbers[common + left:]], held, percent)
        assert a & b, (common, apart, left)


def test_keys_grow_in_step_with_a_set_of_frequent_shingles():
    sets = [range(1, n + 1) for n in (800, 8000)]
    few, many = keys_of(sets, dict.fromkeys(range(1, 8001), 10**7), 80)
    assert len(few) < 2 * 800 and len(many) < 2 * 8000
