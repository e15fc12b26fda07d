"""The whole pipeline on a small invented corpus: every stage acts on what it is meant for."""

import random

import corpus_pipeline


def test_stages_drop_cut_and_pack(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghéü") for _ in range(rng.randint(2, 8))) for _ in range(n))
    passage, item = prose(70), prose(30)
    clean = [(i, prose(rng.randint(40, 300)), "en", "web", 0) for i in range(60)]
    twin = prose(120)
    odd = [(100, "###$$$ " * 40, "en", "web", 0), (101, None, None, None, None), (102, twin, "en", "web", 0), (103, twin + " end", "en", "web", 0),
           (104, prose(50) + "é" + passage + "é" + prose(50), "en", "web", 0), (105, passage + prose(80), "en", "web", 0), (106, f"{prose(40)} {item} {prose(40)}", "en", "web", 0)]
    spark.createDataFrame(clean + odd, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        if i < 4:
            assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        seen.append({r.doc_id: r for r in docs.collect()})
    everything = {r[0] for r in clean + odd}
    assert set(seen[0]) == everything - {100, 101}
    assert set(seen[1]) == everything - {100, 101, 103}
    assert passage[10:-10] not in seen[2][104].text + seen[2][105].text and "�" not in seen[2][104].text
    assert all(seen[2][i].text == text for i, text, *_ in clean)
    assert set(seen[3]) == set(seen[4]) == everything - {100, 101, 103, 106}
