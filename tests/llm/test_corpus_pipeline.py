import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))
    item = prose(30)
    texts = {i: prose(60) for i in range(40)}
    texts |= {100: texts[0], 101: texts[0], 102: f"{prose(20)} {item} {prose(20)}", 103: None, 104: "12 34"}
    rows = [(i, t, "en", "s", len(t or ""), f"own {i}", f"own {i}", i, i) for i, t in texts.items()]
    more = "score string, fingerprint string, kept long, component_id long"  # names that stages use themselves
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {more}").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == list(range(40))
    assert all((r.score, r.fingerprint, r.kept, r.component_id) == (f"own {r.doc_id}",) * 2 + (r.doc_id,) * 2 for r in got)
    assert sorted((r.slot, r.shard) for r in got) == [(i // 8, i % 8) for i in range(40)]
