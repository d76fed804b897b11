import pytest
from pyspark.sql import functions as F

from adlens.llm.mixing import cycling_weights, fill_targets, mix, mixed, words


def plain_targets(sources, budget, cap):
    """Clamp and reshare until no share is above its limit."""
    clamped = {}
    while True:
        free = [s for s in sources if s not in clamped]
        left, weight = budget - sum(clamped.values()), sum(sources[s][0] for s in free)
        share = {s: left * sources[s][0] / weight for s in free}
        over = {s: cap * sources[s][1] for s in free if share[s] > cap * sources[s][1]}
        if not over:
            return clamped | share
        clamped |= over


def test_targets_are_clamped_and_reshared(spark):
    sources = {"a": (1, 10), "b": (2, 5000), "c": (3, 40), "d": (1, 900), "e": (2, 300), "f": (3, 1)}
    budget = float(sum(size for _, size in sources.values()))
    df = spark.createDataFrame([(s, w, n) for s, (w, n) in sources.items()],
                               "source string, weight int, source_size long")
    got = {r.source: r.target for r in fill_targets(df, budget, 3).collect()}
    assert got == pytest.approx(plain_targets(sources, budget, 3))
    assert sum(got.values()) == pytest.approx(budget)


def test_mixture_meets_targets_within_half_a_document(spark):
    rows = [(i, f"s{i % 5}" if i % 11 else None, " ".join(["w"] * (i % 37))) for i in range(3000) if i % 5 < 2 or i % 3]
    rows += [(None, "s0", "a b"), (1, "s1", None), (1, "s1", None), (7, "s9", ""), (8, "s8", "  x\ty\x0bz")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("target", F.lit("x"))
    got = mix(docs, cycling_weights(docs), words(F.col("text"))).collect()
    assert len(got) == len(rows)
    taken, target, longest = {}, {}, {}
    for r in got:
        assert 0 <= r.times <= 3
        taken[r.source] = taken.get(r.source, 0) + r.times * r.size
        longest[r.source] = max(longest.get(r.source, 0), r.size)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= longest[s] / 2 + 1e-6 for s in target)
    assert {r.doc_id: r.size for r in got}[8] == 4
    again = mix(docs.repartition(7), cycling_weights(docs), words(F.col("text"))).collect()
    key = lambda r: (str(r.doc_id), str(r.source), r.times)
    assert sorted(map(key, got)) == sorted(map(key, again))
    repeated = mixed(docs)
    assert repeated.columns == docs.columns
    sums = {r.source: r.n for r in repeated.groupBy("source").agg(F.sum(words(F.col("text"))).alias("n")).collect()}
    assert all(abs(sums.get(s, 0) - target[s]) <= longest[s] / 2 + 1e-6 for s in target)


def test_weights_cycle_with_a_missing_source_last(spark):
    docs = spark.createDataFrame([("b",), (None,), ("a",), ("é",), ("Z",), ("a",)], "source string")
    assert {r.source: r.weight for r in cycling_weights(docs).collect()} == {"Z": 1, "a": 2, "b": 3, "é": 1, None: 2}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixed(docs).count() == 0
