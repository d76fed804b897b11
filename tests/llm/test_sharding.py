from pyspark.sql import functions as F

from adlens.llm.sharding import permuted, shard


def test_permutation_reaches_every_place_once(spark):
    for rows in (1, 2, 3, 7, 10, 97, 1000, 4097):
        got = [r[0] for r in spark.range(rows).select(permuted(F.col("id"), rows, 5)).collect()]
        assert sorted(got) == list(range(rows))
    assert got != sorted(got)


def test_shards_are_even_gapless_and_independent_of_partitioning(spark):
    rows = [(i, "t" * (i % 7), -1) for i in range(500)] + [(None, None, 1), (3, "ttt", -1), (3, "ttt", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = shard(docs, 8, seed=2).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(str, [r.doc_id for r in got])) == sorted(str(r[0]) for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {62, 63}
    again = shard(docs.repartition(5, "text"), 8, seed=2).collect()
    key = lambda r: (str(r.doc_id), r.shard, r.slot)
    assert sorted(map(key, got)) == sorted(map(key, again))
    assert shard(docs, 8, seed=3).orderBy("shard", "slot").first() != sorted(got, key=lambda r: (r.shard, r.slot))[0]


def test_empty_table_and_fewer_rows_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert shard(docs.limit(0), 8).count() == 0
    assert {(r.shard, r.slot) for r in shard(docs, 8).collect()} == {(0, 0), (1, 0)}
