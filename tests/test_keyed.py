"""Deduplication, insert-if-absent, upsert and the seen index."""

import datetime as dt

from adlens.operators.keyed import append_new, dedup_by_key, insert_if_absent, update_seen_index, upsert_latest
from adlens.plans import processed as P

SCHEMA = "job_id bigint, v string, ingest_seq bigint"


def _rows(df):
    return sorted((r["job_id"], r["v"]) for r in df.collect())


def test_insert_if_absent_and_upsert(spark):
    stored = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA)
    incoming = spark.createDataFrame([(2, "c", 3), (3, "d", 4), (3, "e", 5)], SCHEMA)
    assert _rows(insert_if_absent(stored, incoming, "job_id")) == [(1, "a"), (2, "b"), (3, "d")]
    assert _rows(upsert_latest(stored, incoming, "job_id")) == [(1, "a"), (2, "c"), (3, "e")]


def test_reapplying_changes_nothing(spark):
    stored = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA)
    incoming = spark.createDataFrame([(2, "c", 3), (3, "d", 4), (3, "e", 5), (None, "x", 6)], SCHEMA)
    once = insert_if_absent(stored, incoming, "job_id")
    assert append_new(once, incoming, "job_id").count() == 0
    up = upsert_latest(stored, incoming, "job_id")
    assert _rows(upsert_latest(up, incoming, "job_id")) == _rows(up)


def test_upsert_replaces_whole_row_with_nulls(spark):
    stored = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    incoming = spark.createDataFrame([(1, None, 2)], SCHEMA)
    assert _rows(upsert_latest(stored, incoming, "job_id")) == [(1, None)]
    assert _rows(upsert_latest(None, incoming, "job_id")) == [(1, None)]


def test_dedup_keeps_first_or_last_whole_row(spark):
    # a hot key with many rows, copies sharing an ingest_seq, and a null key
    rows = [(7, f"v{i}", i) for i in range(50)] + [(8, "x", 3), (8, "x", 3), (None, "n", 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert _rows(dedup_by_key(df, "job_id", keep="first")) == [(7, "v0"), (8, "x")]
    assert _rows(dedup_by_key(df, "job_id", keep="last")) == [(7, "v49"), (8, "x")]
    assert dedup_by_key(df, "job_id").columns == df.columns


def test_seen_index_keeps_earliest(spark):
    t = dt.datetime
    index = spark.createDataFrame([(1, t(2026, 5, 2)), (2, t(2026, 5, 3))], "job_id bigint, seen_at timestamp_ntz")
    attempts = spark.createDataFrame([(1, t(2026, 5, 1)), (2, t(2026, 6, 1)), (3, t(2026, 6, 2)), (None, t(2026, 1, 1))],
                                     "job_id bigint, seen_at timestamp_ntz")
    out = update_seen_index(index, attempts)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, t(2026, 5, 1)), (2, t(2026, 5, 3)), (3, t(2026, 6, 2))]
    again = sorted(tuple(r) for r in update_seen_index(out, attempts).collect())
    assert again == got


def test_rows_of_new_ads_are_not_sorted_whole(spark):
    """Only the latest row of each new ad, and its copies, reaches the choice of whole rows."""
    rows = spark.createDataFrame([(1, 1, "a"), (2, 2, "b"), (2, 5, "c"), (2, 5, "c"), (3, 3, "d"), (3, 4, None), (None, 9, "e")],
                                 "job_id long, ingest_seq long, title string")
    new = P.select_unprocessed(rows, spark.createDataFrame([(1,), (None,)], "job_id long"))
    assert sorted(new.collect()) == [(2, 5, "c"), (3, 4, None)]
    assert "ShuffledHashJoin" in new._jdf.queryExecution().sparkPlan().toString()
