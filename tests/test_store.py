"""Tables kept between runs: updates in parts, commits of several tables, and lost jobs."""

import pytest
from pyspark.sql import functions as F

from adlens import schemas
from adlens.operators.keyed import union_batches, unmatched
from adlens.plans import ingest, maintain
from adlens.session import work_path
from adlens.sources import store as stores
from adlens.sources.store import TableStore


def _frame(spark, *rows, columns="id long, v string"):
    return spark.createDataFrame(list(rows), columns)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_small_batch_rewrites_only_its_parts(spark):
    root = work_path(spark, "test_store")
    store = TableStore(spark, root, parts=16)
    store.upsert("t", "id", spark.range(500).select("id", F.lit("old").alias("v")))
    store.commit()
    before = store._tables["t"]["parts"]
    later = TableStore(spark, root)
    change = later.upsert("t", "id", _frame(spark, (7, "new"), (8, "old"), (900, "added")))
    later.commit()
    after = later._tables["t"]["parts"]
    assert (change.added, change.changed) == (1, 1)
    assert len(before) == 16 and 1 <= sum(before[p] != after[p] for p in before) <= 2  # nothing changes for id 8
    assert later.read("t").where("v <> 'old'").count() == 2 and later.read("t").count() == 501
    assert len(later.superseded()) == sum(before[p] != after[p] for p in before)
    change = later.upsert("t", "id", later.read("t"))  # the same rows again
    assert (change.added, change.changed, later.commit()) == (0, 0, 2)


def test_own_superseded_parts_are_removed(spark):
    store = TableStore(spark, work_path(spark, "test_store"), parts=2)
    for i in range(3):
        store.upsert("t", "id", spark.range(20).select("id", F.lit(str(i)).alias("v")))
        store.commit()
        assert store.superseded() == [] and {r.v for r in store.read("t").collect()} == {str(i)}


def test_nulls_new_columns_and_conditions(spark):
    store = TableStore(spark, work_path(spark, "test_store"))
    keys = ["id", "v"]
    store.upsert("t", keys, _frame(spark, (1, None, 5), (None, None, 5), (2, "b", 5), columns="id long, v string, n int"))
    more = _frame(spark, (1, None, 3, "x"), (None, None, 9, None), (3, None, None, None), columns="id long, v string, n int, extra string")
    change = store.upsert("t", keys, more, newer=lambda stored, incoming: incoming["n"] > stored["n"])
    assert (change.added, change.changed) == (1, 1)
    assert _rows(store.read("t")) == sorted([(1, None, 5, None), (None, None, 9, None), (2, "b", 5, None), (3, None, None, None)], key=str)
    assert store.insert("t", keys, more).added == 0
    store.upsert("t", keys, _frame(spark, (2, "b"), columns="id int, v string"))  # missing columns become null
    assert _rows(store.read("t").where("id = 2")) == [(2, "b", None, None)]


def test_large_updates_end_as_small_ones(spark, monkeypatch):
    monkeypatch.setattr(stores, "FEW_ROWS", 0)
    store = TableStore(spark, work_path(spark, "test_store"))
    store.upsert("t", "id", _frame(spark, *[(i, "old") for i in range(50)], (None, "old")))
    change = store.upsert("t", "id", _frame(spark, (1, "new"), (2, "old"), (60, "new"), (None, "new")))
    assert (change.added, change.changed) == (1, 2)
    change = store.insert("t", "id", _frame(spark, (3, "late"), (61, "late")))
    assert (change.added, change.changed) == (1, 0)
    want = [(i, "new" if i == 1 else "old") for i in range(50)] + [(60, "new"), (61, "late"), (None, "new")]
    assert _rows(store.read("t")) == sorted(want, key=str)


def test_empty_tables(spark):
    store = TableStore(spark, work_path(spark, "test_store"))
    assert store.read("t") is None and store.commit() == 0
    store.upsert("t", "id", _frame(spark))
    assert store.commit() == 1 and store.read("t").columns == ["id", "v"] and store.read("t").count() == 0


def test_job_lost_before_its_commit_changes_nothing(spark):
    root = work_path(spark, "test_store")
    first = TableStore(spark, root)
    first.upsert("a", "id", _frame(spark, (1, "x")))
    first.upsert("b", "id", _frame(spark, (1, "x")))
    first.commit()
    lost = TableStore(spark, root)
    lost.upsert("a", "id", _frame(spark, (1, "y"), (2, "y")))  # and then it ends
    again = TableStore(spark, root)
    assert _rows(again.read("a")) == _rows(again.read("b")) == [(1, "x")]
    again.upsert("a", "id", _frame(spark, (1, "z")))
    again.commit("stream", 4)
    assert TableStore(spark, root).has_applied("stream", 4) and not again.has_applied("stream", 5)
    with pytest.raises(FileExistsError):  # a writer that started from an older commit
        lost.commit()
    assert _rows(TableStore(spark, root).read("a")) == [(1, "z")]


def test_stored_ids_are_not_shuffled_for_a_small_batch(spark):
    path = work_path(spark, "test_unmatched")
    spark.range(2_000_000).withColumn("pad", F.sha2(F.col("id").cast("string"), 256)).write.parquet(f"{path}/stored")
    spark.range(1_999_990, 2_000_010).write.parquet(f"{path}/batch")
    new = unmatched(spark.read.parquet(f"{path}/batch"), spark.read.parquet(f"{path}/stored"), "id")
    plan = new._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("LeftSemi"):]  # where the stored ids are cut to those of the batch
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in below
    assert _rows(new) == [(i,) for i in range(2_000_000, 2_000_010)]


def test_second_run_updates_the_tables_of_the_first(spark, small_dir, tmp_path):
    days = {"first": F.col("fetched_at") < "2026-08-01", "second": F.col("fetched_at") >= "2026-08-01"}
    for name in ("listing_rows", "job_descriptions", "search_responses", "html_pages", "seen_index", "keyword_map"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        for day, rows in days.items():
            (table.where(rows) if "fetched_at" in table.columns else table).write.parquet(f"{tmp_path}/{day}/{name}.parquet")
    for job in (ingest.ingest_search_responses, ingest.ingest_detail_pages, maintain.update_seen_index):
        root = work_path(spark, "test_runs")
        job(spark, f"{tmp_path}/first", root)
        assert _rows(job(spark, f"{tmp_path}/second", root)) == _rows(job(spark, small_dir))
        version = TableStore(spark, root).version
        job(spark, f"{tmp_path}/second", root)
        assert TableStore(spark, root).version == version


def test_full_and_incremental_refresh_of_one_table(spark, small_dir):
    root = work_path(spark, "test_refresh")
    full = _rows(maintain.refresh_full(spark, small_dir, root))
    assert _rows(maintain.refresh_incremental(spark, small_dir, root)) == full and TableStore(spark, root).version == 1
    assert _rows(maintain.refresh_incremental(spark, small_dir)) == full


def test_replay_by_day_ends_as_replay_at_once(spark):
    # made-up sightings; the last to arrive belongs to an early day
    rows = [(1, 1, 1, "a"), (1, 2, 2, "b"), (2, 3, 1, "c"), (3, 2, 3, None), (None, 3, 4, "x"), (1, 1, 9, "late")]
    days = spark.createDataFrame(rows, "job_id long, day int, ingest_seq long, title string").select(
        "job_id", "ingest_seq", "title", F.date_add(F.lit("2026-05-01").cast("date"), F.col("day")).alias("search_date"))
    listings = union_batches(spark.createDataFrame([], schemas.LISTING_ROWS), days)
    store = TableStore(spark, work_path(spark, "test_replay"))
    maintain.replay_day_by_day(listings, store)
    assert store.version == 3
    got = _rows(store.read("listings").select("job_id", "title"))
    assert got == _rows(maintain.replay(listings, work_path(spark, "test_replay")).select("job_id", "title"))
    assert got == [(1, "b"), (2, "c"), (3, None)]


def test_crawl_by_month(spark, small_dir):
    root = work_path(spark, "test_months")
    log = ingest.crawl_month_by_month(spark, small_dir, root).collect()
    totals = {}
    for r in sorted(log, key=lambda r: r.run):
        assert r.total == totals.get(r.table_name, 0) + r.added
        totals[r.table_name] = r.total
    store = TableStore(spark, root)
    assert store.superseded() == []
    last = max(r.run for r in log)
    month = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet").where(F.date_format("fetched_at", "yyyy-MM") == last)
    again = ingest.apply_crawl(store, month("search_responses"), month("html_pages"), spark.read.parquet(f"{small_dir}/keyword_map.parquet"))
    assert {(c.added, c.changed) for c in again.values()} == {(0, 0)} and store.commit() == store.version == len({r.run for r in log})
    whole = ingest.process_crawl(spark, small_dir)  # months hold different rows, so compare the ids
    assert _rows(store.read("processed").select("job_id")) == _rows(whole.select("job_id"))
