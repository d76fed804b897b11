"""Jobs over stored pages and responses, against results written by hand.

All pages, responses and ads below are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from adlens import schemas
from adlens.operators import extract as X
from adlens.plans import ingest
from adlens.session import work_path
from adlens.sources.store import TableStore

NOON = dt.datetime(2026, 5, 1, 12)


def _pages(spark, *rows):
    """Pages from (page_id, kind, url, status, body), fetched in this order."""
    values = [{"page_id": p, "kind": k, "url": u, "http_status": s, "body": b, "ingest_seq": i, "fetched_at": NOON}
              for i, (p, k, u, s, b) in enumerate(rows)]
    fields = schemas.HTML_PAGES.fields
    return spark.createDataFrame([tuple(v.get(f.name) for f in fields) for v in values], schemas.HTML_PAGES)


def _ad(text):
    return f'<div data-automation="jobAdDetails">{text}</div>'


def _state(line):
    return f'<script data-automation="server-state">\nwindow.{line}\n</script>'


@pytest.mark.parametrize("text, expected", [
    ('{"a":1}', True), ('{"a":1,"a":2}', True), ('[1,2]', True), ('null', True), (' {"a":[{"b":1}]}\n', True),
    ('{"a":1} x', False), ('{"a":1},2', False), ('{"a":1}]', False), ('{"a":1}}', False), ('{"a":1', False),
    ("{'a':1}", False), ("1,2]", False), ("", False), (" ", False), (None, False),
])
def test_is_json(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(X.is_json(F.col("t"))).first()[0] is expected


def test_repeated_keys_are_read_and_trailing_text_is_not(spark):
    item = {"id": 7, "title": "A"}
    body = json.dumps({"data": [item]})
    rows = [(1, "search", 200, '{"data":[],' + body[1:]), (2, "search", 200, body + " x")]
    fields = schemas.SEARCH_RESPONSES.fields
    named = [dict(zip(("response_id", "endpoint", "http_status", "body"), r)) | {"ingest_seq": r[0]} for r in rows]
    responses = spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in named], schemas.SEARCH_RESPONSES)
    assert [(r.response_id, r.job_id) for r in X.flatten_search_results(responses).collect()] == [(1, 7)]
    assert [(r.payload_id, r.reason) for r in X.quarantine_payloads(responses, None).collect()] == [
        (2, "unparseable")]


def test_quarantined_pages(spark):
    good = _state('DL_STATE = {"jobId":"1","jobId":"1","x":undefined};')
    pages = _pages(spark, (1, "detail", "u", 200, good), (2, "detail", "u", 404, good), (3, "result", "u", 200, " \n"),
                   (4, "detail", "u", 200, None), (5, "result", "u", 200, _state('DL_STATE = {"jobId":"1"} x;')),
                   (6, "detail", "u", 200, "<p>no state</p>"))
    found = {r.payload_id: r.reason for r in X.quarantine_payloads(None, pages).collect()}
    assert found == {2: "status", 3: "empty", 4: "empty", 5: "unparseable", 6: "unparseable"}


def test_backfill_takes_the_latest_page_of_ads_without_text(spark):
    listed = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, None)], "job_id long")
    texts = spark.createDataFrame([(1, "has text", 1), (2, "", 2), (3, None, 3), (9, "old", 1), (9, "new", 2)],
                                  "job_id long, description string, ingest_seq long")
    pages = _pages(spark, (1, "detail", "x/job/1", 200, _ad("unused")), (2, "detail", "x/job/2?a=1", 200, _ad("first")),
                   (3, "detail", "x/job/2", 200, _ad("Last &amp; <b>best</b>")), (4, "detail", "x/job/2", 500, _ad("no")),
                   (5, "detail", "x/job/3", 200, "<p>no ad text</p>"), (6, "detail", "x/job/4", 200, _ad("four")),
                   (7, "result", "x/job/5", 200, _ad("no")), (8, "detail", "x/job/8", 200, _ad("not listed")))
    filled = {r.job_id: r.description for r in ingest.backfill(listed, texts, pages).collect()}
    assert filled == {1: "has text", 2: "Last & best", 3: None, 4: "four", 9: "new"}


def test_unseen_ids_in_discovery_order(spark):
    def ids(*values):
        return _state(f'REDUX_STATE = {json.dumps({"results": {"jobIds": values}})};')

    pages = _pages(spark, (9, "result", "u", 200, ids("5", "3", "x", "5")), (1, "result", "u", 200, ids(3, 8, 1, 2)),
                   (2, "result", "u", 500, ids(77)), (3, "detail", "u", 200, ids(78)))
    seen = spark.createDataFrame([(8,)], "job_id long")
    found = ingest.select_unseen(pages, seen, limit=3, batch_size=2)
    assert sorted((r["rank"], r.job_id, r.batch) for r in found.collect()) == [(0, 5, 0), (1, 3, 0), (2, 1, 1)]


def test_detail_pages_insert_only_new_ads(spark):
    def page(job, title, text):
        return _state(f'DL_STATE = {json.dumps({"jobId": job, "jobTitle": title})};') + _ad(text)

    pages = _pages(spark, (1, "detail", "u", 200, page("1", "First", "One")), (2, "detail", "u", 200, page("1", "Again", "x")),
                   (3, "detail", "u", 200, page("n/a", "No id", "x")), (4, "detail", "u", 200, "<p>"),
                   (5, "detail", "u", 200, page("2", "Second", "Two")))
    store = TableStore(spark, work_path(spark, "test_detail_pages"))
    rows = lambda name: sorted(tuple(r)[:2] for r in store.read(name).collect())
    ingest.ingest_pages(store, pages.where("page_id < 5"))
    assert rows("listings") == [(1, "First")]
    assert rows("skipped") == [(3, "no id"), (4, "unparseable")]
    store.commit()
    ingest.ingest_pages(store, pages)
    assert rows("listings") == [(1, "First"), (2, "Second")]
    assert rows("descriptions") == [(1, "one"), (2, "two")]
    assert rows("seen") == [(1, NOON), (2, NOON)]


def test_crawl_is_processed_from_responses_and_pages(spark):
    items = [{"id": 1, "title": "A", "salary": "$100,000", "roleId": "data-analyst", "listingDate": "2026-04-30T01:00:00Z"},
             {"id": 2, "title": "No page"}]
    fields = schemas.SEARCH_RESPONSES.fields
    response = {"response_id": 1, "endpoint": "search", "http_status": 200, "body": json.dumps({"data": items}),
                "ingest_seq": 1, "fetched_at": NOON}
    responses = spark.createDataFrame([tuple(response.get(f.name) for f in fields)], schemas.SEARCH_RESPONSES)
    pages = _pages(spark, (1, "detail", "x/job/1", 200, _ad("Java")), (2, "detail", "x/job/1", 200, _ad("We use Python")),
                   (3, "detail", "x/job/1", 200, "<p>no ad text</p>"), (4, "detail", "x/job/3", 200, _ad("Python")))
    words = spark.createDataFrame([("programming", "python", "Python"), ("programming", "java", "Java")],
                                  schemas.KEYWORD_MAP)
    row, = ingest.process_listings(ingest.latest_sightings(responses), ingest.crawled_descriptions(pages),
                                   words).collect()
    assert (row.job_id, row.programming, row.skill, row.search_term) == (1, ["Python"], [], "Data analyst")
    assert row.posted_date == dt.date(2026, 4, 30) and row.per_annum == 100000


def test_pages_of_one_file_are_read_by_many_tasks(spark):
    shown = '<span data-automation="totalJobsCount">1,{:03d}</span>'
    pages = _pages(spark, *[(i, "result", "https://example.org/jobs", 200, shown.format(i)) for i in range(200)])
    counts = ingest.result_count_rows(pages.coalesce(1)).withColumn("task", F.spark_partition_id())
    rows = counts.collect()
    assert sorted(r["jobs_count"] for r in rows) == list(range(1000, 1200))
    assert len({r["task"] for r in rows}) > 1
