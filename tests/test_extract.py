"""Extraction from stored pages and responses, including malformed payloads.

All pages and responses below are made up for the tests."""

import json
from adlens.operators import extract as X

DETAIL = (
    '<html><body><div data-automation="jobAdDetails"><div class="ad"><p>Use <b>Python</b> &amp; SQL'
    '<br>daily<li>one<li>two</p></div></div><span data-automation="job-detail-work-type">Full&nbsp;time</span>'
    '<script data-automation="server-state">\n'
    'window.APP = {"note":"</p>"};\n'
    'window.DL_STATE = {"jobId":"42","jobTitle":"Data (scope undefined)","jobArea":undefined,'
    '"jobSalary":null,"jobStatus":7};\n'
    '</script></body></html>'
)
RESULT = (
    '<div><span data-automation="totalJobsCount">1,234</span>'
    '<div data-automation="searchResults">'
    '<article data-automation="normalJob"><a data-automation="jobTitle" href="/job/11?a=1&amp;b=2">A</a>'
    '<a data-automation="jobCompany">Co</a></article>'
    '<article data-automation="normalJob"><a data-automation="jobTitle" href="/job/x">B</a></article>'
    '</div><article data-automation="normalJob"><a data-automation="jobTitle" href="/job/99?">outside</a></article>'
    '<script data-automation="server-state">\nwindow.DL_STATE = {"jobsCount": 77};\n'
    'window.REDUX_STATE = {"results": {"jobIds": ["11", 12, "x", "11"]}};\n</script></div>'
)
PAGE_SCHEMA = ("page_id bigint, url string, kind string, body string, search_term string, search_location string, "
               "fetched_at timestamp_ntz, http_status int, ingest_seq bigint")


def _pages(spark, rows):
    import datetime as dt
    full = [(i, url, kind, body, "data-analyst", "X", dt.datetime(2026, 5, 1, 10), status, i)
            for i, (url, kind, body, status) in enumerate(rows)]
    return spark.createDataFrame(full, PAGE_SCHEMA)


def test_page_state_and_details(spark):
    pages = _pages(spark, [("https://x/job/42?r=1", "detail", DETAIL, 200),
                           ("https://x/job/43", "detail", "<html>no state", 200),
                           ("https://x/job/44", "detail", DETAIL[:300], 200)])
    st = {r["page_id"]: r for r in X.page_state(pages).collect()}
    assert st[0]["parsed"] and st[0]["jobId"] == "42" and st[0]["jobTitle"] == "Data (scope undefined)"
    assert st[0]["jobArea"] is None and st[0]["jobSalary"] is None and st[0]["country"] == "Unknown"
    assert st[0]["jobStatus"] == "7"
    assert not st[1]["parsed"] and st[1]["jobId"] is None
    assert not st[2]["parsed"]
    det = {r["page_id"]: r for r in X.extract_details(pages).collect()}
    assert det[0]["job_id"] == 42 and det[0]["description"] == "Use Python & SQLdailyonetwo"
    assert det[1]["description"] == "Unknown" and det[1]["work_type"] == "Unknown"


def test_result_pages(spark):
    pages = _pages(spark, [("https://x/search", "result", RESULT, 200)])
    cards = [tuple(r) for r in X.extract_cards(pages).select("position", "job_id", "title", "link", "company").collect()]
    assert cards == [(0, 11, "A", "/job/11?a=1&b=2", "Co"), (1, None, "B", "/job/x", "Unknown")]
    ids = [tuple(r) for r in X.result_ids(pages).orderBy("position").select("position", "job_id", "jobs_count")
           .collect()]
    assert ids == [(0, 11, 77), (1, 12, 77), (3, 11, 77)]
    counts = X.extract_result_counts(pages).collect()[0]
    assert counts["jobs_count"] == 1234 and len(counts["row_key"]) == 64


def test_count_key_is_sha256_of_compact_json(spark):
    import datetime as dt
    import hashlib

    from pyspark.sql import functions as F
    df = spark.createDataFrame([("data-analyst", "Port Aldren", dt.date(2026, 5, 1))], "t string, l string, d date")
    key = df.select(X.count_key(F.col("t"), F.col("l"), F.col("d"))).first()[0]
    text = json.dumps({"search_term": "data-analyst", "location": "Port Aldren", "search_date": "2026-05-01"},
                      separators=(",", ":"))
    assert key == hashlib.sha256(text.encode()).hexdigest()


def _responses(spark, bodies):
    import datetime as dt
    rows = [(i, ep, "u", "T", "L", 1, dt.datetime(2026, 5, 2, 3), st, b, i * 10) for i, (ep, st, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id bigint, endpoint string, url string, search_term string, "
                                       "search_location string, page_no int, fetched_at timestamp_ntz, "
                                       "http_status int, body string, ingest_seq bigint")


def test_search_responses(spark):
    body = json.dumps({"totalCount": 5, "totalPages": 1, "solMetadata": {"pageNumber": 1},
                       "data": [{"id": 1, "title": "A", "advertiser": None, "listingDate": "2026-04-30T23:00:00Z",
                                 "bulletPoints": ["x", "y"]},
                                {"id": "2", "title": "B", "advertiser": {"description": "Co"}, "bulletPoints": []},
                                {"id": "abc", "title": "C"}]})
    resp = _responses(spark, [("search", 200, body), ("search", 200, body[:40]), ("search", 429, None),
                              ("related", 200, json.dumps({"relatedSearches": [{"keywords": "K", "totalJobs": None}]})),
                              ("search", 500, json.dumps({"error": "boom"}))])
    flat = [tuple(r) for r in X.flatten_search_results(resp).select("position", "job_id", "advertiser", "posted")
            .collect()]
    assert [f[:3] for f in flat] == [(0, 1, None), (1, 2, "Co"), (2, None, None)]
    assert str(flat[0][3]) == "2026-04-30"
    bullets = [tuple(r) for r in X.flatten_bullet_points(resp).select("item_position", "bullet_position", "bullet")
               .collect()]
    assert bullets == [(0, 0, "x"), (0, 1, "y")]
    meta = {r["response_id"]: r for r in X.flatten_response_metadata(resp).collect()}
    assert meta[0]["items"] == 3 and meta[0]["page_number"] == 1 and meta[4]["items"] == 0
    assert 1 not in meta
    rel = X.flatten_related_searches(resp).collect()
    assert len(rel) == 1 and rel[0]["total_jobs"] is None
    bad = {(r["payload_id"], r["reason"]) for r in X.quarantine_payloads(resp, None).collect()}
    assert bad == {(1, "unparseable"), (2, "status"), (4, "status")}
