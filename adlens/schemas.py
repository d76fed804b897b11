"""Declared schemas of the raw inputs and of the tables the jobs maintain."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS = T.TimestampNTZType()
DT = T.DateType()
TAGS = T.ArrayType(S)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One row per sighting of an ad in a search, as landed by the crawlers.
LISTING_ROWS = _schema(
    ("job_id", L), ("title", S), ("advertiser", S), ("classification", S), ("sub_classification", S),
    ("posted", S), ("country", S), ("location", S), ("area", S), ("work_type", S), ("salary_text", S),
    ("teaser", S), ("status", S), ("listing_type", S), ("search_term", S), ("search_location", S),
    ("search_date", DT), ("fetched_at", TS), ("ingest_seq", L), ("source", S),
)
LISTING_COLUMNS = [f.name for f in LISTING_ROWS.fields]

JOB_DESCRIPTIONS = _schema(("job_id", L), ("description", S), ("fetched_at", TS), ("ingest_seq", L))

HTML_PAGES = _schema(
    ("page_id", L), ("url", S), ("kind", S), ("body", S), ("search_term", S), ("search_location", S),
    ("fetched_at", TS), ("http_status", I), ("ingest_seq", L),
)

SEARCH_RESPONSES = _schema(
    ("response_id", L), ("endpoint", S), ("url", S), ("search_term", S), ("search_location", S),
    ("page_no", I), ("fetched_at", TS), ("http_status", I), ("body", S), ("ingest_seq", L),
)

SEEN_INDEX = _schema(("job_id", L), ("seen_at", TS))

KEYWORD_MAP = _schema(("category", S), ("token", S), ("label", S))

RAW_TABLES = {
    "listing_rows": LISTING_ROWS,
    "job_descriptions": JOB_DESCRIPTIONS,
    "html_pages": HTML_PAGES,
    "search_responses": SEARCH_RESPONSES,
    "seen_index": SEEN_INDEX,
    "keyword_map": KEYWORD_MAP,
}

# Default keyword categories, in the order their tag columns appear.
CATEGORIES = ("skill", "programming", "qualification")

# The enriched, one-row-per-ad table the reports read.
PROCESSED = _schema(
    ("job_id", L), ("title", S), ("advertiser", S), ("classification", S), ("sub_classification", S),
    ("posted_date", DT), ("country", S), ("location", S), ("area", S), ("work_type", S),
    ("salary_text", S), ("teaser", S), ("status", S), ("listing_type", S), ("search_term", S),
    ("search_location", S), ("search_date", DT), ("skill", TAGS), ("programming", TAGS),
    ("qualification", TAGS), ("salary_min", D), ("salary_max", D), ("per_annum", D), ("per_hour", D),
    ("per_day", D), ("salary_formatted", S),
)
PROCESSED_COLUMNS = [f.name for f in PROCESSED.fields]

# Listings built from search API responses.
API_LISTINGS = _schema(
    ("job_id", L), ("title", S), ("advertiser", S), ("classification", S), ("sub_classification", S),
    ("posted", DT), ("country", S), ("location", S), ("area", S), ("work_type", S), ("salary_text", S),
    ("teaser", S), ("search_term", S), ("search_location", S), ("search_date", DT), ("ingest_seq", L),
)

# Listings built from stored detail pages.
PAGE_LISTINGS = _schema(
    ("job_id", L), ("title", S), ("advertiser", S), ("classification", S), ("sub_classification", S),
    ("posted", S), ("country", S), ("location", S), ("area", S), ("work_type", S), ("salary_text", S),
    ("status", S), ("listing_type", S), ("search_term", S), ("search_location", S), ("search_date", DT),
)

TRENDS = _schema(("keywords", S), ("location", S), ("search_date", DT), ("total_jobs", L))

RESULT_COUNTS = _schema(
    ("row_key", S), ("search_term", S), ("location", S), ("search_date", DT), ("jobs_count", L),
)

# Word-cloud export of pay phrases.
WORD_CLOUD = _schema(("weight", L), ("word", S), ("color", S), ("url", S))
