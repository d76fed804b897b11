"""Ingest of stored crawl output into keyed tables.

* Search API responses become a listings table (last sighting per ad wins) and a daily
  trends table of related-search totals (last value per key wins).
* Detail pages become listings inserted if absent, their cleaned ad text and the
  first-attempt index; result pages become daily count snapshots.
* Descriptions missing for listed ads are back-filled from stored detail pages.

The functions above the jobs take DataFrames or a ``TableStore``. The jobs at the bottom run one
ingest over a folder of raw tables. ``root`` names the place of the tables that an earlier run
left, which the job updates and commits together; without it new ones are started.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens import schemas
from adlens.functions import salary
from adlens.functions.listing import normalize_work_type, or_unknown, standardize_term
from adlens.functions.text import clean_text
from adlens.operators import extract as X
from adlens.operators.keyed import append_new, dedup_by_key, unmatched, update_seen_index
from adlens.plans.maintain import earlier
from adlens.plans.processed import build_processed, latest_tags
from adlens.session import work_path
from adlens.sources.store import Change, TableStore, open_store
from adlens.sources.tables import Tables

API_COLUMNS = [f.name for f in schemas.API_LISTINGS.fields]
PAGE_COLUMNS = [f.name for f in schemas.PAGE_LISTINGS.fields]

# Page-state attribute feeding each listing column of a detail page.
PAGE_STATE_COLUMNS = {
    "title": "jobTitle", "advertiser": "advertiserName", "classification": "jobClassification",
    "sub_classification": "jobSubClassification", "posted": "jobPostedTime", "country": "country",
    "location": "jobLocation", "area": "jobArea", "status": "jobStatus", "listing_type": "jobListingType",
    "salary_text": "jobSalary",
}


def response_sightings(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sightings, quarantine): one listing row per data[] item of good search responses,
    ordered by (ingest_seq, position); items without an integer id are quarantined."""
    flat = X.flatten_search_results(responses)
    bad_items = flat.filter(F.col("job_id").isNull()).select(
        F.lit("search_responses").alias("source"), F.col("response_id").alias("payload_id"),
        F.concat(F.lit("no id at item "), F.col("position").cast("string")).alias("reason"))
    good = flat.filter(F.col("job_id").isNotNull())
    return good, bad_items


def latest_sightings(responses: DataFrame) -> DataFrame:
    """One listing row per ad in the responses: its last sighting by (ingest_seq, position)."""
    good, _ = response_sightings(responses)
    return dedup_by_key(good.select(*API_COLUMNS, "position"), "job_id", ["ingest_seq", "position"]).select(*API_COLUMNS)


def arrived_later(stored: Column, incoming: Column) -> Column:
    """Whether a row arrived no earlier than the stored one and differs from it, so that batches may be applied in
    any order."""
    return (incoming["ingest_seq"] >= stored["ingest_seq"]) & ~stored.eqNullSafe(incoming)


TREND_KEYS = ["keywords", "location", "search_date"]


def latest_trends(responses: DataFrame) -> DataFrame:
    """Advertised totals from related searches: one row per (keywords, location, search_date),
    the last observation by (ingest_seq, position) winning, even with a null total. Elements
    without keywords are dropped."""
    obs = X.flatten_related_searches(responses).filter(F.col("keywords").isNotNull())
    return dedup_by_key(obs.select(*TREND_KEYS, "total_jobs", "ingest_seq", "position"), TREND_KEYS,
                        ["ingest_seq", "position"]).select(*TREND_KEYS, "total_jobs")


def quarantine(store: TableStore, responses: DataFrame | None, pages: DataFrame | None) -> Change:
    """Record the payloads and the listed items that cannot be used, each with its reason."""
    bad = X.quarantine_payloads(responses, pages)
    if responses is not None:
        bad = bad.unionByName(response_sightings(responses)[1])
    return store.upsert("quarantine", bad.columns, bad.distinct())


def read_detail_pages(pages: DataFrame) -> DataFrame:
    """One row per detail page with status 200: its listing columns and cleaned ad text, and in
    ``skipped`` why the page cannot be used (null if it can: its state is readable and holds an
    integer jobId)."""
    state = X.page_state(X.ok_pages(pages, "detail"), list(set(PAGE_STATE_COLUMNS.values()) | {"jobId"}))
    rows = X.marked_texts(state, {"__desc": "jobAdDetails", "__wt": "job-detail-work-type"})
    job_id = F.col("jobId").try_cast("bigint")
    return rows.select(
        "page_id", F.when(~F.col("parsed"), "unparseable").when(job_id.isNull(), "no id").alias("skipped"),
        job_id.alias("job_id"), *[F.col(a).alias(c) for c, a in PAGE_STATE_COLUMNS.items()],
        F.coalesce("__wt", F.lit(X.UNKNOWN)).alias("work_type"), "search_term", "search_location",
        F.to_date("fetched_at").alias("search_date"), "ingest_seq", "fetched_at",
        F.coalesce(clean_text("__desc"), F.lit(X.UNKNOWN)).alias("description"))


def ingest_pages(store: TableStore, pages: DataFrame) -> None:
    """Insert the ads of detail pages into the tables ``listings``, ``descriptions``, ``seen`` and
    ``skipped``. Per new job_id the earliest page by ingest_seq gives the listing and the
    description; every attempted id is recorded once with its first fetch time. A second run
    inserts nothing. Pages are parsed once, into a work table that all four read."""
    path = work_path(store.spark, "detail_pages")
    details = read_detail_pages(pages)
    details.write.parquet(path)
    details = store.spark.read.schema(details.schema).parquet(path)
    rows = details.filter(F.col("skipped").isNull())
    stored = store.read("listings")
    new = dedup_by_key(rows, "job_id", keep="first") if stored is None else append_new(stored, rows, "job_id")
    store.insert("descriptions", "job_id", new.select("job_id", "description", "fetched_at"))
    store.insert("listings", "job_id", new.select(*PAGE_COLUMNS))
    attempts = rows.select("job_id", F.col("fetched_at").alias("seen_at"))
    store.upsert("seen", "job_id", update_seen_index(None, attempts), newer=earlier)
    store.upsert("skipped", "page_id", details.where("skipped IS NOT NULL").select("page_id", F.col("skipped").alias("reason")))


def backfill(listing_rows: DataFrame, job_descriptions: DataFrame, pages: DataFrame) -> DataFrame:
    """Description table (latest text per job_id) with ads that lack a usable description
    (none, null or '') filled from their latest stored detail page's raw ad text. Pages
    without the ad-text element fill nothing."""
    current = dedup_by_key(job_descriptions.select("job_id", "description", "ingest_seq"), "job_id", "ingest_seq",
                           keep="last")
    usable = job_descriptions.filter(F.col("description").isNotNull() & (F.col("description") != "")).select(
        "job_id").distinct()
    backlog = listing_rows.filter(F.col("job_id").isNotNull()).select("job_id").distinct().join(
        usable, "job_id", "left_anti")
    # pages are chosen by their narrow columns; bodies are read for the chosen ones only
    details = X.ok_pages(pages, "detail").select(X.id_from_url("url").alias("job_id"), "page_id", "ingest_seq")
    latest_page = dedup_by_key(details.join(backlog, "job_id", "left_semi"), "job_id", "ingest_seq", keep="last")
    bodies = pages.select("page_id", "body").join(latest_page.select("page_id", "job_id"), "page_id")
    filled = X.marked_texts(bodies.select("job_id", "body"), {"description": "jobAdDetails"}).filter(
        F.col("description").isNotNull())
    kept = current.select("job_id", "description").join(filled.select("job_id"), "job_id", "left_anti")
    return kept.unionByName(filled)


def result_count_rows(pages: DataFrame) -> DataFrame:
    """Count snapshots from result pages: displayed totals that are integers, with the
    page's term, location, day, stable key and ingest_seq.

    Reading HTML takes far longer than moving it, and pages may arrive in a file or two. So they are
    dealt to all cores first."""
    tasks = 2 * pages.sparkSession.sparkContext.defaultParallelism
    results = X.ok_pages(pages, "result").repartition(tasks, "page_id")
    counts = X.extract_result_counts(results).filter(F.col("jobs_count").isNotNull())
    return counts.select("row_key", "search_term", "location", "search_date", "jobs_count", "ingest_seq")


def first_counts(pages: DataFrame) -> DataFrame:
    """Count-snapshot rows: per row_key the first page by ingest_seq."""
    return dedup_by_key(result_count_rows(pages), "row_key", keep="first").select(
        *[f.name for f in schemas.RESULT_COUNTS.fields])


def select_unseen(pages: DataFrame, seen: DataFrame, limit: int = 100, batch_size: int = 50) -> DataFrame:
    """Ids discovered on result pages (page ingest_seq, then position) not yet attempted:
    each id's first occurrence, the first ``limit`` in discovery order, with their rank
    and fixed-size batch number. The ranking window runs over the ``limit`` rows only.

    The discovered ids are written first, so that Spark knows their size when it looks for
    them in the index: few of them are broadcast, and the index is not shuffled."""
    found = X.result_ids(X.ok_pages(pages, "result"))
    path = work_path(pages.sparkSession, "discovered_ids")
    found.groupBy("job_id").agg(F.min(F.struct("ingest_seq", "position")).alias("o")).write.parquet(path)
    first = pages.sparkSession.read.parquet(path)
    top = unmatched(first, seen, "job_id").orderBy("o").limit(limit)
    ranked = top.withColumn("rank", (F.row_number().over(Window.orderBy("o")) - 1).cast("int"))
    return ranked.select("job_id", "rank", (F.col("rank") / batch_size).cast("int").alias("batch"))


# ---------------------------------------------------------------- jobs over a folder of raw tables

def ingest_search_responses(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Listings from stored search responses, the latest sighting of each ad; unusable responses
    and items without an id go to the table ``quarantine``."""
    responses = Tables(spark, tables_dir).search_responses
    store = open_store(spark, root, "ingest_search_responses")
    quarantine(store, responses, None)
    store.upsert("listings", "job_id", latest_sightings(responses), newer=arrived_later)
    store.commit()
    return store.read("listings")


def ingest_related_searches(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Daily trends of advertised totals from stored related-search responses; unusable responses
    go to the table ``quarantine``."""
    responses = Tables(spark, tables_dir).search_responses
    store = open_store(spark, root, "ingest_related_searches")
    quarantine(store, responses.filter(F.col("endpoint") == "related"), None)
    store.upsert("trends", TREND_KEYS, latest_trends(responses))
    store.commit()
    return store.read("trends")


def ingest_detail_pages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Listings inserted from stored detail pages, with their descriptions and the seen index."""
    store = open_store(spark, root, "ingest_detail_pages")
    ingest_pages(store, Tables(spark, tables_dir).html_pages)
    store.commit()
    return store.read("listings")


def backfill_descriptions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The description table with missing descriptions filled from stored detail pages."""
    t = Tables(spark, tables_dir)
    store = open_store(spark, root, "backfill_descriptions")
    store.upsert("descriptions", "job_id", backfill(t.listing_rows, t.job_descriptions, t.html_pages))
    store.commit()
    return store.read("descriptions")


def catch_up_and_process(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Fill missing ad texts from stored detail pages, then refresh the processed table from
    the filled texts, so that newly described ads appear in it. Both tables are committed
    together; a second run over them changes neither."""
    t = Tables(spark, tables_dir)
    store = open_store(spark, root, "catch_up_and_process")
    filled = store.upsert("descriptions", "job_id", backfill(t.listing_rows, t.job_descriptions, t.html_pages)).rows
    store.upsert("processed", "job_id", build_processed(t.listing_rows, one_text_per_ad(filled), t.keyword_map))
    store.commit()
    return store.read("processed")


def one_text_per_ad(descriptions: DataFrame) -> DataFrame:
    """Descriptions that hold one text per ad, with the order of arrival that tagging asks for."""
    return descriptions.select("job_id", "description", F.lit(0).cast("long").alias("ingest_seq"))


def crawled_descriptions(pages: DataFrame) -> DataFrame:
    """``(job_id, description, ingest_seq)``: raw ad text of each ad's latest detail page that
    has one (highest ingest_seq, then highest page_id)."""
    details = X.ok_pages(pages, "detail").select(X.id_from_url("url").alias("job_id"), "page_id", "ingest_seq", "body")
    texts = X.marked_texts(details, {"description": "jobAdDetails"}).filter(F.col("description").isNotNull())
    return dedup_by_key(texts, "job_id", ["ingest_seq", "page_id"], keep="last").drop("page_id")


def process_listings(listings: DataFrame, descriptions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Processed rows of the described ads among API ``listings``: tags of the text, a readable
    search term, the work type's standard name and pay in figures."""
    rows = listings.join(latest_tags(descriptions, dictionary), "job_id").select(
        *[F.col(c) for c in API_COLUMNS if c not in ("posted", "search_term", "work_type", "salary_text", "ingest_seq")],
        F.col("posted").alias("posted_date"), standardize_term("search_term").alias("search_term"),
        normalize_work_type("work_type").alias("work_type"), or_unknown("salary_text").alias("salary_text"),
        *schemas.CATEGORIES)
    return salary.normalize(rows, "salary_text", prefix="__s").select(
        *[c for c in schemas.PROCESSED_COLUMNS if c not in ("status", "listing_type")])


def apply_crawl(store: TableStore, responses: DataFrame, pages: DataFrame, dictionary: DataFrame) -> dict[str, Change]:
    """Bring a crawl's responses and pages into the tables ``listings``, ``descriptions``,
    ``trends`` and ``processed``; returns what changed in each. Unusable input goes to
    ``quarantine``.

    Rows of this crawl replace stored ones whole. Only ads that the crawl holds are processed
    anew. Nothing is visible to others before the store is committed."""
    quarantine(store, responses, pages)
    changes = {
        "listings": store.upsert("listings", "job_id", latest_sightings(responses)),
        "descriptions": store.upsert("descriptions", "job_id", crawled_descriptions(pages).select("job_id", "description")),
        "trends": store.upsert("trends", TREND_KEYS, latest_trends(responses)),
    }
    met = changes["listings"].rows.select("job_id").union(changes["descriptions"].rows.select("job_id")).distinct()
    rows = process_listings(store.read("listings").join(met, "job_id", "left_semi"),
                            one_text_per_ad(store.read("descriptions").join(met, "job_id", "left_semi")), dictionary)
    return changes | {"processed": store.upsert("processed", "job_id", rows)}


def process_crawl(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """From a crawl's stored responses and ad pages to the processed table in one run. A second
    run over the same input changes no table."""
    t = Tables(spark, tables_dir)
    store = open_store(spark, root, "process_crawl")
    apply_crawl(store, t.search_responses, t.html_pages, t.keyword_map)
    store.commit()
    return store.read("processed")


def crawl_month_by_month(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the crawl job once for each month of stored responses and pages, on the tables that the
    months before left, and report what each run added and changed and the rows it left.

    Repeating the latest month on the same tables adds and changes nothing."""
    t = Tables(spark, tables_dir)
    store = open_store(spark, root, "crawl_month_by_month")
    month = F.date_format("fetched_at", "yyyy-MM")
    months = t.search_responses.select(month.alias("run")).union(t.html_pages.select(month)).distinct()
    log = []
    for run, in months.where("run IS NOT NULL").orderBy("run").collect():
        changes = apply_crawl(store, t.search_responses.where(month == run), t.html_pages.where(month == run), t.keyword_map)
        log += [(run, name, c.added, c.changed, store.read(name).count()) for name, c in changes.items()]
        store.commit()
    return spark.createDataFrame(log, "run string, table_name string, added bigint, changed bigint, total bigint")


def extract_result_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Displayed total, context and stable key of each stored result page."""
    out = X.extract_result_counts(X.ok_pages(Tables(spark, tables_dir).html_pages, "result"))
    return out.select("page_id", "search_term", "location", "search_date", "jobs_count", "row_key")


def record_result_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Daily count snapshots from stored result pages, first value per key kept."""
    store = open_store(spark, root, "record_result_counts")
    store.insert("counts", "row_key", first_counts(Tables(spark, tables_dir).html_pages))
    store.commit()
    return store.read("counts")


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored responses and pages that cannot be used, with the reason, kept apart."""
    t = Tables(spark, tables_dir)
    path = work_path(spark, "quarantine")
    X.quarantine_payloads(t.search_responses, t.html_pages).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def select_unseen_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next ids to fetch, in discovery order, grouped into batches."""
    t = Tables(spark, tables_dir)
    return select_unseen(t.html_pages, t.seen_index)


def extract_result_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ad card of stored result pages."""
    return X.extract_cards(X.ok_pages(Tables(spark, tables_dir).html_pages, "result"))


def extract_detail_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad text and displayed work type of stored detail pages."""
    return X.extract_details(X.ok_pages(Tables(spark, tables_dir).html_pages, "detail"))


def extract_page_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen state attributes of each stored detail page."""
    st = X.page_state(X.ok_pages(Tables(spark, tables_dir).html_pages, "detail"))
    return st.select("page_id", "parsed", *X.STATE_ATTRIBUTES)


def extract_result_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad ids carried in the state of each stored result page, in page order."""
    ids = X.result_ids(X.ok_pages(Tables(spark, tables_dir).html_pages, "result"))
    return ids.select("page_id", "position", "job_id", "jobs_count")


# Reference SQL for the response-flattening jobs, over the raw tables as views of the same names.
RESPONSE_PAGING_SQL = """
SELECT response_id,
  CAST(body::JSON ->> '$.totalCount' AS BIGINT) AS total_count,
  CAST(body::JSON ->> '$.totalPages' AS BIGINT) AS total_pages,
  CAST(body::JSON ->> '$.solMetadata.pageNumber' AS BIGINT) AS page_number,
  CAST(body::JSON ->> '$.solMetadata.totalJobCount' AS BIGINT) AS total_job_count,
  CAST(coalesce(json_array_length(body::JSON, '$.data'), 0) AS BIGINT) AS items
FROM search_responses
WHERE endpoint = 'search' AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
"""

_SEARCH_ITEMS = """
r AS (
  SELECT response_id, ingest_seq, fetched_at, body::JSON -> '$.data' AS items
  FROM search_responses
  WHERE endpoint = 'search' AND http_status = 200 AND json_valid(body)),
item AS (
  SELECT response_id, ingest_seq, fetched_at, CAST(i AS INTEGER) AS position, items -> i AS it
  FROM r, range(CAST(coalesce(json_array_length(items), 0) AS BIGINT)) t(i)),
flat AS (
  SELECT response_id, position,
    TRY_CAST(it ->> 'id' AS BIGINT) AS job_id,
    it ->> 'title' AS title,
    it -> 'advertiser' ->> 'description' AS advertiser,
    it -> 'classification' ->> 'description' AS classification,
    it -> 'subClassification' ->> 'description' AS sub_classification,
    CASE WHEN regexp_full_match(substr(it ->> 'listingDate', 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(substr(it ->> 'listingDate', 1, 10) AS DATE) END AS posted,
    it -> 'jobLocation' ->> 'countryCode' AS country,
    it ->> 'suburb' AS location,
    it ->> 'area' AS area,
    it ->> 'workType' AS work_type,
    it ->> 'salary' AS salary_text,
    it ->> 'teaser' AS teaser,
    it ->> 'roleId' AS search_term,
    it ->> 'location' AS search_location,
    CAST(fetched_at AS DATE) AS search_date,
    ingest_seq
  FROM item)"""

SEARCH_RESULT_ROWS_SQL = "WITH " + _SEARCH_ITEMS + """
SELECT * EXCLUDE (ingest_seq) FROM flat
"""

LATEST_SEARCH_LISTINGS_SQL = "WITH " + _SEARCH_ITEMS + """
SELECT * EXCLUDE (response_id, position, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq DESC, position DESC) AS rn
  FROM flat WHERE job_id IS NOT NULL) WHERE rn = 1
"""

LATEST_TRENDS_SQL = """
WITH r AS (
  SELECT ingest_seq, search_location, fetched_at, body::JSON -> '$.relatedSearches' AS items
  FROM search_responses
  WHERE endpoint = 'related' AND http_status = 200 AND json_valid(body)),
obs AS (
  SELECT ingest_seq, i AS position, items -> i ->> 'keywords' AS keywords, search_location AS location,
    CAST(fetched_at AS DATE) AS search_date, CAST(items -> i ->> 'totalJobs' AS BIGINT) AS total_jobs
  FROM r, range(CAST(coalesce(json_array_length(items), 0) AS BIGINT)) t(i))
SELECT keywords, location, search_date, total_jobs FROM (
  SELECT *, row_number() OVER (PARTITION BY keywords, location, search_date
                               ORDER BY ingest_seq DESC, position DESC) AS rn
  FROM obs WHERE keywords IS NOT NULL) WHERE rn = 1
"""

RELATED_SEARCH_ROWS_SQL = """
WITH r AS (
  SELECT response_id, search_location, fetched_at, body::JSON -> '$.relatedSearches' AS items
  FROM search_responses
  WHERE endpoint = 'related' AND http_status = 200 AND json_valid(body))
SELECT response_id, CAST(i AS INTEGER) AS position,
  items -> i ->> 'keywords' AS keywords,
  search_location AS location,
  CAST(fetched_at AS DATE) AS search_date,
  CAST(items -> i ->> 'totalJobs' AS BIGINT) AS total_jobs
FROM r, range(CAST(coalesce(json_array_length(items), 0) AS BIGINT)) t(i)
"""


def flatten_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ad returned in stored search responses."""
    return X.flatten_search_results(Tables(spark, tables_dir).search_responses).drop("ingest_seq")


def flatten_related_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per related-search suggestion in stored responses."""
    return X.flatten_related_searches(Tables(spark, tables_dir).search_responses).drop("ingest_seq")


def flatten_response_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paging metadata of each stored search response."""
    return X.flatten_response_metadata(Tables(spark, tables_dir).search_responses)


def flatten_bullet_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per bullet point of each ad in stored search responses."""
    return X.flatten_bullet_points(Tables(spark, tables_dir).search_responses)
