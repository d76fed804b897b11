"""Extraction from stored HTML pages and API responses.

* HTML element text (result cards, ad text, displayed totals) needs a tolerant HTML
  reading, so it runs as Python over Arrow batches (``mapInArrow``), one page at a time,
  with no shuffle. The body goes to Python with the few columns that the result carries.
  Sessions should bound ``spark.sql.execution.arrow.maxBytesPerBatch`` (the local session
  uses 64 MB), so that a batch of large pages is cut by size, not only by record count.
* The state scripts embedded in pages and the API's JSON bodies are handled with built-in
  regular-expression and JSON functions against declared schemas.

Malformed payloads never fail a job: they yield nulls or no rows, and
``quarantine_payloads`` lists them with a reason.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.html import first_element, first_text, marked_elements
from adlens.functions.text import SPACE_CLASS
from adlens.session import ship_package

UNKNOWN = "Unknown"

# The state script and the JSON assigned on one of its lines.
STATE_SCRIPT = r'(?s)<script[^>]*data-automation="server-state"[^>]*>(.*?)(?:</script>|$)'
# A bare `undefined` outside JSON strings: an even number of unescaped quotes follows it.
BARE_UNDEFINED = r'\bundefined\b(?=(?:[^"\\]|\\.)*+(?:"(?:[^"\\]|\\.)*+"(?:[^"\\]|\\.)*+)*+$)'
# Page-state attributes of a detail page, in output order.
STATE_ATTRIBUTES = ["country", "advertiserName", "jobId", "jobTitle", "jobStatus", "jobListingType",
                    "jobPostedTime", "jobArea", "jobLocation", "jobClassification", "jobSubClassification",
                    "jobWorkType", "jobSalary"]

# Declared schema of a search API response body. Ids and counts are read as text and cast,
# because the API sends them both as numbers and as quoted numbers.
_DESC = "struct<description:string>"
SEARCH_ITEM = (f"struct<id:string,title:string,advertiser:{_DESC},classification:{_DESC},"
               f"subClassification:{_DESC},listingDate:string,location:string,"
               "jobLocation:struct<countryCode:string>,roleId:string,salary:string,teaser:string,"
               "workType:string,suburb:string,area:string,bulletPoints:array<string>,isPremium:boolean>")
SEARCH_BODY = (f"struct<totalCount:string,totalPages:string,data:array<{SEARCH_ITEM}>,"
               "solMetadata:struct<pageNumber:string,totalJobCount:string,requestToken:string>>")
RELATED_BODY = "struct<relatedSearches:array<struct<keywords:string,totalJobs:string,type:string>>>"
REDUX_STATE_SCHEMA = "struct<results:struct<jobIds:array<string>>>"


# Follows a text that is read as the first element of a JSON array.
END_MARK = "end of text"


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value. A repeated key is allowed; anything behind
    the value is not. False for null and blank texts.

    The text is read as the first of two array elements, so a value that ends early or goes on
    leaves the mark behind it out of place."""
    read = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')), "array<string>",
                       {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(read) == 2) & (F.get(read, F.lit(1)) == END_MARK), F.lit(False))


# ---------------------------------------------------------------- page state (JVM side)

def state_json(body: Column, marker: str) -> Column:
    """The JSON text assigned on the last line of the state script that contains
    ``marker``: from the line's first '= ' to its last ';', with bare ``undefined`` values
    read as null. Null when any step fails or the text is not JSON."""
    script = F.regexp_extract(body, STATE_SCRIPT, 1)
    lines = F.regexp_extract_all(script, F.lit(f"(?m)^.*{marker}.*$"), 0)
    line = F.try_element_at(lines, F.lit(-1))
    captured = F.regexp_extract(line, r"^.*?= (.*);", 1)
    fixed = F.regexp_replace(captured, BARE_UNDEFINED, "null")
    return F.get(F.filter(F.array(fixed), is_json), F.lit(0))  # finds the text only once


def state_parses(body: Column, marker: str = "DL_STATE") -> Column:
    """True when the state line holds valid JSON."""
    return state_json(body, marker).isNotNull()


def page_state(pages: DataFrame, attributes: list[str] = STATE_ATTRIBUTES) -> DataFrame:
    """Per page: ``parsed`` and one text column per attribute of the ``DL_STATE`` object.

    A present key gives its value as text (null for an explicit null); an absent key gives
    'Unknown'. When parsing fails, ``parsed`` is false and all attributes are null."""
    m = F.from_json(state_json(F.col("body"), "DL_STATE"), "map<string,string>")
    staged = pages.withColumn("__state", m)
    st = F.col("__state")
    cols = [F.when(st.isNull(), F.lit(None).cast("string"))
            .when(F.map_contains_key(st, a), st[a]).otherwise(F.lit(UNKNOWN)).alias(a) for a in attributes]
    return staged.select("*", st.isNotNull().alias("parsed"), *cols).drop("__state")


def result_ids(pages: DataFrame) -> DataFrame:
    """One row per id in a result page's ``REDUX_STATE`` ``results.jobIds``, position from 0
    in array order, with the page's ``jobsCount``. Ids that are not integers are dropped;
    pages without a readable state give no rows."""
    redux = F.from_json(state_json(F.col("body"), "REDUX_STATE"), REDUX_STATE_SCHEMA)
    dl = F.from_json(state_json(F.col("body"), "DL_STATE"), "struct<jobsCount:string>")
    staged = pages.select("*", redux["results"]["jobIds"].alias("__ids"),
                          dl["jobsCount"].try_cast("bigint").alias("jobs_count"))
    exploded = staged.select("*", F.posexplode("__ids").alias("position", "__id")).drop("__ids")
    return (exploded.withColumn("job_id", F.col("__id").try_cast("bigint"))
            .filter(F.col("job_id").isNotNull()).drop("__id"))


def id_from_url(url: Column | str) -> Column:
    """The digits after '/job/' in a URL, as bigint."""
    u = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(u, r"/job/([0-9]+)", 1).try_cast("bigint")


# ---------------------------------------------------------------- HTML text (Python side)

def _bodies(batch: pa.RecordBatch) -> list[str | None]:
    raw = batch.column(batch.schema.get_field_index("__body")).to_pylist()
    return [None if b is None else b.decode("utf-8", errors="ignore") for b in raw]


def _card_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = ["title", "link", "company", "location", "classification"]
    for batch in batches:
        ids = batch.column(batch.schema.get_field_index("page_id")).to_pylist()
        out = {k: [] for k in ["page_id", "position"] + fields}
        for pid, body in zip(ids, _bodies(batch)):
            els = marked_elements(body)
            containers = [e.index for e in els if e.mark == "searchResults"]
            pos = 0
            for e in els:
                if e.mark != "normalJob" or not any(c in e.ancestors for c in containers):
                    continue
                title_el = first_element(els, "jobTitle", within=e.index)
                out["page_id"].append(pid)
                out["position"].append(pos)
                out["title"].append(title_el.text if title_el else UNKNOWN)
                out["link"].append(title_el.attrs.get("href") or UNKNOWN if title_el else UNKNOWN)
                for f, mark in (("company", "jobCompany"), ("location", "jobLocation"),
                                ("classification", "jobClassification")):
                    t = first_text(els, mark, within=e.index)
                    out[f].append(UNKNOWN if t is None else t)
                pos += 1
        yield pa.RecordBatch.from_pydict(out, schema=_CARD_SCHEMA)


_CARD_SCHEMA = pa.schema([("page_id", pa.int64()), ("position", pa.int32()), ("title", pa.string()),
                          ("link", pa.string()), ("company", pa.string()), ("location", pa.string()),
                          ("classification", pa.string())])


def _marked_text_rows(marks: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = {name: [] for name in marks}
            for body in _bodies(batch):
                els = marked_elements(body)
                for name, mark in marks.items():
                    texts[name].append(first_text(els, mark))
            kept = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != "__body"}
            yield pa.RecordBatch.from_pydict(kept | {n: pa.array(t, pa.string()) for n, t in texts.items()})
    return run


def _with_binary_body(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The only columns that Python tasks need, once their workers can import this package."""
    ship_package(pages.sparkSession)
    return pages.select(*keep, F.col("body").cast("binary").alias("__body"))


def marked_texts(pages: DataFrame, marks: dict[str, str]) -> DataFrame:
    """``pages`` with ``body`` replaced by the text of the first element with each
    ``data-automation`` mark (null when missing). ``marks`` maps new columns to marks. Invalid
    UTF-8 is dropped. The other columns pass through Python: select those needed first."""
    keep = [c for c in pages.columns if c != "body"]
    schema = T.StructType([*pages.select(*keep).schema, *[T.StructField(n, T.StringType()) for n in marks]])
    return _with_binary_body(pages, keep).mapInArrow(_marked_text_rows(marks), schema)


def extract_cards(pages: DataFrame) -> DataFrame:
    """One row per ``normalJob`` card inside ``searchResults``, numbered from 0 per page:
    title, link (href, entities decoded), company, location and classification ('Unknown'
    when missing) and the ad id between '/job/' and '?' in the link."""
    ddl = ("page_id bigint, position int, title string, link string, company string, location string, "
           "classification string")
    cards = _with_binary_body(pages, ["page_id"]).mapInArrow(_card_rows, ddl)
    return cards.select("page_id", "position", F.regexp_extract("link", r"/job/([0-9]+)\?", 1)
                        .try_cast("bigint").alias("job_id"), "title", "link", "company", "location",
                        "classification")


def extract_details(pages: DataFrame) -> DataFrame:
    """Per detail page: the ad id from its URL, the ad text and the displayed work type
    ('Unknown' for a missing element), as written (not lower-cased or cleaned)."""
    texts = marked_texts(pages.select("page_id", id_from_url("url").alias("job_id"), "body"),
                         {"description": "jobAdDetails", "work_type": "job-detail-work-type"})
    return texts.select(
        "page_id", "job_id", F.coalesce("description", F.lit(UNKNOWN)).alias("description"),
        F.coalesce("work_type", F.lit(UNKNOWN)).alias("work_type"))


def displayed_total(text: Column) -> Column:
    """A displayed total such as '18,338' as bigint; null if not an integer."""
    trimmed = F.regexp_replace(F.replace(text, F.lit(","), F.lit("")), f"^[{SPACE_CLASS}]+|[{SPACE_CLASS}]+$", "")
    return trimmed.try_cast("bigint")


def count_key(term: Column, location: Column, day: Column) -> Column:
    """Stable key of a (term, location, day) count: lower-case hex SHA-256 of the UTF-8 JSON
    object {"search_term":..,"location":..,"search_date":"yyyy-MM-dd"}, no spaces."""
    return F.sha2(F.to_json(F.struct(term.alias("search_term"), location.alias("location"),
                                     F.date_format(day, "yyyy-MM-dd").alias("search_date"))), 256)


def extract_result_counts(pages: DataFrame) -> DataFrame:
    """Per result page: the displayed total with its search context and stable key."""
    context = pages.select("page_id", "search_term", F.col("search_location").alias("location"),
                           F.to_date("fetched_at").alias("search_date"), "ingest_seq", "body")
    out = marked_texts(context, {"__total": "totalJobsCount"}).withColumn(
        "jobs_count", displayed_total(F.col("__total")))
    return out.withColumn("row_key", count_key(F.col("search_term"), F.col("location"), F.col("search_date"))).drop(
        "__total")


# ---------------------------------------------------------------- API responses (JVM side)

def ok_pages(pages: DataFrame, kind: str) -> DataFrame:
    return pages.filter((F.col("kind") == kind) & (F.col("http_status") == 200))


def ok_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Responses of ``endpoint`` with status 200 and a body that parses as JSON."""
    return responses.filter((F.col("endpoint") == endpoint) & (F.col("http_status") == 200)
                            & is_json(F.col("body")))


def search_items(responses: DataFrame) -> DataFrame:
    """One row per ``data[]`` item of good search responses, with the response's context:
    response_id, ingest_seq, position, the raw id text and the item struct."""
    parsed = ok_responses(responses, "search").select(
        "response_id", "ingest_seq", "search_location", "fetched_at",
        F.from_json("body", SEARCH_BODY)["data"].alias("__data"))
    return parsed.select("response_id", "ingest_seq", "fetched_at", F.posexplode("__data").alias("position", "item"))


def flatten_search_results(responses: DataFrame) -> DataFrame:
    """One row per returned ad: fourteen nested paths selected and renamed; absent paths
    and explicit nulls give null; the listing time becomes its calendar date."""
    it = F.col("item")
    return search_items(responses).select(
        "response_id", "position",
        it["id"].try_cast("bigint").alias("job_id"),
        it["title"].alias("title"),
        it["advertiser"]["description"].alias("advertiser"),
        it["classification"]["description"].alias("classification"),
        it["subClassification"]["description"].alias("sub_classification"),
        F.try_to_date(F.substring(it["listingDate"], 1, 10), "yyyy-MM-dd").alias("posted"),
        it["jobLocation"]["countryCode"].alias("country"),
        it["suburb"].alias("location"),
        it["area"].alias("area"),
        it["workType"].alias("work_type"),
        it["salary"].alias("salary_text"),
        it["teaser"].alias("teaser"),
        it["roleId"].alias("search_term"),
        it["location"].alias("search_location"),
        F.to_date("fetched_at").alias("search_date"),
        "ingest_seq",
    )


def flatten_related_searches(responses: DataFrame) -> DataFrame:
    """One row per related-search suggestion: keywords, the response's location and day,
    and the advertised total."""
    parsed = ok_responses(responses, "related").select(
        "response_id", "ingest_seq", F.col("search_location").alias("location"),
        F.to_date("fetched_at").alias("search_date"),
        F.from_json("body", RELATED_BODY)["relatedSearches"].alias("__r"))
    ex = parsed.select("response_id", "ingest_seq", "location", "search_date",
                       F.posexplode("__r").alias("position", "r"))
    return ex.select("response_id", "position", F.col("r")["keywords"].alias("keywords"), "location",
                     "search_date", F.col("r")["totalJobs"].try_cast("bigint").alias("total_jobs"), "ingest_seq")


def flatten_response_metadata(responses: DataFrame) -> DataFrame:
    """Paging metadata of each search response whose body is a JSON object (any status)."""
    good = responses.filter((F.col("endpoint") == "search") & is_json(F.col("body"))
                            & F.json_object_keys("body").isNotNull())
    b = F.from_json("body", SEARCH_BODY)
    return good.select(
        "response_id",
        b["totalCount"].try_cast("bigint").alias("total_count"),
        b["totalPages"].try_cast("bigint").alias("total_pages"),
        b["solMetadata"]["pageNumber"].try_cast("bigint").alias("page_number"),
        b["solMetadata"]["totalJobCount"].try_cast("bigint").alias("total_job_count"),
        F.coalesce(F.size(b["data"]), F.lit(0)).cast("bigint").alias("items"),
    )


def flatten_records(df: DataFrame, body_col: str, schema: str, path: list[str], keep: list[str] | None = None,
                    fields: dict[str, str] | None = None) -> DataFrame:
    """Explode the nested arrays along ``path`` of a JSON column parsed with ``schema``.

    ``path`` lists array fields from the top, e.g. ``["data", "bulletPoints"]``. Each level
    adds a ``<field>_position`` column (from 0). ``fields`` maps output names to
    dotted paths inside the element of each level, given as ``"level.field"`` where level
    is the array name, and ``keep`` lists input columns to carry. Absent, null or empty
    arrays give no rows."""
    keep = keep or []
    fields = fields or {}
    cur = df.select(*keep, F.from_json(body_col, schema).alias("__v"))
    parent = F.col("__v")
    carried: list[str] = []
    for level in path:
        cur = cur.select(*keep, *carried, F.posexplode(parent[level]).alias(f"{level}_position", f"__{level}"))
        carried = carried + [f"{level}_position"]
        level_fields = {k: v for k, v in fields.items() if v.split(".", 1)[0] == level}
        for name, dotted in level_fields.items():
            expr = F.col(f"__{level}")
            for part in dotted.split(".")[1:]:
                expr = expr[part]
            cur = cur.withColumn(name, expr)
            carried.append(name)
        parent = F.col(f"__{level}")
    return cur.withColumn("value", parent).select(*keep, *carried, "value")


def flatten_bullet_points(responses: DataFrame) -> DataFrame:
    """Preset of ``flatten_records``: one row per bullet point of each returned ad."""
    good = ok_responses(responses, "search")
    out = flatten_records(good, "body", SEARCH_BODY, ["data", "bulletPoints"], keep=["response_id"],
                          fields={"__id": "data.id"})
    return out.select("response_id", F.col("data_position").alias("item_position"),
                      F.col("bulletPoints_position").alias("bullet_position"),
                      F.col("__id").try_cast("bigint").alias("job_id"), F.col("value").alias("bullet"))


# ---------------------------------------------------------------- validation

def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(f"^[{SPACE_CLASS}]*$")


def quarantine_payloads(responses: DataFrame | None, pages: DataFrame | None) -> DataFrame:
    """Payloads that cannot be used, with the first failing reason: 'status' (not 200),
    'empty' (null or blank body) or 'unparseable' (response body not JSON; page without a
    parseable state line)."""
    parts = []
    if responses is not None:
        body = F.col("body")
        reason = (F.when(F.col("http_status") != 200, "status").when(_blank(body), "empty")
                  .when(~is_json(body), "unparseable"))
        parts.append(responses.select(F.lit("search_responses").alias("source"),
                                      F.col("response_id").alias("payload_id"), reason.alias("reason")))
    if pages is not None:
        body = F.col("body")
        reason = (F.when(F.col("http_status") != 200, "status").when(_blank(body), "empty")
                  .when(F.col("kind").isin("detail", "result") & ~state_parses(body), "unparseable"))
        parts.append(pages.select(F.lit("html_pages").alias("source"), F.col("page_id").alias("payload_id"),
                                  reason.alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("reason").isNotNull())
