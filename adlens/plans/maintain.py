"""Keyed-table maintenance jobs over a folder of raw tables: deduplication, upserts, the
seen index, the description backlog, splitting wide tables, the processed-table refresh,
daily replays, landing files and exports.

Every job takes ``(spark, tables_dir)``. Jobs that maintain tables also take ``root``, the place
of the tables that an earlier run left; without it they start new ones in a work folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import schemas
from adlens.functions import listing as L
from adlens.functions import salary
from adlens.operators.keyed import append_new, dedup_by_key, update_seen_index as seen_update
from adlens.operators.layout import FIRST_ARCHIVE, Layout, standardize_listings
from adlens.operators.tagging import empty_tags
from adlens.plans import enrich, reports
from adlens.plans import processed as P
from adlens.session import work_path
from adlens.sources import files
from adlens.sources.store import TableStore, open_store
from adlens.sources.tables import Tables


# Reference SQL for the keyed-table jobs, over the raw tables as views of the same names.
FIRST_LISTING_PER_AD_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq) AS rn
  FROM listing_rows WHERE job_id IS NOT NULL) WHERE rn = 1
"""

LAST_LISTING_PER_AD_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq DESC) AS rn
  FROM listing_rows WHERE job_id IS NOT NULL) WHERE rn = 1
"""

LATEST_DESCRIPTION_PER_AD_SQL = """
SELECT job_id, description, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq DESC) AS rn
  FROM job_descriptions) WHERE rn = 1
"""

FIRST_ATTEMPT_PER_AD_SQL = """
SELECT job_id, min(seen_at) AS seen_at FROM (
  SELECT job_id, seen_at FROM seen_index
  UNION ALL
  SELECT job_id, fetched_at FROM listing_rows WHERE job_id IS NOT NULL)
GROUP BY job_id
"""

UNDESCRIBED_ADS_SAMPLE_SQL = """
WITH backlog AS (
  SELECT DISTINCT l.job_id FROM listing_rows l
  WHERE l.job_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM job_descriptions d WHERE d.job_id = l.job_id))
SELECT job_id FROM backlog ORDER BY md5('42:' || CAST(job_id AS VARCHAR)) LIMIT 200
"""

DESCRIPTIONS_OF_LISTED_ADS_SQL = """
WITH listed AS (SELECT DISTINCT job_id FROM listing_rows WHERE job_id IS NOT NULL),
latest AS (
  SELECT job_id, description FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq DESC) AS rn
    FROM job_descriptions) WHERE rn = 1)
SELECT latest.job_id, latest.description FROM listed JOIN latest USING (job_id)
WHERE latest.description IS NOT NULL
"""


def _enriched_rows_sql(rows_cte: str) -> str:
    """SQL enriching the rows of CTE ``rows`` (listing columns plus job_id's latest
    description) into processed columns."""
    return ("WITH " + reports.DESCRIPTION_LABEL_CTES + "," + enrich.SALARY_STAGES_SQL + "," + rows_cte + """,
tags AS (
  SELECT job_id,
    list_sort(list(label) FILTER (WHERE category = 'skill')) AS skill,
    list_sort(list(label) FILTER (WHERE category = 'programming')) AS programming,
    list_sort(list(label) FILTER (WHERE category = 'qualification')) AS qualification
  FROM desc_labels GROUP BY job_id)
SELECT r.job_id, r.title, r.advertiser, r.classification, r.sub_classification,
  (SELECT """ + enrich.POSTED_DATE_SQL + """ FROM (SELECT lower(r.posted) AS p, r.search_date AS search_date)) AS posted_date,
  r.country, r.location, r.area,
  """ + enrich.WORK_TYPE_SQL.replace("work_type", "r.work_type") + """ AS work_type,
  r.salary_text, r.teaser, r.status, r.listing_type,
  """ + enrich.TERM_SQL.replace("search_term", "r.search_term") + """ AS search_term,
  r.search_location, r.search_date,
  coalesce(t.skill, []) AS skill, coalesce(t.programming, []) AS programming,
  coalesce(t.qualification, []) AS qualification,
  s.salary_min, s.salary_max, s.per_annum, s.per_hour, s.per_day, s.salary_formatted
FROM rows r
LEFT JOIN tags t ON t.job_id = r.job_id
JOIN salaries s ON s.salary_text IS NOT DISTINCT FROM r.salary_text
""")


PROCESSED_TABLE_SQL = _enriched_rows_sql("""
rows AS (
  SELECT l.* EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq DESC) AS rn
    FROM listing_rows WHERE job_id IS NOT NULL) l
  JOIN latest_desc USING (job_id) WHERE l.rn = 1)""")

PREPARED_SIGHTINGS_SQL = _enriched_rows_sql("""
rows AS (SELECT * FROM listing_rows WHERE job_id IS NOT NULL)""")

EXPORTED_PROCESSED_SQL = ("SELECT job_id, array_to_string(skill, ':') AS skill, array_to_string(programming, ':') "
                          "AS programming, array_to_string(qualification, ':') AS qualification, per_annum FROM ("
                          + PROCESSED_TABLE_SQL + ")")

DATABASE_PROCESSED_SQL = ("SELECT job_id, title, array_to_string(skill, ':') AS skill, "
                          "array_to_string(programming, ':') AS programming, per_annum FROM ("
                          + PROCESSED_TABLE_SQL + ")")

def dedup_listings_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole row per ad id: the first sighting to arrive."""
    return dedup_by_key(Tables(spark, tables_dir).listing_rows, "job_id", "ingest_seq", keep="first")


def dedup_listings_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole row per ad id: the last sighting to arrive."""
    return dedup_by_key(Tables(spark, tables_dir).listing_rows, "job_id", "ingest_seq", keep="last")


def upsert_descriptions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The description table: one row per ad, the latest fetch replacing the text whole."""
    store = open_store(spark, root, "descriptions")
    latest = dedup_by_key(Tables(spark, tables_dir).job_descriptions, "job_id", "ingest_seq")
    store.upsert("descriptions", "job_id", latest.select("job_id", "description", "fetched_at"))
    store.commit()
    return store.read("descriptions")


def earlier(stored: Column, incoming: Column) -> Column:
    """Whether an attempt came before the stored one, which it then replaces."""
    return incoming["seen_at"] < stored["seen_at"]


def update_seen_index(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The attempted-id index updated with every sighting's fetch time."""
    t = Tables(spark, tables_dir)
    attempts = t.listing_rows.filter(F.col("job_id").isNotNull()).select("job_id",
                                                                         F.col("fetched_at").alias("seen_at"))
    store = open_store(spark, root, "seen_index")
    store.upsert("seen", "job_id", seen_update(t.seen_index, attempts), newer=earlier)
    store.commit()
    return store.read("seen")


def backlog(listing_rows: DataFrame, job_descriptions: DataFrame, n: int | None = 200, seed: str = "42") -> DataFrame:
    """Listed ad ids with no description row at all, as a reproducible sample of at most
    ``n``: the ids with the smallest MD5 of ``seed:id``. ``n=None`` returns all."""
    ids = listing_rows.filter(F.col("job_id").isNotNull()).select("job_id").distinct()
    missing = ids.join(job_descriptions.select("job_id"), "job_id", "left_anti")
    if n is None:
        return missing
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("job_id").cast("string")))
    return missing.orderBy(h).limit(n)


def description_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 200 listed ads without a stored description, chosen reproducibly."""
    t = Tables(spark, tables_dir)
    return backlog(t.listing_rows, t.job_descriptions)


def split_tables(wide: DataFrame, text_col: str = "description") -> tuple[DataFrame, DataFrame]:
    """(listings, descriptions): every column but the text, and (job_id, text) for rows
    whose text is not null."""
    listings = wide.drop(text_col)
    descriptions = wide.filter(F.col(text_col).isNotNull()).select("job_id", text_col)
    return listings, descriptions


def split_listing_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the latest listings with their text into a narrow listings table and a
    descriptions table, both written from one computation of the wide table."""
    t = Tables(spark, tables_dir)
    desc = P.latest_descriptions(t.job_descriptions).select("job_id", "description")
    wide = P.latest_listings(t.listing_rows).join(desc, "job_id", "left")
    root = work_path(spark, "split_listing_tables")
    wide_path = f"{root}/wide"
    wide.write.mode("overwrite").parquet(wide_path)
    listings, descriptions = split_tables(spark.read.parquet(wide_path))
    listings.write.mode("overwrite").parquet(f"{root}/listings")
    descriptions.write.mode("overwrite").parquet(f"{root}/descriptions")
    return spark.read.parquet(f"{root}/descriptions")


def refresh_full(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The processed table after recomputing every described listing. Rows that an earlier run
    stored and this one doesn't recompute stay."""
    t = Tables(spark, tables_dir)
    store = open_store(spark, root, "processed")
    store.upsert("processed", "job_id", P.build_processed(t.listing_rows, t.job_descriptions, t.keyword_map))
    store.commit()
    return store.read("processed")


def refresh_incremental(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The processed table after adding the described ads that it lacks; stored rows stay as they
    are. A second run adds nothing."""
    t = Tables(spark, tables_dir)
    store = open_store(spark, root, "processed")
    stored = store.read("processed")
    if stored is None:
        stored = spark.createDataFrame([], schemas.PROCESSED)
    store.insert("processed", "job_id",
                 P.refresh_incremental(t.listing_rows, t.job_descriptions, t.keyword_map, stored))
    store.commit()
    return store.read("processed")


def daily_batches(listing_rows: DataFrame, path: str) -> DataFrame:
    """Reduce each search day's rows to one row per job_id (highest ingest_seq) in one
    pass and persist them partitioned by day. Returns the stored batches."""
    rows = listing_rows.filter(F.col("job_id").isNotNull())
    daily = dedup_by_key(rows, ["search_date", "job_id"], "ingest_seq", keep="last")
    daily.write.mode("overwrite").partitionBy("search_date").parquet(path)
    return listing_rows.sparkSession.read.schema(schemas.LISTING_ROWS).parquet(path)


def table_as_of(batches: DataFrame, day=None) -> DataFrame:
    """The listings table after applying the daily batches up to ``day`` (all when None)
    in day order, each a last-write-wins upsert.

    Applying day batches in order, each winner replacing the stored row whole, leaves per
    job_id the row of its latest day; so the state is read by merging the persisted
    batches (one partial aggregate, partition pruning on the day) instead of rewriting
    the whole table once per day."""
    if day is not None:
        batches = batches.filter(F.col("search_date") <= F.lit(day))
    return dedup_by_key(batches, "job_id", ["search_date", "ingest_seq"], keep="last")


def replay(listing_rows: DataFrame, root: str) -> DataFrame:
    """Replay the daily crawl: persist one upsert batch per search day (the day's last row
    per ad) and return the stored table after the last day."""
    spark = listing_rows.sparkSession
    batches = daily_batches(listing_rows, f"{root}/daily")
    store = TableStore(spark, f"{root}/listings")
    store.upsert("listings", "job_id", table_as_of(batches).select(*schemas.LISTING_COLUMNS))
    store.commit()
    return store.read("listings")


def replay_day_by_day(listing_rows: DataFrame, store: TableStore) -> None:
    """The same replay as one upsert and one commit per search day, in order. A job or two per
    day, for tables whose state after every day is to be read by others."""
    batches = daily_batches(listing_rows, work_path(store.spark, "daily_batches"))
    for day, in batches.select("search_date").distinct().orderBy("search_date").collect():
        store.upsert("listings", "job_id", batches.where(F.col("search_date") == day).select(*schemas.LISTING_COLUMNS))
        store.commit()


def replay_daily_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings table after replaying the daily crawl one day at a time."""
    return replay(Tables(spark, tables_dir).listing_rows, work_path(spark, "replay_daily_upserts"))


def landing_keys(df: DataFrame) -> DataFrame:
    """Add the landing partition keys: term and loc (lower-cased, spaces as '-',
    'unknown' when null) and day."""
    def slug(c):
        return F.coalesce(F.replace(F.lower(F.col(c)), F.lit(" "), F.lit("-")), F.lit("unknown"))
    return df.withColumn("term", slug("search_term")).withColumn("loc", slug("search_location")).withColumn(
        "day", F.col("search_date"))


def write_landing(df: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Write raw rows partitioned by term, loc and day. Only the keys present in ``df`` are
    replaced (dynamic partition overwrite); other keys keep their files.

    Rows are rebalanced on the keys, so each key lands in one file unless it is large, in
    which case adaptive execution splits it over several tasks. A write with many small keys
    is bound by the cost of opening files, not by bytes, so the minimum partition size is
    lowered for this write to keep the keys spread over all cores; large writes are still
    sized by the advisory partition size.
    """
    spark = df.sparkSession
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    previous = spark.conf.get(smallest, None)
    spark.conf.set(smallest, "16KB")
    try:
        keyed = landing_keys(df).hint("rebalance", "term", "loc", "day")
        files.write_table(keyed, root, fmt=fmt, mode="overwrite", partition_by=["term", "loc", "day"],
                          null_text=files.NULL_TEXT, partitionOverwriteMode="dynamic")
    finally:
        if previous is None:
            spark.conf.unset(smallest)
        else:
            spark.conf.set(smallest, previous)


def read_landing(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every landed row with its term, loc and day. The keys are text as declared, so a term
    such as '007' stays as it is."""
    schema = schemas._schema(*[(f.name, f.dataType) for f in schemas.LISTING_ROWS.fields],
                             ("term", schemas.S), ("loc", schemas.S), ("day", schemas.DT))
    reader = spark.read.schema(schema)
    return reader.options(**files.CSV_LANDING).csv(root) if fmt == "csv" else reader.parquet(root)


LANDING_KEY_COUNTS_SQL = """
SELECT coalesce(replace(lower(search_term), ' ', '-'), 'unknown') AS term,
  coalesce(replace(lower(search_location), ' ', '-'), 'unknown') AS loc,
  search_date AS day, count(*) AS rows
FROM listing_rows GROUP BY ALL
"""

REPLAYED_LISTINGS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY search_date DESC, ingest_seq DESC) AS rn
  FROM listing_rows WHERE job_id IS NOT NULL) WHERE rn = 1
"""

def land_listing_files(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Land all raw listing rows partitioned by term, location and day; rows per key."""
    root = work_path(spark, "landing")
    write_landing(Tables(spark, tables_dir).listing_rows, root, fmt)
    return read_landing(spark, root, fmt).groupBy("term", "loc", "day").agg(F.count(F.lit(1)).alias("rows"))


def export_processed(processed: DataFrame, path: str) -> None:
    """Overwrite a CSV export (header, quoted text) of the processed table, tag arrays
    joined by ':'."""
    files.write_table(processed, path, fmt="csv", mode="overwrite")


def export_processed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the processed table as CSV and read the export back."""
    t = Tables(spark, tables_dir)
    path = work_path(spark, "export_processed_csv")
    export_processed(P.build_processed(t.listing_rows, t.job_descriptions, t.keyword_map), path)
    schema = schemas._schema(*[(f.name, schemas.S if f.name in schemas.CATEGORIES else f.dataType)
                               for f in schemas.PROCESSED.fields])
    back = files.read_csv_table(spark, path, schema, keep_empty=False)
    return back.select("job_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in schemas.CATEGORIES],
                       "per_annum")


def processed_for_database(processed: DataFrame) -> DataFrame:
    """Processed rows with tag arrays joined by ':' in sorted order, for relational stores."""
    out = processed
    for c in schemas.CATEGORIES:
        out = out.withColumn(c, F.array_join(F.array_sort(F.col(c)), ":"))
    return out


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def sync_processed_database(spark: SparkSession, tables_dir: str, url: str | None = None, table: str = "PROCESSED",
                            mode: str = "overwrite", partitions: int = 4) -> DataFrame:
    """Store the processed table in a database table and load it back in parallel, in ranges of
    job_id that hold about as many rows each. Without ``url`` an embedded in-memory database
    inside this process is used."""
    t = Tables(spark, tables_dir)
    rows = processed_for_database(P.build_processed(t.listing_rows, t.job_descriptions, t.keyword_map)).select(
        "job_id", "title", "skill", "programming", "per_annum")
    props = {}
    if url is None:
        url = f"jdbc:derby:memory:adlens_{uuid.uuid4().hex};create=true"
        props = {"driver": DERBY_DRIVER}
    files.write_jdbc(rows, url, table, mode=mode, properties=props)
    back = files.read_jdbc(spark, url, table, column="job_id", partitions=partitions, properties=props)
    return back.select("job_id", "title", "skill", "programming", "per_annum")


def refresh_with_dictionaries(listing_rows: DataFrame, job_descriptions: DataFrame, folder: str,
                              processed: DataFrame | None = None) -> DataFrame:
    """The processed table after a full refresh with every dictionary file in ``folder``. A file
    ``<category>_keywords.json`` beyond the default ones adds the tag column ``<category>``."""
    dictionary = files.load_dictionaries(listing_rows.sparkSession, folder)
    found = sorted(r.category for r in dictionary.select("category").distinct().collect())  # one per file
    categories = [*schemas.CATEGORIES, *[c for c in found if c not in schemas.CATEGORIES]]
    return P.refresh_full(listing_rows, job_descriptions, dictionary, processed, categories)


IMPORTED_COLUMNS = ["job_id", "title", "advertiser", "classification", "location", "work_type", "search_term",
                    "search_date"]


def import_archive(archive: DataFrame, store: TableStore, layout: Layout = FIRST_ARCHIVE) -> DataFrame:
    """Bring an older crawler's ``archive`` into the table ``listings``: ads that it lacks are
    added, stored rows win. The texts of the added ads go to ``descriptions``; one that says
    'Unknown' is none, so that it can still be filled from a stored page. Both tables are
    committed together, and a second import adds nothing. Returns the listings with readable
    search terms."""
    rows = dedup_by_key(layout.apply(archive), "job_id", ["fetched_at", "title", "search_term"], keep="first")
    stored = store.read("listings")
    new = rows if stored is None else append_new(stored, rows, "job_id", "fetched_at")
    store.insert("descriptions", "job_id", new.where("description <> 'Unknown'").select("job_id", "description"))
    store.insert("listings", "job_id", new.drop("description"))
    store.commit()
    return standardize_listings(store.read("listings")).select(*IMPORTED_COLUMNS)


LANDED_OUTPUT = ["job_id", "title", "advertiser", "search_term", "search_location", "search_date", "work_type",
                 "posted_date", "posted_month", "salary_text", "skill", "programming", "qualification",
                 "salary_min", "salary_max", "per_annum", "per_hour", "per_day"]


def refresh_from_files(spark: SparkSession, prefix: str, job_descriptions: DataFrame, dictionary: DataFrame,
                       out_path: str, extension: str = ".csv") -> DataFrame:
    """Merge every landing file under ``prefix``, keep the first row per ad id, join the
    latest description (none gives empty tags), enrich with the explicit salary rules and
    write one Parquet output. Returns the written table."""
    rows = files.read_prefix(spark, prefix, extension, schemas.LISTING_ROWS)
    first = dedup_by_key(rows.drop("file_path"), "job_id", "ingest_seq", keep="first")
    tagged = first.join(P.latest_tags(job_descriptions, dictionary), "job_id", "left")
    for c in schemas.CATEGORIES:
        tagged = tagged.withColumn(c, F.coalesce(F.col(c), empty_tags()))
    out = (tagged.withColumn("search_term", L.standardize_term("search_term"))
           .withColumn("work_type", L.normalize_work_type("work_type"))
           .withColumn("posted_date", L.resolve_posted_date("posted", "search_date"))
           .withColumn("posted_month", L.month_of("posted_date")))
    out = salary.normalize_explicit(out, "salary_text").select(*LANDED_OUTPUT)
    out.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
