"""Building and maintaining the processed table: one enriched row per described ad.

The processed table joins each ad's latest listing row with its latest description, tags
the description against the keyword dictionaries, standardises the search term and
normalises pay, posting date and work type. The reports read it.

Plan shape: both inputs are reduced to one row per ``job_id`` with a partial
(map-side) aggregate, so they arrive hash-partitioned on ``job_id`` and the join needs no
further exchange. Descriptions are tagged where they are read, so only short label arrays,
never ad texts, are shuffled. The remaining enrichment is a narrow projection after the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import listing as L
from adlens.functions import salary
from adlens.operators.keyed import dedup_by_key, last_values, rows_of, unmatched
from adlens.operators.tagging import empty_tags, tag_keywords
from adlens.schemas import CATEGORIES, PROCESSED_COLUMNS


def latest_listings(listing_rows: DataFrame) -> DataFrame:
    """The latest row (highest ingest_seq) per non-null job_id."""
    return dedup_by_key(listing_rows, "job_id", "ingest_seq", keep="last")


def latest_descriptions(job_descriptions: DataFrame) -> DataFrame:
    """The latest description (highest ingest_seq) per job_id, text kept as stored."""
    return dedup_by_key(job_descriptions.select("job_id", "description", "ingest_seq"), "job_id", "ingest_seq",
                        keep="last")


def join_descriptions(listing_rows: DataFrame, job_descriptions: DataFrame) -> DataFrame:
    """Each listed ad's latest row paired with its latest description; ads without a
    description row drop out (a null or empty description still joins)."""
    desc = latest_descriptions(job_descriptions).select("job_id", "description")
    return latest_listings(listing_rows).join(desc, "job_id", "inner")


def latest_tags(job_descriptions: DataFrame, dictionary: DataFrame, categories: Sequence[str] = CATEGORIES,
                preclean: bool = False) -> DataFrame:
    """``job_id`` and one array of labels per category, from each ad's latest description.

    Every stored text is tagged before the latest is chosen: tagging needs no shuffle, and
    the choice then moves labels instead of texts."""
    rows = job_descriptions.select("job_id", "description", "ingest_seq")
    tagged = tag_keywords(rows, "description", dictionary, categories, preclean=preclean)
    return dedup_by_key(tagged.drop("description"), "job_id", "ingest_seq", keep="last").drop("ingest_seq")


def standardize(tagged: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Processed columns from listing rows that carry their tags: search_term standardised,
    work_type normalised, posted resolved to posted_date on search_date and salary_text
    normalised. Categories beyond the default ones follow as further columns. Narrow."""
    out = (
        tagged.withColumn("search_term", L.standardize_term("search_term"))
        .withColumn("work_type", L.normalize_work_type("work_type"))
        .withColumn("posted_date", L.resolve_posted_date("posted", "search_date"))
    )
    out = salary.normalize(out, "salary_text", prefix="__s")
    return out.select(*PROCESSED_COLUMNS, *[c for c in categories if c not in PROCESSED_COLUMNS])


def enrich(rows: DataFrame, dictionary: DataFrame, text_col: str = "description") -> DataFrame:
    """Enrich listing rows carrying a description column into processed columns (empty tag
    arrays for null text). The description is not output. Narrow: no shuffle."""
    return standardize(tag_keywords(rows, text_col, dictionary, CATEGORIES))


def prepare_listings(listing_rows: DataFrame, job_descriptions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every listing row with a job_id (copies kept), enriched with its job's latest
    description. One output row per input row.

    Tags are computed once per stored description and joined to the sightings, so a featured
    ad seen a million times is tagged once. The join is a shuffle on job_id; adaptive
    skew-join handling splits a hot ad's partition.
    """
    tags = latest_tags(job_descriptions, dictionary)
    rows = listing_rows.filter(F.col("job_id").isNotNull()).join(tags, "job_id", "left")
    for c in CATEGORIES:
        rows = rows.withColumn(c, F.coalesce(F.col(c), empty_tags()))
    return standardize(rows)


def build_processed(listing_rows: DataFrame, job_descriptions: DataFrame, dictionary: DataFrame,
                    categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """One enriched row per job_id that has both a listing and a description row."""
    tags = latest_tags(job_descriptions, dictionary, categories)
    return standardize(latest_listings(listing_rows).join(tags, "job_id"), categories)


def refresh_full(listing_rows: DataFrame, job_descriptions: DataFrame, dictionary: DataFrame,
                 processed: DataFrame | None = None, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Recompute every described listing and upsert it into ``processed`` by job_id: a
    recomputed row replaces the stored one whole, other stored rows stay. Returns the new
    table; write it as a new snapshot. Running it again gives the same table.

    A category that ``processed`` has no column for becomes a new one, with an empty array
    in stored rows that aren't recomputed."""
    fresh = build_processed(listing_rows, job_descriptions, dictionary, categories)
    if processed is None:
        return fresh
    kept = processed.join(fresh.select("job_id"), "job_id", "left_anti")
    for c in categories:
        kept = kept.withColumn(c, F.coalesce(F.col(c), empty_tags()) if c in kept.columns else empty_tags())
    return fresh.unionByName(kept, allowMissingColumns=True)


def select_unprocessed(listing_rows: DataFrame, processed: DataFrame) -> DataFrame:
    """Latest listing row per non-null job_id whose id is not in ``processed``.

    A left anti-join, so a null id in ``processed`` never empties the result (as a SQL
    ``NOT IN`` would)."""
    fresh = unmatched(last_values(listing_rows, "job_id"), processed, "job_id")
    return dedup_by_key(rows_of(listing_rows, fresh, ["job_id", "ingest_seq"]), "job_id")  # copies are left


def refresh_incremental(listing_rows: DataFrame, job_descriptions: DataFrame, dictionary: DataFrame,
                        processed: DataFrame) -> DataFrame:
    """Rows to append to ``processed``: described ads whose job_id is not stored yet,
    enriched. New ids and their latest rows are found among narrow columns, before any text is
    read or row enriched, so stored ads cost nothing and only the chosen rows are sorted.
    Appending the result and running again yields no rows."""
    fresh = unmatched(last_values(listing_rows, "job_id"), processed, "job_id")
    listings = dedup_by_key(rows_of(listing_rows, fresh, ["job_id", "ingest_seq"]), "job_id")
    tags = latest_tags(rows_of(job_descriptions, fresh.select("job_id"), "job_id"), dictionary)
    return standardize(listings.join(tags, "job_id"))
