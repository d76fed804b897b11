"""Jobs whose result plain SQL can state, checked against that SQL run by DuckDB over the
same Parquet tables, on the mid-size tables and on the tables with odd rows."""

import os
from collections import Counter

import duckdb
import pytest

from adlens.plans import enrich, ingest, insights, maintain, reports

TABLES = ["listing_rows", "job_descriptions", "search_responses", "seen_index", "html_pages", "keyword_map"]

CASES = {
    "dedup_listings_first": (maintain.dedup_listings_first, maintain.FIRST_LISTING_PER_AD_SQL),
    "dedup_listings_last": (maintain.dedup_listings_last, maintain.LAST_LISTING_PER_AD_SQL),
    "upsert_descriptions": (maintain.upsert_descriptions, maintain.LATEST_DESCRIPTION_PER_AD_SQL),
    "update_seen_index": (maintain.update_seen_index, maintain.FIRST_ATTEMPT_PER_AD_SQL),
    "description_backlog": (maintain.description_backlog, maintain.UNDESCRIBED_ADS_SAMPLE_SQL),
    "split_listing_tables": (maintain.split_listing_tables, maintain.DESCRIPTIONS_OF_LISTED_ADS_SQL),
    "normalize_work_types": (enrich.normalize_work_types, enrich.WORK_TYPE_NORMS_SQL),
    "standardize_listings": (enrich.standardize_listings, enrich.STANDARD_LISTING_FIELDS_SQL),
    "resolve_posted_dates": (enrich.resolve_posted_dates, enrich.POSTED_DATES_SQL),
    "join_descriptions": (enrich.join_descriptions, enrich.LATEST_LISTING_WITH_DESCRIPTION_SQL),
    "salary_text_rewrite": (enrich.salary_text_rewrite, enrich.SALARY_REWRITES_SQL),
    "salary_range_extract": (enrich.salary_range_extract, enrich.SALARY_RANGES_SQL),
    "salary_annualise": (enrich.salary_annualise, enrich.ANNUAL_SALARIES_SQL),
    "normalize_salaries": (enrich.normalize_salaries, enrich.NORMALIZED_SALARIES_SQL),
    "flatten_response_metadata": (ingest.flatten_response_metadata, ingest.RESPONSE_PAGING_SQL),
    "flatten_related_searches": (ingest.flatten_related_searches, ingest.RELATED_SEARCH_ROWS_SQL),
    "flatten_search_results": (ingest.flatten_search_results, ingest.SEARCH_RESULT_ROWS_SQL),
    "ingest_search_responses": (ingest.ingest_search_responses, ingest.LATEST_SEARCH_LISTINGS_SQL),
    "ingest_related_searches": (ingest.ingest_related_searches, ingest.LATEST_TRENDS_SQL),
    "facet_values": (reports.facet_values, reports.FACET_VALUES_SQL),
    "tag_descriptions": (reports.tag_descriptions, reports.DESCRIPTION_TAGS_SQL),
    "skill_demand": (reports.skill_demand, reports.SKILL_DEMAND_SQL),
    "language_demand": (reports.language_demand, reports.LANGUAGE_DEMAND_SQL),
    "classify_qualifications": (reports.classify_qualifications, reports.QUALIFICATION_TIERS_SQL),
    "qualification_share": (reports.qualification_share, reports.QUALIFICATION_SHARE_SQL),
    "tag_mention_totals": (reports.tag_mention_totals, reports.TAG_MENTION_TOTALS_SQL),
    "match_description_terms": (reports.match_description_terms, reports.DESCRIPTION_TERMS_SQL),
    "classify_degree_terms": (reports.classify_degree_terms, reports.DEGREE_TERMS_SQL),
    "degree_counts": (reports.degree_counts, reports.DEGREE_COUNTS_SQL),
    "monthly_posted_listings": (reports.monthly_posted_listings, reports.MONTHLY_POSTED_SQL),
    "filter_listings": (reports.filter_listings, reports.FILTERED_LISTINGS_SQL),
    "flag_valid_salaries": (reports.flag_valid_salaries, reports.VALID_SALARY_FLAGS_SQL),
    "salary_by_work_type": (reports.salary_by_work_type, reports.SALARY_BY_WORK_TYPE_SQL),
    "salary_disclosure_rate": (reports.salary_disclosure_rate, reports.SALARY_DISCLOSURE_SQL),
    "salary_histogram": (reports.salary_histogram, reports.SALARY_HISTOGRAM_SQL),
    "salary_by_skill": (reports.salary_by_skill, reports.SALARY_BY_SKILL_SQL),
    "salary_by_title": (reports.salary_by_title, reports.SALARY_BY_TITLE_SQL),
    "common_title_salaries": (reports.common_title_salaries, reports.COMMON_TITLE_SALARIES_SQL),
    "rare_high_salary_titles": (reports.rare_high_salary_titles, reports.RARE_HIGH_SALARY_TITLES_SQL),
    "unparsed_salary_phrases": (reports.unparsed_salary_phrases, reports.UNPARSED_PHRASES_SQL),
    "skill_demand_by_term": (reports.skill_demand_by_term, reports.SKILL_DEMAND_BY_TERM_SQL),
    "salary_by_title_by_term": (reports.salary_by_title_by_term, reports.SALARY_BY_TITLE_BY_TERM_SQL),
    "tag_descriptions_precleaned": (reports.tag_descriptions_precleaned, reports.PRECLEANED_TAGS_SQL),
    "clean_description_text": (enrich.clean_description_text, enrich.CLEANED_TEXT_SQL),
    "refresh_full": (maintain.refresh_full, maintain.PROCESSED_TABLE_SQL),
    "prepare_listings": (enrich.prepare_listings, maintain.PREPARED_SIGHTINGS_SQL),
    "export_processed_csv": (maintain.export_processed_csv, maintain.EXPORTED_PROCESSED_SQL),
    "land_listing_files": (maintain.land_listing_files, maintain.LANDING_KEY_COUNTS_SQL),
    "replay_daily_upserts": (maintain.replay_daily_upserts, maintain.REPLAYED_LISTINGS_SQL),
    "salary_phrase_export": (reports.salary_phrase_export, reports.WORD_CLOUD_SQL),
    "normalize_salaries_explicit": (enrich.normalize_salaries_explicit, enrich.EXPLICIT_SALARIES_SQL),
    "sync_processed_database": (maintain.sync_processed_database, maintain.DATABASE_PROCESSED_SQL),
    "salary_by_language_substring": (reports.salary_by_language_substring, reports.SALARY_BY_LANGUAGE_SUBSTRING_SQL),
    "pay_history": (insights.pay_history, insights.PAY_HISTORY_SQL),
    "skills_asked_together": (insights.skills_asked_together, insights.LABEL_PAIRS_SQL),
    "rank_ads_for_profile": (insights.rank_ads_for_profile, insights.PROFILE_RANKING_SQL),
    "advertised_totals_trend": (insights.advertised_totals_trend, insights.MONTHLY_TOTALS_SQL),
    "salary_by_language_exact": (insights.salary_by_language_exact, insights.LANGUAGE_SALARIES_SQL),
}


def _hashable(row) -> tuple:
    """Lists as tuples; doubles rounded to 6 decimals, since means summed in another order
    differ in their last bits."""
    return tuple(tuple(v) if isinstance(v, list) else round(v, 6) if isinstance(v, float) else v for v in row)


def _sql_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = Counter(_hashable(r) for r in rel.fetchall())
    con.close()
    return cols, rows


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["mid", "odd"])
def test_job_matches_sql(spark, name, which, mid_dir, odd_dir):
    tables_dir = mid_dir if which == "mid" else odd_dir
    job, sql = CASES[name]
    cols, expected = _sql_rows(tables_dir, sql)
    df = job(spark, tables_dir)
    assert df.columns == cols
    got = Counter(_hashable(r) for r in df.collect())
    assert sum(got.values()) == sum(expected.values())
    assert got == expected, (list((got - expected).items())[:5], list((expected - got).items())[:5])
