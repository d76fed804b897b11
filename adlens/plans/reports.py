"""Report jobs over a folder of raw tables: each builds the processed table from the raw
listing, description and dictionary tables and runs one report on it.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import schemas
from adlens.functions import listing as L
from adlens.operators import reports as R
from adlens.operators.keyed import dedup_by_key
from adlens.operators.tagging import match_terms
from adlens.plans import enrich
from adlens.plans.processed import build_processed, latest_tags
from adlens.session import work_path
from adlens.sources import files
from adlens.sources.tables import Tables


# Reference SQL for tagging and tag demand, over the raw tables as views of the same names.
# Tokens: delete what is neither a word character nor white space, lower-case, split on
# white space; each token is looked up exactly in the dictionary.
DESCRIPTION_LABEL_CTES = r"""
latest_desc AS (
  SELECT job_id, description FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq DESC) AS rn
    FROM job_descriptions) WHERE rn = 1),
desc_tokens AS (
  SELECT DISTINCT job_id, tok FROM latest_desc, unnest(string_split_regex(
    lower(regexp_replace(description, '[^\p{L}\p{N}_\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]', '', 'g')),
    '[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]+')) AS u(tok)
  WHERE tok <> ''),
desc_labels AS (
  SELECT DISTINCT t.job_id, k.category, k.label
  FROM desc_tokens t JOIN keyword_map k ON k.token = t.tok WHERE k.label IS NOT NULL)"""

DESCRIPTION_TAGS_SQL = f"""
WITH {DESCRIPTION_LABEL_CTES}
SELECT d.job_id,
  list_sort(coalesce(list(l.label) FILTER (WHERE l.category = 'skill'), [])) AS skill,
  list_sort(coalesce(list(l.label) FILTER (WHERE l.category = 'programming'), [])) AS programming,
  list_sort(coalesce(list(l.label) FILTER (WHERE l.category = 'qualification'), [])) AS qualification
FROM latest_desc d LEFT JOIN desc_labels l USING (job_id)
GROUP BY d.job_id
"""

_DEMAND_TEMPLATE = """
WITH """ + DESCRIPTION_LABEL_CTES + """,
described AS (
  SELECT DISTINCT l.job_id FROM listing_rows l JOIN latest_desc d USING (job_id) WHERE l.job_id IS NOT NULL),
counts AS (
  SELECT label, count(*) AS listings FROM described JOIN desc_labels USING (job_id)
  WHERE category = ':category' GROUP BY label)
SELECT label, listings, round_even(100.0 * listings / (SELECT count(*) FROM described), 2) AS share
FROM counts ORDER BY listings DESC, label LIMIT 100
"""

SKILL_DEMAND_SQL = _DEMAND_TEMPLATE.replace(":category", "skill")
LANGUAGE_DEMAND_SQL = _DEMAND_TEMPLATE.replace(":category", "programming")


# Cleaned-text tokens (runs of non-word characters become one space, lower-case) matched
# against each category's tokens; then the qualification terms classified by their labels.
_DESCRIPTION_TERMS = r"""
clean_tokens AS (
  SELECT DISTINCT job_id, tok FROM latest_desc, unnest(string_split(
    lower(regexp_replace(description, '[^\p{L}\p{N}_]+', ' ', 'g')), ' ')) AS u(tok)
  WHERE tok <> ''),
term_hits AS (
  SELECT DISTINCT t.job_id, k.category, t.tok, k.label FROM clean_tokens t JOIN keyword_map k ON k.token = t.tok),
degree_terms AS (
  SELECT d.job_id,
    count(h.tok) > 0 AS requires_degree,
    CASE WHEN bool_or(h.label = 'Higher Degree') THEN 'Higher Degree'
         WHEN bool_or(h.label = 'Certificate') THEN 'Certificate'
         WHEN count(h.tok) > 0 THEN 'Other'
         ELSE 'No Degree Required' END AS degree_type
  FROM latest_desc d LEFT JOIN (SELECT * FROM term_hits WHERE category = 'qualification') h USING (job_id)
  GROUP BY d.job_id)"""

# Described listings: the latest listing row per ad joined with the ad's latest description.
_DESCRIBED = """
described AS (
  SELECT l.* EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq DESC) AS rn
    FROM listing_rows WHERE job_id IS NOT NULL) l
  JOIN latest_desc USING (job_id) WHERE l.rn = 1)"""

_TIER = """CASE WHEN bool_or(l.category = 'qualification' AND l.label = 'Higher Degree') THEN 'Higher Degree'
       WHEN bool_or(l.category = 'qualification' AND l.label = 'Certificate') THEN 'Certificate'
       ELSE 'No Degree' END"""

QUALIFICATION_TIERS_SQL = "WITH " + DESCRIPTION_LABEL_CTES + """
SELECT d.job_id, """ + _TIER + """ AS tier
FROM latest_desc d LEFT JOIN desc_labels l USING (job_id)
GROUP BY d.job_id
"""

QUALIFICATION_SHARE_SQL = "WITH " + DESCRIPTION_LABEL_CTES + "," + _DESCRIBED + """,
tiers AS (
  SELECT d.job_id, """ + _TIER + """ AS tier
  FROM described d LEFT JOIN desc_labels l USING (job_id) GROUP BY d.job_id)
SELECT tier, count(*) AS listings, round_even(100.0 * count(*) / (SELECT count(*) FROM described), 2) AS share
FROM tiers GROUP BY tier
"""

DESCRIPTION_TERMS_SQL = "WITH " + DESCRIPTION_LABEL_CTES + "," + _DESCRIPTION_TERMS + """
SELECT d.job_id,
  list_sort(coalesce(list(h.tok) FILTER (WHERE h.category = 'skill'), [])) AS skill_terms,
  list_sort(coalesce(list(h.tok) FILTER (WHERE h.category = 'programming'), [])) AS programming_terms,
  list_sort(coalesce(list(h.tok) FILTER (WHERE h.category = 'qualification'), [])) AS qualification_terms
FROM latest_desc d LEFT JOIN (SELECT DISTINCT job_id, category, tok FROM term_hits) h USING (job_id)
GROUP BY d.job_id
"""

DEGREE_TERMS_SQL = "WITH " + DESCRIPTION_LABEL_CTES + "," + _DESCRIPTION_TERMS + """
SELECT job_id, requires_degree, degree_type FROM degree_terms
"""

DEGREE_COUNTS_SQL = "WITH " + DESCRIPTION_LABEL_CTES + "," + _DESCRIPTION_TERMS + "," + _DESCRIBED + """
SELECT 'requires_degree' AS dimension, CAST(requires_degree AS VARCHAR) AS value, count(*) AS listings
FROM described JOIN degree_terms USING (job_id) GROUP BY requires_degree
UNION ALL
SELECT 'degree_type', degree_type, count(*) FROM described JOIN degree_terms USING (job_id) GROUP BY degree_type
"""

MONTHLY_POSTED_SQL = "WITH " + DESCRIPTION_LABEL_CTES + "," + _DESCRIBED + """,
dated AS (SELECT """ + enrich.POSTED_DATE_SQL + """ AS posted_date FROM (SELECT *, lower(posted) AS p FROM described))
SELECT strftime(posted_date, '%Y-%m') AS posted_month, count(*) AS listings
FROM dated WHERE posted_date IS NOT NULL GROUP BY posted_month
"""

FILTERED_LISTINGS_SQL = "WITH " + DESCRIPTION_LABEL_CTES + "," + _DESCRIBED + """,
standard AS (
  SELECT job_id, """ + enrich.TERM_SQL + """ AS search_term, location, classification,
    """ + enrich.WORK_TYPE_SQL + """ AS work_type
  FROM described)
SELECT job_id, search_term, location, classification, work_type FROM standard
WHERE search_term = 'Data analyst' AND classification = 'Information & Technology' AND work_type = 'full time'
"""


FACET_VALUES_SQL = "WITH " + DESCRIPTION_LABEL_CTES + "," + _DESCRIBED + """,
standard AS (
  SELECT """ + enrich.TERM_SQL + """ AS search_term, location, classification,
    """ + enrich.WORK_TYPE_SQL + """ AS work_type
  FROM described)
SELECT DISTINCT 'term' AS facet, search_term AS value FROM standard WHERE search_term IS NOT NULL
UNION ALL
SELECT DISTINCT 'location', location FROM standard WHERE search_term = 'Data analyst' AND location IS NOT NULL
UNION ALL
SELECT DISTINCT 'industry', classification FROM standard
WHERE search_term = 'Data analyst' AND classification IS NOT NULL
UNION ALL
SELECT DISTINCT 'work_type', work_type FROM standard WHERE search_term = 'Data analyst' AND work_type IS NOT NULL
"""

# Processed rows with their pay figures: each described listing joined with the figures of
# its pay text (null text included), plus the readable term and normalised work type.
_PROCESSED_PAY = "WITH " + DESCRIPTION_LABEL_CTES + "," + _DESCRIBED + "," + enrich.SALARY_STAGES_SQL + """,
processed_pay AS (
  SELECT d.job_id, d.title, d.location, d.classification,
    """ + enrich.TERM_SQL.replace("search_term", "d.search_term") + """ AS search_term,
    """ + enrich.WORK_TYPE_SQL.replace("work_type", "d.work_type") + """ AS work_type,
    coalesce(d.salary_text, 'Unknown') AS salary_text, s.per_annum, s.per_hour, s.per_day,
    coalesce(s.per_annum BETWEEN 50000 AND 500000, false) AS valid
  FROM described d JOIN salaries s ON s.salary_text IS NOT DISTINCT FROM d.salary_text)"""

VALID_SALARY_FLAGS_SQL = _PROCESSED_PAY + """
SELECT job_id, per_annum, valid,
  CASE WHEN valid THEN 'Salary Mentioned' ELSE 'Salary Not Mentioned' END AS label
FROM processed_pay
"""

SALARY_BY_WORK_TYPE_SQL = _PROCESSED_PAY + """
SELECT work_type, round_even(avg(per_annum), 2) AS per_annum, count(*) AS listings
FROM processed_pay WHERE valid AND work_type IS NOT NULL GROUP BY work_type
"""

SALARY_DISCLOSURE_SQL = _PROCESSED_PAY + """
SELECT CASE WHEN valid THEN 'Salary Mentioned' ELSE 'Salary Not Mentioned' END AS label, count(*) AS listings,
  round_even(100.0 * count(*) / (SELECT count(*) FROM processed_pay), 1) AS share
FROM processed_pay GROUP BY valid
"""

SALARY_HISTOGRAM_SQL = _PROCESSED_PAY + """,
binned AS (
  SELECT CAST(least(floor((per_annum - 50000) / 4500.0::DOUBLE), 99) AS INTEGER) AS bin, count(*) AS listings
  FROM processed_pay WHERE valid GROUP BY 1)
SELECT CAST(b.i AS INTEGER) AS bin, 50000 + b.i * 4500.0::DOUBLE AS bin_lo, 50000 + (b.i + 1) * 4500.0::DOUBLE AS bin_hi,
  coalesce(binned.listings, 0) AS listings
FROM range(100) AS b(i) LEFT JOIN binned ON binned.bin = b.i
"""

SALARY_BY_SKILL_SQL = _PROCESSED_PAY + """
SELECT l.label, round_even(avg(p.per_annum), 2) AS per_annum, count(*) AS listings
FROM processed_pay p JOIN desc_labels l ON l.job_id = p.job_id AND l.category = 'skill'
WHERE p.valid GROUP BY l.label HAVING count(*) > 10
ORDER BY per_annum DESC, l.label LIMIT 30
"""

SALARY_BY_TITLE_SQL = _PROCESSED_PAY + """
SELECT substr(title, 1, 35) AS title, avg(per_annum) AS per_annum, avg(per_hour) AS per_hour,
  avg(per_day) AS per_day, count(*) AS listings
FROM processed_pay WHERE per_annum > 0 AND per_annum < 600000 AND title IS NOT NULL
GROUP BY 1 ORDER BY per_annum DESC, title LIMIT 100
"""

COMMON_TITLE_SALARIES_SQL = _PROCESSED_PAY + """
SELECT title, avg(per_annum) AS per_annum, count(*) AS listings
FROM processed_pay WHERE valid AND contains(lower(title), 'engineer')
GROUP BY title HAVING count(*) > 5 ORDER BY per_annum DESC, title LIMIT 30
"""

RARE_HIGH_SALARY_TITLES_SQL = _PROCESSED_PAY + """
SELECT substr(title, 1, 30) AS title, per_annum, listings FROM (
  SELECT title, avg(per_annum) AS per_annum, count(*) AS listings
  FROM processed_pay WHERE valid AND contains(lower(title), 'data')
  GROUP BY title HAVING count(*) < 5 AND avg(per_annum) > 300000
  ORDER BY per_annum DESC, title LIMIT 30)
"""

UNPARSED_PHRASES_SQL = _PROCESSED_PAY + """
SELECT phrase, listings FROM (
  SELECT salary_text AS phrase, count(*) AS listings FROM processed_pay
  WHERE salary_text <> 'Unknown' AND per_annum = 0 AND regexp_matches(salary_text, '[A-Za-z]')
  GROUP BY salary_text ORDER BY listings DESC, phrase LIMIT 25)
WHERE NOT contains(phrase, '55k')
"""

SALARY_BY_LANGUAGE_SUBSTRING_SQL = _PROCESSED_PAY + """,
joined AS (
  SELECT p.job_id, p.per_annum,
    coalesce(array_to_string(list_sort(list(l.label) FILTER (WHERE l.category = 'programming')), ':'), '') AS text
  FROM processed_pay p LEFT JOIN desc_labels l ON l.job_id = p.job_id
  WHERE p.valid GROUP BY p.job_id, p.per_annum),
labels AS (SELECT DISTINCT label FROM keyword_map WHERE category = 'programming')
SELECT labels.label, round_even(avg(joined.per_annum), 2) AS per_annum, count(*) AS listings
FROM labels JOIN joined ON contains(joined.text, labels.label)
GROUP BY labels.label HAVING count(*) > 10
ORDER BY per_annum DESC, labels.label LIMIT 30
"""

SKILL_DEMAND_BY_TERM_SQL = _PROCESSED_PAY + """,
term_rows AS (SELECT search_term, count(*) AS selected FROM processed_pay GROUP BY search_term),
counts AS (
  SELECT p.search_term, l.label, count(*) AS listings
  FROM processed_pay p JOIN desc_labels l ON l.job_id = p.job_id AND l.category = 'skill'
  GROUP BY p.search_term, l.label)
SELECT c.search_term, c.label, c.listings, round_even(100.0 * c.listings / t.selected, 2) AS share
FROM counts c JOIN term_rows t USING (search_term)
"""

SALARY_BY_TITLE_BY_TERM_SQL = _PROCESSED_PAY + """
SELECT search_term, substr(title, 1, 35) AS title, avg(per_annum) AS per_annum, avg(per_hour) AS per_hour,
  avg(per_day) AS per_day, count(*) AS listings
FROM processed_pay WHERE per_annum > 0 AND per_annum < 600000 AND title IS NOT NULL
GROUP BY search_term, substr(title, 1, 35)
"""

PRECLEANED_TAGS_SQL = "WITH " + DESCRIPTION_LABEL_CTES + "," + _DESCRIPTION_TERMS + """
SELECT d.job_id,
  list_sort(coalesce(list(DISTINCT h.label) FILTER (WHERE h.category = 'skill'), [])) AS skill,
  list_sort(coalesce(list(DISTINCT h.label) FILTER (WHERE h.category = 'programming'), [])) AS programming,
  list_sort(coalesce(list(DISTINCT h.label) FILTER (WHERE h.category = 'qualification'), [])) AS qualification
FROM latest_desc d LEFT JOIN (SELECT * FROM term_hits WHERE label IS NOT NULL) h USING (job_id)
GROUP BY d.job_id
"""

WORD_CLOUD_SQL = ("SELECT listings AS weight, phrase AS word, '#ff7f0e' AS color, "
                  "'https://www.google.com/search?q=' || phrase AS url FROM (" + UNPARSED_PHRASES_SQL + ")")

TAG_MENTION_TOTALS_SQL = "WITH " + DESCRIPTION_LABEL_CTES + "," + _DESCRIBED + """,
per_category AS (
  SELECT l.category, count(*) AS mentions
  FROM described d JOIN desc_labels l USING (job_id)
  WHERE l.category IN ('skill', 'programming') GROUP BY l.category)
SELECT c.category, (SELECT count(*) FROM described) AS listings, coalesce(p.mentions, 0) AS mentions
FROM (VALUES ('skill'), ('programming')) AS c(category) LEFT JOIN per_category p USING (category)
"""

def processed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed table over the whole raw tables of ``tables_dir``."""
    t = Tables(spark, tables_dir)
    return build_processed(t.listing_rows, t.job_descriptions, t.keyword_map)


def skill_demand(spark: SparkSession, tables_dir: str, top_n: int | str = R.ALL) -> DataFrame:
    """Which skills are most in demand, and in what share of listings?"""
    return R.tag_demand(processed_table(spark, tables_dir), "skill", top_n)


def language_demand(spark: SparkSession, tables_dir: str, top_n: int | str = R.ALL) -> DataFrame:
    """Listings per programming language label and their share of all listings."""
    return R.tag_demand(processed_table(spark, tables_dir), "programming", top_n)


def skill_demand_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill demand and share within each search term, for every term at once."""
    return R.tag_demand(processed_table(spark, tables_dir), "skill", by=["search_term"])


def facet_values(spark: SparkSession, tables_dir: str, term: str = "Data analyst", location: str = R.ALL,
                 industry: str = R.ALL) -> DataFrame:
    """Values each dashboard filter can take given the filters chosen before it."""
    return R.facet_values(processed_table(spark, tables_dir), term, location, industry)


def filter_listings(spark: SparkSession, tables_dir: str, term: str = "Data analyst", location: str = R.ALL,
                    industry: str = "Information & Technology", work_type: str = "full time") -> DataFrame:
    """Processed listings selected by term, location, industry and work type."""
    df = R.filter_listings(processed_table(spark, tables_dir), term, location, industry, work_type)
    return df.select("job_id", "search_term", "location", "classification", "work_type")


def tag_mention_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected listings and total skill and language mentions, as the demand report's totals."""
    return R.tag_mention_totals(processed_table(spark, tables_dir))

def qualification_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and share per qualification tier."""
    return R.qualification_share(processed_table(spark, tables_dir))


def degree_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings by whether a degree is asked for and by degree type.

    Degree terms are matched on the cleaned description text; their labels decide the type.
    They are computed on the same joined rows that form the processed table."""
    t = Tables(spark, tables_dir)
    tags = latest_tags(t.job_descriptions, t.keyword_map, ["qualification"], preclean=True)
    listed = t.listing_rows.select("job_id").where("job_id IS NOT NULL").distinct()
    tagged = tags.join(listed, "job_id", "left_semi")
    return R.degree_counts(tagged.withColumnRenamed("qualification", "qualification_matched"))


def monthly_posted_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Described listings per month of posting."""
    return R.monthly_posted(processed_table(spark, tables_dir))


def flag_valid_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each processed ad with whether its annual pay is a plausible, valid salary."""
    return R.flag_valid_salaries(processed_table(spark, tables_dir)).select("job_id", "per_annum", "valid", "label")


def salary_by_title(spark: SparkSession, tables_dir: str, by: str = "pay", top_n: int | str = R.ALL) -> DataFrame:
    """Mean pay and count per title (cut to 35 characters), top N by pay or count."""
    return R.salary_by_title(processed_table(spark, tables_dir), by, top_n)


def salary_by_title_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pay and count per title within each search term."""
    return R.salary_by_title(processed_table(spark, tables_dir), group=["search_term"]).select(
        "search_term", "title", "per_annum", "per_hour", "per_day", "listings")


def common_title_salaries(spark: SparkSession, tables_dir: str, pattern: str = "engineer") -> DataFrame:
    """Mean valid salary of common titles matching ``pattern``."""
    return R.common_title_salaries(processed_table(spark, tables_dir), pattern)


def rare_high_salary_titles(spark: SparkSession, tables_dir: str, pattern: str = "data") -> DataFrame:
    """Rare, highly paid titles matching ``pattern``."""
    return R.rare_high_salary_titles(processed_table(spark, tables_dir), pattern)


def salary_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid salary per skill label."""
    return R.salary_by_tag(processed_table(spark, tables_dir), "skill")


def salary_by_language_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid salary per programming label, counting substring matches in the joined
    labels of each listing."""
    t = Tables(spark, tables_dir)
    return R.salary_by_tag(processed_table(spark, tables_dir), "programming",
                           labels=t.keyword_map.where("category = 'programming'"))


def salary_by_work_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid salary per normalised work type."""
    return R.salary_by_work_type(processed_table(spark, tables_dir))


def salary_disclosure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of described listings with and without a valid salary."""
    return R.salary_disclosure_rate(processed_table(spark, tables_dir))


def salary_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of valid annual salaries in 100 bins."""
    return R.salary_histogram(processed_table(spark, tables_dir))


def unparsed_salary_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent pay phrases that gave no salary."""
    return R.unparsed_salary_phrases(processed_table(spark, tables_dir))


def export_word_cloud(phrases: DataFrame, path: str, link_prefix: str = "https://www.google.com/search?q=") -> None:
    """Overwrite a ';'-separated word-cloud file (weight;word;color;url) of pay phrases."""
    files.write_table(R.word_cloud_rows(phrases, link_prefix).coalesce(1), path, fmt="csv", sep=";")


def salary_phrase_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the unparsed pay phrases as a word-cloud file and read the file back."""
    path = work_path(spark, "salary_phrase_export")
    export_word_cloud(R.unparsed_salary_phrases(processed_table(spark, tables_dir)), path)
    return files.read_csv_table(spark, path, schemas.WORD_CLOUD, sep=";")


def approx_salary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of valid salary per search term."""
    return R.approx_salary_quantiles(processed_table(spark, tables_dir))


def approx_distinct_ads_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ads and exact sightings per search term."""
    return R.approx_distinct_ads(Tables(spark, tables_dir).listing_rows)


def classify_qualifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One qualification tier per described ad."""
    tagged = tag_descriptions(spark, tables_dir)
    return tagged.select("job_id", L.qualification_tier("qualification").alias("tier"))


def classify_degree_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each ad asks for a degree and which type, from qualification terms found in
    its cleaned text."""
    t = Tables(spark, tables_dir)
    tagged = latest_tags(t.job_descriptions, t.keyword_map, ["qualification"], preclean=True)
    labels = F.col("qualification")
    return tagged.select("job_id", (F.size(labels) > 0).alias("requires_degree"),
                         L.degree_type(labels).alias("degree_type"))


def tag_descriptions(spark: SparkSession, tables_dir: str, preclean: bool = False) -> DataFrame:
    """Labels of each keyword category found in each ad's latest description."""
    t = Tables(spark, tables_dir)
    return latest_tags(t.job_descriptions, t.keyword_map, preclean=preclean)


def tag_descriptions_precleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``tag_descriptions`` after cleaning the text, so slashes and hyphens separate words."""
    return tag_descriptions(spark, tables_dir, preclean=True)


def match_description_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary tokens of each category found in each ad's cleaned description."""
    t = Tables(spark, tables_dir)
    rows = t.job_descriptions.select("job_id", "description", "ingest_seq")
    terms = match_terms(rows, "description", t.keyword_map).drop("description")
    return dedup_by_key(terms, "job_id", "ingest_seq", keep="last").select(
        "job_id", "skill_terms", "programming_terms", "qualification_terms")
