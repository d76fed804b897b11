"""Per-row enrichment jobs over a folder of raw tables: text cleaning, salary stages,
dates, work types, standardised listing columns, and the processed table itself.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import listing as L
from adlens.functions import salary
from adlens.functions.text import clean_text
from adlens.operators import layout
from adlens.plans import processed as P
from adlens.sources.tables import Tables


def clean_description_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored description with runs of non-word characters turned into one space and
    lower-cased; exact copies (same ingest_seq) collapse to one row."""
    d = Tables(spark, tables_dir).job_descriptions
    one = d.groupBy("ingest_seq").agg(F.any_value("job_id").alias("job_id"),
                                      F.any_value("description", True).alias("description"))
    return one.select("ingest_seq", "job_id", clean_text("description").alias("cleaned"))


def _distinct_salary_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).listing_rows.select("salary_text").distinct()


def salary_text_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical rewritten pay text per distinct pay text."""
    return _distinct_salary_texts(spark, tables_dir).select("salary_text",
                                                            salary.rewrite_text("salary_text").alias("salary_formatted"))


def salary_range_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low and high pay amounts found in each distinct pay text."""
    s = salary.salary_struct("salary_text")
    return _distinct_salary_texts(spark, tables_dir).select("salary_text", s["lo"].alias("lo"), s["hi"].alias("hi"))


def salary_annualise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual, hourly and daily figures per distinct pay text."""
    return normalize_salaries(spark, tables_dir).drop("salary_formatted")


def normalize_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All salary figures and the rewritten text per distinct pay text."""
    out = salary.normalize(_distinct_salary_texts(spark, tables_dir), "salary_text", prefix="__")
    return out.select("salary_text", *salary.OUTPUT_COLUMNS, "salary_formatted")


def normalize_salaries_explicit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary figures per distinct pay text by the older explicit rules."""
    out = salary.normalize_explicit(_distinct_salary_texts(spark, tables_dir), "salary_text")
    return out.select("salary_text", *salary.OUTPUT_COLUMNS)


# Reference SQL for the per-row enrichment jobs, over the raw tables as views of the same names.
# Readable search term: '-' becomes a space, first character upper-case, the rest lower-case.
TERM_SQL = """CASE WHEN search_term IS NULL THEN 'Unknown'
       ELSE upper(substr(replace(search_term, '-', ' '), 1, 1))
            || lower(substr(replace(search_term, '-', ' '), 2)) END"""

# Work type: a comma means Mixed, anything else lower-cased, null stays null.
WORK_TYPE_SQL = """CASE WHEN work_type IS NULL THEN NULL
       WHEN contains(work_type, ',') THEN 'Mixed'
       ELSE lower(work_type) END"""

# Posting date of lower-cased posted text p, relative times anchored on search_date.
POSTED_DATE_SQL = r"""CASE WHEN p IS NULL THEN NULL
         WHEN contains(p, 'h ago') OR contains(p, 'm ago') THEN search_date
         WHEN contains(p, 'd ago') THEN
           CAST(search_date - CAST(nullif(regexp_extract(p, '([0-9]+)[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]?d', 1), '') AS INTEGER) AS DATE)
         WHEN contains(p, 'ago') THEN NULL
         WHEN regexp_full_match(p, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(p AS DATE)
         WHEN regexp_full_match(p, '[0-9]{1,2} [a-z]{3} [0-9]{4}') THEN CAST(try_strptime(p, '%d %b %Y') AS DATE)
    END"""

WORK_TYPE_NORMS_SQL = f"""
SELECT DISTINCT work_type, {WORK_TYPE_SQL} AS work_type_norm
FROM listing_rows
"""

STANDARD_LISTING_FIELDS_SQL = f"""
SELECT DISTINCT job_id, ingest_seq, {TERM_SQL} AS search_term,
  coalesce(salary_text, 'Unknown') AS salary_text,
  search_date
FROM listing_rows
"""

POSTED_DATES_SQL = f"""
WITH rows AS (SELECT DISTINCT ingest_seq, job_id, posted, lower(posted) AS p, search_date FROM listing_rows),
resolved AS (SELECT ingest_seq, job_id, posted, {POSTED_DATE_SQL} AS posted_date FROM rows)
SELECT ingest_seq, job_id, posted, posted_date, strftime(posted_date, '%Y-%m') AS posted_month FROM resolved
"""

CLEANED_TEXT_SQL = r"""
SELECT DISTINCT ingest_seq, job_id, lower(regexp_replace(description, '[^\p{L}\p{N}_]+', ' ', 'g')) AS cleaned
FROM job_descriptions
"""


def _replace_chain_sql(expr: str, patterns: list[str], target: str) -> str:
    for pattern in patterns:
        expr = f"replace({expr}, '{pattern}', '{target}')"
    return expr


_SQL_SPACE = r"[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]"
_SQL_DOLLAR = r"\$" + _SQL_SPACE + "?([0-9]+)"


def _first_amount_sql(text: str, pattern: str) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract({text}, '{pattern}', 1), '') AS DOUBLE), 0.0::DOUBLE)"


def _zero_below_sql(expr: str) -> str:
    return f"CASE WHEN {expr} < 20 THEN 0.0::DOUBLE ELSE {expr} END"


_REWRITE_SQL = "lower(replace(salary_text, 'to', '-'))"
_REWRITE_SQL = "replace(" + _REWRITE_SQL + ", ',', '')"
_REWRITE_SQL = ("regexp_replace(" + _REWRITE_SQL + r", '(\p{Nd})" + _SQL_SPACE + r"+(\p{Nd})', '\1\2', 'g')")
for _patterns, _target in ((salary.HOUR_PATTERNS, "per hr"), (salary.DAY_PATTERNS, "per dy"),
                           (salary.FORTNIGHT_PATTERNS, "per fn"), (salary.WEEK_PATTERNS, "per w"),
                           (salary.YEAR_PATTERNS, "per yr")):
    _REWRITE_SQL = _replace_chain_sql(_REWRITE_SQL, _patterns, _target)
_REWRITE_SQL = "replace(" + _REWRITE_SQL + ", 'k', '000')"

# The salary rules in stages over each distinct pay text: rewrite (f), range (lo, hi),
# multiplier m on the range, repair (lo2, hi2) and annual figures.
SALARY_STAGES_SQL = """
texts AS (SELECT DISTINCT salary_text FROM listing_rows),
rewritten AS (
  SELECT salary_text, salary_text IS NULL OR salary_text IN ('', 'Unknown') AS blank,
    CASE WHEN salary_text IS NULL THEN 'Unknown' WHEN salary_text IN ('', 'Unknown') THEN salary_text
         ELSE """ + _REWRITE_SQL + """ END AS f
  FROM texts),
parts AS (
  SELECT *, length(f) - length(replace(f, '-', '')) AS n,
    list_filter(list_transform(regexp_extract_all(f, '""" + _SQL_DOLLAR + """', 1),
                               lambda x: TRY_CAST(x AS DOUBLE)), lambda x: x > 20) AS a
  FROM rewritten),
paired AS (
  SELECT *, list_filter(list_transform(generate_series(1, len(a)), lambda i: {'lo': a[i], 'hi':
      list_filter(list_slice(a, i + 1, len(a)), lambda y: a[i] / y > 0.5 AND a[i] / y < 2)[1]}),
    lambda q: q.hi IS NOT NULL)[-1] AS pair
  FROM parts),
ranged AS (
  SELECT salary_text, blank, f,
    CASE WHEN blank THEN 0.0::DOUBLE
         WHEN n = 0 THEN """ + _first_amount_sql("f", _SQL_DOLLAR) + """
         WHEN n = 1 THEN """ + _zero_below_sql(_first_amount_sql("split_part(f, '-', 1)", _SQL_DOLLAR)) + """
         ELSE coalesce(pair.lo, 0.0::DOUBLE) END AS lo,
    CASE WHEN blank THEN 0.0::DOUBLE
         WHEN n = 0 THEN """ + _first_amount_sql("f", _SQL_DOLLAR) + """
         WHEN n = 1 THEN """ + _zero_below_sql(_first_amount_sql("split_part(f, '-', 2)", "([0-9]+)")) + """
         ELSE coalesce(pair.hi, 0.0::DOUBLE) END AS hi
  FROM paired),
mids AS (
  SELECT *, CASE WHEN lo <> 0 AND hi <> 0 THEN floor((lo + hi) / 2) WHEN lo <> 0 THEN lo ELSE hi END AS mid
  FROM ranged),
mult AS (
  SELECT *, CAST(CASE WHEN lo > 1000000 OR hi > 1000000 OR mid > 1000000 THEN 0.001
       WHEN contains(f, 'per yr') OR mid >= 1000000 THEN 1
       WHEN contains(f, 'per hr') AND mid < 400 THEN 1976
       WHEN contains(f, 'per dy') AND mid < 4000 THEN 260
       WHEN contains(f, 'per wk') AND mid < 20000 THEN 52
       WHEN contains(f, 'per fn') AND mid < 30000 THEN 26
       WHEN mid < 400 THEN 1976
       WHEN mid > 400 AND mid < 4000 THEN 260
       ELSE 1 END AS DOUBLE) AS m
  FROM mids),
rep1 AS (
  SELECT *,
    CASE WHEN lo < hi / 1000 AND hi < 1000000 THEN lo * 1000 ELSE lo END AS lo1,
    CASE WHEN lo < hi / 1000 AND NOT (hi < 1000000) AND hi > 1000000 THEN hi / 1000 ELSE hi END AS hi1
  FROM mult),
rep2 AS (
  SELECT *,
    CASE WHEN hi1 < lo1 AND NOT (lo1 < 1000000) AND lo1 > 1000000 THEN lo1 / 1000 ELSE lo1 END AS lo2,
    CASE WHEN hi1 < lo1 AND lo1 < 1000000 THEN hi1 * 1000 ELSE hi1 END AS hi2
  FROM rep1),
figures AS (
  SELECT salary_text, f, lo, hi,
    CASE WHEN blank THEN 0.0::DOUBLE ELSE lo2 * m END AS salary_min,
    CASE WHEN blank THEN 0.0::DOUBLE ELSE hi2 * m END AS salary_max,
    CASE WHEN blank THEN 0.0::DOUBLE ELSE floor((lo2 + hi2) / 2) * m END AS per_annum
  FROM rep2),
salaries AS (
  SELECT salary_text, salary_min, salary_max, per_annum,
    floor(per_annum / 1976) AS per_hour, floor(per_annum / 260) AS per_day, f AS salary_formatted, lo, hi
  FROM figures)"""

SALARY_REWRITES_SQL = "WITH " + SALARY_STAGES_SQL + "\nSELECT salary_text, salary_formatted FROM salaries\n"
SALARY_RANGES_SQL = "WITH " + SALARY_STAGES_SQL + "\nSELECT salary_text, lo, hi FROM salaries\n"
ANNUAL_SALARIES_SQL = ("WITH " + SALARY_STAGES_SQL
                       + "\nSELECT salary_text, salary_min, salary_max, per_annum, per_hour, per_day FROM salaries\n")
NORMALIZED_SALARIES_SQL = ("WITH " + SALARY_STAGES_SQL + "\nSELECT salary_text, salary_min, salary_max, per_annum, "
                           "per_hour, per_day, salary_formatted FROM salaries\n")


_EXPLICIT_REWRITE_SQL = "replace(replace(lower(replace(salary_text, 'to', '-')), 'k', '000'), ',', '')"
for _patterns, _target in ((salary.EXPLICIT_HOUR_PATTERNS, "per hr"), (salary.EXPLICIT_DAY_PATTERNS, "per dy"),
                           (salary.EXPLICIT_FORTNIGHT_PATTERNS, "per fn"), (salary.EXPLICIT_WEEK_PATTERNS, "per wk")):
    _EXPLICIT_REWRITE_SQL = _replace_chain_sql(_EXPLICIT_REWRITE_SQL, _patterns, _target)
_SQL_ANY = "([0-9]+)"

# The older explicit rules: only a written period counts, '$' optional unless the text has
# exactly one hyphen, spaced digits not joined, no repair and no halving.
EXPLICIT_SALARIES_SQL = """
WITH texts AS (SELECT DISTINCT salary_text FROM listing_rows),
rewritten AS (
  SELECT salary_text, salary_text IS NULL OR salary_text IN ('', 'Unknown') AS blank,
    coalesce(""" + _EXPLICIT_REWRITE_SQL + """, '') AS f
  FROM texts),
parts AS (
  SELECT *, length(f) - length(replace(f, '-', '')) AS n,
    list_filter(list_transform(regexp_extract_all(f, '""" + _SQL_ANY + """', 1),
                               lambda x: TRY_CAST(x AS DOUBLE)), lambda x: x > 20) AS a
  FROM rewritten),
paired AS (
  SELECT *, list_filter(list_transform(generate_series(1, len(a)), lambda i: {'lo': a[i], 'hi':
      list_filter(list_slice(a, i + 1, len(a)), lambda y: a[i] / y > 0.5 AND a[i] / y < 2)[1]}),
    lambda q: q.hi IS NOT NULL)[-1] AS pair
  FROM parts),
ranged AS (
  SELECT salary_text, blank, f,
    CASE WHEN blank THEN 0.0::DOUBLE
         WHEN n = 0 THEN """ + _first_amount_sql("f", _SQL_ANY) + """
         WHEN n = 1 THEN """ + _zero_below_sql(_first_amount_sql("split_part(f, '-', 1)", _SQL_DOLLAR)) + """
         ELSE coalesce(pair.lo, 0.0::DOUBLE) END AS lo,
    CASE WHEN blank THEN 0.0::DOUBLE
         WHEN n = 0 THEN """ + _first_amount_sql("f", _SQL_ANY) + """
         WHEN n = 1 THEN """ + _zero_below_sql(_first_amount_sql("split_part(f, '-', 2)", _SQL_ANY)) + """
         ELSE coalesce(pair.hi, 0.0::DOUBLE) END AS hi
  FROM paired),
mids AS (
  SELECT *, CASE WHEN lo <> 0 AND hi <> 0 THEN floor((lo + hi) / 2) WHEN lo <> 0 THEN lo ELSE hi END AS mid
  FROM ranged),
mult AS (
  SELECT *, CAST(CASE WHEN lo > 1000000 OR hi > 1000000 OR mid > 1000000 THEN 0.001
       WHEN contains(f, 'per hr') AND mid < 999 THEN 1976
       WHEN contains(f, 'per dy') AND mid < 4000 THEN 260
       WHEN contains(f, 'per wk') AND mid < 20000 THEN 52
       WHEN contains(f, 'per fn') AND mid < 40000 THEN 26
       ELSE 1 END AS DOUBLE) AS m
  FROM mids),
figures AS (
  SELECT salary_text,
    CASE WHEN blank OR mid = 0 THEN 0.0::DOUBLE ELSE lo * m END AS salary_min,
    CASE WHEN blank OR mid = 0 THEN 0.0::DOUBLE ELSE hi * m END AS salary_max,
    CASE WHEN blank OR mid = 0 THEN 0.0::DOUBLE ELSE mid * m END AS per_annum
  FROM mult)
SELECT salary_text, salary_min, salary_max, per_annum, floor(per_annum / 1976) AS per_hour,
  floor(per_annum / 260) AS per_day
FROM figures
"""

LATEST_LISTING_WITH_DESCRIPTION_SQL = """
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq DESC) AS rn
                 FROM listing_rows WHERE job_id IS NOT NULL) WHERE rn = 1),
d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingest_seq DESC) AS rn
                 FROM job_descriptions) WHERE rn = 1)
SELECT l.job_id, l.title, l.search_term, d.description FROM l JOIN d USING (job_id)
"""


def normalize_work_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised value of each distinct work type."""
    wt = Tables(spark, tables_dir).listing_rows.select("work_type").distinct()
    return wt.select("work_type", L.normalize_work_type("work_type").alias("work_type_norm"))


def _one_per_seq(listing_rows: DataFrame, cols: list[str]) -> DataFrame:
    """One row per ingest_seq (rows sharing it are identical copies)."""
    return listing_rows.select(*cols).dropDuplicates(["ingest_seq"])


def resolve_posted_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting date and month of every sighting, relative times anchored on its search day."""
    rows = _one_per_seq(Tables(spark, tables_dir).listing_rows, ["ingest_seq", "job_id", "posted", "search_date"])
    return rows.select("ingest_seq", "job_id", "posted",
                       L.resolve_posted_date("posted", "search_date").alias("posted_date")).withColumn(
        "posted_month", L.month_of("posted_date"))


def standardize_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable search term and 'Unknown' for missing term and pay, per sighting."""
    rows = _one_per_seq(Tables(spark, tables_dir).listing_rows,
                        ["job_id", "ingest_seq", "search_term", "salary_text", "search_date"])
    return layout.standardize_listings(rows)


def join_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed ad's latest row with its latest description."""
    t = Tables(spark, tables_dir)
    return P.join_descriptions(t.listing_rows, t.job_descriptions).select("job_id", "title", "search_term",
                                                                          "description")


def prepare_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sighting enriched with tags of its ad's latest description, standardised term
    and normalised pay, posting date and work type."""
    t = Tables(spark, tables_dir)
    return P.prepare_listings(t.listing_rows, t.job_descriptions, t.keyword_map)
