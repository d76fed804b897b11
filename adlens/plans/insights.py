"""Reports that follow the market over time or compare ads with each other: pay offered across
an ad's sightings, labels asked for together, how well ads fit a job seeker, monthly totals
of advertised jobs, and what substring matching does to language salaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions import salary
from adlens.operators.reports import label_sets, labels_inside
from adlens.operators.tagging import tag_keywords, text_array
from adlens.plans import enrich, ingest, maintain, reports
from adlens.sources.tables import Tables

PROFILE = "Python, SQL, Power BI, AWS, Airflow, Git"


def _asked() -> Column:
    """An ad's distinct skill and language labels."""
    return F.array_union("skill", "programming")


def _runs(rows: DataFrame, group: list[str]) -> DataFrame:
    """Merge successive rows (``first``, ``last``, ``pay``, ``sightings``) of equal pay within
    ``group``, ordered by ``first``."""
    order = Window.partitionBy(*group).orderBy("first")
    starts = F.when(F.col("pay").eqNullSafe(F.lag("pay").over(order)), 0).otherwise(1)
    numbered = rows.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order))
    return numbered.groupBy(*group, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                               F.first("pay").alias("pay"), F.sum("sightings").alias("sightings"))


def pay_periods(listing_rows: DataFrame) -> DataFrame:
    """Per ad the successive periods with one stated annual pay, over its distinct sightings
    in order of time; sightings without pay end no period.

    Sightings are first merged within each ad and day, so of an ad seen very often only the
    changes per day are ordered together."""
    rows = (listing_rows.select("job_id", "ingest_seq", "fetched_at", "salary_text").where("job_id IS NOT NULL")
            .dropDuplicates(["job_id", "ingest_seq"]))
    paid = salary.normalize(rows, "salary_text", prefix="__s").withColumn("pay", F.bround("per_annum", 2))
    at = F.struct("fetched_at", "ingest_seq")
    seen = paid.where("pay <> 0").select("job_id", F.to_date("fetched_at").alias("day"), at.alias("first"),
                                         at.alias("last"), "pay", F.lit(1).alias("sightings"))
    periods = _runs(_runs(seen, ["job_id", "day"]).drop("run", "day"), ["job_id"])
    before = F.lag("pay").over(Window.partitionBy("job_id").orderBy("run"))
    return periods.select("job_id", F.col("run").cast("long").alias("period"), F.col("pay").alias("per_annum"),
                          F.col("first.fetched_at").alias("first_seen"), F.col("last.fetched_at").alias("last_seen"),
                          "sightings", (F.col("pay") - before).alias("change"))


def label_pairs(processed: DataFrame) -> DataFrame:
    """Every pair of labels that some ad asks for together, with the number of such ads and
    their share of the ads that ask for either label. An ad adds one row per pair of its own
    labels, which the dictionary bounds, and they are counted before the shuffle."""
    asked = processed.select(F.array_sort(_asked()).alias("labels"))
    totals = asked.select(F.explode("labels").alias("label")).groupBy("label").agg(F.count("*").alias("n"))
    later = F.transform("labels", lambda a, i: F.transform(
        F.slice("labels", i + 2, F.size("labels")), lambda b: F.struct(a.alias("label_a"), b.alias("label_b"))))
    pairs = (asked.where(F.size("labels") > 1).select(F.explode(F.flatten(later)).alias("pair")).select("pair.*")
             .groupBy("label_a", "label_b").agg(F.count("*").alias("listings")))
    return (pairs.join(totals.toDF("label_a", "a"), "label_a").join(totals.toDF("label_b", "b"), "label_b")
            .select("label_a", "label_b", "listings", (100 * F.col("listings") / F.col("a")).alias("share_a"),
                    (100 * F.col("listings") / F.col("b")).alias("share_b")))


def rank_for_profile(processed: DataFrame, known: DataFrame) -> DataFrame:
    """Ads that ask for any label, ranked by the share of them in ``known`` (one row with tag
    arrays), then by their number; equal ads share a position. Positions are computed from
    the number of ads per distinct outcome, so ads are never sorted in one task."""
    profile = known.select(_asked().alias("known")).first()["known"]
    asked = processed.select("job_id", "title", F.array_sort(_asked()).alias("labels")).where(F.size("labels") > 0)
    missing = F.array_except("labels", text_array(sorted(profile)))
    fits = (asked.withColumn("missing", missing).withColumn("asked", F.size("labels").cast("long"))
            .withColumn("matched", F.col("asked") - F.size("missing"))
            .withColumn("fit", F.col("matched") / F.col("asked")))
    better = Window.orderBy(F.desc("fit"), F.desc("matched")).rowsBetween(Window.unboundedPreceding, -1)
    places = (fits.groupBy("fit", "matched").agg(F.count("*").alias("ads"))
              .select("fit", "matched", (1 + F.coalesce(F.sum("ads").over(better), F.lit(0))).alias("position")))
    return fits.join(places, ["fit", "matched"]).select("job_id", "title", "asked", "matched", "fit", "missing",
                                                        "position")


def monthly_totals(trends: DataFrame) -> DataFrame:
    """Mean advertised total per phrase, location and month, and its change in percent from
    the calendar month before; null if that month is missing or its mean is 0."""
    keys = ["keywords", "location"]
    months = (trends.where("total_jobs IS NOT NULL").groupBy(*keys, F.trunc("search_date", "month").alias("start"))
              .agg(F.count("*").alias("days"), F.avg("total_jobs").alias("average")))
    order = Window.partitionBy(*keys).orderBy("start")
    adjacent = F.lag("start").over(order) == F.add_months("start", -1)
    previous = F.when(adjacent, F.nullif(F.lag("average").over(order), F.lit(0.0)))
    return months.select(*keys, F.date_format("start", "yyyy-MM").alias("month"), "days", "average",
                         (100 * (F.col("average") - previous) / previous).alias("change"))


def language_salaries(processed: DataFrame, labels: DataFrame, min_count: int = 10) -> DataFrame:
    """Mean valid salary per language of ``labels`` over ads that carry the whole label, beside the
    figures over ads whose joined labels contain it anywhere."""
    hits = labels_inside(label_sets(processed, "programming"), labels)
    whole = F.array_contains("labels", F.col("label"))
    exact = lambda c: F.sum(F.when(whole, F.col(c)))
    return (hits.groupBy("label").agg(
        F.bround(exact("pay") / exact("listings"), 2).alias("per_annum"),
        F.coalesce(exact("listings"), F.lit(0)).alias("listings"),
        F.bround(F.sum("pay") / F.sum("listings"), 2).alias("substring_per_annum"),
        F.sum("listings").alias("substring_listings")).where(F.col("substring_listings") > min_count))


# ---------------------------------------------------------------- jobs over a folder of raw tables

def pay_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of equal stated pay of every ad, to show raised or lowered offers."""
    return pay_periods(Tables(spark, tables_dir).listing_rows)


def skills_asked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which skills and languages ads ask for together, and how often one comes with the other."""
    return label_pairs(reports.processed_table(spark, tables_dir))


def rank_ads_for_profile(spark: SparkSession, tables_dir: str, profile: str = PROFILE) -> DataFrame:
    """All described ads by how much of what they ask for the ``profile`` text covers."""
    known = tag_keywords(spark.range(1).select(F.lit(profile).alias("text")), "text",
                         Tables(spark, tables_dir).keyword_map)
    return rank_for_profile(reports.processed_table(spark, tables_dir), known)


def advertised_totals_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the advertised number of jobs moves from month to month."""
    return monthly_totals(ingest.latest_trends(Tables(spark, tables_dir).search_responses))


def salary_by_language_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary per language by whole labels, beside the figures of the substring rule."""
    labels = Tables(spark, tables_dir).keyword_map.where("category = 'programming'")
    return language_salaries(reports.processed_table(spark, tables_dir), labels)


# Reference SQL over the raw tables as views of the same names.
PAY_HISTORY_SQL = "WITH " + enrich.SALARY_STAGES_SQL + """,
seen AS (
  SELECT DISTINCT l.job_id, l.ingest_seq, l.fetched_at, round_even(s.per_annum, 2) AS pay
  FROM listing_rows l JOIN salaries s ON s.salary_text IS NOT DISTINCT FROM l.salary_text
  WHERE l.job_id IS NOT NULL AND round_even(s.per_annum, 2) <> 0),
marked AS (
  SELECT *, pay IS DISTINCT FROM lag(pay) OVER (PARTITION BY job_id ORDER BY fetched_at, ingest_seq) AS starts
  FROM seen),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY job_id ORDER BY fetched_at, ingest_seq) AS period FROM marked)
SELECT job_id, period, any_value(pay) AS per_annum, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
  count(*) AS sightings, any_value(pay) - lag(any_value(pay)) OVER (PARTITION BY job_id ORDER BY period) AS change
FROM numbered GROUP BY job_id, period
"""

_ASKED_SQL = """
WITH processed AS (""" + maintain.PROCESSED_TABLE_SQL + """),
asked AS (
  SELECT job_id, title, list_sort(list_distinct(list_concat(skill, programming))) AS labels FROM processed)"""

LABEL_PAIRS_SQL = _ASKED_SQL + """,
one AS (SELECT job_id, unnest(labels) AS label FROM asked),
totals AS (SELECT label, count(*) AS n FROM one GROUP BY label)
SELECT x.label AS label_a, y.label AS label_b, count(*) AS listings,
  100 * count(*) / any_value(a.n) AS share_a, 100 * count(*) / any_value(b.n) AS share_b
FROM one x JOIN one y ON x.job_id = y.job_id AND x.label < y.label
JOIN totals a ON a.label = x.label JOIN totals b ON b.label = y.label
GROUP BY x.label, y.label
"""

PROFILE_RANKING_SQL = _ASKED_SQL + f""",
words AS (SELECT unnest(string_split_regex(lower(regexp_replace('{PROFILE}', '[^\\w\\s]', '', 'g')), '\\s+')) AS token),
known AS (
  SELECT coalesce(list(DISTINCT label), []) AS labels FROM keyword_map JOIN words USING (token)
  WHERE category IN ('skill', 'programming')),
fits AS (
  SELECT job_id, title, len(a.labels) AS asked, list_filter(a.labels, lambda x: NOT list_contains(k.labels, x)) AS missing
  FROM asked a, known k WHERE len(a.labels) > 0)
SELECT job_id, title, asked, asked - len(missing) AS matched, (asked - len(missing)) / asked AS fit, missing,
  rank() OVER (ORDER BY (asked - len(missing)) / asked DESC, asked - len(missing) DESC) AS position
FROM fits
"""

MONTHLY_TOTALS_SQL = """
WITH months AS (
  SELECT keywords, location, date_trunc('month', search_date) AS start, count(*) AS days, avg(total_jobs) AS average
  FROM (""" + ingest.LATEST_TRENDS_SQL + """) WHERE total_jobs IS NOT NULL GROUP BY ALL)
SELECT m.keywords, m.location, strftime(m.start, '%Y-%m') AS month, m.days, m.average,
  CASE WHEN p.average <> 0 THEN 100 * (m.average - p.average) / p.average END AS change
FROM months m LEFT JOIN months p ON p.keywords = m.keywords AND p.location IS NOT DISTINCT FROM m.location
  AND p.start = m.start - INTERVAL 1 MONTH
"""

LANGUAGE_SALARIES_SQL = """
WITH valid AS (
  SELECT per_annum, programming, array_to_string(list_sort(programming), ':') AS joined
  FROM (""" + maintain.PROCESSED_TABLE_SQL + """) WHERE per_annum BETWEEN 50000 AND 500000),
labels AS (SELECT DISTINCT label FROM keyword_map WHERE category = 'programming')
SELECT label, round_even(avg(per_annum) FILTER (WHERE list_contains(programming, label)), 2) AS per_annum,
  count(*) FILTER (WHERE list_contains(programming, label)) AS listings,
  round_even(avg(per_annum), 2) AS substring_per_annum, count(*) AS substring_listings
FROM labels JOIN valid ON contains(joined, label) GROUP BY label HAVING count(*) > 10
"""
