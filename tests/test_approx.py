"""Approximate reports checked against exact brute-force answers, and report totals checked
against the per-label counts, on the mid-size tables."""

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from adlens.functions import listing as L
from adlens.plans import reports
from adlens.sources.tables import Tables


def test_salary_quantiles_are_group_values_near_the_exact_rank(spark, mid_dir):
    processed = reports.processed_table(spark, mid_dir)
    values = defaultdict(list)
    for r in processed.filter(F.col("per_annum").between(50000, 500000) & F.col("search_term").isNotNull()).select(
            "search_term", "per_annum").collect():
        values[r["search_term"]].append(r["per_annum"])
    out = reports.approx_salary_quantiles(spark, mid_dir).collect()
    assert {r["search_term"] for r in out} == set(values)
    for r in out:
        v = sorted(values[r["search_term"]])
        n = len(v)
        assert r["listings"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            p = r[col]
            lo, hi = bisect.bisect_left(v, p) + 1, bisect.bisect_right(v, p)
            assert lo <= hi, f"{col} {p} is not a value of {r['search_term']}"
            # Ranks are whole numbers, so one rank of slack is added to the 1% tolerance.
            tolerance = 0.01 * n + 1
            assert lo - tolerance <= q * n <= hi + tolerance, (r["search_term"], col, p, n)


def test_distinct_ads_within_five_percent_and_never_above_sightings(spark, mid_dir):
    rows = Tables(spark, mid_dir).listing_rows.withColumn("term", L.standardize_term("search_term"))
    exact = {r["term"]: (r["ads"], r["sightings"]) for r in rows.groupBy("term").agg(
        F.countDistinct("job_id").alias("ads"), F.count(F.lit(1)).alias("sightings")).collect()}
    out = reports.approx_distinct_ads_by_term(spark, mid_dir).collect()
    assert {r["term"] for r in out} == set(exact)
    for r in out:
        ads, sightings = exact[r["term"]]
        assert r["sightings"] == sightings
        assert r["ads"] <= r["sightings"]
        assert abs(r["ads"] - ads) <= 0.05 * ads, (r["term"], r["ads"], ads)


def test_mention_totals_equal_the_sum_of_label_counts(spark, mid_dir):
    totals = {r["category"]: r for r in reports.tag_mention_totals(spark, mid_dir).collect()}
    for category, job in (("skill", reports.skill_demand), ("programming", reports.language_demand)):
        demand = job(spark, mid_dir).collect()
        assert totals[category]["mentions"] == sum(r["listings"] for r in demand)
        assert all(r["listings"] <= totals[category]["listings"] for r in demand)
