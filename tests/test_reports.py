"""Reports on small processed tables built here, with rows on both sides of each threshold."""

import pytest
from pyspark.sql import functions as F

from adlens.operators import reports as R

PROCESSED = ("job_id bigint, title string, search_term string, location string, classification string, "
             "work_type string, skill array<string>, programming array<string>, qualification array<string>, "
             "per_annum double, per_hour double, per_day double, salary_text string, posted_date date")


def _frame(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = {"job_id": i, "title": "t", "search_term": "Data analyst", "location": "L", "classification": "IT",
             "work_type": "full time", "skill": [], "programming": [], "qualification": [], "per_annum": 0.0,
             "per_hour": 0.0, "per_day": 0.0, "salary_text": "Unknown", "posted_date": None}
        d.update(r)
        full.append(d)
    return spark.createDataFrame(full, PROCESSED)


def test_demand_shares_count_untagged_rows(spark):
    df = _frame(spark, [{"skill": ["SQL", "Python"]}, {"skill": ["SQL"]}, {}, {"skill": None}])
    got = [tuple(r) for r in R.tag_demand(df, "skill").collect()]
    assert got == [("SQL", 2, 50.0), ("Python", 1, 25.0)]
    assert R.tag_demand(df.filter("job_id < 0"), "skill").count() == 0


def test_demand_top_n_and_ties(spark):
    df = _frame(spark, [{"skill": [s]} for s in ["B", "A", "C", "C"]])
    got = [r["label"] for r in R.tag_demand(df, "skill", top_n=5).collect()]
    assert got == ["C", "A", "B"]
    with pytest.raises(ValueError):
        R.tag_demand(df, "skill", top_n=0)


def test_demand_by_term(spark):
    df = _frame(spark, [{"skill": ["X"], "search_term": "a"}, {"search_term": "a"}, {"skill": ["X"], "search_term": "b"},
                        {"skill": ["X"], "search_term": None}])
    got = sorted(tuple(r) for r in R.tag_demand(df, "skill", by=["search_term"]).collect())
    assert got == [("a", "X", 1, 50.0), ("b", "X", 1, 100.0)]


def test_qualification_share_partitions_rows(spark):
    df = _frame(spark, [{"qualification": ["Certificate", "Higher Degree"]}, {"qualification": ["Certificate"]},
                        {}, {"qualification": None}])
    got = {r["tier"]: (r["listings"], r["share"]) for r in R.qualification_share(df).collect()}
    assert got == {"Higher Degree": (1, 25.0), "Certificate": (1, 25.0), "No Degree": (2, 50.0)}


def test_valid_range_and_title_cut(spark):
    df = _frame(spark, [{"per_annum": 50000.0}, {"per_annum": 500000.0}, {"per_annum": 49999.0},
                        {"per_annum": 600000.0}, {"per_annum": 0.0}])
    flags = [r["valid"] for r in R.flag_valid_salaries(df).orderBy("job_id").collect()]
    assert flags == [True, True, False, False, False]
    long_a, long_b = "x" * 35 + "A", "x" * 35 + "B"
    df = _frame(spark, [{"title": long_a, "per_annum": 100.0}, {"title": long_b, "per_annum": 300.0},
                        {"per_annum": 600000.0}, {"per_annum": 0.0}, {"title": None, "per_annum": 5.0}])
    got = [tuple(r) for r in R.salary_by_title(df).collect()]
    assert got == [("x" * 35, 200.0, 0.0, 0.0, 2)]


def test_common_and_rare_title_thresholds(spark):
    rows = [{"title": "Data Engineer", "per_annum": 100000.0}] * 6 + [{"title": "ML Engineer", "per_annum": 90000.0}] * 5
    rows += [{"title": "Chief Data Officer of Everything Data", "per_annum": 400000.0}] * 4
    rows += [{"title": "Head of Data", "per_annum": 350000.0}] * 5
    df = _frame(spark, rows)
    common = [r["title"] for r in R.common_title_salaries(df, "engineer").collect()]
    assert common == ["Data Engineer"]
    rare = [tuple(r) for r in R.rare_high_salary_titles(df, "data").collect()]
    assert rare == [("Chief Data Officer of Everythi", 400000.0, 4)]


def test_salary_by_tag_threshold_and_substring_mode(spark):
    rows = [{"skill": ["Ten"], "per_annum": 100000.0}] * 10 + [{"skill": ["Eleven"], "per_annum": 100000.0}] * 11
    rows += [{"programming": ["JavaScript"], "per_annum": 120000.0}] * 11
    df = _frame(spark, rows)
    assert [r["label"] for r in R.salary_by_tag(df, "skill").collect()] == ["Eleven"]
    exact = [r["label"] for r in R.salary_by_tag(df, "programming").collect()]
    sub = [r["label"] for r in R.salary_by_tag(df, "programming", labels=spark.createDataFrame([("Java",), ("JavaScript",), ("C",)], "label string")).collect()]
    assert exact == ["JavaScript"] and sorted(sub) == ["Java", "JavaScript"]


def test_histogram_has_every_bin(spark):
    df = _frame(spark, [{"per_annum": 50000.0}, {"per_annum": 500000.0}, {"per_annum": 54499.0}, {"per_annum": 10.0}])
    rows = R.salary_histogram(df).orderBy("bin").collect()
    assert len(rows) == 100 and rows[0]["listings"] == 2 and rows[99]["listings"] == 1
    assert rows[1]["bin_lo"] == 54500.0 and sum(r["listings"] for r in rows) == 3


def test_disclosure_and_unparsed_phrases(spark):
    rows = [{"per_annum": 60000.0}] * 3 + [{"salary_text": "Negotiable"}] * 2 + [{"salary_text": "55k neg"}] * 3
    rows += [{"salary_text": None}, {"salary_text": "12345"}]
    df = _frame(spark, rows)
    got = {r["label"]: (r["listings"], r["share"]) for r in R.salary_disclosure_rate(df).collect()}
    assert got == {"Salary Mentioned": (3, 30.0), "Salary Not Mentioned": (7, 70.0)}
    assert [tuple(r) for r in R.unparsed_salary_phrases(df).collect()] == [("Negotiable", 2)]


def test_facets_follow_earlier_selections(spark):
    df = _frame(spark, [{"search_term": "A", "location": "x"}, {"search_term": "B", "location": "y"},
                        {"search_term": "A", "location": None}])
    got = sorted(tuple(r) for r in R.facet_values(df, term="A").collect())
    assert ("location", "x") in got and ("location", "y") not in got
    assert ("term", "A") in got and ("term", "B") in got


def test_quantiles_are_data_values_within_rank_error(spark):
    values = [float(50000 + 1000 * i) for i in range(200)]
    df = _frame(spark, [{"per_annum": v} for v in values])
    r = R.approx_salary_quantiles(df).collect()[0]
    assert r["listings"] == 200
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        assert r[name] in values
        assert abs(values.index(r[name]) + 1 - q * 200) <= 0.01 * 200 + 1
