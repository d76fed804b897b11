"""Salary normalisation against hand-traced expected values, by both rule sets."""

import pytest

from adlens.functions import salary

COLS = ["salary_min", "salary_max", "per_annum", "per_hour", "per_day"]

# Input, then (min, max, per_annum, per_hour, per_day) by the current and the explicit rules.
CASES = [
    ("Unknown", (0, 0, 0, 0, 0), (0, 0, 0, 0, 0)),
    ("Competitive package", (0, 0, 0, 0, 0), (0, 0, 0, 0, 0)),
    ("$100,000 - $120,000", (100000, 120000, 110000, 55, 423), (100000, 120000, 110000, 55, 423)),
    ("$90k to $110k + super", (90000, 110000, 100000, 50, 384), (90000, 110000, 100000, 50, 384)),
    ("$100k TO $120k", (100000, 100000, 100000, 50, 384), (100000, 100000, 100000, 50, 384)),
    ("$50 - $60 per hour", (98800, 118560, 108680, 55, 418), (98800, 118560, 108680, 55, 418)),
    ("$800 - $900 p.d.", (208000, 234000, 221000, 111, 850), (208000, 234000, 221000, 111, 850)),
    ("$3,000 per fortnight", (78000, 78000, 78000, 39, 300), (78000, 78000, 78000, 39, 300)),
    ("$85,000k", (85000, 85000, 85000, 43, 326), (85000, 85000, 85000, 43, 326)),
    ("$70k - $80k - $150k", (80000, 150000, 115000, 58, 442), (80000, 150000, 115000, 58, 442)),
    ("$400", (400, 400, 400, 0, 1), (400, 400, 400, 0, 1)),
    ("$120 p.a.", (120, 120, 120, 0, 0), (120, 120, 120, 0, 0)),
    ("$45", (88920, 88920, 88920, 45, 342), (45, 45, 45, 0, 0)),
    ("120000", (0, 0, 0, 0, 0), (120000, 120000, 120000, 60, 461)),
    ("$80 - 100k", (80000, 100000, 90000, 45, 346), (80, 100000, 50040, 25, 192)),
    ("$100,000 - $120", (100000, 120000, 110000, 55, 423), (100000, 120, 50060, 25, 192)),
    ("Up to $150k", (0, 150000, 75000, 37, 288), (0, 150000, 150000, 75, 576)),
    ("$100k - 11% super", (100000, 0, 50000, 25, 192), (100000, 0, 100000, 50, 384)),
    ("$1,500 per week", (390000, 390000, 390000, 197, 1500), (1500, 1500, 1500, 0, 5)),
    ("$92.5k", (181792, 181792, 181792, 92, 699), (92, 92, 92, 0, 0)),
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(c[0],) for c in CASES] + [(None,), ("",)]
    return spark.createDataFrame(rows, "salary_text string")


def _by_text(df):
    return {r["salary_text"]: tuple(r[c] for c in COLS) for r in df.collect()}


def test_current_rules(texts):
    got = _by_text(salary.normalize(texts))
    for text, current, _ in CASES:
        assert got[text] == tuple(float(x) for x in current), text
    assert got[None] == (0.0,) * 5 and got[""] == (0.0,) * 5


def test_explicit_rules(texts):
    got = _by_text(salary.normalize_explicit(texts))
    for text, _, explicit in CASES:
        assert got[text] == tuple(float(x) for x in explicit), text
    assert got[None] == (0.0,) * 5


def test_rewritten_text(texts):
    got = {r[0]: r[1] for r in salary.normalize(texts).select("salary_text", "salary_formatted").collect()}
    assert got["Competitive package"] == "competitive per yrc000age"
    assert got["$50 - $60 per hour"] == "$50 - $60 per hr"
    assert got["$1,500 per week"] == "$1500 per w"
    assert got[None] == "Unknown" and got[""] == "" and got["Unknown"] == "Unknown"


def test_spaced_digits_and_long_numbers(spark):
    df = spark.createDataFrame([("$ 115 000 - $ 130 000",), ("$1kkkkkkkkkkkkkkkkkkkkkkkk",)], "salary_text string")
    got = _by_text(salary.normalize(df))
    assert got["$ 115 000 - $ 130 000"] == (115000.0, 130000.0, 122500.0, 61.0, 471.0)
    huge = got["$1kkkkkkkkkkkkkkkkkkkkkkkk"]
    assert huge[2] > 1e60 and huge[0] == huge[1]


def test_filter_on_annual_pay_keeps_plan_small(texts):
    """A filter on per_annum pushed below the projections must not multiply the chain."""
    df = salary.normalize(texts).filter("per_annum between 50000 and 500000")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan) < 200000
    assert df.count() == sum(1 for _, c, _ in CASES if 50000 <= c[2] <= 500000)
