"""Posting dates, work types, search terms and qualification tiers."""

import datetime as dt

from pyspark.sql import functions as F

from adlens.functions import listing as L
from adlens.functions.text import clean_text


def test_posted_dates(spark):
    anchor = dt.date(2023, 3, 2)
    rows = [(p, anchor) for p in ["7h ago", "15m ago", "3d ago", "1 Feb 2023", "2 days ago", "30d+ ago", "Unknown",
                                  "1 month ago", "2026-08-14", "12 D AGO", None, ""]]
    df = spark.createDataFrame(rows, "posted string, search_date date")
    got = {r[0]: r[1] for r in df.select("posted", L.resolve_posted_date("posted", "search_date")).collect()}
    assert got["7h ago"] == anchor and got["15m ago"] == anchor and got["1 month ago"] == anchor
    assert got["3d ago"] == dt.date(2023, 2, 27)
    assert got["12 D AGO"] == dt.date(2023, 2, 18)
    assert got["1 Feb 2023"] == dt.date(2023, 2, 1)
    assert got["2026-08-14"] == dt.date(2026, 8, 14)
    for p in ["2 days ago", "30d+ ago", "Unknown", None, ""]:
        assert got[p] is None


def test_work_types(spark):
    df = spark.createDataFrame([("Full Time",), ("Full time, Contract/Temp",), (None,), ("full time ",)], "w string")
    got = {r[0]: r[1] for r in df.select("w", L.normalize_work_type("w")).collect()}
    assert got == {"Full Time": "full time", "Full time, Contract/Temp": "Mixed", None: None,
                   "full time ": "full time "}


def test_standardized_terms(spark):
    df = spark.createDataFrame([("BI-analyst",), (None,), ("data-scientist",), (" data",), ("DATA ANALYST",)],
                               "t string")
    got = {r[0]: r[1] for r in df.select("t", L.standardize_term("t")).collect()}
    assert got == {"BI-analyst": "Bi analyst", None: "Unknown", "data-scientist": "Data scientist",
                   " data": " data", "DATA ANALYST": "Data analyst"}


def test_tiers(spark):
    df = spark.createDataFrame([(["Certificate", "Higher Degree"],), (["Certificate"],), ([],), (None,)],
                               "q array<string>")
    got = [r[0] for r in df.select(L.qualification_tier("q")).collect()]
    assert got == ["Higher Degree", "Certificate", "No Degree", "No Degree"]
    got = [r[0] for r in df.select(L.degree_type("q")).collect()]
    assert got == ["Higher Degree", "Certificate", "No Degree Required", "No Degree Required"]


def test_clean_text_is_idempotent(spark):
    # made-up ad text with entities, NBSP, a zero-width space and non-Latin scripts
    texts = ["Python/SQL &amp; R&D", "  café naïve​x ", "Данные 数据 test_1", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", clean_text("t").alias("c"))
    df = df.select("t", "c", clean_text("c").alias("cc"))
    got = {r[0]: (r[1], r[2]) for r in df.collect()}
    assert got["Python/SQL &amp; R&D"][0] == "python sql amp r d"
    assert got["  café naïve​x "][0] == " café naïve x "
    assert got["Данные 数据 test_1"][0] == "данные 数据 test_1"
    assert got[""] == ("", "") and got[None] == (None, None)
    for c, cc in got.values():
        assert c == cc
