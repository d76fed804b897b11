"""Keyword tagging and term matching."""

from adlens.operators.reports import salary_by_tag
from adlens.operators.tagging import match_terms, tag_keywords
from adlens.sources.tables import read_table


def _dictionary(spark, small_dir):
    return read_table(spark, small_dir, "keyword_map")


CASES = [
    # text, category, raw labels, labels with preclean
    ("SQL, Python and sql.", "programming", ["Python", "SQL"], ["Python", "SQL"]),
    ("Python/SQL", "programming", [], ["Python", "SQL"]),
    ("C++ or C#", "programming", ["C"], ["C"]),
    ("T-SQL", "programming", ["Transact-SQL"], ["SQL"]),
    ("R&D team", "programming", [], ["R"]),
    ("Spark", "programming", ["PySpark"], ["PySpark"]),
    ("Spark", "skill", ["Spark"], ["Spark"]),
    ("Glue, Lambda and Power BI", "skill", ["AWS", "Power BI"], ["AWS", "Power BI"]),
    ("Bachelor's or diploma", "qualification", ["Certificate"], ["Certificate", "Higher Degree"]),
]


def test_tag_cases(spark, small_dir):
    dic = _dictionary(spark, small_dir)
    rows = [(i, c[0]) for i, c in enumerate(CASES)] + [(len(CASES), None)]
    df = spark.createDataFrame(rows, "job_id bigint, description string")
    raw = {r["job_id"]: r for r in tag_keywords(df, "description", dic).collect()}
    pre = {r["job_id"]: r for r in tag_keywords(df, "description", dic, preclean=True).collect()}
    for i, (text, cat, want_raw, want_pre) in enumerate(CASES):
        assert raw[i][cat] == want_raw, text
        assert pre[i][cat] == want_pre, text
    for cat in ("skill", "programming", "qualification"):
        assert raw[len(CASES)][cat] == [] and pre[len(CASES)][cat] == []


def test_word_order_repetition_and_case_do_not_matter(spark, small_dir):
    dic = _dictionary(spark, small_dir)
    df = spark.createDataFrame([(1, "python SQL excel"), (2, "EXCEL excel Sql PYTHON python")], "job_id bigint, d string")
    rows = tag_keywords(df, "d", dic).orderBy("job_id").collect()
    assert rows[0]["programming"] == rows[1]["programming"] == ["Python", "SQL"]
    assert rows[0]["skill"] == rows[1]["skill"] == ["Excel"]


def test_literal_and_join_strategies_agree(spark, mid_dir):
    dic = read_table(spark, mid_dir, "keyword_map")
    d = read_table(spark, mid_dir, "job_descriptions").dropDuplicates(["job_id"]).select("job_id", "description")
    a = tag_keywords(d, "description", dic)
    b = tag_keywords(d, "description", dic, literal_limit=0)
    cols = ["job_id", "skill", "programming", "qualification"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_match_terms_returns_tokens(spark, small_dir):
    dic = _dictionary(spark, small_dir)
    df = spark.createDataFrame([(1, "Python/SQL, T-SQL and a Masters"), (2, None)], "job_id bigint, d string")
    rows = {r["job_id"]: r for r in match_terms(df, "d", dic).collect()}
    assert rows[1]["programming_terms"] == ["python", "sql"]
    assert rows[1]["qualification_terms"] == ["masters"]
    assert rows[2]["skill_terms"] == [] and rows[2]["programming_terms"] == []


def test_token_with_several_labels_gives_all_of_them(spark):
    dic = spark.createDataFrame(
        [("skill", "cloud", "AWS"), ("skill", "cloud", "Azure"), ("skill", "cloud", "AWS"), ("skill", "excel", "Excel"),
         ("skill", "odd", None), ("programming", "cloud", "Go")],
        "category string, token string, label string")
    df = spark.createDataFrame([(1, "Cloud and EXCEL, odd"), (2, "nothing here")], "job_id bigint, d string")
    for limit in (100, 0):
        rows = {r["job_id"]: r for r in tag_keywords(df, "d", dic, literal_limit=limit).collect()}
        assert rows[1]["skill"] == ["AWS", "Azure", "Excel"], limit
        assert rows[1]["programming"] == ["Go"], limit
        assert rows[2]["skill"] == [] and rows[2]["qualification"] == [], limit


def test_large_dictionary_gives_the_same_columns(spark):
    entries = [("skill", f"tok{i}", f"Label {i % 20_000}") for i in range(25_000)] + [("skill", "tok7", "Also")]
    dictionary = spark.createDataFrame(entries, "category string, token string, label string")
    ads = spark.createDataFrame([(1, "Tok7 and tok20007, tok24999"), (2, None)], "job_id long, description string")
    tagged = {r.job_id: r.skill for r in tag_keywords(ads, "description", dictionary).collect()}
    assert tagged == {1: ["Also", "Label 4999", "Label 7"], 2: []}
    terms = {r.job_id: r.skill_terms for r in match_terms(ads, "description", dictionary).collect()}
    assert terms[1] == ["tok20007", "tok24999", "tok7"]


def test_substring_report_takes_a_large_label_list(spark):
    ads = spark.createDataFrame([(i, ["JavaScript"], 100_000.0, "x") for i in range(12)],
                                "job_id long, programming array<string>, per_annum double, description string")
    labels = spark.createDataFrame([("Java",), ("JavaScript",), *((f"Other {i}",) for i in range(25_000))], "label string")
    got = salary_by_tag(ads, "programming", labels=labels).collect()
    assert [(r.label, r.listings) for r in got] == [("Java", 12), ("JavaScript", 12)]


def test_labels_are_found_inside_joined_sets(spark):
    sets = [["C", "C++"], ["Java", "JavaScript"], [], ["R"], ["Rust", "SQL"], ["a.b", "É"]]
    labels = ["C", "Java", "Script", "R", "T:S", "t:S", "É", "SQL", "None", "C:C++", "a+b"]
    ads = spark.createDataFrame([(s, 60_000.0 + i) for i, s in enumerate(sets * 2)] + [(None, 60_000.0), (["C"], 1.0)],
                                "programming array<string>, per_annum double")
    found = salary_by_tag(ads, "programming", min_count=0, labels=spark.createDataFrame([(x,) for x in labels], "label string"))
    want = {x: 2 * sum(x in ":".join(s) for s in sets) for x in labels}
    assert {r.label: r.listings for r in found.collect()} == {x: n for x, n in want.items() if n}
    none = salary_by_tag(ads, "programming", labels=spark.createDataFrame([], "label string"))
    assert none.count() == 0


def test_existing_columns_and_copies(spark):
    dic = spark.createDataFrame([("skill", "excel", "Excel")], "category string, token string, label string")
    rows = [(1, "Excel", "old"), (1, "Excel", "old"), (None, None, "old"), (2, "", None)]
    df = spark.createDataFrame(rows, "job_id long, d string, skill string")
    for limit in (100, 0):
        got = tag_keywords(df, "d", dic, ["skill"], literal_limit=limit)
        assert sorted((r.job_id or 0, r.skill) for r in got.collect()) == [(0, []), (1, ["Excel"]), (1, ["Excel"]), (2, [])]
