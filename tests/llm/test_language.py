import random

from adlens.llm.language import fit, identify

SOUNDS = {"xx": ["tha", "ing", "er", "st"], "yy": ["eau", "oi", "é", "que"], "zz": ["sch", "ü", "keit", "un"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(6)
    train = [(prose(rng, lang, rng.randint(5, 80)), lang) for lang in SOUNDS for _ in range(60)]
    train += [(None, "xx"), ("123", "yy"), ("some text", None)]
    model = fit(spark.createDataFrame(train, "text string, lang string"), per_language=40)
    test = [(lang, prose(rng, lang, rng.randint(3, 60))) for lang in SOUNDS for _ in range(50)]
    test += [("yy", prose(rng, "yy", 400_000))]
    odd = [None, "", " 12 !? \n", "漢字仮名交じり文" * 5]
    df = spark.createDataFrame([(*r, 1) for r in test] + [("odd", t, 1) for t in odd], "lang string, text string, score int")
    got = identify(df, model).collect()
    assert len(got) == len(test) + len(odd)
    known = [r for r in got if r.lang != "odd"]
    assert sum(r.lang == r.lang_pred for r in known) >= 0.98 * len(known)
    assert all(r.accepted and 0 < r.score <= 1 for r in known)
    strange = {r.text: r for r in got if r.lang == "odd"}
    assert all((strange[t].lang_pred, strange[t].score) == ("und", 0.0) for t in odd[:3])
    assert not any(r.accepted for r in strange.values())


def test_no_labels_and_no_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = fit(empty)
    assert identify(empty, model).count() == 0
    row, = identify(spark.createDataFrame([("words", "xx")], "text string, lang string"), model).collect()
    assert (row.lang_pred, row.accepted) == ("und", False)


def test_a_language_without_labels_is_rejected(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").where("length(text) > 100").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([("A.", "en"), ("De.", "es"), ("Re.", "fr")], "text string, lang string")
    model = fit(docs.where("doc_id % 2 = 0 and lang <> 'de'").select("text", "lang").union(odd))
    got = identify(docs.where("doc_id % 2 = 1"), model).selectExpr("lang = 'de' as new", "accepted").collect()
    share = lambda new: sum(r.accepted for r in got if r.new == new) / sum(r.new == new for r in got)
    assert share(True) <= 0.05 and share(False) >= 0.97


def test_signs_that_are_no_letters(spark):
    docs = spark.createDataFrame([(t,) for t in ("½", "² ³", "Ⅷ", "① 12", "_", "", None, "ª", "日本")], "text string")
    model = fit(spark.createDataFrame([("some words of a text", "en")] * 3, "text string, lang string"))
    found = {r.text: r.lang_pred for r in identify(docs, model).collect()}
    assert {t for t, lang in found.items() if lang == "und"} == {"½", "² ³", "Ⅷ", "① 12", "_", "", None}


def test_language_of_copies_is_learned(spark):
    rows = [("the same words in each of these texts", "en")] * 2000
    rows += [(f"das ist der Text Nummer {i} und noch mehr", "de") for i in range(2000)]
    model = fit(spark.createDataFrame(rows, "text string, lang string"), per_language=50)
    assert set(model.languages) == {"en", "de"}
