"""Filling missing ad texts and refreshing the processed table in one run."""

from adlens.plans import ingest, maintain
from adlens.plans.processed import refresh_full
from adlens.schemas import CATEGORIES
from adlens.sources.tables import Tables


def test_filled_ads_appear_and_others_stay(spark, small_dir):
    before = {r.job_id: r.asDict() for r in maintain.refresh_full(spark, small_dir).collect()}
    after = {r.job_id: r.asDict() for r in ingest.catch_up_and_process(spark, small_dir).collect()}
    texts = {r.job_id: r.description for r in ingest.backfill_descriptions(spark, small_dir).collect()}
    assert set(before) <= set(after) <= set(texts)
    for job_id, row in before.items():
        assert {c: v for c, v in row.items() if c not in CATEGORIES} == {
            c: v for c, v in after[job_id].items() if c not in CATEGORIES}


def test_new_category_becomes_a_column(spark):
    # ads, texts and dictionary made up for the test
    from adlens import schemas

    def listing(job_id):
        return tuple({"job_id": job_id, "ingest_seq": job_id, "title": "x"}.get(f.name) for f in schemas.LISTING_ROWS)

    rows = spark.createDataFrame([listing(1), listing(2)], schemas.LISTING_ROWS)
    texts = spark.createDataFrame([(1, "Python, remote", 1), (2, None, 2)],
                                  "job_id long, description string, ingest_seq long")
    words = spark.createDataFrame([("skill", "python", "Python"), ("arrangement", "remote", "Remote")],
                                  schemas.KEYWORD_MAP)
    stored = refresh_full(rows.where("job_id = 1"), texts, words)
    table = refresh_full(rows.where("job_id = 2"), texts, words, stored, [*CATEGORIES, "arrangement"])
    assert {(r.job_id, *r.skill, *r.arrangement) for r in table.collect()} == {(1, "Python"), (2,)}
    table = refresh_full(rows, texts, words, stored, [*CATEGORIES, "arrangement"])
    assert {(r.job_id, *r.skill, *r.arrangement) for r in table.collect()} == {(1, "Python", "Remote"), (2,)}


def test_every_dictionary_file_gives_a_column(spark, small_dir, tmp_path):
    # dictionaries made up for the test
    (tmp_path / "skill_keywords.json").write_text('{"kafka": "Kafka"}')
    (tmp_path / "place_keywords.json").write_text('{"office": "Office"}')
    t = Tables(spark, small_dir)
    stored = maintain.refresh_full(spark, small_dir)
    table = maintain.refresh_with_dictionaries(t.listing_rows, t.job_descriptions, str(tmp_path), stored)
    labels = {(tuple(r.skill), tuple(r.programming), tuple(r.place)) for r in table.collect()}
    assert {s for s, _, _ in labels} == {(), ("Kafka",)} and {p for _, p, _ in labels} == {()}
    assert {p for _, _, p in labels} == {(), ("Office",)}
    assert table.count() == stored.count()
