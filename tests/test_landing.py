"""Landing files: exact round trips, alignment by name, and replacing one key's files."""

from collections import Counter
from datetime import date, datetime

import pytest

from adlens import schemas
from adlens.plans import maintain as M


def _rows(spark, rows):
    """Listing rows made up for the test from the few columns given."""
    base = {"search_date": date(2026, 5, 1), "fetched_at": datetime(2026, 5, 1, 3, 4, 5, 678901), "source": "api"}
    filled = [tuple({**base, **r}.get(f.name) for f in schemas.LISTING_ROWS.fields) for r in rows]
    return spark.createDataFrame(filled, schemas.LISTING_ROWS)


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_round_trip_is_exact(spark, tmp_path, fmt):
    rows = _rows(spark, [
        {"job_id": 1, "ingest_seq": 1, "title": "", "salary_text": None, "search_term": "007"},
        {"job_id": 2, "ingest_seq": 2, "title": None, "salary_text": "", "search_term": "a/b c"},
        {"job_id": 3, "ingest_seq": 3, "title": ' says "hi", \\ and\nleaves ', "search_term": None},
    ])
    root = str(tmp_path / "landing")
    M.write_landing(rows, root, fmt)
    back = M.read_landing(spark, root, fmt)
    assert Counter(back.select(*rows.columns).collect()) == Counter(rows.collect())
    assert {r.term for r in back.select("term").collect()} == {"007", "a/b-c", "unknown"}


def test_rewriting_a_key_leaves_the_others(spark, tmp_path):
    root = str(tmp_path / "landing")
    M.write_landing(_rows(spark, [{"job_id": 1, "ingest_seq": 1, "search_term": "a"},
                                  {"job_id": 2, "ingest_seq": 2, "search_term": "b"}]), root)
    M.write_landing(_rows(spark, [{"job_id": 3, "ingest_seq": 3, "search_term": "a"}]), root)
    assert {(r.term, r.job_id) for r in M.read_landing(spark, root).collect()} == {("a", 3), ("b", 2)}
