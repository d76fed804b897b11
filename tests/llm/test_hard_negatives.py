from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import hard_negatives
from adlens.llm.hard_negatives import mine

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain(rows, every):
    """Score every anchor with every row."""
    usable = {}
    for i, v, label in sorted((r for r in rows if None not in (*r, *(r[1] or []))), key=lambda r: (r[0], r[2], r[1]), reverse=True):
        if np.isfinite(v).all():
            usable[i] = label, [floor(256 * x) for x in v]
    found = set()
    for i, (label, v) in usable.items():
        if i % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, (other, w) in usable.items()
                        if len(w) == len(v) and j != i)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            inside = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            found |= {(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(inside[:10], 1)}
    return found


def rows_of(rng, n, size, labels):
    v = rng.standard_normal((n, size)) * rng.choice([0.2, 1.0, 3.0], (n, 1))
    v[: n // 3] += 2 * rng.standard_normal(size)  # a dense group over all labels
    return [(i, v[i].tolist(), int(rng.integers(labels))) for i in range(n)]


@pytest.mark.parametrize("blocks", [(2048, 1 << 14, 1 << 14), (16, 100, 7)])
def test_equals_scoring_all_rows(spark, monkeypatch, blocks):
    for name, value in zip(("BUCKET", "ROWS", "ANCHORS"), blocks):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(4)
    rows = rows_of(rng, 700, 12, 4)
    rows += [(1000 + i, rows[5][1], i % 3) for i in range(90)]  # equal scores
    rows += [(2000, None, 1), (2010, [0.0] * 12, 1), (2020, [None] * 12, 1), (2030, [float("nan")] * 12, 2), (2040, [1.0] * 12, None),
             (None, [1.0] * 12, 1), (2050, [1.0, 2.0], 1), (2051, [2.0, 2.0], 1), (2052, [1.0, 1.5], 2), (2060, [], 1),
             rows[10], rows[10], (10, rows[11][1], 3), (2070, [float("inf")] * 12, 1)]
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", Anchor int")
    got = [tuple(r) for r in mine(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 1000 and set(got) == plain(rows, 10)


def test_long_vectors_are_scored_exactly(spark):
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in rng.integers(-10**6, 10**6, 6)], i % 2) for i in range(60)]
    df = spark.createDataFrame(rows + [(70, [1e300] * 6, 1)], SCHEMA)
    assert {tuple(r) for r in mine(df, F.col("vec_id") % 5 == 0).collect()} == plain(rows, 5)


def test_no_rows_no_anchors_no_other_label(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)], 1) for i in range(5)], SCHEMA)
    assert mine(df.limit(0), F.lit(True)).count() == 0
    assert mine(df, F.lit(None).cast("boolean")).count() == 0
    assert mine(df, F.lit(True)).count() == 0
