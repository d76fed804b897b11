import numpy as np

from adlens.llm.vectors import link_vectors


def plain(rows):
    """Compare every pair."""
    good = {i: (label, np.array(v, float) / np.linalg.norm(v)) for i, v, label in rows
            if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    near = {i: [j for j in good if j != i and good[i][0] == good[j][0] and len(good[i][1]) == len(good[j][1])
                and good[i][1] @ good[j][1] >= 0.98] for i in good}
    label = {i: i for i, _, _ in rows}
    for _ in rows:
        for i in near:
            label[i] = min([label[i], *(label[j] for j in near[i])])
    return {i: (len(near.get(i, [])), label[i], label[i] == i) for i, _, _ in rows}


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for size, noise in ((1, 0), (700, 0.004), (40, 0.02), *[(3, 0.015)] * 60):
        centre = rng.standard_normal(24)
        centre /= np.linalg.norm(centre)
        rows += [centre + noise * rng.standard_normal(24) for _ in range(size)]
    rows = [(i * 3 + 1, [float(np.float32(x)) for x in v], i % 2 if i > 800 else 1) for i, v in enumerate(rows)]
    first = rows[0][1]
    odd = [first, [x * 1e-30 for x in first], first, None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24,
           [None] * 24, first[:5], first]
    rows += [(10_000 + i, v, None if i == 10 else 1) for i, v in enumerate(odd)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == plain(rows)


def test_empty_table_and_missing_ids(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0], 1), (4, [1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int")
    assert link_vectors(df.limit(0)).count() == 0
    assert {(r.vec_id, r.n_links, r.component_id) for r in link_vectors(df).collect()} == {(None, 0, None), (4, 0, 4)}


def test_lone_pairs_in_a_large_label_are_found(spark):
    rng = np.random.default_rng(3)
    v = rng.standard_normal((6000, 32))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    side = rng.standard_normal((40, 32))
    side -= (side * v[:40]).sum(1, keepdims=True) * v[:40]
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    v[-40:] = 0.981 * v[:40] + (1 - 0.981 ** 2) ** 0.5 * side
    rows = [(i, x.tolist(), 1) for i, x in enumerate(v)] + [(10_000 + i, [1.0, float(i)], i) for i in range(400)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).where("n_links > 0")
    assert {(r.vec_id, r.n_links, r.component_id) for r in got.collect()} == {(i + 5960 * k, 1, i) for i in range(40) for k in (0, 1)}


def test_rare_pairs_beside_a_large_group_of_copies(spark):
    rng = np.random.default_rng(9)
    v = rng.standard_normal((3000, 32))
    v[:600] = v[0] + 0.05 * rng.standard_normal((600, 32))
    v[-30:] = v[1000:1030] + 0.1 * rng.standard_normal((30, 32))
    rows = [(i, x.tolist(), 1) for i, x in enumerate(v)] + [(10_000 + i, [1.0, float(i)], i) for i in range(400)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).where("n_links > 0")
    want = {i: (599, 0) for i in range(600)} | {i + 1970 * k: (1, i) for i in range(1000, 1030) for k in (0, 1)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == want


def test_dense_groups_that_touch_are_one(spark):
    rng = np.random.default_rng(1)
    at = lambda degrees: np.array([np.cos(np.radians(degrees)), np.sin(np.radians(degrees)), *[0.0] * 30])
    rows = []
    for i in range(20):  # two groups 17 degrees apart, each with one vector near enough to the other's
        for centre, bridge in ((0, 4), (17, 13)):
            v = [at(centre) + 0.006 * rng.standard_normal(32) for _ in range(300)] + [at(bridge)]
            rows += [(len(rows) + k, x.tolist(), i) for k, x in enumerate(v)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.vec_id // 602, r.component_id) for r in got} == {(i, 602 * i) for i in range(20)}
    vectors = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    for start in range(0, len(rows), 602):
        m = np.array([vectors[start + i] for i in range(602)])
        links = (m @ m.T >= 0.98).sum(1) - 1
        assert {r.vec_id: r.n_links for r in got if start <= r.vec_id < start + 602} == dict(enumerate(links, start))
