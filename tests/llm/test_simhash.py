import random

import numpy as np
import xxhash

from adlens.llm.simhash import fingerprint, group_near_duplicates, link_fingerprints, with_fingerprints


def plain_fingerprint(text, n):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, linked):
    """Smallest reachable id by repeated passes over all pairs."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_fingerprint_follows_its_definition():
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one", "One TWO", "É é É", "a b c d",
             *(" ".join(rng.choices("ab Cd é ñ x yz".split(" "), k=rng.randint(1, 40))) for _ in range(60))]
    for text in texts:
        assert fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text, 3)


def test_links_join_all_fingerprints_within_the_distance(spark):
    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(-2**63, 2**63, 12)] + [0]
    values = set(base)
    for x in base:
        for _ in range(12):
            mask = sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False))
            values.add(((x ^ mask) + 2**63) % 2**64 - 2**63)
    values = sorted(values)
    for most in (0, 1, 2):
        near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= most
        links = link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), most)
        pairs = {frozenset(r) for r in links.collect()}
        assert all(near(*p) for p in pairs)
        assert plain_components(values, near) == plain_components(
            values, lambda a, b: frozenset((a, b)) in pairs)


def test_groups_of_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog near the old river bank today"
    rows = [(5, text, "x"), (3, text.upper(), "y"), (3, text.upper(), "y"), (None, text, None), (9, None, "n"),
            (8, "", "e"), (7, "something else entirely, with words of its own", "z"), (None, "lone words", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = group_near_duplicates(with_fingerprints(docs, 3)).collect()
    assert len(got) == len(rows)
    groups = {(r.doc_id, r.text): r.component_id for r in got}
    assert groups == {(5, text): 3, (3, text.upper()): 3, (None, text): 3, (9, None): 8, (8, ""): 8,
                      (7, rows[6][1]): 7, (None, "lone words"): None}
    assert sorted(str(r.doc_id) for r in got if r.kept) == ["3", "7", "8", "None"]
    assert group_near_duplicates(with_fingerprints(docs.limit(0), 3)).count() == 0
