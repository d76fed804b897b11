import random
import re
from collections import Counter

from adlens.llm.decontamination import decontaminate, find_passages


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def best_similarity(text, item):
    """Compare an item with every window of its size."""
    have, want = shingles(text), Counter(shingles(item))
    size = sum(want.values())
    best = 0.0
    for at in range(max(len(have) - size, 0) + 1 if have and want else 0):
        window = Counter(have[at:at + size])
        shared = sum((window & want).values())
        best = max(best, shared / (sum(window.values()) + size - shared))
    return best


def test_passages_equal_those_of_all_windows(spark):
    rng = random.Random(8)
    prose = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyzé") + rng.choice("aeiou") for _ in range(n)]
    items = {i: prose(rng.randint(15, 60)) for i in range(12)}
    docs = {}
    for d in range(240):
        words = prose(rng.randint(0, 150))
        passage = list(items[rng.randrange(12)])
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            passage[rng.randrange(len(passage))] = "changed"
        cut = rng.choice([0, 0, 0, 5, 20])
        docs[d] = " ".join(words + (passage[cut:] if d % 3 else []) + prose(rng.randint(0, 40))).title()
    rows = [(d, t, "x") for d, t in docs.items()] + [(500, None, "x"), (501, "", "x"), (None, " ".join(items[0]), "x"), (None, "clean", "x")]
    bench = [(i, ", ".join(w)) for i, w in items.items()] + [(50, "too short"), (51, None), (0, ", ".join(items[0]))]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, similarity string")
    benchmark = spark.createDataFrame(bench, "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in find_passages(corpus, benchmark).collect()}
    want = {(d, i): round(best_similarity(t, " ".join(w)), 9) for d, t, _ in rows for i, w in items.items()}
    want = {k: v for k, v in want.items() if v >= 0.8 and k != (None, 0)} | {(None, 0): 1.0}
    assert got == want and len(want) > 30
    left = decontaminate(corpus, benchmark)
    assert left.columns == corpus.columns
    leaked = {d for d, _ in want if d is not None}
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted([*(str(r[0]) for r in rows[:-2] if r[0] not in leaked), "None"])
    assert find_passages(corpus.limit(0), benchmark).count() == 0
    assert decontaminate(corpus, benchmark.limit(0)).count() == len(rows)


def test_repeated_rows_and_shared_or_missing_ids(spark):
    texts = [" ".join(f"{c}{i}" for i in range(20)) for c in "abc"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (2, texts[2]), (3, "clean")]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, texts[0]), (0, texts[1]), (None, texts[2])], "item_id long, text string")
    got = [(r.doc_id, r.item_id, r.similarity) for r in find_passages(corpus, benchmark).collect()]
    assert sorted(got, key=str) == [(1, 0, 1.0), (2, None, 1.0), (None, 0, 1.0)]
    assert [r.doc_id for r in decontaminate(corpus, benchmark).collect()] == [3]


def test_very_long_items(spark):
    item = " ".join(f"w{i}" for i in range(70_000))
    corpus = spark.createDataFrame([(1, f"before {item} after"), (2, item[:100_000])], "doc_id long, text string")
    found, = find_passages(corpus, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert (found.doc_id, found.item_id, found.start, found.words, found.similarity) == (1, 7, 1, 70_000, 1.0)
