import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from adlens.llm import filter_audit
from adlens.llm.filter_audit import audit, count_failures, scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))


def test_transducer_counts_like_patterns(monkeypatch):
    rng = random.Random(1)
    texts = ["", " ", "a", " a", "a ", "Ab c d e\n\n\x1c f", "\x0b\x0cX\r\n", "😀 É# É#", "word " * 5000]
    texts += ["".join(rng.choice("aA bB\n\té€😀#|") for _ in range(rng.randrange(60))) for _ in range(500)]
    for block in (1, 3, 7, 1 << 20):  # words and characters may be cut by the end of a block
        monkeypatch.setattr(filter_audit, "BLOCK", block)
        for text in texts[:None if block < 100 else 20]:
            assert scan(text.encode()) == counts(text), (block, text[:60])


def plain(docs, labels):
    """Apply the filters to every document in every order."""
    first, marks, parts = {}, {}, defaultdict(list)
    for i, _, text in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    for i, quality, toxic in labels:
        good, bad = marks.get(i, (False, False))
        marks[i] = good or quality == 1, bad or toxic == 1
    for i, lang, text in docs:
        words, distinct, capitals, points, symbols = counts(text or "")
        fails = {"A": words < 100, "B": 100 * distinct < 80 * words, "C": 100 * capitals > 10 * points,
                 "D": symbols > 0, "E": i is not None and first[text or ""] < i}
        good, toxic = marks.get(i, (False, False)) if i is not None else (False, False)
        parts[lang or ""].append(({f for f in fails if fails[f]}, good, toxic))
    rows = {}
    for part, found in parts.items():
        removals = Counter()
        for order in permutations("ABCDE"):
            left, gone = found, []
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in d[0]]
                redundant = sum(letter in d[0] for d in gone)
                left, gone = [d for d in left if letter not in d[0]], gone + removed
                removals[letter] += len(removed)
                rows[part, "".join(order), step] = [
                    len(left), len(removed), redundant, sum(d[0] == {letter} for d in found),
                    sum(d[1] for d in removed), sum(d[2] for d in removed)]
        for (of, order, step), row in rows.items():
            if of == part:
                row.append(removals[order[step - 1]])
    return rows


def test_audit_equals_applying_all_orders(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " ", "short", "SHORT TEXT", "a | b"]
    for _ in range(60):  # long and short, varied and repetitive, shouting and with symbols
        words = rng.choices(vocabulary[:rng.choice([30, 400])], k=rng.choice([5, 99, 100, 130]))
        text = " ".join(words) + rng.choice(["", "", " #", " 50%"])
        texts.append(text.upper() if rng.random() < 0.3 else text)
    docs = [(i * 3 % 211, rng.choice(["en", "de", None, ""]), rng.choice(texts)) for i in range(211)]
    docs += [(900 + i, "en", texts[10]) for i in range(80)]  # a group of copies
    docs += [docs[5], docs[5], (docs[6][0], "de", docs[7][2]), (None, "en", texts[10]), (None, None, None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 950, 2)]
    labels += [(4, 1, 0), (4, 0, 1), (None, 1, 1)]
    df = spark.createDataFrame([(*d, 1, {"k": 1}) for d in docs],
                               "doc_id long, lang string, text string, measures int, failed map<string,int>")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in audit(count_failures(df, marks), "ABCDE").collect()}
    assert got == plain(docs, labels)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(count_failures(docs, labels), "ABCDE").count() == 0
    one = docs.union(spark.createDataFrame([(1, None, None)], docs.schema))
    rows = audit(count_failures(one, labels), "ABCDE").collect()
    assert len(rows) == 600 and {(r.part, r.removed) for r in rows if r.filter_order[r.step - 1] == "A"} == {("", 1)}


def test_registered_job_covers_every_language_and_order(spark, small_dir):
    rows = filter_audit.audit_document_filters(spark, small_dir).collect()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang", "text").collect()
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in rows} == plain(docs, labels)
