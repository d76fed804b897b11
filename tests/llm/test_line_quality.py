import random
import re
from collections import Counter

from adlens.llm.line_quality import clean, judge, rate_documents, repeated_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "\n".join(f"Reader{i} found thing{i} near place{i} where people{i} had met someone{i} in {1900 + i}." for i in range(9))


def measures(text):
    """The measures by patterns and plain loops."""
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    repeats = len(lines) - len(set(lines))
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered), failed)


def found(text):
    q = judge(text)
    return tuple(q[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))


def test_measures_equal_plain_ones():
    rng = random.Random(2)
    texts = [None, "", "\n \n", "a b c a b c", "a a a a", "x y z\x1c\x85", "one\r\none\r\none", "b " * 70, PROSE + "\n" + PROSE]
    texts += ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "|", "\t", "😀"]) for _ in range(rng.randrange(300))) for _ in range(300)]
    for text in texts:
        assert found(text) == measures(text), text
    long = [str(i) for i in range(200_000)] + ["7", "8", "9"]
    assert repeated_words(long) == 6


def test_lines_are_removed_by_rule():
    page = "\n".join(["Home | Jobs | News | Contact us.", PROSE, "", "All rights reserved.", "Read more"])
    q = judge(page)
    assert q["kept"] and q["cleaned"] == PROSE + "\n" and q["lost_words"] == 8 + 3 + 2
    shouted = "\n".join(line.replace(" ", "!! ") for line in PROSE.split("\n"))
    assert not judge(shouted)["kept"] and judge(shouted)["cleaned"] == ""
    assert judge(PROSE.replace(".", "。"))["kept"] and judge(PROSE.replace(".", ".”"))["kept"]


def test_share_of_lost_text_decides():
    menu = "Home | Jobs | " + " ".join(f"w{i}" for i in range(30))
    assert judge(PROSE)["kept"] and judge(PROSE + "\n" + menu)["kept"]
    assert not judge("\n".join([PROSE, menu, menu.replace("w", "v")]))["kept"]


def test_whole_table_keeps_rows_and_columns(spark):
    rows = [(1, PROSE, 0.5), (1, PROSE, 0.5), (None, None, None), (3, "", 1.0), (4, PROSE + " end " * 200_000, 1.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, Quality double")
    out = clean(df).select("doc_id", "text", "quality.kept", "quality.n_words").collect()
    assert sorted((r.doc_id or 0, r.kept) for r in out) == [(0, False), (1, True), (1, True), (3, False), (4, False)]
    assert clean(df.limit(0)).count() == 0


def test_clean_documents_stay(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "quality")
    rated = rate_documents(spark, mid_dir).where("not base_failed").join(labels, "doc_id")
    kept = {(r.quality, r.kept): r["count"] for r in rated.groupBy("quality", "kept").count().collect()}
    assert kept[1, True] > 50 * kept.get((1, False), 0) and (0, True) not in kept and kept[0, False] > 0
