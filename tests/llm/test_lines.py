import random

import numpy as np

from adlens.llm.lines import _words, drop_repeated_lines, link_lines, outline, within, word_sign


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, times):
    for _ in range(times):
        at = rng.randrange(max(len(line), 1))
        line = line[:at] + rng.choice(["", "é", "b", line[at:at + 1] + "a"]) + line[at + 1:]
    return line


def test_banded_distance_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(3000):
        a = "".join(rng.choices("abé", k=rng.randrange(12)))
        b = edited(rng, a, rng.randrange(5)) if a and rng.random() < 0.7 else "".join(rng.choices("abé", k=rng.randrange(12)))
        for edits in range(4):
            assert within(a, b, edits) == (distance(a, b) <= edits)


def test_words_are_found_as_split_does():
    lines = ["one  two\tthree", " 𝒳é\u3000b ", "\x1fc\u2003\u200bd", "ends", "here"]
    codes = np.array([ord(c) for line in lines for c in line], np.uint64)
    starts, ends = _words(codes, np.cumsum([0, *(len(x) for x in lines[:-1])]))
    text = "".join(lines)
    assert [text[a:b] for a, b in zip(starts, ends)] == [w for line in lines for w in line.split()]


def test_word_signs_tell_lines_of_one_passage_apart_but_not_near_copies():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(4, 9)))
    passage = " the same words again" * 40
    for _ in range(300):
        line = " ".join(word() for _ in range(12))
        for times in range(1, 4):
            assert (word_sign(line) ^ word_sign(edited(rng, line, times))).bit_count() <= 3 * times
            words = line.split()
            for at in rng.sample(range(12), times):
                words[at] = word()
            assert (word_sign(line) ^ word_sign(" ".join(words))).bit_count() <= 2 * times
        other = " ".join(word() for _ in range(12))
        assert (word_sign(line + passage) ^ word_sign(other + passage)).bit_count() > 2 * 3


def reached(links):
    """The groups of lines that links join."""
    groups = {}
    for a, b in links.collect():
        both = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(both, both))
    return {frozenset(g) for g in groups.values()}


def test_large_groups_of_near_copies_have_few_links(spark):
    lines = [f"Read the notice of issue {i:03} before you go on" for i in range(300)]
    texts = spark.createDataFrame([(x,) for x in lines], "text string")
    links = link_lines(texts, every=False)
    assert [len(g) for g in reached(links)] == [300] and links.count() < 3000


def test_outlines_are_no_further_apart_than_lines():
    rng = random.Random(8)
    for _ in range(300):
        line = " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(1, 9))) for _ in range(12))
        for times in range(1, 3):
            assert within(outline(line), outline(edited(rng, line, times)), 2 * times)


def test_outlines_tell_lines_of_the_same_words_apart():
    words = [f"word{i}" for i in range(20)]
    line, moved = " ".join(words), " ".join([*words[10:], *words[:10]])
    assert word_sign(line) == word_sign(moved) and not within(outline(line), outline(moved), 4)


def test_join_finds_every_near_pair(spark):
    rng = random.Random(4)
    lines = []
    for _ in range(40):
        base = "".join(rng.choices("abcde é", k=rng.randrange(20, 45)))
        lines += [base, *(edited(rng, base, rng.randrange(1, 5)) for _ in range(6))]
    lines = sorted({x for x in lines if len(x) >= 20})
    texts = spark.createDataFrame([("\n".join(lines[i::7]),) for i in range(7)] + [(None,), ("",)], "text string")
    ids = {r[1]: r[0] for r in texts.selectExpr("explode(split(text, '\\n')) as l").selectExpr("l", "xxhash64(l)").collect()}
    for edits in (1, 2):
        few = link_lines(texts, edits, every=False)
        assert reached(few) == reached(link_lines(texts, edits))
        got = {frozenset((ids[r.a], ids[r.b])) for r in link_lines(texts, edits).collect()}
        assert got == {frozenset((a, b)) for i, a in enumerate(lines) for b in lines[:i] if distance(a, b) <= edits}


def test_lines_stay_where_they_come_first(spark):
    a, b = "All rights reserved by us in 2019.", "Some other line that is long enough"
    rows = [(2, f"{a}\nshort\n{b}"), (1, f"own words of the first document\n{a.replace('19', '24')}\nshort"), (3, None), (4, ""),
            (None, b), (5, f"{b}\n{b}\n"), (7, "the same row is given two times"), (7, "the same row is given two times")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_lines string")
    got = sorted(((r.doc_id or 0), r.text, r.n_lines, r.n_removed) for r in drop_repeated_lines(docs).collect() if r.text is not None)
    assert got == [(0, "", 1, 1), (1, rows[1][1], 3, 0), (2, f"short\n{b}", 3, 1), (4, "", 1, 0), (5, "", 3, 2),
                   (7, rows[6][1], 1, 0), (7, rows[6][1], 1, 0)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_long_lines_may_differ_in_words(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(4, 9)))
    lines = []
    for size in (13, 14, 15, 16, 30, 59, 60, 61, 62):
        base = [word() for _ in range(size)]
        lines.append(" ".join(base))
        for times in (1, 1, 1, 2, 2, 3):
            copy = list(base)
            for _ in range(times):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], [word()], [copy[at], word()]])
            lines.append(" ".join(copy))
    lines = sorted(set(lines))
    texts = spark.createDataFrame([(x,) for x in lines], "text string")
    ids = {r[1]: r[0] for r in texts.selectExpr("text", "xxhash64(text)").collect()}
    allowed = lambda n: 0 if n < 15 else 1 if n < 60 else 2
    near = lambda a, b: 0 < distance(a.split(), b.split()) <= allowed(min(len(a.split()), len(b.split())))
    want = {frozenset((a, b)) for i, a in enumerate(lines) for b in lines[:i] if near(a, b)}
    got = {frozenset((ids[r.a], ids[r.b])) for r in link_lines(texts, 0).collect()}
    assert got == want and len(want) > 20
