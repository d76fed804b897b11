"""Cleaning documents line by line, then rejecting those that lose too much of their text.

Prose comes in lines that end like sentences. A line is removed if its punctuation is not that
of prose, if it is a row of links, or if it is boilerplate. Whole documents are judged after
that, by the share of words that the removed lines held.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import ship_package

#: A line of prose ends with one of these marks, closing quotes and brackets aside.
ENDINGS = ".!?…:;。！？؟।"
CLOSERS = "\"'”’»)]"
#: Words that hold a symbol or end in doubled marks; a line may have one in so many words.
NOISY = re.compile(r"[#*$%&|<>{}\\^~]|[!?]{2}\Z")
NOISY_SHARE = 0.2
#: Words that part links in menus and breadcrumbs, and how many of them make a menu.
SEPARATORS = {"|", "||", ">", ">>", "»", "›", "·", "•", "/", "::", "→", "←", "«", "‹"}
MENU_SEPARATORS = 2
#: Phrases that publishers add to a text.
BOILERPLATE = re.compile(
    r"all rights reserved|licen[sc]ed under|released under the|copyright (?:\(c\)|©|\d{4})|©\s*\d{4}"
    r"|terms of (?:use|service)|privacy policy|cookie policy|(?:uses?|accept|enable) (?:cookies|javascript)"
    r"|sign up for our|subscribe to our|click here to|share (?:this )?on (?:facebook|twitter)|lorem ipsum", re.IGNORECASE)
#: Documents that lose more than this share of their words are rejected.
MOST_LOST = 0.3
#: Documents of fewer words, or with more than this share of them in repeated windows, are
#: rejected whatever their lines are like.
LEAST_WORDS, MOST_REPEATED, WINDOW = 50, 0.5, 3

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"


def words_of(text: str) -> list[str]:
    """Runs of characters other than ASCII white space."""
    return [w.decode("utf-8", "surrogatepass") for w in text.encode("utf-8", "surrogatepass").split()]


def line_fault(line: str, words: list[str]) -> str | None:
    """The rule that removes a line (``navigation``, ``boilerplate`` or ``punctuation``), or None."""
    if sum(w in SEPARATORS for w in words) >= MENU_SEPARATORS:
        return "navigation"
    if BOILERPLATE.search(line):
        return "boilerplate"
    if not words[-1].rstrip(CLOSERS).endswith(tuple(ENDINGS)):
        return "punctuation"
    if sum(NOISY.search(w) is not None for w in words) > NOISY_SHARE * len(words):
        return "punctuation"
    return None


def repeated_words(words: list[str]) -> int:
    """Words inside windows of ``WINDOW`` words that occur at least twice, the first included."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[str, int] = {}
    each = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows = each[:len(each) - WINDOW + 1]
    for i in range(1, WINDOW):  # number the windows anew with each word, so that they stay small
        longer = windows * len(numbers) + each[i:len(each) - WINDOW + 1 + i]
        windows, counts = np.unique(longer, return_inverse=True, return_counts=True)[1:]
    covered = np.zeros(len(words), bool)
    starts = np.flatnonzero(counts[windows] > 1)
    for i in range(WINDOW):
        covered[starts + i] = True
    return int(covered.sum())


def judge(text: str | None) -> dict:
    """Measures, remaining text and verdict of one document; see ``clean``."""
    text = text or ""
    n_words = n_dup_lines = lost = 0
    seen, left, words = set(), [], []
    for line in text.split("\n"):
        inside = words_of(line)
        if not inside:
            left.append(line)
            continue
        n_dup_lines += line in seen
        seen.add(line)
        words += inside
        if line_fault(line, inside):
            lost += len(inside)
        else:
            left.append(line)
    n_words = len(words)
    n_repeat_words = repeated_words(words)
    base_failed = n_words < LEAST_WORDS or n_repeat_words > MOST_REPEATED * n_words
    return {"n_words": n_words, "word_chars": len(text) - sum(map(text.count, SPACES)),
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat_words, "lost_words": lost, "base_failed": base_failed,
            "kept": not base_failed and lost <= MOST_LOST * n_words, "cleaned": "\n".join(left)}


def clean(docs: DataFrame) -> DataFrame:
    """Add the struct column ``quality``, made from the whole ``text`` of each document:

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one; blank lines don't count), ``n_repeat_words``, ``lost_words`` (in removed
    lines), ``base_failed`` (too short or too repetitive), ``kept`` and ``cleaned``, the text
    without the removed lines. A null text counts as empty and is rejected for its length. A
    column named ``quality`` is replaced. Rows are judged one by one, nothing is shuffled.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "lost_words long, base_failed boolean, kept boolean, cleaned string")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([judge(t) for t in texts], columns=list(judge(None)))

    return docs.withColumn("quality", quality("text"))


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return clean(docs).select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])
