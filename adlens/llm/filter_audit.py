"""How document filters interact: what each removes in every order of applying them.

Texts are read once, by a byte transducer: tables give the next state and the events of every
byte, and word spans go into a hash table that compares the bytes of equal hashes. All counts
of the audit follow from how many documents fail which set of filters.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.session import ship_package

#: States of the transducer: between words and inside one.
GAP, WORD = 0, 1
#: Events of a byte, as bits.
WORD_STARTS, WORD_ENDS, CODE_POINT, CAPITAL, SYMBOL = 1, 2, 4, 8, 16
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#$%&*|"
#: Bytes read at once.
BLOCK = 1 << 20

#: Filters by letter, in the order of their bits in a set of failed filters.
FILTERS = {
    "A": "under 100 words",
    "B": "distinct words under 80% of all",
    "C": "capitals A-Z over 10% of the code points",
    "D": "a symbol of #$%&*|",
    "E": "the text of a document with a smaller id",
}


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The next state after each byte, and the events of each byte in either state."""
    byte = np.arange(256)
    following = np.where(np.isin(byte, list(SPACES)), GAP, WORD).astype(np.uint8)
    always = (CODE_POINT * (byte & 0xC0 != 0x80) + CAPITAL * ((byte >= ord("A")) & (byte <= ord("Z")))
              + SYMBOL * np.isin(byte, list(SYMBOLS)))
    events = np.stack([always + WORD_STARTS * (following == WORD), always + WORD_ENDS * (following == GAP)])
    return following, events.astype(np.uint8)


NEXT, EVENTS = _tables()


def scan(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals, code points and symbols of a UTF-8 text, in one pass."""
    state, started = GAP, 0
    counts = np.zeros(32, np.int64)
    words: set[bytes] = set()
    for at in range(0, len(text), BLOCK):
        block = np.frombuffer(text, np.uint8, min(BLOCK, len(text) - at), at)
        states = np.empty(len(block) + 1, np.uint8)
        states[0], states[1:] = state, NEXT[block]
        events = EVENTS[states[:-1], block]
        counts += np.bincount(events, minlength=32)
        starts = (np.flatnonzero(events & WORD_STARTS) + at).tolist()
        ends = (np.flatnonzero(events & WORD_ENDS) + at).tolist()
        if state == WORD:
            starts.insert(0, started)
        words.update(text[a:b] for a, b in zip(starts, ends))
        state = int(states[-1])
        if state == WORD:
            started = starts[-1]
    if state == WORD:
        words.add(text[started:])
    total = lambda event: int(counts[np.arange(32) & event > 0].sum())
    return total(WORD_STARTS), len(words), total(CAPITAL), total(CODE_POINT), total(SYMBOL)


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct column ``measures`` in place of ``text``: the counts of ``scan``
    and a SHA-256 digest. A null text counts as empty."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("words long, distinct_words long, capitals long, code_points long, symbols long, digest binary")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([(*scan(t), sha256(t).digest()) for t in texts],
                               columns=["words", "distinct_words", "capitals", "code_points", "symbols", "digest"])

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.withColumn("measures", measure(text)).drop("text")


def _failed_by_text(m: Column) -> Column:
    """The filters A to D that a text fails, as bits."""
    rules = [m["words"] < 100, 100 * m["distinct_words"] < 80 * m["words"],
             100 * m["capitals"] > 10 * m["code_points"], m["symbols"] > 0]
    return sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by the set of filters that they fail.

    ``docs`` has ``doc_id, lang, text``, ``labels`` has ``doc_id, quality, toxic``; other columns
    are not read. Returns ``part`` (the language, empty if null), ``failed`` (bits in the order
    of ``FILTERS``), ``documents``, and how many of them are ``good`` (quality 1) and ``toxic``.

    Only counts are moved between tasks: copies of a text are summed before they meet, so a
    text of any number of copies is one row per task. Rows that share an id don't make each
    other copies; a row without id has no smaller id and passes filter E. Of several labels for
    one id, any that says good or toxic counts.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("of")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    measured = with_measures(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text"))
    rows = (measured.select("doc_id", "part", _failed_by_text(F.col("measures")).alias("failed"), "measures.digest")
            .join(marks, F.col("doc_id") == F.col("of"), "left")
            .groupBy("doc_id", "digest", "part", "failed")
            .agg(F.count("*").alias("documents"), F.sum(F.coalesce("good", F.lit(0))).alias("good"),
                 F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic")))
    counted = ("documents", "good", "toxic")
    known = F.col("doc_id").isNotNull()
    texts = rows.groupBy("digest", "part", "failed").agg(
        F.min("doc_id").alias("least"), *[F.sum(c).alias(c) for c in counted],
        *[F.sum(F.when(known, F.col(c)).otherwise(0)).alias(f"{c}_known") for c in counted],
        *[F.min_by(c, "doc_id").alias(f"{c}_least") for c in counted])
    first = F.min("least").over(Window.partitionBy("digest"))
    texts = texts.withColumn("holds_first", F.col("least") == first)
    copies = {c: F.when(F.col("least").isNull(), 0)
              .when(F.col("holds_first"), F.col(f"{c}_known") - F.col(f"{c}_least"))
              .otherwise(F.col(f"{c}_known")) for c in counted}
    split = texts.select("part", F.explode(F.array(
        F.struct(F.col("failed").alias("failed"), *[(F.col(c) - copies[c]).alias(c) for c in counted]),
        F.struct((F.col("failed") + (1 << 4)).alias("failed"), *[copies[c].alias(c) for c in counted]))).alias("s"))
    return (split.select("part", "s.*").groupBy("part", "failed")
            .agg(*[F.sum(c).alias(c) for c in counted]))


def audit(failures: DataFrame, filters: str) -> DataFrame:
    """What each filter removes at each step of every order of ``filters`` (a letter each).

    ``failures`` is the result of ``count_failures``; bit ``i`` of ``failed`` stands for letter
    ``i``. One row per part, ``filter_order`` and ``step`` (from 1), with counts of documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its filter but were gone
    before), ``unique_fails`` (they fail no other filter), ``good_lost`` and ``toxic_lost`` among
    the removed, and ``shapley``, what the filter removes in all orders together. An empty table
    has no parts and so no rows.
    """
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": 1 << filters.index(letter),
              "before": sum(1 << filters.index(earlier) for earlier in order[:i])}
             for order in permutations(filters) for i, letter in enumerate(order)]
    every = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")
    failed, own, before = F.col("failed"), F.col("own"), F.col("before")
    fails, gone = failed.bitwiseAND(own) > 0, failed.bitwiseAND(before) > 0
    total = lambda condition, count="documents": F.sum(F.when(condition, F.col(count)).otherwise(0)).cast("long")
    # of the k filters that a document fails, each comes first in one of k orders
    turns = F.lit(factorial(len(filters))) / F.bit_count(failed)
    return (failures.select("*", F.explode(every).alias("s")).select(*failures.columns, "s.*")
            .groupBy("part", "filter_order", "step").agg(
                total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
                total(fails & gone).alias("redundant"), total(failed == own).alias("unique_fails"),
                total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"),
                F.sum(F.when(fails, F.col("documents") * turns.cast("long")).otherwise(0)).cast("long").alias("shapley")))


def audit_document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters on all documents, for each language in all 120 orders."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return audit(count_failures(read("documents"), read("labels")), "".join(FILTERS))
