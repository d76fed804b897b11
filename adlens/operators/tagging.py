"""Keyword tagging of ad text against keyword dictionaries.

A dictionary is a table of ``(category, token, label)``: many tokens map to one label, and
one token can appear in several categories. Text is split into tokens (see
``adlens.functions.text.tokens``) and each token is looked up exactly; tokens are never
joined into phrases, so dictionary tokens holding punctuation or spaces never match raw
text. Each category becomes one array column of distinct labels sorted by code point.

The cost per text does not depend on the size of the dictionary. One that is small enough to
travel with the plan becomes a constant hash table: an array of buckets, found by the hash of a
token, so tagging is a narrow projection. A larger one is joined with the texts' tokens.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import clean_text, clean_tokens, tokens
from adlens.schemas import CATEGORIES

#: Largest dictionary sent along with every task (a megabyte or so); larger ones are joined.
MAX_LITERAL_ENTRIES = 10_000


def text_array(values: Sequence[str]) -> Column:
    """A constant array of strings. One literal holds them all, joined by a character that
    text tables don't hold, so a plan doesn't grow by a node per value."""
    return F.split(F.lit("\x00".join(values)), "\x00") if values else empty_tags()


def empty_tags() -> Column:
    """An empty array of strings."""
    return F.array().cast("array<string>")


def _bucket(token: Column | str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(buckets)).cast("int")


def _hash_table(entries: DataFrame, limit: int) -> tuple[Column, int] | None:
    """The entries as a constant array of buckets, each a map of token to its entries, and the
    number of buckets; None if there are more than ``limit``."""
    size = entries.limit(limit + 1).count()
    if size > limit:
        return None
    buckets = [{} for _ in range(max(2 * size, 1))]
    for r in entries.select("*", _bucket("token", len(buckets)).alias("bucket")).collect():
        buckets[r["bucket"]].setdefault(r["token"], []).append({"category": r["category"], "label": r["label"]})
    kind = "array<map<string,array<struct<category string,label string>>>>"
    return F.from_json(F.lit(json.dumps(buckets)), kind), len(buckets)


def _tag(df: DataFrame, text: Column, toks: Column, dictionary: DataFrame, columns: dict[str, str],
         limit: int) -> DataFrame:
    """Add the column ``columns[category]`` for each category: labels of the tokens ``toks`` of
    ``text``. It replaces a column of that name."""
    entries = dictionary.select("category", "token", "label").dropna().where(F.col("category").isin(list(columns))).distinct()
    table = _hash_table(entries, limit)
    if table is None:
        return _tag_by_join(df, text, toks, entries, columns)
    found = F.transform(toks, lambda t: table[0][_bucket(t, table[1])][t])
    staged = df.withColumn("__hits", F.flatten(F.filter(found, lambda hits: hits.isNotNull())))

    def labels(category: str) -> Column:
        own = F.filter("__hits", lambda hit: hit["category"] == category)
        return F.array_sort(F.array_distinct(F.transform(own, lambda hit: hit["label"])))

    return staged.withColumns({name: labels(category) for category, name in columns.items()}).drop("__hits")


def _tag_by_join(df: DataFrame, text: Column, toks: Column, entries: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Join the distinct tokens of each text with the entries. Rows find their labels by a digest
    of the text, so copies and rows without a key need no care."""
    rows = df.drop(*columns.values()).withColumn("__text", F.sha2(text, 256))
    marked = df.select(F.sha2(text, 256).alias("__text"), F.explode(F.array_distinct(toks)).alias("token"))
    hits = (marked.join(entries, "token").groupBy("__text").pivot("category", list(columns))
            .agg(F.array_sort(F.collect_set("label"))).withColumnsRenamed(columns))
    tagged = rows.join(hits, "__text", "left").drop("__text")
    return tagged.withColumns({name: F.coalesce(name, empty_tags()) for name in columns.values()})


def tag_keywords(df: DataFrame, text_col: str, dictionary: DataFrame,
                 categories: Sequence[str] | None = CATEGORIES, preclean: bool = False,
                 literal_limit: int = MAX_LITERAL_ENTRIES) -> DataFrame:
    """Add one array column per category holding the distinct labels whose token occurs in
    ``text_col``. Null text gives empty arrays. ``categories=None`` takes all of the dictionary.

    ``preclean`` first applies ``clean_text`` so that 'Python/SQL' yields both labels (and
    'R&D' yields R). Dictionaries of more than ``literal_limit`` entries are joined.
    """
    text = clean_text(text_col) if preclean else F.col(text_col)
    if categories is None:
        categories = [r[0] for r in dictionary.select("category").dropna().distinct().orderBy("category").collect()]
    return _tag(df, text, tokens(text), dictionary, {c: c for c in categories}, literal_limit)


def match_terms(df: DataFrame, text_col: str, vocabulary: DataFrame, suffix: str = "_terms",
                literal_limit: int = MAX_LITERAL_ENTRIES) -> DataFrame:
    """Add ``<category><suffix>`` columns with the distinct tokens of ``vocabulary``
    (``category, token``) that occur in the cleaned text, sorted by code point. The default
    categories come first, then others by name."""
    found = {r[0] for r in vocabulary.select("category").dropna().distinct().collect()}
    ordered = [c for c in CATEGORIES if c in found] + sorted(found - set(CATEGORIES))
    terms = vocabulary.select("category", "token", F.col("token").alias("label"))
    return _tag(df, F.col(text_col), clean_tokens(text_col), terms, {c: f"{c}{suffix}" for c in ordered}, literal_limit)
