"""A training corpus from raw documents: identify languages, drop near copies, remove
benchmark leaks, mix the sources and deal the result into shards.

Each stage takes the documents that its predecessor kept, written and read again, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import decontamination, language, mixing, sharding, simhash
from adlens.llm.support import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every language among the labels."""
    model = language.fit(docs.select("text", "lang"))
    known = language.identify(docs.select(F.struct("*").alias("document"), "text"), model).where("accepted")
    return known.select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by fingerprints at two bits or fewer, made from
    shingles of three words."""
    marked = simhash.with_fingerprints(docs.select(F.struct("*").alias("document"), "doc_id", "text"), shingle=3)
    marked = marked.select("document", "doc_id", "fingerprint")
    return simhash.group_near_duplicates(marked, max_bits=2).where("kept").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mixed(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle the mixture into eight shards of equal row counts."""
    return sharding.shard(docs, 8)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
