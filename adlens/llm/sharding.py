"""Shuffling a corpus into shards by a keyed permutation of its row numbers.

The permutation is a Feistel network over row numbers, so a row's place follows from its
number, the number of rows and the seed alone: shard and slot can be computed for any row
without moving the others.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.support import running_total, with_columns_replaced

ROUNDS = 6
#: Steps of cycle walking. At most the square root of the domain lies outside it, so a walk
#: takes a third step once in as many rows as there are; sixteen are out of reach.
WALK = 16


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """Place of row ``number`` in a pseudo-random order of ``rows`` rows (both from 0).

    A number is a pair of digits (left, right) in a grid just larger than ``rows``. Each round
    adds a hash of one digit to the other, which can be undone, so the network permutes the
    grid; places outside the rows walk on along their cycle until they fall inside.
    """
    width = isqrt(max(rows - 1, 0)) + 1
    height = max(-(-rows // width), 1)

    def network(x: Column) -> Column:
        pair = F.struct(F.floor(x / width).cast("long").alias("l"), (x % width).alias("r"))

        def turn(p: Column, i: Column) -> Column:
            left = (p["l"] + F.pmod(F.xxhash64(p["r"], i, F.lit(seed)), F.lit(height))) % height
            return F.struct(left.alias("l"),
                            ((p["r"] + F.pmod(F.xxhash64(left, i, F.lit(seed)), F.lit(width)))
                             % width).alias("r"))

        return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), pair, turn,
                           lambda p: p["l"] * width + p["r"])

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), network(number),
                         lambda x, _: F.when(x < rows, x).otherwise(network(x)))
    return F.when(walked < rows, walked).otherwise(
        F.raise_error(F.lit("the permutation did not return to the rows; take another seed")).cast("long"))


def shard(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal the rows of ``docs`` into ``shards`` shuffled shards.

    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0),
    replacing columns of these names. Shard sizes differ by one row at most. Rows are numbered
    in the order of a hash over all their columns, so equal input gives equal shards however
    it is partitioned. Nulls and repeated rows count like any other; an empty table gives an
    empty result.
    """
    rows = docs.count()
    numbered = running_total(
        docs.select(F.struct("*").alias("row"), F.xxhash64(*docs.columns).alias("hash"),
                    F.lit(1).alias("one")), "one", "hash", rows=rows)
    place = permuted(F.col("before"), rows, seed)
    placed = numbered.select("row", place.alias("place"))
    return with_columns_replaced(placed, "row", docs.columns,
                                 shard=(F.col("place") % shards).cast("int"),
                                 slot=F.floor(F.col("place") / shards).cast("long"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shuffled shards of equal row counts.

    Returns id, size (UTF-8 bytes of the text plus one) and CRC-32 of the text, with the
    shard, the slot and the law that the shards keep (``rows``: counts at most one apart).
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard(docs, 8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                                 "slot", F.lit(None).cast("int").alias("grown_shard"))
