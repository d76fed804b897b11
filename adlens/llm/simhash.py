"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.support import components, stored, with_columns_replaced
from adlens.session import ship_package

SEED = 42
#: A fingerprint's segments, as ranges of bits.
SEGMENTS = (range(0, 32), range(32, 64))


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text, signed. A bit is set if it is set in more than half of the
    hashes of the text's shingles; a text shorter than a shingle is one shingle as a whole,
    and a text without words has fingerprint zero."""
    spaced = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not spaced:
        return 0
    gaps = np.flatnonzero(np.frombuffer(spaced, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(spaced)][min(shingle, len(starts)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(spaced[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8)
        bits += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Add the long column ``fingerprint``, made from ``text`` in shingles of so many words."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", simhash("text"))


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``fingerprint`` within ``max_bits``.

    Every fingerprint is looked up under the Hamming ball of radius one around each of its
    segments, the other segment unchanged. Two fingerprints that differ in two bits or fewer
    have such a key in common, wherever the bits lie. Keys are whole fingerprints, so however
    many fingerprints share a segment, at most 65 share a key. Each links to the least under
    the key once their complete distance is verified, which joins the same groups as all pairs
    would.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    # for an odd distance only one of the two sides needs the ball
    ball = [1 << bit for segment in SEGMENTS for bit in segment] if max_bits else []
    flips = [m - (1 << 64) if m >> 63 else m for m in ball]
    own = F.col("fingerprint")
    keys = prints.select(own.alias("a"), F.explode(F.array(own, *[own.bitwiseXOR(F.lit(m).cast("long")) for m in flips])).alias("key"))
    held = F.col("a") if max_bits == 2 else F.when(F.col("a") == F.col("key"), F.col("a"))
    least = F.min(held).over(Window.partitionBy("key"))
    return (keys.select("a", least.alias("b"))
            .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)))


def group_near_duplicates(marked: DataFrame, max_bits: int = 2) -> DataFrame:
    """Group documents whose ``fingerprint`` values are linked, directly or through others.

    Adds ``component_id``, the smallest ``doc_id`` of the group, and ``kept``, true for one
    row of each group (the one with that id), replacing columns of these names. Equal
    fingerprints are merged before links are searched, so copies are never paired. Rows
    without an id come last in a group; a group of such rows only has a null component.
    """
    rows = stored(marked.select(F.struct("*").alias("row"), "doc_id", "fingerprint",
                                F.monotonically_increasing_id().alias("number")), "fingerprints")
    first = F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "number"))
    prints = stored(rows.groupBy("fingerprint").agg(first.alias("first")), "distinct-fingerprints")
    linked = components(link_fingerprints(prints, max_bits))
    groups = (prints.join(linked, prints["fingerprint"] == linked["node"], "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")))
    firsts = groups.groupBy("group").agg(F.min("first").alias("best")).withColumnRenamed("group", "to")
    groups = groups.join(firsts, F.col("group") == F.col("to")).select(
        F.col("fingerprint").alias("of"), "best")
    joined = rows.join(groups, rows["fingerprint"] == groups["of"])
    return with_columns_replaced(joined, "row", marked.columns, component_id=F.col("best.doc_id"),
                                 kept=F.col("number") == F.col("best.number"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: shingles of three words, links
    at two bits or fewer."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    marked = with_fingerprints(docs, shingle=3).select("doc_id", "fingerprint")
    return group_near_duplicates(marked, max_bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
