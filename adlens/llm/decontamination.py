"""Finding benchmark passages inside documents, with DataFrame functions only.

A passage is a window of a document with as many words as a benchmark item. Windows are
fingerprinted by SimHash, matched with the item's fingerprint through blocks of bits, and
verified by the exact similarity of their weighted shingles.

Similarity above zero needs a shingle in common, so windows are laid only where a document
shares a shingle with an item. Nothing that could pass the last check is left out by that,
and the windows grow with the shared passages, not with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.support import stored

SHINGLE, SIMILARITY = 5, 0.8
#: Bits in which the fingerprints of a window and its item may differ. At a similarity of 0.8
#: about ten of 64 bits differ; nineteen are more than three standard deviations above that.
RADIUS = 19
#: Benchmark shingles up to this number are sent to every executor (24 bytes each); more are joined
#: by a shuffle.
BROADCAST_SHINGLES = 1_000_000
#: Documents with windows are marked in a table of so many places at most, sent to every executor.
#: It keeps nearly all other texts out of the shuffle that brings texts and windows together.
MARKS = 1 << 20


def _words(text: Column) -> Column:
    """Lower-case words; anything but letters and digits separates them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order; none for shorter texts.

    The words are bound to a lambda's variable, so that they are split once, not once for each
    place where they are named."""
    def runs(words: Column) -> Column:
        return F.when(F.size(words) >= SHINGLE, F.transform(
            F.sequence(F.lit(0), F.size(words) - SHINGLE),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)])))

    return F.get(F.transform(F.array(_words(text)), runs), 0)


#: Two counters of 32 bits fit into a long, so 32 sums count all 64 bits of the hashes.
_LANES = 0x0000000100000001


def _bit_sums(shingle: str, weight: str) -> list[Column]:
    return [F.sum(F.shiftrightunsigned(shingle, b).bitwiseAND(F.lit(_LANES)) * F.col(weight)).alias(f"bits{b}")
            for b in range(32)]


def _fingerprint(total: str) -> Column:
    """SimHash from the bit sums: a bit is set if over half of the weight has it."""
    out = F.lit(0).cast("long")
    for b in range(32):
        for lane in range(2):
            count = F.shiftrightunsigned(f"bits{b}", 32 * lane).bitwiseAND(F.lit(0xFFFFFFFF))
            out = out.bitwiseOR(F.when(count * 2 > F.col(total), F.shiftleft(F.lit(1).cast("long"), b + 32 * lane))
                                .otherwise(F.lit(0).cast("long")))
    return out


def _blocks(fingerprint: str) -> Column:
    """One entry per block of bits: two fingerprints within the radius have an equal one,
    since there is one block more than bits may differ."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"),
                              F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def _print(df: DataFrame, *keys: str) -> DataFrame:
    """Weight and fingerprint of each group of ``(shingle, weight)`` rows."""
    others = [F.sum(c).alias(c) for c in df.columns if c not in (*keys, "shingle", "weight")]
    return (df.groupBy(*keys).agg(F.sum("weight").alias("total"), *_bit_sums("shingle", "weight"), *others)
            .select(*keys, "total", *[c for c in df.columns if c not in (*keys, "shingle", "weight")],
                    _fingerprint("total").alias("fingerprint")))


def _row_key() -> Column:
    """Rows are told apart by id and text, as ids may be missing or repeated."""
    return F.xxhash64("doc_id", "text")


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items found in documents: one row per document and item.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``; other columns are
    ignored. Returns ``doc_id, item_id``, the keys ``doc`` and ``item`` of id and text, and the most similar window: ``start`` (its first word, from 0), ``words``,
    ``bits`` (differing bits of the fingerprints) and ``similarity``, the weight that window
    and item share over the weight of both together, repeated shingles counted. Items under
    five words are too short to be told from ordinary prose and match nothing; null and empty
    texts hold no passage. Repeated rows give one result; different texts under one id are
    different items.
    """
    items = benchmark.select("item_id", _shingles(F.col("text")).alias("shingles"))
    # ids may be missing, or repeated by benchmarks that were numbered apart
    items = items.withColumn("item", F.xxhash64("item_id", "shingles")).distinct()
    items = items.select("item", "item_id", F.size("shingles").alias("count"), F.posexplode("shingles").alias("at", "shingle"))
    items = stored(items, "benchmark-shingles")
    small = items.count() <= BROADCAST_SHINGLES
    sent = F.broadcast if small else (lambda df: df)

    texts = docs.select("doc_id", _row_key().alias("doc"), "text")
    hits = (texts.select("doc", F.posexplode(_shingles(F.col("text"))).alias("found", "shingle"))
            .join(sent(items.drop("item_id")), "shingle"))
    # where the item would begin, moved inside the document
    windows = stored(hits.select("doc", "item", "count",
                                 F.greatest(F.col("found") - F.col("at"), F.lit(0)).alias("start")).distinct(), "windows")
    laid = windows.groupBy("doc").agg(F.collect_list(F.struct("item", "start", "count")).alias("windows"))
    mark = F.pmod("doc", F.lit(MARKS))
    marked = texts.join(F.broadcast(windows.select(mark.alias("mark")).distinct()), mark == F.col("mark"), "left_semi")
    inside = (marked.dropDuplicates(["doc"]).join(laid, "doc").select("doc_id", "doc", _shingles(F.col("text")).alias("shingles"), "windows")
              .select("doc_id", "doc", "shingles", F.explode("windows").alias("w"))
              .select("doc_id", "doc", "w.item", "w.start", "w.count",
                      F.explode(F.slice("shingles", F.col("w.start") + 1, F.col("w.count"))).alias("shingle")))
    keys = ("doc_id", "doc", "item", "start", "count")
    weighted = inside.groupBy(*keys, "shingle").agg(F.count("*").alias("weight"))
    own = items.groupBy("item", "item_id", "shingle").agg(F.count("*").alias("own"))
    shared = (weighted.join(sent(own.drop("item_id")), ["item", "shingle"], "left")
              .select(*keys, "shingle", "weight", F.least("weight", F.coalesce("own", F.lit(0))).alias("shared")))
    prints = stored(_print(shared, *keys), "window-fingerprints")
    item_prints = _print(own.withColumnRenamed("own", "weight"), "item", "item_id")

    left = prints.select("*", F.explode(_blocks("fingerprint")).alias("b"))
    right = item_prints.select("item", "item_id", F.col("total").alias("item_total"), F.col("fingerprint").alias("item_print"),
                               F.explode(_blocks("fingerprint")).alias("b"))
    bits = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print")))
    alike = F.col("shared") / (F.col("total") + F.col("item_total") - F.col("shared"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("first"), "words", "bits"))
    return (left.join(sent(right), ["item", "b"])
            .select("doc_id", "doc", "item", "item_id", "start", (F.col("count") + SHINGLE - 1).alias("words"),
                    bits.alias("bits"), alike.alias("similarity"))
            .where((F.col("bits") <= RADIUS) & (F.col("similarity") >= similarity))
            .groupBy("doc_id", "doc", "item", "item_id").agg(best.alias("best"))
            .select("doc_id", "doc", "item", "item_id", (-F.col("best.first")).alias("start"), "best.words", "best.bits",
                    "best.similarity"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    keyed = docs.select(F.struct("*").alias("row"), _row_key().alias("key"))
    found = find_passages(docs, benchmark).select("doc").distinct()
    return keyed.join(found, F.col("key") == F.col("doc"), "left_anti").select("row.*")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage in the documents, with its place and similarity."""
    return find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/benchmark.parquet")).drop("doc", "item")
