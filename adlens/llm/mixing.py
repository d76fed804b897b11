"""Mixing the sources of a corpus to target weights without repeating any beyond a limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.support import running_total, stored, with_columns_replaced

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(docs: DataFrame) -> DataFrame:
    """``(source, weight)``: weights 1, 2, 3, repeating, over the sources in code point order,
    a missing source last."""
    ordered = Window.orderBy(F.asc_nulls_last("source"))
    return (docs.select("source").distinct()
            .select("source", ((F.row_number().over(ordered) - 1) % 3 + 1).alias("weight")))


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Share ``budget`` over ``sources`` (``source, weight, source_size``) by weight.

    Shares above ``max_epochs`` times a source's size are clamped there, and the excess goes
    to the other sources by weight until none is above. Only three sums reach the driver in
    each pass, however many sources there are. Adds ``target``.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = F.col("weight") * level >= limit
        spent, open_weight = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                         F.sum(F.when(~full, F.col("weight")).otherwise(0))).first()
        if not open_weight:
            break
        raised = (budget - spent) / open_weight
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def mix(docs: DataFrame, weights: DataFrame, size: Column, max_epochs: int = 3,
        seed: int = 0) -> DataFrame:
    """Decide how often each document enters the mixture.

    ``weights`` holds ``(source, weight)``, one row per source; the mixture is as large as the
    documents are together. Every document of a source is taken ``floor(target / size)``
    times, and the rest of the target is filled with whole documents in a seeded order, so a
    source misses its target by half a document at most and reruns agree. A missing source is
    a source of its own. Documents of size 0 fill no target: they are taken as often as all
    others of their source. Adds ``size``, ``source_size``, ``target`` and ``times``,
    replacing columns of these names.
    """
    sized = docs.select(F.struct("*").alias("row"), F.col("source").alias("src"),
                        size.alias("words"), F.xxhash64(F.lit(seed), *docs.columns).alias("hash"))
    totals = sized.groupBy("src").agg(F.sum("words").alias("source_size"))
    sources = stored(
        totals.join(weights, totals["src"].eqNullSafe(weights["source"]))
        .select(totals["src"].alias("source"), "weight", "source_size"), "sources")
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = fill_targets(sources, float(budget), max_epochs)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    whole = F.least(F.floor(ratio + 1e-9), F.lit(max_epochs)).cast("int")
    targets = targets.select(F.col("source").alias("to"), "source_size", "target", whole.alias("whole"),
                             (F.col("target") - whole * F.col("source_size")).alias("rest"))
    ordered = running_total(sized, "words", "hash", group="src")
    chosen = ordered.join(targets, F.col("src").eqNullSafe(F.col("to")))
    extra = (F.col("words") > 0) & (F.col("before") + F.col("words") / 2 < F.col("rest"))
    times = F.when(extra, F.least(F.col("whole") + 1, F.lit(max_epochs))).otherwise(F.col("whole"))
    return with_columns_replaced(chosen, "row", docs.columns, size=F.col("words"),
                                 source_size=F.col("source_size"), target=F.col("target"),
                                 times=times.cast("int"))


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixture itself: each document as many rows as it is taken, with the columns of
    ``docs``; sources weigh 1, 2, 3, repeating, and none is repeated more than three times."""
    taken = mix(docs.select(F.struct("*").alias("doc"), "source", "text"), cycling_weights(docs),
                words(F.col("text")), seed=seed)
    return (taken.where("times > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("times"))))
            .select(*[F.col("doc")[c].alias(c) for c in docs.columns]))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mixture of all documents takes from each of them, with its source's size
    and target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", words(F.col("text")).alias("size"))
    return (mix(sized, cycling_weights(docs), F.col("size"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("times")).alias("taken")))
