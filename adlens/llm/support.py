"""Helpers shared by the corpus operators: stored tables, running totals, link components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import work_path

#: A running total deals its rows into 2 ** CELL_BITS cells, or more so that a cell holds CELL_ROWS.
CELL_BITS, CELL_ROWS = 12, 50_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    The written table cuts the lineage: a lost executor costs its running tasks, not the
    steps before.
    """
    path = work_path(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns_replaced(df: DataFrame, row: str, names: list[str], **new: Column) -> DataFrame:
    """Unpack the struct column ``row`` (fields ``names``) and add ``new``; a field that has
    the name of a new column gives way to it."""
    return df.select(*[F.col(row)[n].alias(n) for n in names if n not in new],
                     *[c.alias(n) for n, c in new.items()])


def running_total(df: DataFrame, value: str, order: str, group: str | None = None,
                  rows: int = 0) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows that precede a row of its group in
    the order of the long column ``order``, whose values must be spread like a hash.

    No task sees a whole group: rows are dealt into cells by ``order``, the sums of the cells
    are accumulated, and only the rows of one cell are sorted together. Equal rows of
    ``order`` follow each other in any order. ``rows`` is the size of the table, if known.
    """
    bits = max(CELL_BITS, (rows // CELL_ROWS).bit_length())
    cell = F.shiftright(order, 64 - bits)  # the leading bits, so cells follow the order
    dealt = df.withColumn("cell", cell).withColumn("of", F.col(group) if group else F.lit(0))
    sums = dealt.groupBy("of", "cell").agg(F.sum(value).alias("cell_sum"))
    earlier = Window.partitionBy("of").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("of").alias("sum_of"), F.col("cell").alias("sum_cell"),
                       F.coalesce(F.sum("cell_sum").over(earlier), F.lit(0)).alias("cells_before"))
    within = (Window.partitionBy("of", "cell").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("in_cell", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(sums, F.col("of").eqNullSafe(F.col("sum_of")) & (F.col("cell") == F.col("sum_cell")))
            .withColumn("before", F.col("cells_before") + F.col("in_cell"))
            .drop("of", "cell", "sum_of", "sum_cell", "cells_before", "in_cell"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)`` between long ids.

    Returns ``(node, component)`` for every id that some link joins to a smaller one;
    ``component`` is the smallest id that it reaches. Alternates the large-star and small-star
    steps: each turns links towards the smallest neighbour, until every component is a star.
    A hub's links are never gathered in one task; its least neighbour is found by partial
    aggregation and joined back.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                                F.least("a", "b").alias("component"))
                   .distinct(), "links")
    state = None
    while True:
        last, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component")
                                                           .cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == last:
            return edges
        both = edges.union(edges.select("component", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), "m")
        edges = stored(small.union(least).distinct().toDF("node", "component"), "links")
