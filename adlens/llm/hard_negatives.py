"""Hard negatives: for an anchor and one of its positives, the rows of other labels that score
highest without coming too close to the positive.

The search for large inner products prunes by coordinates. Vectors are kept in buckets of
similar length, longest first, with a sorted list for every coordinate. The score that a row
must reach bounds its angle to the anchor, and so the value that it can have in the anchor's
largest coordinates. Only rows inside all of these ranges are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.support import stored
from adlens.session import ship_package

#: Components are multiplied by this and rounded down, so that scores are exact integers.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative scores at least and at most so many hundredths of the positive's score.
LEAST, MOST = 30, 90
#: Vectors of a bucket, coordinates whose ranges are tested, and rows and anchors that meet in
#: one task.
BUCKET, FOCUS = 2048, 4
ROWS, ANCHORS = 1 << 14, 1 << 14
#: Squared lengths stay below this, so that every product fits a long.
LONGEST = 2.0 ** 62


class Bucket:
    """Vectors of similar length, with their directions sorted by every coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest, self.shortest = float(lengths.max()), float(lengths.min())
        self.directions = vectors / np.maximum(lengths, 1.0)[:, None]  # the shortest integer vectors have length 1
        self.order = self.directions.argsort(0)
        self.sorted = np.take_along_axis(self.directions, self.order, 0)

    def candidates(self, direction: np.ndarray, length: float, least: float) -> np.ndarray:
        """Rows that may score ``least`` or more, by the ranges of the focus coordinates."""
        if least == -np.inf:
            return np.arange(len(self.ids))
        # the least cosine that the score takes anywhere in the bucket
        cosine = least / (length * (self.longest if least >= 0 else max(self.shortest, 1.0))) - 1e-9
        if cosine > 1:
            return np.empty(0, np.int64)
        reach = np.arccos(max(cosine, -1.0))
        focus = np.argpartition(-np.abs(direction), min(FOCUS, len(direction)) - 1)[:FOCUS]
        angles = np.arccos(np.clip(direction[focus], -1, 1))
        lows = np.cos(np.minimum(angles + reach, np.pi)) - 1e-9
        highs = np.cos(np.maximum(angles - reach, 0)) + 1e-9
        spans = [(self.sorted[:, f].searchsorted(low), self.sorted[:, f].searchsorted(high, "right"), f)
                 for f, low, high in zip(focus, lows, highs)]
        start, end, narrowest = min(spans, key=lambda s: s[1] - s[0])
        rows = self.order[start:end, narrowest]
        for f, low, high in zip(focus, lows, highs):
            if f != narrowest and len(rows):
                values = self.directions[rows, f]
                rows = rows[(values >= low) & (values <= high)]
        return rows


def buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """Buckets of all rows, by falling length."""
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    return [Bucket(ids[part], labels[part], vectors[part], lengths[part])
            for part in (order[at:at + BUCKET] for at in range(0, len(order), BUCKET))]


def best(found: list[Bucket], vector: np.ndarray, ranges: np.ndarray, k: int,
         allowed: Callable[[Bucket, np.ndarray], np.ndarray]) -> list[tuple[int, int, int]]:
    """For each range of scores (a row ``least, most``), the first ``k`` rows inside it that
    ``allowed`` lets through, as ``(number of the range, id, score)``. Higher scores come first,
    then smaller ids."""
    length = max(float(np.sqrt((vector.astype(float) ** 2).sum())), 1.0)
    tops = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ranges]
    needed = ranges[:, 0].astype(float)  # rises once k rows are found
    for bucket in found:
        rows = bucket.candidates(vector / length, length, needed.min())
        rows = rows[allowed(bucket, rows)]
        scores, ids = (bucket.vectors[rows] @ vector).astype(np.int64), bucket.ids[rows]
        for i, most in enumerate(ranges[:, 1]):
            inside = (scores >= needed[i]) & (scores <= most)
            if not inside.any():
                continue
            s, n = np.concatenate([tops[i][0], scores[inside]]), np.concatenate([tops[i][1], ids[inside]])
            first = np.lexsort((n, -s))[:k]
            tops[i] = s[first], n[first]
            if len(first) == k:
                needed[i] = max(needed[i], tops[i][0][-1])  # an equal score may still win by its id
    return [(i, int(n), int(s)) for i, top in enumerate(tops) for s, n in zip(*top)]


def _matrices(*columns: pd.Series) -> list[np.ndarray]:
    """Vectors as matrices; in doubles where all their products are exact, as those are faster."""
    found = [np.array(c.tolist(), np.int64).reshape(len(c), -1) for c in columns]
    exact = all((m.astype(float) ** 2).sum(1).max(initial=0) < 2.0 ** 52 for m in found)
    return [m.astype(float) for m in found] if exact else found


def _nearest_of_label(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple]:
    """Best rows of the anchors' own labels: ``(anchor_id, positive_id, positive_score)``."""
    queries, vectors = _matrices(anchors["vector"], rows["vector"])
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    everything = np.array([[-np.inf, np.inf]])
    for label, group in anchors.reset_index(drop=True).groupby("label"):
        same = labels == label
        found = buckets(ids[same], labels[same], vectors[same])
        for at, anchor in zip(group.index, group["id"]):
            others = lambda bucket, rows: bucket.ids[rows] != anchor
            for _, other, score in best(found, queries[at], everything, POSITIVES, others):
                yield anchor, other, score


def _hard_negatives(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple]:
    """Best rows of other labels in the range that each positive leaves:
    ``(anchor_id, positive_id, positive_score, negative_id, negative_score)``."""
    queries, vectors = _matrices(anchors["vector"], rows["vector"])
    found = buckets(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors)
    for query, anchor, label, positives, scores in zip(
            queries, anchors["id"], anchors["label"], anchors["positives"], anchors["scores"]):
        # whole numbers inside LEAST and MOST hundredths of each positive's score
        ranges = np.array([[-(-LEAST * int(s) // 100), MOST * int(s) // 100] for s in scores])
        others = lambda bucket, rows: bucket.labels[rows] != label
        for i, other, score in best(found, query, ranges, NEGATIVES, others):
            yield anchor, positives[i], scores[i], other, score


def _search(anchors: DataFrame, rows: DataFrame, search: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Let all anchors meet all rows of as many components, in blocks of bounded size, and
    gather what ``search`` yields for each pair of blocks."""
    n, tasks = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(-(-n // ROWS), min(tasks, -(-n // BUCKET)), 1)
    anchor_blocks = max(-(-anchors.count() // ANCHORS), 1)
    block = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    keys = ("components", "row_block", "anchor_block")
    asking = anchors.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(row_blocks))
    asked = rows.withColumn("row_block", block(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    names = [c.split()[0] for c in schema.split(", ")]

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(search(left, right) if len(left) and len(right) else [], columns=names)

    return asking.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(meet, schema)


def mine(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives for the rows of ``embeddings`` (``vec_id, embedding, label``) that satisfy
    ``is_anchor``, a condition on ``vec_id`` and ``label``.

    A row's score is its inner product with the anchor, after components are scaled by ``SCALE``
    and rounded down. The positives of an anchor are the first ``POSITIVES`` other rows of its
    label. For each, the first ``NEGATIVES`` rows of other labels that score between ``LEAST`` and
    ``MOST`` hundredths of it are returned: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``. Ties go to the smaller id. The search is exact.

    Rows without id or label and vectors that are null or hold null or non-finite components take
    no part; neither do vectors so long that a product could leave the range of a long. Vectors
    of different sizes never meet. An id that recurs stands for one row, the least by label and
    vector. A negative positive leaves no range, so it has no negatives.
    """
    ship_package(embeddings.sparkSession)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x.cast("double")) * SCALE + 1, F.lit(2.0)))
    rows = stored(
        embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (squares < LONGEST))
        .select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
        .groupBy(F.col("vec_id").alias("id")).agg(F.min(F.struct("label", whole.alias("vector"), "anchor")).alias("row"))
        .select("id", "row.*", F.size("row.vector").alias("components")), "whole-vectors")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def first(found: DataFrame, k: int, score: str, other: str, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = first(_search(anchors, rows, _nearest_of_label, "anchor_id long, positive_id long, positive_score long"),
                 POSITIVES, "positive_score", "positive_id", "anchor_id")
    positives = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("p"))
    asking = stored(anchors.join(positives, F.col("id") == F.col("anchor_id"))
                    .select("id", "label", "vector", "components", F.col("p.positive_id").alias("positives"),
                            F.col("p.positive_score").alias("scores")), "anchors-with-positives")
    hard = _search(asking, rows, _hard_negatives,
                   "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (first(hard, NEGATIVES, "negative_score", "negative_id", "anchor_id", "positive_id")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
