"""Near-duplicate embeddings within equal labels, found exactly.

The vectors of a large label are dealt to the nearest of some pivots. A vector is compared with
all vectors dealt to its own pivot, and with those of every other pivot whose border is within
the distance of a link; no link can lie beyond. Cells are compared in blocks, so a task's size
doesn't depend on the size of a label or of a group of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.support import components, stored
from adlens.session import ship_package

LINK = 0.98
#: Distance of unit vectors at that cosine, with some room for rounding.
REACH = (2 - 2 * LINK) ** 0.5 + 1e-6
#: Vectors compared with as many others at once; labels of more vectors get pivots.
BLOCK = 1024
#: Numbers in all pivots together at most; they are sent to every executor. Fewer pivots only
#: make larger cells.
PIVOT_NUMBERS = 4_000_000
#: Rows of groups that one Python call takes; a call takes many small groups.
ROWS = 20_000


def _unit(vectors: pd.Series) -> np.ndarray:
    m = np.array(vectors.tolist(), dtype=np.float64)
    m /= np.abs(m).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _in_groups(rows: DataFrame, handle: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``handle`` to the rows of each ``group`` (a long); groups are of bounded size."""
    calls = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS)
    names = [c.split()[0] for c in schema.split(", ")]

    def each(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [handle(g) for _, g in frame.groupby("group", sort=False) if len(g) > 1]
        return pd.concat(parts) if parts else pd.DataFrame(columns=names)

    return rows.groupBy(F.pmod(F.xxhash64("group"), F.lit(calls))).applyInPandas(each, schema)


def _pivots(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Some vectors of every space that is larger than a block, none within two links' reach of
    another: close pivots would only send the same vectors to more cells."""
    large = vectors.groupBy("space").agg(F.count("*").alias("n"), F.sum(F.size("vector")).alias("numbers")).where(F.col("n") > BLOCK)
    share = min(1 / BLOCK, PIVOT_NUMBERS / (large.agg(F.sum("numbers")).first()[0] or 1))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int(share * (1 << 40))
    sample = vectors.where(drawn).join(large, "space", "left_semi").select("space", "id", "vector").toPandas()
    chosen = {}
    for space, rows in sample.sort_values("id").groupby("space"):
        m, kept = _unit(rows["vector"]), []
        apart = np.ones(len(m), bool)
        for i in range(len(m)):
            if apart[i]:
                kept.append(i)
                apart &= m @ m[i] < 1 - 2 * REACH ** 2
        chosen[space] = m[kept]
    return chosen


def _cells(m: np.ndarray, pivots: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """The nearest pivot of every unit vector, and all pivots in whose cells it may have links."""
    nearest, reached = [], []
    step = max(PIVOT_NUMBERS // len(pivots), 1)
    for part in (m[i:i + step] for i in range(0, len(m), step)):
        cosine = part @ pivots.T
        own = cosine.argmax(1)
        # distance to the border between two cells, times the distance of their pivots
        beyond = cosine[np.arange(len(part)), own][:, None] - cosine
        between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots[own].T, 0)).T
        nearest += own.tolist()
        reached += [np.flatnonzero(row) for row in beyond <= REACH * between + 1e-9]
    return nearest, reached


def _dealt(vectors: DataFrame) -> DataFrame:
    """Add ``home``, the cell that a vector belongs to, and ``cells``, those it is compared with."""
    pivots = _pivots(vectors)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, rows in batch.groupby("space"):
                home, cells = [0] * len(rows), [[0]] * len(rows)
                if space in pivots:
                    home, cells = _cells(_unit(rows["vector"]), pivots[space])
                yield rows.assign(home=home, cells=cells)

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("id", "space", "copies", "vector").mapInPandas(
        deal, f"id long, space long, copies long, vector {kind}, home int, cells array<int>")


def _meetings(dealt: DataFrame) -> DataFrame:
    """Rows of ``group``: up to a block of a cell's own vectors (``own``) and up to a block of those
    compared with them. Every vector meets all vectors of its cells once."""
    visits = dealt.select("id", "copies", "vector", "home", F.explode("cells").alias("at"), "space").select(
        "id", "copies", "vector", F.xxhash64("space", "at").alias("cell"), (F.col("at") == F.col("home")).alias("belongs"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = (visits.groupBy(F.col("cell").alias("of")).agg(blocks(F.count_if("belongs")).alias("homes"), blocks(F.count("*")).alias("guests"),
                                                           F.count("*").alias("n"))
             .where("n > 1 and homes > 0"))
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    asks = F.transform(every("homes"), lambda i: F.struct(i.alias("home"), place("guests").alias("guest"), F.lit(False).alias("own")))
    answers = F.transform(every("guests"), lambda i: F.struct(place("homes").alias("home"), i.alias("guest"), F.lit(True).alias("own")))
    return (visits.join(sizes, F.col("cell") == F.col("of"))
            .select("id", "copies", "vector", "cell", F.explode(F.when(F.col("belongs"), F.concat(asks, answers)).otherwise(asks)).alias("m"))
            .select("id", "copies", "vector", "m.own", F.xxhash64("cell", "m.home", "m.guest").alias("group")))


def _links(group: pd.DataFrame) -> pd.DataFrame:
    """Links of each vector in its group, copies included, and for each one other vector at most
    (``to``), so that these few links connect all that are connected."""
    own = group["own"].to_numpy()
    ids, copies, m = group["id"].to_numpy(), group["copies"].to_numpy(), _unit(group["vector"])
    linked = (m[~own] @ m[own].T >= LINK) & (ids[~own][:, None] != ids[own][None, :])
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    guests, homes, linked = ids[~own][rows], ids[own][columns], linked[np.ix_(rows, columns)]
    counts = linked @ copies[own][columns]
    frames = [pd.DataFrame({"id": guests, "links": counts, "to": guests})]
    left, free = np.ones(len(guests), bool), np.ones(len(homes), bool)
    for start in range(len(guests)):
        fresh = np.array([start] if left[start] else [], int)
        while len(fresh):
            left[fresh] = False
            met = np.flatnonzero(linked[fresh].any(0) & free)
            free[met] = False
            following = np.flatnonzero(linked[:, met].any(1) & left)
            reached = np.concatenate([homes[met], guests[following]])
            frames.append(pd.DataFrame({"id": reached, "links": 0, "to": guests[start]}))
            fresh = following
    return pd.concat(frames)


def link_vectors(embeddings: DataFrame, seed: int = 0) -> DataFrame:
    """Link vectors of equal label at a cosine of 0.98 or more.

    ``embeddings`` has ``vec_id, embedding, label``. Returns one row per input row: ``vec_id``,
    ``n_links``, ``component_id`` (smallest id reachable by links) and ``kept`` (whether that is
    its own). Rows without label, and vectors that are null, empty, zero or hold anything but
    finite numbers, link with nothing; neither do vectors of different lengths. Equal vectors
    are searched once and counted as links of each other. No link is missed; where a label has
    no structure that pivots could use, the work grows with the square of its size.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & finite & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", F.when(usable, F.xxhash64("label", F.size("embedding"))).alias("space"), "embedding")
    # copies meet by a 128-bit print, so that no vector is moved to find them
    rows = rows.withColumn("print", F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")))
    firsts = stored(rows.where("space is not null and vec_id is not null").groupBy("space", "print")
                    .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("embedding").alias("vector")),
                    "distinct-vectors")
    met = stored(_in_groups(_meetings(stored(_dealt(firsts), "dealt-vectors")), _links, "id long, links long, to long"), "vector-links")
    counts = met.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = components(met.select(F.col("id").alias("a"), F.col("to").alias("b")))
    found = (firsts.select("space", "print", "id", "copies").join(counts, "id", "left")
             .join(grouped, F.col("id") == F.col("node"), "left")
             .select(F.col("space").alias("of_space"), F.col("print").alias("of_print"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    out = rows.join(found, (F.col("space") == F.col("of_space")) & (F.col("print") == F.col("of_print"))
                    & F.col("vec_id").isNotNull(), "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
