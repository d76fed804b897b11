"""Keeping one whole row per key, and keyed table maintenance (insert-if-absent, upsert,
first-seen index).

Row choice uses ``min_by`` / ``max_by`` aggregates over a struct of the row rather than a
``row_number`` window: the aggregate is computed partially before the shuffle, so a hot key
(one featured ad can hold a tenth of all sightings) is collapsed on the map side instead of
sending all of its rows to one task and sorting them there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_value(order: Sequence[str] | str) -> Column:
    if isinstance(order, str):
        return F.col(order)
    cols = list(order)
    return F.col(cols[0]) if len(cols) == 1 else F.struct(*[F.col(c) for c in cols])


def dedup_by_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str] | str = "ingest_seq",
                 keep: str = "last") -> DataFrame:
    """One whole row per key: the first (``keep='first'``) or last (``keep='last'``) by
    ``order``. Rows with a null key are dropped. Columns keep their order and types.

    Ties in ``order`` must only occur between identical rows (as for copies sharing an
    ``ingest_seq``); then the choice does not matter.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    non_null = df
    for k in keys:
        non_null = non_null.filter(F.col(k).isNotNull())
    pick = F.min_by if keep == "first" else F.max_by
    row = F.struct(*[F.col(c) for c in rest])
    agg = non_null.groupBy(*keys).agg(pick(row, _order_value(order)).alias("__row"))
    return agg.select(*keys, "__row.*").select(*cols)


def last_values(df: DataFrame, key: str, order: str = "ingest_seq") -> DataFrame:
    """Each non-null key with its highest ``order``. Both are fixed in width if they are numbers, so
    Spark keeps them in a hash table and sorts no rows."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(order).alias(order))


def rows_of(df: DataFrame, chosen: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Rows of ``df`` whose keys are in ``chosen``, a narrow table with few rows per key.

    The chosen keys go into a hash table that the rows pass by. A sort-merge join would hold and
    sort whole rows, which takes memory that grows with the table."""
    return df.join(chosen.hint("shuffle_hash"), [keys] if isinstance(keys, str) else list(keys), "left_semi")


def unmatched(batch: DataFrame, stored: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Rows of ``batch`` whose keys are not stored.

    The stored side is cut to the batch's keys first. Spark broadcasts these where it knows
    them to be small, as for a batch read from files, so only the matches are shuffled,
    however large the stored table is."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    held = stored.select(*keys).join(batch.select(*keys), keys, "left_semi")
    return batch.join(held, keys, "left_anti")


def append_new(existing: DataFrame, incoming: DataFrame, keys: Sequence[str] | str,
               order: Sequence[str] | str = "ingest_seq") -> DataFrame:
    """Rows of ``incoming`` whose key is not stored yet: the batch is first reduced to its
    first row per key, then anti-joined with ``existing``. Append the result to the table.

    Applying the same batch twice appends nothing the second time.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    first = dedup_by_key(incoming, keys, order, keep="first")
    return unmatched(first, existing, keys)


def insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: Sequence[str] | str,
                     order: Sequence[str] | str = "ingest_seq") -> DataFrame:
    """The table after an insert-if-absent: stored rows win, new keys take their first
    incoming row."""
    return existing.unionByName(append_new(existing, incoming, keys, order))


def upsert_latest(existing: DataFrame | None, incoming: DataFrame, keys: Sequence[str] | str,
                  order: Sequence[str] | str = "ingest_seq") -> DataFrame:
    """The table after a last-write-wins upsert: for each key in ``incoming`` its last row by
    ``order`` replaces the stored row whole (nulls included); other stored rows stay.

    A missing table (``None``) counts as empty. Columns present only in ``incoming`` are
    added (null for untouched stored rows). Keys are matched null-safely.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    latest = dedup_by_key(incoming, keys, order, keep="last")
    if existing is None:
        return latest
    kept = existing.alias("e").join(
        latest.select(*keys).alias("i"),
        on=[F.col(f"e.{k}").eqNullSafe(F.col(f"i.{k}")) for k in keys],
        how="left_anti",
    )
    return kept.unionByName(latest, allowMissingColumns=True)


def update_seen_index(index: DataFrame | None, attempts: DataFrame, id_col: str = "job_id",
                      time_col: str = "seen_at") -> DataFrame:
    """One row per id with the earliest time it was attempted, over the stored index and
    the new attempts. Re-applying the same attempts changes nothing."""
    new = attempts.select(F.col(id_col).alias("job_id"), F.col(time_col).alias("seen_at"))
    both = new if index is None else index.select("job_id", "seen_at").unionByName(new)
    return both.filter(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.min("seen_at").alias("seen_at"))


def union_batches(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column a batch lacks is null in its rows."""
    if not dfs:
        raise ValueError("union_batches needs at least one DataFrame")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
