"""Keyed tables that jobs update in parts, run after run, and commit together.

Plain Parquet has no MERGE, and Spark refuses to overwrite a path it is reading. So a table is
split into parts by a hash of its key. An update reads the parts that its rows fall into,
merges them there and writes those parts anew; all others stay as they are. Which folder holds
which part of which table is written to one small commit file, whose appearance makes the
updates of all tables visible at once. A job lost half-way leaves no trace in the tables and can
simply run again.

    <root>/<table>/<write>/store_part=<n>/*.parquet
    <root>/commits/<number>.json
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.session import work_path

#: Parts of a new table. A part should fit a task or a few, so give large tables thousands.
PARTS = 4
PART = "store_part"
#: An update of more rows than this writes them from where they are, unless the table has many parts;
#: others are gathered first, into one file for each part. Fewer keys are sent to every task.
FEW_ROWS, FEW_PARTS = 100_000, 8


class Files:
    """Small files and folders on any storage that Spark reads."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def names(self, folder: str) -> list[str]:
        """Names in a folder; none if it is missing."""
        p = self._path(folder)
        return [s.getPath().getName() for s in self._fs.listStatus(p)] if self._fs.exists(p) else []

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Write a new file that appears at once and whole; it must not exist yet."""
        folder, name = path.rsplit("/", 1)
        draft = f"{folder}/_{name}-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(draft), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if self._fs.exists(self._path(path)) or not self._fs.rename(self._path(draft), self._path(path)):
            self._fs.delete(self._path(draft), False)
            raise FileExistsError(f"{path} was written by another job")

    def delete(self, folder: str) -> None:
        self._fs.delete(self._path(folder), True)


@dataclass
class Change:
    """What an update did: all ``rows`` that it was given (readable until the commit), and how many of
    them it ``added`` and with how many it replaced others (``changed``)."""

    rows: DataFrame
    changed: int = 0
    new: int | None = None  # None if all are new

    @property
    def added(self) -> int:
        return self.rows.count() if self.new is None else self.new


class TableStore:
    """The keyed tables below ``root``, as of the last commit.

    Updates are seen by this object at once and by others after ``commit``. One job may write to
    a root at a time; a second one fails when it commits.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark, self.root, self.new_parts = spark, root.rstrip("/"), parts
        self._files = Files(spark, self.root)
        commits = self.commits()
        self.version = commits[-1] if commits else 0
        state = json.loads(self._files.read(self._commit_path(self.version))) if commits else {}
        self._tables, self._batches = state.get("tables", {}), state.get("batches", {})
        self._written: set[tuple[str, str, str]] = set()  # table, write and part, made by this object
        self._changed = False

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"

    def commits(self) -> list[int]:
        """Numbers of all commits, oldest first."""
        return sorted(int(n[:-5]) for n in self._files.names(f"{self.root}/commits") if n[:-5].isdigit())

    def schema(self, name: str) -> T.StructType | None:
        return T.StructType.fromJson(self._tables[name]["schema"]) if name in self._tables else None

    def read(self, name: str) -> DataFrame | None:
        """Table ``name``, or None if there is none yet."""
        return self._load(name, self._tables[name]["parts"], self.schema(name)) if name in self._tables else None

    def _load(self, name: str, parts: dict[str, str], schema: T.StructType) -> DataFrame:
        paths = [f"{self.root}/{name}/{write}/{PART}={part}" for part, write in sorted(parts.items())]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, name: str, rows: DataFrame, gather: bool = True) -> dict[str, str]:
        """Write ``rows`` by their part; returns the parts that have rows."""
        write = uuid.uuid4().hex
        folder = f"{self.root}/{name}/{write}"
        (rows.hint("rebalance", PART) if gather else rows).write.partitionBy(PART).parquet(folder)
        parts = {n.split("=")[1]: write for n in self._files.names(folder) if n.startswith(f"{PART}=")}
        self._written |= {(name, write, part) for part in parts}
        return parts

    def upsert(self, name: str, keys: Sequence[str] | str, rows: DataFrame,
               newer: Callable[[Column, Column], Column] | None = None) -> Change:
        """Merge ``rows``, at most one per key, into table ``name``.

        A row replaces the stored row of its key whole, nulls included, or only where
        ``newer(stored, incoming)`` holds, if given; both are structs, and only the fields that it
        names are compared. Without it, rows that differ are replaced. Rows with new keys are
        added. Null keys count as equal. A missing table counts as empty, and columns that the
        table lacks are added, null in the rows that stay. Parts in which nothing changes are
        not written again.
        """
        keys = [keys] if isinstance(keys, str) else list(keys)
        table = self._tables.get(name) or {"schema": {"type": "struct", "fields": []}, "parts": {}, "count": self.new_parts}
        schema = T.StructType.fromJson(table["schema"])
        known = set(schema.names)
        schema = T.StructType([*schema.fields, *[T.StructField(f.name, f.dataType) for f in rows.schema.fields if f.name not in known]])
        if name not in self._tables or len(schema) > len(known):
            self._changed = True
        table = table | {"schema": schema.jsonValue()}
        part = F.pmod(F.xxhash64(*keys), F.lit(table["count"])).cast("int").alias(PART)
        incoming = self._write(name, rows.to(schema).select("*", part))
        stored = {p: w for p, w in table["parts"].items() if p in incoming}
        self._tables = self._tables | {name: table}
        if not stored:  # nothing to compare with
            self._changed |= bool(incoming)
            self._tables = self._tables | {name: table | {"parts": table["parts"] | incoming}}
            return Change(self._load(name, incoming, schema))

        def named(rows: DataFrame, side: str) -> DataFrame:
            return rows.toDF(*[f"{side}{i}" for i in range(len(schema))])

        def row(side: str) -> Column:
            return F.struct(*[F.col(f"{side}{i}").alias(c) for i, c in enumerate(schema.names)])

        places = [schema.names.index(k) for k in keys]
        new = named(self._load(name, incoming, schema), "new")
        old = named(self._load(name, stored, schema), "old").withColumn("held", F.lit(True))
        added = F.col("held").isNull()
        differs = ~row("old").eqNullSafe(row("new")) if newer is None else newer(row("old"), row("new"))
        path = f"{self.root}/changes/{uuid.uuid4().hex}"
        (new.join(old, [F.col(f"old{i}").eqNullSafe(F.col(f"new{i}")) for i in places], "left")
         .select(*[F.col(f"new{i}").alias(f"key{i}") for i in places], added.alias("added"),
                 (~added & F.coalesce(differs, F.lit(False))).alias("changed")).write.parquet(path))
        try:
            return self._merge(name, keys, table, schema, incoming, stored, self.spark.read.parquet(path), part)
        finally:
            self._files.delete(path)

    def _merge(self, name: str, keys: list[str], table: dict, schema: T.StructType, incoming: dict[str, str],
               stored: dict[str, str], changes: DataFrame, part: Column) -> Change:
        """Write the parts anew in which ``changes`` adds or changes rows. It has the keys of all incoming rows."""
        names = [f"key{schema.names.index(k)}" for k in keys]
        of = F.pmod(F.xxhash64(*names), F.lit(table["count"])).cast("int")
        counts = (changes.groupBy(of.alias(PART)).agg(F.count_if("added").alias("added"), F.count_if("changed").alias("changed"),
                                                      F.count("*").alias("came"))
                  .where("added + changed > 0").collect())
        result = Change(self._load(name, incoming, schema), sum(r["changed"] for r in counts),
                        sum(r["added"] for r in counts))
        if not counts:
            return result
        live = {str(r[PART]) for r in counts}
        parts = {p: incoming[p] for p in live - set(stored)}  # nothing to merge with
        shared = {p: w for p, w in stored.items() if p in live}
        if shared:
            came, taken, changed = (sum(f(r) for r in counts if str(r[PART]) in shared) for f in (
                lambda r: r["came"], lambda r: r["added"] + r["changed"], lambda r: r["changed"]))

            def matched(rows: DataFrame, which: str, size: int, how: str) -> DataFrame:
                few = changes.where(which).select(*names).hint("broadcast" if size <= FEW_ROWS else "shuffle_hash")
                return rows.alias("row").join(few, [F.col(f"row.{k}").eqNullSafe(few[n]) for k, n in zip(keys, names)], how)

            held = self._load(name, shared, schema)
            fresh = self._load(name, {p: incoming[p] for p in shared}, schema)
            if changed:
                held = matched(held, "changed", changed, "left_anti")
            if taken < came:
                fresh = matched(fresh, "added OR changed", taken, "left_semi")
            parts |= self._write(name, held.union(fresh).select("*", part), came <= FEW_ROWS or table["count"] > FEW_PARTS)
        self._tables = self._tables | {name: table | {"parts": table["parts"] | parts}}
        self._changed = True
        return result

    def insert(self, name: str, keys: Sequence[str] | str, rows: DataFrame) -> Change:
        """Add the ``rows``, at most one per key, whose keys are not stored yet."""
        return self.upsert(name, keys, rows, newer=lambda stored, incoming: F.lit(False))

    def has_applied(self, source: str, batch: int) -> bool:
        """Whether batch ``batch`` of a stream was committed before."""
        return self._batches.get(source, -1) >= batch

    def commit(self, source: str | None = None, batch: int = 0) -> int:
        """Make all updates visible together; returns the number of the commit. Without any
        change the last commit stands. ``source`` and ``batch`` record a stream's progress."""
        if self._changed or source is not None:
            if source is not None:
                self._batches = self._batches | {source: batch}
            self._files.create(self._commit_path(self.version + 1),
                               json.dumps({"tables": self._tables, "batches": self._batches}))
            self.version, self._changed = self.version + 1, False
        self._drop_own_leftovers()
        return self.version

    def _live(self) -> set[tuple[str, str, str]]:
        return {(name, write, part) for name, table in self._tables.items() for part, write in table["parts"].items()}

    def _drop_own_leftovers(self) -> None:
        """Remove what this object wrote and the tables no longer need."""
        for name, write, part in self._written - self._live():
            self._files.delete(f"{self.root}/{name}/{write}/{PART}={part}")
        self._written &= self._live()

    def superseded(self) -> list[str]:
        """Folders of earlier runs that the newest commit doesn't need. Jobs that still read an
        older commit may; remove them once there are none."""
        live = self._live()
        return sorted(f"{self.root}/{name}/{write}/{folder}" for name in self._tables
                      for write in self._files.names(f"{self.root}/{name}")
                      for folder in self._files.names(f"{self.root}/{name}/{write}")
                      if folder.startswith(f"{PART}=") and (name, write, folder.split("=")[1]) not in live)


def open_store(spark: SparkSession, root: str | None, job: str) -> TableStore:
    """The tables at ``root``, or new ones in the work folder of ``job``."""
    return TableStore(spark, root or work_path(spark, job))
