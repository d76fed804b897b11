"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames, each holding some whole records, with
the standard seek table in a skippable frame at its end. Any Zstandard tool can read it from
front to back, and a single record can be read through its frame alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.support import stored
from adlens.session import ship_package, work_path

#: Uncompressed bytes after which a frame ends, and compressed bytes after which a bundle ends.
FRAME, BUNDLE = 1 << 20, 256 << 20
#: Compressed bytes that one task reads.
TASK = 64 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Where a record lies: its bundle, the frame's place in it, and its place in the frame.
INDEX = ("page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long")
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    digits = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(digits[1]) if digits else None


def record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, size: int,
           refers_to: int | None, date: str) -> bytes:
    """One WARC record. Without a payload it is a revisit of the record ``refers_to``."""
    revisit = payload is None
    block = _HTTP + (payload or b"")
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _name(page_id), "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest}", "X-Full-Payload-Length": size,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _name(refers_to)}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def parse(raw: bytes) -> tuple:
    """A record's page, full payload length and digest, type, the page it refers to, and payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return (_page(fields["WARC-Record-ID"]), int(fields["X-Full-Payload-Length"]),
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"],
            _page(fields.get("WARC-Refers-To")), payload)


class Bundle:
    """A bundle under way. Its name is new for every attempt of a task, and only bundles named in
    the stored index count, so what a lost executor leaves behind is never read."""

    def __init__(self, folder: str):
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        self.out = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.size, self.open, self.held = 0, [], 0

    def add(self, page_id: int | None, raw: bytes) -> list[tuple]:
        """Add a record; returns index rows whenever a frame has been written."""
        self.open.append((page_id, raw))
        self.held += len(raw)
        return self.end_frame() if self.held >= FRAME else []

    def end_frame(self) -> list[tuple]:
        if not self.open:
            return []
        packed = zstandard.ZstdCompressor().compress(b"".join(raw for _, raw in self.open))
        self.out.write(packed)
        rows, at = [], 0
        for page_id, raw in self.open:
            rows.append((page_id, self.name, self.size, len(packed), at, len(raw)))
            at += len(raw)
        self.frames.append((len(packed), at))
        self.size, self.open, self.held = self.size + len(packed), [], 0
        return rows

    def close(self) -> list[tuple]:
        rows = self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()
        return rows


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a WARC record for every row of ``(page_id, url, html)`` and return the index.

    ``folder`` is a URI or path that all machines share. Of pages with equal html the one with
    the largest ``page_id`` is a response with the payload; the others are revisits that name
    it. Null html is an empty payload; repeated rows with the largest id are all responses.
    """
    ship_package(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    # a content hash groups equal pages without moving their texts
    key = F.sha1("html")
    firsts = pages.groupBy(key.alias("sha")).agg(F.max("page_id").alias("first"))
    joined = (pages.withColumn("key", key).join(firsts, F.col("key") == F.col("sha"))
              .withColumn("revisit", ~F.col("page_id").eqNullSafe(F.col("first")))
              .select(F.col("page_id").cast("string"), "url", F.col("first").cast("string"), "revisit", "key", F.octet_length("html").cast("long").alias("size"),
                      F.when(~F.col("revisit"), F.col("html")).alias("html")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in INDEX.split(", ")]
        bundle = None
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                bundle = bundle or Bundle(folder)
                # ids come as text and leave as objects: beside a null, pandas would round large ones
                page_id, first = (None if x is None else int(x) for x in (r.page_id, r.first))
                rows += bundle.add(page_id, record(page_id, r.url, None if r.revisit else bytes(r.html),
                                                   base64.b32encode(bytes.fromhex(r.key)).decode(), r.size,
                                                   first, date))
                if bundle.size >= BUNDLE:
                    rows += bundle.close()
                    bundle = None
            yield pd.DataFrame(rows, columns=names, dtype=object)
        if bundle:
            yield pd.DataFrame(bundle.close(), columns=names, dtype=object)

    return stored(joined.mapInPandas(write, INDEX), "archive-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` (or any selection of its rows) names.

    Each frame is read and unpacked once for all its selected records. Digests of responses
    are verified; a damaged one raises an error.
    """
    ship_package(index.sparkSession)
    frames = index.groupBy("bundle", "frame_start", "frame_bytes").agg(
        F.collect_list(F.struct("record_start", "record_bytes")).alias("records"))
    # the index is small beside the frames that its rows stand for, so tasks are set by the latter
    packed = frames.agg(F.sum("frame_bytes")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, packed // TASK)
    frames = frames.repartition(tasks, "bundle", "frame_start")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for f in batch.itertuples(index=False):
                with store.open_input_file(f"{path}/{f.bundle}") as bundle:
                    bundle.seek(f.frame_start)
                    frame = zstandard.ZstdDecompressor().decompress(bundle.read(f.frame_bytes))
                rows = [parse(frame[r["record_start"]:r["record_start"] + r["record_bytes"]]) for r in f.records]
                for page_id, _, digest, kind, _, payload in rows:
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"page {page_id} in {f.bundle} is damaged")
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")], dtype=object)

    return frames.mapInPandas(read, RECORD)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read them back: length and digest of each payload, and whether its
    record is a response or revisits another page's."""
    folder = work_path(spark, "archives")
    index = write_bundles(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_records(index, folder).drop("payload")
