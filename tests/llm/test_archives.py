import base64
import hashlib
import io
import os
import struct

import pytest
import zstandard

from adlens.llm import archives

ROWS = [(1, "http://a/ b", "<p>é</p>"), (2, None, None), (7, "u", ""), (3, "u", "<p>é</p>"), (9, "u", "x" * 3_000_000),
        (5, "u", "\r\n\r\nWARC/1.1\r\n"), (5, "u", "\r\n\r\nWARC/1.1\r\n"), (None, "u", "lone"), (None, "u", "<p>é</p>")]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame([(*r, "x") for r in ROWS], "page_id long, url string, html string, first string")


def test_records_read_back(pages, tmp_path):
    index = archives.write_bundles(pages, str(tmp_path))
    got = sorted(map(str, ((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload))
                           for r in archives.read_records(index, str(tmp_path)).collect())))
    first = {"<p>é</p>": 3, "": 7, "lone": None}
    want = []
    for page, _, html in ROWS:
        raw = (html or "").encode()
        to = first.get(html or "", page)
        kind = "response" if page == to else "revisit"
        want.append((page, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), kind,
                     to if kind == "revisit" else None, raw if kind == "response" else b""))
    assert got == sorted(map(str, want))


def test_large_ids_beside_missing_ones(spark, tmp_path):
    ids = [2**60 + 1, 2**60 + 2, 2**60 + 3, None]
    pages = spark.createDataFrame([(i, "u", "same" if i else "own") for i in ids], "page_id long, url string, html string").coalesce(1)
    got = archives.read_records(archives.write_bundles(pages, str(tmp_path)), str(tmp_path)).collect()
    assert {(r.page_id, r.refers_to) for r in got} == {(ids[0], ids[2]), (ids[1], ids[2]), (ids[2], None), (None, None)}


def test_single_record_is_read_through_its_frame(pages, tmp_path):
    index = archives.write_bundles(pages, str(tmp_path))
    row, = archives.read_records(index.where("page_id = 3"), str(tmp_path)).collect()
    assert (row.page_id, bytes(row.payload).decode()) == (3, "<p>é</p>")


def test_bundles_are_plain_zstandard_with_a_seek_table(pages, tmp_path):
    frames = {}
    for r in archives.write_bundles(pages.coalesce(1), str(tmp_path)).collect():
        frames.setdefault(r.bundle, set()).add((r.frame_start, r.frame_bytes))
    for name in frames:
        raw = (tmp_path / name).read_bytes()
        count, _, magic = struct.unpack("<IBI", raw[-9:])
        assert (count, magic) == (len(frames[name]), 0x8F92EAB1)
        sizes = [struct.unpack_from("<II", raw, len(raw) - 9 - 8 * (count - i)) for i in range(count)]
        assert sorted(b for _, b in frames[name]) == sorted(a for a, _ in sizes)
        text = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(raw), read_across_frames=True).read()
        assert len(text) == sum(b for _, b in sizes) and text.startswith(b"WARC/1.1\r\n")
    assert set(frames) == {f for f in os.listdir(tmp_path) if f.endswith(".zst")}


def test_empty_table(pages, tmp_path):
    index = archives.write_bundles(pages.limit(0), str(tmp_path))
    assert archives.read_records(index, str(tmp_path)).count() == 0
