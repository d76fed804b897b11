"""Chat conversations as training texts with a loss mask, assembled column by column.

A turn becomes ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.
Control strings begin with ``<|``. Where a text holds ``<``, any number of backslashes and
``|``, one more backslash goes before the bar, so no text can end its turn or open another,
and removing that backslash restores it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import ship_package

#: What stands before the role, after it, and after the text.
MARKS = ("<|im_start|>", "\n", "<|im_end|>\n")
#: The role whose texts carry loss.
LEARNED = "assistant"
#: Bytes of text assembled at once; a longer conversation is assembled whole.
PIECE = 4 << 20

FORMATTED = "conv_id long, n_turns long, formatted string, loss_starts array<long>, loss_ends array<long>"
READ = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long")


def escape_text(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), r"<(\\*)\|", r"<\1\\|")


def restore_text(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(roles: pa.Array) -> pa.Array:
    """Roles stand on one line, so they also escape line breaks."""
    for old, new in (("\\", "\\\\"), ("\n", "\\n"), ("<|", "<\\|")):
        roles = pc.replace_substring(pc.fill_null(roles, ""), old, new)
    return roles


def restore_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def _bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a string array, with the start and length of each string."""
    strings = pa.concat_arrays([strings.cast(pa.large_string())])
    _, offsets, data = strings.buffers()
    ends = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8), ends[:-1], np.diff(ends)


def assemble(conv_ids: pa.Array, turns: np.ndarray, roles: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Format conversations of ``turns[i]`` turns each, given all their roles and texts in order.

    Marks, roles and texts are segments of one pool of bytes. Their lengths give every
    segment's place in the output, and one indexed copy fills the whole output buffer.
    """
    learned = np.array(pc.fill_null(pc.equal(roles, LEARNED), False), dtype=bool)
    marks, mark_starts, mark_lengths = _bytes(pa.array(MARKS))
    names, name_starts, name_lengths = _bytes(escape_role(roles))
    bodies, body_starts, body_lengths = _bytes(escape_text(texts))
    pool = np.concatenate([marks, names, bodies])
    starts = np.empty((len(roles), 5), np.int64)
    lengths = np.empty_like(starts)
    starts[:, 0::2], lengths[:, 0::2] = mark_starts, mark_lengths
    starts[:, 1], lengths[:, 1] = name_starts + len(marks), name_lengths
    starts[:, 3], lengths[:, 3] = body_starts + len(marks) + len(names), body_lengths

    ends = np.cumsum(lengths.ravel())
    total = int(ends[-1]) if len(ends) else 0
    places = ends - lengths.ravel()
    buffer = pa.allocate_buffer(total)
    source = np.arange(total) + np.repeat(starts.ravel() - places, lengths.ravel())
    np.take(pool, source, out=np.frombuffer(buffer, np.uint8), mode="clip")

    last_turns = np.cumsum(turns)
    bounds = np.concatenate([[0], ends[4::5]])[np.concatenate([[0], last_turns])]
    formatted = pa.LargeStringArray.from_buffers(len(turns), pa.py_buffer(bounds.astype(np.int64)), buffer)
    of = np.repeat(np.arange(len(turns)), turns)
    body_places = places.reshape(-1, 5)[:, 3] - bounds[of]
    spans = np.concatenate([[0], np.cumsum(np.bincount(of[learned], minlength=len(turns)))]).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(spans), pa.array(x[learned]))
             for x in (body_places, body_places + body_lengths)]
    return pa.RecordBatch.from_arrays(
        [conv_ids.cast(pa.int64()), pa.array(turns.astype(np.int64)), formatted.cast(pa.string()), *lists],
        ["conv_id", "n_turns", "formatted", "loss_starts", "loss_ends"])


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.asarray(pc.list_value_length(batch["turns"]))
        flat = batch["turns"].flatten()
        roles, texts = flat.field("role"), flat.field("text")
        size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
        firsts = np.concatenate([[0], np.cumsum(counts)])
        before = np.concatenate([[0], size])[firsts[:-1]]
        cuts = [0, *(np.flatnonzero(np.diff(before // PIECE)) + 1), len(counts)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                part = slice(firsts[a], firsts[b])
                yield assemble(batch["conv_id"][a:b], counts[a:b], roles[part], texts[part])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation of ``(conv_id, turn, role, text)`` rows.

    Turns go by ``turn``, equal ones by role and text; repeated rows are turns of their own.
    Null roles and texts are empty; rows without ``conv_id`` form one conversation; other
    columns are ignored. ``loss_starts`` and ``loss_ends`` are the spans under the loss mask,
    the assistant's texts, as UTF-8 byte offsets into ``formatted``.
    """
    ship_package(turns.sparkSession)
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return talks.mapInArrow(_format_batches, FORMATTED)


_TURN = re.compile("(.*?)".join(map(re.escape, MARKS)), re.DOTALL)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            turns = [(restore_role(a), restore_text(b)) for a, b in _TURN.findall(r["formatted"])]
            raw = r["formatted"].encode()
            loss = "".join(restore_text(raw[a:b].decode()) for a, b in zip(r["loss_starts"], r["loss_ends"]))
            rows.append((r["conv_id"], len(turns), _digest("".join(f"{a}\n{b}\n" for a, b in turns)),
                         len(loss), _digest(loss), len(r["formatted"])))
        names = [c.split()[0] for c in READ.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def read_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: the number and digest of their turns, and length and
    digest of the text under the loss mask, all with the escapes removed."""
    ship_package(formatted.sparkSession)
    return formatted.mapInArrow(_read_batches, READ)
