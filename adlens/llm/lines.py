"""Removing lines that repeat across documents, exactly or with a few edits.

Near copies are found by a segment-partition join. A line is cut into one segment more than
edits are allowed, so two lines within that distance have an untouched segment in common. Each
line is indexed under its segments, and looked up under the substrings that could be such a
segment in a line of equal or slightly smaller length. Candidates are verified by a banded
bit-parallel edit distance. Long lines are compared word by word in the same way, with more
words allowed to differ the longer they are.

Lines have some twenty keys each, and most keys have no partner. They are therefore sent once, in
packed blocks, to the part of the index that holds them, and only keys that meet a key of
another line go on to the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.support import components, stored, with_columns_replaced
from adlens.session import ship_package

#: Characters below which a line is too short to be called a copy, and edits between near copies.
SHORTEST, EDITS = 20, 2
#: Words from which on a line may also differ in whole words.
LONG = 15
#: Lines of each key that all others are compared with first.
HEADS = 4
#: Longs that hold the sign of a line (:func:`word_sign`).
SIGN = 4
#: Characters that stand for the classes of words in :func:`outline`.
CLASSES = range(0x80, 0x800)
#: Tells the keys of words from those of characters.
WORD_SEED = 1 << 40
#: Characters whose lines are keyed at once, and bytes of text for each part of the index.
PIECE, PART = 1 << 21, 1 << 26
#: Places in the table that marks candidate lines; it is sent to every executor.
MARKS = 1 << 20

#: Base of the sums that hash substrings; it is odd, so it has an inverse.
BASE = 0x9E3779B97F4A7C15
#: Whether each character is white space, up to the last one that is.
SPACES = np.array([chr(i).isspace() for i in range(0x3001)] + [False])
#: Entries of the index: ``edits`` allowed to lines found under the key, or -1 for a key that is only looked up.
ENTRY = np.dtype([("key", "<i8"), ("line", "<i8"), ("letters", "<i4"), ("edits", "i1")])
ENTRIES = "key long, line long, letters int, edits byte"
BLOCKS = "part int, edits byte, keys binary, lines binary, letters binary"


def _segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of a line's segments; the last ones are longer by one at most."""
    size, longer = divmod(length, edits + 1)
    sizes = [size + (i > edits - longer) for i in range(edits + 1)]
    return [(sum(sizes[:i]), n) for i, n in enumerate(sizes)]


def word_edits(words: int) -> int:
    """Words that may be replaced, added or left out between near copies, by the shorter line:
    one from 15 words on, two from 60, three from 135, and so on with the square root."""
    return isqrt(words // LONG)


def lookups(length: int, allowed: Callable[[int], int]) -> tuple[list[tuple], list[tuple]]:
    """Substrings under which a line of ``length`` is indexed and looked up, as ``(start, end,
    seed)``. The seed tells lengths and segments apart.

    A lookup may be off by as many characters as edits can lie before the segment, and as many
    as can lie behind it. ``allowed`` gives the edits by the length of the shorter line.
    """
    edits = allowed(length)
    index = [(a, a + n, length * (edits + 1) + i) for i, (a, n) in enumerate(_segments(length, edits))]
    probes = []
    for shorter in range(max(length - edits, edits + 1), length + 1):
        gap, edits = length - shorter, allowed(shorter)
        if gap > edits:
            continue
        for i, (a, n) in enumerate(_segments(shorter, edits)):
            first = max(a - i, a + gap - (edits - i), 0)
            last = min(a + i, a + gap + (edits - i), length - n)
            probes += [(p, p + n, shorter * (edits + 1) + i) for p in range(first, last + 1)]
    return index, probes


def _places(size: int, allowed: Callable[[int], int], seed: int = 0) -> np.ndarray:
    """Rows ``(start, end, seed, edits)`` of the substrings that name a line in the index, or are looked
    up there. A line is found under its own segments, so only other substrings are looked up."""
    index, probes = lookups(size, allowed)
    rows = [(*x, allowed(size)) for x in index] + [(*x, -1) for x in sorted(set(probes) - set(index))]
    return np.array(rows, np.int64).reshape(-1, 4) + np.array([0, 0, seed, 0])


def _mixed(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _range_hashes(values: np.ndarray) -> Callable[..., np.ndarray]:
    """A function that hashes ranges of ``values``, given by their starts and ends, so that equal ranges
    with equal seeds have equal hashes. All come from one running sum."""
    up, down = (np.multiply.accumulate(np.full(len(values) + 1, b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1], dtype=np.uint64)])

    def hashed(starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray | int = 0) -> np.ndarray:
        seeds = np.asarray(seeds).astype(np.uint64)
        return _mixed((sums[ends] - sums[starts]) * down[starts] + seeds * np.uint64(0xD6E8FEB86659FD93))

    return hashed


def _words(codes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of lines, as ``str.split`` finds them. ``codes`` are the characters of
    all lines and ``firsts`` the places where lines begin."""
    inside = ~SPACES[np.minimum(codes, len(SPACES) - 1)]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    starts[firsts] = inside[firsts]
    ends[firsts[1:] - 1] = inside[firsts[1:] - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def _entries(lines: list[str], edits: int, known: dict) -> np.ndarray:
    """Keys of some lines. ``letters`` has a bit for each class of characters, or of words for keys of
    words, that occurs an odd number of times: an edit changes two bits at most."""
    ids = np.array([xxhash.xxh64_intdigest(x, 42) for x in lines], np.uint64).view(np.int64)

    def keyed(values: np.ndarray, hashed: Callable[..., np.ndarray], sizes: list[int], ids: np.ndarray,
              allowed: Callable[[int], int], seed: int) -> np.ndarray:
        for size in set(sizes):
            if (seed, size) not in known:
                known[seed, size] = _places(size, allowed, seed)
        tables = [known[seed, size] for size in sizes]
        counts, firsts = [len(t) for t in tables], np.cumsum([0, *sizes[:-1]])
        starts, ends, seeds, roles = np.concatenate(tables).T
        offsets = firsts.repeat(counts)
        classes = np.uint32(1) << ((values * np.uint64(BASE)) >> np.uint64(59)).astype(np.uint32)
        entries = np.empty(len(starts), ENTRY)
        # 48 bits: a chance match costs a comparison, and they pack into fewer bytes; keys of words are odd
        keys = (hashed(starts + offsets, ends + offsets, seeds) >> np.uint64(16)).view(np.int64)
        entries["key"] = keys & ~1 | (seed == WORD_SEED)
        entries["line"] = ids.repeat(counts)
        entries["letters"] = np.bitwise_xor.reduceat(classes, firsts).view(np.int32).repeat(counts)
        entries["edits"] = roles
        return entries

    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = [len(x) for x in lines]
    firsts, hashed = np.cumsum([0, *sizes[:-1]]), _range_hashes(codes)
    found = [keyed(codes, hashed, sizes, ids, lambda _: edits, 0)]
    starts, ends = _words(codes, firsts)
    counts = np.diff(np.searchsorted(starts, firsts), append=len(starts))
    long = counts >= LONG
    if long.any():
        inside = long.repeat(counts)
        words = hashed(starts[inside], ends[inside])
        found.append(keyed(words, _range_hashes(words), counts[long].tolist(), ids[long], word_edits, WORD_SEED))
    return np.concatenate(found)


def _packed(entries: np.ndarray, bits: int) -> pa.RecordBatch:
    """A row for each of the 2 ** ``bits`` parts of the index and each number of edits. Keys are
    sorted and stored as differences, lowest bytes first, so that their high bytes compress away."""
    entries = entries[np.argsort(entries["edits"].astype(np.int64) + 1 << 48 | entries["key"])]
    part = (entries["key"] >> (48 - bits)).astype(np.int32)
    cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(entries["edits"]) != 0)) + 1
    blocks = np.split(entries, cuts)
    first = np.array([0, *cuts])
    steps = [np.diff(b["key"], prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes() for b in blocks]
    return pa.RecordBatch.from_arrays(
        [pa.array(part[first]), pa.array(entries["edits"][first]), pa.array(steps, pa.binary()),
         pa.array([b["line"].tobytes() for b in blocks], pa.binary()),
         pa.array([b["letters"].tobytes() for b in blocks], pa.binary())],
        ["part", "edits", "keys", "lines", "letters"])


def _unpacked(edits: int, keys: bytes, lines: bytes, letters: bytes) -> np.ndarray:
    entries = np.empty(len(lines) // 8, ENTRY)
    steps = np.ascontiguousarray(np.frombuffer(keys, np.uint8).reshape(8, -1).T)
    entries["key"] = np.cumsum(steps.view(np.int64).ravel())
    entries["line"], entries["letters"] = np.frombuffer(lines, np.int64), np.frombuffer(letters, np.int32)
    entries["edits"] = edits
    return entries


def _meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of a part of the index whose key another line has too. Blocks of lines to be found come
    before those that are only looked up. One entry is held for each key to be found, however many
    lines share it; the others are passed on at once."""
    held, shared = np.empty(0, ENTRY), np.empty(0, bool)  # sorted by key; whether another line has it

    def rows(entries: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(entries[n])) for n in ENTRY.names], ENTRY.names)

    for batch in batches:
        blocks = [_unpacked(*(batch[n][i].as_py() for n in ("edits", "keys", "lines", "letters")))
                  for i in range(batch.num_rows)]
        if not blocks:
            continue
        entries = np.concatenate(blocks)
        found, sought = entries[entries["edits"] >= 0], entries[entries["edits"] < 0]
        if len(found):
            both, known = np.concatenate([held, found]), np.concatenate([shared, np.zeros(len(found), bool)])
            order = np.lexsort((~known, both["line"], both["key"]))
            both, known = both[order], known[order]
            same_key = np.diff(both["key"], prepend=-1) == 0
            fresh = ~same_key | (np.diff(both["line"], prepend=0) != 0)
            both, known, same_key = both[fresh], known[fresh], same_key[fresh]
            yield rows(both[same_key])
            starts = np.flatnonzero(~same_key)
            held = both[starts]
            shared = np.logical_or.reduceat(known, starts) | (np.diff(starts, append=len(both)) > 1)
        if len(sought) and len(held):
            at = np.minimum(np.searchsorted(held["key"], sought["key"]), len(held) - 1)
            meets = (held["key"][at] == sought["key"]) & (shared[at] | (held["line"][at] != sought["line"]))
            shared[at[meets]] = True
            yield rows(sought[meets])
    yield rows(held[shared])


def within(a: str | list[str], b: str | list[str], edits: int) -> bool:
    """Whether two lines, or lists of words, are at most ``edits`` insertions, deletions and
    replacements apart.

    Bit ``d`` of ``reached[e]`` says that the characters read so far match those of ``b`` up to
    ``d - edits`` further on with ``e`` edits; only this band can lead to the end in time.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    places: dict[str, int] = {}
    for j, c in enumerate(b):
        places[c] = places.get(c, 0) | 1 << (j + edits)
    band = (1 << (2 * edits + 1)) - 1
    reached = [((1 << (e + 1)) - 1) << edits & band for e in range(edits + 1)]
    for i, c in enumerate(a):
        equal = places.get(c, 0) >> i & band
        fresh = [reached[0] & equal]
        for e in range(1, edits + 1):
            fewer = reached[e - 1]
            fresh.append((reached[e] & equal | fewer | fewer >> 1 | fresh[e - 1] << 1) & band)
        reached = fresh
        if not reached[-1]:
            return False
    return bool(reached[-1] >> (len(b) - len(a) + edits) & 1)


def near_copies(a: str, b: str, edits: int) -> bool:
    """Whether two lines differ in ``edits`` characters at most, or in few words for their length."""
    if within(a, b, edits):
        return True
    x, y = a.split(), b.split()
    words = word_edits(min(len(x), len(y)))
    return words > 0 and within(x, y, words)


def word_sign(line: str) -> int:
    """A bit for each class of words that occurs an odd number of times in a line. An edited word changes two
    bits at most, an edited character three, as it may part or join words."""
    odd = 0
    for word in line.split():
        odd ^= 1 << xxhash.xxh3_64_intdigest(word) % (64 * SIGN)
    return odd


def outline(line: str) -> str:
    """One character for each word of a line, the same for equal words. Outlines are as far apart as the
    words of their lines at most; an edited character changes two words, as it may part or join them."""
    return "".join(chr(CLASSES[xxhash.xxh3_64_intdigest(word) % len(CLASSES)]) for word in line.split())


def _lines(text: str | Column) -> Column:
    return F.split(text, "\n")


def link_lines(texts: DataFrame, edits: int = EDITS, every: bool = True) -> DataFrame:
    """Links ``(a, b)`` between the hashes of different lines of ``text`` that are near copies.

    Without ``every``, links are left out between lines that others join already. Lines are first
    compared with :data:`HEADS` lines for each key, and then only with lines that they are not joined to.
    One of these is the line that shares most keys with others, such as the text that many edited copies
    come from; the copies are near it more often than near each other. A large group of near copies so
    has few links, and reaches the same lines.
    """
    ship_package(texts.sparkSession)

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size // PART).bit_length()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = {}, set(), 0
        for batch in batches:
            for text in batch["text"]:
                for line in (text.as_py() or "").split("\n"):
                    if len(line) >= SHORTEST and line not in held:
                        held.add(line)
                        size += len(line)
                if size >= PIECE:
                    yield _packed(_entries(list(held), edits, known), bits)
                    held, size = set(), 0
        if held:
            yield _packed(_entries(list(held), edits, known), bits)

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([near_copies(x, y, edits) for x, y in zip(a, b)], dtype=bool)

    @F.pandas_udf("array<long>")
    def sign(lines: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(word_sign(x).to_bytes(8 * SIGN, "little"), np.int64) for x in lines], dtype=object)

    @F.pandas_udf("string")
    def outlines(lines: pd.Series) -> pd.Series:
        return pd.Series([outline(x) for x in lines], dtype=object)

    blocks = texts.select("text").mapInArrow(keyed, BLOCKS)
    entries = (blocks.repartitionById(1 << bits, F.col("part")).sortWithinPartitions(F.desc("edits"))
               .mapInArrow(_meeting, ENTRIES)
               .groupBy("key", "line")  # copies of a line that were keyed apart
               .agg(F.any_value("letters").alias("letters"), F.max("edits").alias("edits")))
    entries = stored(entries, "line-keys")
    wanted = entries.select("line").distinct()
    mark = F.pmod("line", F.lit(MARKS))
    known = (texts.select(F.explode(F.array_distinct(_lines("text"))).alias("words")).where(F.length("words") >= SHORTEST)
             .select(F.xxhash64("words").alias("line"), "words")
             .join(F.broadcast(wanted.select(mark.alias("mark")).distinct()), mark == F.col("mark"), "left_semi")
             .join(wanted, "line", "left_semi").groupBy("line").agg(F.any_value("words").alias("words")))
    known = stored(known.select("*", sign("words").alias("sign"), outlines("words").alias("outline")), "candidate-lines")
    entries = entries.join(known.select("line", "sign", "outline"), "line")
    known = known.drop("sign", "outline")

    def verified(found: DataFrame, sought: DataFrame, joined: Column) -> DataFrame:
        # lines that share a segment but differ in too many letters or words never leave the join
        signs = F.col("x.letters").bitwiseXOR(F.col("y.letters")).cast("long")
        apart = F.bit_count(signs.bitwiseAND(F.lit(0xFFFFFFFF)))  # without the copies of the sign bit
        words = sum(F.bit_count(F.col("x.sign")[i].bitwiseXOR(F.col("y.sign")[i])) for i in range(SIGN))
        of_words = F.col("x.key") % 2 == 1
        changed = F.when(of_words, 2).otherwise(3) * F.col("x.edits")
        moved = F.when(of_words, 1).otherwise(2) * F.col("x.edits")
        alike = F.call_function("levenshtein", F.col("x.outline"), F.col("y.outline"), moved) >= 0
        pairs = (found.alias("x").join(sought.alias("y"), F.col("x.key") == F.col("y.key"))
                 .where((F.col("x.line") != F.col("y.line")) & (apart <= 2 * F.col("x.edits")) & (words <= changed) & ~joined & alike)
                 .select(F.least("x.line", "y.line").alias("a"), F.greatest("x.line", "y.line").alias("b")).distinct())
        links = (pairs.join(known.toDF("a", "a_words"), "a").join(known.toDF("b", "b_words"), "b")
                 .where(near("a_words", "b_words")).select("a", "b"))
        return stored(links, "line-links")

    index = entries.where("edits >= 0")
    if every:
        return verified(index, entries, F.lit(False))
    sizes = entries.groupBy("key").agg(F.count("*").alias("size"))
    shared = index.join(sizes, "key").groupBy("line").agg(F.sum("size").alias("shared"))
    # the others are drawn by hash, so keys of the same lines draw the same ones
    columns = ["line", "letters", "edits", "sign", "outline"]
    orders = [F.struct(-F.col("shared"), "line"), *[F.xxhash64("line", F.lit(i)) for i in range(1, HEADS)]]
    drawn = [F.min_by(F.struct(*columns), order).alias(f"head{i}") for i, order in enumerate(orders)]
    heads = (index.join(shared, "line").groupBy("key").agg(*drawn)
             .select("key", F.explode(F.array_distinct(F.array(*[f"head{i}" for i in range(HEADS)]))).alias("head"))
             .select("key", "head.*"))
    links = verified(heads, entries, F.lit(False))
    classed = entries.join(components(links), F.col("line") == F.col("node"), "left").select(
        *entries.columns, F.coalesce("component", "line").alias("class"))
    return links.union(verified(classed.where("edits >= 0"), classed, F.col("x.class") == F.col("y.class")))


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Keep each line of the corpus once, where it comes first by ``doc_id`` and place.

    Lines within ``edits`` characters of each other count as one, directly or through others; so do
    lines of 15 words or more that differ in one word, of 60 or more in two, of 135 or more in three
    and so on (:func:`word_edits`). Lines under
    20 characters stay everywhere. Replaces ``text`` and adds ``n_lines`` and ``n_removed``.
    Null texts stay null; rows that repeat id and text are one document and keep the same
    lines; documents without id come last.
    """
    row = F.xxhash64("doc_id", "text")
    lines = (docs.select("doc_id", row.alias("doc"), F.posexplode(_lines("text")).alias("at", "words"))
             .where(F.length("words") >= SHORTEST)
             .select(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "doc", "at").alias("place"),
                     F.xxhash64("words").alias("line")))
    lines = stored(lines, "lines")
    linked = components(link_lines(docs.select("text"), edits, every=False))
    counted = lines.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    classes = (counted.join(linked, F.col("line") == F.col("node"), "left")
               .select("line", "first", "n", F.coalesce("component", "line").alias("class")))
    firsts = classes.groupBy("class").agg(F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1")
    repeated = (classes.select("line", F.col("class").alias("of")).join(firsts, F.col("of") == F.col("class"))
                .select(F.col("line").alias("copy"), "first"))
    removed = (lines.join(repeated, F.col("line") == F.col("copy")).where("place <> first")
               .groupBy(F.col("place.doc").alias("in")).agg(F.collect_set("place.at").alias("removed")))
    joined = docs.select(F.struct("*").alias("row"), "text", row.alias("doc")).join(removed, F.col("doc") == F.col("in"), "left")
    gone = F.coalesce("removed", F.array().cast("array<int>"))
    kept = F.filter(_lines("text"), lambda _, i: ~F.array_contains(gone, i))
    return with_columns_replaced(joined, "row", docs.columns, text=F.array_join(kept, "\n"),
                                 n_lines=F.coalesce(F.size(_lines("text")), F.lit(0)), n_removed=F.size(gone))


def dedup_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that an earlier document, or line, has already."""
    return drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
