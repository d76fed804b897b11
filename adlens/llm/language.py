"""Language identification by the nearest of several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import ship_package

UNKNOWN = "und"
#: Hashed n-gram features, and the n-gram lengths in UTF-8 bytes.
FEATURES, GRAMS = 4096, (2, 3, 4)
#: Classes of texts by the number of different features, each up to twice as many as the last.
SIZES = FEATURES.bit_length() + 1
#: Share of a language's own texts that lie below its low cosine, and cosines needed to tell it.
LOW, ENOUGH = 0.01, 20
#: Bytes of a long text that are counted at once.
PIECE = 1 << 20

#: ASCII characters that are no letters become spaces; other bytes stay.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def gram_counts(text: str) -> np.ndarray:
    """Counts of the hashed byte n-grams of a whole text, in lower case, letters only."""
    raw = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "surrogatepass")
                        .translate(_LETTERS_ONLY), np.uint8)
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(raw), PIECE):
        part = raw[at:at + PIECE + max(GRAMS) - 1].astype(np.uint32)
        code = part.copy()
        for n in range(2, max(GRAMS) + 1):
            code = (code[:-1] << np.uint32(8)) | part[n - 1:]
            if n in GRAMS:
                # multiplicative hashing: the leading bits of the product
                mixed = ((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(20)
                counts += np.bincount(mixed[:PIECE], minlength=FEATURES)
    return counts


def _size(counts: np.ndarray) -> int:
    return int(np.count_nonzero(counts)).bit_length()


@dataclass
class LanguageModel:
    """Unit centroids with their languages, feature weights, and the least cosine accepted for
    each centroid and class of size."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least_cosine: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        v = np.log1p(counts) * self.idf
        return v / max(np.linalg.norm(v), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language of the nearest centroid, the cosine to it, and whether that is near enough.

        Null and texts without any letter are ``und`` with score 0 and are rejected."""
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        counts = gram_counts(text)
        cosines = self.centroids @ self.vector(counts)
        best = int(np.argmax(cosines))
        score = float(np.clip(cosines[best], 0, 1))
        return self.languages[best], score, score >= self.least_cosine[best, _size(counts)]


def _centroids(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from rows spread evenly over the sample."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = [vectors[nearest == i].sum(0) for i in range(len(centres)) if (nearest == i).any()]
        centres = np.array([s / max(np.linalg.norm(s), 1e-12) for s in sums])
    return centres


def _own_cosines(sample: DataFrame, model: LanguageModel, sums: np.ndarray) -> pd.DataFrame:
    """Cosines ``(lang, size, cosine)`` of sampled texts, and of their beginnings, to their own
    language. ``sums`` has the summed vectors of each centroid; a text is taken out of its sum, as
    it would otherwise seem nearer than new texts are."""
    of = np.array(model.languages)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"], batch["text"]):
                whole, own = model.vector(gram_counts(text)), np.flatnonzero(of == lang)
                others = sums[own].astype(np.float64)
                others[np.argmax(model.centroids[own] @ whole)] -= whole
                norms = np.linalg.norm(others, axis=1)
                others = others[norms > 1e-3] / norms[norms > 1e-3, None]
                ends = [1 << k for k in range(2, len(text).bit_length()) if 1 << k < len(text)] + [len(text)]
                for part in (text[:end] for end in ends if len(others)):
                    if any(map(str.isalpha, part)):
                        counts = gram_counts(part)
                        rows.append((lang, _size(counts), float((others @ model.vector(counts)).max())))
            yield pd.DataFrame(rows, columns=["lang", "size", "cosine"])

    return sample.mapInPandas(measure, "lang string, size int, cosine double").toPandas()


def _low_cosines(cosines: pd.DataFrame, languages: list[str]) -> np.ndarray:
    """The low quantile for each of ``languages`` and each size. Where a language has too few texts
    of a size, the lowest of all languages holds; sizes beyond all texts take that of the largest."""
    found = cosines.groupby(["lang", "size"])["cosine"].agg(["count", lambda c: c.quantile(LOW)])
    found.columns = ["count", "low"]
    table = lambda rows: rows["low"].unstack().reindex(index=sorted(set(languages)), columns=range(SIZES)).astype(float)
    low = table(found[found["count"] >= ENOUGH]).fillna(table(found).min())
    return low.ffill(axis=1).fillna(0.0).loc[languages].to_numpy()


def fit(labelled: DataFrame, per_language: int = 300, clusters: int = 3,
        reject_share: float = 0.75) -> LanguageModel:
    """Learn centroids from ``(text, lang)`` rows.

    Of each language about ``per_language`` different texts are taken, those that hash lowest, so
    the sample on the driver is bounded by the number of languages, however often a text is
    repeated; rows without language or letters are left out. ``least_cosine`` is ``reject_share`` of the cosine that 99% of a
    language's own texts of similar size reach, so a few odd texts don't open it to others.
    Without any labelled row the model knows no language and rejects everything.
    """
    ship_package(labelled.sparkSession)
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    different = F.approx_count_distinct(F.xxhash64("text"))
    counts = {r["lang"]: max(r["texts"], 1) for r in usable.groupBy("lang").agg(different.alias("texts")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, FEATURES)), np.ones(FEATURES), np.ones((0, SIZES)))
    spread = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "grams": [
                np.log1p(gram_counts(t)).astype(np.float32).tobytes() for t in batch["text"]]})

    chosen = usable.where(spread < share[F.col("lang")]).select("lang", "text").distinct()
    sample = (chosen.mapInPandas(count_grams, "lang string, grams binary").toPandas())
    if sample.empty:
        return LanguageModel([], np.zeros((0, FEATURES)), np.ones(FEATURES), np.ones((0, SIZES)))
    sample = sample.sort_values("lang", kind="stable")
    # one array in single precision, weighted and scaled in place, to keep the driver small
    vectors = np.frombuffer(bytearray().join(sample.pop("grams")), np.float32).reshape(-1, FEATURES)
    idf = (np.log((1 + len(vectors)) / (1 + np.count_nonzero(vectors, axis=0))) + 1).astype(np.float32)
    vectors *= idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    languages, centres, sums = [], [], []
    for lang, rows in sample.reset_index(drop=True).groupby("lang").groups.items():
        own = _centroids(vectors[rows], clusters)
        nearest = np.argmax(vectors[rows] @ own.T, axis=1)
        sums += [vectors[rows[nearest == i]].sum(0) for i in range(len(own))]
        languages += [lang] * len(own)
        centres.append(own)
    model = LanguageModel(languages, np.concatenate(centres), idf, np.zeros((len(languages), SIZES)))
    model.least_cosine = reject_share * _low_cosines(_own_cosines(chosen, model, np.array(sums)), languages)
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted`` to every row, replacing
    columns of these names. Only ``text`` decides."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    found = docs.select(F.struct("*").alias("row"), nearest("text").alias("found"))
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns
                          if c not in ("lang_pred", "score", "accepted")], "found.*")


def held_out() -> Column:
    """Whether a document's language is kept from the model: a quarter by the CRC of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(docs.where(~held_out()).select("text", "lang"))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted"))
