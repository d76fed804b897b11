"""Main text of web pages: the stretch of a page whose words outweigh its tags the most.

A page is read as a sequence of words and tags. Words score one each, tags score below zero by
weights learned from labelled pages, and one scan finds the contiguous stretch with the
largest sum. Menus, forms, adverts and the like are cut out before, wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import ship_package

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|math|select|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/<>]*+)(?P<attributes>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-zA-Z][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)

#: Elements that never hold main text; a header counts as such outside the article only.
ASIDE_TAGS = {"nav", "aside", "footer", "form", "button", "dialog", "header"}
#: Words in class, id or role that mark such a block, and words that may stand beside them there.
#: A name with any other word, such as no-sidebar or ad-free, marks nothing.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer",
    "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "recommended", "related", "reviews", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}
BESIDE_NAMES = {
    "area", "bar", "block", "bottom", "box", "container", "global", "inner", "item", "left", "links", "list", "main",
    "page", "panel", "post", "posts", "primary", "right", "secondary", "section", "site", "slot", "top", "unit", "wrap",
    "wrapper",
}
#: Elements that hold the article itself and label the pages that have them.
MAIN_TAGS = {"article", "main"}
#: Elements inside a line of text; all others end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
#: Weight of block tags that no labelled page shows, and the range of learned weights.
UNSEEN, LIGHT, HEAVY = -1.0, -0.01, -20.0


def marks_aside(attributes: str) -> bool:
    """Whether a class, id or role among a tag's attributes names a block beside the main text."""
    for value in _NAMED.findall(attributes):
        for name in "".join(value).lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if w}
            if words & ASIDE_NAMES and words <= ASIDE_NAMES | BESIDE_NAMES:
                return True
    return False


def tokens(html: str) -> list[tuple[str, str]]:
    """Texts as ``("", text)`` and tags as ``(name, "" or "/")`` in page order, without comments,
    scripts and blocks that are no main text. An element that is never closed is not cut out,
    nor is one that only its class names condemn while it holds the article."""
    found, at = [], 0
    for m in _TOKEN.finditer(html + ">"):  # a tag cut off by the end of the page ends there
        if m.start() > at:
            found.append(("", unescape(html[at:m.start()]), None))
        at = m.end()
        if m["tag"]:
            found.append((m["tag"].lower(), m["end"], m["attributes"]))
    if at < len(html):
        found.append(("", unescape(html[at:]), None))

    opened, closes, mains = {}, {}, []
    for i, (tag, end, _) in enumerate(found):
        if tag and not end:
            opened.setdefault(tag, []).append(i)
        elif tag and opened.get(tag):
            closes[opened[tag].pop()] = i
            if tag in MAIN_TAGS:
                mains.append(i)
    mains.sort()
    kept, i, within = [], 0, 0
    while i < len(found):
        tag, end, attributes = found[i]
        if tag in MAIN_TAGS:
            within += -1 if end else 1
        if tag and not end and i in closes and tag not in MAIN_TAGS and tag not in ("html", "body"):
            aside = tag in ASIDE_TAGS and not (tag == "header" and within > 0)
            if not aside and attributes:
                aside = marks_aside(attributes) and not any(i < m < closes[i] for m in mains)
            if aside:
                kept.append(("", " "))  # a gap that ends the block and costs nothing
                i = closes[i] + 1
                continue
        kept.append((tag, end))
        i += 1
    return kept


def tag_counts(html: str) -> Counter:
    """How often each tag occurs inside and outside the article of a labelled page."""
    counts, within = Counter(), 0
    for tag, end in tokens(html):
        if tag in MAIN_TAGS:
            within += -1 if end else 1
            counts[tag, False] += 1
        elif tag:
            counts[tag, within > 0] += 1
    return counts


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """Text of the best stretch: blocks in page order, joined by one space, white space
    collapsed and character references decoded; empty if the page has no words."""
    page = tokens(html or "")
    best, start, total, stretch = 0.0, 0, 0.0, (0, 0)
    for i, (tag, text) in enumerate(page):
        total += weights.get(tag, LIGHT if tag in INLINE else UNSEEN) if tag else len(text.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, stretch = total, (start, i + 1)
    parts = [text if not tag else "" if tag in INLINE else " " for tag, text in page[slice(*stretch)]]
    return " ".join("".join(parts).split())


def learn_weights(pages: DataFrame, sample: int = 2000) -> dict[str, float]:
    """Learn tag weights from pages that label their article by an element of its own.

    About ``sample`` such pages are read, those whose html hashes lowest. The more often a tag
    stands outside articles, the more it costs; tags inside them cost next to nothing, so an
    article isn't cut at its short paragraphs. Without labelled pages every tag costs the same.
    """
    ship_package(pages.sparkSession)
    labelled = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("html")
    share = sample / max(labelled.count(), sample)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = sum((tag_counts(h) for h in batch["html"]), Counter())
            yield pd.DataFrame([(tag, inside, n) for (tag, inside), n in sums.items()], columns=["tag", "inside", "n"])

    chosen = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < share * (1 << 20))
    inside = F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0))
    rows = (chosen.mapInPandas(count, "tag string, inside boolean, n long").groupBy("tag")
            .agg(inside.alias("inside"), F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "tag").limit(1000))
    return {r.tag: min(LIGHT, HEAVY * (1 - r.inside / r.n)) for r in rows.collect()}


def extract_articles(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add ``text``, the main text of ``html``, replacing a column of this name; null and empty
    html give an empty text."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            yield pd.Series([main_text(h, weights) for h in htmls], dtype=object)

    return pages.withColumn("text", extract("html"))


def extract_page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return (extract_articles(pages, learn_weights(pages))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
