"""Per-row normalisation of listing columns: search term, work type, posted date and
qualification tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import SPACE_CLASS, _col

# Spellings of missing text that the reports filter on.
UNKNOWN = "Unknown"


def standardize_term(c: Column | str) -> Column:
    """Readable search term: null gives 'Unknown'; every '-' becomes a space, then the first
    character is upper-cased and the rest lower-cased ('BI-analyst' gives 'Bi analyst')."""
    spaced = F.replace(_col(c), F.lit("-"), F.lit(" "))
    readable = F.concat(F.upper(F.substring(spaced, 1, 1)), F.lower(F.substring(spaced, 2, 1 << 30)))
    return F.when(_col(c).isNull(), F.lit(UNKNOWN)).otherwise(readable)


def or_unknown(c: Column | str) -> Column:
    """Null becomes 'Unknown'; other values are kept as they are."""
    return F.coalesce(_col(c), F.lit(UNKNOWN))


def normalize_work_type(c: Column | str) -> Column:
    """Null stays null; a value containing ',' is 'Mixed'; anything else is lower-cased
    without trimming."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c.contains(","), F.lit("Mixed")).otherwise(F.lower(c))


def resolve_posted_date(posted: Column | str, anchor: Column | str) -> Column:
    """Date of a posting time such as '7h ago', '3d ago', '1 Feb 2026' or '2026-08-14'.

    Relative times are anchored on ``anchor`` (the row's search date). 'h ago' and 'm ago'
    (so also '1 month ago') give the anchor; 'd ago' subtracts the first digits-'d' count;
    other texts with 'ago' ('2 days ago', '30d+ ago') and unparseable texts give null.
    """
    p = F.lower(_col(posted))
    anchor = _col(anchor)
    days = F.regexp_extract(p, f"([0-9]+)[{SPACE_CLASS}]?d", 1)
    days = F.when(days == "", F.lit(None)).otherwise(days).try_cast("int")
    iso = F.try_to_date(p, "yyyy-MM-dd")
    written = F.try_to_date(p, "d MMM yyyy")
    return (
        F.when(p.isNull(), F.lit(None).cast("date"))
        .when(p.contains("h ago") | p.contains("m ago"), anchor)
        .when(p.contains("d ago"), F.date_sub(anchor, days))
        .when(p.contains("ago"), F.lit(None).cast("date"))
        .when(p.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), iso)
        .otherwise(written)
    )


def month_of(date_col: Column | str) -> Column:
    """'yyyy-MM' of a date; null stays null."""
    return F.date_format(_col(date_col), "yyyy-MM")


def qualification_tier(labels: Column | str) -> Column:
    """One tier per ad by priority: 'Higher Degree', then 'Certificate', else 'No Degree'."""
    labels = F.coalesce(_col(labels), F.array().cast("array<string>"))
    return (
        F.when(F.array_contains(labels, "Higher Degree"), F.lit("Higher Degree"))
        .when(F.array_contains(labels, "Certificate"), F.lit("Certificate"))
        .otherwise(F.lit("No Degree"))
    )


def degree_type(labels: Column | str) -> Column:
    """Degree type from the labels of matched qualification terms: 'Higher Degree', then
    'Certificate', then 'Other' for any other match, else 'No Degree Required'."""
    labels = F.coalesce(_col(labels), F.array().cast("array<string>"))
    return (
        F.when(F.array_contains(labels, "Higher Degree"), F.lit("Higher Degree"))
        .when(F.array_contains(labels, "Certificate"), F.lit("Certificate"))
        .when(F.size(labels) > 0, F.lit("Other"))
        .otherwise(F.lit("No Degree Required"))
    )
