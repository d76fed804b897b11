"""Reports over the processed table: demand for skills and languages, qualification
shares, facets, and salary summaries.

Every report is one scan of its input, a partial aggregate, one exchange on the group key
and a final aggregate; ranked reports end in a bounded top-k (TakeOrderedAndProject).
Shares of a total are taken with a window over the aggregated result, whose size is
bounded by the number of groups (labels, tiers), never by the number of listings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import listing as L

ALL = "All"
# Top-N choices of the dashboard; 'All' means 100.
TOP_CHOICES = {5: 5, 10: 10, 20: 20, 50: 50, ALL: 100}
FACETS = (("term", "search_term"), ("location", "location"), ("industry", "classification"),
          ("work_type", "work_type"))
VALID_LO, VALID_HI = 50000.0, 500000.0
LABEL_VALID, LABEL_NOT_VALID = "Salary Mentioned", "Salary Not Mentioned"


def _top(n: int | str) -> int:
    if n in TOP_CHOICES:
        return TOP_CHOICES[n]
    if isinstance(n, int) and n > 0:
        return n
    raise ValueError(f"top_n must be one of {list(TOP_CHOICES)}")


def _share(count: Column, total: Column, digits: int) -> Column:
    return F.bround(F.lit(100.0) * count / total, digits)


def filter_listings(df: DataFrame, term: str = ALL, location: str = ALL, industry: str = ALL,
                    work_type: str = ALL) -> DataFrame:
    """Rows matching up to four exact, case-sensitive equality filters; 'All' disables one.
    A null value never matches an active filter. Filters push down to the scan."""
    for (_, col), value in zip(FACETS, (term, location, industry, work_type)):
        if value != ALL:
            df = df.filter(F.col(col) == F.lit(value))
    return df


def facet_values(df: DataFrame, term: str = ALL, location: str = ALL, industry: str = ALL) -> DataFrame:
    """Distinct non-null values of each facet among rows matching the selections of the
    facets before it, in the order term, location, industry, work type. One pass: each row
    emits the (facet, value) pairs it qualifies for, then one distinct."""
    selections = (term, location, industry)
    pairs = []
    cond = F.lit(True)
    for i, (facet, col) in enumerate(FACETS):
        pairs.append(F.when(cond & F.col(col).isNotNull(),
                            F.struct(F.lit(facet).alias("facet"), F.col(col).alias("value"))))
        if i < len(selections) and selections[i] != ALL:
            cond = cond & (F.col(col) == F.lit(selections[i]))
    exploded = df.select(F.explode(F.array(*pairs)).alias("p")).filter(F.col("p").isNotNull())
    return exploded.select("p.facet", "p.value").distinct()


def tag_demand(df: DataFrame, tag_col: str = "skill", top_n: int | str = ALL,
               by: Sequence[str] = ()) -> DataFrame:
    """Listings per label and their share (2 dp, half-even) of all selected rows, untagged
    rows included; top ``top_n`` by listings, ties by label. With ``by`` (e.g.
    ``["search_term"]``) one ranking per group and no top-k cut.

    Each row emits its distinct labels plus one null marker, so a single aggregation
    yields both the per-label counts and the row total.
    """
    by = list(by)
    src = df
    for b in by:
        src = src.filter(F.col(b).isNotNull())
    marked = src.select(*by, F.explode(F.concat(F.array(F.lit(None).cast("string")),
                                                F.coalesce(F.array_distinct(tag_col),
                                                           F.array().cast("array<string>")))).alias("label"))
    counts = marked.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("listings"))
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    total = F.max(F.when(F.col("label").isNull(), F.col("listings"))).over(w)
    out = counts.withColumn("share", _share(F.col("listings"), total, 2)).filter(F.col("label").isNotNull())
    out = out.select(*by, "label", "listings", "share")
    if by:
        return out
    return out.orderBy(F.col("listings").desc(), F.col("label").asc()).limit(_top(top_n))



def tag_mention_totals(df: DataFrame, categories: Sequence[str] = ("skill", "programming")) -> DataFrame:
    """Per category: the selected rows and the total label mentions among them (the sum of
    the per-label listing counts that ``tag_demand`` reports), in one aggregation."""
    sizes = [F.size(F.array_distinct(F.coalesce(F.col(c), F.array().cast("array<string>")))).alias(c)
             for c in categories]
    totals = df.select(*sizes).agg(F.count(F.lit(1)).alias("listings"),
                                   *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in categories])
    rows = F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("mentions")) for c in categories])
    return totals.select(F.explode(rows).alias("t"), "listings").select(
        "t.category", F.col("listings").cast("bigint").alias("listings"), "t.mentions")

def qualification_share(df: DataFrame) -> DataFrame:
    """Listings and share (2 dp) per qualification tier; the tiers partition the rows."""
    tiers = df.select(L.qualification_tier("qualification").alias("tier")).groupBy("tier").agg(
        F.count(F.lit(1)).alias("listings"))
    return tiers.withColumn("share", _share(F.col("listings"), F.sum("listings").over(Window.partitionBy()), 2))


def degree_counts(df: DataFrame, labels_col: str = "qualification_matched") -> DataFrame:
    """Listings by whether they ask for a degree and by degree type, in one pass.

    ``labels_col`` holds the labels of the qualification terms found in the cleaned text."""
    labels = F.coalesce(F.col(labels_col), F.array().cast("array<string>"))
    dims = F.array(
        F.struct(F.lit("requires_degree").alias("dimension"),
                 F.when(F.size(labels) > 0, "true").otherwise("false").alias("value")),
        F.struct(F.lit("degree_type").alias("dimension"), L.degree_type(labels).alias("value")),
    )
    return (df.select(F.explode(dims).alias("d")).groupBy("d.dimension", "d.value")
            .agg(F.count(F.lit(1)).alias("listings")))


def monthly_posted(df: DataFrame) -> DataFrame:
    """Listings per month of posting ('yyyy-MM'); undated rows left out."""
    return (df.filter(F.col("posted_date").isNotNull()).groupBy(L.month_of("posted_date").alias("posted_month"))
            .agg(F.count(F.lit(1)).alias("listings")))


def flag_valid_salaries(df: DataFrame, lo: float = VALID_LO, hi: float = VALID_HI) -> DataFrame:
    """Add ``valid`` (per_annum within [lo, hi]) and its dashboard label."""
    valid = F.coalesce(F.col("per_annum").between(lo, hi), F.lit(False))
    return df.withColumn("valid", valid).withColumn(
        "label", F.when(F.col("valid"), F.lit(LABEL_VALID)).otherwise(F.lit(LABEL_NOT_VALID)))


def valid_rows(df: DataFrame, lo: float = VALID_LO, hi: float = VALID_HI) -> DataFrame:
    return df.filter(F.col("per_annum").between(lo, hi))


def salary_by_title(df: DataFrame, by: str = "pay", top_n: int | str = ALL, cut: int = 35,
                    group: Sequence[str] = ()) -> DataFrame:
    """Mean annual, hourly and daily pay and count per title, for 0 < per_annum < 600000.
    Titles are cut to ``cut`` characters before grouping. Top N by pay or count (ties by
    title); with ``group`` (e.g. ``["search_term"]``) one table per group, no cut."""
    group = list(group)
    rows = df.filter((F.col("per_annum") > 0) & (F.col("per_annum") < 600000) & F.col("title").isNotNull())
    for g in group:
        rows = rows.filter(F.col(g).isNotNull())
    agg = rows.groupBy(*group, F.substring("title", 1, cut).alias("title")).agg(
        F.avg("per_annum").alias("per_annum"), F.avg("per_hour").alias("per_hour"),
        F.avg("per_day").alias("per_day"), F.count(F.lit(1)).alias("listings"))
    if group:
        return agg
    key = "per_annum" if by == "pay" else "listings"
    if by not in ("pay", "count"):
        raise ValueError("by must be 'pay' or 'count'")
    return agg.orderBy(F.col(key).desc(), F.col("title").asc()).limit(_top(top_n))


def _title_matches(pattern: str) -> Column:
    return F.coalesce(F.lower(F.col("title")).contains(pattern.lower()), F.lit(False))


def common_title_salaries(df: DataFrame, pattern: str = "engineer", min_count: int = 5, top_n: int = 30) -> DataFrame:
    """Mean valid salary per exact title containing ``pattern`` (any case), for titles with
    more than ``min_count`` valid rows; the ``top_n`` highest, ties by title."""
    agg = valid_rows(df).filter(_title_matches(pattern)).groupBy("title").agg(
        F.avg("per_annum").alias("per_annum"), F.count(F.lit(1)).alias("listings"))
    return agg.filter(F.col("listings") > min_count).orderBy(F.col("per_annum").desc(), F.col("title").asc()).limit(top_n)


def rare_high_salary_titles(df: DataFrame, pattern: str = "data", max_count: int = 5, min_mean: float = 300000,
                            top_n: int = 30, cut: int = 30) -> DataFrame:
    """Titles containing ``pattern`` with fewer than ``max_count`` valid rows and a mean
    above ``min_mean``; the ``top_n`` highest, ties by full title, and only then cut to
    ``cut`` characters (so labels may repeat)."""
    agg = valid_rows(df).filter(_title_matches(pattern)).groupBy("title").agg(
        F.avg("per_annum").alias("per_annum"), F.count(F.lit(1)).alias("listings"))
    top = agg.filter((F.col("listings") < max_count) & (F.col("per_annum") > min_mean)).orderBy(
        F.col("per_annum").desc(), F.col("title").asc()).limit(top_n)
    return top.select(F.substring("title", 1, cut).alias("title"), "per_annum", "listings")


def label_sets(df: DataFrame, tag_col: str) -> DataFrame:
    """Distinct sets of labels among the valid rows (``labels``, sorted), each with its number of
    ``listings`` and their total ``pay``."""
    return valid_rows(df).groupBy(F.array_sort(F.coalesce(tag_col, F.array().cast("array<string>"))).alias("labels")).agg(
        F.count("*").alias("listings"), F.sum("per_annum").alias("pay"))


def labels_inside(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each of ``labels`` (``label``) that occurs anywhere in the labels of a set joined
    by ':'. Each set is cut once into all pieces as long as some label, and the pieces are joined
    with the labels, so the work per set does not grow with their number."""
    lengths = [r[0] for r in labels.select(F.length("label")).dropna().distinct().collect()]  # as many as there are lengths
    joined = F.array_join("labels", ":")

    def pieces(n: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(joined) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(joined, i, n))

    every = F.array_distinct(F.flatten(F.transform(F.array(*map(F.lit, lengths)).cast("array<int>"), pieces)))
    return sets.select("*", F.explode(every).alias("label")).join(labels.select("label").distinct(), "label")


def salary_by_tag(df: DataFrame, tag_col: str = "skill", min_count: int = 10, top_n: int = 30,
                  labels: DataFrame | None = None) -> DataFrame:
    """Mean valid salary (2 dp) per label held by more than ``min_count`` valid rows; the
    ``top_n`` highest, ties by label.

    With ``labels`` given (a table with the column ``label``), a row counts for label L when L
    occurs anywhere in its labels joined by ':' (a case-sensitive substring test, so 'Java' also
    counts 'JavaScript' rows). Only distinct sets of labels are searched.
    """
    sets = label_sets(df, tag_col)
    hits = labels_inside(sets, labels) if labels is not None else sets.select(
        "*", F.explode(F.array_distinct("labels")).alias("label"))
    agg = hits.groupBy("label").agg((F.sum("pay") / F.sum("listings")).alias("per_annum"),
                                    F.sum("listings").alias("listings"))
    agg = agg.filter(F.col("listings") > min_count).withColumn("per_annum", F.bround("per_annum", 2))
    return agg.orderBy(F.col("per_annum").desc(), F.col("label").asc()).limit(top_n)


def salary_by_work_type(df: DataFrame) -> DataFrame:
    """Mean valid salary (2 dp) and count per work type, ascending by pay; null work
    types are left out."""
    agg = valid_rows(df).filter(F.col("work_type").isNotNull()).groupBy("work_type").agg(
        F.bround(F.avg("per_annum"), 2).alias("per_annum"), F.count(F.lit(1)).alias("listings"))
    return agg.orderBy(F.col("per_annum").asc(), F.col("work_type").asc())


def salary_disclosure_rate(df: DataFrame) -> DataFrame:
    """Listings and share (1 dp) with and without a valid salary."""
    counts = flag_valid_salaries(df).groupBy("label").agg(F.count(F.lit(1)).alias("listings"))
    return counts.withColumn("share", _share(F.col("listings"), F.sum("listings").over(Window.partitionBy()), 1))


def salary_histogram(df: DataFrame, bins: int = 100, lo: float = VALID_LO, hi: float = VALID_HI) -> DataFrame:
    """Counts of valid salaries in ``bins`` equal-width bins over [lo, hi]; the top value
    joins the last bin; every bin is listed, empty ones with 0."""
    width = (hi - lo) / bins
    binned = df.filter(F.col("per_annum").between(lo, hi)).select(
        F.least(F.floor((F.col("per_annum") - lo) / width), F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("listings"))
    spark = df.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = all_bins.join(F.broadcast(counts), "bin", "left")
    return out.select("bin", (F.lit(lo) + F.col("bin") * width).alias("bin_lo"),
                      (F.lit(lo) + (F.col("bin") + 1) * width).alias("bin_hi"),
                      F.coalesce(F.col("listings"), F.lit(0)).cast("bigint").alias("listings"))


def unparsed_salary_phrases(df: DataFrame, top_n: int = 25, exclude: str = "55k") -> DataFrame:
    """Most frequent pay texts that gave no salary: not 'Unknown' (null counts as
    'Unknown'), per_annum 0 and holding an ASCII letter. Top ``top_n`` by count (ties by
    text), then phrases containing ``exclude`` are dropped."""
    rows = df.filter(F.col("salary_text").isNotNull() & (F.col("salary_text") != "Unknown")
                     & (F.col("per_annum") == 0) & F.col("salary_text").rlike("[A-Za-z]"))
    top = rows.groupBy(F.col("salary_text").alias("phrase")).agg(F.count(F.lit(1)).alias("listings")).orderBy(
        F.col("listings").desc(), F.col("phrase").asc()).limit(top_n)
    return top.filter(~F.col("phrase").contains(exclude))


def word_cloud_rows(phrases: DataFrame, link_prefix: str = "https://www.google.com/search?q=",
                    color: str = "#ff7f0e") -> DataFrame:
    """Word-cloud rows (weight, word, color, url) of unparsed pay phrases."""
    return phrases.select(F.col("listings").alias("weight"), F.col("phrase").alias("word"),
                          F.lit(color).alias("color"), F.concat(F.lit(link_prefix), F.col("phrase")).alias("url"))


def approx_salary_quantiles(df: DataFrame, by: str = "search_term", accuracy: int = 1000) -> DataFrame:
    """Exact count and approximate quartiles of valid per_annum per group. Values are taken
    from the data, with rank error at most 1/accuracy of the group size."""
    return (valid_rows(df).filter(F.col(by).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("per_annum", [0.25, 0.5, 0.75], accuracy).alias("q"))
        .select(by, "listings", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))


def approx_distinct_ads(listing_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ads (HyperLogLog++) and exact sightings per standardised search
    term. Never reports more ads than sightings."""
    agg = listing_rows.groupBy(L.standardize_term("search_term").alias("term")).agg(
        F.approx_count_distinct("job_id", rsd).alias("ads"), F.count(F.lit(1)).alias("sightings"))
    return agg.select("term", F.least("ads", "sightings").alias("ads"), "sightings")
